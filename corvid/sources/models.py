"""The model store: fitted preparation and classifiers in Spark ML format, plus small JSON files.

Layout under a store folder::

    pipeline/                 PipelineModel: label indexer, feature assembler, scaler
    dt/, rf/                  best decision tree and random forest
    dt/params.json, ...       every parameter of the model and its test AUC
    dt/tuning.json, ...       validation AUC of every grid point tried
    _STATE                    says "complete" once all is written

Saving never overwrites unless asked to.

A store can also keep several versions, each a store of its own, of which one answers::

    versions/<name>/...       the stores
    in_service/0, 1, ...      each names a version; the last one counts

Switching writes one small file, so scoring jobs find either the version before or the new one.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassificationModel, RandomForestClassificationModel
from pyspark.sql import SparkSession

from corvid.sources import storage

#: File that tells whether a store is whole, and its content when it is.
STATE, COMPLETE = "_STATE", "complete"

FAMILIES = {"dt": DecisionTreeClassificationModel, "rf": RandomForestClassificationModel}


def save_model(model, path: str, overwrite: bool = False) -> None:
    """Save a fitted model or pipeline; fails if ``path`` exists unless ``overwrite``."""
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)


def write_report(report, path: str, overwrite: bool = False) -> None:
    """Write a model report (model, parameters, AUC) as JSON lines through Spark, so it reaches
    the same distributed storage as the models."""
    report.write.mode("overwrite" if overwrite else "errorifexists").json(path)


def write_json(spark: SparkSession, path: str, value, overwrite: bool = False) -> None:
    """Write a small JSON document as one file on the cluster file system."""
    storage.write_text(spark, path, json.dumps(value, indent=4, sort_keys=False), overwrite=overwrite)


def read_json(spark: SparkSession, path: str):
    """Read a JSON document written by :func:`write_json`."""
    return json.loads(storage.read_text(spark, path))


@dataclass
class StoredModel:
    """A loaded preparation pipeline and classifier."""

    preparation: PipelineModel
    classifier: object

    @property
    def labels(self) -> list[str]:
        """Class names in index order, as the label indexer fitted them."""
        return list(self.preparation.stages[0].labels)

    @property
    def features(self) -> list[str]:
        """Feature columns in assembler order."""
        return list(self.preparation.stages[1].getInputCols())


def version_path(root: str, version: str) -> str:
    """The store of one version."""
    return f"{root}/versions/{version}"


def _switches(spark: SparkSession, root: str) -> list[int]:
    return sorted(int(name) for name in storage.child_names(spark, f"{root}/in_service") if name.isdigit())


def put_in_service(spark: SparkSession, root: str, version: str) -> None:
    """Let ``version``, which must be complete, answer from now on.

    Of two switches at the same time one fails.
    """
    if not storage.exists(spark, f"{version_path(root, version)}/{STATE}"):
        raise FileNotFoundError(f"no version {version} at {root}")
    number = max(_switches(spark, root), default=-1) + 1
    write_json(spark, f"{root}/in_service/{number}", {"version": version})


def version_in_service(spark: SparkSession, root: str) -> str | None:
    """The version that answers; None for a store without versions."""
    for number in reversed(_switches(spark, root)):
        try:
            return read_json(spark, f"{root}/in_service/{number}")["version"]
        except json.JSONDecodeError:  # broke off while it was written
            continue
    return None


def load_model(spark: SparkSession, root: str, family: str = "rf") -> StoredModel:
    """Load the preparation and the ``family`` classifier (``rf`` by default) from a store.

    Of a store with versions, the one in service is loaded.  A store that was never finished, or is being
    replaced, is refused.
    """
    version = version_in_service(spark, root)
    root = version_path(root, version) if version else root
    marker = f"{root}/{STATE}"
    if not storage.exists(spark, marker) or storage.read_text(spark, marker) != COMPLETE:
        raise FileNotFoundError(f"no complete model store at {root}")
    preparation = PipelineModel.load(f"{root}/pipeline")
    classifier = FAMILIES[family].load(f"{root}/{family}")
    return StoredModel(preparation, classifier)
