"""Retraining the scoring forest when a new imaging run has arrived.

A forest that has also seen the newest run is not always better, so it has to beat the forest without that
run on test objects of all runs.  Both are kept as versions of one model store, and scoring is switched to the
better one by a single small file; see :mod:`corvid.sources.models`.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.operators.evaluation import exact_auc
from corvid.operators.features import INDEXED_LABEL, KEY, LABEL, SCALED, eligible, keyed_test_flag, preparation
from corvid.plans.training import model_parameters
from corvid.session import fresh_dir
from corvid.sources import storage
from corvid.sources.models import COMPLETE, STATE, StoredModel, put_in_service, save_model, version_path, write_json
from corvid.sources.stored import stored
from corvid.sources.tables import MEASURES, read_table

POSITIVE = "STAR"


def fit_forest(rows: DataFrame, features: Sequence[str], seed: int) -> StoredModel:
    """A forest of 20 trees and its preparation, both fitted on ``rows``."""
    prep = preparation(features).fit(rows)
    forest = RandomForestClassifier(labelCol=INDEXED_LABEL, featuresCol=SCALED, numTrees=20, maxDepth=10, maxBins=30, seed=seed)
    return StoredModel(prep, forest.fit(prep.transform(rows)))


def _with_score(rows: DataFrame, model: StoredModel, name: str) -> DataFrame:
    """Adds the model's raw score for the positive class; ``rows`` must not have the label."""
    scored = model.classifier.transform(model.preparation.transform(rows))
    at = model.labels.index(POSITIVE) if POSITIVE in model.labels else None
    score = F.lit(0.0) if at is None else vector_to_array("rawPrediction")[at]
    return scored.select(*rows.columns, score.alias(name))


def retrain(objects: DataFrame, root: str, features: Sequence[str] = MEASURES, seed: int = 12345, test_share: float = 0.2) -> DataFrame:
    """``model``, ``n_train``, ``n_test``, ``auc`` and ``in_service`` of the forests without and with the newest run.

    ``old`` is trained on all runs but the one of the largest number, ``new`` on all.  Test objects are told from
    training objects by their key and are the same for both.  The new forest goes into service if its AUC is higher.
    With a single run there is only the new one.  Objects without a label, run, camera column or measure are left out.
    """
    spark = objects.sparkSession
    usable = eligible(objects, ["run", "camcol", *features]).select(KEY, LABEL, "run", *features)
    rows = stored(usable.withColumn("is_test", keyed_test_flag(KEY, seed, test_share)), "retraining-objects")
    newest, train = rows.agg(F.max("run")).first()[0], rows.where("not is_test")
    parts = {"old": train.where(F.col("run") < newest), "new": train} if newest is not None else {}
    sizes = {name: part.count() for name, part in parts.items()}
    parts = {name: part for name, part in parts.items() if sizes[name]}
    if not parts:
        raise ValueError("no objects to train on")
    with ThreadPoolExecutor(max_workers=2) as pool:
        models = dict(zip(parts, pool.map(lambda part: fit_forest(part, features, seed), parts.values())))

    test = rows.where("is_test").select((F.col(LABEL) == POSITIVE).alias("positive"), *features)
    for name, model in models.items():
        test = _with_score(test, model, name)
    scores = stored(test.select("positive", *models), "retraining-scores")
    n_test, aucs = scores.count(), {row.feature: row.auc for row in exact_auc(scores, list(models), F.col("positive")).collect()}
    served = "new" if "old" not in models or aucs["new"] > aucs["old"] else "old"

    versions = {name: f"{name}-{uuid.uuid4().hex[:12]}" for name in models}
    for name, model in models.items():
        folder = version_path(root, versions[name])
        save_model(model.preparation, f"{folder}/pipeline")
        save_model(model.classifier, f"{folder}/rf")
        write_json(spark, f"{folder}/rf/params.json", {**model_parameters(model.classifier), "AUC": aucs[name]})
        storage.write_text(spark, f"{folder}/{STATE}", COMPLETE)
    put_in_service(spark, root, versions[served])
    report = [(name, sizes[name], n_test, aucs[name], name == served) for name in models]
    return spark.createDataFrame(report, "model string, n_train long, n_test long, auc double, in_service boolean")


def retrain_model(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Retrains on all sky objects, with the model store at ``root``."""
    return retrain(read_table(spark, tables_dir, "sky_objects"), root or fresh_dir(spark, "served-models"))
