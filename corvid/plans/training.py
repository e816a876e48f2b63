"""Training, tuning and evaluating the star/galaxy classifiers.

* ``train_evaluate``: one default decision tree (gini, depth 5, 32 bins) on a seeded random 70/30
  split; label order and scaling are fitted on the training rows only.
* ``select_models``: preparation fitted on all eligible rows; a keyed 80/20 split; for the tree
  and the forest (20 trees), ``maxDepth`` {3, 10} x ``maxBins`` {10, 30} each scored on a random
  20% validation part of the training rows, the best refitted on all training rows, saved, and
  reported with every parameter and its test AUC.

AUC is the area under the ROC curve of the test rows with the second label index (STAR when
galaxies are the majority) positive, ranking by the model's raw score.  The prepared rows are
persisted once and shared by every fit; grid points are fitted in parallel.
"""

from __future__ import annotations

import logging
import threading
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.operators.features import (
    INDEXED_LABEL,
    KEY,
    LABEL,
    SCALED,
    decode_label,
    eligible,
    feature_names,
    keyed_test_flag,
    preparation,
)
from corvid.session import fresh_dir
from corvid.sources import storage
from corvid.sources.delimited import read_delimited
from corvid.sources.models import COMPLETE, STATE, load_model, read_json, save_model, write_json, write_report
from corvid.sources.tables import MEASURES, read_table, table_path

log = logging.getLogger(__name__)

DEPTHS = (3, 10)
BINS = (10, 30)

# Fitted models shared by the jobs of one application, so that each is trained once.
_STORES_LOCK = threading.Lock()


def auc_evaluator(bins: int = 1000) -> BinaryClassificationEvaluator:
    """Area under the ROC curve of ``indexed_label`` against the raw score, thinned to ``bins``."""
    return BinaryClassificationEvaluator(
        labelCol=INDEXED_LABEL, rawPredictionCol="rawPrediction", metricName="areaUnderROC", numBins=bins
    )


def estimator(family: str, seed: int):
    """The tree (``dt``) or 20-tree forest (``rf``) classifier on the scaled features."""
    if family == "dt":
        return DecisionTreeClassifier(labelCol=INDEXED_LABEL, featuresCol=SCALED, seed=seed)
    if family == "rf":
        return RandomForestClassifier(labelCol=INDEXED_LABEL, featuresCol=SCALED, numTrees=20, seed=seed)
    raise ValueError(f"unknown model family {family!r}")


def _param_text(value) -> str:
    if isinstance(value, bool):
        return "true" if value else "false"
    return str(value)


def _json_value(value):
    if isinstance(value, (bool, int, float, str)) or value is None:
        return value
    return str(value)


def model_parameters(model) -> dict:
    """Every parameter of a fitted model as JSON can hold it."""
    return {p.name: _json_value(v) for p, v in model.extractParamMap().items()}


# --------------------------------------------------------------------------------- single tree

@dataclass
class TreeResult:
    model: PipelineModel
    predictions: DataFrame
    n_train: int
    n_test: int
    auc: float


def split_70_30(objects: DataFrame, seed: int = 123) -> tuple[DataFrame, DataFrame, list[str]]:
    """Random training and test parts, 70 % and 30 %, of the eligible rows.

    Each row's side is drawn once, by a seeded random number, and stored with it in the shared
    folder, so every use of the two parts sees one and the same split.
    """
    features = feature_names(objects.schema)
    folder = fresh_dir(objects.sparkSession, "random-split")
    rows = eligible(objects, features).select(KEY, LABEL, *features)
    rows.withColumn("is_test", F.rand(seed) >= 0.7).write.parquet(folder)
    rows = objects.sparkSession.read.parquet(folder)
    return rows.where("not is_test").drop("is_test"), rows.where("is_test").drop("is_test"), features


def train_evaluate(objects: DataFrame, seed: int = 123) -> TreeResult:
    """One default decision tree on a seeded random 70/30 split, evaluated by test AUC.

    The eligible rows are stored once: fitting the label order and the scaler, growing the tree,
    evaluating and counting all read them.
    """
    train, test, features = split_70_30(objects, seed)
    tree = DecisionTreeClassifier(labelCol=INDEXED_LABEL, featuresCol=SCALED, seed=seed)
    model = Pipeline(stages=[*preparation(features).getStages(), tree]).fit(train)
    predictions = model.transform(test)
    auc = auc_evaluator().evaluate(predictions)
    n_train, n_test = train.count(), test.count()
    preview = predictions.orderBy(KEY).limit(5).select(KEY, INDEXED_LABEL, "prediction").collect()
    log.warning("decision tree: n_train=%d n_test=%d auc=%.4f; preview %s", n_train, n_test, auc, preview)
    return TreeResult(model, predictions, n_train, n_test, auc)


def input_objects(spark: SparkSession, input_path: str, delimited: bool = False) -> DataFrame:
    """Labelled objects of a Parquet table, or of ``;``-separated files with a header."""
    return read_delimited(spark, input_path) if delimited else spark.read.parquet(input_path)


def run_tree(spark: SparkSession, input_path: str, delimited: bool = False) -> TreeResult:
    """The default-tree job over labelled objects stored at ``input_path``."""
    return train_evaluate(input_objects(spark, input_path, delimited))


_TREES: dict[tuple[str, str], TreeResult] = {}


def default_tree(spark: SparkSession, tables_dir: str) -> TreeResult:
    """The default tree of a tables folder's sky objects, fitted once for each state of their files."""
    key = (spark.sparkContext.applicationId, storage.files_state(spark, table_path(tables_dir, "sky_objects")))
    with _STORES_LOCK:
        if key not in _TREES:
            _TREES[key] = train_evaluate(read_table(spark, tables_dir, "sky_objects"))
        return _TREES[key]


def tree_train_evaluate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """n_train, n_test and held-out AUC of the default tree."""
    r = default_tree(spark, tables_dir)
    return spark.createDataFrame([(r.n_train, r.n_test, float(r.auc))], "n_train bigint, n_test bigint, auc double")


def prediction_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five test predictions of the default tree, smallest obj_id first, with the true index."""
    r = default_tree(spark, tables_dir)
    return r.predictions.orderBy(KEY).limit(5).select(KEY, INDEXED_LABEL, "prediction")


# ------------------------------------------------------------------------------ model selection

@dataclass
class Selection:
    root: str
    report: DataFrame
    models: dict = field(default_factory=dict)
    preparation: PipelineModel | None = None


def _prepare(rows: DataFrame, prep: PipelineModel, seed: int, test_share: float) -> DataFrame:
    return prep.transform(rows).select(
        KEY, LABEL, INDEXED_LABEL, SCALED, keyed_test_flag(KEY, seed, test_share).alias("is_test")
    )


def prepared_rows(objects: DataFrame, prep: PipelineModel, seed: int, test_share: float) -> DataFrame:
    """Eligible objects with label index, scaled features and their side of the keyed split."""
    features = prep.stages[1].getInputCols()
    return _prepare(eligible(objects, features).select(KEY, LABEL, *features), prep, seed, test_share)


def select_models(
    spark: SparkSession,
    objects: DataFrame,
    output: str,
    overwrite: bool = False,
    seed: int = 12345,
    test_share: float = 0.2,
    families: tuple[str, ...] = ("dt", "rf"),
    depths: tuple[int, ...] = DEPTHS,
    bins: tuple[int, ...] = BINS,
    parallelism: int = 4,
    features: Sequence[str] | None = None,
) -> Selection:
    """Tune, save and report the tree and forest families; see the module docstring.

    ``features`` are all feature columns of ``objects`` by default.  A store that is to answer scoring
    requests takes the measures alone (``corvid.sources.tables.MEASURES``).
    """
    if storage.exists(spark, output) and not overwrite:
        raise FileExistsError(f"model store {output} exists; pass overwrite=True to replace it")
    storage.write_text(spark, f"{output}/{STATE}", "being written", overwrite=True)
    features = list(features or feature_names(objects.schema))
    # Fitting the label order and the scaler and the prepared rows all read these.
    rows = eligible(objects, features).select(KEY, LABEL, *features).persist(StorageLevel.MEMORY_AND_DISK)
    prep = preparation(features).fit(rows)
    save_model(prep, f"{output}/pipeline", overwrite)

    prepared = _prepare(rows, prep, seed, test_share).persist(StorageLevel.MEMORY_AND_DISK)
    train = prepared.where(~F.col("is_test"))
    test = prepared.where(F.col("is_test"))

    prepared.count()  # from here on only the prepared rows are read
    rows.unpersist()

    evaluator = auc_evaluator()

    def tune(family: str):
        est = estimator(family, seed)
        grid = ParamGridBuilder().addGrid(est.maxDepth, list(depths)).addGrid(est.maxBins, list(bins)).build()
        tvs = TrainValidationSplit(
            estimator=est, estimatorParamMaps=grid, evaluator=evaluator, trainRatio=0.8, seed=seed, parallelism=parallelism
        )
        tuned = tvs.fit(train)
        best = tuned.bestModel
        save_model(best, f"{output}/{family}", overwrite)
        auc = float(evaluator.evaluate(best.transform(test)))
        params = {p.name: v for p, v in best.extractParamMap().items()}
        write_json(spark, f"{output}/{family}/params.json", {**model_parameters(best), "AUC": auc}, overwrite)
        tuning = [
            {"max_depth": int(pm[est.maxDepth]), "max_bins": int(pm[est.maxBins]), "validation_auc": float(m)}
            for pm, m in zip(grid, tuned.validationMetrics)
        ]
        write_json(spark, f"{output}/{family}/tuning.json", tuning, overwrite)
        log.warning("model selection: %s depth=%s bins=%s test auc=%.4f", family, params["maxDepth"], params["maxBins"], auc)
        row = (family, int(params["maxDepth"]), int(params["maxBins"]), {k: _param_text(v) for k, v in params.items()}, auc)
        return row, best

    # The families are independent: their tuning jobs run side by side on the shared session.
    try:
        with ThreadPoolExecutor(max_workers=len(families)) as pool:
            results = list(pool.map(tune, families))
    finally:
        prepared.unpersist()
    report_rows = [row for row, _ in results]
    models = {family: best for family, (_, best) in zip(families, results)}

    report = spark.createDataFrame(
        report_rows, "model string, max_depth int, max_bins int, params map<string,string>, auc double"
    )
    write_report(report, f"{output}/report", overwrite)
    storage.write_text(spark, f"{output}/{STATE}", COMPLETE, overwrite=True)
    return Selection(output, spark.read.schema(report.schema).json(f"{output}/report"), models, prep)


def run_model_selection(
    spark: SparkSession, input_path: str, output: str, overwrite: bool = False, delimited: bool = False, for_requests: bool = False
) -> Selection:
    """The model-selection job over labelled objects stored at ``input_path``, saving
    the preparation, the best models, their parameters and the report under ``output``.

    With ``for_requests`` the models use the ten measures alone, so that they can answer requests."""
    features = MEASURES if for_requests else None
    return select_models(spark, input_objects(spark, input_path, delimited), output, overwrite=overwrite, features=features)


_STORES: dict[tuple, Selection] = {}


def model_store(spark: SparkSession, tables_dir: str) -> Selection:
    """The model store trained on a tables folder's sky objects, trained once for each state of their files."""
    return _store(spark, tables_dir, ("dt", "rf"), None)


def scoring_store(spark: SparkSession, tables_dir: str) -> Selection:
    """As :func:`model_store`, with one forest on the ten measures, which is all that requests carry."""
    return _store(spark, tables_dir, ("rf",), MEASURES)


def _store(spark: SparkSession, tables_dir: str, families: tuple[str, ...], features: Sequence[str] | None) -> Selection:
    key = (spark.sparkContext.applicationId, storage.files_state(spark, table_path(tables_dir, "sky_objects")), families)
    with _STORES_LOCK:
        if key not in _STORES:
            root, objects = fresh_dir(spark, "model-store"), read_table(spark, tables_dir, "sky_objects")
            _STORES[key] = select_models(spark, objects, root, families=families, features=features)
        return _STORES[key]


def model_selection_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report of the application's model store for these tables (trained on first use):
    model, max_depth, max_bins, params, auc."""
    selection = model_store(spark, tables_dir)
    return selection.report.select("model", "max_depth", "max_bins", "params", "auc")


def tuning_grid_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """model, max_depth, max_bins, validation_auc of every grid point tried by the selection."""
    root = model_store(spark, tables_dir).root
    rows = [
        (family, t["max_depth"], t["max_bins"], t["validation_auc"])
        for family in ("dt", "rf")
        for t in read_json(spark, f"{root}/{family}/tuning.json")
    ]
    return spark.createDataFrame(rows, "model string, max_depth int, max_bins int, validation_auc double")


def forest_feature_importances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """feature, importance of the tuned forest (impurity-based, averaged over trees)."""
    root = model_store(spark, tables_dir).root
    stored = load_model(spark, root, "rf")
    weights = stored.classifier.featureImportances.toArray()
    rows = [(name, float(w)) for name, w in zip(stored.features, weights)]
    return spark.createDataFrame(rows, "feature string, importance double")


def confusion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """model, label, predicted, n over the selection's test rows for each family.

    The test rows are prepared once and both saved classifiers score them in the same pass, each
    writing its own prediction column; the two columns are then counted side by side.
    """
    selection = model_store(spark, tables_dir)
    objects = read_table(spark, tables_dir, "sky_objects")
    tree = load_model(spark, selection.root, "dt")
    forest = load_model(spark, selection.root, "rf")
    test = prepared_rows(objects, tree.preparation, 12345, 0.2).where(F.col("is_test"))
    scored = test
    for family, stored in (("dt", tree), ("rf", forest)):
        model = stored.classifier.copy()
        model.setPredictionCol(f"{family}_prediction").setRawPredictionCol(f"{family}_raw")
        if hasattr(model, "setProbabilityCol"):
            model.setProbabilityCol(f"{family}_probability")
        scored = model.transform(scored)
    names = tree.labels
    pairs = scored.select(
        F.col(LABEL).alias("label"),
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(family).alias("model"), decode_label(f"{family}_prediction", names, lower=False).alias("predicted"))
                    for family in ("dt", "rf")
                ]
            )
        ).alias("p"),
    )
    return pairs.groupBy(F.col("p.model").alias("model"), "label", F.col("p.predicted").alias("predicted")).agg(
        F.count(F.lit(1)).alias("n")
    )


def model_store_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """obj_id, prediction, reloaded_prediction: the forest before saving and after loading.

    The in-memory preparation and forest are saved under a fresh folder and loaded back; both
    score every eligible row in one pass (no join), each writing its own output columns.
    """
    selection = model_store(spark, tables_dir)
    folder = fresh_dir(spark, "model-roundtrip")
    save_model(selection.preparation, f"{folder}/pipeline")
    save_model(selection.models["rf"], f"{folder}/rf")
    storage.write_text(spark, f"{folder}/{STATE}", COMPLETE)
    reloaded = load_model(spark, folder, "rf")
    objects = read_table(spark, tables_dir, "sky_objects")
    features = selection.preparation.stages[1].getInputCols()
    rows = eligible(objects, features).select(KEY, LABEL, *features)
    first = selection.models["rf"].transform(selection.preparation.transform(rows))
    first = first.select(KEY, LABEL, *features, "prediction")
    after = reloaded.classifier.copy()
    after.setPredictionCol("reloaded_prediction").setRawPredictionCol("reloaded_raw").setProbabilityCol("reloaded_probability")
    second = after.transform(reloaded.preparation.transform(first))
    return second.select(KEY, "prediction", "reloaded_prediction")
