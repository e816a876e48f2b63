"""Training objects whose label is probably wrong.

A model that has seen a wrong label may repeat it, so every object is judged by a forest that has not seen
it: the objects are dealt over folds by their key, and each fold is classified by a forest, and a
preparation, fitted on the others.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.operators.features import INDEXED_LABEL, KEY, LABEL, SCALED, decode_label, eligible, feature_names, keyed_share, preparation
from corvid.session import fresh_dir
from corvid.sources.tables import read_table

FOLDS = 5


def label_opinions(objects: DataFrame, folder: str, folds: int = FOLDS, seed: int = 12345) -> DataFrame:
    """``obj_id``, ``fold``, ``label``, ``predicted``, ``p_label`` and ``suspect`` of each eligible object.

    Objects that repeat a key are copies and count once.  ``p_label`` is the probability of the object's
    own label, and ``suspect`` marks objects that get another one.  The opinions are written to
    ``folder``, which must not exist: ``suspect=true`` there is the table to review.
    """
    spark, features = objects.sparkSession, feature_names(objects.schema)
    prepared = fresh_dir(spark, "folds")
    fold = F.least(F.floor(folds * keyed_share(KEY, seed)), F.lit(folds - 1)).cast("int")
    eligible(objects, features).select(KEY, LABEL, *features).dropDuplicates([KEY]).withColumn("fold", fold).write.parquet(prepared)
    rows = spark.read.parquet(prepared)

    def judged(k: int) -> DataFrame:
        forest = RandomForestClassifier(labelCol=INDEXED_LABEL, featuresCol=SCALED, numTrees=20, maxDepth=10, maxBins=30, seed=seed)
        model = Pipeline(stages=[*preparation(features).getStages(), forest]).fit(rows.where(F.col("fold") != k))
        scored = model.transform(rows.where(F.col("fold") == k))
        own = F.element_at(vector_to_array("probability"), F.col(INDEXED_LABEL).cast("int") + 1)
        predicted = decode_label("prediction", model.stages[0].labels, lower=False)
        return scored.select(KEY, "fold", F.col(LABEL).alias("label"), predicted.alias("predicted"), own.alias("p_label"))

    # The forests are independent and small, so their jobs run side by side.
    with ThreadPoolExecutor(max_workers=folds) as pool:
        parts = list(pool.map(judged, [row.fold for row in rows.select("fold").distinct().collect()]))
    found = parts[0] if parts else spark.createDataFrame([], f"{KEY} long, fold int, label string, predicted string, p_label double")
    for part in parts[1:]:
        found = found.union(part)
    found.withColumn("suspect", F.col("predicted") != F.col("label")).write.partitionBy("suspect").parquet(folder)
    schema = f"{KEY} long, fold int, label string, predicted string, p_label double, suspect boolean"
    return spark.read.schema(schema).parquet(folder)


def suspected_label_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What forests that did not see them say about the labels of all sky objects."""
    return label_opinions(read_table(spark, tables_dir, "sky_objects"), fresh_dir(spark, "label-review"))
