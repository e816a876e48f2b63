"""Star scores of a forest turned into probabilities that hold.

A forest's share of votes is a good ranking but not a probability.  A never-falling function from score
to truth, fitted on objects that the forest has not seen, corrects it and keeps the order.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.operators.features import INDEXED_LABEL, KEY, LABEL, SCALED, eligible, keyed_share, preparation
from corvid.session import fresh_dir
from corvid.sources.models import save_model
from corvid.sources.tables import MEASURES, read_table

POSITIVE = "STAR"


def star_probabilities(objects: DataFrame, model: PipelineModel) -> DataFrame:
    """``objects`` with ``score``, the forest's probability of a star, and ``p_star``, the calibrated one.

    ``model`` is what :func:`calibrate` saved; objects need the ten measures and no label.
    """
    place = model.stages[-1].getFeatureIndex()
    scored = model.transform(objects).withColumn("score", vector_to_array("probability")[place])
    return scored.select(*objects.columns, "score", "p_star")


def calibrate(objects: DataFrame, folder: str, seed: int = 12345) -> DataFrame:
    """``obj_id``, ``part``, ``label``, ``score``, ``p_star`` of the objects that did not train the forest.

    Of the eligible objects 60 % train the forest, 20 % (part ``calibration``) fit the correction and the
    rest (``test``) show whether it holds.  The side of an object follows from its key, and objects
    that repeat a key are copies.  Preparation, forest and correction are saved as one model in ``folder``,
    which must not exist.
    """
    spark, path = objects.sparkSession, fresh_dir(objects.sparkSession, "calibration-parts")
    share = keyed_share(KEY, seed)
    part = F.when(share < 0.6, "training").when(share < 0.8, "calibration").otherwise("test")
    rows = eligible(objects, ["run", "camcol", *MEASURES]).select(KEY, LABEL, *MEASURES).dropDuplicates([KEY])
    rows.withColumn("part", part).write.partitionBy("part").parquet(path)
    rows = spark.read.parquet(path)

    forest = RandomForestClassifier(labelCol=INDEXED_LABEL, featuresCol=SCALED, numTrees=20, maxDepth=10, maxBins=30, seed=seed)
    fitted = Pipeline(stages=[*preparation(MEASURES).getStages(), forest]).fit(rows.where("part = 'training'"))
    # Without the label column the model's label index is passed over, so unseen labels do no harm.
    unseen = rows.where("part != 'training'").withColumnRenamed(LABEL, "label")
    truth = fitted.transform(unseen.where("part = 'calibration'")).select("probability", (F.col("label") == POSITIVE).cast("double").alias("truth"))
    place = fitted.stages[0].labels.index(POSITIVE)
    correction = IsotonicRegression(featuresCol="probability", featureIndex=place, labelCol="truth", predictionCol="p_star").fit(truth)
    save_model(PipelineModel([*fitted.stages, correction]), folder)
    return star_probabilities(unseen, PipelineModel.load(folder)).select(KEY, "part", "label", "score", "p_star")


def calibrated_star_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores and calibrated probabilities of the sky objects that did not train the forest."""
    return calibrate(read_table(spark, tables_dir, "sky_objects"), fresh_dir(spark, "calibrated-forest"))
