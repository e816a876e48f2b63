"""Area under the ROC curve, exact and as the ML evaluator computes it.

``exact_auc`` is the Mann-Whitney statistic: the probability that a random positive row scores
higher than a random negative row, ties counting one half.  It needs, for every distinct score,
the number of negatives scoring lower: a prefix sum over the sorted scores.  To keep that prefix
sum distributed, rows are first collapsed to one per distinct score, which also takes the weight
off a score that a third of all rows have.  The distinct scores are dealt over sorted ranges,
prefix sums run inside each (column, range), and a small table of per-range offsets is broadcast
back.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corvid.session import shared_dir


def exact_auc(df: DataFrame, scores: Sequence[str], positive: Column, ranges: int | None = None) -> DataFrame:
    """feature, auc: exact AUC of each score column against the boolean ``positive``.

    Rows must have no null or NaN score.  ``ranges`` is the number of ranges that the distinct
    scores are dealt over, by default the session's shuffle partitions; it never changes the result.
    """
    # Adding 0.0 turns -0.0 into 0.0, which is the same score.
    each = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), (F.col(c).cast("double") + F.lit(0.0)).alias("score")) for c in scores]))
    long = df.select(F.when(positive, 1).otherwise(0).alias("_pos"), each.alias("s")).select("_pos", "s.feature", "s.score")
    per_score = long.groupBy("feature", "score").agg(
        F.sum("_pos").cast("double").alias("pos"), F.sum(1 - F.col("_pos")).cast("double").alias("neg")
    )
    order = ("feature", "score")
    ranged = per_score.repartitionByRange(ranges, *order) if ranges else per_score.repartitionByRange(*order)
    # The offsets and the sums within ranges both read this; the checkpoint also fixes the ranges.
    shared_dir(df.sparkSession)
    ranged = ranged.withColumn("rng", F.spark_partition_id()).checkpoint()
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    range_neg = ranged.groupBy("feature", "rng").agg(F.sum("neg").alias("range_neg"))
    offset = F.coalesce(F.sum("range_neg").over(before.partitionBy("feature").orderBy("rng")), F.lit(0.0))
    below = F.coalesce(F.sum("neg").over(before.partitionBy("feature", "rng").orderBy("score")), F.lit(0.0))
    # One row per feature and range.
    offsets = F.broadcast(range_neg.select("feature", "rng", offset.alias("offset")))
    contrib = ranged.withColumn("below", below).join(offsets, ["feature", "rng"])
    wins = F.sum(F.col("pos") * (F.col("offset") + F.col("below") + F.lit(0.5) * F.col("neg")))
    return contrib.groupBy("feature").agg((wins / (F.sum("pos") * F.sum("neg"))).alias("auc"))


def evaluator_auc(df: DataFrame, score: str, label: str, bins: int = 1000) -> float:
    """AUC as ``BinaryClassificationEvaluator`` computes it; ``bins=0`` disables thinning."""
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=score, labelCol=label, metricName="areaUnderROC", numBins=bins
    )
    return float(evaluator.evaluate(df))


def binned_auc(df: DataFrame, scores: Sequence[str], positive: Column, bins: int = 1000) -> DataFrame:
    """feature, auc: the evaluator's AUC of each score column, the ROC curve thinned to ~bins points.

    The label and scores are persisted once and the per-column evaluations, each a distributed
    sort of its own, run side by side.
    """
    base = df.select(
        F.when(positive, 1.0).otherwise(0.0).alias("_label"), *[F.col(c).cast("double").alias(c) for c in scores]
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        with ThreadPoolExecutor(max_workers=min(8, len(scores))) as pool:
            aucs = list(pool.map(lambda c: evaluator_auc(base, c, "_label", bins), scores))
    finally:
        base.unpersist()
    return df.sparkSession.createDataFrame(list(zip(scores, aucs)), "feature string, auc double")
