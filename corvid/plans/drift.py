"""How far the measures in scoring requests have moved from the training objects, month by month.

Drift is the largest gap between two cumulative distributions.  That gap is reached at a value of the
requests, or just before one, so only there are both distributions compared.  Equal values are
counted first.  The distinct values are dealt over sorted ranges, counts are summed up within each range,
and one row per range carries the sums before it, so no task sorts a whole month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corvid.functions.timeparse import date_utc
from corvid.operators.features import eligible
from corvid.plans.scoring import parse_requests
from corvid.session import shared_dir
from corvid.sources.tables import MEASURES, read_table


def _values(rows: DataFrame, month) -> DataFrame:
    """``month``, ``feature``, ``value``, ``n``: each distinct 32-bit value with its rows; -0.0 is 0.0."""
    measures = F.array(*[F.struct(F.lit(m).alias("feature"), (F.col(m).cast("float") + F.lit(0.0).cast("float")).alias("value")) for m in MEASURES])
    each = rows.select(month.alias("month"), F.explode(measures).alias("m"))
    return each.groupBy("month", "m.feature", "m.value").agg(F.count("*").alias("n"))


def request_drift(objects: DataFrame, requests: DataFrame, ranges: int | None = None) -> DataFrame:
    """``month``, ``feature``, ``n_requests``, ``drift`` of valid requests against eligible objects.

    Repeated rows count each time.  ``ranges`` is the number of ranges of values, by default the
    session's shuffle partitions; it never changes the result.  Without training rows drift is null.
    """
    trained = _values(eligible(objects, ["run", "camcol", *MEASURES]), F.lit(None).cast("date"))
    asked = _values(parse_requests(requests.select("received_at", "body")).where("valid"), F.trunc(date_utc("received_at"), "month"))
    order = ("feature", "value")
    both = trained.union(asked)
    ranged = both.repartitionByRange(ranges, *order) if ranges else both.repartitionByRange(*order)
    # All sums below read this; the checkpoint also fixes the ranges.
    shared_dir(objects.sparkSession)
    ranged = ranged.withColumn("range", F.spark_partition_id()).checkpoint()
    totals = ranged.groupBy("feature", "month", "range").agg(F.sum("n").alias("n"))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    own = totals.where("month is not null").select("feature", "month", "range", F.coalesce(F.sum("n").over(earlier.partitionBy("feature", "month").orderBy("range")), F.lit(0)).alias("own_before"))
    # Months have requests in ranges without training values too, so these are summed over all ranges.
    per_range = totals.groupBy("feature", "range").agg(F.sum(F.when(F.col("month").isNull(), F.col("n")).otherwise(0)).alias("n"))
    other = per_range.select("feature", "range", F.coalesce(F.sum("n").over(earlier.partitionBy("feature").orderBy("range")), F.lit(0)).alias("trained_before"))
    trained_n = F.when(F.col("month").isNull(), F.col("n")).otherwise(0)
    upto = Window.partitionBy("feature", "range").orderBy("value").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    counted = ranged.select("*", F.sum(trained_n).over(upto).alias("trained_upto"), F.sum(trained_n).over(Window.partitionBy("feature", "range", "value")).alias("trained_here"))
    counted = counted.where("month is not null").withColumn("own_upto", F.sum("n").over(Window.partitionBy("feature", "range", "month").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    sizes = totals.where("month is not null").groupBy("feature", "month").agg(F.sum("n").alias("n_requests"))
    trained_total = totals.where("month is null").groupBy("feature").agg(F.sum("n").alias("trained_total"))
    placed = counted.join(own, ["feature", "month", "range"]).join(other, ["feature", "range"]).join(sizes, ["feature", "month"]).join(trained_total, "feature", "left")
    trained_upto, own_upto = F.col("trained_before") + F.col("trained_upto"), F.col("own_before") + F.col("own_upto")
    at = F.abs(trained_upto / F.col("trained_total") - own_upto / F.col("n_requests"))
    just_before = F.abs((trained_upto - F.col("trained_here")) / F.col("trained_total") - (own_upto - F.col("n")) / F.col("n_requests"))
    return placed.groupBy("month", "feature", "n_requests").agg(F.max(F.greatest(at, just_before)).alias("drift"))


def request_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drift of the scoring requests of each month from the labelled sky objects."""
    return request_drift(read_table(spark, tables_dir, "sky_objects"), read_table(spark, tables_dir, "scoring_requests"))
