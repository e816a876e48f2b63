"""Quartiles of the measures in scoring requests for any span of months, from small stored summaries.

Each load of requests leaves one quantile sketch (KLL) per month and measure.  Sketches merge, so a span is
answered from those of its months, and a new month or late requests only add sketches.  See
:mod:`corvid.sources.loads` for how a load comes to count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.functions.timeparse import date_utc
from corvid.plans.scoring import parse_requests
from corvid.session import fresh_dir
from corvid.sources.loads import finish_load, finished_attempts, is_loaded, new_attempt
from corvid.sources.tables import MEASURES, read_table

#: Size of a sketch.  At 1000 its ranks are off by less than 0.4 % of the values, far within 1 %.
SKETCH_SIZE = 1000
QUARTILES = (0.25, 0.5, 0.75)


def add_measure_summaries(spark: SparkSession, requests: DataFrame, folder: str, load: str) -> bool:
    """Add the summaries of one load of requests to ``folder``; False if that load was added before.

    Only valid requests count, repeated ones each time.
    """
    if is_loaded(spark, folder, load):
        return False
    attempt = new_attempt(load)
    valid = parse_requests(requests.select("received_at", "body")).where("valid")
    sketches = [F.kll_sketch_agg_float(F.col(m).cast("float"), SKETCH_SIZE).alias(m) for m in MEASURES]
    months = valid.groupBy(F.trunc(date_utc("received_at"), "month").alias("month")).agg(*sketches)
    rows = F.array(*[F.struct(F.lit(m).alias("feature"), F.col(m).alias("sketch")) for m in MEASURES])
    months.select("month", F.inline(rows)).write.parquet(f"{folder}/{attempt}")
    finish_load(spark, folder, load, attempt)
    return True


def measure_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """``from_month``, ``to_month``, ``feature``, ``q``, ``n``, ``value`` of every span, from the summaries alone.

    A span begins and ends with a month that has valid requests.
    """
    attempts = finished_attempts(spark, folder)
    if not attempts:
        return spark.createDataFrame([], "from_month date, to_month date, feature string, q double, n long, value float")
    stored = spark.read.parquet(*[f"{folder}/{name}" for name in attempts])
    merged = F.kll_merge_agg_float("sketch", SKETCH_SIZE).alias("sketch")
    monthly = stored.groupBy("month", "feature").agg(merged)
    # As many as the calendar has months; each summary goes to the spans around its month.
    months = F.array(*[F.lit(row.month) for row in stored.select("month").distinct().orderBy("month").collect()]).cast("array<date>")
    begun = monthly.select("*", F.explode(F.filter(months, lambda m: m <= F.col("month"))).alias("from_month"))
    spans = begun.select("*", F.explode(F.filter(months, lambda m: m >= F.col("month"))).alias("to_month"))
    whole = spans.groupBy("from_month", "to_month", "feature").agg(merged)
    answers = F.array(*[F.struct(F.lit(q).alias("q"), F.kll_sketch_get_n_float("sketch").alias("n"), F.kll_sketch_get_quantile_float("sketch", F.lit(q)).alias("value")) for q in QUARTILES])
    return whole.select("from_month", "to_month", "feature", F.inline(answers))


def request_measure_quartiles(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Quartiles of every span of months after summarising all scoring requests in ``folder``."""
    folder = folder or fresh_dir(spark, "measure-summaries")
    add_measure_summaries(spark, read_table(spark, tables_dir, "scoring_requests"), folder, "all")
    return measure_quartiles(spark, folder)
