"""Forecasts of each district's dispatch calls per clock hour, for staffing.

A week has 168 hours, and the plain forecast for one of them is the mean of the same hour in the weeks
before.  For districts with few calls that mean is mostly chance, so it is drawn towards what the
district's hour of day and day of week suggest together.  How far follows from the data: the more the hours of a
week differ beyond what chance explains, the more each hour's own mean counts.

Once calls are counted per district and hour, all work is on at most 168 rows for a district.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corvid.functions.timeparse import MICROS_PER_HOUR
from corvid.operators.aggregate import count_by
from corvid.session import fresh_dir
from corvid.sources.tables import read_table

WEEK = 168
#: Hours at the end of the calls on which the forecast is judged: four weeks.
TEST_HOURS = 4 * WEEK


def hourly_calls(calls: DataFrame) -> DataFrame:
    """``district``, ``hour`` (whole hours since 1970 UTC), ``N``; calls without a time are left out, copies count once."""
    hour = F.floor(F.unix_micros("cdatetime") / MICROS_PER_HOUR).alias("hour")
    timed = calls.where("cdatetime is not null").select("call_id", "district", hour)
    return count_by(timed.dropDuplicates(["call_id"]), "district", "hour")


def weekly_rates(counts: DataFrame, first: int, end: int) -> DataFrame:
    """``district``, ``slot`` and the calls to expect, ``forecast``, in each hour of a week.

    They come from the hours from ``first`` up to but not including ``end``; districts without a call in them
    are left out.  ``slot`` is the hour since 1970 modulo 168, and may be missing from a past shorter than a week.
    """
    slot = F.pmod("hour", F.lit(WEEK))
    past = counts.where((F.col("hour") >= first) & (F.col("hour") < end)).groupBy("district", slot.alias("slot")).agg(F.sum("N").alias("n"))
    filled = past.groupBy("district").agg(F.map_from_entries(F.collect_list(F.struct("slot", "n"))).alias("found"))
    week = filled.select("district", "found", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(WEEK - 1).cast("long"))).alias("slot"))
    weeks = F.floor((F.lit(end - 1) - F.col("slot")) / WEEK) - F.floor((F.lit(first - 1) - F.col("slot")) / WEEK)
    week = week.select("district", "slot", F.coalesce(F.try_element_at("found", "slot"), F.lit(0)).alias("n"), weeks.alias("weeks"))

    def mean(*group) -> Column:
        same = Window.partitionBy("district", *group)
        return F.coalesce(F.try_divide(F.sum("n").over(same), F.sum("weeks").over(same)), F.lit(0.0))

    day, hour_of_day, district = F.floor(F.col("slot") / 24), F.col("slot") % 24, Window.partitionBy("district")
    week = week.select("*", (mean(day) * mean(hour_of_day) / mean()).alias("expected"))
    # Squared differences beyond those of a Poisson count are real differences between hours.
    own = F.try_divide("n", "weeks")
    chance = F.sum(F.try_divide("expected", "weeks")).over(district)
    real = F.sum((own - F.col("expected")) ** 2).over(district) - chance
    week = week.select("*", own.alias("own"), F.greatest(F.lit(0.0), real).alias("real"), F.sum("expected").over(district).alias("total"))
    weight = F.try_divide(F.col("weeks") * F.col("real"), F.col("weeks") * F.col("real") + F.col("total"))
    return week.select("district", "slot", (F.col("expected") + weight * (F.coalesce("own", "expected") - F.col("expected"))).alias("forecast"))


def forecast_hours(counts: DataFrame, first: int, end: int, hours: int) -> DataFrame:
    """``district``, ``hour``, ``forecast`` for the ``hours`` from ``end`` on, made from the hours before it."""
    next_hour = F.lit(end) + F.pmod(F.col("slot") - F.lit(end), F.lit(WEEK))
    last = F.lit(end + hours - 1)
    each = F.when(next_hour <= last, F.sequence(next_hour, last, F.lit(WEEK).cast("long")))
    return weekly_rates(counts, first, end).select("district", F.explode(each).alias("hour"), "forecast")


def _hour_start() -> Column:
    return F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start")


def judged_forecast(calls: DataFrame, coming: str, test_hours: int = TEST_HOURS) -> DataFrame:
    """``district``, ``hour_start``, ``N``, ``forecast`` over the last ``test_hours``, forecast from the hours before.

    The calls to expect in the seven days after the latest hour, made from all hours, are written to ``coming``,
    which must not exist: ``district``, ``hour_start``, ``forecast``.  Calls without a district form one of their own.
    """
    spark, folder = calls.sparkSession, fresh_dir(calls.sparkSession, "hourly-calls")
    hourly_calls(calls).write.parquet(folder)
    counts = spark.read.schema("district string, hour long, N long").parquet(folder)
    first, latest = counts.agg(F.min("hour"), F.max("hour")).first()
    if first is None:
        first = latest = 0
    forecast_hours(counts, first, latest + 1, WEEK).select("district", _hour_start(), "forecast").write.parquet(coming)
    start = latest + 1 - test_hours
    expected = forecast_hours(counts, first, start, test_hours)
    # Grouping, unlike a join, keeps the calls without a district together.
    both = expected.unionByName(counts.where(F.col("hour") >= start), allowMissingColumns=True)
    rows = both.groupBy("district", "hour").agg(F.coalesce(F.sum("N"), F.lit(0)).alias("N"), F.max("forecast").alias("forecast"))
    return rows.where("forecast is not null").select("district", _hour_start(), "N", "forecast")


def forecast_calls(spark: SparkSession, tables_dir: str, coming: str | None = None) -> DataFrame:
    """The forecast of the last four weeks of dispatch calls beside what came."""
    return judged_forecast(read_table(spark, tables_dir, "dispatch_calls"), coming or fresh_dir(spark, "coming-calls"))
