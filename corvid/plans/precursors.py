"""The latest incident in a call's district up to the time of the call.

Incidents and calls are sorted together and dealt over ranges of district and time, so a district
with a large part of all rows is shared by several tasks.  Within a range a running maximum finds the
latest incident; what came before the range is carried in by one row per district and range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corvid.functions.timeparse import parse_text_instant
from corvid.plans.hourly import INCIDENT_TIME_SQL
from corvid.session import shared_dir
from corvid.sources.tables import read_table

_FOUND = ("doc_id", "event_time", "offense")


def latest_incident_per_call(calls: DataFrame, incidents: DataFrame, ranges: int | None = None) -> DataFrame:
    """``call_id``, ``cdatetime`` and the incident's ``doc_id``, ``event_time`` and ``offense``; one row per call.

    Rows that repeat an id are copies.  An incident at the very time of the call counts; of several at
    the latest time the largest ``doc_id`` is taken.  Calls without a district, a time or an
    earlier incident get nulls.  ``ranges`` is the number of ranges, by default the session's shuffle
    partitions; it never changes the result.
    """
    shared_dir(calls.sparkSession)
    calls = calls.select("call_id", "cdatetime", "district").dropDuplicates(["call_id"])
    timed = incidents.select("district", parse_text_instant("cdatetime").alias("time"), "doc_id", "offense").where("time is not null and district is not null")
    # One incident is enough for each district and time; this takes out copies too.
    incident = F.max(F.struct(F.col("time").alias("event_time"), "doc_id", "offense")).alias("incident")
    latest = timed.groupBy("district", "time").agg(incident)
    placeable = F.col("district").isNotNull() & F.col("cdatetime").isNotNull()
    asked = calls.where(placeable).select("district", F.col("cdatetime").alias("time"), "call_id")
    both = latest.unionByName(asked, allowMissingColumns=True)
    order = ("district", "time")
    ranged = both.repartitionByRange(ranges, *order) if ranges else both.repartitionByRange(*order)
    # Both uses below must see the same ranges.
    ranged = ranged.withColumn("range", F.spark_partition_id()).checkpoint()

    before = Window.partitionBy("district").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranged.groupBy("district", "range").agg(F.max("incident").alias("last")).select("district", "range", F.max("last").over(before).alias("carried"))
    upto = Window.partitionBy("district", "range").orderBy("time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    running = ranged.withColumn("own", F.max("incident").over(upto)).where("call_id is not null")
    found = running.join(carried, ["district", "range"]).select("call_id", F.col("time").alias("cdatetime"), F.coalesce("own", "carried").alias("incident"))
    unplaced = calls.where(~placeable).select("call_id", "cdatetime")
    return found.select("call_id", "cdatetime", *[f"incident.{c}" for c in _FOUND]).unionByName(unplaced, allowMissingColumns=True)


def last_incident_before_call(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every dispatch call with the latest incident in its district."""
    return latest_incident_per_call(read_table(spark, tables_dir, "dispatch_calls"), read_table(spark, tables_dir, "incident_docs"))


# The same result in DuckDB SQL over the tables registered as views, used by the tests.

LATEST_INCIDENT_SQL = f"""
WITH timed AS (SELECT district, {INCIDENT_TIME_SQL} AS event_time, doc_id, offense FROM incident_docs),
latest AS (SELECT district, event_time, max(doc_id) AS doc_id, arg_max(offense, doc_id) AS offense FROM timed
           WHERE event_time IS NOT NULL AND district IS NOT NULL GROUP BY ALL),
calls AS (SELECT DISTINCT call_id, timezone('UTC', cdatetime) AS cdatetime, district FROM dispatch_calls)
SELECT call_id, cdatetime, doc_id, event_time, offense
FROM calls ASOF LEFT JOIN latest ON calls.district = latest.district AND calls.cdatetime >= latest.event_time"""
