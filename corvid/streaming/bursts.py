"""Bursts of dispatch calls: a district's calls until it falls quiet.

Calls of one quiet gap's length of clock time always belong together.  The stream therefore only counts
calls per district and slot of that length, which a busy district does not slow down and which takes late calls
in any order.  Reading joins neighbouring slots whose calls lie less than the gap apart, so a
late call extends a burst or joins two as soon as its slot is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from corvid.session import fresh_dir
from corvid.sources.tables import DISPATCH_CALLS, stream_path
from corvid.streaming.jobs import _run, _source, _start
from corvid.streaming.sinks import change_log_writer, committed_batches, read_change_log

GAP_MINUTES = 30


def slot_counts(calls: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """``district``, ``slot`` and ``calls`` (``N``, ``first_call``, ``last_call``) of calls with a time.

    Rows that repeat a ``call_id`` are copies.  Works on a table and on a stream.
    """
    slot = F.floor(F.unix_micros("cdatetime") / F.lit(gap_minutes * 60_000_000)).cast("long")
    timed = calls.where("cdatetime is not null").select("call_id", "district", "cdatetime").dropDuplicates(["call_id"])
    counted = timed.groupBy("district", slot.alias("slot")).agg(F.count("*").alias("N"), F.min("cdatetime").alias("first_call"), F.max("cdatetime").alias("last_call"))
    return counted.select("district", "slot", F.struct("N", "first_call", "last_call").alias("calls"))


def joined_slots(slots: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """``district``, ``first_call``, ``last_call``, ``N`` of each burst.

    A district has as many slots as the calendar, however many calls it has.
    """
    in_time = Window.partitionBy("district").orderBy("slot")
    quiet = F.unix_micros("first_call") - F.unix_micros(F.lag("last_call").over(in_time)) >= gap_minutes * 60_000_000
    begun = slots.select("district", "slot", "calls.*").withColumn("begins", F.coalesce(quiet, F.lit(True)).cast("long"))
    bursts = begun.withColumn("burst", F.sum("begins").over(in_time)).groupBy("district", "burst")
    return bursts.agg(F.min("first_call").alias("first_call"), F.max("last_call").alias("last_call"), F.sum("N").alias("N")).drop("burst")


def start_call_bursts(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    sink: str,
    trigger: dict | None = None,
    max_files: int | None = None,
    snapshot_every: int | None = 10,
) -> StreamingQuery:
    """Follow dispatch calls; each batch logs the slots it changed.

    The checkpoint remembers every ``call_id``, since a copy may come at any time.
    """
    counts = slot_counts(_source(spark, source, DISPATCH_CALLS, max_files))
    # A slot's number of calls only grows, so its largest entry is its latest.
    writer = counts.writeStream.outputMode("update").foreachBatch(change_log_writer(sink, ["district", "slot"], "calls", snapshot_every))
    return _start(writer, checkpoint, trigger)


def read_call_bursts(spark: SparkSession, sink: str) -> DataFrame:
    """The bursts of all calls that have arrived."""
    if not committed_batches(spark, sink):
        return spark.createDataFrame([], "district string, first_call timestamp, last_call timestamp, N long")
    return joined_slots(read_change_log(spark, sink, ["district", "slot"], "calls"))


def call_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bursts of the dispatch calls, followed as a stream."""
    base = fresh_dir(spark, "call-bursts")
    _run(start_call_bursts(spark, stream_path(tables_dir, "dispatch_calls"), f"{base}/checkpoint", f"{base}/sink"))
    return read_call_bursts(spark, f"{base}/sink")


# The same result in DuckDB SQL over the table registered as a view, used by the tests.

CALL_BURSTS_SQL = """
WITH calls AS (SELECT DISTINCT call_id, district, timezone('UTC', cdatetime) AS t FROM dispatch_calls WHERE cdatetime IS NOT NULL),
begun AS (SELECT *, coalesce(t - lag(t) OVER (PARTITION BY district ORDER BY t, call_id) >= INTERVAL 30 MINUTE, true) AS begins FROM calls),
numbered AS (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY district ORDER BY t, call_id) AS burst FROM begun)
SELECT district, min(t) AS first_call, max(t) AS last_call, count(*) AS N FROM numbered GROUP BY district, burst"""
