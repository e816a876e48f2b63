"""Streaming jobs: hour histogram, calls per clock hour, word counts, top words, scoring.

Each ``start_*`` function starts a query over files arriving at ``source`` (a folder or glob of
Parquet files) with the given checkpoint and sink and returns the running query; ``trigger``
defaults to processing everything available and stopping.  ``read_*`` functions return the
sink's current result as a batch frame.  The ``(spark, tables_dir)`` functions run a query over
a table from scratch and return its final result.

No query has a watermark: late rows still count and nothing is dropped.  The aggregation state
is bounded by the number of keys (25 hours, the calendar hours of the data's time span, the
vocabulary), not by the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from corvid.functions.timeparse import hour_start_utc, hour_utc
from corvid.functions.tokens import whitespace_tokens
from corvid.operators.aggregate import ranked_top_k
from corvid.session import fresh_dir
from corvid.sources.models import load_model
from corvid.sources.tables import DISPATCH_CALLS, SCORING_REQUESTS, TEXT_LINES, stream_path
from corvid.streaming.sinks import (
    batch_folder,
    change_log_writer,
    committed_batches,
    latest_version,
    read_change_log,
    versioned_writer,
    write_batch,
)

AVAILABLE_NOW = {"availableNow": True}


def _source(spark: SparkSession, source: str, schema, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def _start(writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW)).start()


# ------------------------------------------------------------------------------ hour histogram

def start_hourly_counts(
    spark: SparkSession, source: str, checkpoint: str, sink: str, trigger: dict | None = None, max_files: int | None = None
) -> StreamingQuery:
    """Hour-of-day histogram of dispatch calls; the full histogram is published after each batch."""
    calls = _source(spark, source, DISPATCH_CALLS, max_files)
    counts = calls.select(hour_utc("cdatetime").alias("hour")).groupBy("hour").agg(F.count(F.lit(1)).alias("N"))
    writer = counts.writeStream.outputMode("complete").foreachBatch(versioned_writer(sink))
    return _start(writer, checkpoint, trigger)


def read_hourly_counts(spark: SparkSession, sink: str) -> DataFrame:
    """The latest published hour histogram, busiest first."""
    current = latest_version(spark, sink, "hour int, N bigint")
    return current.orderBy(F.col("N").desc(), F.col("hour").asc_nulls_first())


# ----------------------------------------------------------------------- calls per clock hour

def start_calls_per_clock_hour(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    sink: str,
    trigger: dict | None = None,
    max_files: int | None = None,
    snapshot_every: int | None = 10,
) -> StreamingQuery:
    """Calls per UTC calendar hour; each batch logs the hours it changed with their new counts."""
    calls = _source(spark, source, DISPATCH_CALLS, max_files).where(F.col("cdatetime").isNotNull())
    counts = calls.select(hour_start_utc("cdatetime").alias("window_start")).groupBy("window_start").agg(
        F.count(F.lit(1)).alias("N")
    )
    writer = counts.writeStream.outputMode("update").foreachBatch(
        change_log_writer(sink, ["window_start"], "N", snapshot_every)
    )
    return _start(writer, checkpoint, trigger)


def read_calls_per_clock_hour(spark: SparkSession, sink: str) -> DataFrame:
    """Current calls per UTC clock hour from the change log."""
    if not committed_batches(spark, sink):
        return spark.createDataFrame([], "window_start timestamp, N bigint")
    return read_change_log(spark, sink, ["window_start"], "N")


# --------------------------------------------------------------------------------- word counts

def _word_counts_stream(spark: SparkSession, source: str, max_files: int | None) -> DataFrame:
    lines = _source(spark, source, TEXT_LINES, max_files)
    words = lines.select(F.explode(whitespace_tokens(F.col("value"))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def start_word_counts(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    sink: str,
    trigger: dict | None = None,
    max_files: int | None = None,
    snapshot_every: int | None = 10,
) -> StreamingQuery:
    """Whitespace word counts; each batch logs the words it changed with their new counts."""
    counts = _word_counts_stream(spark, source, max_files)
    writer = counts.writeStream.outputMode("update").foreachBatch(change_log_writer(sink, ["word"], "count", snapshot_every))
    return _start(writer, checkpoint, trigger)


def read_word_counts(spark: SparkSession, sink: str) -> DataFrame:
    """Current word counts from the change log."""
    if not committed_batches(spark, sink):
        return spark.createDataFrame([], "word string, count bigint")
    return read_change_log(spark, sink, ["word"], "count")


def _top_words_writer(sink: str, k: int):
    """foreachBatch function keeping the published top-k list current from a batch's updated words.

    Counts never decrease, so a word outside the previous top k that was not updated stays
    behind every word of the previous list: the new top k is the top k of the previous list and
    the updated words together.  Each batch therefore reads at most k + (updated words) rows.
    """

    def handle(updated: DataFrame, batch_id: int) -> None:
        spark = updated.sparkSession
        candidates = updated.select("word", "count")
        earlier = [i for i in committed_batches(spark, sink) if i < batch_id]
        if earlier:
            previous = spark.read.parquet(batch_folder(sink, earlier[-1])).select("word", "count")
            candidates = candidates.unionByName(previous)
        merged = candidates.groupBy("word").agg(F.max("count").alias("count"))
        top = ranked_top_k(merged, k, [F.col("count").desc(), F.col("word").asc()])
        write_batch(top.select(F.col("rank").cast("int"), "word", "count"), sink, batch_id)

    return handle


def start_top_words(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    sink: str,
    k: int = 50,
    trigger: dict | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    """The current k most frequent whitespace words, republished after every batch."""
    counts = _word_counts_stream(spark, source, max_files)
    writer = counts.writeStream.outputMode("update").foreachBatch(_top_words_writer(sink, k))
    return _start(writer, checkpoint, trigger)


def read_top_words(spark: SparkSession, sink: str) -> DataFrame:
    """The latest published top-words list."""
    return latest_version(spark, sink, "rank int, word string, count bigint").orderBy("rank")


# -------------------------------------------------------------------------------------- scoring

def start_scoring(
    spark: SparkSession,
    source: str,
    model_root: str,
    checkpoint: str,
    sink: str,
    family: str = "rf",
    trigger: dict | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    """Answers every arriving request with the saved model, appending to a Parquet sink table.

    The file sink commits each batch's files in its own log, so a restarted query neither loses
    nor repeats answers.  No state is kept: retries are answered again.
    """
    from corvid.plans.scoring import score_requests

    model = load_model(spark, model_root, family)
    requests = _source(spark, source, SCORING_REQUESTS, max_files)
    answers = score_requests(requests, model)
    writer = answers.writeStream.outputMode("append").format("parquet").option("path", sink)
    return _start(writer, checkpoint, trigger)


def read_scoring(spark: SparkSession, sink: str) -> DataFrame:
    """All answers committed to the scoring sink."""
    return spark.read.parquet(sink)


# ------------------------------------------------------------------------- jobs over a tables dir

def _run(query: StreamingQuery) -> None:
    query.awaitTermination()


def hourly_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The call hour histogram computed by a stream over dispatch_calls."""
    base = fresh_dir(spark, "hourly-counts-stream")
    _run(start_hourly_counts(spark, stream_path(tables_dir, "dispatch_calls"), f"{base}/checkpoint", f"{base}/sink"))
    return read_hourly_counts(spark, f"{base}/sink")


def calls_per_clock_hour_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls per UTC clock hour computed by a stream over dispatch_calls."""
    base = fresh_dir(spark, "calls-per-hour-stream")
    _run(start_calls_per_clock_hour(spark, stream_path(tables_dir, "dispatch_calls"), f"{base}/checkpoint", f"{base}/sink"))
    return read_calls_per_clock_hour(spark, f"{base}/sink")


def word_count_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whitespace word counts computed by a stream over text_lines."""
    base = fresh_dir(spark, "word-count-stream")
    _run(start_word_counts(spark, stream_path(tables_dir, "text_lines"), f"{base}/checkpoint", f"{base}/sink"))
    return read_word_counts(spark, f"{base}/sink")


def top_words_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 most frequent words published by a stream over text_lines."""
    base = fresh_dir(spark, "top-words-stream")
    _run(start_top_words(spark, stream_path(tables_dir, "text_lines"), f"{base}/checkpoint", f"{base}/sink"))
    return read_top_words(spark, f"{base}/sink")


def score_requests_stream(spark: SparkSession, tables_dir: str, model_root: str | None = None) -> DataFrame:
    """Answers to scoring_requests written by a stream with the saved model."""
    from corvid.plans.training import scoring_store

    root = model_root or scoring_store(spark, tables_dir).root
    base = fresh_dir(spark, "score-requests-stream")
    _run(start_scoring(spark, stream_path(tables_dir, "scoring_requests"), root, f"{base}/checkpoint", f"{base}/sink"))
    return read_scoring(spark, f"{base}/sink")
