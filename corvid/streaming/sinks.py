"""Idempotent micro-batch sinks for ``foreachBatch``.

* versioned publish: each batch writes the complete current result to ``<sink>/batch_id=<n>``;
  readers take the highest committed batch.  Used for small results (histograms, top lists).
* change log: each batch writes only the keys it updated, with their new values, to
  ``<sink>/batch_id=<n>``; the current table is the latest value per key.  Used for results that
  grow with the data (word counts, hourly windows), so a batch writes what changed, not the
  whole table.  Every few batches the current table is also written as a snapshot under
  ``<sink>/_snapshots/upto=<n>`` (a hidden folder, skipped when the log is listed), so a reader
  combines the latest snapshot with the batches after it instead of the whole log.

A replayed batch overwrites its own folder; a batch that failed half-way leaves only
uncommitted temporary files, which readers ignore.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.sources import storage


def batch_folder(sink: str, batch_id: int) -> str:
    """Output folder of one micro-batch."""
    return f"{sink}/batch_id={batch_id}"


def committed_batches(spark: SparkSession, sink: str) -> list[int]:
    """Ids of the micro-batches whose output was committed, ascending."""
    ids = []
    for name in storage.child_names(spark, sink):
        if name.startswith("batch_id=") and storage.exists(spark, f"{sink}/{name}/_SUCCESS"):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def write_batch(df: DataFrame, sink: str, batch_id: int) -> None:
    """Write one micro-batch's output, replacing an earlier attempt of the same batch."""
    df.write.mode("overwrite").parquet(batch_folder(sink, batch_id))


def versioned_writer(sink: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function publishing each batch's complete result as a new version."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, sink, batch_id)

    return handle


def latest_version(spark: SparkSession, sink: str, schema: str | None = None) -> DataFrame:
    """The most recently published complete result."""
    ids = committed_batches(spark, sink)
    if not ids:
        if schema is None:
            raise FileNotFoundError(f"nothing published under {sink}")
        return spark.createDataFrame([], schema)
    return spark.read.parquet(batch_folder(sink, ids[-1]))


def _snapshots(spark: SparkSession, sink: str) -> list[int]:
    folder = f"{sink}/_snapshots"
    return sorted(
        int(name.split("=", 1)[1])
        for name in storage.child_names(spark, folder)
        if name.startswith("upto=") and storage.exists(spark, f"{folder}/{name}/_SUCCESS")
    )


def read_change_log(
    spark: SparkSession, sink: str, keys: list[str], value: str, upto: int | None = None
) -> DataFrame:
    """Latest value per key of a change log whose values never decrease.

    Reads the newest snapshot at or before ``upto`` (all batches when None) and only the logged
    batches after it; the batch filter prunes the log's partitions.
    """
    snaps = [i for i in _snapshots(spark, sink) if upto is None or i <= upto]
    log = spark.read.parquet(sink)
    if upto is not None:
        log = log.where(F.col("batch_id") <= upto)
    columns = [*keys, value]
    if snaps:
        log = log.where(F.col("batch_id") > snaps[-1]).select(*columns)
        log = log.unionByName(spark.read.parquet(f"{sink}/_snapshots/upto={snaps[-1]}").select(*columns))
    return log.groupBy(*keys).agg(F.max(value).alias(value))


def change_log_writer(sink: str, keys: list[str], value: str, snapshot_every: int | None = 10):
    """foreachBatch function logging a batch's updated keys, with a snapshot every few batches."""

    def handle(updated: DataFrame, batch_id: int) -> None:
        write_batch(updated, sink, batch_id)
        if snapshot_every and (batch_id + 1) % snapshot_every == 0:
            spark = updated.sparkSession
            current = read_change_log(spark, sink, keys, value, upto=batch_id)
            current.write.mode("overwrite").parquet(f"{sink}/_snapshots/upto={batch_id}")

    return handle
