"""Intermediate tables in the session's shared folder.

A job that would otherwise compute a frame several times, or carry a long lineage through a loop,
writes it once as Parquet and reads it back.  The files outlive lost executors, and their known
size lets the planner broadcast a small table without a hint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from corvid.session import fresh_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a new folder under the shared folder and read back."""
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
