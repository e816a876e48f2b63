"""Tables that the corpus operators read and write."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corvid.sources.stored import stored

__all__ = ["stored", "table"]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")
