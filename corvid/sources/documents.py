"""Exported documents stored as JSON lines, read with a declared schema.

Unknown keys are ignored, missing keys read as null and nothing is inferred.  Timestamps are read
as instants from ISO-8601 text with an offset and up to microseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"


def read_documents(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """One row per JSON line, typed by ``schema``."""
    return (
        spark.read.schema(schema)
        .option("mode", "PERMISSIVE")
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .json(path)
    )
