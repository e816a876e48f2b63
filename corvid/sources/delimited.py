"""Delimited text files with a header, such as the ``;``-separated training table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_delimited(
    spark: SparkSession, path: str, sep: str = ";", schema: T.StructType | str | None = None
) -> DataFrame:
    """Read a delimited file with a header line.

    Without ``schema`` the column types are inferred from the non-empty fields (int if every
    value fits 32 bits, bigint if 64, double if all are numbers including NaN, else string);
    inference costs one extra pass over the file, so pass a schema for large inputs.  Empty
    fields read as null.
    """
    reader = spark.read.option("header", True).option("sep", sep).option("nullValue", "").option("nanValue", "NaN")
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def column_profile(df: DataFrame) -> DataFrame:
    """column, type, n_null for every column in order, from one aggregation pass."""
    counts = df.agg(*[F.sum(F.col(c).isNull().cast("long")).alias(f"_{i}") for i, c in enumerate(df.columns)]).first()
    rows = [(c, t, int(counts[i] or 0)) for i, (c, t) in enumerate(df.dtypes)]
    return df.sparkSession.createDataFrame(rows, "column string, type string, n_null bigint")
