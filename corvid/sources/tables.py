"""Declared schemas of the project's tables and how to open them.

Every table is one Parquet dataset named ``<name>.parquet`` inside a tables folder.  Reading with
the declared schema keeps jobs from depending on inference and lets Spark prune columns at the
scan; filters given later are pushed into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The ten photometric measures of a sky object, in the order the training table holds them.
MEASURES = (
    "expAB_z", "i", "q_r", "modelFlux_r", "expAB_i",
    "expRad_u", "q_g", "psfMag_z", "dec", "psfMag_r",
)

TEXT_LINES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

COUNT_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

SKY_OBJECTS = T.StructType(
    [
        T.StructField("obj_id", T.LongType()),
        T.StructField("run", T.IntegerType()),
        T.StructField("camcol", T.IntegerType()),
    ]
    + [T.StructField(m, T.DoubleType()) for m in MEASURES]
    + [
        T.StructField("flags", T.LongType()),
        T.StructField("type", T.StringType()),
    ]
)

SCORING_REQUESTS = T.StructType([
    T.StructField("req_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("client", T.StringType()),
    T.StructField("body", T.StringType()),
])

INCIDENT_DOCS = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("cdatetime", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("district", T.StringType()),
    T.StructField("beat", T.StringType()),
    T.StructField("offense", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("ingested_at", T.TimestampType()),
])

DISPATCH_CALLS = T.StructType([
    T.StructField("call_id", T.LongType()),
    T.StructField("cdatetime", T.TimestampType()),
    T.StructField("district", T.StringType()),
    T.StructField("priority", T.IntegerType()),
    T.StructField("call_type", T.StringType()),
    T.StructField("logged_at", T.TimestampType()),
])

SCHEMAS = {
    "text_lines": TEXT_LINES,
    "count_lines": COUNT_LINES,
    "sky_objects": SKY_OBJECTS,
    "scoring_requests": SCORING_REQUESTS,
    "incident_docs": INCIDENT_DOCS,
    "dispatch_calls": DISPATCH_CALLS,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_path(tables_dir: str, name: str) -> str:
    """A path the file stream source accepts for table ``name``.

    The stream source lists a folder or a glob, not a single file; a one-alternative brace glob
    names exactly the table's dataset, whether it is one file or a folder of files.
    """
    return f"{tables_dir.rstrip('/')}/{{{name}.parquet}}"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Open table ``name`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
