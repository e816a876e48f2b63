"""A typed table of incident documents that takes late and repeated loads.

Exported documents arrive load by load, with copies of documents sent before and with a time that is
text.  The table holds each document once, with its time as an instant, partitioned by date::

    load=.../event_date=.../   the new documents of one load
    _ids/load=.../             their ids, so that the next load need not open every date

See :mod:`corvid.sources.loads` for how a load comes to count.  A late document goes to its own date
within its load, so no earlier file is touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.functions.timeparse import date_utc, parse_text_instant
from corvid.plans.hourly import INCIDENT_TIME_SQL
from corvid.session import fresh_dir
from corvid.sources.loads import finish_load, finished_attempts, is_loaded, new_attempt
from corvid.sources.tables import read_table

COLUMNS = ("doc_id", "event_time", "event_date", "address", "district", "beat", "offense", "latitude", "longitude", "ingested_at")
_SCHEMA = "doc_id string, event_time timestamp, address string, district string, beat string, offense string, latitude double, longitude double, ingested_at timestamp, event_date date"


def incident_table(spark: SparkSession, table: str) -> DataFrame:
    """Every document of the loads that count, once."""
    folders = [f"{table}/{attempt}" for attempt in finished_attempts(spark, table)]
    if not folders:
        return spark.createDataFrame([], _SCHEMA).select(*COLUMNS)
    return spark.read.schema(_SCHEMA).option("basePath", table).parquet(*folders).select(*COLUMNS)


def add_incidents(spark: SparkSession, docs: DataFrame, table: str, load: str) -> bool:
    """Add the documents of one load that ``table`` does not hold yet; False if that load was added before."""
    if is_loaded(spark, table, load):
        return False
    attempt = new_attempt(load)
    ids, earlier = docs.select("doc_id").distinct(), [f"{table}/_ids/{a}" for a in finished_attempts(spark, table)]
    if earlier:
        ids = ids.join(spark.read.schema("doc_id string").parquet(*earlier), "doc_id", "left_anti")
    ids.write.parquet(f"{table}/_ids/{attempt}")
    new = docs.join(spark.read.schema("doc_id string").parquet(f"{table}/_ids/{attempt}"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    typed = new.withColumn("event_time", parse_text_instant(F.col("cdatetime"))).withColumn("event_date", date_utc("event_time"))
    # Few files per date, and several for a date that holds much.
    typed.select(*COLUMNS).hint("rebalance", "event_date").write.partitionBy("event_date").parquet(f"{table}/{attempt}")
    finish_load(spark, table, load, attempt)
    return True


def load_incidents(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """The table after loading ``incident_docs`` month by month, as the documents arrived."""
    table = table or fresh_dir(spark, "incident-table")
    docs = read_table(spark, tables_dir, "incident_docs").withColumn("month", F.date_format(date_utc("ingested_at"), "yyyy-MM"))
    for row in docs.select("month").distinct().orderBy("month").collect():
        add_incidents(spark, docs.where(F.col("month") == row.month), table, row.month)
    return incident_table(spark, table)


# The same result in DuckDB SQL over the table registered as a view, used by the tests.

INCIDENT_TABLE_SQL = f"""
SELECT DISTINCT doc_id, {INCIDENT_TIME_SQL} AS event_time, CAST({INCIDENT_TIME_SQL} AS DATE) AS event_date,
       address, district, beat, offense, latitude, longitude, timezone('UTC', ingested_at) AS ingested_at
FROM incident_docs"""
