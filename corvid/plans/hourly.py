"""Hour-of-day and calendar histograms of incident documents and dispatch calls.

Incident documents carry their time as text (read by ``parse_text_instant``); dispatch calls carry
an instant.  Every calendar field is taken in UTC whatever the session time zone.  A null time
gives a null hour, which is a group of its own and sorts first among equal counts.

Plan shape of every histogram: a pruned Parquet scan, a projection, a partial aggregation, one
hash exchange of at most a few hundred partial rows per task, the final aggregation, and (when
ordered) a sort of at most 25 rows.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corvid.functions.timeparse import MICROS_PER_HOUR, date_utc, hour_start_utc, hour_utc, iso_weekday_utc, parse_text_instant
from corvid.operators.aggregate import busiest_first, count_by
from corvid.session import fresh_dir
from corvid.sources.documents import read_documents
from corvid.sources.tables import INCIDENT_DOCS, read_table, table_path

log = logging.getLogger(__name__)

HOURS_PER_WEEK = 168


# ----------------------------------------------------------------------------- incident documents

def with_event_time(docs: DataFrame, text: str = "cdatetime") -> DataFrame:
    """Adds ``event_time``, the UTC instant of the text time (null when unreadable)."""
    return docs.withColumn("event_time", parse_text_instant(F.col(text)))


def parse_incident_times(docs: DataFrame) -> DataFrame:
    """doc_id, cdatetime as given, event_time; one row per input row."""
    return docs.select("doc_id", "cdatetime", parse_text_instant(F.col("cdatetime")).alias("event_time"))


def hour_histogram(df: DataFrame, instant: str) -> DataFrame:
    """hour, N: rows per UTC hour of ``instant``, busiest first, then hour with null first."""
    return busiest_first(count_by(df.select(hour_utc(instant).alias("hour")), "hour"))


def incident_hour_histogram(docs: DataFrame) -> DataFrame:
    """hour, N from the documents' text time."""
    return hour_histogram(with_event_time(docs.select("cdatetime")), "event_time")


def incident_hour_histogram_with_rejects(docs: DataFrame) -> DataFrame:
    """hour, N and rejected: rows per hour plus, per hour, present times that could not be read."""
    timed = with_event_time(docs.select("cdatetime"))
    rejected = (F.col("cdatetime").isNotNull() & F.col("event_time").isNull()).cast("long")
    grouped = timed.groupBy(hour_utc("event_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("N"), F.sum(rejected).alias("rejected")
    )
    return busiest_first(grouped)


def run_incident_hour_histogram(spark: SparkSession, input_path: str, json_lines: bool = False) -> tuple[DataFrame, int]:
    """The histogram as a job over documents at ``input_path``, read with the declared schema.

    The documents are a Parquet table, or files of JSON lines.

    One pass computes the histogram and, per hour, the present time strings that could not be
    read; their total is logged and returned with the ordered (hour, N) frame, which holds the at
    most 25 aggregated rows themselves.
    """
    docs = read_documents(spark, input_path, INCIDENT_DOCS) if json_lines else spark.read.schema(INCIDENT_DOCS).parquet(input_path)
    rows = incident_hour_histogram_with_rejects(docs).collect()
    rejected = sum(row["rejected"] for row in rows)
    log.warning("incident hour histogram: %d present time strings could not be read", rejected)
    return spark.createDataFrame([(row["hour"], row["N"]) for row in rows], "hour int, N long"), rejected


def incident_hour_histogram_nested(docs: DataFrame) -> DataFrame:
    """_id struct<hour>, N: the histogram with its group key nested as a document store returns it."""
    flat = incident_hour_histogram(docs)
    return flat.select(F.struct(F.col("hour").alias("hour")).alias("_id"), "N")


def incident_hour_distinct_docs(docs: DataFrame) -> DataFrame:
    """hour, N where N counts distinct doc_id values per hour."""
    timed = with_event_time(docs.select("doc_id", "cdatetime"))
    grouped = timed.groupBy(hour_utc("event_time").alias("hour")).agg(F.count_distinct("doc_id").alias("N"))
    return busiest_first(grouped)


def incident_district_hours(docs: DataFrame) -> DataFrame:
    """district, hour, N."""
    timed = with_event_time(docs.select("district", "cdatetime"))
    return count_by(timed.select("district", hour_utc("event_time").alias("hour")), "district", "hour")


def normalised_offense(offense: str = "offense"):
    """Offense name trimmed of surrounding white space and upper-cased."""
    return F.upper(F.trim(F.col(offense), F.lit(" \t\n\x0b\f\r")))


def incident_offense_hours(docs: DataFrame) -> DataFrame:
    """offense (trimmed, upper case), hour, N."""
    timed = with_event_time(docs.select("offense", "cdatetime"))
    return count_by(timed.select(normalised_offense().alias("offense"), hour_utc("event_time").alias("hour")), "offense", "hour")


def rejected_times(docs: DataFrame) -> DataFrame:
    """The documents whose time string is present but unreadable (doc_id, cdatetime)."""
    timed = with_event_time(docs.select("doc_id", "cdatetime"))
    return timed.where(F.col("cdatetime").isNotNull() & F.col("event_time").isNull()).select("doc_id", "cdatetime")


def rejected_time_counts(docs: DataFrame) -> DataFrame:
    """cdatetime, n: each distinct unreadable time string and its row count."""
    return count_by(rejected_times(docs), "cdatetime", name="n")


def repeated_documents(docs: DataFrame) -> DataFrame:
    """doc_id, copies for documents stored in more than one row."""
    return count_by(docs.select("doc_id"), "doc_id", name="copies").where(F.col("copies") >= 2)


# --------------------------------------------------------------------------------- dispatch calls

def call_hour_histogram(calls: DataFrame) -> DataFrame:
    """hour, N of dispatch calls by their typed time."""
    return hour_histogram(calls.select("cdatetime"), "cdatetime")


def call_weekday_hours(calls: DataFrame) -> DataFrame:
    """weekday (ISO, UTC), hour, N."""
    t = F.col("cdatetime")
    return count_by(calls.select(iso_weekday_utc(t).alias("weekday"), hour_utc(t).alias("hour")), "weekday", "hour")


def call_days(calls: DataFrame) -> DataFrame:
    """day (UTC date), N."""
    return count_by(calls.select(date_utc("cdatetime").alias("day")), "day")


def call_type_hours(calls: DataFrame) -> DataFrame:
    """call_type, hour, N: calls per type and UTC hour of day (null time: null hour)."""
    return count_by(calls.select("call_type", hour_utc("cdatetime").alias("hour")), "call_type", "hour")


def busiest_hour_per_district(calls: DataFrame) -> DataFrame:
    """district, hour, N: each district's hour with most calls, the smallest hour on a tie.

    Two aggregations and no window: the second takes the maximum of (N, -hour) per district.
    """
    timed = calls.where(F.col("cdatetime").isNotNull())
    per_hour = count_by(timed.select("district", hour_utc("cdatetime").alias("hour")), "district", "hour")
    best = per_hour.groupBy("district").agg(
        F.max(F.struct(F.col("N"), (-F.col("hour")).alias("neg_hour"), F.col("hour"))).alias("best")
    )
    return best.select("district", F.col("best.hour").alias("hour"), F.col("best.N").alias("N"))


def calls_per_clock_hour(calls: DataFrame) -> DataFrame:
    """window_start (UTC hour), N for calls with a time."""
    timed = calls.where(F.col("cdatetime").isNotNull())
    return count_by(timed.select(hour_start_utc("cdatetime").alias("window_start")), "window_start")


def calls_against_usual(calls: DataFrame) -> DataFrame:
    """district, hour_start, N, usual: calls per district and clock hour against a usual week.

    ``usual`` is the district's mean over every hour of the table's time span with the same UTC
    weekday and hour of day, hours without calls included.  How many such hours the span holds
    follows from its ends, so no calendar is joined.  Copies of a call count once.
    """
    timed = calls.where(F.col("cdatetime").isNotNull()).select("call_id", "district", hour_start_utc("cdatetime").alias("hour_start"))
    hour = (F.unix_micros("hour_start") / MICROS_PER_HOUR).cast("long")
    first, last = (F.lit(end).cast("long") for end in timed.agg(F.min(hour), F.max(hour)).first())
    weeks = F.floor((last - hour) / HOURS_PER_WEEK) + F.floor((hour - first) / HOURS_PER_WEEK) + 1
    same_hours = Window.partitionBy("district", F.pmod(hour, F.lit(HOURS_PER_WEEK)))
    counts = count_by(timed.dropDuplicates(["call_id"]), "district", "hour_start")
    return counts.withColumn("usual", F.sum("N").over(same_hours) / weeks)


# ------------------------------------------------------------------------- jobs over a tables dir

def hourly_counts_from_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incident documents per UTC hour of their text time, busiest first; logs unreadable times."""
    histogram, _ = run_incident_hour_histogram(spark, table_path(tables_dir, "incident_docs"))
    return histogram


def hourly_counts_document_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The incident hour histogram with its key nested as ``_id.hour``."""
    return incident_hour_histogram_nested(read_table(spark, tables_dir, "incident_docs"))


def hourly_counts_distinct_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct incident documents per UTC hour, busiest first."""
    return incident_hour_distinct_docs(read_table(spark, tables_dir, "incident_docs"))


def hourly_counts_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incident documents per district and UTC hour."""
    return incident_district_hours(read_table(spark, tables_dir, "incident_docs"))


def hourly_counts_by_offense(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incident documents per normalised offense and UTC hour."""
    return incident_offense_hours(read_table(spark, tables_dir, "incident_docs"))


def parse_incident_times_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every incident document with its text time read as a UTC instant."""
    return parse_incident_times(read_table(spark, tables_dir, "incident_docs"))


def incident_time_rejects(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Writes the rejected rows (doc_id, cdatetime) to a quarantine table, returns the counts."""
    docs = read_table(spark, tables_dir, "incident_docs")
    quarantine = quarantine or fresh_dir(spark, "incident-time-quarantine")
    rejected_times(docs).write.mode("errorifexists").parquet(quarantine)
    return count_by(spark.read.parquet(quarantine), "cdatetime", name="n")


def repeated_incident_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incident documents stored in more than one row."""
    return repeated_documents(read_table(spark, tables_dir, "incident_docs"))


def hourly_counts_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dispatch calls per UTC hour of their typed time, busiest first."""
    return call_hour_histogram(read_table(spark, tables_dir, "dispatch_calls"))


def weekday_hour_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dispatch calls per ISO weekday and hour, both in UTC."""
    return call_weekday_hours(read_table(spark, tables_dir, "dispatch_calls"))


def daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dispatch calls per UTC calendar date."""
    return call_days(read_table(spark, tables_dir, "dispatch_calls"))


def hourly_counts_by_call_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dispatch calls per call type and UTC hour."""
    return call_type_hours(read_table(spark, tables_dir, "dispatch_calls"))


def calls_against_usual_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each district's dispatch calls per clock hour and its usual number, to expose surges."""
    return calls_against_usual(read_table(spark, tables_dir, "dispatch_calls"))


def busiest_hour_per_district_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each district's UTC hour with the most dispatch calls."""
    return busiest_hour_per_district(read_table(spark, tables_dir, "dispatch_calls"))


# ------------------------------------------------------------- the same results in DuckDB SQL
# The same results stated in DuckDB SQL over the tables registered as views, used by the tests.

_TRIMMED = r"regexp_replace(cdatetime, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')"
# UTC wall-clock TIMESTAMP of an incident's text time, null when unreadable.
INCIDENT_TIME_SQL = rf"""(CASE
  WHEN regexp_full_match({_TRIMMED}, '\d{{4}}-\d{{2}}-\d{{2}}(?:[T ]\d{{2}}:\d{{2}}:\d{{2}}(?:\.\d+)?(?:Z|[+-]\d{{2}}:\d{{2}})?)?')
  THEN timezone('UTC', try_cast(
         regexp_extract({_TRIMMED}, '^(\d{{4}}-\d{{2}}-\d{{2}})', 1) || ' ' ||
         coalesce(nullif(regexp_extract({_TRIMMED}, '^\d{{4}}-\d{{2}}-\d{{2}}[T ](\d{{2}}:\d{{2}}:\d{{2}})', 1), ''), '00:00:00') || '.' ||
         rpad(left(regexp_extract({_TRIMMED}, '^\d{{4}}-\d{{2}}-\d{{2}}[T ]\d{{2}}:\d{{2}}:\d{{2}}\.(\d+)', 1), 6), 6, '0') ||
         coalesce(nullif(replace(regexp_extract({_TRIMMED}, '[T ]\d{{2}}:\d{{2}}:\d{{2}}(?:\.\d+)?(Z|[+-]\d{{2}}:\d{{2}})$', 1), 'Z', '+00:00'), ''), '+00:00')
       AS TIMESTAMPTZ))
  WHEN regexp_full_match({_TRIMMED}, '\d+') AND TRY_CAST({_TRIMMED} AS BIGINT) <= 9223372036854775
  THEN make_timestamp(TRY_CAST({_TRIMMED} AS BIGINT) * 1000)
END)"""
_INCIDENT_HOUR = f"CAST(hour({INCIDENT_TIME_SQL}) AS INTEGER)"
_CALL_TIME = "timezone('UTC', cdatetime)"

INCIDENT_HOUR_HISTOGRAM_SQL = f"""
SELECT {_INCIDENT_HOUR} AS hour, count(*) AS N FROM incident_docs
GROUP BY 1 ORDER BY N DESC, hour ASC NULLS FIRST"""

INCIDENT_HOUR_HISTOGRAM_NESTED_SQL = f"""
SELECT struct_pack(hour := hour) AS _id, N FROM ({INCIDENT_HOUR_HISTOGRAM_SQL}) ORDER BY N DESC, hour ASC NULLS FIRST"""

INCIDENT_HOUR_DISTINCT_DOCS_SQL = f"""
SELECT {_INCIDENT_HOUR} AS hour, count(DISTINCT doc_id) AS N FROM incident_docs
GROUP BY 1 ORDER BY N DESC, hour ASC NULLS FIRST"""

INCIDENT_DISTRICT_HOURS_SQL = f"""
SELECT district, {_INCIDENT_HOUR} AS hour, count(*) AS N FROM incident_docs GROUP BY 1, 2"""

INCIDENT_OFFENSE_HOURS_SQL = f"""
SELECT upper(regexp_replace(offense, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')) AS offense,
       {_INCIDENT_HOUR} AS hour, count(*) AS N
FROM incident_docs GROUP BY 1, 2"""

INCIDENT_TIMES_SQL = f"""
SELECT doc_id, cdatetime, {INCIDENT_TIME_SQL} AS event_time FROM incident_docs"""

REJECTED_TIME_COUNTS_SQL = f"""
SELECT cdatetime, count(*) AS n FROM incident_docs
WHERE cdatetime IS NOT NULL AND {INCIDENT_TIME_SQL} IS NULL GROUP BY 1"""

REPEATED_DOCUMENTS_SQL = """
SELECT doc_id, count(*) AS copies FROM incident_docs GROUP BY 1 HAVING count(*) >= 2"""

CALL_HOUR_HISTOGRAM_SQL = f"""
SELECT CAST(hour({_CALL_TIME}) AS INTEGER) AS hour, count(*) AS N FROM dispatch_calls
GROUP BY 1 ORDER BY N DESC, hour ASC NULLS FIRST"""

CALL_WEEKDAY_HOURS_SQL = f"""
SELECT CAST(isodow({_CALL_TIME}) AS INTEGER) AS weekday, CAST(hour({_CALL_TIME}) AS INTEGER) AS hour,
       count(*) AS N
FROM dispatch_calls GROUP BY 1, 2"""

CALL_TYPE_HOURS_SQL = f"""
SELECT call_type, CAST(hour({_CALL_TIME}) AS INTEGER) AS hour, count(*) AS N FROM dispatch_calls GROUP BY 1, 2"""

CALL_DAYS_SQL = f"""
SELECT CAST({_CALL_TIME} AS DATE) AS day, count(*) AS N FROM dispatch_calls GROUP BY 1"""

BUSIEST_HOUR_PER_DISTRICT_SQL = f"""
SELECT district, hour, N FROM (
  SELECT district, hour, N, row_number() OVER (PARTITION BY district ORDER BY N DESC, hour ASC) AS rn
  FROM (SELECT district, CAST(hour({_CALL_TIME}) AS INTEGER) AS hour, count(*) AS N
        FROM dispatch_calls WHERE cdatetime IS NOT NULL GROUP BY 1, 2))
WHERE rn = 1"""

CALLS_AGAINST_USUAL_SQL = f"""
WITH hours AS (
  SELECT district, CAST(date_trunc('hour', {_CALL_TIME}) AS TIMESTAMP) AS hour_start, count(*) AS N
  FROM (SELECT DISTINCT call_id, district, cdatetime FROM dispatch_calls WHERE cdatetime IS NOT NULL) GROUP BY 1, 2),
span AS (SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS h FROM hours),
slots AS (SELECT isodow(h) AS weekday, hour(h) AS hour, count(*) AS weeks FROM span GROUP BY 1, 2)
SELECT district, hour_start, N,
       CAST(sum(N) OVER (PARTITION BY district, weekday, hour) AS DOUBLE) / weeks AS usual
FROM hours JOIN slots ON weekday = isodow(hour_start) AND hour = hour(hour_start)"""

CALLS_PER_CLOCK_HOUR_SQL = f"""
SELECT CAST(date_trunc('hour', {_CALL_TIME}) AS TIMESTAMP) AS window_start, count(*) AS N
FROM dispatch_calls WHERE cdatetime IS NOT NULL GROUP BY 1"""


# ------------------------------------------------------------- zoneless timestamps (events table)

def wall_clock_hour_histogram(df: DataFrame, timestamp_ntz: str) -> DataFrame:
    """hour, N of a zoneless timestamp column, its wall clock taken as UTC, busiest first."""
    from corvid.functions.timeparse import wall_clock_hour

    return busiest_first(count_by(df.select(wall_clock_hour(timestamp_ntz).alias("hour")), "hour"))


def hourly_counts_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per hour of their zoneless timestamp ``ts``, busiest first."""
    events = spark.read.parquet(table_path(tables_dir, "events")).select("ts")
    return wall_clock_hour_histogram(events, "ts")


EVENT_HOUR_HISTOGRAM_SQL = """
SELECT CAST(hour(ts) AS INTEGER) AS hour, count(*) AS N FROM events GROUP BY 1 ORDER BY N DESC, hour ASC NULLS FIRST"""
