"""Scoring requests with the saved preparation and forest, and reports on the requests.

Every request gets exactly one answer: a class name for a valid body, an error message for any
other.  Invalid rows are not dropped and do not fail the job: their features are replaced by
placeholders before the assembler, and their prediction is nulled afterwards.  Requests carry the ten
measures, so only a model trained on these alone can answer them.  The model is loaded once and
applied as one transform over the whole table or micro-batch; nothing is trained.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.functions.records import REASONS, reason_message, with_record_fields
from corvid.functions.timeparse import hour_utc
from corvid.operators.features import decode_label
from corvid.sources.models import StoredModel, load_model
from corvid.sources.tables import MEASURES, read_table

PLACEHOLDER = 0.0


def parse_requests(requests: DataFrame, body: str = "body") -> DataFrame:
    """Adds ``reason``, ``valid`` and the ten measures as float (null unless a finite number)."""
    return with_record_fields(requests, body, MEASURES)


def _feature_value(name: str) -> Column:
    return F.when(F.col("valid"), F.col(name).cast("double")).otherwise(F.lit(PLACEHOLDER))


def score_parsed(parsed: DataFrame, model: StoredModel, keep=("req_id", "received_at")) -> DataFrame:
    """keep columns, prediction (lower-case class name) and error for parsed requests.

    A model with other features than the measures is refused.
    """
    if missing := set(model.features) - set(MEASURES):
        raise ValueError(f"requests do not carry {sorted(missing)}; train the model on the measures alone")
    inputs = parsed.select(*keep, "valid", "reason", *[_feature_value(f).alias(f) for f in model.features])
    scored = model.classifier.transform(model.preparation.transform(inputs))
    predicted = decode_label("prediction", model.labels)
    return scored.select(
        *keep,
        F.when(F.col("valid"), predicted).alias("prediction"),
        F.when(~F.col("valid"), reason_message(F.col("reason"))).alias("error"),
    )


def score_requests(requests: DataFrame, model: StoredModel) -> DataFrame:
    """req_id, received_at, prediction, error for every request, retries and repeats included."""
    return score_parsed(parse_requests(requests.select("req_id", "received_at", "body")), model)


def error_summary(requests: DataFrame) -> DataFrame:
    """reason, n: requests per validation outcome."""
    parsed = parse_requests(requests.select("body"))
    return parsed.groupBy("reason").agg(F.count(F.lit(1)).alias("n"))


def outcome_by_hour(scored: DataFrame) -> DataFrame:
    """hour, outcome, n: answers per UTC hour of arrival and galaxy/star/error."""
    return scored.groupBy(
        hour_utc("received_at").alias("hour"), F.coalesce(F.col("prediction"), F.lit("error")).alias("outcome")
    ).agg(F.count(F.lit(1)).alias("n"))


def repeated_requests(requests: DataFrame) -> DataFrame:
    """req_id, n_rows, first_received, last_received, same_body for ids seen more than once."""
    stats = requests.groupBy("req_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        (F.min("body") == F.max("body")).alias("same_body"),
    )
    return stats.where(F.col("n_rows") >= 2)


# ------------------------------------------------------------------------- jobs over a tables dir

def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "scoring_requests")


def _store(spark: SparkSession, tables_dir: str) -> str:
    from corvid.plans.training import scoring_store

    return scoring_store(spark, tables_dir).root


def score_requests_batch(spark: SparkSession, tables_dir: str, model_root: str | None = None, family: str = "rf") -> DataFrame:
    """Scores the scoring_requests table with the store at ``model_root`` (its rf model by default)."""
    root = model_root or _store(spark, tables_dir)
    return score_requests(_requests(spark, tables_dir), load_model(spark, root, family))


def parse_scoring_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every scoring request with its ten measures as float and a validity flag."""
    parsed = parse_requests(_requests(spark, tables_dir))
    return parsed.select("req_id", "received_at", *[F.col(m).cast("float") for m in MEASURES], "valid")


def scoring_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoring requests per validation outcome."""
    return error_summary(_requests(spark, tables_dir))


def predicted_class_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoring answers per UTC hour of arrival and outcome."""
    return outcome_by_hour(score_requests_batch(spark, tables_dir))


def repeated_requests_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request ids seen more than once, with their arrival span and body agreement."""
    return repeated_requests(read_table(spark, tables_dir, "scoring_requests"))


__all__ = ["REASONS", "score_requests", "parse_requests", "error_summary", "outcome_by_hour", "repeated_requests"]


# ------------------------------------------------------------- the same results in DuckDB SQL
# The same result stated in DuckDB SQL over the table registered as a view, used by the tests.

REPEATED_REQUESTS_SQL = """
SELECT req_id, count(*) AS n_rows,
       timezone('UTC', min(received_at)) AS first_received, timezone('UTC', max(received_at)) AS last_received,
       count(DISTINCT body) = 1 AS same_body
FROM scoring_requests GROUP BY req_id HAVING count(*) >= 2"""
