"""Scoring requests in batch and as a stream."""

import pytest
from pyspark.sql import functions as F

from corvid.plans import scoring, training
from corvid.sources.models import load_model
from corvid.sources.tables import read_table
from corvid.streaming import jobs


@pytest.fixture(scope="module")
def store(spark, sf001):
    return training.scoring_store(spark, sf001).root


def test_every_request_gets_exactly_one_answer(spark, sf001, store):
    scored = scoring.score_requests_batch(spark, sf001, store)
    requests = read_table(spark, sf001, "scoring_requests")
    assert scored.count() == requests.count()
    assert scored.where(F.col("prediction").isNull() == F.col("error").isNull()).count() == 0
    assert {r.prediction for r in scored.select("prediction").distinct().collect()} == {None, "galaxy", "star"}
    parsed = scoring.parse_requests(requests).where("valid").count()
    assert scored.where(F.col("prediction").isNotNull()).count() == parsed


def test_repeated_bodies_get_the_same_answer(spark, sf001, store):
    requests = read_table(spark, sf001, "scoring_requests")
    model = load_model(spark, store)
    scored = scoring.score_parsed(scoring.parse_requests(requests), model, keep=("req_id", "body"))
    answers = scored.groupBy("body").agg(
        F.countDistinct(F.coalesce("prediction", F.lit("-"))).alias("k"), F.countDistinct(F.coalesce("error", F.lit("-"))).alias("e")
    )
    assert answers.where("k > 1 or e > 1").count() == 0


def test_error_summary_and_hourly_outcomes_agree(spark, sf001, store):
    summary = {r.reason: r.n for r in scoring.scoring_error_summary(spark, sf001).collect()}
    hourly = scoring.predicted_class_by_hour(spark, sf001).collect()
    total = read_table(spark, sf001, "scoring_requests").count()
    assert sum(summary.values()) == total == sum(r.n for r in hourly)
    assert sum(r.n for r in hourly if r.outcome == "error") == total - summary.get("ok", 0)


def test_bad_requests_do_not_fail_the_job(spark, store):
    # made-up request bodies, good and bad
    good = '{"expAB_z": 0.9, "i": 17, "q_r": 0.01, "modelFlux_r": 70.5, "expAB_i": 0.9, "expRad_u": 2.2, "q_g": 0.03, "psfMag_z": 17.8, "dec": 10.0, "psfMag_r": 18.2}'
    bodies = [good, good.replace('"i": 17', '"i": null'), "", "[]", good.replace("17", '"n/a"'), good[:40]]
    import datetime

    rows = [(i, datetime.datetime(2024, 1, 1), None, b) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "req_id bigint, received_at timestamp, client string, body string")
    out = {r.req_id: r for r in scoring.score_requests(df, load_model(spark, store)).collect()}
    assert out[0].prediction in ("galaxy", "star") and out[0].error is None
    for i in range(1, len(bodies)):
        assert out[i].prediction is None and out[i].error


def test_stream_answers_like_batch_across_a_restart(spark, sf001, store, scratch):
    base = scratch("score-stream")
    source = f"{base}/in"
    requests = read_table(spark, sf001, "scoring_requests")
    first, second = requests.randomSplit([0.6, 0.4], seed=1)
    first.repartition(2).write.parquet(source)
    jobs.start_scoring(spark, source, store, f"{base}/ckpt", f"{base}/out", max_files=1).awaitTermination()
    second.repartition(2).write.mode("append").parquet(source)
    jobs.start_scoring(spark, source, store, f"{base}/ckpt", f"{base}/out", max_files=1).awaitTermination()
    streamed = jobs.read_scoring(spark, f"{base}/out")
    batch = scoring.score_requests_batch(spark, sf001, store)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def _python_parse(body):
    """Reason and float32 features of a body, decoded with Python's json module."""
    import json
    import math
    import struct

    from corvid.sources.tables import MEASURES

    try:
        obj = json.loads(body)
    except Exception:
        return "not_object", None
    if not isinstance(obj, dict):
        return "not_object", None
    if any(k not in obj for k in MEASURES):
        return "missing_key", None
    if any(obj[k] is None for k in MEASURES):
        return "null_value", None
    if any(isinstance(obj[k], bool) or not isinstance(obj[k], (int, float)) for k in MEASURES):
        return "non_numeric", None
    if any(not math.isfinite(obj[k]) for k in MEASURES):
        return "not_finite", None
    return "ok", [struct.unpack("f", struct.pack("f", float(obj[k])))[0] for k in MEASURES]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_parsed_records_match_python_json_on_whole_tables(spark, request, tables):
    from corvid.sources.tables import MEASURES

    folder = request.getfixturevalue(tables)
    parsed = scoring.parse_requests(read_table(spark, folder, "scoring_requests")).collect()
    assert parsed
    for row in parsed:
        reason, values = _python_parse(row.body)
        assert row.reason == reason, row.body[:80]
        if values is not None:
            assert [row[m] for m in MEASURES] == values


def test_batch_answers_match_the_model_on_python_decoded_features(spark, sf001, store):
    from corvid.sources.tables import MEASURES

    model = load_model(spark, store)
    requests = read_table(spark, sf001, "scoring_requests").collect()
    decoded = []
    for r in requests:
        reason, values = _python_parse(r.body)
        if values is not None:
            decoded.append((r.req_id, r.body, *values))
    clean = spark.createDataFrame(decoded, "req_id long, body string, " + ", ".join(f"`{m}` float" for m in MEASURES))
    assert model.features == list(MEASURES)
    expected = model.classifier.transform(model.preparation.transform(clean)).select(
        "req_id", "body", F.element_at(F.array(*[F.lit(x.lower()) for x in model.labels]), F.col("prediction").cast("int") + 1).alias("prediction")
    )
    answers = scoring.score_parsed(scoring.parse_requests(read_table(spark, sf001, "scoring_requests")), model, keep=("req_id", "body"))
    got = answers.where(F.col("prediction").isNotNull()).select("req_id", "body", "prediction")
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
