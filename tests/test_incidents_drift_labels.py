"""The incident table, request drift and label opinions against plain counts and planted cases."""

import datetime
import json
import random
from bisect import bisect_left, bisect_right

import numpy as np
import pytest
from pyspark.sql import functions as F

from corvid.plans import drift, hourly, incidents, labels
from corvid.sources import storage
from corvid.sources.tables import MEASURES, read_table
from tests.compare import diff, duck_connection, duck_rows, spark_rows
from tests.conftest import TABLES


def test_incident_table_holds_each_document_once(spark, sf001, scratch):
    table = scratch("incidents")
    found = incidents.load_incidents(spark, sf001, table)
    docs = read_table(spark, sf001, "incident_docs")
    assert found.columns == list(incidents.COLUMNS)
    assert found.count() == docs.select("doc_id").distinct().count()
    expected = hourly.hourly_counts_distinct_docs(spark, sf001)
    assert sorted(map(str, hourly.hour_histogram(found, "event_time").collect())) == sorted(map(str, expected.collect()))
    assert diff(spark_rows(found), duck_rows(duck_connection(sf001, TABLES), incidents.INCIDENT_TABLE_SQL)) == diff([], [])
    before = {row.doc_id: row for row in found.collect()}
    incidents.load_incidents(spark, sf001, table)
    assert {row.doc_id: row for row in incidents.incident_table(spark, table).collect()} == before


def test_broken_off_load_runs_again(spark, tiny, scratch, monkeypatch):
    table, docs = scratch("incidents"), read_table(spark, tiny, "incident_docs")
    first, second = docs.where("district = '1'"), docs
    assert incidents.add_incidents(spark, first, table, "a")
    write = storage.write_text

    def broken(*_, **__):
        raise OSError("made-up failure after the data was written")

    monkeypatch.setattr(storage, "write_text", broken)
    with pytest.raises(OSError):
        incidents.add_incidents(spark, second, table, "b")
    monkeypatch.setattr(storage, "write_text", write)
    assert incidents.incident_table(spark, table).count() == first.select("doc_id").distinct().count()
    assert incidents.add_incidents(spark, second, table, "b")
    assert not incidents.add_incidents(spark, second, table, "b")
    assert incidents.incident_table(spark, table).count() == docs.select("doc_id").distinct().count()


def test_drift_equals_a_comparison_at_every_value(spark):
    draw = random.Random(4)
    pool = [-9999.0, -0.0, 0.0, 1.5, 2.25, *[draw.gauss(0, 2) for _ in range(60)]]
    objects = [(k, 1, 1, "STAR", *draw.choices(pool, k=10)) for k in range(200)] + [(900, 1, 1, None, *[50.0] * 10), (901, 1, 1, "STAR", None, *[50.0] * 9)]
    table = spark.createDataFrame(objects, "obj_id long, run int, camcol int, type string, " + ", ".join(f"`{m}` double" for m in MEASURES))
    asked = [(datetime.datetime(2024, 1 + k % 3, 15), [x + (k % 3) / 2 for x in draw.choices(pool, k=10)]) for k in range(150)]
    bodies = [(at, json.dumps(dict(zip(MEASURES, values)))) for at, values in asked] + [(datetime.datetime(2024, 9, 9), "[]")]
    requests = spark.createDataFrame(bodies, "received_at timestamp, body string")
    found = {(row.month.month, row.feature): (row.n_requests, row.drift) for row in drift.request_drift(table, requests, ranges=7).collect()}
    assert len(found) == 30
    for (month, feature), (n, gap) in found.items():
        place = MEASURES.index(feature)
        ours = sorted(float(np.float32(values[place])) for at, values in asked if at.month == month)
        theirs = sorted(float(np.float32(row[4 + place])) for row in objects[:200])
        every = {*ours, *theirs}
        expected = max(abs(bisect_right(ours, x) / len(ours) - bisect_right(theirs, x) / len(theirs)) for x in every)
        assert n == len(ours) and gap == pytest.approx(expected, abs=1e-12)
    doubled = drift.request_drift(table.union(table), requests.union(requests))
    assert {(row.month.month, row.feature): row.drift for row in doubled.collect()} == pytest.approx({key: gap for key, (_, gap) in found.items()})


def test_planted_wrong_labels_are_suspected(spark, sf001, scratch):
    objects = read_table(spark, sf001, "sky_objects").dropDuplicates(["obj_id"])
    # Every fortieth object gets the other label, made up for the test.
    planted = F.col("obj_id") % 40 == 0
    turned = F.when(planted, F.when(F.col("type") == "STAR", "GALAXY").when(F.col("type") == "GALAXY", "STAR")).otherwise(F.col("type"))
    folder = scratch("review")
    found = labels.label_opinions(objects.withColumn("type", turned), folder)
    rows = found.collect()
    assert len({row.obj_id for row in rows}) == len(rows) and {row.fold for row in rows} == set(range(5))
    assert all((row.p_label <= 0.5) if row.suspect else (row.p_label >= 0.5) for row in rows)
    wrong = [row for row in rows if row.obj_id % 40 == 0]
    assert sum(row.suspect for row in wrong) > 0.6 * len(wrong)
    assert sum(row.suspect for row in rows) < 0.25 * len(rows)
    assert spark.read.parquet(f"{folder}/suspect=true").count() == sum(row.suspect for row in rows)


def test_run_and_camcol_have_no_part_in_answers(spark, sf001):
    from corvid.plans.scoring import score_requests
    from corvid.plans.training import model_store
    from corvid.sources.models import load_model

    with pytest.raises(ValueError, match="camcol"):
        score_requests(read_table(spark, sf001, "scoring_requests"), load_model(spark, model_store(spark, sf001).root))
