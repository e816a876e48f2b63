"""Forecasts, the word index, hot spots and retraining against plain computations on made-up rows."""

import datetime
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from corvid.plans import forecast, hotspots, retraining, scoring, wordindex
from corvid.sources.models import load_model, put_in_service, version_in_service
from corvid.sources.tables import DISPATCH_CALLS, INCIDENT_DOCS, MEASURES, SKY_OBJECTS, TEXT_LINES, read_table

MONDAY = datetime.datetime(2024, 1, 1, tzinfo=datetime.timezone.utc)


def _calls(spark, rows):
    """Made-up calls from (call_id, hours after MONDAY or None, district)."""
    full = [(k, None if h is None else MONDAY + datetime.timedelta(hours=h), d, 1, "x", MONDAY) for k, h, d in rows]
    return spark.createDataFrame(full, DISPATCH_CALLS)


def _busy_weeks(weeks, seed=5):
    """Calls of two districts, one without a name, that follow the hour of day and rest at weekends."""
    draw, rows = random.Random(seed), []
    for h in range(weeks * 168):
        for district, busy in (("a", 3.0), (None, 0.4)):
            rate = busy * (1 + math.sin(h % 24 / 24 * 2 * math.pi)) * (0.3 if h % 168 >= 120 else 1)
            rows += [(len(rows) + k, h, district) for k in range(sum(draw.random() < rate / 20 for _ in range(20)))]
    return rows + [(-1, weeks * 168 - 1, "a"), (-2, None, "a")]


def test_forecast_beats_the_mean_of_the_weeks_before(spark, scratch):
    rows, coming = _busy_weeks(16), scratch("coming")
    found = forecast.judged_forecast(_calls(spark, rows + rows[:500]), coming).withColumn("h", (F.unix_seconds("hour_start") - MONDAY.timestamp()) / 3600).collect()
    assert len(found) == 2 * 672 and {r.h for r in found} == set(range(12 * 168, 16 * 168))
    calls, usual = defaultdict(int), defaultdict(float)
    for _, h, district in rows:
        if h is not None:
            calls[district, h] += 1
            usual[district, h % 168] += (h < 12 * 168) / 12
    assert all(r.N == calls[r.district, r.h] and r.forecast >= 0 for r in found)
    own = sum((r.N - r.forecast) ** 2 for r in found)
    plain = sum((r.N - usual[r.district, r.h % 168]) ** 2 for r in found)
    assert own < plain
    week = spark.read.parquet(coming).groupBy("district").agg(F.count("*").alias("n"), F.min(F.unix_seconds("hour_start")).alias("start")).collect()
    assert {(r.district, r.n, r.start) for r in week} == {(d, 168, int(MONDAY.timestamp()) + 16 * 168 * 3600) for d in ("a", None)}


def test_forecast_knows_nothing_of_the_hours_it_is_judged_on(spark, scratch):
    rows = _busy_weeks(6)
    fewer = [r for r in rows if r[1] is None or r[1] < 2 * 168 or r[0] == -1]
    one, other = ({(r.district, r.hour_start): r.forecast for r in forecast.judged_forecast(_calls(spark, x), scratch("coming")).collect()} for x in (rows, fewer))
    assert one == other


@pytest.mark.parametrize("rows", [[], [(1, None, "a")], [(1, 0, "a"), (2, 30, "b")]], ids=["none", "no time", "no past"])
def test_forecast_without_a_past_has_no_rows(spark, scratch, rows):
    assert forecast.judged_forecast(_calls(spark, rows), scratch("coming")).collect() == []


def test_forecast_from_a_past_of_a_few_hours(spark, scratch):
    rows = [(1, 0, "a"), (2, 5, "a"), (3, 5 + 672, "a")]
    found = forecast.judged_forecast(_calls(spark, rows), scratch("coming")).collect()
    assert len(found) == 672 and all(r.forecast >= 0 for r in found)


def test_word_index_puts_blocks_of_lines_together(spark, scratch):
    lines = [(1, "f", n, "the cat" if n % 70_000 == 0 else "the the", MONDAY) for n in (0, 3, 70_000, 140_000, 140_001)]
    lines += [(2, "g", 9, "The cat cat", MONDAY), (2, "g", 9, "The cat cat", MONDAY), (2, "g", 10, " ", MONDAY), (2, "g", 11, None, MONDAY)]
    index = scratch("index")
    wordindex.write_index(spark.createDataFrame(lines, TEXT_LINES), index)
    found = {(r.word, r.file_id): (r.n, r.lines) for r in wordindex.read_index(spark, index).collect()}
    assert found == {
        ("the", 1): (7, [0, 3, 70_000, 140_000, 140_001]), ("cat", 1): (3, [0, 70_000, 140_000]),
        ("The cat", 2): (2, [9]), ("cat", 2): (2, [9]),
    }
    cat = wordindex.look_up(spark, index, "cat")
    assert {(r.word, r.file_id): (r.n, r.lines) for r in cat.collect()} == {k: v for k, v in found.items() if k[0] == "cat"}
    plan = cat._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bucket" in plan and "PushedFilters: [IsNotNull(word), EqualTo(word,cat)]" in plan
    assert wordindex.look_up(spark, index, "dog").collect() == []


def _metres(one, other):
    (a, b), (c, d) = (map(math.radians, p) for p in (one, other))
    return 2 * 6_371_000 * math.asin(min(1, math.sqrt(math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2)))


def _spots_of_all_pairs(places):
    near = {k: {m for m, q in places.items() if _metres(p, q) <= 250} for k, p in places.items()}
    crowded, found = {k for k, others in near.items() if len(others) >= 5}, set()
    while crowded:
        front, members = [min(crowded)], set()
        while front:
            members.add(one := front.pop())
            front += near[one] & crowded - members
        crowded -= members
        found.add((min(members), len(members), len(set().union(*(near[k] for k in members)))))
    return found


def _incidents(spark, places):
    return spark.createDataFrame([(k, None, None, None, "b", "o", *p, MONDAY) for k, p in places], INCIDENT_DOCS)


@pytest.mark.parametrize("centre", [(38.5, -121.4), (0.0, 180.0), (90.0, 0.0)], ids=["city", "date line", "pole"])
def test_hot_spots_equal_a_comparison_of_all_pairs(spark, centre):
    draw, places = random.Random(3), {}
    # Tight groups about 250 m apart, so that many cubes nearly touch, between scattered incidents.
    for k in range(700):
        north, east = (draw.choice((0, 300, 560, 900)) + draw.gauss(0, 20) if k % 3 else draw.uniform(-1500, 2500) for _ in "ab")
        lat = centre[0] - abs(north) / 111_195 if centre[0] == 90 else centre[0] + north / 111_195
        lon = draw.uniform(-180, 180) if centre[0] == 90 else centre[1] + east / 111_195 / math.cos(math.radians(centre[0]))
        places[f"d{k:03}"] = (lat, lon - 360 if lon > 180 else lon)
    odd = [("n1", (None, 1.0)), ("n2", (math.nan, 1.0)), ("n3", (1.0, math.inf))]
    rows = hotspots.hot_spots(_incidents(spark, [*places.items(), *list(places.items())[:50], *odd])).collect()
    assert {(r.spot, r.n_crowded, r.N) for r in rows} == _spots_of_all_pairs(places) and len(rows) > 1


def test_two_full_cubes_are_joined_by_their_nearest_places_alone(spark):
    step = 1 / 111_195
    # Two lines of places, 249 and 251 m from end to end, and one address with many incidents.
    for gap, spots in ((249, 1), (251, 2)):
        places = [(f"a{k:04}", (k * step / 20, 10.0)) for k in range(1200)] + [(f"b{k:04}", (((1199 / 20) + gap + k / 20) * step, 10.0)) for k in range(1200)]
        rows = hotspots.hot_spots(_incidents(spark, places + [(f"c{k}", (0.0, 10.0)) for k in range(500)])).collect()
        assert len(rows) == spots and sum(r.n_crowded for r in rows) == 2900


def test_no_incidents_no_hot_spots(spark):
    assert hotspots.hot_spots(_incidents(spark, [])).collect() == []
    assert hotspots.hot_spots(_incidents(spark, [(f"d{k}", (k, k)) for k in map(float, range(9))])).collect() == []


def _objects(spark, runs):
    """Made-up objects whose class shows in one measure; in run 9 the classes are the wrong way round."""
    draw, rows = random.Random(1), []
    for k in range(600):
        run, star = runs[k % len(runs)], draw.random() < 0.4
        value = draw.gauss(2.0 if star != (run == 9) else 0.0, 1.0)
        rows.append((k, run, 1, value, *[draw.random() for _ in MEASURES[1:]], 0, "STAR" if star else "GALAXY"))
    return spark.createDataFrame(rows, SKY_OBJECTS)


def test_the_better_forest_answers_requests(spark, tiny, scratch):
    root = scratch("served")
    found = {r.model: r for r in retraining.retrain(_objects(spark, [1, 2, 3]), root).collect()}
    assert found["old"].n_train < found["new"].n_train and found["old"].n_test == found["new"].n_test
    better = "new" if found["new"].auc > found["old"].auc else "old"
    assert [name for name, r in found.items() if r.in_service] == [better] and version_in_service(spark, root).startswith(better)
    requests = read_table(spark, tiny, "scoring_requests")
    assert scoring.score_requests(requests, load_model(spark, root)).where("prediction is not null").count() > 0
    # A single run has no forest to compare with, and takes over.
    only = retraining.retrain(_objects(spark, [7]), root).collect()
    assert [(r.model, r.in_service) for r in only] == [("new", True)]
    with pytest.raises(FileNotFoundError):
        put_in_service(spark, root, "none")
