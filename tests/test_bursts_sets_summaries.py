"""Bursts, precursors, offense sets, calibration and monthly summaries against plain counts."""

import datetime
import json
import math
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from corvid.plans import calibration, collocations, offenses, precursors, summaries
from corvid.sources.tables import DISPATCH_CALLS, INCIDENT_DOCS, MEASURES, read_table
from corvid.streaming import bursts

DAY = datetime.datetime(2024, 3, 1, tzinfo=datetime.timezone.utc)


def _calls(spark, rows):
    """Made-up calls from (call_id, seconds after DAY or None, district)."""
    full = [(k, None if s is None else DAY + datetime.timedelta(seconds=s), d, 1, "x", DAY) for k, s, d in rows]
    return spark.createDataFrame(full, DISPATCH_CALLS)


def _found_bursts(frame):
    return sorted((row.district or "", int(row.first_call.timestamp() - DAY.timestamp()), int(row.last_call.timestamp() - DAY.timestamp()), row.N) for row in frame.collect())


def test_late_call_joins_two_bursts_and_a_restart_recounts_nothing(spark, scratch):
    base = scratch("bursts")
    args = (spark, f"{base}/in", f"{base}/ckpt", f"{base}/out")
    # 1800 seconds apart is quiet, 1799 is not.
    _calls(spark, [(1, 0, "a"), (2, 1799, "a"), (3, 3599, "a"), (4, 5000, None), (5, None, "a")]).write.parquet(f"{base}/in")
    bursts.start_call_bursts(*args, max_files=1).awaitTermination()
    assert _found_bursts(bursts.read_call_bursts(spark, f"{base}/out")) == [("", 5000, 5000, 1), ("a", 0, 1799, 2), ("a", 3599, 3599, 1)]
    _calls(spark, [(6, 2500, "a"), (2, 1799, "a"), (7, 9000, None)]).coalesce(1).write.mode("append").parquet(f"{base}/in")
    bursts.start_call_bursts(*args, max_files=1, snapshot_every=2).awaitTermination()
    assert _found_bursts(bursts.read_call_bursts(spark, f"{base}/out")) == [("", 5000, 5000, 1), ("", 9000, 9000, 1), ("a", 0, 3599, 4)]


def test_latest_incident_is_carried_over_ranges(spark):
    draw = random.Random(8)
    # Most rows lie in one district, and many share a time.
    calls = [(k, draw.choice([None, *range(0, 4000, 7)]), draw.choice(["a", "a", "a", "b", "c", None])) for k in range(400)]
    docs = [(f"d{k}", draw.choice([None, *range(2000, 4000, 7)]), draw.choice(["a", "a", "b", None])) for k in range(120)]
    timed = [(d, None if s is None else (DAY + datetime.timedelta(seconds=s)).strftime("%Y-%m-%dT%H:%M:%SZ"), "", place, "1", f"o{d}", None, None, DAY) for d, s, place in docs]
    incidents = spark.createDataFrame(timed + timed[:5], INCIDENT_DOCS)
    table = _calls(spark, calls + calls[:5])
    for ranges in (None, 1, 13):
        found = {row.call_id: row for row in precursors.latest_incident_per_call(table, incidents, ranges).collect()}
        assert len(found) == len(calls)
        for key, at, place in calls:
            earlier = [(s, d) for d, s, where in docs if None not in (at, place, s) and where == place and s <= at]
            row = found[key]
            assert (row.doc_id, row.offense) == ((max(earlier)[1], f"o{max(earlier)[1]}") if earlier else (None, None))
    empty = precursors.latest_incident_per_call(table, incidents.limit(0))
    assert empty.where("doc_id is null").count() == len(calls)


def test_offense_sets_equal_exact_counts(spark):
    draw, groups, rows = random.Random(3), defaultdict(set), []
    kinds = ["Theft", " theft ", "ARSON", "arson\t", "Fraud", "Assault", "Vandalism", "Zoning"]
    for k in range(900):
        beat, day, kind = draw.choice("123"), f"2024-03-{draw.randrange(1, 29):02d}", draw.choice(kinds[: draw.randrange(2, 9)])
        rows.append((f"d{k}", f"{day} 10:00:00", "", "1", beat, kind, None, None, DAY))
        groups[beat, day].add(kind.strip().upper())
    docs = spark.createDataFrame([*rows, ("none", "no time", "", "1", "1", "Piracy", None, None, DAY)], INCIDENT_DOCS)
    for share in (0.005, 0.25):
        expected, alone = defaultdict(int), defaultdict(int)
        for group in groups.values():
            for size in range(1, len(group) + 1):
                for part in combinations(sorted(group, key=str.encode), size):
                    (expected if size > 1 else alone)[part] += 1
        n = len(groups)
        wanted = {part: (count, count / n / math.prod(alone[(x,)] / n for x in part)) for part, count in expected.items() if count >= share * n - 1e-9}
        found = {tuple(row.offenses): (row.N, row.lift) for row in offenses.offense_sets(docs, share).collect()}
        assert found.keys() == wanted.keys() and found
        assert all(found[part][0] == wanted[part][0] and found[part][1] == pytest.approx(wanted[part][1]) for part in wanted)
    assert offenses.offense_sets(docs.limit(0)).count() == 0


def test_calibrated_probabilities_hold(spark, sf001, scratch):
    objects, folder = read_table(spark, sf001, "sky_objects"), scratch("calibrated")
    rows = calibration.calibrate(objects, folder).collect()
    assert len({row.obj_id for row in rows}) == len(rows) and {row.part for row in rows} == {"calibration", "test"}
    by_score = sorted(rows, key=lambda row: row.score)
    assert all(a.p_star <= b.p_star + 1e-12 for a, b in zip(by_score, by_score[1:]))
    pools = defaultdict(list)
    for row in rows:
        if row.part == "calibration":
            pools[round(row.p_star, 9)].append(row.label == "STAR")
    assert all(sum(stars) / len(stars) == pytest.approx(p, abs=1e-6) for p, stars in pools.items())
    test = [row for row in rows if row.part == "test"]

    def off(name):
        return sum((row[name] - (row.label == "STAR")) ** 2 for row in test) / len(test)

    assert off("p_star") <= off("score") + 0.02
    again = calibration.star_probabilities(objects.select("obj_id", *MEASURES).where(F.col("obj_id") == test[0].obj_id), PipelineModel.load(folder)).first()
    assert (again.score, again.p_star) == pytest.approx((test[0].score, test[0].p_star))


def test_quartiles_of_merged_months_stay_near_their_rank(spark, scratch):
    draw, folder = random.Random(5), scratch("summaries")
    asked = [(datetime.datetime(2024, draw.choice([1, 2, 5]), 15), [round(draw.gauss(0, 3), draw.choice([0, 6])) for _ in MEASURES]) for _ in range(6000)]
    bodies = [(at, json.dumps(dict(zip(MEASURES, values)))) for at, values in asked] + [(datetime.datetime(2024, 9, 9), "[]")]
    requests = spark.createDataFrame(bodies, "received_at timestamp, body string")
    late = F.col("received_at") > F.lit(datetime.datetime(2024, 2, 1))
    assert summaries.measure_quartiles(spark, folder).count() == 0
    assert summaries.add_measure_summaries(spark, requests.where(~late), folder, "first")
    assert summaries.measure_quartiles(spark, folder).count() == 30
    assert summaries.add_measure_summaries(spark, requests.where(late), folder, "second")
    assert not summaries.add_measure_summaries(spark, requests, folder, "second")
    found = summaries.measure_quartiles(spark, folder).collect()
    assert len(found) == 15 * 3 * 4
    for row in found:
        place = MEASURES.index(row.feature)
        values = sorted(float(np.float32(v[place])) for at, v in asked if row.from_month.month <= at.month <= row.to_month.month)
        assert row.n == len(values) and row.value in values
        low, high, wanted = bisect_left(values, row.value) + 1, bisect_right(values, row.value), row.q * row.n
        assert low - 0.01 * row.n - 1 <= wanted <= high + 0.01 * row.n + 1


def test_a_word_in_most_pairs_is_no_trouble(spark):
    lines = [(1, k, f"the w{k % 40} the x{k % 3} new york") for k in range(600)] + [(1, 0, "the w0 the x0 new york"), (2, 1, "alone"), (2, 2, "")]
    table = spark.createDataFrame(lines, "file_id long, line_no long, value string")
    found = collocations.collocations(table, k=5).collect()
    assert (found[0].word1, found[0].word2, found[0].n) == ("new", "york", 600)
    assert [row.rank for row in found] == [1, 2, 3, 4, 5] and all(a.score >= b.score > 0 for a, b in zip(found, found[1:]))
    assert collocations.collocations(table.where("file_id = 2")).count() == 0
