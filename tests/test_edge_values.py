"""Values at the edge of what each job reads; all rows are made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F

from corvid.functions.records import parsed_body
from corvid.functions.timeparse import parse_text_instant
from corvid.operators.evaluation import exact_auc
from corvid.plans.countfiles import top_words_from_count_folder
from corvid.plans.words import count_words_to_tsv
from corvid.sources.counts import read_counts_tsv
from corvid.sources.models import load_model


def test_long_digit_times_and_fractions(spark):
    times = {
        "0001700000000000": 1_700_000_000_000_000,
        "2024-01-01T00:00:00.1234567890Z": 1_704_067_200_123_456,
        "123\x85": None,
        "9" * 23: None,
        "9223372036854776": None,
        "2024-13-01": None,
    }
    rows = spark.createDataFrame([(t,) for t in times], "t string").select("t", F.unix_micros(parse_text_instant("t")).alias("m")).collect()
    assert {row.t: row.m for row in rows} == times


def test_only_one_complete_json_value_is_a_body(spark):
    bodies = {'{"a":1}': True, ' {"a":NaN} ': True, '{"a":1} x': False, '{"a":1}{"b":2}': False, "{'a':1}": False, "": False, '{"a":1,"a":2}': False}
    rows = spark.createDataFrame([(b,) for b in bodies], "b string").select("b", parsed_body("b").isNotNull().alias("ok")).collect()
    assert {row.b: row.ok for row in rows} == bodies


@pytest.mark.parametrize("ranges", [None, 1, 2, 8])
def test_exact_auc_ties_signed_zeros_in_any_ranges(spark, ranges):
    rows = [(0.0, True), (-0.0, False), (-0.0, True), (0.0, False), (1.0, True), (-1.0, False), (2.0, False)]
    pairs = [(p, n) for p, yes in rows if yes for n, no in rows if not no]
    expected = sum((p > n) + 0.5 * (p == n) for p, n in pairs) / len(pairs)
    found = exact_auc(spark.createDataFrame(rows, "s double, y boolean"), ["s"], F.col("y"), ranges).first()
    assert found["auc"] == pytest.approx(expected)


def test_words_with_unusual_separators_are_counted_and_read_back(spark, scratch):
    words = ["a\x85b", "c\u2028d", "e\u2029", "\ufefff"]
    spark.createDataFrame([(" ".join(words),)], "value string").write.parquet(table := scratch("odd-lines"))
    counts = count_words_to_tsv(spark, table, folder := scratch("odd-tsv"))
    assert sorted(row["word"] for row in counts.collect()) == sorted(words)
    assert {row["word"].lstrip("\ufeff") for row in read_counts_tsv(spark, folder).collect()} == {w.lstrip("\ufeff") for w in words}


def test_count_folder_last_line_wins_and_may_hold_no_valid_line(spark, tmp_path):
    os.makedirs(tmp_path / "in" / "run-1")
    (tmp_path / "in" / "run-1" / "part-0").write_text("('b', 3)\n('a', 9)\n\nbroken\n('a', 2)\n")
    (tmp_path / "in" / "run-1" / "part-1").write_text("('b', 5)\n")
    found = top_words_from_count_folder(spark, str(tmp_path / "in"), str(tmp_path / "parsed")).collect()
    assert [tuple(row) for row in found] == [(1, "b", 5), (2, "a", 2)]
    invalid = spark.read.parquet(str(tmp_path / "parsed")).where("not valid").collect()
    assert [row.line_no for row in invalid] == [4]
    (tmp_path / "none").mkdir()
    (tmp_path / "none" / "part-0").write_text("broken\n")
    assert top_words_from_count_folder(spark, str(tmp_path / "none"), str(tmp_path / "parsed-none")).count() == 0


def test_an_unfinished_model_store_is_refused(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_model(spark, str(tmp_path))
