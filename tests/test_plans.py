"""Physical plan shapes: pruned scans, partial aggregation, bounded top-k, no Python workers."""

import pytest

from corvid.plans import countfiles, hourly, objects, scoring, words
from corvid.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.mark.parametrize(
    "job",
    [hourly.hourly_counts_typed, hourly.hourly_counts_from_strings, words.top_words_table, words.tokenizer_mode_differences,
     words.top_words_per_file_table, countfiles.merged_word_counts, scoring.parse_scoring_records, objects.roc_auc_by_feature,
     objects.feature_summary_by_class_table],
    ids=lambda j: j.__name__,
)
def test_no_python_in_the_plan(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_histogram_reads_one_column_and_aggregates_partially(spark, sf001):
    plan = _plan(hourly.hourly_counts_typed(spark, sf001))
    assert "ReadSchema: struct<cdatetime:timestamp>" in plan
    assert "partial_count" in plan


def test_top_words_keeps_a_bounded_top_k(spark, sf001):
    plan = _plan(words.top_words_table(spark, sf001))
    assert "TakeOrderedAndProject(limit=50" in plan
    assert "partial_count" in plan


def test_top_words_per_file_limits_before_the_shuffle(spark, sf001):
    plan = _plan(words.top_words_per_file_table(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_merging_count_files_is_one_hash_aggregation(spark, sf001):
    plan = _plan(countfiles.merged_word_counts(spark, sf001))
    assert "max_by" in plan and "Window" not in plan and "SortMergeJoin" not in plan


def test_filters_reach_the_scan(spark, sf001):
    df = hourly.call_hour_histogram(
        spark.read.parquet(f"{sf001}/dispatch_calls.parquet").where("district = '1'")
    )
    assert "PushedFilters: [IsNotNull(district), EqualTo(district,1)]" in _plan(df)


def test_no_task_keeps_the_lines_it_reads_before_they_are_dealt_out(spark, tiny):
    lines = read_table(spark, tiny, "text_lines")
    before_shuffle = _plan(words.distinct_lines(lines)).split("Exchange")[-1]
    assert "FileScan" in before_shuffle and "Aggregate" not in before_shuffle
