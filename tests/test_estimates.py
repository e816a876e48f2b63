"""Estimated word statistics against exact counts of the same tokens."""

from corvid.plans import words
from corvid.sources.tables import read_table


def test_distinct_words_within_five_percent(spark, sf001):
    exact = words.word_counts(read_table(spark, sf001, "text_lines")).count()
    estimate = words.approx_distinct_words(spark, sf001).first().distinct_words
    assert abs(estimate - exact) <= 0.05 * exact


def test_frequent_words_follow_the_support_rules(spark, sf001):
    counts = {r.word: r["count"] for r in words.word_counts(read_table(spark, sf001, "text_lines")).collect()}
    total = sum(counts.values())
    reported = {r.word: r.est_count for r in words.approx_top_words(spark, sf001).collect()}
    assert {w for w, c in counts.items() if c >= 0.001 * total} <= set(reported)
    assert all(counts[w] >= 0.0005 * total for w in reported)
    assert all(abs(est - counts[w]) <= 0.0001 * total for w, est in reported.items())
