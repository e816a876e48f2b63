"""Results stay exact when one file, one word or one group of copies holds a large share of rows.

The inputs are made up for the tests: one file holds most lines and one word more than a third
of all tokens; every result is compared with a plain Python count of the same rows.
"""

import random
from collections import Counter

import pytest

from corvid.plans import words

VOCABULARY = [f"w{i}" for i in range(300)] + ["The", "the", "the,", "é", "雨"]


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(11)
    rows = []
    for n in range(6000):
        file_id = 1 if n % 10 < 7 else rng.randint(2, 40)
        tokens = ["hot"] * rng.randint(1, 4) + [rng.choice(VOCABULARY) for _ in range(rng.randint(0, 5))]
        rng.shuffle(tokens)
        rows.append((file_id, n, "  ".join(tokens) if n % 7 == 0 else " ".join(tokens)))
    rows += [rows[5]] * 2500  # one line loaded many times
    return spark.createDataFrame(rows, "file_id long, line_no long, value string").repartition(5), rows


def _tokens(value):
    return value.split()


def test_counts_with_a_hot_word(skewed):
    df, rows = skewed
    expected = Counter(t for _, _, v in rows for t in _tokens(v))
    got = {r.word: r["count"] for r in words.word_counts(df).collect()}
    assert got == dict(expected)
    assert expected["hot"] > sum(expected.values()) / 3


def test_top_words_per_file_with_a_hot_file(skewed):
    df, rows = skewed
    per_file = {}
    for f, _, v in rows:
        per_file.setdefault(f, Counter()).update(_tokens(v))
    expected = {
        (f, i + 1, w, c)
        for f, counts in per_file.items()
        for i, (w, c) in enumerate(sorted(counts.items(), key=lambda x: (-x[1], x[0].encode("utf-8")))[:10])
    }
    got = {(r.file_id, r.rank, r.word, r["count"]) for r in words.top_words_per_file(words.word_counts_per_file(df)).collect()}
    assert got == expected


def test_repeated_loads_count_once(skewed):
    df, rows = skewed
    unique = set(rows)
    expected = Counter(t for _, _, v in unique for t in _tokens(v))
    got = {r.word: r["count"] for r in words.distinct_line_counts(df).collect()}
    assert got == dict(expected)


def test_document_frequency_with_a_hot_file(skewed):
    df, rows = skewed
    files = {}
    for f, _, v in rows:
        for t in _tokens(v):
            files.setdefault(t, set()).add(f)
    got = {r.word: r.n_files for r in words.document_frequency(df).collect()}
    assert got == {w: len(fs) for w, fs in files.items()}
