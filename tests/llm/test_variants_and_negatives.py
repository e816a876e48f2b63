"""Spelling variants and hard negatives against plain Python over all pairs."""

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from corvid.llm.hard_negatives import hard_negatives
from corvid.llm.spelling_variants import spelling_variants, text_words

VECTORS = "vec_id long, label int, embedding array<float>, id string, slot int"


def _one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def _variants(counts: Counter) -> list[tuple]:
    words = {word: n for word, n in counts.items() if len(word) >= 6 and n >= 5}
    near = {word: [other for other in words if _one_edit(word, other)] for word in words}
    best = {word: min(others, key=lambda other: (-words[other], other)) for word, others in near.items() if others}
    form = {word: other for word, other in best.items() if words[other] >= 5 * words[word]}
    rows = []
    for word, n in words.items():
        root = word
        while root in form:
            root = form[root]
        rows.append((word, form.get(word), root, n, len(near[word]), words.get(form.get(word))))
    return sorted(rows, key=str)


def test_variants_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(3)
    counts = Counter({"aaaaaa": 5, "aaaaaaa": 30, "aaaaaaaa": 900, "éaaaaa": 7, "öaaaaa": 7, "bbbbb": 50, "zaaaaa": 4})
    for _ in range(250):
        word = "".join(draw.choices("abé", k=draw.randint(5, 8)))
        counts[word] += draw.choice([3, 5, 6, 30, 160])
    rows = [(word, "clashing") for word, n in counts.items() for _ in range(n)] + [(None, None)]
    found = spelling_variants(spark.createDataFrame(rows, "word string, turned string"))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, found.collect()), key=str) == _variants(counts)
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0


def test_words_of_texts(spark):
    rows = [(1, "Don't ÉCOLE×Ab_c9D"), (2, None), (3, ""), (None, "X" * 100_000), (1, "日本 ß")]
    found = text_words(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((row.doc_id, row.word) for row in found) == Counter([(1, "don"), (1, "t"), (1, "École×ab"), (1, "c"), (1, "d"), (None, "x" * 100_000), (1, "ß")])


def _negatives(rows: list[tuple], every: int) -> list[tuple]:
    vectors = {row[0]: (row[1], np.floor(np.array(row[2], np.float32).astype(float) * 256).astype(int)) for row in rows}
    out = []
    for anchor, (label, own) in vectors.items():
        if anchor % every:
            continue
        scored = sorted((-int(own @ other), key) for key, (_, other) in vectors.items() if key != anchor)
        for less, positive in [x for x in scored if vectors[x[1]][0] == label][:5]:
            fitting = [x for x in scored if vectors[x[1]][0] != label and 50 * -less <= 100 * -x[0] <= 95 * -less]
            out += [(anchor, positive, rank, key, -less, -score) for rank, (score, key) in enumerate(fitting[:3], 1)]
    return sorted(out)


def test_negatives_equal_a_comparison_of_all_pairs(spark):
    draw = np.random.default_rng(5)
    rows = [(k, int(draw.integers(4)), draw.normal(0, 1, 3).round(1).tolist(), "clashing", 1) for k in range(400)]
    rows += [(400 + k, 3, [1.0, 1.0, 1.0], None, None) for k in range(300)]
    rows += [(1000, 9, [1.0, 0.5, 0.5], None, None), (1010, 1, [0.0, 0.0, 0.0], None, None)]
    unusable = [(1020, None, [1.0] * 3, "", 0), (1030, 1, None, "", 0), (1040, 1, [1.0, None, 1.0], "", 0), (1050, 1, [1.0, float("nan"), 1.0], "", 0), (1060, 1, [float("-inf")] * 3, "", 0), (1070, 1, [], "", 0), (None, 1, [1.0] * 3, "", 0)]
    table = spark.createDataFrame([*rows, *unusable, *rows[:20]], VECTORS).repartition(5)
    found = hard_negatives(table, F.col("id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == _negatives(rows, 10)
    assert hard_negatives(table.limit(0), F.col("id") % 10 == 0).count() == 0


def test_large_components_are_scored_exactly(spark):
    rows = [(0, 1, [3e5 + 0.25, 1.0], "", 0), (10, 1, [3e5, 7.0], "", 0), (11, 2, [2e5, 9.0], "", 0), (12, 2, [2e5, 8.99], "", 0)]
    found = hard_negatives(spark.createDataFrame(rows, VECTORS), F.col("id") == 0)
    assert sorted(map(tuple, found.collect())) == [row for row in _negatives(rows, 10) if row[0] == 0]
