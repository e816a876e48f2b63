"""Document-level operators against brute force on small made-up rows, odd ones included."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from corvid.llm import near_duplicates as near
from corvid.llm import multi_match_join, shingle_groups
from corvid.llm import repeated_passages as passages
from corvid.llm.decision_lists import DecisionList, good_documents, learn_quality_rules, quality_verdicts
from corvid.llm.decontamination import find_leaks, hits_needed, remove_contaminated
from corvid.llm.repeated_passages import common_words, repeated_passages
from corvid.llm.site_boilerplate import remove_boilerplate
from corvid.llm.stored import stored
from corvid.operators.components import connected_components

SCHEMA = "doc_id long, text string, source string"


def _prose(draw: random.Random, n: int) -> list[str]:
    return ["".join(draw.choice("abcdefghij") for _ in range(draw.randint(2, 7))) for _ in range(n)]


def _edited(draw: random.Random, words: list[str], share: float) -> list[str]:
    return [draw.choice(["x", "y", "z"]) * 3 if draw.random() < share else word for word in words]


@pytest.fixture(scope="module")
def copies():
    """Made-up documents: families of edited copies, exact copies, odd rows and a repeated id."""
    draw = random.Random(5)
    rows = []
    for family in range(12):
        base = _prose(draw, 120)
        rows += [(len(rows) + k, " ".join(_edited(draw, base, draw.random() * 0.12)), "a") for k in range(family)]
    rows += [(1000, "Same Words", "a"), (1001, "same\twords", "b"), (1002, "word", None), (1003, "", "a"), (1004, None, "a"), (1005, " \n ", "a")]
    return [*rows, rows[3], (None, rows[5][1], "a")]


def _groups(rows, width, percent):
    sets = {}
    for doc, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        k = min(width, len(words))
        if doc is not None:
            sets[doc] = {tuple(words[i : i + k]) for i in range(len(words) - k + 1)} if words else set()
    group = {doc: doc for doc in sets}
    for a in sorted(sets):
        for b in sets:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                one, two = sorted((group[a], group[b]))
                group = {doc: one if g == two else g for doc, g in group.items()}
    return sets, group


@pytest.mark.parametrize("width,small", [(2, 1000), (5, 1000), (2, 4)])
def test_near_duplicates_equal_all_pairs(spark, copies, monkeypatch, width, small):
    monkeypatch.setattr(near, "SMALL_NODE", small)  # 4: larger nodes branch further
    monkeypatch.setattr(shingle_groups, "BLOCK_SHINGLES", 1_000_000 if small > 4 else 300)
    sets, group = _groups(copies, width, 80)
    found = near.near_duplicates(spark.createDataFrame(copies, SCHEMA), width, 80).collect()
    assert len(found) == len(copies)
    for row in found:
        if row.doc_id is None:
            assert row.component_id is None and row.kept
        else:
            assert (row.n_shingles, row.component_id, row.kept) == (len(sets[row.doc_id]), group[row.doc_id], group[row.doc_id] == row.doc_id)


@pytest.mark.parametrize("width,percent,paired,block", [(4, 85, 64, 1_000_000), (2, 80, 64, 300), (4, 85, 2, 300), (1, 60, 3, 200), (2, 100, 64, 300)])
def test_multi_match_join_equals_all_pairs(spark, copies, monkeypatch, width, percent, paired, block):
    monkeypatch.setattr(multi_match_join, "PAIRED", paired)  # 2: longer lists are held together
    monkeypatch.setattr(shingle_groups, "BLOCK_SHINGLES", block)  # 300: a few documents to a block
    monkeypatch.setattr(shingle_groups, "LEADERS", 2)
    sets, group = _groups(copies, width, percent)
    found = multi_match_join.similar_groups(spark.createDataFrame(copies, SCHEMA), width, percent).collect()
    assert sorted(((row.doc_id, row.n_shingles, row.component_id) for row in found if row.doc_id is not None)) == sorted((doc, len(sets[doc]), group[doc]) for doc, _, _ in copies if doc is not None)
    assert [row.component_id for row in found if row.doc_id is None] == [None]
    assert multi_match_join.similar_groups(spark.createDataFrame([], SCHEMA), width, percent).count() == 0


def test_compared_pairs_grow_with_a_group_and_not_with_its_square(spark, monkeypatch):
    # Made-up texts: near copies of one text, each with a few words of its own.
    draw, compared = random.Random(8), []
    base, enough = _prose(draw, 200), multi_match_join._enough_shared
    monkeypatch.setattr(multi_match_join, "_enough_shared", lambda pairs, *rest: compared.append(pairs.count()) or enough(pairs, *rest))
    texts = stored(spark.createDataFrame([(k, " ".join(_edited(draw, base, 0.03))) for k in range(600)], "id long, text string"), "near-copies")
    multi_match_join._candidates(texts, texts.select("id"), 4, 85)
    assert 0 < sum(compared) < 50 * 600


def test_prefixes_share_what_they_ask_for():
    draw = np.random.default_rng(2)
    classes = draw.integers(0, 60, multi_match_join.BUCKETS).astype(np.uint8)
    asked = set()
    for _ in range(2000):
        both, n = draw.integers(0, 2**64, 60, dtype=np.uint64), draw.integers(1, 60)
        spare = draw.integers(0, max(1, n * 15 // 85 + 1), 2)
        sets = [np.unique(np.append(both[:n], draw.integers(0, 2**64, k, dtype=np.uint64))) for k in spare]
        if 100 * n < 85 * (n + spare.sum()):
            continue
        (a, m), (b, k) = (multi_match_join.adaptive_prefix(x, classes, draw.choice([0, 100]), 85) for x in sets)
        assert len(np.intersect1d(a, b)) >= min(m, k)
        asked |= {m, k}
    assert len(asked) > 3


def test_large_nodes_that_branch_again_lose_no_pair(spark, copies, monkeypatch):
    monkeypatch.setattr(near, "SMALL_NODE", 4)
    monkeypatch.setattr(near, "MOST_PAIRS", 5)
    _, group = _groups(copies, 2, 80)
    found = near.near_duplicates(spark.createDataFrame(copies, SCHEMA), 2, 80).where("doc_id is not null").collect()
    assert {row.doc_id: row.component_id for row in found} == group


def test_ten_thousand_near_copies_are_one_group(spark):
    # Made-up texts: each has 200 shingles in common with every other and 20 of its own.
    common = " ".join(f"w{k}" for k in range(204))
    own = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(20)), lambda k: F.concat(F.lit("d"), "id", F.lit("x"), k)), " ")
    docs = spark.range(10_000).select(F.col("id").alias("doc_id"), F.concat(F.lit(common + " "), own).alias("text"))
    found = near.near_duplicates(docs).groupBy("component_id").count().collect()
    assert [tuple(row) for row in found] == [(0, 10_000)]


def test_one_document_of_each_group_stays(spark, copies):
    _, group = _groups(copies, 5, 80)
    left = near.drop_near_duplicates(spark.createDataFrame(copies, SCHEMA)).collect()
    assert sorted(row.doc_id for row in left if row.doc_id is not None) == sorted(set(group.values()))
    assert sum(row.doc_id is None for row in left) == 1


def test_components_of_chains_and_odd_links(spark):
    links = [(k + 1, k) for k in range(20)] + [(40, 41), (42, 41), (50, 50), (None, 3), (40, 41)]
    found = {row.id: row.component for row in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{k: 0 for k in range(1, 21)}, 41: 40, 42: 40}


def test_quality_statistics_and_rules(spark):
    draw = random.Random(1)
    good = [" ".join(_prose(draw, 60)) for _ in range(150)]
    bad = [" | ".join(_prose(draw, 60)) for _ in range(60)]
    rows = [(k, text, None) for k, text in enumerate([*good, *bad])]
    docs = spark.createDataFrame([*rows, (None, None, "s"), (900, "", "s"), (901, "w " * 30_000, "s"), (902, "a b\na b\n\n", "s")], SCHEMA)
    labels = spark.createDataFrame([(k, int(k < 150)) for k in range(0, 210, 2)] + [(1, None), (3, 0), (3, 1)], "doc_id long, quality int")
    rules = learn_quality_rules(docs, labels)
    found = {row.doc_id: row for row in quality_verdicts(docs, rules).collect()}
    assert [found[k].kept for k in range(210)] == [k < 150 for k in range(210)]
    assert (found[901].n_words, found[901].n_repeat_words, found[901].base_failed) == (30_000, 30_000, True)
    assert (found[902].n_dup_lines, found[None].n_words, found[900].kept) == (1, 0, False)
    for k in range(205, 210):
        words = bad[k - 150].split()
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        covered = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        assert (found[k].n_words, found[k].n_symbols, found[k].n_repeat_words) == (len(words), 59, len(covered))
    kept = good_documents(docs, rules)
    assert kept.columns == docs.columns and kept.count() == 150
    assert quality_verdicts(docs.limit(0), DecisionList()).count() == 0
    assert learn_quality_rules(docs, labels.limit(0)) == DecisionList()


def test_boilerplate_is_judged_per_site(spark):
    rows = [(k, f"menu\nstory {k}\n", "a" if k < 40 else "b") for k in range(80)]
    rows = [(k, text if k < 42 else text.replace("menu", f"m{k}"), site) for k, text, site in rows]
    odd = [(100, None, "a"), (101, "menu", "a"), (102, "menu\nx", None), (103, "", "a"), (None, "menu\ny", "a")]
    found = remove_boilerplate(spark.createDataFrame([*rows, *odd], SCHEMA)).collect()
    text = {row.doc_id: row.text for row in found}
    assert len(found) == 85 and text[5] == "story 5\n" and text[40] == "menu\nstory 40\n"
    assert (text[100], text[101], text[102], text[103], text[None]) == (None, "", "menu\nx", "", "y")
    assert {row.doc_id: row.n_dropped_lines for row in found}[101] == 1


def test_leaks_equal_exact_containment(spark):
    draw = random.Random(2)
    items = [(k, " ".join(_prose(draw, n)), "x") for k, n in enumerate((3, 5, 9, 20, 45, 300))] + [(90, None, "x"), (91, "...", "x"), (None, "a b c d e f", "x")]
    docs = [(k, " ".join(_prose(draw, 500)) + " " + (items[k % 6][1] or "").upper() + ", " + " ".join(_prose(draw, 40)), "s") for k in range(12)]
    docs += [(50, items[0][1], "s"), (51, " ".join(items[5][1].split()[:200]), "s"), (52, " ".join(items[5][1].split()[:260]), "s"), (53, None, "s"), (None, items[4][1], "s"), docs[1]]
    frame, tests = spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, "item_id long, text string, doc_id string")
    found = {(row.doc_id, row.item_id) for row in find_leaks(frame, tests).collect()}
    assert found == {(k, k % 6) for k in range(12)} | {(50, 0), (52, 5), (None, 4)}
    assert sorted(row.doc_id for row in remove_contaminated(frame, tests).collect()) == [51, 53]
    assert [hits_needed(n) for n in (1, 5, 16)] == [1, 4, 13]
    assert find_leaks(frame.limit(0), tests).count() == 0


def test_shared_passages_are_found_and_others_left(spark):
    draw = random.Random(3)
    passage, short = _prose(draw, 80), _prose(draw, 40)
    docs = [(k, " ".join(_prose(draw, 150) + (_edited(draw, passage, 0.05) if k % 2 else short) + _prose(draw, 100)), "s") for k in range(20)]
    docs += [(30, None, "s"), (31, "a b", "s"), (None, " ".join(passage), "s"), (32, " ".join(passage), "s"), (33, "w " * 5000, "s")]
    found = repeated_passages(spark.createDataFrame(docs, SCHEMA)).collect()
    assert {row.doc_id for row in found} | {row.other_id for row in found} == {*range(1, 20, 2), 32}
    assert all(row.end - row.start >= 70 for row in found)
    assert repeated_passages(spark.createDataFrame(docs[:1], SCHEMA)).count() == 0


def test_exact_passages_are_found_beside_earlier_parts(spark):
    draw = random.Random(6)
    rows = []
    for k in range(0, 120, 4):
        n = draw.choice([50, 55, 60])
        whole = _prose(draw, n)
        parts = [whole[:45], whole[n - 45 :], whole, whole]
        rows += [(k + j, " ".join(_prose(draw, 60) + part + _prose(draw, 60)), "s") for j, part in enumerate(parts)]
    found = {(row.doc_id, row.other_id) for row in repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {(k + 3, k + 2) for k in range(0, 120, 4)} <= found


def test_edited_passages_are_found_beside_earlier_parts(spark):
    # Made-up passages: two documents have a part each, the third has all of it and the fourth an edited copy.
    draw, rows = random.Random(9), []
    for k in range(0, 120, 4):
        whole = _prose(draw, 80)
        edited = ["xyz" if place % 20 == 10 else word for place, word in enumerate(whole)]
        rows += [(k + j, " ".join(_prose(draw, 60) + part + _prose(draw, 60)), "s") for j, part in enumerate([whole[:45], whole[35:], whole, edited])]
    found = {(row.doc_id, row.other_id): row.end - row.start for row in repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(found.get((k + 3, k + 2), 0) >= 70 for k in range(0, 120, 4))


def test_common_short_pieces_do_not_pair_their_documents(spark, monkeypatch):
    # Made-up documents that share a piece too short for a passage, or one word repeated.
    draw, written = random.Random(10), {}
    piece = _prose(draw, 35)
    rows = [(k, " ".join(_prose(draw, 60) + (piece if k % 2 else ["na"] * 35) + _prose(draw, 60)), "s") for k in range(200)]

    def counted(df, purpose):
        table = stored(df, purpose)
        written[purpose] = table.count()
        return table

    monkeypatch.setattr(passages, "stored", counted)
    assert repeated_passages(spark.createDataFrame(rows, SCHEMA)).count() == 0
    assert written["open-pairs"] <= 20


def test_seeds_that_no_other_document_has_are_not_written(spark, monkeypatch):
    # Made-up documents of which two share a passage; only that passage may take room on disk.
    draw, written = random.Random(8), {}
    passage = _prose(draw, 60)
    rows = [(k, " ".join(_prose(draw, 300) + passage * (k < 2)), "s") for k in range(40)]

    def counted(df, purpose):
        table = stored(df, purpose)
        written[purpose] = table.count()
        return table

    monkeypatch.setattr(passages, "stored", counted)
    found = repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(row.doc_id, row.other_id, row.end - row.start) for row in found] == [(1, 0, 60)]
    assert max(written.values()) <= len(rows)


def test_common_words_is_the_longest_common_subsequence():
    import numpy as np

    draw = random.Random(4)
    for _ in range(200):
        a, b = ([draw.randint(0, 4) for _ in range(draw.randint(0, 12))] for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        assert common_words(np.array(a, int), np.array(b, int)) == best[-1][-1]


@pytest.mark.parametrize("copies,length,families", [(2, 60, 120), (10, 60, 30), (30, 100, 8)])
def test_passages_with_a_tenth_of_their_words_edited_are_found(spark, copies, length, families):
    # Made-up passages between made-up words; every copy has other words in a tenth of its places.
    draw, rows, passages = random.Random(7), [], []
    for _ in range(families):
        base = _prose(draw, length)
        for _ in range(copies):
            passages.append([_prose(draw, 1)[0] if draw.random() < 0.1 else word for word in base])
            rows.append((len(rows), " ".join([*_prose(draw, 80), *passages[-1], *_prose(draw, 80)]), None))
    found = {row.doc_id for row in repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()}
    alike = [k for k in range(len(rows)) if any(sum(a == b for a, b in zip(passages[k], passages[j])) >= 0.8 * length for j in range(k - k % copies, k))]
    assert len(found & set(alike)) >= 0.9 * len(alike)
