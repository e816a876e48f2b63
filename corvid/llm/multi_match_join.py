"""A similarity join of documents on shared word runs, with adaptive multi-match prefixes.

The shingles of every document are put in one order, rare ones first.  Two sets of which at least T
shingles must agree share one of their first n - T + 1 shingles, and m of the first n - T + m.  A longer
prefix reads more lists of documents but leaves fewer candidates, as they must share more.  So each
document takes the m for which the estimated cost of both is least, and a pair is a candidate when it
shares as many prefix shingles as the less demanding of the two asks for, and as many as its sizes ask.

Any order gives right results; a good one keeps lists short.  It comes from a count of all shingles in a
fixed number of buckets, so its size does not grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvid.llm.shingle_groups import exact_groups, set_keys, with_groups
from corvid.llm.stored import stored
from corvid.llm.word_hashes import shingle_set
from corvid.operators.components import connected_components

#: Buckets in which shingles are counted, and how many of them travel as one row.
BUCKETS, SLICE = 1 << 22, 1 << 16
#: Most prefix shingles that a document may ask a partner to share.
MOST_MATCHES = 8
#: Cost of comparing two documents in full, in entries read from a list.
COMPARISON = 20
#: Documents with the same prefix shingle of which all pairs are counted; longer lists are held together.
PAIRED = 64
_STEPS = 4


def _fingerprints(width: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(text, width) for text in batch["text"]]
            keys = np.array([set_keys(x) for x in sets], np.int64).reshape(-1, 2)
            yield pd.DataFrame({"id": batch["id"].array, "n_shingles": [len(x) for x in sets], "key_a": keys[:, 0], "key_b": keys[:, 1]})

    return run


def _count(width: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, waiting = np.zeros(BUCKETS, np.uint32), []

        def add() -> None:
            places, n = np.unique(np.concatenate(waiting) & np.uint64(BUCKETS - 1), return_counts=True)
            counts[places.astype(np.int64)] += n.astype(np.uint32)
            waiting.clear()

        for batch in batches:
            for text in batch["text"]:
                waiting.append(shingle_set(text, width))
                if len(waiting) == 1000:
                    add()
        if waiting:
            add()
        for k in range(0, BUCKETS, SLICE):
            part = counts[k : k + SLICE]
            if part.any():
                yield pd.DataFrame({"slice": [k // SLICE], "counts": [part.astype(np.min_scalar_type(part.max())).tobytes()]})

    return run


def _add_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for k, counts in zip(batch["slice"], batch["counts"]):
            sums[k] = sums.get(k, 0) + np.frombuffer(counts, f"u{len(counts) // SLICE}").astype(np.int64)
    for k, counts in sums.items():
        yield pd.DataFrame({"slice": [k], "classes": [np.round(_STEPS * np.log2(counts + 1)).astype(np.uint8).tobytes()], "n": [int(counts.sum())]})


def frequency_classes(texts: DataFrame, width: int) -> tuple[np.ndarray, float]:
    """The frequency class of each bucket, four to a power of two, and the mean count of a bucket."""
    counted = texts.select("text").mapInPandas(_count(width), "slice int, counts binary")
    # One row per slice and one byte per bucket, whatever the corpus.
    rows = counted.repartition(BUCKETS // SLICE, "slice").mapInPandas(_add_counts, "slice int, classes binary, n long").collect()
    classes = np.zeros(BUCKETS, np.uint8)
    for row in rows:
        classes[row.slice * SLICE : (row.slice + 1) * SLICE] = np.frombuffer(row.classes, np.uint8)
    return classes, sum(row.n for row in rows) / BUCKETS


def adaptive_prefix(shingles: np.ndarray, classes: np.ndarray, mean: float, percent: int) -> tuple[np.ndarray, int]:
    """The prefix of a set, as numbers that sort rare shingles first, and how many a partner must share."""
    n = len(shingles)
    agreeing = -(-percent * n // 100)
    ordered = np.sort((classes[(shingles & np.uint64(BUCKETS - 1)).astype(np.int64)].astype(np.uint64) << np.uint64(55)) | (shingles >> np.uint64(9)))
    matches = np.arange(1, min(MOST_MATCHES, agreeing) + 1)
    ends = n - agreeing + matches
    others = np.maximum(0, 2 ** ((ordered[: ends[-1]] >> np.uint64(55)) / _STEPS) - 2 - mean)
    listed = np.cumsum(others)[ends - 1]
    best = int(np.argmin(ends + listed * (1 + COMPARISON / matches)))
    return ordered[: ends[best]], int(matches[best])


def _prefixes(shared, width: int, percent: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        classes, mean = shared.value
        for batch in batches:
            rows = []
            for key, text in zip(batch["id"], batch["text"]):
                shingles = shingle_set(text, width)
                if len(shingles):
                    tokens, matches = adaptive_prefix(shingles, classes, mean, percent)
                    rows.append((key, len(shingles), matches, int(tokens[-1]), tokens.view(np.int64)))
            yield pd.DataFrame(rows, columns=["id", "n", "matches", "last", "tokens"])

    return run


def _enough_shared(pairs: DataFrame, prefixes: DataFrame, percent: int) -> DataFrame:
    """Pairs whose number of ``shared`` prefix shingles leaves room for a similarity of ``percent``.

    Shingles up to the end of the prefix that ends first are all counted, but for the ``uncounted`` ones
    of a document; of those after it no more can agree than that document has left.
    """
    sizes = prefixes.select("id", F.struct("n", "matches", "last", "uncounted", (F.col("n") - F.size("tokens")).alias("left")).alias("own"))
    both = pairs.join(sizes.toDF("a", "own"), "a").join(sizes.toDF("b", "other"), "b")
    shared = F.col("shared") + F.least("own.uncounted", "other.uncounted")
    left = F.when(F.col("own.last") <= F.col("other.last"), F.col("own.left")).otherwise(F.col("other.left"))
    enough = (100 + percent) * (shared + left) >= percent * (F.col("own.n") + F.col("other.n"))
    alike = 100 * F.least("own.n", "other.n") >= percent * F.greatest("own.n", "other.n")
    return both.where(alike & enough & (shared >= F.least("own.matches", "other.matches"))).select("a", "b")


def _candidates(texts: DataFrame, unique: DataFrame, width: int, percent: int) -> DataFrame:
    """Links that hold documents together which share enough of their prefixes.

    All pairs of a short list are counted.  A long list is held together by a link from each document to
    the first, so links grow with its length and not with the square.  Only shingles of the shortest
    prefixes, which leave out the commonest ones, hold a list together: similar documents share one of
    those, and if that has a short list, they are counted there.
    """
    shared = texts.sparkSession.sparkContext.broadcast(frequency_classes(texts, width))
    prefixes = texts.where("id is not null").mapInPandas(_prefixes(shared, width, percent), "id long, n int, matches int, last long, tokens array<long>")
    prefixes = stored(prefixes.join(unique.select("id"), "id", "left_semi"), "prefixes")
    tokens = prefixes.select("id", (F.size("tokens") - F.col("matches")).alias("end"), F.posexplode("tokens").alias("at", "token"))
    tokens = tokens.select("token", "id", (F.col("at") <= F.col("end")).alias("rare"))
    lists = tokens.groupBy("token").agg(F.count("*").alias("length"), F.min(F.when(F.col("rare"), F.col("id"))).alias("first"))
    listed = stored(tokens.join(stored(lists.where("length > 1"), "prefix-lists"), "token"), "listed-documents")
    short, long = listed.where(F.col("length") <= PAIRED), listed.where(F.col("length") > PAIRED)
    near = short.select("token", "id").join(short.select("token", F.col("id").alias("other")), "token").where("id < other")
    pairs = near.groupBy(F.col("id").alias("a"), F.col("other").alias("b")).agg(F.count("*").alias("shared"))
    uncounted = long.groupBy("id").agg(F.count("*").alias("uncounted"))
    prefixes = prefixes.join(uncounted, "id", "left").fillna(0, "uncounted")
    together = long.where("rare and id <> first").select(F.col("first").alias("a"), F.col("id").alias("b")).distinct()
    return _enough_shared(pairs, prefixes, percent).union(together)


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The group of similar documents of each document: ``doc_id``, ``n_shingles``, ``component_id``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Words are runs of characters
    other than white space with A-Z lower-cased; a document's set holds its distinct runs of
    ``width`` words, or all its words as one run if it has fewer.  Documents are linked when the
    intersection of their sets is at least ``percent`` hundredths of the union; no link is missed.
    ``component_id`` is the smallest id reachable over links.

    A null or blank text has an empty set and stays alone.  Rows that repeat an id all come back.  A row
    without an id is never linked and has a null component.  An empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    prints = stored(texts.mapInPandas(_fingerprints(width), "id long, n_shingles long, key_a long, key_b long"), "fingerprints")
    sets = prints.where("n_shingles > 0 and id is not null").groupBy("key_a", "key_b", "n_shingles")
    unique = stored(sets.agg(F.min("id").alias("id"), F.count("*").alias("copies")), "distinct-sets")
    families = connected_components(_candidates(texts, unique, width, percent))
    families = families.union(families.select("component", "component").distinct()).toDF("id", "family")
    return with_groups(prints, unique, exact_groups(texts, families.join(unique.select("id", "n_shingles"), "id"), width, percent))
