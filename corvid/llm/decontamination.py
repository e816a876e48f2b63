"""Finds benchmark items inside documents, by MinHash containment search.

An item of forty words in a document of ten thousand has a tiny Jaccard similarity, so similarity
signatures of whole documents would miss it.  Containment can be searched from the item's side:
the item keeps a sketch of its smallest shingle hashes, and a document that contains most of the
item contains most of that sketch.  Items are partitioned by size, and each partition demands as
many hits as a contained item of its sizes is certain to give but for one chance in a million.
Documents with enough hits are then checked on all shingles of the item.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil, comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corvid.llm.stored import stored
from corvid.llm.text_statistics import joined_hashes
from corvid.llm.working_columns import keeps_callers_columns

#: Share of an item's shingles that a document must hold.
CONTAINMENT = 0.8
#: Shingle hashes that an item keeps.
SKETCH = 16
#: Accepted chance to miss a contained item.
MISS = 1e-6


def _words() -> Column:
    """The words of ``text``: runs of letters, marks and digits in lower case."""
    return F.array_remove(F.split(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}\p{M}\p{N}]+"), "")


def _runs(n: int) -> Column:
    """Hashes of each run of ``n`` words, equal to that of an item of these words."""
    starts = F.sequence(F.lit(1), F.size("_words") - n + 1)
    runs = F.transform(starts, lambda k: F.xxhash64(F.slice("_words", k, n)))
    return F.when(F.size("_words") >= n, runs).otherwise(F.array().cast("array<bigint>"))


def _with_shingles(rows: DataFrame, short: Sequence[int] = ()) -> DataFrame:
    """Adds ``shingles``: hashes of each run of five words; of all words if there are fewer.

    Runs of as many words as ``short`` names are added.
    """
    staged = rows.select("*", _words().alias("_words"))
    staged = staged.select("*", joined_hashes("_words", 1, F.size("_words") - 1).alias("_pairs"))
    staged = staged.select("*", joined_hashes("_pairs", 2, F.size("_words") - 3).alias("_fours"))
    fives = F.slice(F.zip_with("_fours", F.slice("_words", 5, F.greatest(F.size("_words"), F.lit(1))), lambda x, y: F.xxhash64(x, y)), 1, F.greatest(F.size("_words") - 4, F.lit(1)))
    whole = F.when(F.size("_words") > 0, F.array(F.xxhash64("_words"))).otherwise(F.array().cast("array<bigint>"))
    shingles = F.when(F.size("_words") >= 5, fives).otherwise(whole)
    return staged.select("*", (F.concat(shingles, *[_runs(n) for n in short]) if short else shingles).alias("shingles")).drop("_words", "_pairs", "_fours")


def hits_needed(size: int, sketch: int = SKETCH) -> int:
    """Most hits that a contained item of ``size`` shingles gives but for a chance of ``MISS``."""
    sketch, held = min(sketch, size), ceil(CONTAINMENT * size)
    missed = 0.0
    for hits in range(sketch + 1):
        missed += comb(held, hits) * comb(size - held, sketch - hits) / comb(size, sketch)
        if missed > MISS:
            return max(hits, 1)
    return sketch


def _items(benchmark: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All shingles of each item with its size, and the sketches with the hits that they need."""
    shingles = _with_shingles(benchmark.where("item_id is not null").select("item_id", "text"))
    full = stored(shingles.select("item_id", F.array_distinct("shingles").alias("shingles")).where(F.size("shingles") > 0).distinct(), "items")
    partition = F.floor(F.log2(F.size("shingles"))).cast("int")
    needed = F.array(*[F.lit(min(hits_needed(n) for n in {2**k + j * max(1, 2**k // 16) for j in range(min(16, 2**k))})) for k in range(12)])
    sketch = F.slice(F.array_sort("shingles"), 1, SKETCH)
    sketches = full.select("item_id", F.get(needed, F.least(partition, F.lit(11))).alias("needed"), F.explode(sketch).alias("shingle"))
    every = full.select("item_id", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    return stored(every, "item-shingles"), stored(sketches, "item-sketches")


def _row_key():
    return F.xxhash64("doc_id", "text")


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document and an item it contains: ``doc_id``, ``item_id``, ``containment``, ``row_key``.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``.  A document
    contains an item when it holds at least ``CONTAINMENT`` of the item's distinct runs of five
    words.  An item of fewer than five words is contained where its words follow one another.
    Null or wordless texts contain nothing and are contained nowhere; items without an id are left
    out, and items that share one id are searched as given and reported under it.  Rows that repeat
    a document give one pair; documents without an id are searched too.
    """
    every, sketches = _items(benchmark)
    lengths = benchmark.where("item_id is not null").select(F.size(_words()).alias("n")).where("n between 1 and 4").distinct()
    short = sorted(row.n for row in lengths.collect())
    keyed = docs.select("doc_id", F.col("text").cast("string").alias("text")).select("*", _row_key().alias("row_key"))
    # explode() would let the optimiser test the array's size below, computing it many times over.
    hits = _with_shingles(keyed, short).select("row_key", F.explode_outer("shingles").alias("shingle")).join(sketches, "shingle")
    likely = hits.groupBy("row_key", "item_id", "needed").agg(F.count_distinct("shingle").alias("hits")).where("hits >= needed")
    likely = stored(likely.select("row_key", "item_id").distinct(), "likely-leaks")
    suspects = _with_shingles(keyed.join(likely.select("row_key").distinct(), "row_key"), short).select("row_key", "doc_id", F.explode_outer("shingles").alias("shingle"))
    found = suspects.join(every, "shingle").join(likely, ["row_key", "item_id"])
    counted = found.groupBy("row_key", "doc_id", "item_id", "size").agg(F.count_distinct("shingle").alias("held"))
    return stored(counted.select("doc_id", "item_id", (F.col("held") / F.col("size")).alias("containment"), "row_key").where(F.col("containment") >= CONTAINMENT), "leaks")


@keeps_callers_columns
def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item (see ``find_leaks``)."""
    leaked = find_leaks(docs, benchmark).select(F.col("row_key").alias("_leaked")).distinct()
    return docs.join(leaked, F.xxhash64("doc_id", F.col("text").cast("string")) == F.col("_leaked"), "left_anti")
