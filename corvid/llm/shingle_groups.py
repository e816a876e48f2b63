"""Groups of documents with similar shingle sets, decided on the full sets.

A similarity join first finds families: groups of documents that may be similar, so that no two similar
ones are in different families.  This module turns families into exact groups.  A family that fits
one task is compared there.  A larger one is dealt into blocks, with a few of its members, the leaders,
in every block, which settles most of it: what is linked in one block is linked through the leaders to
the rest.  Only documents that are still apart from the family's main group then meet all its blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvid.llm.stored import stored
from corvid.llm.word_hashes import mix, shingle_set
from corvid.operators.components import connected_components

#: Shingles of a block, and documents of a larger family that are in every one of its blocks.
BLOCK_SHINGLES, LEADERS = 1_000_000, 16


def set_keys(shingles: np.ndarray) -> list[int]:
    """Two 64-bit sums that tell one set from another."""
    return [int(mix(shingles ^ np.uint64(salt)).sum(dtype=np.uint64).astype(np.int64)) for salt in (1, 2)]


def exact_links(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join each document to the smallest id reachable over pairs whose full sets agree.

    Intersections of one set with all others are counted at once from the documents that hold each
    shingle.  Every pair is decided on exact whole numbers.
    """
    order = np.argsort(ids, kind="stable")
    ids, sets = ids[order], [sets[k] for k in order]
    sizes = np.array([len(s) for s in sets])
    values, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    by_value = np.argsort(values, kind="stable")
    values, owners = values[by_value], owners[by_value]
    left, links, indexed = sizes > 0, [], len(ids)
    for first in range(len(ids)):
        if not left[first]:
            continue
        left[first], front = False, [first]
        while front:
            one = front.pop()
            if 2 * left.sum() < indexed:  # linked documents need no more counting
                held = left[owners]
                values, owners, indexed = values[held], owners[held], left.sum()
            start, end = np.searchsorted(values, sets[one]), np.searchsorted(values, sets[one], "right")
            counts = end - start
            held = np.repeat(start - np.append(0, np.cumsum(counts)[:-1]), counts) + np.arange(counts.sum())
            common = np.bincount(owners[held], minlength=len(ids))
            near = np.flatnonzero(left & (100 * common >= percent * (sizes + sizes[one] - common)))
            left[near] = False
            front += near.tolist()
            links += [(int(ids[first]), int(x)) for x in ids[near]]
    return links


def _sets(width: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.drop(columns="text").assign(shingles=[shingle_set(text, width).tobytes() for text in batch["text"]])

    return run


def _compare(percent: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for ids, sets in zip(batch["ids"], batch["sets"]):
                links = exact_links(np.asarray(ids), [np.frombuffer(x, np.uint64) for x in sets], percent)
                yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return run


def _links(texts: DataFrame, dealt: DataFrame, width: int, percent: int) -> DataFrame:
    """Links within each part of a family; ``dealt`` has ``id``, ``family`` and the ``parts`` of a document."""
    sets = texts.join(dealt, "id").select("id", "family", "parts", "text").mapInPandas(_sets(width), "id long, family long, parts array<long>, shingles binary")
    members = sets.select("id", "family", F.explode("parts").alias("part"), "shingles").groupBy("family", "part").agg(F.collect_list(F.struct("id", "shingles")).alias("members"))
    return members.select(F.col("members.id").alias("ids"), F.col("members.shingles").alias("sets")).mapInPandas(_compare(percent), "a long, b long")


def exact_groups(texts: DataFrame, families: DataFrame, width: int, percent: int) -> DataFrame:
    """The smallest id that each document of a family is linked to, by chains: ``id``, ``component``.

    ``texts`` has ``id`` and ``text``, ``families`` has ``id``, ``family`` and ``n_shingles``.  Two
    documents are linked when their sets of shingles of ``width`` words have an intersection of at
    least ``percent`` hundredths of the union.  Documents that are the smallest of their group are
    left out.
    """
    totals = families.groupBy("family").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"), F.count("*").alias("size"))
    members = stored(families.join(totals, "family").select("id", "family", "n_shingles", "blocks", "size").distinct(), "family-members")
    block, every = F.pmod(F.xxhash64("id"), "blocks"), F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    leads = F.pmod(F.xxhash64("id", F.lit("leader")), F.ceil(F.col("size") / LEADERS)) == 0
    first = stored(_links(texts, members.select("id", "family", F.when(leads, every).otherwise(F.array(block)).alias("parts")), width, percent), "leader-links")
    large = members.where("blocks > 1")
    if large.isEmpty():
        return connected_components(first)
    groups = large.join(connected_components(first), "id", "left").withColumn("group", F.coalesce("component", "id")).drop("component")
    groups = stored(groups, "first-groups")
    main = groups.groupBy("family", "group").agg(F.count("*").alias("n")).groupBy("family").agg(F.max_by("group", "n").alias("main"))
    apart = groups.join(main, "family").withColumn("apart", F.col("group") != F.col("main"))
    rests = apart.where("apart").groupBy("family").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("rests"))
    # Part r * blocks + b holds block b of the family and share r of the documents that are apart.
    share = F.pmod(F.xxhash64("id", F.lit("share")), "rests")
    own = F.transform(F.sequence(F.lit(0).cast("long"), F.col("rests") - 1), lambda r: r * F.col("blocks") + block)
    meets = F.when(F.col("apart"), F.transform(every, lambda b: share * F.col("blocks") + b)).otherwise(F.array().cast("array<long>"))
    again = stored(apart.join(rests, "family").select("id", "family", F.array_distinct(F.concat(own, meets)).alias("parts")), "documents-apart")
    return connected_components(first.union(_links(texts, again, width, percent)))


def with_groups(prints: DataFrame, unique: DataFrame, groups: DataFrame) -> DataFrame:
    """``prints`` (``id``, ``n_shingles``, ``key_a``, ``key_b``) as ``doc_id``, ``n_shingles``, ``component_id``.

    ``unique`` has the smallest ``id`` of each set with its number of ``copies``, ``groups`` what
    :func:`exact_groups` found for those ids.
    """
    labels = unique.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    changed = labels.where("copies > 1 or component <> id").select("key_a", "key_b", F.col("n_shingles").alias("size"), "component")
    same = (prints["key_a"] == changed["key_a"]) & (prints["key_b"] == changed["key_b"]) & (prints["n_shingles"] == changed["size"]) & (prints["n_shingles"] > 0)
    component = F.when(prints["id"].isNotNull(), F.coalesce(changed["component"], prints["id"]))
    return prints.join(changed, same, "left").select(prints["id"].alias("doc_id"), "n_shingles", component.alias("component_id"))
