"""Near-duplicate documents by a chosen-path set similarity join.

The words of a document give its set of shingles, and two documents are linked when the Jaccard
similarity of their sets reaches the threshold.  Candidates come from independent random trees:
at each node a tree chooses one or two positions of the documents' minwise signatures, and a
document moves to the child named by its token there, so similar documents stay together with a
chance of their similarity per level.  Nodes that have become small are compared exhaustively.
In a larger node every document is held against one of them, the leader.  A group of near copies is
settled by that; documents unlike the leader are compared with the whole node in blocks, and only
nodes with too many of them branch further, several times over, so that no pair is lost on the way.

What is compared shrinks first, so that a group of copies costs no more than its members:

1. documents with equal sets are collapsed to the one with the smallest id by an aggregation;
2. in each small node, signatures that agree well enough join documents to candidate families
   (six standard errors below the threshold, so that no true link is lost to the estimate);
3. the documents of a family are compared on their full sets, with exact counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvid.llm.shingle_groups import exact_groups, set_keys, with_groups
from corvid.llm.stored import stored
from corvid.llm.word_hashes import mix, shingle_set
from corvid.llm.working_columns import keeps_callers_columns
from corvid.operators.components import connected_components

#: Positions of a signature; the estimate of a similarity of 0.8 has a standard error of 0.05.
POSITIONS = 64
#: Independent trees.  A pair of similarity 0.8 meets in a leaf of one tree with a chance of 0.64,
#: and in one of twelve with a chance above 0.99999.
TREES = 12
#: Times that a node branches anew when it is too large to compare.  A pair of similarity 0.8 is then
#: lost with a chance below 0.00001 in all trees together, however often its nodes branch.
BRANCH_AGAIN = 3
#: Levels that each tree branches before its nodes are counted.
LEVELS = 3
#: Share of nodes that choose a second position, which makes up for pairs lost on each level.
SECOND_CHOICE = 0.25
#: Most documents of a node that one task compares exhaustively, and the size of a larger one's blocks.
SMALL_NODE = 1000
#: Most pairs of a document unlike the leader with any other for which a larger node is compared in
#: blocks.  The number grows tenfold with each time that nodes branch, so branching comes to an end.
MOST_PAIRS = 20_000_000


def _salts(n: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(1, 2**63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def minwise_signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of a set under each of ``POSITIONS`` hash functions, as 16 bits each."""
    least = np.full(POSITIONS, 2**64 - 1, np.uint64)
    xors, factors = _salts(POSITIONS, 1)[:, None], _salts(POSITIONS, 2)[:, None]
    for start in range(0, len(shingles), 512):
        np.minimum(least, ((shingles[None, start : start + 512] ^ xors) * factors).min(axis=1), out=least)
    return (mix(least) & np.uint64(0xFFFF)).astype(np.uint16)


def _fingerprints(width: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                shingles = shingle_set(text, width)
                rows.append((len(shingles), *set_keys(shingles), minwise_signature(shingles).tobytes()))
            yield pd.concat([batch[["id"]], pd.DataFrame(rows, columns=["n_shingles", "key_a", "key_b", "signature"], index=batch.index)], axis=1)

    return run


def fingerprints(docs: DataFrame, width: int) -> DataFrame:
    """Per row of ``docs`` (``id``, ``text``): the size of its set, a 128-bit key of the set and its signature."""
    return docs.mapInPandas(_fingerprints(width), "id long, n_shingles long, key_a long, key_b long, signature binary")


def _branches(levels: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            tokens = np.frombuffer(b"".join(batch["signature"]), np.uint16).reshape(len(batch), POSITIONS).astype(np.uint64)
            row, node = np.arange(len(batch)), batch["node"].to_numpy(np.int64).view(np.uint64)
            for _ in range(levels):
                draw = mix(node)
                again = np.flatnonzero((draw >> np.uint64(40)).astype(float) < SECOND_CHOICE * 2**24)
                row = np.concatenate([row, row[again]])
                draw = np.concatenate([draw, mix(draw[again] + np.uint64(1))])
                place = draw % np.uint64(POSITIONS)
                node = mix(draw ^ (tokens[row, place.astype(np.int64)] * np.uint64(0x9E3779B97F4A7C15)))
            ids = batch["id"].to_numpy()[row]
            yield pd.DataFrame({"node": node.view(np.int64), "id": ids}).drop_duplicates()

    return run


def _families(batches: Iterator[pd.DataFrame], least: float) -> Iterator[pd.DataFrame]:
    """Documents of each small node, joined to the smallest one they are similar to by chains."""
    for batch in batches:
        out = []
        for members in batch["members"]:
            ids, order = np.unique([m["id"] for m in members], return_index=True)
            tokens = np.frombuffer(b"".join(m["signature"] for m in members), np.uint16).reshape(len(members), POSITIONS)
            out += _chains(ids, tokens[order], least)
        yield pd.DataFrame(out, columns=["a", "b"], dtype="int64")


def _chains(ids: np.ndarray, tokens: np.ndarray, least: float) -> list[tuple[int, int]]:
    left, links = np.ones(len(ids), bool), []
    for first in range(len(ids)):
        if not left[first]:
            continue
        left[first], front = False, [first]
        while front:
            rest = np.flatnonzero(left)
            near = rest[(tokens[rest] == tokens[front.pop()]).mean(axis=1) >= least]
            left[near] = False
            front += near.tolist()
            links += [(int(ids[first]), int(x)) for x in ids[near]]
    return links


def _against_leader(batches: Iterator[pd.DataFrame], least: float) -> Iterator[pd.DataFrame]:
    for batch in batches:
        own, leading = (np.frombuffer(b"".join(batch[name]), np.uint16).reshape(len(batch), POSITIONS) for name in ("signature", "leading"))
        yield batch.drop(columns="leading").assign(near=(own == leading).mean(axis=1) >= least)


def _led(large: DataFrame, least: float) -> DataFrame:
    """Members of large nodes with the ``leader`` of their node and whether they are ``near`` it.

    The leader is drawn by hash, so a group that fills most of a node mostly leads it.
    """
    first = F.min(F.struct(F.xxhash64("node", "id").alias("draw"), F.col("id").alias("leader"), F.col("signature").alias("leading")))
    leaders = stored(large.groupBy("node").agg(first.alias("first")).select("node", "first.leader", "first.leading"), "leaders")
    rows = large.join(leaders, "node").select("node", "id", "signature", "size", "leader", "leading")
    judged = rows.mapInPandas(lambda batches: _against_leader(batches, least), "node long, id long, signature binary, size long, leader long, near boolean")
    return stored(judged, "led-members")


def _blocks(mixed: DataFrame) -> DataFrame:
    """Blocks of ``members`` in which each document unlike its leader meets every other of its node."""
    def dealt(rows: DataFrame, size: str, name: str) -> DataFrame:
        block = F.pmod(F.xxhash64("id"), F.ceil(F.col(size) / SMALL_NODE))
        return rows.groupBy("node", block.alias(f"{name}_block")).agg(F.collect_list(F.struct("id", "signature")).alias(name))

    return dealt(mixed, "size", "all").join(dealt(mixed.where("not near"), "rest", "unlike"), "node").select(F.concat("all", "unlike").alias("members"))


def _candidate_links(unique: DataFrame, percent: int) -> DataFrame:
    """Links that hold every document together with all that its set may be similar to."""
    faces = stored(unique.groupBy("signature").agg(F.min("id").alias("id"), F.count("*").alias("n")), "signatures")
    twins = unique.join(faces.where("n > 1").withColumnRenamed("id", "face"), "signature").where("id <> face")
    links = [twins.select(F.col("face").alias("a"), F.col("id").alias("b"))]
    least = percent / 100 - 6 * (0.16 / POSITIONS) ** 0.5 if percent < 100 else 0.75
    trees = F.explode(F.array(*[F.lit(int(x)) for x in _salts(TREES, 3).view(np.int64)]))
    link = "a long, b long"
    at, most_pairs = faces.select("id", "signature").withColumn("node", trees), MOST_PAIRS
    while True:
        children = at.select("node", "id", "signature").mapInPandas(_branches(LEVELS), "node long, id long")
        children = stored(children, "tree-nodes") if most_pairs > MOST_PAIRS else children
        sizes = stored(children.groupBy("node").agg(F.count("*").alias("size")).where("size > 1"), "tree-sizes")
        shared = stored(children.join(sizes, "node").join(faces.select("id", "signature"), "id"), "tree-members")
        small = shared.where(F.col("size") <= SMALL_NODE).groupBy("node").agg(F.collect_list(F.struct("id", "signature")).alias("members"))
        links.append(stored(small.select("members").mapInPandas(lambda batches: _families(batches, least), link).distinct(), "family-links"))
        large = shared.where(F.col("size") > SMALL_NODE)
        if large.isEmpty():
            break
        led = _led(large, least)
        links.append(led.where("near and id <> leader").select(F.col("leader").alias("a"), F.col("id").alias("b")).distinct())
        rests = stored(led.where("not near").groupBy("node").agg(F.count("*").alias("rest")), "unlike-leader")
        mixed = led.join(rests, "node")
        few = F.col("size") * F.col("rest") <= most_pairs
        links.append(stored(_blocks(mixed.where(few)).mapInPandas(lambda batches: _families(batches, least), link).distinct(), "block-links"))
        at = mixed.where(~few)
        if at.isEmpty():
            break
        at = at.withColumn("node", F.explode(F.array(*[F.xxhash64("node", F.lit(k)) for k in range(BRANCH_AGAIN)])))
        most_pairs = 10 * max(most_pairs, 1)
    out = links[0]
    for more in links[1:]:
        out = out.union(more)
    return out


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The group of near duplicates of each document: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Words are runs of characters
    other than white space with A-Z lower-cased; a document's set holds its distinct runs of
    ``width`` words, or all its words as one run if it has fewer.  Documents are linked when the
    intersection of their sets is at least ``percent`` hundredths of the union, and
    ``component_id`` is the smallest id reachable over links; ``kept`` marks that document.

    A null or blank text has an empty set and stays alone.  Rows that repeat an id are one
    document: each comes back with the same component.  A row without an id is never linked and
    has a null component and ``kept`` true.  An empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    prints = stored(fingerprints(texts, width), "fingerprints")
    unique = stored(
        prints.where("n_shingles > 0 and id is not null").groupBy("key_a", "key_b", "n_shingles", "signature").agg(F.min("id").alias("id"), F.count("*").alias("copies")),
        "distinct-sets",
    )
    families = connected_components(_candidate_links(unique, percent))
    families = families.union(families.select("component", "component").distinct()).toDF("id", "family")
    groups = exact_groups(texts, families.join(unique.select("id", "n_shingles"), "id"), width, percent)
    kept = F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    return with_groups(prints, unique, groups).withColumn("kept", kept)


@keeps_callers_columns
def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the smallest id.

    See :func:`near_duplicates`.  Of rows that repeat an id one stays; rows without an id all stay.
    """
    groups = stored(near_duplicates(docs, width, percent).where("doc_id is not null").select("doc_id", "kept"), "duplicate-groups")
    removed = stored(groups.where("not kept").select(F.col("doc_id").alias("_id")).distinct(), "removed")
    left = docs.join(removed, docs["doc_id"] == removed["_id"], "left_anti")
    repeated = stored(groups.where("kept").groupBy(F.col("doc_id").alias("_id")).agg(F.count("*").alias("n")).where("n > 1").select("_id"), "repeated-ids")
    if repeated.isEmpty():
        return left
    once = left.join(repeated, F.col("doc_id") == F.col("_id"), "left_semi").dropDuplicates(["doc_id"])
    return left.join(repeated, F.col("doc_id") == F.col("_id"), "left_anti").union(once)
