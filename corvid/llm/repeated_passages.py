"""Finds passages that documents share, edited ones too, by collinear chaining.

Seeds are runs of four words; of every five neighbouring ones the smallest by hash is kept, so
a shared passage shares seeds wherever it starts.  Each seed points to the first document that has
it, its home, so a passage in many documents costs one match per document and not one per pair.
The matches of a document with a home that run in the same order are chained: a Fenwick tree finds
for each match the best chain before it, less a cost for the gap.  Chains are then aligned word by
word, grown at both ends and kept when long and similar enough.

An earlier document may hold only a part of a passage and be home to the seeds of that part.  So every
run of ``MIN_WORDS`` words that documents share exactly has a home of its own, the first document
that holds all of it.  Shorter runs, of which each such run contains a kept one, tell where to look.

For edited passages, seeds outside the passages found so far are passed on to every other document that
has them.  They go in pairs that lie up to ``MAX_SPAN`` words apart and reach beyond what a home has of the
passage, so neither a common phrase nor a common short piece brings all its documents together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corvid.llm.stored import stored
from corvid.llm.word_hashes import mix, windows, word_hashes

SEED_WORDS = 4
#: Neighbouring seeds of which one is kept.
SPARSENESS = 5
#: Words that a match is worth, and the cost of each word skipped on either side.
MATCH, GAP = 5.0, 0.05
#: Words that the matches of a chain must span; a passage of MIN_WORDS spans more in any position.
MIN_SPAN = 20
#: Most words from end to end of two seeds that are passed on as a pair.
MAX_SPAN = 36
#: Least length of a reported passage, and the least share of its words that agree in order.
MIN_WORDS, MIN_IDENTITY = 50, 0.8
#: Words of the runs that tell where documents may share ``MIN_WORDS`` words exactly.
RUN_WORDS = 25
#: Mismatches beyond matches after which growing an end stops.
DROP = 6
#: Documents whose results are handed on at once.
ROWS = 100
_SEED, _CHAIN = "seed long, doc long, at int", "doc long, home long, chain array<long>"
_COLUMNS = ["doc_id", "other_id", "start", "end", "other_start", "other_end", "n_common"]
_PASSAGE = "doc_id long, other_id long, " + ", ".join(f"{name} int" for name in _COLUMNS[2:])
#: Most documents whose ids are broadcast to fetch their words; more are joined by a shuffle.
BROADCAST_DOCS = 1_000_000


def sparse_seeds(words: np.ndarray, width: int = SEED_WORDS, sparseness: int = SPARSENESS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of the seeds kept for a text, given the hashes of its words."""
    if len(words) < width:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    seeds = windows(words, width)
    groups = np.lib.stride_tricks.sliding_window_view(seeds, min(sparseness, len(seeds)))
    places = np.unique(groups.argmin(axis=1) + np.arange(len(groups)))
    return seeds[places], places


def _seeds(width: int, sparseness: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [sparse_seeds(word_hashes(text), width, sparseness) for text in batch["text"]]
            if found:
                yield _places(batch["doc"], found)

    return run


def _places(docs: pd.Series, found: list[tuple[np.ndarray, np.ndarray]]) -> pd.DataFrame:
    """A row for each seed."""
    return pd.DataFrame({
        "seed": np.concatenate([seeds for seeds, _ in found]).view(np.int64),
        "doc": np.repeat(docs.to_numpy(), [len(places) for _, places in found]),
        "at": np.concatenate([places for _, places in found]).astype(np.int32),
    })


def long_runs(words: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of the runs of ``MIN_WORDS`` words that contain one of the ``shared`` shorter runs.

    Where a text repeats itself within a run's length, the first of the equal runs stands for all.
    """
    if len(words) < MIN_WORDS:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    runs = windows(words, MIN_WORDS)
    places = np.unique(shared[:, None] - np.arange(MIN_WORDS - RUN_WORDS + 1))
    places = places[(places >= 0) & (places < len(runs))]
    places = places[np.argsort(runs[places], kind="stable")]
    again = (runs[places[1:]] == runs[places[:-1]]) & (np.diff(places) < MIN_WORDS)
    places = places[np.append(True, ~again)[: len(places)]]
    return runs[places], places


def _long_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [long_runs(word_hashes(text), np.array(shared, np.int64)) for text, shared in zip(batch["text"], batch["shared"])]
        if found:
            yield _places(batch["doc"], found)


def _apart(docs: np.ndarray, places: np.ndarray, least: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of seeds, sorted by document and place, that span ``least`` to ``most`` words of a document."""
    firsts, lasts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for step in range(1, len(docs)):
        span = places[step:] - places[:-step] + SEED_WORDS
        near = np.flatnonzero((docs[step:] == docs[:-step]) & (span <= most))
        if not len(near):
            break
        near = near[span[near] >= least]
        firsts.append(near)
        lasts.append(near + step)
    return np.concatenate(firsts), np.concatenate(lasts)


def seed_pairs(docs: np.ndarray, places: np.ndarray, seeds: np.ndarray, reach: np.ndarray) -> pd.DataFrame:
    """Pairs of seeds of one document that span ``MIN_SPAN`` to ``MAX_SPAN`` words.

    ``reach`` is where the piece around a seed ends that an earlier document is known to have, and -1
    for seeds that need no other document.  Pairs that reach beyond such a piece are open.

    Equal seeds, as where one word is repeated on and on, must span nearly a whole passage.  Where a text
    repeats itself within a passage's length, the first of the equal pairs stands for all.
    """
    order = np.lexsort((places, docs))
    docs, places, seeds, reach = docs[order], places[order], seeds[order], reach[order]
    first, last = _apart(docs, places, MIN_SPAN, MAX_SPAN)
    unlike = seeds[first] != seeds[last]
    repeated = np.unique(np.append(first[~unlike], last[~unlike]))
    ends = _apart(docs[repeated], places[repeated], MIN_WORDS - 2 * SEED_WORDS, MIN_WORDS + 2 * SEED_WORDS)
    again = seeds[repeated[ends[0]]] == seeds[repeated[ends[1]]]
    first, last = (np.append(side[unlike], repeated[end[again]]) for side, end in zip((first, last), ends))
    ends = mix(seeds[first].view(np.uint64) * np.uint64(3) + mix(seeds[last].view(np.uint64))).view(np.int64)
    is_open = (reach[first] >= 0) & (reach[last] >= 0) & (places[last] + SEED_WORDS > reach[first])
    order = np.lexsort((places[first], is_open, ends, docs[first]))
    first, last, ends, is_open = first[order], last[order], ends[order], is_open[order]
    again = (docs[first[1:]] == docs[first[:-1]]) & (ends[1:] == ends[:-1]) & (is_open[1:] == is_open[:-1]) & (np.diff(places[first]) < MIN_WORDS)
    kept = np.append(True, ~again)[: len(first)]
    first, last = first[kept], last[kept]
    return pd.DataFrame({"ends": ends[kept], "doc": docs[first], "first": places[first], "last": places[last], "open": is_open[kept]})


def _seed_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start in range(0, len(batch), ROWS):
            part = batch.iloc[start : start + ROWS]
            docs = np.repeat(part["doc"].to_numpy(), [len(seeds) for seeds in part["seeds"]])
            yield seed_pairs(docs, *(np.concatenate(part[name].to_list()) for name in ("places", "seeds", "reach")))


def _sides(matches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of matches in the document and in its home."""
    matches = np.unique(matches)
    return matches >> 32, matches & 0xFFFFFFFF


def _found_chains(find: Callable[[np.ndarray, np.ndarray], Iterator[tuple[np.ndarray, np.ndarray]]]):
    """Runs ``find`` on the matches of each document and home; a chain's places stand before those in the home."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                part = batch.iloc[start : start + ROWS]
                out = [(doc, home, np.concatenate(chain)) for doc, home, matches in zip(part["doc"], part["home"], part["matches"]) for chain in find(*_sides(matches))]
                yield pd.DataFrame(out, columns=["doc", "home", "chain"])

    return run


def joined_runs(places: np.ndarray, others: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Long runs that overlap in both documents as one chain from the first word to the last seed."""
    order = np.lexsort((places, places - others))
    places, others = places[order], others[order]
    new = np.flatnonzero((np.diff(places - others) != 0) | (np.diff(places) > MIN_WORDS)) + 1
    for first, last in zip(np.append(0, new), np.append(new, len(places)) - 1):
        on = MIN_WORDS - SEED_WORDS
        yield np.array([places[first], places[last] + on]), np.array([others[first], others[last] + on])


def chains(places: np.ndarray, others: np.ndarray) -> list[list[int]]:
    """Chains of matches that ascend on both sides, best first; every match is in one at most.

    The cost of a gap is the sum of the words skipped on both sides, so the best chain before a
    match is the largest score plus ``GAP`` times both places among the matches before it: a
    maximum over a prefix, which a Fenwick tree over the ranks of ``others`` keeps.
    """
    order = np.lexsort((-others, places))
    ranks = np.unique(others, return_inverse=True)[1] + 1
    size = int(ranks.max()) + 1
    tree: list[tuple[float, int]] = [(0.0, -1)] * size
    scores, before = np.zeros(len(places)), np.full(len(places), -1)
    for k in order.tolist():
        along, at, best = GAP * float(places[k] + others[k]), int(ranks[k]) - 1, (0.0, -1)
        while at > 0:
            best = max(best, tree[at])
            at &= at - 1
        scores[k] = MATCH
        if best[1] >= 0 and best[0] > along:
            scores[k], before[k] = MATCH + best[0] - along, best[1]
        at, own = int(ranks[k]), (scores[k] + along, k)
        while at < size:
            tree[at] = max(tree[at], own)
            at += at & -at
    used, out = np.zeros(len(places), bool), []
    for k in np.argsort(-scores, kind="stable").tolist():
        chain = []
        while k >= 0 and not used[k]:
            used[k] = True
            chain.append(k)
            k = int(before[k])
        if chain:
            out.append(chain[::-1])
    return out


def spanning_chains(places: np.ndarray, others: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Chains of several matches that span ``MIN_SPAN`` words or more."""
    for chain in chains(places, others):
        if len(chain) > 1 and places[chain[-1]] + SEED_WORDS - places[chain[0]] >= MIN_SPAN:
            yield places[chain], others[chain]


def common_words(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, by whole numbers as rows of bits."""
    if len(a) == len(b) and (a == b).all():
        return len(a)
    where: dict[int, int] = {}
    for k, word in enumerate(a.tolist()):
        where[word] = where.get(word, 0) | 1 << k
    every = (1 << len(a)) - 1
    row = every
    for word in b.tolist():
        hit = row & where.get(word, 0)
        row = ((row + hit) | (row - hit)) & every
    return len(a) - row.bit_count()


def _grown(a: np.ndarray, b: np.ndarray) -> tuple[int, int]:
    """Words by which an end grows over equal places, and how many of them agree."""
    n = min(len(a), len(b))
    if not n:
        return 0, 0
    same = a[:n] == b[:n]
    score = np.cumsum(np.where(same, 1, -1))
    fallen = np.flatnonzero(np.maximum.accumulate(np.maximum(score, 0)) - score > DROP)
    best = int(np.argmax(score[: fallen[0] if len(fallen) else n])) if n else 0
    return (best + 1, int(same[: best + 1].sum())) if score[best] > 0 else (0, 0)


def align(a: np.ndarray, b: np.ndarray, places: list[int], others: list[int]) -> tuple[int, int, int, int, int]:
    """The passage around a chain: first and last word (exclusive) on both sides, and agreeing words."""
    back, same_back = _grown(a[: places[0]][::-1], b[: others[0]][::-1])
    at, other = places[0], others[0]
    same = 0
    for place, next_other in zip(places[1:], others[1:]):
        same += common_words(a[at:place], b[other:next_other])
        at, other = place, next_other
    on, same_on = _grown(a[at:], b[other:])
    return places[0] - back, at + on, others[0] - back, other + on, same_back + same + same_on


def passage(a: np.ndarray, b: np.ndarray, places: list[int], others: list[int]) -> tuple[int, int, int, int, int] | None:
    """The passage around a chain if it is similar enough, else the chain itself if that is; pieces of ``MIN_SPAN`` words count."""
    at, other = places[0], others[0]
    inner = a[at : places[-1] + SEED_WORDS], b[other : others[-1] + SEED_WORDS], [k - at for k in places], [k - other for k in others]
    for sides, left, other_left in (((a, b, places, others), 0, 0), (inner, at, other)):
        start, end, other_start, other_end, same = align(*sides)
        length = max(end - start, other_end - other_start)
        if length >= MIN_SPAN and same >= MIN_IDENTITY * length:
            return start + left, end + left, other_start + other_left, other_end + other_left, same
    return None


def _align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start in range(0, len(batch), ROWS):
            out = []
            for row in batch.iloc[start : start + ROWS].itertuples(index=False):
                a, b = np.frombuffer(row.words, "<u4"), np.frombuffer(row.home_words, "<u4")
                found = {passage(a, b, *np.reshape(chain, (2, -1)).tolist()) for chain in row.chains} - {None}
                kept = []
                for one in sorted(found, key=lambda x: (x[0] - x[1], x)):
                    if not any(x[0] <= one[0] and one[1] <= x[1] and x[2] <= one[2] and one[3] <= x[3] for x in kept):
                        kept.append(one)
                out += [(row.doc, row.home, *one) for one in kept]
            yield pd.DataFrame(out, columns=_COLUMNS)


def _words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"doc": batch["doc"], "words": [word_hashes(text).astype("<u4").tobytes() for text in batch["text"]]})


def _match(at: str, home_at: str) -> Column:
    """The places of a seed in a document and in its home as one number."""
    return F.shiftleft(F.col(at).cast("long"), 32) + F.col(home_at)


def _matches(seeds: DataFrame) -> DataFrame:
    """Per document and home the seeds that they share, each as its place in the document and in the home.

    The home of a seed is the first document that has it.  It comes first where the places of a seed
    are sorted, so every place meets its home in one shuffle and seeds are not written beside it.
    """
    places = Window.partitionBy("seed").orderBy("doc", "at")
    both = seeds.select("doc", "at", F.first("doc").over(places).alias("home"), F.first("at").over(places).alias("home_at")).where("doc > home")
    return both.groupBy("doc", "home").agg(F.collect_list(_match("at", "home_at")).alias("matches"))


def _shared_places(seeds: DataFrame) -> DataFrame:
    """Per document the places of the seeds that another document has too."""
    every = Window.partitionBy("seed")
    ends = seeds.select("doc", "at", F.min("doc").over(every).alias("home"), F.max("doc").over(every).alias("last"))
    return ends.where("home < last").groupBy("doc").agg(F.collect_set("at").alias("shared"))


def _exact_chains(texts: DataFrame) -> DataFrame:
    """Chains of the runs of ``MIN_WORDS`` words that documents share exactly with the first that has them."""
    shared = stored(_shared_places(texts.mapInPandas(_seeds(RUN_WORDS, MIN_WORDS - RUN_WORDS + 1), _SEED)), "shared-places")
    runs = texts.join(shared, "doc").select("doc", "text", "shared").mapInPandas(_long_runs, _SEED)
    return _matches(runs).mapInPandas(_found_chains(joined_runs), _CHAIN)


def _open_matches(shared: DataFrame, found: DataFrame) -> DataFrame:
    """Matches of all earlier documents, not of homes alone, for seeds outside the passages ``found``.

    ``found`` has shorter pieces too.  A seed is known by its first place in its home.  Only seeds that lie
    outside the passages of some document take part.
    """
    spans = found.groupBy(F.col("doc_id").alias("doc")).agg(F.collect_list(F.struct("start", "end", _is_long().alias("long"))).alias("spans"))
    places = shared.select("doc", "home", F.explode("matches").alias("match")).join(spans, "doc", "left")
    places = places.selectExpr("doc", "home", "shiftright(match, 32) as at", "match & 4294967295 as home_at", "spans")
    reach = F.expr("coalesce(array_max(transform(filter(spans, x -> at >= x.start and at < x.end), x -> if(x.long, -1, x.end))), 0)")
    inside = F.expr("coalesce(exists(spans, x -> x.long and at >= x.start and at < x.end), false)")
    places = places.withColumn("reach", F.when(inside, -1).otherwise(reach)).drop("spans")
    seeds = stored(places.where("reach >= 0").select("home", "home_at").distinct(), "open-seeds")
    homes = seeds.select(F.col("home").alias("doc"), "home", F.col("home_at").alias("at"), "home_at", F.lit(-1).alias("reach"))
    holders = places.join(seeds, ["home", "home_at"]).unionByName(homes)
    by_doc = holders.groupBy("doc").agg(F.collect_list("at").alias("places"), F.collect_list("reach").alias("reach"), F.collect_list(F.xxhash64("home", "home_at")).alias("seeds"))
    pairs = by_doc.mapInPandas(_seed_pairs, "ends long, doc long, first int, last int, open boolean")
    every = Window.partitionBy("ends")
    pairs = pairs.withColumn("earliest", F.min("doc").over(every)).withColumn("latest", F.max(F.when(F.col("open"), F.col("doc"))).over(every))
    pairs = stored(pairs.where("earliest < latest and doc <= latest").drop("earliest", "latest"), "open-pairs")
    both = pairs.where("open").drop("open").join(pairs.select("ends", F.col("doc").alias("home"), F.col("first").alias("home_first"), F.col("last").alias("home_last")), "ends").where("doc > home")
    matches = F.flatten(F.collect_set(F.array(_match("first", "home_first"), _match("last", "home_last"))))
    return both.groupBy("doc", "home").agg(matches.alias("matches"))


def _seed_chains(matches: DataFrame) -> DataFrame:
    return stored(matches.where(F.size("matches") > 1).mapInPandas(_found_chains(spanning_chains), _CHAIN), "seed-chains")


def _is_long() -> Column:
    return F.greatest(F.col("end") - F.col("start"), F.col("other_end") - F.col("other_start")) >= MIN_WORDS


def _aligned(texts: DataFrame, chained: DataFrame) -> DataFrame:
    """The passages and shorter pieces around chains."""
    found = stored(chained.groupBy("doc", "home").agg(F.collect_list("chain").alias("chains")), "chains")
    wanted = stored(found.select("doc").union(found.select("home")).distinct(), "passage-documents")
    few = wanted.count() <= BROADCAST_DOCS
    words = texts.join(F.broadcast(wanted) if few else wanted, "doc").mapInPandas(_words, "doc long, words binary")
    words = stored(words.groupBy("doc").agg(F.max_by("words", F.length("words")).alias("words")), "passage-words")
    both = found.join(words, "doc").join(words.toDF("home", "home_words"), "home")
    return both.select("doc", "home", "chains", "words", "home_words").mapInPandas(_align, _PASSAGE)


def _first_of_each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Leaves out passages of which earlier documents have all but a few words."""
    for batch in batches:
        kept = []
        for doc, passages in zip(batch["doc_id"], batch["passages"]):
            seen = np.zeros(max(one["end"] for one in passages), bool)
            for one in passages:
                if np.count_nonzero(~seen[one["start"] : one["end"]]) >= MIN_SPAN:
                    seen[one["start"] : one["end"]] = True
                    kept.append((doc, *one.values()))
        yield pd.DataFrame(kept, columns=_COLUMNS)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages of documents that an earlier document has too.

    ``docs`` has ``doc_id`` and ``text``.  Each row is a passage of ``MIN_WORDS`` words or more:
    ``doc_id`` with its words ``start`` to ``end`` (exclusive, from 0), ``other_id`` with
    ``other_start`` to ``other_end``, and ``n_common``, the words that agree in order.  Of all
    documents with a passage the one with the smallest id is the other side for the rest, so every
    document that shares it is named.  A passage shared exactly is found whatever earlier documents
    hold of it; an edited one is where two of its seeds reach beyond the piece that their home holds.
    Words are compared with A-Z lower-cased.

    Null and short texts have no passages, nor do rows without an id.  Rows that repeat an id are
    one document with the longest of their texts.  No repeats give no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc"), F.col("text").cast("string").alias("text")).where("doc is not null and text is not null")
    shared = stored(_matches(texts.mapInPandas(_seeds(SEED_WORDS, SPARSENESS), _SEED)), "shared-seeds")
    found = stored(_aligned(texts, _seed_chains(shared).union(_exact_chains(texts))), "passages")
    others = _aligned(texts, _seed_chains(_open_matches(shared, found))).where(_is_long())
    others = others.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct(*_COLUMNS[1:]))).alias("passages"))
    return found.where(_is_long()).union(others.mapInPandas(_first_of_each, _PASSAGE))
