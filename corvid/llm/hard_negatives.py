"""Mines hard negatives: rows of another label that score almost as high as an anchor's positives.

A negative suits a positive when its score lies in a window below the positive's.  The windows of one
anchor overlap, so they are not searched one by one: their upper limits cut the scores into
disjoint slots.  Every task keeps the best few rows of each slot, the tasks' lists are merged, and
the best rows of a window are the best of its own slot and all lower ones.

Vectors are compared as whole numbers, so every score is exact.  The anchors are a stated part of the
rows; they go to the tasks in portions of a fixed size, and the rows stay where they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corvid.llm.stored import stored

#: Steps into which one unit of a component is divided.
SCALE = 256
#: Positives of an anchor, and negatives of each positive.
POSITIVES, NEGATIVES = 5, 3
#: A negative's score lies between these hundredths of the positive's.
LOW, HIGH = 50, 95
#: Anchors that are sent to the tasks at once, and rows that a task scores at once.
PORTION, ROWS = 20_000, 256
_FAR = 1 << 62


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows with an id, a label and a vector of finite numbers, each id once, as ``id``, ``label``, ``vector``.

    Of rows that repeat an id the one with the smallest label, then the smallest vector, stays.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & finite)
    repeated = stored(rows.groupBy("id").agg(F.count("*").alias("n")).where("n > 1").select("id"), "repeated-vectors")
    if repeated.isEmpty():
        return rows
    once = rows.join(repeated, "id", "left_semi").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.label", "row.vector")
    return rows.join(repeated, "id", "left_anti").union(once)


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors in steps of 1 / ``SCALE``; shorter ones end in zeros, longer ones lose what no anchor has."""
    if all(len(x) == width for x in vectors):
        out = np.stack(vectors.to_numpy())
    else:
        out = np.array([np.pad(x[:width], (0, width - len(x[:width]))) for x in vectors])
    return np.floor(out * SCALE)


def _scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products; floating point is exact as long as no sum can pass 2**53."""
    largest = np.abs(anchors).max(initial=0) * np.abs(rows).max(initial=0) * anchors.shape[1]
    if largest < 2**53:
        return (anchors @ rows.T).astype(np.int64)
    return anchors.astype(np.int64) @ rows.T.astype(np.int64)


def best_of_groups(groups: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` best rows of each group: highest score first, of equals the smallest id."""
    order = np.lexsort((ids, -scores, groups))
    ordered = groups[order]
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[: len(ordered)])
    rank = np.arange(len(ordered)) - np.repeat(first, np.diff(np.append(first, len(ordered))))
    return order[rank < k]


def _best_per_slot(shared, same_label: bool, k: int):
    """Per partition the ``k`` best rows of each anchor's slots; slot s holds scores up to ``upper[:, s]``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = shared.value
        slots = own["upper"].shape[1]
        groups, scores, ids = (np.zeros(0, np.int64) for _ in range(3))
        least = own["lower"].copy()
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                rows = batch.iloc[start : start + ROWS]
                row_ids = rows["id"].to_numpy()
                found = _scores(own["vectors"], _matrix(rows["vector"], own["vectors"].shape[1]))
                fits = (own["labels"][:, None] == rows["label"].to_numpy()[None, :]) == same_label
                fits &= own["ids"][:, None] != row_ids[None, :]
                more = [(groups, scores, ids)]
                for slot in range(slots):
                    anchor, row = np.nonzero(fits & (found <= own["upper"][:, slot, None]) & (found >= least[:, slot, None]))
                    more.append((anchor * slots + slot, found[anchor, row], row_ids[row]))
                if sum(len(x) for x, _, _ in more[1:]):
                    groups, scores, ids = (np.concatenate(x) for x in zip(*more))
                    kept = best_of_groups(groups, scores, ids, k)
                    groups, scores, ids = groups[kept], scores[kept], ids[kept]
                    # A full slot takes no score below its last one.
                    full = np.flatnonzero(np.bincount(groups, minlength=least.size) == k)
                    last = np.searchsorted(groups, full, "right") - 1
                    least.reshape(-1)[full] = scores[last]
        yield pd.DataFrame({"anchor_id": own["ids"][groups // slots], "slot": groups % slots, "score": scores, "id": ids})

    return run


def _best_rows(rows: DataFrame, anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
    """The ``k`` best rows of every slot of every anchor: ``anchor_id``, ``slot``, ``score``, ``id``, ``rank``.

    ``anchors`` has ``id``, ``label``, ``vector`` and the limits of the slots, ``lower`` and ``upper``.
    """
    spark, found = rows.sparkSession, None
    portions = -(-anchors.count() // PORTION)
    for portion in range(portions):
        # About PORTION rows, whatever the table.
        part = anchors.where(F.pmod(F.xxhash64("id"), F.lit(portions)) == portion).toPandas()
        if not len(part):
            continue
        width = max(len(x) for x in part["vector"])
        shared = spark.sparkContext.broadcast({
            "ids": part["id"].to_numpy(np.int64),
            "labels": part["label"].to_numpy(np.int64),
            "vectors": _matrix(part["vector"], width),
            "lower": np.array(part["lower"].tolist(), np.int64),
            "upper": np.array(part["upper"].tolist(), np.int64),
        })
        best = rows.mapInPandas(_best_per_slot(shared, same_label, k), "anchor_id long, slot int, score long, id long")
        found = best if found is None else found.union(best)
    if found is None:
        found = spark.createDataFrame([], "anchor_id long, slot int, score long, id long")
    return found.withColumn("rank", F.row_number().over(Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id"))).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = POSITIVES, negatives: int = NEGATIVES, low: int = LOW, high: int = HIGH) -> DataFrame:
    """Hard negatives of each anchor's positives.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``anchors`` is a condition on ``id`` that
    picks the anchors, and every usable row is searched (see :func:`usable_vectors`).  Components
    count in whole steps of 1/256, rounded down, and a score is the inner product of two rows.  An
    anchor's positives are the first ``positives`` other rows of its label, its negatives rows of
    another label whose score is between ``low`` and ``high`` hundredths of the positive's; of those
    the first ``negatives`` are returned.  Higher scores come first, of equals the smaller id.

    Columns: ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``,
    ``negative_score``.  An anchor without positives, or a positive without negatives, has no rows.
    Scores must fit into 64 bits.
    """
    rows = usable_vectors(vectors)
    chosen = rows.where(anchors)
    anywhere = chosen.withColumns({"lower": F.array(F.lit(-_FAR)), "upper": F.array(F.lit(_FAR))})
    near = _best_rows(rows, anywhere, True, positives).select("anchor_id", F.col("rank").alias("slot"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    # Whole scores in a window: from the share rounded up to the share rounded down.
    lowest = F.ceil(F.expr(f"cast({low} * positive_score as decimal(25, 0)) / 100")).cast("long")
    highest = F.floor(F.expr(f"cast({high} * positive_score as decimal(25, 0)) / 100")).cast("long")
    near = stored(near.select("*", lowest.alias("lowest"), highest.alias("highest")), "positives")
    # A slot ends where the next one begins; those of missing positives are empty.
    limits = near.groupBy(F.col("anchor_id").alias("id")).agg(F.array_sort(F.collect_list(F.struct("slot", "lowest", "highest"))).alias("windows"))
    places = F.sequence(F.lit(1), F.lit(positives))
    upper = F.transform(places, lambda k: F.coalesce(F.try_element_at(F.col("windows.highest"), k.cast("int")), F.lit(-_FAR)))
    lower = F.transform(places, lambda k: F.greatest(F.coalesce(F.try_element_at(F.col("windows.lowest"), k.cast("int")), F.lit(_FAR)), F.coalesce(F.try_element_at(F.col("windows.highest"), (k + 1).cast("int")) + 1, F.lit(-_FAR))))
    slotted = chosen.join(limits, "id").select("id", "label", "vector", lower.alias("lower"), upper.alias("upper"))
    best = _best_rows(rows, slotted, False, negatives).select("anchor_id", (F.col("slot") + 1).alias("own_slot"), F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    merged = near.join(best, "anchor_id").where("own_slot >= slot and negative_score >= lowest")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "slot").orderBy(F.desc("negative_score"), "negative_id"))
    return merged.withColumn("rank", rank).where(F.col("rank") <= negatives).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
