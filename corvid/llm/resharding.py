"""Moves documents between shards so that the fewest bytes travel.

Given how many bytes each shard holds and how many each should hold, a minimum-cost flow decides
how much goes from where to where: staying costs nothing, leaving costs its bytes.  The flow is
solved over sizes, one number per shard; documents follow it by running sums over small blocks, so
no task sees a whole shard.  Shards that lose nothing are left where they are.
"""

from __future__ import annotations

from collections import defaultdict, deque

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corvid.llm.working_columns import keeps_callers_columns

#: Bytes of the blocks that running sums are made over.
BLOCK_BYTES = 4 << 20


def least_transfers(sizes: list[int], capacities: list[int]) -> list[tuple[int, int, int]]:
    """Flows ``(from, to, bytes)`` from shards of ``sizes`` to ``capacities`` that move the least.

    Shard k stays shard k as far as it can; both lists have the same sum.  Each step sends as much
    as possible along the cheapest path that is left, where sending back what was sent refunds its
    cost.  All moves pass one exchange node, so the graph has a few edges per shard.
    """
    old, new = ([("old", k) for k in range(len(sizes))], [("new", k) for k in range(len(capacities))])
    room: dict[tuple, dict[tuple, int]] = defaultdict(dict)
    cost: dict[tuple, int] = defaultdict(int)

    def edge(a: tuple, b: tuple, most: int, price: int = 0) -> None:
        room[a][b], cost[a, b] = most, price
        room[b].setdefault(a, 0)
        cost[b, a] = -price

    source, exchange, sink, total = ("source",), ("exchange",), ("sink",), sum(sizes)
    for k, node in enumerate(old):
        edge(source, node, sizes[k])
        edge(node, exchange, total, 1)
        if k < len(new):
            edge(node, new[k], total)
    for k, node in enumerate(new):
        edge(exchange, node, total)
        edge(node, sink, capacities[k])
    while True:
        far, via, queue = {source: 0}, {}, deque([source])
        while queue:
            a = queue.popleft()
            for b, left in room[a].items():
                if left > 0 and far[a] + cost[a, b] < far.get(b, 1 << 60):
                    far[b], via[b] = far[a] + cost[a, b], a
                    queue.append(b)
        if sink not in via:
            break
        path, node = [], sink
        while node != source:
            path.append((via[node], node))
            node = via[node]
        sent = min(room[a][b] for a, b in path)
        for a, b in path:
            room[a][b] -= sent
            room[b][a] += sent
    flows = [(k, k, room[new[k]][old[k]]) for k in range(min(len(old), len(new))) if room[new[k]][old[k]]]
    wanting = deque([k, room[node][exchange]] for k, node in enumerate(new) if room[node][exchange])
    for k, node in enumerate(old):
        leaving = room[exchange][node]
        while leaving:
            sent = min(leaving, wanting[0][1])
            flows.append((k, wanting[0][0], sent))
            leaving -= sent
            wanting[0][1] -= sent
            if not wanting[0][1]:
                wanting.popleft()
    return sorted(flows)


@keeps_callers_columns
def reshard(docs: DataFrame, old_shard: str, shards: int) -> DataFrame:
    """``docs`` with ``size``, ``shard``, ``slot`` and ``in_place``, in ``shards`` shards of nearly equal bytes.

    ``old_shard`` names the column with the shard or file that holds each row now; the old shards
    in sorted order become shards 0, 1 and so on.  ``size`` is the UTF-8 length of ``text`` (0 for
    null) plus 1.  A shard's bytes differ from its share by no more than a few documents.  ``slot``
    numbers the rows of a shard from 0 without gaps.  ``in_place`` marks rows of old shards that
    lose nothing, whose files can stay.  Every row is placed, repeated rows and rows without an id
    too; rows without an old shard count as one more.  An empty table gives no rows.
    """
    own = [F.col(f"`{name}`") for name in docs.columns if name not in ("size", "shard", "slot", "in_place")]
    old = F.coalesce(F.col(old_shard).cast("string"), F.lit(""))
    sized = docs.select(*own, old.alias("_old"), (F.coalesce(F.octet_length(F.col("text").cast("string")), F.lit(0)) + 1).cast("long").alias("size"), F.xxhash64("doc_id", "text").alias("_draw"))
    # One row per old shard, and then one per transfer.
    sizes = sized.groupBy("_old").agg(F.sum("size").alias("bytes")).orderBy("_old").collect()
    total = sum(row["bytes"] for row in sizes)
    flows = least_transfers([row["bytes"] for row in sizes], [total * (k + 1) // shards - total * k // shards for k in range(shards)])
    routes = []
    for k, row in enumerate(sizes):
        upto, steps = 0, []
        for _, to, sent in (flow for flow in flows if flow[0] == k):
            upto += sent
            steps.append((upto, to))
        routes.append((row["_old"], max(1, row["bytes"] // BLOCK_BYTES), steps, all(to == k for _, to in steps)))
    spark = docs.sparkSession
    plan = spark.createDataFrame(routes, "_old string, _blocks long, _steps array<struct<upto: long, shard: int>>, in_place boolean")
    placed = sized.join(F.broadcast(plan), "_old").withColumn("_block", F.pmod("_draw", "_blocks"))
    blocks = placed.groupBy("_old", "_block").agg(F.sum("size").alias("bytes"))
    before = F.coalesce(F.sum("bytes").over(Window.partitionBy("_old").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = blocks.select("_old", "_block", before.alias("_before"))
    within = Window.partitionBy("_old", "_block").orderBy("_draw", "doc_id")
    at = F.coalesce(F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) + F.col("_before")
    routed = placed.join(starts, ["_old", "_block"]).withColumn("_at", at)
    routed = routed.withColumn("shard", F.element_at(F.filter("_steps", lambda step: F.col("_at") + F.col("size") / 2 < step["upto"]), 1)["shard"])
    return _with_slots(routed).select(*own, "size", "shard", "slot", "in_place")


def _with_slots(routed: DataFrame) -> DataFrame:
    """Numbers the rows of each shard: rows before the block there, then rows within the block."""
    counts = routed.groupBy("shard", "_old", "_block").agg(F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("shard").orderBy("_old", "_block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = counts.select("shard", "_old", "_block", before.alias("_first"))
    number = F.row_number().over(Window.partitionBy("_old", "_block", "shard").orderBy("_at"))
    return routed.join(starts, ["shard", "_old", "_block"]).withColumn("slot", (F.col("_first") + number - 1).cast("long"))


def rewrite_moved(placed: DataFrame, folder: str) -> DataFrame:
    """Write the rows of changed shards to ``folder``, one subfolder per new shard, and return all rows.

    Rows that are ``in_place`` are read from where they are.
    """
    placed.where("not in_place").write.partitionBy("shard").parquet(folder)
    written = placed.sparkSession.read.schema(placed.schema).parquet(folder)
    return written.select(*placed.columns).union(placed.where("in_place"))
