"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvid.sources.stored import stored


def _stars(links: DataFrame) -> DataFrame:
    """One step: each node's larger neighbours, then its smaller ones, link to the smallest."""
    both = links.union(links.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    larger = both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low"))
    least = larger.groupBy("high").agg(F.min("low").alias("least"))
    smaller = larger.join(least, "high")
    return (
        smaller.select(F.col("low").alias("high"), F.col("least").alias("low"))
        .union(least.select("high", F.col("least").alias("low")))
        .where("high <> low")
        .distinct()
    )


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: ``id``, ``component``.

    ``links`` has two columns of ids; their order, repeats and links of a node to itself do not
    matter, and links with a null are ignored.  Only nodes other than the smallest of their
    component are returned, so no links give no rows.  Every step points nodes at smaller ones and
    ends when all point at the smallest; the number of steps grows with the logarithm of the
    longest chain of links.
    """
    one, two = (F.col(name) for name in links.columns)
    state = stored(
        links.select(F.greatest(one, two).alias("high"), F.least(one, two).alias("low")).where(one.isNotNull() & two.isNotNull() & (one != two)).distinct(),
        "links",
    )
    while True:
        # In a finished table every node has one link, and no node is both linked and linked to.
        heads = state.groupBy("high").agg(F.count("*").alias("n"))
        done = heads.where("n > 1").isEmpty() and state.select(F.col("low").alias("high")).join(heads, "high", "left_semi").isEmpty()
        if done:
            return state.select(F.col("high").alias("id"), F.col("low").alias("component"))
        state = stored(_stars(state), "links")
