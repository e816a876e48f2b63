"""Grouping, ordering and top-k building blocks.

All of them are hash aggregations (partial aggregation before the shuffle, so a hot key is
combined map-side) or bounded sorts; none gathers an unbounded group into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, *keys, name: str = "N") -> DataFrame:
    """Rows per key combination; a null key is its own group (``$group`` with ``$sum: 1``)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def busiest_first(df: DataFrame, count: str = "N", key: str = "hour") -> DataFrame:
    """Order by count descending, then key ascending with null first."""
    return df.orderBy(F.col(count).desc(), F.col(key).asc_nulls_first())


def last_by_key(df: DataFrame, key: str, value: str, order: Sequence[str]) -> DataFrame:
    """For each key, the value of its last row in ``order`` (later rows overwrite earlier ones).

    A hash aggregation with ``max_by`` on a struct of the order columns: string order columns
    compare in UTF-8 byte order.
    """
    ordering = F.struct(*[F.col(c) for c in order])
    return df.groupBy(key).agg(F.max_by(F.col(value), ordering).alias(value))


def ranked_top_k(df: DataFrame, k: int, order: Sequence[Column], rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based rank.

    ``orderBy().limit()`` plans as a TakeOrderedAndProject (each task keeps its best k, no full
    sort); the rank is then numbered over at most k rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    df: DataFrame, group: Sequence[str], k: int, order: Sequence[Column], rank: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered from 1.

    A ``row_number() <= k`` filter over a window is planned as a partial ``WindowGroupLimit``
    before the shuffle and a final one after it: each task forwards at most k rows per group,
    so a group that holds a large share of the rows still reaches its final task as at most
    k rows per map task.
    """
    ranked = df.withColumn(rank, F.row_number().over(Window.partitionBy(*[F.col(c) for c in group]).orderBy(*order)))
    return ranked.where(F.col(rank) <= k)

