"""Pairs of neighbouring words that occur together far more often than their single counts explain.

Common words make common pairs, so pairs are ranked by a log-likelihood ratio: how much better the counts
fit if the second word depends on the first.  Pairs are counted once and stored; the counts of pairs
that begin or end with a word are sums over that table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.functions.tokens import whitespace_tokens
from corvid.operators.aggregate import ranked_top_k
from corvid.plans.words import _WS_TOKENS, distinct_lines
from corvid.session import fresh_dir
from corvid.sources.tables import read_table

#: A word with at least this share of all pairs is common; so there are at most 1 / share of them.
COMMON_SHARE = 1e-5


def neighbour_counts(lines: DataFrame) -> DataFrame:
    """``word1``, ``word2``, ``n``: how often ``word2`` follows ``word1`` in a line; repeated loads of a line count once."""
    tokens = distinct_lines(lines).select(whitespace_tokens("value").alias("t"))
    rest = F.greatest(F.size("t") - 1, F.lit(0))
    pairs = F.arrays_zip(F.slice("t", F.lit(1), rest).alias("word1"), F.slice("t", F.lit(2), rest).alias("word2"))
    return tokens.select(F.explode(pairs).alias("p")).groupBy("p.word1", "p.word2").agg(F.count("*").alias("n"))


def _with_total(pairs: DataFrame, totals: DataFrame, word: str, total: str, all_pairs: int) -> DataFrame:
    """Adds each word's total.

    A common word may have a large part of the pairs, which a join by word would give to one task.  The few
    common words are therefore broadcast, and only pairs of other words are shuffled.
    """
    common = F.col(total) >= COMMON_SHARE * all_pairs
    marked = pairs.join(F.broadcast(totals.where(common)), word, "left")
    rare = marked.where(F.col(total).isNull()).drop(total).join(totals.where(~common), word)
    return marked.where(F.col(total).isNotNull()).unionByName(rare)


def _log_likelihood_ratio(n: Column, first: Column, second: Column, total: Column) -> Column:
    """2 * sum of cell * ln(cell / expected) over the four cells of a pair's contingency table.

    Every cell is off its expected value by the same amount, so the logarithm is taken of 1 plus that share,
    which stays exact where cell and expected value are large and nearly equal.
    """
    off = n - first * second / total
    cells = [
        (n, off, first * second),
        (first - n, -off, first * (total - second)),
        (second - n, -off, (total - first) * second),
        (total - first - second + n, off, (total - first) * (total - second)),
    ]
    return 2 * sum((F.when(cell > 0, cell * F.log1p(d * total / product)).otherwise(0.0) for cell, d, product in cells), F.lit(0.0))


def collocations(lines: DataFrame, k: int = 50, least: int = 5) -> DataFrame:
    """``rank``, ``word1``, ``word2``, ``n``, ``score``: the ``k`` most strongly tied pairs that occur ``least`` times or more.

    Pairs that occur no more often than chance would have it are left out.  Scores that differ by rounding
    errors only are ties, broken by the words.  Fewer than two words in every line give no rows.
    """
    spark, path = lines.sparkSession, fresh_dir(lines.sparkSession, "neighbours")
    neighbour_counts(lines).write.parquet(path)
    pairs = spark.read.parquet(path)
    total = pairs.agg(F.sum("n")).first()[0] or 0
    firsts = pairs.groupBy("word1").agg(F.sum("n").alias("first"))
    seconds = pairs.groupBy("word2").agg(F.sum("n").alias("second"))
    counted = _with_total(pairs.where(F.col("n") >= least), firsts, "word1", "first", total)
    counted = _with_total(counted, seconds, "word2", "second", total)
    n, first, second, every = (c.cast("double") for c in (F.col("n"), F.col("first"), F.col("second"), F.lit(total)))
    scored = counted.where(n * every > first * second).withColumn("score", _log_likelihood_ratio(n, first, second, every))
    ranked = ranked_top_k(scored, k, [F.round(F.ln("score"), 9).desc(), F.col("word1").asc(), F.col("word2").asc()])
    return ranked.select(F.col("rank").cast("int"), "word1", "word2", "n", "score")


def word_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 most strongly tied pairs of neighbouring words of all text lines."""
    return collocations(read_table(spark, tables_dir, "text_lines"))


# The same result in DuckDB SQL over the table registered as a view, used by the tests.

COLLOCATIONS_SQL = f"""
WITH tokens AS (SELECT {_WS_TOKENS} AS t FROM (SELECT DISTINCT file_id, line_no, value FROM text_lines)),
neighbours AS (SELECT unnest(t[:-2]) AS word1, unnest(t[2:]) AS word2 FROM tokens WHERE len(t) > 1),
pairs AS (SELECT word1, word2, count(*) AS n FROM neighbours GROUP BY ALL),
counted AS (
  SELECT word1, word2, n, CAST(sum(n) OVER (PARTITION BY word1) AS DOUBLE) AS a,
         CAST(sum(n) OVER (PARTITION BY word2) AS DOUBLE) AS b, CAST(sum(n) OVER () AS DOUBLE) AS t FROM pairs),
scored AS (
  SELECT word1, word2, n, 2 * (n * ln(n * t / (a * b))
    + CASE WHEN a > n THEN (a - n) * ln((a - n) * t / (a * (t - b))) ELSE 0 END
    + CASE WHEN b > n THEN (b - n) * ln((b - n) * t / ((t - a) * b)) ELSE 0 END
    + CASE WHEN t - a - b + n > 0 THEN (t - a - b + n) * ln((t - a - b + n) * t / ((t - a) * (t - b))) ELSE 0 END) AS score
  FROM counted WHERE n >= 5 AND n * t > a * b)
SELECT CAST(row_number() OVER (ORDER BY round(ln(score), 9) DESC, word1, word2) AS INTEGER) AS rank, word1, word2, n, score
FROM scored ORDER BY rank LIMIT 50"""
