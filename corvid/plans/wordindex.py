"""An index of text files that tells, for any word, which files and lines hold it.

The index is a table that is cheap to ask for one word: rows lie in folders by a hash of the word and
sorted by word within, so a look-up opens one folder and skips the row groups of other words::

    bucket=.../   word, file_id, block, n, lines

The lines of a word in one file are kept in blocks of neighbouring lines.  That bounds every row, and lets
several tasks share a common word in a very long file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.plans.words import _WS_TOKENS, tokenize
from corvid.session import fresh_dir
from corvid.sources.tables import read_table

#: Folders of an index, and lines of a file that one row can tell of.
BUCKETS, BLOCK = 64, 1 << 16
_SCHEMA = "word string, file_id long, block long, n long, lines array<long>, bucket int"


def _bucket(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")


def write_index(lines: DataFrame, index: str) -> None:
    """Index the whitespace words of ``lines`` (``file_id``, ``line_no``, ``value``) in a new folder ``index``."""
    block = F.floor(F.col("line_no") / BLOCK).alias("block")
    held = tokenize(lines).withColumnRenamed("token", "word").groupBy("word", "file_id", block).agg(F.count("*").alias("n"), F.sort_array(F.collect_set("line_no")).alias("lines"))
    order = ("bucket", "word", "file_id", "block")
    placed = held.withColumn("bucket", _bucket(F.col("word"))).repartitionByRange(*order).sortWithinPartitions(*order)
    placed.write.partitionBy("bucket").parquet(index)


def _merged(rows: DataFrame) -> DataFrame:
    """``word``, ``file_id``, ``n``, ``lines`` with the blocks of each file put together in order."""
    blocks = F.sort_array(F.collect_list(F.struct("block", "lines")))
    return rows.groupBy("word", "file_id").agg(F.sum("n").alias("n"), F.flatten(F.transform(blocks, lambda b: b["lines"])).alias("lines"))


def read_index(spark: SparkSession, index: str) -> DataFrame:
    """Every word and file with the number of occurrences, ``n``, and the numbers of the ``lines``, ascending."""
    return _merged(spark.read.schema(_SCHEMA).parquet(index))


def look_up(spark: SparkSession, index: str, word: str) -> DataFrame:
    """The rows of :func:`read_index` for one word, without reading the rest of the index."""
    rows = spark.read.schema(_SCHEMA).parquet(index)
    return _merged(rows.where((F.col("bucket") == _bucket(F.lit(word))) & (F.col("word") == word)))


def word_index(spark: SparkSession, tables_dir: str, index: str | None = None) -> DataFrame:
    """The index of all text lines, written to ``index`` and read back."""
    index = index or fresh_dir(spark, "word-index")
    write_index(read_table(spark, tables_dir, "text_lines"), index)
    return read_index(spark, index)


# The same result in DuckDB SQL over the table registered as a view, used by the tests.

WORD_INDEX_SQL = f"""
SELECT word, file_id, count(*) AS n, list_sort(list(DISTINCT line_no)) AS lines
FROM (SELECT file_id, line_no, unnest({_WS_TOKENS}) AS word FROM text_lines) GROUP BY word, file_id"""
