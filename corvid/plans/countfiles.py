"""Word-count tuple files: parsing, merging and reporting.

Count files are lines ``('word', n)`` in Python tuple notation, grouped in runs
(``wc-out/run-R/part-NNNNN``).  A word is unique within a run but repeats across runs with
different counts.  Merging keeps, for every word, the count of its last valid line ordered by
file name then line number (UTF-8 byte order): counts are overwritten, not added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corvid.operators.aggregate import last_by_key
from corvid.plans.words import top_words
from corvid.session import fresh_dir
from corvid.sources.counts import parse_count_lines
from corvid.sources.tables import read_table


def parse_count_tuples(count_lines: DataFrame) -> DataFrame:
    """file_name, line_no, valid, word, count for every non-blank line."""
    return parse_count_lines(count_lines.select("file_name", "line_no", "value")).select(
        "file_name", "line_no", "valid", "word", "count"
    )


def merged_counts(parsed: DataFrame) -> DataFrame:
    """word, count: the last valid line's count per word."""
    valid = parsed.where("valid").select("file_name", "line_no", "word", "count")
    return last_by_key(valid, "word", "count", ["file_name", "line_no"])


def count_conflicts(parsed: DataFrame) -> DataFrame:
    """word, n_lines, min_count, max_count for words whose valid lines disagree."""
    valid = parsed.where("valid")
    stats = valid.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_lines"), F.min("count").alias("min_count"), F.max("count").alias("max_count")
    )
    return stats.where(F.col("min_count") != F.col("max_count"))


def top_words_from_counts(spark: SparkSession, count_lines: DataFrame, parsed_root: str, k: int = 50) -> DataFrame:
    """rank, word, count of the merged counts of the valid lines.

    The parsed lines are written once under ``parsed_root``, split by validity: ``valid=false``
    is the quarantine of invalid lines (file_name, line_no), and the ranking reads ``valid=true``,
    so both come from the same parse.
    """
    parsed = parse_count_tuples(count_lines)
    parsed.write.mode("errorifexists").partitionBy("valid").parquet(parsed_root)
    return top_words(merged_counts(spark.read.schema(parsed.schema).parquet(parsed_root)), k)


def numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """file_name, line_no, value of every line of the files under ``folder``, subfolders included.

    A large file is read in blocks by many tasks.  Lines are numbered within their block by their
    row number, and blocks by the lines before them, so no task sorts a whole file.
    """
    read = spark.read.option("recursiveFileLookup", True).text(folder).select(
        F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))).alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
        "value",
    )
    stored = fresh_dir(spark, "count-file-lines")
    read.write.parquet(stored)
    lines = spark.read.parquet(stored)
    blocks = lines.groupBy("file_name", "block").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    starts = blocks.select("file_name", "block", (F.coalesce(before, F.lit(0)) - F.col("first") + 1).alias("shift"))
    return lines.join(starts, ["file_name", "block"]).select("file_name", (F.col("row") + F.col("shift")).alias("line_no"), "value")


def top_words_from_count_folder(spark: SparkSession, folder: str, parsed_root: str, k: int = 50) -> DataFrame:
    """rank, word, count straight from a folder of tuple count files, the last line of a word winning.

    See :func:`top_words_from_counts` for ``parsed_root``, which must not exist.
    """
    return top_words_from_counts(spark, numbered_lines(spark, folder), parsed_root, k)


# ------------------------------------------------------------------------- jobs over a tables dir

def parse_count_tuples_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """file_name, line_no, valid, word, count of every non-blank line of the count_lines table."""
    return parse_count_tuples(read_table(spark, tables_dir, "count_lines"))


def merged_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """word, count of the count_lines table merged with the last valid line winning."""
    return merged_counts(parse_count_tuples(read_table(spark, tables_dir, "count_lines")))


def count_file_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of the count_lines table whose valid lines disagree, with their count range."""
    return count_conflicts(parse_count_tuples(read_table(spark, tables_dir, "count_lines")))


def top_words_from_count_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 most frequent merged words of count_lines; invalid lines are quarantined."""
    folder = fresh_dir(spark, "count-lines-parsed")
    return top_words_from_counts(spark, read_table(spark, tables_dir, "count_lines"), folder)


# ------------------------------------------------------------- the same results in DuckDB SQL
# The same results stated in DuckDB SQL over the tables registered as views, used by the tests.

_ESC = r"\\(?:[\\'\"tnr]|x[0-9a-fA-F]{2}|u[0-9a-fA-F]{4}|U[0-9a-fA-F]{8})"
_TUPLE = (
    r"^\((?:'((?:[^'\\\n\r]|" + _ESC + r")*)'|\"((?:[^\"\\\n\r]|" + _ESC + r")*)\"), (0|[1-9][0-9]*)\)$"
)
_TUPLE_SQL = _TUPLE.replace("'", "''")
_CLEAN = r"regexp_replace(regexp_replace(value, '\r$', ''), '^[ \t]+|[ \t]+$', '', 'g')"
_UNIT = r"(?s)\\(?:x[0-9a-fA-F]{2}|u[0-9a-fA-F]{4}|U[0-9a-fA-F]{8}|.)|."
_DECODE_UNIT = (
    "CASE WHEN length(u) = 1 THEN u WHEN u[2] = 't' THEN chr(9) WHEN u[2] = 'n' THEN chr(10) "
    "WHEN u[2] = 'r' THEN chr(13) WHEN u[2] IN ('x', 'u', 'U') THEN chr(CAST(('0x' || u[3:]) AS INTEGER)) "
    "ELSE u[2] END"
)

PARSED_COUNT_LINES_SQL = f"""
WITH cleaned AS (SELECT file_name, line_no, {_CLEAN} AS line FROM count_lines),
matched AS (
  SELECT file_name, line_no,
         regexp_full_match(line, '{_TUPLE_SQL}') AS ok,
         CASE WHEN starts_with(line, '(''') THEN regexp_extract(line, '{_TUPLE_SQL}', 1)
              ELSE regexp_extract(line, '{_TUPLE_SQL}', 2) END AS body,
         try_cast(regexp_extract(line, '{_TUPLE_SQL}', 3) AS BIGINT) AS n
  FROM cleaned WHERE line <> '')
SELECT file_name, line_no, (ok AND n IS NOT NULL) AS valid,
       CASE WHEN ok AND n IS NOT NULL THEN
         array_to_string(list_transform(regexp_extract_all(body, '{_UNIT}'), lambda u: {_DECODE_UNIT}), '')
       END AS word,
       CASE WHEN ok AND n IS NOT NULL THEN n END AS count
FROM matched"""

MERGED_COUNTS_SQL = f"""
SELECT word, count FROM (
  SELECT word, count, row_number() OVER (PARTITION BY word ORDER BY file_name DESC, line_no DESC) AS rn
  FROM ({PARSED_COUNT_LINES_SQL}) WHERE valid)
WHERE rn = 1"""

COUNT_CONFLICTS_SQL = f"""
SELECT word, count(*) AS n_lines, min(count) AS min_count, max(count) AS max_count
FROM ({PARSED_COUNT_LINES_SQL}) WHERE valid GROUP BY word HAVING min(count) <> max(count)"""

TOP_MERGED_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM ({MERGED_COUNTS_SQL}) ORDER BY count DESC, word LIMIT 50"""
