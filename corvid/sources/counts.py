"""Word-count files: tab-separated and Python tuple lines.

* TSV: ``word<TAB>count`` lines, unquoted even when a word starts with a quote, LF-terminated and
  ordered by the UTF-8 bytes of the word across the part files (a range-partitioned sort).
  Reading splits each line at its last tab.
* Tuple lines: ``('word', count)`` as Python prints the tuple (see ``corvid.functions.pytuple``).
  Reading skips blank lines and decodes every valid line exactly.

Writers refuse an existing output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.functions.pytuple import clean_tuple_line, python_tuple_line, with_tuple_fields

_TSV_LINE = r"(?s)^(.*)\t(0|[1-9][0-9]*)\z"


def write_counts_tsv(counts: DataFrame, path: str, word: str = "word", count: str = "count") -> None:
    """Write ``word<TAB>count`` lines in byte order of the word; fails if ``path`` exists.

    Words are written as they are, so the format suits words without line breaks, such as
    whitespace-mode tokens; tuple lines escape every character and suit any word.
    """
    lines = counts.orderBy(F.col(word)).select(
        F.concat(F.col(word), F.lit("\t"), F.col(count).cast("string")).alias("value")
    )
    lines.write.mode("errorifexists").option("lineSep", "\n").text(path)


def read_counts_tsv(spark: SparkSession, path: str) -> DataFrame:
    """word, count of every line of a TSV count folder (split at the last tab).

    A line that is not ``word<TAB>count`` reads as null word and count.  The text reader drops a
    byte-order mark that starts a file, so a first word that begins with U+FEFF comes back without it.
    """
    lines = spark.read.text(path, lineSep="\n").withColumn("_ok", F.col("value").rlike(_TSV_LINE))
    return lines.select(
        F.when(F.col("_ok"), F.regexp_extract("value", _TSV_LINE, 1)).alias("word"),
        F.when(F.col("_ok"), F.regexp_extract("value", _TSV_LINE, 2).try_cast("long")).alias("count"),
    )


def write_counts_tuples(counts: DataFrame, path: str, word: str = "word", count: str = "count") -> None:
    """Write one ``(word, count)`` Python tuple line per row; fails if ``path`` exists."""
    counts.select(python_tuple_line(F.col(word), F.col(count)).alias("value")).write.mode(
        "errorifexists"
    ).option("lineSep", "\n").text(path)


def parse_count_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Cleans, skips blank lines and parses tuple lines: adds ``valid``, ``word``, ``count``."""
    cleaned = lines.select(*[F.col(f"`{c}`") for c in lines.columns], clean_tuple_line(F.col(value)).alias("_line"))
    parsed = with_tuple_fields(cleaned.where(F.col("_line") != ""), "_line")
    return parsed.select(*[F.col(f"`{c}`") for c in lines.columns], "valid", "word", "count")


def read_count_tuples(spark: SparkSession, path: str) -> DataFrame:
    """file_name, value, valid, word, count of every non-blank line of a tuple count folder."""
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("file_name"), "value")
    return parse_count_lines(lines)
