"""Countable statistics of a text, as column expressions.

Words are runs of characters other than space and U+0009 to U+000D.  Everything is evaluated per
row, in whole texts and without Python, so the statistics cost one pass and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
#: Words of a window whose repetition within a text counts: two times two times two.
WINDOW = 8


def words(text: Column) -> Column:
    """The words of a text in order."""
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


def no_hashes() -> Column:
    return F.array().cast("array<bigint>")


def joined_hashes(parts: str, apart: int, n: Column) -> Column:
    """Hashes of each element of ``parts`` with the one ``apart`` places on; ``n`` of them, if any."""
    both = F.zip_with(parts, F.slice(parts, apart + 1, F.size(parts)), lambda x, y: F.xxhash64(x, y))
    return F.when(n > 0, F.slice(both, 1, F.greatest(n, F.lit(1)))).otherwise(no_hashes())


def _repeated_starts(ordered: Column) -> Column:
    """Sorted starts of the windows that equal a neighbour in an array sorted by hash."""
    size = F.size(ordered)
    after = F.zip_with(ordered, F.slice(ordered, 2, size), lambda x, y: F.coalesce(x["hash"] == y["hash"], F.lit(False)))
    before = F.concat(F.array(F.lit(False)), after)
    marked = F.zip_with(ordered, F.arrays_zip(after.alias("after"), before.alias("before")), lambda x, y: F.when(x.isNotNull() & (y["after"] | y["before"]), x["start"]))
    return F.array_sort(F.array_compact(marked))


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the statistics of the column ``text``; null counts as an empty text.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (any of ``#*$%&|<>``),
    ``n_lines`` and ``n_dup_lines`` (lines with a word, and those equal to an earlier one),
    ``n_repeat_words`` (words inside windows of eight words that occur twice or more in the text)
    and ``n_distinct_words``.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    staged = docs.select("*", words(body).alias("_words"), lines.alias("_lines"))
    # A window of eight is two of four, and one of four is two pairs.  Few texts repeat a four.
    staged = staged.select("*", joined_hashes("_words", 1, F.size("_words") - 1).alias("_pairs"))
    staged = staged.select("*", joined_hashes("_pairs", 2, F.size("_words") - 3).alias("_fours"))
    some = F.size(F.array_distinct("_fours")) < F.size("_fours")
    staged = staged.select("*", F.when(some, joined_hashes("_fours", 4, F.size("_words") - 7)).otherwise(no_hashes()).alias("_windows"))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    ordered = F.array_sort(F.transform("_windows", lambda h, k: F.struct(h.alias("hash"), k.alias("start"))))
    staged = staged.select("*", F.when(repeats, ordered).alias("_ordered"))
    staged = staged.select("*", F.when(F.col("_ordered").isNotNull(), _repeated_starts(F.col("_ordered"))).alias("_starts"))
    gaps = F.zip_with("_starts", F.slice("_starts", 2, F.size("_starts")), lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
    covered = F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)
    return staged.select(
        *[F.col(f"`{name}`") for name in docs.columns],
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count(body, F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size(F.array_distinct("_words")).cast("long").alias("n_distinct_words"),
    )
