"""Word counts over text lines, in the two tokenizer modes, and what is built on them.

Counting is ``explode`` of the line's token array followed by a hash aggregation; the partial
aggregation before the shuffle combines frequent words map-side, so a word that holds a large
share of all tokens costs one row per task in the exchange.  Whitespace mode is the default.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.functions.tokens import is_blank, space_tokens, whitespace_tokens
from corvid.operators.aggregate import ranked_top_k, top_k_per_group
from corvid.session import fresh_dir
from corvid.sources import storage
from corvid.sources.counts import (
    read_count_tuples,
    read_counts_tsv,
    write_counts_tsv,
    write_counts_tuples,
)
from corvid.sources.tables import read_table
from corvid.sources.text import read_lines

MODES = ("whitespace", "space")
#: Words that the sketch of frequent words keeps track of.
TRACKED_WORDS = 100_000


def tokens_of(text: Column, mode: str = "whitespace") -> Column:
    """array<string> of a line's tokens in the given mode."""
    if mode == "whitespace":
        return whitespace_tokens(text)
    if mode == "space":
        return space_tokens(text)
    raise ValueError(f"unknown tokenizer mode {mode!r}; expected one of {MODES}")


def tokenize(lines: DataFrame, mode: str = "whitespace", keep=("file_id", "line_no"), text: str = "value") -> DataFrame:
    """One row per token occurrence: the ``keep`` columns, ``pos`` (1-based) and ``token``."""
    exploded = lines.select(*keep, F.posexplode(tokens_of(F.col(text), mode)).alias("pos0", "token"))
    return exploded.select(*keep, (F.col("pos0") + 1).cast("int").alias("pos"), "token")


def word_counts(lines: DataFrame, mode: str = "whitespace", text: str = "value") -> DataFrame:
    """word, count: occurrences of every distinct token."""
    words = lines.select(text).select(F.explode(tokens_of(F.col(text), mode)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_counts_per_file(lines: DataFrame, text: str = "value") -> DataFrame:
    """file_id, word, count of whitespace tokens."""
    words = lines.select("file_id", text).select("file_id", F.explode(whitespace_tokens(F.col(text))).alias("word"))
    return words.groupBy("file_id", "word").agg(F.count(F.lit(1)).alias("count"))


def document_frequency(lines: DataFrame) -> DataFrame:
    """word, n_files: the number of distinct files holding the word."""
    pairs = word_counts_per_file(lines).select("word", "file_id")
    return pairs.groupBy("word").agg(F.count(F.lit(1)).alias("n_files"))


def mode_differences(lines: DataFrame, text: str = "value") -> DataFrame:
    """word, count_whitespace, count_space for words whose counts differ between the modes.

    One scan and one shuffle: each line emits its tokens of both modes, tagged, and a single
    aggregation counts both.
    """
    tagged = F.concat(
        F.transform(whitespace_tokens(F.col(text)), lambda t: F.struct(t.alias("w"), F.lit(1).alias("ws"), F.lit(0).alias("sp"))),
        F.transform(space_tokens(F.col(text)), lambda t: F.struct(t.alias("w"), F.lit(0).alias("ws"), F.lit(1).alias("sp"))),
    )
    exploded = lines.select(text).select(F.explode(tagged).alias("t"))
    counts = exploded.groupBy(F.col("t.w").alias("word")).agg(
        F.sum("t.ws").cast("long").alias("count_whitespace"), F.sum("t.sp").cast("long").alias("count_space")
    )
    return counts.where(F.col("count_whitespace") != F.col("count_space"))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """file_id, line_no, value: each line once, however often it was loaded.

    Most lines are loaded once, so a task that looked for repeats before the shuffle would hold all the
    text it reads.  Lines are therefore dealt out first; the copies of one line pass through one task,
    which keeps a single one.
    """
    line = ("file_id", "line_no", "value")
    return lines.select(*line).repartition(*line).distinct()


def distinct_line_counts(lines: DataFrame) -> DataFrame:
    """word, count with rows equal in (file_id, line_no, value) counted once."""
    return word_counts(distinct_lines(lines))


def top_words(counts: DataFrame, k: int = 50) -> DataFrame:
    """rank, word, count: the k most frequent words, ties by word in byte order."""
    ranked = ranked_top_k(counts, k, [F.col("count").desc(), F.col("word").asc()])
    return ranked.select(F.col("rank").cast("int"), "word", "count")


def top_words_per_file(per_file: DataFrame, k: int = 10) -> DataFrame:
    """file_id, rank, word, count: each file's k most frequent words."""
    ranked = top_k_per_group(per_file, ["file_id"], k, [F.col("count").desc(), F.col("word").asc()])
    return ranked.select("file_id", F.col("rank").cast("int"), "word", "count")


def file_keywords(lines: DataFrame, k: int = 10) -> DataFrame:
    """file_id, rank, word, score: the k words most typical of each file compared with all files.

    The score is the word's count in the file times ln(files / files with the word), so a word of
    every file never appears.  Scores that differ by rounding errors only are ties, broken by word.
    """
    path = fresh_dir(lines.sparkSession, "words-per-file")
    word_counts_per_file(lines).write.parquet(path)
    counts = lines.sparkSession.read.parquet(path)
    n_files = counts.select("file_id").distinct().count()
    # Words of every file leave before the join, where they would be its largest keys.
    rarity = counts.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") < n_files)
    scored = counts.join(rarity, "word").select("file_id", "word", (F.col("count") * F.ln(F.lit(float(n_files)) / F.col("n"))).alias("score"))
    ranked = top_k_per_group(scored, ["file_id"], k, [F.round(F.ln("score"), 9).desc(), F.col("word").asc()])
    return ranked.select("file_id", F.col("rank").cast("int"), "word", "score")


def non_blank_lines(lines: DataFrame) -> DataFrame:
    """file_id, line_no, value of lines holding a character other than space, tab, LF, VT, FF, CR."""
    return lines.where(~is_blank("value")).select("file_id", "line_no", "value")


# ----------------------------------------------------------------------- count files on storage

def _counted_once(lines: DataFrame, mode: str) -> DataFrame:
    """Word counts stored in the shared folder, to be both written out and returned."""
    spark = lines.sparkSession
    path = fresh_dir(spark, "word-counts")
    word_counts(lines, mode).write.parquet(path)
    return spark.read.parquet(path)


def input_lines(spark: SparkSession, input_path: str, text_files: bool = False) -> DataFrame:
    """value: the lines of a Parquet table with that column, or of a folder of text files."""
    return (read_lines(spark, input_path) if text_files else spark.read.parquet(input_path)).select("value")


def count_words_to_tsv(spark: SparkSession, input_path: str, output_path: str, text_files: bool = False) -> DataFrame:
    """Whitespace word counts of the lines at ``input_path``, also written as TSV to ``output_path``.

    ``text_files`` reads text files instead of Parquet.  Fails if the output folder exists.
    """
    counts = _counted_once(input_lines(spark, input_path, text_files), "whitespace")
    write_counts_tsv(counts, output_path)
    return counts


def count_words_to_tuples(spark: SparkSession, input_path: str, output_path: str, text_files: bool = False) -> DataFrame:
    """Space-mode word counts, also written as Python tuple lines to ``output_path``."""
    counts = _counted_once(input_lines(spark, input_path, text_files), "space")
    write_counts_tuples(counts, output_path)
    return counts


def merge_increment(spark: SparkSession, table_root: str, increment: DataFrame, increment_id: str) -> DataFrame:
    """Upsert the counts of ``increment`` (word, count) into the count table at ``table_root``.

    A version of the table is a data folder and one small file that names it and lists every
    increment merged so far.  Merging writes a new data folder, a full outer join of the current
    counts with the increment's, and then that file, so counts and list change together: whatever
    was interrupted before is merged by its rerun, and a rerun after success changes nothing.  One
    writer at a time.  Returns the current table.
    """
    version = _current_version(spark, table_root)
    if version is None:
        raise FileNotFoundError(f"no count table at {table_root}")
    if increment_id not in version["applied"]:
        current = spark.read.parquet(f"{table_root}/{version['data']}")
        added = increment.select("word", F.col("count").alias("added"))
        total = F.coalesce("count", F.lit(0)) + F.coalesce("added", F.lit(0))
        merged = current.join(added, "word", "full_outer").select("word", total.cast("long").alias("count"))
        _write_version(spark, table_root, merged, [*version["applied"], increment_id])
    return current_count_table(spark, table_root)


def create_count_table(spark: SparkSession, table_root: str, counts: DataFrame) -> None:
    """Write the initial version of a count table; fails if the table exists."""
    if _current_version(spark, table_root) is not None:
        raise FileExistsError(f"count table {table_root} exists")
    _write_version(spark, table_root, counts.select("word", F.col("count").cast("long")), [])


def current_count_table(spark: SparkSession, table_root: str) -> DataFrame:
    """The newest committed version of a count table."""
    version = _current_version(spark, table_root)
    if version is None:
        raise FileNotFoundError(f"no count table at {table_root}")
    return spark.read.parquet(f"{table_root}/{version['data']}")


def _write_version(spark: SparkSession, table_root: str, counts: DataFrame, applied: list[str]) -> None:
    data = f"data-{uuid.uuid4().hex}"
    counts.write.parquet(f"{table_root}/{data}")
    number = 1 + max([-1, *(int(name) for name in storage.child_names(spark, f"{table_root}/versions"))])
    storage.write_text(spark, f"{table_root}/versions/{number}", json.dumps({"data": data, "applied": applied}))


def _current_version(spark: SparkSession, table_root: str) -> dict | None:
    """The last version whose file was written to its end."""
    for number in sorted((int(name) for name in storage.child_names(spark, f"{table_root}/versions")), reverse=True):
        try:
            return json.loads(storage.read_text(spark, f"{table_root}/versions/{number}"))
        except json.JSONDecodeError:
            continue
    return None


# ------------------------------------------------------------------------- jobs over a tables dir

def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_lines")


def multiline_word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """word, count of space-mode tokens of a multi-line text column (line ends break tokens)."""
    from corvid.functions.tokens import multiline_space_tokens

    words = docs.select(text).select(F.explode(multiline_space_tokens(F.col(text))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_documents_space(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Space-mode word counts of the documents' multi-line text."""
    from corvid.sources.tables import table_path

    return multiline_word_counts(spark.read.parquet(table_path(tables_dir, "documents")).select("text"))


def top_words_per_language(docs: DataFrame, k: int = 10, text: str = "text", group: str = "lang") -> DataFrame:
    """lang, rank, word, count: the k most frequent whitespace words of each language's documents.

    Whitespace tokens break at line ends too, so multi-line texts need no special handling.
    """
    words = docs.select(group, text).select(group, F.explode(whitespace_tokens(F.col(text))).alias("word"))
    counts = words.groupBy(group, "word").agg(F.count(F.lit(1)).alias("count"))
    ranked = top_k_per_group(counts, [group], k, [F.col("count").desc(), F.col("word").asc()])
    return ranked.select(group, F.col("rank").cast("int"), "word", "count")


def top_words_per_language_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent whitespace words of each language of the documents table."""
    from corvid.sources.tables import table_path

    return top_words_per_language(spark.read.parquet(table_path(tables_dir, "documents")).select("lang", "text"))


def word_count_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whitespace word counts of text_lines, written as byte-ordered TSV files and read back."""
    from corvid.sources.tables import table_path

    return count_words_to_tsv(spark, table_path(tables_dir, "text_lines"), fresh_dir(spark, "word-count-tsv"))


def counts_tsv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whitespace word counts written as TSV files and read back unchanged."""
    folder = fresh_dir(spark, "counts-tsv")
    write_counts_tsv(word_counts(_lines(spark, tables_dir), "whitespace"), folder)
    return read_counts_tsv(spark, folder)


def word_count_space(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Space-mode word counts of text_lines, written as tuple files and read back."""
    from corvid.sources.tables import table_path

    return count_words_to_tuples(spark, table_path(tables_dir, "text_lines"), fresh_dir(spark, "word-count-tuples"))


def counts_tuple_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Space-mode word counts written as Python tuple lines and read back unchanged."""
    folder = fresh_dir(spark, "counts-tuples")
    write_counts_tuples(word_counts(_lines(spark, tables_dir), "space"), folder)
    return read_count_tuples(spark, folder).select("word", "count")


def top_words_space(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Space-mode counts written as tuple files, the whole folder read back, the 50 most frequent."""
    folder = fresh_dir(spark, "top-words-space")
    write_counts_tuples(word_counts(_lines(spark, tables_dir), "space"), folder)
    return top_words(read_count_tuples(spark, folder).where("valid").select("word", "count"))


def top_words_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 most frequent whitespace words of text_lines."""
    return top_words(word_counts(_lines(spark, tables_dir)))


def singleton_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whitespace words that occur exactly once in text_lines."""
    return word_counts(_lines(spark, tables_dir)).where(F.col("count") == 1).select("word")


def word_count_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whitespace word counts per file of text_lines."""
    return word_counts_per_file(_lines(spark, tables_dir))


def document_frequency_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each whitespace word, the number of files of text_lines holding it."""
    return document_frequency(_lines(spark, tables_dir))


def top_words_per_file_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent whitespace words of each file of text_lines."""
    return top_words_per_file(word_counts_per_file(_lines(spark, tables_dir)))


def file_keywords_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten words most typical of each file of text_lines."""
    return file_keywords(_lines(spark, tables_dir))


def tokenizer_mode_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words whose counts differ between the whitespace and space tokenizers."""
    return mode_differences(_lines(spark, tables_dir))


def word_count_distinct_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whitespace word counts with repeated loads of a line counted once."""
    return distinct_line_counts(_lines(spark, tables_dir))


def tokenize_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per whitespace token of text_lines with its position."""
    return tokenize(_lines(spark, tables_dir), "whitespace")


def tokenize_space(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per space-mode token of text_lines with its position."""
    return tokenize(_lines(spark, tables_dir), "space")


def drop_blank_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines of text_lines that hold a non-blank character."""
    return non_blank_lines(_lines(spark, tables_dir))


def approx_distinct_words(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """distinct_words: HyperLogLog++ estimate of the distinct whitespace words (about 1% error).

    Each task merges its tokens into a sketch of a few kilobytes; only sketches are shuffled.
    """
    words = _lines(spark, tables_dir).select("value").select(F.explode(whitespace_tokens(F.col("value"))).alias("w"))
    return words.agg(F.approx_count_distinct("w", rsd).cast("double").alias("distinct_words"))


def approx_top_words(spark: SparkSession, tables_dir: str, support: float = 0.00075) -> DataFrame:
    """word, est_count for words holding about ``support`` of all tokens or more.

    Each task keeps a sketch of its frequent words, and only sketches are shuffled.  With the
    tracked words below, estimates are off by less than 0.00005 of all tokens.
    """
    words = _lines(spark, tables_dir).select(F.explode(whitespace_tokens(F.col("value"))).alias("w"))
    most = int(1 / support) + 1
    found = words.agg(F.expr(f"approx_top_k(w, {most}, {TRACKED_WORDS})").alias("top"), F.count("*").alias("total"))
    each = found.select("total", F.explode("top").alias("t")).where(F.col("t.count") >= F.col("total") * F.lit(support))
    return each.select(F.col("t.item").alias("word"), F.col("t.count").cast("double").alias("est_count"))


def word_count_incremental(
    spark: SparkSession, tables_dir: str, cutoff: str = "2024-07-01T00:00:00Z", table_root: str | None = None
) -> DataFrame:
    """Counts of lines loaded before ``cutoff`` as the initial table, then the later lines merged in."""
    lines = _lines(spark, tables_dir)
    cut = F.to_timestamp(F.lit(cutoff))
    table_root = table_root or fresh_dir(spark, "word-count-table")
    if _current_version(spark, table_root) is None:
        create_count_table(spark, table_root, word_counts(lines.where(F.col("loaded_at") < cut)))
    increment = word_counts(lines.where(F.col("loaded_at") >= cut))
    return merge_increment(spark, table_root, increment, f"text_lines loaded_at >= {cutoff}")


# ------------------------------------------------------------- the same results in DuckDB SQL
# The same results stated in DuckDB SQL over the tables registered as views, used by the tests.

_WS_TOKENS = r"regexp_extract_all(value, '[^ \t\n\r\f]+')"
_SP_TOKENS = r"string_split(regexp_replace(value, '\r$', ''), ' ')"

WHITESPACE_WORD_COUNTS_SQL = f"""
SELECT word, count(*) AS count FROM (SELECT unnest({_WS_TOKENS}) AS word FROM text_lines) GROUP BY word"""

SPACE_WORD_COUNTS_SQL = f"""
SELECT word, count(*) AS count FROM (SELECT unnest({_SP_TOKENS}) AS word FROM text_lines) GROUP BY word"""

TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM ({WHITESPACE_WORD_COUNTS_SQL}) ORDER BY count DESC, word LIMIT 50"""

TOP_SPACE_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM ({SPACE_WORD_COUNTS_SQL}) ORDER BY count DESC, word LIMIT 50"""

SINGLETON_WORDS_SQL = f"SELECT word FROM ({WHITESPACE_WORD_COUNTS_SQL}) WHERE count = 1"

WORD_COUNTS_PER_FILE_SQL = f"""
SELECT file_id, word, count(*) AS count
FROM (SELECT file_id, unnest({_WS_TOKENS}) AS word FROM text_lines) GROUP BY file_id, word"""

DOCUMENT_FREQUENCY_SQL = f"""
SELECT word, count(DISTINCT file_id) AS n_files
FROM (SELECT file_id, unnest({_WS_TOKENS}) AS word FROM text_lines) GROUP BY word"""

TOP_WORDS_PER_FILE_SQL = f"""
SELECT file_id, rank, word, count FROM (
  SELECT file_id, CAST(row_number() OVER (PARTITION BY file_id ORDER BY count DESC, word) AS INTEGER) AS rank,
         word, count
  FROM ({WORD_COUNTS_PER_FILE_SQL}))
WHERE rank <= 10"""

FILE_KEYWORDS_SQL = f"""
WITH counts AS ({WORD_COUNTS_PER_FILE_SQL}),
rarity AS (SELECT word, count(*) AS n, (SELECT count(DISTINCT file_id) FROM counts) AS n_files FROM counts GROUP BY word),
scored AS (SELECT file_id, word, count * ln(n_files / n) AS score FROM counts JOIN rarity USING (word) WHERE n < n_files)
SELECT file_id, rank, word, score FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY file_id ORDER BY round(ln(score), 9) DESC, word) AS INTEGER) AS rank FROM scored)
WHERE rank <= 10"""

MODE_DIFFERENCES_SQL = f"""
SELECT coalesce(w.word, s.word) AS word, coalesce(w.count, 0) AS count_whitespace, coalesce(s.count, 0) AS count_space
FROM ({WHITESPACE_WORD_COUNTS_SQL}) w FULL OUTER JOIN ({SPACE_WORD_COUNTS_SQL}) s ON w.word = s.word
WHERE coalesce(w.count, 0) <> coalesce(s.count, 0)"""

DISTINCT_LINE_COUNTS_SQL = f"""
SELECT word, count(*) AS count
FROM (SELECT unnest({_WS_TOKENS}) AS word FROM (SELECT DISTINCT file_id, line_no, value FROM text_lines))
GROUP BY word"""

TOKENS_WHITESPACE_SQL = f"""
SELECT file_id, line_no, CAST(generate_subscripts(t, 1) AS INTEGER) AS pos, unnest(t) AS token
FROM (SELECT file_id, line_no, {_WS_TOKENS} AS t FROM text_lines)"""

TOKENS_SPACE_SQL = f"""
SELECT file_id, line_no, CAST(generate_subscripts(t, 1) AS INTEGER) AS pos, unnest(t) AS token
FROM (SELECT file_id, line_no, {_SP_TOKENS} AS t FROM text_lines)"""

NON_BLANK_LINES_SQL = r"""
SELECT file_id, line_no, value FROM text_lines WHERE regexp_matches(value, '[^ \t\n\x0B\f\r]')"""

MULTILINE_SPACE_WORD_COUNTS_SQL = r"""
SELECT word, count(*) AS count
FROM (SELECT unnest(string_split_regex(regexp_replace(text, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n| ')) AS word FROM documents)
GROUP BY word"""

TOP_WORDS_PER_LANGUAGE_SQL = r"""
SELECT lang, rank, word, count FROM (
  SELECT lang, CAST(row_number() OVER (PARTITION BY lang ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
  FROM (SELECT lang, word, count(*) AS count
        FROM (SELECT lang, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM documents)
        GROUP BY lang, word))
WHERE rank <= 10"""
