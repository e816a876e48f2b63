"""Groups spelling variants of words by the rotations of a permuterm index.

A word with an end mark is turned around so that the place of an edit comes last: for ``A c B`` and a
mark ``|`` that gives ``B | A c``.  A word with another letter in that place, or with none, has a
rotation with the same beginning ``B | A``.  So each word is listed under all its rotations, whole and
without their last letter; sorted, the words that differ in one letter stand together.  A group
holds one word per letter of the alphabet and one without it at most, whatever the vocabulary, so it is
scanned as it stands and no pairs are written out.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corvid.llm.stored import stored

#: Letters of which words are made: ASCII and Latin-1.
WORD = "[A-Za-zÀ-ÿ]+"
#: Least code points and occurrences of a word that is grouped.
MIN_LENGTH, MIN_COUNT = 6, 5
#: How much more frequent a word's usual form must be.
TIMES = 5
_END = "|"


def lower_ascii(word: Column) -> Column:
    """``word`` with A-Z in lower case and all other characters as they are."""
    return F.when(F.octet_length(word) == F.length(word), F.lower(word)).otherwise(F.translate(word, ascii_uppercase, ascii_lowercase))


def text_words(docs: DataFrame) -> DataFrame:
    """Each occurrence of a word in ``text``, lower-cased: ``doc_id``, ``word``.  A null text has none."""
    found = docs.select("doc_id", F.explode(F.regexp_extract_all(F.col("text").cast("string"), F.lit(WORD), F.lit(0))).alias("word"))
    return found.select("doc_id", lower_ascii(F.col("word")).alias("word"))


def _rotations(words: DataFrame) -> DataFrame:
    """``word`` and ``n`` under each ``turned`` beginning.

    ``cut`` rows leave the last letter of the rotation out.  Leaving out either of two equal
    neighbours gives the same word, so ``first`` marks the first of such letters.
    """
    at = F.col("at")
    before, after = F.expr("substring(word, 1, at)"), F.expr("substring(word, at + 2)")
    cut = words.select("word", "n", F.explode(F.expr("sequence(0, length(word) - 1)")).alias("at")).select(
        F.concat(after, F.lit(_END), before).alias("turned"),
        "word",
        "n",
        F.lit(True).alias("cut"),
        ((at == 0) | (F.expr("substring(word, at, 1)") != F.expr("substring(word, at + 1, 1)"))).alias("first"),
    )
    whole = words.select("word", "n", F.explode(F.expr("sequence(0, length(word))")).alias("at")).select(
        F.concat(F.expr("substring(word, at + 1)"), F.lit(_END), before).alias("turned"), "word", "n", F.lit(False).alias("cut"), F.lit(False).alias("first")
    )
    return cut.union(whole)


def _nearest(words: DataFrame) -> DataFrame:
    """Number of words one edit away from each word, and the most frequent of them as ``best``."""
    group = Window.partitionBy("turned")
    ranked = group.orderBy(F.desc("n"), "word")
    own = F.struct((-F.col("n")).alias("less"), F.col("word").alias("form"))
    scanned = _rotations(words).select(
        "word",
        "n",
        F.when(F.row_number().over(ranked) == 1, F.lead(own).over(ranked)).otherwise(F.first(own).over(ranked)).alias("best"),
        F.when(
            F.col("cut"),
            F.count_if("cut").over(group) - 1 + F.when(F.col("first"), F.count_if(~F.col("cut")).over(group)).otherwise(0),
        )
        .otherwise(F.count_if("first").over(group))
        .alias("near"),
    )
    return scanned.groupBy("word", "n").agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """The last form reached from each word that has one: ``word``, ``root``.

    Every step doubles the way that is covered, and a form is ``TIMES`` as frequent as its word, so
    a handful of steps reach the end.
    """
    state = stored(forms.select("word", F.col("form").alias("root")), "word-forms")
    while True:
        onward = state.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if state.join(onward, "root", "left_semi").isEmpty():
            return state
        state = stored(state.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-forms")


def spelling_variants(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, times: int = TIMES) -> DataFrame:
    """Frequent words with their usual spelling: ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    ``words`` has one row per occurrence in the column ``word``; other columns are ignored.  Words of
    at least ``min_length`` code points that occur ``min_count`` times take part.  Two are near when
    one inserted, deleted or replaced code point makes them equal, and ``n_near`` counts these.
    ``form`` is the near word with the largest ``n`` (of equals the first in code-point order) if it is
    at least ``times`` as frequent, else null; ``root`` follows forms to the last, and is the word
    itself without one.  Null and short words are left out, and an empty table gives no rows.  Words
    must not contain the character ``|``.
    """
    counts = words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)
    near = _nearest(stored(counts, "frequent-words"))
    usual = -F.col("best.less") >= times * F.col("n")
    formed = stored(near.select("word", "n", "n_near", F.when(usual, F.col("best.form")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n")), "near-words")
    roots = _roots(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
