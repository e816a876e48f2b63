"""Quality rules for documents, learned as a decision list over countable text statistics.

Rules are grown by sequential covering: a rule is a conjunction of thresholds on statistics, such
as ``symbol_share >= 0.09 and distinct_share < 0.4``.  It grows by the threshold with the largest
information gain, is cut back to the prefix that holds best on rows set aside, and the documents
it covers leave before the next rule is learned.  The rules, in order, become one conditional
column expression, so applying them costs a comparison per document.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corvid.llm.stored import stored
from corvid.llm.text_statistics import with_statistics
from corvid.llm.working_columns import keeps_callers_columns

#: Most labelled documents that rules are learned from, chosen by a hash of their id.
MAX_LABELLED = 20_000
#: Thresholds tried for each statistic, at quantiles of the labelled documents.
CUTS = 32
#: A rule needs this share of rejected documents among those that it covers, on rows set aside.
PRECISION = 0.9
#: And at least this many covered documents there.
SUPPORT = 5
MAX_RULES = 12
MAX_CONDITIONS = 4

FEATURES = {
    "n_words": "n_words",
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "distinct_share": "n_distinct_words / greatest(n_words, 1)",
    "duplicate_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "mean_word": "word_chars / greatest(n_words, 1)",
}


@dataclass(frozen=True)
class Condition:
    """``feature >= cut``, or ``feature < cut`` when ``below``."""

    feature: str
    below: bool
    cut: float

    def sql(self) -> str:
        return f"({FEATURES[self.feature]}) {'<' if self.below else '>='} {self.cut!r}D"


@dataclass(frozen=True)
class DecisionList:
    """Rules in order; a document that meets every condition of one is rejected, others are kept."""

    rules: tuple[tuple[Condition, ...], ...] = ()

    def matched(self) -> Column:
        """Number of the first rule that a row of statistics meets, from 1; 0 if it meets none."""
        if not self.rules:
            return F.lit(0)
        return F.expr("case " + " ".join(f"when {_all(rule)} then {k}" for k, rule in enumerate(self.rules, 1)) + " else 0 end")


def _all(rule: tuple[Condition, ...]) -> str:
    return " and ".join(condition.sql() for condition in rule) or "true"


def _gain(hits: int, misses: int, hits_before: int, misses_before: int) -> float:
    if not hits:
        return 0.0
    return hits * (math.log2(hits / (hits + misses)) - math.log2(hits_before / (hits_before + misses_before)))


def _best_condition(rows: DataFrame, cuts: dict[str, list[float]]) -> Condition | None:
    """The threshold with the largest gain among ``rows``, from one table of counts per interval."""
    intervals = F.explode(F.array(*[F.struct(F.lit(name).alias("feature"), F.col(f"bins.{name}").alias("bin")) for name in cuts]))
    found = rows.select("bad", intervals.alias("x")).groupBy("x.feature", "x.bin").agg(F.sum(F.col("bad").cast("long")).alias("hits"), F.count("*").alias("n")).collect()
    counts = {(r["feature"], r["bin"]): (r["hits"], r["n"] - r["hits"]) for r in found}
    best: tuple[float, Condition | None] = (1e-9, None)
    for name, own in cuts.items():
        each = [counts.get((name, k), (0, 0)) for k in range(len(own) + 1)]
        hits, misses = sum(x for x, _ in each), sum(y for _, y in each)
        below_hits = below_misses = 0
        for cut, (x, y) in zip(own, each):
            below_hits, below_misses = below_hits + x, below_misses + y
            for below, a, b in ((True, below_hits, below_misses), (False, hits - below_hits, misses - below_misses)):
                if (gain := _gain(a, b, hits, misses)) > best[0]:
                    best = (gain, Condition(name, below, cut))
    return best[1]


def learn(labelled: DataFrame) -> DecisionList:
    """Learn a decision list from statistics (see ``with_statistics``) with ``doc_id`` and boolean ``bad``.

    Two thirds of the rows grow rules and one third prunes them, by a hash of the id.  Without
    rejected or without kept rows the list is empty and keeps everything.
    """
    cuts: dict[str, list[float]] = {}
    quantiles = labelled.groupBy("bad").agg(*[F.percentile_approx(F.expr(sql), [k / CUTS for k in range(1, CUTS)]).alias(name) for name, sql in FEATURES.items()]).collect()
    if len(quantiles) < 2:
        return DecisionList()
    for name in FEATURES:
        cuts[name] = sorted({float(x) for row in quantiles for x in row[name]})
    bins = F.struct(*[F.expr(f"size(filter(array({', '.join(f'{x!r}D' for x in own)}), cut -> cut <= {FEATURES[name]}))").alias(name) for name, own in cuts.items()])
    rows = stored(labelled.select("*", bins.alias("bins"), (F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(3)) == 0).alias("prunes")), "labelled-statistics")
    rules: list[tuple[Condition, ...]] = []
    while len(rules) < MAX_RULES:
        left = rows
        for rule in rules:
            left = left.where(f"not ({_all(rule)})")
        rule: tuple[Condition, ...] = ()
        while len(rule) < MAX_CONDITIONS and (more := _best_condition(left.where("not prunes").where(_all(rule)), cuts)):
            rule += (more,)
        if not rule:
            break
        prefixes = [_all(rule[:k]) for k in range(1, len(rule) + 1)]
        held = left.where("prunes").agg(*[x for k, sql in enumerate(prefixes) for x in (F.count_if(F.expr(f"bad and {sql}")).alias(f"hits{k}"), F.count_if(F.expr(sql)).alias(f"n{k}"))]).first()
        good = [(held[f"hits{k}"] * 2 - held[f"n{k}"], -k) for k in range(len(rule)) if held[f"n{k}"] >= SUPPORT and held[f"hits{k}"] >= PRECISION * held[f"n{k}"]]
        if not good:
            break
        rules.append(rule[: 1 - max(good)[1]])
    return DecisionList(tuple(rules))


def learn_quality_rules(docs: DataFrame, labels: DataFrame) -> DecisionList:
    """Learn rules from documents (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``quality`` 0 or 1).

    At most ``MAX_LABELLED`` labelled documents are used.  Labels that are null, or that disagree
    about a document, are left out.
    """
    known = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("low"), F.max("quality").alias("high")).where("low = high")
    sample = known.select("doc_id", (F.col("low") == 0).alias("bad")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED)
    # The sample is bounded by MAX_LABELLED rows of two short columns.
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    return learn(stored(with_statistics(texts).drop("text"), "labelled-documents"))


@keeps_callers_columns
def quality_verdicts(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """``docs`` with their statistics, ``base_failed``, the number of the ``rule`` met, and ``kept``.

    Fixed checks come first: fewer than 20 words, or over 30 % of the words inside repeated windows
    of eight words, fail a document.  A null or empty text has no words and fails.  Every row comes
    back, repeated rows too; columns of ``docs`` named like a result are replaced by it.
    """
    results = {"n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_distinct_words", "base_failed", "rule", "kept"}
    counted = with_statistics(docs.drop(*results))
    failed = F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words")
    return counted.select("*", failed.alias("base_failed"), rules.matched().alias("rule")).select("*", F.expr("not base_failed and rule = 0").alias("kept"))


@keeps_callers_columns
def good_documents(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """The rows of ``docs`` that ``quality_verdicts`` keeps, with the columns of ``docs``.

    A filter on a plain column would move below the statistics and compute them again for each use
    in its condition; a row number that the filter needs keeps it above them.
    """
    judged = quality_verdicts(docs.select(*docs.columns, F.struct(*docs.columns).alias("_row")), rules)
    numbered = judged.select("_row", "kept", F.monotonically_increasing_id().alias("_number"))
    return numbered.where("kept and _number >= 0").select("_row.*")
