"""Language identification from averaged hashed subword embeddings.

Every run of two, three or four bytes of the lower-cased text, spaces included, is hashed to a row
of an embedding table; the mean of the rows goes through a linear softmax.  Embeddings and weights
are learned together by stochastic gradient descent on a bounded sample.  The product of both
tables has one number per bucket and language, so predicting costs a count of buckets per text.
A temperature fitted on held-back texts turns scores into probabilities, and a prediction below
the level that nearly all right ones reach is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 1 << 15
DIMENSIONS = 16
#: Most texts per language that the model is fitted on, chosen by a hash of their id.
MAX_TEXTS = 400
#: Parts of a language that are searched for these texts side by side.
SHARES = 32
EPOCHS = 6
RATE = 2.0
#: Share of right predictions on held-back texts that a rejection may cost.
REJECTED = 0.005
UNDETERMINED = "und"
_LETTER = regex.compile(r"\p{L}")
_PIECE = 1 << 20


def bucket_counts(text: str) -> np.ndarray:
    """How often the subwords of ``text`` fall into each bucket."""
    counts = np.zeros(BUCKETS, np.int64)
    data = np.frombuffer(f" {text.lower()} ".encode("utf-8", "surrogatepass"), np.uint8)
    for start in range(0, len(data), _PIECE):
        piece = data[start : start + _PIECE + 3].astype(np.uint32)
        grams = piece
        for width in (1, 2, 3):
            grams = grams[: len(piece) - width] * np.uint32(0x01000193) + piece[width:] + np.uint32(width)
            if len(grams):
                counts += np.bincount((grams * np.uint32(0x9E3779B1)) >> np.uint32(17), minlength=BUCKETS)
    return counts


@dataclass(frozen=True)
class LanguageModel:
    """Log-odds per bucket and language, a bias, the temperature and the least accepted score."""

    languages: tuple[str, ...]
    table: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    accepted: float = 0.0

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        scores = (counts @ self.table / max(1, counts.sum()) + self.bias) / self.temperature
        odds = np.exp(scores - scores.max())
        return odds / odds.sum()


def fit(texts: list[tuple[np.ndarray, np.ndarray]], labels: list[str], seed: int = 0) -> LanguageModel:
    """Fit a model on texts given as (buckets, counts); every fifth text is held back to calibrate."""
    languages = tuple(sorted(set(labels)))
    truth = np.array([languages.index(label) for label in labels])
    draw = np.random.default_rng(seed)
    embeddings = draw.normal(0, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights, bias = np.zeros((DIMENSIONS, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    weights += draw.normal(0, 0.1, weights.shape).astype(np.float32)
    order = draw.permutation(len(texts))
    held, used = order[::5], order if len(order) < 10 else np.setdiff1d(order, order[::5])
    shares = [(buckets, (counts / counts.sum()).astype(np.float32)) for buckets, counts in texts]
    for epoch in range(EPOCHS):
        rate = np.float32(RATE * (1 - epoch / EPOCHS))
        for k in draw.permutation(used):
            buckets, share = shares[k]
            mean = share @ embeddings[buckets]
            scores = mean @ weights + bias
            odds = np.exp(scores - scores.max())
            error = odds / odds.sum()
            error[truth[k]] -= 1
            change = weights @ error
            weights -= rate * np.outer(mean, error)
            bias -= rate * np.float32(0.01) * error
            # A bucket moves by its share of the text, made larger so that rare buckets learn too.
            embeddings[buckets] -= rate * np.sqrt(share)[:, None] * change[None, :] * np.float32(0.2)
    table = (embeddings @ weights).astype(np.float64)
    scores = np.array([shares[k][1] @ table[shares[k][0]] + bias for k in held])

    def chances(temperature: float) -> np.ndarray:
        odds = np.exp((scores - scores.max(axis=1, keepdims=True)) / temperature)
        return odds / odds.sum(axis=1, keepdims=True)

    rows = np.arange(len(held))
    temperature = min(np.geomspace(0.5, 20, 40), key=lambda t: -np.log(chances(t)[rows, truth[held]] + 1e-12).mean())
    best = chances(temperature)
    right = best.max(axis=1)[best.argmax(axis=1) == truth[held]]
    accepted = float(np.quantile(right, REJECTED)) if len(right) else 1.0
    return LanguageModel(languages, table, bias.astype(np.float64), float(temperature), accepted)


def _sparse_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts = [bucket_counts(text) for text in batch["text"]]
        buckets = [np.flatnonzero(x) for x in counts]
        yield pd.DataFrame({"lang": batch["lang"], "buckets": buckets, "counts": [x[b] for x, b in zip(counts, buckets)]})


def first_by_hash(docs: DataFrame, most: int) -> DataFrame:
    """``doc_id``, ``lang`` of the ``most`` documents of each language whose ids have the smallest hashes.

    Each language is dealt over shares by its ids, and only the first of every share are ranked together, so no
    task sorts a whole language.
    """
    order = (F.xxhash64("doc_id"), F.col("doc_id"))
    share = F.pmod(F.hash("doc_id"), F.lit(SHARES))
    # Rows that repeat an id have the same rank and are taken together here.
    in_share = F.dense_rank().over(Window.partitionBy("lang", "share").orderBy(*order))
    first = docs.select("doc_id", "lang", share.alias("share")).withColumn("rank", in_share).where(F.col("rank") <= most)
    overall = F.row_number().over(Window.partitionBy("lang").orderBy(*order))
    return first.select("doc_id", "lang").distinct().withColumn("rank", overall).where(F.col("rank") <= most).drop("rank")


def learn_languages(docs: DataFrame) -> LanguageModel | None:
    """Fit a model on ``docs`` with ``doc_id``, ``text`` and ``lang``; None if nothing can be learned.

    Uses up to ``MAX_TEXTS`` whole texts per language.  Rows without a language or a letter in the
    text are left out.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    texts = known.select("doc_id", "lang", "text").join(F.broadcast(first_by_hash(known, MAX_TEXTS)), ["doc_id", "lang"])
    # At most MAX_TEXTS rows per language, each no longer than the number of buckets.
    rows = texts.select("lang", "text").mapInPandas(_sparse_counts, "lang string, buckets array<int>, counts array<long>").collect()
    rows.sort(key=lambda row: (row["lang"], row["buckets"], row["counts"]))
    return fit([(np.array(row["buckets"]), np.array(row["counts"])) for row in rows], [row["lang"] for row in rows]) if rows else None


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) as ``doc_id``, ``lang_pred``, ``score`` and ``accepted``.

    Only the text decides.  A text that is null or has no letter is ``und`` with score 0, as is
    every text without a model.  ``accepted`` is false for those and for predictions less certain
    than nearly all right ones; callers that must not guess treat them as ``und``.  Every row comes
    back, repeated rows and rows without an id too.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = shared.value
        for batch in batches:
            out = []
            for text in batch["text"]:
                if own is None or not text or not _LETTER.search(text):
                    out.append((UNDETERMINED, 0.0, False))
                    continue
                chances = own.probabilities(bucket_counts(text))
                best = int(chances.argmax())
                out.append((own.languages[best], float(chances[best]), bool(chances[best] >= own.accepted)))
            yield pd.concat([batch[["doc_id"]], pd.DataFrame(out, columns=["lang_pred", "score", "accepted"], index=batch.index)], axis=1)

    texts = docs.selectExpr("cast(doc_id as long) as doc_id", "cast(text as string) as text")
    return texts.mapInPandas(run, "doc_id long, lang_pred string, score double, accepted boolean")
