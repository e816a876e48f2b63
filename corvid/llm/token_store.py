"""Token ids of a corpus in compressed files that decode in parallel.

A static range asymmetric numeral system spends about log2(1 / frequency) bits on a token, by one
frequency table that all files share.  A store is a folder of three Parquet tables:

* ``frequencies``: ``token``, ``frequency``; the frequencies add up to a power of two.
* ``blocks``: documents in ascending order of ``doc_id``, some hundred thousand tokens to a block.
  A block interleaves up to 1024 coder states, so numpy codes one token of each at a time.  At
  every checkpoint, which stands between two documents, it holds the states, the place in the
  stream and a CRC-32 of the ids up to the next one.
* ``parts``: for each range of documents, the number of ids before it.

Blocks do not depend on each other, and a reader can start at any checkpoint, so each stretch
between checkpoints is decoded as a row of its own.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corvid.llm.remembered import Remembered
from corvid.llm.stored import stored

LANES = 1024
BLOCK_TOKENS = 1 << 18
CHECKPOINT_TOKENS = 1 << 17
#: Words whose ids a worker remembers, and as many again in reserve: some 65 MB in all.
MEMORY = 300_000
_LOW = 1 << 31
_BLOCK = "part int, block int, start long, doc_ids array<long>, lengths array<int>, ids binary"
_BLOCK_SCHEMA = pa.schema({"part": pa.int32(), "block": pa.int32(), "start": pa.int64(), "doc_ids": pa.list_(pa.int64()), "lengths": pa.list_(pa.int32()), "ids": pa.binary()})
_STRETCH = "struct<first_doc: int, n_docs: int, n_tokens: int, start: long, word: int, n_words: int, states: binary, after: binary, crc: long>"


def shared_frequencies(counts: np.ndarray, bits: int) -> np.ndarray:
    """Whole frequencies in proportion to ``counts`` that add up to 2**bits, 1 at least for each."""
    total = 1 << bits
    out = np.maximum(1, counts.astype(np.float64) * (total / counts.sum())).astype(np.int64)
    while extra := int(out.sum()) - total:
        largest = np.argsort(-out, kind="stable")[: max(1, min(abs(extra), len(out) // 8))]
        step = max(1, abs(extra) // len(largest))
        out[largest] = np.maximum(1, out[largest] - step) if extra > 0 else out[largest] + step
        if abs(int(out.sum()) - total) >= abs(extra):
            out[largest[0]] -= int(out.sum()) - total
    return out.astype(np.uint64)


class RangeCoder:
    """Codes arrays of symbols numbered from 0 by their frequencies."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = frequencies.astype(np.uint64)
        self.below = np.cumsum(self.frequencies) - self.frequencies
        self.bits = np.uint64(int(self.frequencies.sum()).bit_length() - 1)
        self.symbols = np.repeat(np.arange(len(frequencies), dtype=np.uint32), frequencies.astype(np.int64))
        #: For each slot of the range the frequency of its symbol, and its place among that symbol's slots.
        self.slots = self.frequencies[self.symbols], np.arange(len(self.symbols), dtype=np.uint64) - self.below[self.symbols]

    def encode(self, symbols: np.ndarray, cuts: list[int]) -> tuple[np.ndarray, list[tuple[int, np.ndarray]]]:
        """The stream of 32-bit words, and the word and the states to start from at each cut.

        ``cuts`` are ascending places in ``symbols`` from 0.  Coding runs backwards, so the states
        after coding a stretch are those that decoding it begins with.
        """
        states, words, emitted, points = np.full(LANES, _LOW, np.uint64), [], 0, []
        frequencies, below = self.frequencies[symbols], self.below[symbols]
        limits, others = frequencies << (np.uint64(63) - self.bits), (np.uint64(1) << self.bits) - frequencies
        for first, end in reversed(list(zip(cuts, [*cuts[1:], len(symbols)]))):
            for row in reversed(range(first, end, LANES)):
                some = slice(row, min(row + LANES, end))
                x = states[: some.stop - row]
                full = np.flatnonzero(x >= limits[some])
                out = x[full]
                words.append(out.astype(np.uint32))
                emitted += len(full)
                x[full] = out >> np.uint64(32)
                # The quotient moves up by the whole range, the remainder to the symbol's slots.
                x += x // frequencies[some] * others[some] + below[some]
            points.append((emitted, states.copy()))
        stream = np.concatenate(words[::-1]) if words else np.zeros(0, np.uint32)
        return stream, [(emitted - done, at) for done, at in reversed(points)]

    def decode(self, stream: np.ndarray, states: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """``n`` symbols from a stretch of the stream, and the states after them."""
        slots, states, at, mask = np.empty(n, np.int64), states.copy(), 0, (np.uint64(1) << self.bits) - np.uint64(1)
        frequencies, places = self.slots
        for row in range(0, n, LANES):
            x = states[: min(LANES, n - row)]
            slot = slots[row : row + len(x)]
            slot[:] = x & mask
            x >>= self.bits
            x *= frequencies[slot]
            x += places[slot]
            low = np.flatnonzero(x < _LOW)
            x[low] = (x[low] << np.uint64(32)) | stream[at : at + len(low)]
            at += len(low)
        return self.symbols[slots], states


#: An ASCII mark or digit after an ASCII letter.  Marks are rarer than letters, so they are looked for.
_WORD_END = re.compile(r"[!-@\[-`{-~](?<=[A-Za-z].)")
#: A word of lower-case Latin-1 letters, which no tokenizer step but the last changes or divides.
_PLAIN = re.compile("[a-zß-öø-ÿ]+")
_BEYOND_LATIN = re.compile("[^\x00-\xff]")
_TOKENIZERS: dict = {}


def _byte_letters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary: printable ones for themselves."""
    spare = iter(range(256, 512))
    return [chr(k) if 33 <= k <= 126 or 161 <= k <= 255 and k != 173 else chr(next(spare)) for k in range(256)]


class WordTokenizer:
    """Encodes texts by a tokenizer file that drops white space and ends tokens where letters end.

    With such a tokenizer the ids of a text are those of its words and marks, and the same ones come
    again and again, so those of frequent ones are remembered.  Plain words go straight to the
    tokenizer's model if it is a byte-level one.
    """

    def __init__(self, content: str):
        self._tokenizer = Tokenizer.from_str(content)
        self._model = self._tokenizer.model
        self._letters = dict(enumerate(_byte_letters()))
        self._words = Remembered(self._word, MEMORY)
        self._lower = self._whole("ÀÉ") == self._whole("àé")
        self._direct = self._lower and all(self._plain(word) == self._whole(word) for word in ("straightforward", "àéñß", "a"))

    def _whole(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _plain(self, word: str) -> list[int]:
        return [token.id for token in self._model.tokenize(word if word.isascii() else word.encode().decode("latin-1").translate(self._letters))]

    def _word(self, word: str) -> bytes:
        ids = self._plain(word) if self._direct and _PLAIN.fullmatch(word) else self._whole(word)
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        """The ids of ``text``.  A text that may name a special token is cut at spaces only."""
        if "<|" not in text:
            text = _WORD_END.sub(r" \g<0>", text.replace("\n", " "))
            if self._lower and not _BEYOND_LATIN.search(text):
                text = text.lower()
        return b"".join(map(self._words.__getitem__, text.split(" ")))


def word_tokenizer(content: str) -> WordTokenizer:
    """The tokenizer of a file's ``content``; a process keeps the last one."""
    if content not in _TOKENIZERS:
        _TOKENIZERS.clear()
        _TOKENIZERS[content] = WordTokenizer(content)
    return _TOKENIZERS[content]


def forget_tokenizer() -> None:
    """Free the tokenizer and the words it remembers, some 200 MB, once all texts are encoded."""
    _TOKENIZERS.clear()


def _blocks(tokenizer_file: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = word_tokenizer(tokenizer_file).encode, np.array([end_id], "<u4").tobytes()
        part, start, block, docs, ids, size = TaskContext.get().partitionId(), 0, 0, [], [], 0

        def finished() -> pa.RecordBatch:
            row = {"part": part, "block": block, "start": start, "doc_ids": docs, "lengths": [len(x) // 4 for x in ids], "ids": b"".join(ids)}
            return pa.RecordBatch.from_pylist([row], _BLOCK_SCHEMA)

        for batch in batches:
            for doc, text in zip(batch["doc_id"], batch["text"]):
                docs.append(doc.as_py())
                ids.append(encode(text.as_py() or "") + end)
                size += len(ids[-1]) // 4
                if size >= BLOCK_TOKENS:
                    yield finished()
                    start, block, docs, ids, size = start + size, block + 1, [], [], 0
        if docs:
            yield finished()

    return run


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    forget_tokenizer()
    counts = np.zeros(0, np.int64)
    for batch in batches:
        for ids in batch["ids"]:
            more = np.bincount(np.frombuffer(ids.as_buffer(), "<u4"))
            counts = np.pad(counts, (0, max(0, len(more) - len(counts))))
            counts[: len(more)] += more
    tokens = np.flatnonzero(counts)
    yield pa.RecordBatch.from_pydict({"token": tokens, "n": counts[tokens]})


def _encode(tokens: np.ndarray, frequencies: np.ndarray):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        forget_tokenizer()
        coder, symbols = RangeCoder(frequencies), np.zeros(int(tokens.max()) + 1, np.int64)
        symbols[tokens] = np.arange(len(tokens))
        for batch in batches:
            for row in batch.itertuples(index=False):
                ids, ends = np.frombuffer(row.ids, "<u4"), np.cumsum(row.lengths)
                firsts = np.unique(np.searchsorted(ends, np.arange(0, len(ids), CHECKPOINT_TOKENS), "right"))
                cuts = [int(ends[k] - row.lengths[k]) for k in firsts]
                stream, points = coder.encode(symbols[ids], cuts)
                after = [states.tobytes() for _, states in points[1:]] + [np.full(LANES, _LOW, np.uint64).tobytes()]
                limits = [*cuts[1:], len(ids)], [*firsts[1:], len(ends)], [*[word for word, _ in points[1:]], len(stream)]
                stretches = [
                    {"first_doc": int(doc), "n_docs": int(next_doc - doc), "n_tokens": end - cut, "start": row.start + cut, "word": word, "n_words": next_word - word, "states": states.tobytes(), "after": last, "crc": zlib.crc32(ids[cut:end].tobytes())}
                    for doc, cut, (word, states), end, next_doc, next_word, last in zip(firsts, cuts, points, *limits, after)
                ]
                coded = (row.part, row.block, row.doc_ids, row.lengths, stretches, stream.astype("<u4").tobytes())
                yield pd.DataFrame([coded], columns=["part", "block", "doc_ids", "lengths", "stretches", "stream"])

    return run


def write_tokens(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 1) -> None:
    """Tokenize whole texts and write them as a token store to ``folder``, which must not exist.

    ``docs`` has ``doc_id`` and ``text``.  ``tokenizer_path`` names a file of the tokenizers library
    on the driver, for a tokenizer that drops white space.  Each document's ids end with
    ``end_id``; a null or empty text has that id alone.  Rows that repeat a ``doc_id`` are stored
    one after the other in an order given by their texts, rows without one come first.  An empty
    table gives an empty store.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        content = file.read()
    texts = docs.selectExpr("cast(doc_id as long) as doc_id", "cast(text as string) as text")
    order = ["doc_id", F.xxhash64("text")]
    raw = stored(texts.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_blocks(content, end_id), _BLOCK), "token-blocks")
    # At most one row for each id of the tokenizer.
    counts = raw.select("ids").mapInArrow(_count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).orderBy("token").toPandas()
    if not len(counts):
        counts = pd.DataFrame({"token": [end_id], "n": [1]})
    tokens = counts["token"].to_numpy(np.uint32)
    frequencies = shared_frequencies(counts["n"].to_numpy(), max(16, len(counts).bit_length() + 3))
    spark = docs.sparkSession
    spark.createDataFrame(pd.DataFrame({"token": tokens.astype(np.int64), "frequency": frequencies.astype(np.int64)}), "token long, frequency long").coalesce(1).write.parquet(f"{folder}/frequencies")
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    raw.groupBy("part").agg(F.sum(F.length("ids") / 4).cast("long").alias("n")).select("part", before.cast("long").alias("before")).write.parquet(f"{folder}/parts")
    coded = raw.mapInPandas(_encode(tokens, frequencies), f"part int, block int, doc_ids array<long>, lengths array<int>, stretches array<{_STRETCH}>, stream binary")
    coded.write.parquet(f"{folder}/blocks")


def _decode(tokens: np.ndarray, frequencies: np.ndarray):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = RangeCoder(frequencies)
        for batch in batches:
            for row in batch.itertuples(index=False):
                symbols, after = coder.decode(np.frombuffer(row.stream, "<u4"), np.frombuffer(row.states, np.uint64), row.n_tokens)
                ids = tokens[symbols].astype("<u4").tobytes()
                if zlib.crc32(ids) != row.crc or after.tobytes() != row.after:
                    raise ValueError(f"Token block {row.part}/{row.block} is damaged at id {row.start}")
                ends = np.cumsum(row.lengths)
                starts = ends - row.lengths
                docs = pd.array([None if pd.isna(doc) else int(doc) for doc in row.doc_ids], "Int64")
                yield pd.DataFrame({"part": row.part, "doc_id": docs, "start": row.start + starts, "ids": [ids[4 * a : 4 * b] for a, b in zip(starts, ends)]})

    return run


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a token store: ``doc_id``, ``start`` (ids before it), ``ids`` (little-endian 32-bit).

    Checksums and coder states are verified; a damaged block fails the job.
    """
    table = spark.read.parquet(f"{folder}/frequencies").orderBy("token").toPandas()
    blocks = spark.read.parquet(f"{folder}/blocks").select("*", F.explode("stretches").alias("s"))
    stretches = blocks.select(
        "part",
        "block",
        F.slice("doc_ids", F.col("s.first_doc") + 1, F.col("s.n_docs")).alias("doc_ids"),
        F.slice("lengths", F.col("s.first_doc") + 1, F.col("s.n_docs")).alias("lengths"),
        "s.n_tokens",
        "s.start",
        "s.states",
        "s.after",
        "s.crc",
        F.substring("stream", 4 * F.col("s.word") + 1, 4 * F.col("s.n_words")).alias("stream"),
    )
    decoded = stretches.mapInPandas(_decode(table["token"].to_numpy(np.uint32), table["frequency"].to_numpy(np.uint64)), "part int, doc_id long, start long, ids binary")
    parts = spark.read.parquet(f"{folder}/parts")
    return decoded.join(parts, "part").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "ids")
