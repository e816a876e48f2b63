"""Byte-level BPE in linear time, with the ids that merging pair by pair would give.

Merging pairs in order of rank takes many passes over a piece of text.  Here an Aho-Corasick
automaton finds the longest token at every place of the piece (its bytes read as Latin-1
characters) in one pass.  The encoder takes the longest token that may stand after the one before
it, and steps back to a shorter one where the rest cannot be encoded.  Two tokens may stand
together when merging their joined bytes would leave them apart; that depends on the two alone, so
it is worked out once per pair and remembered.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from corvid.llm.remembered import Remembered

#: The split pattern of the rank files; each match is encoded on its own.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces of text whose ids a worker remembers, and as many again in reserve: some 50 MB in all.
PIECES = 120_000
#: Pairs of tokens remembered in the same way, some 30 MB.
PAIRS = 200_000
#: Texts that are encoded before their ids are handed on.
TEXTS = 200
_NEVER = 1 << 60


class BytePairEncoder:
    """Encodes and decodes texts by a table of token ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._lengths = {rank: len(token) for rank, token in self.tokens.items()}
        self._split = regex.compile(pattern.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}")).findall
        self._halves = {rank: self._last_merge(token) for token, rank in ranks.items() if len(token) > 1}
        self._automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            if len(token) == 1 or self._halves[rank]:
                self._automaton.add_word(token.decode("latin-1"), (len(token) - 1, rank))
        self._automaton.make_automaton()
        self._shorter = Remembered(self._longest_prefix, len(ranks))
        self._adjacent = Remembered(lambda pair: self._may_stand_together(pair >> 32, pair & 0xFFFFFFFF), PAIRS)
        self._pieces = Remembered(self._piece_bytes, PIECES)

    def _piece_bytes(self, piece: str) -> bytes:
        ids = self.encode_piece(piece.encode())
        return struct.pack(f"<{len(ids)}I", *ids)

    def _last_merge(self, token: bytes) -> tuple[int, int] | None:
        """The two tokens whose merge gives ``token``; None if merging never gives it."""
        parts, limit = [token[k : k + 1] for k in range(len(token))], self.ranks[token]
        while len(parts) > 2:
            rank, k = min((self.ranks.get(parts[k] + parts[k + 1], _NEVER), k) for k in range(len(parts) - 1))
            if rank >= limit:
                return None
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return self.ranks[parts[0]], self.ranks[parts[1]]

    def _longest_prefix(self, rank: int) -> int | None:
        token = self.tokens[rank]
        for end in range(len(token) - 1, 0, -1):
            other = self.ranks.get(token[:end])
            if other is not None and (end == 1 or self._halves[other]):
                return other
        return None

    def _may_stand_together(self, left: int, right: int) -> bool:
        """Whether no merge across the border comes before those that built the two tokens.

        The merges are undone from the last to the first.  Of equal merges the left one comes
        first, so a merge across the border wins against an equal one to its right only.
        """
        left_ends = right_ends = _NEVER
        while True:
            across = self.ranks.get(self.tokens[left] + self.tokens[right], _NEVER)
            if across < left_ends and across <= right_ends and across != _NEVER:
                return False
            a, b = self._halves.get(left), self._halves.get(right)
            if not a and not b:
                return True
            if a and (not b or left > right):
                left_ends, left = left, a[1]
            else:
                right_ends, right = right, b[0]

    def encode_piece(self, piece: bytes) -> list[int]:
        """The ids of one match of the split pattern."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        lengths, adjacent = self._lengths, self._adjacent
        longest = {end - back: rank for end, (back, rank) in self._automaton.iter(piece.decode("latin-1"))}
        before, size = longest[0], len(piece)
        at, out = lengths[before], [before]
        while at < size:
            token = longest[at]
            if not adjacent[before << 32 | token]:
                return self._step_back(longest, size)
            out.append(token)
            at += lengths[token]
            before = token
        return out

    def _step_back(self, longest: dict[int, int], size: int) -> list[int]:
        """The ids of a piece of ``size`` bytes whose longest tokens cannot all stand together."""
        lengths, adjacent, shorter = self._lengths, self._adjacent, self._shorter
        out: list[int] = []
        at, token, before, closed = 0, longest.get(0), None, set()
        while at < size:
            while token is not None and ((before is not None and not adjacent[before << 32 | token]) or at + lengths[token] in closed):
                token = shorter[token]
            if token is None:
                closed.add(at)
                at -= lengths[before]
                token = shorter[out.pop()]
                before = out[-1] if out else None
            else:
                out.append(token)
                at += lengths[token]
                before, token = token, longest.get(at)
        return out

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        return b"".join(map(self._pieces.__getitem__, self._split(text)))

    def decode(self, ids: bytes) -> bytes:
        """The bytes of the text with these ids."""
        return b"".join([self.tokens[rank] for rank in np.frombuffer(ids, "<u4").tolist()])


_ENCODERS: dict[bytes, BytePairEncoder] = {}


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Ranks from lines of a Base64 token, a space and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in content.splitlines() if line)}


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id`` with ``ids`` (little-endian unsigned 32-bit integers) and ``decoded`` bytes of each text.

    ``ranks_path`` names a rank file on the driver; its content is sent to the executors once.  A
    null text counts as empty and has no ids.  Every row comes back, repeated rows and rows
    without an id too; other columns are left out.
    """
    with open(ranks_path, "rb") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if content.value not in _ENCODERS:
            _ENCODERS.clear()
            _ENCODERS[content.value] = BytePairEncoder(parse_ranks(content.value))
        encoder = _ENCODERS[content.value]
        for batch in batches:
            for start in range(0, len(batch), TEXTS):
                part = batch.slice(start, TEXTS)
                ids = [encoder.encode(text or "") for text in part["text"].to_pylist()]
                columns = [part["doc_id"], pa.array(ids, pa.binary()), pa.array([encoder.decode(x) for x in ids], pa.binary())]
                yield pa.record_batch(columns, ["doc_id", "ids", "decoded"])

    return docs.selectExpr("cast(doc_id as long) as doc_id", "cast(text as string) as text").mapInArrow(run, "doc_id long, ids binary, decoded binary")
