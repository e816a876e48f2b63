"""64-bit hashes of the words of a text and of its shingles, vectorised in numpy.

A word is a run of characters other than space and U+0009 to U+000D, with A-Z lower-cased.  Its
hash is a polynomial in its UTF-8 bytes modulo 2**64, mixed at the end, so a whole text is hashed by a few array operations and every process gets the same values.
Two different words share a hash with a chance of about 2**-64.
"""

from __future__ import annotations

import re

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
_SPACE = re.compile(rb"[\x20\x09-\x0D]")
#: Texts are hashed in pieces of about this many bytes, cut at white space.
_PIECE = 1 << 18


#: Maps white space to 0 and every other byte to 1.
_IS_WORD = bytes(byte not in _SPACES for byte in range(256))
_POWERS = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n - 1 at least of the base and of its inverse modulo 2**64."""
    if len(_POWERS["up"]) < n:
        size = max(1 << (n - 1).bit_length(), _PIECE * 2)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"], _POWERS["down"]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _piece_hashes(data: bytes) -> np.ndarray:
    inside = np.frombuffer(data.translate(_IS_WORD), np.int8)
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts = edges[inside[0] :: 2] if len(data) else edges
    if len(data) and inside[0]:
        starts = np.append(0, starts)
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = _powers(len(data))
    values = np.frombuffer(data, np.uint8) * up[: len(data)]
    values *= inside.view(np.uint8)
    return mix(np.add.reduceat(values, starts) * down[starts])


def word_hashes(text: str | None) -> np.ndarray:
    """The hash of each word of ``text`` in order; none for null or an empty text."""
    data = (text or "").encode("utf-8", "surrogatepass").lower()
    if len(data) <= _PIECE:
        return _piece_hashes(data)
    pieces, at = [], 0
    while at < len(data):
        space = _SPACE.search(data, at + _PIECE)
        end = space.end() if space else len(data)
        pieces.append(_piece_hashes(data[at:end]))
        at = end
    return np.concatenate(pieces)


def windows(words: np.ndarray, width: int) -> np.ndarray:
    """The hash of each run of ``width`` words; of all words as one run if there are fewer."""
    if not len(words):
        return words
    width = min(width, len(words))
    out = words[: len(words) - width + 1].copy()
    for k in range(1, width):
        out = out * np.uint64(_BASE) + words[k : len(words) - width + 1 + k]
    return mix(out + np.uint64(width))


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the shingles of ``width`` words of a text."""
    return distinct(windows(word_hashes(text), width))
