"""Words, lines and windows of whole Arrow batches as numpy arrays.

A word is a run of bytes other than space and the ASCII controls 9 to 13. Texts are hashed in place: the 64-bit
key of a word (or line, or window of words) is a polynomial in its parts, taken from one running sum over the
batch, so a batch costs a few vector operations whatever the number and length of its texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
PIECE_BYTES = 1 << 19
BLOCK = 1 << 18

_BASE = 0x9E3779B97F4A7C15 | 5
_MASK = (1 << 64) - 1

IS_WORD = np.ones(256, np.uint8)
IS_WORD[[9, 10, 11, 12, 13, 32]] = 0

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BYTE_KEYS = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_KEYS = _BYTE_KEYS.copy()
_LOWER_KEYS[65:91] = _BYTE_KEYS[97:123]


class _Powers:
    """Powers of the base and of its inverse, modulo 2^64. Each process keeps its own; they are never sent along."""

    def __init__(self) -> None:
        self.up = self.down = np.zeros(0, np.uint64)

    def __reduce__(self) -> tuple:
        return _Powers, ()

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(BLOCK, 1 << int(n).bit_length())
            self.up, self.down = np.full(size, _BASE & _MASK, np.uint64), np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
            self.up[0] = self.down[0] = 1
            np.multiply.accumulate(self.up, out=self.up)
            np.multiply.accumulate(self.down, out=self.down)
        return self.up, self.down


_POWERS = _Powers()


def mix(keys: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys so that every bit depends on every other."""
    keys = keys ^ (keys >> np.uint64(33))
    keys *= np.uint64(0xFF51AFD7ED558CCD)
    keys ^= keys >> np.uint64(33)
    keys *= np.uint64(0xC4CEB9FE1A85EC53)
    keys ^= keys >> np.uint64(33)
    return keys


def span_keys(parts: np.ndarray, starts: np.ndarray, ends: np.ndarray, table: np.ndarray | None = None) -> np.ndarray:
    """A 64-bit key per span ``[start, end)`` of ``parts``; equal contents give equal keys wherever they stand.

    Starts must ascend. Works in blocks of spans, so memory doesn't grow with the length of ``parts``; with
    ``table``, ``parts`` are bytes and stand for their entries in it.
    """
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        first = starts[i]
        j = max(i + 1, int(np.searchsorted(starts, first + BLOCK)))
        last = int(ends[i:j].max())
        up, down = _POWERS.upto(last - first)
        block = parts[first:last]
        total = np.zeros(last - first + 1, np.uint64)
        np.cumsum((table[block] if table is not None else block) * up[: last - first], out=total[1:])
        out[i:j] = (total[ends[i:j] - first] - total[starts[i:j] - first]) * down[starts[i:j] - first]
        i = j
    return mix(out + (ends - starts).astype(np.uint64))


@dataclass
class Piece:
    """Some consecutive texts of a batch: ``data`` holds their bytes, text ``i`` is ``data[offsets[i]:offsets[i+1]]``.

    ``starts`` and ``ends`` delimit the words; those of text ``i`` are ``first_word[i]`` to ``first_word[i+1]``.
    """

    first_row: int
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first_word: np.ndarray

    @property
    def n_texts(self) -> int:
        return len(self.offsets) - 1

    @property
    def n_words(self) -> np.ndarray:
        return np.diff(self.first_word)

    def text_of_words(self) -> np.ndarray:
        return np.repeat(np.arange(self.n_texts), self.n_words)

    def word_keys(self, lower: bool = False) -> np.ndarray:
        """A key per word; with ``lower``, A to Z count as a to z."""
        return span_keys(self.data, self.starts, self.ends, _LOWER_KEYS if lower else _BYTE_KEYS)

    def line_keys(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return span_keys(self.data, starts, ends, _BYTE_KEYS)

    def count(self, flags: np.ndarray) -> np.ndarray:
        """Per text, the number of its bytes that are flagged."""
        return np.diff(np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))[self.offsets])


def window_starts(piece: Piece, size: int) -> np.ndarray:
    """Positions of the words that begin a window of ``size`` words inside one text."""
    n = piece.n_words
    left = np.repeat(piece.first_word[1:], n) - np.arange(len(piece.starts))
    return np.flatnonzero(left >= size)


def text_pieces(column: pa.Array, piece_bytes: int = PIECE_BYTES, is_word: np.ndarray = IS_WORD) -> Iterator[Piece]:
    """Cut a string column into pieces of about ``piece_bytes``, never inside a text. Nulls count as empty.

    Words are runs of bytes flagged in ``is_word``.
    """
    column = column.cast(pa.large_string()).fill_null("")
    _, at, raw = column.buffers()
    offsets = np.frombuffer(at, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        to = max(row + 1, int(np.searchsorted(offsets, offsets[row] + piece_bytes, "right")) - 1)
        own = offsets[row : to + 1] - offsets[row]
        yield _piece(row, data[offsets[row] : offsets[to]], own, is_word)
        row = to


def _piece(row: int, data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> Piece:
    is_word = word_bytes[data]
    before, after = np.zeros_like(is_word), np.zeros_like(is_word)
    before[1:], after[:-1] = is_word[:-1], is_word[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    before[edges], after[edges - 1] = 0, 0
    starts = np.flatnonzero(is_word > before)
    ends = np.flatnonzero(is_word > after) + 1
    return Piece(row, data, offsets, starts, ends, np.searchsorted(starts, offsets))


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flags of the keys that occur more than once, and of those that equal an earlier one."""
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = keys[order[1:]] == keys[order[:-1]] if len(keys) else same[1:-1]
    again, any_ = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order] = same[:-1]
    any_[order] = same[:-1] | same[1:]
    return any_, again
