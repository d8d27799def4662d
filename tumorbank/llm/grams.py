"""Character n-grams of texts as hashed slots, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

PIECE_CHARS = 1 << 17


def lowered_pieces(texts: pa.Array, piece_chars: int = PIECE_CHARS) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, code points and offsets of consecutive texts, in lower case and each followed by a 0.

    No text is cut; a null counts as empty.
    """
    first, parts, held = 0, [], 0
    for row, text in enumerate(texts):
        points = np.frombuffer(((text.as_py() or "").lower() + "\0").encode("utf-32-le", "surrogatepass"), np.uint32)
        if parts and held + len(points) > piece_chars:
            yield first, np.concatenate(parts), np.cumsum([0] + [len(x) for x in parts])
            first, parts, held = row, [], 0
        parts.append(points)
        held += len(points)
    if parts:
        yield first, np.concatenate(parts), np.cumsum([0] + [len(x) for x in parts])


def text_blocks(offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Cut texts into consecutive blocks of at most ``size`` code points, those of one text equally long.

    Returns the row of each block's text, and the blocks' offsets.
    """
    lengths = np.diff(offsets)
    blocks = -(-lengths // size)
    rows = np.repeat(np.arange(len(lengths)), blocks)
    place = np.arange(len(rows)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    return rows, np.append(offsets[rows] + lengths[rows] * place // blocks[rows], offsets[-1])


def gram_slots(points: np.ndarray, orders: Sequence[int], bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each order, the slot below ``2**bits`` of the n-gram that begins at each position."""
    keys = points * np.uint32(0x9E3779B1) + np.uint32(0x7F4A7C15)
    rolled = keys
    for order in range(1, max(orders) + 1):
        if order > len(points):
            return
        if order > 1:
            rolled = (rolled[:-1] ^ (rolled[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA6B) + keys[order - 1 :]
        if order in orders:
            mixed = (rolled ^ (rolled >> np.uint32(16))) * np.uint32(0xC2B2AE35)
            yield order, mixed >> np.uint32(32 - bits)
