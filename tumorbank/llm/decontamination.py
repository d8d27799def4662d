"""Benchmark decontamination by pigeonhole edit matching.

A test item of ``m`` characters may occur in a document with up to ``k`` edits. Cut into ``k + 1`` pieces, at least
one piece then stands in the document unchanged. Exact piece hits give the places to look at, and Myers' bit-parallel
edit distance decides. Only letters and digits count, in lower case, so spacing and punctuation hide nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tumorbank.llm.grams import lowered_pieces
from tumorbank.sources.tables import read_table

PIECE = 12
BITS = 20
BLOCK_CHARS = 4_000_000

_LETTERS = np.array([chr(i).isalnum() for i in range(1 << 16)])


def _squeezed(points: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The letters and digits of consecutive texts with the 0 that ends each, and where those stand.

    A 0 inside of a text goes like any other sign.
    """
    kept = _LETTERS[np.minimum(points, 0xFFFF)] | (points > 0xFFFF)
    kept[offsets[1:] - 1] = True
    return points[kept], np.searchsorted(np.flatnonzero(kept), offsets[1:] - 1)


def piece_keys(points: np.ndarray) -> np.ndarray:
    """A key for the ``PIECE`` characters from each position on."""
    def joined(left: np.ndarray, right: np.ndarray, gap: int) -> np.ndarray:
        right = right[gap:]
        return (left[: len(right)] ^ (left[: len(right)] >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + right

    one = (points.astype(np.uint64) + np.uint64(77)) * np.uint64(0xC2B2AE3D27D4EB4F)
    two = joined(one, one, 1)
    four = joined(two, two, 2)
    keys = joined(joined(four, four, 4), four, 8)
    return keys ^ (keys >> np.uint64(32))


def edit_distance(item: np.ndarray, text: np.ndarray, limit: int) -> tuple[int, int] | None:
    """Fewest edits that turn ``item`` into some stretch of ``text``, and where the first such stretch ends.

    None if that takes more than ``limit`` edits. One integer holds a whole column of the distance table, a bit per
    row (Myers 1999).
    """
    where: dict[int, int] = {}
    for i, c in enumerate(item.tolist()):
        where[c] = where.get(c, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, distance, best = full, 0, len(item), None
    for end, c in enumerate(text.tolist(), 1):
        same = where.get(c, 0)
        level = (((same & up) + up) ^ up) | same | down
        rise, fall = down | (~(level | up) & full), up & level
        if rise & top:
            distance += 1
        elif fall & top:
            distance -= 1
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = fall | (~((same | down) | rise) & full), rise & (same | down)
        if distance <= limit:
            limit, best = distance - 1, (distance, end)
            if not distance:
                break
    return best


class TestItems:
    """Items of a benchmark, ready to be looked for."""

    def __init__(self, items: list[tuple[int, str]]):
        self.texts: dict[bytes, list[int]] = {}
        for item, text in items:
            for _, points, offsets in lowered_pieces(pa.array([text], pa.string())):
                letters = _squeezed(points, offsets)[0][:-1]
                if len(letters) >= PIECE:
                    self.texts.setdefault(letters.tobytes(), []).append(item)
        self.items = [np.frombuffer(t, np.uint32) for t in self.texts]
        self.ids = list(self.texts.values())
        self.places: dict[int, list[tuple[int, int]]] = {}
        for i, letters in enumerate(self.items):
            keys, pieces = piece_keys(letters), len(letters) // PIECE
            for start in {len(letters) * p // pieces for p in range(pieces)}:
                self.places.setdefault(int(keys[start]), []).append((i, start))
        self.known = np.zeros(1 << BITS, bool)
        self.known[[k & ((1 << BITS) - 1) for k in self.places]] = True

    def find(self, texts: pa.Array) -> Iterator[tuple[int, int, int]]:
        """Row of the text, item id and edits, once for each text and item it holds."""
        if not self.items:
            return
        for first, points, offsets in lowered_pieces(texts):
            points, ends = _squeezed(points, offsets)
            keys = piece_keys(points)
            hits = np.flatnonzero(self.known[keys & np.uint64((1 << BITS) - 1)])
            rows = np.searchsorted(ends, hits)
            done: set[tuple[int, int]] = set()
            tried: set[tuple[int, int, int]] = set()
            for at, row, key in zip(hits.tolist(), rows.tolist(), keys[hits].tolist()):
                for item, start in self.places.get(key, ()):
                    letters = self.items[item]
                    edits = len(letters) // PIECE - 1
                    place = (at - start) // (edits + 1)
                    if (row, item) in done or (row, item, place) in tried:
                        continue
                    tried.add((row, item, place))
                    low = max(at - start - 2 * edits - 1, int(ends[row - 1]) + 1 if row else 0)
                    found = edit_distance(letters, points[low : min(at - start + len(letters) + 2 * edits + 1, int(ends[row]))], edits)
                    if found:
                        done.add((row, item))
                        for own in self.ids[item]:
                            yield first + row, own, found[0]


def find_test_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id`` and ``edits`` for each document and test item it holds.

    An item of ``m`` letters and digits counts as held with up to ``m // 12 - 1`` edits. Null and empty texts hold
    nothing; items of fewer than 12 letters and digits can't be told from chance and are found nowhere. Repeated
    rows of ``documents`` give repeated results. A benchmark of any size is looked for in blocks of about
    ``BLOCK_CHARS`` characters, each in one pass over the documents.
    """
    items = benchmark.where(F.col("text").isNotNull() & F.col("item_id").isNotNull()).select(F.col("item_id").cast("long"), "text").distinct()
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    found = None
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        wanted = TestItems([tuple(r) for r in sorted(own.collect())])

        def search(batches: Iterator[pa.RecordBatch], wanted: TestItems = wanted) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hits = list(wanted.find(batch.column(1)))
                rows, ids, edits = zip(*hits) if hits else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(ids, pa.int64()), pa.array(edits, pa.int32())], ["doc_id", "item_id", "edits"])

        part = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, "doc_id long, item_id long, edits int")
        found = part if found is None else found.unionByName(part)
    return found


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return find_test_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
