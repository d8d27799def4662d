"""Drawing the documents that look most like a target text collection.

Words and runs of words fall into hashed buckets. A bucket gains by how much larger its share is in the target texts than
in the documents; a document's weight is the sum of its features' gains, its score the weight plus noise that
makes the highest scores a random draw in proportion to importance. The lowest score that is drawn is found without
sorting the corpus: every partition names the median of the keys it still has in play, the median of these medians,
weighted by the number of keys behind them, splits the rest, and at least a quarter of all keys falls away each time. Only
the drawn documents are sorted.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tumorbank.llm.words import LOWER, Piece, span_keys, text_pieces, window_starts
from tumorbank.sources.outputs import materialize
from tumorbank.sources.tables import read_table

BUCKETS = 10_000
PERCENT = 10
MIN_WORDS = 20
SEED = 2024
LAST_KEYS = 5_000
LAST_ID = (1 << 63) - 1

# Digits, letters and everything outside of ASCII.
IS_WORD = np.zeros(256, np.uint8)
IS_WORD[48:58] = IS_WORD[65:91] = IS_WORD[97:123] = IS_WORD[128:] = 1


def feature_buckets(piece: Piece, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Text and bucket of every run of 1 to ``longest`` words: the checksum of its words in lower case, joined by spaces.

    Runs that repeat in a piece are summed up once.
    """
    lowered, keys = LOWER[piece.data].tobytes(), piece.word_keys(lower=True)
    texts, found = [], []
    for size in range(1, longest + 1):
        starts = window_starts(piece, size)
        runs = keys if size == 1 else span_keys(keys, starts, starts + size)
        _, first, same = np.unique(runs, return_index=True, return_inverse=True)
        begin, end = (x[starts[first, None] + np.arange(size)].tolist() for x in (piece.starts, piece.ends))
        sums = [zlib.crc32(b" ".join([lowered[a:b] for a, b in zip(*words)])) % buckets for words in zip(begin, end)]
        texts.append(piece.text_of_words()[starts])
        found.append(np.array(sums, np.int64)[same] if sums else np.zeros(0, np.int64))
    return np.concatenate(texts), np.concatenate(found)


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """Number of features of all texts in each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for piece in text_pieces(batch.column(0), is_word=IS_WORD):
                total += np.bincount(feature_buckets(piece, longest, buckets)[1], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for bucket, n in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of each bucket's share in the target over its share in the corpus, rounded down."""
    own, aimed = (x.sum() + float(len(x)) for x in (corpus, target))
    return np.floor(1000 * np.log((target + 1.0) * own / ((corpus + 1.0) * aimed)))


def weigh_documents(documents: DataFrame, gains: np.ndarray, longest: int = 1) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` of every document; zeros for a null text."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_pieces(batch.column(1), is_word=IS_WORD):
                text, bucket = feature_buckets(piece, longest, len(gains))
                features = np.bincount(text, minlength=piece.n_texts)
                weight = np.bincount(text, gains[bucket], piece.n_texts).astype(np.int64)
                ids = batch.column(0).slice(piece.first_row, piece.n_texts)
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, (piece.n_words, features, weight))], ["doc_id", "n_words", "n_features", "weight"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of a standard Gumbel variable, fixed by seed and id, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
    return F.floor(-1000 * F.log(-F.log(uniform)))


def cutoff_key(keys: DataFrame, wanted: int) -> tuple[int, int]:
    """The key on place ``wanted``, from 1 on, among the pairs of longs in ``keys``, in ascending order.

    ``keys`` must have that many rows and be cheap to read again.
    """
    first, second = keys.columns
    low, high, pivot = None, None, None

    def after(key: tuple[int, int]) -> Column:
        return (F.col(first) > key[0]) | (F.col(first) == key[0]) & (F.col(second) > key[1])

    def before(key: tuple[int, int]) -> Column:
        return (F.col(first) < key[0]) | (F.col(first) == key[0]) & (F.col(second) < key[1])

    while True:
        rest = keys if low is None else keys.where(after(low))
        rest = rest if high is None else rest.where(before(high))

        def medians(batches: Iterator[pa.RecordBatch], pivot: tuple[int, int] | None = pivot) -> Iterator[pa.RecordBatch]:
            """Of the keys before, at and after the pivot: how many a partition has, and the median."""
            parts = [(batch.column(0).to_numpy(), batch.column(1).to_numpy()) for batch in batches]
            if not parts:
                return
            a, b = (np.concatenate(x) for x in zip(*parts))
            order = np.lexsort((b, a))
            a, b = a[order], b[order]
            cuts = [0, 0, 0, len(a)]
            if pivot:
                start, stop = np.searchsorted(a, pivot[0]), np.searchsorted(a, pivot[0], "right")
                cuts[1:3] = start + np.searchsorted(b[start:stop], pivot[1]), start + np.searchsorted(b[start:stop], pivot[1], "right")
            found = [(side, y - x, a[(x + y) // 2], b[(x + y) // 2]) for side, x, y in zip((-1, 0, 1), cuts, cuts[1:]) if y > x]
            yield pa.RecordBatch.from_arrays([pa.array(np.array(x, np.int64)) for x in zip(*found)], ["side", "n", "a", "b"])

        found = rest.mapInArrow(medians, "side long, n long, a long, b long").collect()
        sizes = [sum(r.n for r in found if r.side == side) for side in (-1, 0, 1)]
        if pivot and sizes[0] < wanted <= sizes[0] + sizes[1]:
            return pivot
        side = -1 if wanted <= sizes[0] else 1
        if side == 1:
            wanted -= sizes[0] + sizes[1]
            low = pivot
        else:
            high = pivot
        if sizes[side + 1] <= LAST_KEYS:
            rest = rest if not pivot else rest.where(after(pivot) if side == 1 else before(pivot))
            return tuple(sorted(map(tuple, rest.collect()))[wanted - 1])
        half, seen = sizes[side + 1] / 2, 0
        for r in sorted((r for r in found if r.side == side), key=lambda r: (r.a, r.b)):
            seen += r.n
            if seen >= half:
                pivot = r.a, r.b
                break


def place_in_order(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with their ``rank`` from 1 on, sorted by ranges over all partitions, never in one task."""
    row = F.monotonically_increasing_id()
    placed = materialize(rows.sparkSession, rows.orderBy(*order).withColumn("rank", row), "ranked")
    part = F.shiftright("rank", 33)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    earlier = F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = F.broadcast(sizes.select("_part", F.coalesce(earlier, F.lit(0)).alias("_start")))
    place = F.col("_start") + F.col("rank").bitwiseAND((1 << 33) - 1) + 1
    return placed.join(starts, part == F.col("_part")).withColumn("rank", place).drop("_part", "_start")


def resample(documents: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS, longest: int = 1,
             buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document.

    Of all documents with at least ``min_words`` words, ``percent`` in a hundred are drawn (rounded down): those with the
    highest scores, and of equal ones those with the smallest ids. Their ``rank`` counts from 1 in that order, that of the
    others is null. Null and empty texts have no features and a weight of 0. Rows that repeat are drawn one by one, rows
    without an id come after all others with their score. Other columns of either table play no part.
    """
    spark = documents.sparkSession
    gains = bucket_gains(bucket_counts(documents, longest, buckets), bucket_counts(target, longest, buckets))
    weighed = weigh_documents(documents, gains, longest)
    scored = materialize(spark, weighed.withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed)), "importance")
    long_enough = F.col("n_words") >= min_words
    wanted = scored.where(long_enough).count() * percent // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    unranked = F.lit(None).cast("long").alias("rank")
    if not wanted:
        return scored.select(*columns, unranked)
    order = (-F.col("score")).alias("behind"), F.coalesce("doc_id", F.lit(LAST_ID)).alias("id")
    behind, last = cutoff_key(scored.where(long_enough).select(*order), wanted)
    inside = long_enough & ((order[0] < behind) | (order[0] == behind) & (order[1] <= last))
    drawn = place_in_order(scored.where(inside).select(*columns), F.desc("score"), F.asc_nulls_last("doc_id"))
    drawn = drawn.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    return drawn.unionByName(scored.where(~inside).select(*columns, unranked))


def drawn_documents(documents: DataFrame, target: DataFrame, **options: int) -> DataFrame:
    """The rows of ``documents`` that :func:`resample` draws, with all their columns. Rows of one id stay together."""
    drawn = resample(documents, target, **options).where(F.col("rank").isNotNull()).select(F.col("doc_id").alias("drawn"))
    return documents.join(drawn, documents["doc_id"].eqNullSafe(drawn["drawn"]), "left_semi")


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a tenth of all documents, by how much their words resemble those of the benchmark."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
