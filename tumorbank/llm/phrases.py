"""Phrases whose words keep together more often than chance has it.

Texts are cut into shards of about a million words. Each shard gets an FM-index over its word ids, sorted only as deep as the
longest phrase. Extending every interval to the left at once lists all phrases of the next length with their counts; an
interval lies inside that of its phrase without the last word, so each step gives left and right extensions alike. Spark
sums the counts over the shards.

Most runs of words are rare. A phrase is never more frequent than its parts, so pairs are listed only of frequent words, and
longer phrases only where all pairs are frequent. Shards learn that from bit sets of fixed size. A false hit there costs
some work and changes no result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tumorbank.llm.words import LOWER, Piece, mix, text_pieces
from tumorbank.operators.dims import bounded_broadcast
from tumorbank.sources.outputs import materialize
from tumorbank.sources.tables import read_table

MIN_COUNT = 100
LONGEST = 5
TOP = 2_000
SHARD_BYTES = 1 << 22
FILTER_BITS = 27

# A phrase never crosses one of these.
IS_BREAK = np.zeros(256, np.uint8)
IS_BREAK[list(b".,;:!?\n\x0b\x0c\r")] = 1
IS_WORD = 1 - IS_BREAK
IS_WORD[[9, 32]] = 0


def phrase_words(batch: pa.RecordBatch) -> Iterator[tuple[Piece, np.ndarray, np.ndarray, np.ndarray]]:
    """Shards of a batch of ``text`` and ``lang``: words in lower case, their keys, their languages and whether the next joins on.

    Equal words of different languages have different keys. Languages are positions in the batch's dictionary.
    """
    languages = batch.column(1).dictionary_encode()
    salts = [int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest()) for x in languages.dictionary.to_pylist()]
    of_row = languages.indices.to_numpy()
    for piece in text_pieces(batch.column(0), SHARD_BYTES, IS_WORD):
        piece.data = LOWER[piece.data]
        text = piece.text_of_words()
        language = of_row[piece.first_row + text]
        keys = mix(piece.word_keys() ^ np.array(salts, np.uint64)[language])
        breaks = np.cumsum(IS_BREAK[piece.data], dtype=np.int32)
        joined = np.zeros(len(keys), bool)
        joined[:-1] = (text[1:] == text[:-1]) & (breaks[piece.starts[1:]] == breaks[piece.ends[:-1] - 1])
        yield piece, keys.view(np.int64), language, joined


def word_counts(texts: DataFrame) -> DataFrame:
    """``lang``, ``word``, its ``key`` and count ``n`` over all ``texts``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column(1).dictionary_encode().dictionary
            for piece, keys, language, _ in phrase_words(batch):
                key, first, n = np.unique(keys, return_index=True, return_counts=True)
                # Words and the gaps between them in turn, of which only words are taken.
                edges = np.column_stack((piece.starts, piece.ends)).ravel()
                spans = pa.LargeBinaryArray.from_buffers(pa.large_binary(), max(0, len(edges) - 1), [None, pa.py_buffer(edges), pa.py_buffer(piece.data)])
                words = spans.take(pa.array(2 * first)).cast(pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([names.take(pa.array(language[first])), words, pa.array(key), pa.array(n)], ["lang", "word", "key", "n"])

    return texts.mapInArrow(count, "lang string, word string, key long, n long").groupBy("lang", "word", "key").agg(F.sum("n").alias("n"))


class WordIndex:
    """FM-index of a sequence of word ids from 1 on, in which a 0 ends each run of words.

    Suffixes are sorted by their first ``depth`` ids or more, which is all that phrases of that length need.
    """

    def __init__(self, ids: np.ndarray, depth: int):
        rank, known = ids.astype(np.int64), 1
        order = np.argsort(rank, kind="stable") if depth == 1 else None
        while known < depth:
            pairs = rank * (int(rank.max()) + 1) + np.roll(rank, -known)
            order = np.argsort(pairs, kind="stable")
            ranked = pairs[order]
            rank[order] = np.cumsum(np.concatenate(([0], ranked[1:] != ranked[:-1])))
            known *= 2
        self.order, self.depth = order, depth
        self.first = ids[order]
        self.bwt = ids[order - 1]
        self.extended = np.argsort(self.bwt, kind="stable")

    def phrases(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length from 2 on: where one occurrence of every phrase of that length begins, and the counts."""
        group, inside = self.first, self.first > 0
        for length in range(2, self.depth + 1):
            group, inside = group[self.extended], inside[self.extended] & (self.first > 0)
            fresh = np.concatenate(([True], (self.first[1:] != self.first[:-1]) | (group[1:] != group[:-1])))
            starts = np.flatnonzero(fresh)
            counts = np.diff(np.append(starts, len(fresh)))
            group = np.cumsum(fresh)
            found = inside[starts]
            yield length, self.order[starts[found]], counts[found]


def shard_phrases(keys: np.ndarray, joined: np.ndarray, shortest: int, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word keys, one row per phrase, and counts of the phrases inside runs of ``joined`` words, for each length."""
    last = ~joined
    run = np.cumsum(last) - last
    long_enough = (np.bincount(run) >= shortest)[run] if len(run) else joined
    keys, last = keys[long_enough], last[long_enough]
    if not len(keys):
        return
    ids = np.zeros(len(keys) + int(last.sum()), np.int32)
    at = np.arange(len(keys)) + np.cumsum(last) - last
    distinct, dense = np.unique(keys, return_inverse=True)
    ids[at] = dense + 1
    for length, begins, counts in WordIndex(ids, longest).phrases():
        if length >= shortest:
            yield distinct[ids[begins[:, None] + np.arange(length)] - 1], counts


def pair_slot(first: Column | np.ndarray, second: Column | np.ndarray) -> Column | np.ndarray:
    """The bit that stands for a pair of word keys."""
    if isinstance(first, np.ndarray):
        return ((first.view(np.uint64) >> np.uint64(20)).view(np.int64) ^ second) & ((1 << FILTER_BITS) - 1)
    return F.shiftrightunsigned(first, 20).bitwiseXOR(second).bitwiseAND((1 << FILTER_BITS) - 1)


def bit_set(slots: DataFrame) -> np.ndarray:
    """The values of the single column ``slot`` as bits of an array of bytes, put together by Spark."""
    bits = F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))"))
    found = slots.groupBy(F.shiftright("slot", 6).alias("at")).agg(bits.alias("bits")).toArrow()
    words = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    words[found["at"].to_numpy()] = found["bits"].to_numpy()
    return words.astype("<i8").view(np.uint8)


def has_bit(bits: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (bits[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)


def count_phrases(texts: DataFrame, frequent: DataFrame, shortest: int, longest: int) -> DataFrame:
    """``words`` (keys) and count ``a`` of phrases of ``shortest`` to ``longest`` words.

    ``frequent`` has the frequent ``words``, single ones or pairs; phrases with others may be left out.
    """
    pairs = shortest > 2
    slot = pair_slot(F.col("words")[0], F.col("words")[1]) if pairs else F.col("words")[0].bitwiseAND((1 << FILTER_BITS) - 1)
    bits = texts.sparkSession.sparkContext.broadcast(bit_set(frequent.select(slot.alias("slot"))))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, keys, _, joined in phrase_words(batch):
                if pairs:
                    joined[:-1] &= has_bit(bits.value, pair_slot(keys[:-1], keys[1:]))
                else:
                    known = has_bit(bits.value, keys & ((1 << FILTER_BITS) - 1))
                    joined[:-1] &= known[1:] & known[:-1]
                for words, counts in shard_phrases(keys, joined, shortest, longest):
                    ends = np.arange(len(words) + 1, dtype=np.int32) * words.shape[1]
                    yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(ends), pa.array(words.ravel())), pa.array(counts)], ["words", "n"])

    return texts.mapInArrow(count, "words array<long>, n long").groupBy("words").agg(F.sum("n").alias("a"))


def lowest_cuts(candidates: DataFrame, phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """Add ``l``, ``r``, ``n`` and ``score`` of the cut into two parts that scores lowest."""
    cut = F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")
    parts = candidates.select("lang", "words", "a", cut)
    left = phrases.select(F.col("words").alias("_left"), F.col("a").alias("l"))
    right = phrases.select(F.col("words").alias("_right"), F.col("a").alias("r"))
    parts = parts.join(left, F.slice("words", F.lit(1), F.col("k")) == F.col("_left"))
    parts = parts.join(right, F.slice("words", F.col("k") + 1, F.size("words")) == F.col("_right"))
    parts = parts.join(bounded_broadcast(totals), "lang")
    exact = "cast(1000 * a as decimal(19, 0)) * cast(n as decimal(18, 0)) div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))"
    lowest = F.min(F.struct(F.expr(exact).alias("score"), "k", "l", "r", "n"))
    return parts.groupBy("lang", "words", "a").agg(lowest.alias("_cut")).select("lang", "words", "a", "_cut.*")


def collocations(documents: DataFrame, min_count: int = MIN_COUNT, longest: int = LONGEST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    Candidates have 2 to ``longest`` words and occur ``a`` times, at least ``min_count``. Of the cuts into two parts, found ``l`` and ``r``
    times, the one with the lowest score counts: ``1000 * a * n / (l * r)``, rounded down, where ``n`` is the number of words in the
    language. A candidate that never occurs outside of a longer one is left out. Ties go to the more frequent phrase, then to
    the first in byte order. Null texts have no words, documents without a language form the language ``und``. Repeated rows
    count each time; other columns play no part.
    """
    spark = documents.sparkSession
    texts = documents.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    words = materialize(spark, word_counts(texts), "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    known = words.where(F.col("n") >= min_count).select("lang", "word", "key", F.col("n").alias("a"))
    known = materialize(spark, known, "frequent-words")
    single = known.select(F.array("key").alias("words"), "a")
    pairs = materialize(spark, count_phrases(texts, single, 2, 2).where(F.col("a") >= min_count), "pairs")
    phrases = single.unionByName(pairs)
    if longest > 2:
        phrases = phrases.unionByName(count_phrases(texts, pairs, 3, longest).where(F.col("a") >= min_count))
    phrases = materialize(spark, phrases, "phrases")

    size = F.size("words")
    shorter = F.explode(F.array(F.slice("words", F.lit(1), size - 1), F.slice("words", F.lit(2), size - 1))).alias("words")
    longer = phrases.where(size > 2).select(shorter, F.col("a").alias("longer")).groupBy("words").agg(F.max("longer").alias("longer"))
    candidates = phrases.where(size > 1).join(longer, "words", "left").where(F.col("longer").isNull() | (F.col("longer") < F.col("a")))
    languages = known.select(F.col("key").alias("_key"), "lang")
    candidates = candidates.join(languages, F.col("words")[0] == F.col("_key")).select("lang", "words", "a")

    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    scored = lowest_cuts(candidates, phrases, totals).withColumn("_rank", F.rank().over(best)).where(F.col("_rank") <= top)
    scored = materialize(spark, scored, "best-phrases")
    spelt = scored.select("lang", "words", F.posexplode("words").alias("_at", "_key")).join(known.select(F.col("key").alias("_key"), "word"), "_key")
    spelt = spelt.groupBy("words").agg(F.sort_array(F.collect_list(F.struct("_at", "word"))).alias("_words"))
    spelt = spelt.select("words", F.array_join(F.col("_words")["word"], " ").alias("phrase"))
    rank = F.row_number().over(best.orderBy(F.desc("score"), F.desc("a"), "phrase")).cast("long")
    return scored.join(spelt, "words").withColumn("rank", rank).where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def corpus_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of each language in all documents."""
    return collocations(read_table(spark, data_dir, "documents"))
