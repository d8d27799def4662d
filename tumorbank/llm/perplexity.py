"""Scoring texts by a hashed maximum-entropy language model.

The next word is predicted in two steps, its class and then the word among its class. Endings that follow the same kind of word form
a class, so a word's class is known from its last three bytes, seen before or not. Classes come from a softmax over features of
the context: the last word, the last two together, and the one before the last, skipping over one. Features
share a hashed table of weights, trained by gradient updates: in each round every task starts from the common weights, learns from its own
texts, and the tasks' weights are averaged by how often each feature was seen. Within a class the softmax has one weight per word, whose best
value is known: the log of its smoothed count.

Word counts grow with the corpus. The most frequent words travel to all tasks, in a table of bounded size; the counts of all others are
joined to the documents that hold them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tumorbank.llm.sampling import in_fold
from tumorbank.llm.words import LOWER, Piece, text_pieces
from tumorbank.sources.outputs import materialize
from tumorbank.sources.tables import read_table

CLASSES = 16
ENDING_BITS = 12
NEAR_BITS = 6
SLOT_BITS = 16
COMMON_WORDS = 1 << 20
COUNT_BYTES = 1 << 22
BATCH = 8_192
RATE = 0.3
# Eighths of the training texts that each round learns from.
ROUNDS = ((0,), (1, 2, 3, 4, 5, 6, 7))

END_KEY, NO_WORD = np.uint64(1), np.uint64(2)
END_SLOT = 1 << ENDING_BITS
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def text_tokens(piece: Piece) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Key and hashed ending of every token, and where each text's tokens begin. A text's words are followed by one end."""
    shifted = np.concatenate((np.zeros(3, np.uint8), LOWER[piece.data])).astype(np.uint32)
    ending = np.zeros(len(piece.ends), np.uint32)
    for back in range(3):
        ending = ending * np.uint32(257) + np.where(piece.ends - back > piece.starts, shifted[piece.ends + 2 - back], 0).astype(np.uint32)
    at = np.arange(len(ending)) + piece.text_of_words()
    keys = np.full(len(ending) + piece.n_texts, END_KEY)
    endings = np.full(len(keys), END_SLOT, np.int32)
    keys[at] = piece.word_keys(lower=True)
    endings[at] = (ending * np.uint32(0x9E3779B1)) >> np.uint32(32 - ENDING_BITS)
    return keys, endings, piece.first_word[:-1] + np.arange(piece.n_texts)


def context_features(keys: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, ...]:
    """Slots of the last word, the one before it, and both together, for each token."""
    last, before = np.roll(keys, 1), np.roll(keys, 2)
    last[begins] = before[begins] = NO_WORD
    second = begins + 1
    before[second[second < len(keys)]] = NO_WORD
    mixed = last * _SPREAD, (before + np.uint64(99)) * _SPREAD, (last * np.uint64(31) + before * _SPREAD) * _SPREAD
    return tuple((x >> np.uint64(64 - SLOT_BITS)).astype(np.uint16) for x in mixed)


def count_tokens(texts: DataFrame) -> DataFrame:
    """How often each ``word`` (key) and each hashed word ending ``near`` before it occurs, by hashed ``ending``; one of both is null."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros((END_SLOT + 1) << NEAR_BITS, np.int64)
        for batch in batches:
            for piece in text_pieces(batch.column(0), COUNT_BYTES):
                keys, endings, begins = text_tokens(piece)
                near = np.roll(endings, 1)
                near[begins] = END_SLOT
                near = (near.astype(np.uint32) * np.uint32(0x9E3779B1)) >> np.uint32(32 - NEAR_BITS)
                pairs += np.bincount((endings.astype(np.int64) << NEAR_BITS) + near, minlength=len(pairs))
                key, first, n = np.unique(keys, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(endings[first]), pa.nulls(len(key), pa.int32()), pa.array(key.view(np.int64)), pa.array(n)],
                                                 ["ending", "near", "word", "n"])
        used = np.flatnonzero(pairs)
        ending, near = ((x).astype(np.int32) for x in np.divmod(used, 1 << NEAR_BITS))
        yield pa.RecordBatch.from_arrays([pa.array(ending), pa.array(near), pa.nulls(len(used), pa.int64()), pa.array(pairs[used])],
                                         ["ending", "near", "word", "n"])

    return texts.select("text").mapInArrow(count, "ending int, near int, word long, n long").groupBy("ending", "near", "word").agg(F.sum("n").alias("n"))


def ending_classes(near: np.ndarray, classes: int) -> np.ndarray:
    """Class of each ending by k-means over what stands before it; class 0 holds the end alone.

    ``near`` counts the neighbours of each ending, the end in the last row. Rare endings lean towards the average.
    """
    count = near.sum(1)
    average = near.sum(0) / max(1, count.sum())
    points = np.sqrt((near[:-1] + 20 * average) / (count[:-1, None] + 20))
    weight = np.sqrt(count[:-1])
    used = np.flatnonzero(weight)
    if not len(used):
        return np.append(np.ones(len(points), np.uint8), 0).astype(np.uint8)
    start = np.random.default_rng(1).choice(used, min(classes - 1, len(used)), False, weight[used] / weight.sum())
    centres = points[start]
    for _ in range(20):
        own = (2 * points @ centres.T - (centres**2).sum(1)).argmax(1)
        for i in np.unique(own[used]):
            centres[i] = np.average(points[own == i], 0, count[:-1][own == i])
    return np.append(own + 1, 0).astype(np.uint8)


class ClassWeights:
    """Weights of the context features for each class, and the sums of squares that set the pace of learning."""

    def __init__(self, bias: np.ndarray, weights: np.ndarray, squares: np.ndarray):
        self.bias, self.weights, self.squares = bias, weights, squares
        self.ones = np.ones(len(bias), np.float32)

    def odds(self, features: tuple[np.ndarray, ...]) -> np.ndarray:
        """Unnormalised log-probability of each class, one row per token."""
        total = self.weights.take(features[0], 0)
        for slots in features[1:]:
            total += self.weights.take(slots, 0)
        total += self.bias
        return np.clip(total, -60, 60, out=total)

    def log_probability(self, features: tuple[np.ndarray, ...], classes: np.ndarray) -> np.ndarray:
        """Decimal log of the probability of each token's class."""
        odds = self.odds(features)
        own = odds[np.arange(len(classes)), classes].astype(float)
        return (own - np.log(np.exp(odds, out=odds) @ self.ones)) / np.log(10)

    def learn(self, features: tuple[np.ndarray, ...], classes: np.ndarray) -> None:
        """One gradient step; features seen often move in smaller steps."""
        off = np.exp(odds := self.odds(features), out=odds)
        off *= (1 / (off @ self.ones))[:, None]
        off[np.arange(len(classes)), classes] -= 1
        for slots in features:
            order = np.argsort(slots, kind="stable")
            sorted_slots = slots.take(order)
            first = np.flatnonzero(np.concatenate(([True], sorted_slots[1:] != sorted_slots[:-1])))
            rows, slope = sorted_slots[first], np.add.reduceat(off.take(order, 0), first, axis=0)
            self.squares[rows] = squares = self.squares.take(rows) + (slope * slope) @ self.ones / len(self.bias)
            self.weights[rows] = self.weights.take(rows, 0) - slope * (RATE / np.sqrt(squares))[:, None]


@dataclass
class LanguageModel:
    """What scoring needs. ``words`` has the count ``n`` of every training ``word``; ``tables`` are plain arrays for the tasks."""

    words: DataFrame
    common_from: int
    train_tokens: int
    vocabulary: int
    tables: dict[str, np.ndarray]


def learn_round(texts: DataFrame, tables: dict[str, np.ndarray]) -> None:
    """Let every task learn from its texts and set the weights in ``tables`` to the average of what they learnt."""
    start, classes = texts.sparkSession.sparkContext.broadcast(tables), len(tables["bias"])
    names = ["squares", *(f"w{i}" for i in range(classes))]

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = start.value
        own = ClassWeights(common["bias"], common["weights"].copy(), common["squares"].copy())
        seen = np.zeros(len(own.weights), np.int64)
        for batch in batches:
            for piece in text_pieces(batch.column(0)):
                keys, endings, begins = text_tokens(piece)
                features, of_class = context_features(keys, begins), common["classes"][endings]
                for i in range(0, len(keys), BATCH):
                    own.learn(tuple(x[i : i + BATCH] for x in features), of_class[i : i + BATCH])
                for slots in features:
                    seen += np.bincount(slots, minlength=len(seen))
        used = np.flatnonzero(seen)
        columns = [used, seen[used], own.squares[used], *own.weights[used].T]
        yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(x)) for x in columns], ["slot", "seen", *names])

    learnt = texts.select("text").mapInArrow(learn, "slot long, seen long, " + ", ".join(f"{x} float" for x in names))
    learnt = learnt.groupBy("slot").agg(*[(F.sum(F.col(x) * F.col("seen")) / F.sum("seen")).cast("float").alias(x) for x in names]).toArrow()
    slots = learnt["slot"].to_numpy()
    tables["squares"][slots] = learnt["squares"].to_numpy()
    for i in range(classes):
        tables["weights"][slots, i] = learnt[f"w{i}"].to_numpy()
    start.unpersist()


def fit_language_model(documents: DataFrame, classes: int = CLASSES) -> LanguageModel:
    """Learn from every text of ``documents``; a null one counts as empty. Nothing is sampled."""
    spark = documents.sparkSession
    counts = materialize(spark, count_tokens(documents), "token-counts")
    found = counts.where(F.col("word").isNull()).select("ending", "near", "n").toArrow()
    near = np.zeros((END_SLOT + 1, 1 << NEAR_BITS))
    near[found["ending"].to_numpy(), found["near"].to_numpy()] = found["n"].to_numpy()
    of_ending = ending_classes(near, classes)

    words = counts.where(F.col("word").isNotNull()).select("word", "ending", "n")
    sizes, kinds = np.zeros(classes), np.zeros(classes)
    for ending, n, different in words.groupBy("ending").agg(F.sum("n"), F.count(F.lit(1))).collect():
        sizes[of_ending[ending]] += n
        kinds[of_ending[ending]] += different
    # The most frequent words, down to the least power of two that leaves no more than COMMON_WORDS.
    by_size = words.groupBy(F.floor(F.log2("n")).cast("int").alias("power")).agg(F.count(F.lit(1)).alias("n")).collect()
    power, held = 62, 0
    for r in sorted(by_size, reverse=True):
        held += r.n
        if held > COMMON_WORDS:
            break
        power = r.power
    common = words.where(F.col("n") >= 1 << power).select("word", "n").toArrow()
    keys = common["word"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    bias = np.log((sizes + 1) / (sizes + 1).sum()).astype(np.float32)
    tables = {"classes": of_ending, "bias": bias, "weights": np.zeros((1 << SLOT_BITS, classes), np.float32), "squares": np.full(1 << SLOT_BITS, 1e-3, np.float32)}
    eighth = F.pmod(F.xxhash64("doc_id", "text"), F.lit(8))
    for eighths in ROUNDS:
        learn_round(documents.where(eighth.isin(*eighths)), tables)
    tables |= {"keys": keys[order], "logs": np.log10(common["n"].to_numpy()[order] + 0.5), "class_logs": np.log10(sizes + 0.5 * (kinds + 1))}
    return LanguageModel(words.select("word", "n"), 1 << power, int(sizes.sum()), int(kinds.sum()), tables)


def score_texts(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` of every document.

    ``score`` is the decimal log of the text's probability, its end included; ``base_score`` that under smoothed word counts alone, and ``n_known``
    the number of tokens that training texts hold. A null text is scored as an empty one. Repeated rows are scored each; other columns play
    no part.
    """
    spark = documents.sparkSession
    tables = spark.sparkContext.broadcast(model.tables)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = tables.value
        weights = ClassWeights(table["bias"], table["weights"], table["squares"])
        known, logs = np.append(table["keys"], np.uint64(0)), np.append(table["logs"], 0.0)
        for batch in batches:
            for piece in text_pieces(batch.column(1)):
                keys, endings, begins = text_tokens(piece)
                features, of_class = context_features(keys, begins), table["classes"][endings]
                score = -table["class_logs"][of_class]
                for i in range(0, len(keys), BATCH):
                    score[i : i + BATCH] += weights.log_probability(tuple(x[i : i + BATCH] for x in features), of_class[i : i + BATCH])
                at = np.searchsorted(known[:-1], keys)
                common = known[at] == keys
                rare = np.concatenate(([0], np.cumsum(~common)))[np.append(begins, len(keys))].astype(np.int32)
                columns = [np.diff(np.append(begins, len(keys))), np.add.reduceat(common.astype(np.int64), begins),
                           np.add.reduceat(np.where(common, logs[at], 0.0), begins), np.add.reduceat(score, begins)]
                lists = pa.ListArray.from_arrays(pa.array(rare), pa.array(keys[~common].view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(piece.first_row, piece.n_texts), *map(pa.array, columns), lists],
                                                 ["doc_id", "n_tokens", "n_common", "counts", "classes", "rare"])

    schema = "doc_id long, n_tokens long, n_common long, counts double, classes double, rare array<long>"
    scored = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(rate, schema)
    scored = materialize(spark, scored.withColumn("row", F.monotonically_increasing_id()), "text-scores")
    rare = scored.select("row", F.explode("rare").alias("word")).join(model.words.where(F.col("n") < model.common_from), "word", "left")
    rare = rare.groupBy("row").agg(F.count("n").alias("n_rare"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_counts"))
    counts = F.col("counts") + F.coalesce("rare_counts", F.lit(0.0))
    base = counts - F.col("n_tokens") * float(np.log10(model.train_tokens + 0.5 * (model.vocabulary + 1)))
    return scored.join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"), F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        base.alias("base_score"), (counts + F.col("classes")).alias("score"))


def document_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; a fifth of them, held out by id, teaches nothing."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(F.col("doc_id"), 5, 1)
    scored = score_texts(documents, fit_language_model(documents.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])
