"""Toxicity scores from character n-grams.

A linear classifier over the n-grams present in a passage; a text is as toxic as its most toxic passage, however long it
is. Passages of a labelled text carry its label. Each feature is scaled by its naive Bayes log-count ratio,
the log of how much more often toxic passages hold it than clean ones, and a logistic regression weighs the scaled
features.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from tumorbank.llm.grams import gram_slots, lowered_pieces, text_blocks
from tumorbank.llm.sampling import in_fold, sample_rows
from tumorbank.sources.tables import read_table

ORDERS = (3, 4, 5)
BITS = 20
SAMPLE_PER_LABEL = 6_000
FEATURES = 2_048
MIN_PASSAGES = 3
HALF_PASSAGE = 1_024
STEPS = 300
PENALTY = 1e-3


def _inside(points: np.ndarray, at: np.ndarray, order: int) -> np.ndarray:
    """Those of the positions ``at`` whose n-gram lies in one text."""
    for later in range(order):
        at = at[points[at + later] > 0]
    return at


def text_passages(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row of the text, start and end of each passage of consecutive texts.

    Each passage begins in the middle of the one before, so that a few insults never fall apart between two.
    """
    rows, edges = text_blocks(offsets, HALF_PASSAGE)
    followed = np.append(rows[1:] == rows[:-1], False)
    at = np.flatnonzero(followed | (np.bincount(rows)[rows] == 1))
    return rows[at], edges[at], edges[at + 1 + followed[at]]


def gram_counts(texts: pa.Array, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per slot, the number of clean and of toxic texts' passages that hold it."""
    counts = np.zeros((2, 1 << BITS), np.int64)
    for first, points, offsets in lowered_pieces(texts):
        slots = list(gram_slots(points, ORDERS, BITS))
        for row, start, stop in zip(*text_passages(offsets)):
            own = [s[start : max(start, min(stop, offsets[row + 1] - order))] for order, s in slots]
            if own:
                counts[toxic[first + row], np.unique(np.concatenate(own))] += 1
    return counts[0], counts[1]


class ToxicityModel:
    """The chosen n-gram slots with their weights."""

    def __init__(self, slots: np.ndarray, ratios: np.ndarray):
        self.ratios = ratios
        self.column = np.full(1 << BITS, -1, np.int16)
        self.column[slots] = np.arange(len(slots))
        self.weights, self.bias = np.zeros(len(slots)), 0.0

    def present(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Rows of the texts of consecutive passages; passage and feature of every chosen n-gram they hold, each once."""
        width = max(1, len(self.ratios))
        for first, points, offsets in lowered_pieces(texts):
            rows, starts, stops = text_passages(offsets)
            found = []
            for order, slots in gram_slots(points, ORDERS, BITS):
                columns = self.column[slots]
                at = _inside(points, np.flatnonzero(columns >= 0), order)
                found += [passage * width + columns[at] for passage in (np.searchsorted(starts, at, "right") - 1, np.searchsorted(stops, at, "right"))]
            pairs = np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)
            yield first + rows, pairs // width, pairs % width

    def fit(self, rows: np.ndarray, toxic: np.ndarray) -> None:
        """Logistic regression on 0/1 ``rows`` by accelerated gradient steps; both labels weigh the same in all."""
        if not len(rows) or toxic.all() or not toxic.any():
            self.bias = 20.0 if len(rows) and toxic.all() else -20.0
            return
        scaled = rows.astype(np.float32) * self.ratios.astype(np.float32)
        share = np.where(toxic, 0.5 / toxic.sum(), 0.5 / (~toxic).sum()).astype(np.float32)
        step = 1 / (0.25 * float((share * (scaled**2).sum(1)).sum()) + 0.25 + PENALTY)
        weights = ahead = np.zeros(scaled.shape[1] + 1, np.float32)
        for i in range(STEPS):
            off = share * (1 / (1 + np.exp(-(scaled @ ahead[:-1] + ahead[-1]))) - toxic)
            slope = np.append(off @ scaled + PENALTY * ahead[:-1], off.sum())
            weights, before = ahead - step * slope, weights
            ahead = weights + i / (i + 3) * (weights - before)
        self.weights, self.bias = weights[:-1] * self.ratios, float(weights[-1])

    def score(self, texts: pa.Array) -> np.ndarray:
        """The score of each text's most toxic passage."""
        total = np.full(len(texts), -np.inf)
        for rows, passages, columns in self.present(texts):
            np.maximum.at(total, rows, np.bincount(passages, self.weights[columns], len(rows)))
        return 1 / (1 + np.exp(-np.clip(total + self.bias, -50, 50)))


def fit_toxicity(documents: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> ToxicityModel:
    """Fit on at most ``per_label`` documents of each ``toxic`` label.

    Spark counts the n-grams in all passages of the sampled texts; the driver gets the ``FEATURES`` most telling ones and,
    for about ``per_label`` passages of each label, drawn at random from all of them, which ones they hold. Rows with a null label or id teach nothing.
    """
    sample = sample_rows(labels.where(F.col("toxic").isin(0, 1)), "doc_id", "toxic", per_label)
    sample = sample.select(F.col("doc_id").alias("_id"), F.col("toxic").cast("int").alias("_toxic")).dropDuplicates(["_id"])
    texts = documents.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("_id")).select("doc_id", "text", "_toxic")

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 1 << BITS), np.int64)
        for batch in batches:
            total += gram_counts(batch.column(1), batch.column(2).to_numpy())
        used = np.flatnonzero(total.sum(0))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (used.astype(np.int32), *total[:, used])], ["slot", "clean", "toxic"])

    passages = F.greatest(F.ceil((F.coalesce(F.length("text"), F.lit(0)) + 1) / HALF_PASSAGE) - 1, F.lit(1))
    n = {r["_toxic"]: r["n"] for r in texts.groupBy("_toxic").agg(F.sum(passages).alias("n")).collect()}
    grams = texts.mapInArrow(counts, "slot int, clean long, toxic long").groupBy("slot").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    in_toxic, in_clean = (F.col("toxic") + 1) / F.lit(n.get(1, 0) + 2), (F.col("clean") + 1) / F.lit(n.get(0, 0) + 2)
    told = F.pow(in_toxic - in_clean, 2) / (in_toxic + in_clean)
    best = (grams.where(F.col("clean") + F.col("toxic") >= MIN_PASSAGES)
            .select("slot", F.log(in_toxic / in_clean).alias("ratio"), told.alias("told")).orderBy(F.desc("told"), "slot").limit(FEATURES).collect())
    model = ToxicityModel(np.array([r.slot for r in best], np.int64), np.array([r.ratio for r in best], float))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, toxic = batch.column(0).to_pylist(), batch.column(2).to_pylist()
            of, packed = [], []
            for rows, passages, columns in model.present(batch.column(1)):
                held = np.zeros((len(rows), len(model.ratios)), np.uint8)
                held[passages, columns] = 1
                for row in np.unique(rows):
                    own = np.flatnonzero(rows == row)
                    drawn = own[np.random.default_rng(ids[row] % (1 << 63)).random(len(own)) * n[toxic[row]] < per_label]
                    of += [row] * len(drawn)
                    packed += [np.packbits(x).tobytes() for x in held[drawn]]
            yield pa.RecordBatch.from_arrays([pa.array([ids[i] for i in of], pa.int64()), pa.array([toxic[i] for i in of], pa.int32()), pa.array(packed, pa.binary())], ["doc_id", "toxic", "grams"])

    rows = sorted(texts.mapInArrow(sets, "doc_id long, toxic int, grams binary").collect())
    held = np.array([np.unpackbits(np.frombuffer(r.grams, np.uint8), count=len(best)) for r in rows])
    model.fit(held, np.array([r.toxic == 1 for r in rows], bool))
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """All columns of ``documents`` with ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) after them.

    The score is that of the most toxic passage. A null or empty text holds no n-gram and gets the score of the bias alone. Columns of those names are replaced.
    """
    names = [c for c in documents.columns if c not in ("score", "predicted")]
    at = names.index("text")

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.score(batch.column(at))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))], [*names, "score", "predicted"])

    kept = documents.select(*names)
    schema = StructType([*kept.schema, StructField("score", DoubleType()), StructField("predicted", IntegerType())])
    return kept.mapInArrow(rate, schema)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; a fifth of the labels, held out by id, teaches nothing."""
    documents, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = in_fold(F.col("doc_id"), 5, 0)
    model = fit_toxicity(documents, labels.where(~held_out))
    return score_toxicity(documents.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")
