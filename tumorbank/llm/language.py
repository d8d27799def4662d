"""Language identification by string kernels.

A text is the set of its character n-grams of several orders; the kernel of two texts is the number of n-grams they
share, over the geometric mean of their set sizes. A ridge regression per language works on the kernels with a few
landmark texts (the Nyström approximation of the full kernel matrix), so scoring a batch is two matrix products.

Long texts would hold nearly every n-gram slot and look all alike. They are therefore cut into blocks, and a text's score
is the mean of its blocks' scores, weighted by their letters.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tumorbank.llm.grams import gram_slots, lowered_pieces, text_blocks
from tumorbank.llm.sampling import in_fold, sample_rows
from tumorbank.sources.tables import read_table

ORDERS = (1, 2, 3)
BITS = 13
SAMPLE_PER_LANGUAGE = 600
LANDMARKS = 192
# Of each language, however many there are.
LEAST_LANDMARKS = 4
RIDGE = 1e-3
UNKNOWN = "und"
BLOCK_ROWS = 512
BLOCK_CHARS = 2_048
# Of a text's blocks, the share that holds an n-gram is kept in this many steps.
STEPS = 255

_LETTERS = re.compile(r"[^\W\d_]")
_IS_LETTER = np.array([chr(i).isalpha() for i in range(0x110000)])


def has_letter(text: str | None) -> bool:
    """Whether a text holds a letter; signs such as ½, ² or Ⅷ are numbers."""
    return any(found[0].isalpha() for found in _LETTERS.finditer(text or ""))


def presence(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For the blocks of consecutive texts: their texts' rows, their letters, and which n-grams begin in them.

    The last is a 0/1 matrix with one column per slot.
    """
    for first, points, offsets in lowered_pieces(texts):
        rows, edges = text_blocks(offsets, BLOCK_CHARS)
        owner = np.repeat(np.arange(len(rows)), np.diff(edges))
        found = np.zeros((len(rows), 1 << BITS), np.uint8)
        inside = np.flatnonzero(points)
        for order, slots in gram_slots(points, ORDERS, BITS):
            at = inside[inside < len(slots)]
            for later in range(1, order):
                at = at[points[at + later] > 0]
            found[owner[at], slots[at]] = 1
        yield first + rows, np.add.reduceat(_IS_LETTER[points], edges[:-1], dtype=np.int64), found


def gram_shares(texts: pa.Array) -> Iterator[np.ndarray]:
    """Per text and slot, the share of the text's letters that stand in blocks with the n-gram, in ``STEPS`` steps."""
    for rows, letters, found in presence(texts):
        starts = np.flatnonzero(np.diff(rows, prepend=-1))
        for start, end in zip(starts, np.append(starts[1:], len(rows))):
            weights = letters[start:end] if letters[start:end].any() else np.ones(end - start)
            yield np.rint((weights / weights.sum() * STEPS) @ found[start:end]).astype(np.uint8)


class LanguageModel:
    """Landmark texts, and the weight of each landmark for each language."""

    def __init__(self, rows: np.ndarray, languages: list[str], landmarks: int = LANDMARKS, ridge: float = RIDGE, seed: int = 3):
        """``rows`` are the gram shares of labelled texts, ``languages`` their labels."""
        self.languages = sorted(set(languages))
        if not self.languages:
            return
        names = np.array(languages)
        rng = np.random.default_rng(seed)
        share = max(LEAST_LANDMARKS, landmarks // len(self.languages))
        picked = [rng.permutation(np.flatnonzero(names == x))[:share] for x in self.languages]
        self.landmarks = self._scaled(rows[np.concatenate(picked)], STEPS)
        values, vectors = np.linalg.eigh((self.landmarks @ self.landmarks.T).astype(float))
        used = values > 1e-6 * values[-1]
        nystrom = vectors[:, used] / np.sqrt(values[used])
        mapped = self._scaled(rows, STEPS) @ self.landmarks.T @ nystrom
        wanted = (names[:, None] == np.array(self.languages)).astype(float)
        weight = 1 / wanted.sum(0)[wanted.argmax(1)]
        gram = (mapped * weight[:, None]).T @ mapped + ridge * np.eye(mapped.shape[1])
        self.weights = (nystrom @ np.linalg.solve(gram, (mapped * weight[:, None]).T @ wanted)).astype(np.float32)

    @staticmethod
    def _scaled(rows: np.ndarray, steps: int = 1) -> np.ndarray:
        """Rows of shares from 0 to ``steps``, over the roots of their sums."""
        rows = rows.astype(np.float32)
        return rows / np.sqrt(np.maximum(steps * rows.sum(1, keepdims=True), 1))

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The best language of each text with its score; texts without a letter are of unknown language."""
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        if not self.languages:
            return names, scores
        total, letters = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        for rows, weights, found in presence(texts):
            np.add.at(letters, rows, weights)
            for at in range(0, len(found), BLOCK_ROWS):
                own = slice(at, at + BLOCK_ROWS)
                np.add.at(total, rows[own], self._scaled(found[own]) @ self.landmarks.T @ self.weights * weights[own, None])
        for i in np.flatnonzero(letters):
            k = total[i].argmax()
            names[i], scores[i] = self.languages[k], min(1.0, max(0.0, float(total[i, k] / letters[i])))
        return names, scores


def fit_languages(documents: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit on at most ``per_language`` documents of each ``lang``; only their gram shares reach the driver.

    Rows with a null text, lang or doc_id teach nothing.
    """
    sample = sample_rows(documents.where(F.col("text").isNotNull()), "doc_id", "lang", per_language)
    sample = sample.select(F.col("doc_id").alias("_id"), F.col("lang").alias("_lang")).dropDuplicates(["_id"])
    texts = documents.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("_id")).select("doc_id", "text", "_lang")

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [zlib.compress(x.tobytes(), 1) for x in gram_shares(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(packed, pa.binary())], ["doc_id", "lang", "grams"])

    rows = sorted(texts.mapInArrow(shares, "doc_id long, lang string, grams binary").collect())
    found = np.array([np.frombuffer(zlib.decompress(r.grams), np.uint8) for r in rows]) if rows else np.zeros((0, 1 << BITS), np.uint8)
    return LanguageModel(found, [r.lang for r in rows])


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """All columns of ``documents`` with ``lang_pred`` and ``score`` (0 to 1) after them.

    ``lang_pred`` is ``und``, with score 0, where the text is null or has no letter. Columns of those names are
    replaced.
    """
    names = [c for c in documents.columns if c not in ("lang_pred", "score")]
    at = names.index("text")

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            predicted, scores = model.predict(batch.column(at))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(predicted, pa.string()), pa.array(scores)], [*names, "lang_pred", "score"])

    kept = documents.select(*names)
    schema = StructType([*kept.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return kept.mapInArrow(identify, schema)


def texts_with_letters(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` whose text holds a letter."""
    at = documents.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([has_letter(text.as_py()) for text in batch.column(at)], pa.bool_()))

    return documents.mapInArrow(keep, documents.schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language; a quarter of the documents, held out by id, teaches nothing."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(F.col("doc_id"), 4, 2)
    model = fit_languages(documents.where(~held_out))
    return identify_languages(documents.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")
