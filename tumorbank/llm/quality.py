"""Quality rules: counts per document, hard limits, and an isolation forest over the rules' statistics.

The forest splits random subsamples at random values; a document that few splits set apart is unlike the rest. The
path length at which a document counts as bad comes from labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tumorbank.llm.sampling import sample_rows
from tumorbank.llm.words import IS_WORD, Piece, mix, repeated, span_keys, text_pieces, window_starts
from tumorbank.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# What the forest looks at, in whole tenths: good prose differs by less. Digits and repeated lines are left out, as
# good documents hold them too.
RATIOS = ["symbol_ratio", "upper_ratio", "shout_ratio", "echo_ratio"]

SAMPLE_PER_LABEL = 20_000
TREES = 200
TREE_ROWS = 256


def _flags(characters: str) -> np.ndarray:
    out = np.zeros(256, np.uint8)
    out[list(characters.encode())] = 1
    return out


_SYMBOL, _UPPER, _SHOUT = _flags(SYMBOLS), _flags("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _flags("!?")
_CHARACTER = np.ones(256, np.uint8)
_CHARACTER[0x80:0xC0] = 0


def _duplicate_lines(piece: Piece) -> np.ndarray:
    """Per text, its lines that hold a word and equal an earlier line."""
    breaks = np.flatnonzero(piece.data == 10)
    texts = np.arange(piece.n_texts)
    starts = np.concatenate((piece.offsets[:-1], breaks + 1))
    owner = np.concatenate((texts, np.searchsorted(piece.offsets, breaks, "right") - 1))
    order = np.lexsort((owner, starts))
    starts, owner = starts[order], owner[order]
    ends = np.append(starts[1:] - 1, len(piece.data))
    ends = np.minimum(np.maximum(ends, starts), piece.offsets[owner + 1])
    last = np.append(owner[1:] != owner[:-1], True)
    ends[last] = piece.offsets[owner[last] + 1]
    full = np.searchsorted(piece.starts, starts) < np.searchsorted(piece.starts, ends)
    starts, ends, owner = starts[full], ends[full], owner[full]
    keys = piece.line_keys(starts, ends) ^ mix(owner.astype(np.uint64) + np.uint64(1))
    _, again = repeated(keys)
    return np.bincount(owner[again], minlength=piece.n_texts)


def _repeated_words(piece: Piece, keys: np.ndarray) -> np.ndarray:
    """Per text, its words inside windows of ``WINDOW`` words that it holds twice or more."""
    starts = window_starts(piece, WINDOW)
    owner = piece.text_of_words()
    windows = span_keys(keys, starts, starts + WINDOW) ^ mix(owner[starts].astype(np.uint64) + np.uint64(1))
    twice, _ = repeated(windows)
    edge = np.zeros(len(piece.starts) + 1, np.int32)
    edge[starts[twice]] += 1
    edge[starts[twice] + WINDOW] -= 1
    covered = np.cumsum(edge[:-1]) > 0
    return np.bincount(owner[covered], minlength=piece.n_texts)


def _echoes(piece: Piece, keys: np.ndarray) -> np.ndarray:
    """Per text, its words that equal the word before them."""
    pairs = window_starts(piece, 2)
    echoed = pairs[keys[pairs] == keys[pairs + 1]]
    return np.diff(np.searchsorted(echoed, piece.first_word))


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """``COUNTS`` and ``RATIOS`` of every text; a null text counts as empty."""
    parts: dict[str, list[np.ndarray]] = {k: [] for k in COUNTS + RATIOS}
    for p in text_pieces(texts):
        keys = p.word_keys()
        own = {
            "n_words": p.n_words,
            "word_chars": p.count(_CHARACTER[p.data] & IS_WORD[p.data]),
            "n_symbols": p.count(_SYMBOL[p.data]),
            "n_dup_lines": _duplicate_lines(p),
            "n_repeat_words": _repeated_words(p, keys),
        }
        words, chars = np.maximum(own["n_words"], 1), np.maximum(own["word_chars"], 1)
        own |= {
            "symbol_ratio": 10 * own["n_symbols"] // words / 10,
            "upper_ratio": 10 * p.count(_UPPER[p.data]) // chars / 10,
            "shout_ratio": 10 * p.count(_SHOUT[p.data]) // words / 10,
            "echo_ratio": 10 * _echoes(p, keys) // words / 10,
        }
        for k, v in own.items():
            parts[k].append(v)
    return {k: np.concatenate(v) if v else np.zeros(0) for k, v in parts.items()}


def base_failed(stats: dict[str, np.ndarray]) -> np.ndarray:
    return (stats["n_words"] < MIN_WORDS) | (100 * stats["n_repeat_words"] > MAX_REPEAT_PERCENT * stats["n_words"])


class IsolationForest:
    """Random trees over small subsamples; :meth:`depth` is the mean path length of each row.

    Trees are complete binary trees stored by level, so a batch of rows walks down all of them with array lookups.
    """

    def __init__(self, rows: np.ndarray, trees: int = TREES, tree_rows: int = TREE_ROWS, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.levels = max(1, int(np.ceil(np.log2(max(2, min(tree_rows, len(rows)))))))
        size = 2 ** (self.levels + 1)
        self.feature, self.value = np.full((trees, size), -1, np.int16), np.zeros((trees, size))
        self.length = np.zeros((trees, size))
        for t in range(trees):
            self._grow(t, 1, 0, rows[rng.choice(len(rows), min(tree_rows, len(rows)), replace=False)], rng)

    def _grow(self, tree: int, node: int, level: int, rows: np.ndarray, rng: np.random.Generator) -> None:
        low, high = (rows.min(0), rows.max(0)) if len(rows) else (np.zeros(1), np.zeros(1))
        varied = np.flatnonzero(high > low)
        if level == self.levels or not len(varied):
            n = len(rows)
            self.length[tree, node] = level + (2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else float(n == 2))
            return
        f = rng.choice(varied)
        cut = rng.uniform(low[f], high[f])
        self.feature[tree, node], self.value[tree, node] = f, cut
        left = rows[:, f] <= cut
        self._grow(tree, 2 * node, level + 1, rows[left], rng)
        self._grow(tree, 2 * node + 1, level + 1, rows[~left], rng)

    def depth(self, rows: np.ndarray) -> np.ndarray:
        total = np.zeros(len(rows))
        index = np.arange(len(rows))
        for feature, value, length in zip(self.feature, self.value, self.length):
            node = np.ones(len(rows), np.int64)
            for _ in range(self.levels):
                f = feature[node]
                node = np.where(f < 0, node, 2 * node + (rows[index, f] > value[node]))
            total += length[node]
        return total / len(self.feature)


class QualityModel:
    """A forest and the path length below which a document is dropped."""

    def __init__(self, rows: np.ndarray, good: np.ndarray):
        """``rows`` are the ``RATIOS`` of labelled documents.

        The limit best tells bad from good, by the mean of the shares judged rightly; it lies halfway between the
        path lengths on either side.
        Without rows of both kinds nothing is dropped.
        """
        self.forest = IsolationForest(rows) if len(rows) else None
        self.limit = 0.0
        if self.forest and good.any() and not good.all():
            depths = self.forest.depth(rows)
            limits = np.unique(depths)
            right = (np.searchsorted(np.sort(depths[~good]), limits) / (~good).sum()
                     - np.searchsorted(np.sort(depths[good]), limits) / good.sum())
            best = int(np.argmax(right))
            self.limit = float(limits[max(0, best - 1) : best + 1].mean())

    def depth(self, stats: dict[str, np.ndarray]) -> np.ndarray:
        rows = np.stack([stats[k] for k in RATIOS], 1).astype(float)
        return self.forest.depth(rows) if self.forest else np.full(len(rows), np.inf)


def fit_quality(documents: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> QualityModel:
    """Fit on at most ``per_label`` labelled documents of each quality; only their statistics reach the driver."""
    sample = sample_rows(labels, "doc_id", "quality", per_label).withColumnRenamed("doc_id", "_id").dropDuplicates(["_id"])
    texts = documents.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("_id")).select("text", "quality")

    def statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = text_statistics(batch.column(0))
            keep = pa.array(~base_failed(stats))
            yield pa.RecordBatch.from_arrays([pa.array(stats[k], pa.float64()) for k in RATIOS] + [batch.column(1)], RATIOS + ["quality"]).filter(keep)

    found = texts.mapInArrow(statistics, ", ".join(f"{k} double" for k in RATIOS) + ", quality int").toPandas()
    found = found.sort_values(RATIOS + ["quality"])
    return QualityModel(found[RATIOS].to_numpy(), found["quality"].to_numpy() == 1)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id``, the counts, ``base_failed``, ``kept`` and the path length ``depth`` of every document.

    A null or empty text has no words and fails the base rules. Every row is judged on its own, so repeated rows
    give repeated results.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = text_statistics(batch.column(1))
            failed, depth = base_failed(stats), model.depth(stats)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(stats[k], pa.int64()) for k in COUNTS), pa.array(failed), pa.array(~failed & (depth >= model.limit)), pa.array(depth)],
                ["doc_id", *COUNTS, "base_failed", "kept", "depth"])

    schema = "doc_id long, " + ", ".join(f"{k} long" for k in COUNTS) + ", base_failed boolean, kept boolean, depth double"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(judge, schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by rules and by a forest fitted on the labelled ones."""
    documents = read_table(spark, data_dir, "documents")
    return score_quality(documents, fit_quality(documents, read_table(spark, data_dir, "labels")))
