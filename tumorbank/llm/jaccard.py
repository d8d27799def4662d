"""Documents that share most of their word n-grams, found with trees over count vectors.

The shingles of a document are hashed into groups, and the counts per group make the document a point. Two documents
share at most the sum of the smaller counts, group by group, which a tree of bounding boxes tells for whole branches
at once. Pairs that survive the bound are compared exactly.

With so many dimensions, boxes over a whole corpus would all overlap. Documents are therefore dealt out first: equal
sets stand for each other, and each tree holds only documents connected by common minima of several hash functions.
A pair at the threshold misses all common minima with a chance of about 2 in 10 million.

Documents made from one template connect that way although few of them are similar enough to link. Large trees are
therefore split once more, by the rarest shingles of each document: two sets that link always share one of those.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tumorbank.llm.components import connected_components
from tumorbank.llm.words import Piece, mix, span_keys, text_pieces, window_starts
from tumorbank.operators.dims import bounded_broadcast
from tumorbank.sources.outputs import materialize
from tumorbank.sources.tables import read_table

SHINGLE = 5
SIMILARITY = 0.75
BANDS, ROWS = 40, 4
GROUPS = 64
LEAF = 32
FANOUT = 8
BLOCK = 2_048
COUNTER_BITS = 18

_RNG = np.random.default_rng(11)
_FACTORS = (_RNG.integers(0, 1 << 31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1))[:, None]
_SHIFTS = _RNG.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)[:, None]


def shingle_sets(piece: Piece, size: int = SHINGLE) -> list[np.ndarray]:
    """The sorted distinct shingle keys of each text. A text of fewer words has one, its whole sequence."""
    words = piece.word_keys(lower=True)
    starts = window_starts(piece, size)
    keys = span_keys(words, starts, starts + size)
    edges = np.searchsorted(starts, piece.first_word)
    short = np.flatnonzero((piece.n_words > 0) & (piece.n_words < size))
    whole = dict(zip(short.tolist(), span_keys(words, piece.first_word[short], piece.first_word[short + 1])))
    return [np.array([whole[i]], np.uint64) if i in whole else np.unique(keys[a:b]) for i, (a, b) in enumerate(zip(edges[:-1], edges[1:]))]


def band_keys(keys: np.ndarray) -> np.ndarray:
    """One key per band: the lowest values that its hash functions take on the set."""
    folded = (keys ^ (keys >> np.uint64(32))).astype(np.uint32)
    lowest = np.full((BANDS * ROWS, 1), 0xFFFFFFFF, np.uint32)
    for at in range(0, len(folded), 2048):
        lowest = np.minimum(lowest, (folded[None, at : at + 2048] * _FACTORS + _SHIFTS).min(1, keepdims=True))
    rows = lowest.reshape(BANDS, ROWS).astype(np.uint64)
    out = np.arange(BANDS, dtype=np.uint64)
    for i in range(ROWS):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + rows[:, i])
    return out.view(np.int64)


class CountTree:
    """Bounding boxes over count vectors, packed in the given order: each leaf holds ``LEAF`` points, each branch ``FANOUT`` boxes."""

    def __init__(self, vectors: np.ndarray, sizes: np.ndarray):
        self.levels = []
        width, high, least, most = LEAF, vectors, sizes, sizes
        while True:
            at = np.arange(0, len(high), width)
            high, least, most = np.maximum.reduceat(high, at), np.minimum.reduceat(least, at), np.maximum.reduceat(most, at)
            self.levels.append((high, least, most))
            if len(at) == 1:
                break
            width = FANOUT

    def leaf_pairs(self, similarity: float) -> np.ndarray:
        """Pairs of leaves that may hold points of documents as similar as that, the first not after the second."""
        pairs = np.zeros((1, 2), np.int64)
        for depth, (high, least, most) in enumerate(reversed(self.levels)):
            if depth:
                child = np.arange(FANOUT)
                pairs = np.stack([(pairs[:, 0, None, None] * FANOUT + child[:, None] + 0 * child).ravel(), (pairs[:, 1, None, None] * FANOUT + 0 * child[:, None] + child).ravel()], 1)
                pairs = pairs[(pairs[:, 0] <= pairs[:, 1]) & (pairs[:, 1] < len(high))]
            a, b = pairs.T
            fits = (most[a] >= similarity * least[b]) & (most[b] >= similarity * least[a])
            pairs, a, b = pairs[fits], a[fits], b[fits]
            shared = np.concatenate([np.minimum(high[a[i : i + 65536]], high[b[i : i + 65536]]).sum(1) for i in range(0, len(a), 65536)] or [np.zeros(0)])
            pairs = pairs[shared * (1 + similarity) >= similarity * (least[a] + least[b]) - 1e-6]
        return pairs


def link_sets(sets: list[np.ndarray], similarity: float = SIMILARITY) -> np.ndarray:
    """For each set, the first one of those it is connected with by links of at least ``similarity``."""
    joined = np.arange(len(sets))
    sizes = np.array([len(s) for s in sets])
    points = np.stack([np.bincount((s >> np.uint64(7)).astype(np.int64) % GROUPS, minlength=GROUPS) for s in sets]).astype(np.int32)

    def compare(one: int, others: np.ndarray) -> None:
        """Link a set with those of the others that are similar enough."""
        rest = np.concatenate([sets[i] for i in others])
        at = np.minimum(np.searchsorted(sets[one], rest), sizes[one] - 1)
        common = np.add.reduceat((sets[one][at] == rest).astype(np.int64), np.concatenate(([0], np.cumsum(sizes[others])[:-1])))
        linked = np.unique(joined[others[common >= similarity * (sizes[one] + sizes[others] - common) - 1e-9]])
        if len(linked):
            linked = np.append(linked, joined[one])
            joined[np.isin(joined, linked)] = linked.min()

    # The first set is often the one that the others were copied from: linking it first spares most other comparisons.
    for at in range(1, len(sets), BLOCK):
        others = np.arange(at, min(at + BLOCK, len(sets)))
        shared = np.minimum(points[0], points[others]).sum(1)
        others = others[shared * (1 + similarity) >= similarity * (sizes[0] + sizes[others]) - 1e-6]
        if len(others):
            compare(0, others)
    if not joined.any():
        return joined
    order = np.lexsort((sizes, np.array([s[0] for s in sets])))
    vectors, ordered = points[order], sizes[order]
    for a, b in CountTree(vectors, ordered).leaf_pairs(similarity):
        left, right = np.arange(a * LEAF, min((a + 1) * LEAF, len(sets))), np.arange(b * LEAF, min((b + 1) * LEAF, len(sets)))
        if len(np.unique(joined[order[np.concatenate((left, right))]])) == 1:
            continue
        shared = np.minimum(vectors[left][:, None], vectors[right][None]).sum(2)
        open_ = shared * (1 + similarity) >= similarity * (ordered[left][:, None] + ordered[right][None]) - 1e-6
        open_ &= (left[:, None] < right[None]) & (joined[order[left]][:, None] != joined[order[right]][None])
        for i in np.flatnonzero(open_.any(1)):
            one, others = order[left[i]], order[right[open_[i]]]
            others = others[joined[others] != joined[one]]
            if len(others):
                compare(one, others)
    return joined


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document: size of its shingle set, two keys that stand for the set, and its band keys."""
    for batch in batches:
        sizes, sums, mixes, bands = [], [], [], []
        for piece in text_pieces(batch.column(1)):
            for keys in shingle_sets(piece):
                sizes.append(len(keys))
                sums.append(int(keys.sum(dtype=np.uint64).view(np.int64)))
                mixes.append(int(np.bitwise_xor.reduce(mix(keys + np.uint64(1))).view(np.int64)) if len(keys) else 0)
                bands.append(band_keys(keys) if len(keys) else np.zeros(0, np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(sums, pa.int64()), pa.array(mixes, pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "set_a", "set_b", "bands"])


def _link_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by ``tree`` and ``doc_id`` to one edge per document, from it to the first it is connected with."""
    tree, ids, sets = None, [], []

    def settle() -> pa.RecordBatch:
        own = np.array(ids, np.int64)
        first = link_sets(sets) if len(sets) > 1 else np.arange(len(sets))
        linked = np.flatnonzero(own[first] != own)
        return pa.RecordBatch.from_arrays([pa.array(own[linked]), pa.array(own[first[linked]])], ["a", "b"])

    for batch in batches:
        for name, doc, keys in zip(*(batch.column(i).to_pylist() for i in range(3))):
            if name != tree:
                if len(ids) > 1:
                    yield settle()
                tree, ids, sets = name, [], []
            ids.append(doc)
            sets.append(np.frombuffer(keys, np.uint64))
    if len(ids) > 1:
        yield settle()


def _hub_links(keys: DataFrame) -> DataFrame:
    """Edges ``a``, ``b`` from each document (``first``) to the smallest one that it shares a key (``band``) with."""
    hubs = keys.groupBy("band").agg(F.min("first").alias("hub"), F.max("first").alias("last")).where(F.col("hub") < F.col("last"))
    return keys.join(hubs, "band").where(F.col("first") > F.col("hub")).select(F.col("first").alias("a"), F.col("hub").alias("b"))


def _shingle_slots(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def rarest_shingles(keys: np.ndarray, counts: np.ndarray, similarity: float = SIMILARITY) -> np.ndarray:
    """So many of a set's shingles, rarest first, that any set linked with it shares one of its own rarest with them.

    A linked set misses at most a ``1 - similarity`` share of the shingles, so one more than that is enough, provided that
    all sets are put in the same order. ``counts`` only makes the order a good one.
    """
    order = np.lexsort((keys, counts[_shingle_slots(keys)]))
    return keys[order[: len(keys) - int(np.ceil(similarity * len(keys) - 1e-9)) + 1]]


def split_trees(sets: DataFrame) -> DataFrame:
    """``node`` and ``component`` of the documents of ``sets`` (``doc_id``, ``component``, ``keys``) that may still link, in smaller trees.

    Documents stay together if they are connected by common rare shingles. How often a shingle occurs is counted over all
    of ``sets``, in a table of fixed size that shingles share.
    """
    spark = sets.sparkSession

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            for keys in batch.column(0).to_pylist():
                total += np.bincount(_shingle_slots(np.frombuffer(keys, np.uint64)), minlength=len(total))
        slots = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(total[slots])], ["slot", "n"])

    found = sets.select("keys").mapInArrow(tally, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(1 << COUNTER_BITS, np.int64)
    counts[found["slot"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    shared = spark.sparkContext.broadcast(counts)

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # The tree is part of the key, so that documents of two trees never meet.
            trees = mix(batch.column(1).to_numpy().astype(np.uint64))
            own = [mix(rarest_shingles(np.frombuffer(keys, np.uint64), shared.value) ^ tree) for tree, keys in zip(trees, batch.column(2).to_pylist())]
            docs = np.repeat(batch.column(0).to_numpy(), [len(keys) for keys in own])
            yield pa.RecordBatch.from_arrays([pa.array(docs), pa.array(np.concatenate(own or [np.zeros(0, np.uint64)]).view(np.int64))], ["first", "band"])

    return connected_components(_hub_links(sets.select("doc_id", "component", "keys").mapInArrow(rare, "first long, band long")))


def similar_documents(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``documents`` (``doc_id``, ``text``).

    Two documents link when their sets of distinct five-word shingles, A to Z in lower case, have a Jaccard similarity
    of 0.75 or more; ``component_id`` is the smallest ``doc_id`` reachable by links, itself included. Texts without
    words, null ones too, have no shingles and no links. Rows that share an id count as one document. A row without an
    id is linked with nothing and has no component.
    """
    spark = documents.sparkSession
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    described = materialize(spark, documents.mapInArrow(_describe, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"), "shingle-sets")
    linkable = described.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    same_set = ["n_shingles", "set_a", "set_b"]
    classes = materialize(spark, linkable.groupBy(*same_set).agg(F.min("doc_id").alias("first"), F.first("bands").alias("bands")), "distinct-sets")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [x.tobytes() for piece in text_pieces(batch.column(1)) for x in shingle_sets(piece)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(keys, pa.binary())], ["doc_id", "keys"])

    def sets_of(members: DataFrame) -> DataFrame:
        chosen = documents.join(bounded_broadcast(members.select("doc_id")), "doc_id", "left_semi")
        return chosen.mapInArrow(sets, "doc_id long, keys binary").where(F.length("keys") > 0)

    trees = connected_components(_hub_links(classes.select("first", F.explode("bands").alias("band"))))
    large = bounded_broadcast(trees.groupBy("component").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > 2 * BLOCK).select("component"))
    held = materialize(spark, trees.join(large, "component", "left_semi").select(F.col("node").alias("doc_id"), "component"), "large-trees")
    if not held.isEmpty():
        smaller = split_trees(materialize(spark, sets_of(held).join(held, "doc_id"), "large-tree-sets"))
        trees = trees.join(large, "component", "left_anti").select("node", "component").unionByName(smaller)
    # A tree of many documents is joined in blocks: each two blocks meet in one task.
    blocks = trees.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / F.lit(BLOCK)).alias("blocks")).where(F.col("blocks") > 2)
    trees = trees.join(blocks, "component", "left").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    meets = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: F.struct(F.least(i, F.col("block")).alias("low"), F.greatest(i, F.col("block")).alias("high")))
    meets = F.when(F.col("blocks").isNull(), F.array(F.struct(F.lit(0).cast("long").alias("low"), F.lit(0).cast("long").alias("high")))).otherwise(F.filter(meets, lambda m: m["low"] < m["high"]))
    trees = materialize(spark, trees.select("node", "component", meets.alias("meets")), "trees")
    members = trees.select(F.col("node").alias("doc_id"), "component", "meets")
    texts = sets_of(members)
    dealt = texts.join(members, "doc_id").select(F.explode("meets").alias("meet"), "component", "doc_id", "keys")
    dealt = dealt.select(F.struct("component", "meet.low", "meet.high").alias("tree"), "doc_id", "keys").select(F.to_json("tree").alias("tree"), "doc_id", "keys")
    links = dealt.repartition("tree").sortWithinPartitions("tree", "doc_id").mapInArrow(_link_trees, "a long, b long")
    components = connected_components(links)

    shared_ids = linkable.join(classes.drop("bands"), same_set).select("doc_id", *same_set, "first")
    resolved = shared_ids.join(components, F.col("first") == F.col("node"), "left").select(
        F.col("doc_id").alias("_id"), *(F.col(c).alias(f"_{c}") for c in same_set), F.coalesce("component", "first").alias("component_id"))
    resolved = resolved.groupBy("_id", *(f"_{c}" for c in same_set)).agg(F.min("component_id").alias("component_id"))
    found = described.join(resolved, (F.col("doc_id") == F.col("_id")) & (F.col("set_a") == F.col("_set_a")) & (F.col("set_b") == F.col("_set_b")), "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents by near-duplicate links."""
    return similar_documents(read_table(spark, data_dir, "documents"))
