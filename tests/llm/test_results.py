"""Whole results of the corpus jobs over small tables, against plain recomputation."""

import hashlib
from zlib import crc32

import numpy as np

from pyspark.sql import functions as F
from tests.llm.corpora import SCHEMA, corpus
from tests.llm.test_duplicates import without_repeats
from tumorbank.llm import language, mixing, quality, repeats, toxicity


def tables(spark, folder):
    rows = [r for r in corpus(3) if r[0] is not None]
    documents = spark.createDataFrame(rows, SCHEMA)
    documents.write.parquet(f"{folder}/documents.parquet")
    documents.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"), F.lit(1).alias("quality")).write.parquet(f"{folder}/labels.parquet")
    return rows


def test_held_out_documents_and_kept_words(spark, tmp_path):
    rows = tables(spark, tmp_path)
    ids = {r[0] for r in rows}
    toxic = {r.doc_id: r for r in toxicity.document_toxicity(spark, str(tmp_path)).collect()}
    assert {i: r.held_out for i, r in toxic.items()} == {i: crc32(str(i).encode()) % 5 == 0 for i in ids}
    assert all(r.predicted == (r.score >= 0.5) for r in toxic.values())
    spoken = {r.doc_id: r for r in language.document_languages(spark, str(tmp_path)).collect()}
    assert {i: r.held_out for i, r in spoken.items()} == {i: crc32(str(i).encode()) % 4 == 2 for i in ids}
    kept = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in repeats.documents_without_repeats(spark, str(tmp_path)).collect()}
    assert kept == {i: (n, gone, hashlib.sha256(text.encode()).hexdigest()) for i, (n, gone, text) in without_repeats(rows).items()}


def test_forest_depth_is_the_mean_path_length():
    rng = np.random.default_rng(2)
    rows = np.round(rng.normal(size=(300, 3)), 1)
    forest = quality.IsolationForest(rows, trees=20, tree_rows=64)

    def path(tree, row):
        node = 1
        while (feature := forest.feature[tree, node]) >= 0:
            node = 2 * node + int(row[feature] > forest.value[tree, node])
        return forest.length[tree, node]

    odd = np.array([[9.0, -9.0, 9.0]])
    assert np.allclose(forest.depth(rows), [np.mean([path(t, row) for t in range(20)]) for row in rows])
    assert forest.depth(odd)[0] < np.quantile(forest.depth(rows), 0.05)


def test_draws_cross_whole_numbers_from_one_offset(spark):
    documents = spark.range(400).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") + 1).cast("int")).alias("text"), F.when(F.col("id") % 4 > 0, "a").otherwise("b").alias("source"))
    drawn = mixing.mix_sources(documents).collect()
    for source in "ab":
        own = sorted((r for r in drawn if r.source == source), key=lambda r: r.size)
        expected = np.arange(1, len(own) + 1) * own[0].target / own[0].source_size
        taken = np.cumsum([r.copies for r in own])
        # Some offset u from 0 to 1 gives floor(u + expected) copies up to every document.
        assert max(0, (taken - expected).max()) < min(1, (taken + 1 - expected).min()) + 1e-9
