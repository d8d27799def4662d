"""Targets and draws of the source mix."""

from pyspark.sql import functions as F
from tests.llm.corpora import SCHEMA, WORDS, corpus
from tumorbank.llm import mixing


def targets(sizes, weights, most=3):
    """Share by weight; cap and reshare until no source is above its limit."""
    total, capped = sum(sizes.values()), {}
    while True:
        rest = {s: w for s, w in weights.items() if s not in capped}
        left = total - sum(capped.values())
        shares = {s: left * w / sum(rest.values()) for s, w in rest.items()}
        over = {s: float(most * sizes[s]) for s in rest if shares[s] > most * sizes[s]}
        if not over:
            return capped | shares
        capped |= over


def test_targets_and_takes(spark):
    rows = corpus() + [(1000 + i, "some short words to draw", "xx", "tiny") for i in range(3)]
    sizes = {}
    for _, text, _, source in rows:
        sizes[source] = sizes.get(source, 0) + len(WORDS.findall(text or ""))
    order = sorted((s for s in sizes if s is not None)) + [None]
    expected = targets(sizes, {s: i % 3 + 1 for i, s in enumerate(order)})
    found = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA).repartition(7)).collect()
    again = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA).repartition(2)).collect()
    assert sorted(map(repr, found)) == sorted(map(repr, again)) and len(found) == len(rows)
    for r in found:
        assert abs(r.target - expected[r.source]) < 1e-6 * max(1, expected[r.source]) and 0 <= r.copies <= 3
        assert r.source_size == sizes[r.source]
    assert all(r.copies == 3 for r in found if r.source == "tiny")


def test_takes_come_near_their_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "ROWS_PER_CELL", 50)
    documents = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (1 + F.pmod(F.xxhash64("id"), F.lit(200))).cast("int")).alias("text"),
        F.when(F.col("id") % 3 > 0, "big").otherwise("small").alias("source"))
    weights = spark.createDataFrame([("big", 1.0), ("small", 1.5)], "source string, weight double")
    for r in mixing.mix_sources(documents, weights).groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target")).collect():
        assert abs(r.taken - r.target) < 0.01 * r.target


def test_mixed_documents_repeat_rows(spark):
    documents = spark.createDataFrame(corpus(), SCHEMA)
    drawn = {r.doc_id: r.copies for r in mixing.mix_sources(documents).collect()}
    mixed = mixing.mixed_documents(documents).groupBy("doc_id").count().collect()
    assert {r.doc_id: r["count"] for r in mixed} == {i: n for i, n in drawn.items() if n}


def test_empty_corpus(spark):
    assert mixing.mix_sources(spark.createDataFrame([], SCHEMA)).collect() == []
