"""Near-duplicate links and repeated passages against brute force."""

import pytest

from pyspark.sql import functions as F
from tests.llm.corpora import SCHEMA, WORDS, corpus
from tumorbank.llm import jaccard, repeats
from tumorbank.llm.components import connected_components

LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def shingles(text):
    words = WORDS.findall((text or "").translate(LOWER))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def linked(rows):
    sets = {i: shingles(t) for i, t, *_ in rows if i is not None}
    label = {i: i for i in sets}
    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and b and 100 * len(a & b) >= 75 * len(a | b) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = {k: low if v == high else v for k, v in label.items()}
    return {i: (len(sets[i]), label[i]) for i in sets}


@pytest.mark.parametrize("block", [2048, 3])
def test_components_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(jaccard, "BLOCK", block)
    rows = corpus()
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_documents(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()}
    assert found.pop(None)[1] is None
    assert found == linked(rows)
    assert len({c for _, c in found.values()}) < len(found)


def test_count_tree_finds_every_link_in_a_large_group():
    import numpy as np

    rng = np.random.default_rng(0)
    base = rng.integers(1, 1 << 62, 200).astype(np.uint64)
    sets = [np.unique(np.concatenate((rng.permutation(base)[: rng.integers(140, 200)], rng.integers(1, 1 << 62, rng.integers(0, 60)).astype(np.uint64)))) for _ in range(150)]
    label = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            common = len(np.intersect1d(sets[i], sets[j]))
            if common >= 0.75 * (len(sets[i]) + len(sets[j]) - common) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    assert jaccard.link_sets(sets).tolist() == label
    assert 1 < len(set(label)) < len(sets)


def test_linked_sets_share_one_of_their_rarest_shingles():
    import numpy as np

    rng = np.random.default_rng(3)
    counts = rng.integers(0, 9, 1 << jaccard.COUNTER_BITS)
    for _ in range(300):
        base = rng.integers(0, 1 << 63, rng.integers(1, 80)).astype(np.uint64) * np.uint64(2)
        other = np.unique(np.concatenate((base[rng.random(len(base)) < 0.9], rng.integers(0, 1 << 63, len(base) // 12).astype(np.uint64))))
        base = np.unique(base)
        common = len(np.intersect1d(base, other))
        if common and common >= 0.75 * (len(base) + len(other) - common):
            assert len(np.intersect1d(jaccard.rarest_shingles(base, counts), jaccard.rarest_shingles(other, counts)))


def test_documents_of_one_template_part_into_small_trees(spark, monkeypatch):
    import random

    from tests.llm.corpora import edited, prose

    monkeypatch.setattr(jaccard, "BLOCK", 20)
    rng = random.Random(5)
    template = prose(rng, 120)
    rows = [(i, f"{template} {prose(rng, 90)}", "xx", "s0") for i in range(150)]
    rows += [(150 + i, edited(rng, rows[i % 7][1], 0.01), "xx", "s0") for i in range(30)]
    met = []
    compare = jaccard.split_trees
    monkeypatch.setattr(jaccard, "split_trees", lambda sets: met.append(compare(sets)) or met[-1])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == linked(rows)
    assert len(met) == 1
    assert met[0].groupBy("component").count().agg(F.max("count")).first()[0] < 15


def without_repeats(rows, size=50):
    words = {i: WORDS.findall(t or "") for i, t, *_ in rows if i is not None}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - size + 1):
            first.setdefault(tuple(words[i][k : k + size]), i)
    out = {}
    for i, own in words.items():
        gone = set()
        for k in range(len(own) - size + 1):
            if first[tuple(own[k : k + size])] < i:
                gone.update(range(k, k + size))
        out[i] = (len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone))
    return out


@pytest.mark.parametrize("hot", [2000, 1])
def test_repeated_windows_match_brute_force(spark, monkeypatch, hot):
    monkeypatch.setattr(repeats, "HOT_STRETCHES", hot)
    monkeypatch.setattr(repeats, "CHUNK_WINDOWS", 50)
    rows = corpus(2)
    cleaned = repeats.remove_repeats(spark.createDataFrame(rows, SCHEMA).repartition(5).withColumn("n_words", F.lit("clash")))
    assert cleaned.columns == ["doc_id", "text", "lang", "source", "n_words", "n_removed"]
    found = {r.doc_id: (r.n_words, r.n_removed, " ".join(WORDS.findall(r.text or ""))) for r in cleaned.collect()}
    whole = found.pop(None)
    assert whole[1] == 0 and whole[0] > 0
    assert found == without_repeats(rows)
    assert sum(n for _, n, _ in found.values()) > 1000


def test_rows_that_share_an_id_keep_their_own_text(spark):
    words = " ".join(f"w{i}" for i in range(60))
    rows = [(1, words), (2, f"{words} new"), (2, "other text"), (2, None), (1, words)]
    found = sorted((r.doc_id, r.text or "", r.n_removed) for r in repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert found == [(1, words, 0), (1, words, 0), (2, "", 0), (2, "new", 60), (2, "other text", 0)]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert jaccard.similar_documents(empty).collect() == []
    assert repeats.remove_repeats(empty).collect() == []


def test_components_of_chains_and_stars(spark):
    edges = [(i + 1, i) for i in range(1, 30)] + [(100, x) for x in range(101, 140)] + [(7, 7), (200, 201), (201, 200)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(1, 31)} | {i: 100 for i in range(100, 140)} | {200: 200, 201: 200}
