"""Counts and base scores against a plain count, and the model's probabilities."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tests.llm.corpora import SCHEMA, WORDS, corpus, prose
from tumorbank.llm import perplexity
from tumorbank.llm.words import text_pieces


def tokens(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return WORDS.findall(lowered) + [None]


@pytest.mark.parametrize("common", [1 << 20, 50, 0])
def test_counts_and_base_scores(spark, monkeypatch, common):
    monkeypatch.setattr(perplexity, "COMMON_WORDS", common)
    rows = corpus(3)
    documents = spark.createDataFrame(rows, SCHEMA).withColumn("score", F.lit("own")).withColumn("row", F.lit(1)).repartition(4)
    seen = [r for r in rows if (r[0] or 0) % 3]
    found = perplexity.score_texts(documents, perplexity.fit_language_model(documents.where("coalesce(doc_id, 0) % 3 > 0"))).collect()
    counts = Counter(t for r in seen for t in tokens(r[1]))
    total, kinds = sum(counts.values()), len(counts)
    expected = []
    for doc_id, text, *_ in rows:
        own = tokens(text)
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (kinds + 1))) for t in own)
        expected.append((doc_id, len(own), sum(counts[t] > 0 for t in own), total, round(base, 4)))
    assert sorted((*r[:4], round(r.base_score, 4)) for r in found if r[0] is not None) == sorted(x for x in expected if x[0] is not None)
    assert len(found) == len(rows) and all(r.score < 0 for r in found)


def test_probabilities_of_a_context_sum_to_one(spark):
    words = ["ba", "do", "kilu", "mernon", "pado", "Über"]
    rng = random.Random(1)
    documents = spark.createDataFrame([(i, " ".join(rng.choices(words, k=9)), "xx", "s") for i in range(80)], SCHEMA)
    model = perplexity.fit_language_model(documents, classes=4)
    table = model.tables
    piece = next(text_pieces(pa.array([f"ba do {w}" for w in words])))
    keys, endings, begins = perplexity.text_tokens(piece)
    at = np.append(begins + 2, len(keys) - 1)
    weights = perplexity.ClassWeights(table["bias"], table["weights"], table["squares"])
    context = tuple(np.full(4, x[2], np.uint16) for x in perplexity.context_features(keys, begins))
    of_class = 10 ** weights.log_probability(context, np.arange(4))
    logs = dict(zip(table["keys"].tolist(), table["logs"]))
    inside = np.bincount(table["classes"][endings[at]], [10 ** logs[k] for k in keys[at].tolist()], 4) + 0.5
    assert abs(of_class.sum() - 1) < 1e-5 and np.allclose(inside, 10 ** table["class_logs"])


def test_context_makes_unseen_texts_likelier(spark):
    rng = random.Random(8)
    rows = [(i, " ".join(rng.choice(vocabulary) for _ in range(80)), "", "s") for vocabulary in ([prose(rng, 1, lang).strip(" .,\n") for _ in range(200)] for lang in ("xx", "yy")) for i in range(300)]
    documents = spark.createDataFrame(rows, SCHEMA)
    scored = perplexity.score_texts(documents.where("doc_id < 50"), perplexity.fit_language_model(documents.where("doc_id >= 50")))
    base, own, n = scored.agg(F.sum("base_score"), F.sum("score"), F.sum("n_tokens")).first()
    assert (own - base) / n > 0.5 * math.log10(2)  # knowing which of two word lists a text uses is worth log10(2) a word


def test_empty_tables(spark):
    nothing, some = spark.createDataFrame([], SCHEMA), spark.createDataFrame(corpus(3), SCHEMA)
    model = perplexity.fit_language_model(nothing)
    assert perplexity.score_texts(nothing, model).collect() == []
    assert {(r.n_known, r.train_tokens, abs(round(r.base_score, 6))) for r in perplexity.score_texts(some, model).collect()} == {(0, 0, 0.0)}
