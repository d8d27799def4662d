"""Weights, draws and ranks against a plain computation."""

import hashlib
import math
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F
from tests.llm.corpora import SCHEMA, corpus, prose
from tumorbank.llm import resampling

FEATURE_WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def features(text, longest, buckets):
    words = FEATURE_WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % buckets for run in runs]


def plain(rows, target, percent, longest, buckets, seed=2024):
    held, aimed = [features(r[1], longest, buckets) for r in rows], [b for t in target for b in features(t, longest, buckets)[1]]
    own = [b for _, found in held for b in found]
    gain = [math.floor(1000 * math.log((aimed.count(b) + 1) * (len(own) + buckets) / ((own.count(b) + 1) * (len(aimed) + buckets)))) for b in range(buckets)]
    out = []
    for (doc_id, *_), (n_words, found) in zip(rows, held):
        h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        out.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), n_words])
    able = sorted((r for r in out if r[4] >= 20), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    for place, r in enumerate(able[: len(able) * percent // 100]):
        r[4] = place + 1
        r.append(True)
    return sorted(((*r[:4], r[4] if len(r) > 5 else None) for r in out), key=repr)


@pytest.mark.parametrize("longest, percent, last_keys", [(1, 10, 5_000), (1, 60, 0), (3, 35, 7)])
def test_draws_equal_a_full_sort(spark, monkeypatch, longest, percent, last_keys):
    monkeypatch.setattr(resampling, "LAST_KEYS", last_keys)
    rng = random.Random(2)
    rows = corpus(4)
    rows += [rows[3]] * 2 + [(None, rows[5][1], "xx", "s")]
    target = [prose(rng, 40, "yy") for _ in range(5)] + [None, "", "ÜBER 12"]
    documents = spark.createDataFrame(rows, SCHEMA).withColumn("score", F.lit("own")).withColumn("rank", F.lit(0)).repartition(5)
    found = resampling.resample(documents, spark.createDataFrame([(t,) for t in target], "text string"), percent, longest=longest, buckets=50)
    assert sorted(map(tuple, found.collect()), key=repr) == plain(rows, target, percent, longest, 50)


def test_drawn_documents_keep_their_columns(spark):
    documents = spark.createDataFrame(corpus(4), SCHEMA).withColumn("drawn", F.lit(1)).withColumn("rank", F.lit("own"))
    target = documents.where("lang = 'yy'").select("text")
    drawn = resampling.drawn_documents(documents, target, percent=30)
    ranked = resampling.resample(documents, target, percent=30).where("rank is not null")
    assert drawn.columns == documents.columns and {r["rank"] for r in drawn.collect()} == {"own"}
    assert sorted(r.doc_id for r in drawn.collect()) == sorted(r.doc_id for r in ranked.collect())


def test_empty_tables(spark):
    nothing, some = spark.createDataFrame([], SCHEMA), spark.createDataFrame(corpus(4), SCHEMA)
    assert resampling.resample(nothing, some).collect() == []
    able = sum(features(r[1], 1, 1)[0] >= 20 for r in corpus(4))
    assert sum(r["rank"] is not None for r in resampling.resample(some, nothing).collect()) == able // 10
