"""Collocations against a plain count of all phrases."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tests.llm.corpora import SCHEMA, corpus
from tumorbank.llm import phrases


def plain(rows, least, longest, top):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, _ in rows:
        lang = "und" if lang is None else lang
        for part in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", part)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    out = []
    for lang, found in counts.items():
        often = {p: a for p, a in found.items() if a >= least}
        inside = {q for p, a in often.items() for n in range(2, len(p)) for i in range(len(p) - n + 1) if often[q := p[i : i + n]] == a}
        scored = []
        for p, a in often.items():
            if len(p) > 1 and p not in inside:
                score, k = min((1000 * a * totals[lang] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, totals[lang], -score) for i, (score, a, p, left, right) in enumerate(sorted(scored)[:top])]
    return sorted(out)


@pytest.mark.parametrize("least, longest, top", [(4, 5, 2000), (2, 3, 40), (3, 2, 7)])
def test_phrases_equal_a_plain_count(spark, monkeypatch, least, longest, top):
    monkeypatch.setattr(phrases, "SHARD_BYTES", 3000)
    rng = random.Random(3)
    few = ["to", "be", "Or", "not", "é", "\x01", "\x1cx", "be,", "is;that", "the\tquestion", "a\nb", "?"]
    rows = corpus(5) + [(500 + i, " ".join(rng.choices(few, k=rng.randint(0, 60))), rng.choice(["xx", None, "und"]), "s") for i in range(60)]
    documents = spark.createDataFrame(rows, SCHEMA).withColumn("word", F.lit(1)).withColumn("n", F.lit("own")).repartition(6)
    assert sorted(map(tuple, phrases.collocations(documents, least, longest, top).collect())) == plain(rows, least, longest, top)


def test_index_lists_every_phrase():
    rng = np.random.default_rng(4)
    ids = np.append(rng.integers(0, 4, 500), 0).astype(np.int32)
    found = {tuple(ids[at : at + n].tolist()): count for n, begins, counts in phrases.WordIndex(ids, 4).phrases() for at, count in zip(begins, counts.tolist())}
    every = Counter(tuple(ids[i : i + n].tolist()) for n in (2, 3, 4) for i in range(len(ids) - n + 1))
    assert found == {p: n for p, n in every.items() if 0 not in p}


def test_scores_stay_exact_beyond_64_bits(spark):
    billions = 3_000_000_000_001
    phrase = spark.createDataFrame([("xx", [1, 2], billions)], "lang string, words array<long>, a long")
    parts = spark.createDataFrame([([1], billions + 7), ([2], billions + 9)], "words array<long>, a long")
    totals = spark.createDataFrame([("xx", 10**17 + 3)], "lang string, n long")
    row = phrases.lowest_cuts(phrase, parts, totals).collect()[0]
    assert row.score == 1000 * billions * (10**17 + 3) // ((billions + 7) * (billions + 9))


def test_empty_corpus(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).collect() == []
