"""Held-out accuracy of the fitted models, and their results on odd rows."""

import random

import pyarrow as pa
from corpus_pipeline import known_language
from pyspark.sql import functions as F
from tests.llm.corpora import SCHEMA, WORDS, corpus, prose
from tumorbank.llm import language, quality, sampling, toxicity


def test_language_of_unseen_texts(spark):
    rng = random.Random(5)
    seen = [(i, prose(rng, 30, lang), lang, "s") for i, lang in enumerate(["xx", "yy"] * 40)]
    model = language.fit_languages(spark.createDataFrame(seen, SCHEMA))
    rows = corpus(7)
    found = language.identify_languages(spark.createDataFrame(rows, SCHEMA).withColumn("score", F.lit("clash")), model).collect()
    assert len(found) == len(rows)
    for r in found:
        assert 0 <= r.score <= 1
        if not any(c.isalpha() for c in r.text or ""):
            assert r.lang_pred == "und"
        elif 0 <= (r.doc_id or 0) < 60 and len(r.text) > 100:
            assert r.lang_pred == r.lang


def test_long_texts_in_large_scripts_keep_their_language(spark):
    # Three made-up languages, each with 3,000 characters of its own frequencies from one script.
    rng = random.Random(11)
    scripts = {lang: rng.sample([chr(0x4E00 + i) for i in range(6000)], 3000) for lang in ("l1", "l2", "l3")}

    def text(lang: str, size: int) -> str:
        return "".join(rng.choices(scripts[lang], k=size))

    seen = [(i, text(lang, 1500), lang, "s") for i, lang in enumerate(list(scripts) * 40)]
    for size in (1500, 60_000):
        model = language.fit_languages(spark.createDataFrame([*seen, (999, text("l1", size), "l1", "s")], SCHEMA))
        names, scores = model.predict(pa.array([text(lang, n) for n in (1500, 60_000) for lang in scripts] + ["1 " * 9000 + text("l2", 400)]))
        assert names == [*scripts, *scripts, "l2"] and all(0 < x <= 1 for x in scores)


def test_no_labels_means_unknown_language(spark):
    documents = spark.createDataFrame(corpus(), SCHEMA).withColumn("lang", F.lit(None).cast("string"))
    found = language.identify_languages(documents, language.fit_languages(documents))
    assert {r.lang_pred for r in found.collect()} == {"und"}


def test_a_corpus_without_labels_keeps_its_documents(spark):
    rows = corpus()
    documents = spark.createDataFrame(rows, SCHEMA).withColumn("lang", F.lit(None).cast("string"))
    kept = known_language(spark, documents, "").collect()
    assert sorted(r.text for r in kept) == sorted(text for _, text, *_ in rows if any(c.isalpha() for c in text or ""))


def test_letters_are_told_from_number_signs():
    assert not any(language.has_letter(x) for x in (None, "", "12 ½ ² Ⅷ ①_%"))
    assert language.has_letter("½ é")


def test_toxicity_of_unseen_texts(spark):
    rng = random.Random(6)

    def text(toxic: bool) -> str:
        words = prose(rng, 60).split(" ")
        if toxic:  # invented insults
            words[rng.randrange(len(words))] = rng.choice(["zogwart", "Vlexhead"])
        return " ".join(words)

    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(600)]
    documents = spark.createDataFrame(rows + [(600, None, None), (601, "", 1), (None, "x", 0)], "doc_id long, text string, toxic int")
    labels = documents.where(F.col("doc_id") < 400).select("doc_id", "toxic")
    scored = toxicity.score_toxicity(documents, toxicity.fit_toxicity(documents.drop("toxic"), labels)).collect()
    unseen = [r for r in scored if r.doc_id is not None and 400 <= r.doc_id < 600]
    assert sum(r.predicted == r.toxic for r in unseen) >= 0.97 * len(unseen)
    assert len(scored) == 603 and all(0 <= r.score <= 1 for r in scored)


def test_length_neither_makes_nor_hides_toxicity(spark):
    rng = random.Random(13)

    def text(toxic: bool, lang: str, words: int = 60) -> str:
        own = prose(rng, words, lang).split(" ")
        for word in ("zogwart", "vlexhead", "quibdolt") * toxic:  # invented insults
            own.insert(rng.randrange(len(own)), word)
        return " ".join(own)

    rows = [(i, text(i % 4 == 0, "xx" if i % 3 else "yy"), int(i % 4 == 0)) for i in range(900)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(documents.drop("toxic"), documents.drop("text"))
    clean = [text(False, lang, 12_000) for lang in ("xx", "yy") for _ in range(5)]
    hidden = [f"{x[:50_000]} {text(True, 'xx')} {x[50_000:]}" for x in clean]
    assert (model.score(pa.array(clean)) < 0.5).all() and (model.score(pa.array(hidden)) >= 0.5).all()


def test_toxicity_without_labels_is_low(spark):
    documents = spark.createDataFrame(corpus(), SCHEMA)
    model = toxicity.fit_toxicity(documents, spark.createDataFrame([], "doc_id long, toxic int"))
    assert {r.predicted for r in toxicity.score_toxicity(documents, model).collect()} == {0}


def counts(text):
    text = text or ""
    words, seen, repeated_lines, covered = WORDS.findall(text), set(), 0, set()
    for line in text.split("\n"):
        if WORDS.search(line):
            repeated_lines += line in seen
            seen.add(line)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = {w for w in set(windows) if windows.count(w) > 1} if len(windows) < 5000 else set(windows[:1])
    for i, w in enumerate(windows):
        if w in often:
            covered.update(range(i, i + 8))
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), repeated_lines, len(covered)


def test_quality_counts_and_verdicts(spark):
    rng = random.Random(8)
    rows = [r for r in corpus(9) if r[0] != 131]
    rows += [(i, prose(rng, 100) + "\nSame line here.\nSame line here.\n Same line here.", "xx", "s") for i in range(200, 300)]
    rows += [(i, " ".join(w + "***" for w in prose(rng, 60).split()), "xx", "junk") for i in range(300, 330)]
    documents = spark.createDataFrame(rows, SCHEMA)
    labels = documents.where("doc_id between 200 and 320").select("doc_id", (F.col("source") != "junk").cast("int").alias("quality"))
    judged = quality.score_quality(documents, quality.fit_quality(documents, labels)).collect()
    texts = {r[0]: r[1] for r in rows}
    for r in judged:
        expected = counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (expected[0] < 20 or 100 * expected[4] > 30 * expected[0])
    verdicts = {r.doc_id: r.kept for r in judged}
    assert all(verdicts[i] for i in range(200, 300)) and not any(verdicts[i] for i in range(300, 330))


def test_quality_without_labels_keeps_to_the_base_rules(spark):
    documents = spark.createDataFrame(corpus(), SCHEMA)
    judged = quality.score_quality(documents, quality.fit_quality(documents, spark.createDataFrame([], "doc_id long, quality int"))).collect()
    assert all(r.kept != r.base_failed for r in judged)


def test_samples_hold_the_lowest_hashes_of_each_label(spark):
    rows = spark.range(30_000).select("id", F.when(F.col("id") % 10 == 0, "rare").when(F.col("id") < 29_990, "common").alias("label"))
    found = sampling.sample_rows(rows, "id", "label", 50).collect()
    for label in ("rare", "common"):
        lowest = rows.where(F.col("label") == label).orderBy(F.xxhash64("id")).limit(50).collect()
        assert sorted(r.id for r in found if r.label == label) == sorted(r.id for r in lowest)
    assert len(found) == 100
