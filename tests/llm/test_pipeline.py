"""What each stage of the corpus pipeline keeps and changes, on documents with columns named like its own."""

import random
import re

import corpus_pipeline
import pytest
from pyspark.sql import functions as F
from tests.llm.corpora import SCHEMA, WORDS, corpus, edited, prose
from tumorbank.llm import mixing

OWN = ("score", "lang_pred", "n_words", "n_removed", "copies", "copy", "_id", "_gone", "_row", "_spans", "component_id", "size")
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Documents with copies, near copies, a shared passage and a benchmark item; the folder of the benchmark; the texts by id."""
    rng = random.Random(21)
    item, passage = prose(rng, 40), " ".join(prose(rng, 1).strip(" .,\n") for _ in range(70))
    texts = {i: prose(rng, 150) for i in range(20)}
    texts |= {20: texts[3], 21: edited(rng, texts[4], 0.01), 22: f"{prose(rng, 60)} {passage} {prose(rng, 50)}", 23: f"{prose(rng, 60)} {passage} {prose(rng, 50)}",
              24: f"{prose(rng, 90)} {item} {prose(rng, 90)}", 25: None, 26: "", 27: "12 %", 28: passage}
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    rows = spark.createDataFrame([(i, t, None if i == 7 else "xx", f"s{i % 3}", len(t or "")) for i, t in texts.items()], SCHEMA + ", n_chars long")
    rows = rows.select("*", *[F.concat(F.lit(name), "doc_id").alias(name) for name in OWN])
    rows.write.parquet(f"{folder}/documents.parquet")
    return spark.read.parquet(f"{folder}/documents.parquet"), folder, texts, passage


def kept(spark, tables, stage):
    """Texts by id that a stage returns, after a look at all other columns."""
    documents, folder, *_ = tables
    result = STAGES[stage](spark, documents, folder)
    assert result.columns == documents.columns
    rows = result.collect()
    for r in rows:
        assert all(r[name] == f"{name}{r.doc_id}" for name in OWN) and r.source == f"s{r.doc_id % 3}" and r.n_chars == len(r.text or "")
    return {r.doc_id: r.text for r in rows}, rows


def test_language_drops_what_has_no_letters(spark, tables):
    assert kept(spark, tables, "language identification")[0] == {i: t for i, t in tables[2].items() if re.search(r"[^\W\d_]", t or "")}


def test_one_of_each_group_of_copies_stays(spark, tables):
    assert kept(spark, tables, "near-duplicate documents")[0] == {i: t for i, t in tables[2].items() if i not in (20, 21)}


def test_repeated_passages_are_cut(spark, tables):
    texts, passage = tables[2], tables[3]
    found = kept(spark, tables, "repeated passages")[0]
    assert found[22] == texts[22] and passage not in found[23] and 28 not in found and 20 not in found
    assert WORDS.findall(found[23]) == WORDS.findall(texts[23].replace(passage, ""))
    assert {i: t for i, t in found.items() if i not in (21, 23)} == {i: t for i, t in texts.items() if i not in (20, 21, 23, 28)}


def test_documents_with_test_items_go(spark, tables):
    assert kept(spark, tables, "benchmark decontamination")[0] == {i: t for i, t in tables[2].items() if i != 24}


def test_the_mix_repeats_documents(spark, tables):
    rows = kept(spark, tables, "source mix")[1]
    drawn = {r.doc_id: r.copies for r in mixing.mix_sources(tables[0]).collect() if r.copies}
    assert {i: sum(r.doc_id == i for r in rows) for i in drawn} == drawn and len(rows) == sum(drawn.values())


def test_stages_take_odd_and_empty_tables(spark, tables):
    odd = spark.createDataFrame(corpus(5) + corpus(5)[:9], SCHEMA)
    for name, stage in corpus_pipeline.STAGES:
        assert set(odd.columns) <= set(stage(spark, odd, tables[1]).columns), name
        assert 0 < stage(spark, odd, tables[1]).count()
        assert stage(spark, odd.limit(0), tables[1]).count() == 0


def test_only_the_result_stays_in_the_shared_folder(spark, tables):
    import os

    from tumorbank.session import checkpoint_root

    folder = checkpoint_root(spark).removeprefix("file:")
    before = set(os.listdir(folder))
    assert corpus_pipeline.run(spark, tables[1]).count() > 10
    assert len(set(os.listdir(folder)) - before) == 1
