"""A training corpus from raw documents: filter, de-duplicate, decontaminate and mix.

``STAGES`` names the steps in order. Each takes the session, the documents its predecessor kept and the folder of the
input tables, and returns documents with the same columns, whatever their names; the last adds the number of each copy in the mix.

Rows with a null ``doc_id`` pass the stages that compare ids. Rows that share a ``doc_id`` go together where one of them goes. An empty
table gives an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tumorbank.llm.columns import set_aside
from tumorbank.llm.decontamination import find_test_items
from tumorbank.llm.jaccard import similar_documents
from tumorbank.llm.language import UNKNOWN, fit_languages, identify_languages, texts_with_letters
from tumorbank.llm.mixing import mixed_documents
from tumorbank.llm.repeats import remove_repeats
from tumorbank.operators.dims import bounded_broadcast
from tumorbank.session import scratch_path
from tumorbank.sources.outputs import materialize, temporary_tables, write_parquet
from tumorbank.sources.tables import read_table


TEXTS_PER_BATCH = 2_000


def bound_batches(spark: SparkSession) -> None:
    """Let no more than ``TEXTS_PER_BATCH`` texts travel to Python at once, so that long ones fit in small executors.

    Sets the session's Arrow batch size, unless it is lower already.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= TEXTS_PER_BATCH:
        spark.conf.set(setting, TEXTS_PER_BATCH)


def without(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """``documents`` but for the rows whose ``doc_id`` is among ``ids``. Rows without an id stay."""
    rows, own = set_aside(documents, ("doc_id",))
    gone = bounded_broadcast(ids.select(F.col("doc_id").alias("_gone")).distinct())
    return rows.join(gone, F.col("doc_id") == F.col("_gone"), "left_anti").select(*own.values())


def known_language(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language can't be told: those without text or without a letter.

    Where no document has a ``lang`` to learn from, all others stay too.
    """
    bound_batches(spark)
    model = fit_languages(documents)
    if not model.languages:
        return texts_with_letters(documents)
    rows, own = set_aside(documents, ("text",))
    return identify_languages(rows, model).where(F.col("lang_pred") != UNKNOWN).select(*own.values())


def first_of_similar(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Of documents connected by near-duplicate links, keep the one with the smallest id.

    Documents without words are linked with nothing and stay.
    """
    bound_batches(spark)
    later = similar_documents(documents).where(F.col("component_id") < F.col("doc_id"))
    return without(documents, materialize(spark, later.select("doc_id"), "near-duplicates"))


def without_repeated_passages(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; documents of which nothing is left go. ``n_chars`` follows a text that is cut."""
    bound_batches(spark)
    rows, own = set_aside(documents, ("doc_id", "text"))
    if "n_chars" in own:
        own["n_chars"] = F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(own["n_chars"]).alias("n_chars")
    return remove_repeats(rows).where((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words"))).select(*own.values())


def without_test_items(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    bound_batches(spark)
    found = find_test_items(documents, read_table(spark, data_dir, "benchmark"))
    return without(documents, materialize(spark, found.select("doc_id"), "contaminated"))


def mixed_sources(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Draw the final mix: documents repeated or left out so that sources meet their target weights. Null sources form one."""
    return mixed_documents(documents)


STAGES = [
    ("language identification", known_language),
    ("near-duplicate documents", first_of_similar),
    ("repeated passages", without_repeated_passages),
    ("benchmark decontamination", without_test_items),
    ("source mix", mixed_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table.

    Each stage's result is written to the shared folder and read again. Only the last one stays there.
    """
    documents, path = read_table(spark, data_dir, "documents"), scratch_path(spark, "corpus")
    with temporary_tables(spark):
        for name, stage in STAGES[:-1]:
            documents = materialize(spark, stage(spark, documents, data_dir), name.replace(" ", "-"))
        write_parquet(STAGES[-1][1](spark, documents, data_dir), path)
    return spark.read.parquet(path)
