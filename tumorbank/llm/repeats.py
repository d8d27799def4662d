"""Removing passages that repeat across documents, by super-k-mer partitioning.

A window is ``size`` consecutive words. Every window belongs to its minimiser, the lowest of the keys of the word runs
inside it; consecutive windows mostly share one, and such a stretch (a super-k-mer) is handled as a whole. Stretches
that are alike everywhere need no closer look: the first document that holds one owns all of its windows. Only where
different stretches share a minimiser do their windows travel, packed into one string per distinct stretch, to the
minimiser's bucket, where sorting finds the first document of each window. A minimiser with very many stretches would
make a large bucket; its windows go to buckets of their own instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tumorbank.llm.columns import set_aside
from tumorbank.llm.words import Piece, span_keys, text_pieces, window_starts
from tumorbank.operators.dims import bounded_broadcast
from tumorbank.sources.outputs import materialize
from tumorbank.sources.tables import read_table

WINDOW = 50
GRAM = 16
HOT_STRETCHES = 2_000
CHUNK_WINDOWS = 1 << 20


def _lowest(keys: np.ndarray, span: int) -> np.ndarray:
    """The lowest of the ``span`` keys from each position on."""
    reach = 1
    while 2 * reach <= span:
        keys = np.minimum(keys[:-reach], keys[reach:])
        reach *= 2
    return np.minimum(keys[: len(keys) - (span - reach)], keys[span - reach :]) if span > reach else keys


def stretches(piece: Piece, size: int) -> tuple[np.ndarray, ...]:
    """Text, first word, number of windows, minimiser and content key of each stretch of windows."""
    windows = window_starts(piece, size)
    if not len(windows):
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    keys = piece.word_keys()
    gram = min(GRAM, size)
    runs = np.arange(len(keys) - gram + 1)
    lowest = _lowest(span_keys(keys, runs, runs + gram), size - gram + 1)[windows]
    first = np.flatnonzero(np.concatenate(([True], (np.diff(windows) > 1) | (lowest[1:] != lowest[:-1]))))
    count = np.diff(np.append(first, len(windows)))
    start = windows[first]
    text = np.searchsorted(piece.first_word, start, "right") - 1
    content = span_keys(keys, start, start + count + size - 1)
    return text, start - piece.first_word[text], count, lowest[first].view(np.int64), content.view(np.int64)


def _table(columns: dict[str, np.ndarray | pa.Array]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()], list(columns))


def _ranges(counts: np.ndarray) -> np.ndarray:
    """0 to n-1 for each n of ``counts``, in one array."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def _packed(keys: np.ndarray, counts: np.ndarray) -> pa.Array:
    """The 8-byte keys as binary strings of ``counts`` keys each."""
    ends = np.concatenate(([0], np.cumsum(counts) * 8)).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(keys))]).cast(pa.binary())


def first_owners(bucket_rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort the windows of whole buckets and give, per part of a stretch, the first document that holds its windows.

    Rows come sorted by bucket, with the stretch (``minimiser``, ``content``), the ``shift`` of its packed ``windows``,
    and the ``first`` and ``last`` document that holds it. Parts owned by the last one itself are left out.
    """
    held: list[pa.RecordBatch] = []
    size = 0

    def settle(rows: pa.Table) -> pa.RecordBatch:
        counts = pa.compute.binary_length(rows["windows"]).to_numpy() // 8
        keys = np.frombuffer(b"".join(rows["windows"].to_pylist()), np.uint64)
        first = np.repeat(rows["first"].to_numpy(), counts)
        order = np.lexsort((first, keys))
        fresh = np.concatenate(([True], keys[order][1:] != keys[order][:-1]))
        owner = np.empty_like(first)
        owner[order] = first[order][fresh][np.cumsum(fresh) - 1]
        row, shift = np.repeat(np.arange(len(counts)), counts), _ranges(counts)
        start = np.flatnonzero(np.concatenate(([True], (row[1:] != row[:-1]) | (owner[1:] != owner[:-1]))))
        length, row, owner = np.diff(np.append(start, len(row))), row[start], owner[start]
        useful = owner < rows["last"].to_numpy()[row]
        row = row[useful]
        return _table({"minimiser": rows["minimiser"].to_numpy()[row], "content": rows["content"].to_numpy()[row],
                       "shift": rows["shift"].to_numpy()[row] + shift[start][useful], "length": length[useful], "first": owner[useful]})

    for batch in bucket_rows:
        buckets = batch.column(0).to_numpy()
        edge = int(np.searchsorted(buckets, buckets[-1])) if len(buckets) else 0
        if size >= CHUNK_WINDOWS and (edge or held and held[-1].column(0)[-1].as_py() != buckets[0]):
            done = pa.Table.from_batches([*held, batch.slice(0, edge)])
            yield settle(done)
            held, size, batch = [], 0, batch.slice(edge)
        if batch.num_rows:
            held.append(batch)
            size += batch.column(batch.schema.get_field_index("windows")).nbytes // 8
    if held:
        yield settle(pa.Table.from_batches(held))


def repeated_stretches(documents: DataFrame, size: int = WINDOW) -> DataFrame:
    """``doc_id``, ``_row``, first word and number of windows of what a smaller ``doc_id`` holds too.

    ``documents`` has ``doc_id``, ``text`` and ``_row``, which tells apart texts that share an id.
    """
    spark = documents.sparkSession

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for piece in text_pieces(batch.column(2)):
                text, start, count, minimiser, content = stretches(piece, size)
                text = text + piece.first_row
                yield _table({"doc_id": ids[text], "_row": rows[text], "start": start, "length": count, "minimiser": minimiser, "content": content})

    documents = documents.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).select("doc_id", "_row", "text")
    found = documents.mapInArrow(cut, "doc_id long, _row long, start long, length long, minimiser long, content long")
    found = materialize(spark, found, "stretches")
    at = F.min(F.struct("doc_id", "_row", "start"))
    distinct = found.groupBy("minimiser", "content").agg(at.alias("at"), F.max("doc_id").alias("last"), F.first("length").alias("length"))
    several = distinct.groupBy("minimiser").agg(F.count(F.lit(1)).alias("stretches")).where(F.col("stretches") > 1)
    distinct = distinct.join(several, "minimiser", "left").where((F.col("last") > F.col("at.doc_id")) | F.col("stretches").isNotNull())
    distinct = materialize(spark, distinct.select("minimiser", "content", "at.*", "last", "length", "stretches"), "distinct-stretches")
    alike = distinct.where(F.col("stretches").isNull()).select("minimiser", "content", F.lit(0).cast("long").alias("shift"), "length", F.col("doc_id").alias("first"))

    wanted = F.collect_list(F.struct("start", "length", "minimiser", "content", "last", (F.col("stretches") > HOT_STRETCHES).alias("hot")))
    mixed = distinct.where(F.col("stretches").isNotNull()).groupBy("doc_id", "_row").agg(wanted.alias("wanted"))
    holders = bounded_broadcast(mixed.select("doc_id").distinct())
    texts = documents.join(holders, "doc_id", "left_semi").join(mixed, ["doc_id", "_row"]).select("doc_id", "text", "wanted")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_pieces(batch.column(1)):
                own = batch.slice(piece.first_row, piece.n_texts)
                lists = own.column(2)
                parts = {name: lists.flatten().field(i).to_numpy(zero_copy_only=False) for i, name in enumerate(("start", "length", "minimiser", "content", "last", "hot"))}
                text = np.repeat(np.arange(piece.n_texts), pa.compute.list_value_length(lists).to_numpy())
                order = np.argsort(piece.first_word[text] + parts["start"], kind="stable")
                text, parts = text[order], {k: v[order] for k, v in parts.items()}
                counts = parts["length"]
                windows = np.repeat(piece.first_word[text] + parts["start"], counts) + _ranges(counts)
                keys = span_keys(piece.word_keys(), windows, windows + size)
                # A stretch of a hot minimiser is cut into single windows, each in a bucket of its own.
                units = np.where(parts["hot"], 1, counts)
                row = np.repeat(np.arange(len(counts)), counts // units)
                shift = _ranges(counts // units) * units[row]
                bucket = np.where(parts["hot"][row], keys.view(np.int64)[(np.cumsum(counts) - counts)[row] + shift], parts["minimiser"][row]) if len(row) else row
                yield _table({"bucket": bucket, "minimiser": parts["minimiser"][row], "content": parts["content"][row], "shift": shift,
                              "first": own.column(0).to_numpy()[text[row]], "last": parts["last"][row], "windows": _packed(keys, units[row])})

    schema = "bucket long, minimiser long, content long, shift long, first long, last long, windows binary"
    buckets = texts.mapInArrow(pack, schema).repartition("bucket").sortWithinPartitions("bucket")
    owned = buckets.mapInArrow(first_owners, "minimiser long, content long, shift long, length long, first long").unionByName(alike)
    owned = owned.withColumnRenamed("length", "owned")
    return found.drop("length").join(owned, ["minimiser", "content"]).where(F.col("first") < F.col("doc_id")).select(
        "doc_id", "_row", (F.col("start") + F.col("shift")).alias("start"), F.col("owned").alias("length"))


def remove_repeats(documents: DataFrame, size: int = WINDOW) -> DataFrame:
    """``documents`` without the words of any window of ``size`` words that a document with a smaller id holds too.

    All columns stay, but ``n_words`` and ``n_removed`` are added or replaced. Windows are judged on the given texts. A
    removed word goes with the white space after it, the rest of a text is unchanged. Null texts stay null and have no
    words. Rows without an id are neither changed nor compared; rows that share an id don't count as repeats of each
    other.
    """
    documents, own = set_aside(documents.drop("n_words", "n_removed"), ("doc_id", "text"))
    names = documents.columns
    rows = documents.select(*names, F.xxhash64("text").alias("_row"))
    spans = repeated_stretches(rows.select(F.col("doc_id").cast("long"), "text", "_row"), size)
    spans = spans.groupBy("doc_id", "_row").agg(F.collect_list(F.struct("start", "length")).alias("_spans"))
    spans = materialize(documents.sparkSession, spans.withColumnRenamed("doc_id", "_id"), "repeats")
    holders = bounded_broadcast(spans.select("_id").distinct())
    same = F.col("doc_id") == F.col("_id")
    touched = rows.join(holders, same, "left_semi").join(spans.withColumnRenamed("_row", "_r"), same & (F.col("_row") == F.col("_r")), "left")
    untouched = rows.join(holders, same, "left_anti").withColumn("_spans", F.lit(None).cast(spans.schema["_spans"].dataType))
    rows = touched.select(*names, "_spans").unionByName(untouched.select(*names, "_spans"))
    at = names.index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = batch.column(at), batch.column(len(names))
            n_words, n_removed, cleaned = [], [], {}
            for piece in text_pieces(texts):
                own = spans.slice(piece.first_row, piece.n_texts)
                text = np.repeat(np.arange(piece.n_texts), pa.compute.fill_null(pa.compute.list_value_length(own), 0).to_numpy())
                start = piece.first_word[text] + own.flatten().field(0).to_numpy()
                edge = np.zeros(len(piece.starts) + 1, np.int64)
                np.add.at(edge, start, 1)
                np.add.at(edge, start + own.flatten().field(1).to_numpy() + size - 1, -1)
                gone = np.cumsum(edge[:-1]) > 0
                n_words.append(piece.n_words)
                n_removed.append(np.diff(np.concatenate(([0], np.cumsum(gone)))[piece.first_word]))
                until = np.append(piece.starts[1:], len(piece.data))
                last = piece.first_word[1:][piece.n_words > 0] - 1
                until[last] = piece.offsets[1:][piece.n_words > 0]
                for i in np.flatnonzero(n_removed[-1]):
                    words = np.arange(piece.first_word[i], piece.first_word[i + 1])
                    words = words[gone[words]]
                    keep = np.zeros(piece.offsets[i + 1] - piece.offsets[i] + 1, np.int8)
                    keep[piece.starts[words] - piece.offsets[i]] += 1
                    keep[until[words] - piece.offsets[i]] -= 1
                    cleaned[piece.first_row + int(i)] = piece.data[piece.offsets[i] : piece.offsets[i + 1]][np.cumsum(keep[:-1]) == 0].tobytes().decode()
            if cleaned:
                changed = np.zeros(len(texts), bool)
                changed[list(cleaned)] = True
                texts = pa.compute.replace_with_mask(texts, pa.array(changed), pa.array(list(cleaned.values()), texts.type))
            columns = [texts if i == at else c for i, c in enumerate(batch.columns[:-1])]
            counts = [pa.array(np.concatenate(x) if x else [], pa.int64()) for x in (n_words, n_removed)]
            yield pa.RecordBatch.from_arrays([*columns, *counts], [*names, "n_words", "n_removed"])

    schema = StructType([*documents.select(*names).schema, StructField("n_words", LongType()), StructField("n_removed", LongType())])
    return rows.mapInArrow(clean, schema).select(*own.values(), "n_words", "n_removed")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once passages that an earlier one holds are gone."""
    cleaned = remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    kept = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))
