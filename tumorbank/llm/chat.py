"""Formatting chats from reply trees.

Messages reply to messages, so a conversation is a tree with a path from its root to every leaf. Paths are found by
self-joins that double their reach each time, ranked by the score of their messages, and each chosen one is written as
one training text. Marks set turns apart; texts that hold such marks are escaped and come back unchanged. Offsets tell
which stretches, the assistant's words, count in the loss.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tumorbank.sources.outputs import materialize

TRAINED_ROLE = "assistant"
MARKS = {"system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")}
# A turn of any other role, named between these marks, is closed like an assistant's.
ROLE_MARKS = ("[ROLE]", "[/ROLE]")

_CONTROLS = "|".join(re.escape(m) for m in sorted({m for pair in (*MARKS.values(), ROLE_MARKS) for m in pair}, key=len, reverse=True))
_CONTROL = re.compile(rf"(\\*)({_CONTROLS})")
_ESCAPED = re.compile(rf"\\(\\*)({_CONTROLS})")
_TURN = re.compile(r"(<<SYS>>|\[INST\]|<s>|\[ROLE\] (?P<role>.*?) \[/ROLE\]) (?P<text>.*?) (?:<</SYS>>|\[/INST\]|</s>)", re.S)
_ROLES = {opening: role for role, (opening, _) in MARKS.items()}


def escape(text: str) -> str:
    """Put a backslash before every mark, and before the backslashes that already precede it."""
    return _CONTROL.sub(r"\\\1\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The text of a conversation, and the start and end of each stretch that counts in the loss."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        opening, closing = MARKS.get(role, (f"{ROLE_MARKS[0]} {escape(role)} {ROLE_MARKS[1]}", "</s>"))
        body = escape(text)
        if role == TRAINED_ROLE:
            spans.append((at + len(opening) + 1, at + len(opening) + 1 + len(body)))
        parts.append(f"{opening} {body} {closing}")
        at += len(parts[-1])
    return "".join(parts), spans


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts, as they were before :func:`format_turns`."""
    return [(_ROLES.get(t[1]) or unescape(t["role"]), unescape(t["text"])) for t in _TURN.finditer(formatted)]


def reply_paths(messages: DataFrame, best: int = 1) -> DataFrame:
    """The ``best`` root-to-leaf paths of each conversation, as ``conv_id``, ``branch`` (from 1), ``position`` and ``message_id``.

    ``messages`` has ``conv_id``, ``message_id`` (unique in a conversation), ``parent_id`` and ``score``. Branches rank
    by the sum of their scores, then length, then the leaf's id. A message whose parent is missing begins a tree;
    messages that reply in a circle reach no root and are left out, as are rows without a conversation or id. A null
    score counts 0.
    """
    spark = messages.sparkSession
    nodes = messages.where(F.col("conv_id").isNotNull() & F.col("message_id").isNotNull()).dropDuplicates(["conv_id", "message_id"])
    known = nodes.select("conv_id", F.col("message_id").alias("parent_id"), F.lit(True).alias("_known"))
    reach = materialize(spark, nodes.join(known, ["conv_id", "parent_id"], "left").select(
        "conv_id", "message_id", F.when(F.col("_known"), F.col("parent_id")).alias("up"),
        F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("total"), F.lit(1).alias("depth")), "replies")
    longest = reach.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0

    steps = []
    for _ in range(int(longest).bit_length()):
        steps.append(reach.where(F.col("up").isNotNull()).select("conv_id", "message_id", "up"))
        above = reach.select("conv_id", F.col("message_id").alias("up"), F.col("up").alias("_up"), F.col("total").alias("_total"), F.col("depth").alias("_depth"))
        reach = materialize(spark, reach.join(above, ["conv_id", "up"], "left").select(
            "conv_id", "message_id", F.col("_up").alias("up"), (F.col("total") + F.coalesce("_total", F.lit(0.0))).alias("total"),
            (F.col("depth") + F.coalesce("_depth", F.lit(0))).alias("depth")), "replies")

    parents = nodes.select("conv_id", F.col("parent_id").alias("message_id")).where(F.col("message_id").isNotNull())
    leaves = reach.where(F.col("up").isNull()).join(parents, ["conv_id", "message_id"], "left_anti")
    rank = Window.partitionBy("conv_id").orderBy(F.desc("total"), F.desc("depth"), "message_id")
    paths = leaves.withColumn("branch", F.row_number().over(rank)).where(F.col("branch") <= best)
    paths = paths.select("conv_id", "branch", F.col("depth").alias("position"), "message_id")
    for distance, step in sorted(((1 << i, s) for i, s in enumerate(steps)), key=lambda x: -x[0]):
        further = paths.join(step, ["conv_id", "message_id"]).select(
            "conv_id", "branch", (F.col("position") - distance).alias("position"), F.col("up").alias("message_id"))
        paths = materialize(spark, paths.unionByName(further), "reply-paths")
    return paths


def format_conversations(messages: DataFrame, best: int = 1) -> DataFrame:
    """One row per chosen path of :func:`reply_paths`: ``conv_id``, ``branch``, ``formatted`` and ``loss_spans``.

    ``messages`` has ``role`` and ``text`` besides; null ones count as empty.
    """
    turns = reply_paths(messages, best).join(messages.dropDuplicates(["conv_id", "message_id"]).select("conv_id", "message_id", "role", "text"), ["conv_id", "message_id"])
    turn = F.struct("position", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = turns.groupBy("conv_id", "branch").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [format_turns([(t["role"], t["text"]) for t in turns]) for turns in batch.column(2).to_pylist()]
            spans = pa.array([[{"start": a, "end": b} for a, b in spans] for _, spans in done], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array([text for text, _ in done], pa.string()), spans], ["conv_id", "branch", "formatted", "loss_spans"])

    return grouped.mapInArrow(write, "conv_id long, branch int, formatted string, loss_spans array<struct<start: long, end: long>>")


def linear_messages(turns: DataFrame) -> DataFrame:
    """Messages of conversations without branches: each row of ``conv_id``, ``turn``, ``role`` and ``text`` replies to the one before.

    Rows go by turn, those without one last; rows of the same turn by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    rows = turns.select("conv_id", "role", "text", F.row_number().over(order).alias("message_id"))
    return rows.withColumn("parent_id", F.when(F.col("message_id") > 1, F.col("message_id") - 1)).withColumn("score", F.lit(0.0))


def read_back(formatted: DataFrame) -> DataFrame:
    """Per formatted conversation, what its text holds: turns and loss text with their SHA-256 digests, and lengths."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                turns = parse_turns(text)
                loss = "".join(unescape(text[s["start"] : s["end"]]) for s in spans)
                rows.append((len(turns), hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(), len(loss),
                             hashlib.sha256(loss.encode()).hexdigest(), len(text)))
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            columns = zip(*rows) if rows else [()] * len(kinds)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                                             ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted.select("conv_id", "formatted", "loss_spans").mapInArrow(digest, schema)


def formatted_digests(turns: DataFrame) -> DataFrame:
    """Format conversations given as rows by turn, and report what can be read back from each."""
    return read_back(format_conversations(linear_messages(turns)))
