"""Generic keyed DataFrame operators used across the catalogue jobs: reshaping matrices and lists, patching and
filling from other tables, set operations between deliveries, and grouped value lists.

All are expressed with joins, unpivots, pivots and aggregations, so Spark plans each with partial aggregation and
a shuffle on the keys only; none collects a group into one place.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tumorbank.functions.values import is_filled, is_missing
from tumorbank.operators.rows import keep_first


def melt_matrix(df: DataFrame, ids: Sequence[str], value_name: str = "value", variable_name: str = "sample_id",
                drop_empty: bool = True, split_key: str | None = None) -> DataFrame:
    """A wide matrix (one column per sample) as long rows (ids, variable, value).

    With ``drop_empty`` null and blank cells drop. With ``split_key``, an id column holding ``ENSG…_SYMBOL`` keys
    is split into ``ensembl_gene_id`` and ``symbol``.
    """
    values = [c for c in df.columns if c not in ids]
    long = df.select(*ids, *[F.col(c).cast("string").alias(c) for c in values]).unpivot(
        list(ids), values, variable_name, value_name)
    if drop_empty:
        long = long.where(~is_missing(F.col(value_name)))
    if split_key:
        key = F.col(split_key)
        long = long.withColumn("ensembl_gene_id", F.substring_index(key, "_", 1)).withColumn(
            "symbol", F.when(key.contains("_"), F.expr(f"substr(`{split_key}`, instr(`{split_key}`, '_') + 1)")))
    return long


def pivot_matrix(df: DataFrame, row: Sequence[str], col: str, value: str, order: str | None = None) -> DataFrame:
    """Long rows as a matrix: one row per ``row`` key, one column per distinct ``col`` value (sorted), the first
    non-null value per cell (by ``order`` when given). Rows and columns with no value do not appear.

    The column values are read with one distinct aggregation; the pivot itself is a grouped aggregation with
    partial aggregation before the shuffle.
    """
    filled = df.where(F.col(value).isNotNull())
    cols = sorted(r[0] for r in filled.select(col).distinct().collect() if r[0] is not None)
    agg = F.min_by(value, order) if order else F.first(value, ignorenulls=True)
    return filled.groupBy(*row).pivot(col, cols).agg(agg)


def explode_list(df: DataFrame, col: str, delimiters: str = ",;", item: str = "item",
                 position: str | None = None) -> DataFrame:
    """One row per item of a delimited list cell, items trimmed, blank items dropped."""
    pattern = "[" + "".join("\\" + d if d in "\\^]-[" else d for d in delimiters) + "]"
    out = df.select("*", F.posexplode(F.split(F.coalesce(F.col(col), F.lit("")), pattern)).alias("_pos", "_item"))
    out = out.withColumn(item, F.trim("_item")).where(F.col(item) != "")
    if position:
        out = out.withColumnRenamed("_pos", position)
    return out.drop("_item", "_pos")


def unpivot_markers(df: DataFrame, ids: Sequence[str], markers: Mapping[str, str], missing: str = "Not provided",
                    name: str = "biomarker", status: str = "biomarker_status") -> DataFrame:
    """Marker status columns as rows: each column of ``markers`` (column → marker name, such as ER → ESR1)
    becomes one row per input row; a blank status becomes ``missing``."""
    rows = df.select(*ids, F.explode(F.array(*[
        F.struct(F.lit(m).alias("_name"), F.col(c).cast("string").alias("_status")) for c, m in markers.items()
    ])).alias("_m"))
    st = F.col("_m._status")
    return rows.select(*ids, F.col("_m._name").alias(name),
                       F.when(is_missing(st), F.lit(missing)).otherwise(F.trim(st)).alias(status))


def pivot_tags(annotations: DataFrame, doc: str = "doc_id", tag: str = "tag", text: str = "text",
               order: str = "start") -> DataFrame:
    """One row per document and one column per tag, holding the tag's mentions in text order."""
    tags = sorted(r[0] for r in annotations.select(tag).distinct().collect() if r[0] is not None)
    return annotations.groupBy(doc).pivot(tag, tags).agg(
        F.transform(F.array_sort(F.collect_list(F.struct(order, text))), lambda x: x[text]))


def patch_from(target: DataFrame, source: DataFrame, keys: Sequence[str], cols: Sequence[str],
               when: Column | None = None, order: Sequence[Column] | None = None) -> DataFrame:
    """Target rows with ``cols`` overwritten by the first matching source row (by ``order``); rows without a
    match, or where ``when`` (over the target's and the source's ``_src_`` columns) is false, keep theirs."""
    src = keep_first(source, list(keys), list(order)) if order else source.dropDuplicates(list(keys))
    src = src.select(*keys, *[F.col(c).alias(f"_src_{c}") for c in cols], F.lit(True).alias("_matched"))
    j = target.join(src, list(keys), "left")
    cond = F.col("_matched").isNotNull()
    if when is not None:
        cond = cond & when
    for c in cols:
        j = j.withColumn(c, F.when(cond, F.col(f"_src_{c}")).otherwise(F.col(c)))
    return j.drop("_matched", *[f"_src_{c}" for c in cols])


def fill_from(target: DataFrame, lookup: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Target rows with only the missing values of ``cols`` filled from the lookup (first lookup row per key)."""
    lk = lookup.select(*keys, *[F.col(c).alias(f"_lk_{c}") for c in cols]).dropDuplicates(list(keys))
    j = target.join(lk, list(keys), "left")
    for c in cols:
        j = j.withColumn(c, F.when(is_filled(F.col(c)), F.col(c)).otherwise(F.col(f"_lk_{c}")))
    return j.drop(*[f"_lk_{c}" for c in cols])


def new_keys(incoming: DataFrame, existing: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Incoming rows whose key the existing table does not hold."""
    return incoming.join(existing.select(*keys).distinct(), list(keys), "left_anti")


def upsert(old: DataFrame, new: DataFrame, keys: Sequence[str], prefer: str = "new") -> DataFrame:
    """One row per key from both tables: the new delivery's row wins (``prefer='new'``) or the existing one
    does (``prefer='old'``), as for sharing details that curators maintain."""
    win = 0 if prefer == "new" else 1
    both = new.withColumn("_side", F.lit(0)).unionByName(old.withColumn("_side", F.lit(1)),
                                                         allowMissingColumns=True)
    order = F.col("_side").asc() if win == 0 else F.col("_side").desc()
    return keep_first(both, list(keys), [order]).drop("_side")


def replace_groups(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """All rows of the update plus the old rows whose key the update does not mention."""
    return new.unionByName(old.join(new.select(*keys).distinct(), list(keys), "left_anti"),
                           allowMissingColumns=True)


def append_new_groups(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """All old rows plus every row of the update whose key is new."""
    return old.unionByName(new_keys(new, old, keys), allowMissingColumns=True)


def reconcile(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Outer join of two listings on ``keys`` with ``side``: ``both``, ``left_only`` or ``right_only``."""
    lk = left.select(*keys).distinct().withColumn("_l", F.lit(True))
    rk = right.select(*keys).distinct().withColumn("_r", F.lit(True))
    j = lk.join(rk, list(keys), "full")
    side = F.when(F.col("_l") & F.col("_r"), F.lit("both")).when(F.col("_l"), F.lit("left_only")).otherwise(
        F.lit("right_only"))
    return j.select(*keys, side.alias("side"))


def collect_values(df: DataFrame, keys: Sequence[str], cols: Sequence[str], mode: str = "set",
                   sep: str = ", ") -> DataFrame:
    """Per group, each column's values as a sorted distinct list (``set``), every value (``list``, in no
    guaranteed order) or a sorted distinct joined string (``joined``); missing values are left out."""
    aggs = []
    for c in cols:
        v = F.when(is_filled(F.col(c)), F.trim(F.col(c)))
        if mode == "list":
            aggs.append(F.collect_list(v).alias(c))
        elif mode == "joined":
            aggs.append(F.array_join(F.array_sort(F.collect_set(v)), sep).alias(c))
        else:
            aggs.append(F.array_sort(F.collect_set(v)).alias(c))
    return df.groupBy(*keys).agg(*aggs)


def sort_rows(df: DataFrame, keys: Sequence[str], casefold: bool = True) -> DataFrame:
    """Rows ordered by ``keys``, case-insensitively first when ``casefold``, then by exact value."""
    order = []
    for k in keys:
        if casefold:
            order.append(F.lower(F.col(k)).asc_nulls_last())
        order.append(F.col(k).asc_nulls_last())
    return df.orderBy(*order)


def drop_empty(df: DataFrame) -> DataFrame:
    """Rows that are entirely null or blank drop, then columns that are, from one counting pass."""
    cols = df.columns
    rows = df.where(F.greatest(*[F.when(is_filled(F.col(c).cast("string")), 1).otherwise(0) for c in cols],
                               F.lit(0)) == 1) if cols else df
    counts = rows.agg(*[F.count_if(is_filled(F.col(c).cast("string"))).alias(c) for c in cols]).first()
    keep = [c for c in cols if counts is not None and counts[c] > 0]
    return rows.select(*keep)


def check_rows(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Rows breaking any rule, with ``failed``: the names of the rules (conditions that must hold) they break."""
    failed = F.filter(F.array(*[F.when(~F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in
                                rules.items()]), lambda x: x.isNotNull())
    return df.withColumn("failed", failed).where(F.size("failed") > 0)
