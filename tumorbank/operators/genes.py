"""Gene operators: symbol resolution through approved, previous and alias names, and padded interval overlap.

The gene table is a dimension: it grows with the genome annotation, not with the fact tables. Lookup indexes
built from it are broadcast after a row-count check (:func:`bounded_broadcast`), so the fact tables are never
shuffled for a gene lookup; each executor joins its own fact partitions against the index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tumorbank.functions.loci import strip_chr
from tumorbank.operators.dims import bounded_broadcast

# Resolution levels in priority order.
LEVELS = ("approved", "previous", "alias")
GENE_FIELDS = ["ncbi_gene_id", "approved_symbol", "refseq_ids", "chromosome", "strand", "start_position",
               "end_position", "ensembl_gene_id"]


def symbol_key(c: str | Column) -> Column:
    """Lookup form of a gene name: trimmed and upper-cased."""
    return F.upper(F.trim(F.col(c) if isinstance(c, str) else c))


def symbol_index(genes: DataFrame) -> DataFrame:
    """One row per lookup key with the gene it resolves to and the level it resolved at.

    Every gene contributes its approved symbol, each comma-separated previous symbol and each alias. Per key the
    lowest level wins, then the smallest NCBI gene id.
    """
    fields = [F.col(c) for c in GENE_FIELDS]
    names = F.array(
        F.struct(F.lit(1).alias("rank"), F.array(F.col("approved_symbol")).alias("names")),
        F.struct(F.lit(2).alias("rank"), F.split(F.coalesce(F.col("previous_symbols"), F.lit("")), ",").alias("names")),
        F.struct(F.lit(3).alias("rank"), F.split(F.coalesce(F.col("alias_symbols"), F.lit("")), ",").alias("names")),
    )
    per_level = genes.select(*fields, F.explode(names).alias("lv"))
    per_name = per_level.select(*GENE_FIELDS, "lv.rank", F.explode("lv.names").alias("name"))
    keyed = per_name.select(*GENE_FIELDS, "rank", symbol_key(F.col("name")).alias("key")).where(
        F.col("key") != "")
    best = keyed.groupBy("key").agg(
        F.min_by(F.struct("rank", *GENE_FIELDS), F.struct("rank", "ncbi_gene_id")).alias("g"))
    level = F.element_at(F.array(*[F.lit(x) for x in LEVELS]), F.col("g.rank"))
    return best.select("key", level.alias("level"), *[F.col(f"g.{c}").alias(c) for c in GENE_FIELDS])


def resolve_symbols(df: DataFrame, symbol: str, genes: DataFrame, retry_version_suffix: bool = False,
                    prefix: str = "") -> DataFrame:
    """Adds the resolved gene's fields (prefixed) and ``level`` ('none' when unresolved) for ``df[symbol]``.

    With ``retry_version_suffix``, a symbol that does not resolve and ends in ``.`` plus digits is retried without
    that suffix.
    """
    index = bounded_broadcast(symbol_index(genes))
    out_cols = [F.col(f"_g.{c}").alias(prefix + c) for c in GENE_FIELDS]
    key = symbol_key(F.col(symbol))
    df = df.withColumn("_k1", key)
    first = index.select(F.col("key").alias("_k1"), F.struct("level", *GENE_FIELDS).alias("_r1"))
    df = df.join(first, "_k1", "left")
    if retry_version_suffix:
        df = df.withColumn("_k2", F.regexp_replace(F.col("_k1"), r"\.\d+$", ""))
        second = index.select(F.col("key").alias("_k2"), F.struct("level", *GENE_FIELDS).alias("_r2"))
        df = df.join(second, "_k2", "left")
        g = F.coalesce(F.col("_r1"), F.when(F.col("_k2") != F.col("_k1"), F.col("_r2")))
        df = df.withColumn("_g", g).drop("_k2", "_r2")
    else:
        df = df.withColumn("_g", F.col("_r1"))
    df = df.select("*", *out_cols, F.coalesce(F.col("_g.level"), F.lit("none")).alias(prefix + "level"))
    return df.drop("_k1", "_r1", "_g")


# Bin width for the interval join: genes are cut into bins of this many bases so the overlap test becomes an
# equi-join on (chromosome, bin) followed by an exact range filter.
OVERLAP_BIN = 1_000_000


def overlapping_genes(points: DataFrame, genes: DataFrame, chrom: str, pos: str, pad: int = 100) -> DataFrame:
    """The points with ``genes``: every gene whose [start, end] meets [pos − pad, pos + pad], by start and then by id.

    Each gene is listed once per bin its padded span touches, and each point meets the list of its one bin. A point stays one
    row however many genes it has, so nothing needs to be put together again. Genes without both coordinates never match.
    """
    spans = genes.where(F.col("start_position").isNotNull() & F.col("end_position").isNotNull()).select(
        strip_chr(F.col("chromosome")).alias("_chrom"),
        F.explode(F.sequence(F.floor((F.col("start_position") - pad) / OVERLAP_BIN),
                             F.floor((F.col("end_position") + pad) / OVERLAP_BIN))).alias("_bin"),
        F.struct("start_position", "ncbi_gene_id", "approved_symbol", "end_position").alias("_gene"))
    lists = spans.groupBy("_chrom", "_bin").agg(F.array_sort(F.collect_list("_gene")).alias("_genes"))
    placed = points.withColumns({"_chrom": strip_chr(F.col(chrom)), "_bin": F.floor(F.col(pos) / OVERLAP_BIN)})
    near = placed.join(bounded_broadcast(lists, rows=spans), ["_chrom", "_bin"], "left")
    meets = F.filter("_genes", lambda g: (g["start_position"] <= F.col(pos) + pad) & (g["end_position"] >= F.col(pos) - pad))
    return near.select(*points.columns, F.coalesce(meets, F.array()).alias("genes"))
