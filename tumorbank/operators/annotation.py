"""Gene annotation operators beyond symbol resolution: gene ids through unique synonyms, coordinates from
cytobands, gene location tables, re-annotation merges, matrices to fact rows, and failed variants from logs.

The gene, synonym and cytoband tables are dimensions (tens of thousands of rows); they are broadcast behind a
row-count check, so the fact rows are never shuffled for a lookup.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tumorbank.functions.loci import strip_chr
from tumorbank.operators.dims import bounded_broadcast
from tumorbank.operators.frames import melt_matrix
from tumorbank.operators.rows import keep_first


def unique_synonyms(genes: DataFrame) -> DataFrame:
    """(key, ncbi_gene_id): upper-cased synonyms (``|``- or ``,``-separated) that name exactly one gene."""
    syn = genes.select("ncbi_gene_id", F.explode(F.split(F.coalesce(F.col("synonyms"), F.lit("")), r"[|,]")).alias(
        "s")).select("ncbi_gene_id", F.upper(F.trim("s")).alias("key")).where(F.col("key") != "").distinct()
    return syn.groupBy("key").agg(F.count(F.lit(1)).alias("_n"), F.min("ncbi_gene_id").alias("ncbi_gene_id")).where(
        F.col("_n") == 1).drop("_n")


def lift_by_entrez(df: DataFrame, genes: DataFrame, symbol: str = "symbol", gene_id: str = "ncbi_gene_id") -> DataFrame:
    """Fill a missing gene id by the symbol (case ignored; the smallest id when several genes share it), else by
    a synonym naming one gene only, then take the gene's coordinates (chromosome, strand, start, end) by id;
    ``lifted_by`` tells how the id was found.

    ``genes`` holds (ncbi_gene_id, symbol, synonyms, chromosome, strand, start_position, end_position).
    """
    by_symbol = bounded_broadcast(genes.where(F.trim("symbol") != "").groupBy(
        F.upper(F.trim("symbol")).alias("_k")).agg(F.min("ncbi_gene_id").alias("_by_symbol")))
    by_syn = bounded_broadcast(unique_synonyms(genes).select(F.col("key").alias("_k"),
                                                             F.col("ncbi_gene_id").alias("_by_syn")))
    coords = bounded_broadcast(genes.select(F.col("ncbi_gene_id").alias("_id"), F.col("chromosome").alias(
        "_chrom"), F.col("strand").alias("_strand"), F.col("start_position").alias("_start"),
        F.col("end_position").alias("_end")).dropDuplicates(["_id"]))
    j = df.withColumn("_k", F.upper(F.trim(F.col(symbol)))).join(by_symbol, "_k", "left").join(by_syn, "_k", "left")
    found = F.coalesce(F.col(gene_id), F.col("_by_symbol"), F.col("_by_syn"))
    how = (F.when(F.col(gene_id).isNotNull(), F.lit("delivered")).when(F.col("_by_symbol").isNotNull(),
                                                                        F.lit("symbol"))
           .when(F.col("_by_syn").isNotNull(), F.lit("synonym")).otherwise(F.lit("none")))
    j = j.withColumn("lifted_by", how).withColumn(gene_id, found).drop("_k", "_by_symbol", "_by_syn")
    j = j.join(coords, j[gene_id] == coords["_id"], "left")
    return j.withColumnRenamed("_chrom", "gene_chromosome").withColumnRenamed("_strand", "gene_strand") \
        .withColumnRenamed("_start", "gene_start").withColumnRenamed("_end", "gene_end").drop("_id")


def band_span(location: Column) -> tuple[Column, Column, Column]:
    """(chromosome, first band, last band) of a map location such as ``7q31.2`` or ``7q31.2-q32.1``."""
    loc = F.trim(location)
    chrom = F.regexp_extract(loc, r"^(\d{1,2}|X|Y)[pq]", 1)
    first = F.regexp_extract(loc, r"^(?:\d{1,2}|X|Y)([pq][\d.]+)", 1)
    last = F.regexp_extract(loc, r"-([pq][\d.]+)$", 1)
    return chrom, first, F.when(last != "", last).otherwise(first)


def lift_by_cytoband(df: DataFrame, bands: DataFrame, location: str = "map_location") -> DataFrame:
    """Coordinates from a map location: start of its first band to end of its last, when each band names one
    cytoband row of its chromosome; ``band_start`` and ``band_end`` stay null otherwise.

    ``bands`` holds (chromosome, start_pos, end_pos, cytoband) with chromosome names with or without ``chr``.
    """
    b = bands.select(strip_chr(F.col("chromosome")).alias("_c"), F.col("cytoband").alias("_band"),
                     F.col("start_pos").cast("long").alias("_s"), F.col("end_pos").cast("long").alias("_e"))
    unique = bounded_broadcast(b.groupBy("_c", "_band").agg(F.count(F.lit(1)).alias("_n"), F.min("_s").alias("_s"),
                                                             F.max("_e").alias("_e")).where(F.col("_n") == 1))
    chrom, first, last = band_span(F.col(location))
    d = df.withColumn("_c", chrom).withColumn("_b1", first).withColumn("_b2", last)
    start = unique.select(F.col("_c"), F.col("_band").alias("_b1"), F.col("_s").alias("band_start"))
    end = unique.select(F.col("_c"), F.col("_band").alias("_b2"), F.col("_e").alias("band_end"))
    out = d.join(start, ["_c", "_b1"], "left").join(end, ["_c", "_b2"], "left")
    ok = F.col("band_start").isNotNull() & F.col("band_end").isNotNull()
    return out.withColumn("band_start", F.when(ok, F.col("band_start"))).withColumn(
        "band_end", F.when(ok, F.col("band_end"))).drop("_c", "_b1", "_b2")


def gene_locations(genes: DataFrame, coordinates: DataFrame, bands: DataFrame) -> DataFrame:
    """(symbol, chromosome, strand, start, end, ncbi_gene_id, ensembl_gene_id): genes joined to coordinates by
    Ensembl id; a gene without coordinates takes its cytoband span and strand ``+``. Unlocated genes drop; one
    row per symbol, the smallest gene id first.

    ``genes`` holds (ncbi_gene_id, symbol, chromosome, map_location, ensembl_gene_id); ``coordinates``
    (ensembl_gene_id, start, end, strand).
    """
    c = bounded_broadcast(coordinates.select("ensembl_gene_id", F.col("start").alias("_start"),
                                             F.col("end").alias("_end"), F.col("strand").alias("_strand"))
                          .dropDuplicates(["ensembl_gene_id"]))
    g = genes.join(c, "ensembl_gene_id", "left")
    g = lift_by_cytoband(g, bands, "map_location")
    has = F.col("_start").isNotNull()
    out = g.select(
        "symbol", strip_chr(F.col("chromosome")).alias("chromosome"),
        F.when(has, F.col("_strand")).when(F.col("band_start").isNotNull(), F.lit("+")).alias("strand"),
        F.coalesce("_start", "band_start").alias("start"), F.coalesce("_end", "band_end").alias("end"),
        "ncbi_gene_id", "ensembl_gene_id")
    out = out.where(F.col("start").isNotNull())
    return keep_first(out, ["symbol"], [F.col("ncbi_gene_id").asc()])


REANNOTATION_KEYS = ("read_depth", "chromosome", "seq_start_position", "ref_allele", "alt_allele")


def merge_reannotation(variants: DataFrame, annotations: DataFrame, cols: Sequence[str],
                       keys: Sequence[str] = REANNOTATION_KEYS) -> DataFrame:
    """Variants with ``cols`` taken from a re-annotation matched on ``keys`` (first annotation row per key),
    the delivered values kept as ``<col>_delivered`` and ``changed`` listing the columns whose value moved."""
    a = annotations.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in cols]).dropDuplicates(list(keys))
    j = variants.join(a, list(keys), "left")
    for c in cols:
        j = j.withColumn(f"{c}_delivered", F.col(c)).withColumn(c, F.coalesce(F.col(f"_new_{c}"), F.col(c)))
    changed = F.filter(F.array(*[F.when(~F.col(f"{c}_delivered").eqNullSafe(F.col(c)), F.lit(c)) for c in cols]),
                       lambda x: x.isNotNull())
    return j.withColumn("changed", changed).drop(*[f"_new_{c}" for c in cols])


def matrix_to_facts(matrix: DataFrame, gene_col: str, kind: str, platform_id: str) -> DataFrame:
    """A gene-by-sample matrix as fact rows of ``kind``: ``cna`` cells are log2 ratios (with fold change and
    log10 ratio derived), ``expression`` cells FPKM values. Empty cells drop."""
    long = melt_matrix(matrix, [gene_col], "_v", "sample_id")
    v = F.col("_v").try_cast("double")
    base = [F.col(gene_col).alias("symbol"), "sample_id", F.lit(platform_id).alias("platform_id")]
    if kind == "cna":
        return long.select(*base, v.alias("log2r_cna"), F.pow(F.lit(2.0), v).alias("fold_change"),
                           (v * F.log10(F.lit(2.0))).alias("log10r_cna"))
    return long.select(*base, v.alias("rnaseq_fpkm"))


def failed_variants(log_lines: DataFrame) -> DataFrame:
    """Distinct variants named in an annotator's log as ``chr pos pos ref/alt``, ordered by chromosome (numbers
    first, numerically) and position."""
    pat = r"(?:chr)?(\w+)\s+(\d+)\s+(\d+)\s+([ACGTN-]+)/([ACGTN-]+)"
    v = log_lines.select(*[F.regexp_extract("value", pat, i).alias(n) for i, n in
                           enumerate(["chromosome", "start", "end", "ref", "alt"], start=1)]).where(
        F.col("chromosome") != "").distinct()
    v = v.withColumn("start", F.col("start").cast("long")).withColumn("end", F.col("end").cast("long"))
    num = F.col("chromosome").try_cast("int")
    return v.orderBy(num.asc_nulls_last(), F.col("chromosome"), "start", "end", "ref", "alt")


def rsem_to_expression(results: DataFrame, manifest: DataFrame, models: DataFrame,
                       expression: DataFrame) -> DataFrame:
    """Expression rows from RSEM gene results for catalogued models that have no expression yet.

    ``results`` holds (source_file, gene_id, TPM, FPKM, expected_count); ``manifest`` maps a result file's
    name (file_name) to (provider, model_id, sample_id, platform_id); ``models`` lists catalogued (provider,
    model_id); ``expression`` is the existing fact table, whose samples' models are left out.
    """
    name = F.regexp_extract(F.col("source_file"), r"([^/]+)$", 1)
    r = results.select(name.alias("file_name"), "gene_id", "TPM", "FPKM", "expected_count")
    m = manifest.select("file_name", "provider", F.trim("model_id").alias("model_id"), "sample_id", "platform_id")
    rows = r.join(m, "file_name").join(models.select("provider", F.trim("model_id").alias("model_id")),
                                       ["provider", "model_id"], "left_semi")
    have = expression.select("provider", F.trim("sample_id").alias("sample_id")).distinct().join(
        m.select("provider", "sample_id", "model_id"), ["provider", "sample_id"]).select(
        "provider", "model_id").distinct()
    rows = rows.join(have, ["provider", "model_id"], "left_anti")
    return rows.select("provider", "sample_id", F.regexp_replace("gene_id", r"\.\d+$", "").alias("ensembl_gene_id"),
                       F.col("TPM").cast("double").alias("rnaseq_tpm"), F.col("FPKM").cast("double").alias(
                           "rnaseq_fpkm"), F.col("expected_count").cast("double").alias("rnaseq_count"),
                       "platform_id", "model_id")


def split_alterations(rows: DataFrame, cna_col: str = "copy_number_status",
                      mutation_col: str = "amino_acid_change") -> tuple[DataFrame, DataFrame, DataFrame]:
    """A mixed gene table routed to (copy-number rows, mutation rows, registry rows): a row gives a copy-number
    row when its copy-number cell is filled and a mutation row when its mutation cell is, ``-`` meaning absent;
    the registry holds each (provider, model_id, sample_id, platform kind) with a row."""
    def present(c: str) -> Column:
        v = F.trim(F.col(c))
        return v.isNotNull() & (v != "") & (v != "-")

    cna = rows.where(present(cna_col)).select("provider", "model_id", "sample_id", "symbol",
                                             F.trim(F.col(cna_col)).alias("copy_number_status"))
    mut = rows.where(present(mutation_col)).select("provider", "model_id", "sample_id", "symbol",
                                                   F.trim(F.col(mutation_col)).alias("amino_acid_change"))
    reg = cna.select("provider", "model_id", "sample_id", F.lit("cna").alias("kind")).unionByName(
        mut.select("provider", "model_id", "sample_id", F.lit("mutation").alias("kind"))).distinct()
    return cna, mut, reg


def locate_protein_changes(mutations: DataFrame, variants: DataFrame, aliases: DataFrame) -> DataFrame:
    """Genomic positions of (symbol, protein change) mutations from a variant table, retrying through aliases.

    ``variants`` holds (symbol, protein_change, chromosome, position, coding_change); ``aliases`` (symbol,
    alias, rank) lists other names to try, in rank order. The protein change is compared without ``p.``; the
    reference and alternate bases come from a coding change such as ``c.35G>A``. ``located_by`` is the name that
    matched (``symbol`` or ``alias <rank>``), null when none did.
    """
    def pkey(c: Column) -> Column:
        return F.regexp_replace(F.upper(F.trim(c)), r"^P\.", "")

    v = variants.select(F.upper(F.trim("symbol")).alias("_name"), pkey(F.col("protein_change")).alias("_p"),
                        "chromosome", "position", "coding_change").dropDuplicates(["_name", "_p"])
    names = mutations.select("*", F.upper(F.trim("symbol")).alias("_sym"),
                             pkey(F.col("amino_acid_change")).alias("_p"))
    al = aliases.select(F.upper(F.trim("symbol")).alias("_sym"), F.upper(F.trim("alias")).alias("_name"),
                        F.col("rank").cast("int").alias("_rank"))
    cand = names.select("_sym", "_p").distinct()
    tries = cand.select("_sym", "_p", F.col("_sym").alias("_name"), F.lit(0).alias("_rank")).unionByName(
        cand.join(bounded_broadcast(al), "_sym").select("_sym", "_p", "_name", "_rank"))
    hits = tries.join(v, ["_name", "_p"])
    best = keep_first(hits, ["_sym", "_p"], [F.col("_rank").asc()])
    coding = F.regexp_extract(F.col("coding_change"), r"([ACGT])>([ACGT])", 0)
    best = best.select("_sym", "_p", F.col("chromosome").alias("located_chromosome"),
                       F.col("position").alias("located_position"),
                       F.when(coding != "", F.substring(coding, 1, 1)).alias("located_ref"),
                       F.when(coding != "", F.substring(coding, 3, 1)).alias("located_alt"),
                       F.when(F.col("_rank") == 0, F.lit("symbol")).otherwise(
                           F.concat(F.lit("alias "), F.col("_rank").cast("string"))).alias("located_by"))
    return names.join(best, ["_sym", "_p"], "left").drop("_sym", "_p")
