"""Gene and variant jobs over the fact tables (mutation, cna, expression): annotation, normalisation, audits.

The fact tables are the large ones. Every job here reads them once, deduplicates re-landed lines with a
map-side combined aggregation, joins dimensions by size-checked broadcast and aggregates with partial
aggregation, so a hot gene or provider is combined on the map side instead of landing in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tumorbank.functions import loci
from tumorbank.functions.text import xref
from tumorbank.functions.values import blank, cut_at_first_dot
from tumorbank.functions.vocab import fact_table_of
from tumorbank.operators.catalogue import current_sheet
from tumorbank.operators.dims import bounded_broadcast
from tumorbank.operators.genes import overlapping_genes, resolve_symbols as resolve_op
from tumorbank.operators.ids import match_contained_ids, match_model_prefix
from tumorbank.operators.rows import ROW_ID, count_lines, distinct_rows, file_order, keep_first
from tumorbank.sources.outputs import materialize, output_root, write_parquet
from tumorbank.sources.tables import FACT_TABLES, Tables


def resolve_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mutation gene symbols resolved to current approved symbols and gene ids, per provider and symbol."""
    t = Tables(spark, data_dir)
    m = distinct_rows(t.mutation, ["provider", "symbol"]).where(F.col("symbol").isNotNull())
    per = m.groupBy("provider", "symbol").agg(F.count(F.lit(1)).alias("rows"))
    r = resolve_op(per, "symbol", t.gene_names)
    return r.select("provider", "symbol", "approved_symbol", "ncbi_gene_id", "refseq_ids", "level", "rows")


def annotate_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy-number rows given gene coordinates and ids by symbol, then synonym, then without a version suffix."""
    t = Tables(spark, data_dir)
    c = distinct_rows(t.cna, ["symbol"])
    r = resolve_op(c, "symbol", t.gene_names, retry_version_suffix=True)
    return r.select("source_file", "line_no", "symbol", "ncbi_gene_id", "approved_symbol", "chromosome",
                    "start_position", "end_position", "level")


def lift_by_ensembl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expression rows' coordinates replaced by those of their unversioned Ensembl gene id."""
    t = Tables(spark, data_dir)
    e = distinct_rows(t.expression, ["ensembl_gene_id"]).withColumn(
        "ensembl_gene_id", cut_at_first_dot(F.col("ensembl_gene_id")))
    g = t.gene_names.where(F.col("ensembl_gene_id").isNotNull()).select(
        "ensembl_gene_id", "ncbi_gene_id", "chromosome", loci.normalise_strand(F.col("strand")).alias("strand"),
        "start_position", "end_position")
    j = e.join(bounded_broadcast(g), "ensembl_gene_id", "left")
    return j.select("source_file", "line_no", "ensembl_gene_id", "ncbi_gene_id", "chromosome", "strand",
                    "start_position", "end_position")


def quarantine_unlocated_variants(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split mutations into a clean table and a quarantine of rows lacking a chromosome or symbol.

    Both tables are written in one pass (partitioned by status), and the per-provider report is read back from
    what was written.
    """
    t = Tables(spark, data_dir)
    m = distinct_rows(t.mutation)
    no_chrom = blank(F.col("chromosome"))
    no_symbol = blank(F.col("symbol"))
    flagged = m.withColumn("_no_chromosome", no_chrom).withColumn("_no_symbol", no_symbol).withColumn(
        "status", F.when(no_chrom | no_symbol, F.lit("quarantined")).otherwise(F.lit("kept")))
    root = output_root(spark, out_dir, "mutation-quarantine")
    write_parquet(flagged, root, ["status"])
    written = spark.read.parquet(root)
    rep = written.groupBy("provider").agg(
        F.count_if(F.col("status") == "kept").alias("kept"),
        F.count_if(F.col("status") == "quarantined").alias("quarantined"),
        F.count_if("_no_chromosome").alias("no_chromosome"),
        F.count_if("_no_symbol").alias("no_symbol"),
    )
    return rep.select("provider", "kept", "quarantined", "no_chromosome", "no_symbol",
                      (F.col("quarantined") / (F.col("kept") + F.col("quarantined"))).alias("share"))


def filter_standard_chromosomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mutations per provider and normalised chromosome, flagged standard (1 to 22, X, Y) or not."""
    m = distinct_rows(Tables(spark, data_dir).mutation, ["provider", "chromosome"])
    chrom = F.upper(loci.strip_chr(F.col("chromosome")))
    per = m.groupBy("provider", chrom.alias("chromosome")).agg(F.count(F.lit(1)).alias("rows"))
    return per.select("provider", "chromosome", "rows",
                      F.coalesce(F.col("chromosome").isin(*loci.STANDARD_CHROMOSOMES), F.lit(False)).alias(
                          "standard"))


def normalise_locus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mutation chromosome, strand and Ensembl id in one notation."""
    m = distinct_rows(Tables(spark, data_dir).mutation, ["chromosome", "strand", "ensembl_gene_id"])
    return m.select("source_file", "line_no", loci.strip_chr(F.col("chromosome")).alias("chromosome"),
                    loci.normalise_strand(F.col("strand")).alias("strand"),
                    loci.unversioned(F.col("ensembl_gene_id")).alias("ensembl_gene_id"))


def repair_protein_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Protein changes with float damage repaired, and the protein position."""
    m = distinct_rows(Tables(spark, data_dir).mutation, ["amino_acid_change"])
    return m.select("source_file", "line_no", loci.protein_change(F.col("amino_acid_change")).alias("protein_change"),
                    loci.protein_position(F.col("amino_acid_change")).alias("protein_position"))


def cna_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold change (2^x) and log10 ratio (x × log10 2) from each copy-number row's log2 ratio."""
    c = distinct_rows(Tables(spark, data_dir).cna, ["log2r_cna"])
    x = F.col("log2r_cna")
    return c.select("source_file", "line_no", "log2r_cna", F.pow(F.lit(2.0), x).alias("fold_change"),
                    (x * F.lit(math.log10(2.0))).alias("log10r"))


FILLED_CNA_MEASURES = ["log10r_cna", "log2r_cna", "fold_change", "gistic_value", "picnic_value"]


def fill_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing copy-number measures set to zero; positions are never filled."""
    c = distinct_rows(Tables(spark, data_dir).cna, FILLED_CNA_MEASURES + ["seq_start_position"])
    filled = [F.coalesce(F.col(m), F.lit(0).cast(c.schema[m].dataType)).alias(m) for m in FILLED_CNA_MEASURES]
    return c.select("source_file", "line_no", *filled, "seq_start_position")


def _diagnosed_samples(t: Tables) -> DataFrame:
    """Current registry samples with each diagnosis (trimmed, in lower case) that a sample row gives their model."""
    diagnosed = t.patient_sample.where(F.col("diagnosis").isNotNull()).select(
        F.lower(F.trim("diagnosis")).alias("diagnosis"), "provider", F.trim("model_id").alias("model_id")).distinct()
    reg = current_sheet(t.molecular_sample, "molecular_sample").select(
        "provider", F.trim("model_id").alias("model_id"), "sample_id", "platform_id")
    return reg.join(diagnosed, ["provider", "model_id"]).select("diagnosis", "provider", "sample_id", "platform_id").distinct()


def largest_complete_diagnosis(spark: SparkSession, data_dir: str) -> str | None:
    """The diagnosis with the most samples of those whose samples all have expression values, else the one with the most samples."""
    t = Tables(spark, data_dir)
    measured = t.expression.where(F.col("rnaseq_fpkm").isNotNull()).select(
        "provider", F.trim("sample_id").alias("sample_id"), F.trim("platform_id").alias("platform_id"), F.lit(1).alias("_has")).distinct()
    samples = _diagnosed_samples(t).join(measured, ["provider", "sample_id", "platform_id"], "left").groupBy("diagnosis", "provider", "sample_id").agg(F.max("_has").alias("_has"))
    sizes = samples.groupBy("diagnosis").agg(F.count(F.lit(1)).alias("n"), F.count("_has").alias("has"))
    top = sizes.orderBy((F.col("n") == F.col("has")).desc(), F.desc("n"), "diagnosis").first()
    return top["diagnosis"] if top else None


def cohort_expression(spark: SparkSession, data_dir: str, diagnosis: str | None = None) -> DataFrame:
    """A complete gene-by-sample FPKM cohort (long form) for one diagnosis.

    Cohort samples are the current registry samples of models named by a sample row with the diagnosis; a gene stays
    only when every one of them has an FPKM value for it. With no ``diagnosis``, the largest one that has expression
    values for all of its samples is used.
    """
    t = Tables(spark, data_dir)
    if diagnosis is None:
        diagnosis = largest_complete_diagnosis(spark, data_dir)
    cohort = _diagnosed_samples(t).where(F.col("diagnosis") == F.lit((diagnosis or "").strip().lower())).drop("diagnosis")
    e = t.expression.select("provider", F.trim("sample_id").alias("sample_id"), F.trim("platform_id").alias(
        "platform_id"), F.trim("symbol").alias("symbol"), "rnaseq_fpkm", *ROW_ID)
    e = e.join(cohort, ["provider", "sample_id", "platform_id"], "left_semi").where(F.col("symbol").isNotNull())
    cells = keep_first(e, ["symbol", "provider", "sample_id"], file_order())
    n_samples = cohort.select("provider", "sample_id").distinct().count()
    per_gene = cells.groupBy("symbol").agg(F.count_if(F.col("rnaseq_fpkm").isNotNull()).alias("_n"))
    complete = per_gene.where(F.col("_n") == F.lit(n_samples)).select("symbol")
    return cells.join(complete, "symbol", "left_semi").select("symbol", "provider", "sample_id", "rnaseq_fpkm")


def _registered_mutations(t: Tables) -> DataFrame:
    reg = current_sheet(t.molecular_sample, "molecular_sample").select(
        "provider", "sample_id", F.trim("platform_id").alias("platform_id"), F.trim("model_id").alias("model_id"))
    m = t.mutation.select("provider", F.trim("sample_id").alias("sample_id"),
                          F.trim("platform_id").alias("platform_id"), "symbol").distinct()
    return m.join(reg, ["provider", "sample_id", "platform_id"], "inner")


def gene_mutation_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per provider and gene, the models with a mutation in it and their share of models with mutation data."""
    t = Tables(spark, data_dir)
    m = _registered_mutations(t)
    # One distinct aggregation over the fact rows (partial on the map side, so a hot gene is combined before the
    # shuffle), written once; the per-gene counts and the per-provider denominator both read its small result.
    by_symbol = materialize(spark, m.select("provider", "symbol", "model_id").distinct(), "mutated-genes")
    with_models = by_symbol.select("provider", "model_id").distinct()
    per_provider = with_models.groupBy("provider").agg(F.count(F.lit(1)).alias("_all"))
    resolved = resolve_op(by_symbol, "symbol", t.gene_names).where(F.col("level") != "none")
    per_gene = resolved.select("provider", "ncbi_gene_id", "approved_symbol", "model_id").distinct().groupBy(
        "provider", "ncbi_gene_id", "approved_symbol").agg(F.count(F.lit(1)).alias("models"))
    return per_gene.join(per_provider, "provider").select(
        "provider", "ncbi_gene_id", "approved_symbol", "models", (F.col("models") / F.col("_all")).alias("share"))


def containment_id_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw mutation sample ids mapped to the registered sample ids they equal or contain."""
    t = Tables(spark, data_dir)
    m = distinct_rows(t.mutation, ["provider", "sample_id"]).select(
        "provider", F.trim("sample_id").alias("raw_id"))
    raw = materialize(spark, m.groupBy("provider", "raw_id").agg(F.count(F.lit(1)).alias("rows")), "raw-sample-ids")
    known = t.molecular_sample.select("provider", F.trim("sample_id").alias("sample_id"))
    matched = match_contained_ids(raw.select("provider", "raw_id"), known)
    return matched.join(raw, ["provider", "raw_id"]).select("provider", "raw_id", "sample_id", "match", "rows")


def _fact_rows(t: Tables) -> DataFrame:
    """Distinct rows of all three fact tables counted as (fact_table, provider, sample_id, platform_id, rows), ids trimmed."""
    out = None
    for kind in FACT_TABLES:
        d = count_lines(t[kind], _SAMPLE).select(
            F.lit(kind).alias("fact_table"), "provider", F.trim("sample_id").alias("sample_id"),
            F.trim("platform_id").alias("platform_id"), "rows")
        out = d if out is None else out.unionByName(d)
    return out


def audit_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered molecular samples flagged when the fact table of their platform's type has no row for them."""
    t = Tables(spark, data_dir)
    reg = current_sheet(t.molecular_sample, "molecular_sample").select(
        "provider", "sample_id", F.trim("platform_id").alias("platform_id"), F.trim("model_id").alias("model_id"))
    plat = t.platform.select("provider", F.trim("platform_id").alias("platform_id"),
                             fact_table_of(F.col("molecular_characterisation_type")).alias("fact_table")).where(
        F.col("fact_table").isNotNull()).dropDuplicates(["provider", "platform_id"])
    audited = reg.join(bounded_broadcast(plat), ["provider", "platform_id"], "inner")
    counts = _fact_rows(t).groupBy("fact_table", "provider", "sample_id", "platform_id").agg(F.sum("rows").alias("fact_rows"))
    j = audited.join(counts, ["fact_table", "provider", "sample_id", "platform_id"], "left")
    rows = F.coalesce(F.col("fact_rows"), F.lit(0)).cast("long")
    return j.select("provider", "sample_id", "platform_id", "model_id", "fact_table", rows.alias("fact_rows"),
                    (rows > 0).alias("has_data"))


def overlap_genes(spark: SparkSession, data_dir: str, pad: int = 100) -> DataFrame:
    """Each mutation assigned to the first gene whose coordinates overlap its position padded by ``pad`` bases."""
    t = Tables(spark, data_dir)
    m = distinct_rows(t.mutation, ["chromosome", "seq_start_position"])
    found = overlapping_genes(m, t.gene_names, "chromosome", "seq_start_position", pad)
    first = F.get("genes", F.lit(0))
    return found.select("source_file", "line_no", loci.strip_chr(F.col("chromosome")).alias("chromosome"),
                        "seq_start_position", first["ncbi_gene_id"].alias("ncbi_gene_id"),
                        first["approved_symbol"].alias("approved_symbol"),
                        F.size("genes").cast("long").alias("overlapping"))


def append_new_mutation_samples(spark: SparkSession, data_dir: str, old_suffix: str = "_0.tsv") -> DataFrame:
    """Catalogue mutations (files ending ``old_suffix``) plus every row of update samples never seen before."""
    t = Tables(spark, data_dir)
    m = distinct_rows(t.mutation, ["provider", "sample_id", "symbol"]).withColumn("sample_id", F.trim("sample_id"))
    is_old = F.col("source_file").endswith(old_suffix)
    old = m.where(is_old)
    new = m.where(~is_old).join(old.select("provider", "sample_id").distinct(), ["provider", "sample_id"],
                                "left_anti")
    cols = ["source_file", "line_no", "provider", "sample_id", "symbol"]
    return old.select(*cols, F.lit("old").alias("origin")).unionByName(
        new.select(*cols, F.lit("new").alias("origin")))


_SAMPLE = ["provider", "sample_id", "platform_id"]


def sample_totals(rows: DataFrame, measure: str) -> DataFrame:
    """Sum of ``measure`` per (provider, sample_id, platform_id) as ``_total``, partially aggregated before the shuffle.

    The sum doesn't depend on the order of rows: values are summed as decimals, apart by magnitude (steps of 2^30), so
    that very large and very small ones keep their digits, and the few sums are added from the smallest up. A value that
    isn't finite makes the total so.
    """
    value = F.col(measure)
    finite = F.abs(value) < F.lit(float("inf"))
    step = F.when(finite & (value != 0), F.greatest(F.floor(F.log2(F.abs(value)) / 30), F.lit(-34))).otherwise(F.lit(0))
    scaled = F.when(finite, value / F.pow(F.lit(2.0), step * 30)).cast("decimal(38,20)")
    sums = rows.groupBy(*_SAMPLE, step.cast("int").alias("_step")).agg(
        F.sum(scaled).cast("double").alias("_sum"), F.sum(F.when(~finite, value)).alias("_odd"))
    ordered = F.array_sort(F.collect_list(F.struct("_step", F.coalesce("_sum", F.lit(0.0)).alias("_sum"))))
    total = F.aggregate(ordered, F.lit(0.0), lambda acc, s: acc + s["_sum"] * F.pow(F.lit(2.0), s["_step"] * 30))
    return sums.groupBy(*_SAMPLE).agg(F.coalesce(F.sum("_odd"), total).alias("_total"))


def fpkm_to_tpm(spark: SparkSession, data_dir: str) -> DataFrame:
    """FPKM converted to TPM within each sample: fpkm × 10⁶ / Σ fpkm (null when the sum is 0).

    The per-sample sums are a small table joined back to the rows, so a large sample never has to sit in one
    window partition.
    """
    e = distinct_rows(Tables(spark, data_dir).expression, [*_SAMPLE, "symbol", "rnaseq_fpkm"]).where(
        F.col("rnaseq_fpkm").isNotNull())
    j = e.join(sample_totals(e, "rnaseq_fpkm"), _SAMPLE)
    tpm = F.when(F.col("_total") != 0, F.col("rnaseq_fpkm") * F.lit(1_000_000.0) / F.col("_total"))
    return j.select("source_file", "line_no", *_SAMPLE, "symbol", "rnaseq_fpkm", tpm.alias("tpm"))


def rescale_tpm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered TPM rescaled by the sample total, tpm × Σ tpm / 10⁶, rounded half to even at 2 decimals."""
    e = distinct_rows(Tables(spark, data_dir).expression, [*_SAMPLE, "rnaseq_tpm"]).where(
        F.col("rnaseq_tpm").isNotNull())
    j = e.join(sample_totals(e, "rnaseq_tpm"), _SAMPLE)
    value = F.bround(F.col("rnaseq_tpm") * F.col("_total") / F.lit(1_000_000.0), 2)
    return j.select("source_file", "line_no", *_SAMPLE, "rnaseq_tpm", value.alias("value"))


def register_missing_samples(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Registry rows for every (provider, sample, platform) with facts but no registration.

    The model is the longest catalogued model id the sample id starts with (followed by ``_``, ``-`` or ``.``).
    The new rows are appended to a copy of the registry written under ``out_dir``.
    """
    t = Tables(spark, data_dir)
    facts = _fact_rows(t)
    registered = t.molecular_sample.select("provider", F.trim("sample_id").alias("sample_id"),
                                           F.trim("platform_id").alias("platform_id")).distinct()
    missing = facts.join(registered, _SAMPLE, "left_anti").groupBy(*_SAMPLE).agg(
        F.sum("rows").alias("facts"))
    models = (t.pdx_model.select("provider", F.trim("model_id").alias("model_id"),
                                 F.lit("pdx_model").alias("model_sheet"))
              .unionByName(t.cell_model.select("provider", F.trim("model_id").alias("model_id"),
                                               F.lit("cell_model").alias("model_sheet"))).distinct())
    samples = missing.select("provider", "sample_id").distinct()
    matched = match_model_prefix(samples, models)
    new_rows = missing.join(matched, ["provider", "sample_id"], "left").select(
        *_SAMPLE, "model_id", "model_sheet", "facts")
    root = output_root(spark, out_dir, "registry")
    write_parquet(new_rows, f"{root}/appended")
    appended = spark.read.parquet(f"{root}/appended")
    registry = t.molecular_sample.unionByName(
        appended.select("provider", "sample_id", "platform_id", "model_id",
                        F.lit("unregistered").alias("sample_origin")),
        allowMissingColumns=True)
    write_parquet(registry, f"{root}/molecular_sample")
    return appended.select(*_SAMPLE, "model_id", "model_sheet", F.col("facts").cast("long"))


# Rules that make a fact row unplaceable, per fact kind: the columns that must not all be blank.
UNPLACEABLE_RULES = {
    "mutation": {"no_chromosome": ["chromosome"], "no_position": ["seq_start_position"], "no_symbol": ["symbol"]},
    "cna": {"no_gene": ["symbol", "ncbi_gene_id"]},
    "expression": {"no_gene": ["symbol", "ncbi_gene_id", "ensembl_gene_id"]},
}


def _all_blank(cols: list[str]) -> F.Column:
    conds = [blank(F.col(c).cast("string")) for c in cols]
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def ingest_molecular_facts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the three fact tables: typed tables by provider, a side table of unplaceable rows with the failed
    rule, unregistered rows flagged but kept; returns the per-kind, per-provider load report."""
    t = Tables(spark, data_dir)
    root = output_root(spark, out_dir, "facts")
    registry = t.molecular_sample.select("provider", F.trim("sample_id").alias("_sid"),
                                         F.trim("platform_id").alias("_pid")).distinct().withColumn(
        "_registered", F.lit(True))
    reports = []
    for kind, rules in UNPLACEABLE_RULES.items():
        raw = t[kind]
        dedup = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
        failed = F.filter(F.array(*[F.when(_all_blank(cols), F.lit(name)) for name, cols in rules.items()]),
                          lambda x: x.isNotNull())
        flagged = dedup.withColumn("failed_rules", failed).withColumn(
            "_sid", F.trim("sample_id")).withColumn("_pid", F.trim("platform_id"))
        flagged = flagged.join(registry, ["provider", "_sid", "_pid"], "left").withColumn(
            "registered", F.coalesce(F.col("_registered"), F.lit(False))).drop("_sid", "_pid", "_registered")
        flagged = flagged.withColumn("status", F.when(F.size("failed_rules") > 0, F.lit("unplaceable")).otherwise(
            F.lit("loaded")))
        path = f"{root}/{kind}"
        write_parquet(flagged, path, ["status", "provider"])
        w = spark.read.parquet(path)
        rep = w.groupBy("provider").agg(
            F.sum("_copies").alias("rows_read"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.count_if(F.col("status") == "unplaceable").alias("unplaceable"),
            F.count_if(F.col("status") == "loaded").alias("loaded"),
            F.count_if((F.col("status") == "loaded") & ~F.col("registered")).alias("unregistered"),
        )
        reports.append(rep.select(F.lit(kind).alias("kind"), "provider", F.col("rows_read").cast("long"),
                                  "distinct_rows", "unplaceable", "loaded", "unregistered",
                                  (F.col("unplaceable") / F.col("distinct_rows")).alias("dropped_share")))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def approx_samples_per_gene(spark: SparkSession, data_dir: str, lg_config_k: int = 12) -> DataFrame:
    """Estimated distinct mutated samples per provider and gene symbol from mergeable HLL sketches.

    ``lg_config_k = 12`` gives a relative standard error near 1.6%; small groups stay in the sketch's exact
    list mode. Sketches combine map-side, so a hot gene costs one sketch per task, not a shuffle of its rows.
    """
    m = Tables(spark, data_dir).mutation.where(F.col("symbol").isNotNull())
    per = m.groupBy("provider", F.upper(F.trim("symbol")).alias("symbol")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.trim("sample_id"), lg_config_k)).alias("samples_estimate"))
    return per.select("provider", "symbol", F.col("samples_estimate").cast("long"))


def approx_allele_frequency_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate allele-frequency quartiles per provider and consequence, with exact row count and maximum."""
    m = distinct_rows(Tables(spark, data_dir).mutation, ["provider", "consequence", "allele_frequency"]).where(
        F.col("allele_frequency").isNotNull() & F.col("consequence").isNotNull())
    q = F.percentile_approx("allele_frequency", [0.25, 0.5, 0.75], accuracy)
    per = m.groupBy("provider", F.lower(F.trim("consequence")).alias("consequence")).agg(
        F.count(F.lit(1)).alias("rows"), q.alias("q"), F.max("allele_frequency").alias("max_value"))
    return per.select("provider", "consequence", "rows", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
                      F.col("q")[2].alias("q75"), "max_value")


def gene_synonym_table(genes: DataFrame) -> DataFrame:
    """The gene table in the shape the lifting operators read: approved symbol and previous plus alias symbols
    as one synonym list."""
    return genes.select("ncbi_gene_id", F.col("approved_symbol").alias("symbol"),
                        F.concat_ws(",", "previous_symbols", "alias_symbols").alias("synonyms"), "chromosome",
                        "strand", "start_position", "end_position")


def lift_by_entrez(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mutation rows with the gene id filled from the symbol or a synonym naming one gene only, and that gene's
    coordinates, per delivered row."""
    from tumorbank.operators.annotation import lift_by_entrez as lift

    t = Tables(spark, data_dir)
    m = distinct_rows(t.mutation, ["symbol", "ncbi_gene_id"])
    out = lift(m, gene_synonym_table(t.gene_names))
    return out.select("source_file", "line_no", "symbol", "ncbi_gene_id", "lifted_by", "gene_chromosome",
                      "gene_start", "gene_end")


def cascade_id_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw sample ids of the mutation files mapped to registered ids: the id itself, its first two ``_`` parts,
    its first two ``-`` parts, else the longest registered id it contains; with the rows each raw id carries."""
    from tumorbank.operators.sheets import match_ids_cascade

    t = Tables(spark, data_dir)
    raw = materialize(spark, distinct_rows(t.mutation, ["provider", "sample_id"]).groupBy(
        "provider", F.trim("sample_id").alias("raw_id")).agg(F.count(F.lit(1)).alias("rows")), "raw-sample-ids")
    known = materialize(spark, current_sheet(t.molecular_sample, "molecular_sample").select(
        "provider", "sample_id"), "registered-sample-ids")
    matched = match_ids_cascade(raw.select("provider", "raw_id"), known)
    return raw.join(matched, ["provider", "raw_id"], "left").select("provider", "raw_id", "sample_id", "match",
                                                                   "rows")


def known_bands(cytoband: DataFrame) -> DataFrame:
    """``chromosome``, ``band`` and ``span`` of the bands that just one row of ``cytoband`` names."""
    span = F.struct("start_position", "end_position")
    bands = cytoband.where(F.col("band").isNotNull()).groupBy("chromosome", "band").agg(F.count(F.lit(1)).alias("n"), F.min(span).alias("span"))
    return bands.where(F.col("n") == 1).drop("n")


def locate_band_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """What genes span that are mapped to a range of chromosome bands, such as ``7q31.2-q31.3``, named in either order.

    The span is null if one of the bands is unknown or named by several rows.
    """
    t = Tables(spark, data_dir)
    ends = F.split("map_location", "-")
    entries = t.gene_listing.where((F.size(ends) == 2) & (ends[0] != "") & (ends[1] != ""))
    entries = entries.select("ncbi_gene_id", "symbol", "map_location", "chromosome", F.concat(F.lit("chr"), "chromosome").alias("_chromosome"), ends[0].alias("_first"), ends[1].alias("_last"))
    bands = known_bands(t.cytoband)
    first = bands.select(F.col("chromosome").alias("_chromosome"), F.concat(F.substring("chromosome", 4, 1000), "band").alias("_first"), F.col("span").alias("_a"))
    last = bands.select(F.col("chromosome").alias("_chromosome"), F.col("band").alias("_last"), F.col("span").alias("_b"))
    placed = entries.join(bounded_broadcast(first), ["_chromosome", "_first"], "left").join(bounded_broadcast(last), ["_chromosome", "_last"], "left")
    both = F.col("_a").isNotNull() & F.col("_b").isNotNull()
    return placed.select("ncbi_gene_id", "symbol", "map_location", "chromosome",
                         F.when(both, F.least("_a.start_position", "_b.start_position")).alias("start_position"),
                         F.when(both, F.greatest("_a.end_position", "_b.end_position")).alias("end_position"))


def locate_protein_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The genome position of mutations delivered without one, by a vote of those with the same gene and protein change.

    Located rows of all providers vote. The position with most votes wins, then the smallest, then the smallest chromosome. Rows without a
    gene or protein change, or without a vote on theirs, get no position.
    """
    t = Tables(spark, data_dir)
    rows = distinct_rows(t.mutation, ["symbol", "amino_acid_change", "chromosome", "seq_start_position"])
    rows = resolve_op(rows, "symbol", t.gene_names, prefix="g_").select(
        *ROW_ID, F.col("g_ncbi_gene_id").alias("ncbi_gene_id"), loci.protein_change("amino_acid_change").alias("protein_change"),
        loci.strip_chr("chromosome").alias("chromosome"), F.col("seq_start_position").alias("start_position"))
    located = F.col("start_position").isNotNull() & ~blank("chromosome")
    votes = rows.where(located & F.col("ncbi_gene_id").isNotNull() & (F.col("protein_change") != "p."))
    votes = votes.groupBy("ncbi_gene_id", "protein_change", "start_position", "chromosome").agg(F.count(F.lit(1)).alias("votes"))
    won = F.min(F.struct((-F.col("votes")).alias("behind"), "start_position", "chromosome", "votes")).alias("won")
    won = votes.groupBy("ncbi_gene_id", "protein_change").agg(won, F.sum("votes").alias("all"))
    lost = rows.where(~located).select(*ROW_ID, "ncbi_gene_id", "protein_change")
    return lost.join(won, ["ncbi_gene_id", "protein_change"], "left").select(
        *ROW_ID, "ncbi_gene_id", "protein_change", "won.chromosome", "won.start_position", F.coalesce("won.votes", F.lit(0)).cast("long").alias("votes"),
        (F.col("won.votes") / F.col("all")).alias("share"))


def gene_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gene location table, one row per symbol.

    Coordinates come from the gene with the entry's Ensembl id; without one, from the chromosome band that the entry is
    mapped to, if just one has that name. Entries without a place are left out, and of entries with one symbol the
    smallest gene id stays.
    """
    t = Tables(spark, data_dir)
    place = ["strand", "start_position", "end_position"]
    entries = t.gene_listing.withColumn("ensembl_gene_id", xref("db_xrefs", "Ensembl"))
    genes = t.gene_names.where(F.col("ensembl_gene_id").isNotNull()).groupBy("ensembl_gene_id").agg(
        F.min_by(F.struct(*place), "ncbi_gene_id").alias("gene"))
    bands = known_bands(t.cytoband).select(
        F.col("chromosome").alias("_chromosome"), F.concat(F.substring("chromosome", 4, 1000), "band").alias("map_location"),
        F.struct(F.lit("1").alias("strand"), "span.start_position", "span.end_position").alias("span"))
    placed = entries.withColumn("_chromosome", F.concat(F.lit("chr"), "chromosome")).join(genes, "ensembl_gene_id", "left")
    placed = placed.join(bands, ["_chromosome", "map_location"], "left")
    found = F.when(F.col("gene.start_position").isNotNull(), F.col("gene")).otherwise(F.col("span"))
    placed = placed.withColumn("_at", found).where(F.col("_at.start_position").isNotNull())
    first = placed.groupBy("symbol").agg(F.min_by(F.struct("synonyms", "chromosome", "_at", "ncbi_gene_id", "ensembl_gene_id"), "ncbi_gene_id").alias("e"))
    return first.select("symbol", "e.synonyms", "e.chromosome", "e._at.*", "e.ncbi_gene_id", "e.ensembl_gene_id")


def failed_variants(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct variants that the annotator's log reports as failed, in genome order.

    A line names one in brackets after its first colon: chromosome, position, id, reference and alternate allele. The
    lines to annotate again are also written as text, in the same order.
    """
    named = F.regexp_extract("message", r"^[^:]*:[^(]*\(([^)]*)\)", 1)
    parts = Tables(spark, data_dir).annotator_log.select(named.alias("v")).where(F.col("v").rlike(r"^[^ ]+ [0-9]+ [^ ]+ [^ ]+ [^ ]+( .*)?$"))
    v = F.split("v", " ")
    variants = parts.select(F.regexp_replace(v[0], "^chr", "").alias("chromosome"), v[1].try_cast("long").alias("position"), v[3].alias("ref_allele"), v[4].alias("alt_allele"))
    again = F.concat_ws(" ", "chromosome", "position", "position", F.concat_ws("/", "ref_allele", "alt_allele"))
    ordered = variants.where(F.col("position").isNotNull()).distinct().withColumn("annotator_input", again).orderBy("chromosome", "position")
    ordered.select("annotator_input").write.text(output_root(spark, out_dir, "failed-variants"))
    return ordered


def _of_models(t: Tables, facts: DataFrame) -> DataFrame:
    """Fact rows with the ``model_id`` and ``origin`` of their registered sample; unregistered rows drop."""
    registry = current_sheet(t.molecular_sample.withColumn("platform_id", F.trim("platform_id")), "molecular_sample").select(
        *_SAMPLE, F.trim("model_id").alias("model_id"), F.lower(F.trim("sample_origin")).alias("origin"))
    return facts.withColumns({"sample_id": F.trim("sample_id"), "platform_id": F.trim("platform_id")}).join(registry, _SAMPLE)


# Origins of samples taken from a model rather than from the patient.
MODEL_ORIGINS = ("xenograft", "pdx", "cell", "organoid")


def variant_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model with variants on both sides, how many of its patient tumour's variants the model still carries.

    A variant is its place and alleles, whatever their case and notation. Rows are reduced to distinct variants before
    the models are compared, so a hot gene or sample is combined on the map side.
    """
    t = Tables(spark, data_dir)
    allele = lambda c: F.upper(F.when(F.trim(c) == "-", F.lit("")).otherwise(F.trim(c)))
    rows = t.mutation.where(F.col("chromosome").isNotNull() & F.col("seq_start_position").isNotNull()).select(
        *_SAMPLE, F.regexp_replace(F.upper(F.trim("chromosome")), "^CHR", "").alias("chromosome"), "seq_start_position",
        allele("ref_allele").alias("ref"), allele("alt_allele").alias("alt"), F.upper(F.trim("symbol")).alias("symbol")).distinct()
    sided = _of_models(t, rows).withColumn("patient", F.col("origin") == "patient").where(F.col("patient") | F.col("origin").isin(*MODEL_ORIGINS))
    model = ["provider", "model_id"]
    on_patient, on_model = F.max("patient").alias("p"), F.max(~F.col("patient")).alias("m")
    variants = sided.groupBy(*model, "chromosome", "seq_start_position", "ref", "alt").agg(on_patient, on_model).groupBy(*model).agg(
        F.count_if("p").alias("patient_variants"), F.count_if("m").alias("model_variants"), F.count_if(F.col("p") & F.col("m")).alias("shared_variants"))
    genes = sided.where(F.col("symbol") != "").groupBy(*model, "symbol").agg(on_patient, on_model).groupBy(*model).agg(F.count_if(F.col("p") & F.col("m")).alias("shared_genes"))
    both = variants.where((F.col("patient_variants") > 0) & (F.col("model_variants") > 0)).join(genes, model, "left")
    return both.select(*model, "patient_variants", "model_variants", "shared_variants", (F.col("shared_variants") / F.col("patient_variants")).alias("retained"),
                       F.coalesce("shared_genes", F.lit(0).cast("long")).alias("shared_genes"))


def model_gene_alterations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alteration profile per model and gene: its variants, strongest copy-number call and strongest expression z-score."""
    t = Tables(spark, data_dir)
    gene = ["provider", "model_id", "ncbi_gene_id", "approved_symbol"]
    columns = {"mutation": ["seq_start_position", "ref_allele", "alt_allele"], "cna": ["gistic_value"], "expression": ["z_score"]}
    parts = []
    for kind, own in columns.items():
        rows = _of_models(t, t[kind].select(*_SAMPLE, "symbol", *own).distinct()).select("provider", "model_id", "symbol", *own).distinct()
        rows = resolve_op(rows, "symbol", t.gene_names).where(F.col("level") != "none")
        if kind == "mutation":
            parts.append(rows.select(*gene, *own).distinct().groupBy(*gene).agg(F.count(F.lit(1)).alias("variants")))
        else:
            value = F.col(own[0])
            known = F.when(value.isNotNull() & ~F.isnan(value.cast("double")), value)
            strongest = F.max(F.when(known.isNotNull(), F.struct(F.abs(known), known.alias("v"))))["v"]
            parts.append(rows.groupBy(*gene).agg(strongest.alias(own[0])))
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part, allowMissingColumns=True)
    return found.groupBy(*gene).agg(F.coalesce(F.max("variants"), F.lit(0).cast("long")).alias("variants"), F.max("gistic_value").alias("gistic_value"), F.max("z_score").alias("z_score"))


RESPONDED = ("complete response", "partial response")
NOT_RESPONDED = ("stable disease", "progressive disease")


def drug_response_by_gene(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per drug and gene, how often dosed models with and without a mutation in the gene respond to the drug.

    Only models with mutation data count. Models without the mutation are the drug's total less those with it, so no
    model is ever paired with a gene it has no mutation in.
    """
    t = Tables(spark, data_dir)
    model = ["provider", "model_id"]
    by_symbol = materialize(spark, _registered_mutations(t).select(*model, "symbol").distinct(), "mutated-genes")
    response = F.lower(F.trim("treatment_response"))
    treated = ~F.coalesce(F.lower(F.trim("treatment_type")) == "control", F.lit(False))
    trials = t.drug_dosing.where(treated & response.isin(*RESPONDED, *NOT_RESPONDED)).select(
        "provider", F.trim("model_id").alias("model_id"), response.isin(*RESPONDED).alias("_responds"),
        F.explode(F.transform(F.split(F.lower("treatment_name"), r"\+"), lambda d: F.trim(d))).alias("drug"))
    tried = trials.where(F.col("drug") != "").join(by_symbol.select(*model).distinct(), model, "left_semi").groupBy("drug", *model).agg(F.max("_responds").alias("_responds"))
    totals = tried.groupBy("drug").agg(F.count(F.lit(1)).alias("_models"), F.count_if("_responds").alias("_responders"))
    mutated = resolve_op(by_symbol, "symbol", t.gene_names).where(F.col("level") != "none").select(*model, "ncbi_gene_id", "approved_symbol").distinct()
    per_gene = tried.join(mutated, model).groupBy("drug", "ncbi_gene_id", "approved_symbol").agg(
        F.count(F.lit(1)).alias("mutated_models"), F.count_if("_responds").alias("mutated_responders"))
    compared = per_gene.join(totals, "drug").withColumns(
        {"other_models": F.col("_models") - F.col("mutated_models"), "other_responders": F.col("_responders") - F.col("mutated_responders")}).drop("_models", "_responders")
    rate = F.col("mutated_responders") / F.col("mutated_models") - F.try_divide(F.col("other_responders"), F.col("other_models"))
    return compared.withColumn("rate_difference", rate)
