"""Portal study export: clinical tables, molecular matrices, timelines, case lists and descriptors, all providers at
once. Each study is keyed by provider; the export job writes one directory per provider.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tumorbank.functions import loci
from tumorbank.functions.dates import parse_month_date
from tumorbank.functions.values import clean, is_filled
from tumorbank.functions.vocab import PDX, fact_table_of, model_type, model_type_label, title_words
from tumorbank.operators.catalogue import current_sheet
from tumorbank.operators.dims import bounded_broadcast
from tumorbank.operators.genes import resolve_symbols
from tumorbank.operators.rows import ROW_ID, distinct_rows, file_order, keep_first
from tumorbank.sources.outputs import materialize, output_root
from tumorbank.sources.tables import Tables
from tumorbank.sources.writers import write_text_files


def exported_samples(t: Tables) -> DataFrame:
    """Current patient_sample rows that name a model: the samples a study exports."""
    cur = current_sheet(t.patient_sample, "patient_sample")
    return cur.where(is_filled("model_id")).withColumn("patient_id", F.trim("patient_id")).withColumn(
        "model_id", F.trim("model_id"))


def clinical_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clinical patient table: exported patients with sex, age and empty survival columns."""
    t = Tables(spark, data_dir)
    exported = exported_samples(t).select("provider", "patient_id").distinct()
    patients = current_sheet(t.patient, "patient").join(exported, ["provider", "patient_id"], "left_semi")
    return patients.select(
        "provider", "patient_id", F.lower(clean("sex")).alias("sex"), clean("age_at_initial_diagnosis").alias("age"),
        F.lit(None).cast("string").alias("os_months"), F.lit(None).cast("string").alias("os_status"))


def _model_types(t: Tables) -> DataFrame:
    pdx = current_sheet(t.pdx_model, "pdx_model").select("provider", "model_id", F.lit(PDX).alias("model_type"),
                                                         F.lit(0).alias("_p"))
    cell = current_sheet(t.cell_model, "cell_model").select(
        "provider", "model_id", model_type(model_type_label(F.col("type"))).alias("model_type"), F.lit(1).alias("_p"))
    return keep_first(pdx.unionByName(cell), ["provider", "model_id"], [F.col("_p").asc()]).drop("_p")


def clinical_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clinical sample table: exported patient samples plus registry samples inheriting their model's attributes."""
    t = Tables(spark, data_dir)
    ps = exported_samples(t)
    attrs = [
        clean("patient_id").alias("patient_id"),
        title_words(clean("diagnosis")).alias("cancer_type"),
        clean("primary_site").alias("primary_site"),
        F.when(is_filled("grade"), F.col("grade")).alias("tumor_grade"),
    ]
    patient_samples = ps.select(
        "provider", "sample_id", *attrs, F.lit("patient").alias("sample_origin"),
        F.lit(None).cast("string").alias("passage"), "model_id", "source_file", "line_no",
        F.lit(0).alias("_src"))
    first_of_model = keep_first(ps, ["provider", "model_id"], file_order()).select("provider", "model_id", *attrs)
    reg = current_sheet(t.molecular_sample, "molecular_sample").withColumn("model_id", F.trim("model_id"))
    reg = reg.join(ps.select("provider", "sample_id"), ["provider", "sample_id"], "left_anti")
    registry_samples = reg.join(first_of_model, ["provider", "model_id"], "inner").select(
        "provider", "sample_id", "patient_id", "cancer_type", "primary_site", "tumor_grade",
        F.lower(clean("sample_origin")).alias("sample_origin"), clean("passage").alias("passage"),
        "model_id", "source_file", "line_no", F.lit(1).alias("_src"))
    both = patient_samples.unionByName(registry_samples)
    first = keep_first(both, ["provider", "sample_id"], [F.col("_src").asc(), *file_order()])
    typed = first.join(_model_types(t), ["provider", "model_id"], "left")
    return typed.select("provider", "sample_id", "patient_id", "sample_origin", "passage", "cancer_type",
                        "primary_site", "tumor_grade", "model_type", "model_id")


def specimen_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """A day-zero specimen event, with the collection site, for every exported patient sample."""
    ps = exported_samples(Tables(spark, data_dir))
    return ps.select("provider", "patient_id", F.lit(0).alias("start_date"),
                     F.lit(None).cast("int").alias("stop_date"), F.lit("SPECIMEN").alias("event_type"),
                     "sample_id", clean("collection_site").alias("site"))


def lab_timeline(spark: SparkSession, data_dir: str, biomarkers: DataFrame) -> DataFrame:
    """A day-zero lab event for each biomarker test of an exported patient sample, with its result.

    ``biomarkers`` holds the biomarker sheet (provider, sample_id, biomarker, biomarker_status); tests of samples
    the study does not export drop, and a test delivered twice appears once.
    """
    ps = exported_samples(Tables(spark, data_dir)).select("provider", "patient_id", "sample_id")
    tests = biomarkers.select("provider", F.trim("sample_id").alias("sample_id"),
                              F.trim("biomarker").alias("test"), clean("biomarker_status").alias("result"))
    tests = tests.where(is_filled("test")).distinct()
    return tests.join(ps, ["provider", "sample_id"]).select(
        "provider", "patient_id", F.lit(0).alias("start_date"), F.lit(None).cast("int").alias("stop_date"),
        F.lit("LAB_TEST").alias("event_type"), "test", "result", "sample_id")


def leading_number(c: Column) -> Column:
    """The number a text starts with (after trimming), as a double, or null."""
    v = F.regexp_extract(F.trim(c), r"^(\d+(?:\.\d+)?)", 1)
    return F.when(v != "", v.try_cast("double"))


def treatment_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient treatment placed in days from each of the patient's sample collections.

    A treatment repeats once per current sample of its patient; stop is start plus 30 days per month of a
    duration given in months.
    """
    t = Tables(spark, data_dir)
    samples = current_sheet(t.patient_sample, "patient_sample").select(
        "provider", F.trim("patient_id").alias("patient_id"), "sample_id",
        parse_month_date(F.col("collection_date")).alias("_collected"))
    tr = distinct_rows(t.patient_treatment, ["provider", "patient_id", "treatment_name",
                                             "treatment_starting_date", "treatment_duration"])
    tr = tr.select("provider", F.trim("patient_id").alias("patient_id"), "source_file", "line_no",
                   F.trim("treatment_name").alias("treatment"),
                   parse_month_date(F.col("treatment_starting_date")).alias("_started"),
                   F.when(F.lower(F.col("treatment_duration")).contains("month"),
                          leading_number(F.col("treatment_duration"))).alias("_months"))
    j = tr.join(samples, ["provider", "patient_id"], "inner")
    start = F.datediff("_started", "_collected")
    stop = start + (F.lit(30) * F.col("_months")).cast("int")
    return j.select("provider", "patient_id", "sample_id", "source_file", "line_no",
                    F.coalesce(start, F.lit(0)).cast("int").alias("start_date"),
                    F.coalesce(stop, F.lit(0)).cast("int").alias("stop_date"),
                    F.lit("TREATMENT").alias("event_type"), "treatment")


def _data_samples(t: Tables) -> DataFrame:
    """The samples with data of each kind, as ``list_id``."""
    found = [df.select("provider", F.lit(name).alias("list_id"), F.trim("sample_id").alias("sample_id")) for name, df in (
        ("sequenced", t.mutation), ("cna", t.cna), ("rna_seq", t.expression.where(F.col("rnaseq_fpkm").isNotNull())))]
    return found[0].unionByName(found[1]).unionByName(found[2]).distinct()


def _sample_lists(members: DataFrame) -> DataFrame:
    """Sorted samples per provider and list, with a list of those that have both mutations and copy number."""
    seq_cna = members.where(F.col("list_id").isin("sequenced", "cna")).groupBy("provider", "sample_id").agg(
        F.count_distinct("list_id").alias("_n")).where(F.col("_n") == 2).select(
        "provider", F.lit("cnaseq").alias("list_id"), "sample_id")
    lists = members.unionByName(seq_cna).groupBy("provider", "list_id").agg(
        F.array_sort(F.collect_list("sample_id")).alias("samples"))
    return lists.select("provider", "list_id", "samples", F.size("samples").alias("size")).where(F.col("size") > 0)


def case_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample lists per provider: all, sequenced, cna, rna_seq and cnaseq (mutation and copy number)."""
    t = Tables(spark, data_dir)
    every = exported_samples(t).select("provider", F.lit("all").alias("list_id"), "sample_id").distinct()
    return _sample_lists(every.unionByName(_data_samples(t)))


def _matrix_cells(df: DataFrame, genes: DataFrame, measures: list[tuple[str, str]]) -> DataFrame:
    """Long matrix cells: per provider the first measure of ``measures`` that any of its rows has; per
    (provider, gene, sample) the first row in file order with a value of it."""
    has = df.groupBy("provider").agg(*[F.count_if(F.col(c).isNotNull()).alias(f"_n_{name}")
                                      for c, name in measures])
    choice = None
    for c, name in reversed(measures):
        choice = F.when(F.col(f"_n_{name}") > 0, F.lit(name)) if choice is None else F.when(
            F.col(f"_n_{name}") > 0, F.lit(name)).otherwise(choice)
    per_provider = has.select("provider", choice.alias("measure")).where(F.col("measure").isNotNull())
    rows = df.join(bounded_broadcast(per_provider), "provider")
    value = None
    for c, name in measures:
        v = F.when(F.col("measure") == name, F.col(c).cast("double"))
        value = v if value is None else F.coalesce(value, v)
    rows = rows.withColumn("value", value).where(F.col("value").isNotNull())
    rows = resolve_symbols(rows.withColumn("sample_id", F.trim("sample_id")), "symbol", genes).where(
        F.col("level") != "none")
    cells = keep_first(rows, ["provider", "ncbi_gene_id", "sample_id"], file_order())
    return cells.select("provider", F.col("approved_symbol").alias("hugo_symbol"),
                        F.col("ncbi_gene_id").alias("entrez_gene_id"), "sample_id", "measure", "value")


def cna_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gene-by-sample copy-number matrix in long form: log2 ratios, or GISTIC calls when a provider has none."""
    t = Tables(spark, data_dir)
    c = t.cna.select("provider", "sample_id", "symbol", "log2r_cna", "gistic_value", *ROW_ID)
    return _matrix_cells(c, t.gene_names, [("log2r_cna", "log2"), ("gistic_value", "gistic")])


def expression_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gene-by-sample expression matrix in long form: FPKM, else z-scores, else nothing."""
    t = Tables(spark, data_dir)
    e = t.expression.select("provider", "sample_id", "symbol", "rnaseq_fpkm", "z_score", *ROW_ID)
    return _matrix_cells(e, t.gene_names, [("rnaseq_fpkm", "fpkm"), ("z_score", "zscore")])


def maf_rows(t: Tables, columns: Sequence[str] = ()) -> DataFrame:
    """Catalogue mutations as annotation-format rows, with the named ``columns`` of the mutation table."""
    m = distinct_rows(t.mutation, ["symbol", "seq_start_position", "ref_allele", "alt_allele", "consequence", *columns])
    m = m.where(F.col("seq_start_position").isNotNull())
    m = resolve_symbols(m, "symbol", t.gene_names, prefix="g_")
    vtype = loci.variant_type(F.col("ref_allele"), F.col("alt_allele"))
    return m.select(
        "*",
        F.coalesce(F.col("g_approved_symbol"), F.col("symbol")).alias("hugo_symbol"),
        F.col("g_ncbi_gene_id").alias("entrez_gene_id"),
        F.lit("GRCh38").alias("ncbi_build"),
        F.col("seq_start_position").alias("start_position"),
        loci.end_position(F.col("seq_start_position"), F.col("ref_allele"), F.col("alt_allele")).alias(
            "end_position"),
        vtype.alias("variant_type"),
        loci.variant_classification(F.col("consequence"), vtype).alias("variant_classification"),
    )


def mutation_maf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue mutations as annotation-format rows with end position, variant type and classification."""
    m = maf_rows(Tables(spark, data_dir))
    return m.select("source_file", "line_no", "hugo_symbol", "entrez_gene_id", "ncbi_build", "start_position",
                    "end_position", "variant_type", "variant_classification")


# Data files of a study whose contents depend on the platforms: by kind of data, the file's name, its stable id,
# alteration type and datatype in the portal, and a label.
PROFILES = {
    "mutation": ("mutations_extended", "mutations", "MUTATION_EXTENDED", "MAF", "Mutations"),
    "cna": ("cna", "log2CNA", "COPY_NUMBER_ALTERATION", "LOG2-VALUE", "Copy number alterations"),
    "expression": ("mrna_seq", "rna_seq_mrna", "MRNA_EXPRESSION", "CONTINUOUS", "mRNA expression"),
}
# Stable id and datatype of matrices that hold the second choice of measure.
OTHER_MEASURES = {"gistic": ("meta_cna.txt", "gistic", "DISCRETE"), "zscore": ("meta_mrna_seq.txt", "rna_seq_mrna_median_Zscores", "Z-SCORE")}

# Clinical attributes: our column, and its display name. The portal knows each by the column's name in upper case and
# takes its values as text, but for those named last.
PATIENT_ATTRIBUTES = {"patient_id": "Patient Identifier", "sex": "Sex", "age": "Age at diagnosis", "os_months": "Overall survival in months",
                      "os_status": "Overall survival status"}
SAMPLE_ATTRIBUTES = {"patient_id": "Patient Identifier", "sample_id": "Sample Identifier", "sample_origin": "Sample origin", "passage": "Passage",
                     "cancer_type": "Cancer type", "primary_site": "Primary site", "tumor_grade": "Tumour grade", "model_type": "Model type",
                     "model_id": "Model"}
NUMBERS = ("age", "os_months")

# Columns of the portal's mutation file, in order.
MAF_COLUMNS = [
    "Hugo_Symbol", "Entrez_Gene_Id", "Center", "NCBI_Build", "Chromosome", "Start_Position", "End_Position", "Strand", "Consequence",
    "Variant_Classification", "Variant_Type", "Reference_Allele", "Tumor_Seq_Allele2", "dbSNP_RS", "dbSNP_Val_Status", "Tumor_Sample_Barcode",
    "Matched_Norm_Sample_Barcode", "Match_Norm_Seq_Allele1", "Match_Norm_Seq_Allele2", "Tumor_Validation_Allele1", "Tumor_Validation_Allele2",
    "Match_Norm_Validation_Allele1", "Match_Norm_Validation_Allele2", "Verification_Status", "Validation_Status", "Mutation_Status",
    "Sequencing_Phase", "Sequence_Source", "Validation_Method", "Score", "BAM_File", "Sequencer", "t_ref_count", "t_alt_count", "n_ref_count",
    "n_alt_count", "HGVSc", "HGVSp", "HGVSp_Short", "Transcript_ID", "RefSeq", "Protein_position", "Codons", "Hotspot"]


def study_id(provider: str = "provider") -> Column:
    return F.lower(F.regexp_replace(provider, r"[^A-Za-z0-9]+", "_"))


def _descriptor(rows: DataFrame, file: str, **entries: Column) -> DataFrame:
    """Key-value rows of a descriptor file, one set per row of ``rows``."""
    pairs = F.array(*[F.struct(F.lit(k).alias("key"), v.alias("value")) for k, v in {"cancer_study_identifier": study_id(), **entries}.items()])
    return rows.select("provider", F.lit(file).alias("file"), F.explode(pairs).alias("e")).select("provider", "file", "e.*")


def study_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key-value descriptors per study and data file: study name, cancer type and profile descriptions.

    The cancer type is the study's only diagnosis, or ``mixed`` when it has several or none. Profile descriptions join
    the distinct library strategies and instruments of the provider's platforms of that kind.
    """
    t = Tables(spark, data_dir)
    named = current_sheet(t.patient_sample, "patient_sample").select("provider", F.lower(clean("diagnosis")).alias("d")).distinct()
    study = named.groupBy("provider").agg(F.count("d").alias("_n"), F.min("d").alias("_d")).select(
        "provider", F.when(F.col("_n") == 1, F.col("_d")).otherwise(F.lit("mixed")).alias("cancer_type"))
    meta = _descriptor(study, "meta_study.txt", type_of_cancer=F.col("cancer_type"), name=F.concat("provider", F.lit(" patient-derived models")),
                       description=F.concat(F.lit("Patient-derived cancer models from "), "provider"))
    for kind in ("patient", "sample"):
        meta = meta.unionByName(_descriptor(study, f"meta_clinical_{kind}.txt", genetic_alteration_type=F.lit("CLINICAL"),
                                            datatype=F.lit(f"{kind.upper()}_ATTRIBUTES"), data_filename=F.lit(f"data_clinical_{kind}.txt")))
    for kind in ("specimen", "treatment"):
        meta = meta.unionByName(_descriptor(study, f"meta_timeline_{kind}.txt", genetic_alteration_type=F.lit("CLINICAL"),
                                            datatype=F.lit("TIMELINE"), data_filename=F.lit(f"data_timeline_{kind}.txt")))
    plat = t.platform.select("provider", fact_table_of(F.col("molecular_characterisation_type")).alias("kind"),
                             F.concat_ws(" ", F.trim("library_strategy"), F.trim("instrument_model")).alias("name"))
    per_kind = plat.groupBy("provider", "kind").agg(F.array_join(F.array_sort(F.collect_set("name")), ", ").alias("platforms"))
    for kind, (file, stable, alteration, datatype, label) in PROFILES.items():
        meta = meta.unionByName(_descriptor(
            per_kind.where(F.col("kind") == kind), f"meta_{file}.txt", stable_id=F.lit(stable), genetic_alteration_type=F.lit(alteration),
            datatype=F.lit(datatype), show_profile_in_analysis_tab=F.lit("true"), profile_name=F.lit(label),
            profile_description=F.concat(F.lit(f"{label} profiled with "), "platforms"), data_filename=F.lit(f"data_{file}.txt")))
    return meta


def _tabbed(*values: Column) -> Column:
    """Values as one line; absent ones empty, tabs and line breaks inside them as spaces."""
    return F.concat_ws("\t", *[F.coalesce(F.regexp_replace(v.cast("string"), r"[\t\r\n]+", " "), F.lit("")) for v in values])


def _clinical_head(attributes: dict[str, str]) -> str:
    """The five header rows of a clinical file: names, descriptions, types, priorities, identifiers."""
    names, n = "\t".join(attributes.values()), len(attributes)
    return f"#{names}\n#{names}\n#" + "\t".join("NUMBER" if a in NUMBERS else "STRING" for a in attributes) + "\n#" + "\t".join(["1"] * n) + "\n" + "\t".join(attributes).upper() + "\n"


def _mutation_lines(t: Tables, samples: DataFrame) -> DataFrame:
    m = maf_rows(t, ["provider", "sample_id", "chromosome", "variation_id", "ensembl_transcript_id", "coding_sequence_change", "amino_acid_change", "codon_change"])
    m = m.withColumn("sample_id", F.trim("sample_id")).join(samples, ["provider", "sample_id"], "left_semi")
    change = loci.protein_change(F.col("amino_acid_change"))
    known = {
        "Hugo_Symbol": F.col("hugo_symbol"), "Entrez_Gene_Id": F.col("entrez_gene_id"), "Center": F.col("provider"), "NCBI_Build": F.col("ncbi_build"),
        "Chromosome": F.regexp_replace("chromosome", "^chr", ""), "Start_Position": F.col("start_position"), "End_Position": F.col("end_position"),
        "Strand": F.lit("+"), "Consequence": F.col("consequence"), "Variant_Classification": F.col("variant_classification"),
        "Variant_Type": F.col("variant_type"), "Reference_Allele": F.col("ref_allele"), "Tumor_Seq_Allele2": F.col("alt_allele"),
        "dbSNP_RS": F.when(F.col("variation_id").startswith("rs"), F.col("variation_id")), "Tumor_Sample_Barcode": F.col("sample_id"),
        "HGVSc": F.concat("ensembl_transcript_id", F.lit(":c."), F.regexp_replace("coding_sequence_change", r"^c\.", "")),
        "HGVSp_Short": F.concat(F.lit("p."), F.regexp_replace(change, r"^p\.", "")), "Transcript_ID": F.col("ensembl_transcript_id"), "RefSeq": F.col("g_refseq_ids"),
        "Protein_position": loci.protein_position(F.col("amino_acid_change")), "Codons": F.col("codon_change")}
    return m.select("provider", _tabbed(*[known.get(c, F.lit("")) for c in MAF_COLUMNS]).alias("line"))


def matrix_file(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lines of a gene-by-sample matrix, and its header per provider. Genes have one value per sample at most.

    Most cells of a large study are empty. They are filled in as stretches between a gene's values, never one by one.
    """
    samples = cells.groupBy("provider").agg(F.array_sort(F.collect_set("sample_id")).alias("_samples"))
    places = samples.select("provider", F.size("_samples").alias("_width"), F.posexplode("_samples").alias("_at", "sample_id"))
    placed = cells.join(bounded_broadcast(places), ["provider", "sample_id"])
    genes = placed.groupBy("provider", "hugo_symbol", "entrez_gene_id").agg(
        F.array_sort(F.collect_list(F.struct("_at", F.col("value").cast("string").alias("value")))).alias("_values"), F.max("_width").alias("_width"))

    def after_gap(cell: Column, i: Column) -> Column:
        before = F.coalesce(F.get("_values", i - 1)["_at"], F.lit(-1))
        return F.concat(F.repeat(F.lit("NA\t"), cell["_at"] - before - 1), cell["value"])

    rest = F.repeat(F.lit("\tNA"), F.col("_width") - F.element_at("_values", -1)["_at"] - 1)
    values = F.concat(F.array_join(F.transform("_values", after_gap), "\t"), rest)
    lines = genes.select("provider", F.concat_ws("\t", "hugo_symbol", F.col("entrez_gene_id").cast("string"), values).alias("line"))
    return lines, samples.select("provider", F.concat(F.lit("Hugo_Symbol\tEntrez_Gene_Id\t"), F.array_join("_samples", "\t"), F.lit("\n")).alias("head"))


def export_portal_studies(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write a study directory per provider that the portal can load, and return its files with their line counts.

    ``<out_dir>/<provider>/`` (the name URL-encoded) holds clinical files with their five header rows, the mutation
    file, copy-number and expression matrices, timelines, case lists, and a descriptor for each data file present. Only
    data of the samples in the clinical file is written.
    """
    root = output_root(spark, out_dir, "studies")
    t = Tables(spark, data_dir)
    clinical = materialize(spark, clinical_samples(spark, data_dir), "clinical-samples")
    samples = bounded_broadcast(clinical.select("provider", "sample_id"))
    files: dict[str, tuple[DataFrame, DataFrame]] = {}

    def add(file: str, lines: DataFrame, head: str) -> None:
        files[file] = (lines, lines.select("provider").distinct().withColumn("head", F.lit(head)))

    for kind, table, attributes in (("patient", clinical_patients(spark, data_dir), PATIENT_ATTRIBUTES), ("sample", clinical, SAMPLE_ATTRIBUTES)):
        add(f"data_clinical_{kind}.txt", table.select("provider", _tabbed(*map(F.col, attributes)).alias("line")), _clinical_head(attributes))
    for kind, table, last in (("specimen", specimen_timeline, ["sample_id", "site"]), ("treatment", treatment_timeline, ["treatment", "sample_id"])):
        columns = ["patient_id", "start_date", "stop_date", "event_type", *last]
        add(f"data_timeline_{kind}.txt", table(spark, data_dir).select("provider", _tabbed(*map(F.col, columns)).alias("line")), "\t".join(columns).upper() + "\n")
    add("data_mutations_extended.txt", _mutation_lines(t, samples), "\t".join(MAF_COLUMNS) + "\n")
    matrices = {file: materialize(spark, cells.join(samples, ["provider", "sample_id"], "left_semi"), "matrix") for file, cells in (
        ("data_cna.txt", cna_matrix(spark, data_dir)), ("data_mrna_seq.txt", expression_matrix(spark, data_dir)))}
    files |= {file: matrix_file(cells) for file, cells in matrices.items()}

    lines = heads = None
    for file, (own, head) in files.items():
        own, head = own.withColumn("file", F.lit(file)), head.withColumn("file", F.lit(file))
        lines, heads = (own, head) if lines is None else (lines.unionByName(own), heads.unionByName(head))
    heads = materialize(spark, heads, "study-heads")

    measures = None
    for cells in matrices.values():
        own = cells.select("provider", "measure").distinct()
        measures = own if measures is None else measures.unionByName(own)
    other = spark.createDataFrame([(m, *v) for m, v in OTHER_MEASURES.items()], "measure string, file string, _stable string, _type string")
    meta = study_metadata(spark, data_dir).join(measures.join(F.broadcast(other), "measure"), ["provider", "file"], "left")
    value = F.when(F.col("key") == "stable_id", F.coalesce("_stable", "value")).when(F.col("key") == "datatype", F.coalesce("_type", "value")).otherwise(F.col("value"))
    entries = F.array_sort(F.collect_list(F.struct("key", value.alias("value"))))
    meta = meta.groupBy("provider", "file").agg(F.array_join(F.transform(entries, lambda e: F.concat(e["key"], F.lit(": "), e["value"], F.lit("\n"))), "").alias("head"))
    described = F.regexp_replace("file", "^meta_", "data_")
    present = heads.select("provider", F.col("file").alias("_data"))
    meta = meta.withColumn("_data", described).join(present, ["provider", "_data"], "left_semi").unionByName(
        meta.where(F.col("file") == "meta_study.txt").withColumn("_data", described)).drop("_data")

    members = _data_samples(t).join(samples, ["provider", "sample_id"], "left_semi").unionByName(clinical.select("provider", F.lit("all").alias("list_id"), "sample_id"))
    lists = _sample_lists(members).select("provider", F.concat(F.lit("case_lists/cases_"), "list_id", F.lit(".txt")).alias("file"), F.concat(
        F.lit("cancer_study_identifier: "), study_id(), F.lit("\nstable_id: "), study_id(), F.lit("_"), "list_id",
        F.lit("\ncase_list_name: "), "list_id", F.lit("\ncase_list_description: "), "size", F.lit(" samples\ncase_list_ids: "), F.array_join("samples", "\t"), F.lit("\n")).alias("head"))
    folder = F.url_encode("provider").alias("folder")
    write_text_files(lines.select(folder, "file", "line"), heads.unionByName(meta).unionByName(lists).select(folder, "file", "head"), root)
    return study_files(spark, root).groupBy("provider", "file").agg(F.count(F.lit(1)).alias("lines"))


def study_files(spark: SparkSession, root: str, pattern: str = "*.txt") -> DataFrame:
    """``provider``, ``file`` and ``value`` of every line in the study directories below ``root``."""
    rows = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", pattern).text(root)
    place = r"/([^/]+)/((?:case_lists/)?[^/]+)$"
    at = F.col("_metadata.file_path")
    # The path is itself URL-encoded.
    return rows.select(F.url_decode(F.url_decode(F.regexp_extract(at, place, 1))).alias("provider"), F.regexp_extract(at, place, 2).alias("file"), "value")
