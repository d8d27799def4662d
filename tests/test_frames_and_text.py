"""Generic keyed operators and text functions on small hand-built rows, including odd rows."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from tumorbank.functions import text
from tumorbank.operators import frames


def test_melt_and_pivot_round_trip(spark):
    wide = spark.createDataFrame([("ENSG1_TP53", "1.5", None, "2"), ("ENSG2_KRAS", "", "0", "NA")],
                                 "gene string, S1 string, S2 string, S3 string")
    long = frames.melt_matrix(wide, ["gene"], "value", "sample_id", split_key="gene")
    got = sorted((r["symbol"], r["sample_id"], r["value"]) for r in long.collect())
    assert got == [("KRAS", "S2", "0"), ("KRAS", "S3", "NA"), ("TP53", "S1", "1.5"), ("TP53", "S3", "2")]
    back = frames.pivot_matrix(long, ["gene"], "sample_id", "value")
    assert back.columns == ["gene", "S1", "S2", "S3"]
    rows = {r["gene"]: (r["S1"], r["S2"], r["S3"]) for r in back.collect()}
    assert rows == {"ENSG1_TP53": ("1.5", None, "2"), "ENSG2_KRAS": (None, "0", "NA")}


def test_explode_list_and_markers(spark):
    df = spark.createDataFrame([("M1", "PMID:1; 2,, 3 ", "positive", None), ("M2", None, "", "neg")],
                               "model_id string, pubs string, er string, her2 string")
    items = sorted((r["model_id"], r["item"]) for r in frames.explode_list(df, "pubs").collect())
    assert items == [("M1", "2"), ("M1", "3"), ("M1", "PMID:1")]
    marks = sorted(tuple(r) for r in frames.unpivot_markers(df, ["model_id"], {"er": "ESR1", "her2": "ERBB2"})
                   .collect())
    assert marks == [("M1", "ERBB2", "Not provided"), ("M1", "ESR1", "positive"), ("M2", "ERBB2", "neg"),
                     ("M2", "ESR1", "Not provided")]


def test_patch_fill_and_set_operations(spark):
    target = spark.createDataFrame([("k1", "a", None), ("k2", "b", "x"), ("k3", "c", "Not provided")],
                                   "key string, v string, w string")
    source = spark.createDataFrame([("k1", "A", "W1", 2), ("k1", "A0", "W0", 1), ("k3", "C", "W3", 1)],
                                   "key string, v string, w string, n int")
    patched = {r["key"]: (r["v"], r["w"]) for r in frames.patch_from(target, source, ["key"], ["v"],
                                                                      order=[F.col("n").asc()]).collect()}
    assert patched == {"k1": ("A0", None), "k2": ("b", "x"), "k3": ("C", "Not provided")}
    filled = {r["key"]: r["w"] for r in frames.fill_from(target, source.where("n = 1"), ["key"], ["w"]).collect()}
    assert filled == {"k1": "W0", "k2": "x", "k3": "W3"}
    old = spark.createDataFrame([("k1", "a"), ("k1", "b"), ("k2", "c")], "key string, v string")
    new = spark.createDataFrame([("k1", "d"), ("k3", "e")], "key string, v string")
    assert sorted(tuple(r) for r in frames.replace_groups(old, new, ["key"]).collect()) == [
        ("k1", "d"), ("k2", "c"), ("k3", "e")]
    assert sorted(tuple(r) for r in frames.append_new_groups(old, new, ["key"]).collect()) == [
        ("k1", "a"), ("k1", "b"), ("k2", "c"), ("k3", "e")]
    assert sorted(tuple(r) for r in frames.upsert(old.dropDuplicates(["key"]).where("v != 'b'"), new, ["key"])
                  .collect()) == [("k1", "d"), ("k2", "c"), ("k3", "e")]
    assert sorted(tuple(r) for r in frames.upsert(old.where("v != 'b'"), new, ["key"], prefer="old")
                  .collect()) == [("k1", "a"), ("k2", "c"), ("k3", "e")]
    assert sorted(tuple(r) for r in frames.reconcile(old, new, ["key"]).collect()) == [
        ("k1", "both"), ("k2", "left_only"), ("k3", "right_only")]


def test_collect_values_drop_empty_and_checks(spark):
    df = spark.createDataFrame([("p", "b", " 2"), ("p", "a", "unknown"), ("p", "a", None), ("q", None, None),
                                (None, None, None)], "provider string, contact string, passage string")
    got = {r["provider"]: (r["contact"], r["passage"]) for r in
           frames.collect_values(df, ["provider"], ["contact", "passage"], mode="joined").collect()}
    assert got["p"] == ("a, b", "2") and got["q"] == ("", "")
    wide = spark.createDataFrame([(None, "x", None), (None, None, None), ("", "y", None)],
                                 "a string, b string, c string")
    assert frames.drop_empty(wide).columns == ["b"] and frames.drop_empty(wide).count() == 2
    bad = frames.check_rows(spark.createDataFrame([("A", "A", "GRCh38"), ("A", "G", "hg19"), ("C", None, None)],
                                                  "ref string, allele string, build string"),
                            {"alleles_agree": F.col("ref") == F.col("allele"), "grch38": F.col("build") == "GRCh38"})
    assert sorted((r["ref"], r["failed"]) for r in bad.collect()) == [
        ("A", ["alleles_agree", "grch38"]), ("C", ["alleles_agree", "grch38"])]


def test_text_functions(spark):
    df = spark.createDataFrame([
        ("X-01-B", "T3", " ", "M0", datetime.date(2015, 10, 3), "2015", "10", "PMID:123456; 7654321 CVCL_0023",
         "HGNC:HGNC:11998|Ensembl:ENSG00000141510", "Allred score 2", "(-)", "(+)", None),
        ("X-02", None, None, "not provided", None, "x", "13", None, None, "abnormal", None, None, None),
    ], "model string, t string, n string, m string, d date, y string, mo string, txt string, xr string, "
       "bm string, hiv string, ebv string, myco string")
    r = df.select(
        text.patient_id_of_model("model").alias("pid"), text.sample_id_of_model("model").alias("sid"),
        text.tnm_stage("t", "n", "m").alias("tnm"), text.staging_system("t", "n", "m").alias("sys"),
        text.month_label("d").alias("ml"), text.month_label_of("y", "mo").alias("ml2"),
        text.labelled_concat({"T": "t", "M": "m"}).alias("lab"),
        text.merge_lists(["txt", "t"], sep=";").alias("merged"),
        text.extract_ids("txt", "pubmed").alias("pm"), text.extract_ids("txt", "cellosaurus").alias("cvcl"),
        text.xref("xr", "Ensembl").alias("ens"), text.xref("xr", "HGNC").alias("hgnc"),
        text.biomarker_status("bm").alias("bms"),
        text.virology_status({"HIV": "hiv", "EBV": "ebv"}).alias("vir"),
        text.contaminated(["hiv", "myco"]).alias("cont"),
    ).collect()
    a, b = r
    assert (a["pid"], a["sid"], b["pid"]) == ("X-01_patient", "X-01-B_sample", "X-02_patient")
    assert (a["tnm"], a["sys"], b["tnm"], b["sys"]) == ("T3,M0", "TNM", None, None)
    assert (a["ml"], a["ml2"], b["ml"], b["ml2"]) == ("Oct 2015", "Oct 2015", None, None)
    assert (a["lab"], b["lab"]) == ("T: T3, M: M0", None)
    assert a["merged"] == "PMID:123456,7654321 CVCL_0023,T3"
    assert a["pm"] == ["123456", "7654321"] and a["cvcl"] == ["CVCL_0023"] and b["pm"] == []
    assert (a["ens"], a["hgnc"], b["ens"]) == ("ENSG00000141510", "HGNC:11998", None)
    assert (a["bms"], b["bms"]) == ("negative", "abnormal")
    assert (a["vir"], b["vir"]) == ("HIV: Not detected,EBV: Detected", "Not provided")
    assert (a["cont"], b["cont"]) == ("Not provided", "Not provided")


def test_recode_and_classify(spark):
    df = spark.createDataFrame([(" Male ",), ("f",), ("other",), (None,)], "v string")
    out = [r[0] for r in df.select(text.recode("v", {"male": "male", "f": "female"}, "unknown")).collect()]
    assert out == ["male", "female", "unknown", "unknown"]
    kept = [r[0] for r in df.select(text.recode("v", {"f": "female"}, keep_unmapped=True)).collect()]
    assert kept == [" Male ", "female", "other", None]
    media = spark.createDataFrame([("RPMI 1640 + 10% FBS",), ("dmem/F12",), ("custom",)], "m string")
    got = [r[0] for r in media.select(text.classify("m", [("rpmi", "RPMI"), ("dmem", "DMEM")], "Other")).collect()]
    assert got == ["RPMI", "DMEM", "Other"]
    ids = spark.createDataFrame([(" TM 00123 (old) ",)], "i string")
    assert ids.select(text.normalise_id("i", [(r"\(.*?\)", ""), (r"\s+", "")])).first()[0] == "TM00123"
