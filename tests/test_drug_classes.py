"""Drug classes from curated lists and term texts. The lists and texts are made up for these tests."""

from __future__ import annotations

from tumorbank.operators.treatments import TERM_KEYWORDS, classify_by_lists
from tumorbank.plans import treatments


def test_lists_come_before_term_texts_and_texts_before_names(spark, tmp_path):
    names = ["Abcd + efgh", "ijkl", "mnop", "Qrst+cisplatin", "uvwx", "yzab", None]
    spark.createDataFrame([("P", n) for n in names], "provider string, treatment_name string").write.parquet(f"{tmp_path}/patient_treatment.parquet")
    lists = spark.createDataFrame([("ABCD ", "Surgery"), ("abcd", "Hormone therapy"), ("abcd", "Homeopathy"), ("efgh", "Homeopathy"), ("ijkl", None), (None, "Surgery")], "name string, class string")
    terms = spark.createDataFrame([("abcd", "radiation"), ("ijkl", "External Radiation"), ("ijkl", "a Hormone of sorts"), ("mnop", "chemotherapy"), ("qrst", "not chemotherapy"), ("uvwx", None),
                                   ("yzab", ""), ("cisplatin", "antineoplastic agent"), ("unused", "hormone")], "name string, text string")
    found = {r.drug: (r.treatment_class, r.decided_by) for r in treatments.classify_drugs(spark, str(tmp_path), lists, terms).collect()}
    assert found == {"abcd": ("Hormone therapy", "list"), "efgh": ("Homeopathy", "list"), "ijkl": ("Hormone therapy", "term"), "mnop": ("Chemotherapy", "term"),
                     "qrst": ("Not classified", "name"), "uvwx": ("Not classified", "name"), "yzab": ("Not classified", "name"), "cisplatin": ("Chemotherapy", "term")}
    assert {r.decided_by for r in treatments.classify_drugs(spark, str(tmp_path)).collect()} == {"name"}


def test_empty_lists_texts_and_keywords_decide_nothing(spark):
    drugs = spark.createDataFrame([("abcd",)], "drug string")
    lists, terms = (spark.createDataFrame([], f"name string, {c} string") for c in ("class", "text"))
    keywords = spark.createDataFrame(TERM_KEYWORDS, "keyword string, class string, whole boolean")
    assert classify_by_lists(drugs, lists, terms, keywords).collect() == []
    assert classify_by_lists(drugs, lists, spark.createDataFrame([("abcd", "hormone")], "name string, text string"), keywords.limit(0)).collect() == []
