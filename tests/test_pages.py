"""Extraction from saved pages on small hand-written pages (made up for the test)."""

from __future__ import annotations

from pyspark.sql import functions as F
from tumorbank.operators import pages as ops

PAGE = """<html><body><div class="rc-title">Sample</div>
<div class="rc-title"> Pathology Data </div>
<table><tr><th>View</th><th>Grade</th><th>Low</th></tr><tr><td>separator</td></tr>
<tr><td class="data">Section&nbsp;1</td><td class="data"><b>G2</b> &amp; more</td>
<td class="data"><a href="img/a_low.jpg"><img src="ignored.png"></a></td></tr>
<tr><td class="data">Section 2</td><td class="data">G3</td><td class="data"><img src="img/b_low.jpg"></td></tr>
<tr><td class="data">partial</td></tr></table>
<div class="rc-title">In Vitro Images</div><table><tr><td class="data">x</td></tr></table>
<p>MSI Status MSI-H</p><p>HLA Profile A*02:01/A*11:01, B*07:02/B*07:02, C*07:01 (typed)</p>
</body></html>"""


def test_table_records_take_link_then_image_then_text(spark):
    pages = spark.createDataFrame([("u1", PAGE), ("u2", "<html>no tables</html>")], "url string, html string")
    got = [(r["url"], r["record"], r["View"], r["Grade"], r["Low"])
           for r in ops.table_records(pages, "Pathology Data", ["View", "Grade", "Low"]).orderBy("record").collect()]
    assert got == [("u1", 0, "Section 1", "G2 & more", "img/a_low.jpg"), ("u1", 1, "Section 2", "G3", "img/b_low.jpg"),
                   ("u1", 2, "partial", None, None)]


def test_immune_markers(spark):
    pages = spark.createDataFrame([("u1", PAGE), ("u2", "<p>MSI Status MSS</p>"), ("u3", "<p>no markers</p>")],
                                  "url string, html string")
    got = sorted((r["url"], r["marker_name"], r["marker_value"]) for r in ops.immune_markers(pages).collect())
    assert got == [("u1", "HLA-A", "HLA-A*02:01, HLA-A*11:01"), ("u1", "HLA-B", "HLA-B*07:02"),
                   ("u1", "HLA-C", "HLA-C*07:01"), ("u1", "MSI", "H"), ("u2", "MSI", "MSS")]


def test_attributes_by_host_layout(spark):
    pages = spark.createDataFrame([
        ("https://a.example.org/m/1", "<dl><dt>Medium</dt><dd>RPMI &amp; FBS</dd><dt>Other</dt><dd>x</dd>"
                                      "<dt>Medium</dt><dd>second</dd></dl>"),
        ("https://b.example.com/m/2", '<table class="attributes"><tr><th>Base medium:</th><td>DMEM</td></tr>'
                                      "<tr><th>Growth</th><td><i>Adherent</i></td></tr></table>"),
        ("https://c.example.net/m/3", '<span class="label">Media:</span> <span class="value">F12</span>'),
        ("https://unknown.example/m/4", "<dl><dt>Medium</dt><dd>lost</dd></dl>"),
    ], "url string, html string")
    hosts = spark.createDataFrame([("a.example.org", "definition_list"), ("b.example.com", "two_column_table"),
                                   ("c.example.net", "labelled_block")], "host string, layout string")
    labels = spark.createDataFrame([("a.example.org", "medium", "growth_media"),
                                    ("b.example.com", "Base medium", "growth_media"),
                                    ("b.example.com", "growth", "growth_properties"),
                                    ("c.example.net", "Media", "growth_media")],
                                   "host string, label string, column string")
    attrs = ops.extract_attributes(pages, hosts)
    wide = {r["url"]: r for r in ops.harmonise_attributes(attrs, labels, ["growth_media",
                                                                            "growth_properties"]).collect()}
    assert wide["https://a.example.org/m/1"]["growth_media"] == "RPMI & FBS"
    assert (wide["https://b.example.com/m/2"]["growth_media"],
            wide["https://b.example.com/m/2"]["growth_properties"]) == ("DMEM", "Adherent")
    assert wide["https://c.example.net/m/3"]["growth_media"] == "F12"
    assert "https://unknown.example/m/4" not in wide


def test_image_rows(spark):
    records = spark.createDataFrame([("M1", "ORIGIN", "img/low.jpg", "https://cdn.example/high.jpg"), ("M1", "S1", "img/s.jpg", ""), ("M2", "S2", None, None)],
                                    "model_id string, sample_id string, small string, large string")
    found = ops.image_rows(records, {"small": "low", "large": "high"}, ["model_id", "sample_id"], F.lower("sample_id"), F.lit("Ki67"), "https://site/")
    assert sorted(map(tuple, found.collect())) == [
        ("M1", "ORIGIN", "origin", "Ki67", "high", "https://cdn.example/high.jpg"), ("M1", "ORIGIN", "origin", "Ki67", "low", "https://site/img/low.jpg"),
        ("M1", "S1", "s1", "Ki67", "low", "https://site/img/s.jpg")]


def test_filed_images(spark):
    images = spark.createDataFrame([("M1", "https://site/a/1.jpg?x=2", "Xenograft", "Tumour at P10, 20x"), ("M1", "2.jpg", "patient", "P1"), ("M2", "c.png", "xenograft", None)],
                                   "model_id string, url string, sample_type string, caption string")
    files = sorted((r["model_id"], r["passage"], r["path"]) for r in ops.filed_images(images).collect())
    assert files == [("M1", "P10", "images/M1/1.jpg"), ("M2", None, "images/M2/c.png")]
