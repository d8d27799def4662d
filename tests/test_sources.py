"""Readers and writers on small files written by the test (contents made up for the test)."""

from __future__ import annotations

import glob
import json
import os


def _write(path, text, encoding="utf-8"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding=encoding) as f:
        f.write(text)


ANNOTATED = ("Field \tpatient_id\tsex\n#Description\tid of the patient\tsex\n#Example\tP1\tmale\n"
             "#Format Requirements\ttext\tmale/female\n#Essential?\tessential\tessential\n")


def _read_parts(folder):
    out = []
    for p in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(p) as f:
            out += f.read().splitlines()
    return out


def test_malformed_annotation_lines_are_set_aside(spark, tmp_path):
    import gzip

    from tumorbank.plans.annotation_files import load_maf_files

    os.makedirs(tmp_path / "in")
    # Deliberately corrupted lines, made up for the test.
    with gzip.open(tmp_path / "in" / "a.maf.gz", "wt") as f:
        f.write("#version\n#more\nsample_id\tpos\n#s1\t12\ns2\tx\ts3\n\t7\ns1\tseven\ns4\n")
    with gzip.open(tmp_path / "in" / "b.maf.gz", "wt") as f:
        f.write("pos\tsample_id\n")
    found = load_maf_files(spark, str(tmp_path / "in"), {"sample_id": "string", "pos": "bigint"}, str(tmp_path / "out")).collect()
    assert {os.path.basename(r.source_file): tuple(r)[1:] for r in found} == {"a.maf.gz": (4, 1, 5, 3), "b.maf.gz": (0, 0, None, 0)}
    loaded = spark.read.parquet(str(tmp_path / "out" / "loaded")).orderBy("_line").collect()
    assert [tuple(r)[1:] for r in loaded] == [(4, "#s1", 12), (6, None, 7), (7, "s1", None), (8, "s4", None)]
    assert [(r.line_no, r.text) for r in spark.read.parquet(str(tmp_path / "out" / "malformed")).collect()] == [(5, "s2\tx\ts3")]
