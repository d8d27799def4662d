"""Values of jobs that no SQL states: estimates, regimens and completed markers, against plain recomputation."""

from __future__ import annotations

import os

import pytest

from tumorbank.operators import treatments as ops
from tumorbank.plans import genomics, treatments


def test_estimated_samples_per_gene_are_close(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    exact = {}
    for r in spark.read.parquet(f"{folder}/mutation.parquet").select("provider", "symbol", "sample_id").distinct().collect():
        if r.symbol is not None:
            exact.setdefault((r.provider, r.symbol.strip().upper()), set()).add(r.sample_id.strip())
    found = {(r.provider, r.symbol): r.samples_estimate for r in genomics.approx_samples_per_gene(spark, folder).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(n - len(exact[k])) <= max(1, 0.06 * len(exact[k])) for k, n in found.items())


def test_approximate_quartiles_lie_near_their_ranks(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    values = {}
    rows = spark.read.parquet(f"{folder}/mutation.parquet").select("source_file", "line_no", "provider", "consequence", "allele_frequency").distinct()
    for r in rows.where("allele_frequency is not null and consequence is not null").collect():
        values.setdefault((r.provider, r.consequence.strip().lower()), []).append(r.allele_frequency)
    found = genomics.approx_allele_frequency_quantiles(spark, folder).collect()
    assert {(r.provider, r.consequence) for r in found} == values.keys()
    for r in found:
        own = sorted(values[r.provider, r.consequence])
        assert (r.rows, r.max_value) == (len(own), own[-1])
        for share, value in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            below, upto = sum(x < value for x in own), sum(x <= value for x in own)
            assert below <= share * len(own) + 1 and upto >= share * len(own) - 1


def test_regimens_of_known_drugs(spark, tmp_path):
    rows = [("Cisplatin+Paclitaxel",), ("trastuzumab + cisplatin",), ("pembrolizumab",), ("placebo",), ("Cisplatin",), (None,)]
    spark.createDataFrame(rows, "treatment_name string").selectExpr("'P' as provider", "treatment_name").write.parquet(f"{tmp_path}/patient_treatment.parquet")
    classes = {r.drug: r.treatment_class for r in treatments.classify_drugs(spark, str(tmp_path)).collect()}
    assert classes == {"cisplatin": "Chemotherapy", "paclitaxel": "Chemotherapy", "trastuzumab": "Targeted therapy", "pembrolizumab": "Immunotherapy", "placebo": "Not classified"}
    types = {r.treatment_name: (r.treatment_type, r.known, r.components) for r in treatments.regimen_type(spark, str(tmp_path)).collect()}
    assert types["Cisplatin+Paclitaxel"] == ("Chemotherapy", 2, 2) and types["placebo"] == ("Not provided", 0, 1)
    assert types["trastuzumab + cisplatin"] == ("Targeted therapy+Chemotherapy", 2, 2)
    labels = spark.createDataFrame([("cisplatin", "Cisplatin (CDDP)")], "drug string, label string")
    names = {r[0]: r[1] for r in ops.regimen_names(treatments.regimens(spark, str(tmp_path)), labels).collect()}
    assert names["trastuzumab + cisplatin"].replace(" ", "") == "trastuzumab+Cisplatin(CDDP)"


def test_sample_totals_hold_values_of_any_size(spark):
    import math
    import random

    from tumorbank.plans.genomics import sample_totals

    rng = random.Random(4)
    values = {"mixed": [rng.uniform(0, 9) * 10.0 ** rng.randint(-20, 20) for _ in range(300)], "small": [3e-15, 4e-15], "huge": [1e300, 2e300, 1.0],
              "zero": [0.0, -0.0], "tiny": [5e-324], "signed": [-2.5, 1.25, 1e17, -1e17], "inf": [1.0, math.inf], "nan": [1.0, math.nan], "null": [None]}
    rows = [("P", name, "a", v) for name, own in values.items() for v in own]
    totals = []
    for _ in range(2):
        rng.shuffle(rows)
        df = spark.createDataFrame(rows, "provider string, sample_id string, platform_id string, v double").repartition(rng.randint(2, 9))
        totals.append({r.sample_id: r._total for r in sample_totals(df, "v").collect()})
    assert repr(sorted(totals[0].items())) == repr(sorted(totals[1].items()))
    assert math.isnan(totals[0].pop("nan"))
    for name, total in totals[0].items():
        assert total == pytest.approx(math.fsum(v or 0.0 for v in values[name]), rel=1e-14, abs=1e-320)
