"""DuckDB statement stating how many rows of each table a release takes."""

from __future__ import annotations

from tumorbank.plans.sqlparts import blank, current, distinct_rows
from tumorbank.sources.tables import SHEET_KEYS


def _rows(table: str) -> str:
    if table not in SHEET_KEYS:
        return distinct_rows(table)
    return f"(FROM {current(table, SHEET_KEYS[table])} WHERE NOT ({' OR '.join(map(blank, SHEET_KEYS[table]))}))"


def _report(table: str, holds: str) -> str:
    return f"SELECT '{table}' AS sheet, provider, count(*) AS candidates, count(*) FILTER ({holds}) AS kept FROM {_rows(table)} r GROUP BY provider"


_OF_MODEL = "(provider, trim(model_id)) IN (SELECT (provider, model_id) FROM samples)"
_OF_PATIENT = "(provider, trim(patient_id)) IN (SELECT (provider, patient_id) FROM samples)"
_REGISTERED = f"{_OF_MODEL} AND (provider, trim(platform_id)) IN (SELECT (provider, trim(platform_id)) FROM platform WHERE trim(platform_id) <> '')"

BUILD_RELEASE_SQL = f"""
WITH models AS (SELECT provider, model_id FROM {_rows('pdx_model')} UNION SELECT provider, model_id FROM {_rows('cell_model')}),
samples AS (SELECT provider, sample_id, trim(s.patient_id) AS patient_id, trim(s.model_id) AS model_id FROM {_rows('patient_sample')} s
            WHERE (provider, trim(s.patient_id)) IN (SELECT (provider, patient_id) FROM {_rows('patient')}) AND (provider, trim(s.model_id)) IN (SELECT (provider, model_id) FROM models)),
registry AS (SELECT provider, sample_id, platform_id FROM {_rows('molecular_sample')} WHERE {_REGISTERED})
""" + " UNION ALL ".join([
    _report("patient_sample", "(provider, sample_id) IN (SELECT (provider, sample_id) FROM samples)"),
    *[_report(table, _OF_PATIENT) for table in ("patient", "patient_treatment")],
    *[_report(table, _OF_MODEL) for table in ("pdx_model", "cell_model", "model_validation", "drug_dosing")],
    _report("molecular_sample", _REGISTERED),
    *[_report(table, "(provider, trim(sample_id), trim(platform_id)) IN (SELECT (provider, sample_id, platform_id) FROM registry)") for table in ("mutation", "cna", "expression")]])
