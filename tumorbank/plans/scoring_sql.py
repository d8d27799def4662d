"""DuckDB statements stating what the scoring jobs return (see :mod:`tumorbank.plans.scoring`)."""

from __future__ import annotations

from tumorbank.plans.sqlparts import data_type, filled, folded_type, relkey

COMMON = {"pt.sex": 1, "fs.sample_id": 1, "fs.age_in_years_at_collection": 1, "fs.diagnosis": 1,
          "fs.tumour_type": 1, "fs.primary_site": 1, "fv.validation_technique": 1, "fv.description": 1,
          "pt.ethnicity": 0.5, "fs.collection_site": 0.5, "fs.stage": 0.5, "fs.grade": 0.5,
          "fs.treated_at_collection": 0.5, "fs.treated_prior_to_collection": 0.5}
PDX = {"m.host_strain_name": 1, "m.host_strain_nomenclature": 1, "m.engraftment_site": 1, "m.engraftment_type": 1,
       "m.sample_type": 1, "m.passage_number": 1, "fv.passages_tested": 1,
       "fv.validation_host_strain_nomenclature": 1, "m.sample_state": 0.5}
IN_VITRO = {"m.model_name": 1, "m.growth_properties": 1, "m.growth_media": 1, "m.media_id": 1,
            "m.plate_coating": 1, "m.other_plate_coating": 1, "m.passage_number": 1, "m.contaminated": 1,
            "fv.morphological_features": 1, "fv.tumour_status": 1, "fv.model_purity": 1,
            "m.model_name_aliases": 0.5, "m.contamination_details": 0.5, "m.supplements": 0.5, "m.drug": 0.5,
            "m.drug_concentration": 0.5}


def _sum(weights: dict) -> str:
    return " + ".join(f"(CASE WHEN {filled(c)} THEN {w} ELSE 0 END)" for c, w in weights.items())


def scored_models(history: bool = False) -> str:
    """One row per model (and release with ``history``) with model_type, data_types, n_types, score and mcs."""
    sc = ", as_of" if history else ""

    def src(t: str) -> str:
        if not history:
            return t
        return f"(SELECT x.*, r.as_of FROM {t} x JOIN rels r ON {relkey('r.as_of')} >= {relkey('x.release')})"

    def cur(t: str, keys: list[str]) -> str:
        part = ", ".join(f"trim({k})" for k in keys)
        repl = ", ".join(f"trim({k}) AS {k}" for k in keys)
        return (f"(SELECT * EXCLUDE (_rn) REPLACE ({repl}) FROM (SELECT *, row_number() OVER (PARTITION BY "
                f"provider{sc}, {part} ORDER BY {relkey()} DESC, source_file, line_no) AS _rn FROM {src(t)}) "
                f"WHERE _rn = 1)")

    rels = ("rels AS (SELECT DISTINCT release AS as_of FROM (SELECT release FROM patient UNION ALL "
            "SELECT release FROM patient_sample UNION ALL SELECT release FROM pdx_model UNION ALL "
            "SELECT release FROM cell_model UNION ALL SELECT release FROM model_validation UNION ALL "
            "SELECT release FROM molecular_sample)),")
    return f"""WITH {rels if history else ''}
    allm AS (SELECT *, 'pdx_model' AS model_sheet, 'PDX' AS model_type FROM {cur('pdx_model', ['model_id'])}
             UNION ALL BY NAME
             SELECT *, 'cell_model' AS model_sheet, {folded_type()} AS model_type
             FROM {cur('cell_model', ['model_id'])}),
    m AS (SELECT * EXCLUDE (_k) FROM (SELECT *, row_number() OVER (PARTITION BY provider{sc}, model_id
          ORDER BY model_sheet DESC) AS _k FROM allm) WHERE _k = 1),
    fs AS (SELECT * EXCLUDE (_k) FROM (SELECT * REPLACE (trim(model_id) AS model_id, trim(patient_id) AS patient_id),
           row_number() OVER (PARTITION BY provider{sc}, trim(model_id) ORDER BY source_file, line_no) AS _k
           FROM {cur('patient_sample', ['sample_id'])} WHERE model_id IS NOT NULL AND trim(model_id) <> '')
           WHERE _k = 1),
    pt AS {cur('patient', ['patient_id'])},
    fv AS (SELECT * EXCLUDE (_k) FROM (SELECT *, row_number() OVER (PARTITION BY provider{sc}, model_id
           ORDER BY source_file, line_no) AS _k FROM {cur('model_validation', ['model_id', 'validation_technique'])})
           WHERE _k = 1),
    reg AS (SELECT provider{sc}, trim(model_id) AS model_id, platform_id
            FROM {cur('molecular_sample', ['sample_id', 'platform_id'])}),
    plat AS (SELECT DISTINCT provider, trim(platform_id) AS platform_id, {data_type()} AS data_type FROM platform),
    types AS (SELECT reg.provider{', reg.as_of' if history else ''}, reg.model_id,
                     list_sort(list_distinct(list(plat.data_type))) AS data_types
              FROM reg JOIN plat ON reg.provider = plat.provider AND reg.platform_id = plat.platform_id
              WHERE plat.data_type IS NOT NULL GROUP BY ALL),
    scored AS (
        SELECT m.provider{', m.as_of' if history else ''}, m.model_id, m.model_type, m.model_sheet,
               coalesce(types.data_types, []) AS data_types, len(coalesce(types.data_types, [])) AS n_types,
               {_sum(COMMON)} + CASE WHEN m.model_sheet = 'pdx_model' THEN {_sum(PDX)} ELSE {_sum(IN_VITRO)} END
               + len(coalesce(types.data_types, [])) AS score
        FROM m
        LEFT JOIN fs ON m.provider = fs.provider AND m.model_id = fs.model_id {'AND m.as_of = fs.as_of' if history else ''}
        LEFT JOIN pt ON fs.provider = pt.provider AND fs.patient_id = pt.patient_id {'AND fs.as_of = pt.as_of' if history else ''}
        LEFT JOIN fv ON m.provider = fv.provider AND m.model_id = fv.model_id {'AND m.as_of = fv.as_of' if history else ''}
        LEFT JOIN types ON m.provider = types.provider AND m.model_id = types.model_id {'AND m.as_of = types.as_of' if history else ''})
    SELECT *, CAST(CASE WHEN model_type = 'PDX' THEN floor(score / 26.5 * 100)
                        WHEN model_type IN ('Organoid', 'Cell Line') THEN floor(score / 31.5 * 100)
                        ELSE 0 END AS BIGINT) AS mcs
    FROM scored"""


METADATA_SCORE_SQL = f"SELECT provider, model_id, model_type, score, mcs FROM ({scored_models()})"

SCORE_HISTORY_SQL = (f"SELECT provider, model_id, as_of AS release, model_type, mcs "
                     f"FROM ({scored_models(history=True)})")

PROVIDER_COMPLETENESS_SUMMARY_SQL = f"""
SELECT provider, model_type, count(*) AS models, avg(mcs) AS mcs_mean, min(mcs) AS mcs_min, max(mcs) AS mcs_max,
       CAST(quantile_disc(mcs, 0.5) AS BIGINT) AS mcs_median, count(*) FILTER (WHERE mcs = 100) AS full_models
FROM ({scored_models()}) GROUP BY provider, model_type"""

SCORE_SUMMARY_SQL = f"""
WITH s AS (SELECT *, array_to_string(data_types, ',') AS combo FROM ({scored_models()})),
c AS (SELECT provider, model_type, combo, count(*) AS n FROM s GROUP BY ALL),
top AS (SELECT provider, model_type, combo, n FROM (SELECT *, row_number() OVER (PARTITION BY provider, model_type
        ORDER BY n DESC, combo) AS k FROM c) WHERE k = 1)
SELECT s.provider, s.model_type, count(*) AS models, min(score) AS min_score, max(score) AS max_score,
       min(mcs) AS min_mcs, max(mcs) AS max_mcs, any_value(top.combo) AS top_data_types,
       any_value(top.n) AS top_count
FROM s JOIN top USING (provider, model_type) GROUP BY s.provider, s.model_type"""

RANK_MODELS_SQL = f"""
SELECT model_group, CAST(rank AS INTEGER) AS rank, provider, model_id, mcs, CAST(n_types AS INTEGER) AS n_types FROM (
  SELECT *, row_number() OVER (PARTITION BY model_group ORDER BY mcs DESC, n_types DESC, provider, model_id) AS rank
  FROM (SELECT *, CASE WHEN model_type = 'PDX' THEN 'PDX' ELSE 'in vitro' END AS model_group
        FROM ({scored_models()}) WHERE model_type <> 'Other'))
WHERE rank <= 10"""

MODEL_DATA_TYPES_SQL = f"""
SELECT provider, model_id, data_types, CAST(len(data_types) AS INTEGER) AS n_types FROM ({scored_models()})"""
