"""DuckDB statements stating what the catalogue jobs return (see :mod:`tumorbank.plans.catalogue`)."""

from __future__ import annotations

from tumorbank.plans.scoring_sql import scored_models
from tumorbank.plans.sqlparts import (
    blank,
    current,
    data_type,
    distinct_rows,
    filled,
    missing,
    models_current,
    relkey,
)
from tumorbank.sources.tables import TEMPLATE_COLUMNS

_PS_FIELDS = ["sample_id", "patient_id", "collection_date", "collection_event", "months_since_collection_1",
              "age_in_years_at_collection", "diagnosis", "tumour_type", "primary_site", "collection_site", "stage",
              "staging_system", "grade", "grading_system", "virology_status", "sharable",
              "treatment_naive_at_collection", "treated_at_collection", "treated_prior_to_collection", "model_id"]

FIELD_COMPLETENESS_SQL = f"""
WITH c AS {current('patient_sample', ['sample_id'])},
tot AS (SELECT provider, count(*) AS total FROM c GROUP BY provider),
long AS (SELECT provider, field, missing FROM (
    SELECT provider, {', '.join(f"count(*) FILTER (WHERE {missing(f)}) AS {f}" for f in _PS_FIELDS)}
    FROM c GROUP BY provider) UNPIVOT (missing FOR field IN ({', '.join(_PS_FIELDS)})))
SELECT long.provider, field, missing, total - missing AS available, total,
       100.0 * (1 - missing / total) AS completeness
FROM long JOIN tot USING (provider)"""

VALUE_PROFILE_SQL = """
SELECT field, provider, value, count(*) AS rows FROM (
  SELECT 'patient.sex' AS field, provider, lower(trim(sex)) AS value FROM patient
  UNION ALL SELECT 'patient.ethnicity', provider, lower(trim(ethnicity)) FROM patient
  UNION ALL SELECT 'patient_sample.tumour_type', provider, lower(trim(tumour_type)) FROM patient_sample
  UNION ALL SELECT 'patient_sample.primary_site', provider, lower(trim(primary_site)) FROM patient_sample
  UNION ALL SELECT 'patient_sample.diagnosis', provider, lower(trim(diagnosis)) FROM patient_sample
  UNION ALL SELECT 'patient_sample.grade', provider, lower(trim(grade)) FROM patient_sample
  UNION ALL SELECT 'patient_sample.stage', provider, lower(trim(stage)) FROM patient_sample)
GROUP BY ALL"""

DENORMALISED_CATALOGUE_SQL = f"""
WITH s AS (SELECT provider, trim(patient_id) AS patient_id, sample_id, trim(model_id) AS model_id
           FROM {current('patient_sample', ['sample_id'])}),
p AS (SELECT provider, patient_id FROM {current('patient', ['patient_id'])}),
m AS (SELECT provider, model_id FROM {models_current()}),
sp AS (SELECT coalesce(s.provider, p.provider) AS provider, coalesce(p.patient_id, s.patient_id) AS patient_id,
              s.sample_id, s.model_id, p.patient_id IS NOT NULL AS has_patient, s.sample_id IS NOT NULL AS has_sample
       FROM s FULL JOIN p ON s.provider = p.provider AND s.patient_id = p.patient_id)
SELECT coalesce(sp.provider, m.provider) AS provider, sp.patient_id, sp.sample_id,
       coalesce(m.model_id, sp.model_id) AS model_id, coalesce(sp.has_patient, false) AS has_patient,
       coalesce(sp.has_sample, false) AS has_sample, m.model_id IS NOT NULL AS has_model
FROM sp FULL JOIN m ON sp.provider = m.provider AND sp.model_id = m.model_id"""

RECONCILE_MODELS_SQL = f"""
WITH l AS (SELECT provider, trim(model_id) AS model_id, count(*) AS sample_rows
           FROM {distinct_rows('patient_sample')} WHERE NOT {blank('model_id')} GROUP BY ALL),
r AS (SELECT DISTINCT provider, trim(model_id) AS model_id FROM pdx_model
      UNION SELECT DISTINCT provider, trim(model_id) FROM cell_model)
SELECT coalesce(l.provider, r.provider) AS provider, coalesce(l.model_id, r.model_id) AS model_id,
       CASE WHEN l.model_id IS NOT NULL AND r.model_id IS NOT NULL THEN 'both'
            WHEN l.model_id IS NOT NULL THEN 'samples_only' ELSE 'models_only' END AS side,
       coalesce(l.sample_rows, 0) AS sample_rows
FROM l FULL JOIN r ON l.provider = r.provider AND l.model_id = r.model_id"""

MODELS_WITH_ALL_DATA_SQL = f"""
SELECT provider, model_id, status, CAST(n_types AS INTEGER) AS n_types FROM (
  SELECT *, CASE WHEN list_contains(data_types, 'mutation') AND list_contains(data_types, 'copy number alteration')
                  AND list_contains(data_types, 'expression') THEN 'all_three'
             WHEN NOT (list_contains(data_types, 'mutation') OR list_contains(data_types, 'copy number alteration')
                  OR list_contains(data_types, 'expression')) THEN 'none' END AS status
  FROM ({scored_models()})) WHERE status IS NOT NULL"""

DATA_TYPE_OVERLAP_SQL = f"""
SELECT model_type, has_mutation, has_cna, has_expression, count(*) AS models FROM (
  SELECT model_type, list_contains(data_types, 'mutation') AS has_mutation,
         list_contains(data_types, 'copy number alteration') AS has_cna,
         list_contains(data_types, 'expression') AS has_expression FROM ({scored_models()}))
WHERE has_mutation OR has_cna OR has_expression GROUP BY ALL"""

_REG_TYPED = f"""(SELECT reg.provider, trim(reg.model_id) AS model_id, reg.sample_id, reg.platform_id,
        plat.data_type, plat.library_strategy, plat.instrument_model
     FROM {current('molecular_sample', ['sample_id', 'platform_id'])} reg
     JOIN (SELECT DISTINCT ON (provider, trim(platform_id)) provider, trim(platform_id) AS platform_id,
                  {data_type()} AS data_type, trim(library_strategy) AS library_strategy,
                  trim(instrument_model) AS instrument_model FROM platform) plat
       ON reg.provider = plat.provider AND reg.platform_id = plat.platform_id)"""

_CATALOGUED = ("(SELECT DISTINCT provider, trim(model_id) AS model_id FROM pdx_model "
               "UNION SELECT DISTINCT provider, trim(model_id) FROM cell_model)")

DATA_TYPE_COVERAGE_SQL = f"""
WITH r AS {_REG_TYPED},
long AS (SELECT DISTINCT provider, model_id, dimension, value FROM (
    SELECT provider, model_id, 'data_type' AS dimension, data_type AS value FROM r
    UNION ALL SELECT provider, model_id, 'library_strategy', library_strategy FROM r
    UNION ALL SELECT provider, model_id, 'instrument_model', instrument_model FROM r) WHERE value IS NOT NULL),
cat AS {_CATALOGUED},
n AS (SELECT count(*) AS n FROM cat)
SELECT dimension, value, count(c.model_id) AS models, count(c.model_id) / any_value(n.n) AS share,
       count(*) FILTER (WHERE c.model_id IS NULL) / count(*) AS unregistered_share
FROM long LEFT JOIN cat c ON long.provider = c.provider AND long.model_id = c.model_id, n
GROUP BY dimension, value"""

PROVIDER_DATA_INVENTORY_SQL = f"""
WITH r AS (SELECT * FROM {_REG_TYPED} WHERE data_type IS NOT NULL),
cat AS {_CATALOGUED}
SELECT r.provider, r.data_type, r.platform_id, count(DISTINCT r.sample_id) AS samples,
       count(DISTINCT r.model_id) AS models, count(DISTINCT c.model_id) AS linked_models,
       count(DISTINCT r.sample_id) FILTER (WHERE c.model_id IS NULL) AS unlinked_samples
FROM r LEFT JOIN cat c ON r.provider = c.provider AND r.model_id = c.model_id
GROUP BY r.provider, r.data_type, r.platform_id"""

RELEASE_COUNTS_SQL = f"""
WITH items AS (
  SELECT 'models' AS measure, provider, model_type AS category, model_id AS item FROM {models_current()}
  UNION ALL SELECT 'samples', provider, lower(trim(sample_origin)), trim(sample_id) FROM molecular_sample
  UNION ALL SELECT 'data_points', provider, 'mutation', source_file || '#' || line_no FROM mutation
  UNION ALL SELECT 'data_points', provider, 'cna', source_file || '#' || line_no FROM cna
  UNION ALL SELECT 'data_points', provider, 'expression', source_file || '#' || line_no FROM expression)
SELECT measure, provider, category, count(DISTINCT item) AS count FROM items GROUP BY ALL
UNION ALL SELECT measure, provider, 'total', count(DISTINCT item) FROM items GROUP BY ALL
UNION ALL SELECT measure, 'total', 'total', count(DISTINCT provider || '#' || item) FROM items GROUP BY ALL"""

FIRST_RELEASE_PER_MODEL_SQL = f"""
SELECT provider, model_id, arg_min(release, {relkey()}) AS first_release, arg_max(release, {relkey()}) AS last_release,
       count(DISTINCT release) AS releases,
       CASE WHEN bool_or(sheet = 'pdx_model') THEN 'pdx_model' ELSE 'cell_model' END AS model_sheet,
       'available' AS model_availability
FROM (SELECT provider, trim(model_id) AS model_id, release, 'pdx_model' AS sheet FROM pdx_model
      UNION ALL SELECT provider, trim(model_id), release, 'cell_model' FROM cell_model)
GROUP BY provider, model_id"""

MODEL_PASSAGES_SQL = f"""
SELECT provider, model_id, passages, origins, array_to_string(passages, ',') AS passage_text, samples FROM (
  SELECT provider, trim(model_id) AS model_id,
         coalesce(list_sort(list_distinct(list(trim(passage)) FILTER (WHERE {filled('passage')}))), []) AS passages,
         list_sort(list_distinct(list(lower(trim(sample_origin))))) AS origins,
         count(DISTINCT sample_id) AS samples
  FROM {current('molecular_sample', ['sample_id', 'platform_id'])} GROUP BY ALL)"""

LATEST_PASSAGE_SAMPLE_SQL = f"""
SELECT provider, model_id, sample_id, platform_id, passage, passage_value FROM (
  SELECT *, row_number() OVER (PARTITION BY provider, model_id
                               ORDER BY passage_value DESC NULLS LAST, sample_id, platform_id) AS k
  FROM (SELECT provider, trim(model_id) AS model_id, sample_id, platform_id, passage,
               CASE WHEN regexp_matches(trim(passage), '^[Pp]?[0-9]+(\\.0)?$')
                    THEN CAST(regexp_extract(trim(passage), '([0-9]+)', 1) AS BIGINT) END AS passage_value
        FROM {current('molecular_sample', ['sample_id', 'platform_id'])}))
WHERE k = 1"""

DUPLICATE_KEY_ROWS_SQL = f"""
SELECT provider, release, sample_id, source_file, line_no, patient_id, model_id, copies FROM (
  SELECT provider, release, trim(sample_id) AS sample_id, source_file, line_no, patient_id, model_id,
         count(*) OVER (PARTITION BY provider, release, trim(sample_id)) AS copies
  FROM {distinct_rows('patient_sample')}) WHERE copies > 1"""

NEW_REGISTRY_KEYS_SQL = f"""
WITH r AS (SELECT provider, trim(sample_id) AS sample_id, platform_id, trim(model_id) AS model_id,
                  {relkey()} AS rk, source_file, line_no FROM molecular_sample),
latest AS (SELECT max(rk) AS rk FROM r),
keys AS (SELECT provider, sample_id, platform_id FROM r GROUP BY ALL HAVING min(rk) = (SELECT rk FROM latest))
SELECT provider, sample_id, platform_id, arg_min(model_id, source_file || lpad(CAST(line_no AS VARCHAR), 20, '0'))
       AS model_id
FROM r JOIN keys USING (provider, sample_id, platform_id) GROUP BY ALL"""

REPLACE_VALIDATION_GROUPS_SQL = f"""
SELECT provider, model_id, validation_technique, description, passages_tested, release, source_file, line_no FROM (
  SELECT * REPLACE (trim(model_id) AS model_id),
         {relkey()} = max({relkey()}) OVER (PARTITION BY provider, trim(model_id)) AS keep
  FROM {distinct_rows('model_validation')}) WHERE keep"""

PUBLICATION_INDEX_SQL = f"""
WITH m AS (SELECT provider, model_id, publications FROM {current('pdx_model', ['model_id'])}
           UNION ALL SELECT provider, model_id, publications FROM {current('cell_model', ['model_id'])}),
items AS (SELECT provider, model_id,
                 trim(regexp_replace(trim(unnest(regexp_split_to_array(publications, '[;,]'))), '^(?i)pmid:', ''))
                 AS pmid FROM m WHERE publications IS NOT NULL)
SELECT pmid, list_sort(list_distinct(list(provider || '/' || model_id))) AS models,
       CAST(len(list_distinct(list(provider || '/' || model_id))) AS INTEGER) AS n_models,
       count(DISTINCT provider) AS providers
FROM items WHERE regexp_matches(pmid, '^[0-9]+$') GROUP BY pmid"""

STR_PROFILE_TABLE_SQL = f"""
WITH c AS (SELECT provider, model_id, comments FROM {current('cell_model', ['model_id'])}
           WHERE contains(comments, 'STR Profile:')),
items AS (SELECT provider, model_id, generate_subscripts(parts, 1) AS pos, unnest(parts) AS item FROM (
    SELECT provider, model_id,
           string_split(split_part(comments, 'STR Profile:', -1), ';') AS parts FROM c)),
kv AS (SELECT provider, model_id, pos,
              trim(regexp_replace(split_part(item, ':', 1), '\\([^)]*\\)', '', 'g')) AS locus,
              trim(regexp_replace(substr(item, strpos(item, ':') + 1), '\\([^)]*\\)', '', 'g')) AS alleles
       FROM items WHERE contains(item, ':'))
SELECT provider, model_id, locus, arg_min(alleles, pos) AS alleles FROM kv GROUP BY ALL"""

MISSING_ETHNICITY_REPORT_SQL = f"""
WITH s AS ({scored_models()}),
m AS (SELECT m.provider, m.model_id, m.model_type FROM {models_current()} m),
fs AS (SELECT * FROM (SELECT provider, trim(model_id) AS model_id, trim(patient_id) AS patient_id,
        row_number() OVER (PARTITION BY provider, trim(model_id) ORDER BY source_file, line_no) AS k
        FROM {current('patient_sample', ['sample_id'])} WHERE model_id IS NOT NULL AND trim(model_id) <> '')
       WHERE k = 1),
pt AS {current('patient', ['patient_id'])},
per AS (SELECT m.provider, m.model_type, count(*) AS models,
               count(*) FILTER (WHERE {missing('pt.ethnicity')}) AS missing_ethnicity
        FROM m LEFT JOIN fs ON m.provider = fs.provider AND m.model_id = fs.model_id
        LEFT JOIN pt ON fs.provider = pt.provider AND fs.patient_id = pt.patient_id GROUP BY ALL),
grid AS (SELECT DISTINCT provider, t AS model_type FROM m, (VALUES ('PDX'), ('Organoid'), ('Cell Line'),
         ('Other')) v(t))
SELECT grid.provider, grid.model_type, coalesce(models, 0) AS models,
       coalesce(missing_ethnicity, 0) AS missing_ethnicity,
       CASE WHEN coalesce(models, 0) > 0 THEN missing_ethnicity / models END AS share
FROM grid LEFT JOIN per USING (provider, model_type)"""

MODEL_VIEW_SQL = f"""
WITH m AS {models_current()},
pdxc AS (SELECT provider, model_id, passage_number FROM {current('pdx_model', ['model_id'])}),
cellc AS (SELECT provider, model_id, passage_number FROM {current('cell_model', ['model_id'])}),
fs AS (SELECT * FROM (SELECT provider, trim(model_id) AS model_id, trim(patient_id) AS patient_id, sample_id,
        diagnosis, primary_site,
        row_number() OVER (PARTITION BY provider, trim(model_id) ORDER BY source_file, line_no) AS k
        FROM {current('patient_sample', ['sample_id'])} WHERE model_id IS NOT NULL AND trim(model_id) <> '')
       WHERE k = 1),
pt AS {current('patient', ['patient_id'])},
fv AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY provider, model_id ORDER BY source_file, line_no)
        AS k FROM {current('model_validation', ['model_id', 'validation_technique'])}) WHERE k = 1)
SELECT m.provider, m.model_id, m.model_sheet, fs.sample_id, fs.patient_id, pt.sex, pt.ethnicity, fs.diagnosis,
       fs.primary_site, fv.validation_technique,
       CASE WHEN m.model_sheet = 'pdx_model' THEN pdxc.passage_number ELSE cellc.passage_number END AS passage_number
FROM m LEFT JOIN fs ON m.provider = fs.provider AND m.model_id = fs.model_id
LEFT JOIN pt ON fs.provider = pt.provider AND fs.patient_id = pt.patient_id
LEFT JOIN fv ON m.provider = fv.provider AND m.model_id = fv.model_id
LEFT JOIN pdxc ON m.provider = pdxc.provider AND m.model_id = pdxc.model_id
LEFT JOIN cellc ON m.provider = cellc.provider AND m.model_id = cellc.model_id"""


def _release_changes_sql(sheets: dict[str, str]) -> str:
    parts = []
    for sheet, key in sheets.items():
        fields = [c for c in TEMPLATE_COLUMNS[sheet] if c != key]
        values = ", ".join(f"{{'f': '{c}', 'v': nullif(trim({c}), '')}}" for c in fields)
        parts.append(f"""SELECT '{sheet}' AS sheet, provider, k AS key, release, previous_release, n.f AS field, o.v AS old_value, n.v AS new_value FROM (
  SELECT provider, k, release, previous_release, unnest(old) AS o, unnest(new) AS n FROM (
    SELECT *, lag(new) OVER w AS old, lag(release) OVER w AS previous_release FROM (
      SELECT DISTINCT ON (provider, trim({key}), release) provider, trim({key}) AS k, release, [{values}] AS new FROM {sheet}
      WHERE trim({key}) <> '' ORDER BY provider, trim({key}), release, source_file, line_no)
    WINDOW w AS (PARTITION BY provider, k ORDER BY {relkey()})) WHERE old IS NOT NULL) WHERE o.v IS DISTINCT FROM n.v""")
    return " UNION ALL ".join(parts)


RELEASE_CHANGES_SQL = _release_changes_sql({"patient": "patient_id", "patient_sample": "sample_id", "pdx_model": "model_id", "cell_model": "model_id"})
