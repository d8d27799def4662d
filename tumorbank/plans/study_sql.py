"""DuckDB statements stating what the study export and treatment jobs return."""

from __future__ import annotations

from tumorbank.plans.genomics_sql import GENE_INDEX
from tumorbank.plans.sqlparts import clean, current, distinct_rows, filled, missing, models_current
from tumorbank.plans.vocabulary_sql import month_date

_EXPORTED = f"(SELECT * FROM {current('patient_sample', ['sample_id'])} WHERE {filled('model_id')})"

CLINICAL_PATIENTS_SQL = f"""
WITH exp AS (SELECT DISTINCT provider, trim(patient_id) AS patient_id FROM {_EXPORTED})
SELECT pt.provider, pt.patient_id, lower({clean('sex')}) AS sex, {clean('age_at_initial_diagnosis')} AS age,
       CAST(NULL AS VARCHAR) AS os_months, CAST(NULL AS VARCHAR) AS os_status
FROM {current('patient', ['patient_id'])} pt JOIN exp USING (provider, patient_id)"""


def _title(x: str) -> str:
    return (f"array_to_string(list_transform(string_split(lower({x}), ' '), "
            f"lambda w: upper(left(w, 1)) || substr(w, 2)), ' ')")


CLINICAL_SAMPLES_SQL = f"""
WITH ps AS (SELECT provider, sample_id, trim(model_id) AS model_id, {clean('patient_id')} AS patient_id,
                   {_title(clean('diagnosis'))} AS cancer_type, {clean('primary_site')} AS primary_site,
                   CASE WHEN {filled('grade')} THEN grade END AS tumor_grade, source_file, line_no
            FROM {_EXPORTED}),
first_ps AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY provider, model_id
             ORDER BY source_file, line_no) AS k FROM ps) WHERE k = 1),
reg AS (SELECT r.provider, r.sample_id, trim(r.model_id) AS model_id, lower({clean('r.sample_origin')}) AS origin,
               {clean('r.passage')} AS passage, r.source_file, r.line_no
        FROM {current('molecular_sample', ['sample_id', 'platform_id'])} r
        WHERE NOT EXISTS (SELECT 1 FROM ps WHERE ps.provider = r.provider AND ps.sample_id = r.sample_id)),
both_ AS (SELECT provider, sample_id, patient_id, 'patient' AS sample_origin, CAST(NULL AS VARCHAR) AS passage,
                 cancer_type, primary_site, tumor_grade, model_id, 0 AS src, source_file, line_no FROM ps
          UNION ALL
          SELECT reg.provider, reg.sample_id, f.patient_id, reg.origin, reg.passage, f.cancer_type, f.primary_site,
                 f.tumor_grade, reg.model_id, 1, reg.source_file, reg.line_no
          FROM reg JOIN first_ps f ON reg.provider = f.provider AND reg.model_id = f.model_id),
firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY provider, sample_id
           ORDER BY src, source_file, line_no) AS k FROM both_) WHERE k = 1)
SELECT f.provider, f.sample_id, f.patient_id, f.sample_origin, f.passage, f.cancer_type, f.primary_site,
       f.tumor_grade, m.model_type, f.model_id
FROM firsts f LEFT JOIN {models_current()} m ON f.provider = m.provider AND f.model_id = m.model_id"""

SPECIMEN_TIMELINE_SQL = f"""
SELECT provider, trim(patient_id) AS patient_id, 0 AS start_date, CAST(NULL AS INTEGER) AS stop_date,
       'SPECIMEN' AS event_type, sample_id, {clean('collection_site')} AS site
FROM {_EXPORTED}"""

TREATMENT_TIMELINE_SQL = f"""
WITH s AS (SELECT provider, trim(patient_id) AS patient_id, sample_id, {month_date('collection_date')} AS collected
           FROM {current('patient_sample', ['sample_id'])}),
t AS (SELECT provider, trim(patient_id) AS patient_id, source_file, line_no, trim(treatment_name) AS treatment,
             {month_date('treatment_starting_date')} AS started,
             CASE WHEN contains(lower(treatment_duration), 'month')
                  THEN CAST(nullif(regexp_extract(trim(treatment_duration), '^([0-9]+(\\.[0-9]+)?)', 1), '') AS DOUBLE)
                  END AS months
      FROM {distinct_rows('patient_treatment')})
SELECT t.provider, t.patient_id, s.sample_id, t.source_file, t.line_no,
       CAST(coalesce(date_diff('day', s.collected, t.started), 0) AS INTEGER) AS start_date,
       CAST(coalesce(date_diff('day', s.collected, t.started) + CAST(30 * t.months AS INTEGER), 0) AS INTEGER)
           AS stop_date,
       'TREATMENT' AS event_type, t.treatment
FROM t JOIN s ON t.provider = s.provider AND t.patient_id = s.patient_id"""

CASE_LISTS_SQL = f"""
WITH m AS (SELECT DISTINCT provider, list_id, sample_id FROM (
    SELECT provider, 'all' AS list_id, sample_id FROM {_EXPORTED}
    UNION ALL SELECT provider, 'sequenced', trim(sample_id) FROM mutation
    UNION ALL SELECT provider, 'cna', trim(sample_id) FROM cna
    UNION ALL SELECT provider, 'rna_seq', trim(sample_id) FROM expression WHERE rnaseq_fpkm IS NOT NULL)),
cs AS (SELECT a.provider, 'cnaseq' AS list_id, a.sample_id FROM m a JOIN m b
       ON a.provider = b.provider AND a.sample_id = b.sample_id AND a.list_id = 'sequenced' AND b.list_id = 'cna')
SELECT provider, list_id, list_sort(list(sample_id)) AS samples, CAST(count(*) AS INTEGER) AS size
FROM (SELECT * FROM m UNION ALL SELECT * FROM cs) GROUP BY provider, list_id"""


def _matrix(table: str, first: tuple[str, str], second: tuple[str, str]) -> str:
    (c1, n1), (c2, n2) = first, second
    return f"""
WITH meas AS (SELECT provider, CASE WHEN count({c1}) > 0 THEN '{n1}' WHEN count({c2}) > 0 THEN '{n2}' END AS measure
              FROM {table} GROUP BY provider),
v AS (SELECT x.provider, trim(x.sample_id) AS sample_id, x.symbol, x.source_file, x.line_no, meas.measure,
             CASE meas.measure WHEN '{n1}' THEN CAST(x.{c1} AS DOUBLE) ELSE CAST(x.{c2} AS DOUBLE) END AS value
      FROM {table} x JOIN meas ON x.provider = meas.provider WHERE meas.measure IS NOT NULL),
r AS (SELECT v.*, g.ncbi_gene_id, g.approved_symbol FROM v JOIN {GENE_INDEX} g ON upper(trim(v.symbol)) = g.key
      WHERE v.value IS NOT NULL)
SELECT provider, approved_symbol AS hugo_symbol, ncbi_gene_id AS entrez_gene_id, sample_id, measure, value FROM (
  SELECT *, row_number() OVER (PARTITION BY provider, ncbi_gene_id, sample_id ORDER BY source_file, line_no) AS k
  FROM r) WHERE k = 1"""


CNA_MATRIX_SQL = _matrix("cna", ("log2r_cna", "log2"), ("gistic_value", "gistic"))
EXPRESSION_MATRIX_SQL = _matrix("expression", ("rnaseq_fpkm", "fpkm"), ("z_score", "zscore"))

_REF = "(CASE WHEN ref_allele = '-' THEN '' ELSE coalesce(ref_allele, '') END)"
_ALT = "(CASE WHEN alt_allele = '-' THEN '' ELSE coalesce(alt_allele, '') END)"
_VT = (f"(CASE WHEN length({_REF}) = 1 AND length({_ALT}) = 1 THEN 'SNP' WHEN length({_REF}) = 0 THEN 'INS' "
       f"WHEN length({_ALT}) = 0 THEN 'DEL' ELSE 'ONP' END)")
_CONS = "trim(lower(split_part(consequence, ',', 1)))"
MUTATION_MAF_SQL = f"""
SELECT m.source_file, m.line_no, coalesce(g.approved_symbol, m.symbol) AS hugo_symbol, g.ncbi_gene_id AS entrez_gene_id,
       'GRCh38' AS ncbi_build, m.seq_start_position AS start_position,
       m.seq_start_position + greatest(length({_REF}), length({_ALT})) - 1 AS end_position,
       {_VT} AS variant_type,
       CASE {_CONS}
         WHEN 'missense_variant' THEN 'Missense_Mutation' WHEN 'synonymous_variant' THEN 'Silent'
         WHEN 'stop_gained' THEN 'Nonsense_Mutation'
         WHEN 'frameshift_variant' THEN CASE WHEN {_VT} = 'INS' THEN 'Frame_Shift_Ins' ELSE 'Frame_Shift_Del' END
         WHEN 'inframe_insertion' THEN 'In_Frame_Ins' WHEN 'inframe_deletion' THEN 'In_Frame_Del'
         WHEN 'splice_acceptor_variant' THEN 'Splice_Site' WHEN 'splice_donor_variant' THEN 'Splice_Site'
         WHEN 'splice_region_variant' THEN 'Splice_Region' WHEN 'intron_variant' THEN 'Intron'
         WHEN '3_prime_utr_variant' THEN '3''UTR' WHEN '5_prime_utr_variant' THEN '5''UTR'
         WHEN 'start_lost' THEN 'Translation_Start_Site' WHEN 'stop_lost' THEN 'Nonstop_Mutation'
         WHEN 'upstream_gene_variant' THEN '5''Flank' WHEN 'downstream_gene_variant' THEN '3''Flank'
         WHEN 'intergenic_variant' THEN 'IGR' ELSE 'Unknown' END AS variant_classification
FROM {distinct_rows('mutation')} m LEFT JOIN {GENE_INDEX} g ON upper(trim(m.symbol)) = g.key
WHERE m.seq_start_position IS NOT NULL"""

_COMPONENTS = (f"list_transform(list_filter(list_transform(string_split(treatment_name, '+'), lambda x: trim(x)), "
               f"lambda x: NOT {missing('x')}), lambda x: lower(x))")
DRUG_VOCABULARY_SQL = f"""
SELECT drug, count(DISTINCT name) AS regimens, count(*) AS rows, count(DISTINCT provider) AS providers
FROM (SELECT provider, trim(treatment_name) AS name, unnest(list_distinct({_COMPONENTS})) AS drug
      FROM patient_treatment WHERE treatment_name IS NOT NULL)
GROUP BY drug"""

PATIENT_TIMELINE_SQL = f"""
WITH s AS (SELECT provider, trim(patient_id) AS patient_id, 'collection' AS event, trim(sample_id) AS name,
                  {month_date('collection_date')} AS d, 0 AS days, source_file, line_no
           FROM {distinct_rows('patient_sample')}),
t AS (SELECT provider, trim(patient_id) AS patient_id, 'treatment' AS event, trim(treatment_name) AS name,
             {month_date('treatment_starting_date')} AS d,
             coalesce(30 * CAST(nullif(regexp_extract(lower(trim(treatment_duration)), '^([0-9]+)', 1), '') AS INTEGER),
                      30) AS days, source_file, line_no
      FROM {distinct_rows('patient_treatment')}
      WHERE NOT {missing('treatment_duration')} AND NOT contains(lower(trim(treatment_duration)), 'ongoing')
        AND NOT contains(treatment_duration, '+')),
e AS (SELECT * FROM s WHERE d IS NOT NULL UNION ALL SELECT * FROM t WHERE d IS NOT NULL),
z AS (SELECT provider, patient_id, min(d) AS d0 FROM e GROUP BY ALL
      HAVING count(*) FILTER (WHERE event = 'collection') > 0)
SELECT e.provider, e.patient_id, e.event, e.name, CAST(date_diff('day', z.d0, e.d) AS INTEGER) AS start_day,
       CAST(date_diff('day', z.d0, e.d) + e.days AS INTEGER) AS end_day, e.source_file, e.line_no
FROM e JOIN z ON e.provider = z.provider AND e.patient_id = z.patient_id"""

DOSE_SUMMARY_SQL = r"""
WITH t AS (SELECT DISTINCT * FROM drug_dosing),
d AS (SELECT *, regexp_replace(lower(trim(treatment_name)), '\s*\+\s*', '+', 'g') AS drug, lower(trim(treatment_response)) AS r,
             list_filter(list_transform(regexp_split_to_array(coalesce(treatment_dose, ''), '[,+]'), lambda x: regexp_replace(x, 'mg/kg|\s', '', 'gi')),
                         lambda x: regexp_full_match(x, '[0-9]+(\.[0-9]+)?')) AS n
      FROM t WHERE NOT coalesce(contains(lower(treatment_dose), 'ml'), false))
SELECT drug, count(*) AS trials, count(*) FILTER (len(n) > 0) AS dosed, avg(coalesce(list_avg(list_transform(n, lambda x: x::DOUBLE)), 0)) AS mean_dose,
       count(*) FILTER (r = 'complete response') AS complete_response, count(*) FILTER (r = 'partial response') AS partial_response,
       count(*) FILTER (r = 'stable disease') AS stable_disease, count(*) FILTER (r = 'progressive disease') AS progressive_disease,
       count(*) FILTER (r IS NULL OR r NOT IN ('complete response', 'partial response', 'stable disease', 'progressive disease')) AS other_response
FROM d GROUP BY drug"""

NEAREST_COLLECTION_SQL = f"""
WITH s AS (SELECT provider, trim(patient_id) AS p, sample_id, {month_date('collection_date')} AS d
           FROM {current('patient_sample', ['sample_id'])} WHERE sample_id <> ''),
t AS (SELECT source_file, line_no, provider, trim(patient_id) AS p, {month_date('treatment_starting_date')} AS d
      FROM {distinct_rows('patient_treatment')})
SELECT t.source_file, t.line_no, t.provider, t.p AS patient_id, s.sample_id, CAST(t.d - s.d AS INTEGER) AS days
FROM t LEFT JOIN s ON s.provider = t.provider AND s.p = t.p AND t.p <> '' AND s.d IS NOT NULL AND t.d IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY t.source_file, t.line_no ORDER BY abs(t.d - s.d), s.d, s.sample_id) = 1"""
