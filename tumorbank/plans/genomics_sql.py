"""DuckDB statements stating what the gene and variant jobs return (see :mod:`tumorbank.plans.genomics`)."""

from __future__ import annotations

import math

from tumorbank.plans.sqlparts import blank, current, distinct_rows

# Lookup of a trimmed, upper-cased name to its gene: approved, then previous, then alias; smallest id per level.
GENE_INDEX = """(SELECT key, level, ncbi_gene_id, approved_symbol, refseq_ids, chromosome, start_position,
        end_position FROM (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY rank, ncbi_gene_id) AS k FROM (
        SELECT upper(trim(approved_symbol)) AS key, 1 AS rank, 'approved' AS level, * FROM gene_names
        UNION ALL BY NAME
        SELECT upper(trim(unnest(string_split(previous_symbols, ',')))) AS key, 2 AS rank, 'previous' AS level, *
        FROM gene_names WHERE previous_symbols IS NOT NULL
        UNION ALL BY NAME
        SELECT upper(trim(unnest(string_split(alias_symbols, ',')))) AS key, 3 AS rank, 'alias' AS level, *
        FROM gene_names WHERE alias_symbols IS NOT NULL) WHERE key <> '')
  WHERE k = 1)"""

RESOLVE_SYMBOLS_SQL = f"""
WITH m AS (SELECT provider, symbol, count(*) AS rows FROM {distinct_rows('mutation')} WHERE symbol IS NOT NULL
           GROUP BY ALL)
SELECT m.provider, m.symbol, g.approved_symbol, g.ncbi_gene_id, g.refseq_ids, coalesce(g.level, 'none') AS level,
       m.rows
FROM m LEFT JOIN {GENE_INDEX} g ON upper(trim(m.symbol)) = g.key"""

ANNOTATE_LOCATIONS_SQL = f"""
WITH c AS (SELECT source_file, line_no, symbol, upper(trim(symbol)) AS k1,
                  regexp_replace(upper(trim(symbol)), '\\.[0-9]+$', '') AS k2 FROM {distinct_rows('cna')}),
g AS {GENE_INDEX}
SELECT c.source_file, c.line_no, c.symbol,
       coalesce(g1.ncbi_gene_id, g2.ncbi_gene_id) AS ncbi_gene_id,
       coalesce(g1.approved_symbol, g2.approved_symbol) AS approved_symbol,
       coalesce(g1.chromosome, g2.chromosome) AS chromosome,
       coalesce(g1.start_position, g2.start_position) AS start_position,
       coalesce(g1.end_position, g2.end_position) AS end_position,
       coalesce(g1.level, g2.level, 'none') AS level
FROM c LEFT JOIN g g1 ON c.k1 = g1.key
LEFT JOIN g g2 ON g1.key IS NULL AND c.k2 <> c.k1 AND c.k2 = g2.key"""

LIFT_BY_ENSEMBL_SQL = f"""
SELECT e.source_file, e.line_no, e.ens AS ensembl_gene_id, g.ncbi_gene_id, g.chromosome,
       CASE WHEN trim(g.strand) IN ('1', '+') THEN '+' WHEN trim(g.strand) IN ('-1', '-') THEN '-' END AS strand,
       g.start_position, g.end_position
FROM (SELECT source_file, line_no, split_part(trim(ensembl_gene_id), '.', 1) AS ens
      FROM {distinct_rows('expression')}) e
LEFT JOIN gene_names g ON e.ens = g.ensembl_gene_id"""

QUARANTINE_UNLOCATED_VARIANTS_SQL = f"""
SELECT provider, count(*) FILTER (WHERE NOT q) AS kept, count(*) FILTER (WHERE q) AS quarantined,
       count(*) FILTER (WHERE nc) AS no_chromosome, count(*) FILTER (WHERE ns) AS no_symbol,
       count(*) FILTER (WHERE q) / count(*) AS share
FROM (SELECT provider, {blank('chromosome')} AS nc, {blank('symbol')} AS ns,
             {blank('chromosome')} OR {blank('symbol')} AS q FROM {distinct_rows('mutation')})
GROUP BY provider"""

_CHROM = "upper(regexp_replace(trim(chromosome), '^(?i)chr', ''))"
FILTER_STANDARD_CHROMOSOMES_SQL = f"""
SELECT provider, {_CHROM} AS chromosome, count(*) AS rows,
       coalesce({_CHROM} IN ({', '.join(f"'{c}'" for c in [*map(str, range(1, 23)), 'X', 'Y'])}), false) AS standard
FROM {distinct_rows('mutation')} GROUP BY ALL"""

NORMALISE_LOCUS_SQL = f"""
SELECT source_file, line_no, regexp_replace(trim(chromosome), '^(?i)chr', '') AS chromosome,
       CASE WHEN lower(trim(strand)) IN ('1', '+', 'plus') THEN '+'
            WHEN lower(trim(strand)) IN ('-1', '-', 'minus') THEN '-' END AS strand,
       split_part(trim(ensembl_gene_id), '.', 1) AS ensembl_gene_id
FROM {distinct_rows('mutation')}"""

_AA = "regexp_replace(regexp_replace(trim(amino_acid_change), '^p\\.', ''), '([0-9])\\.0([^0-9]|$)', '\\1\\2', 'g')"
REPAIR_PROTEIN_CHANGES_SQL = f"""
SELECT source_file, line_no, CASE WHEN amino_acid_change IS NOT NULL THEN 'p.' || {_AA} END AS protein_change,
       CAST(nullif(regexp_extract({_AA}, '([0-9]+)', 1), '') AS BIGINT) AS protein_position
FROM {distinct_rows('mutation')}"""

CNA_RATIOS_SQL = f"""
SELECT source_file, line_no, log2r_cna, pow(2.0, log2r_cna) AS fold_change, log2r_cna * {math.log10(2.0)!r} AS log10r
FROM {distinct_rows('cna')}"""

FILL_MEASURES_SQL = f"""
SELECT source_file, line_no, coalesce(log10r_cna, 0) AS log10r_cna, coalesce(log2r_cna, 0) AS log2r_cna,
       coalesce(fold_change, 0) AS fold_change, coalesce(gistic_value, 0) AS gistic_value,
       coalesce(picnic_value, 0) AS picnic_value, seq_start_position
FROM {distinct_rows('cna')}"""

GENE_MUTATION_FREQUENCY_SQL = f"""
WITH reg AS (SELECT provider, sample_id, trim(platform_id) AS platform_id, trim(model_id) AS model_id
             FROM {current('molecular_sample', ['sample_id', 'platform_id'])}),
m AS (SELECT m.provider, m.symbol, reg.model_id FROM mutation m JOIN reg
      ON m.provider = reg.provider AND trim(m.sample_id) = reg.sample_id AND trim(m.platform_id) = reg.platform_id),
tot AS (SELECT provider, count(DISTINCT model_id) AS n FROM m GROUP BY provider)
SELECT m.provider, g.ncbi_gene_id, g.approved_symbol, count(DISTINCT m.model_id) AS models,
       count(DISTINCT m.model_id) / any_value(tot.n) AS share
FROM m JOIN {GENE_INDEX} g ON upper(trim(m.symbol)) = g.key JOIN tot ON m.provider = tot.provider
GROUP BY m.provider, g.ncbi_gene_id, g.approved_symbol"""

CONTAINMENT_ID_MATCH_SQL = f"""
WITH raw AS (SELECT provider, trim(sample_id) AS raw_id, count(*) AS rows FROM {distinct_rows('mutation')}
             GROUP BY ALL),
known AS (SELECT DISTINCT provider, trim(sample_id) AS sample_id FROM molecular_sample),
cand AS (SELECT raw.provider, raw.raw_id, known.sample_id,
                row_number() OVER (PARTITION BY raw.provider, raw.raw_id
                                   ORDER BY known.sample_id = raw.raw_id DESC, length(known.sample_id) DESC,
                                            known.sample_id) AS k
         FROM raw JOIN known ON raw.provider = known.provider AND contains(raw.raw_id, known.sample_id))
SELECT raw.provider, raw.raw_id, cand.sample_id,
       CASE WHEN cand.sample_id IS NULL THEN 'none' WHEN cand.sample_id = raw.raw_id THEN 'exact'
            ELSE 'contained' END AS match, raw.rows
FROM raw LEFT JOIN cand ON raw.provider = cand.provider AND raw.raw_id = cand.raw_id AND cand.k = 1"""

_FACT_KEYS = " UNION ALL ".join(
    f"SELECT '{k}' AS fact_table, provider, trim(sample_id) AS sample_id, trim(platform_id) AS platform_id "
    f"FROM {distinct_rows(k)}" for k in ("mutation", "cna", "expression"))

AUDIT_REGISTRY_SQL = f"""
WITH reg AS (SELECT provider, sample_id, trim(platform_id) AS platform_id, trim(model_id) AS model_id
             FROM {current('molecular_sample', ['sample_id', 'platform_id'])}),
plat AS (SELECT DISTINCT provider, trim(platform_id) AS platform_id,
                CASE WHEN lower(trim(molecular_characterisation_type)) IN ('mutation', 'mut') THEN 'mutation'
                     WHEN lower(trim(molecular_characterisation_type)) IN ('copy number alteration', 'cna') THEN 'cna'
                     WHEN lower(trim(molecular_characterisation_type)) = 'expression' THEN 'expression' END
                AS fact_table FROM platform),
facts AS (SELECT fact_table, provider, sample_id, platform_id, count(*) AS n FROM ({_FACT_KEYS}) GROUP BY ALL)
SELECT reg.provider, reg.sample_id, reg.platform_id, reg.model_id, plat.fact_table,
       coalesce(facts.n, 0) AS fact_rows, coalesce(facts.n, 0) > 0 AS has_data
FROM reg JOIN plat ON reg.provider = plat.provider AND reg.platform_id = plat.platform_id
LEFT JOIN facts ON facts.fact_table = plat.fact_table AND facts.provider = reg.provider
     AND facts.sample_id = reg.sample_id AND facts.platform_id = reg.platform_id
WHERE plat.fact_table IS NOT NULL"""

OVERLAP_GENES_SQL = f"""
WITH m AS (SELECT source_file, line_no, regexp_replace(trim(chromosome), '^(?i)chr', '') AS chromosome,
                  seq_start_position FROM {distinct_rows('mutation')}),
hits AS (SELECT m.source_file, m.line_no, g.ncbi_gene_id, g.approved_symbol, g.start_position,
                count(*) OVER (PARTITION BY m.source_file, m.line_no) AS n,
                row_number() OVER (PARTITION BY m.source_file, m.line_no ORDER BY g.start_position, g.ncbi_gene_id)
                AS k
         FROM m JOIN gene_names g ON m.chromosome = regexp_replace(trim(g.chromosome), '^(?i)chr', '')
         AND g.start_position <= m.seq_start_position + 100 AND g.end_position >= m.seq_start_position - 100)
SELECT m.source_file, m.line_no, m.chromosome, m.seq_start_position, hits.ncbi_gene_id, hits.approved_symbol,
       coalesce(hits.n, 0) AS overlapping
FROM m LEFT JOIN hits ON m.source_file = hits.source_file AND m.line_no = hits.line_no AND hits.k = 1"""

APPEND_NEW_MUTATION_SAMPLES_SQL = f"""
WITH d AS (SELECT source_file, line_no, provider, trim(sample_id) AS sample_id, symbol,
                  ends_with(source_file, '_0.tsv') AS old FROM {distinct_rows('mutation')}),
olds AS (SELECT DISTINCT provider, sample_id FROM d WHERE old)
SELECT source_file, line_no, provider, sample_id, symbol, 'old' AS origin FROM d WHERE old
UNION ALL
SELECT source_file, line_no, provider, sample_id, symbol, 'new' FROM d
WHERE NOT old AND NOT EXISTS (SELECT 1 FROM olds WHERE olds.provider = d.provider AND olds.sample_id = d.sample_id)"""

FPKM_TO_TPM_SQL = f"""
SELECT source_file, line_no, provider, sample_id, platform_id, symbol, rnaseq_fpkm,
       CASE WHEN s <> 0 THEN rnaseq_fpkm * 1000000.0 / s END AS tpm
FROM (SELECT *, sum(rnaseq_fpkm) OVER (PARTITION BY provider, sample_id, platform_id) AS s
      FROM {distinct_rows('expression')} WHERE rnaseq_fpkm IS NOT NULL)"""

RESCALE_TPM_SQL = f"""
SELECT source_file, line_no, provider, sample_id, platform_id, rnaseq_tpm,
       CAST(round_even(rnaseq_tpm * s / 1000000.0, 2) AS DOUBLE) AS value
FROM (SELECT *, sum(rnaseq_tpm) OVER (PARTITION BY provider, sample_id, platform_id) AS s
      FROM {distinct_rows('expression')} WHERE rnaseq_tpm IS NOT NULL)"""

REGISTER_MISSING_SAMPLES_SQL = f"""
WITH facts AS (SELECT provider, sample_id, platform_id, count(*) AS facts FROM ({_FACT_KEYS}) GROUP BY ALL),
reg AS (SELECT DISTINCT provider, trim(sample_id) AS sample_id, trim(platform_id) AS platform_id
        FROM molecular_sample),
miss AS (SELECT * FROM facts WHERE NOT EXISTS (SELECT 1 FROM reg WHERE reg.provider = facts.provider
         AND reg.sample_id = facts.sample_id AND reg.platform_id = facts.platform_id)),
models AS (SELECT DISTINCT provider, trim(model_id) AS model_id, 'pdx_model' AS model_sheet FROM pdx_model
           UNION SELECT DISTINCT provider, trim(model_id), 'cell_model' FROM cell_model),
cand AS (SELECT miss.provider, miss.sample_id, models.model_id, models.model_sheet,
                row_number() OVER (PARTITION BY miss.provider, miss.sample_id
                                   ORDER BY length(models.model_id) DESC, models.model_sheet DESC) AS k
         FROM (SELECT DISTINCT provider, sample_id FROM miss) miss JOIN models ON miss.provider = models.provider
         AND (starts_with(miss.sample_id, models.model_id || '_') OR starts_with(miss.sample_id, models.model_id || '-')
              OR starts_with(miss.sample_id, models.model_id || '.')))
SELECT miss.provider, miss.sample_id, miss.platform_id, cand.model_id, cand.model_sheet, miss.facts
FROM miss LEFT JOIN cand ON miss.provider = cand.provider AND miss.sample_id = cand.sample_id AND cand.k = 1"""


def _ingest_kind(kind: str, rule: str) -> str:
    return f"""SELECT '{kind}' AS kind, d.provider, any_value(r.rows_read) AS rows_read, count(*) AS distinct_rows,
           count(*) FILTER (WHERE unplaceable) AS unplaceable, count(*) FILTER (WHERE NOT unplaceable) AS loaded,
           count(*) FILTER (WHERE NOT unplaceable AND NOT registered) AS unregistered,
           count(*) FILTER (WHERE unplaceable) / count(*) AS dropped_share
    FROM (SELECT provider, {rule} AS unplaceable,
                 EXISTS (SELECT 1 FROM molecular_sample ms WHERE ms.provider = x.provider
                         AND trim(ms.sample_id) = trim(x.sample_id) AND trim(ms.platform_id) = trim(x.platform_id))
                 AS registered
          FROM {distinct_rows(kind)} x) d
    JOIN (SELECT provider, count(*) AS rows_read FROM {kind} GROUP BY provider) r ON d.provider = r.provider
    GROUP BY d.provider"""


INGEST_MOLECULAR_FACTS_SQL = " UNION ALL ".join([
    _ingest_kind("mutation", f"({blank('chromosome')} OR seq_start_position IS NULL OR {blank('symbol')})"),
    _ingest_kind("cna", f"({blank('symbol')} AND ncbi_gene_id IS NULL)"),
    _ingest_kind("expression", f"({blank('symbol')} AND ncbi_gene_id IS NULL AND {blank('ensembl_gene_id')})"),
])


# Gene ids filled from the symbol (smallest id per symbol) or a synonym naming one gene, with coordinates.
LIFT_BY_ENTREZ_SQL = """
WITH g AS (SELECT ncbi_gene_id, approved_symbol AS symbol,
                  concat_ws(',', previous_symbols, alias_symbols) AS synonyms,
                  chromosome, start_position, end_position FROM gene_names),
by_symbol AS (SELECT upper(trim(symbol)) AS k, min(ncbi_gene_id) AS id FROM g WHERE trim(symbol) <> '' GROUP BY 1),
syn AS (SELECT DISTINCT ncbi_gene_id, upper(trim(s)) AS k
        FROM g, unnest(regexp_split_to_array(coalesce(synonyms, ''), '[|,]')) AS t(s)),
by_syn AS (SELECT k, min(ncbi_gene_id) AS id FROM syn WHERE k <> '' GROUP BY k HAVING count(*) = 1),
m AS (SELECT DISTINCT ON (source_file, line_no) source_file, line_no, symbol, ncbi_gene_id FROM mutation)
SELECT m.source_file, m.line_no, m.symbol, coalesce(m.ncbi_gene_id, bs.id, sy.id) AS ncbi_gene_id,
       CASE WHEN m.ncbi_gene_id IS NOT NULL THEN 'delivered' WHEN bs.id IS NOT NULL THEN 'symbol'
            WHEN sy.id IS NOT NULL THEN 'synonym' ELSE 'none' END AS lifted_by,
       g.chromosome AS gene_chromosome, g.start_position AS gene_start, g.end_position AS gene_end
FROM m LEFT JOIN by_symbol bs ON bs.k = upper(trim(m.symbol))
       LEFT JOIN by_syn sy ON sy.k = upper(trim(m.symbol))
       LEFT JOIN g ON g.ncbi_gene_id = coalesce(m.ncbi_gene_id, bs.id, sy.id)"""

LOCATE_BAND_RANGES_SQL = """
WITH e AS (SELECT *, string_split(map_location, '-') AS ends FROM gene_listing),
b AS (SELECT chromosome, band, min(start_position) AS a, min(end_position) AS z FROM cytoband WHERE band IS NOT NULL GROUP BY ALL HAVING count(*) = 1)
SELECT e.ncbi_gene_id, e.symbol, e.map_location, e.chromosome, CASE WHEN x.a + y.a IS NOT NULL THEN least(x.a, y.a) END AS start_position,
       CASE WHEN x.a + y.a IS NOT NULL THEN greatest(x.z, y.z) END AS end_position
FROM e LEFT JOIN b x ON x.chromosome = 'chr' || e.chromosome AND e.chromosome || x.band = ends[1]
LEFT JOIN b y ON y.chromosome = 'chr' || e.chromosome AND y.band = ends[2]
WHERE len(ends) = 2 AND ends[1] <> '' AND ends[2] <> ''"""

LOCATE_PROTEIN_CHANGES_SQL = f"""
WITH m AS (SELECT source_file, line_no, g.ncbi_gene_id AS gene, CASE WHEN amino_acid_change IS NOT NULL THEN 'p.' || {_AA} END AS change,
                  regexp_replace(trim(m.chromosome), '^(?i)chr', '') AS chr, seq_start_position AS pos
           FROM {distinct_rows('mutation')} m LEFT JOIN {GENE_INDEX} g ON upper(trim(m.symbol)) = g.key),
v AS (SELECT gene, change, chr, pos, count(*) AS n, sum(count(*)) OVER (PARTITION BY gene, change) AS total FROM m
      WHERE pos IS NOT NULL AND trim(chr) <> '' AND gene IS NOT NULL AND change <> 'p.' GROUP BY gene, change, chr, pos
      QUALIFY row_number() OVER (PARTITION BY gene, change ORDER BY n DESC, pos, chr) = 1)
SELECT m.source_file, m.line_no, m.gene AS ncbi_gene_id, m.change AS protein_change, v.chr AS chromosome, v.pos AS start_position,
       coalesce(v.n, 0) AS votes, v.n / v.total AS share
FROM m LEFT JOIN v ON v.gene = m.gene AND v.change = m.change WHERE m.pos IS NULL OR coalesce(trim(m.chr), '') = ''"""

GENE_LOCATIONS_SQL = """
WITH entries AS (
  SELECT *, substr(list_filter(string_split(coalesce(db_xrefs, ''), '|'), lambda x: starts_with(x, 'Ensembl:'))[1], 9) AS ensembl FROM gene_listing),
genes AS (SELECT * FROM gene_names QUALIFY row_number() OVER (PARTITION BY ensembl_gene_id ORDER BY ncbi_gene_id) = 1),
placed AS (
  SELECT e.*, g.strand AS s, g.start_position AS a, g.end_position AS b,
         (SELECT CASE WHEN count(*) = 1 THEN struct_pack(a := min(c.start_position), b := min(c.end_position)) END FROM cytoband c
          WHERE c.chromosome = 'chr' || e.chromosome AND e.chromosome || c.band = e.map_location) AS span
  FROM entries e LEFT JOIN genes g ON g.ensembl_gene_id = e.ensembl)
SELECT symbol, synonyms, chromosome, CASE WHEN a IS NULL THEN '1' ELSE s END AS strand, coalesce(a, span.a) AS start_position,
       CASE WHEN a IS NULL THEN span.b ELSE b END AS end_position, ncbi_gene_id, ensembl AS ensembl_gene_id
FROM placed WHERE coalesce(a, span.a) IS NOT NULL QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ncbi_gene_id) = 1"""

FAILED_VARIANTS_SQL = r"""
WITH f AS (SELECT string_split(regexp_extract(message, '^[^:]*:[^(]*\(([^)]*)\)', 1), ' ') AS v FROM annotator_log)
SELECT DISTINCT regexp_replace(v[1], '^chr', '') AS chromosome, v[2]::BIGINT AS position, v[4] AS ref_allele, v[5] AS alt_allele,
       regexp_replace(v[1], '^chr', '') || ' ' || v[2] || ' ' || v[2] || ' ' || v[4] || '/' || v[5] AS annotator_input
FROM f WHERE len(v) >= 5 AND regexp_full_match(v[2], '[0-9]+') AND NOT list_contains(v[1:5], '')"""

_REGISTERED = f"""(SELECT provider, sample_id, platform_id, trim(model_id) AS model_id, lower(trim(sample_origin)) AS origin
                  FROM {current('molecular_sample', ['sample_id', 'platform_id'])})"""

VARIANT_RETENTION_SQL = f"""
WITH v AS (
  SELECT r.provider, r.model_id, r.origin = 'patient' AS patient, upper(nullif(trim(m.symbol), '')) AS gene,
         upper(regexp_replace(trim(m.chromosome), '^chr', '', 'i')) || ':' || m.seq_start_position || ':' || upper(replace(trim(m.ref_allele), '-', '')) || '>' ||
         upper(replace(trim(m.alt_allele), '-', '')) AS variant
  FROM mutation m JOIN {_REGISTERED} r ON m.provider = r.provider AND trim(m.sample_id) = r.sample_id AND trim(m.platform_id) = r.platform_id
  WHERE m.chromosome IS NOT NULL AND m.seq_start_position IS NOT NULL AND r.origin IN ('patient', 'xenograft', 'pdx', 'cell', 'organoid')),
s AS (SELECT provider, model_id, variant, bool_or(patient) AS p, bool_or(NOT patient) AS m FROM v GROUP BY ALL),
g AS (SELECT provider, model_id, count(*) AS n FROM (SELECT provider, model_id, gene FROM v WHERE gene IS NOT NULL GROUP BY ALL HAVING bool_or(patient) AND bool_or(NOT patient)) GROUP BY ALL)
SELECT s.provider, s.model_id, count(*) FILTER (p) AS patient_variants, count(*) FILTER (m) AS model_variants, count(*) FILTER (p AND m) AS shared_variants,
       count(*) FILTER (p AND m) / count(*) FILTER (p) AS retained, coalesce(any_value(g.n), 0) AS shared_genes
FROM s LEFT JOIN g ON s.provider = g.provider AND s.model_id = g.model_id GROUP BY ALL HAVING count(*) FILTER (p) > 0 AND count(*) FILTER (m) > 0"""


def _altered(table: str, value: str) -> str:
    return f"""(SELECT r.provider, r.model_id, g.ncbi_gene_id, g.approved_symbol, {value} AS value
      FROM {table} f JOIN {_REGISTERED} r ON f.provider = r.provider AND trim(f.sample_id) = r.sample_id AND trim(f.platform_id) = r.platform_id
      JOIN {GENE_INDEX} g ON upper(trim(f.symbol)) = g.key)"""


MODEL_GENE_ALTERATIONS_SQL = f"""
WITH a AS (
  SELECT * EXCLUDE (value), value AS variant, NULL::BIGINT AS gistic, NULL::DOUBLE AS z FROM {_altered('mutation', "concat_ws('|', coalesce(f.seq_start_position::VARCHAR, '~'), coalesce(f.ref_allele, '~'), coalesce(f.alt_allele, '~'))")}
  UNION ALL SELECT * EXCLUDE (value), NULL, value, NULL FROM {_altered('cna', 'f.gistic_value')}
  UNION ALL SELECT * EXCLUDE (value), NULL, NULL, value FROM {_altered('expression', 'CASE WHEN NOT isnan(f.z_score) THEN f.z_score END')})
SELECT provider, model_id, ncbi_gene_id, approved_symbol, count(DISTINCT variant) AS variants,
       CASE WHEN max(gistic) >= -min(gistic) THEN max(gistic) ELSE min(gistic) END AS gistic_value, CASE WHEN max(z) >= -min(z) THEN max(z) ELSE min(z) END AS z_score
FROM a GROUP BY ALL"""

DRUG_RESPONSE_BY_GENE_SQL = f"""
WITH m AS (SELECT DISTINCT r.provider, r.model_id, f.symbol FROM mutation f JOIN {_REGISTERED} r
           ON f.provider = r.provider AND trim(f.sample_id) = r.sample_id AND trim(f.platform_id) = r.platform_id),
g AS (SELECT DISTINCT provider, model_id, ncbi_gene_id, approved_symbol FROM m JOIN {GENE_INDEX} i ON upper(trim(m.symbol)) = i.key),
d AS (SELECT provider, trim(model_id) AS model_id, trim(unnest(string_split(lower(treatment_name), '+'))) AS drug, lower(trim(treatment_response)) AS r
      FROM drug_dosing WHERE coalesce(lower(trim(treatment_type)), '') <> 'control'),
t AS (SELECT drug, provider, model_id, bool_or(r IN ('complete response', 'partial response')) AS yes FROM d
      WHERE drug <> '' AND r IN ('complete response', 'partial response', 'stable disease', 'progressive disease')
        AND (provider, model_id) IN (SELECT (provider, model_id) FROM m) GROUP BY ALL),
a AS (SELECT drug, count(*) AS n, count(*) FILTER (yes) AS y FROM t GROUP BY drug),
p AS (SELECT drug, ncbi_gene_id, approved_symbol, count(*) AS mutated_models, count(*) FILTER (yes) AS mutated_responders
      FROM t JOIN g ON t.provider = g.provider AND t.model_id = g.model_id GROUP BY ALL)
SELECT p.*, n - mutated_models AS other_models, y - mutated_responders AS other_responders,
       mutated_responders / mutated_models - CASE WHEN n > mutated_models THEN (y - mutated_responders) / (n - mutated_models) END AS rate_difference
FROM p JOIN a ON p.drug = a.drug"""
