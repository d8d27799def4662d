"""Building blocks for the DuckDB statements that state independently what each job returns.

The statements run over the delivered tables registered as views under their names. They are written from the
definitions of the jobs, not from the Spark plans, so a test comparing the two catches errors in either.
"""

from __future__ import annotations

TOKENS = "'not provided', 'not collected', 'not specified', 'not reported', 'unspecified', 'unknown', '--'"


def missing(x: str) -> str:
    return f"({x} IS NULL OR trim({x}) = '' OR lower(trim({x})) IN ({TOKENS}))"


def filled(x: str) -> str:
    return f"(NOT {missing(x)})"


def clean(x: str) -> str:
    return f"(CASE WHEN {missing(x)} THEN NULL ELSE trim({x}) END)"


def blank(x: str) -> str:
    return f"({x} IS NULL OR trim(CAST({x} AS VARCHAR)) = '')"


def relkey(x: str = "release") -> str:
    return (f"list_transform(string_split(regexp_replace(trim({x}), '^[vV]', ''), '.'), "
            f"lambda s: coalesce(try_cast(s AS INTEGER), -1))")


def distinct_rows(table: str) -> str:
    return f"(SELECT DISTINCT ON (source_file, line_no) * FROM {table})"


def current(table: str, keys: list[str]) -> str:
    """Current rows (latest release, then file order) per provider and trimmed keys; keys come out trimmed."""
    part = ", ".join(f"trim({k})" for k in keys)
    repl = ", ".join(f"trim({k}) AS {k}" for k in keys)
    return (f"(SELECT * EXCLUDE (_rn) REPLACE ({repl}) FROM (SELECT *, row_number() OVER (PARTITION BY provider, "
            f"{part} ORDER BY {relkey()} DESC, source_file, line_no) AS _rn FROM {table}) WHERE _rn = 1)")


def type_label(x: str = "type") -> str:
    lx = f"lower({x})"
    return (f"(CASE WHEN {x} IS NULL THEN NULL WHEN {lx} LIKE '%organoid%' THEN 'Organoid' "
            f"WHEN {lx} LIKE '%cell%' OR {lx} LIKE '%pdc%' OR {lx} LIKE '%2d%' OR {lx} LIKE '%2-d%' THEN 'Cell Line' "
            f"WHEN {lx} LIKE '%other%' OR {lx} LIKE '%mixed%' THEN 'Other' ELSE trim({x}) END)")


def folded_type(x: str = "type") -> str:
    lab = type_label(x)
    return f"(CASE WHEN {lab} IN ('Organoid', 'Cell Line') THEN {lab} ELSE 'Other' END)"


def data_type(x: str = "molecular_characterisation_type") -> str:
    lx = f"lower(trim({x}))"
    return (f"(CASE WHEN {lx} IN ('mutation', 'mut') THEN 'mutation' "
            f"WHEN {lx} IN ('copy number alteration', 'cna') THEN 'copy number alteration' "
            f"WHEN {lx} = 'expression' THEN 'expression' "
            f"WHEN {lx} IN ('cytogenetics', 'biomarker') THEN 'biomarker' END)")


def models_current() -> str:
    """Current catalogued models with sheet and folded type (PDX first when a model is in both sheets)."""
    return f"""(SELECT provider, model_id, model_sheet, model_type FROM (
        SELECT *, row_number() OVER (PARTITION BY provider, model_id ORDER BY model_sheet DESC) AS _k FROM (
            SELECT provider, model_id, 'pdx_model' AS model_sheet, 'PDX' AS model_type
            FROM {current('pdx_model', ['model_id'])}
            UNION ALL
            SELECT provider, model_id, 'cell_model', {folded_type()} FROM {current('cell_model', ['model_id'])}))
        WHERE _k = 1)"""


def model_types_sql() -> str:
    """(provider, model_id, data_types, n_types) for every catalogued model."""
    return f"""(WITH m AS {models_current()},
        reg AS (SELECT provider, trim(model_id) AS model_id, platform_id
                FROM {current('molecular_sample', ['sample_id', 'platform_id'])}),
        plat AS (SELECT DISTINCT provider, trim(platform_id) AS platform_id, {data_type()} AS data_type
                 FROM platform),
        typed AS (SELECT reg.provider, reg.model_id, plat.data_type FROM reg JOIN plat
                  ON reg.provider = plat.provider AND reg.platform_id = plat.platform_id
                  WHERE plat.data_type IS NOT NULL)
        SELECT m.provider, m.model_id,
               coalesce(list_sort(list_distinct(list(t.data_type) FILTER (WHERE t.data_type IS NOT NULL))), [])
                   AS data_types
        FROM m LEFT JOIN typed t ON m.provider = t.provider AND m.model_id = t.model_id
        GROUP BY m.provider, m.model_id)"""
