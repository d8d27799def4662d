"""Missing values, trimming and release ordering, shared by every job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens that providers type for "no value"; compared trimmed and lower-cased.
MISSING_TOKENS = (
    "not provided",
    "not collected",
    "not specified",
    "not reported",
    "unspecified",
    "unknown",
    "--",
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


_TOKEN_LIST = ", ".join("'" + t + "'" for t in MISSING_TOKENS)


def missing_sql(name: str) -> str:
    """SQL text of :func:`is_missing` for a column name."""
    q = _quoted(name)
    return f"({q} IS NULL OR trim({q}) = '' OR lower(trim({q})) IN ({_TOKEN_LIST}))"


def is_missing(c: str | Column) -> Column:
    """True when the value is null, blank, or a missing-value token (trimmed, case ignored).

    Given a column name, the test is built as one SQL expression, which keeps plans with many such tests cheap
    to construct.
    """
    if isinstance(c, str):
        return F.expr(missing_sql(c))
    t = F.lower(F.trim(c))
    return c.isNull() | (t == F.lit("")) | t.isin(*MISSING_TOKENS)


def is_filled(c: str | Column) -> Column:
    """Negation of :func:`is_missing` that is never null."""
    if isinstance(c, str):
        return F.expr(f"NOT {missing_sql(c)}")
    return ~is_missing(c)


def clean(c: str | Column) -> Column:
    """The trimmed value, or null when it is missing."""
    if isinstance(c, str):
        return F.expr(f"CASE WHEN {missing_sql(c)} THEN NULL ELSE trim({_quoted(c)}) END")
    return F.when(is_missing(c), F.lit(None).cast("string")).otherwise(F.trim(c))


def filled_weight_sum(weights: dict[str, float]) -> Column:
    """Sum of the weights of the named columns whose values are filled, as one SQL expression."""
    if not weights:
        return F.lit(0.0)
    terms = [f"CASE WHEN NOT {missing_sql(name)} THEN {float(w)!r} ELSE 0.0 END" for name, w in weights.items()]
    return F.expr("CAST(" + " + ".join(terms) + " AS DOUBLE)")


def blank(c: str | Column) -> Column:
    """True when the value is null or empty after trimming."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == F.lit(""))


def release_key(c: str | Column = "release") -> Column:
    """Sortable form of a release label: the numbers after ``v`` as an integer array (``v6.10`` after ``v6.9``)."""
    c = _col(c)
    parts = F.split(F.regexp_replace(F.trim(c), r"^[vV]", ""), r"\.")
    return F.transform(parts, lambda x: F.coalesce(x.try_cast("int"), F.lit(-1)))


def cut_at_first_dot(c: str | Column) -> Column:
    """Trimmed value up to its first ``.`` (drops an Ensembl version suffix)."""
    return F.substring_index(F.trim(_col(c)), ".", 1)
