"""Column expressions that rewrite free text into catalogue values: derived ids, TNM stages, month labels,
labelled lists, merged lists, ids found in text, cross-references, biomarker statuses, dictionary and substring
recoding, and screening results. None shuffles; all run inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tumorbank.functions.values import clean, is_filled, is_missing


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def patient_id_of_model(model: str | Column) -> Column:
    """``<model>_patient``, a trailing ``-A`` or ``-B`` of the model id left out (models of one patient)."""
    m = F.trim(_col(model))
    return F.concat(F.regexp_replace(m, r"-[AB]$", ""), F.lit("_patient"))


def sample_id_of_model(model: str | Column) -> Column:
    """``<model>_sample``."""
    return F.concat(F.trim(_col(model)), F.lit("_sample"))


def tnm_stage(t: str | Column, n: str | Column, m: str | Column) -> Column:
    """The T, N and M parts that are present, joined by ``,``; null when none is."""
    parts = [clean(_col(x)) for x in (t, n, m)]
    joined = F.concat_ws(",", *parts)
    return F.when(joined != "", joined)


def staging_system(t: str | Column, n: str | Column, m: str | Column) -> Column:
    """``TNM`` when any of the three parts is present, else null."""
    return F.when(is_filled(_col(t)) | is_filled(_col(n)) | is_filled(_col(m)), F.lit("TNM"))


def month_label(date: str | Column) -> Column:
    """A date as the template's month notation, such as ``Oct 2015``."""
    return F.date_format(_col(date), "MMM yyyy")


def month_label_of(year: str | Column, month: str | Column) -> Column:
    """``MMM yyyy`` from a year and a month number; null when either is not a number."""
    y = _col(year).cast("string").try_cast("int")
    mo = _col(month).cast("string").try_cast("int")
    return F.when((mo >= 1) & (mo <= 12), month_label(F.make_date(y, mo, F.lit(1))))


def labelled_concat(parts: Mapping[str, str | Column], sep: str = ", ") -> Column:
    """``label: value`` for each filled value, in the given order, joined by ``sep``; null when none is filled."""
    items = [F.when(is_filled(_col(c)), F.concat(F.lit(f"{label}: "), F.trim(_col(c)))) for label, c in
             parts.items()]
    joined = F.concat_ws(sep, *items)
    return F.when(joined != "", joined)


def merge_lists(cols: Sequence[str | Column], sep: str = ",", out_sep: str = ",") -> Column:
    """Union of delimited lists in first-seen order, items trimmed, blanks and missing tokens dropped."""
    arrays = [F.coalesce(F.split(_col(c), "[" + sep + "]"), F.array().cast("array<string>")) for c in cols]
    items = F.transform(F.flatten(F.array(*arrays)), lambda x: F.trim(x))
    items = F.filter(items, lambda x: ~is_missing(x))
    out = F.array_join(F.array_distinct(items), out_sep)
    return F.when(out != "", out)


# Patterns of the ids found in free text, by kind.
ID_PATTERNS = {
    "pubmed": r"(?i)(?:pmid:?\s*)?\b(\d{5,9})\b",
    "cellosaurus": r"\b(CVCL_[0-9A-Z]{4})\b",
    "uuid": r"\b([0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12})\b",
    "host": r"https?://([^/\s:?#]+)",
}


def extract_ids(c: str | Column, kind: str) -> Column:
    """Distinct ids of one kind (``pubmed``, ``cellosaurus``, ``uuid``, ``host``) found in text, in order."""
    found = F.regexp_extract_all(F.coalesce(_col(c), F.lit("")), F.lit(ID_PATTERNS[kind]), 1)
    return F.array_distinct(found)


def xref(c: str | Column, database: str) -> Column:
    """The first id of ``database`` in a ``|``-delimited cross-reference list (``Ensembl:ENSG…|HGNC:HGNC:5``)."""
    items = F.split(F.coalesce(_col(c), F.lit("")), r"\|")
    prefix = database + ":"
    hit = F.try_element_at(F.filter(items, lambda x: x.startswith(prefix)), F.lit(1))
    return F.substr(hit, F.lit(len(prefix) + 1))


def recode(c: str | Column, mapping: Mapping[str, str], default: str | Column | None = None,
           keep_unmapped: bool = False) -> Column:
    """Dictionary recoding on the trimmed, lower-cased value; unmapped values become ``default`` or stay."""
    key = F.lower(F.trim(_col(c)))
    expr = None
    for k, v in mapping.items():
        cond = key == F.lit(k.lower())
        expr = F.when(cond, F.lit(v)) if expr is None else expr.when(cond, F.lit(v))
    other = _col(c) if keep_unmapped else (default if isinstance(default, Column) else F.lit(default))
    return expr.otherwise(other) if expr is not None else other


def classify(c: str | Column, rules: Sequence[tuple[str, str]], default: str | None = None) -> Column:
    """The value of the first rule whose substring the lower-cased text contains, else ``default``."""
    low = F.lower(_col(c))
    expr = None
    for sub, value in rules:
        cond = low.contains(sub.lower())
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def normalise_id(c: str | Column, rules: Sequence[tuple[str, str]]) -> Column:
    """An id rewritten by ordered regular-expression rules (pattern, replacement), then trimmed."""
    out = _col(c)
    for pattern, replacement in rules:
        out = F.regexp_replace(out, pattern, replacement)
    return F.trim(out)


def biomarker_status(c: str | Column) -> Column:
    """A delivered biomarker result folded into positive, negative or equivocal; other results stay lower-cased
    and missing ones are null.

    Whole values are compared, so ``abnormal`` is never read as ``normal``. Allred scores 0 to 2 are negative
    and 3 to 8 positive; amplification, methylation and homologous recombination status fold likewise.
    """
    v = F.lower(F.trim(_col(c)))
    allred = F.regexp_extract(v, r"^allred score (\d)$", 1)
    return (
        F.when(is_missing(_col(c)), F.lit(None).cast("string"))
        .when(allred != "", F.when(allred.cast("int") <= 2, F.lit("negative")).otherwise(F.lit("positive")))
        .when(v.rlike(r"^(weakly positive|partially methylated|indeterminate|borderline|normal|equivocal)$"),
              F.lit("equivocal"))
        .when(v.rlike(r"^positive(\s*\(.*\))?$") | v.rlike(r"^abnormal.*overexpression.*$")
              | v.isin("amplified", "methylated", "hrd"), F.lit("positive"))
        .when(v.rlike(r"^negative(\s*\(.*\))?$") | v.isin("not amplified", "unmethylated", "hrp"), F.lit("negative"))
        .otherwise(v)
    )


def _screen_result(c: Column) -> Column:
    v = F.lower(F.trim(c))
    return (F.when(is_missing(c), F.lit(None).cast("string"))
            .when(v.isin("(-)", "-", "negative", "not detected", "no"), F.lit("Not detected"))
            .when(v.rlike(r"\(\+\)|^\+$|^positive$|^detected$|^yes$"), F.lit("Detected"))
            .otherwise(F.trim(c)))


def virology_status(tests: Mapping[str, str | Column], missing: str = "Not provided") -> Column:
    """``HIV: Not detected,HBV: Detected,...`` from per-virus results, ``(-)`` meaning not detected and ``(+)``
    detected; viruses without a result are left out and ``missing`` stands for none at all."""
    items = [F.when(_screen_result(_col(c)).isNotNull(), F.concat(F.lit(f"{name}: "), _screen_result(_col(c))))
             for name, c in tests.items()]
    joined = F.concat_ws(",", *items)
    return F.when(joined != "", joined).otherwise(F.lit(missing))


def contaminated(tests: Sequence[str | Column], missing: str = "Not provided") -> Column:
    """``Yes`` when any contamination test detected something, ``No`` when all tests ran and detected nothing,
    else ``missing``."""
    results = [_screen_result(_col(c)) for c in tests]
    any_detected = F.greatest(*[F.coalesce((r == "Detected").cast("int"), F.lit(0)) for r in results], F.lit(0))
    all_clear = F.least(*[F.coalesce((r == "Not detected").cast("int"), F.lit(0)) for r in results], F.lit(1))
    return F.when(any_detected == 1, F.lit("Yes")).when(all_clear == 1, F.lit("No")).otherwise(F.lit(missing))
