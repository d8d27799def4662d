"""Recoding of free-text clinical and model vocabularies into the catalogue's values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tumorbank.functions.values import is_missing


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _null() -> Column:
    return F.lit(None).cast("string")


# Model types of in vitro models, and the label given to every xenograft model.
ORGANOID, CELL_LINE, OTHER, PDX = "Organoid", "Cell Line", "Other", "PDX"
MODEL_TYPES = (PDX, ORGANOID, CELL_LINE, OTHER)


def model_type_label(c: str | Column) -> Column:
    """Fold in vitro type text (first match, case ignored) into Organoid, Cell Line or Other; else keep it trimmed."""
    c = _col(c)
    t = F.lower(c)
    return (
        F.when(c.isNull(), _null())
        .when(t.contains("organoid"), F.lit(ORGANOID))
        .when(t.contains("cell") | t.contains("pdc") | t.contains("2d") | t.contains("2-d"), F.lit(CELL_LINE))
        .when(t.contains("other") | t.contains("mixed"), F.lit(OTHER))
        .otherwise(F.trim(c))
    )


def model_type(label: Column) -> Column:
    """Organoid or Cell Line as labelled; every other label counts as Other."""
    return F.when(label.isin(ORGANOID, CELL_LINE), label).otherwise(F.lit(OTHER))


def recode_sex(c: str | Column) -> Column:
    """``m``/``male`` to male, ``f``/``female`` to female, anything else to null."""
    t = F.lower(F.trim(_col(c)))
    return F.when(t.isin("m", "male"), F.lit("male")).when(t.isin("f", "female"), F.lit("female")).otherwise(_null())


def yes_no(c: str | Column) -> Column:
    """Yes/no spellings (yes, y, true / no, n, false) to ``yes`` or ``no``; anything else to null."""
    t = F.lower(F.trim(_col(c)))
    return F.when(t.isin("yes", "y", "true"), F.lit("yes")).when(t.isin("no", "n", "false"), F.lit("no")).otherwise(
        _null()
    )


def naive_flag(naive: str | Column, treated_prior: str | Column) -> Column:
    """Treatment-naive flag, inferred from prior treatment when not delivered."""
    n = yes_no(naive)
    p = yes_no(treated_prior)
    return F.coalesce(
        n,
        F.when(p == "yes", F.lit("no")).when(p == "no", F.lit("yes")),
    )


def normalise_grade(c: str | Column) -> Column:
    """Delivered tumour grade in the portal's short notation (G1, G2, G3, GX, High grade, Low grade)."""
    c = _col(c)
    t = F.lower(F.trim(c))
    numbered = F.regexp_extract(t, r"^(?:grade |g)([0-9x])", 1)
    return (
        F.when(is_missing(c), _null())
        .when(t.startswith("well"), F.lit("G1"))
        .when(t.startswith("moderately"), F.lit("G2"))
        .when(t.startswith("poorly"), F.lit("G3"))
        .when(numbered != "", F.concat(F.lit("G"), F.upper(numbered)))
        .when(t.startswith("high grade"), F.lit("High grade"))
        .when(t.startswith("low grade"), F.lit("Low grade"))
        .otherwise(F.trim(c))
    )


_ROMAN = r"\b(iv|iii|ii|i)([abc]?)\b"
_DIGIT_STAGE = r"^(?:stage\s*)?([1-4])$"


def stage_parts(c: str | Column) -> Column:
    """Roman stage and T, N, M parts of free-text stage, as a struct (roman, t, n, m)."""
    s = F.lower(F.trim(_col(c)))
    roman = F.regexp_extract(s, _ROMAN, 0)
    digit = F.regexp_extract(s, _DIGIT_STAGE, 1)
    digit_roman = F.element_at(F.array(F.lit("I"), F.lit("II"), F.lit("III"), F.lit("IV")), digit.try_cast("int"))

    def part(letter: str) -> Column:
        v = F.regexp_extract(s, letter + r"([0-9x])", 1)
        return F.when(v != "", F.concat(F.lit(letter.upper()), F.upper(v)))

    return F.struct(
        F.when(roman != "", F.upper(roman)).when(digit != "", digit_roman).alias("roman"),
        part("t").alias("t"),
        part("n").alias("n"),
        part("m").alias("m"),
    )


_MEDIUM_SPLIT = r"(?is)^(.*?)(\+|;|\bwith\b)(.*)$"


def split_medium(c: str | Column) -> Column:
    """Growth medium split at the first ``+``, ``;`` or word ``with`` into (base_medium, supplements)."""
    c = _col(c)
    t = F.trim(c)
    has_sep = t.rlike(_MEDIUM_SPLIT)
    base = F.when(has_sep, F.trim(F.regexp_extract(t, _MEDIUM_SPLIT, 1))).otherwise(t)
    rest = F.trim(F.regexp_extract(t, _MEDIUM_SPLIT, 3))
    supplements = F.when(has_sep & (rest != ""), rest)
    return F.when(is_missing(c), F.struct(_null().alias("base_medium"), _null().alias("supplements"))).otherwise(
        F.struct(base.alias("base_medium"), supplements.alias("supplements"))
    )


_NUMBER = r"^\d+(?:\.\d+)?$"
_RANGE = r"^(\d+(?:\.\d+)?)\s*-\s*\d+(?:\.\d+)?$"


def age_years(c: str | Column) -> Column:
    """Age in years: a number as is, a range ``a-b`` by its lower bound, anything else null."""
    t = F.trim(_col(c))
    return (
        F.when(t.rlike(_NUMBER), t.try_cast("double"))
        .when(t.rlike(_RANGE), F.regexp_extract(t, _RANGE, 1).try_cast("double"))
        .otherwise(F.lit(None).cast("double"))
    )


def age_category(years: Column) -> Column:
    """Adult above 21 years, Paediatric at 21 or below, null when unknown."""
    return F.when(years > 21, F.lit("Adult")).when(years <= 21, F.lit("Paediatric")).otherwise(_null())


# Platform characterisation types, folded into the catalogue's four data types.
DATA_TYPE_SPELLINGS = {
    "mutation": "mutation",
    "mut": "mutation",
    "copy number alteration": "copy number alteration",
    "cna": "copy number alteration",
    "expression": "expression",
    "cytogenetics": "biomarker",
    "biomarker": "biomarker",
}


def data_type(c: str | Column) -> Column:
    """Catalogue data type of a platform's characterisation type, or null for other types."""
    t = F.lower(F.trim(_col(c)))
    out = F.lit(None).cast("string")
    expr = None
    for spelling, folded in DATA_TYPE_SPELLINGS.items():
        expr = (F.when(t == spelling, F.lit(folded)) if expr is None else expr.when(t == spelling, F.lit(folded)))
    return expr.otherwise(out)


def fact_table_of(c: str | Column) -> Column:
    """Fact table holding a platform's data: mutation, cna or expression; null for other types."""
    t = F.lower(F.trim(_col(c)))
    return (
        F.when(t.isin("mutation", "mut"), F.lit("mutation"))
        .when(t.isin("copy number alteration", "cna"), F.lit("cna"))
        .when(t == "expression", F.lit("expression"))
        .otherwise(_null())
    )


def title_words(c: str | Column) -> Column:
    """Each word's first letter upper-cased and the rest lower-cased."""
    return F.initcap(F.lower(_col(c)))
