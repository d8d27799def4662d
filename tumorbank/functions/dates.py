"""Month-precision date parsing for the providers' mixed notations."""

from __future__ import annotations

import itertools

from pyspark.sql import Column
from pyspark.sql import functions as F

from tumorbank.functions.values import is_missing

# English month names, abbreviated and in full, with their month numbers.
MONTHS = {
    "jan": 1, "feb": 2, "mar": 3, "apr": 4, "may": 5, "jun": 6,
    "jul": 7, "aug": 8, "sep": 9, "oct": 10, "nov": 11, "dec": 12,
    "january": 1, "february": 2, "march": 3, "april": 4, "june": 6,
    "july": 7, "august": 8, "september": 9, "october": 10, "november": 11, "december": 12,
}

# The notations, in the order they are tried: regular expression on the trimmed, lower-cased text.
_ABBR = r"^([a-z]{3}) (\d{4})$"  # MMM yyyy
_FULL = r"^([a-z]+) (\d{4})$"  # MMMM yyyy
_ABBR_YY = r"^([a-z]{3})-(\d{2})$"  # MMM-yy
_ABBR_YYYY = r"^([a-z]{3})-(\d{4})$"  # MMM-yyyy
_DAY_ABBR_YY = r"^(\d{2})/([a-z]{3})/(\d{2})$"  # dd/MMM/yy
_ISO = r"^(\d{4})-(\d{2})-(\d{2})$"  # yyyy-MM-dd
_YYMMDD = r"^(\d{2})(\d{2})(\d{2})$"  # yyMMdd
_YEAR = r"^(\d{4})$"  # yyyy


def _month_map() -> Column:
    return F.create_map(*itertools.chain.from_iterable((F.lit(k), F.lit(v)) for k, v in MONTHS.items()))


def century(yy: Column) -> Column:
    """Two-digit years 69 to 99 are 19xx, 00 to 68 are 20xx."""
    return F.when(yy >= 69, yy + 1900).otherwise(yy + 2000)


def _first_of_month(year: Column, month: Column, day: Column | None = None) -> Column:
    """First day of the month, or null when year, month or day is impossible."""
    ok = year.isNotNull() & month.isNotNull() & month.between(1, 12)
    if day is not None:
        month_end = F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
        ok = ok & F.when(ok, day.between(F.lit(1), month_end)).otherwise(F.lit(False))
    return F.when(ok, F.make_date(year, month, F.lit(1)))


def parse_month_date(c: str | Column) -> Column:
    """Parse a month-precision date to the first day of its month; anything else is null."""
    c = F.col(c) if isinstance(c, str) else c
    s = F.lower(F.trim(c))
    months = _month_map()

    def grp(pattern: str, i: int) -> Column:
        return F.regexp_extract(s, pattern, i)

    def num(pattern: str, i: int) -> Column:
        return grp(pattern, i).try_cast("int")

    def month_of(pattern: str, i: int) -> Column:
        return F.try_element_at(months, grp(pattern, i))

    return (
        F.when(is_missing(c), F.lit(None).cast("date"))
        .when(s.rlike(_ABBR) & (F.length(grp(_ABBR, 1)) == 3),
              _first_of_month(num(_ABBR, 2), month_of(_ABBR, 1)))
        .when(s.rlike(_FULL), _first_of_month(num(_FULL, 2), month_of(_FULL, 1)))
        .when(s.rlike(_ABBR_YY), _first_of_month(century(num(_ABBR_YY, 2)), month_of(_ABBR_YY, 1)))
        .when(s.rlike(_ABBR_YYYY), _first_of_month(num(_ABBR_YYYY, 2), month_of(_ABBR_YYYY, 1)))
        .when(s.rlike(_DAY_ABBR_YY),
              _first_of_month(century(num(_DAY_ABBR_YY, 3)), month_of(_DAY_ABBR_YY, 2), num(_DAY_ABBR_YY, 1)))
        .when(s.rlike(_ISO), _first_of_month(num(_ISO, 1), num(_ISO, 2), num(_ISO, 3)))
        .when(s.rlike(_YYMMDD),
              _first_of_month(century(num(_YYMMDD, 1)), num(_YYMMDD, 2), num(_YYMMDD, 3)))
        .when(s.rlike(_YEAR), _first_of_month(num(_YEAR, 1), F.lit(1)))
    )
