"""Scalar column expressions shared by the operators.

All of them stay inside Spark's code-generated expressions (no Python UDF).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Diagnosis dates arrive as free text; only the first 10 characters in strict
# ISO form (YYYY-MM-DD) count, anything else gives no date.
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def diagnosis_date(text: Column | str) -> Column:
    """First 10 characters read strictly as YYYY-MM-DD; NULL for blank or invalid text."""
    head = F.substring(_col(text), 1, 10)
    return F.when(head.rlike(_ISO_DATE), F.try_to_date(head, "yyyy-MM-dd"))


def _week_index(d: Column) -> Column:
    # Days since 1970-01-01 (a Thursday) shifted so each week starts on Sunday.
    return F.floor((F.unix_date(d) + F.lit(4)) / F.lit(7))


def sunday_weeks(start: Column | str, end: Column | str) -> Column:
    """Week difference counted as Sunday boundaries crossed from ``start`` to ``end``.

    This is the calendar-week difference (weeks start on Sunday), not days / 7:
    2023-11-01 to 2024-01-01 is 9 weeks.
    """
    return (_week_index(_col(end)) - _week_index(_col(start))).cast("long")


def calendar_years(ref: Column | str, birth: Column | str) -> Column:
    """Difference of calendar years (not completed years): 1994-12-31 to 2024-01-01 is 30."""
    return (F.year(_col(ref)) - F.year(_col(birth))).cast("long")


def round_half_up(x: Column | str, digits: int) -> Column:
    """Round a non-negative double half-up to ``digits`` decimals."""
    scale = float(10 ** digits)
    return F.floor(_col(x) * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def trim_whitespace(s: Column | str) -> Column:
    """Trim all leading and trailing white space, tabs and Unicode spaces included."""
    return F.regexp_replace(_col(s), r"(?U)^\s+|\s+$", "")


def unit_key(s: Column | str) -> Column:
    """Normalised care-unit name: trimmed, upper-cased, blank or NULL as 'SEM INFORMACAO'."""
    norm = F.upper(trim_whitespace(s))
    return F.coalesce(F.nullif(norm, F.lit("")), F.lit("SEM INFORMACAO"))


def whole_word(code_regex: str) -> str:
    """Regex matching ``code_regex`` as a whole word (word boundaries on both sides)."""
    return rf"\b(?:{code_regex})\b"


def join_sorted_distinct(values: Column, sep: str = "; ") -> Column:
    """Sorted distinct non-null values of an array joined by ``sep``; NULL when empty."""
    arr = F.array_sort(F.array_distinct(F.array_compact(values)))
    return F.when(F.size(arr) > 0, F.array_join(arr, sep))


def yes_no(flag: Column) -> Column:
    """'sim' when ``flag`` is true, else 'não' (NULL included)."""
    return F.when(flag, F.lit("sim")).otherwise(F.lit("não"))


def without_accents(text: Column | str) -> Column:
    """Upper case without accents, whether those are part of a letter or marks after it."""
    letters = F.translate(F.upper(_col(text)), "ÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇÑ", "AAAAAEEEEIIIIOOOOOUUUUCN")
    return F.regexp_replace(letters, r"\p{M}+", "")
