"""Parsing of export text: aliases, whole hours, day-first dates and typed-in hours.

Everything is a regular expression or a cast inside Spark, so no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sprintlens.functions.columns import col, utc_midnight

# Leading white space as a browser's String.trim() removes it: ASCII white space, every Unicode
# space separator, the line and paragraph separators and the byte-order mark (Java regex).
LEADING_SPACE = r"^[\s\p{Z}\x{FEFF}]*"
TRAILING_SPACE = r"[\s\p{Z}\x{FEFF}]*$"

INT_MAX = 2_147_483_647

# Optional sign, then the leading ASCII digits of the text.
_HOURS = LEADING_SPACE + r"([+-]?[0-9]+)"
# A leading day/month/year with a one- or two-digit day and month and a four-digit year.
_DAY_FIRST = LEADING_SPACE + r"([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})"
# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def first_filled(*columns: str) -> Column:
    """The first of `columns` that is neither NULL nor the empty string; white space counts."""
    return F.coalesce(*[F.nullif(F.col(c), F.lit("")) for c in columns])


def trim_space(c: str | Column) -> Column:
    """Remove leading and trailing white space, Unicode separators included."""
    return F.regexp_replace(F.regexp_replace(col(c), LEADING_SPACE, ""), TRAILING_SPACE, "")


def whole_hours(text: str | Column) -> tuple[Column, Column]:
    """Whole hours from a duration such as '8:30', '12h' or ' 7'.

    Returns (hours, overflow). The hours are the optionally signed leading integer of the
    trimmed text before any ':'; no digits or a negative value give 0. `overflow` is true when
    the value does not fit a 32-bit integer, which rejects the row. One regular expression per
    row; the rest are casts.
    """
    number = F.regexp_extract(col(text), _HOURS, 1)
    value = number.try_cast("decimal(38,0)")
    found = F.coalesce(number != F.lit(""), F.lit(False))
    negative = number.startswith("-")
    overflow = found & ~negative & F.coalesce(value > F.lit(INT_MAX), F.lit(True))
    hours = F.when(found & ~negative & ~overflow, value.cast("int")).otherwise(F.lit(0))
    return hours, overflow


def day_first_timestamp(text: str | Column) -> tuple[Column, Column]:
    """Midnight UTC of a leading 'd/m/yyyy' date, ignoring any time after it.

    Returns (timestamp, invalid). Text without such a prefix gives NULL and is valid; a prefix
    naming an impossible date or year 0 is invalid, which rejects the row.
    """
    return dated(day_first(text))


def day_first(text: str | Column) -> Column:
    """The 'd/m/yyyy' that a text starts with, else ''."""
    return F.regexp_extract(col(text), _DAY_FIRST, 1)


def dated(day: str | Column) -> tuple[Column, Column]:
    """As `day_first_timestamp`, of what `day_first` gives."""
    prefix = col(day)
    matched = F.coalesce(prefix != F.lit(""), F.lit(False))
    # A cast of 'yyyy-m-d' costs less than a date pattern.
    day_month = F.substring_index(prefix, "/", 2)
    year_first = F.concat_ws(
        "-", F.substring_index(prefix, "/", -1), F.substring_index(day_month, "/", -1), F.substring_index(day_month, "/", 1))
    parsed = F.when(matched & ~prefix.endswith("/0000"), year_first.try_cast("date"))
    invalid = matched & parsed.isNull()
    return utc_midnight(parsed), invalid


def entered_hours(text: str | Column) -> tuple[Column, Column]:
    """Hours typed into the burndown table.

    Returns (hours, problem). Exactly '' clears the point (NULL hours, no problem). Otherwise the
    trimmed text must be a plain decimal number (blank reads as 0) whose value is whole, at least
    0 and at most 2^31-1. `problem` names the failed rule, NULL when the text is accepted.
    """
    t = col(text)
    trimmed = trim_space(t)
    readable = (trimmed == F.lit("")) | trimmed.rlike(_DECIMAL)
    value = F.when(trimmed == F.lit(""), F.lit(0.0)).otherwise(
        F.when(trimmed.rlike(_DECIMAL), trimmed.cast("double"))
    )
    problem = (
        F.when(t == F.lit(""), F.lit(None).cast("string"))
        .when(~readable, F.lit("unreadable"))
        .when(value < 0, F.lit("negative"))
        .when(value > INT_MAX, F.lit("too_large"))
        .when(value != F.floor(value), F.lit("not_whole"))
    )
    hours = F.when((t != F.lit("")) & problem.isNull(), value.cast("int"))
    return hours, problem
