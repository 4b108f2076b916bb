"""Column expressions: completion state, UTC dates and exact integer rounding.

All of them are built-in Spark expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sprintlens.schemas import DONE_STATUS_MARKER

MICROS_PER_DAY = 86_400_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_done(
    done_manual: str | Column = "done_manual",
    status: str | Column = "status",
    completed_at: str | Column = "completed_at",
    marker: str = DONE_STATUS_MARKER,
) -> Column:
    """Three-valued done flag.

    True when marked done by hand, when the status contains `marker` in any letter case, or when
    a completion time exists; False when all three are known to fail; NULL otherwise.
    """
    return (
        col(done_manual)
        | F.lower(col(status)).contains(marker)
        | col(completed_at).isNotNull()
    )


def counts_as_done(done: str | Column = "done") -> Column:
    """Sums and the pending filter read a NULL done flag as not done."""
    return F.coalesce(col(done), F.lit(False))


def is_visible(hidden: str | Column = "hidden") -> Column:
    """Visible exactly when hidden is false; a NULL flag hides the row."""
    return F.coalesce(col(hidden) == F.lit(False), F.lit(False))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros = F.unix_micros(col(ts))
    days = (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def utc_midnight(d: str | Column) -> Column:
    """Timestamp of 00:00 UTC on a date, whatever the session time zone."""
    return F.timestamp_micros(F.unix_date(col(d)).cast("long") * F.lit(MICROS_PER_DAY))


def is_weekday(d: str | Column) -> Column:
    """Monday to Friday (`weekday` numbers Monday 0 through Sunday 6)."""
    return F.weekday(col(d)) < 5


def pct_done(done: str, total: str) -> Column:
    """100 * done / total rounded half away from zero to 2 decimals, as DECIMAL(5,2).

    Computed in integers so no intermediate rounding happens; 0 when total is 0, NULL when
    total is NULL.
    """
    return F.expr(
        f"CASE WHEN {total} = 0 THEN CAST(0 AS DECIMAL(5,2)) "
        f"ELSE CAST(CAST((20000 * {done} + {total}) DIV (2 * {total}) AS DECIMAL(9,0)) / 100 "
        f"AS DECIMAL(5,2)) END"
    )


def ideal_hours(total: str, days: str, day_index: str) -> Column:
    """max(0, round(T - T*d/N)) with the fraction exact and rounded half away from zero.

    NULL when the hours do not fit the INT column.
    """
    return F.expr(
        f"TRY_CAST(GREATEST(0, (2 * {total} * ({days} - {day_index}) + {days}) DIV (2 * {days})) AS INT)"
    )
