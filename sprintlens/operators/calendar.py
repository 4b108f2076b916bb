"""Working-day calendars: Monday to Friday, minus the holiday calendar."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sprintlens.functions.columns import is_weekday
from sprintlens.functions.frames import bounded_broadcast


def holiday_dates(holidays: DataFrame) -> DataFrame:
    """Distinct non-NULL holiday dates, broadcast when small (one row per calendar day)."""
    dates = holidays.select("holiday_date").where(F.col("holiday_date").isNotNull()).distinct()
    return bounded_broadcast(dates)


def _business_days(ranges: DataFrame, start, end, keep: list[str], holidays: DataFrame) -> DataFrame:
    """One row per weekday, non-holiday date between `start` and `end` inclusive.

    A reversed range yields nothing (`sequence` would count down, so it is guarded).
    """
    days = ranges.select(
        *keep, F.explode(F.when(start <= end, F.sequence(start, end))).alias("work_date")
    ).where(is_weekday("work_date"))
    hol = holiday_dates(holidays).withColumnRenamed("holiday_date", "work_date")
    return days.join(hol, "work_date", "left_anti")


def working_days(sprints: DataFrame, holidays: DataFrame) -> DataFrame:
    """(sprint_id, work_date, day_index): each sprint's working days numbered from 0.

    The numbering window is partitioned by sprint and holds only that sprint's days.
    """
    days = _business_days(
        sprints, F.col("start_date"), F.col("end_date"), ["sprint_id"], holidays
    )
    order = Window.partitionBy("sprint_id").orderBy("work_date")
    return days.select(
        "sprint_id", "work_date", (F.row_number().over(order) - 1).cast("int").alias("day_index")
    )


def sprint_day(calendar: DataFrame, as_of: dt.date) -> DataFrame:
    """(sprint_id, day_index, work_date) of sprints for which `as_of` is a working day."""
    return calendar.where(F.col("work_date") == F.lit(as_of)).select(
        "sprint_id", "day_index", "work_date"
    )


def remaining_days(sprints: DataFrame, holidays: DataFrame, as_of: dt.date) -> DataFrame:
    """(sprint_id, days_left): working days from `as_of` to the sprint end, both inclusive.

    The count ignores the sprint start (it also counts days before a sprint begins) and is 0
    once the sprint is over. It is computed once per distinct end date.
    """
    ends = sprints.select("end_date").distinct()
    days = _business_days(ends, F.lit(as_of), F.col("end_date"), ["end_date"], holidays)
    counts = days.groupBy("end_date").agg(F.count(F.lit(1)).alias("days_left"))
    return sprints.join(counts, "end_date", "left").select(
        "sprint_id", F.coalesce("days_left", F.lit(0)).cast("long").alias("days_left")
    )
