"""Forecast of the day on which a sprint will be finished, drawn from its own past days."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sprintlens.operators.calendar import working_days
from sprintlens.operators.metrics import done_hours_by_day, sprint_kpis

# Courses drawn for each number of days; a probability is then off by 0.004 on average, at most.
COURSES, AT_ONCE = 20_000, 2_000
LIKELY, SAFE = 0.5, 0.85
LAST_DATE = dt.date(9999, 12, 31)


def past_progress(sprints: DataFrame, subtasks: DataFrame, calendar: DataFrame, as_of: dt.date) -> DataFrame:
    """(sprint_id, work_date, hours) done on each working day up to `as_of`.

    What was finished on a free day counts for the working day before it, if the sprint has one.
    """
    days = calendar.where(F.col("work_date") <= F.lit(as_of)).select(
        "sprint_id", F.col("work_date").alias("date"), "work_date", F.lit(0).cast("long").alias("hours"))
    done = done_hours_by_day(sprints, subtasks).where(F.col("bucket_date") <= F.lit(as_of)).select(
        "sprint_id", F.col("bucket_date").alias("date"), F.lit(None).cast("date").alias("work_date"),
        F.col("done_hours").alias("hours"))
    # The default frame takes in all rows of the same date.
    latest = F.max("work_date").over(Window.partitionBy("sprint_id").orderBy("date"))
    return days.union(done).withColumn("work_date", latest).where("work_date is not null").groupBy(
        "sprint_id", "work_date").agg(F.sum("hours").alias("hours"))


def chances(hours: np.ndarray, days: np.ndarray, pending: int) -> Callable[[int], float]:
    """Probability of having done `pending` hours after so many days.

    Each day makes the progress of a past day drawn at random; `days` past days made `hours` each.
    """

    @lru_cache(maxsize=None)
    def chance(count: int) -> float:
        random, reached = np.random.default_rng(count), 0
        for _ in range(COURSES // AT_ONCE):
            drawn = random.multinomial(count, days / days.sum(), AT_ONCE)
            reached += int((drawn @ hours >= pending).sum())
        return reached / COURSES

    return chance


def days_needed(chance: Callable[[int], float], wanted: float, least: int, most: int) -> int | None:
    """The first number of days, from `least` to `most`, with the `wanted` probability; None if there is none."""
    low, step = least - 1, 1
    while low + step < most and chance(low + step) < wanted:
        low, step = low + step, 2 * step
    high = min(low + step, most)
    if chance(high) < wanted:
        return None
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (low, middle) if chance(middle) >= wanted else (middle, high)
    return high


def finish_forecast(sprints: DataFrame, subtasks: DataFrame, holidays: DataFrame, as_of: dt.date) -> DataFrame:
    """(sprint_id, pending_hours, likely_date, safe_date, on_time) of the sprints running on `as_of`.

    Every coming working day, also after the end date, is taken to go like one of the sprint's past
    days, each equally likely. By likely_date and safe_date the sprint is finished with a probability
    of 0.5 and 0.85; on_time is that of finishing by the end date. With nothing pending, a sprint is finished on
    `as_of`. Without progress so far, or beyond the year 9999, dates are NULL. The same
    input gives the same forecast.

    A sprint is forecast from one row: how many of its days made which progress.
    """
    running = sprints.where((F.col("start_date") <= F.lit(as_of)) & (F.lit(as_of) <= F.col("end_date")))
    progress = past_progress(running, subtasks, working_days(running, holidays), as_of)
    made = progress.groupBy("sprint_id", "hours").agg(F.count("*").alias("days")).groupBy("sprint_id").agg(
        F.sort_array(F.collect_list(F.struct("hours", "days"))).alias("made"))
    rows = sprint_kpis(running, subtasks).select("sprint_id", "pending_hours").join(
        running.select("sprint_id", "end_date"), "sprint_id").join(made, "sprint_id", "left")
    # At most one row for each day to come.
    free = holidays.select("holiday_date").where(F.col("holiday_date") > F.lit(as_of)).distinct().collect()
    free = np.array([r.holiday_date for r in free], "datetime64[D]")
    tomorrow, one = np.datetime64(as_of) + 1, np.timedelta64(1, "D")
    most = int(np.busday_count(tomorrow, np.datetime64(LAST_DATE) + one, holidays=free))

    def date_after(count: int | None) -> dt.date | None:
        # Counted from tomorrow, whose place is 0 if it is a working day.
        return None if count is None else np.busday_offset(tomorrow, count - 1, "forward", holidays=free).item()

    def forecast(pending: int, end: dt.date, hours: np.ndarray, days: np.ndarray) -> tuple:
        if pending <= 0:
            return as_of, as_of, 1.0
        if not len(hours) or hours.max() <= 0:
            return None, None, 0.0
        chance = chances(hours, days, pending)
        least = min(-(-pending // int(hours.max())), most)
        left = int(np.busday_count(tomorrow, np.datetime64(end) + one, holidays=free))
        likely, safe = (date_after(days_needed(chance, p, least, most)) for p in (LIKELY, SAFE))
        return likely, safe, chance(left) if left >= least else 0.0

    def forecasts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [
                (r.sprint_id, r.pending_hours, *forecast(
                    int(r.pending_hours), r.end_date,
                    *(np.array([] if x is None else x, np.int64) for x in (r.hours, r.days))))
                for r in batch.itertuples()
            ]
            yield pd.DataFrame(found, columns=["sprint_id", "pending_hours", "likely_date", "safe_date", "on_time"])

    # Few rows, each with much to compute: a fixed number of tasks, which are not merged.
    tasks = int(sprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.select("sprint_id", "pending_hours", "end_date", "made.hours", "made.days").repartition(
        tasks, "sprint_id").mapInPandas(
        forecasts, "sprint_id string, pending_hours long, likely_date date, safe_date date, on_time double")
