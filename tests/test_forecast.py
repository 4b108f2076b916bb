"""Forecasts against all possible courses of a small sprint. All sprints and hours are made up."""

from __future__ import annotations

import datetime as dt
from itertools import product

import numpy as np

from sprintlens import schemas as S
from sprintlens.operators.forecast import chances, days_needed, finish_forecast

D = dt.date


def exact_chance(days: list[int], pending: int, count: int) -> float:
    return float(np.mean([sum(x) >= pending for x in product(days, repeat=count)]))


def test_chances_match_all_courses():
    days = [0, 3, 3, 8]
    chance = chances(np.array([0, 3, 8]), np.array([1, 2, 1]), 14)
    for count in range(1, 8):
        assert abs(chance(count) - exact_chance(days, 14, count)) < 0.02


def test_first_day_with_a_chance():
    steps = lambda count: min(1.0, count / 1000)
    for wanted, least in ((0.5, 1), (0.5, 499), (0.5, 500), (0.85, 3), (0.001, 1)):
        assert days_needed(steps, wanted, least, 10**6) == max(least, round(wanted * 1000))
    assert days_needed(steps, 0.5, 1, 499) is None
    assert days_needed(steps, 0.5, 1, 500) == 500


def test_forecast(spark):
    def at(day):
        return day and dt.datetime(2025, 11, day, 12, tzinfo=dt.timezone.utc)

    sprints = spark.createDataFrame(
        [("steady", D(2025, 11, 13), D(2025, 11, 25)), ("done", D(2025, 11, 13), D(2025, 11, 25)),
         ("stuck", D(2025, 11, 13), D(2025, 11, 25)), ("slow", D(2025, 11, 13), D(2025, 11, 25)),
         ("mixed", D(2025, 11, 13), D(2025, 11, 25)), ("over", D(2025, 11, 3), D(2025, 11, 18))],
        "sprint_id string, start_date date, end_date date")
    # Up to Wednesday the 19th there are four working days, as Monday the 17th is free.
    holidays = spark.createDataFrame([(D(2025, 11, 17),), (D(2025, 11, 21),), (D(2025, 11, 21),)], "holiday_date date")
    rows = [
        ("steady", 4, 13), ("steady", 1, 14), ("steady", 3, 16), ("steady", 4, 18), ("steady", 4, 19), ("steady", 12, None),
        ("done", 5, 14), ("stuck", 5, None), ("stuck", 9, 12), ("slow", 1, 13), ("slow", 10**9, None),
        ("mixed", 8, 13), ("mixed", 3, 18), ("mixed", 3, 19), ("mixed", 14, None), ("over", 5, None),
    ]
    table = spark.createDataFrame(
        [(f"t{i}", sprint, "H", f"n{i}", "Ana", hours, "", at(3), at(day), False, False) for i, (sprint, hours, day) in enumerate(rows)],
        S.TABLE_DDL[S.SUBTASKS])
    got = {r.sprint_id: tuple(r)[1:] for r in finish_forecast(sprints, table, holidays, D(2025, 11, 19)).collect()}
    # 4 hours a day: Thursday, Monday and Tuesday, the last day of the sprint.
    assert got["steady"] == (12, D(2025, 11, 25), D(2025, 11, 25), 1.0)
    assert got["done"] == (0, D(2025, 11, 19), D(2025, 11, 19), 1.0)
    assert got["stuck"] == (5, None, None, 0.0)
    assert got["slow"] == (10**9, None, None, 0.0)
    days = [8, 0, 3, 3]
    coming = [D(2025, 11, d) for d in (20, 24, 25, 26, 27, 28)]
    likely, safe = (next(d for n, d in enumerate(coming, 1) if exact_chance(days, 14, n) >= p) for p in (0.5, 0.85))
    assert got["mixed"][:3] == (14, likely, safe)
    assert abs(got["mixed"][3] - exact_chance(days, 14, 3)) < 0.02
    assert set(got) == {"steady", "done", "stuck", "slow", "mixed"}
