"""However many export rows there are, a task that sorts them gets a bounded number. All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from sprintlens import schemas as S
from sprintlens.functions import frames
from sprintlens.operators import history, merge

ROWS_DDL = merge.SUBTASK_DDL.replace("subtask_id string", "load_id long, row_no int") + ", as_of date, uploaded_at timestamp"
DAY = dt.date(2025, 11, 3)


@pytest.fixture
def rows(spark, monkeypatch):
    monkeypatch.setattr(frames, "ROWS_PER_TASK", 100)
    time = dt.datetime(2025, 11, 3, tzinfo=dt.timezone.utc)
    return spark.createDataFrame(
        [(1, i, "S1", "H1", f"n{i}", "Ana", 1, "", None, None, False, False, DAY, time) for i in range(2000)], ROWS_DDL)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_history_of_many_rows(rows):
    assert "21), REPARTITION_BY_NUM" in plan(history.subtask_history(rows))


def test_totals_after_loads_of_many_rows(spark, rows):
    loads = spark.createDataFrame([(1, "S1", DAY)], "load_id long, sprint_id string, as_of date")
    store = spark.createDataFrame([], S.TABLE_DDL[S.SUBTASKS])
    timeline = history.kpi_timeline(store, rows, loads)
    assert "21), REPARTITION_BY_NUM" in plan(timeline)
    changes = history.pending_changes(store, rows, timeline.select("load_id", "sprint_id", "as_of", "pending_hours"))
    assert [tuple(r)[3:] for r in changes.collect()] == [(0, 2000, 0, 0, 0, 2000)]


def test_merge_of_many_rows(spark, rows):
    store = spark.createDataFrame([], merge.SUBTASK_DDL)
    merged = merge.upsert_subtasks(store, rows)
    assert "21), REPARTITION_BY_NUM" in plan(merged)
    assert merged.count() == 2000


def test_vanished_among_many_rows(spark, rows):
    loads = spark.createDataFrame([(1, "S1", DAY)], "load_id long, sprint_id string, as_of date")
    store = spark.createDataFrame(
        [("id", "S1", "H1", "gone", "Ana", 3, "", None, None, False, False)], merge.SUBTASK_DDL)
    vanished = history.vanished_subtasks(store, rows, loads)
    assert "21), REPARTITION_BY_NUM" in plan(vanished)
    assert [(r["name"], r["reason"], r["last_seen"]) for r in vanished.collect()] == [("gone", "gone", None)]
