"""Sprint creation and the story merge, on small inputs made up for the test."""

from __future__ import annotations

import datetime as dt

from sprintlens.operators import admin, merge

UTC = dt.timezone.utc
D = dt.date
JOB = dt.datetime(2025, 11, 20, 12, 0, tzinfo=UTC)


def test_add_sprints_accepts_named_dated_requests(spark):
    sprints = spark.createDataFrame(
        [("S1", "Equipo A", D(2025, 1, 6), D(2025, 1, 17), JOB, "u1")],
        "sprint_id string, name string, start_date date, end_date date, created_at timestamp, "
        "created_by string")
    requests = spark.createDataFrame([
        (1, "Equipo A", D(2025, 2, 3), D(2025, 2, 14), JOB, "u2"),   # repeated name: accepted
        (2, "   ", D(2025, 2, 3), D(2025, 2, 14), JOB, None),        # blank name: accepted
        (3, " Equipo B", D(2025, 3, 14), D(2025, 3, 3), JOB, None),  # reversed range: accepted
        (4, "", D(2025, 2, 3), D(2025, 2, 14), JOB, None),
        (5, None, D(2025, 2, 3), D(2025, 2, 14), JOB, None),
        (6, "Sin fin", D(2025, 2, 3), None, JOB, None),
    ], "request_id bigint, name string, start_date date, end_date date, requested_at timestamp, "
       "requested_by string")
    table, created = admin.add_sprints(sprints, requests, JOB)
    rows = {r.request_id: r for r in created.collect()}
    assert sorted(rows) == [1, 2, 3]
    assert rows[2].name == "   " and rows[3].name == " Equipo B"
    ids = [r.sprint_id for r in rows.values()]
    assert len(set(ids)) == 3 and "S1" not in ids
    assert table.count() == 4
    again, created_again = admin.add_sprints(table, requests, JOB)
    assert created_again.count() == 0 and again.count() == 4


def test_upsert_stories_keeps_sprint_and_id(spark):
    store = spark.createDataFrame(
        [("st1", "S1", "T1", "Web", "Login", dt.datetime(2025, 1, 1, tzinfo=UTC)),
         ("st2", "S1", "T2", "App", "Push", dt.datetime(2025, 1, 1, tzinfo=UTC))],
        merge.STORY_DDL)
    rows = spark.createDataFrame([
        (1, 1, "S2", "T1", "Web ", "Login v2"),
        (2, 4, "S3", "T3", "Ops", "Alertas"),
        (2, 1, "S3", "T1", "web", "Login v3"),
        (3, 1, "S4", "T3", "Ops", "Alertas 2"),
    ], "load_id bigint, row_no int, sprint_id string, task_id string, project string, name string")
    got = {r.task_id: r for r in merge.upsert_stories(store, rows, JOB).collect()}
    assert (got["T1"].story_id, got["T1"].sprint_id, got["T1"].project, got["T1"].name) == (
        "st1", "S1", "web", "Login v3")
    assert got["T1"].updated_at.replace(tzinfo=None) == JOB.replace(tzinfo=None)
    assert got["T2"].updated_at.year == 2025 and got["T2"].updated_at.month == 1
    assert (got["T3"].sprint_id, got["T3"].name) == ("S3", "Alertas 2")
    assert got["T3"].story_id == merge.upsert_stories(store, rows, JOB).where(
        "task_id = 'T3'").first().story_id


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_holiday_calendar_rerun_changes_nothing(spark, data_root):
    from sprintlens.sources.tables import Tables
    listed = Tables(spark, f"{data_root}/odd").holidays()
    calendar = admin.add_holidays(listed.limit(0), listed)
    assert calendar.count() == listed.select("holiday_date").distinct().count()
    assert _same(admin.add_holidays(calendar, listed), calendar)
