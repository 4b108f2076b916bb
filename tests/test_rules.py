"""Toggles, store rules and stale points on tables made up for the tests, and the shape of two plans."""

from __future__ import annotations

import datetime as dt

from sprintlens import schemas as S
from sprintlens.operators import admin, flags
from sprintlens.plans import reports

D = dt.date
T0 = dt.datetime(2025, 11, 3, tzinfo=dt.timezone.utc)


def table(spark, name, rows):
    return spark.createDataFrame(rows, S.TABLE_DDL[name])


def test_the_last_toggle_by_number_wins(spark):
    subtasks = table(spark, S.SUBTASKS, [
        ("a", "S1", "H", "1", "Ana", 1, "", T0, None, False, False),
        ("b", "S1", "H", "2", "Ana", 1, "", T0, None, True, False),
        ("c", "S1", "H", "3", "Ana", 1, "", T0, None, None, None)])
    changes = table(spark, S.FLAG_CHANGES, [
        (3, "a", "terminado_manual", True, T0), (2, "a", "terminado_manual", False, T0),
        (1, "a", "oculto", True, T0), (4, "b", "terminado_manual", None, T0), (5, "zz", "oculto", True, T0)])
    state = flags.flag_state(flags.apply_flag_changes(subtasks, changes)).collect()
    assert {r.subtask_id: tuple(r)[1:] for r in state} == {
        "a": (True, True, False, True), "b": (None, False, True, None), "c": (None, None, False, None)}
    assert {r.subtask_id: r.done_manual for r in flags.set_done(subtasks, changes).collect()} == {
        "a": True, "b": None, "c": None}
    assert {r.subtask_id: r.hidden for r in flags.set_hidden(subtasks, changes).collect()} == {
        "a": True, "b": False, "c": None}


def test_every_store_rule_finds_its_violation(spark):
    day = D(2025, 11, 3)
    found = admin.validate_store({
        S.SPRINTS: table(spark, S.SPRINTS, [("S1", "Uno", day, None, T0, None), ("S2", "Dos", day, day, T0, None),
                                            ("S2", "Dos", day, day, T0, None)]),
        S.STORIES: table(spark, S.STORIES, [("h1", "S1", "T1", "P", "N", T0), ("h2", "S1", "T1", None, "N", T0)]),
        S.SUBTASKS: table(spark, S.SUBTASKS, [
            ("a", "S1", "a|b", "c", "Ana", -1, "", T0, None, False, False),
            ("b", "S1", "a", "b|c", "Ana", 1, "", T0, None, False, False),
            ("c", "S9", "H", "x", "Ana", 1, "", T0, None, False, False),
            ("d", "S1", "H", "x", "Ana", None, "", T0, None, False, False)]),
        S.BURNDOWN: table(spark, S.BURNDOWN, [("S1", 0, day, 1), ("S1", 1, day, 1), ("S8", 0, day, 1)]),
        S.OWNER_HOURS: table(spark, S.OWNER_HOURS, [("Ana", -2), ("Ana", 7)]),
        S.HOLIDAYS: table(spark, S.HOLIDAYS, [(day, "a"), (day, "b")]),
    })
    assert {tuple(r) for r in found.collect()} == {
        (S.SPRINTS, "not_null", "end_date", "S1", 1), (S.SPRINTS, "unique", "sprint_id", "S2", 2),
        (S.STORIES, "not_null", "project", "h2", 1), (S.STORIES, "unique", "task_id", "T1", 2),
        (S.SUBTASKS, "non_negative", "hours", "a", 1), (S.SUBTASKS, "not_null", "hours", "d", 1),
        (S.SUBTASKS, "unique", "story_task_id,name", "H|x", 2), (S.SUBTASKS, "foreign_key", "sprint_id", "S9", 1),
        (S.BURNDOWN, "unique", "sprint_id,work_date", "S1|2025-11-03", 2),
        (S.BURNDOWN, "foreign_key", "sprint_id", "S8", 1),
        (S.OWNER_HOURS, "non_negative", "hours_per_day", "Ana", 1), (S.OWNER_HOURS, "unique", "owner", "Ana", 2),
        (S.HOLIDAYS, "unique", "holiday_date", "2025-11-03", 2),
    }


def test_visible_subtasks_need_no_sort_and_filters_pass_below_the_shuffle(spark, data_root):
    base = f"{data_root}/sf0.001"
    kpis = reports.sprint_kpis(spark, base)._jdf.queryExecution()
    assert "SortAggregate" not in kpis.executedPlan().toString()
    filtered = reports.search_subtasks_filtered(spark, base)._jdf.queryExecution().executedPlan().toString()
    scan = next(line for line in filtered.splitlines() if "FileScan parquet" in line and "hidden" in line)
    assert "EqualTo(owner,—)" in scan
