"""Reports over a small hand-built store whose results are worked out by hand.

Five sprints cover a weekend and a holiday (S1), a rounding tie and carried-over work (S2), no
work at all (S3), no working day (S4) and a reversed range (S5). Sprints, people and tasks are
made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import write_tables
from sprintlens.plans import maintenance, reports

D = dt.date


def ts(month: int, day: int) -> dt.datetime:
    return dt.datetime(2025, month, day, tzinfo=dt.timezone.utc)


SPRINTS = [
    ("S1", "Sprint 1", D(2025, 11, 10), D(2025, 11, 21), ts(11, 1), None),
    ("S2", "Sprint 2", D(2025, 11, 24), D(2025, 12, 1), ts(11, 2), None),
    ("S3", "Sprint 3", D(2025, 12, 1), D(2025, 12, 5), ts(11, 3), None),
    ("S4", "Sprint 4", D(2025, 11, 15), D(2025, 11, 17), ts(11, 4), None),
    ("S5", "Sprint 5", D(2025, 12, 12), D(2025, 12, 8), None, None),
]
HOLIDAYS = [(D(2025, 8, 8), "Aniversario"), (D(2025, 11, 17), "Puente")]
STORIES = [
    (f"h{i}", "S1", f"H{i}", project, f"Historia H{i}", ts(11, 1))
    for i, project in [(1, "Web"), (2, "Web"), (3, "App"), (4, "Docs"), (5, "Ops")]
]
NO = None
SUBTASKS = [
    ("t1", "S1", "H1", "Diseño", "Ana", 8, "Completado", ts(11, 10), NO, False, False),
    ("t2", "S1", "H1", "API", "Luis", 13, "En curso", ts(11, 10), ts(11, 12), False, False),
    ("t3", "S1", "H2", "QA", "Ana", 5, "", ts(11, 11), NO, True, False),
    ("t4", "S1", "H2", "Deploy", "Luis", 30, NO, ts(11, 13), NO, False, False),
    ("t5", "S1", "H3", "Login", "Ana", 3, "No completado", NO, NO, False, False),
    ("t6", "S1", "H3", "Push", "Eva", 21, "Completada", ts(11, 13), NO, False, False),
    ("t7", "S1", "H3", "Spike", "Eva", 40, "Completado", ts(11, 10), NO, False, True),
    ("t8", "S1", "H9", "Soporte", "—", 10, "", ts(11, 14), NO, False, False),
    ("t9", "S1", "H5", "Aviso 100%", "Eva", 0, "", ts(11, 14), NO, False, False),
    ("t10", "S2", "H1", "Ajustes", "Ana", 7, "", ts(11, 24), NO, False, False),
]

SPRINT_DDL = ("sprint_id string, name string, start_date date, end_date date, "
              "created_at timestamp, created_by string")
STORY_DDL = ("story_id string, sprint_id string, task_id string, project string, name string, "
             "updated_at timestamp")
SUBTASK_DDL = ("subtask_id string, sprint_id string, story_task_id string, name string, "
               "owner string, hours int, status string, created_at timestamp, "
               "completed_at timestamp, done_manual boolean, hidden boolean")
BURNDOWN_DDL = "sprint_id string, day_index int, work_date date, hours int"


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("golden"), {
        "sprint_plan": (SPRINTS, SPRINT_DDL),
        "holiday_calendar": (HOLIDAYS, "holiday_date date, description string"),
        "story_rows": (STORIES, STORY_DDL),
        "subtask_rows": (SUBTASKS, SUBTASK_DDL),
        "burndown_points": ([], BURNDOWN_DDL),
        "owner_hours": ([("Luis", 10), ("Eva", 0)], "owner string, hours_per_day int"),
    })


def by_key(df, *key):
    return {tuple(r[k] for k in key) if len(key) > 1 else r[key[0]]: r for r in df.collect()}


def test_working_days(spark, golden):
    rows = reports.working_days(spark, golden).collect()
    s1 = sorted((r.day_index, r.work_date) for r in rows if r.sprint_id == "S1")
    assert [d.day for _, d in s1] == [10, 11, 12, 13, 14, 18, 19, 20, 21]
    assert [i for i, _ in s1] == list(range(9))
    count = {s: sum(1 for r in rows if r.sprint_id == s) for s in ["S2", "S3", "S4", "S5"]}
    assert count == {"S2": 6, "S3": 5, "S4": 0, "S5": 0}


def test_sprint_day(spark, golden):
    assert [(r.sprint_id, r.day_index) for r in
            reports.sprint_day(spark, golden, D(2025, 11, 18)).collect()] == [("S1", 5)]
    assert reports.sprint_day(spark, golden, D(2025, 11, 17)).count() == 0


@pytest.mark.parametrize("as_of,expected", [
    (D(2025, 11, 3), 14), (D(2025, 11, 19), 3), (D(2025, 11, 22), 0),
])
def test_remaining_days_ignore_sprint_start(spark, golden, as_of, expected):
    got = by_key(reports.remaining_days(spark, golden, as_of), "sprint_id")
    assert got["S1"].days_left == expected


def test_subtask_detail(spark, golden):
    got = by_key(reports.subtask_detail(spark, golden), "subtask_id")
    assert sorted(got) == sorted(f"t{i}" for i in range(1, 11) if i != 7)
    assert got["t8"].story_name is None and got["t8"].project is None
    assert got["t10"].project == "Web"
    done = {k: r.done for k, r in got.items()}
    assert done == {"t1": True, "t2": True, "t3": True, "t4": None, "t5": True, "t6": False,
                    "t8": False, "t9": False, "t10": False}


def test_sprint_kpis(spark, golden):
    got = by_key(reports.sprint_kpis(spark, golden), "sprint_id")
    assert (got["S1"].total_hours, got["S1"].done_hours, got["S1"].pending_hours) == (90, 29, 61)
    assert float(got["S1"].pct_done) == 32.22
    assert (got["S2"].total_hours, got["S2"].pending_hours, float(got["S2"].pct_done)) == (7, 7, 0)
    for s in ["S3", "S4", "S5"]:
        r = got[s]
        assert (r.total_hours, r.done_hours, r.pending_hours, float(r.pct_done)) == (0, 0, 0, 0)


def test_ideal_burndown_rounds_half_away_from_zero(spark, golden):
    rows = reports.ideal_burndown(spark, golden).collect()
    line = {s: [r.ideal_hours for r in sorted((r for r in rows if r.sprint_id == s),
                                               key=lambda r: r.day_index)]
            for s in ["S1", "S2", "S3"]}
    assert line["S1"] == [90, 80, 70, 60, 50, 40, 30, 20, 10]
    assert line["S2"] == [7, 6, 5, 4, 2, 1]
    assert line["S3"] == [0, 0, 0, 0, 0]
    assert not [r for r in rows if r.sprint_id in ("S4", "S5")]


def test_burndown_summary(spark, golden):
    got = by_key(reports.burndown_summary(spark, golden), "sprint_id")
    assert {s: r.day0_hours for s, r in got.items()} == {"S1": 90, "S2": 7, "S3": 0, "S4": 0, "S5": 0}


def test_burndown_variance(spark, golden, tmp_path):
    from conftest import write_tables as write
    import shutil
    folder = tmp_path / "with_points"
    shutil.copytree(golden, folder)
    write(spark, folder, {"burndown_points": (
        [("S1", 0, D(2025, 11, 10), 90), ("S1", 5, D(2025, 11, 18), 61), ("S1", 6, D(2025, 11, 19), None),
         ("S2", 1, D(2025, 11, 25), 3), ("S9", 0, D(2025, 11, 10), 5)], BURNDOWN_DDL)})
    rows = {(r.sprint_id, r.day_index): (r.ideal_hours, r.actual_hours, r.variance, r.latest)
            for r in reports.burndown_variance(spark, str(folder)).collect()}
    assert rows == {("S1", 0): (90, 90, 0, False), ("S1", 5): (40, 61, 21, True),
                    ("S2", 1): (6, 3, -3, True)}


def test_done_hours_by_day(spark, golden):
    rows = reports.done_hours_by_day(spark, golden).collect()
    s1 = {(r.bucket_date.day if r.bucket_date else None): r.done_hours
          for r in rows if r.sprint_id == "S1"}
    assert s1 == {10: 8, 11: 5, 12: 13, 13: 0, 14: 0, None: 3}
    assert [(r.bucket_date, r.done_hours) for r in rows if r.sprint_id == "S2"] == [(D(2025, 11, 24), 0)]
    for s in ["S3", "S4", "S5"]:
        assert [(r.bucket_date, r.done_hours) for r in rows if r.sprint_id == s] == [(None, 0)]


def test_owner_progress(spark, golden):
    got = by_key(reports.owner_progress(spark, golden), "sprint_id", "owner")
    triple = {k: (r.total_hours, r.done_hours, r.pending_hours) for k, r in got.items()}
    assert triple[("S1", "Ana")] == (16, 16, 0)
    assert triple[("S1", "Eva")] == (21, 0, 21)
    assert triple[("S1", "Luis")] == (43, 13, 30)
    assert triple[("S1", "—")] == (10, 0, 10)
    assert triple[("S2", "Ana")] == (7, 0, 7)
    for s in ["S3", "S4", "S5"]:
        assert triple[(s, None)] == (None, 0, None)


def test_project_progress(spark, golden):
    rows = sorted((r for r in reports.project_progress(spark, golden).collect()),
                  key=lambda r: (r.sprint_id, r.position))
    assert [(r.sprint_id, r.project, r.total_hours, r.done_hours, r.pending_hours,
             None if r.pct_done is None else float(r.pct_done), r.position) for r in rows] == [
        ("S1", "Docs", None, 0, None, None, 1),
        ("S1", "Web", 56, 26, 30, 46.43, 2),
        ("S1", "App", 24, 3, 21, 12.5, 3),
        ("S1", "Ops", 0, 0, 0, 0.0, 4),
    ]


def test_owner_capacity_gap(spark, golden):
    got = by_key(reports.owner_capacity_gap(spark, golden, D(2025, 11, 19)), "sprint_id", "owner")
    assert {o: (got[("S1", o)].capacity, got[("S1", o)].gap) for o in ["Ana", "Eva", "Luis", "—"]} == {
        "Ana": (21, -21), "Eva": (21, 0), "Luis": (21, 9), "—": (21, -11)}
    assert [got[("S1", o)].position for o in ["Ana", "Eva", "Luis", "—"]] == [1, 2, 3, 4]


def test_owner_capacity_gap_custom(spark, golden):
    got = by_key(reports.owner_capacity_gap_custom(spark, golden, D(2025, 11, 19)),
                 "sprint_id", "owner")
    assert {o: (got[("S1", o)].capacity, got[("S1", o)].gap) for o in ["Ana", "Eva", "Luis", "—"]} == {
        "Ana": (21, -21), "Eva": (0, 21), "Luis": (30, 0), "—": (21, -11)}


def test_owner_status_and_late_owners(spark, golden):
    status = by_key(reports.owner_status(spark, golden, D(2025, 11, 19)), "sprint_id", "owner")
    late = [k for k, r in status.items() if k[0] == "S1" and not r.on_time]
    assert late == [("S1", "Luis")] and status[("S1", "Luis")].hours_over == 9
    assert status[("S3", "—")].gap == 0 and status[("S3", "—")].on_time
    rows = reports.late_owners(spark, golden, D(2025, 11, 19)).collect()
    assert [(r.sprint_id, r.owner, r.hours_over, r.position) for r in rows] == [("S1", "Luis", 9, 1)]


@pytest.mark.parametrize("kwargs,expected", [
    ({"text": " WEB "}, {"t1", "t2", "t3", "t4"}),
    ({"text": "%"}, {"t9"}),
    ({"text": "diseno"}, set()),
    ({"state": "pending"}, {"t4", "t6", "t8", "t9"}),
    ({"owner": "Luis", "state": "done"}, {"t2"}),
])
def test_search_subtasks(spark, golden, kwargs, expected):
    from sprintlens.operators import search
    detail = reports.subtask_detail(spark, golden).where(F.col("sprint_id") == "S1")
    got = {r.subtask_id for r in search.search_subtasks(detail, **kwargs).collect()}
    assert got == expected


def test_search_limit_is_applied_after_filtering(spark, golden):
    from sprintlens.operators import search
    detail = reports.subtask_detail(spark, golden)
    got = [r.subtask_id for r in search.search_subtasks(detail, state="pending",
                                                        limit_per_sprint=2).collect()]
    assert sorted(got) == ["t10", "t4", "t6"]


def test_list_owners_in_code_point_order(spark, golden):
    rows = sorted((r for r in reports.list_owners(spark, golden).collect() if r.sprint_id == "S1"),
                  key=lambda r: r.position)
    assert [r.owner for r in rows] == ["Ana", "Eva", "Luis", "—"]


def test_list_sprints_newest_first_with_null_first(spark, golden):
    rows = sorted(reports.list_sprints(spark, golden).collect(), key=lambda r: r.position)
    assert [r.sprint_id for r in rows] == ["S5", "S4", "S3", "S2", "S1"]


def test_subtasks_outside_projects_close_the_gap(spark, golden):
    rows = {r.subtask_id: r for r in reports.subtasks_outside_projects(spark, golden).collect()}
    assert rows["t8"].reason == "orphan" and rows["t8"].story_sprint_id is None
    assert rows["t10"].reason == "other_sprint" and rows["t10"].story_sprint_id == "S1"
    kpis = by_key(reports.sprint_kpis(spark, golden), "sprint_id")
    projects = reports.project_progress(spark, golden).collect()
    for s, k in kpis.items():
        in_projects = sum(r.total_hours or 0 for r in projects if r.sprint_id == s)
        outside = sum(r.hours for r in rows.values() if r.sprint_id == s)
        assert k.total_hours == in_projects + outside


def test_validate_store_finds_nothing(spark, golden):
    assert maintenance.validate_store(spark, golden).count() == 0


def test_purge_cascades(spark, golden, tmp_path):
    report = {r.table_name: (r.removed, r.kept) for r in
              maintenance.purge_sprints(spark, golden, D(2025, 11, 23), str(tmp_path)).collect()}
    assert report == {"sprint_plan": (2, 3), "story_rows": (5, 0), "subtask_rows": (9, 1),
                      "burndown_points": (0, 0)}
    kept = spark.read.parquet(f"{tmp_path}/subtask_rows/*").collect()
    assert [r.subtask_id for r in kept] == ["t10"]
