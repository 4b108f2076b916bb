"""The streamed daily load, rerun safety, and the shape of the physical plans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sprintlens.functions.frames import number_rows
from sprintlens.plans import loads, maintenance, reports
from sprintlens.sources.results import applied_loads, latest_table


def _same(a, b, drop=()):
    a, b = a.drop(*drop), b.drop(*drop)
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_rerun_changes_nothing(spark, data_root, tmp_path):
    base = f"{data_root}/sf0.001"
    root = str(tmp_path / "store")
    first = loads.run_daily_load(spark, base, root)
    listed = sorted(applied_loads(spark, root).collect())
    again = loads.run_daily_load(spark, base, root)
    assert listed and sorted(applied_loads(spark, root).collect()) == listed
    assert _same(first["subtasks"], again["subtasks"])


def test_tables_of_a_stopped_job_are_not_read(spark, data_root, tmp_path, monkeypatch):
    base, root = f"{data_root}/sf0.001", str(tmp_path / "store")

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(loads.history, "burndown_backfill", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            loads.run_daily_load(spark, base, root)
    assert applied_loads(spark, root).count() == 0
    with pytest.raises(LookupError):
        latest_table(spark, root, "subtasks")
    again = loads.run_daily_load(spark, base, root)
    assert _same(latest_table(spark, root, "subtasks"), again["subtasks"])


def test_number_rows_across_partitions(spark):
    df = spark.range(0, 2000, numPartitions=7).select(
        (F.col("id") % 13).alias("a"), (F.col("id") * 7 % 2000).alias("b"))
    numbered = number_rows(df, [F.col("a").desc(), F.col("b").asc()]).collect()
    expected = sorted(((r.a, r.b) for r in numbered), key=lambda t: (-t[0], t[1]))
    got = [(r.a, r.b) for r in sorted(numbered, key=lambda r: r.position)]
    assert got == expected
    assert sorted(r.position for r in numbered) == list(range(1, 2001))


PLAN_QUERIES = [
    reports.sprint_kpis, reports.project_progress, reports.owner_capacity_gap_custom,
    reports.subtask_detail, reports.burndown, reports.search_subtasks_limited,
    reports.done_hours_by_day, maintenance.validate_store, loads.normalize_subtask_export,
    loads.export_header_check,
]


@pytest.mark.parametrize("query", PLAN_QUERIES, ids=[q.__name__ for q in PLAN_QUERIES])
def test_plans_have_no_pair_products_or_python(spark, data_root, query):
    df = query(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    for forbidden in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                      "ArrowEvalPython"):
        assert forbidden not in plan


def test_scans_read_only_needed_columns(spark, data_root):
    df = reports.sprint_kpis(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "subtask_rows" in line]
    assert scans and all("owner" not in s and "story_task_id" not in s for s in scans)


def test_per_sprint_limit_is_taken_before_the_shuffle(spark, data_root):
    df = reports.search_subtasks_limited(spark, f"{data_root}/sf0.001")
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
