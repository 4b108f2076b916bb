"""Laws the reports must keep on the given tables, whatever the data looks like."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sprintlens.operators import ingest, metrics
from sprintlens.plans import loads, reports
from sprintlens.sources.tables import Tables

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_totals_add_up(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    kpis = {r.sprint_id: r for r in reports.sprint_kpis(spark, base).collect()}
    assert all(r.total_hours == r.done_hours + r.pending_hours for r in kpis.values())
    owners = reports.owner_progress(spark, base).groupBy("sprint_id").agg(
        F.coalesce(F.sum("total_hours"), F.lit(0)).alias("t"), F.sum("done_hours").alias("d"))
    for r in owners.collect():
        assert (r.t, r.d) == (kpis[r.sprint_id].total_hours, kpis[r.sprint_id].done_hours)
    projects = reports.project_progress(spark, base).groupBy("sprint_id").agg(
        F.coalesce(F.sum("total_hours"), F.lit(0)).alias("t"))
    outside = reports.subtasks_outside_projects(spark, base).groupBy("sprint_id").agg(
        F.sum("hours").alias("o"))
    joined = projects.join(outside, "sprint_id", "full_outer").collect()
    for r in joined:
        assert (r.t or 0) + (r.o or 0) == kpis[r.sprint_id].total_hours


@pytest.mark.parametrize("folder", FOLDERS)
def test_ideal_line_starts_at_total_and_never_rises(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    kpis = {r.sprint_id: r.total_hours for r in reports.sprint_kpis(spark, base).collect()}
    lines: dict[str, list[tuple[int, int]]] = {}
    for r in reports.ideal_burndown(spark, base).collect():
        lines.setdefault(r.sprint_id, []).append((r.day_index, r.ideal_hours))
    for sprint, line in lines.items():
        values = [v for _, v in sorted(line)]
        assert values[0] == kpis[sprint]
        assert all(a >= b for a, b in zip(values, values[1:]))
        assert sorted(d for d, _ in line) == list(range(len(line)))


@pytest.mark.parametrize("folder", FOLDERS)
def test_accepted_plus_rejected_is_input(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    t = Tables(spark, base)
    for rows, normalize, kind in (
        (t.story_export(), ingest.normalize_story_export, "historias"),
        (t.subtask_export(), ingest.normalize_subtask_export, "subtareas"),
    ):
        accepted = normalize(rows, t.loads()).count()
        classified = (ingest.classify_story_rows if kind == "historias"
                      else ingest.classify_subtask_rows)(rows, t.loads())
        rejected = classified.where(F.col("reason").isNotNull()).count()
        assert accepted + rejected == rows.count()
    summary = loads.load_summary(spark, base).collect()
    assert all(r.rows_read == r.rows_accepted + r.rows_rejected for r in summary)


def test_repartitioning_changes_nothing(spark, data_root):
    t = Tables(spark, f"{data_root}/odd")
    subtasks = t.subtasks()
    once = metrics.sprint_kpis(t.sprints(), subtasks)
    again = metrics.sprint_kpis(t.sprints().repartition(5), subtasks.repartition(13, "owner"))
    assert once.exceptAll(again).count() == 0 and again.exceptAll(once).count() == 0
