"""Loads in any order of arrival, loads from files and uploaded texts, and hours beyond the INT range.

All tables are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import normalized, write_tables
from sprintlens import schemas as S
from sprintlens.plans import loads, maintenance, reports
from sprintlens.sources.results import LOAD_DDL, applied_loads, latest_table, next_run

D = dt.date
T0 = dt.datetime(2025, 11, 3, tzinfo=dt.timezone.utc)
LOADS = [
    (1, S.SUBTASK_KIND, "S1", "uno.csv", T0, D(2025, 11, 3)),
    (2, S.SUBTASK_KIND, "S1", "día 2.csv", T0, D(2025, 11, 4)),
    (3, S.SUBTASK_KIND, "S1", "tres.txt", T0, D(2025, 11, 5)),
    (4, S.STORY_KIND, "S1", "historias.csv", T0, D(2025, 11, 5)),
    (5, S.SUBTASK_KIND, "S9", "cinco.csv", T0, D(2025, 11, 5)),
]
SUBTASK_HEADERS = ["id_de_tarea_principal", "nombre_de_tarea", "propietario", "duracion", "estado"]
ROWS = {
    1: [("H1", "API", "Ana", "8", ""), ("H1", "QA", "Luis", "5", "")],
    2: [("H1", "API", "Ana", "6", ""), ("H2", "Web, móvil", "Eva", "3", "")],
    3: [("H1", "QA", "Luis", "5", "Completado"), ("H2", "Web, móvil", "Ana", "4", "")],
    5: [("H7", "Nada", "Ana", "1", "")],
}
STORY_ROWS = [("H1", "Portal", "Historia 1")]


def raw(kind, rows, present):
    columns = S.export_columns(kind)
    return [(load, n, *[dict(zip(present, cells)).get(c) for c in columns])
            for load, group in rows.items() for n, cells in enumerate(group, 1)]


def base_tables(spark, folder, manifest=LOADS, rows=ROWS):
    story_headers = ["id_de_tarea", "proyecto", "historia"]
    return write_tables(spark, folder, {
        S.SPRINTS: ([("S1", "Uno", D(2025, 11, 3), D(2025, 11, 7), T0, None),
                     ("S2", "Dos", D(2025, 11, 3), D(2025, 11, 14), T0, None)], S.TABLE_DDL[S.SPRINTS]),
        S.HOLIDAYS: ([], S.TABLE_DDL[S.HOLIDAYS]),
        S.STORIES: ([], S.TABLE_DDL[S.STORIES]),
        S.SUBTASKS: ([("t1", "S2", "H8", "Viejo", "Ana", 60, "", T0, None, False, False),
                      ("t2", "S1", "H8", "Previo", "Ana", 10, "", T0, None, False, False)],
                     S.TABLE_DDL[S.SUBTASKS]),
        S.BURNDOWN: ([], S.TABLE_DDL[S.BURNDOWN]),
        S.OWNER_HOURS: ([("Eva", 1)], S.TABLE_DDL[S.OWNER_HOURS]),
        S.LOADS: (manifest, S.TABLE_DDL[S.LOADS]),
        S.SUBTASK_EXPORT: (raw(S.SUBTASK_KIND, rows, SUBTASK_HEADERS), S.export_ddl(S.SUBTASK_KIND)),
        S.STORY_EXPORT: (raw(S.STORY_KIND, {4: STORY_ROWS}, story_headers), S.export_ddl(S.STORY_KIND)),
    })


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    return base_tables(spark, tmp_path_factory.mktemp("base"))


@pytest.fixture(scope="module")
def at_once(spark, base, tmp_path_factory):
    return contents(loads.run_daily_load(spark, base, str(tmp_path_factory.mktemp("s") / "store")))


def contents(tables):
    return {name: normalized(tables[name].drop("updated_at").collect()) for name in ("subtasks", "stories", "burndown")}


def count_runs(spark, root):
    return applied_loads(spark, root).select("run").distinct().count()


def manifest_of(spark, *ids):
    return spark.createDataFrame([row for row in LOADS if row[0] in ids], S.TABLE_DDL[S.LOADS])


@pytest.mark.parametrize("order", [[(1, 3), (2, 4, 5)], [(3,), (4, 5), (1,), (2,)]])
def test_late_loads_are_put_in_their_place(spark, base, at_once, tmp_path, order):
    root = str(tmp_path / "store")
    for ids in order:
        got = loads.run_daily_load(spark, base, root, manifest_of(spark, *ids))
    assert contents(got) == at_once
    runs = count_runs(spark, root)
    again = loads.run_daily_load(spark, base, root)
    assert contents(again) == at_once
    assert count_runs(spark, root) == runs == len(order)


def test_a_run_that_lacks_an_earlier_load_is_not_built_upon(spark, tmp_path):
    root, names = str(tmp_path / "s"), []
    load = lambda i: (i, S.SUBTASK_KIND, "S1", f"{i}.csv", T0, D(2025, 11, 3))
    # Loads that arrive together, the run whose tables they go on, and the loads then applied.
    for ids, start, applied in [((2, 4), None, [2, 4]), ((6,), 0, [6]), ((5,), 0, [5, 6]), ((7,), 2, [7]), ((1,), None, [1, 2, 4, 5, 6, 7]), ((2, 7), None, None)]:
        todo = next_run(spark, root, spark.createDataFrame([load(i) for i in ids], LOAD_DDL))
        if applied is None:
            assert todo is None
            continue
        assert todo.start == (None if start is None else names[start])
        assert sorted(r.load_id for r in todo.loads.collect()) == applied and todo.between == (applied[0], applied[-1])
        todo.publish(root)
        names.append(todo.name)


def csv_text(header, rows, sep=",", end="\n"):
    def quoted(cell):
        return '"' + cell.replace('"', '""') + '"' if any(c in cell for c in '",;\t\n') else cell
    return end.join(sep.join(map(quoted, r)) for r in [header, *rows]) + end


SUBTASK_HEADER_TEXTS = ["ID de Tarea principal", "Nombre de Tarea", "Propietario", "Duracion", "Estado"]


def test_daily_load_from_files(spark, base, at_once, tmp_path):
    files = tmp_path / "files"
    files.mkdir()
    names = {row[0]: row[3] for row in LOADS}
    (files / names[4]).write_text(csv_text(["ID de Tarea", "Proyecto", "Historia"], STORY_ROWS), "utf-8")
    for load in (1, 3, 5):
        (files / names[load]).write_text(csv_text(SUBTASK_HEADER_TEXTS, ROWS[load]), "utf-8")
    root = str(tmp_path / "store")
    first = loads.run_file_load(spark, base, root, str(files))
    assert [r.load_id for r in first["missing_files"].collect()] == [2]
    (files / names[2]).write_text(csv_text(SUBTASK_HEADER_TEXTS, ROWS[2]), "utf-8")
    second = loads.run_file_load(spark, base, root, str(files))
    assert second["missing_files"].count() == 0
    assert contents(second) == at_once


def test_uploaded_texts_are_merged(spark, tmp_path):
    folder = base_tables(spark, tmp_path / "base")
    content = [
        (1, S.SUBTASK_KIND, "S1", "a b.csv", "﻿" + csv_text(["Extra", *SUBTASK_HEADER_TEXTS], [
            ("x", "H1", 'Dice "hola";\nadiós', "Ana", "8:30", ""), ("x", "", "Sin historia", "Ana", "1", "")],
            ";", "\r\n") + "\r\nx;H1;Corta\r\nx;H1;Larga;Eva;2;En curso;sobra"),
        (2, S.SUBTASK_KIND, "S9", "b.txt", csv_text(SUBTASK_HEADER_TEXTS, ROWS[5])),
        (3, S.SUBTASK_KIND, "S1", "vacío.txt", ""),
        (4, S.STORY_KIND, "S1", "h.txt", csv_text(["Historia", "Proyecto", "ID_TAREA"], [("Uno", "P", "H1")], "\t")),
    ]
    write_tables(spark, folder, {S.EXPORT_FILES: (
        [(i, kind, sprint, name, T0, text) for i, kind, sprint, name, text in content], S.TABLE_DDL[S.EXPORT_FILES])})
    root = str(tmp_path / "store")
    got = loads.load_export_files(spark, folder, root)
    new = {r["name"]: (r.owner, r.hours, r.status) for r in got.where("story_task_id = 'H1'").collect()}
    assert new == {'Dice "hola";\nadiós': ("Ana", 8, ""), "Corta": ("—", 0, ""), "Larga": ("Eva", 2, "En curso")}
    assert got.count() == 5
    table = lambda name: latest_table(spark, root, name)
    assert [(r.task_id, r.project) for r in table("stories").collect()] == [("H1", "P")]
    assert {(r.file_name, r.row_no, r.reason) for r in table("rejected_rows").collect()} == {
        ("a b.csv", 2, "missing_task_id"), ("b.txt", 1, "unknown_sprint")}
    assert [r.file_name for r in table("rejected_files").collect()] == ["b.txt"]
    assert normalized(loads.load_export_files(spark, folder, root).collect()) == normalized(got.collect())
    assert count_runs(spark, root) == 1


def test_hours_beyond_the_column_stay_in_their_sprint(spark, tmp_path):
    top = str(2**31 - 1)
    manifest = [*LOADS[:1], (2, S.SUBTASK_KIND, "S2", "b", T0, D(2025, 11, 4))]
    folder = base_tables(spark, tmp_path / "base", manifest, {
        1: ROWS[1], 2: [("G", "a", "Ana", top, ""), ("G", "b", "Ana", top, "")]})
    root = str(tmp_path / "store")
    points = loads.run_daily_load(spark, folder, root)["burndown"]
    hours = {(r.sprint_id, r.day_index): r.hours for r in points.collect()}
    assert hours["S1", 0] == 23 and hours["S2", 0] is None and hours["S2", 1] is None
    assert [(r.sprint_id, r.reason) for r in latest_table(spark, root, "rejected_points").collect()] == [
        ("S2", "hours_overflow")]
    latest_table(spark, root, "subtasks").write.parquet(f"{tmp_path}/next/{S.SUBTASKS}.parquet")
    for name in (S.SPRINTS, S.HOLIDAYS, S.BURNDOWN):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{tmp_path}/next/{name}.parquet")
    after = str(tmp_path / "next")
    ideal = {(r.sprint_id, r.day_index): r.ideal_hours for r in reports.ideal_burndown(spark, after).collect()}
    assert ideal["S1", 0] == 23 and ideal["S2", 0] is None
    assert {r.sprint_id: r.day0_hours for r in reports.burndown_summary(spark, after).collect()} == {"S1": 23, "S2": None}
    for job in (maintenance.init_actuals, maintenance.record_burndown_today):
        first = {r.sprint_id: r.hours for r in job(spark, after).where("day_index = 0").collect()}
        assert first == {"S1": 23, "S2": None}


def test_history_of_subtasks(spark, base):
    got = {(r.story_task_id, r["name"], r.version): (r.from_load_id, r.to_load_id, r.owner, r.hours)
           for r in loads.subtask_history(spark, base).collect()}
    assert got == {
        ("H1", "API", 1): (1, 2, "Ana", 8), ("H1", "API", 2): (2, None, "Ana", 6),
        ("H1", "QA", 1): (1, 3, "Luis", 5), ("H1", "QA", 2): (3, None, "Luis", 5),
        ("H2", "Web, móvil", 1): (2, 3, "Eva", 3), ("H2", "Web, móvil", 2): (3, None, "Ana", 4),
    }


def test_changes_of_pending_hours(spark, base):
    got = {r.load_id: tuple(r)[3:] for r in loads.pending_changes(spark, base).collect()}
    # before, added, finished, reopened, re-estimated, after
    assert got == {1: (10, 13, 0, 0, 0, 23), 2: (23, 3, 0, 0, -2, 24), 3: (24, 0, 5, 0, 1, 20)}


def test_vanished_subtasks(spark, base):
    got = {r["name"]: (r.reason, r.last_seen) for r in loads.vanished_subtasks(spark, base).collect()}
    assert got == {"Previo": ("gone", None), "API": ("gone", D(2025, 11, 4))}


def test_load_of_people_across_sprints(spark, base):
    # Two days left until 5+2: S1 ends on the 7th (2 days, 14 hours), S2 on the 14th (7 days, 49 hours).
    got = [tuple(r) for r in reports.owner_load_across_sprints(spark, base, D(2025, 11, 6)).collect()]
    assert got == [("Ana", 2, 70, 7, 21, D(2025, 11, 14))]
