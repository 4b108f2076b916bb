"""Export parsing: durations, day-first dates, typed hours, aliases and the CSV reader."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sprintlens import schemas as S
from sprintlens.functions.parse import day_first_timestamp, entered_hours, whole_hours
from sprintlens.operators import ingest

NBSP = " "


@pytest.mark.parametrize("text,hours,overflow", [
    ("08:30", 8, False), ("120:00", 120, False), (" 7:59", 7, False),
    ("1.5", 1, False), ("12h", 12, False), ("+4", 4, False), ("1e3", 1, False),
    ("1,200:00", 1, False), (NBSP + "6:00", 6, False), ("\t9", 9, False),
    ("﻿5", 5, False), ("-3:00", 0, False), ("abc", 0, False), (":30", 0, False),
    ("", 0, False), (None, 0, False), ("99999999999:00", 0, True),
    ("2147483647", 2147483647, False), ("2147483648", 0, True), ("-99999999999", 0, False),
    ("0000000000000000000000000000000000000000000012", 12, False),
])
def test_whole_hours(spark, text, hours, overflow):
    h, o = whole_hours(F.col("t"))
    row = spark.createDataFrame([(text,)], "t string").select(h.alias("h"), o.alias("o")).first()
    assert (row.h, row.o) == (hours, overflow)


@pytest.mark.parametrize("text,day,invalid", [
    ("7/3/2024  11:20:00 a. m.", dt.date(2024, 3, 7), False),
    ("1/2/2025", dt.date(2025, 2, 1), False),
    ("1/2/20251", dt.date(2025, 2, 1), False),
    (" 29/02/2024", dt.date(2024, 2, 29), False),
    ("2025-10-22", None, False), ("22/10/25", None, False), ("-", None, False),
    ("", None, False), (None, None, False),
    ("31/02/2025", None, True), ("10/22/2025", None, True), ("1/1/0000", None, True),
    ("29/02/2025", None, True), ("0/5/2025", None, True),
])
def test_day_first_dates(spark, text, day, invalid):
    ts, bad = day_first_timestamp(F.col("t"))
    row = spark.createDataFrame([(text,)], "t string").select(
        ts.alias("ts"), bad.alias("bad"), F.unix_micros(ts).alias("us")).first()
    assert row.bad == invalid
    if day is None:
        assert row.ts is None
    else:
        midnight = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
        assert row.us == int(midnight.timestamp()) * 1_000_000


@pytest.mark.parametrize("text,hours,problem", [
    ("35", 35, None), (" 35 ", 35, None), ("1e2", 100, None), ("2.0", 2, None),
    ("   ", 0, None), ("", None, None), ("-0", 0, None), ("+7", 7, None),
    ("-1", None, "negative"), ("abc", None, "unreadable"), ("2.5", None, "not_whole"),
    ("٣", None, "unreadable"), ("0x10", None, "unreadable"), ("1e400", None, "too_large"),
    ("2147483648", None, "too_large"), ("Infinity", None, "unreadable"),
])
def test_entered_hours(spark, text, hours, problem):
    h, p = entered_hours(F.col("t"))
    row = spark.createDataFrame([(text,)], "t string").select(h.alias("h"), p.alias("p")).first()
    assert (row.h, row.p) == (hours, problem)


LOADS_DDL = ("load_id bigint, kind string, sprint_id string, file_name string, "
             "uploaded_at timestamp, as_of date")


def _loads(spark, rows):
    now = dt.datetime(2025, 11, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame(
        [(i, k, s, f, now, dt.date(2025, 11, 1)) for i, k, s, f in rows], LOADS_DDL)


def _subtask_export(spark, rows):
    columns = S.export_columns(S.SUBTASK_KIND)
    ddl = "load_id bigint, row_no int, " + ", ".join(f"{c} string" for c in columns)
    full = [(load, row, *[values.get(c) for c in columns]) for load, row, values in rows]
    return spark.createDataFrame(full, ddl)


def test_subtask_rows_aliases_defaults_and_reasons(spark):
    # Export rows made up for the test, several deliberately broken.
    loads = _loads(spark, [(1, "subtareas", "S1", "a.csv"), (2, "subtareas", "S9", "b.csv")])
    rows = _subtask_export(spark, [
        # the first alias is empty, so the second one supplies the value; white space is kept
        (1, 1, {"id_de_tarea_principal": "", "id_tarea_principal": "H1 ", "nombre": "Uno",
                "duracion": "8:30", "hora_de_creacion": "1/2/2025 10:00"}),
        (1, 2, {"id_de_tarea_principal": "H1", "subtarea": "Dos", "propietario": "",
                "owner": "Ana", "estado": "En curso", "duracion_acento": "99999999999:00"}),
        (1, 3, {"id_de_tarea_principal": "", "nombre_de_tarea": "Tres"}),
        (1, 4, {"id_de_tarea_principal": "H2", "nombre_de_tarea": ""}),
        (1, 5, {"id_de_tarea_principal": "H2", "nombre_de_tarea": "Cinco",
                "fecha_de_terminacion": "31/02/2025"}),
        (2, 1, {"id_de_tarea_principal": "H3", "nombre_de_tarea": "Seis"}),
    ])
    classified = {r.row_no + 10 * r.load_id: r for r in
                  ingest.classify_subtask_rows(rows, loads).collect()}
    first = classified[11]
    assert (first.story_task_id, first.name, first.owner, first.hours, first.status) == (
        "H1 ", "Uno", "—", 8, "")
    assert first.reason is None and first.created_at is not None
    assert classified[12].reason == "hours_overflow" and classified[12].owner == "Ana"
    assert classified[13].reason == "missing_task_id"
    assert classified[14].reason == "missing_name"
    assert classified[15].reason == "bad_completed_date"
    accepted = ingest.normalize_subtask_export(rows, loads).collect()
    assert sorted((r.load_id, r.row_no) for r in accepted) == [(1, 1), (2, 1)]
    rejected = {(r.load_id, r.row_no): r.reason for r in ingest.rejected_export_rows(
        rows.limit(0).select("load_id", "row_no", *[F.lit(None).cast("string").alias(c) for c in
                             S.export_columns(S.STORY_KIND)]),
        rows, loads, spark.createDataFrame([("S1",)], "sprint_id string")).collect()}
    assert rejected == {(1, 2): "hours_overflow", (1, 3): "missing_task_id",
                        (1, 4): "missing_name", (1, 5): "bad_completed_date",
                        (2, 1): "unknown_sprint"}


def _write(path, text: str, encoding="utf-8"):
    with open(path, "w", encoding=encoding, newline="") as f:
        f.write(text)


def test_header_check(spark):
    loads = _loads(spark, [(1, "subtareas", "S1", "a.csv"), (2, "subtareas", "S1", "b.csv"),
                           (3, "historias", "S1", "c.csv")])
    rows = _subtask_export(spark, [
        (1, 1, {"id_tarea_principal": "H1", "nombre": "x", "duracion": "1", "owner": ""}),
        (1, 2, {"id_tarea_principal": "H1", "nombre": "y", "duracion": "1", "owner": "Ana"}),
    ])
    stories = spark.createDataFrame([], "load_id bigint, row_no int, " + ", ".join(
        f"{c} string" for c in S.export_columns(S.STORY_KIND)))
    got = {(r.load_id, r.field): (r.header, r.required, r.missing) for r in
           ingest.export_header_check(stories, rows, loads).collect()}
    assert got[(1, "story_task_id")] == ("id_tarea_principal", True, False)
    assert got[(1, "owner")] == ("owner", False, False)
    assert got[(1, "status")] == (None, False, False)
    assert got[(2, "name")] == (None, True, True)
    assert got[(3, "task_id")] == (None, True, True)
    assert len([k for k in got if k[0] == 3]) == 3


def test_each_text_is_searched_once(spark):
    # An export row made up for the test.
    export = _subtask_export(spark, [(1, 1, {"id_de_tarea_principal": "H1", "nombre": "Uno"})])
    rows = ingest.normalize_subtask_export(export, _loads(spark, [(1, "subtareas", "S1", "a.csv")]))
    steps = rows._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert sum("regexp_extract(" in x for x in steps) == 1
