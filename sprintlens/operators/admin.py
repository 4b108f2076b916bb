"""Store administration: new sprints, the holiday calendar, cascading deletes, validation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sprintlens.operators.merge import stable_id
from sprintlens.schemas import SPRINT_COLUMNS


def accepted_sprint_requests(requests: DataFrame) -> DataFrame:
    """Requests with a non-empty name (spaces count) and both dates; reversed ranges and
    repeated names are accepted. Each gets a sprint_id derived from its request_id."""
    return requests.where(
        F.col("name").isNotNull() & (F.col("name") != F.lit(""))
        & F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
    ).select(
        "request_id",
        stable_id("request_id").alias("sprint_id"),
        "name", "start_date", "end_date", "requested_by",
    )


def add_sprints(
    sprints: DataFrame, requests: DataFrame, job_time: dt.datetime
) -> tuple[DataFrame, DataFrame]:
    """Append accepted requests to the sprint table with created_at = job_time.

    Returns (next sprint table, created rows). Requests whose sprint already exists (a rerun)
    are not added again.
    """
    created = accepted_sprint_requests(requests).join(
        sprints.select("sprint_id"), "sprint_id", "left_anti"
    )
    appended = created.select(
        "sprint_id", "name", "start_date", "end_date",
        F.lit(job_time).cast("timestamp").alias("created_at"),
        F.col("requested_by").alias("created_by"),
    )
    return (
        sprints.select(*SPRINT_COLUMNS).unionByName(appended),
        created.select("request_id", "sprint_id", "name", "start_date", "end_date"),
    )


def add_holidays(holidays: DataFrame, new: DataFrame) -> DataFrame:
    """Insert dates that are absent; existing dates keep their description.

    Among new rows of one date the smallest description is kept (NULL only if all are NULL),
    so the result does not depend on row order and a rerun changes nothing.
    """
    existing = holidays.select("holiday_date", "description").where(
        F.col("holiday_date").isNotNull()
    ).groupBy("holiday_date").agg(F.min("description").alias("description"))
    incoming = new.where(F.col("holiday_date").isNotNull()).groupBy("holiday_date").agg(
        F.min("description").alias("description")
    )
    return existing.unionByName(incoming.join(existing, "holiday_date", "left_anti"))


def purge_sprints(
    tables: dict[str, DataFrame], doomed: DataFrame
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Delete the sprints in `doomed` (sprint_id) with everything that names them.

    `tables` maps table name to DataFrame, each with a sprint_id column; every row whose own
    sprint_id is doomed goes. Subtasks of kept sprints whose story went stay, as orphans.
    Returns (kept tables, counts) with counts = (table_name, removed, kept) over stored rows.
    """
    ids = doomed.select("sprint_id").distinct().withColumn("_doomed", F.lit(True))
    kept, counts = {}, []
    for name, df in tables.items():
        tagged = df.join(ids, "sprint_id", "left")
        gone = F.coalesce(F.col("_doomed"), F.lit(False))
        kept[name] = tagged.where(~gone).select(*df.columns)
        counts.append(tagged.agg(
            F.sum(gone.cast("long")).alias("removed"),
            F.sum((~gone).cast("long")).alias("kept"),
        ).select(F.lit(name).alias("table_name"),
                 F.coalesce("removed", F.lit(0)).cast("long").alias("removed"),
                 F.coalesce("kept", F.lit(0)).cast("long").alias("kept")))
    report = counts[0]
    for c in counts[1:]:
        report = report.unionByName(c)
    return kept, report


def sprints_ended_before(sprints: DataFrame, cutoff: dt.date) -> DataFrame:
    """Sprints whose start and end both fall before `cutoff`."""
    return sprints.where(
        (F.col("start_date") < F.lit(cutoff)) & (F.col("end_date") < F.lit(cutoff))
    ).select("sprint_id")


def _text(c: Column) -> Column:
    """Key text of a value; dates as yyyy-MM-dd."""
    return c.cast("string")


def _violations(table: str, rule: str, columns: list[str], key: Column, df: DataFrame) -> DataFrame:
    return df.groupBy(key.alias("key")).agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
        F.lit(",".join(columns)).alias("columns"), "key", F.col("n").cast("long").alias("n"),
    )


def _unique(table: str, df: DataFrame, columns: list[str], among_distinct: str | None = None):
    present = df.where(F.expr(" AND ".join(f"{c} IS NOT NULL" for c in columns)))
    key = F.concat_ws("|", *[_text(F.col(c)) for c in columns])
    if among_distinct:
        grouped = present.groupBy(*columns).agg(
            F.countDistinct(among_distinct).alias("_ids"), F.count(F.lit(1)).alias("n")
        ).where(F.col("_ids") > 1)
    else:
        grouped = present.groupBy(*columns).agg(F.count(F.lit(1)).alias("n")).where(
            F.col("n") > 1
        )
    return grouped.select(
        F.lit(table).alias("table_name"), F.lit("unique").alias("rule"),
        F.lit(",".join(columns)).alias("columns"), key.alias("key"), F.col("n").cast("long").alias("n"),
    )


def validate_store(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, rule, columns, key, n): rows that break the store's schema rules.

    Rules: not_null, non_negative, unique and foreign_key (sprint_id must exist). `key` is the
    repeated value or missing sprint_id, and for row rules the row's first column; composite
    values join with '|'. `n` counts offending rows, repeats included. Expected keys: sprint_plan,
    story_rows, subtask_rows, burndown_points, owner_hours, holiday_calendar.
    """
    not_null = {
        "sprint_plan": ["name", "start_date", "end_date"],
        "story_rows": ["sprint_id", "task_id", "project", "name"],
        "subtask_rows": ["sprint_id", "story_task_id", "name", "owner", "hours"],
        "burndown_points": ["sprint_id", "day_index", "work_date"],
        "owner_hours": ["owner", "hours_per_day"],
    }
    non_negative = {"subtask_rows": ["hours"], "owner_hours": ["hours_per_day"]}
    unique = [
        ("sprint_plan", ["sprint_id"], None),
        ("story_rows", ["story_id"], None),
        ("story_rows", ["task_id"], None),
        ("subtask_rows", ["subtask_id"], None),
        ("subtask_rows", ["story_task_id", "name"], "subtask_id"),
        ("burndown_points", ["sprint_id", "day_index"], None),
        ("burndown_points", ["sprint_id", "work_date"], None),
        ("owner_hours", ["owner"], None),
        ("holiday_calendar", ["holiday_date"], None),
    ]
    found = []
    # Row rules: one pass per table; every failed (rule, column) of a row becomes one record.
    for table in ("sprint_plan", "story_rows", "subtask_rows", "burndown_points", "owner_hours"):
        df = tables[table]
        checks = [("not_null", c, F.col(c).isNull()) for c in not_null.get(table, [])]
        checks += [("non_negative", c, F.col(c) < 0) for c in non_negative.get(table, [])]
        failures = F.filter(
            F.array(*[F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(c).alias("columns")))
                      for rule, c, cond in checks]),
            lambda x: x.isNotNull(),
        )
        found.append(
            df.select(_text(F.col(df.columns[0])).alias("key"), F.explode(failures).alias("f"))
            .groupBy("f.rule", "f.columns", "key")
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.lit(table).alias("table_name"), "rule", "columns", "key",
                    F.col("n").cast("long").alias("n"))
        )
    for table, columns, among in unique:
        found.append(_unique(table, tables[table], columns, among))
    sprint_ids = tables["sprint_plan"].select("sprint_id").where(F.col("sprint_id").isNotNull())
    for table in ("story_rows", "subtask_rows", "burndown_points"):
        orphans = tables[table].where(F.col("sprint_id").isNotNull()).join(
            sprint_ids.distinct(), "sprint_id", "left_anti"
        )
        found.append(_violations(table, "foreign_key", ["sprint_id"], F.col("sprint_id"), orphans))
    report = found[0]
    for f in found[1:]:
        report = report.unionByName(f)
    return report
