"""From raw export rows to typed store rows, with a reason for every row left out.

Raw rows carry `load_id` and `row_no` and one text column per known header (NULL when the file
lacks that header, '' when the cell is empty). Loads come from the manifest
(load_id, kind, sprint_id, ...). A bad row never stops a load: it is returned with its reason.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sprintlens import schemas as S
from sprintlens.functions.frames import evaluated
from sprintlens.functions.parse import dated, day_first, first_filled, whole_hours

STORY_ROW_COLUMNS = ["load_id", "row_no", "sprint_id", "task_id", "project", "name"]
SUBTASK_ROW_COLUMNS = [
    "load_id", "row_no", "sprint_id", "story_task_id", "name", "owner", "hours", "status",
    "created_at", "completed_at",
]

# Rejection reasons, in the order they are checked.
UNKNOWN_SPRINT = "unknown_sprint"
MISSING_TASK_ID = "missing_task_id"
MISSING_PROJECT = "missing_project"
MISSING_NAME = "missing_name"
HOURS_OVERFLOW = "hours_overflow"
BAD_CREATED_DATE = "bad_created_date"
BAD_COMPLETED_DATE = "bad_completed_date"


def _field(kind: str, name: str) -> S.ExportField:
    return next(f for f in S.export_fields(kind) if f.field == name)


def _with_load(rows: DataFrame, loads: DataFrame, kind: str, keep: Sequence[str] = ()) -> DataFrame:
    own = F.when(F.col("kind") == F.lit(kind), F.col("sprint_id")).alias("sprint_id")
    return rows.join(loads.select("load_id", own, *keep), "load_id", "left")


def _first_reason(*checks: tuple[Column, str]) -> Column:
    out = F.lit(None).cast("string")
    for condition, reason in reversed(checks):
        out = F.when(condition, F.lit(reason)).otherwise(out)
    return out


def _typed_story_rows(rows: DataFrame, loads: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return _with_load(rows, loads, S.STORY_KIND, keep).select(
        "load_id", "row_no", "sprint_id", *keep,
        first_filled(*_field(S.STORY_KIND, "task_id").columns).alias("task_id"),
        first_filled(*_field(S.STORY_KIND, "project").columns).alias("project"),
        first_filled(*_field(S.STORY_KIND, "name").columns).alias("name"),
    )


def _story_checks() -> list[tuple[Column, str]]:
    return [
        (F.col("task_id").isNull(), MISSING_TASK_ID),
        (F.col("project").isNull(), MISSING_PROJECT),
        (F.col("name").isNull(), MISSING_NAME),
    ]


def _typed_subtask_rows(rows: DataFrame, loads: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed subtask fields plus the three parse failure flags."""
    created, bad_created = dated("_created")
    completed, bad_completed = dated("_completed")
    hours, overflow = whole_hours(first_filled(*_field(S.SUBTASK_KIND, "hours").columns))
    found = evaluated(rows.select(
        "load_id", "row_no",
        first_filled(*_field(S.SUBTASK_KIND, "story_task_id").columns).alias("story_task_id"),
        first_filled(*_field(S.SUBTASK_KIND, "name").columns).alias("name"),
        F.coalesce(first_filled(*_field(S.SUBTASK_KIND, "owner").columns),
                   F.lit(S.NO_OWNER)).alias("owner"),
        hours.alias("hours"),
        F.coalesce(first_filled(*_field(S.SUBTASK_KIND, "status").columns),
                   F.lit("")).alias("status"),
        day_first(first_filled(*_field(S.SUBTASK_KIND, "created_at").columns)).alias("_created"),
        day_first(first_filled(*_field(S.SUBTASK_KIND, "completed_at").columns)).alias("_completed"),
        overflow.alias("_overflow"),
    ))
    typed = evaluated(found.select(
        "load_id", "row_no", "story_task_id", "name", "owner", "hours", "status",
        created.alias("created_at"),
        completed.alias("completed_at"),
        "_overflow",
        bad_created.alias("_bad_created"),
        bad_completed.alias("_bad_completed"),
    ))
    return _with_load(typed, loads, S.SUBTASK_KIND, keep)


def _subtask_checks() -> list[tuple[Column, str]]:
    return [
        (F.col("story_task_id").isNull(), MISSING_TASK_ID),
        (F.col("name").isNull(), MISSING_NAME),
        (F.col("_overflow"), HOURS_OVERFLOW),
        (F.col("_bad_created"), BAD_CREATED_DATE),
        (F.col("_bad_completed"), BAD_COMPLETED_DATE),
    ]


def _passes(checks: list[tuple[Column, str]]) -> Column:
    """True when no check fails; evaluated left to right and stops at the first failure."""
    out = ~checks[0][0]
    for condition, _ in checks[1:]:
        out = out & ~condition
    return out


def classify_story_rows(rows: DataFrame, loads: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every story export row, typed, with `reason` NULL when the row is accepted.

    `keep` names columns of `loads` that the rows get too.
    """
    return _typed_story_rows(rows, loads, keep).withColumn("reason", _first_reason(*_story_checks()))


def classify_subtask_rows(rows: DataFrame, loads: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every subtask export row, typed, with `reason` NULL when the row is accepted.

    `keep` names columns of `loads` that the rows get too.

    Owner defaults to the no-owner mark, status to '' and hours to 0. Hours are the leading
    whole number of the duration; dates are a leading day/month/year at 00:00 UTC.
    """
    return (
        _typed_subtask_rows(rows, loads, keep)
        .withColumn("reason", _first_reason(*_subtask_checks()))
        .select(*SUBTASK_ROW_COLUMNS, *keep, "reason")
    )


def normalize_story_export(rows: DataFrame, loads: DataFrame) -> DataFrame:
    """Accepted story rows: (load_id, row_no, sprint_id, task_id, project, name)."""
    return _typed_story_rows(rows, loads).where(_passes(_story_checks())).select(
        *STORY_ROW_COLUMNS
    )


def normalize_subtask_export(rows: DataFrame, loads: DataFrame) -> DataFrame:
    """Accepted subtask rows with typed owner, hours, status and dates.

    The acceptance test is a short-circuit conjunction of the checks, which Spark evaluates in
    the scan next to the parsing.
    """
    return _typed_subtask_rows(rows, loads).where(_passes(_subtask_checks())).select(
        *SUBTASK_ROW_COLUMNS
    )


def known_loads(loads: DataFrame, sprints: DataFrame) -> DataFrame:
    """Manifest rows whose sprint exists; the others are rejected whole."""
    return loads.join(sprints.select("sprint_id"), "sprint_id", "left_semi")


def with_known(loads: DataFrame, sprints: DataFrame) -> DataFrame:
    """All manifest rows, with `known` true for those whose sprint exists."""
    # Not an outer join: Spark takes that for a large table, and would then shuffle all rows to meet it.
    others = loads.join(sprints.select("sprint_id"), "sprint_id", "left_anti")
    return known_loads(loads, sprints).withColumn("known", F.lit(True)).unionByName(others.withColumn("known", F.lit(False)))


def rejected_export_rows(
    story_rows: DataFrame, subtask_rows: DataFrame, loads: DataFrame, sprints: DataFrame
) -> DataFrame:
    """(load_id, row_no, kind, reason) for every export row a load leaves out.

    Every row of a load for an unknown sprint is rejected with 'unknown_sprint' first.
    """
    listed = with_known(loads, sprints)
    return rejected_rows({
        S.STORY_KIND: classify_story_rows(story_rows, listed, ["known"]),
        S.SUBTASK_KIND: classify_subtask_rows(subtask_rows, listed, ["known"]),
    })


def rejected_rows(classified: dict[str, DataFrame]) -> DataFrame:
    """Rejected rows from already classified rows of each kind, which say if their load is `known`."""
    parts = []
    for kind, rows in classified.items():
        parts.append(
            rows.withColumn("reason", F.when(F.col("known"), F.col("reason")).otherwise(F.lit(UNKNOWN_SPRINT)))
            .where(F.col("reason").isNotNull())
            .select("load_id", "row_no", F.lit(kind).alias("kind"), "reason")
        )
    return parts[0].unionByName(parts[1])


def export_header_check(
    story_rows: DataFrame, subtask_rows: DataFrame, loads: DataFrame
) -> DataFrame:
    """(load_id, kind, field, header, required, missing) for every load and field of its kind.

    A header is present when its column is non-NULL in the load's rows. `header` lists the
    present aliases in priority order, comma-joined (NULL if none); `missing` marks a required
    field without any. Presence is reduced per load before it meets the manifest.
    """
    parts = []
    for kind, rows in ((S.STORY_KIND, story_rows), (S.SUBTASK_KIND, subtask_rows)):
        columns = S.export_columns(kind)
        present = rows.groupBy("load_id").agg(
            *[F.max(F.col(c).isNotNull()).alias(c) for c in columns]
        )
        per_load = loads.where(F.col("kind") == F.lit(kind)).select("load_id", "kind").join(
            present, "load_id", "left"
        )
        entries = []
        for f in S.export_fields(kind):
            header = F.concat_ws(
                ",", *[F.when(F.coalesce(F.col(c), F.lit(False)), F.lit(c)) for c in f.columns]
            )
            entries.append(F.struct(
                F.lit(f.field).alias("field"),
                F.nullif(header, F.lit("")).alias("header"),
                F.lit(f.required).alias("required"),
            ))
        parts.append(
            per_load.select("load_id", "kind", F.explode(F.array(*entries)).alias("e")).select(
                "load_id", "kind", "e.field", "e.header", "e.required",
                (F.col("e.required") & F.col("e.header").isNull()).alias("missing"),
            )
        )
    return parts[0].unionByName(parts[1])
