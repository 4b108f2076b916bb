"""Keyed merges of export rows into the story and subtask store.

Rows apply in (load_id, row_no) order. Instead of a row-by-row fold, each key is reduced to its
first and last row, and one full outer join meets the stored table. Subtask rows are dealt by key
first: they are then sorted once, in tasks of a bounded number of rows. Story rows are combined
before they move.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sprintlens.functions.frames import dealt
from sprintlens.schemas import STORY_COLUMNS, SUBTASK_COLUMNS

SUBTASK_KEY = ["story_task_id", "name"]
SUBTASK_UPDATABLE = ["owner", "hours", "status", "created_at", "completed_at"]
STORY_KEY = ["task_id"]
STORY_UPDATABLE = ["project", "name"]


def stable_id(*columns: str) -> Column:
    """A UUID-shaped id derived from a natural key, identical on every rerun.

    The SHA-256 input is every key part but the last prefixed by its UTF-8 byte length and ':',
    then the last part, so different keys never share an input.
    """
    parts = []
    for c in columns[:-1]:
        text = F.col(c).cast("string")
        parts += [F.octet_length(text).cast("string"), F.lit(":"), text]
    parts.append(F.col(columns[-1]).cast("string"))
    h = F.sha2(F.concat(*parts), 256)
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
        F.substring(h, 17, 4), F.substring(h, 21, 12),
    )


def _first_and_last(rows: DataFrame, key: list[str], updatable: list[str]) -> DataFrame:
    seq = F.struct("load_id", "row_no")
    return rows.groupBy(*key).agg(
        F.max(F.struct(seq.alias("seq"), F.struct(*updatable).alias("v"))).alias("_last"),
        F.min(F.struct(seq.alias("seq"), F.col("sprint_id").alias("sprint_id"))).alias("_first"),
    )


def distinct_subtasks(subtasks: DataFrame) -> DataFrame:
    """The subtask table without its exact copies."""
    return subtasks.select(*SUBTASK_COLUMNS).dropDuplicates(["subtask_id"])


def upsert_subtasks(store: DataFrame, rows: DataFrame) -> DataFrame:
    """Merge accepted subtask rows into `store` on (story_task_id, name).

    `rows` carries load_id, row_no, sprint_id (its load's), the key and the updatable fields.
    The last row of a key overwrites owner, hours, status and both dates, NULLs included. A new
    key takes its first row's sprint and starts not done and not hidden; stored keys keep id,
    sprint, done_manual and hidden.
    """
    changes = _first_and_last(dealt(rows, *SUBTASK_KEY), SUBTASK_KEY, SUBTASK_UPDATABLE)
    stored = store.select(*SUBTASK_COLUMNS).withColumn("_stored", F.lit(True))
    merged = stored.join(changes, SUBTASK_KEY, "full_outer")
    is_stored = F.coalesce(F.col("_stored"), F.lit(False))
    touched = F.col("_last").isNotNull()
    out = [
        F.when(is_stored, F.col("subtask_id")).otherwise(stable_id(*SUBTASK_KEY)).alias("subtask_id"),
        F.when(is_stored, F.col("sprint_id")).otherwise(F.col("_first.sprint_id")).alias("sprint_id"),
        *SUBTASK_KEY,
        *[F.when(touched, F.col(f"_last.v.{c}")).otherwise(F.col(c)).alias(c)
          for c in SUBTASK_UPDATABLE],
        F.when(is_stored, F.col("done_manual")).otherwise(F.lit(False)).alias("done_manual"),
        F.when(is_stored, F.col("hidden")).otherwise(F.lit(False)).alias("hidden"),
    ]
    return merged.select(*out).select(*SUBTASK_COLUMNS)


def upsert_stories(store: DataFrame, rows: DataFrame, job_time: dt.datetime) -> DataFrame:
    """Merge accepted story rows into `store` on task_id.

    The last row of a key overwrites project and name; a new key takes its first row's sprint.
    story_id and sprint_id of stored keys never change. Touched stories get updated_at = job_time.
    """
    changes = _first_and_last(rows, STORY_KEY, STORY_UPDATABLE)
    stored = store.select(*STORY_COLUMNS).withColumn("_stored", F.lit(True))
    merged = stored.join(changes, STORY_KEY, "full_outer")
    is_stored = F.coalesce(F.col("_stored"), F.lit(False))
    touched = F.col("_last").isNotNull()
    out = [
        F.when(is_stored, F.col("story_id")).otherwise(stable_id(*STORY_KEY)).alias("story_id"),
        F.when(is_stored, F.col("sprint_id")).otherwise(F.col("_first.sprint_id")).alias("sprint_id"),
        *STORY_KEY,
        *[F.when(touched, F.col(f"_last.v.{c}")).otherwise(F.col(c)).alias(c)
          for c in STORY_UPDATABLE],
        F.when(touched, F.lit(job_time).cast("timestamp")).otherwise(F.col("updated_at"))
        .alias("updated_at"),
    ]
    return merged.select(*out).select(*STORY_COLUMNS)


def empty_like(spark, columns_ddl: str) -> DataFrame:
    return spark.createDataFrame([], columns_ddl)


SUBTASK_DDL = (
    "subtask_id string, sprint_id string, story_task_id string, name string, owner string, "
    "hours int, status string, created_at timestamp, completed_at timestamp, "
    "done_manual boolean, hidden boolean"
)
STORY_DDL = (
    "story_id string, sprint_id string, task_id string, project string, name string, "
    "updated_at timestamp"
)
BURNDOWN_DDL = "sprint_id string, day_index int, work_date date, hours int"
