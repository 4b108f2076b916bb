"""Listings and the task-list search."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sprintlens.functions.columns import counts_as_done
from sprintlens.functions.frames import number_rows, number_within

SEARCH_COLUMNS = [
    "subtask_id", "sprint_id", "name", "owner", "project", "story_name", "hours", "done",
]

# Fields the free-text search looks into, each tested on its own.
SEARCH_FIELDS = ("name", "project", "story_name", "owner")


def list_sprints(sprints: DataFrame) -> DataFrame:
    """Sprints, most recently created first (NULL creation time first, ties by id)."""
    return number_rows(
        sprints.select("sprint_id", "name", "start_date", "end_date", "created_at"),
        [F.col("created_at").desc_nulls_first(), F.col("sprint_id").asc()],
    ).drop("created_at")


def list_owners(detail: DataFrame, sprints: DataFrame | None = None) -> DataFrame:
    """(sprint_id, owner, position): distinct non-empty owners per sprint in code-point order."""
    owners = detail.select("sprint_id", "owner").where(
        F.col("owner").isNotNull() & (F.col("owner") != F.lit(""))
    )
    if sprints is not None:
        owners = owners.join(sprints.select("sprint_id"), "sprint_id", "left_semi")
    return number_within(owners.distinct(), ["sprint_id"], [F.col("owner").asc()])


def search_subtasks(
    detail: DataFrame,
    text: str | None = None,
    owner: str | None = None,
    state: str | None = None,
    limit_per_sprint: int | None = None,
) -> DataFrame:
    """Filter the task list; every filter is optional and they combine with AND.

    * text: trimmed and lower-cased; a row matches when any of name, project, story name or owner,
      lower-cased with NULL read as '', contains it literally ('%' and '_' are plain characters).
    * owner: exact match.
    * state: 'done' keeps rows whose done flag is true, 'pending' the others (NULL included).
    * limit_per_sprint: after filtering everything, keep the first rows of each sprint by
      subtask_id. The per-sprint limit is applied map-side before the shuffle.
    """
    df = detail
    needle = (text or "").strip().lower()
    if needle:
        hits = [F.lower(F.coalesce(F.col(c), F.lit(""))).contains(F.lit(needle)) for c in SEARCH_FIELDS]
        match = hits[0]
        for h in hits[1:]:
            match = match | h
        df = df.where(match)
    if owner:
        df = df.where(F.col("owner") == F.lit(owner))
    if state == "done":
        df = df.where(counts_as_done("done"))
    elif state == "pending":
        df = df.where(~counts_as_done("done"))
    df = df.select(*SEARCH_COLUMNS)
    if limit_per_sprint is not None:
        df = number_within(df, ["sprint_id"], [F.col("subtask_id").asc()], "_rank")
        df = df.where(F.col("_rank") <= limit_per_sprint).drop("_rank")
    return df
