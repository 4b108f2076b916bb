"""Parquet tables of a data folder, one file or directory per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sprintlens import schemas as S


class Tables:
    """Lazy access to the tables under `base_dir` (`<base_dir>/<name>.parquet`).

    Nothing is read until an action runs; Catalyst prunes columns and pushes filters into each
    Parquet scan.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.base_dir}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """A table with its declared schema (no inference pass over the files)."""
        ddl = S.TABLE_DDL.get(name)
        if ddl is None and name == S.STORY_EXPORT:
            ddl = S.export_ddl(S.STORY_KIND)
        elif ddl is None and name == S.SUBTASK_EXPORT:
            ddl = S.export_ddl(S.SUBTASK_KIND)
        reader = self.spark.read if ddl is None else self.spark.read.schema(ddl)
        return reader.parquet(self.path(name))

    def sprints(self) -> DataFrame:
        return self.read(S.SPRINTS).select(*S.SPRINT_COLUMNS)

    def holidays(self) -> DataFrame:
        return self.read(S.HOLIDAYS).select(*S.HOLIDAY_COLUMNS)

    def stories(self) -> DataFrame:
        return self.read(S.STORIES).select(*S.STORY_COLUMNS)

    def subtasks(self) -> DataFrame:
        return self.read(S.SUBTASKS).select(*S.SUBTASK_COLUMNS)

    def burndown(self) -> DataFrame:
        return self.read(S.BURNDOWN).select(*S.BURNDOWN_COLUMNS)

    def owner_hours(self) -> DataFrame:
        return self.read(S.OWNER_HOURS).select("owner", "hours_per_day")

    def loads(self) -> DataFrame:
        return self.read(S.LOADS).select(
            "load_id", "kind", "sprint_id", "file_name", "uploaded_at", "as_of"
        )

    def story_export(self) -> DataFrame:
        return self.read(S.STORY_EXPORT).select(
            "load_id", "row_no", *S.export_columns(S.STORY_KIND)
        )

    def subtask_export(self) -> DataFrame:
        return self.read(S.SUBTASK_EXPORT).select(
            "load_id", "row_no", *S.export_columns(S.SUBTASK_KIND)
        )

    def flag_changes(self) -> DataFrame:
        return self.read(S.FLAG_CHANGES).select(
            "change_id", "subtask_id", "flag", "value", "changed_at"
        )

    def actual_edits(self) -> DataFrame:
        return self.read(S.ACTUAL_EDITS).select(
            "edit_id", "sprint_id", "day_index", "entered", "edited_at"
        )

    def sprint_requests(self) -> DataFrame:
        return self.read(S.SPRINT_REQUESTS).select(
            "request_id", "name", "start_date", "end_date", "requested_at", "requested_by"
        )

    def export_files(self) -> DataFrame:
        return self.read(S.EXPORT_FILES).select(
            "file_id", "kind", "sprint_id", "file_name", "uploaded_at", "content"
        )
