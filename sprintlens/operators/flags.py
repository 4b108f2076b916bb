"""Manual done and hidden toggles applied to the subtask store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sprintlens.functions.columns import is_done, is_visible

# Values of flag_changes.flag and the subtask column each one sets.
DONE_FLAG = "terminado_manual"
HIDDEN_FLAG = "oculto"
FLAG_COLUMNS = {DONE_FLAG: "done_manual", HIDDEN_FLAG: "hidden"}


def latest_changes(changes: DataFrame, flag: str) -> DataFrame:
    """(subtask_id, _value): the value of the change with the largest change_id, NULL included."""
    return (
        changes.where(F.col("flag") == F.lit(flag))
        .groupBy("subtask_id")
        .agg(F.max(F.struct("change_id", "value")).alias("_last"))
        .select("subtask_id", F.col("_last.value").alias("_value"))
    )


def set_flag(subtasks: DataFrame, changes: DataFrame, flag: str) -> DataFrame:
    """The subtask table with `flag` toggles applied by id; unknown ids change nothing."""
    column = FLAG_COLUMNS[flag]
    latest = latest_changes(changes, flag).withColumn("_matched", F.lit(True))
    return (
        subtasks.join(latest, "subtask_id", "left")
        .withColumn(column, F.when(F.col("_matched"), F.col("_value")).otherwise(F.col(column)))
        .select(*subtasks.columns)
    )


def set_done(subtasks: DataFrame, changes: DataFrame) -> DataFrame:
    return set_flag(subtasks, changes, DONE_FLAG)


def set_hidden(subtasks: DataFrame, changes: DataFrame) -> DataFrame:
    return set_flag(subtasks, changes, HIDDEN_FLAG)


def apply_flag_changes(subtasks: DataFrame, changes: DataFrame) -> DataFrame:
    """Both toggle kinds from one feed; adds the resulting `visible` and `done` states."""
    updated = set_hidden(set_done(subtasks, changes), changes)
    return updated.withColumn("visible", is_visible("hidden")).withColumn("done", is_done())


def flag_state(subtasks: DataFrame) -> DataFrame:
    """One row per distinct subtask id with its flags and derived states."""
    return subtasks.select(
        "subtask_id", "done_manual", "hidden", "visible", "done"
    ).dropDuplicates(["subtask_id"])
