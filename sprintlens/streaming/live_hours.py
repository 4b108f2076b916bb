"""Hour totals of every sprint, kept current from the stream of done and hidden toggles.

Spark's state store holds the toggles that count for each subtask. A batch passes on only what it
changes: the subtask's former toggles with sign -1 and the new ones with sign 1. The hours these
stand for are added to the totals of the batch before and written as `totals/batch=N`. A retried batch starts from
the same state and the same former totals and so writes the same table again.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sprintlens import schemas as S
from sprintlens.functions.columns import counts_as_done, is_done, is_visible
from sprintlens.operators.flags import DONE_FLAG, HIDDEN_FLAG
from sprintlens.operators.metrics import kpis_from_sums, sprint_kpis
from sprintlens.session import new_run_folder
from sprintlens.sources.tables import Tables

# For each kind of toggle, the change that counts (NULL: none so far) and its value.
STATE = "done_change long, done_value boolean, hidden_change long, hidden_value boolean"


def newest_toggles(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """What the changes of one subtask replace (sign -1) and what counts from now on (sign 1)."""
    before = tuple(state.get) if state.exists else (None, None, None, None)
    after = list(before)
    for batch in batches:
        for change, flag, value in zip(batch["change_id"], batch["flag"], batch["value"]):
            at = {DONE_FLAG: 0, HIDDEN_FLAG: 2}.get(flag)
            if at is not None and (after[at] is None or change > after[at]):
                after[at : at + 2] = int(change), None if pd.isna(value) else bool(value)
    if tuple(after) != before:
        state.update(tuple(after))
        names = [x.split()[0] for x in STATE.split(", ")]
        rows = pd.DataFrame([before, after], columns=names, dtype=object)
        rows.insert(0, "subtask_id", key[0])
        rows.insert(1, "sign", [-1, 1])
        yield rows


def _prepare(spark: SparkSession, base_dir: str, root: str) -> None:
    """Write the subtasks and totals from which the stream starts, unless an earlier start has."""
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/totals/batch=-1/_SUCCESS")
    if done.getFileSystem(spark._jsc.hadoopConfiguration()).exists(done):
        return
    t = Tables(spark, base_dir)
    t.subtasks().select(
        "subtask_id", "sprint_id", "hours", "done_manual", "hidden", is_done(F.lit(False)).alias("finished")
    ).distinct().write.mode("overwrite").parquet(f"{root}/subtasks")
    sprint_kpis(t.sprints(), t.subtasks()).select("sprint_id", "total_hours", "done_hours").write.mode(
        "overwrite").parquet(f"{root}/totals/batch=-1")


def start_live_sprint_hours(
    spark: SparkSession, base_dir: str, root: str, changes_dir: str | None = None, max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream over `changes_dir`, by default the toggles in `base_dir`; `root` holds all it writes.

    Toggles may come late, repeatedly and in any order: for each subtask and kind, the greatest
    change_id counts. Those of unknown subtasks change nothing. Subtasks and sprints are taken as they
    are at the first start.
    """
    _prepare(spark, base_dir, root)
    reader = spark.readStream.schema(S.TABLE_DDL[S.FLAG_CHANGES])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    changes = reader.parquet(changes_dir or f"{base_dir}/{S.FLAG_CHANGES}.parquet*")
    toggles = changes.select("subtask_id", "change_id", "flag", "value").groupBy("subtask_id").applyInPandasWithState(
        newest_toggles, f"subtask_id string, sign int, {STATE}", STATE, "update", GroupStateTimeout.NoTimeout)

    def publish(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession
        rows = batch.join(session.read.parquet(f"{root}/subtasks"), "subtask_id").select(
            "sprint_id", (F.col("sign") * F.col("hours")).alias("hours"),
            is_visible(F.when(F.col("hidden_change").isNull(), F.col("hidden")).otherwise(F.col("hidden_value"))).alias("visible"),
            counts_as_done(
                F.when(F.col("done_change").isNull(), F.col("done_manual")).otherwise(F.col("done_value")) | F.col("finished")
            ).alias("done"),
        )
        moved = rows.where("visible").groupBy("sprint_id").agg(
            F.sum("hours").alias("more"), F.sum(F.when(F.col("done"), F.col("hours")).otherwise(0)).alias("more_done"))
        former = session.read.parquet(f"{root}/totals/batch={number - 1}")
        # The only action on the batch, as another one would run its state again.
        former.join(moved, "sprint_id", "left").select(
            "sprint_id", (F.col("total_hours") + F.coalesce("more", F.lit(0))).alias("total_hours"),
            (F.col("done_hours") + F.coalesce("more_done", F.lit(0))).alias("done_hours"),
        ).write.mode("overwrite").parquet(f"{root}/totals/batch={number}")

    writer = toggles.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", f"{root}/_stream_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_hours(spark: SparkSession, root: str) -> DataFrame:
    """(sprint_id, total_hours, done_hours, pending_hours, pct_done) after the latest batch."""
    totals = spark.read.parquet(f"{root}/totals")
    latest = totals.agg(F.max("batch")).first()[0]
    return kpis_from_sums(totals.where(F.col("batch") == latest).drop("batch")).select(
        "sprint_id", "total_hours", "done_hours", "pending_hours", "pct_done")


def live_sprint_hours(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Read all toggles as a stream and return the hour totals that they leave."""
    root = root or new_run_folder(spark, "live_sprint_hours")
    start_live_sprint_hours(spark, base_dir, root).awaitTermination()
    return current_hours(spark, root)
