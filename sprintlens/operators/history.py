"""What each load did: KPIs after every load, the recorded burndown it leaves, per-load counts.

Loads are applied in load_id order. Rather than replaying them one by one, every subtask key is
reduced to one version per load that touched it; a version changes the sprint totals by the
difference between its contribution and the key's previous one. A running sum of those
differences per sprint then gives the totals right after any load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sprintlens.functions.columns import counts_as_done, is_done, is_visible, pct_done
from sprintlens.functions.frames import dealt, tasks_for
from sprintlens.operators.actuals import apply_snapshots, distinct_points, initial_points
from sprintlens.operators.merge import SUBTASK_KEY, SUBTASK_UPDATABLE
from sprintlens.operators.metrics import visible_subtasks
from sprintlens.schemas import STORY_KIND, SUBTASK_KIND


def _last_of_loads(rows: DataFrame) -> DataFrame:
    """The last row of every subtask key in every load, dealt by key and sorted by load.

    Windows over the key in the order of load_id need no further shuffle or sort.
    """
    following = F.lead("load_id").over(Window.partitionBy(*SUBTASK_KEY).orderBy("load_id", "row_no"))
    placed = dealt(rows.where(F.col("sprint_id").isNotNull()), *SUBTASK_KEY).withColumn("_following", following)
    return placed.where(F.col("_following").isNull() | (F.col("_following") != F.col("load_id"))).drop("_following")


def _steps(rows: DataFrame) -> DataFrame:
    """What every load made of each subtask it has, and what the load before with that subtask had.

    Columns: the key, load_id, load_sprint, hours and done by the export alone; first_sprint, that of the
    key's first load; again, former_hours and former_done, for all but that first load.
    """
    order = Window.partitionBy(*SUBTASK_KEY).orderBy("load_id")
    done = counts_as_done(is_done(F.lit(False)))
    states = _last_of_loads(rows.select(
        *SUBTASK_KEY, "load_id", "row_no", "sprint_id", F.coalesce("hours", F.lit(0)).alias("hours"), done.alias("done")))
    return states.select(
        *SUBTASK_KEY, "load_id", F.col("sprint_id").alias("load_sprint"), "hours", "done",
        F.first("sprint_id").over(order).alias("first_sprint"), F.lag("load_id").over(order).isNotNull().alias("again"),
        F.lag("hours").over(order).alias("former_hours"), F.lag("done").over(order).alias("former_done"))


def kpi_timeline(store: DataFrame, rows: DataFrame, loads: DataFrame) -> DataFrame:
    """(load_id, sprint_id, as_of, total_hours, done_hours, pending_hours, pct_done).

    `store` is the distinct subtask table before the loads, `rows` the accepted rows of the
    subtask loads being applied and `loads` those loads (load_id, sprint_id, as_of). Each load
    gets its own sprint's KPIs right after it is merged, also when it changed nothing.

    Rows are shuffled and sorted once, by key, and meet the stored flags of their key as they lie. Only the
    per-(sprint, load) sums move again.
    """
    def total(shown, hours):
        return F.when(shown, F.coalesce(hours, F.lit(0))).otherwise(F.lit(0)).cast("long")

    visible, by_hand = is_visible(), counts_as_done("done_manual")
    b_total, b_done = total(visible, F.col("hours")), total(visible & counts_as_done(is_done()), F.col("hours"))
    base = store.select(
        *SUBTASK_KEY, F.col("sprint_id").alias("home"), by_hand.alias("by_hand"), visible.alias("shown"),
        b_total.alias("start_total"), b_done.alias("start_done"), F.lit(True).alias("stored"))
    shown, marked = F.coalesce("shown", F.lit(True)), F.coalesce("by_hand", F.lit(False))

    def change(now, former, start):
        return now - F.when(F.col("again"), former).otherwise(F.coalesce(start, F.lit(0)))

    deltas = _steps(rows).join(base, SUBTASK_KEY, "left").select(
        "load_id", F.when(F.col("stored"), F.col("home")).otherwise(F.col("first_sprint")).alias("sprint_id"),
        change(total(shown, F.col("hours")), total(shown, F.col("former_hours")), "start_total").alias("d_total"),
        change(total(shown & (marked | F.col("done")), F.col("hours")),
               total(shown & (marked | F.col("former_done")), F.col("former_hours")), "start_done").alias("d_done"),
    ).groupBy("sprint_id", "load_id").agg(F.sum("d_total").alias("d_total"), F.sum("d_done").alias("d_done"))
    baseline = store.groupBy("sprint_id").agg(
        F.sum(b_total).alias("d_total"), F.sum(b_done).alias("d_done")
    ).withColumn("load_id", F.lit(-1).cast("long"))
    markers = loads.select(
        "sprint_id", "load_id", "as_of",
        F.lit(0).cast("long").alias("d_total"), F.lit(0).cast("long").alias("d_done"),
        F.lit(1).alias("_marker"),
    )
    tracked = markers.select("sprint_id").distinct()
    changes = (
        deltas.unionByName(baseline)
        .join(tracked, "sprint_id", "left_semi")
        .withColumn("as_of", F.lit(None).cast("date")).withColumn("_marker", F.lit(0))
    )
    running = Window.partitionBy("sprint_id").orderBy("load_id", "_marker").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = changes.unionByName(markers).select(
        "load_id", "sprint_id", "as_of", "_marker",
        F.sum("d_total").over(running).cast("long").alias("total_hours"),
        F.sum("d_done").over(running).cast("long").alias("done_hours"),
    )
    return totals.where(F.col("_marker") == 1).select(
        "load_id", "sprint_id", "as_of", "total_hours", "done_hours",
        (F.col("total_hours") - F.col("done_hours")).alias("pending_hours"),
        pct_done("done_hours", "total_hours").alias("pct_done"),
    )


def burndown_backfill(
    points: DataFrame, calendar: DataFrame, timeline: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """The recorded burndown after every subtask load, from the KPI timeline.

    At a sprint's first load, a sprint with working days and no points gets one point per
    working day (day 0 = total hours at that moment, later days NULL). Each load then records
    its sprint's pending hours on the working day equal to its as_of, under the date-clash rule
    of `apply_snapshots`. Returns (table, rejected).
    """
    current = distinct_points(points)
    first = timeline.groupBy("sprint_id").agg(
        F.min(F.struct("load_id", "total_hours")).alias("_f")
    ).select("sprint_id", F.col("_f.total_hours").alias("day0_hours"))
    start = current.unionByName(
        initial_points(calendar.join(first.select("sprint_id"), "sprint_id", "left_semi"),
                       first, current)
    )
    snaps = timeline.select(
        "sprint_id", F.col("load_id").alias("seq"), "as_of",
        F.col("pending_hours").alias("hours"),
    )
    return apply_snapshots(start, calendar, snaps)


def load_summary(
    loads: DataFrame,
    known: DataFrame,
    classified: dict[str, DataFrame],
    stored_keys: dict[str, DataFrame],
) -> DataFrame:
    """(load_id, kind, sprint_id, status, rows_read, rows_accepted, rows_rejected, keys_new,
    keys_updated) per manifest row.

    `classified[kind]` holds every export row of that kind with its `reason` (NULL = accepted) and
    whether its load is `known`,
    `stored_keys[kind]` the keys in the store before any load. A key is new in the first known
    load that accepts it, unless it was stored; later loads update it.
    """
    key_columns = {STORY_KIND: ["task_id"], SUBTASK_KIND: SUBTASK_KEY}
    known_ids = known.select("load_id", F.lit(True).alias("_known"))
    per_load = []
    for kind, rows in classified.items():
        keys = key_columns[kind]
        flagged = rows.withColumn("_ok", F.col("known") & F.col("reason").isNull())
        counts = flagged.groupBy("load_id").agg(
            F.count(F.lit(1)).alias("rows_read"),
            F.sum(F.col("_ok").cast("long")).alias("rows_accepted"),
        )
        # The first row of a key in each load; the first of all has none before it.
        before = F.lag("load_id").over(Window.partitionBy(*keys).orderBy("load_id"))
        pairs = dealt(flagged.where("_ok").select(*keys, "load_id"), *keys).withColumn("_before", before).where(
            F.col("_before").isNull() | (F.col("_before") != F.col("load_id")))
        stored = stored_keys[kind].select(*keys).distinct().withColumn("_was", F.lit(True))
        keyed = (
            pairs.join(stored, keys, "left")
            .withColumn("_new", F.col("_before").isNull() & F.col("_was").isNull())
            .groupBy("load_id")
            .agg(F.sum(F.col("_new").cast("long")).alias("keys_new"),
                 F.count(F.lit(1)).alias("_keys"))
        )
        per_load.append(
            loads.where(F.col("kind") == F.lit(kind)).select("load_id")
            .join(counts, "load_id", "left").join(keyed, "load_id", "left")
        )
    stats = per_load[0].unionByName(per_load[1])
    return (
        loads.select("load_id", "kind", "sprint_id")
        .join(known_ids, "load_id", "left")
        .join(stats, "load_id", "left")
        .select(
            "load_id", "kind", "sprint_id",
            F.when(F.col("_known"), F.lit("applied")).otherwise(F.lit("unknown_sprint"))
            .alias("status"),
            F.coalesce("rows_read", F.lit(0)).cast("long").alias("rows_read"),
            F.coalesce("rows_accepted", F.lit(0)).cast("long").alias("rows_accepted"),
            (F.coalesce("rows_read", F.lit(0)) - F.coalesce("rows_accepted", F.lit(0)))
            .cast("long").alias("rows_rejected"),
            F.coalesce("keys_new", F.lit(0)).cast("long").alias("keys_new"),
            (F.coalesce("_keys", F.lit(0)) - F.coalesce("keys_new", F.lit(0)))
            .cast("long").alias("keys_updated"),
        )
    )


def subtask_history(rows: DataFrame) -> DataFrame:
    """One row for each version of a subtask, with the loads between which it held.

    `rows` are the accepted rows of some loads, with the as_of of their load. The last row of a key in a
    load counts; it starts a version when it is the key's first or differs in any value from the one before.
    """
    key_order = Window.partitionBy(*SUBTASK_KEY).orderBy("load_id")
    now = F.struct(*SUBTASK_UPDATABLE)
    versions = (
        _last_of_loads(rows).withColumn("before", F.lag(now).over(key_order))
        .where(F.col("before").isNull() | ~now.eqNullSafe(F.col("before")))
        .withColumn("version", F.row_number().over(key_order))
        .withColumn("to_load_id", F.lead("load_id").over(key_order))
    )
    return versions.select(
        *SUBTASK_KEY, "version", F.col("load_id").alias("from_load_id"), "to_load_id", "as_of", *SUBTASK_UPDATABLE)


def pending_changes(store: DataFrame, rows: DataFrame, timeline: DataFrame) -> DataFrame:
    """Why each load moved the pending hours of its sprint: work added, finished, reopened, re-estimated.

    Arguments are the first two of `kpi_timeline` and its result. Only visible subtasks stored under the
    load's own sprint count. NULL completion counts as not done.
    """
    def state(hours, done):
        return F.struct(hours.alias("hours"), done.alias("done"))

    stored = store.select(
        *SUBTASK_KEY, F.col("sprint_id").alias("home"), counts_as_done("done_manual").alias("by_hand"),
        is_visible().alias("shown"), state(F.coalesce("hours", F.lit(0)), counts_as_done(is_done())).alias("stored"))
    marked = F.coalesce("by_hand", F.lit(False))
    steps = _steps(rows).join(stored, SUBTASK_KEY, "left").where(
        F.coalesce("shown", F.lit(True)) & (F.coalesce("home", "first_sprint") == F.col("load_sprint"))
    ).select(
        "load_id", state(F.col("hours"), marked | F.col("done")).alias("now"),
        F.when(F.col("again"), state(F.col("former_hours"), marked | F.col("former_done")))
        .otherwise(F.col("stored")).alias("before"))
    new, was_done, done = F.col("before").isNull(), F.col("before.done"), F.col("now.done")
    hours, former = F.col("now.hours").cast("long"), F.col("before.hours").cast("long")
    kinds = {
        "added_hours": F.when(new & ~done, hours),
        "finished_hours": F.when(~was_done & done, former),
        "reopened_hours": F.when(was_done & ~done, hours),
        "reestimated_hours": F.when(~was_done & ~done, hours - former),
    }
    sums = steps.groupBy("load_id").agg(*[F.sum(amount).alias(name) for name, amount in kinds.items()])
    moved = timeline.select("load_id", "sprint_id", "as_of", F.col("pending_hours").alias("pending_after")).join(
        sums, "load_id", "left").fillna(0, list(kinds))
    before = F.expr("pending_after - added_hours + finished_hours - reopened_hours - reestimated_hours")
    return moved.select("load_id", "sprint_id", "as_of", before.alias("pending_before"), *kinds, "pending_after")


def vanished_subtasks(subtasks: DataFrame, rows: DataFrame, loads: DataFrame) -> DataFrame:
    """Visible subtasks that the latest export of their sprint no longer has.

    `subtasks` is the table after `loads` (load_id, sprint_id, as_of), `rows` their accepted rows.
    The latest export of a sprint is its load with rows of the latest as_of, then load_id. The reason
    is 'moved' when the latest export of another sprint has the key, else 'gone'; last_seen is the
    latest as_of of any load with the key.
    """
    latest = (
        loads.join(rows.select("load_id").distinct(), "load_id", "left_semi")
        .groupBy("sprint_id").agg(F.max(F.struct("as_of", "load_id")).alias("_last"))
        .select("sprint_id", F.col("_last.load_id").alias("load_id"), F.lit(True).alias("_latest"))
    )
    dated = loads.select("load_id", "sprint_id", "as_of").join(latest, ["load_id", "sprint_id"], "left")
    # As many tasks as rows need: what one gets by compressed bytes could be more than it can sort.
    placed = rows.select(*SUBTASK_KEY, "load_id").join(dated, "load_id").repartition(tasks_for(rows), *SUBTASK_KEY)
    seen = placed.groupBy(*SUBTASK_KEY).agg(
        F.max("as_of").alias("last_seen"),
        F.collect_set(F.when(F.col("_latest"), F.col("sprint_id"))).alias("_in"),
    )
    visible = visible_subtasks(subtasks, [*SUBTASK_KEY, "sprint_id", "owner", "hours"])
    still_there = F.coalesce(F.array_contains("_in", F.col("sprint_id")), F.lit(False))
    return (
        visible.join(latest.select("sprint_id"), "sprint_id", "left_semi")
        .join(seen, SUBTASK_KEY, "left")
        .where(~still_there)
        .select(
            *SUBTASK_KEY, "sprint_id", "owner", "hours", "done",
            F.when(F.size("_in") > 0, F.lit("moved")).otherwise(F.lit("gone")).alias("reason"), "last_seen",
        )
    )
