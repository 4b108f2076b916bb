"""Progress metrics over visible subtasks: KPIs, burndown lines, people and projects.

Every aggregate reduces subtasks first (with map-side partial aggregation, which absorbs a very
large sprint, story or owner) and joins the small result back to the sprint list, restoring the
rows that empty groups must still produce.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sprintlens.functions.columns import counts_as_done, ideal_hours, is_done, pct_done, utc_date
from sprintlens.functions.frames import bounded_broadcast, number_rows, number_within
from sprintlens.schemas import DEFAULT_HOURS_PER_DAY, NO_OWNER, SUBTASK_COLUMNS


def visible_subtasks(subtasks: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct visible subtasks with the given columns plus `done`.

    Rows with equal subtask_id are copies, so the distinct rows hold one per id. `done` is computed
    before the shuffle, which then moves only the columns asked for, needs no sort, and lets filters
    on any of them pass below it.
    """
    needed = ["subtask_id"] + [c for c in (columns or SUBTASK_COLUMNS) if c != "subtask_id"]
    return (
        subtasks.where(F.col("hidden") == F.lit(False))
        .select(*needed, is_done().alias("done"))
        .distinct()
    )


def _hour_sums(df: DataFrame, keys: list[str]) -> DataFrame:
    done_hours = F.when(counts_as_done("done"), F.col("hours")).otherwise(F.lit(0))
    return df.groupBy(*keys).agg(
        F.sum("hours").alias("total_hours"), F.sum(done_hours).alias("done_hours")
    )


def subtask_detail(subtasks: DataFrame, stories: DataFrame) -> DataFrame:
    """Visible subtasks with story_name, project and done.

    Stories match on task_id only, from any sprint; subtasks without a story keep NULLs.
    """
    visible = visible_subtasks(subtasks)
    story = stories.select(
        F.col("task_id").alias("story_task_id"),
        F.col("name").alias("story_name"),
        "project",
    )
    return visible.join(story, "story_task_id", "left").select(
        *SUBTASK_COLUMNS, "story_name", "project", "done"
    )


def sprint_kpis(sprints: DataFrame, subtasks: DataFrame) -> DataFrame:
    """(sprint_id, total_hours, done_hours, pending_hours, pct_done) for every sprint.

    A sprint without visible subtasks gets zeros; subtasks of unknown sprints count nowhere.
    """
    sums = _hour_sums(visible_subtasks(subtasks, ["sprint_id", "hours"]), ["sprint_id"])
    return kpis_from_sums(sprints.select("sprint_id").join(sums, "sprint_id", "left"))


def kpis_from_sums(df: DataFrame) -> DataFrame:
    """Finish KPI columns from nullable total_hours and done_hours sums."""
    return (
        df.withColumn("total_hours", F.coalesce("total_hours", F.lit(0)).cast("long"))
        .withColumn("done_hours", F.coalesce("done_hours", F.lit(0)).cast("long"))
        .withColumn("pending_hours", F.col("total_hours") - F.col("done_hours"))
        .withColumn("pct_done", pct_done("done_hours", "total_hours"))
    )


def ideal_burndown(kpis: DataFrame, calendar: DataFrame) -> DataFrame:
    """(sprint_id, day_index, work_date, ideal_hours): the straight line from T on day 0.

    ideal = max(0, round(T - T*d/N)) over N working days; it ends at T/N, not at zero.
    """
    days = calendar.withColumn("n_days", F.count(F.lit(1)).over(Window.partitionBy("sprint_id")))
    return days.join(kpis.select("sprint_id", "total_hours"), "sprint_id").select(
        "sprint_id", "day_index", "work_date",
        ideal_hours("total_hours", "n_days", "day_index").alias("ideal_hours"),
    )


def burndown(ideal: DataFrame, actual: DataFrame) -> DataFrame:
    """Ideal and recorded hours side by side, matched by day number, with display labels.

    Recorded points without an ideal row are dropped and missing ones stay NULL.
    """
    points = actual.select(
        "sprint_id", "day_index", F.col("hours").alias("actual_hours")
    ).dropDuplicates(["sprint_id", "day_index"])
    return ideal.join(points, ["sprint_id", "day_index"], "left").select(
        "sprint_id", "day_index", "work_date",
        F.date_format("work_date", "dd/MM/yyyy").alias("date_label"),
        F.concat(F.lit("Día "), F.col("day_index").cast("string")).alias("day_label"),
        "ideal_hours", "actual_hours",
    )


def burndown_variance(chart: DataFrame) -> DataFrame:
    """Recorded minus ideal hours on every working day with a recorded point.

    A positive variance means more work is left than the ideal line allows (behind schedule).
    `latest` marks each sprint's last recorded day, the current standing of the sprint; the
    window holds one sprint's recorded days only.
    """
    recorded = chart.where(F.col("actual_hours").isNotNull()).select(
        "sprint_id", "day_index", "work_date", "ideal_hours", "actual_hours",
        (F.col("actual_hours") - F.col("ideal_hours")).alias("variance"),
    )
    last = Window.partitionBy("sprint_id")
    return recorded.withColumn(
        "latest", F.col("day_index") == F.max("day_index").over(last)
    )


def burndown_summary(sprints: DataFrame, ideal: DataFrame) -> DataFrame:
    """(sprint_id, start_date, end_date, day0_hours); 0 without working days.

    Hours that do not fit the INT column are NULL.
    """
    day0 = ideal.where(F.col("day_index") == 0).select(
        "sprint_id", F.col("ideal_hours").alias("day0_hours"), F.lit(True).alias("_planned")
    )
    return sprints.select("sprint_id", "start_date", "end_date").join(
        day0, "sprint_id", "left"
    ).select(
        "sprint_id", "start_date", "end_date",
        F.when(F.col("_planned"), F.col("day0_hours")).otherwise(F.lit(0)).alias("day0_hours"),
    )


def done_hours_by_day(sprints: DataFrame, subtasks: DataFrame) -> DataFrame:
    """(sprint_id, bucket_date, done_hours) by completion day, else creation day (UTC).

    Buckets holding only pending work show 0; a sprint without visible subtasks shows one NULL
    bucket with 0.
    """
    visible = visible_subtasks(
        subtasks, ["sprint_id", "hours", "created_at", "completed_at"]
    ).withColumn("bucket_date", F.coalesce(utc_date("completed_at"), utc_date("created_at")))
    done_hours = F.when(counts_as_done("done"), F.col("hours")).otherwise(F.lit(0))
    sums = visible.groupBy("sprint_id", "bucket_date").agg(F.sum(done_hours).alias("done_hours"))
    return sprints.select("sprint_id").join(sums, "sprint_id", "left").select(
        "sprint_id", "bucket_date",
        F.coalesce("done_hours", F.lit(0)).cast("long").alias("done_hours"),
    )


def owner_progress(sprints: DataFrame, subtasks: DataFrame) -> DataFrame:
    """(sprint_id, owner, total_hours, done_hours, pending_hours) per person.

    Owners compare exactly. A sprint without visible subtasks gives one row with NULL owner,
    NULL total, done 0 and NULL pending.
    """
    sums = _hour_sums(
        visible_subtasks(subtasks, ["sprint_id", "owner", "hours"]), ["sprint_id", "owner"]
    )
    return sprints.select("sprint_id").join(sums, "sprint_id", "left").select(
        "sprint_id", "owner",
        F.col("total_hours").cast("long").alias("total_hours"),
        F.coalesce("done_hours", F.lit(0)).cast("long").alias("done_hours"),
        (F.col("total_hours") - F.coalesce("done_hours", F.lit(0))).cast("long").alias("pending_hours"),
    )


def project_progress(sprints: DataFrame, stories: DataFrame, subtasks: DataFrame) -> DataFrame:
    """Hours and pct_done per project of each sprint's own stories, highest pct first.

    Only subtasks of the same sprint as their story count, so orphans and carried-over work are
    in no project. Subtasks are summed per (sprint, story) before the story join.
    """
    per_story = _hour_sums(
        visible_subtasks(subtasks, ["sprint_id", "story_task_id", "hours"]),
        ["sprint_id", "story_task_id"],
    ).withColumnRenamed("story_task_id", "task_id")
    own_stories = stories.select("sprint_id", "task_id", "project").join(
        sprints.select("sprint_id"), "sprint_id", "left_semi"
    )
    joined = own_stories.join(per_story, ["sprint_id", "task_id"], "left")
    sums = joined.groupBy("sprint_id", "project").agg(
        F.sum("total_hours").alias("total_hours"),
        F.sum(F.coalesce("done_hours", F.lit(0))).alias("done_hours"),
    )
    result = sums.select(
        "sprint_id", "project",
        F.col("total_hours").cast("long").alias("total_hours"),
        F.col("done_hours").cast("long").alias("done_hours"),
        (F.col("total_hours") - F.col("done_hours")).cast("long").alias("pending_hours"),
    ).withColumn("pct_done", pct_done("done_hours", "total_hours"))
    return number_within(
        result, ["sprint_id"], [F.col("pct_done").desc_nulls_first(), F.col("project").asc()]
    )


def owner_capacity_gap(
    progress: DataFrame,
    remaining: DataFrame,
    owner_hours: DataFrame | None = None,
    default_hours_per_day: int = DEFAULT_HOURS_PER_DAY,
) -> DataFrame:
    """Per-person pending hours against the capacity left; a positive gap means overloaded.

    Without `owner_hours` everybody works `default_hours_per_day`; with it, the table's value
    for the exact owner is used (an explicit 0 included) and the default otherwise.
    """
    df = progress.join(remaining, "sprint_id", "left").withColumn(
        "days_left", F.coalesce("days_left", F.lit(0)).cast("long")
    )
    if owner_hours is not None:
        capacity_table = bounded_broadcast(
            owner_hours.select("owner", "hours_per_day").dropDuplicates(["owner"])
        )
        df = df.join(capacity_table, "owner", "left").withColumn(
            "hours_per_day",
            F.coalesce("hours_per_day", F.lit(default_hours_per_day)).cast("int"),
        )
        per_day = F.col("hours_per_day")
    else:
        per_day = F.lit(default_hours_per_day)
    df = df.withColumn("capacity", (F.col("days_left") * per_day).cast("long")).withColumn(
        "gap", (F.col("pending_hours") - F.col("capacity")).cast("long")
    )
    columns = ["sprint_id", "owner", "total_hours", "done_hours", "pending_hours", "days_left"]
    if owner_hours is not None:
        columns.append("hours_per_day")
    columns += ["capacity", "gap"]
    return number_within(
        df.select(*columns), ["sprint_id"], [F.col("owner").asc_nulls_last()]
    )


def owner_status(gap: DataFrame) -> DataFrame:
    """Whether each person's pending work fits, and by how many hours it overruns.

    NULL or empty owners show as the no-owner mark and NULL numbers as 0.
    """
    owner = F.when(F.coalesce(F.col("owner"), F.lit("")) == F.lit(""), F.lit(NO_OWNER)).otherwise(
        F.col("owner")
    )
    zero = F.lit(0).cast("long")
    df = gap.select(
        "sprint_id",
        owner.alias("owner"),
        F.coalesce("total_hours", zero).alias("total_hours"),
        F.coalesce("done_hours", zero).alias("done_hours"),
        F.coalesce("pending_hours", zero).alias("pending_hours"),
        F.coalesce("capacity", zero).alias("capacity"),
        F.coalesce("gap", zero).alias("gap"),
    )
    return df.withColumn("on_time", F.col("gap") <= 0).withColumn(
        "hours_over", F.greatest(F.col("gap"), zero)
    )


def late_owners(status: DataFrame, sprints: DataFrame, as_of: dt.date) -> DataFrame:
    """Overloaded people of the sprints running on `as_of`, worst first, numbered globally."""
    running = sprints.where(
        (F.col("start_date") <= F.lit(as_of)) & (F.lit(as_of) <= F.col("end_date"))
    ).select("sprint_id")
    late = status.where(~F.col("on_time")).join(running, "sprint_id", "left_semi").select(
        "sprint_id", "owner", "pending_hours", "capacity", "hours_over"
    )
    return number_rows(
        late,
        [F.col("hours_over").desc(), F.col("sprint_id").asc(), F.col("owner").asc(),
         F.col("pending_hours").asc(), F.col("capacity").asc()],
    )


def subtasks_outside_projects(
    sprints: DataFrame, stories: DataFrame, subtasks: DataFrame
) -> DataFrame:
    """Visible subtasks that count for their sprint but in none of its projects.

    reason 'orphan' when no story has the subtask's story id, 'other_sprint' when the story
    belongs to another sprint (story_sprint_id tells which).
    """
    visible = visible_subtasks(
        subtasks, ["sprint_id", "story_task_id", "hours"]
    ).join(sprints.select("sprint_id"), "sprint_id", "left_semi")
    story_sprints = stories.groupBy(F.col("task_id").alias("story_task_id")).agg(
        F.min("sprint_id").alias("story_sprint_id"), F.collect_set("sprint_id").alias("_sprints")
    )
    own = F.coalesce(F.array_contains("_sprints", F.col("sprint_id")), F.lit(False))
    return visible.join(story_sprints, "story_task_id", "left").where(~own).select(
        "subtask_id", "sprint_id", "story_task_id", "hours",
        F.when(F.col("story_sprint_id").isNull(), F.lit("orphan"))
        .otherwise(F.lit("other_sprint")).alias("reason"),
        "story_sprint_id",
    )


def owner_load_across_sprints(
    sprints: DataFrame,
    subtasks: DataFrame,
    remaining: DataFrame,
    owner_hours: DataFrame,
    as_of: dt.date,
    default_hours_per_day: int = DEFAULT_HOURS_PER_DAY,
) -> DataFrame:
    """Whether each person's pending work in all sprints running on `as_of` fits their one day.

    Work due by an end date is what is pending in the sprints that end on or before it; it overruns
    by what exceeds the working days left until then. (owner, sprints, pending_hours, hours_per_day,
    hours_over, due_date) gives the largest overrun and its earliest end date, 0 and NULL if all fits.
    """
    running = sprints.where(
        (F.col("start_date") <= F.lit(as_of)) & (F.lit(as_of) <= F.col("end_date"))
    ).select("sprint_id", "end_date").join(remaining, "sprint_id")
    pending = F.when(counts_as_done("done"), F.lit(0)).otherwise(F.col("hours"))
    per_sprint = visible_subtasks(subtasks, ["sprint_id", "owner", "hours"]).groupBy(
        "owner", "sprint_id").agg(F.sum(pending).alias("pending"))
    per_end = per_sprint.join(running, "sprint_id").groupBy("owner", "end_date").agg(
        F.count(F.lit(1)).alias("sprints"), F.sum("pending").alias("pending"),
        F.max("days_left").alias("days_left"))
    capacity = bounded_broadcast(owner_hours.select("owner", "hours_per_day").dropDuplicates(["owner"]))
    due = Window.partitionBy("owner").orderBy("end_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    overruns = per_end.join(capacity, "owner", "left").withColumn(
        "hours_per_day", F.coalesce("hours_per_day", F.lit(default_hours_per_day)).cast("int")
    ).withColumn("over", F.sum("pending").over(due) - F.col("hours_per_day") * F.col("days_left"))
    worst = F.max(F.struct("over", (-F.unix_date("end_date")).alias("early")))
    return overruns.groupBy("owner", "hours_per_day").agg(
        F.sum("sprints").alias("sprints"), F.sum("pending").alias("pending_hours"), worst.alias("_w")
    ).select(
        "owner", "sprints", "pending_hours", "hours_per_day",
        F.greatest(F.col("_w.over"), F.lit(0)).cast("long").alias("hours_over"),
        F.when(F.col("_w.over") > 0, F.date_from_unix_date(-F.col("_w.early"))).alias("due_date"),
    )
