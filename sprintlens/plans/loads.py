"""Daily export loads: normalization, quarantine, merges, load history and the daily job.

A load is one uploaded file, registered in the manifest (upload_batches) with its kind, target
sprint and export day. Loads apply in load_id order; a load for an unknown sprint is rejected
whole. The daily job applies every load that its tables lack yet and publishes the next subtask,
story and burndown tables together.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintlens import schemas as S
from sprintlens.operators import calendar, history, ingest, merge
from sprintlens.functions.columns import utc_date
from sprintlens.functions.frames import spread
from sprintlens.operators.actuals import distinct_points
from sprintlens.session import new_run_folder
from sprintlens.sources import csv_exports
from sprintlens.sources.results import latest_run, next_run, writer_to
from sprintlens.sources.tables import Tables


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def normalize_story_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed story rows accepted from the story export."""
    t = Tables(spark, base_dir)
    return ingest.normalize_story_export(t.story_export(), t.loads())


def normalize_subtask_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed subtask rows accepted from the subtask export."""
    t = Tables(spark, base_dir)
    return ingest.normalize_subtask_export(t.subtask_export(), t.loads())


def rejected_export_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export rows the loads leave out, with the reason."""
    t = Tables(spark, base_dir)
    return ingest.rejected_export_rows(t.story_export(), t.subtask_export(), t.loads(), t.sprints())


def export_header_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which header supplies each field of every load, and which loads miss a required one."""
    t = Tables(spark, base_dir)
    return ingest.export_header_check(t.story_export(), t.subtask_export(), t.loads())


class LoadBatch:
    """The accepted and rejected rows of a set of manifest rows, against a sprint table.

    Without `stage`, the rows are lazy views over the exports. A job that derives several tables
    from them passes `stage(name, df) -> df`, which writes a kind's classified rows once (parsed in
    parallel over all cores) when the job first needs them and hands back the written copy, from
    which every later table reads.
    """

    def __init__(
        self,
        tables: Tables,
        manifest: DataFrame,
        sprints: DataFrame,
        stage: Callable[[str, DataFrame], DataFrame] | None = None,
        exports: dict[str, DataFrame] | None = None,
        between: tuple[int, int] | None = None,
    ):
        """`exports` gives the raw rows of each kind (default: the export tables); `between` the
        first and last load_id of the manifest, which then bound the scan of those rows."""
        self.manifest = manifest
        self.known = ingest.known_loads(manifest, sprints)
        self._listed = ingest.with_known(manifest, sprints)
        exports = exports or {S.STORY_KIND: tables.story_export(), S.SUBTASK_KIND: tables.subtask_export()}
        if between:
            exports = {kind: rows.where(F.col("load_id").between(*between)) for kind, rows in exports.items()}
        self._exports = exports
        self._stage = stage
        self._classified: dict[str, DataFrame] = {}

    def _classify(self, kind: str) -> DataFrame:
        """Rows of the batch's loads. They meet the manifest once, here, and keep what later steps need of it."""
        if kind not in self._classified:
            classify = ingest.classify_story_rows if kind == S.STORY_KIND else ingest.classify_subtask_rows
            rows = self._exports[kind] if self._stage is None else spread(self._exports[kind])
            listed = classify(rows, self._listed, ["known", "as_of", "uploaded_at"]).where(F.col("known").isNotNull())
            name = f"classified_{'stories' if kind == S.STORY_KIND else 'subtasks'}"
            self._classified[kind] = listed if self._stage is None else self._stage(name, listed)
        return self._classified[kind]

    @property
    def stories_classified(self) -> DataFrame:
        return self._classify(S.STORY_KIND)

    @property
    def subtasks_classified(self) -> DataFrame:
        return self._classify(S.SUBTASK_KIND)

    @property
    def stories(self) -> DataFrame:
        """Accepted story rows of known loads."""
        return self._accepted(self.stories_classified).select(*ingest.STORY_ROW_COLUMNS)

    @property
    def subtasks(self) -> DataFrame:
        """Accepted subtask rows of known loads."""
        return self._accepted(self.subtasks_classified).select(*ingest.SUBTASK_ROW_COLUMNS)

    @property
    def dated_subtasks(self) -> DataFrame:
        """Accepted subtask rows of known subtask loads, with the load's as_of and uploaded_at."""
        rows = self._accepted(self.subtasks_classified).where(F.col("sprint_id").isNotNull())
        return rows.select(*ingest.SUBTASK_ROW_COLUMNS, "as_of", "uploaded_at")

    def _accepted(self, classified: DataFrame) -> DataFrame:
        return classified.where(F.col("known") & F.col("reason").isNull())

    def subtask_loads(self) -> DataFrame:
        return self.known.where(F.col("kind") == F.lit(S.SUBTASK_KIND)).select(
            "load_id", "sprint_id", "as_of"
        )

    def rejected(self) -> DataFrame:
        return ingest.rejected_rows(
            {S.STORY_KIND: self.stories_classified, S.SUBTASK_KIND: self.subtasks_classified})

    def summary(self, stories: DataFrame, subtasks: DataFrame) -> DataFrame:
        return history.load_summary(
            self.manifest, self.known,
            {S.STORY_KIND: self.stories_classified, S.SUBTASK_KIND: self.subtasks_classified},
            {S.STORY_KIND: stories, S.SUBTASK_KIND: subtasks},
        )


def whole_batch(
    spark: SparkSession, t: Tables, job: str, folder: str | None
) -> tuple[LoadBatch, Callable[[str, DataFrame], DataFrame]]:
    """The whole manifest's batch, and what writes the tables of one run of `job`."""
    stage = writer_to(spark, folder or new_run_folder(spark, job))
    return LoadBatch(t, t.loads(), t.sprints(), stage), stage


def upsert_stories(
    spark: SparkSession, base_dir: str, store_root: str | None = None,
    job_time: dt.datetime | None = None,
) -> DataFrame:
    """Merge every story load of a known sprint into the story table."""
    t = Tables(spark, base_dir)
    batch, stage = whole_batch(spark, t, "upsert_stories", store_root)
    return stage("stories", merge.upsert_stories(t.stories(), batch.stories, job_time or _now()))


def upsert_subtasks(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """Merge every subtask load of a known sprint into the subtask table."""
    t = Tables(spark, base_dir)
    batch, stage = whole_batch(spark, t, "upsert_subtasks", store_root)
    return stage("subtasks", merge.upsert_subtasks(
        merge.distinct_subtasks(t.subtasks()), batch.subtasks))


def rebuild_store_from_exports(
    spark: SparkSession, base_dir: str, store_root: str | None = None,
    job_time: dt.datetime | None = None,
) -> DataFrame:
    """Rebuild stories and subtasks from the export history alone, starting empty."""
    t = Tables(spark, base_dir)
    batch, stage = whole_batch(spark, t, "rebuild_store_from_exports", store_root)
    subtasks = stage("subtasks", merge.upsert_subtasks(
        merge.empty_like(spark, merge.SUBTASK_DDL), batch.subtasks))
    stage("stories", merge.upsert_stories(
        merge.empty_like(spark, merge.STORY_DDL), batch.stories, job_time or _now()))
    stage("rejected_rows", batch.rejected())
    return subtasks


def load_summary(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """Rows read, accepted and rejected and keys created or updated, per registered load."""
    t = Tables(spark, base_dir)
    batch, stage = whole_batch(spark, t, "load_summary", store_root)
    return stage("load_summary", batch.summary(t.stories(), t.subtasks()))


def kpi_history(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """Each sprint's hour totals right after every subtask load of it is merged."""
    t = Tables(spark, base_dir)
    batch, stage = whole_batch(spark, t, "kpi_history", store_root)
    return stage("kpi_history", history.kpi_timeline(
        merge.distinct_subtasks(t.subtasks()), batch.subtasks, batch.subtask_loads()))


def burndown_backfill(
    spark: SparkSession, base_dir: str, store_root: str | None = None
) -> DataFrame:
    """The recorded burndown the daily loads leave: initialize and snapshot after every load.

    The KPI timeline (one row per load) is written first and read back, so the burndown fold
    starts from files rather than recomputing the merge for each of its uses.
    """
    t = Tables(spark, base_dir)
    batch, stage = whole_batch(spark, t, "burndown_backfill", store_root)
    timeline = stage("kpi_history", history.kpi_timeline(
        merge.distinct_subtasks(t.subtasks()), batch.subtasks, batch.subtask_loads()))
    table, clashes = history.burndown_backfill(
        t.burndown(), calendar.working_days(t.sprints(), t.holidays()), timeline
    )
    written = stage("burndown", table)
    stage("rejected_points", clashes)
    return written


def run_daily_load(
    spark: SparkSession,
    base_dir: str,
    store_root: str,
    manifest: DataFrame | None = None,
    job_time: dt.datetime | None = None,
    exports: dict[str, DataFrame] | None = None,
) -> dict[str, DataFrame]:
    """Apply every manifest row that the tables in `store_root` lack, then publish new ones.

    The first run starts from the tables in `base_dir`. Each run lists the loads it holds, so running
    the job again, or retrying it after a failure, changes nothing. Loads that arrive late are put in
    their place (see `next_run`). `exports` gives the raw rows of each kind, by default those of the
    export tables. Published tables: subtasks, stories, burndown, and, for the loads of this run,
    new_loads, rejected_rows (quarantine), rejected_points (date clashes, hours beyond the column),
    load_summary and kpi_history.
    """
    t = Tables(spark, base_dir)
    todo = next_run(spark, store_root, t.loads() if manifest is None else manifest)
    start = todo.start if todo else latest_run(spark, store_root)
    if start is None:
        subtasks = merge.distinct_subtasks(t.subtasks())
        stories = t.stories()
        points = distinct_points(t.burndown())
    else:
        subtasks, stories, points = (
            spark.read.parquet(f"{store_root}/{start}/{name}") for name in ("subtasks", "stories", "burndown"))
    if todo is None:
        return {"subtasks": subtasks, "stories": stories, "burndown": points}
    sprints = t.sprints()
    stage = writer_to(spark, f"{store_root}/{todo.name}")
    batch = LoadBatch(t, todo.loads, sprints, stage, exports, todo.between)
    written = {
        "subtasks": stage("subtasks", merge.upsert_subtasks(subtasks, batch.subtasks)),
        "stories": stage(
            "stories", merge.upsert_stories(stories, batch.stories, job_time or _now())
        ),
    }
    stage("rejected_rows", batch.rejected())
    stage("load_summary", batch.summary(stories, subtasks))
    timeline = stage(
        "kpi_history", history.kpi_timeline(subtasks, batch.subtasks, batch.subtask_loads())
    )
    next_points, clashes = history.burndown_backfill(
        points, calendar.working_days(sprints, t.holidays()), timeline
    )
    written["burndown"] = stage("burndown", next_points)
    stage("rejected_points", clashes)
    todo.publish(store_root)
    return written


def run_file_load(
    spark: SparkSession,
    base_dir: str,
    store_root: str,
    paths: str | list[str],
    manifest: DataFrame | None = None,
    job_time: dt.datetime | None = None,
) -> dict[str, DataFrame]:
    """The daily load from the export files in `paths`, matched to the manifest by file name.

    Loads whose file is not there are returned as `missing_files` and stay open: the next run
    applies them once the file has arrived.
    """
    manifest = Tables(spark, base_dir).loads() if manifest is None else manifest
    names = csv_exports.file_names(spark, paths)
    found = manifest.join(names, "file_name", "left_semi")
    files = csv_exports.read_export_files(spark, paths)
    exports = {kind: csv_exports.export_rows(files, found, kind) for kind in (S.STORY_KIND, S.SUBTASK_KIND)}
    out = run_daily_load(spark, base_dir, store_root, found, job_time, exports)
    return out | {"missing_files": manifest.join(names, "file_name", "left_anti")}


def load_export_files(
    spark: SparkSession, base_dir: str, store_root: str | None = None,
    job_time: dt.datetime | None = None,
) -> DataFrame:
    """Load the uploaded files kept as whole texts; returns the merged subtask table.

    Also published: stories, rejected_rows (file, row and reason) and rejected_files (files for an
    unknown sprint). Files apply in file_id order, and files applied before are left out.
    """
    t = Tables(spark, base_dir)
    root = store_root or new_run_folder(spark, "load_export_files")
    files = t.export_files()
    todo = next_run(spark, root, files.select(
        F.col("file_id").alias("load_id"), "kind", "sprint_id", "file_name", "uploaded_at",
        utc_date("uploaded_at").alias("as_of")))
    start = todo.start if todo else latest_run(spark, root)
    subtasks = spark.read.parquet(f"{root}/{start}/subtasks") if start else merge.distinct_subtasks(t.subtasks())
    stories = spark.read.parquet(f"{root}/{start}/stories") if start else t.stories()
    if todo is None:
        return subtasks
    stage = writer_to(spark, f"{root}/{todo.name}")
    exports = {
        kind: csv_exports.export_text_rows(files.where(
            (F.col("kind") == kind) & F.col("file_id").between(*todo.between)), kind)
        for kind in (S.STORY_KIND, S.SUBTASK_KIND)
    }
    batch = LoadBatch(t, todo.loads, t.sprints(), stage, exports)
    written = stage("subtasks", merge.upsert_subtasks(subtasks, batch.subtasks))
    stage("stories", merge.upsert_stories(stories, batch.stories, job_time or _now()))
    names = todo.loads.select("load_id", "file_name")
    stage("rejected_rows", batch.rejected().join(names, "load_id").withColumnRenamed("load_id", "file_id"))
    stage("rejected_files", todo.loads.join(batch.known.select("load_id"), "load_id", "left_anti").select(
        F.col("load_id").alias("file_id"), "file_name", "sprint_id", F.lit(ingest.UNKNOWN_SPRINT).alias("reason")))
    todo.publish(root)
    return written


def subtask_history(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """Every version of every subtask in the export history, with the loads between which it held."""
    t = Tables(spark, base_dir)
    batch, stage = whole_batch(spark, t, "subtask_history", store_root)
    return stage("subtask_history", history.subtask_history(batch.dated_subtasks))


def pending_changes(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """Why the pending hours of a sprint moved with each of its loads."""
    t = Tables(spark, base_dir)
    batch, stage = whole_batch(spark, t, "pending_changes", store_root)
    subtasks, loads = merge.distinct_subtasks(t.subtasks()), batch.subtask_loads()
    return stage("pending_changes", history.pending_changes(
        subtasks, batch.subtasks, history.kpi_timeline(subtasks, batch.subtasks, loads)))


def vanished_subtasks(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """Subtasks that still count after all loads but are missing from their sprint's latest export."""
    t = Tables(spark, base_dir)
    batch, stage = whole_batch(spark, t, "vanished_subtasks", store_root)
    merged = merge.upsert_subtasks(merge.distinct_subtasks(t.subtasks()), batch.subtasks)
    return stage("vanished_subtasks", history.vanished_subtasks(
        merged, batch.subtasks, batch.subtask_loads()))


def daily_load(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """Apply every registered load in order and return the published subtask table."""
    root = store_root or new_run_folder(spark, "daily_load")
    return run_daily_load(spark, base_dir, root)["subtasks"]


# ---------------------------------------------------------------------------------------------
# The same results in SQL (DuckDB dialect), used by the tests.

_WS = r"[\t\n\x0B\f\r\p{Z}\x{FEFF}]"
_HOURS_RE = "^" + _WS + r"*([+-]?)([0-9]+)"
_DATE_RE = "^" + _WS + r"*([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})"


def _first_filled_sql(kind: str, field: str) -> str:
    f = next(x for x in S.export_fields(kind) if x.field == field)
    return "coalesce(" + ", ".join(f"nullif(e.{c}, '')" for c in f.columns) + ")"


def _date_sql(text: str, prefix: str) -> str:
    parts = [f"regexp_extract({text}, '{_DATE_RE}', {i})" for i in (1, 2, 3)]
    return (
        f"coalesce({parts[2]}, '') <> '' AS {prefix}_matched, "
        f"CASE WHEN coalesce({parts[2]}, '') IN ('', '0000') THEN NULL "
        f"ELSE TRY_CAST({parts[2]} || '-' || lpad({parts[1]}, 2, '0') || '-' || lpad({parts[0]}, 2, '0')"
        f" AS DATE) END AS {prefix}_date"
    )


CLASSIFIED_CTE = f"""
story_class AS (
  SELECT load_id, row_no, sprint_id, task_id, project, name,
         CASE WHEN task_id IS NULL THEN 'missing_task_id' WHEN project IS NULL THEN 'missing_project'
              WHEN name IS NULL THEN 'missing_name' END AS reason
  FROM (
    SELECT e.load_id, e.row_no, b.sprint_id,
           {_first_filled_sql(S.STORY_KIND, 'task_id')} AS task_id,
           {_first_filled_sql(S.STORY_KIND, 'project')} AS project,
           {_first_filled_sql(S.STORY_KIND, 'name')} AS name
    FROM story_export e
    LEFT JOIN (SELECT load_id, sprint_id FROM upload_batches WHERE kind = 'historias') b USING (load_id)
  ) s
),
sub_raw AS (
  SELECT e.load_id, e.row_no, b.sprint_id,
         {_first_filled_sql(S.SUBTASK_KIND, 'story_task_id')} AS story_task_id,
         {_first_filled_sql(S.SUBTASK_KIND, 'name')} AS name,
         coalesce({_first_filled_sql(S.SUBTASK_KIND, 'owner')}, '—') AS owner,
         {_first_filled_sql(S.SUBTASK_KIND, 'hours')} AS h_text,
         coalesce({_first_filled_sql(S.SUBTASK_KIND, 'status')}, '') AS status,
         {_first_filled_sql(S.SUBTASK_KIND, 'created_at')} AS c_text,
         {_first_filled_sql(S.SUBTASK_KIND, 'completed_at')} AS f_text
  FROM subtask_export e
  LEFT JOIN (SELECT load_id, sprint_id FROM upload_batches WHERE kind = 'subtareas') b USING (load_id)
),
sub_parts AS (
  SELECT *,
         regexp_extract(h_text, '{_HOURS_RE}', 1) AS h_sign,
         regexp_extract(h_text, '{_HOURS_RE}', 2) AS h_digits,
         {_date_sql('c_text', 'c')},
         {_date_sql('f_text', 'f')}
  FROM sub_raw
),
sub_class AS (
  SELECT load_id, row_no, sprint_id, story_task_id, name, owner,
         CASE WHEN h_text IS NULL OR h_digits = '' OR h_sign = '-' OR h_over THEN 0
              ELSE CAST(h_digits AS INTEGER) END AS hours,
         status,
         timezone('UTC', CAST(c_date AS TIMESTAMP)) AS created_at,
         timezone('UTC', CAST(f_date AS TIMESTAMP)) AS completed_at,
         CASE WHEN story_task_id IS NULL THEN 'missing_task_id' WHEN name IS NULL THEN 'missing_name'
              WHEN h_over THEN 'hours_overflow'
              WHEN c_matched AND c_date IS NULL THEN 'bad_created_date'
              WHEN f_matched AND f_date IS NULL THEN 'bad_completed_date' END AS reason
  FROM (
    SELECT *, coalesce(h_sign <> '-' AND h_digits <> ''
                       AND coalesce(TRY_CAST(h_digits AS HUGEINT) > 2147483647, true), false) AS h_over
    FROM sub_parts
  ) p
),
known AS (
  SELECT load_id, kind, sprint_id, as_of FROM upload_batches
  WHERE sprint_id IN (SELECT sprint_id FROM sprint_plan)
)"""

NORMALIZE_STORY_EXPORT_SQL = "WITH " + CLASSIFIED_CTE + """
SELECT load_id, row_no, sprint_id, task_id, project, name FROM story_class WHERE reason IS NULL"""

NORMALIZE_SUBTASK_EXPORT_SQL = "WITH " + CLASSIFIED_CTE + """
SELECT load_id, row_no, sprint_id, story_task_id, name, owner, hours, status, created_at, completed_at
FROM sub_class WHERE reason IS NULL"""

REJECTED_EXPORT_ROWS_SQL = "WITH " + CLASSIFIED_CTE + """
SELECT load_id, row_no, kind, reason FROM (
  SELECT load_id, row_no, 'historias' AS kind,
         CASE WHEN load_id NOT IN (SELECT load_id FROM known) THEN 'unknown_sprint' ELSE reason END AS reason
  FROM story_class
  UNION ALL
  SELECT load_id, row_no, 'subtareas',
         CASE WHEN load_id NOT IN (SELECT load_id FROM known) THEN 'unknown_sprint' ELSE reason END
  FROM sub_class
) r WHERE reason IS NOT NULL"""


def _header_check_sql() -> str:
    parts = []
    for kind, table in ((S.STORY_KIND, "story_export"), (S.SUBTASK_KIND, "subtask_export")):
        columns = S.export_columns(kind)
        flags = ", ".join(f"bool_or({c} IS NOT NULL) AS {c}" for c in columns)
        for f in S.export_fields(kind):
            header = "nullif(concat_ws(',', " + ", ".join(
                f"CASE WHEN coalesce(p.{c}, false) THEN '{c}' END" for c in f.columns
            ) + "), '')"
            parts.append(
                f"SELECT b.load_id, b.kind, '{f.field}' AS field, {header} AS header, "
                f"{str(f.required).lower()} AS required, "
                f"{str(f.required).lower()} AND {header} IS NULL AS missing "
                f"FROM upload_batches b LEFT JOIN (SELECT load_id, {flags} FROM {table} "
                f"GROUP BY load_id) p USING (load_id) WHERE b.kind = '{kind}'"
            )
    return "\nUNION ALL ".join(parts)


EXPORT_HEADER_CHECK_SQL = _header_check_sql()


def _uuid_sql(first: str, last: str) -> str:
    h = f"sha256(CAST(strlen({first}) AS VARCHAR) || ':' || {first} || {last})"
    return (f"substr({h}, 1, 8) || '-' || substr({h}, 9, 4) || '-' || substr({h}, 13, 4) || '-' "
            f"|| substr({h}, 17, 4) || '-' || substr({h}, 21, 12)")


MERGE_CTE = CLASSIFIED_CTE + """,
acc AS (
  SELECT * FROM sub_class
  WHERE reason IS NULL AND load_id IN (SELECT load_id FROM known WHERE kind = 'subtareas')
),
lastr AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY story_task_id, name
                                              ORDER BY load_id DESC, row_no DESC) AS rn FROM acc) x
  WHERE rn = 1
),
firstr AS (
  SELECT story_task_id, name, sprint_id FROM (
    SELECT *, row_number() OVER (PARTITION BY story_task_id, name ORDER BY load_id, row_no) AS rn
    FROM acc) x WHERE rn = 1
),
store AS (SELECT DISTINCT * FROM subtask_rows)"""

MERGED_SELECT = f"""
SELECT CASE WHEN s.subtask_id IS NOT NULL THEN s.subtask_id
            ELSE {_uuid_sql('l.story_task_id', 'l.name')} END AS subtask_id,
       CASE WHEN s.subtask_id IS NOT NULL THEN s.sprint_id ELSE f.sprint_id END AS sprint_id,
       coalesce(s.story_task_id, l.story_task_id) AS story_task_id,
       coalesce(s.name, l.name) AS name,
       CASE WHEN l.story_task_id IS NOT NULL THEN l.owner ELSE s.owner END AS owner,
       CASE WHEN l.story_task_id IS NOT NULL THEN l.hours ELSE s.hours END AS hours,
       CASE WHEN l.story_task_id IS NOT NULL THEN l.status ELSE s.status END AS status,
       CASE WHEN l.story_task_id IS NOT NULL THEN l.created_at ELSE s.created_at END AS created_at,
       CASE WHEN l.story_task_id IS NOT NULL THEN l.completed_at ELSE s.completed_at END AS completed_at,
       CASE WHEN s.subtask_id IS NOT NULL THEN s.done_manual ELSE false END AS done_manual,
       CASE WHEN s.subtask_id IS NOT NULL THEN s.hidden ELSE false END AS hidden
FROM store s
FULL OUTER JOIN lastr l ON s.story_task_id = l.story_task_id AND s.name = l.name
LEFT JOIN firstr f ON f.story_task_id = l.story_task_id AND f.name = l.name"""

UPSERT_SUBTASKS_SQL = "WITH " + MERGE_CTE + MERGED_SELECT

DAILY_LOAD_SQL = UPSERT_SUBTASKS_SQL

REBUILD_STORE_FROM_EXPORTS_SQL = "WITH " + MERGE_CTE + f"""
SELECT {_uuid_sql('l.story_task_id', 'l.name')} AS subtask_id, f.sprint_id, l.story_task_id, l.name,
       l.owner, l.hours, l.status, l.created_at, l.completed_at,
       false AS done_manual, false AS hidden
FROM lastr l JOIN firstr f ON f.story_task_id = l.story_task_id AND f.name = l.name"""

LOAD_SUMMARY_SQL = "WITH " + CLASSIFIED_CTE + """,
rows_all AS (
  SELECT load_id, 'historias' AS kind, task_id AS k1, CAST(NULL AS VARCHAR) AS k2, reason FROM story_class
  UNION ALL
  SELECT load_id, 'subtareas', story_task_id, name, reason FROM sub_class
),
counts AS (
  SELECT load_id, count(*) AS rows_read,
         count(*) FILTER (WHERE reason IS NULL AND load_id IN (SELECT load_id FROM known)) AS rows_accepted
  FROM rows_all GROUP BY load_id
),
pairs AS (
  SELECT DISTINCT kind, k1, k2, load_id FROM rows_all
  WHERE reason IS NULL AND load_id IN (SELECT load_id FROM known)
),
firsts AS (SELECT kind, k1, k2, min(load_id) AS first_load FROM pairs GROUP BY kind, k1, k2),
stored AS (
  SELECT DISTINCT 'historias' AS kind, task_id AS k1, CAST(NULL AS VARCHAR) AS k2 FROM story_rows
  UNION SELECT DISTINCT 'subtareas', story_task_id, name FROM subtask_rows
),
keyed AS (
  SELECT p.load_id, count(*) AS n_keys,
         count(*) FILTER (WHERE f.first_load = p.load_id AND s.k1 IS NULL) AS keys_new
  FROM pairs p
  JOIN firsts f ON f.kind = p.kind AND f.k1 = p.k1 AND f.k2 IS NOT DISTINCT FROM p.k2
  LEFT JOIN stored s ON s.kind = p.kind AND s.k1 = p.k1 AND s.k2 IS NOT DISTINCT FROM p.k2
  GROUP BY p.load_id
)
SELECT b.load_id, b.kind, b.sprint_id,
       CASE WHEN b.load_id IN (SELECT load_id FROM known) THEN 'applied' ELSE 'unknown_sprint' END AS status,
       CAST(coalesce(c.rows_read, 0) AS BIGINT) AS rows_read,
       CAST(coalesce(c.rows_accepted, 0) AS BIGINT) AS rows_accepted,
       CAST(coalesce(c.rows_read, 0) - coalesce(c.rows_accepted, 0) AS BIGINT) AS rows_rejected,
       CAST(coalesce(k.keys_new, 0) AS BIGINT) AS keys_new,
       CAST(coalesce(k.n_keys, 0) - coalesce(k.keys_new, 0) AS BIGINT) AS keys_updated
FROM upload_batches b LEFT JOIN counts c USING (load_id) LEFT JOIN keyed k USING (load_id)"""

_TIMELINE_CTE = MERGE_CTE + """,
loads AS (SELECT load_id, sprint_id, as_of FROM known WHERE kind = 'subtareas'),
keys AS (
  SELECT story_task_id, name, sprint_id AS key_sprint, done_manual, hidden,
         hours, status, completed_at, true AS stored
  FROM store
  UNION ALL
  SELECT f.story_task_id, f.name, f.sprint_id, false, false, NULL, NULL, NULL, false
  FROM firstr f
  WHERE NOT EXISTS (SELECT 1 FROM store s WHERE s.story_task_id = f.story_task_id AND s.name = f.name)
),
acc_keyed AS (
  SELECT a.*, k.key_sprint FROM acc a
  JOIN keys k ON k.story_task_id = a.story_task_id AND k.name = a.name
)"""

KPI_HISTORY_SQL = "WITH " + _TIMELINE_CTE + """,
lastv AS (
  SELECT l.load_id AS at_load, a.story_task_id, a.name,
         arg_max(struct_pack(hours := a.hours, status := a.status, completed_at := a.completed_at),
                 a.load_id * 100000000 + a.row_no) AS v
  FROM loads l JOIN acc_keyed a ON a.key_sprint = l.sprint_id AND a.load_id <= l.load_id
  GROUP BY l.load_id, a.story_task_id, a.name
),
states AS (
  SELECT l.load_id, k.hidden,
         CASE WHEN v.v IS NOT NULL THEN v.v.hours ELSE k.hours END AS hours,
         (k.done_manual
          OR contains(lower(CASE WHEN v.v IS NOT NULL THEN v.v.status ELSE k.status END), 'completado')
          OR (CASE WHEN v.v IS NOT NULL THEN v.v.completed_at ELSE k.completed_at END) IS NOT NULL) AS done
  FROM loads l JOIN keys k ON k.key_sprint = l.sprint_id
  LEFT JOIN lastv v ON v.at_load = l.load_id AND v.story_task_id = k.story_task_id AND v.name = k.name
  WHERE k.stored OR v.v IS NOT NULL
),
sums AS (
  SELECT load_id,
         sum(CASE WHEN hidden = false THEN hours ELSE 0 END) AS t,
         sum(CASE WHEN hidden = false AND coalesce(done, false) THEN hours ELSE 0 END) AS d
  FROM states GROUP BY load_id
)
SELECT l.load_id, l.sprint_id, l.as_of, CAST(coalesce(t, 0) AS BIGINT) AS total_hours,
       CAST(coalesce(d, 0) AS BIGINT) AS done_hours,
       CAST(coalesce(t, 0) - coalesce(d, 0) AS BIGINT) AS pending_hours,
       CAST(CASE WHEN coalesce(t, 0) = 0 THEN 0 ELSE ((20000 * d + t) // (2 * t)) / 100.0 END
            AS DECIMAL(5,2)) AS pct_done
FROM loads l LEFT JOIN sums s USING (load_id)"""

SUBTASK_HISTORY_SQL = "WITH " + MERGE_CTE + """,
brought AS (
  SELECT *, row_number() OVER (PARTITION BY story_task_id, name ORDER BY load_id) AS nth
  FROM (SELECT *, row_number() OVER (PARTITION BY story_task_id, name, load_id ORDER BY row_no DESC) AS rn
        FROM acc) x
  WHERE rn = 1
),
versions AS (
  SELECT b.* FROM brought b
  LEFT JOIN brought p ON p.story_task_id = b.story_task_id AND p.name = b.name AND p.nth = b.nth - 1
  WHERE p.nth IS NULL OR b.owner IS DISTINCT FROM p.owner OR b.hours IS DISTINCT FROM p.hours
     OR b.status IS DISTINCT FROM p.status OR b.created_at IS DISTINCT FROM p.created_at
     OR b.completed_at IS DISTINCT FROM p.completed_at
)
SELECT v.story_task_id, v.name,
       CAST(row_number() OVER (PARTITION BY v.story_task_id, v.name ORDER BY v.load_id) AS INTEGER) AS version,
       v.load_id AS from_load_id,
       lead(v.load_id) OVER (PARTITION BY v.story_task_id, v.name ORDER BY v.load_id) AS to_load_id,
       k.as_of, v.owner, v.hours, v.status, v.created_at, v.completed_at
FROM versions v JOIN known k USING (load_id)"""

# Every subtask of the load's sprint is looked at as it was before and after the load.
PENDING_CHANGES_SQL = "WITH " + _TIMELINE_CTE + """,
seen AS (
  SELECT l.load_id AS at_load, a.story_task_id, a.name,
         arg_max(struct_pack(hours := a.hours, status := a.status, completed_at := a.completed_at),
                 a.load_id * 100000000 + a.row_no) AS later,
         arg_max(struct_pack(hours := a.hours, status := a.status, completed_at := a.completed_at),
                 a.load_id * 100000000 + a.row_no) FILTER (WHERE a.load_id < l.load_id) AS former
  FROM loads l JOIN acc_keyed a ON a.key_sprint = l.sprint_id AND a.load_id <= l.load_id
  GROUP BY l.load_id, a.story_task_id, a.name
),
sides AS (
  SELECT l.load_id, k.stored OR s.former IS NOT NULL AS was, k.stored OR s.later IS NOT NULL AS is_there,
         CASE WHEN s.former IS NOT NULL THEN s.former.hours ELSE k.hours END AS h0,
         CASE WHEN s.later IS NOT NULL THEN s.later.hours ELSE k.hours END AS h1,
         coalesce(k.done_manual
           OR contains(lower(CASE WHEN s.former IS NOT NULL THEN s.former.status ELSE k.status END), 'completado')
           OR (CASE WHEN s.former IS NOT NULL THEN s.former.completed_at ELSE k.completed_at END) IS NOT NULL,
           false) AS d0,
         coalesce(k.done_manual
           OR contains(lower(CASE WHEN s.later IS NOT NULL THEN s.later.status ELSE k.status END), 'completado')
           OR (CASE WHEN s.later IS NOT NULL THEN s.later.completed_at ELSE k.completed_at END) IS NOT NULL,
           false) AS d1
  FROM loads l JOIN keys k ON k.key_sprint = l.sprint_id AND k.hidden = false
  LEFT JOIN seen s ON s.at_load = l.load_id AND s.story_task_id = k.story_task_id AND s.name = k.name
)
SELECT l.load_id, l.sprint_id, l.as_of,
       CAST(coalesce(sum(h0) FILTER (WHERE was AND NOT d0), 0) AS BIGINT) AS pending_before,
       CAST(coalesce(sum(h1) FILTER (WHERE NOT was AND is_there AND NOT d1), 0) AS BIGINT) AS added_hours,
       CAST(coalesce(sum(h0) FILTER (WHERE was AND NOT d0 AND d1), 0) AS BIGINT) AS finished_hours,
       CAST(coalesce(sum(h1) FILTER (WHERE was AND d0 AND NOT d1), 0) AS BIGINT) AS reopened_hours,
       CAST(coalesce(sum(h1 - h0) FILTER (WHERE was AND NOT d0 AND NOT d1), 0) AS BIGINT) AS reestimated_hours,
       CAST(coalesce(sum(h1) FILTER (WHERE is_there AND NOT d1), 0) AS BIGINT) AS pending_after
FROM loads l LEFT JOIN sides USING (load_id)
GROUP BY l.load_id, l.sprint_id, l.as_of"""

VANISHED_SUBTASKS_SQL = "WITH " + MERGE_CTE + ", merged AS (" + MERGED_SELECT + """),
dated AS (
  SELECT DISTINCT a.load_id, k.sprint_id, k.as_of, a.story_task_id, a.name FROM acc a JOIN known k USING (load_id)
),
latest AS (
  SELECT d.* FROM dated d
  WHERE NOT EXISTS (SELECT 1 FROM (SELECT DISTINCT load_id, sprint_id, as_of FROM dated) o
                    WHERE o.sprint_id = d.sprint_id AND (o.as_of, o.load_id) > (d.as_of, d.load_id))
)
SELECT m.story_task_id, m.name, m.sprint_id, m.owner, m.hours,
       m.done_manual OR contains(lower(m.status), 'completado') OR m.completed_at IS NOT NULL AS done,
       CASE WHEN EXISTS (SELECT 1 FROM latest o WHERE o.story_task_id = m.story_task_id AND o.name = m.name)
            THEN 'moved' ELSE 'gone' END AS reason,
       (SELECT max(d.as_of) FROM dated d WHERE d.story_task_id = m.story_task_id AND d.name = m.name) AS last_seen
FROM merged m
WHERE m.hidden = false AND m.sprint_id IN (SELECT sprint_id FROM latest)
  AND NOT EXISTS (SELECT 1 FROM latest o WHERE o.sprint_id = m.sprint_id
                  AND o.story_task_id = m.story_task_id AND o.name = m.name)"""
