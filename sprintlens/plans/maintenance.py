"""Store maintenance jobs: toggles, holidays, new sprints, burndown upkeep, validation, purge.

Each job computes the tables it changes and writes them whole into a folder (by default a fresh one
under the session's shared root), then returns the result read back from what it wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from sprintlens.functions.columns import is_done, is_visible
from sprintlens.operators import actuals, admin, calendar, flags, metrics, spellings
from sprintlens.plans.reports import (
    KPIS_CTE, REPORT_DATE, WORKING_DAYS_CTE,
)
from sprintlens.session import new_run_folder
from sprintlens.sources.results import write_tables
from sprintlens.sources.tables import Tables

# Sprints that both start and end before this date are removed by the purge job.
PURGE_CUTOFF = dt.date(2024, 7, 1)


def _root(spark: SparkSession, job: str, store_root: str | None) -> str:
    return store_root or new_run_folder(spark, job)


def set_done(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """Apply the manual done toggles; returns (subtask_id, done_manual)."""
    t = Tables(spark, base_dir)
    out = write_tables(spark, _root(spark, "set_done", store_root),
                        {"subtasks": flags.set_done(t.subtasks(), t.flag_changes())})
    return out["subtasks"].select("subtask_id", "done_manual").dropDuplicates(["subtask_id"])


def set_hidden(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """Apply the hide and unhide toggles; returns (subtask_id, hidden)."""
    t = Tables(spark, base_dir)
    out = write_tables(spark, _root(spark, "set_hidden", store_root),
                        {"subtasks": flags.set_hidden(t.subtasks(), t.flag_changes())})
    return out["subtasks"].select("subtask_id", "hidden").dropDuplicates(["subtask_id"])


def apply_flag_changes(
    spark: SparkSession, base_dir: str, store_root: str | None = None
) -> DataFrame:
    """Apply the whole toggle feed and report each subtask's flags, visibility and done state."""
    t = Tables(spark, base_dir)
    updated = flags.apply_flag_changes(t.subtasks(), t.flag_changes())
    out = write_tables(spark, _root(spark, "apply_flag_changes", store_root),
                        {"subtasks": updated.drop("visible", "done")})
    written = out["subtasks"].withColumn("visible", is_visible("hidden")).withColumn("done", is_done())
    return flags.flag_state(written)


def add_holidays(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """Build the keyed holiday calendar (one row per date) from the holiday list."""
    t = Tables(spark, base_dir)
    empty = t.holidays().limit(0)
    out = write_tables(spark, _root(spark, "add_holidays", store_root),
                        {"holidays": admin.add_holidays(empty, t.holidays())})
    return out["holidays"]


def add_sprints(
    spark: SparkSession, base_dir: str, store_root: str | None = None,
    job_time: dt.datetime | None = None,
) -> DataFrame:
    """Create sprints from the creation requests and append them to the sprint table."""
    t = Tables(spark, base_dir)
    when = job_time or dt.datetime.now(dt.timezone.utc)
    table, created = admin.add_sprints(t.sprints(), t.sprint_requests(), when)
    out = write_tables(spark, _root(spark, "add_sprints", store_root),
                        {"sprints": table, "created": created})
    return out["created"]


def init_actuals(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """Initialize the recorded burndown of every sprint that has none."""
    t = Tables(spark, base_dir)
    table = actuals.init_actuals(
        t.burndown(), metrics.sprint_kpis(t.sprints(), t.subtasks()),
        calendar.working_days(t.sprints(), t.holidays()),
    )
    out = write_tables(spark, _root(spark, "init_actuals", store_root), {"burndown": table})
    return out["burndown"]


def record_burndown_today(
    spark: SparkSession, base_dir: str, as_of: dt.date = REPORT_DATE,
    store_root: str | None = None,
) -> DataFrame:
    """Initialize missing points and record today's pending hours for every running sprint."""
    t = Tables(spark, base_dir)
    table, rejected = actuals.record_today(
        t.burndown(), metrics.sprint_kpis(t.sprints(), t.subtasks()),
        calendar.working_days(t.sprints(), t.holidays()), as_of,
    )
    out = write_tables(spark, _root(spark, "record_burndown_today", store_root),
                        {"burndown": table, "rejected_points": rejected})
    return out["burndown"]


def edit_actuals(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """Apply the hand corrections of recorded burndown hours."""
    t = Tables(spark, base_dir)
    table, rejected = actuals.edit_actuals(
        t.burndown(), calendar.working_days(t.sprints(), t.holidays()), t.actual_edits()
    )
    out = write_tables(spark, _root(spark, "edit_actuals", store_root),
                        {"burndown": table, "rejected_edits": rejected})
    return out["burndown"]


def repair_actuals(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """Renumber the recorded burndown points onto the current calendar by their date."""
    t = Tables(spark, base_dir)
    table, removed = actuals.repair_actuals(t.burndown(), calendar.working_days(t.sprints(), t.holidays()))
    out = write_tables(spark, _root(spark, "repair_actuals", store_root),
                        {"burndown": table, "removed_points": removed})
    return out["burndown"]


def validate_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the store that break its not-null, non-negative, unique and sprint rules."""
    t = Tables(spark, base_dir)
    return admin.validate_store({
        "sprint_plan": t.sprints(),
        "story_rows": t.stories(),
        "subtask_rows": t.subtasks(),
        "burndown_points": t.burndown(),
        "owner_hours": t.owner_hours(),
        "holiday_calendar": t.holidays(),
    })


def purge_sprints(
    spark: SparkSession, base_dir: str, cutoff: dt.date = PURGE_CUTOFF,
    store_root: str | None = None,
) -> DataFrame:
    """Delete sprints that ended before `cutoff` with their stories, subtasks and points."""
    t = Tables(spark, base_dir)
    tables = {
        "sprint_plan": t.sprints(),
        "story_rows": t.stories(),
        "subtask_rows": t.subtasks(),
        "burndown_points": t.burndown(),
    }
    kept, report = admin.purge_sprints(tables, admin.sprints_ended_before(t.sprints(), cutoff))
    out = write_tables(spark, _root(spark, "purge_sprints", store_root), {**kept, "report": report})
    return out["report"]


def unify_spellings(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """Write subtasks, stories and capacity with one spelling for each person and project; list all spellings."""
    t = Tables(spark, base_dir)
    root = _root(spark, "unify_spellings", store_root)
    names = write_tables(spark, root, {"spellings": spellings.spellings(t.subtasks(), t.stories(), t.owner_hours())})["spellings"]
    write_tables(spark, root, {
        "subtask_rows": spellings.respell(t.subtasks(), "owner", names, "owner"),
        "story_rows": spellings.respell(t.stories(), "project", names, "project"),
        "owner_hours": spellings.respell_hours(t.owner_hours(), names),
    })
    return names


# ---------------------------------------------------------------------------------------------
# The same results in SQL (DuckDB dialect), used by the tests.

def _latest_flag_sql(flag: str) -> str:
    return f"""
  SELECT subtask_id, value FROM (
    SELECT subtask_id, value, row_number() OVER (PARTITION BY subtask_id ORDER BY change_id DESC) AS rn
    FROM flag_changes WHERE flag = '{flag}') x WHERE rn = 1"""


SET_DONE_SQL = f"""
WITH ids AS (SELECT DISTINCT subtask_id, done_manual FROM subtask_rows),
last AS ({_latest_flag_sql('terminado_manual')})
SELECT i.subtask_id,
       CASE WHEN l.subtask_id IS NOT NULL THEN l.value ELSE i.done_manual END AS done_manual
FROM ids i LEFT JOIN last l USING (subtask_id)"""

SET_HIDDEN_SQL = f"""
WITH ids AS (SELECT DISTINCT subtask_id, hidden FROM subtask_rows),
last AS ({_latest_flag_sql('oculto')})
SELECT i.subtask_id, CASE WHEN l.subtask_id IS NOT NULL THEN l.value ELSE i.hidden END AS hidden
FROM ids i LEFT JOIN last l USING (subtask_id)"""

APPLY_FLAG_CHANGES_SQL = f"""
WITH ids AS (SELECT DISTINCT subtask_id, done_manual, hidden, status, completed_at FROM subtask_rows),
d AS ({_latest_flag_sql('terminado_manual')}),
h AS ({_latest_flag_sql('oculto')}),
s AS (
  SELECT i.subtask_id,
         CASE WHEN d.subtask_id IS NOT NULL THEN d.value ELSE i.done_manual END AS done_manual,
         CASE WHEN h.subtask_id IS NOT NULL THEN h.value ELSE i.hidden END AS hidden,
         i.status, i.completed_at
  FROM ids i LEFT JOIN d USING (subtask_id) LEFT JOIN h USING (subtask_id)
)
SELECT subtask_id, done_manual, hidden, coalesce(hidden = false, false) AS visible,
       (done_manual OR contains(lower(status), 'completado') OR completed_at IS NOT NULL) AS done
FROM s"""

ADD_HOLIDAYS_SQL = """
SELECT holiday_date, min(description) AS description
FROM holiday_calendar WHERE holiday_date IS NOT NULL GROUP BY holiday_date"""

_INIT_CTE = "WITH " + KPIS_CTE + "," + WORKING_DAYS_CTE + """,
pts AS (SELECT DISTINCT sprint_id, day_index, work_date, hours FROM burndown_points),
init AS (
  SELECT * FROM pts
  UNION ALL
  SELECT w.sprint_id, w.day_index, w.work_date,
         CASE WHEN w.day_index = 0 THEN CAST(k.total_hours AS INTEGER) END AS hours
  FROM working_days w JOIN kpis k USING (sprint_id)
  WHERE w.sprint_id NOT IN (SELECT sprint_id FROM pts)
)"""

INIT_ACTUALS_SQL = _INIT_CTE + " SELECT * FROM init"

RECORD_BURNDOWN_TODAY_SQL = _INIT_CTE + f""",
today AS (
  SELECT w.sprint_id, w.day_index, w.work_date, CAST(k.pending_hours AS INTEGER) AS hours
  FROM working_days w JOIN kpis k USING (sprint_id)
  WHERE w.work_date = DATE '{REPORT_DATE}'
    AND NOT EXISTS (SELECT 1 FROM init i WHERE i.sprint_id = w.sprint_id
                    AND i.work_date = w.work_date AND i.day_index <> w.day_index)
)
SELECT i.* FROM init i
WHERE NOT EXISTS (SELECT 1 FROM today t WHERE t.sprint_id = i.sprint_id AND t.day_index = i.day_index)
UNION ALL SELECT * FROM today"""

EDIT_ACTUALS_SQL = "WITH " + WORKING_DAYS_CTE + r""",
pts AS (SELECT DISTINCT sprint_id, day_index, work_date, hours FROM burndown_points),
e AS (
  SELECT edit_id, sprint_id, day_index, entered,
         regexp_replace(regexp_replace(entered, '^[\t\n\x0B\f\r\p{Z}\x{FEFF}]+', ''),
                        '[\t\n\x0B\f\r\p{Z}\x{FEFF}]+$', '') AS t
  FROM actual_edits
),
v AS (
  SELECT *, CASE WHEN t = '' THEN 0.0
                 WHEN regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 THEN TRY_CAST(t AS DOUBLE) END AS val
  FROM e
),
j AS (
  SELECT v.*, w.work_date AS cal_date,
         CASE WHEN v.entered = '' THEN NULL
              WHEN v.val IS NULL THEN 'unreadable'
              WHEN v.val < 0 THEN 'negative'
              WHEN v.val > 2147483647 THEN 'too_large'
              WHEN v.val <> floor(v.val) THEN 'not_whole' END AS problem
  FROM v LEFT JOIN working_days w ON w.sprint_id = v.sprint_id AND w.day_index = v.day_index
),
ok AS (
  SELECT * FROM j
  WHERE problem IS NULL AND cal_date IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM pts p WHERE p.sprint_id = j.sprint_id
                    AND p.work_date = j.cal_date AND p.day_index <> j.day_index)
),
last AS (
  SELECT sprint_id, day_index, cal_date AS work_date,
         CASE WHEN entered = '' THEN NULL ELSE CAST(val AS INTEGER) END AS hours
  FROM (SELECT *, row_number() OVER (PARTITION BY sprint_id, day_index ORDER BY edit_id DESC) AS rn
        FROM ok) x WHERE rn = 1
)
SELECT p.* FROM pts p
WHERE NOT EXISTS (SELECT 1 FROM last l WHERE l.sprint_id = p.sprint_id AND l.day_index = p.day_index)
UNION ALL SELECT * FROM last"""

PURGE_SPRINTS_SQL = f"""
WITH doomed AS (
  SELECT sprint_id FROM sprint_plan
  WHERE start_date < DATE '{PURGE_CUTOFF}' AND end_date < DATE '{PURGE_CUTOFF}'
)
SELECT 'sprint_plan' AS table_name,
       CAST(count(*) FILTER (WHERE sprint_id IN (SELECT sprint_id FROM doomed)) AS BIGINT) AS removed,
       CAST(count(*) FILTER (WHERE sprint_id IS NULL OR sprint_id NOT IN (SELECT sprint_id FROM doomed))
            AS BIGINT) AS kept FROM sprint_plan
UNION ALL
SELECT 'story_rows',
       CAST(count(*) FILTER (WHERE sprint_id IN (SELECT sprint_id FROM doomed)) AS BIGINT),
       CAST(count(*) FILTER (WHERE sprint_id IS NULL OR sprint_id NOT IN (SELECT sprint_id FROM doomed))
            AS BIGINT) FROM story_rows
UNION ALL
SELECT 'subtask_rows',
       CAST(count(*) FILTER (WHERE sprint_id IN (SELECT sprint_id FROM doomed)) AS BIGINT),
       CAST(count(*) FILTER (WHERE sprint_id IS NULL OR sprint_id NOT IN (SELECT sprint_id FROM doomed))
            AS BIGINT) FROM subtask_rows
UNION ALL
SELECT 'burndown_points',
       CAST(count(*) FILTER (WHERE sprint_id IN (SELECT sprint_id FROM doomed)) AS BIGINT),
       CAST(count(*) FILTER (WHERE sprint_id IS NULL OR sprint_id NOT IN (SELECT sprint_id FROM doomed))
            AS BIGINT) FROM burndown_points"""


def _nn(table: str, first: str, column: str) -> str:
    return (f"SELECT '{table}' AS table_name, 'not_null' AS rule, '{column}' AS columns, "
            f"CAST({first} AS VARCHAR) AS key, count(*) AS n FROM {table} "
            f"WHERE {column} IS NULL GROUP BY {first}")


def _nonneg(table: str, first: str, column: str) -> str:
    return (f"SELECT '{table}', 'non_negative', '{column}', CAST({first} AS VARCHAR), count(*) "
            f"FROM {table} WHERE {column} < 0 GROUP BY {first}")


def _uniq(table: str, columns: list[str], among: str | None = None) -> str:
    key = " || '|' || ".join(f"CAST({c} AS VARCHAR)" for c in columns)
    present = " AND ".join(f"{c} IS NOT NULL" for c in columns)
    having = f"count(DISTINCT {among}) > 1" if among else "count(*) > 1"
    return (f"SELECT '{table}', 'unique', '{','.join(columns)}', {key}, count(*) FROM {table} "
            f"WHERE {present} GROUP BY {', '.join(columns)} HAVING {having}")


def _fk(table: str) -> str:
    return (f"SELECT '{table}', 'foreign_key', 'sprint_id', sprint_id, count(*) FROM {table} "
            f"WHERE sprint_id IS NOT NULL AND sprint_id NOT IN "
            f"(SELECT sprint_id FROM sprint_plan WHERE sprint_id IS NOT NULL) GROUP BY sprint_id")


VALIDATE_STORE_SQL = "SELECT table_name, rule, columns, key, CAST(n AS BIGINT) AS n FROM (\n" + "\nUNION ALL ".join([
    _nn("sprint_plan", "sprint_id", "name"), _nn("sprint_plan", "sprint_id", "start_date"),
    _nn("sprint_plan", "sprint_id", "end_date"),
    _nn("story_rows", "story_id", "sprint_id"), _nn("story_rows", "story_id", "task_id"),
    _nn("story_rows", "story_id", "project"), _nn("story_rows", "story_id", "name"),
    _nn("subtask_rows", "subtask_id", "sprint_id"), _nn("subtask_rows", "subtask_id", "story_task_id"),
    _nn("subtask_rows", "subtask_id", "name"), _nn("subtask_rows", "subtask_id", "owner"),
    _nn("subtask_rows", "subtask_id", "hours"),
    _nn("burndown_points", "sprint_id", "sprint_id"), _nn("burndown_points", "sprint_id", "day_index"),
    _nn("burndown_points", "sprint_id", "work_date"),
    _nn("owner_hours", "owner", "owner"), _nn("owner_hours", "owner", "hours_per_day"),
    _nonneg("subtask_rows", "subtask_id", "hours"), _nonneg("owner_hours", "owner", "hours_per_day"),
    _uniq("sprint_plan", ["sprint_id"]), _uniq("story_rows", ["story_id"]),
    _uniq("story_rows", ["task_id"]), _uniq("subtask_rows", ["subtask_id"]),
    _uniq("subtask_rows", ["story_task_id", "name"], "subtask_id"),
    _uniq("burndown_points", ["sprint_id", "day_index"]),
    _uniq("burndown_points", ["sprint_id", "work_date"]),
    _uniq("owner_hours", ["owner"]), _uniq("holiday_calendar", ["holiday_date"]),
    _fk("story_rows"), _fk("subtask_rows"), _fk("burndown_points"),
]) + "\n) v"

REPAIR_ACTUALS_SQL = "WITH " + WORKING_DAYS_CTE + """
SELECT sprint_id, day_index, work_date, hours FROM (
  SELECT w.sprint_id, w.day_index, w.work_date, p.hours,
         row_number() OVER (PARTITION BY w.sprint_id, w.work_date
                            ORDER BY CASE WHEN p.hours IS NULL THEN 1 ELSE 0 END, p.day_index) AS rn
  FROM burndown_points p JOIN working_days w ON w.sprint_id = p.sprint_id AND w.work_date = p.work_date
) x WHERE rn = 1"""

# Accents and case as DuckDB knows them, white space of ASCII only: enough for the names of the test tables.
UNIFY_SPELLINGS_SQL = """
WITH used AS (
  SELECT 'owner' AS kind, spelling, CAST(sum(n) AS BIGINT) AS uses FROM (
    SELECT owner AS spelling, count(DISTINCT subtask_id) AS n FROM subtask_rows GROUP BY owner
    UNION ALL SELECT owner, 0 FROM owner_hours) o
  WHERE spelling IS NOT NULL GROUP BY spelling
  UNION ALL SELECT 'project', project, count(*) FROM story_rows WHERE project IS NOT NULL GROUP BY project
),
named AS (SELECT *, trim(regexp_replace(strip_accents(lower(spelling)), '\\s+', ' ', 'g')) AS name FROM used)
SELECT kind, spelling, first_value(spelling) OVER (PARTITION BY kind, name ORDER BY uses DESC, spelling) AS kept, uses
FROM named"""
