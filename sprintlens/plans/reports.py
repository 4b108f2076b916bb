"""Progress, burndown and task-list reports over the store, for every sprint at once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from sprintlens.operators import actuals, calendar, metrics, search
from sprintlens.sources.tables import Tables

# Date the capacity and late-work reports are computed for.
REPORT_DATE = dt.date(2025, 11, 19)


def working_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every sprint's working days (weekdays that are not holidays), numbered from 0."""
    t = Tables(spark, base_dir)
    return calendar.working_days(t.sprints(), t.holidays())


def sprint_day(spark: SparkSession, base_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """The working-day number of `as_of` in each sprint where it is a working day."""
    return calendar.sprint_day(working_days(spark, base_dir), as_of)


def remaining_days(spark: SparkSession, base_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Working days left from `as_of` to each sprint's end, both inclusive."""
    t = Tables(spark, base_dir)
    return calendar.remaining_days(t.sprints(), t.holidays(), as_of)


def subtask_detail(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visible subtasks with story name, project and done flag."""
    t = Tables(spark, base_dir)
    return metrics.subtask_detail(t.subtasks(), t.stories())


def sprint_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total, done and pending hours and percentage done per sprint."""
    t = Tables(spark, base_dir)
    return metrics.sprint_kpis(t.sprints(), t.subtasks()).select(
        "sprint_id", "total_hours", "done_hours", "pending_hours", "pct_done"
    )


def ideal_burndown(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ideal burndown line of every sprint with working days."""
    t = Tables(spark, base_dir)
    return metrics.ideal_burndown(
        metrics.sprint_kpis(t.sprints(), t.subtasks()),
        calendar.working_days(t.sprints(), t.holidays()),
    )


def burndown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ideal and recorded hours per sprint and working day, with chart labels."""
    t = Tables(spark, base_dir)
    return metrics.burndown(ideal_burndown(spark, base_dir), t.burndown())


def burndown_variance(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each sprint's recorded hours are above (behind) or below its ideal line."""
    return metrics.burndown_variance(burndown(spark, base_dir))


def burndown_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sprint bounds and the ideal hours of day 0."""
    t = Tables(spark, base_dir)
    return metrics.burndown_summary(t.sprints(), ideal_burndown(spark, base_dir))


def done_hours_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Done hours per sprint and completion (else creation) day."""
    t = Tables(spark, base_dir)
    return metrics.done_hours_by_day(t.sprints(), t.subtasks())


def owner_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hour totals per person in every sprint."""
    t = Tables(spark, base_dir)
    return metrics.owner_progress(t.sprints(), t.subtasks())


def project_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hour totals and percentage per project of each sprint's own stories."""
    t = Tables(spark, base_dir)
    return metrics.project_progress(t.sprints(), t.stories(), t.subtasks())


def owner_capacity_gap(
    spark: SparkSession, base_dir: str, as_of: dt.date = REPORT_DATE
) -> DataFrame:
    """Pending hours per person against seven hours per remaining working day."""
    t = Tables(spark, base_dir)
    return metrics.owner_capacity_gap(
        metrics.owner_progress(t.sprints(), t.subtasks()),
        calendar.remaining_days(t.sprints(), t.holidays(), as_of),
    )


def owner_capacity_gap_custom(
    spark: SparkSession, base_dir: str, as_of: dt.date = REPORT_DATE
) -> DataFrame:
    """As owner_capacity_gap with hours per day from the capacity table (default seven)."""
    t = Tables(spark, base_dir)
    return metrics.owner_capacity_gap(
        metrics.owner_progress(t.sprints(), t.subtasks()),
        calendar.remaining_days(t.sprints(), t.holidays(), as_of),
        owner_hours=t.owner_hours(),
    )


def owner_status(spark: SparkSession, base_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Whether each person's pending work fits the capacity left, and the overrun."""
    return metrics.owner_status(owner_capacity_gap(spark, base_dir, as_of))


def late_owners(spark: SparkSession, base_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Overloaded people in the sprints running on `as_of`, worst first."""
    t = Tables(spark, base_dir)
    return metrics.late_owners(owner_status(spark, base_dir, as_of), t.sprints(), as_of)


def list_sprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """All sprints, most recently created first."""
    return search.list_sprints(Tables(spark, base_dir).sprints())


def list_owners(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct people with visible subtasks per sprint, sorted."""
    t = Tables(spark, base_dir)
    return search.list_owners(subtask_detail(spark, base_dir), t.sprints())


def search_subtasks(spark: SparkSession, base_dir: str, text: str = " API ") -> DataFrame:
    """Free-text search over all visible subtasks."""
    return search.search_subtasks(subtask_detail(spark, base_dir), text=text)


def search_subtasks_filtered(
    spark: SparkSession, base_dir: str, owner: str = "—", state: str = "pending"
) -> DataFrame:
    """Pending visible subtasks of one exact owner across all sprints."""
    return search.search_subtasks(subtask_detail(spark, base_dir), owner=owner, state=state)


def search_subtasks_limited(
    spark: SparkSession, base_dir: str, text: str = "100%_", limit: int = 25
) -> DataFrame:
    """Text search keeping the first `limit` matches of each sprint by subtask id."""
    return search.search_subtasks(
        subtask_detail(spark, base_dir), text=text, limit_per_sprint=limit
    )


def subtasks_outside_projects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visible subtasks that count for their sprint but in none of its projects."""
    t = Tables(spark, base_dir)
    return metrics.subtasks_outside_projects(t.sprints(), t.stories(), t.subtasks())


def stale_actuals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recorded burndown points that no longer match the working-day calendar."""
    t = Tables(spark, base_dir)
    return actuals.stale_actuals(t.burndown(), working_days(spark, base_dir))


def owner_load_across_sprints(
    spark: SparkSession, base_dir: str, as_of: dt.date = REPORT_DATE
) -> DataFrame:
    """Whether each person's pending work in all running sprints fits the one day they share."""
    t = Tables(spark, base_dir)
    return metrics.owner_load_across_sprints(
        t.sprints(), t.subtasks(), calendar.remaining_days(t.sprints(), t.holidays(), as_of),
        t.owner_hours(), as_of,
    )


# ---------------------------------------------------------------------------------------------
# The same results in SQL (DuckDB dialect), used by the tests.

WORKING_DAYS_CTE = """
working_days AS (
  SELECT sprint_id, work_date,
         CAST(row_number() OVER (PARTITION BY sprint_id ORDER BY work_date) - 1 AS INTEGER) AS day_index
  FROM (
    SELECT s.sprint_id, CAST(g.d AS DATE) AS work_date
    FROM sprint_plan s,
         unnest(generate_series(CAST(s.start_date AS TIMESTAMP), CAST(s.end_date AS TIMESTAMP),
                                INTERVAL 1 DAY)) AS g(d)
    WHERE s.start_date <= s.end_date AND isodow(g.d) < 6
      AND CAST(g.d AS DATE) NOT IN (SELECT holiday_date FROM holiday_calendar
                                    WHERE holiday_date IS NOT NULL)
  ) days
)"""

VISIBLE_CTE = """
visible AS (
  SELECT *, (done_manual OR contains(lower(status), 'completado') OR completed_at IS NOT NULL) AS done
  FROM (SELECT DISTINCT * FROM subtask_rows WHERE hidden = false) v
)"""

KPIS_CTE = VISIBLE_CTE + """,
kpi_sums AS (
  SELECT sprint_id, sum(hours) AS t, sum(CASE WHEN coalesce(done, false) THEN hours ELSE 0 END) AS d
  FROM visible GROUP BY sprint_id
),
kpis AS (
  SELECT s.sprint_id, CAST(coalesce(t, 0) AS BIGINT) AS total_hours,
         CAST(coalesce(d, 0) AS BIGINT) AS done_hours,
         CAST(coalesce(t, 0) - coalesce(d, 0) AS BIGINT) AS pending_hours,
         CAST(CASE WHEN coalesce(t, 0) = 0 THEN 0
                   ELSE ((20000 * d + t) // (2 * t)) / 100.0 END AS DECIMAL(5,2)) AS pct_done
  FROM sprint_plan s LEFT JOIN kpi_sums USING (sprint_id)
)"""

IDEAL_CTE = KPIS_CTE + "," + WORKING_DAYS_CTE + """,
ideal AS (
  SELECT w.sprint_id, w.day_index, w.work_date,
         CAST(greatest(0, (2 * k.total_hours * (n.n - w.day_index) + n.n) // (2 * n.n)) AS INTEGER)
           AS ideal_hours
  FROM working_days w
  JOIN (SELECT sprint_id, count(*) AS n FROM working_days GROUP BY sprint_id) n USING (sprint_id)
  JOIN kpis k USING (sprint_id)
)"""

REMAINING_CTE = """
remaining AS (
  SELECT s.sprint_id,
         CAST((SELECT count(*) FROM unnest(generate_series(TIMESTAMP '{as_of}', CAST(s.end_date AS TIMESTAMP),
                                      INTERVAL 1 DAY)) AS g(d)
               WHERE isodow(g.d) < 6
                 AND CAST(g.d AS DATE) NOT IN (SELECT holiday_date FROM holiday_calendar
                                               WHERE holiday_date IS NOT NULL)) AS BIGINT) AS days_left
  FROM sprint_plan s
)""".format(as_of=REPORT_DATE.isoformat())

OWNER_PROGRESS_CTE = VISIBLE_CTE + """,
owner_progress AS (
  SELECT s.sprint_id, v.owner, CAST(sum(v.hours) AS BIGINT) AS total_hours,
         CAST(coalesce(sum(CASE WHEN coalesce(v.done, false) THEN v.hours ELSE 0 END), 0) AS BIGINT)
           AS done_hours,
         CAST(sum(v.hours) - coalesce(sum(CASE WHEN coalesce(v.done, false) THEN v.hours ELSE 0 END), 0)
           AS BIGINT) AS pending_hours
  FROM sprint_plan s LEFT JOIN visible v ON v.sprint_id = s.sprint_id
  GROUP BY s.sprint_id, v.owner
)"""

GAP_CTE = OWNER_PROGRESS_CTE + "," + REMAINING_CTE + """,
gap AS (
  SELECT p.sprint_id, p.owner, p.total_hours, p.done_hours, p.pending_hours, r.days_left,
         r.days_left * 7 AS capacity, p.pending_hours - r.days_left * 7 AS gap,
         CAST(row_number() OVER (PARTITION BY p.sprint_id ORDER BY p.owner ASC NULLS LAST) AS INTEGER)
           AS position
  FROM owner_progress p JOIN remaining r USING (sprint_id)
)"""

STATUS_CTE = GAP_CTE + """,
status AS (
  SELECT sprint_id, CASE WHEN coalesce(owner, '') = '' THEN '—' ELSE owner END AS owner,
         coalesce(total_hours, 0) AS total_hours, coalesce(done_hours, 0) AS done_hours,
         coalesce(pending_hours, 0) AS pending_hours, coalesce(capacity, 0) AS capacity,
         coalesce(gap, 0) AS gap, coalesce(gap, 0) <= 0 AS on_time,
         greatest(coalesce(gap, 0), 0) AS hours_over
  FROM gap
)"""

DETAIL_CTE = VISIBLE_CTE + """,
detail AS (
  SELECT v.subtask_id, v.sprint_id, v.story_task_id, v.name, v.owner, v.hours, v.status,
         v.created_at, v.completed_at, v.done_manual, v.hidden,
         h.name AS story_name, h.project, v.done
  FROM visible v LEFT JOIN story_rows h ON h.task_id = v.story_task_id
)"""

WORKING_DAYS_SQL = "WITH " + WORKING_DAYS_CTE + " SELECT sprint_id, work_date, day_index FROM working_days"

SPRINT_DAY_SQL = "WITH " + WORKING_DAYS_CTE + f"""
SELECT sprint_id, day_index, work_date FROM working_days WHERE work_date = DATE '{REPORT_DATE}'"""

REMAINING_DAYS_SQL = "WITH " + REMAINING_CTE + " SELECT sprint_id, days_left FROM remaining"

SUBTASK_DETAIL_SQL = "WITH " + DETAIL_CTE + " SELECT * FROM detail"

SPRINT_KPIS_SQL = "WITH " + KPIS_CTE + " SELECT * FROM kpis"

IDEAL_BURNDOWN_SQL = "WITH " + IDEAL_CTE + " SELECT * FROM ideal"

BURNDOWN_SQL = "WITH " + IDEAL_CTE + """
SELECT i.sprint_id, i.day_index, i.work_date, strftime(i.work_date, '%d/%m/%Y') AS date_label,
       'Día ' || CAST(i.day_index AS VARCHAR) AS day_label, i.ideal_hours,
       p.hours AS actual_hours
FROM ideal i
LEFT JOIN (SELECT DISTINCT sprint_id, day_index, hours FROM burndown_points) p
  ON p.sprint_id = i.sprint_id AND p.day_index = i.day_index"""

BURNDOWN_VARIANCE_SQL = "WITH " + IDEAL_CTE + """,
recorded AS (
  SELECT i.sprint_id, i.day_index, i.work_date, i.ideal_hours, p.hours AS actual_hours,
         p.hours - i.ideal_hours AS variance
  FROM ideal i
  JOIN (SELECT DISTINCT sprint_id, day_index, hours FROM burndown_points) p
    ON p.sprint_id = i.sprint_id AND p.day_index = i.day_index
  WHERE p.hours IS NOT NULL
)
SELECT *, day_index = max(day_index) OVER (PARTITION BY sprint_id) AS latest FROM recorded"""

BURNDOWN_SUMMARY_SQL = "WITH " + IDEAL_CTE + """
SELECT s.sprint_id, s.start_date, s.end_date, CAST(coalesce(i.ideal_hours, 0) AS INTEGER) AS day0_hours
FROM sprint_plan s LEFT JOIN ideal i ON i.sprint_id = s.sprint_id AND i.day_index = 0"""

DONE_HOURS_BY_DAY_SQL = "WITH " + VISIBLE_CTE + """
SELECT s.sprint_id,
       coalesce(CAST(timezone('UTC', v.completed_at) AS DATE), CAST(timezone('UTC', v.created_at) AS DATE))
         AS bucket_date,
       CAST(coalesce(sum(CASE WHEN coalesce(v.done, false) THEN v.hours ELSE 0 END), 0) AS BIGINT)
         AS done_hours
FROM sprint_plan s LEFT JOIN visible v ON v.sprint_id = s.sprint_id
GROUP BY 1, 2"""

OWNER_PROGRESS_SQL = "WITH " + OWNER_PROGRESS_CTE + " SELECT * FROM owner_progress"

PROJECT_PROGRESS_SQL = "WITH " + VISIBLE_CTE + """,
sums AS (
  SELECT s.sprint_id, h.project, sum(v.hours) AS t,
         coalesce(sum(CASE WHEN coalesce(v.done, false) THEN v.hours ELSE 0 END), 0) AS d
  FROM sprint_plan s
  JOIN story_rows h ON h.sprint_id = s.sprint_id
  LEFT JOIN visible v ON v.sprint_id = s.sprint_id AND v.story_task_id = h.task_id
  GROUP BY s.sprint_id, h.project
),
pct AS (
  SELECT sprint_id, project, CAST(t AS BIGINT) AS total_hours, CAST(d AS BIGINT) AS done_hours,
         CAST(t - d AS BIGINT) AS pending_hours,
         CAST(CASE WHEN t = 0 THEN 0 ELSE ((20000 * d + t) // (2 * t)) / 100.0 END AS DECIMAL(5,2))
           AS pct_done
  FROM sums
)
SELECT *, CAST(row_number() OVER (PARTITION BY sprint_id
                                  ORDER BY pct_done DESC NULLS FIRST, project ASC) AS INTEGER) AS position
FROM pct"""

OWNER_CAPACITY_GAP_SQL = "WITH " + GAP_CTE + " SELECT * FROM gap"

OWNER_CAPACITY_GAP_CUSTOM_SQL = "WITH " + OWNER_PROGRESS_CTE + "," + REMAINING_CTE + """
SELECT p.sprint_id, p.owner, p.total_hours, p.done_hours, p.pending_hours, r.days_left,
       CAST(coalesce(c.hours_per_day, 7) AS INTEGER) AS hours_per_day,
       r.days_left * coalesce(c.hours_per_day, 7) AS capacity,
       p.pending_hours - r.days_left * coalesce(c.hours_per_day, 7) AS gap,
       CAST(row_number() OVER (PARTITION BY p.sprint_id ORDER BY p.owner ASC NULLS LAST) AS INTEGER)
         AS position
FROM owner_progress p JOIN remaining r USING (sprint_id)
LEFT JOIN owner_hours c ON c.owner = p.owner"""

OWNER_STATUS_SQL = "WITH " + STATUS_CTE + " SELECT * FROM status"

LATE_OWNERS_SQL = "WITH " + STATUS_CTE + f"""
SELECT st.sprint_id, st.owner, st.pending_hours, st.capacity, st.hours_over,
       CAST(row_number() OVER (ORDER BY st.hours_over DESC, st.sprint_id, st.owner) AS INTEGER) AS position
FROM status st JOIN sprint_plan s USING (sprint_id)
WHERE NOT st.on_time AND s.start_date <= DATE '{REPORT_DATE}' AND DATE '{REPORT_DATE}' <= s.end_date"""

LIST_SPRINTS_SQL = """
SELECT sprint_id, name, start_date, end_date,
       CAST(row_number() OVER (ORDER BY created_at DESC NULLS FIRST, sprint_id) AS INTEGER) AS position
FROM sprint_plan"""

LIST_OWNERS_SQL = "WITH " + DETAIL_CTE + """
SELECT sprint_id, owner,
       CAST(row_number() OVER (PARTITION BY sprint_id ORDER BY owner) AS INTEGER) AS position
FROM (SELECT DISTINCT d.sprint_id, d.owner FROM detail d
      WHERE d.owner IS NOT NULL AND d.owner <> ''
        AND d.sprint_id IN (SELECT sprint_id FROM sprint_plan)) o"""

_SEARCH_COLUMNS = "subtask_id, sprint_id, name, owner, project, story_name, hours, done"


def _text_match(needle: str) -> str:
    return " OR ".join(
        f"contains(lower(coalesce({c}, '')), '{needle}')" for c in search.SEARCH_FIELDS
    )


SEARCH_SUBTASKS_SQL = "WITH " + DETAIL_CTE + f"""
SELECT {_SEARCH_COLUMNS} FROM detail WHERE {_text_match('api')}"""

SEARCH_SUBTASKS_FILTERED_SQL = "WITH " + DETAIL_CTE + f"""
SELECT {_SEARCH_COLUMNS} FROM detail WHERE owner = '—' AND NOT coalesce(done, false)"""

SEARCH_SUBTASKS_LIMITED_SQL = "WITH " + DETAIL_CTE + f"""
SELECT {_SEARCH_COLUMNS} FROM (
  SELECT *, row_number() OVER (PARTITION BY sprint_id ORDER BY subtask_id) AS rn
  FROM detail WHERE {_text_match('100%_')}
) m WHERE rn <= 25"""

SUBTASKS_OUTSIDE_PROJECTS_SQL = "WITH " + VISIBLE_CTE + """
SELECT v.subtask_id, v.sprint_id, v.story_task_id, v.hours,
       CASE WHEN st.story_sprint_id IS NULL THEN 'orphan' ELSE 'other_sprint' END AS reason,
       st.story_sprint_id
FROM visible v
LEFT JOIN (SELECT task_id, min(sprint_id) AS story_sprint_id FROM story_rows GROUP BY task_id) st
  ON st.task_id = v.story_task_id
WHERE v.sprint_id IN (SELECT sprint_id FROM sprint_plan)
  AND NOT EXISTS (SELECT 1 FROM story_rows h
                  WHERE h.task_id = v.story_task_id AND h.sprint_id = v.sprint_id)"""

STALE_ACTUALS_SQL = "WITH " + WORKING_DAYS_CTE + """
SELECT p.sprint_id, p.day_index, p.work_date, w.work_date AS calendar_date, p.hours,
       CASE WHEN w.work_date IS NULL THEN 'no_such_day' ELSE 'date_moved' END AS reason
FROM (SELECT DISTINCT * FROM burndown_points) p
LEFT JOIN working_days w ON w.sprint_id = p.sprint_id AND w.day_index = p.day_index
WHERE w.work_date IS NULL OR w.work_date <> p.work_date"""

OWNER_LOAD_ACROSS_SPRINTS_SQL = "WITH " + VISIBLE_CTE + "," + REMAINING_CTE + f""",
work AS (
  SELECT v.owner, v.sprint_id, s.end_date, r.days_left,
         CASE WHEN coalesce(v.done, false) THEN 0 ELSE v.hours END AS pending
  FROM visible v JOIN sprint_plan s USING (sprint_id) JOIN remaining r USING (sprint_id)
  WHERE DATE '{REPORT_DATE}' BETWEEN s.start_date AND s.end_date
),
people AS (
  SELECT w.owner, CAST(coalesce(any_value(c.hours_per_day), 7) AS INTEGER) AS hours_per_day,
         count(DISTINCT w.sprint_id) AS sprints, CAST(sum(w.pending) AS BIGINT) AS pending_hours
  FROM work w LEFT JOIN (SELECT DISTINCT owner, hours_per_day FROM owner_hours) c USING (owner)
  GROUP BY w.owner
),
overruns AS (
  SELECT p.owner, e.end_date,
         (SELECT sum(w.pending) FROM work w WHERE w.owner = p.owner AND w.end_date <= e.end_date)
           - p.hours_per_day * e.days_left AS hours_over
  FROM people p JOIN (SELECT DISTINCT owner, end_date, days_left FROM work) e USING (owner)
),
worst AS (
  SELECT owner, hours_over, end_date FROM (
    SELECT *, row_number() OVER (PARTITION BY owner ORDER BY hours_over DESC, end_date) AS rn FROM overruns) o
  WHERE rn = 1 AND hours_over > 0
)
SELECT p.owner, p.sprints, p.pending_hours, p.hours_per_day,
       CAST(coalesce(w.hours_over, 0) AS BIGINT) AS hours_over, w.end_date AS due_date
FROM people p LEFT JOIN worst w USING (owner)"""
