"""Table layouts of the store and of the raw exports.

Store tables (all keys compare exactly, with no trimming or case folding):

* sprints: sprint_id, name, start_date, end_date (inclusive), created_at, created_by
* stories: story_id, sprint_id, task_id (unique across sprints), project, name, updated_at
* subtasks: subtask_id, sprint_id, story_task_id, name, owner, hours, status, created_at,
  completed_at, done_manual, hidden; natural key (story_task_id, name)
* holidays: holiday_date, description
* burndown points: sprint_id, day_index, work_date, hours; keys (sprint_id, day_index) and
  (sprint_id, work_date)
* owner hours: owner, hours_per_day
"""

from __future__ import annotations

from dataclasses import dataclass

# File names of the tables inside a data folder.
SPRINTS = "sprint_plan"
HOLIDAYS = "holiday_calendar"
STORIES = "story_rows"
SUBTASKS = "subtask_rows"
BURNDOWN = "burndown_points"
OWNER_HOURS = "owner_hours"
LOADS = "upload_batches"
STORY_EXPORT = "story_export"
SUBTASK_EXPORT = "subtask_export"
FLAG_CHANGES = "flag_changes"
ACTUAL_EDITS = "actual_edits"
SPRINT_REQUESTS = "sprint_requests"
EXPORT_FILES = "export_files"

# Declared layout of every table, so reads need no schema inference and types are pinned.
TABLE_DDL = {
    SPRINTS: "sprint_id string, name string, start_date date, end_date date, "
             "created_at timestamp, created_by string",
    HOLIDAYS: "holiday_date date, description string",
    STORIES: "story_id string, sprint_id string, task_id string, project string, name string, "
             "updated_at timestamp",
    SUBTASKS: "subtask_id string, sprint_id string, story_task_id string, name string, "
              "owner string, hours int, status string, created_at timestamp, "
              "completed_at timestamp, done_manual boolean, hidden boolean",
    BURNDOWN: "sprint_id string, day_index int, work_date date, hours int",
    OWNER_HOURS: "owner string, hours_per_day int",
    LOADS: "load_id bigint, kind string, sprint_id string, file_name string, "
           "uploaded_at timestamp, as_of date",
    FLAG_CHANGES: "change_id bigint, subtask_id string, flag string, value boolean, "
                  "changed_at timestamp",
    ACTUAL_EDITS: "edit_id bigint, sprint_id string, day_index int, entered string, "
                  "edited_at timestamp",
    SPRINT_REQUESTS: "request_id bigint, name string, start_date date, end_date date, "
                     "requested_at timestamp, requested_by string",
    EXPORT_FILES: "file_id bigint, kind string, sprint_id string, file_name string, "
                  "uploaded_at timestamp, content string",
}

SPRINT_COLUMNS = ["sprint_id", "name", "start_date", "end_date", "created_at", "created_by"]
STORY_COLUMNS = ["story_id", "sprint_id", "task_id", "project", "name", "updated_at"]
SUBTASK_COLUMNS = [
    "subtask_id", "sprint_id", "story_task_id", "name", "owner", "hours", "status",
    "created_at", "completed_at", "done_manual", "hidden",
]
BURNDOWN_COLUMNS = ["sprint_id", "day_index", "work_date", "hours"]
HOLIDAY_COLUMNS = ["holiday_date", "description"]

# Values of upload_batches.kind.
STORY_KIND = "historias"
SUBTASK_KIND = "subtareas"

# Owner recorded when an export row names nobody (U+2014 EM DASH).
NO_OWNER = "—"

# Status text that marks a subtask done, matched as a case-insensitive substring.
DONE_STATUS_MARKER = "completado"

# Hours of work per person per day when the capacity table has no entry.
DEFAULT_HOURS_PER_DAY = 7


@dataclass(frozen=True)
class ExportField:
    """A store field filled from the first non-empty of several export headers."""

    field: str
    required: bool
    aliases: tuple[tuple[str, str], ...]  # (column in the raw table, header text in the file)

    @property
    def columns(self) -> list[str]:
        return [column for column, _ in self.aliases]


# Header aliases of the story export, in the order they are tried.
STORY_FIELDS = (
    ExportField("task_id", True, (
        ("id_de_tarea", "ID de Tarea"),
        ("id_de_tarea_minus", "Id de Tarea"),
        ("id_tarea_mayus", "ID_TAREA"),
    )),
    ExportField("project", True, (
        ("nombre_lista", "Nombre de la lista de tareas"),
        ("proyecto", "Proyecto"),
    )),
    ExportField("name", True, (
        ("nombre_de_tarea", "Nombre de Tarea"),
        ("historia", "Historia"),
        ("nombre", "Nombre"),
    )),
)

# Header aliases of the subtask export, in the order they are tried.
SUBTASK_FIELDS = (
    ExportField("story_task_id", True, (
        ("id_de_tarea_principal", "ID de Tarea principal"),
        ("id_tarea_principal", "ID tarea principal"),
        ("id_tarea_principal_mayus", "ID_TAREA_PRINCIPAL"),
    )),
    ExportField("name", True, (
        ("nombre_de_tarea", "Nombre de Tarea"),
        ("subtarea", "Subtarea"),
        ("nombre", "Nombre"),
    )),
    ExportField("owner", False, (
        ("propietario", "Propietario"),
        ("owner", "Owner"),
    )),
    ExportField("hours", False, (
        ("duracion_acento", "Duración"),
        ("duracion", "Duracion"),
        ("duracion_mayus", "DURACION"),
    )),
    ExportField("status", False, (
        ("estado_personalizado", "Estado personalizado"),
        ("estado", "Estado"),
    )),
    ExportField("created_at", False, (("hora_de_creacion", "Hora de creación"),)),
    ExportField("completed_at", False, (("fecha_de_terminacion", "Fecha de terminación"),)),
)


def export_ddl(kind: str) -> str:
    return "load_id bigint, row_no int, " + ", ".join(f"{c} string" for c in export_columns(kind))


def export_fields(kind: str) -> tuple[ExportField, ...]:
    return STORY_FIELDS if kind == STORY_KIND else SUBTASK_FIELDS


def export_columns(kind: str) -> list[str]:
    return [column for f in export_fields(kind) for column in f.columns]
