"""sprintlens: sprint and work-tracking analytics on Spark.

The library turns daily task-tracker exports into a keyed store of sprints, stories and
subtasks, and computes working-day calendars, completion KPIs, ideal and recorded burndown
curves, per-person and per-project progress and remaining capacity for every sprint at once.
Every operator is a function from DataFrames to DataFrames built from Spark's own relational
operators, so Catalyst plans and distributes the work.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
