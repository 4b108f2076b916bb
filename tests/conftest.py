"""Shared fixtures: one local Spark session, the data folder and small hand-built tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import sys

import duckdb
import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)

from sprintlens.session import build_session

# Table names the SQL statements refer to.
TABLE_NAMES = [
    "sprint_plan", "holiday_calendar", "story_rows", "subtask_rows", "burndown_points",
    "owner_hours", "upload_batches", "story_export", "subtask_export", "flag_changes",
    "actual_edits", "sprint_requests",
]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    shared = tmp_path_factory.mktemp("shared")
    session = build_session(
        app_name="sprintlens-tests",
        master="local[4]",
        shuffle_partitions=8,
        extra={"spark.checkpoint.dir": str(shared), "spark.ui.showConsoleProgress": "false"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd; from TEST_DATA_DIR, with no default."""
    return os.environ["TEST_DATA_DIR"].rstrip("/")


def write_tables(spark, folder, tables: dict[str, tuple[list, str]]) -> str:
    """Write {name: (rows, ddl)} as Parquet tables `<folder>/<name>.parquet`; return folder."""
    for name, (rows, ddl) in tables.items():
        spark.createDataFrame(rows, ddl).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


def _plain(v):
    if isinstance(v, decimal.Decimal):
        return round(float(v), 4)
    if isinstance(v, float):
        return round(v, 4)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def normalized(rows) -> list[tuple]:
    """Rows as sorted tuples of plain values, for order-independent comparison."""
    out = [tuple(_plain(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run `sql` in DuckDB over the Parquet tables of `folder`; return (columns, rows)."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLE_NAMES:
        path = f"{folder}/{name}.parquet"
        if os.path.exists(path):
            source = f"{path}/*.parquet" if os.path.isdir(path) else path
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source}')")
    cur = con.execute(sql)
    return [c[0] for c in cur.description], cur.fetchall()


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]
