"""Tables that jobs write: plain Parquet folders, and a list of the loads that are in them.

A load job writes whole new tables into a folder of its own, `<root>/<run>/<table>`, and then adds
the loads they hold to the table `<root>/applied_loads`. Readers go by that list, so they see either all
tables of a run or none, and what a stopped job left behind is never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOAD_DDL = "load_id long, kind string, sprint_id string, file_name string, uploaded_at timestamp, as_of date"
LOAD_COLUMNS = [x.split()[0] for x in LOAD_DDL.split(", ")]


# Rows a file may have. Tables of few distinct values take a byte or so a row, and a task that reads a
# large file of them would have to sort more rows than fit its memory.
ROWS_PER_FILE = 25_000


def writer_to(spark: SparkSession, folder: str) -> Callable[[str, DataFrame], DataFrame]:
    """A function that writes a table into `folder` and gives the written copy.

    Later tables derived from the copy start at files in shared storage instead of computing it again.
    """

    def write(name: str, table: DataFrame) -> DataFrame:
        table.write.option("maxRecordsPerFile", ROWS_PER_FILE).parquet(f"{folder}/{name}")
        return spark.read.schema(table.schema).parquet(f"{folder}/{name}")

    return write


def write_tables(spark: SparkSession, folder: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write `tables` into `folder` and return the written copies."""
    write = writer_to(spark, folder)
    return {name: write(name, table) for name, table in tables.items()}


def applied_loads(spark: SparkSession, root: str) -> DataFrame:
    """The loads in the tables of every run: run and LOAD_COLUMNS."""
    schema = f"run string, {LOAD_DDL}"
    try:
        return spark.read.schema(schema).parquet(f"{root}/applied_loads")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def latest_run(spark: SparkSession, root: str) -> str | None:
    """The run whose tables count."""
    return applied_loads(spark, root).agg(F.max("run")).first()[0]


def latest_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of the latest run."""
    run = latest_run(spark, root)
    if run is None:
        raise LookupError(f"no loads were applied in {root}")
    return spark.read.parquet(f"{root}/{run}/{name}")


@dataclass(frozen=True)
class NextRun:
    """Loads to apply next (their ids lie `between`) on the tables of run `start`; None: the base tables."""

    name: str
    start: str | None
    loads: DataFrame
    between: tuple[int, int]
    all_loads: DataFrame

    def publish(self, root: str) -> None:
        """List the loads of this run, once all of its tables are written."""
        listed = self.all_loads.select(F.lit(self.name).alias("run"), *LOAD_COLUMNS)
        listed.coalesce(1).write.mode("append").parquet(f"{root}/applied_loads")


def next_run(spark: SparkSession, root: str, manifest: DataFrame) -> NextRun | None:
    """What to apply for the loads of `manifest` that the tables in `root` lack; None if they lack none.

    Loads apply in the order of load_id. Where one comes late, those after it are applied again, on
    the tables of the last run that held exactly the loads before it.
    """
    listed = applied_loads(spark, root)
    latest = latest_run(spark, root)
    known = listed.where(F.col("run") == latest).select(*LOAD_COLUMNS)
    fresh = manifest.select(*LOAD_COLUMNS).join(known.select("load_id"), "load_id", "left_anti").select(*LOAD_COLUMNS)
    since = fresh.agg(F.min("load_id")).first()[0]
    if since is None:
        return None
    before = known.where(F.col("load_id") < since).count()
    held = listed.groupBy("run").agg(F.max("load_id").alias("last"), F.count("*").alias("loads"))
    start = held.where((F.col("last") < since) & (F.col("loads") == before)).agg(F.max("run")).first()[0]
    everything = known.unionByName(fresh)
    loads = everything if start is None else everything.where(F.col("load_id") >= since)
    name = f"{int(latest.split('-')[0]) + 1 if latest else 1:09d}-{uuid.uuid4().hex}"
    write = writer_to(spark, f"{root}/{name}")
    loads = write("new_loads", loads)
    first, last = loads.agg(F.min("load_id"), F.max("load_id")).first()
    return NextRun(name, start, loads, (first, last), everything)
