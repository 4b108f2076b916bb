"""DataFrame helpers: bounded broadcasts and row numbering in a total order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sprintlens.session import ensure_checkpoint_dir

# Largest row count a lookup side may have to be broadcast by hand.
BROADCAST_ROW_LIMIT = 100_000
# Rows that a task gets where `dealt` is used.
ROWS_PER_TASK = 500_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark `df` for broadcast only after checking it has at most `max_rows` rows.

    The check reads at most max_rows + 1 rows. A larger side is returned unmarked and joins by
    shuffle, with adaptive execution still free to broadcast it from runtime statistics.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def spread(df: DataFrame) -> DataFrame:
    """Deal a scan with fewer splits than the cluster has cores round-robin over all cores.

    Used before CPU-heavy parsing that is written out directly. Large inputs already have far
    more splits than cores and are returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def tasks_for(df: DataFrame) -> int:
    """How many tasks the rows of `df` need for ROWS_PER_TASK rows or so in each."""
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(least, df.count() // ROWS_PER_TASK + 1)


def dealt(df: DataFrame, *keys: str) -> DataFrame:
    """Deal `df` by `keys` into tasks of ROWS_PER_TASK rows or so, however many rows there are.

    Adaptive execution goes by compressed bytes, of which rows that resemble each other take few: a task
    could then have to sort more rows than fit its memory.
    """
    return df.repartition(tasks_for(df), *keys)


def evaluated(df: DataFrame) -> DataFrame:
    """`df`, with every column computed once a row.

    Spark otherwise copies costly expressions into each filter and column that uses them later.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def number_rows(
    df: DataFrame, order: Sequence[Column], name: str = "position", kind: str = "int"
) -> DataFrame:
    """Add `name` = 1, 2, ... following `order`, without moving all rows into one task.

    `kind` is the type of the numbers; more than two thousand million rows need "long".

    Rows are range-partitioned and sorted by `order`; the checkpoint pins each row's partition
    and place. The offset of a partition is the sum of the row counts of the partitions before
    it, a table with one row per partition.
    """
    ensure_checkpoint_dir(df.sparkSession)
    tagged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = tagged.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_row").alias("_first")
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", "_first", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")
    )
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_row") - F.col("_first") + 1).cast(kind))
        .drop("_part", "_row", "_first", "_offset")
    )


def number_within(
    df: DataFrame, partition: Sequence[str], order: Sequence[Column], name: str = "position"
) -> DataFrame:
    """Add `name` = 1, 2, ... within each `partition` group following `order`."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int"))
