"""Connected components, and groups of any size compared in blocks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sprintlens.session import new_run_folder

# Rows of a group that one task holds; larger groups meet in pairs of blocks.
BLOCK = 2048


def connected_components(links: DataFrame) -> DataFrame:
    """node and component, the smallest node it reaches, for every node in `links` (a, b: long).

    Every round, each node passes its smallest neighbour on to its larger ones, then to its smaller
    ones, until only stars are left. Rounds are written to the shared folder.
    """
    spark = links.sparkSession
    folder = new_run_folder(spark, "components")
    high, low = F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    stars, before = links.where("a != b").select(high, low).distinct(), None
    for step in range(100):
        stars.write.parquet(f"{folder}/{step}")
        stars = spark.read.parquet(f"{folder}/{step}")
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return stars.select("node", F.col("root").alias("component")).union(
                stars.select(F.col("root").alias("node"), F.col("root").alias("component")).distinct()
            )
        before = state
        both = stars.union(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        larger = both.where("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        larger = larger.distinct()
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node").where("root != least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        stars = smaller.union(least.select("node", F.col("least").alias("root"))).distinct()
    raise RuntimeError("components did not settle")


def meeting_places(rows: DataFrame, group: str, key: str, weight: Column | None = None, block: int = BLOCK) -> DataFrame:
    """Deal `rows` to tasks so that any two rows of a group meet in exactly one of them.

    Adds `task` and `side`. Small groups share a task (side 0). A group of more than `block` rows
    is dealt into blocks by `key`; its rows are repeated once for each block, and in a task of two
    blocks sides 1 and 2 meet. With `weight`, large rows count as so many.
    """
    weight = F.lit(1) if weight is None else F.ceil(weight)
    sizes = rows.groupBy(group).agg(F.sum(weight).alias("_size"))
    total = rows.agg(F.sum(weight)).first()[0] or 0
    sized = rows.join(sizes, group).withColumn("_blocks", F.ceil(F.col("_size") / block))
    own = F.pmod(F.xxhash64(key), "_blocks")
    shared = F.array(F.struct(F.pmod(F.xxhash64(group), F.lit(1 + total // block)).alias("task"), F.lit(0).alias("side")))
    pairs = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1),
        lambda other: F.struct(
            F.xxhash64(F.col(group), F.least(own, other), F.greatest(own, other)).alias("task"),
            F.when(own == other, 0).when(own < other, 1).otherwise(2).alias("side"),
        ),
    )
    dealt = sized.withColumn("_at", F.explode(F.when(F.col("_blocks") == 1, shared).otherwise(pairs)))
    # A fixed number of partitions, as adaptive execution would merge small ones that take long.
    partitions = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // (8 * block))
    return dealt.select(*rows.columns, "_at.task", "_at.side").repartition(partitions, "task")


def runs(values: np.ndarray) -> list[slice]:
    """Slices of equal neighbours."""
    cuts = np.flatnonzero(values[1:] != values[:-1]) + 1 if len(values) else []
    ends = [0, *map(int, cuts), len(values)]
    return [slice(a, b) for a, b in zip(ends, ends[1:]) if b > a]


def local_roots(n: int, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """For n items linked in pairs, the first item that each of them reaches."""
    roots = np.arange(n)
    while len(first):
        least = np.minimum(roots[first], roots[second])
        new = roots.copy()
        np.minimum.at(new, first, least)
        np.minimum.at(new, second, least)
        new = new[new]
        if (new == roots).all():
            break
        roots = new
    return roots
