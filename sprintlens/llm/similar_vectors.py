"""Near copies among labelled vectors, found by sorted projection passes.

In every pass, vectors are sorted by label and by a string of random sign projections, so that close
vectors tend to stand close; each is compared with a bounded number of those after it. Pairs found
in any pass are joined. The more vectors share a label, and the more alike they are, the more passes
are made.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sprintlens.functions.frames import number_rows
from sprintlens.llm.groups import connected_components, local_roots, meeting_places, runs
from sprintlens.llm.metric_tree import usable
from sprintlens.session import new_run_folder

THRESHOLD = 0.93
# Followers each vector is compared with in a pass, and vectors sorted into one task.
NEIGHBOURS, ROWS = 128, 2048
# Chance that no pass finds a pair that is just similar enough.
MISSED = 1e-4
PROJECTIONS = 62
# Vectors of a label that show how crowded it is.
SAMPLE = 512


def passes_needed(sample: np.ndarray, most: int) -> int:
    """Passes for a label of `most` vectors, of which `sample` holds some as rows of length 1.

    A pair is surely found when its strings agree until fewer than NEIGHBOURS others do so. How soon
    that is depends on the angles between the others. Those that are close enough to link do not
    count: a pair among them is also joined over them.
    """
    cosines = np.clip(sample @ sample.T, -1, 1)
    agree = np.where(cosines < THRESHOLD, 1 - np.arccos(cosines) / np.pi, 0)
    bits, crowd = np.zeros(len(sample)), (agree > 0).astype(float)
    for _ in range(PROJECTIONS):
        bits += 2 * most * crowd.mean(1) > NEIGHBOURS
        crowd *= agree
    missed = 1 - (1 - np.arccos(THRESHOLD) / np.pi) ** bits
    passes = 1
    while (missed**passes).mean() > MISSED:
        passes += 1
    return passes


def passes_by_label(vectors: DataFrame) -> DataFrame:
    """label, n (vector length) and passes, for all labels of `vectors` (h, label, embedding) that need more than one."""
    kind = [F.col("label"), F.size("embedding").alias("n")]
    large = vectors.groupBy(*kind).agg(F.count("*").alias("most")).where(F.col("most") * 2 > NEIGHBOURS)
    place = F.row_number().over(Window.partitionBy("label", "n").orderBy("h"))
    sample = vectors.select(*kind, "h", "embedding").withColumn("place", place).where(F.col("place") <= SAMPLE)

    def count(own: pd.DataFrame) -> pd.DataFrame:
        passes = passes_needed(unit_rows(own["embedding"]), int(own["most"].iloc[0]))
        return pd.DataFrame({"label": own["label"].iloc[:1], "n": own["n"].iloc[:1], "passes": passes})

    return sample.join(large, ["label", "n"]).groupBy("label", "n").applyInPandas(count, "label long, n int, passes long")


def unit_rows(vectors: pd.Series) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt((rows**2).sum(1, keepdims=True))


def _sorting_keys(vectors: DataFrame) -> DataFrame:
    """vec_id, label, n (length) and key for every pass of `vectors` (with n and passes)."""

    def project(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights = 1 << np.arange(PROJECTIONS, dtype=np.int64)[::-1]
        for frame in frames:
            for (n, passes), own in frame.groupby(["n", "passes"]):
                rows = unit_rows(own["embedding"])
                for number in range(passes):
                    planes = np.random.default_rng(number).standard_normal((n, PROJECTIONS))
                    keys = (rows @ planes > 0) @ weights
                    yield pd.DataFrame({"pass": number, "label": own["label"], "n": n, "key": keys, "vec_id": own["vec_id"]})

    return vectors.select("vec_id", "label", "embedding", "n", "passes").mapInPandas(
        project, "pass int, label long, n int, key long, vec_id long"
    )


def _window_links(task: pd.DataFrame) -> pd.DataFrame:
    """Links that join all close pairs of a stretch of sorted vectors, directly or over others."""
    task = task.sort_values("position", ignore_index=True)
    found = []
    kinds = task[["pass", "label", "n"]].to_numpy(np.int64)
    changes = np.any(kinds[1:] != kinds[:-1], 1)
    for group in runs(np.cumsum(np.append(0, changes))):
        own = task.iloc[group]
        rows, ids = unit_rows(own["embedding"]), own["vec_id"].to_numpy()
        pairs = []
        for start in range(0, len(own), NEIGHBOURS):
            close = rows[start : start + NEIGHBOURS] @ rows[start : start + 2 * NEIGHBOURS].T >= THRESHOLD
            i, j = np.nonzero(np.triu(close, 1))
            pairs.append(np.stack([i, j]) + start)
        roots = local_roots(len(own), *np.concatenate(pairs, 1))
        moved = np.flatnonzero(roots != np.arange(len(own)))
        found.append(pd.DataFrame({"a": ids[moved], "b": ids[roots[moved]]}))
    return pd.concat(found)


def _count_links(task: pd.DataFrame) -> pd.DataFrame:
    """How many vectors, copies included, every vector of a group has a link with."""
    task = task.sort_values(["component", "vec_id"], ignore_index=True)
    counts = np.zeros(len(task), np.int64)
    for group in runs(task["component"].to_numpy()):
        own = task.iloc[group]
        rows, copies, side = unit_rows(own["embedding"]), own["copies"].to_numpy(), own["side"].to_numpy()
        for start in range(0, len(own), 512):
            part = slice(start, start + 512)
            close = rows[part] @ rows.T >= THRESHOLD
            # Rows of one block of a large group meet each other in a task of their own.
            close &= (side[part, None] != side) | (side[part, None] == 0)
            close[np.arange(len(close)), np.arange(start, start + len(close))] = False
            counts[start + group.start : start + group.start + len(close)] = close @ copies
    return pd.DataFrame({"vec_id": task["vec_id"], "links": counts})


def link_similar_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, n_links, component_id and kept of every row of `vectors` (vec_id, embedding, label).

    Vectors with equal labels link when their cosine is 0.93 or more. n_links counts the other
    vectors linked directly, component_id is the smallest vec_id that links reach, and the vector
    of that id is kept.

    Vectors that are null, empty, zero or hold null or non-finite components, and those with a null
    label or id, link with nothing; nor do vectors of different length. Repeated rows count as
    vectors of their own. Other columns are left out; an empty table gives no rows.
    """
    spark = vectors.sparkSession
    folder = new_run_folder(spark, "similar-vectors")
    rows = vectors.select(
        vectors["vec_id"].cast("long").alias("vec_id"), vectors["label"].cast("long").alias("label"), vectors["embedding"].alias("embedding")
    )
    fit = usable(F.col("embedding")) & F.exists("embedding", lambda x: x != 0)
    fit &= F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    # Equal vectors are one vector with copies, known by two hashes.
    marks = [F.when(fit, f("label", "embedding")).alias(k) for k, f in (("h", F.xxhash64), ("g", F.hash))]
    same = rows.where(fit).select("*", *marks).groupBy("h", "g").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("embedding").alias("embedding")
    )
    same.write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    passes_by_label(distinct).write.parquet(f"{folder}/passes")
    passes = spark.read.parquet(f"{folder}/passes")
    keys = _sorting_keys(
        distinct.withColumn("n", F.size("embedding")).join(passes, ["label", "n"], "left").withColumn("passes", F.coalesce("passes", F.lit(1))))
    order = [F.col(x) for x in ("pass", "label", "n", "key", "vec_id")]
    placed = number_rows(keys, order, "position", "long")
    block, place = F.floor(F.col("position") / ROWS), F.col("position") % ROWS
    # The first rows of a stretch also end the one before, so that no window is cut.
    stretches = F.when((place < NEIGHBOURS) & (block > 0), F.array(block, block - 1)).otherwise(F.array(block))
    dealt = placed.select("pass", "label", "n", "position", "vec_id", F.explode(stretches).alias("stretch"))
    dealt = dealt.join(distinct.select("vec_id", "embedding"), "vec_id")
    found = connected_components(dealt.groupBy("stretch").applyInPandas(_window_links, "a long, b long"))
    groups = found.withColumnRenamed("node", "vec_id").join(distinct.select("vec_id", "copies", "embedding"), "vec_id")
    groups.write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")
    counted = meeting_places(groups, "component", "vec_id").groupBy("task").applyInPandas(_count_links, "vec_id long, links long")
    counted = counted.groupBy("vec_id").agg(F.sum("links").alias("links"))
    summary = (
        distinct.select("h", "g", "vec_id", "copies")
        .join(groups.select("vec_id", "component"), "vec_id", "left")
        .join(counted, "vec_id", "left")
        .select(
            "h", "g",
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
        )
    )
    return rows.select("vec_id", *marks).join(summary, ["h", "g"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


def vector_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near copies among all embeddings."""
    return link_similar_vectors(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
