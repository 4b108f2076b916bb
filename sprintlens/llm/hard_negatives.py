"""Hard negatives of labelled vectors, found exactly by the threshold algorithm.

Candidates are dealt to blocks. A block keeps, for every dimension, its vectors in the order of that
component. An anchor reads each list from the end that its own component favours, a few places at a
time, and scores what it meets there as a whole. The components at the places reached bound the
score of everything not met yet; once that bound falls below the k-th best score found for every
window of scores asked for, the rest of the block cannot matter.

The first search finds the positives of each anchor among the vectors of its label; their scores then
give the windows in which the second one looks for negatives among all others.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sprintlens.llm.metric_tree import EXACT, usable
from sprintlens.session import new_run_folder

POSITIVES, NEGATIVES = 5, 3
# A negative scores from LEAST to MOST percent of the positive.
LEAST, MOST = 50, 95
SCALE = 256
# Candidates of a block and anchors that meet it in one task, on average.
BLOCK, ANCHORS = 8192, 2048
# Places of every list read first, and how many times as many are read then.
FIRST_PLACES, GROWTH = 16, 4


class SortedLists:
    """A block of vectors of whole numbers with one sorted list for each dimension."""

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.points = ids[order], points[order]
        self._floats = self.points.astype(np.float64)
        self._square = (self._floats**2).sum(1).max()
        self._order = np.argsort(self.points, 0, kind="stable").astype(np.int32)
        self._sorted = np.take_along_axis(self._floats, self._order, 0)
        n, depths = len(ids), []
        # Once the places of all lists outnumber the vectors, the rest is read at once.
        while (depth := FIRST_PLACES * GROWTH ** len(depths)) * points.shape[1] < n:
            depths.append(depth)
        self._depths = np.array([*depths, n])

    def search(
        self, query: np.ndarray, low: np.ndarray, high: np.ndarray, k: int, left_out: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids and scores of the k best in every window `low` to `high` of scores.

        Equal scores go to the smaller id. `left_out` marks vectors that don't count.
        """
        q = query.astype(np.float64)
        exact = (q @ q) ** 0.5 * self._square**0.5 < EXACT
        # The best that a vector can score which stands behind these places in all lists.
        n = len(self.ids)
        bounds = self._sorted[n - self._depths] @ np.maximum(q, 0) + self._sorted[self._depths - 1] @ np.minimum(q, 0)
        bounds += 1 + 1e-9 * np.abs(bounds)
        met = left_out.copy()
        rising, falling = np.flatnonzero(query > 0), np.flatnonzero(query < 0)
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in low]
        done = 0
        for depth, bound in zip(self._depths.tolist(), bounds.tolist()):
            if depth < n:
                fresh = np.zeros(n, bool)
                fresh[self._order[n - depth : n - done, rising].ravel()] = True
                fresh[self._order[done:depth, falling].ravel()] = True
                rows = np.flatnonzero(fresh & ~met)
                points, floats = self.points[rows], self._floats[rows]
                met[rows] = True
                scores = (floats @ q).astype(np.int64) if exact else points @ query
            else:
                rows = np.flatnonzero(~met)
                scores = ((self._floats @ q).astype(np.int64) if exact else self.points @ query)[rows]
            open_ones = False
            for w, (a, b) in enumerate(zip(low.tolist(), high.tolist())):
                inside = (scores >= a) & (scores <= b)
                ids, own = (np.concatenate(x) for x in zip(best[w], (self.ids[rows[inside]], scores[inside])))
                first = np.lexsort((ids, -own))[:k]
                best[w] = ids[first], own[first]
                least = own[first[-1]] if len(first) == k else a
                open_ones |= bound >= least
            if not open_ones:
                break
            done = depth
        return best


def _meet(candidates: DataFrame, asked: DataFrame, group: list[str]) -> tuple[DataFrame, DataFrame, list[str]]:
    """Deal both sides of a search so that each anchor meets every block of its group once.

    Both tables have the columns `group`; larger groups are cut into more blocks.
    """
    sizes = candidates.groupBy(*group).agg(F.ceil(F.count("*") / BLOCK).alias("blocks")).join(
        asked.groupBy(*group).agg(F.ceil(F.count("*") / ANCHORS).alias("shares")), group)
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    own = lambda key, n: F.pmod(F.xxhash64(key), n)
    met = candidates.join(sizes, group).withColumn("block", own("vec_id", "blocks")).withColumn("share", every("shares"))
    asks = asked.join(sizes, group).withColumn("share", own("anchor_id", "shares")).withColumn("block", every("blocks"))
    # Both sides stem from the same tables; new names tell their columns apart.
    renamed = lambda rows: rows.select(*[F.col(x).alias(x) for x in rows.columns if x not in ("blocks", "shares")])
    return renamed(met), renamed(asks), [*group, "block", "share"]


def _search(candidates: DataFrame, asked: DataFrame, group: list[str], k: int, same_label: bool) -> DataFrame:
    """anchor_id, positive_id, vec_id and score of the k best of every block and window.

    candidates: vec_id, label, point; asked: anchor_id, label, point and positives, an array of
    (positive_id, positive_score). Without positives, there is one window with all scores.
    """
    met, asks, key = _meet(candidates, asked, group)

    def search(own: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple[int, int, np.ndarray, np.ndarray]] = []
        if len(own) and len(anchors):
            own = own.sort_values("vec_id", ignore_index=True)
            lists, labels = SortedLists(own["vec_id"].to_numpy(), np.stack(own["point"].to_numpy())), own["label"].to_numpy()
            for anchor, label, point, positives in zip(*[anchors[x] for x in ("anchor_id", "label", "point", "positives")]):
                if same_label:
                    keys, low, high, left_out = [0], [-(2**63)], [2**63 - 1], lists.ids == anchor
                else:
                    keys, scores = [x["positive_id"] for x in positives], [x["positive_score"] for x in positives]
                    low, high = [-(-LEAST * x // 100) for x in scores], [MOST * x // 100 for x in scores]
                    left_out = labels == label
                best = lists.search(np.asarray(point), np.array(low), np.array(high), k, left_out)
                found += [(anchor, key, *x) for key, x in zip(keys, best) if len(x[0])]
        counts = [len(x[2]) for x in found]
        columns = [np.repeat([x[side] for x in found], counts) for side in (0, 1)]
        columns += [np.concatenate([np.zeros(0, np.int64), *(x[side] for x in found)]) for side in (2, 3)]
        return pd.DataFrame(dict(zip(("anchor_id", "positive_id", "vec_id", "score"), columns)))

    return met.groupBy(*key).cogroup(asks.groupBy(*key)).applyInPandas(
        search, "anchor_id long, positive_id long, vec_id long, score long")


def _ranked(found: DataFrame, key: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*key).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """Vectors of other labels that score nearly as high as a positive, for every anchor and positive.

    Of `vectors` (vec_id, embedding, label), those for which `is_anchor` holds are anchors. A score
    is the inner product with the anchor of components taken as floor(SCALE * x). Positives are the
    POSITIVES best others of the anchor's label; each gets the NEGATIVES best vectors of other labels
    that score from LEAST to MOST percent of it. Equal scores go to the smaller vec_id.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.

    Rows with a null id, label or vector, and vectors that are empty or hold null or non-finite
    components, take no part; vectors of different length never meet. Of rows that share an id, the one
    with the smallest label and vector counts. Other columns are left out; an empty table gives no rows.
    """
    point = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    fit = usable(F.col("embedding")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    rows = vectors.select("vec_id", "embedding", "label").where(fit).groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(F.struct(F.col("label").cast("long").alias("label"), point.alias("point"))).alias("row"))
    folder = new_run_folder(vectors.sparkSession, "hard-negatives")
    rows.select("vec_id", "row.*", F.size("row.point").alias("length")).write.parquet(f"{folder}/points")
    points = vectors.sparkSession.read.parquet(f"{folder}/points")
    anchors = points.where(is_anchor).withColumnRenamed("vec_id", "anchor_id")

    same = _search(points, anchors.withColumn("positives", F.lit(None).cast("array<long>")), ["length", "label"], POSITIVES, same_label=True)
    _ranked(same, ["anchor_id"], POSITIVES).select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")).write.parquet(f"{folder}/positives")
    positives = vectors.sparkSession.read.parquet(f"{folder}/positives")

    # Below 0, no score lies between the two shares of it.
    asked = positives.where("positive_score >= 0").groupBy("anchor_id").agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    found = _search(points, anchors.join(asked, "anchor_id"), ["length"], NEGATIVES, same_label=False)
    return _ranked(found, ["anchor_id", "positive_id"], NEGATIVES).join(positives, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
