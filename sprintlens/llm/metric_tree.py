"""Exact search for the largest inner products with a paged metric tree.

Vectors are dealt to nodes around routing vectors. A node keeps its covering radius and the
distance of everything in it to its centre. For a query q and a vector x,

    2 q.x = |q|^2 + |x|^2 - d(q, x)^2   and   d(q, x) >= |d(q, c) - d(x, c)|

for any centre c, so stored distances bound the score of whole pages and of single vectors before
anything is computed. Every query first searches its nearest node; its k-th score there tells which
other nodes can still hold a better vector, and only those are searched.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sprintlens.session import new_run_folder

# Vectors of a leaf page and pages below an inner one, at most.
PAGE, FAN_OUT = 1024, 12
# Up to here, sums of products of whole numbers are exact in double precision.
EXACT = 2.0**53
# Vectors of a node at most; it is split at random beyond that.
NODE_ROWS = 100_000
# Routing vectors at most; they are collected from a sample.
MOST_ROUTES = 2048


def usable(vector: Column) -> Column:
    """Whether a vector has components, all of them finite and not null."""
    return F.coalesce(F.forall(vector, lambda x: F.abs(x) < float("inf")), F.lit(False)) & (F.size(vector) > 0)


def scaled_points(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """vec_id and point: every component x as floor(scale * x). Unusable vectors are left out."""
    point = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return vectors.where(usable(F.col("embedding"))).select("vec_id", point.alias("point"))


class MetricTree:
    """A tree of pages over the rows of `points` (integers)."""

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        self.ids, self.points = ids, points
        self._floats = points.astype(np.float64)
        self._squares = (self._floats**2).sum(1)
        self.root = self._page(np.arange(len(ids)))

    def _page(self, rows: np.ndarray) -> dict:
        centre = self._floats[rows].mean(0)
        far = np.sqrt(((self._floats[rows] - centre) ** 2).sum(1))
        page = {"centre": centre, "radius": far.max(), "square": self._squares[rows].max()}
        if len(rows) <= PAGE:
            return page | {"rows": rows, "far": far}
        n = min(FAN_OUT, 2 * len(rows) // PAGE)
        routes = self._floats[rows[np.linspace(0, len(rows) - 1, n).astype(int)]]
        near = (routes**2).sum(1) - 2 * self._floats[rows] @ routes.T
        part = near.argmin(1)
        if np.bincount(part).max() > 0.9 * len(rows):  # mostly copies: any even cut will do
            part = np.arange(len(rows)) * n // len(rows)
        below = [self._page(rows[part == k]) for k in range(n) if (part == k).any()]
        stacked = {k: np.array([x[k] for x in below]) for k in ("centre", "radius", "square")}
        return page | {
            "below": below,
            "far": np.sqrt(((stacked["centre"] - centre) ** 2).sum(1)),
            "centres": stacked["centre"], "radii": stacked["radius"], "squares": stacked["square"],
        }

    def search(self, own: int, query: np.ndarray, k: int, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best vectors but `own` that score `least` or more."""
        q = query.astype(np.float64)
        square = q @ q
        ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        to_root = np.sqrt(((q - self.root["centre"]) ** 2).sum())
        queue = [(-np.inf, 0, to_root, self.root)]
        pushed = 0
        # What rounding can add to a bound of this size.
        slack = 1 + 1e-9 * (square + self.root["square"])
        exact = square + self.root["square"] < EXACT
        while queue:
            bound, _, far, page = heapq.heappop(queue)
            if -bound < least:
                break
            if "rows" in page:
                rows = page["rows"]
                limit = (square + self._squares[rows] - (far - page["far"]) ** 2) / 2 + slack
                rows = rows[(limit >= least) & (self.ids[rows] != own)]
                ids = np.concatenate([ids, self.ids[rows]])
                new = (self._floats[rows] @ q).astype(np.int64) if exact else self.points[rows] @ query
                scores = np.concatenate([scores, new])
                best = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[best], scores[best]
                if len(ids) == k:
                    least = max(least, scores[-1])
                continue
            gap = np.maximum(np.abs(far - page["far"]) - page["radii"], 0)
            open_ones = np.flatnonzero((square + page["squares"] - gap**2) / 2 + slack >= least)
            distances = np.sqrt(((page["centres"][open_ones] - q) ** 2).sum(1))
            gap = np.maximum(distances - page["radii"][open_ones], 0)
            limits = (square + page["squares"][open_ones] - gap**2) / 2 + slack
            for i, limit, distance in zip(open_ones.tolist(), limits.tolist(), distances.tolist()):
                if limit >= least:
                    pushed += 1
                    heapq.heappush(queue, (-limit, pushed, distance, page["below"][i]))
        keep = scores >= least
        return ids[keep], scores[keep]


def _with_routes(points: DataFrame, routes: dict[int, np.ndarray], sizes: dict[str, int]) -> DataFrame:
    """Deal points to the node of their nearest route; `sizes` tells which nodes are split."""

    def deal(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            lengths = frame["point"].map(len).to_numpy()
            frame["node"], frame["far"] = "", 0.0
            for n in np.unique(lengths):
                at = lengths == n
                rows = np.stack(frame["point"][at].to_numpy()).astype(np.float64)
                own = routes.get(int(n), np.zeros((1, n)))
                near = ((own**2).sum(1) - 2 * rows @ own.T).argmin(1)
                frame.loc[at, "node"] = [f"{n}:{k}" for k in near]
                frame.loc[at, "far"] = np.sqrt(((rows - own[near]) ** 2).sum(1))
                frame.loc[at, "square"] = (rows**2).sum(1)
            parts = frame["node"].map(lambda x: -(-sizes.get(x, 1) // NODE_ROWS)).to_numpy()
            frame["part"] = frame["vec_id"].to_numpy() // 7 % parts
            yield frame[["node", "part", "vec_id", "point", "far", "square"]]

    return points.mapInPandas(
        deal, "node string, part long, vec_id long, point array<long>, far double, square double"
    )


def _search_nodes(members: DataFrame, visits: DataFrame, k: int) -> DataFrame:
    """The k best of each visited node. visits: node, part, query_id, query, least."""

    def search(own: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(own) and len(queries):
            own = own.sort_values("vec_id")
            tree = MetricTree(own["vec_id"].to_numpy(), np.stack(own["point"].to_numpy()))
            for key, query, least in zip(queries["query_id"], queries["query"], queries["least"]):
                ids, scores = tree.search(key, np.asarray(query), k, least)
                found.append(pd.DataFrame({"query_id": key, "vec_id": ids, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    return (
        members.select("node", "part", "vec_id", "point")
        .groupBy("node", "part")
        .cogroup(visits.groupBy("node", "part"))
        .applyInPandas(search, "query_id long, vec_id long, score long")
    )


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024) -> DataFrame:
    """The k vectors with the largest integer inner product for each query.

    Both tables have vec_id and embedding; a query never finds its own vec_id. Returns query_id,
    rank (from 1), vec_id and score; equal scores go to the smaller vec_id.

    Vectors that are null, empty or hold null or non-finite components take no part, nor do null
    ids; vectors of another length than the query's are not compared with it. Of repeated rows each
    is found. Other columns are left out; an empty table gives no rows.
    """
    spark = vectors.sparkSession
    folder = new_run_folder(spark, "metric-tree")
    points = scaled_points(vectors.where("vec_id is not null"), scale)
    total = points.count()
    wanted = int(min(MOST_ROUTES, max(1, total**0.5 / 8)))
    sample = points.orderBy(F.xxhash64("vec_id"), "vec_id").limit(wanted).collect()
    by_length: dict[int, list[list[int]]] = {}
    for row in sample:
        by_length.setdefault(len(row["point"]), []).append(row["point"])
    routes = {n: np.array(rows, np.float64) for n, rows in by_length.items()}
    sizes: dict[str, int] = {}
    if total > NODE_ROWS:
        dealt = _with_routes(points, routes, {}).groupBy("node").count()
        sizes = {row["node"]: row["count"] for row in dealt.collect()}
    _with_routes(points, routes, sizes).write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")
    # A few numbers for each node, of which there are at most routes + total / NODE_ROWS.
    nodes = members.groupBy("node", "part").agg(F.max("far"), F.max("square")).collect()
    reach: dict[str, list[tuple[int, float, float]]] = {}
    for node, part, radius, square in nodes:
        reach.setdefault(node, []).append((part, radius, square))

    asked = scaled_points(queries.where("vec_id is not null"), scale)

    def visits(frames: Iterable[pd.DataFrame], home: bool) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for key, point, least in zip(frame["query_id"], frame["query"], frame["least"]):
                q = np.asarray(point, np.float64)
                own = routes.get(len(q), np.zeros((1, len(q))))
                far = np.sqrt(((own - q) ** 2).sum(1))
                there = [i for i in range(len(own)) if f"{len(q)}:{i}" in reach]
                nearest = min(there, key=far.__getitem__, default=None)
                for i in there:
                    name = f"{len(q)}:{i}"
                    for part, radius, square in reach[name]:
                        first = i == nearest and part == reach[name][0][0]
                        gap = max(far[i] - radius, 0)
                        limit = (q @ q + square - gap**2) / 2 + 1 + 1e-9 * (q @ q + square)
                        if first == home and limit >= least:
                            rows.append((name, part, key, point, least))
            yield pd.DataFrame(rows, columns=["node", "part", "query_id", "query", "least"])

    types = "node string, part long, query_id long, query array<long>, least double"
    start = asked.select(
        F.col("vec_id").alias("query_id"), F.col("point").alias("query"), F.lit(float("-inf")).alias("least")
    )
    first = _search_nodes(members, start.mapInPandas(lambda x: visits(x, True), types), k)
    first.write.parquet(f"{folder}/first")
    first = spark.read.parquet(f"{folder}/first")
    reached = first.groupBy("query_id").agg(F.min("score").alias("kth"), F.count("*").alias("n"))
    bounded = start.join(reached, "query_id", "left").select(
        "query_id", "query", F.when(F.col("n") >= k, F.col("kth").cast("double")).otherwise(F.col("least")).alias("least")
    )
    rest = _search_nodes(members, bounded.mapInPandas(lambda x: visits(x, False), types), k)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = first.union(rest).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 10 best matches of every hundredth vector among all vectors."""
    vectors = spark.read.parquet(f"{base_dir}/embeddings.parquet")
    return top_products(vectors, vectors.where(F.col("vec_id") % 100 == 0))
