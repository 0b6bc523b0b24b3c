"""Approximate nearest neighbours by cosine: a forest of random-projection trees.

Each tree halves the vectors again and again by a random direction, so that near vectors mostly end in the same leaf. A
query searches all trees through one priority queue: it always opens the branch whose boundary it lies closest to, in
whichever tree, until it has gathered enough leaves. The vectors in those leaves are then ranked by their exact cosine.

The trees' directions and boundaries are fitted on a bounded sample; all vectors are placed in them. Leaves are joined with
the queries that opened them by a shuffle, and each leaf returns no more than the neighbours asked for.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors that the trees are fitted on, at most.
SAMPLE = 20_000


class ProjectionTree:
    """Directions and boundaries of one tree, as a heap: node n has children 2n + 1 and 2n + 2."""

    def __init__(self, sample: np.ndarray, depth: int, rng: np.random.Generator):
        self.depth = depth
        self.directions = rng.standard_normal((2**depth - 1, sample.shape[1] if sample.ndim == 2 else 1)).astype(np.float32)
        self.boundaries = np.zeros(2**depth - 1, np.float32)
        members = {0: np.arange(len(sample))}
        for node in range(2**depth - 1):
            here = members.pop(node)
            lengths = sample[here] @ self.directions[node] if len(here) else np.zeros(1, np.float32)
            self.boundaries[node] = np.median(lengths)
            above = lengths[: len(here)] > self.boundaries[node]
            members[2 * node + 1], members[2 * node + 2] = here[~above], here[above]

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector."""
        node = np.zeros(len(vectors), np.int64)
        for _ in range(self.depth):
            lengths = np.einsum("ij,ij->i", vectors, self.directions[node])
            node = 2 * node + 1 + (lengths > self.boundaries[node])
        return node


def _matrix(column: pa.Array) -> np.ndarray:
    """A list column of equally long vectors as a matrix."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    """The vectors scaled to length one; scaled by their largest part first, so that no square overflows."""
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))


def search_leaves(trees: list[ProjectionTree], query: np.ndarray, count: int) -> list[tuple[int, int]]:
    """The first ``count`` leaves (tree, node) that a query reaches over all trees, closest boundaries first."""
    margins = [tree.directions @ query - tree.boundaries for tree in trees]
    queue = [(0.0, number, 0) for number in range(len(trees))]
    found: list[tuple[int, int]] = []
    while queue and len(found) < count:
        crossed, number, node = heappop(queue)
        while node < len(margins[number]):
            margin = float(margins[number][node])
            near, far = (2 * node + 2, 2 * node + 1) if margin > 0 else (2 * node + 1, 2 * node + 2)
            heappush(queue, (max(crossed, abs(margin)), number, far))
            node = near
        found.append((number, node))
    return found


def nearest_neighbours(
    vectors: DataFrame,
    is_query: str,
    key: str = "vec_id",
    vector: str = "embedding",
    neighbours: int = 5,
    trees: int = 16,
    leaf_size: int = 800,
    share: float = 0.06,
) -> DataFrame:
    """The nearest vectors of each query row by cosine: ``query_id, rank, vec_id, score``.

    ``is_query`` is a SQL condition that picks the queries; every row but the query's own is a candidate. ``share`` is the
    part of all leaves that a query opens. Scores are computed in double precision on the original vectors; ties go to the
    smaller key. Rows whose vector is null, zero, of another length than most, or holds a null, NaN or infinite component
    take no part, and neither do rows without a key.

    Equal vectors are one candidate with its smallest keys, as many as can still be an answer, so no number of copies
    fills a leaf.
    """
    spark = vectors.sparkSession
    parts = F.col("vector")
    usable = (
        vectors.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector"), F.expr(is_query).alias("asks"))
        .where(F.col("id").isNotNull() & parts.isNotNull())
        .where(F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(parts, lambda x: x != 0))
    )
    answer = "query_id long, rank int, vec_id long, score double"
    common = usable.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if common is None:
        return spark.createDataFrame([], answer)
    usable = usable.where(F.size("vector") == common["width"])
    first = Window.partitionBy("vector").orderBy("id")
    distinct = (
        usable.select("id", "vector")
        .distinct()
        .withColumn("place", F.row_number().over(first))
        .where(F.col("place") <= neighbours + 1)
        .groupBy("vector")
        .agg(F.sort_array(F.collect_list("id")).alias("ids"))
    )
    total = distinct.count()
    sample = distinct.orderBy(F.xxhash64("vector")).limit(SAMPLE).select("vector").toPandas()["vector"]
    points = _unit(np.stack(sample.to_numpy())).astype(np.float32)
    depth = max(0, int(np.ceil(np.log2(max(1, total / leaf_size)))))
    depth = min(depth, int(np.log2(max(1, len(points)))))
    forest = spark.sparkContext.broadcast([ProjectionTree(points, depth, np.random.default_rng(n)) for n in range(trees)])
    opened = max(trees, int(share * trees * 2**depth))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit = _unit(_matrix(batch.column("vector"))).astype(np.float32)
            for number, tree in enumerate(forest.value):
                leaf = pa.array(tree.leaves(unit) * len(forest.value) + number)
                yield pa.RecordBatch.from_arrays([leaf, batch.column("ids"), batch.column("vector")], ["leaf", "ids", "vector"])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit = _unit(_matrix(batch.column("vector"))).astype(np.float32)
            for row, query in enumerate(unit):
                leaves = [node * len(forest.value) + number for number, node in search_leaves(forest.value, query, opened)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(leaves, pa.int64()), *(c.take(pa.array([row] * len(leaves))) for c in (batch.column("id"), batch.column("vector")))],
                    ["leaf", "id", "vector"],
                )

    def rank(queries: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or members.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        candidates, asking = (_unit(np.stack(side["vector"].to_numpy())) for side in (members, queries))
        ids, found = members["ids"].to_numpy(), []
        rough = asking @ candidates.T
        # One more than asked for, as one candidate may be the query itself; all that may tie with the last stay.
        last = max(0, rough.shape[1] - neighbours - 1)
        least = np.partition(rough, last, axis=1)[:, last] - 1e-9
        for query_id, query, near in zip(queries["id"], asking, rough >= least[:, None]):
            scores = (candidates[near] * query).sum(1)  # summed alike in every leaf, so a pair has one score
            best = [(-score, key) for score, keys in zip(scores, ids[near]) for key in keys if key != query_id]
            found += [(query_id, key, -score) for score, key in sorted(best)[:neighbours]]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    placed = distinct.select("ids", "vector").mapInArrow(place, "leaf long, ids array<long>, vector array<double>")
    asked = usable.where("asks").select("id", "vector").distinct().mapInArrow(ask, "leaf long, id long, vector array<double>")
    hits = asked.groupBy("leaf").cogroup(placed.groupBy("leaf")).applyInPandas(rank, "query_id long, vec_id long, score double")
    best = F.slice(F.sort_array(F.collect_set(F.struct((-F.col("score")).alias("far"), "vec_id"))), 1, neighbours)
    return (
        hits.groupBy("query_id")
        .agg(best.alias("best"))
        .select("query_id", F.posexplode("best").alias("at", "b"))
        .select("query_id", (F.col("at") + 1).alias("rank"), "b.vec_id", (-F.col("b.far")).alias("score"))
    )
