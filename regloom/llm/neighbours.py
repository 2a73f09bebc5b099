"""Approximate nearest neighbours by inner product, with vantage-point trees.

The vectors are dealt into shards of bounded size, and each shard has its own
tree.  A node of the tree is a vantage point with a radius: half of its
vectors lie inside, half outside.  The triangle inequality tells how close the
other half can come to a query at best, and it is skipped if that is farther
than what the query has found.  ``relax`` divides the distance that counts as
found: at 1 the search is exact, above it more of the tree is skipped.

Inner products are no distances, so every vector gets one more component that
brings it to the length of the longest.  The nearest by Euclidean distance is
then the one with the largest inner product.  If lengths differ much, the new
component would outweigh all others and leave nothing to tell vectors apart.
So vectors of similar length have a tree of their own.  The trees are searched
from the longest vectors to the shortest, and a query leaves out those whose
vectors are too short to reach what it has found.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

NEIGHBOURS = 20
RELAX = 1.1
SHARD_VECTORS = 8192
#: Queries that search a shard together.
BLOCK_QUERIES = 8192
LEAF_VECTORS = 128
#: The longest vector of a tree is less than so many times as long as its shortest.
BAND_LENGTHS = 1.25
#: How far rounding may move a product or a squared distance of vectors of length one.
ROUNDING = 1e-12
#: Components multiplied at once.
COMPARED_NUMBERS = 1 << 22

_FOUND = "query_id long, vec_id long, score double"


class VantageTree:
    """A vantage-point tree over the rows of ``points``."""

    def __init__(self, points: np.ndarray, leaf: int = LEAF_VECTORS):
        self.points = points
        self.leaf = leaf
        self.root = self._build(np.arange(len(points)))

    def _build(self, rows: np.ndarray):
        if len(rows) <= self.leaf:
            return rows
        centre = self.points[rows[0]]
        far = np.linalg.norm(self.points[rows] - centre, axis=1)
        order = np.argsort(far, kind="stable")
        half = len(rows) // 2
        # The largest distance inside and the smallest outside.
        inner, outer = far[order[half - 1]], far[order[half]]
        return centre, inner, outer, self._build(rows[order[:half]]), self._build(rows[order[half:]])

    def walk(
        self,
        queries: np.ndarray,
        reach: Callable[[np.ndarray], np.ndarray],
        look: Callable[[np.ndarray, np.ndarray], None],
    ) -> None:
        """Call ``look(rows, active)`` for each leaf and the queries that come to it.

        All queries go through the tree together: first each one to the leaf
        it falls into, then to all others with points within ``reach(active)``,
        the distance that still matters to these queries.  Negative infinity
        keeps a query out of the tree.
        """
        home = np.full(len(queries), -1)

        def visit(node, active: np.ndarray, number: int, first: bool) -> None:
            if not len(active):
                return
            if isinstance(node, np.ndarray):
                if first:
                    home[active] = number
                else:
                    active = active[home[active] != number]
                if len(active):
                    look(node, active)
                return
            centre, inner, outer, near, rest = node
            far = np.linalg.norm(queries[active] - centre, axis=1)
            if first:
                inside = far <= (inner + outer) / 2
                visit(near, active[inside], 2 * number, True)
                visit(rest, active[~inside], 2 * number + 1, True)
            else:
                visit(near, active[far - inner <= reach(active)], 2 * number, False)
                visit(rest, active[outer - far <= reach(active)], 2 * number + 1, False)

        for first in (True, False):
            everyone = np.arange(len(queries))
            visit(self.root, everyone[reach(everyone) >= 0], 1, first)


def _lengths(vectors: np.ndarray) -> np.ndarray:
    """Length of each row; components are scaled first, since their squares may leave the range of doubles."""
    largest = np.abs(vectors).max(axis=1)
    return largest * np.linalg.norm(vectors / largest[:, None], axis=1)


def search(
    vectors: np.ndarray, asks: np.ndarray, k: int, relax: float = 1.0, leaf: int = LEAF_VECTORS
) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the ``k`` vectors with the largest inner product for each of ``asks``, and the products.

    The best come first, ties in the order of the rows.  No vector is zero.
    """
    k = min(k, len(vectors))
    scores, rows = np.full((len(asks), k), -np.inf), np.full((len(asks), k), len(vectors))
    lengths, ask_lengths = _lengths(vectors), _lengths(asks)
    directions = np.column_stack([asks / ask_lengths[:, None], np.zeros(len(asks))])

    def compare(found: np.ndarray, active: np.ndarray) -> None:
        rough = asks[active] @ vectors[found].T
        # A product can be off by rounding, so what comes close to the last place is worked out the same way for all.
        least = scores[active, -1] - ROUNDING * ask_lengths[active] * lengths[found].max()
        query, point = np.nonzero(rough >= least[:, None])
        exact = np.full(rough.shape, -np.inf)
        exact[query, point] = (asks[active[query]] * vectors[found[point]]).sum(axis=1)
        changed = np.unique(query)
        active, exact = active[changed], exact[changed]
        both = np.concatenate([scores[active], exact], axis=1)
        names = np.concatenate([rows[active], np.broadcast_to(found, exact.shape)], axis=1)
        keep = np.lexsort((names, -both), axis=1)[:, :k]
        scores[active], rows[active] = np.take_along_axis(both, keep, 1), np.take_along_axis(names, keep, 1)

    band = np.floor(np.log(lengths.max() / lengths) / np.log(BAND_LENGTHS))
    for number in np.unique(band):
        members = np.flatnonzero(band == number)
        longest = lengths[members].max()
        share = lengths[members] / longest
        lifted = np.column_stack([vectors[members] / longest, np.sqrt(np.maximum(1 - share**2, 0))])

        def reach(active: np.ndarray) -> np.ndarray:
            # Squared distance, in the lifted band, of a vector with the score of the last place.
            square = 2 - 2 * (scores[active, -1] / ask_lengths[active] / longest) + ROUNDING
            return np.where(square < 0, -np.inf, np.sqrt(np.maximum(square, 0)) / relax)

        def look(leaf_rows: np.ndarray, active: np.ndarray) -> None:
            step = max(1, COMPARED_NUMBERS // (len(leaf_rows) * vectors.shape[1]))
            for at in range(0, len(active), step):
                compare(members[leaf_rows], active[at : at + step])

        VantageTree(lifted, leaf).walk(directions, reach, look)
    return rows, scores


def _usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Ids and vectors without those that are null or zero or hold a null or non-finite component."""
    finite = "forall(v, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(v, x -> x != 0)"
    picked = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    return picked.where(f"id is not null and v is not null and coalesce({finite}, false)")


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = NEIGHBOURS,
    relax: float = RELAX,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query.

    Both tables hold ``id_col`` and ``vector_col``, with one number of
    components throughout.  The result has ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``, the inner product in double precision; ties go
    to the smaller id.  A query does not find its own id.

    Vectors that are null or zero, or hold a null or non-finite component,
    take no part, and neither do null ids.  Of equal vectors only the ``k + 1``
    with the smallest ids are searched, since no others can be among the
    first ``k``.  Other columns are ignored.
    """
    known, asked = _usable(vectors, id_col, vector_col), _usable(queries, id_col, vector_col)
    blocks = max(1, -(-asked.count() // BLOCK_QUERIES))
    shards = max(1, -(-known.count() // SHARD_VECTORS))

    same = Window.partitionBy("v").orderBy("id")
    dealt = (
        known.distinct().withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1)
        .withColumn("shard", F.pmod(F.xxhash64("v"), F.lit(shards)))
        .withColumn("block", F.expr(f"explode(sequence(0L, {blocks - 1}L))"))
    )
    asking = asked.distinct().withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))).withColumn(
        "shard", F.expr(f"explode(sequence(0L, {shards - 1}L))")
    )

    def run(points: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        if points.empty or wanted.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        points = points.sort_values("id")
        ids, base, asks = points["id"].to_numpy(), np.stack(points["v"]), np.stack(wanted["v"])
        # One point for equal vectors, in the order of their smallest ids.
        _, first, group = np.unique(base, axis=0, return_index=True, return_inverse=True)
        order = np.argsort(first)
        members = np.split(np.argsort(group, kind="stable"), np.cumsum(np.bincount(group))[:-1])
        rows, scores = search(base[first[order]], asks, k + 1, relax)
        found = []
        for query_id, near, products in zip(wanted["id"], rows, scores):
            reached = near < len(order)
            near, products = order[near[reached]], products[reached]
            hits = [(-s, ids[m]) for s, n in zip(products, near) for m in members[n] if ids[m] != query_id]
            found += [(query_id, vec_id, -s) for s, vec_id in sorted(hits)[:k]]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    found = dealt.groupBy("shard", "block").cogroup(asking.groupBy("shard", "block")).applyInPandas(run, _FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Neighbours of every 20th row of the folder's ``embeddings`` among all of them."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
