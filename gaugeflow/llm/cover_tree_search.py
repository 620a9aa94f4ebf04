"""Exact search for the highest inner products with two cover trees.

Queries and data are dealt into blocks, and every query block meets every data
block in a task of bounded size. There both sides are indexed by a cover tree,
whose nodes know how far their points lie from their centre at most. The radii
bound every inner product between two nodes, so a pair of nodes is dropped as a
whole once the bound is below the worst *k*-th score among its queries.

A node is only divided where a few centres cover most of it. Vectors that all
lie far apart, as many dimensions make them, stay together in one leaf, and two
leaves are scored by one matrix product.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors and queries that one task indexes.
DATA_BLOCK, QUERY_BLOCK = 16_384, 16_384
#: Radii shrink by this factor from level to level; smaller nodes stay whole.
_SHRINK, _DATA_LEAF, _QUERY_LEAF = 1.25, 256, 64
#: Centres that must cover half of a node for it to be divided.
_CENTRES = 16
#: Scores computed at once.
_SCORES = 1 << 21


@dataclass
class _Node:
    centre: np.ndarray
    size: float  # the centre's norm
    radius: float
    members: np.ndarray
    children: list[_Node]


def cover_tree(points: np.ndarray, leaf: int) -> _Node:
    """A cover tree of all rows of ``points``: children's centres keep a distance that shrinks level by level."""
    squares = (points * points).sum(axis=1)

    def distances(members: np.ndarray, centre: int) -> np.ndarray:
        return np.sqrt(np.maximum(squares[members] + squares[centre] - 2 * (points[members] @ points[centre]), 0))

    def node(members: np.ndarray, distance: np.ndarray) -> _Node:
        # A margin keeps rounding from making a radius too small.
        size = float(np.sqrt(squares[members[0]]))
        return _Node(points[members[0]], size, float(distance.max()) + 1e-6 * (1 + size), members, [])

    everything = np.arange(len(points))
    root = node(everything, distances(everything, 0))
    grow = [(root, root.radius)]
    while grow:
        parent, scale = grow.pop()
        if len(parent.members) <= leaf or parent.radius <= 1e-5 * (1 + parent.size):
            continue
        scale, left = min(scale, parent.radius) / _SHRINK, parent.members
        while len(left) and len(parent.children) < _CENTRES:
            distance = distances(left, left[0])
            distance[0] = 0
            near = distance <= scale
            parent.children.append(node(left[near], distance[near]))
            left = left[~near]
        if 2 * len(left) > len(parent.members):
            parent.children = []
        elif len(left):
            parent.children.append(node(left, distances(left, left[0])))
        grow += [(child, scale) for child in parent.children]
    return root


class _Best:
    """The best scores of each query so far, ties to the smaller id."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.score = np.full((queries, k), -np.inf)
        self.id = np.full((queries, k), np.iinfo(np.int64).max)

    def add(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in the scores of some queries (rows) with vectors ``ids`` (columns)."""
        least = self.score[queries, -1]
        if len(ids) > self.k:
            least = np.maximum(least, np.partition(scores, len(ids) - self.k, axis=1)[:, len(ids) - self.k])
        row, column = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
        rows, owner = np.unique(row, return_inverse=True)
        queries = queries[rows]
        owner = np.concatenate((np.repeat(np.arange(len(rows)), self.k), owner))
        score = np.concatenate((self.score[queries].ravel(), scores[row, column]))
        ids = np.concatenate((self.id[queries].ravel(), ids[column]))
        order = np.lexsort((ids, -score, owner))
        place = np.arange(len(order)) - np.searchsorted(owner[order], owner[order])
        order = order[place < self.k]
        self.score[queries], self.id[queries] = score[order].reshape(-1, self.k), ids[order].reshape(-1, self.k)


def search_block(queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, data_ids: np.ndarray, k: int) -> _Best:
    """The ``k`` best rows of ``data`` for each query, other than the row with the query's own id."""
    best = _Best(len(queries), k)
    visit = [(cover_tree(queries, _QUERY_LEAF), cover_tree(data, _DATA_LEAF), np.inf)]
    while visit:
        q, d, bound = visit.pop()
        if bound < best.score[q.members, -1].min():
            continue
        if not q.children and not d.children:
            rows = max(1, _SCORES // len(d.members))
            for at in range(0, len(q.members), rows):
                asked = q.members[at : at + rows]
                scores = queries[asked] @ data[d.members].T
                scores[query_ids[asked][:, None] == data_ids[d.members][None, :]] = -np.inf
                best.add(asked, scores, data_ids[d.members])
            continue
        pairs = []
        for a in q.children or [q]:
            for b in d.children or [d]:
                high = float(a.centre @ b.centre) + a.radius * b.size + b.radius * a.size + a.radius * b.radius
                pairs.append((a, b, high + 1e-9 * abs(high)))
        visit += sorted(pairs, key=lambda p: p[2])  # the most promising pair comes first
    return best


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    vectors = table.column("vector").combine_chunks()
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(table.num_rows, -1), table.column("id").to_numpy()


def top_inner_products(queries: DataFrame, data: DataFrame, k: int = 10, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """``query_id, rank, <key>, score``: the ``k`` highest inner products of each query over all of ``data``.

    Both tables have an id and an array of doubles. Only vectors of one length
    are compared; those that are null or hold a null or non-finite component
    take no part. Ranks start at 1, ties go to the smaller id, a row never
    finds its own id, and there are fewer rows where there is less data.
    Scores of integer components are exact below 2**53.
    """

    def usable(rows: DataFrame) -> DataFrame:
        finite = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        rows = rows.where(F.col(vector).isNotNull() & F.col(key).isNotNull() & finite)
        return rows.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))

    queries, data = usable(queries), usable(data)
    across = max(1, -(-queries.count() // QUERY_BLOCK))
    down = max(1, -(-data.count() // DATA_BLOCK))

    def dealt(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        rows = rows.withColumn(own, F.pmod(F.monotonically_increasing_id(), F.lit(blocks)))
        return rows.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))).withColumn("length", F.size("vector"))

    cell = ["length", "across", "down"]
    asked = dealt(queries, "across", across, "down", down).groupBy(*[F.col(c).cast("long") for c in cell])
    given = dealt(data, "down", down, "across", across).groupBy(*[F.col(c).cast("long") for c in cell])

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        names = ("query_id", "id", "score")
        if not left.num_rows or not right.num_rows:
            return pa.table({c: pa.array([], pa.float64() if c == "score" else pa.int64()) for c in names})
        (q, query_ids), (d, data_ids) = _matrix(left), _matrix(right)
        best = search_block(q, query_ids, d, data_ids, k)
        found = best.score > -np.inf
        return pa.table(dict(zip(names, (np.repeat(query_ids, found.sum(axis=1)), best.id[found], best.score[found]), strict=True)))

    hits = asked.cogroup(given).applyInArrow(search, "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score")
