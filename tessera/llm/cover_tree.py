"""Exact search for the highest inner products with two cover trees.

Queries and data are both indexed by cover trees: each node has a centre and a covering radius, the largest
distance from there to its points.  The trees are walked together.  Centres and radii bound every inner
product between two nodes; a pair of nodes is left out once that bound lies below the worst k-th score among its queries.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LEAF, _FAN_OUT = 128, 16
_DATA_BLOCK, _QUERY_BLOCK = 10_000, 20_000  # rows of one search; 64 components of both take 15 MB


class CoverTree:
    """Points in the order of the tree, and its nodes: a node holds ``points[low:high]``."""

    def __init__(self, points: np.ndarray):
        self.order = np.arange(len(points))
        self.low, self.high, self.radius, self.children = [], [], [], []
        self.centre: list[np.ndarray] = []
        self._add(points, 0, len(points), points.mean(axis=0) if len(points) else np.zeros(points.shape[1]))
        self.points = points[self.order]
        self.centres = np.array(self.centre)
        self.norms = np.linalg.norm(self.centres, axis=1)
        self.radii = np.array(self.radius)

    def _add(self, points: np.ndarray, low: int, high: int, centre: np.ndarray) -> int:
        node = len(self.low)
        own = points[self.order[low:high]]
        away = np.linalg.norm(own - centre, axis=1)
        radius = away.max(initial=0.0)
        self.low.append(low)
        self.high.append(high)
        self.centre.append(centre)
        self.radius.append(radius)
        self.children.append([])
        if high - low <= _LEAF or radius == 0:
            return node
        # Each further centre is the point that those before it cover worst, until all lie within half the radius.
        nearest, owner, centres = np.full(high - low, np.inf), np.zeros(high - low, np.int64), []
        while len(centres) < _FAN_OUT and (not centres or nearest.max() > radius / 2):
            centres.append(own[nearest.argmax() if centres else away.argmin()])
            away = np.linalg.norm(own - centres[-1], axis=1)
            closer = away < nearest
            nearest[closer], owner[closer] = away[closer], len(centres) - 1
        self.order[low:high] = self.order[low:high][np.argsort(owner, kind="stable")]
        ends = low + np.cumsum(np.bincount(owner, minlength=len(centres)))
        for centre, a, b in zip(centres, [low, *ends], ends):
            if a < b:
                self.children[node].append(self._add(points, int(a), int(b), centre))
        return node


class Search:
    """The ``k`` highest scores of every query against one block of data; ties go to smaller ids, own ids are left out."""

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, data_ids: np.ndarray, k: int):
        self.k = k
        self.queries, self.data = CoverTree(queries.astype(float)), CoverTree(data.astype(float))
        self.query_ids, self.data_ids = query_ids[self.queries.order], data_ids[self.data.order]
        largest = max(np.abs(queries).max(initial=0), np.abs(data).max(initial=0))
        # Doubles hold whole numbers exactly up to 2 ** 53; larger scores are summed as integers.
        kind = float if queries.shape[1] * float(largest) ** 2 < 2**53 else np.int64
        self.q, self.d = queries[self.queries.order].astype(kind), data[self.data.order].astype(kind)
        self.none = -np.iinfo(np.int64).max  # below every score, also when negated to sort
        self.scores = np.full((len(queries), k), self.none)
        self.ids = np.full((len(queries), k), np.iinfo(np.int64).max)
        if len(queries) and len(data):
            self._visit(0, np.array([0]))

    def _bounds(self, query: int, nodes: np.ndarray) -> np.ndarray:
        q, d = self.queries, self.data
        bound = (d.centres[nodes] @ q.centres[query] + q.radii[query] * d.norms[nodes]
                 + d.radii[nodes] * (q.norms[query] + q.radii[query]))
        return bound + 1e-9 * (1 + np.abs(bound))

    def _open(self, query: int, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Data nodes that may hold a result for the query node, best first, with their bounds."""
        worst = self.scores[self.queries.low[query]:self.queries.high[query], -1].min()
        bound = self._bounds(query, nodes)
        good = bound >= worst
        order = np.argsort(-bound[good], kind="stable")
        return nodes[good][order], bound[good][order]

    def _visit(self, query: int, nodes: np.ndarray) -> None:
        nodes, _ = self._open(query, nodes)
        if self.queries.children[query]:
            # Go down in both trees: large data nodes are replaced by their parts.
            parts = [c for n in nodes.tolist() for c in (
                self.data.children[n] if self.data.radii[n] >= self.queries.radii[query] / 2 else ()) or (n,)]
            for child in self.queries.children[query]:
                self._visit(child, np.array(parts))
            return
        while len(nodes):
            # Take the most promising nodes; leaves are scored together, others are opened.
            first, nodes = nodes[:16], nodes[16:]
            leaves = [n for n in first.tolist() if not self.data.children[n]]
            if leaves:
                self._score(query, np.concatenate([np.arange(self.data.low[n], self.data.high[n]) for n in leaves]))
            parts = [c for n in first.tolist() for c in self.data.children[n]]
            nodes, _ = self._open(query, np.concatenate([np.array(parts, np.int64), nodes]))

    def _score(self, query: int, at: np.ndarray) -> None:
        rows = slice(self.queries.low[query], self.queries.high[query])
        score = (self.q[rows] @ self.d[at].T).astype(np.int64)
        ids = np.broadcast_to(self.data_ids[at], score.shape)
        score = np.where(ids == self.query_ids[rows, None], self.none, score)
        score, ids = np.hstack([self.scores[rows], score]), np.hstack([self.ids[rows], ids])
        least = np.partition(score, -self.k, axis=1)[:, -self.k]
        i, j = np.nonzero(score >= least[:, None])
        order = np.lexsort((ids[i, j], -score[i, j], i))
        i, j = i[order], j[order]
        place = np.arange(len(i)) - np.searchsorted(i, i)
        top = place < self.k
        self.scores[rows.start + i[top], place[top]] = score[i[top], j[top]]
        self.ids[rows.start + i[top], place[top]] = ids[i[top], j[top]]


def whole_numbers(vector: str, factor: int = 64) -> Column:
    """Components times ``factor``, rounded down; null if the vector is null or has a null or non-finite component."""
    fine = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(fine, F.transform(vector, lambda x: F.floor(x.cast("double") * factor)))


def top_k(data: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` rows of ``data`` with the highest inner product for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have ``vec_id`` (long) and ``vector`` (array of long).  Ties go to smaller ids.  Rows with a null in either column take
    no part; rows with the query's own id are not candidates; of queries that share an id one is taken.  Missing components of shorter
    vectors count as zero.  Data and queries are dealt into blocks, and each pair of blocks is searched by one task.
    """
    data, queries = (t.select("vec_id", "vector").where("vec_id is not null and vector is not null") for t in (data, queries))
    queries = queries.dropDuplicates(["vec_id"])
    data_blocks, query_blocks = (max(1, -(-t.count() // n)) for t, n in ((data, _DATA_BLOCK), (queries, _QUERY_BLOCK)))

    def dealt(table: DataFrame, own: int, other: int, names: tuple[str, str], is_query: bool) -> DataFrame:
        return table.select("vec_id", "vector", F.lit(is_query).alias("is_query"),
                            F.pmod(F.xxhash64("vec_id"), F.lit(own)).cast("int").alias(names[0]),
                            F.explode(F.sequence(F.lit(0), F.lit(other - 1))).alias(names[1]))

    both = dealt(data, data_blocks, query_blocks, ("d", "q"), False).unionByName(
        dealt(queries, query_blocks, data_blocks, ("q", "d"), True))

    def run(group: pa.Table) -> pa.Table:
        vectors = group.column("vector").to_pylist()
        matrix = np.zeros((len(vectors), max(map(len, vectors))), np.int64)
        for row, vector in zip(matrix, vectors):
            row[:len(vector)] = vector
        ids, query = np.array(group.column("vec_id").to_pylist()), np.array(group.column("is_query").to_pylist())
        found = Search(matrix[query], ids[query], matrix[~query], ids[~query], k)
        row, place = np.nonzero(found.scores != found.none)
        return pa.table({"query_id": found.query_ids[row], "vec_id": found.ids[row, place], "score": found.scores[row, place]})

    best = both.groupBy("q", "d").applyInArrow(run, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
