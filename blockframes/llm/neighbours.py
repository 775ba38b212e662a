"""Nearest neighbours by vantage-point trees, one per shard of the vectors.

Vectors are dealt to shards of about ``SHARD_ROWS`` by a hash. A shard's tree
picks a vantage point, splits the others at the median distance from it into a
near and a far half, and goes on with each. A search descends first into the
half where the query lies. By the triangle inequality the other half can't
hold anything nearer than the gap between the query's own distance and the
split; it is skipped if that gap, times ``relax``, exceeds the distance of the
worst neighbour found so far. ``relax`` 1 is exact; larger values skip more.

Queries move through the trees in blocks. Each block meets each shard once and a tree
is built once for all queries of a block. The best of all shards are merged by a
ranked aggregation, so neither the vectors nor the queries are ever gathered in
one place. Within a leaf, one matrix product tells which vectors could be near enough;
only their distances are worked out from the differences.

In spaces of many dimensions most distances are alike and an exact search has to
compare nearly everything, whatever the index; ``relax`` is then the way to less work.

Vectors that are null, all zero, or hold a null or non-finite component take no
part, neither as queries nor as candidates; nor do rows without an id. Repeated
rows count once. Of different vectors with the same id only the smallest is
used. Vectors of another length than a query's are no candidates for it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockframes.session import settle

from .work_tables import sorted_groups

SHARD_ROWS = 20_000
BLOCK_QUERIES = 50_000
#: Queries of a block that go through a tree at once.
STEP = 1000
#: Vectors in a leaf, which are all compared.
LEAF = 512


class Node(NamedTuple):
    """Positions ``first`` to ``end`` of the shard; a leaf has no halves."""

    first: int
    end: int
    split: float = 0.0
    near: "Node | None" = None
    far: "Node | None" = None


def distances(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Euclidean distances in double precision, from the differences themselves."""
    out = np.empty((len(queries), len(vectors)))
    for k, q in enumerate(queries):
        gap = vectors - q
        out[k] = np.sqrt(np.einsum("ij,ij->i", gap, gap))
    return out


def build(vectors: np.ndarray, order: np.ndarray, first: int, end: int) -> Node:
    """Arrange ``order[first:end]`` as a tree; a node's vantage point stands at its first position."""
    if end - first <= LEAF:
        return Node(first, end)
    own = order[first:end]
    middle = first + (end - first) // 2
    own[[0, len(own) // 2]] = own[[len(own) // 2, 0]]
    gap = distances(vectors[own[:1]], vectors[own[1:]])[0]
    half = np.argsort(gap, kind="stable")
    own[1:] = own[1:][half]
    return Node(first, end, float(gap[half[middle - first - 1]]),
                build(vectors, order, first + 1, middle), build(vectors, order, middle, end))


class Shard:
    """Vectors arranged as a tree, with their squared lengths."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.arange(len(ids))
        self.tree = build(vectors, order, 0, len(ids))
        self.ids, self.vectors = ids[order], vectors[order]
        self.lengths = np.einsum("ij,ij->i", self.vectors, self.vectors)


class Search:
    """The ``k`` nearest vectors of one shard for some queries."""

    def __init__(self, shard: Shard, query_ids: np.ndarray, queries: np.ndarray, k: int, relax: float):
        self.shard, self.query_ids, self.queries, self.relax = shard, query_ids, queries, relax
        self.lengths = np.einsum("ij,ij->i", queries, queries)
        self.best = np.full((len(queries), k), np.inf)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)
        self.visit(shard.tree, np.arange(len(queries)))

    def leaf_distances(self, asking: np.ndarray, first: int, end: int) -> np.ndarray:
        """Distances to a leaf's vectors; infinite for those that can't be among the best."""
        lengths = self.lengths[asking, None] + self.shard.lengths[first:end]
        rough = lengths - 2 * self.queries[asking] @ self.shard.vectors[first:end].T
        # The product's rounding errors are far below this slack.
        q, v = np.nonzero(rough <= self.best[asking, -1:] ** 2 + 1e-9 * lengths)
        out = np.full(rough.shape, np.inf)
        for a in range(0, len(q), 1 << 16):
            i, j = q[a:a + (1 << 16)], v[a:a + (1 << 16)]
            gap = self.shard.vectors[first + j] - self.queries[asking[i]]
            out[i, j] = np.sqrt(np.einsum("ij,ij->i", gap, gap))
        return out

    def offer(self, asking: np.ndarray, first: int, gap: np.ndarray) -> None:
        """Take the vectors from ``first`` on, at distances ``gap``, into the best of the asking queries."""
        ids = np.broadcast_to(self.shard.ids[first:first + gap.shape[1]], gap.shape)
        gap = np.where(ids == self.query_ids[asking, None], np.inf, gap)
        worth = gap.min(axis=1) <= self.best[asking, -1]
        asking, gap, ids = asking[worth], gap[worth], ids[worth]
        gap, ids = np.hstack([self.best[asking], gap]), np.hstack([self.found[asking], ids])
        order = np.lexsort((ids, gap), axis=1)[:, :self.best.shape[1]]
        self.best[asking], self.found[asking] = np.take_along_axis(gap, order, 1), np.take_along_axis(ids, order, 1)

    def visit(self, node: Node, asking: np.ndarray) -> None:
        if not len(asking) or node.first == node.end:
            return
        if node.near is None:
            self.offer(asking, node.first, self.leaf_distances(asking, node.first, node.end))
            return
        gap = distances(self.shard.vectors[node.first:node.first + 1], self.queries[asking]).T
        self.offer(asking, node.first, gap)
        beyond = gap[:, 0] - node.split
        inside = beyond <= 0
        self.visit(node.near, asking[inside])
        self.visit(node.far, asking[~inside])
        # A little slack, so that rounding never skips an equally near vector.
        open_ = np.abs(beyond) * self.relax <= self.best[asking, -1] * (1 + 1e-9)
        self.visit(node.far, asking[inside & open_])
        self.visit(node.near, asking[~inside & open_])


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1)


def usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, relax: float = 1.0) -> DataFrame:
    """``query_id, rank, vec_id, score`` for the ``k`` nearest ``vectors`` of each query, itself excepted.

    Both frames have ``vec_id`` and ``embedding``; ties go to the smaller id.
    """

    def clean(df: DataFrame) -> DataFrame:
        vector = F.col("embedding").cast("array<double>")
        return (df.select(F.col("vec_id").cast("long"), vector.alias("v")).where(F.col("vec_id").isNotNull() & usable(F.col("v")))
                .groupBy("vec_id").agg(F.min("v").alias("v")).withColumn("size", F.size("v")))

    vectors, queries = settle(clean(vectors), "vectors"), settle(clean(queries), "query-vectors")
    shards, blocks = vectors.count() // SHARD_ROWS + 1, queries.count() // BLOCK_QUERIES + 1
    shard, block = (F.pmod(F.xxhash64("vec_id"), F.lit(n)) for n in (shards, blocks))
    # Each cell is one shard and one block: bounded, however many there are.
    cells = (vectors.select("vec_id", "v", "size", F.lit(False).alias("asks"), shard.alias("shard"),
                            F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
             .unionByName(queries.select("vec_id", "v", "size", F.lit(True).alias("asks"), block.alias("block"),
                                         F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard")))
             .withColumn("cell", F.xxhash64("shard", "block", "size")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in sorted_groups(batches, "cell"):
            cell = cell.combine_chunks()
            asks = cell["asks"].combine_chunks()
            asked, held = cell.filter(asks), cell.filter(pc.invert(asks))
            if not len(asked) or not len(held):
                continue
            shard = Shard(held["vec_id"].to_numpy(), _matrix(held["v"].combine_chunks()))
            for a in range(0, len(asked), STEP):
                some = asked.slice(a, STEP)
                ids = some["vec_id"].to_numpy()
                s = Search(shard, ids, _matrix(some["v"].combine_chunks()), k, relax)
                hit = np.isfinite(s.best)
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(ids, hit.sum(axis=1))), pa.array(s.found[hit]), pa.array(s.best[hit])],
                                                 ["query_id", "vec_id", "score"])

    found = (cells.select("cell", "vec_id", "v", "asks").repartition("cell").sortWithinPartitions("cell")
             .mapInArrow(search, "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest vectors, by exact search, for every hundredth vector of a folder."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))
