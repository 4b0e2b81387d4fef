"""Approximate nearest neighbours by inner product with vantage-point trees.

The vectors are dealt into shards and each shard builds a vantage-point tree:
a node holds one vector and splits the others at their median distance from it.
One extra coordinate gives all vectors of a shard the same length, and then a
larger inner product is a smaller distance, so the triangle inequality applies.
A search skips a branch that lies farther away than the worst neighbour found
so far. ``relax`` multiplies that gap: 1 skips nothing that could matter and
gives exact results, more skips earlier and may miss some neighbours.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

NEIGHBOURS = 20
RELAX = 1.5
SHARD_ROWS = 16_384
QUERY_ROWS = 8_192
LEAF = 256


class VantageTree:
    """Tree over the rows of ``vectors``; row i stands for ``ids[i]``."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids)
        self.ids, self.vectors = ids[order], vectors[order]
        squares = (self.vectors**2).sum(axis=1)
        self.longest = squares.max()
        self.lifted = np.column_stack([self.vectors, np.sqrt(self.longest - squares)])
        self.root = self._build(np.random.default_rng(3).permutation(len(ids)))

    def _build(self, rows: np.ndarray):
        if len(rows) <= LEAF:
            return np.sort(rows)
        gaps = np.linalg.norm(self.lifted[rows] - self.lifted[rows[0]], axis=1)
        half = len(rows) // 2
        order = np.argpartition(gaps, half)
        return rows[0], gaps[order[half]], self._build(rows[order[:half]]), self._build(rows[order[half:]])

    def search(self, ids: np.ndarray, queries: np.ndarray, count: int, relax: float) -> tuple[np.ndarray, np.ndarray]:
        """(rows, scores) of the best ``count`` for each query, its own id left out; -1 and -inf where there are fewer."""
        self.own, self.queries, self.relax = ids, queries, relax
        self.squares = (queries**2).sum(axis=1)
        self.found = np.full((len(ids), count), -1)
        self.scores = np.full((len(ids), count), -np.inf)
        self._visit(self.root, np.arange(len(ids)))
        return self.found, self.scores

    def _reach(self, at: np.ndarray) -> np.ndarray:
        """Distance of each query's worst neighbour so far."""
        return np.sqrt(np.maximum(self.squares[at] + self.longest - 2 * self.scores[at, -1], 0))

    def _visit(self, node, at: np.ndarray) -> None:
        if not len(at):
            return
        if isinstance(node, np.ndarray):
            self._scan(node, at)
            return
        vantage, middle, inner, outer = node
        across = self.squares[at] + self.longest - 2 * (self.queries[at] @ self.vectors[vantage])
        gap = np.sqrt(np.maximum(across, 0)) - middle
        self._visit(inner, at[gap <= 0])
        self._visit(outer, at[gap > 0])
        near = np.abs(gap) * self.relax <= self._reach(at) + 1e-9
        self._visit(outer, at[(gap <= 0) & near])
        self._visit(inner, at[(gap > 0) & near])

    def _scan(self, rows: np.ndarray, at: np.ndarray) -> None:
        scores = np.round(self.queries[at] @ self.vectors[rows].T, 10)  # equal vectors must tie
        scores[self.own[at][:, None] == self.ids[rows][None, :]] = -np.inf
        better = (scores >= self.scores[at, -1][:, None]).any(axis=1)
        at, scores = at[better], scores[better]
        every = np.concatenate([self.scores[at], scores], axis=1)
        names = np.concatenate([self.found[at], np.broadcast_to(rows, scores.shape)], axis=1)
        best = np.lexsort((names, -every), axis=1)[:, : self.scores.shape[1]]
        self.scores[at] = np.take_along_axis(every, best, axis=1)
        self.found[at] = np.where(np.isneginf(self.scores[at]), -1, np.take_along_axis(names, best, axis=1))


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, id_col: str, vector_col: str, count: int = NEIGHBOURS, relax: float = RELAX
) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the ``count`` rows of ``vectors`` with the largest inner product.

    A query never finds its own id; ties go to the smaller id. Null and zero
    vectors and those with a null or non-finite component take no part. All
    vectors must have one length. Ids must be unique and not null. Work and
    traffic grow with the queries times the shards.
    """
    held, asked = _usable(vectors, id_col, vector_col), _usable(queries, id_col, vector_col)
    sizes = [table.agg(F.count("*")).first()[0] for table in (held, asked)]
    shards, blocks = max(1, -(-sizes[0] // SHARD_ROWS)), max(1, -(-sizes[1] // QUERY_ROWS))
    dealt = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    held = held.select("id", "v", dealt[0].alias("shard"), dealt[1].alias("block"))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    asked = asked.select("id", "v", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), "block")

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        names = {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        if not len(shard) or not len(block):
            return pa.table({n: pa.array([], kind) for n, kind in names.items()})
        tree = VantageTree(*_arrays(shard))
        ids, rows = _arrays(block)
        found, _ = tree.search(ids, rows, count, relax)
        query, place = np.nonzero(found >= 0)
        hit = found[query, place]
        scores = (rows[query] * tree.vectors[hit]).sum(axis=1)
        return pa.table({"query_id": ids[query], "vec_id": tree.ids[hit], "score": scores})

    pairs = held.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block"))
    pairs = pairs.applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return pairs.withColumn("rank", rank).filter(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def _usable(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    whole = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    return table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v")).filter(whole)


def _arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids = table.column("id").to_numpy()
    return ids, table.column("v").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)


def run_nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every embedding whose id is divisible by 20."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.filter("vec_id % 20 = 0"), "vec_id", "embedding")
