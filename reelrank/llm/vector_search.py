"""Exact nearest vectors by inner product, from one KD-tree per shard.

Each shard's tree splits at the median of its widest dimension and keeps the tight box of every node.  A search
visits the node whose box allows the highest score first and stops when no box left can reach the
k-th best score found.  Every query searches the shard it lies in first; its k-th score there then
travels with it to all other shards, which return only what can still rank.
"""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.llm.corpus import materialised, table

#: Vectors of a shard, queries of a block, vectors of a leaf.
SHARD, BLOCK, LEAF = 25_000, 10_000, 1024
FOUND = "query_id long, vec_id long, score long"
EXACT = 2.0 ** 53


class KdTree:
    """A KD-tree over integer vectors for exact inner-product search."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf: int = LEAF):
        order, nodes, todo = np.arange(len(ids)), [], [(0, len(ids))]
        self.children: list[int] = []
        while todo:  # breadth first: the children of a node stand next to each other
            nodes.append(todo[0])
            start, end = todo.pop(0)
            if end - start <= leaf:
                self.children.append(-1)
                continue
            part = vectors[order[start:end]]
            wide = int(np.argmax(part.max(0) - part.min(0)))
            middle = (end - start) // 2
            order[start:end] = order[start:end][np.argpartition(part[:, wide], middle)]
            self.children.append(len(nodes) + len(todo))
            todo += [(start, start + middle), (start + middle, end)]
        self.ids, self.vectors, self.nodes = ids[order], vectors[order], nodes
        self.low = np.array([self.vectors[a:b].min(0) for a, b in nodes])
        self.high = np.array([self.vectors[a:b].max(0) for a, b in nodes])

    def search(self, queries: np.ndarray, own_ids: np.ndarray, bounds: np.ndarray, k: int) -> list[tuple]:
        """Ids and scores of each query's ``k`` best vectors with at least its bound; ties go to the smaller id."""
        limits = np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T
        return [self._one(q, own, limit.tolist(), bound, k)
                for q, own, limit, bound in zip(queries, own_ids, limits, bounds)]

    def _one(self, query, own, limit, bound, k) -> tuple[np.ndarray, np.ndarray]:
        best_ids, best = np.zeros(0, np.int64), np.zeros(0, query.dtype)
        heap = [(-limit[0], 0)]
        while heap and -heap[0][0] >= bound:
            node = heappop(heap)[1]
            child = self.children[node]
            if child >= 0:
                heappush(heap, (-limit[child], child))
                heappush(heap, (-limit[child + 1], child + 1))
                continue
            start, end = self.nodes[node]
            score = self.vectors[start:end] @ query
            good = np.flatnonzero((score >= bound) & (self.ids[start:end] != own))
            if len(good):
                best_ids = np.concatenate((best_ids, self.ids[start:end][good]))
                best = np.concatenate((best, score[good]))
                if len(best) >= k:
                    first = np.lexsort((best_ids, -best))[:k]
                    best_ids, best = best_ids[first], best[first]
                    bound = max(bound, best[-1])
        return best_ids, best


def scaled(vector: Column, scale: int = 64) -> Column:
    """Each component as ``floor(scale * x)``; null if the vector is null or a component isn't finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def nearest(vectors: DataFrame, is_query: Column, k: int, shard: int = SHARD, block: int = BLOCK) -> DataFrame:
    """The ``k`` highest inner products of every query with all other vectors.

    ``vectors`` has ``vec_id`` and the integer array ``v``; null vectors or ids take no part, and vectors of
    different length are not compared.  Returns ``query_id``, ``rank``, ``vec_id``, ``score``; ties go
    to the smaller id.
    """
    usable = vectors.where("v is not null and vec_id is not null").select(
        "vec_id", "v", F.size("v").alias("dim"), is_query.alias("asks"))
    n, asking = usable.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = -(-n // shard) or 1, -(-asking // block) or 1
    placed = usable.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
    queries = placed.where("asks").withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int"))
    targets = placed.select("vec_id", "v", "dim", "shard", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)
        asked, held = np.stack(left["v"]), np.stack(right["v"])
        largest = float(np.abs(asked).max(initial=0)) * float(np.abs(held).max(initial=0)) * max(1, asked.shape[1])
        kind = np.float64 if largest < EXACT else np.int64
        tree = KdTree(right["vec_id"].to_numpy(), held.astype(kind))
        found = tree.search(asked.astype(kind), left["vec_id"].to_numpy(), left["bound"].to_numpy(np.float64), k)
        return pd.DataFrame({"query_id": np.repeat(left["vec_id"].to_numpy(), [len(i) for i, _ in found]),
                             "vec_id": np.concatenate([i for i, _ in found]),
                             "score": np.concatenate([s for _, s in found]).astype(np.int64)})

    def searched(asked: DataFrame) -> DataFrame:
        # New column identities, as both sides descend from the same table.
        held = targets.toDF(*targets.columns)
        return (asked.toDF(*asked.columns).groupBy("dim", "shard", "block").cogroup(held.groupBy("dim", "shard", "block"))
                .applyInPandas(search, FOUND))

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = searched(queries.withColumn("bound", F.lit(float("-inf"))))
    if shards > 1:
        found = materialised(found)
        kth = (found.withColumn("n", F.row_number().over(best)).where(F.col("n") == k)
               .select(F.col("query_id").alias("vec_id"), F.col("score").cast("double").alias("bound")))
        others = F.filter(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: s != F.col("home"))
        travelling = (queries.join(kth, "vec_id", "left").withColumnRenamed("shard", "home")
                      .select("vec_id", "v", "dim", "block", F.coalesce("bound", F.lit(float("-inf"))).alias("bound"),
                              F.explode(others).alias("shard")))
        found = found.unionByName(searched(travelling))
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all embeddings."""
    vectors = table(spark, data_dir, "embeddings").select("vec_id", scaled(F.col("embedding")).alias("v"))
    return nearest(vectors, F.col("vec_id") % 20 == 0, 20)
