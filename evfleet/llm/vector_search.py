"""Exact search for the vectors with the largest inner products, by KD-trees.

Vectors are dealt into shards. Each shard builds a KD-tree by median splits
and knows the tight box around each node, from which follows the largest
inner product that a query can have inside. A query walks down the tree, the
most promising node first, and stops at the first bound below its kth best
score. It searches one shard first and takes the kth score found there along
to all others.
"""

from __future__ import annotations

from heapq import heappop, heappush
from itertools import count
from math import inf

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evfleet.llm.stored import stored
from evfleet.sources.tables import read_table

#: Vectors in a shard, in a leaf, and queries that meet a shard in one task.
SHARD, LEAF, QUERIES = 8192, 256, 4096


#: Stands for "no kth score known yet".
NO_FLOOR = -(2**63)


class Tree:
    """A KD-tree: every node is halved at the median of its widest dimension.

    ``low`` and ``high`` are the corners of the tight box around each node's
    vectors. ``halves`` names a node's two children, and is None for a leaf,
    whose vectors are ``rows``. Node 0 is the root.
    """

    def __init__(self, vectors: np.ndarray, least: int = LEAF):
        self.low, self.high, self.halves, self.rows = [], [], [], [np.arange(len(vectors))]
        for node in count():
            if node == len(self.rows):
                break
            rows = self.rows[node]
            own = vectors[rows]
            self.low.append(own.min(axis=0))
            self.high.append(own.max(axis=0))
            if len(rows) <= least or not own.size:
                self.halves.append(None)
                continue
            order = np.argpartition(own[:, int(np.argmax(self.high[node] - self.low[node]))], len(rows) // 2)
            self.halves.append((len(self.rows), len(self.rows) + 1))
            self.rows += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]]


def search_shard(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, floors: list[int], k: int):
    """The k best (query number, id, score) of each query; equal scores go to smaller ids.

    ``vectors`` and ``queries`` hold whole numbers, as floats where every
    inner product is exact in them and as Python integers where not. Scores
    below a query's floor, its kth best score elsewhere, are left out.
    """
    tree = Tree(vectors)
    for number, (query, floor) in enumerate(zip(queries, floors)):
        up, down = np.maximum(query, 0), np.minimum(query, 0)
        best_ids, best, kth = np.zeros(0, ids.dtype), np.zeros(0, vectors.dtype), -inf if floor == NO_FLOOR else floor
        waiting = [(-inf, 0)]  # the node whose box allows the largest product comes first
        while waiting:
            bound, node = heappop(waiting)
            if -bound < kth:
                break
            if tree.halves[node]:
                for half in tree.halves[node]:
                    bound = up @ tree.high[half] + down @ tree.low[half]
                    if bound >= kth:
                        heappush(waiting, (-bound, half))
                continue
            rows = tree.rows[node]
            scores = vectors[rows] @ query
            near = (scores >= kth) & (ids[rows] != query_ids[number])
            best_ids, best = np.append(best_ids, ids[rows][near]), np.append(best, scores[near])
            order = np.lexsort((best_ids, -best))[:k]
            best_ids, best = best_ids[order], best[order]
            if len(best) == k:
                kth = max(kth, best[-1])
        yield from zip([number] * len(best), best_ids, best)


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """For each query, the k vectors with the largest inner product: query_id, rank, vec_id, score.

    Both tables have vec_id and ``components``, an array of whole numbers (long). A
    query never finds its own vec_id. Equal scores go to smaller ids;
    queries with fewer than k others get them all. Vectors that are null or
    hold nulls take no part, and only vectors of equal length are compared. Scores beyond
    64 bits are held at the largest or smallest long.
    """
    own = F.col("components").isNotNull() & ~F.exists("components", F.isnull)
    vectors, queries = (
        t.filter(own).select("vec_id", "components", F.size("components").alias("_size")) for t in (vectors, queries)
    )
    counts = vectors.groupBy("_size").agg(F.ceil(F.count("*") / SHARD).cast("int").alias("_shards"))
    asked = queries.groupBy("_size").agg(F.ceil(F.count("*") / QUERIES).cast("int").alias("_blocks"))
    shards = counts.join(asked, "_size")  # one row for each vector length
    place = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = vectors.join(shards, "_size").withColumn("_shard", place("_shards")).withColumn("_block", every("_blocks"))
    right = queries.join(shards, "_size").withColumn("_block", place("_blocks")).withColumn("_shard", every("_shards"))

    def search(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
        a, b = (np.stack(c.to_list()).astype(np.int64) for c in (rows["components"], asked["querycomponents"]))
        largest = [float(np.abs(x.astype(float)).max(initial=0)) for x in (a, b)]
        exact = float if largest[0] * largest[1] * max(1, a.shape[1]) < 2**53 else object
        ids = asked["queryvec_id"].to_numpy()
        floors = asked["query_floor"].tolist()
        found = list(search_shard(rows["vec_id"].to_numpy(), a.astype(exact), ids, b.astype(exact), floors, k))
        scores = [min(max(int(score), -(2**63)), 2**63 - 1) for _, _, score in found]
        return pd.DataFrame({"query_id": [ids[n] for n, _, _ in found], "vec_id": [i for _, i, _ in found], "score": scores}).astype("int64")

    keys = ["_size", "_shard", "_block"]

    def searched(left: DataFrame, right: DataFrame) -> DataFrame:
        right = right.toDF(*(f"query{name}" for name in right.columns))
        pairs = left.groupBy(*keys).cogroup(right.groupBy(*(f"query{key}" for key in keys)))
        return pairs.applyInPandas(search, "query_id long, vec_id long, score long")

    def ranked(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)

    first = F.col("_shard") == F.col("_block") % F.col("_shards")
    begun = stored(searched(left.filter(first), right.filter(first).withColumn("_floor", F.lit(NO_FLOOR))), "first-shard")
    floors = ranked(begun).filter(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("_floor"))
    going = right.filter(~first).join(floors, "vec_id", "left").select(*right.columns, F.coalesce("_floor", F.lit(NO_FLOOR)).alias("_floor"))
    return ranked(begun.unionByName(searched(left.filter(~first), going))).select("query_id", "rank", "vec_id", "score")


def nearest_vectors_at(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth vector, over components in steps of 1/256."""
    vectors = read_table(spark, root, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    whole = vectors.filter(finite).select("vec_id", steps.alias("components"))
    return top_inner_products(whole, whole.filter("vec_id % 50 = 0"))
