"""Exact search for the k largest inner products with pairs of cover trees.

Vectors lie in shards of neighbours, and queries are sent to them: first to their own shard, whose k-th best score every other shard must be able to
beat, then to those that can.  In a task both sides are indexed by cover trees, whose nodes have a centre and a radius that covers
all vectors below.  Two nodes bound every product between their vectors; a pair is left out when that bound is below the worst
k-th score so far among the node's queries.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from logsift.llm.storage import stored
from logsift.llm.vector_shards import NONE, SHARD_ROWS, in_shards, matrix, products, sent, sound, streamed, whole_numbers

#: Queries that search a shard together, vectors in a leaf of a tree, and how much smaller radii get per level.
BLOCK_ROWS, LEAF_ROWS, SHRINK = 4_096, 256, 0.7


@dataclass
class Node:
    centre: np.ndarray
    radius: float
    rows: np.ndarray
    children: list[Node]


def cover_tree(vectors: np.ndarray, rows: np.ndarray | None = None, leaf_rows: int = LEAF_ROWS) -> Node:
    """A node over ``rows`` of ``vectors``.  Its children's centres lie further apart than the radius that covers their vectors.

    Where that would take more than a few children, as among vectors all equally far apart, the node stays a leaf.
    """
    rows = np.arange(len(vectors)) if rows is None else rows
    own = vectors[rows]
    centre = own[0]
    distance = np.linalg.norm(own - centre, axis=1)
    node = Node(centre, float(distance.max()), rows, [])
    if len(rows) <= leaf_rows or node.radius == 0:
        return node
    reach, most = node.radius * SHRINK, max(8, len(rows) // leaf_rows * 4)
    nearest, owner, count = distance, np.zeros(len(rows), np.int64), 1
    while nearest.max() > reach and count < most:
        far = np.linalg.norm(own - own[nearest.argmax()], axis=1)
        closer = far < nearest
        owner[closer], nearest = count, np.minimum(nearest, far)
        count += 1
    sizes = np.bincount(owner, minlength=count)
    if count == 1 or sizes.max() == len(rows):
        return node
    node.children = [cover_tree(vectors, rows[owner == k], leaf_rows) for k in range(count) if sizes[k]]
    return node


def search(queries: np.ndarray, query_ids: np.ndarray, tree: Node, vectors: np.ndarray, ids: np.ndarray, k: int,
           floor: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of each query's ``k`` best vectors, ties to the smaller id, never the query itself.

    ``tree`` is the cover tree of ``vectors``.  Where there are fewer, or they score less than the query's ``floor``, scores are ``NONE``.
    """
    best = np.full((len(queries), k), NONE)
    names = np.full((len(queries), k), np.iinfo(np.int64).max)
    floor = np.full(len(queries), NONE) if floor is None else floor
    if not len(queries) or not len(vectors):
        return best, names

    def compare(rows: np.ndarray, v: Node) -> None:
        scores = products(queries[rows], vectors[v.rows])
        own = ids[v.rows]
        scores[query_ids[rows][:, None] == own] = NONE
        take = min(k, len(own))
        least = np.partition(scores, len(own) - take, axis=1)[:, len(own) - take]
        for i, row in enumerate(rows):
            near = np.flatnonzero((scores[i] >= max(least[i], best[row, -1], floor[row])) & (scores[i] > NONE))
            if len(near):
                both, found = np.r_[best[row], scores[i, near]], np.r_[names[row], own[near]]
                order = np.lexsort([found, -both])[:k]
                best[row], names[row] = both[order], found[order]

    def bound(q: Node, v: Node) -> float:
        a, b = np.linalg.norm(q.centre), np.linalg.norm(v.centre)
        return float(q.centre @ v.centre) + a * v.radius + b * q.radius + q.radius * v.radius + 1e-3 + 1e-9 * a * b

    def visit(q: Node, v: Node) -> None:
        if bound(q, v) < np.maximum(best[q.rows, -1], floor[q.rows]).min():
            return
        if not q.children and not v.children:
            for at in range(0, len(q.rows), LEAF_ROWS):
                compare(q.rows[at:at + LEAF_ROWS], v)
        elif q.children and (not v.children or q.radius > v.radius):
            for child in q.children:
                visit(child, v)
        else:
            for child in sorted(v.children, key=lambda c: -bound(q, c)):
                visit(q, child)

    visit(cover_tree(queries), tree)
    return best, names


def _searched(k: int):
    """The best rows of a shard for every query that comes by."""
    def work(rows: pa.Table):
        width = rows.column("width")[0].as_py()
        vectors, ids = matrix(rows.column("vector"), width), rows.column("vec_id").to_numpy()
        order = np.lexsort((*vectors.T, ids))
        same = (ids[order][1:] == ids[order][:-1]) & (vectors[order][1:] == vectors[order][:-1]).all(axis=1)
        order = order[np.r_[True, ~same]]  # a repeated row counts once
        vectors, ids = vectors[order], ids[order]
        tree = cover_tree(vectors.astype(np.float64))

        def visit(queries: pa.RecordBatch) -> pa.RecordBatch:
            names = queries.column("vec_id").to_numpy()
            scores, found = search(matrix(queries.column("vector"), width), names, tree, vectors, ids, k, queries.column("floor").fill_null(NONE).to_numpy())
            some = scores.ravel() > NONE
            return pa.RecordBatch.from_arrays([pa.array(np.repeat(names, k)[some]), pa.array(found.ravel()[some]), pa.array(scores.ravel()[some])],
                                              names=["query_id", "vec_id", "score"])
        return None, visit
    return work


def top_k(vectors: DataFrame, is_query: str, k: int = 5, levels: int = 256, shard_rows: int = SHARD_ROWS,
          block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each row that ``is_query`` selects, the ``k`` other rows of highest score.

    ``vectors`` has ``vec_id`` and ``embedding``; the score is the inner product of ``floor(levels * x)`` over the
    components.  Ties go to the smaller ``vec_id``.  Vectors that are null or hold null or non-finite components take no
    part, nor do those without ``vec_id``; vectors of different lengths are never compared.  Of equal rows with one ``vec_id``
    one counts; different vectors under one ``vec_id`` are never matches of each other, and share one list of matches.
    """
    rows = vectors.filter("vec_id IS NOT NULL").filter(sound()).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.lit("").alias("cluster"), whole_numbers("embedding", levels).alias("vector"),
        F.coalesce(F.expr(is_query), F.lit(False)).alias("asks"))
    placed, shards = in_shards(rows, shard_rows)
    residents = placed.select("vec_id", "width", "vector", "shard")
    asked = placed.filter("asks").distinct().withColumn("floor", F.lit(None).cast("long")).withColumn("ceiling", F.lit(None).cast("long"))
    found = "query_id long, vec_id long, score long"
    home = stored(streamed(residents, asked, _searched(k), found, block_rows), "matches-at-home")
    reached = (home.distinct().groupBy("query_id").agg(F.count_distinct("vec_id").alias("n"), F.min("score").alias("least"))
               .filter(F.col("n") >= k).select(F.col("query_id").alias("vec_id"), "least"))
    seeking = asked.join(reached, "vec_id", "left").withColumn("floor", F.col("least")).drop("least")
    away = streamed(residents, sent(seeking, shards, same_cluster=True), _searched(k), found, block_rows)
    best = home.unionByName(away).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", order).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
