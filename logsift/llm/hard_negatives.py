"""Hard negatives for contrastive training: rows of another label that score just below an anchor's positives.

Every vector stores its angles to a few reference directions.  For an anchor these give an interval of cosines, and with the
norms an interval of scores, first for whole shards, then for blocks of a shard's rows in the order of their angle.  Only blocks whose
interval meets the scores that are asked for are scored, in exact integers.  The positives are found first: those in the anchor's
own shard set the least score that another shard must be able to reach.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from logsift.llm.storage import stored
from logsift.llm.vector_shards import (NONE, SHARD_ROWS, first_rows, in_shards, matrix, products, score_bounds, sent, sound, streamed,
                                       whole_numbers)

#: Rows that are scored or left out together.
BLOCK_ROWS = 128


class Blocks:
    """A shard's rows in the order of their widest angle, cut into blocks with known angles and norms."""

    def __init__(self, rows: pa.Table, block_rows: int):
        self.width = rows.column("width")[0].as_py()
        ids = rows.column("vec_id").to_numpy()
        vectors, own = matrix(rows.column("vector"), self.width), matrix(rows.column("angles"), len(rows.column("angles")[0]))
        order = np.lexsort((ids, own[:, np.ptp(own, axis=0).argmax()]))
        same = (ids[order][1:] == ids[order][:-1]) & (vectors[order][1:] == vectors[order][:-1]).all(axis=1)
        order = order[np.r_[True, ~same]]  # a repeated row counts once
        self.ids, self.vectors = ids[order], vectors[order]
        self.cuts = np.arange(0, len(order), block_rows)
        own, norms = own[order], rows.column("norm").to_numpy()[order]
        self.ends = [np.minimum.reduceat(own, self.cuts), np.maximum.reduceat(own, self.cuts),
                     np.minimum.reduceat(norms, self.cuts), np.maximum.reduceat(norms, self.cuts)]

    def scores(self, anchors: pa.RecordBatch, floor: np.ndarray, ceiling: np.ndarray) -> np.ndarray:
        """Scores of all anchors with all rows; ``NONE`` in blocks out of reach of ``floor`` to ``ceiling``, and with the anchor itself."""
        vectors, own = matrix(anchors.column("vector"), self.width), matrix(anchors.column("angles"), self.ends[0].shape[1])
        lowest, highest = score_bounds(own, anchors.column("norm").to_numpy(), *self.ends)
        near = (highest >= floor[:, None]) & (lowest <= ceiling[:, None])
        out = np.full((len(vectors), len(self.ids)), NONE)
        for k in np.flatnonzero(near.any(axis=0)):
            who, rows = np.flatnonzero(near[:, k]), slice(self.cuts[k], self.cuts[k] + self.cuts[1] if len(self.cuts) > 1 else None)
            out[who, rows] = products(vectors[who], self.vectors[rows])
        out[anchors.column("vec_id").to_numpy()[:, None] == self.ids] = NONE
        return out


def _limits(anchors: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return anchors.column("floor").fill_null(NONE).to_numpy(), anchors.column("ceiling").fill_null(-NONE).to_numpy()


def _table(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    columns = np.array(rows, np.int64).reshape(-1, len(names)).T
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)


def _best(k: int, block_rows: int):
    """The ``k`` best rows of a shard for every anchor, from its ``floor`` up."""
    def work(rows: pa.Table):
        blocks = Blocks(rows, block_rows)

        def visit(anchors: pa.RecordBatch) -> pa.RecordBatch:
            floor, ceiling = _limits(anchors)
            found = []
            for anchor, least, scores in zip(anchors.column("vec_id").to_pylist(), floor, blocks.scores(anchors, floor, ceiling), strict=True):
                scores[scores < least] = NONE
                found += [(anchor, blocks.ids[i], scores[i]) for i in first_rows(scores, blocks.ids, k)]
            return _table(found, ["anchor_id", "vec_id", "score"])
        return None, visit
    return work


def _within(k: int, window: tuple[int, int], block_rows: int):
    """For every anchor and positive, the ``k`` best rows of a shard among those in the positive's window."""
    low, high = window

    def work(rows: pa.Table):
        blocks = Blocks(rows, block_rows)

        def visit(anchors: pa.RecordBatch) -> pa.RecordBatch:
            found = []
            every = blocks.scores(anchors, *_limits(anchors))
            for anchor, positives, scores in zip(anchors.column("vec_id").to_pylist(), anchors.column("positives").to_pylist(), every, strict=True):
                near = np.flatnonzero(scores > NONE)
                scores, ids = scores[near], blocks.ids[near]
                for positive in positives:
                    # floor(high * p / 100) and ceil(low * p / 100) in whole numbers
                    upto, start = high * positive["score"] // 100, -(-low * positive["score"] // 100)
                    inside = np.where((scores >= start) & (scores <= upto), scores, NONE)
                    found += [(anchor, positive["vec_id"], positive["score"], ids[i], scores[i]) for i in first_rows(inside, ids, k)]
            return _table(found, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])
        return None, visit
    return work


def _ranked(rows: DataFrame, by: list[str], row_id: str, score: str, k: int) -> DataFrame:
    order = F.row_number().over(W.partitionBy(*by).orderBy(F.desc(score), row_id))
    return rows.withColumn("rank", order).filter(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95),
                        levels: int = 256, shard_rows: int = SHARD_ROWS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for the rows that ``is_anchor`` selects.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; other columns are ignored.  A score is the inner product of
    ``floor(levels * x)`` over the components.  An anchor's positives are the best ``positives`` other rows of its label.  For each, the best
    ``negatives`` rows of another label are returned whose score is from ``window[0]`` to ``window[1]`` percent of the positive's.  Ties go to
    the smaller ``vec_id``.  A positive without such rows, as one of negative score, gives none.

    Rows without ``vec_id``, label or vector, or with a null or non-finite component, take no part.  Vectors of different lengths are
    never compared.  A repeated row counts once; different rows under one ``vec_id`` are never matches of each other.
    """
    rows = (vectors.filter("vec_id IS NOT NULL AND label IS NOT NULL").filter(sound())
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("cluster"),
                    whole_numbers("embedding", levels).alias("vector"), F.coalesce(F.expr(is_anchor), F.lit(False)).alias("asks")))
    placed, shards = in_shards(rows, shard_rows)
    anchors = (placed.filter("asks").distinct().withColumn("floor", F.lit(None).cast("long")).withColumn("ceiling", F.lit(None).cast("long")))
    residents = placed.drop("asks")

    found = "anchor_id long, vec_id long, score long"
    home = stored(streamed(residents, anchors, _best(positives, block_rows), found), "positives-at-home")
    reached = (home.groupBy("anchor_id").agg(F.count("*").alias("n"), F.min("score").alias("least"))
               .filter(F.col("n") >= positives).select(F.col("anchor_id").alias("vec_id"), "least"))
    seeking = anchors.join(reached, "vec_id", "left").withColumn("floor", F.col("least")).drop("least")
    away = streamed(residents, sent(seeking, shards, same_cluster=True), _best(positives, block_rows), found)
    best = _ranked(home.unionByName(away).distinct(), ["anchor_id"], "vec_id", "score", positives)

    low, high = window
    pairs = (best.filter("score >= 0").groupBy("anchor_id")
             .agg(F.sort_array(F.collect_list(F.struct("score", "vec_id"))).alias("positives"), F.min("score").alias("worst"), F.max("score").alias("top"))
             .withColumnRenamed("anchor_id", "vec_id"))
    asking = stored(anchors.join(pairs, "vec_id").withColumn("floor", F.floor(F.col("worst") / 100 * low)).withColumn("ceiling", F.ceil(F.col("top") / 100 * high))
                    .drop("worst", "top"), "anchors")
    mined = streamed(residents, sent(asking, shards, same_cluster=False), _within(negatives, window, block_rows),
                     "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return (_ranked(mined.distinct(), ["anchor_id", "positive_id"], "negative_id", "negative_score", negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
