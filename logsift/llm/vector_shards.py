"""Vectors in shards of neighbours, past which other vectors are streamed.

A few reference directions are picked from a bounded sample.  Every vector stores its angles to them and lies in a shard of
vectors nearest to one direction; a crowded direction has several shards.  By the triangle inequality for angles, the range of
angles in a shard bounds every score between it and another vector, so a vector is sent only to shards that can matter.
A shard's rows meet in one task and stay there; vectors sent to it pass by in small batches.  So no row of a shard is ever copied,
and a task's memory depends on neither the number of visitors nor that of all vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.llm.storage import stored

#: Rows of a shard at most (about), reference directions, and vectors from which these are picked.
SHARD_ROWS, REFERENCES, SAMPLE_ROWS = 32_768, 12, 10_000
#: Tables up to this many rows are broadcast.
BROADCAST_ROWS = 100_000
#: More than what rounding adds to an angle or a cosine.
SLACK = 1e-6
#: Stands for no score; its negative is an integer too.
NONE = -(1 << 62)

Work = Callable[[pa.Table], tuple[pa.RecordBatch | None, Callable[[pa.RecordBatch], pa.RecordBatch]]]


def sound(column: str = "embedding"):
    """Whether a vector is there and all its components are finite numbers."""
    return F.col(column).isNotNull() & F.coalesce(F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def whole_numbers(column: str, levels: int):
    """``floor(levels * x)`` of every component."""
    return F.transform(column, lambda x: F.floor(x.cast("double") * levels))


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """A list column, all lists of one length, as a two-dimensional array."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of all rows of two integer arrays, exact at any size; those beyond 62 bits count as the nearest such number."""
    most = [np.sqrt((x.astype(np.float64) ** 2).sum(axis=1).max(initial=0)) for x in (a, b)]
    if most[0] * most[1] < 2.0**52:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return np.clip(a.astype(object) @ b.astype(object).T, NONE + 1, -NONE).astype(np.int64)


def sample(rows: DataFrame, size: int = SAMPLE_ROWS) -> np.ndarray:
    """Vectors of the commonest length among at most ``size`` rows, those with the smallest hashes of ``vec_id``."""
    found = [r.vector for r in rows.select("vec_id", "vector").orderBy(F.xxhash64("vec_id"), "vec_id").limit(size).collect()]
    if not found:
        return np.zeros((0, 1))
    lengths = np.array([len(v) for v in found])
    width = np.bincount(lengths).argmax()
    return np.array([v for v in found if len(v) == width], np.float64).reshape((lengths == width).sum(), width)


def directions(vectors: np.ndarray, count: int) -> np.ndarray:
    """Unit vectors, at most ``count``, each the one furthest in angle from those before it."""
    norms = np.linalg.norm(vectors, axis=1)
    units = vectors[norms > 0] / norms[norms > 0, None]
    if not len(units):
        return np.eye(1, vectors.shape[1])
    picked, nearest = [units[0]], units @ units[0]
    while len(picked) < min(count, len(units)) and nearest.min() < 1 - SLACK:
        picked.append(units[nearest.argmin()])
        nearest = np.maximum(nearest, units @ picked[-1])
    return np.array(picked)


def of_width(references: np.ndarray, width: int) -> np.ndarray:
    """The directions, cut or filled with zeros for vectors of another length."""
    out = np.zeros((len(references), width))
    common = min(width, references.shape[1])
    out[:, :common] = references[:, :common]
    norms = np.linalg.norm(out, axis=1)
    if width:
        out[norms == 0, 0] = norms[norms == 0] = 1
    return out / np.maximum(norms, 1e-300)[:, None]


def angles(vectors: np.ndarray, references: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Angles to every direction, one row a vector, and norms; a vector of zeros has angles of 0."""
    norms = np.linalg.norm(vectors.astype(np.float64), axis=1)
    cosines = vectors @ of_width(references, vectors.shape[1]).T / np.where(norms > 0, norms, 1)[:, None]
    return np.where(norms[:, None] > 0, np.arccos(np.clip(cosines, -1, 1)), 0), norms


def score_bounds(own: np.ndarray, norm: np.ndarray, low: np.ndarray, high: np.ndarray, least: np.ndarray,
                 most: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest score between every vector and every set of others, safe against rounding.

    ``own`` and ``norm`` describe the vectors; ``low`` to ``high`` are a set's angles to the directions, ``least`` to ``most`` its norms.
    """
    near, far = np.zeros((len(own), len(low))), np.full((len(own), len(low)), np.pi)
    for k in range(own.shape[1]):
        a = own[:, k, None]
        near = np.maximum(near, np.maximum(a - high[:, k], low[:, k] - a))
        far = np.minimum(far, np.minimum(a + high[:, k], 2 * np.pi - a - low[:, k]))
    top, bottom = np.cos(np.maximum(near - SLACK, 0)) + SLACK, np.cos(np.minimum(far + SLACK, np.pi)) - SLACK
    size = norm[:, None]
    return (size * np.where(bottom < 0, bottom * most, bottom * least) - 1, size * np.where(top > 0, top * most, top * least) + 1)


@dataclass
class Shards:
    """What is known of every shard."""
    references: np.ndarray
    names: np.ndarray
    groups: np.ndarray
    widths: np.ndarray
    low: np.ndarray
    high: np.ndarray
    least: np.ndarray
    most: np.ndarray


def _placed(references: np.ndarray, keep: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch.column("width").to_numpy()
            for width in np.unique(widths):
                part = batch.filter(pa.array(widths == width))
                own, norms = angles(matrix(part.column("vector"), width), references)
                flat = pa.ListArray.from_arrays(pa.array(np.arange(len(own) + 1, dtype=np.int32) * own.shape[1]), pa.array(own.ravel()))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), pa.array(norms), flat, pa.array(own.argmin(axis=1))],
                                                 names=[*keep, "norm", "angles", "nearest"])
    return run


def in_shards(rows: DataFrame, shard_rows: int = SHARD_ROWS, count: int = REFERENCES) -> tuple[DataFrame, Shards]:
    """Deal ``rows`` (``vec_id``, ``vector`` of integers, and ``cluster``, a string that all rows of a shard share) into shards.

    The rows come back with ``width``, ``norm``, ``angles`` and ``shard``.
    """
    references = directions(sample(rows), count)
    rows = rows.withColumn("width", F.size("vector"))
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    placed = stored(rows.mapInArrow(_placed(references, rows.columns), f"{kinds}, norm double, angles array<double>, nearest long"), "vector-angles")
    where = ["cluster", "width", "nearest"]
    sizes = placed.groupBy(*where).agg(F.ceil(F.count("*") / shard_rows).alias("parts"))
    dealt = placed.join(F.broadcast(sizes) if sizes.count() <= BROADCAST_ROWS else sizes, where)
    part = F.pmod(F.xxhash64("vec_id"), "parts")
    dealt = dealt.withColumn("shard", F.concat_ws("/", *where, part)).drop("nearest", "parts")
    ends = [end(F.col("angles")[k]) for end in (F.min, F.max) for k in range(len(references))]
    # A row per shard: about one for every ``shard_rows`` vectors, besides one per cluster and direction.
    known = dealt.groupBy("shard", "cluster", "width").agg(F.array(*ends).alias("ends"), F.min("norm").alias("least"), F.max("norm").alias("most")).collect()
    ends = np.array([r.ends for r in known]).reshape(len(known), 2, len(references))
    return dealt, Shards(references, np.array([r.shard for r in known], object), np.array([r.cluster for r in known], object),
                         np.array([r.width for r in known], np.int64), ends[:, 0], ends[:, 1], np.array([r.least for r in known]), np.array([r.most for r in known]))


def sent(visitors: DataFrame, shards: Shards, same_cluster: bool) -> DataFrame:
    """Copies of ``visitors``, one for every shard other than their own that may hold scores from ``floor`` to ``ceiling``.

    They go to shards of their own cluster only, or of the others only; a null ``floor`` or ``ceiling`` is no limit.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 1000):
                batch = whole.slice(at, 1000)
                own = matrix(batch.column("angles"), len(shards.references))
                lowest, highest = score_bounds(own, batch.column("norm").to_numpy(), shards.low, shards.high, shards.least, shards.most)
                floor, ceiling = (batch.column(c).fill_null(end).to_numpy()[:, None] for c, end in (("floor", NONE), ("ceiling", -NONE)))
                home, cluster = (np.array(batch.column(c).to_pylist(), object)[:, None] for c in ("shard", "cluster"))
                goes = (highest >= floor) & (lowest <= ceiling) & (shards.names != home) & ((shards.groups == cluster) == same_cluster)
                goes &= shards.widths == batch.column("width").to_numpy()[:, None]
                who, to = np.nonzero(goes)
                moved = batch.take(pa.array(who))
                yield moved.set_column(moved.schema.get_field_index("shard"), "shard", pa.array(shards.names[to], pa.string()))
    return visitors.mapInArrow(run, visitors.schema)


def streamed(residents: DataFrame, visitors: DataFrame, work: Work, schema: str, slice_rows: int = 256) -> DataFrame:
    """Let ``visitors`` pass by the ``residents`` of their ``shard``, in slices of at most ``slice_rows``.

    ``work`` gets all residents of one shard.  It returns what follows from them alone, or None, and a function that is called with
    every slice of visitors.
    """
    both = (residents.withColumn("visits", F.lit(False)).unionByName(visitors.withColumn("visits", F.lit(True)), allowMissingColumns=True)
            .repartition("shard").sortWithinPartitions("shard", "visits"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, waiting, visit = None, [], None

        def settled():
            nonlocal visit, waiting
            found, visit = work(pa.Table.from_batches(waiting))
            waiting = []
            return [] if found is None else [found]

        for batch in batches:
            names = batch.column("shard").dictionary_encode()
            codes, kinds = names.indices.to_numpy(), batch.column("visits").to_numpy(zero_copy_only=False)
            cuts = np.r_[0, np.flatnonzero((codes[1:] != codes[:-1]) | (kinds[1:] != kinds[:-1])) + 1, len(batch)]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                if a == b:
                    continue
                name = names.dictionary[codes[a]].as_py()
                if name != now:
                    if waiting:
                        yield from settled()
                    now, visit = name, None
                if not kinds[a]:
                    waiting.append(batch.slice(a, b - a))
                    continue
                if waiting:
                    yield from settled()
                if visit:
                    for at in range(a, b, slice_rows):
                        yield visit(batch.slice(at, min(slice_rows, b - at)))
        if waiting:
            yield from settled()

    return both.mapInArrow(run, schema)


def first_rows(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` greatest scores, ties by the smaller id; ``NONE`` is no score."""
    found = np.flatnonzero(scores > NONE)
    if len(found) > k:
        own = scores[found]
        found = found[own >= np.partition(own, len(own) - k)[len(own) - k]]
    return found[np.lexsort((ids[found], -scores[found]))[:k]]
