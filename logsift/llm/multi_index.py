"""Near-duplicate vectors with an inverted multi-index.

Unit vectors are cut into halves, and each half gets a codebook of its own.  A pair of codes, one of each half, is a cell; so two small
codebooks make a fine grid.  A vector lies in the cell of its nearest codes.  How far it would have to move to lie in another cell is known for each
half, and cells are visited from near to far by both distances together, until those left can hold no more than a set share of
the vectors that are just similar enough.  That distance is measured on sampled vectors, moved by exactly the least similarity.

Each vector rests in its own cell and visits cells that come later in the grid, so a pair meets at most once.  In a cell all similarities are
computed exactly.  A crowded cell is cut into parts, each a task of its own; tasks return numbers of links and just the links that hold
their rows together, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.llm.components import connected_components, with_classes
from logsift.llm.storage import stored
from logsift.llm.vector_shards import BROADCAST_ROWS, matrix, sample, sound, streamed

#: Vectors per cell (about) from which the codebooks' sizes follow, their greatest size, vectors they are fitted on, and rows of a cell's part.
CELL_ROWS, MOST_CODES, SAMPLE_ROWS, PART_ROWS = 4_096, 64, 20_000, 16_384


def units(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1 in double precision, at any scale; zeros stay."""
    wide = vectors.astype(np.float64)
    wide = wide / np.maximum(np.abs(wide).max(axis=1, initial=0), 1e-300)[:, None]
    return wide / np.maximum(np.linalg.norm(wide, axis=1), 1e-300)[:, None]


def codebook(rows: np.ndarray, codes: int, rounds: int = 8) -> np.ndarray:
    """Centres of a k-means clustering; the same for the same rows."""
    centres = rows[np.random.default_rng(0).permutation(len(rows))[:codes]]
    for _ in range(rounds):
        nearest = distances(rows, centres).argmin(axis=1)
        held = np.bincount(nearest, minlength=len(centres)) > 0
        centres = np.array([rows[nearest == k].mean(axis=0) if held[k] else centres[k] for k in range(len(centres))])
    return centres


def distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances but for a term that all centres share."""
    return (centres**2).sum(axis=1) - 2 * rows @ centres.T


def margins(rows: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest code, and how far it would have to move at least for every other code to be as near."""
    squared = distances(rows, centres)
    nearest = squared.argmin(axis=1)
    apart = np.sqrt(np.maximum(((centres[:, None] - centres) ** 2).sum(axis=2), 1e-300))
    out = (squared - squared[np.arange(len(rows)), nearest][:, None]) / (2 * apart[nearest])
    out[np.arange(len(rows)), nearest] = 0
    return nearest, out


class MultiIndex:
    """Two codebooks, and how far from a vector cells are visited."""

    def __init__(self, vectors: np.ndarray, codes: int, cosine: float, recall: float):
        rows = units(vectors)
        self.width, self.half = rows.shape[1], rows.shape[1] // 2
        self.codes = min(codes, len(rows)) if self.half else 1
        self.reach = 0.0
        if self.codes > 1:
            self.books = [codebook(rows[:, :self.half], self.codes), codebook(rows[:, self.half:], self.codes)]
            aside = np.random.default_rng(1).normal(size=rows.shape)
            aside = units(aside - (aside * rows).sum(axis=1)[:, None] * rows)
            moved = cosine * rows + np.sqrt(1 - cosine**2) * aside
            self.reach = float(np.quantile(self.distance_to(rows, self.cells(moved)), recall))

    def cells(self, rows: np.ndarray) -> np.ndarray:
        first, second = (margins(part, book)[0] for part, book in zip((rows[:, :self.half], rows[:, self.half:]), self.books, strict=True))
        return first * self.codes + second

    def distance_to(self, rows: np.ndarray, cells: np.ndarray) -> np.ndarray:
        far = [margins(part, book)[1] for part, book in zip((rows[:, :self.half], rows[:, self.half:]), self.books, strict=True)]
        at = np.arange(len(rows))
        return np.hypot(far[0][at, cells // self.codes], far[1][at, cells % self.codes])

    def visited(self, rows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Each row's own cell, and the cells after it that it visits, from near to far."""
        if self.codes <= 1 or rows.shape[1] != self.width:  # vectors of another length share one cell
            return np.zeros(len(rows), np.int64), [np.zeros(0, np.int64)] * len(rows)
        (a, far_a), (b, far_b) = (margins(part, book) for part, book in zip((rows[:, :self.half], rows[:, self.half:]), self.books, strict=True))
        own, visits = a * self.codes + b, []
        for cell, first, second in zip(own, far_a, far_b, strict=True):
            together = np.add.outer(first**2, second**2).ravel()
            near = np.flatnonzero(together <= self.reach**2)
            near = near[near > cell]
            visits.append(near[np.argsort(together[near], kind="stable")])
        return own, visits


def _coded(index: MultiIndex):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths, labels = batch.column("width").to_numpy(), batch.column("label").to_pylist()
            for width in np.unique(widths):
                at = np.flatnonzero(widths == width)
                part = batch.take(pa.array(at))
                vectors = matrix(part.column("vector"), width)
                own, visits = index.visited(units(vectors))
                keys = [blake2b(f"{labels[i]}/{width}/".encode() + row.tobytes(), digest_size=16).digest()
                        for i, row in zip(at, vectors.astype(np.float64) + 0.0, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(keys, pa.binary()), pa.array(own), pa.array(visits, pa.list_(pa.int64()))],
                    names=[*part.schema.names, "same", "cell", "visits"])
    return run


def spanning(found: np.ndarray, group: np.ndarray) -> list[tuple[int, int]]:
    """Links ``(row, column)`` of the marked ones that connect as much as all of them do.

    ``group`` says which columns hang together already and is brought up to date.
    """
    links = []
    for row in np.flatnonzero(found.any(axis=1)):
        joined, columns = np.unique(group[found[row]], return_index=True)
        links += [(row, column) for column in np.flatnonzero(found[row])[columns]]
        if len(joined) > 1:
            group[np.isin(group, joined)] = joined[0]
    return links


def _compared(cosine: float, slice_rows: int = 512):
    """Links between the rows of a part, and with every row that visits it: numbers ``(a, null, links)`` and links ``(a, b, 0)``."""
    def answer(ids: np.ndarray, counts: np.ndarray, links: list[tuple[int, int]]) -> pa.RecordBatch:
        some = counts > 0
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.RecordBatch.from_arrays(
            [pa.array(np.r_[ids[some], a]), pa.array(np.r_[np.zeros(some.sum(), np.int64), b], mask=np.arange(some.sum() + len(a)) < some.sum()),
             pa.array(np.r_[counts[some], np.zeros(len(a), np.int64)])], names=["a", "b", "links"])

    def work(rows: pa.Table):
        ids, weights = rows.column("first_id").to_numpy(), rows.column("copies").to_numpy()
        width = rows.column("width")[0].as_py()
        own = units(matrix(rows.column("vector"), width))
        counts, links, group = np.zeros(len(ids), np.int64), [], np.arange(len(ids))
        for at in range(0, len(ids), slice_rows):
            near = own[at:at + slice_rows] @ own.T >= cosine
            near[np.arange(len(near)), np.arange(at, at + len(near))] = False
            counts[at:at + slice_rows] = near @ weights
            links += [(ids[at + r], ids[c]) for r, c in spanning(near, group)]

        def visit(visitors: pa.RecordBatch) -> pa.RecordBatch:
            near = units(matrix(visitors.column("vector"), width)) @ own.T >= cosine
            names = visitors.column("first_id").to_numpy()
            return answer(np.r_[names, ids], np.r_[near @ weights, visitors.column("copies").to_numpy() @ near],
                          [(names[r], ids[c]) for r, c in spanning(near, group)])
        return answer(ids, counts, links), visit
    return work


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.93, recall: float = 0.998, codes: int | None = None,
                           part_rows: int = PART_ROWS) -> DataFrame:
    """``(vec_id, n_links, component_id)`` for every row of ``vectors`` (``vec_id``, ``label``, ``embedding``; other columns are ignored).

    Rows of one label are linked where the cosine of their vectors is at least ``cosine``; ``n_links`` is the number of other rows linked with a row,
    ``component_id`` the smallest ``vec_id`` that links reach.  No less similar rows are ever linked.  Of the pairs that are just similar enough about
    the share ``recall`` is found, of more similar ones more, and of equal vectors all.  Vectors of different lengths aren't linked.

    Rows without a label or vector, with a null or non-finite component, or with zeros only, stay alone.  A repeated row is a row of its own,
    linked with the other; different vectors under one ``vec_id`` count as one.  A null ``vec_id`` stays alone, without a component.

    ``codes`` sets the size of both codebooks; it follows from the number of rows otherwise.
    """
    fit = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & sound()
           & F.coalesce(F.exists("embedding", lambda x: x != 0), F.lit(False)))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), "embedding", fit.alias("fit"))
    usable = rows.filter("fit").select("vec_id", "label", F.col("embedding").alias("vector"), F.size("embedding").alias("width"))
    codes = codes or min(MOST_CODES, int(np.ceil(np.sqrt(usable.count() / CELL_ROWS))) or 1)
    index = MultiIndex(sample(usable, SAMPLE_ROWS), codes, cosine, recall)
    kind = usable.schema["vector"].dataType.simpleString()
    coded = stored(usable.mapInArrow(_coded(index), f"vec_id long, label string, vector {kind}, width int, same binary, cell long, visits array<long>"),
                   "vector-cells")

    # Equal vectors are compared as one; the row with the smallest id stands for them.
    firsts = coded.groupBy("same").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    alone = (coded.join(firsts.withColumn("vec_id", F.col("first_id")), ["same", "vec_id"]).dropDuplicates(["same", "vec_id"])
             .drop("vec_id"))
    alone = stored(alone, "distinct-vectors")
    where = ["label", "width", "cell"]
    cells = alone.groupBy(*where).agg(F.ceil(F.count("*") / part_rows).alias("parts"))
    cells = F.broadcast(cells) if cells.count() <= BROADCAST_ROWS else cells
    placed = alone.join(cells, where).withColumn("part", F.pmod(F.xxhash64("same"), "parts"))
    shard = F.concat_ws("/", "width", "cell", "part", "label").alias("shard")
    carried = ["first_id", "copies", "width", "vector"]
    residents = placed.select(*carried, shard)
    later = placed.filter("part < parts - 1").withColumn("part", F.explode(F.expr("sequence(part + 1, parts - 1)"))).select(*carried, shard)
    others = (alone.drop("cell").withColumn("cell", F.explode("visits")).join(cells, where)
              .withColumn("part", F.explode(F.expr("sequence(0L, parts - 1)"))).select(*carried, shard))
    met = stored(streamed(residents, later.unionByName(others), _compared(cosine), "a long, b long, links long"), "vector-links")

    counts = met.filter("b IS NULL").groupBy(F.col("a").alias("first_id")).agg(F.sum("links").alias("links"))
    found = connected_components(met.filter("b IS NOT NULL").select("a", "b")).withColumnRenamed("node", "first_id")
    classes = stored(firsts.join(counts, "first_id", "left").join(found, "first_id", "left").select(
        "same", "copies", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first_id").alias("component_id")),
        "vector-classes")
    linked = with_classes(coded.select("vec_id", "same"), classes, "same").select("vec_id", "n_links", "component_id")
    return linked.unionByName(rows.filter(~F.col("fit")).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")))
