"""Near-duplicate documents: fast similarity sketches, banding, then exact comparison of shingle sets.

1. Every document gets its set of word shingles and a sketch of it.  A sketch has a fixed number of bins.
   In round after round all shingles are thrown into the bins with fresh hashes, a bin keeping its smallest
   (round, hash); as many further rounds then serve one bin each.  So no bin stays empty, however
   small the set, and the share of equal bins of two sketches concentrates around the similarity of the sets.
2. Documents with equal sets form a class, of which only the smallest id goes on.
3. Bins are cut into bands.  Documents that agree on a band have their sketches compared, a byte a bin; those that look at all similar
   enough are linked, and what hangs together through such links forms a candidate group.  So chance matches link nothing.
4. In each candidate group the full sets are compared.  Groups too large for one task are cut into parts, and each
   pair of parts is compared in a task of its own; a task returns links that hold its rows together, not all pairs.
5. Components of the confirmed links are the near-duplicate groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.llm.components import connected_components, with_classes
from logsift.llm.storage import stored
from logsift.llm.words import WHITE_SPACE, mixed, shingle_sets, split_words, text_slices

#: Bands and bins per band.  Two sets of similarity 0.8 miss all bands with a chance of 1 in 10,000.
BANDS, BAND_BINS = 50, 8
#: Shingles that one task compares at once, about eight bytes each, and sketches.
PART_SHINGLES, PART_SKETCHES = 1_000_000, 20_000
#: How much less than asked for the share of equal bins may be.  With 400 bins it is seven times the deviation of a share of 0.8.
LENIENCE = 0.15

_SKETCHED = "doc_id long, n_shingles long, set_key binary, bands array<long>, marks binary"


def sketch(values: np.ndarray, first: np.ndarray, bins: int) -> np.ndarray:
    """One row of ``bins`` filled coordinates per set; a set without members has the largest number everywhere."""
    n = len(first) - 1
    empty = np.uint64(2**64 - 1)
    out = np.full(n * bins, empty)
    sizes = np.diff(first)
    owner = np.repeat(np.arange(n), sizes)
    low, shift = np.uint64(0xFFFFFFFF), np.uint64(32)
    left, by = values, owner
    for k in range(bins):
        if not len(left):
            return out.reshape(n, bins)
        h = mixed(left ^ np.uint64(k * 0x9E3779B97F4A7C15 % 2**64))
        place = ((h >> shift) * np.uint64(bins) >> shift).astype(np.int64)
        np.minimum.at(out, by * bins + place, np.uint64(k << 32) | (h & low))
        if k < 8 or k % 8 == 0:
            open_ = (out.reshape(n, bins) == empty).any(axis=1)
            keep = open_[by]
            left, by = left[keep], by[keep]
    for at in np.flatnonzero((out == empty) & np.repeat(sizes > 0, bins)):
        i, k = divmod(int(at), bins)
        h = mixed(values[first[i]:first[i + 1]] ^ np.uint64((bins + k) * 0x9E3779B97F4A7C15 % 2**64))
        out[at] = np.uint64(bins + k << 32) | (h & low).min()
    return out.reshape(n, bins)


def band_keys(sketches: np.ndarray, bands: int) -> np.ndarray:
    """One key per row and band; rows share a key where all bins of the band are equal."""
    n, bins = sketches.shape
    parts = sketches.reshape(n, bands, bins // bands)
    keys = np.tile(np.arange(bands, dtype=np.uint64), (n, 1))
    for k in range(parts.shape[2]):
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, k])
    return keys.view(np.int64)


def _sketched(width: int, bands: int, band_bins: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_slices(batch.column("text")):
                part = batch.slice(a, b - a)
                values, first = shingle_sets(split_words(part.column("text"), WHITE_SPACE), width)
                sketches = sketch(values, first, bands * band_bins)
                keys, marks = band_keys(sketches, bands), sketches.astype(np.uint8)
                sizes = np.diff(first)
                sets = [blake2b(values[i:j], digest_size=16).digest() if j > i else None
                        for i, j in zip(first[:-1], first[1:], strict=True)]
                ends = np.r_[0, np.cumsum(np.where(sizes > 0, bands, 0))].astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes), pa.array(sets, pa.binary()),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[sizes > 0].ravel())),
                     pa.array([m.tobytes() for m in marks], pa.binary())],
                    names=["doc_id", "n_shingles", "set_key", "bands", "marks"])
    return run


def linked(ids: np.ndarray, sides: np.ndarray, values: np.ndarray, first: np.ndarray,
           percent: int) -> list[tuple[int, int]]:
    """Links that connect the sets exactly as all links of at least ``percent`` similarity would.

    Only sets on different ``sides`` are compared where there are two.  The search walks from set to set
    and compares each with those not reached yet, so sets that hang together cost little.
    """
    n = len(ids)
    sizes = np.diff(first)
    _, codes, uses = np.unique(values, return_inverse=True, return_counts=True)
    shared = uses[codes] > 1
    # A set that shares too few shingles with all others together is similar to none.
    reach = 100 * np.add.reduceat(shared.astype(np.int64), first[:-1]) >= percent * sizes
    owner = np.repeat(np.arange(n), sizes)[shared]
    codes = codes[shared]
    order = np.argsort(codes, kind="stable")
    holders, begins = owner[order], np.searchsorted(codes[order], np.arange(len(uses) + 1))
    own = np.searchsorted(owner, np.arange(n + 1))
    waiting, found = reach.copy(), []
    two = sides.min() != sides.max()
    for root in np.flatnonzero(reach):
        if not waiting[root]:
            continue
        waiting[root] = False
        queue = [root]
        while queue and waiting.any():
            x = queue.pop()
            mine = codes[own[x]:own[x + 1]]
            common = np.bincount(np.concatenate([holders[begins[c]:begins[c + 1]] for c in mine]), minlength=n)
            near = waiting & (100 * common >= percent * (sizes[x] + sizes - common))
            if two:
                near &= sides != sides[x]
            for y in np.flatnonzero(near):
                found.append((int(ids[x]), int(ids[y])))
                queue.append(y)
            waiting &= ~near
    return found


def look_alike(ids: np.ndarray, sides: np.ndarray, marks: np.ndarray, least: float) -> list[tuple[int, int]]:
    """Links that connect the sketches as all pairs do that share at least ``least`` of their bins.

    Only sketches on different ``sides`` are compared where there are two.  Each is compared with those not reached yet.
    """
    waiting, found, two = np.ones(len(ids), bool), [], sides.min() != sides.max()
    for root in range(len(ids)):
        if not waiting[root]:
            continue
        waiting[root] = False
        queue = [root]
        while queue and waiting.any():
            x = queue.pop()
            left = np.flatnonzero(waiting & (sides != sides[x]) if two else waiting)
            near = left[(marks[left] == marks[x]).mean(axis=1) >= least]
            waiting[near] = False
            found += [(int(ids[x]), int(ids[y])) for y in near]
            queue += near.tolist()
    return found


def _exact_links(width: int, percent: int):
    """Links between documents whose shingle sets are similar enough."""
    def links(table: pa.Table) -> list[tuple[int, int]]:
        ids, parts = table.column("doc_id").to_numpy(), table.column("part").to_numpy()
        values, sizes = [], []
        for chunk in table.column("text").chunks:
            for a, b in text_slices(chunk):
                own, first = shingle_sets(split_words(chunk.slice(a, b - a), WHITE_SPACE), width)
                values.append(own)
                sizes.append(np.diff(first))
        sizes = np.concatenate(sizes)
        full = sizes > 0
        return linked(ids[full], parts[full], np.concatenate(values), np.r_[0, np.cumsum(sizes[full])], percent)
    return links


def _likely_links(least: float):
    """Links between documents whose sketches are similar enough."""
    def links(table: pa.Table) -> list[tuple[int, int]]:
        marks = np.frombuffer(b"".join(table.column("marks").to_pylist()), np.uint8).reshape(len(table), -1)
        return look_alike(table.column("doc_id").to_numpy(), table.column("part").to_numpy(), marks, least)
    return links


_PLACE = ["group", "low", "high"]


def in_parts(members: DataFrame, weight: Column | int, most: int) -> DataFrame:
    """``members`` (``doc_id``, ``group``) with each group cut into parts of about ``most`` by ``weight``, and copied for each pair of parts."""
    parts = members.groupBy("group").agg(F.ceil(F.sum(F.lit(weight) if isinstance(weight, int) else weight) / most).cast("long").alias("parts"))
    return (members.join(parts, "group").withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts"))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
            .select("doc_id", "group", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")))


def _linked_within(rows: DataFrame, links: Callable[[pa.Table], list[tuple[int, int]]]) -> DataFrame:
    """``(a, b)``: what ``links`` finds among the rows of each pair of parts, one after the other."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, now, found = [], None, []

        def answer():
            pairs = np.array(found, np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy() for c in _PLACE], axis=1)
            cuts = np.r_[0, np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1, len(keys)]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                if b > a:
                    key = tuple(keys[a])
                    if key != now and kept:
                        found += links(pa.Table.from_batches(kept))
                        kept = []
                    now = key
                    kept.append(batch.slice(a, b - a))
            yield answer()
            found = []
        if kept:
            found += links(pa.Table.from_batches(kept))
            yield answer()

    return rows.repartition(*_PLACE).sortWithinPartitions(*_PLACE).mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, bands: int = BANDS,
                    band_bins: int = BAND_BINS, part_shingles: int = PART_SHINGLES) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs`` (``doc_id`` long, ``text``).

    Words are runs of characters other than white space, A-Z lower-cased.  Two documents are linked where 100 times
    the shingles they share is at least ``percent`` times those that either has; ``component_id`` is the
    smallest ``doc_id`` that links reach.  A text of fewer words than ``width`` is one shingle; null or empty texts have no
    shingles and stay alone.  Rows repeated under one ``doc_id`` are returned as often.  Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    sketches = stored(docs.mapInArrow(_sketched(width, bands, band_bins), _SKETCHED), "set-sketches")
    classes = (sketches.filter("n_shingles > 0").groupBy("set_key")
               .agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("size"), F.count("*").alias("copies")))
    firsts = classes.select(F.col("first_id").alias("doc_id"), "size")

    marked = sketches.join(firsts, "doc_id", "left_semi")
    banded = marked.select("doc_id", F.explode("bands").alias("group"))
    # Most similar documents meet in many bands; of bands with the same members one is enough.
    meeting = (banded.groupBy("group").agg(F.count("*").alias("n"), F.min("doc_id").alias("least"), F.max("doc_id").alias("most"),
                                           F.bit_xor(F.xxhash64("doc_id")).alias("members"))
               .filter("most > least").groupBy("n", "least", "most", "members").agg(F.min("group").alias("group")).select("group"))
    met = in_parts(stored(banded.join(meeting, "group"), "band-members"), 1, PART_SKETCHES)
    likely = _linked_within(met.join(marked.select("doc_id", "marks"), "doc_id"), _likely_links(percent / 100 - LENIENCE))
    candidates = connected_components(likely)

    grouped = candidates.select(F.col("node").alias("doc_id"), F.col("component").alias("group")).join(firsts, "doc_id")
    placed = in_parts(grouped, F.col("size"), part_shingles)
    confirmed = _linked_within(docs.join(placed, "doc_id"), _exact_links(width, percent))
    found = connected_components(confirmed)

    classes = stored(classes.join(found.withColumnRenamed("node", "first_id"), "first_id", "left")
                     .select("set_key", "copies", F.coalesce("component", "first_id").alias("component")), "set-classes")
    return (with_classes(sketches.select("doc_id", "n_shingles", "set_key"), classes, "set_key")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))
