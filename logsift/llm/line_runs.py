"""Drop lines that many documents repeat, with an index of line hashes kept as levelled sorted runs.

Documents enter the index in batches, those with the largest ids first.  Each batch is joined with the runs: the keys that
they lack form a run of its own, a table sorted by line key, with the documents that hold the key and the largest of their ids.
So a key lies in one run only, beside the document that keeps its line.  Keys that the runs know are only counted on.  When a level has ``fan_in``
runs they are merged into one run of the next level, so a corpus that grows batch by batch rewrites each key only as often as there are levels.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.llm.storage import stored


def line_keys(text: str | None, least: int) -> list[bytes | None]:
    """One key per line: equal where lines are equal but for outer white space and the case of A-Z.

    Lines of fewer than ``least`` characters without that space have no key.
    """
    lines = (text or "").encode().lower().split(b"\n")
    return [blake2b(k, digest_size=16).digest() if len(k := x.strip()) >= least and len(k.decode()) >= least else None
            for x in lines]


def _keyed(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                ids, keys = [], []
                for doc, text in zip(part.column("doc_id").to_pylist(), part.column("text"), strict=True):
                    own = set(line_keys(text.as_py(), least)) - {None}
                    keys.extend(own)
                    ids.extend([doc] * len(own))
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(keys, pa.binary())],
                                                 names=["doc_id", "line_key"])
    return run


class LineRuns:
    """The index: for each level, its runs of ``(line_key, docs, last_doc)``; beside them, ``(line_key, docs)`` of keys met again."""

    def __init__(self, fan_in: int = 3):
        self.fan_in = fan_in
        self.levels: list[list[DataFrame]] = [[]]
        self.again: list[DataFrame] = []

    def add(self, held: DataFrame) -> None:
        """Add a batch, given as ``(doc_id, line_key)``; its ids are smaller than those of all batches before it."""
        batch = held.groupBy("line_key").agg(F.count("*").alias("docs"), F.max("doc_id").alias("last_doc"))
        if not any(self.levels):
            self._put(0, stored(batch.sortWithinPartitions("line_key"), "line-run"))
            return
        known = self._all_runs().select("line_key", F.lit(True).alias("known"))
        marked = stored(batch.join(known, "line_key", "left").sortWithinPartitions("line_key"), "line-run")
        self.again.append(marked.filter("known").select("line_key", "docs"))
        self._put(0, marked.filter("known IS NULL").drop("known"))

    def _put(self, level: int, run: DataFrame) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) == self.fan_in:
            merged = reduce(DataFrame.unionByName, self.levels[level]).repartition("line_key").sortWithinPartitions("line_key")
            self.levels[level] = []
            self._put(level + 1, stored(merged, f"line-run-{level + 1}"))

    def _all_runs(self) -> DataFrame:
        return reduce(DataFrame.unionByName, [run for level in self.levels for run in level])

    def repeated(self, least_docs: int) -> DataFrame:
        """``(line_key, last_doc)`` of all keys that at least ``least_docs`` documents hold."""
        runs = self._all_runs()
        if self.again:
            more = reduce(DataFrame.unionByName, self.again).groupBy("line_key").agg(F.sum("docs").alias("more"))
            runs = runs.join(more, "line_key", "left").withColumn("docs", F.col("docs") + F.coalesce("more", F.lit(0)))
        return runs.filter(F.col("docs") >= least_docs).select("line_key", "last_doc")


def _in_falling_order(held: DataFrame, batches: int) -> Iterator[DataFrame]:
    """``held`` in up to ``batches`` parts of about equal size, the largest ``doc_id`` first; rows without one come last."""
    doc = F.col("doc_id")
    cuts = held.approxQuantile("doc_id", [k / batches for k in range(1, batches)], 0.01)
    above = None
    for cut in sorted({int(c) for c in cuts}, reverse=True):
        yield held.filter(doc >= cut if above is None else (doc >= cut) & (doc < above))
        above = cut
    yield held if above is None else held.filter((doc < above) | doc.isNull())


def _without(least: int, keep: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                texts, lines, dropped = [], [], []
                for text, drop in zip(part.column("text"), part.column("repeated_keys"), strict=True):
                    text, drop = text.as_py(), drop.as_py()
                    rows = (text or "").split("\n")
                    left = rows
                    if drop:
                        drop = set(drop)
                        left = [x for x, k in zip(rows, line_keys(text, least), strict=True) if k not in drop]
                        text = "\n".join(left)
                    texts.append(text)
                    lines.append(len(rows))
                    dropped.append(len(rows) - len(left))
                columns = [pa.array(texts, pa.string()) if c == "text" else part.column(c) for c in keep]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(lines, pa.int64()), pa.array(dropped, pa.int64())],
                                                 names=[*keep, "n_lines", "n_dropped"])
    return run


def drop_repeated_lines(docs: DataFrame, least_docs: int = 3, least_chars: int = 20, batches: int = 4,
                        fan_in: int = 3) -> DataFrame:
    """``docs`` without the lines that at least ``least_docs`` of them hold, except in the largest ``doc_id`` with the line.

    Lines end at ``\\n``.  They are compared without outer white space and with A-Z lower-cased; those of fewer than
    ``least_chars`` characters always stay.  Columns ``n_lines`` (before) and ``n_dropped`` are added, in place of any
    of that name.  A document all of whose lines go keeps an empty text; a null text counts as one empty line and stays null.
    Documents enter the index in ``batches`` of about equal size.  Rows with the same ``doc_id`` count as documents of their own.
    """
    keep = [c for c in docs.columns if c not in ("n_lines", "n_dropped", "repeated_keys")]
    docs = docs.select(*keep)
    held = stored(docs.select("doc_id", "text").mapInArrow(_keyed(least_chars), "doc_id long, line_key binary"),
                  "line-keys")
    runs = LineRuns(fan_in)
    for batch in _in_falling_order(held, batches):
        runs.add(batch)
    drop = (held.join(runs.repeated(least_docs), "line_key").filter("doc_id < last_doc")
            .groupBy("doc_id").agg(F.collect_set("line_key").alias("repeated_keys")))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return (docs.join(drop, "doc_id", "left").select(*keep, "repeated_keys")
            .mapInArrow(_without(least_chars, keep), f"{schema}, n_lines long, n_dropped long"))
