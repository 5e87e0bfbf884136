"""The tree of conversation beginnings, with what a cache of shared prefixes would save.

Every beginning of a conversation gets a digest that follows from its last turn and the digest of what comes before.  Equal digests are one node.
Nodes that many conversations share are few and form the top of the tree; every other node belongs to the subtree that starts below
the top, which at most ``subtree_convs`` conversations pass through.  Whole subtrees go to tasks.  A task numbers the digests it holds without
gaps or collisions by a minimal perfect hash, puts what is known of the nodes into flat arrays in that order, and adds them up
from the deepest nodes to their parents.  The subtrees' sums then enter the top, which is added up in the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.llm.storage import stored
from logsift.llm.words import mixed

#: Conversations that pass through a subtree at most, nodes at the top at most, and nodes (about) that are added up at once.
SUBTREE_CONVS, TOP_NODES, CHUNK_NODES = 1_000, 500_000, 200_000
#: Conversations whose ids are joined before digests of long lists are taken.
JOINED_IDS = 65_536

#: Digests of the beginning without turns, and of what stands above it.
_ROOT, _NOTHING = bytes(16), b"\xff" * 16
_NODE = ["node", "parent", "conv_id", "depth", "n_convs", "chars"]
_SUMS = ["n_children", "n_leaves", "saved_tokens"]


class SlotTable:
    """A minimal perfect hash of distinct 16-byte digests: each has a slot of its own below their number.

    Level by level, digests are thrown into places; those alone in theirs stay, the others go on to the next level.  A digest's slot is the number of
    occupied places before its own.  Slots hold their digests, so unknown ones are told apart.
    """

    def __init__(self, digests: np.ndarray):
        self.levels, left, before = [], digests, 0
        while len(left):
            places = self._places(left, len(self.levels), 2 * len(left))
            alone = np.bincount(places, minlength=2 * len(left)) == 1
            self.levels.append((alone, before + np.cumsum(alone) - 1))
            before += int(alone.sum())
            left = left[~alone[places]]
        self.held = np.zeros_like(digests)
        self.held[self.slots(digests, checked=False)] = digests

    @staticmethod
    def _places(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        h = mixed(digests[:, 0] ^ mixed(digests[:, 1] + np.uint64(level)))
        return (h % np.uint64(size)).astype(np.int64)

    def slots(self, digests: np.ndarray, checked: bool = True) -> np.ndarray:
        """Slots of digests; -1 for those not in the table."""
        out, left = np.full(len(digests), -1), np.arange(len(digests))
        for level, (alone, ranks) in enumerate(self.levels):
            places = self._places(digests[left], level, len(alone))
            found = alone[places]
            out[left[found]] = ranks[places[found]]
            left = left[~found]
        if checked and len(self.held):
            out[(self.held[out] != digests).any(axis=1)] = -1
        return out


def _digests(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, 2)


def added_up(nodes: pa.Table) -> pa.RecordBatch:
    """Children, leaves and savings of whole subtrees.  ``below_*`` columns, where there are any, are what nodes not in the table add."""
    names = _digests(nodes.column("node"))
    table = SlotTable(names)
    slot, parent = table.slots(names), table.slots(_digests(nodes.column("parent")))
    n = len(slot)

    def scattered(values: np.ndarray) -> np.ndarray:
        out = np.zeros(n, np.int64)
        out[slot] = values
        return out

    parents, depth = scattered(parent), scattered(nodes.column("depth").to_numpy())
    ids, convs = scattered(nodes.column("conv_id").to_numpy()), scattered(nodes.column("n_convs").to_numpy())
    saved = (convs - 1) * scattered(nodes.column("chars").to_numpy())
    children, leaves = np.bincount(parents[parents >= 0], minlength=n).astype(np.int64), np.zeros(n, np.int64)
    if "below_children" in nodes.column_names:
        children += scattered(nodes.column("below_children").to_numpy())
        leaves += scattered(nodes.column("below_leaves").to_numpy())
        saved += scattered(nodes.column("below_saved").to_numpy())
    leaves[children == 0] = 1
    order = np.argsort(-depth, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        level = level[parents[level] >= 0]
        np.add.at(leaves, parents[level], leaves[level])
        np.add.at(saved, parents[level], saved[level])
    above = np.where(parents >= 0, ids[parents], 0)[slot]
    return pa.RecordBatch.from_arrays(
        [*(nodes.column(c).combine_chunks() for c in _NODE[:5]), pa.array(above, mask=parent < 0), *(pa.array(x[slot]) for x in (children, leaves, saved))],
        names=[*_NODE[:5], "parent_conv_id", *_SUMS])


_ADDED = ("node binary, parent binary, conv_id long, depth long, n_convs long, parent_conv_id long, n_children long, n_leaves long, "
          "saved_tokens long")


def _beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per turn, and one before all turns, from turns in order; of a conversation only the last digest is kept."""
    conv, digest, depth = None, _ROOT, 0
    waiting = None  # the last row of all, not yet known to end its conversation
    for batch in batches:
        rows = [waiting] if waiting else []
        for now, turn, chars in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn_key", "chars")), strict=True):
            if now != conv:
                conv, digest, depth = now, _ROOT, 0
                rows.append((now, _ROOT, _NOTHING, 0, 0))
            if turn is not None:
                before, digest, depth = digest, hashlib.blake2b(digest + turn, digest_size=16).digest(), depth + 1
                rows.append((now, digest, before, depth, chars))
        waiting = rows.pop() if rows else None
        if rows:
            yield _begun(rows, waiting)
    if waiting:
        yield _begun([waiting], None)


def _begun(rows: list[tuple], following: tuple | None) -> pa.RecordBatch:
    ends = [a[0] != b[0] for a, b in zip(rows, rows[1:], strict=False)] + [following is None or following[0] != rows[-1][0]]
    kinds = [pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.int64()]
    return pa.RecordBatch.from_arrays([*(pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)), pa.array(ends)],
                                      names=["conv_id", "node", "parent", "depth", "chars", "ends"])


def _subtrees(chunk_nodes: int):
    """Adds up whole subtrees, several at once, from nodes that come subtree by subtree."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            keys = batch.column("subtree").to_pylist()
            if size + len(keys) > chunk_nodes:
                last = waiting[-1].column("subtree")[-1].as_py() if waiting else None
                cuts = [i for i in range(len(keys)) if keys[i] != (keys[i - 1] if i else last)]
                if cuts and (waiting or cuts[0]):
                    waiting.append(batch.slice(0, cuts[0]))
                    yield added_up(pa.Table.from_batches(waiting))
                    waiting, size, batch = [], 0, batch.slice(cuts[0])
            waiting.append(batch)
            size += len(batch)
        if size:
            yield added_up(pa.Table.from_batches(waiting))
    return run


def _list_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's parts, joined by commas, from parts in order."""
    node, digest = None, None
    for batch in batches:
        done = []
        for now, part in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist(), strict=True):
            if now != node:
                if digest:
                    done.append((node, digest.hexdigest()))
                node, digest = now, hashlib.sha256(part.encode())
            else:
                digest.update(b"," + part.encode())
        yield _listed(done)
    yield _listed([(node, digest.hexdigest())] if digest else [])


def _listed(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())], names=["node", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, subtree_convs: int = SUBTREE_CONVS, top_nodes: int = TOP_NODES,
                chunk_nodes: int = CHUNK_NODES) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), the empty one included.

    Columns: ``conv_id``, the smallest of those that begin so; ``depth``, the number of turns; ``parent_conv_id``, that of the beginning without the
    last turn, null for the empty one; ``n_convs``; ``n_children``; ``n_leaves``, beginnings from here on that nothing follows; ``saved_tokens``,
    characters of text that need not be read again from here on if each beginning is read once; ``ends_sha256`` of the ids of the
    conversations that end here, in order, joined by commas.

    Turns are in the order of ``turn``, nulls first, then of ``role``, the first 64 characters of ``text`` and a digest of both; a null role or text is empty, repeated rows are turns of their own.  ``conversations``
    (``conv_id``) adds conversations without turns.  Rows without ``conv_id`` take no part.  Without conversations there are no rows.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    keyed = turns.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.lit(1).alias("real"), "turn", F.length(text).cast("long").alias("chars"),
        F.unhex(F.sha2(F.concat(F.length(role), F.lit("/"), role, text).cast("binary"), 256)).alias("turn_key"), role.alias("role"), F.substring(text, 1, 64).alias("start"))
    if conversations is not None:
        keyed = keyed.unionByName(conversations.filter("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(0).alias("real")).distinct(),
                                  allowMissingColumns=True)
    ordered = keyed.repartition("conv_id").sortWithinPartitions("conv_id", "real", F.asc_nulls_first("turn"), "role", "start", "turn_key")
    paths = stored(ordered.select("conv_id", "turn_key", "chars").mapInArrow(
        _beginnings, "conv_id long, node binary, parent binary, depth long, chars long, ends boolean"), "beginnings")
    nodes = stored(paths.groupBy("node").agg(F.min("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"),
                                             F.count("*").alias("n_convs"), F.min("chars").alias("chars")), "prefix-nodes")

    # At most rows / least nodes are shared by more than least conversations at one depth, so the top is never larger than top_nodes.
    least = max(subtree_convs, -(-paths.count() // top_nodes))
    shared = (F.col("n_convs") > least) | (F.col("depth") == 0)
    top = stored(nodes.filter(shared), "prefix-top")
    below = paths.join(F.broadcast(top.select("node")), "node", "left_anti")
    subtrees = below.groupBy("conv_id").agg(F.min_by("node", "depth").alias("subtree"))
    dealt = (nodes.filter(~shared).join(subtrees, "conv_id").select(*_NODE, "subtree")
             .repartition("subtree").sortWithinPartitions("subtree"))
    lower = stored(dealt.mapInArrow(_subtrees(chunk_nodes), _ADDED), "prefix-subtrees")

    roots = lower.filter("parent_conv_id IS NULL").groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("below_children"), F.sum("n_leaves").alias("below_leaves"), F.sum("saved_tokens").alias("below_saved"))
    upper = top.join(roots, "node", "left").fillna(0, ["below_children", "below_leaves", "below_saved"])

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [b for b in batches if len(b)]
        if rows:
            yield added_up(pa.Table.from_batches(rows))

    upper = upper.coalesce(1).mapInArrow(whole, _ADDED)
    named = F.broadcast(top.select(F.col("node").alias("parent"), F.col("conv_id").alias("top_conv_id")))
    lower = lower.join(named, "parent", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "top_conv_id")).drop("top_conv_id")

    part = F.floor(F.col("conv_id") / JOINED_IDS)
    lists = (paths.filter("ends").groupBy("node", part.alias("part"))
             .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
             .repartition("node").sortWithinPartitions("node", "part").select("node", "ids").mapInArrow(_list_digests, "node binary, ends_sha256 string"))
    return (lower.unionByName(upper).join(lists, "node", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", *_SUMS, F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
