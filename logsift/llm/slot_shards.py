"""Spread documents over shards by way of a fixed number of virtual slots.

A record's slot is a hash of its id and never changes.  Which shard a slot belongs to is kept in a table of versions.
A new map gives the slots, largest first, to the shard with the fewest bytes; rebalancing writes the next
version, in which only as many slots move as the new sizes call for.
"""

from __future__ import annotations

import heapq
import json

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from logsift.llm.storage import stored
from logsift.session import fresh_output_dir

#: Virtual slots.  The driver sees one row for each, whatever the input's size.
SLOTS = 4096


def virtual_slot(doc_id: str = "doc_id", slots: int = SLOTS) -> Column:
    """The slot of a record: a hash of its id."""
    return F.pmod(F.xxhash64(doc_id), F.lit(slots)).cast("int")


def fresh_map(sizes: list[int], shards: int) -> list[int]:
    """A shard for each slot: the largest slots first, each to the shard with the fewest bytes so far."""
    heap, owner = [(0, s) for s in range(shards)], [0] * len(sizes)
    for slot in sorted(range(len(sizes)), key=lambda k: (-sizes[k], k)):
        load, shard = heap[0]
        owner[slot] = shard
        heapq.heapreplace(heap, (load + sizes[slot], shard))
    return owner


def edited_map(sizes: list[int], owner: list[int], shards: int) -> list[int]:
    """``owner`` with as few slots moved as it takes to level the shards; slots of shards that are gone move first."""
    owner = list(owner)
    loads = [0] * shards
    for slot, shard in enumerate(owner):
        if shard < shards:
            loads[shard] += sizes[slot]
    for slot in sorted((k for k, s in enumerate(owner) if s >= shards), key=lambda k: (-sizes[k], k)):
        owner[slot] = min(range(shards), key=loads.__getitem__)
        loads[owner[slot]] += sizes[slot]
    fair = sum(loads) / shards
    for slot in sorted(range(len(sizes)), key=lambda k: (-sizes[k], k)):
        least = min(range(shards), key=loads.__getitem__)
        size, at = sizes[slot], owner[slot]
        if size and loads[at] - size >= fair and loads[least] + size <= fair * 1.005 + 1:
            owner[slot] = least
            loads[at] -= size
            loads[least] += size
    return owner


def slot_totals(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``(virtual_slot, bytes, records)`` of the slots in use; ``docs`` has ``virtual_slot`` and ``size``."""
    return docs.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("records"))


def write_map(spark: SparkSession, folder: str, version: int, owner: list[int]) -> None:
    """Store a map as version ``version`` of the table in ``folder``; earlier versions stay."""
    shard = F.from_json(F.lit(json.dumps(owner)), "array<int>")[F.col("id").cast("int")]
    (spark.range(0, len(owner), 1, 1).select(F.col("id").cast("int").alias("virtual_slot"), shard.alias("shard"))
     .write.parquet(f"{folder}/version={version}"))


def read_map(spark: SparkSession, folder: str, version: int | None = None) -> DataFrame:
    """``(virtual_slot, shard)`` of a version, the latest by default."""
    table = spark.read.schema("virtual_slot int, shard int, version int").parquet(folder)
    if version is None:
        version = table.agg(F.max("version")).first()[0]
    return table.filter(F.col("version") == version).select("virtual_slot", "shard")


def rebalance(docs: DataFrame, folder: str, shards: int, slots: int = SLOTS) -> int:
    """Write the next version of the map in ``folder`` for the sizes in ``docs`` and ``shards`` shards, and return its number.

    The first version is made afresh, later ones by editing the one before.
    """
    spark = docs.sparkSession
    sizes = [0] * slots
    for row in slot_totals(docs, slots).collect():
        sizes[row.virtual_slot] = row.bytes
    try:
        versions = spark.read.schema("virtual_slot int, shard int, version int").parquet(folder)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        write_map(spark, folder, 1, fresh_map(sizes, shards))
        return 1
    last = versions.agg(F.max("version")).first()[0]
    owner = [r.shard for r in read_map(spark, folder, last).orderBy("virtual_slot").collect()]
    write_map(spark, folder, last + 1, edited_map(sizes, owner, shards))
    return last + 1


def measured(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``doc_id``, ``size`` (UTF-8 bytes of the text, and one for the record), ``text_crc32`` and ``virtual_slot``."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"), virtual_slot(slots=slots).alias("virtual_slot"))


def assign_shards(docs: DataFrame, shards: int = 16, slots: int = SLOTS, map_folder: str | None = None) -> DataFrame:
    """A shard, from 0, for every row of ``docs`` (``doc_id``, ``text``), such that shards have nearly equal bytes.

    Returns the columns of :func:`measured`, ``shard`` and ``slot``, the row's place in its shard, gapless from 0 and in the order of virtual slots, then ids.
    The map goes to ``map_folder``, a new folder by default, as its next version.  A null text has no bytes; rows with one ``doc_id`` share a shard.
    Only ids and sizes are moved.
    """
    spark = docs.sparkSession
    rows = stored(measured(docs, slots), "slot-sizes")
    folder = map_folder or fresh_output_dir(spark, "shard-map")
    version = rebalance(rows, folder, shards, slots)
    totals = read_map(spark, folder, version).join(slot_totals(rows, slots), "virtual_slot")
    before = F.sum("records").over(W.partitionBy("shard").orderBy("virtual_slot")) - F.col("records")
    placed = totals.select("virtual_slot", "shard", before.alias("before"))
    own = F.row_number().over(W.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")) - 1
    return (rows.withColumn("own", own).join(F.broadcast(placed), "virtual_slot")
            .select("doc_id", "size", "text_crc32", "virtual_slot", "shard", (F.col("before") + F.col("own")).alias("slot")))
