"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.llm.storage import stored

#: Links per partition between passes.
PART_LINKS = 250_000


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (two integer columns): the smallest node it can reach.

    Each pass hangs the larger neighbours of every node, then the smaller ones, on the smallest neighbour, until
    all links point from a node to its component.  The number of passes grows with the logarithm of the longest
    path.  Passes exchange links only, and each writes its result as a table.  No links: an empty table.
    """
    a, b = links.columns
    edges = stored(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                   .filter("u > v").distinct(), "links")
    state = _fingerprint(edges)
    while state[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        nearest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.join(nearest, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.filter("u > v").distinct()
        nearest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(nearest, "u").filter("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(nearest.select("u", F.col("m").alias("v"))))
        edges = stored(small.distinct().coalesce(1 + state[0] // PART_LINKS), "links")
        before, state = state, _fingerprint(edges)
        if state == before:
            break
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def with_classes(rows: DataFrame, classes: DataFrame, key: str) -> DataFrame:
    """``rows`` joined with the class of their ``key``, those without one with nulls; ``copies`` says how many rows a class has.

    Classes with more than a thousandth of the rows, fewer than a thousand, go to the rows; so no class's rows have to meet in a task.
    """
    total = classes.agg(F.coalesce(F.sum("copies"), F.lit(0))).first()[0]
    large = classes.filter(F.col("copies") > total / 1000)
    found = rows.join(F.broadcast(large), key)
    return found.unionByName(rows.join(F.broadcast(large.select(key)), key, "left_anti").join(classes, key, "left"))


def _fingerprint(edges: DataFrame) -> tuple:
    """A count and an order-free sum of hashes: equal for equal sets of links."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())
