"""The operations of this package over a folder of tables, with production settings.

Each function takes a session and the folder and returns a result that fits in small columns: counts and digests stand for texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm import (curve_packing, dual_tree, license_rules, line_runs, multi_index, near_duplicates, phrase_index,
                         quality_trees, slot_shards, warc_members)


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def packed_documents(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """All documents in sequences of at most 2048 tokens, one row per piece, its ids as a checksum."""
    ranks = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return curve_packing.with_checksum(curve_packing.pack_along_curve(_table(spark, tables, "documents"), ranks))


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """The licences that each document states."""
    return license_rules.scan_licenses(_table(spark, tables, "documents"))


def documents_without_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """How many lines each document has and loses, and a digest of what it keeps."""
    kept = line_runs.drop_repeated_lines(_table(spark, tables, "documents").select("doc_id", "text"))
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return kept.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))


def document_quality(spark: SparkSession, tables: str, least_score: float = 0.3) -> DataFrame:
    """A quality score for every document, learnt from the labels that aren't held out."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    model = quality_trees.fit_quality(docs, _table(spark, tables, "labels"))
    return quality_trees.score_quality(docs, model).select(
        "doc_id", quality_trees.held_out().alias("held_out"), "score",
        (F.col("score") >= least_score).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Every page written to a WARC archive and read back."""
    return warc_members.archive_pages(_table(spark, tables, "pages"))


def benchmark_text_in_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How much benchmark text each document holds, from which items, and whether that spoils it."""
    found = phrase_index.with_verdict(phrase_index.find_phrases(
        _table(spark, tables, "documents"), _table(spark, tables, "benchmark"), keep=["doc_id"]))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"), "contaminated")


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near duplicates of each document, by shingles of four words, and whether it is the one kept."""
    groups = near_duplicates.near_duplicates(_table(spark, tables, "documents"), width=4)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return dual_tree.top_k(_table(spark, tables, "embeddings"), "vec_id % 50 = 0")


def near_duplicate_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """How many vectors of its label each vector nearly equals, its group of them, and whether it is the one kept."""
    groups = multi_index.near_duplicate_vectors(_table(spark, tables, "embeddings"))
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """A shard from 0 to 15 for every document, shards being of nearly equal size."""
    placed = slot_shards.assign_shards(_table(spark, tables, "documents"), shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
