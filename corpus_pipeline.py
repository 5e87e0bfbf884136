"""From raw documents to packed training sequences, in five stages that each write their result.

``run(spark, folder)`` reads ``documents``, ``labels`` and ``benchmark`` from the folder and returns the packed pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm import curve_packing, line_runs, near_duplicates, phrase_index, quality_trees
from logsift.llm.storage import stored

#: Documents that score less are rejected.
LEAST_QUALITY = 0.3


def _side_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents whose text scores as good quality; a null text is scored as an empty one."""
    model = quality_trees.fit_quality(docs, _side_table(spark, tables, "labels"))
    scored = quality_trees.score_quality(docs, model, "quality_score")
    return scored.filter(F.col("quality_score") >= LEAST_QUALITY).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, without lines that other documents repeat; ``n_chars`` follows the text."""
    kept = line_runs.drop_repeated_lines(docs)
    changed = F.when(F.col("n_dropped") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return kept.withColumn("n_chars", changed).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The document with the smallest id of every group of near duplicates."""
    groups = near_duplicates.near_duplicates(docs)
    others = groups.filter("doc_id != component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    found = phrase_index.with_verdict(phrase_index.find_phrases(docs, _side_table(spark, tables, "benchmark")))
    return found.filter("not contaminated").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pieces of training sequences, with their token ids."""
    return curve_packing.pack_along_curve(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again before the next stage."""
    docs = _side_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
