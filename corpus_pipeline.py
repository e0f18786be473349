"""Cleaning and packing a text corpus in five stages.

``run(spark, tables_folder)`` takes the table ``documents`` through all stages
and returns the packed training windows.  Each stage is a function of
``(spark, docs, tables_folder)``; its result is stored as Parquet on the
cluster's shared storage before the next one reads it, so a lost executor
costs at most the stage at hand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glowcart.llm import decontamination, line_dedup, packing, quality, shingle_join
from glowcart.sources.tables import load_table, materialize, spread


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality model, learned from the labels, doesn't reject."""
    docs = spread(docs)
    model = quality.fit_quality(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return quality.keep_quality(docs, model)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without lines that repeat an earlier line."""
    return line_dedup.drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group that shares most of its word shingles."""
    return shingle_join.keep_one_of_each_group(spread(docs))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return decontamination.drop_leaks(spread(docs), spark.read.parquet(f"{tables}/benchmark.parquet"))


def pack_windows(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token windows of up to 2,048 ids, one row for each piece of a document."""
    return packing.pack(spread(docs), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality", drop_low_quality),
    ("lines", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack_windows),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the table ``documents`` in ``tables``."""
    docs = load_table(spark, tables, "documents", spread_out=False)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables), f"corpus-{name}")
    return docs
