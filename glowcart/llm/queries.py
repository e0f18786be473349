"""Corpus jobs over a folder of tables: each function takes ``(spark, tables_folder)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glowcart.llm import backoff_lm, decontamination, language, line_dedup, packing, personal_data, quality, shingle_join, simhash, vector_search, whitening
from glowcart.sources.tables import load_table


def fold(doc_id: Column, folds: int) -> Column:
    """A stable number from 0 to ``folds`` - 1 for each document id; null ids get -1."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds, F.lit(-1))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from the labels of four fifths of them."""
    documents = load_table(spark, root, "documents")
    labels = spark.read.parquet(f"{root}/labels.parquet").where(fold(F.col("doc_id"), 5) != 0)
    model = quality.fit_quality(documents, labels)
    return quality.score_quality(documents, model).select(
        "doc_id",
        (fold(F.col("doc_id"), 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of at most 2,048 tokens; token ids as a checksum for each piece."""
    pieces = packing.pack(load_table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "sequence_tokens", "step_id")


def document_language(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of those that name theirs."""
    documents = load_table(spark, root, "documents")
    trees = language.fit_languages(documents.where(fold(F.col("doc_id"), 4) != 2))
    found = language.identify(documents, trees)
    return found.select("doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their five-word shingles."""
    return shingle_join.similar_groups(load_table(spark, root, "documents"))


def repeated_document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of a document that repeats an earlier line up to two edits, with the place of the first one."""
    return line_dedup.repeated_lines(load_table(spark, root, "documents", spread_out=False))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages that occur in documents, reworded ones included."""
    return decontamination.leaks(load_table(spark, root, "documents"), spark.read.parquet(f"{root}/benchmark.parquet"))


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document under a model of six sevenths of them."""
    documents = load_table(spark, root, "documents")
    automaton, words = backoff_lm.fit(documents.where(fold(F.col("doc_id"), 7) != 2).select("text"))
    scored = backoff_lm.score(documents, automaton, words)
    return scored.select("doc_id", (fold(F.col("doc_id"), 7) == 2).alias("held_out"), "n_tokens", "n_known", F.lit(automaton.total).alias("train_tokens"), "base_score", "score")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest embeddings to every fiftieth one."""
    embeddings = load_table(spark, root, "embeddings")
    return vector_search.nearest(embeddings, embeddings.where(F.col("vec_id") % 50 == 0))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Emails, IP addresses, card and phone numbers in every document.

    Counts and the checksum cover what patterns find; ``spans`` also holds
    what the tagger adds.
    """
    documents = load_table(spark, root, "documents")
    found = personal_data.find_personal_data(documents, personal_data.fit_tagger(documents))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    of_kind = lambda kind: F.size(F.filter("by_pattern", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    ranked = lambda s: F.struct(F.array_position(F.lit(list(personal_data.KINDS)), s["kind"]).alias("rank"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))
    every = F.array_sort(F.transform(F.concat("by_pattern", "by_tagger"), ranked))
    return found.select("doc_id", *map(of_kind, personal_data.KINDS), F.sha2(written(F.col("by_pattern")), 256).alias("base_sha256"), written(every).alias("spans"))


def fingerprint_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose 64-bit fingerprints differ in up to four bits; fingerprints as hexadecimal digits."""
    found = simhash.simhash_groups(load_table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The first eight whitened components of every embedding, from vectors in steps of 1/1,024 around 100,000."""
    embeddings = load_table(spark, root, "embeddings")
    return whitening.whiten(embeddings.select("vec_id", whitening.fixed_point(F.col("embedding"), 1024, 100_000).alias("vector")))
