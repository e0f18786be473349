"""A search index on shared storage that is kept by day.

Statistics of days add up, so a new day is indexed alone and older ones are
never read for it.  Below the index folder lie

* ``postings``, ``terms`` and ``texts``: terms of documents, document
  frequencies and the texts of hits,
* ``lexicon``: the lemmas that queries are matched by,
* ``days``: for each day and field its documents, tokens and distinct terms.

Every call writes *parts* with new names, one for each day, and lists them
in ``days`` last.  A day's newest listed part counts.  So a call that fails
half way changes nothing, a day that is indexed again replaces its earlier
part, and no file is ever changed or removed.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glowcart.functions.text import tokens
from glowcart.operators.search import SearchIndex, build_postings, cluster_by_document
from glowcart.sources.tables import materialize


def add_days(
    docs: DataFrame,
    folder: str,
    id_col: str,
    text_col: str,
    day_col: str | None = None,
    lemma_field: str | None = None,
    lexicon: DataFrame | None = None,
) -> None:
    """Index all days of ``docs`` in ``folder``; days that are there already are replaced.

    ``docs`` must hold its days whole.  Without ``day_col``, and where it is
    null, documents belong to one undated part.  With ``lemma_field`` and
    ``lexicon(form, lemma)``, texts can also be found by their lemmas, under a
    field of that name.
    """
    call = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    day = F.col(day_col) if day_col else F.lit(None).cast("date")
    docs = docs.select(F.struct(day.alias("day"), F.col(id_col).alias("id")).alias("doc"), F.col(text_col))
    part = lambda own: F.concat_ws("_", F.coalesce(own.cast("string"), F.lit("undated")), F.lit(call)).alias("part")

    def store(rows: DataFrame, name: str) -> DataFrame:
        rows.write.mode("append").partitionBy("part").parquet(f"{folder}/{name}")
        return docs.sparkSession.read.schema(rows.schema).parquet(f"{folder}/{name}").where(F.col("part").endswith(call))

    lemmatized = {lemma_field: text_col} if lemma_field else None
    # Documents are dealt in the order of their days, so a task writes few days and no posting is moved.
    clustered = cluster_by_document(docs, "doc", in_order=True)
    postings = build_postings(clustered, "doc", {text_col: tokens(F.col(text_col))}, stored=False, lemmatized=lemmatized, lexicon=lexicon)
    by_term = postings.select(part(F.col("doc.day")), "field", "term", F.col("doc.id").alias(id_col), "tf", "dl", "first")
    # Sorted by term, so that a search skips most of a file.
    postings = store(by_term.sortWithinPartitions("part", "term"), "postings")
    terms = store(postings.groupBy("part", "field", "term").agg(F.count("*").alias("df")).repartition("part"), "terms")
    store(docs.select(part(F.col("doc.day")), F.col("doc.id").alias(id_col), text_col), "texts")
    if lexicon is not None:
        store(lexicon.select("form", "lemma", F.lit(call).alias("part")), "lexicon")

    found = postings.groupBy("part", "field").agg(F.count_if("first").alias("docs"), F.sum("tf").alias("tokens"))
    found = found.join(terms.groupBy("part", "field").agg(F.count("*").alias("terms")), ["part", "field"])
    names = F.explode(F.array(*map(F.lit, [text_col, *(lemmatized or {})]))).alias("field")
    every = docs.select("doc.day").distinct().select("day", part(F.col("day")), names)
    counts = [F.coalesce(name, F.lit(0)).alias(name) for name in ("docs", "tokens", "terms")]
    days = every.join(found, ["part", "field"], "left").select("day", "part", "field", *counts)
    days.coalesce(1).write.mode("append").parquet(f"{folder}/days")


def indexed_days(spark: SparkSession, folder: str, since: dt.date | None = None) -> DataFrame:
    """``day, part, field, docs, tokens, terms`` of the parts that count, from the day ``since`` on."""
    days = spark.read.parquet(f"{folder}/days")
    newest = days.groupBy(F.col("day").alias("of")).agg(F.max("part").alias("newest"))
    current = days.join(newest, F.col("day").eqNullSafe(F.col("of")) & (F.col("part") == F.col("newest"))).select(days["*"])
    return current if since is None else current.where(F.col("day") >= F.lit(since))


def open_days(spark: SparkSession, folder: str, id_col: str, since: dt.date | None = None) -> SearchIndex:
    """The index of all days, or of those from ``since`` on, for any number of searches.

    Adds up document frequencies once; postings and texts stay where they are.
    """
    days = indexed_days(spark, folder, since)
    # One name for each day.
    parts = [row.part for row in days.select("part").distinct().collect()]
    read = lambda name: spark.read.parquet(f"{folder}/{name}").where(F.col("part").isin(parts)).drop("part")
    terms = materialize(read("terms").groupBy("field", "term").agg(F.sum("df").alias("df")), "terms")
    sums = days.groupBy("field").agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens"))
    sums = sums.join(terms.groupBy("field").agg(F.count("*").alias("terms")), "field", "left")
    average = F.when(F.col("docs") > 0, F.col("tokens") / F.col("docs")).alias("avg_length")
    fields = sums.select("field", "docs", average, F.coalesce("terms", F.lit(0)).alias("terms"))
    return SearchIndex(read("postings").select("field", "term", id_col, "tf", "dl"), terms, fields, id_col, read("texts"), _newest_lexicon(spark, folder, parts))


def _newest_lexicon(spark: SparkSession, folder: str, parts: list[str]) -> DataFrame | None:
    """The lexicon of the last call whose parts count, if that call had one."""
    try:
        lexicon = spark.read.parquet(f"{folder}/lexicon")
    except Exception as missing:
        if "PATH_NOT_FOUND" not in str(missing):
            raise
        return None
    newest = max((part.split("_", 1)[1] for part in parts), default="")
    return lexicon.where(F.col("part") == newest).drop("part")
