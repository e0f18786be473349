"""The latest earlier event for each row of another table: an as-of join that survives hot keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glowcart.operators.logs import needle_lengths, substring_pairs
from glowcart.sources.tables import materialize


def latest_before(rows: DataFrame, events: DataFrame, keys: list[str], time: str, event: Column) -> DataFrame:
    """``rows`` with ``latest``: the greatest ``event`` of the same ``keys`` at or before their ``time``.

    ``event`` is a struct over ``events`` that starts with their time; events
    of one time are told apart by what follows it.  Null keys and times match
    nothing.

    Rows and events are put in one time order and the latest event is carried
    on.  That happens within days; only each day's last event is carried over
    to later days.  So a key with a large share of all rows is spread over as
    many tasks as it has days, and no rows are paired.
    """
    day = F.to_date(time).alias("day")
    events = events.select(*keys, day, F.col(time).alias("at"), event.alias("event")).dropna(subset=[*keys, "at"])
    marked = rows.select(*keys, day, F.col(time).alias("at"), F.struct(*rows.columns).alias("row"))
    nothing = lambda name, like: F.lit(None).cast(like.schema[name].dataType).alias(name)

    last = events.groupBy(*keys, "day").agg(F.max("event").alias("last"))
    days = last.unionByName(marked.select(*keys, "day", nothing("last", last)).dropna(subset=[*keys, "day"]).distinct())
    days = days.groupBy(*keys, "day").agg(F.max("last").alias("last"))
    earlier = F.last("last", ignorenulls=True).over(Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1))
    carried = days.select(*keys, "day", earlier.alias("event")).where("event is not null")

    # At equal times events come before rows; the day's first is what earlier days left.
    line = marked.select(*keys, "day", "at", nothing("event", events), "row")
    for found in (carried.withColumn("at", nothing("at", events)), events):
        line = line.unionByName(found.select(*keys, "day", "at", "event", nothing("row", marked)))
    order = Window.partitionBy(*keys, "day").orderBy(F.asc_nulls_first("at"), F.asc_nulls_last("event"))
    line = line.withColumn("latest", F.last("event", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    known = F.col("at").isNotNull()
    for key in keys:
        known &= F.col(key).isNotNull()
    return line.where("row is not null").select("row.*", F.when(known, F.col("latest")).alias("latest"))


def latest_search(sales: DataFrame, searches: DataFrame) -> DataFrame:
    """For each distinct ``sales(user_id, product, timestamp, time)`` the buyer's latest earlier search for the product.

    ``searches(user_id, search_keywords, time, log_id, timestamp)`` match by a
    keyword that is part of the product's name, in any case.  Returns
    ``user_id, product, timestamp, search_log_id, searched_at`` for sales with
    a match; searches of one time are told apart by the greatest ``log_id``.
    """
    searches = searches.where("search_keywords != ''").withColumn("keyword", F.lower("search_keywords"))
    searches = materialize(searches.select("user_id", "keyword", "time", "log_id", "timestamp").dropna(subset=["user_id", "time"]), "searches")
    sales = materialize(sales.select("user_id", "product", "timestamp", "time").dropna().distinct(), "distinct-sales")

    # Few names and keywords are distinct, so they are matched before any sale or search.
    names = sales.select("product", F.lower("product").alias("hay")).distinct()
    keywords = searches.select(F.col("keyword").alias("needle")).distinct()
    pairs = substring_pairs(names, keywords, needle_lengths(keywords)).join(names, "hay").select("product", F.col("needle").alias("keyword"))
    wanted = sales.join(materialize(pairs, "product-keywords"), "product")
    found = latest_before(wanted, searches, ["user_id", "keyword"], "time", F.struct("time", "log_id", "timestamp"))
    best = found.where("latest is not null").groupBy("user_id", "product", "timestamp").agg(F.max("latest").alias("latest"))
    return best.select("user_id", "product", "timestamp", F.col("latest.log_id").alias("search_log_id"), F.col("latest.timestamp").alias("searched_at"))
