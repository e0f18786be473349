"""Reports that combine tables or follow events over time, and the repair of rejected events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glowcart.functions.timefmt import iso_local_time, log_event_time, utc_instant
from glowcart.operators import envelope as env
from glowcart.operators import history
from glowcart.operators import logs as lg
from glowcart.operators import warehouse as wh
from glowcart.operators.attribution import latest_search
from glowcart.plans import clicklogs, shop
from glowcart.sources.tables import fresh_dir, load_table, materialize
from glowcart.sources.topics import TopicSource, write_topic

# Fields that a record can't do without, by envelope tag.
REQUIRED_FIELDS = {
    "user": ("user_id", "registered_on"),
    "sales": ("sale_id", "timestamp"),
    "inventory": ("inventory_id", "timestamp"),
}

PRODUCT_OVERVIEW_SQL = """
WITH movements AS (SELECT product, count(*) AS stock_changes FROM inventory GROUP BY product),
known AS (SELECT DISTINCT user_id FROM users),
buying AS (
  SELECT product, count(DISTINCT s.user_id) AS buyers, count(DISTINCT k.user_id) AS registered_buyers
  FROM sales s LEFT JOIN known k ON s.user_id = k.user_id GROUP BY product
),
products AS (SELECT product FROM sales_aggregated UNION SELECT product FROM inventory_aggregated)
SELECT p.product, s.total_quantity_sold, s.total_revenue, i.inventory, i.restock_needed,
       coalesce(m.stock_changes, 0) AS stock_changes, coalesce(b.buyers, 0) AS buyers,
       coalesce(b.registered_buyers, 0) AS registered_buyers
FROM products p
LEFT JOIN sales_aggregated s ON p.product IS NOT DISTINCT FROM s.product
LEFT JOIN inventory_aggregated i ON p.product IS NOT DISTINCT FROM i.product
LEFT JOIN movements m ON p.product IS NOT DISTINCT FROM m.product
LEFT JOIN buying b ON p.product IS NOT DISTINCT FROM b.product
"""


def register_warehouse(sales: DataFrame, inventory: DataFrame, users: DataFrame) -> None:
    """Make the three merged tables and both summaries queryable by name in SQL."""
    tables = {"sales": sales, "inventory": inventory, "users": users}
    tables |= {"sales_aggregated": wh.sales_summary(sales), "inventory_aggregated": wh.inventory_summary(inventory)}
    for name, table in tables.items():
        table.createOrReplaceTempView(name)


def product_overview(spark: SparkSession, root: str) -> DataFrame:
    """Per product: units, revenue, stock, restock flag, stock movements and buyers."""
    merged = (shop.upsert_sales, shop.upsert_inventory, shop.upsert_users)
    register_warehouse(*(materialize(table(spark, root), "merged-table") for table in merged))
    return spark.sql(PRODUCT_OVERVIEW_SQL)


def search_origin_map(spark: SparkSession, root: str) -> DataFrame:
    """One map point per search keyword, place and country, with its number of searches."""
    logs = clicklogs.parse_click_logs(spark, root).where("event = 'search'")
    points = lg.drop_unlocated(logs.select(F.lower("search_keywords").alias("keyword"), *lg.map_point_columns()))
    return points.groupBy("keyword", "place", "country").agg(F.avg("lat").alias("lat"), F.avg("lon").alias("lon"), F.count("*").alias("searches"))


def attribute_sales_to_searches(spark: SparkSession, root: str) -> DataFrame:
    """Every merged sale with the buyer's latest earlier search for its product, null without one."""
    sales = materialize(shop.upsert_sales(spark, root), "merged-table")
    searches = clicklogs.parse_click_logs(spark, root).where("event = 'search'").withColumn("time", log_event_time(F.col("timestamp")))
    found = latest_search(sales.withColumn("time", iso_local_time(F.col("timestamp"))), searches)
    joined = sales.join(found, ["user_id", "product", "timestamp"], "left")
    return joined.select("sale_id", "user_id", "price", "product", "quantity", "timestamp", "search_log_id", "searched_at")


def user_profile_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each user's profile, with the time it held."""
    values = ["user_name", "email", "age", "gender", "registered_on"]
    return history.versions(shop.parse_user_events(spark, root), "user_id", values, "msg_offset", "arrival_ts")


def restock_periods(spark: SparkSession, root: str) -> DataFrame:
    """Every period in which a product's net stock was below zero."""
    rows = shop.upsert_inventory(spark, root).select("product", iso_local_time(F.col("timestamp")).alias("time"), "stock_count")
    return history.short_periods(rows).select("product", *(utc_instant(F.col(name)).alias(name) for name in ("short_from", "short_to")), "lowest")


def visitor_sessions(spark: SparkSession, root: str, gap: str = "30 minutes") -> DataFrame:
    """Each visitor's visits, with their pages, searches and purchases; replayed messages count once."""
    count_of = lambda event: F.when(F.col("event") == event, 1).otherwise(0)
    counts = {"logs": F.lit(1), "pages": F.greatest(F.coalesce(F.size("page_views"), F.lit(0)), F.lit(0)), "searches": count_of("search"), "purchases": count_of("purchase")}
    logs = clicklogs.parse_click_logs(spark, root).select(
        "message", "user_id", log_event_time(F.col("timestamp")).alias("time"), *(value.cast("long").alias(name) for name, value in counts.items())
    )
    found = history.visits(logs.distinct(), "user_id", "time", gap, list(counts))
    return found.select("user_id", *(utc_instant(F.col(name)).alias(name) for name in ("started_at", "ended_at")), *counts)


def repeat_buyers(spark: SparkSession, root: str) -> DataFrame:
    """For each week of first purchase, how many of its buyers buy again in each later week."""
    return history.returning_buyers(shop.upsert_sales(spark, root).select("user_id", iso_local_time(F.col("timestamp")).alias("time")))


def customer_overview(spark: SparkSession, root: str) -> DataFrame:
    """One row per customer: registration, purchases, revenue, searches and last activity."""
    users = shop.upsert_users(spark, root).groupBy("user_id").agg(F.lit(True).alias("known"))
    sales = shop.upsert_sales(spark, root).groupBy("user_id").agg(
        F.count("*").alias("bought"),
        F.sum("quantity").alias("units"),
        wh.revenue(F.col("price"), F.col("quantity")).alias("revenue"),
        utc_instant(F.max(iso_local_time(F.col("timestamp")))).alias("last_purchase"),
    )
    logs = clicklogs.parse_click_logs(spark, root).groupBy("user_id").agg(
        F.count("*").alias("seen"),
        F.count(F.when(F.col("event") == "search", 1)).alias("searched"),
        utc_instant(F.max(log_event_time(F.col("timestamp")))).alias("last_seen"),
    )
    joined = users.join(sales, "user_id", "full_outer").join(logs, "user_id", "full_outer").where("user_id is not null")
    or_none = lambda name, alias: F.coalesce(name, F.lit(0)).alias(alias)
    return joined.select(
        "user_id", F.coalesce("known", F.lit(False)).alias("registered"), or_none("bought", "purchases"), "units", "revenue",
        "last_purchase", or_none("seen", "logs"), or_none("searched", "searches"), "last_seen",
    )


def conversion_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Visitors who get from a search to a purchase, by the stage they reach."""
    logs = clicklogs.parse_click_logs(spark, root).select("user_id", "event", log_event_time(F.col("timestamp")).alias("time"))
    return history.funnel(materialize(logs, "funnel-events"))


def quarantine_incomplete_events(spark: SparkSession, root: str) -> DataFrame:
    """Routed events that lack a required field, set apart in a quarantine folder with their message text."""
    decoded = env.decode_envelopes(load_table(spark, root, shop.ENVELOPE_TABLE).select("msg_offset", "value"))
    typed = env.typed_events(env.route(decoded))
    names = F.array().cast("array<string>")
    for tag, fields in REQUIRED_FIELDS.items():
        gaps = F.array_compact(F.array(*(F.when(F.col(name).isNull(), F.lit(name)) for name in fields)))
        names = F.when(F.col("raw_table") == tag, gaps).otherwise(names)
    return materialize(typed.select("msg_offset", "raw_table", names.alias("missing"), "value").where(F.size("missing") > 0), "quarantine")


def requeue_rejected_events(spark: SparkSession, root: str) -> DataFrame:
    """Rejected messages with their tag repaired and sent again; those beyond repair go to a quarantine folder.

    Returns each rejected message's new tag and envelope text, null beyond repair.
    """
    rejected = env.rejects(env.decode_envelopes(load_table(spark, root, shop.ENVELOPE_TABLE).select("msg_offset", "value")))
    plain = F.lower(F.trim("tag"))
    tag = F.when(plain == "users", "user").when(plain.isin(list(env.ROUTED_TAGS)), plain)
    repaired = rejected.select("msg_offset", tag.alias("tag"), "data", F.col("value").alias("original"))
    value = F.when(F.col("tag").isNotNull(), F.to_json(F.struct(F.col("tag").alias("table"), "data")))
    repaired = materialize(repaired.select("msg_offset", "tag", value.alias("value"), "original"), "repaired-events")
    write_topic(repaired.where("tag is not null"), "value", TopicSource("text", path=fresh_dir(spark, "requeued-events")))
    repaired.where("tag is null").select("msg_offset", "original").write.parquet(fresh_dir(spark, "quarantine"))
    return repaired.select("msg_offset", "tag", "value")
