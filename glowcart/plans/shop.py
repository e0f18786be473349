"""Reports over the business-event topic and the warehouse tables.

Each function takes a session and the folder holding the shop's tables and
returns a lazy DataFrame.  They compose the operators of
:mod:`glowcart.operators.envelope` and :mod:`glowcart.operators.warehouse`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glowcart.functions.timefmt import event_day, iso_local_time, utc_wall_clock
from glowcart.operators import envelope as env
from glowcart.operators import warehouse as wh
from glowcart.schemas import INVENTORY, RAW_EVENT_COLUMNS, SALES, SPECS, USERS, WAREHOUSE_COLUMNS
from glowcart.sources.tables import load_table

ENVELOPE_TABLE = "shop_envelopes"


def _decoded(spark: SparkSession, root: str) -> DataFrame:
    return env.decode_envelopes(load_table(spark, root, ENVELOPE_TABLE))


def _typed(spark: SparkSession, root: str) -> DataFrame:
    """Routed, typed events with their ingest hour: the raw zone's content."""
    routed = env.route(_decoded(spark, root).drop("value", "topic_partition"))
    return env.with_ingest_hour(env.typed_events(routed))


def _parsed(spark: SparkSession, root: str, spec) -> DataFrame:
    routed = env.route(_decoded(spark, root).select("msg_offset", "arrival_ts", "tag", "data"), spec.tag)
    return env.parse_payload(routed, spec)


def _warehouse(spark: SparkSession, root: str, table: str) -> DataFrame:
    return load_table(spark, root, f"wh_{table}").select(*WAREHOUSE_COLUMNS[table])


# -- decoding and routing ---------------------------------------------------


def decode_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """Each message's envelope tag and payload text."""
    return _decoded(spark, root).select("msg_offset", "tag", "data")


def route_counts(spark: SparkSession, root: str) -> DataFrame:
    """Messages per envelope tag, unknown tags and undecodable messages (null) included."""
    return env.route_counts(_decoded(spark, root).select("tag"))


def route_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """Envelopes whose tag names one of the three record types."""
    return env.route(_decoded(spark, root)).select("msg_offset", "tag", "data")


def envelope_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Messages no route takes: undecodable, untagged or with an unknown tag."""
    return env.rejects(_decoded(spark, root)).select("msg_offset", "arrival_ts", "value", "tag")


def parse_user_events(spark: SparkSession, root: str) -> DataFrame:
    """User envelopes typed into the users schema."""
    return _parsed(spark, root, USERS)


def parse_sale_events(spark: SparkSession, root: str) -> DataFrame:
    """Sales envelopes typed into the sales schema."""
    return _parsed(spark, root, SALES)


def parse_inventory_events(spark: SparkSession, root: str) -> DataFrame:
    """Inventory envelopes typed into the inventory schema."""
    return _parsed(spark, root, INVENTORY)


# -- raw zone ---------------------------------------------------------------


def ingest_hour_labels(spark: SparkSession, root: str) -> DataFrame:
    """Routed events with the raw-zone hour bucket of their arrival."""
    routed = env.route(_decoded(spark, root).select("msg_offset", "arrival_ts", "tag"))
    return env.with_ingest_hour(routed).select(
        "msg_offset", F.col("tag").alias("raw_table"), "ingest_hour"
    )


def event_hour_labels(spark: SparkSession, root: str) -> DataFrame:
    """Routed events labelled by the hour of their own payload time."""
    return env.with_event_hour(_typed(spark, root)).select("msg_offset", "raw_table", "event_hour")


def ingest_business_events_batch(spark: SparkSession, root: str) -> DataFrame:
    """The raw zone's rows computed as one batch: what the ingest stream writes."""
    return _typed(spark, root).select("msg_offset", "raw_table", "ingest_hour", *RAW_EVENT_COLUMNS)


def late_events_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Per raw table and ingest hour: routed events, and those whose payload time is over an hour before arrival.

    Late events land in their arrival hour, so an hour's raw folder also holds
    older activity; this report shows how much, per table.  ``unreadable``
    counts events whose payload time does not read as ISO-8601.
    """
    typed = _typed(spark, root)
    event_time = iso_local_time(env.event_time_of(F.col("raw_table")))
    lag = F.timestamp_diff("MICROSECOND", event_time, utc_wall_clock(F.col("arrival_ts")))
    return typed.groupBy("raw_table", "ingest_hour").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(lag > 3600 * 1_000_000, True)).alias("late_events"),
        F.count(F.when(event_time.isNull(), True)).alias("unreadable"),
    )


def raw_partition_counts(spark: SparkSession, root: str) -> DataFrame:
    """Raw-zone rows per table and ingest hour."""
    labels = ingest_hour_labels(spark, root)
    return labels.groupBy("raw_table", "ingest_hour").agg(F.count(F.lit(1)).alias("rows"))


def raw_zone_lines(spark: SparkSession, root: str) -> DataFrame:
    """The JSON line each routed event is stored as in the raw zone."""
    typed = _typed(spark, root)
    line = None
    for spec in SPECS:
        expr = env.raw_line(spec)
        cond = F.col("raw_table") == spec.tag
        line = F.when(cond, expr) if line is None else line.when(cond, expr)
    return typed.select("raw_table", "ingest_hour", "msg_offset", line.alias("line"))


# -- dedup, upsert, summaries -------------------------------------------------


def dedup_sales(spark: SparkSession, root: str) -> DataFrame:
    """One row per sales key, the latest arrival kept."""
    rows = wh.dedupe(parse_sale_events(spark, root), SALES.keys)
    return rows.select(*SALES.keys, "price", "product", "quantity", "msg_offset")


def dedup_inventory(spark: SparkSession, root: str) -> DataFrame:
    """One row per inventory key, the latest arrival kept."""
    rows = wh.dedupe(parse_inventory_events(spark, root), INVENTORY.keys)
    return rows.select(*INVENTORY.keys, "product", "stock_count", "msg_offset")


def dedup_users(spark: SparkSession, root: str) -> DataFrame:
    """One row per user key (id and name), the latest arrival kept."""
    rows = wh.dedupe(parse_user_events(spark, root), USERS.keys)
    return rows.select(*USERS.keys, "email", "age", "gender", "registered_on", "msg_offset")


def upsert_sales(spark: SparkSession, root: str) -> DataFrame:
    """The sales table after merging the deduplicated sales events."""
    return wh.upsert(_warehouse(spark, root, "sales"), dedup_sales(spark, root), SALES.keys)


def upsert_sales_plain_equality(spark: SparkSession, root: str) -> DataFrame:
    """The sales merge with SQL ``=`` keys: null keys never match and are inserted again."""
    return wh.upsert(
        _warehouse(spark, root, "sales"), dedup_sales(spark, root), SALES.keys, null_safe=False
    )


def upsert_inventory(spark: SparkSession, root: str) -> DataFrame:
    """The inventory table after merging the deduplicated inventory events."""
    return wh.upsert(
        _warehouse(spark, root, "inventory"), dedup_inventory(spark, root), INVENTORY.keys
    )


def upsert_users(spark: SparkSession, root: str) -> DataFrame:
    """The users table after merging the deduplicated user events; a rename adds a row."""
    return wh.upsert(_warehouse(spark, root, "users"), dedup_users(spark, root), USERS.keys)


def sales_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Units and revenue per product over the merged sales table."""
    return wh.sales_summary(upsert_sales(spark, root))


def sales_by_product_raw(spark: SparkSession, root: str) -> DataFrame:
    """Units and revenue per product over every raw sales event, replays counted."""
    return wh.sales_summary(parse_sale_events(spark, root))


def daily_revenue_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Units and revenue per product and day of sale over the merged sales table, for trends.

    The day is the date part of the sale's own timestamp (``unknown`` when
    it does not start with a date), so a late or corrected sale counts on
    the day it happened.
    """
    return wh.daily_sales_summary(upsert_sales(spark, root), event_day(F.col("timestamp")))


def inventory_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Net stock change and restock flag per product over the merged inventory table."""
    return wh.inventory_summary(upsert_inventory(spark, root))


def inventory_by_product_raw(spark: SparkSession, root: str) -> DataFrame:
    """Net stock change per product over every raw inventory event, replays counted."""
    return wh.inventory_summary(parse_inventory_events(spark, root))


def revenue_by_product_from_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and units per product straight from the envelopes, replays removed."""
    sales = _typed(spark, root).filter(F.col("raw_table") == SALES.tag)
    return wh.sales_summary(wh.dedupe(sales, SALES.keys))


def restock_report_from_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """Net stock change per product from the envelopes, replays removed, with a restock flag."""
    inventory = _typed(spark, root).filter(F.col("raw_table") == INVENTORY.tag)
    return wh.inventory_summary(wh.dedupe(inventory, INVENTORY.keys))


# -- data quality -------------------------------------------------------------


def conflicting_sale_versions(spark: SparkSession, root: str) -> DataFrame:
    """Sales keys that arrived with more than one version of price, product and quantity."""
    return wh.conflicting_versions(
        parse_sale_events(spark, root), SALES.keys, ["price", "product", "quantity"]
    )


def user_renames(spark: SparkSession, root: str) -> DataFrame:
    """Users known under more than one name across the warehouse and the user events."""
    return wh.renamed_users(_warehouse(spark, root, "users"), parse_user_events(spark, root))


def orphan_sales(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse sales whose buyer has no user record."""
    return wh.orphan_sales(_warehouse(spark, root, "sales"), _warehouse(spark, root, "users"))


# -- publishing ---------------------------------------------------------------


def publish_shop_events(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse records encoded as business-event envelopes for the event topic."""
    frames = [
        env.to_envelopes(_warehouse(spark, root, spec.table), spec.tag, WAREHOUSE_COLUMNS[spec.table])
        for spec in SPECS
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
