"""Reports over the click-log topic: parsing, enrichment, map lookups, log store upkeep.

Each function takes a session and the folder holding the shop's tables and
returns a DataFrame; map lookups first store the few log columns they read
(see ``_lookup_logs``), everything else stays lazy.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glowcart.operators import logs as lg
from glowcart.schemas import CLICK_LOG_FIELDS
from glowcart.sources.tables import load_table, materialize

LOG_TABLE = "log_messages"
MAP_REQUESTS_TABLE = "map_requests"

# The lookup's original result cap, applied per request after filtering.
LOOKUP_CAP = 10_000

# Retention of the log store: days kept before the as-of date.
RETENTION_DAYS = 2
RETENTION_AS_OF = dt.date(2026, 3, 29)


def _logs(spark: SparkSession, root: str) -> DataFrame:
    return lg.parse_logs(load_table(spark, root, LOG_TABLE).select("log_id", "arrival_ts", "message"))


def _requests(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, MAP_REQUESTS_TABLE).select("request_id", "keyword", "browser")


def _lookup_logs(spark: SparkSession, root: str) -> DataFrame:
    """The columns map lookups read, parsed once and stored on shared storage.

    Lookups read the logs three times (distinct keywords, distinct user
    agents, the join itself); the stored projection is a small fraction of
    the raw JSON and saves two parses of every message.
    """
    parsed = _logs(spark, root).select("log_id", "search_keywords", "user_agent", "location")
    return materialize(parsed, "lookup-logs")


def parse_click_logs(spark: SparkSession, root: str) -> DataFrame:
    """Each click log parsed into typed fields, raw text kept."""
    return _logs(spark, root).select("log_id", "message", *CLICK_LOG_FIELDS)


def log_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Latitude and longitude lifted out of each log's location."""
    return lg.with_geo(_logs(spark, root)).select("log_id", "latitude", "longitude")


def log_region_label(spark: SparkSession, root: str) -> DataFrame:
    """A readable region label from the place part of each log's location."""
    return lg.with_region(_logs(spark, root)).select("log_id", "region")


def map_points(spark: SparkSession, root: str) -> DataFrame:
    """Each log's location spread into map columns."""
    return lg.to_map_points(_logs(spark, root))


def drop_unlocated(spark: SparkSession, root: str) -> DataFrame:
    """Map points of the logs that can be placed on a map."""
    return lg.drop_unlocated(lg.to_map_points(_logs(spark, root)))


def keyword_filter(spark: SparkSession, root: str) -> DataFrame:
    """Per map lookup, the logs whose search keywords contain its keyword (any case)."""
    return lg.filter_keyword(_lookup_logs(spark, root), _requests(spark, root))


def browser_filter(spark: SparkSession, root: str) -> DataFrame:
    """Per map lookup, the logs whose user agent names its browser."""
    return lg.filter_browser(_lookup_logs(spark, root), _requests(spark, root))


def locate_searchers(spark: SparkSession, root: str) -> DataFrame:
    """Per map lookup, the map points of logs matching both its keyword and browser."""
    return lg.locate_searchers(_lookup_logs(spark, root), _requests(spark, root))


def capped_lookup(spark: SparkSession, root: str) -> DataFrame:
    """The map lookup with its original cap of 10,000 logs per request, after filtering."""
    return lg.locate_searchers(_lookup_logs(spark, root), _requests(spark, root), limit=LOOKUP_CAP)


def daily_log_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Logs per daily partition (UTC arrival date) of the log store."""
    logs = lg.with_log_date(load_table(spark, root, LOG_TABLE).select("arrival_ts"))
    return logs.groupBy("log_date").agg(F.count(F.lit(1)).alias("rows"))


def log_date_from_event_time(spark: SparkSession, root: str) -> DataFrame:
    """Logs per day of their own event timestamp."""
    logs = lg.with_event_date(_logs(spark, root))
    return logs.groupBy("event_date").agg(F.count(F.lit(1)).alias("rows"))


def encode_click_logs(spark: SparkSession, root: str) -> DataFrame:
    """Parsed logs serialised back into JSON messages for the log topic."""
    return lg.encode_logs(parse_click_logs(spark, root)).select("log_id", "message")


def search_origin_counts(spark: SparkSession, root: str) -> DataFrame:
    """Search events per keyword and country."""
    return lg.search_origins(_logs(spark, root))


def expire_old_logs(spark: SparkSession, root: str) -> DataFrame:
    """Logs kept by a 2-day retention as of 2026-03-29."""
    logs = lg.with_log_date(load_table(spark, root, LOG_TABLE).select("log_id", "arrival_ts"))
    return lg.expire_logs(logs, RETENTION_AS_OF, RETENTION_DAYS).select("log_id", "log_date")
