"""Reports over time on made-up events, and the repair of rejected messages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from compare import assert_same_rows, rows_of_spark
from glowcart.operators import history
from glowcart.plans import insights, shop

DAY = lambda n, hour=0: dt.datetime(2026, 3, n, hour)


def test_versions_open_when_values_change(spark):
    rows = [("u", "a", 1, 1), ("u", "a", 2, 2), ("u", None, 3, 3), ("u", None, 4, 4), ("u", "a", 5, 5), (None, "x", 6, 6)]
    events = spark.createDataFrame(rows, "id string, name string, n int, at int")
    got = rows_of_spark(history.versions(events, "id", ["name"], "n", "at"))
    assert_same_rows(got, [("u", 1, "a", 1, 3), ("u", 2, None, 3, 5), ("u", 3, "a", 5, None)])


def test_short_periods(spark):
    rows = [
        ("a", None, -1), ("a", DAY(1), -2), ("a", DAY(1, 5), 3), ("a", DAY(2), -1), ("a", DAY(2), -4), ("a", DAY(4), None), ("a", DAY(5), 4),
        (None, DAY(1), 2), (None, DAY(3), -3), (None, DAY(3, 1), 1), ("b", DAY(1), 0), ("b", DAY(1, 1), 5),
    ]
    changes = spark.createDataFrame(rows, "product string, time timestamp_ntz, stock_count long")
    got = rows_of_spark(history.short_periods(changes))
    assert_same_rows(got, [("a", None, DAY(1, 5), -3), ("a", DAY(2), None, -5), (None, DAY(3), DAY(3, 1), -1)])


def test_funnel(spark):
    names = history.FUNNEL
    rows = [("u", names[k], k) for k in range(5)] + [("v", names[1], 1), ("v", names[0], 2), ("w", names[0], 1), ("w", names[1], 1), (None, names[0], 1), ("x", names[0], None)]
    got = rows_of_spark(history.funnel(spark.createDataFrame(rows, "user_id string, event string, time int")))
    assert got == [(k, name, users) for k, name, users in zip(range(1, 6), names, (3, 2, 1, 1, 1), strict=True)]


def test_reports_keep_their_sums(spark, root):
    overview = insights.product_overview(spark, root)
    assert_same_rows(rows_of_spark(overview.select("product", "total_quantity_sold", "total_revenue").where("total_quantity_sold is not null")), rows_of_spark(shop.sales_by_product(spark, root).where("total_quantity_sold is not null")))
    assert overview.where("registered_buyers > buyers").count() == 0
    short = insights.restock_periods(spark, root).where("short_to is null").select("product")
    assert_same_rows(rows_of_spark(short), rows_of_spark(shop.inventory_by_product(spark, root).where("restock_needed").select("product")))


def test_repaired_events_are_routed(spark, root):
    repaired = insights.requeue_rejected_events(spark, root)
    fixed = repaired.where("tag is not null")
    assert repaired.count() == shop.envelope_rejects(spark, root).count() and fixed.count() > 0
    again = shop.env.route(shop.env.decode_envelopes(fixed.withColumnRenamed("tag", "expected")))
    assert again.where(F.col("tag") == F.col("expected")).count() == fixed.count()
    incomplete = insights.quarantine_incomplete_events(spark, root)
    assert incomplete.where("size(missing) = 0").count() == 0 and incomplete.select("msg_offset").distinct().count() == incomplete.count()
