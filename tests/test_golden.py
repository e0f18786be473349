"""Golden tests on small hand-built rows, odd rows included.

All ids, names, addresses and user agents below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from compare import assert_same_rows, rows_of_spark
from glowcart.operators import envelope as env
from glowcart.operators import logs as lg
from glowcart.operators import warehouse as wh
from glowcart.schemas import INVENTORY, SALES, USERS, TOPIC_SCHEMA

ENVELOPES = [
    '{"table": "user", "data": {"user_id": "u1", "user_name": "Ada Park", "email": "ada@example.com", "age": 31, "gender": "Female", "registered_on": "2023-10-01T09:00:00.000001"}}',
    '{"table": "user", "data": {"user_id": "u1", "user_name": "Ada Kim", "email": "ada@example.com", "age": 31, "gender": "Female", "registered_on": "2023-10-01T09:00:00.000001"}}',
    '{"table": "sales", "data": {"sale_id": "s1", "product": "Lipstick", "user_id": "u1", "price": 50.0, "quantity": 2, "timestamp": "2023-10-01T09:05:00.250000"}}',
    '{"table": "sales", "data": {"sale_id": "s1", "product": "Lipstick", "user_id": "u1", "price": 50.0, "quantity": 2, "timestamp": "2023-10-01T09:05:00.250000"}}',
    '{"table": "sales", "data": {"sale_id": "s2", "product": "BB Cream", "user_id": "u9", "price": 15.0, "quantity": 3, "timestamp": "2023-10-01T10:00:00"}}',
    '{"table": "sales", "data": {"sale_id": "s3", "product": "Mascara", "user_id": null, "price": 45.0, "quantity": 1, "timestamp": "2023-10-01T10:10:00.000500"}}',
    '{"table": "sales", "data": {"sale_id": "s4", "product": "Foundation", "user_id": "u1", "price": 35.0, "quantity": "two", "timestamp": "2023-10-01T10:20:00.000500"}}',
    '{"table": "inventory", "data": {"inventory_id": "i1", "product": "Lipstick", "stock_count": -5, "timestamp": "2023-10-01T09:06:00.100000"}}',
    '{"table": "inventory", "data": {"inventory_id": "i2", "product": "Lipstick", "stock_count": 3, "timestamp": "2023-10-01T09:07:00.100000"}}',
    '{"table": "inventory", "data": {"inventory_id": "i3", "product": "Mascara", "stock_count": 0, "timestamp": "2023-10-01T09:08:00.100000"}}',
    '{"table": "inventory", "data": {"inventory_id": "i4", "product": "Eyeliner", "timestamp": "2023-10-01T09:09:00.100000"}}',
    '{"table": "users", "data": {"user_id": "u2"}}',
    "not json",
]


@pytest.fixture(scope="module")
def typed(spark):
    base = dt.datetime(2023, 10, 1, 12, 0, 0)
    rows = [(i, 0, base + dt.timedelta(minutes=i), v) for i, v in enumerate(ENVELOPES)]
    decoded = env.decode_envelopes(spark.createDataFrame(rows, TOPIC_SCHEMA))
    return decoded, env.with_ingest_hour(env.typed_events(env.route(decoded.drop("value"))))


def test_route_counts(typed):
    decoded, _ = typed
    got = rows_of_spark(env.route_counts(decoded))
    assert sorted(got, key=str) == sorted(
        [("sales", 5), ("inventory", 4), ("user", 2), ("users", 1), (None, 1)], key=str
    )


def test_mistyped_field_is_null_alone(typed):
    _, events = typed
    s4 = events.filter(F.col("sale_id") == "s4").collect()[0]
    assert s4["quantity"] is None and s4["price"] == 35.0 and s4["product"] == "Foundation"


def test_dedup_and_summaries(typed):
    _, events = typed
    sales = events.filter(F.col("raw_table") == "sales")
    deduped = wh.dedupe(sales, SALES.keys)
    assert deduped.count() == 4
    raw = {r["product"]: (r["total_quantity_sold"], r["total_revenue"]) for r in wh.sales_summary(sales).collect()}
    assert raw == {
        "BB Cream": (3, 45.0), "Foundation": (None, None), "Lipstick": (4, 200.0), "Mascara": (1, 45.0)
    }
    after = {r["product"]: r["total_quantity_sold"] for r in wh.sales_summary(deduped).collect()}
    assert after["Lipstick"] == 2
    inv = wh.inventory_summary(events.filter(F.col("raw_table") == "inventory"))
    got = {r["product"]: (r["inventory"], r["restock_needed"]) for r in inv.collect()}
    assert got == {"Eyeliner": (None, None), "Lipstick": (-2, True), "Mascara": (0, False)}
    users = wh.dedupe(events.filter(F.col("raw_table") == "user"), USERS.keys)
    assert users.count() == 2


def test_self_merge_null_keys(typed):
    _, events = typed
    deduped = wh.dedupe(events.filter(F.col("raw_table") == "sales"), SALES.keys).select(*SALES.columns)
    assert wh.upsert(deduped, deduped, SALES.keys).count() == 4
    assert wh.upsert(deduped, deduped, SALES.keys, null_safe=False).count() == 5


def test_upsert_cases(spark):
    schema = "inventory_id string, timestamp string, product string, stock_count bigint"
    target = spark.createDataFrame(
        [("i1", "t1", "Lipstick", -5), ("i2", "t1", "Lipstick", 3), ("i3", "t1", "Mascara", 2), ("i4", "t1", "Eyeliner", 1)],
        schema,
    )
    source = spark.createDataFrame(
        [("i2", "t1", "Mascara", 4), ("i3", "t1", "Mascara", None), ("i4", "t2", "Eyeliner", 1), ("i5", "t1", "BB Cream", 5)],
        schema,
    )
    got = rows_of_spark(wh.upsert(target, source, INVENTORY.keys))
    assert_same_rows(
        got,
        [
            ("i1", "t1", "Lipstick", -5), ("i2", "t1", "Mascara", 4), ("i3", "t1", "Mascara", None),
            ("i4", "t1", "Eyeliner", 1), ("i4", "t2", "Eyeliner", 1), ("i5", "t1", "BB Cream", 5),
        ],
    )


def test_publish_then_decode_round_trip(spark, typed):
    _, events = typed
    sales = wh.dedupe(events.filter(F.col("raw_table") == "sales"), SALES.keys).select(*SALES.columns)
    published = env.to_envelopes(sales, "sales").withColumn("msg_offset", F.monotonically_increasing_id())
    back = env.parse_payload(env.decode_envelopes(published.select("msg_offset", "value")), SALES)
    assert_same_rows(rows_of_spark(back.select(*SALES.columns)), rows_of_spark(sales))


# -- click logs ---------------------------------------------------------------

LOGS = [
    '{"search_keywords": "lipstick", "session_duration": 0, "ip_address": "192.0.2.1", "event": "search", "user_agent": "Mozilla/5.0 (X11) Chrome/40.0 Safari/535.1", "location": ["59.33258", "18.0649", "Stockholm", "SE", "Europe/Stockholm"], "session_actions": 1, "page_views": ["app/main"], "timestamp": "2023-09-14 08:00:00", "user_id": "u1"}',
    '{"search_keywords": "bb", "session_duration": 0, "ip_address": "192.0.2.2", "event": "search", "user_agent": "Opera/9.10 (X11) Presto/2.9", "location": ["48.85341", "2.3488", "Paris", "FR", "Europe/Paris"], "session_actions": 1, "page_views": ["tags"], "timestamp": "2023-08-02 12:30:00", "user_id": "u2"}',
    '{"search_keywords": "", "session_duration": 120, "ip_address": "192.0.2.3", "event": "purchase", "user_agent": "Mozilla/5.0 Gecko Firefox/3.8", "location": ["37.566", "126.9784", "Seoul", "KR", "Asia/Seoul"], "session_actions": 7, "page_views": ["list", "posts/blog"], "timestamp": "2023-01-20 23:59:59", "user_id": "u1"}',
    '{"search_keywords": "lipstick", "session_duration": 0, "ip_address": "192.0.2.4", "event": "search", "user_agent": "Mozilla/5.0 (iPad) CriOS/30.0 Safari/533.2", "location": ["n/a", "10.0"], "session_actions": 1, "page_views": ["search"], "timestamp": "2023-09-30 01:00:00", "user_id": "u3"}',
    '{"event": "logout", "timestamp": "2023-08-15 10:00:00", "user_id": "u4"}',
]


@pytest.fixture(scope="module")
def logs(spark):
    return lg.parse_logs(spark.createDataFrame([(i + 1, m) for i, m in enumerate(LOGS)], "log_id long, message string"))


def test_enrichment(logs):
    got = rows_of_spark(lg.with_region(lg.with_geo(logs)).select("log_id", "latitude", "longitude", "region"))
    assert_same_rows(
        got,
        [
            (1, 59.33258, 18.0649, "Stockholm, SE, Europe/Stockholm"),
            (2, 48.85341, 2.3488, "Paris, FR, Europe/Paris"),
            (3, 37.566, 126.9784, "Seoul, KR, Asia/Seoul"),
            (4, None, 10.0, ""),
            (5, None, None, None),
        ],
    )


@pytest.mark.parametrize(
    "keyword,browser,filtered,located",
    [("Lipstick", "Chrome", {1}, {1}), ("Lipstick", "Safari", {1, 4}, {1}), ("BB", "Opera", {2}, {2}), ("Mascara", "Firefox", set(), set())],
)
def test_lookups(spark, logs, keyword, browser, filtered, located):
    req = spark.createDataFrame([(7, keyword, browser)], "request_id long, keyword string, browser string")
    kw = {r["log_id"] for r in lg.filter_keyword(logs, req).collect()}
    br = {r["log_id"] for r in lg.filter_browser(logs, req).collect()}
    assert kw & br == filtered
    assert {r["log_id"] for r in lg.locate_searchers(logs, req).collect()} == located


def test_lookup_matches_do_not_grow_with_requests(spark):
    logs = spark.createDataFrame([("red lipstick", "Opera Mobile"), ("", "Opera")], "kw string, ua string")
    asked = [(i, ("Lipstick", "")[i % 2], ("Opera", "Mobile")[i % 2]) for i in range(300)]
    requests = spark.createDataFrame(asked, "request_id long, keyword string, browser string")
    assert {r.kw: set(r.keywords) for r in lg.keyword_matches(logs, requests).collect()} == {"red lipstick": {"lipstick", ""}, "": {""}}
    browsers = lg.browser_matches(logs, requests).collect()
    assert len(browsers) == 2 and {r.ua: set(r.browsers) for r in browsers} == {"Opera Mobile": {"Opera", "Mobile"}, "Opera": {"Opera"}}


def test_first_per_group_matches_brute_force(spark):
    # One hot group holds most rows; a small limit makes the cap bite.
    rows = [(1, i) for i in range(500)] + [(2, i) for i in range(0, 40, 3)] + [(3, 7)]
    df = spark.createDataFrame(rows, "g long, v long")
    got = rows_of_spark(lg.first_per_group(df, "g", "v", 25, buckets=4))
    expected = [r for g in (1, 2, 3) for r in sorted(x for x in rows if x[0] == g)[:25]]
    assert_same_rows(got, expected)


# -- properties ---------------------------------------------------------------

keys = st.sampled_from(["a", "b", None])
vals = st.one_of(st.none(), st.integers(-3, 3))
rows_st = st.lists(st.tuples(keys, keys, vals), max_size=12)


@settings(max_examples=15, deadline=None)
@given(target=rows_st, source=rows_st)
def test_upsert_is_idempotent(spark, target, source):
    schema = "k1 string, k2 string, v long"
    t = spark.createDataFrame(target, schema)
    s = wh.dedupe(
        spark.createDataFrame([(a, b, c, i) for i, (a, b, c) in enumerate(source)], schema + ", msg_offset long"),
        ["k1", "k2"],
    ).select("k1", "k2", "v")
    once = wh.upsert(t, s, ["k1", "k2"])
    twice = wh.upsert(once, s, ["k1", "k2"])
    assert_same_rows(rows_of_spark(twice), rows_of_spark(once))


@settings(max_examples=10, deadline=None)
@given(rows=st.lists(st.tuples(keys, keys, vals), max_size=20), parts=st.integers(1, 5))
def test_dedup_does_not_depend_on_partitioning(spark, rows, parts):
    df = spark.createDataFrame(
        [(a, b, c, i) for i, (a, b, c) in enumerate(rows)], "k1 string, k2 string, v long, msg_offset long"
    )
    one = rows_of_spark(wh.dedupe(df.coalesce(1), ["k1", "k2"]))
    many = rows_of_spark(wh.dedupe(df.repartition(parts), ["k1", "k2"]))
    assert_same_rows(many, one)
