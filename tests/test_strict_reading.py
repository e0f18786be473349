"""Texts that only begin like JSON, numbers or times, and revenue of unusual prices; all rows are made up."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from glowcart.functions.numbers import plain_decimal
from glowcart.functions.timefmt import iso_local_time, log_event_time
from glowcart.operators.envelope import decode_envelopes, parse_payload, route, typed_events
from glowcart.operators.logs import parse_logs
from glowcart.operators.warehouse import sales_summary
from glowcart.schemas import SALES

SALE = '{"sale_id":"s1","quantity":2}'
NOT_ONE_OBJECT = ["{0} garbage", "{0}{0}", "{0},{0}", "{0}}}", "{0}] [", "[{0}]", "{0}}} {{", "'x'", "1", "null", "", " ", '{0},"x":{{"y":1}}', '{0}],"y":[1', '{0}],"y":[{{"z":1}}']


def test_only_whole_json_objects_are_read(spark):
    envelope = '{"table":"sales","data":' + SALE + "}"
    bad = [text.format(envelope) for text in NOT_ONE_OBJECT] + [envelope.replace('"', "'"), None]
    rows = spark.createDataFrame([(t,) for t in [envelope, f" {envelope}\n", *bad]], "value string")
    assert [(r.tag, r.data) for r in decode_envelopes(rows).collect()] == [("sales", SALE)] * 2 + [(None, None)] * len(bad)
    nested = '{"a":[{"b":1}]}'
    rows = spark.createDataFrame([('{"table":"sales","data":%s}' % data,) for data in (nested, '{"price":NaN}')], "value string")
    assert [(r.tag, r.data) for r in decode_envelopes(rows).collect()] == [("sales", nested), (None, None)]


def test_payloads_and_logs_are_read_as_strictly(spark):
    bad = [text.format(SALE) for text in NOT_ONE_OBJECT]
    routed = route(spark.createDataFrame([("sales", t) for t in [SALE, *bad]], "tag string, data string"))
    expected = [("s1", 2)] + [(None, None)] * len(bad)
    assert [(r.sale_id, r.quantity) for r in parse_payload(routed, SALES).collect()] == expected
    assert [(r.sale_id, r.quantity) for r in typed_events(routed).collect()] == expected
    log = '{"event":"search","session_actions":1}'
    logs = parse_logs(spark.createDataFrame([(t.format(log),) for t in ["{0}", *NOT_ONE_OBJECT]], "message string"))
    assert [r.event for r in logs.collect()] == ["search"] + [None] * len(NOT_ONE_OBJECT)


def test_a_trailing_newline_is_no_number_or_time(spark):
    read = lambda f, text: spark.range(1).select(f(F.lit(text))).first()[0]
    assert read(plain_decimal, "12.5") == 12.5 and read(plain_decimal, "12.5\n") is None
    assert read(iso_local_time, "2026-03-01T10:00:00") and read(iso_local_time, "2026-03-01T10:00:00\n") is None
    assert read(log_event_time, "2026-03-01 10:00:00") and read(log_event_time, "2026-03-01 10:00:00\n") is None


def test_revenue_keeps_every_price(spark):
    rows = [("huge", 1e21, 1), ("tiny", 1e-7, 3), ("long", 1.23456789, 1), ("over", 1e300, 10**15), ("over", 2.0, 3), ("cents", 0.1, 3), ("cents", 0.2, 1), ("none", None, 2)]
    got = {r["product"]: r.total_revenue for r in sales_summary(spark.createDataFrame(rows, "product string, price double, quantity long")).collect()}
    assert got.pop("none") is None and got.pop("over") == math.inf
    assert got == {"huge": 1e21, "tiny": 3e-7, "long": 1.23456789, "cents": 0.5}
