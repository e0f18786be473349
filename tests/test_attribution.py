"""Sales and the searches before them: against DuckDB, and the as-of join against brute force on made-up rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from compare import assert_same_rows, rows_of_duck, rows_of_spark
from glowcart.operators.attribution import latest_before
from glowcart.plans.insights import attribute_sales_to_searches
from glowcart.plans.insights_sql import ATTRIBUTE_SALES_TO_SEARCHES_SQL


def test_matches_duckdb(spark, root, duck, odd_root, duck_odd):
    for folder, con in ((root, duck), (odd_root, duck_odd)):
        got = rows_of_spark(attribute_sales_to_searches(spark, folder))
        assert any(row[-1] for row in got)
        assert_same_rows(got, rows_of_duck(con, ATTRIBUTE_SALES_TO_SEARCHES_SQL))


def test_latest_before_equals_brute_force(spark):
    rng = random.Random(8)
    hour = lambda: None if rng.random() < 0.05 else dt.datetime(2026, 3, 1) + dt.timedelta(hours=rng.randrange(120))
    buyer = lambda: "hot" if rng.random() < 0.5 else rng.choice(["a", "b", None])
    rows = [(k, buyer(), hour()) for k in range(300)]
    events = [(k, buyer(), hour()) for k in range(150)]
    got = latest_before(
        spark.createDataFrame(rows, "row_id int, who string, time timestamp_ntz"),
        spark.createDataFrame(events, "id int, who string, time timestamp_ntz"),
        ["who"], "time", F.struct("time", "id"),
    )
    plain = []
    for row_id, who, time in rows:
        before = [(at, k) for k, other, at in events if who and who == other and at and time and at <= time]
        plain.append((row_id, max(before)[1] if before else None))
    assert sorted((r.row_id, r.latest and r.latest.id) for r in got.collect()) == plain
