"""Reports on customers and visits against DuckDB, and the rules of visits on made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest

from compare import assert_same_rows, rows_of_duck, rows_of_spark
from glowcart.operators import history
from glowcart.plans import insights, insights_sql

REPORTS = {
    insights.visitor_sessions: insights_sql.VISITOR_SESSIONS_SQL,
    insights.repeat_buyers: insights_sql.REPEAT_BUYERS_SQL,
    insights.customer_overview: insights_sql.CUSTOMER_OVERVIEW_SQL,
}


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.__name__)
def test_matches_duckdb(spark, root, duck, odd_root, duck_odd, report):
    for folder, con in ((root, duck), (odd_root, duck_odd)):
        got = rows_of_spark(report(spark, folder))
        assert got
        assert_same_rows(got, rows_of_duck(con, REPORTS[report]))


def test_a_visit_goes_on_at_exactly_the_gap(spark):
    at = lambda minutes, seconds=0: dt.datetime(2026, 3, 1, 22, 50) + dt.timedelta(minutes=minutes, seconds=seconds)
    rows = [("a", at(0), 1), ("a", at(30), 2), ("a", at(30), 4), ("a", at(60), 8), ("a", at(90, 1), 16), ("b", at(75), 1), (None, at(0), 1), ("b", None, 1)]
    events = spark.createDataFrame(rows, "who string, time timestamp_ntz, n long")
    got = rows_of_spark(history.visits(events, "who", "time", "30 minutes", ["n"]))
    assert_same_rows(got, [("a", at(0), at(60), 15), ("a", at(90, 1), at(90, 1), 16), ("b", at(75), at(75), 1)])
