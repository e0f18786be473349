"""Plan shape: work stays in the JVM, limits run before shuffles, filters reach the scan."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from glowcart.plans import clicklogs, shop


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "build",
    [
        shop.revenue_by_product_from_envelopes,
        shop.upsert_sales,
        clicklogs.locate_searchers,
    ],
)
def test_no_python_evaluation(spark, root, build):
    plan = _plan(build(spark, root))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_dedup_limits_before_the_shuffle(spark, root):
    plan = _plan(shop.dedup_sales(spark, root))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_envelopes_are_parsed_once(spark, root):
    plan = _plan(shop.parse_sale_events(spark, root))
    scan = [line for line in plan.splitlines() if "FileScan" in line]
    assert scan and all("from_json" not in line for line in scan)


def test_summary_aggregates_partially(spark, root):
    plan = _plan(shop.sales_by_product_raw(spark, root))
    assert "partial_sum" in plan


def test_scan_reads_only_needed_columns(spark, root):
    plan = _plan(clicklogs.daily_log_partitions(spark, root))
    scan = next(line for line in plan.splitlines() if "FileScan" in line)
    assert "ReadSchema: struct<arrival_ts:timestamp>" in scan
