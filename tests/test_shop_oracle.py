"""The business-event reports agree with independent DuckDB statements."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, rows_of_duck, rows_of_spark
from glowcart.plans import shop, shop_sql

CASES = [
    ("decode_envelopes", shop_sql.DECODE_ENVELOPES_SQL),
    ("route_counts", shop_sql.ROUTE_COUNTS_SQL),
    ("route_envelopes", shop_sql.ROUTE_ENVELOPES_SQL),
    ("envelope_rejects", shop_sql.ENVELOPE_REJECTS_SQL),
    ("parse_sale_events", shop_sql.PARSE_SALE_EVENTS_SQL),
    ("parse_inventory_events", shop_sql.PARSE_INVENTORY_EVENTS_SQL),
    ("parse_user_events", shop_sql.PARSE_USER_EVENTS_SQL),
    ("ingest_hour_labels", shop_sql.INGEST_HOUR_LABELS_SQL),
    ("raw_partition_counts", shop_sql.RAW_PARTITION_COUNTS_SQL),
    ("event_hour_labels", shop_sql.EVENT_HOUR_LABELS_SQL),
    ("dedup_sales", shop_sql.DEDUP_SALES_SQL),
    ("dedup_inventory", shop_sql.DEDUP_INVENTORY_SQL),
    ("dedup_users", shop_sql.DEDUP_USERS_SQL),
    ("upsert_sales", shop_sql.UPSERT_SALES_SQL),
    ("upsert_sales_plain_equality", shop_sql.UPSERT_SALES_PLAIN_EQUALITY_SQL),
    ("upsert_inventory", shop_sql.UPSERT_INVENTORY_SQL),
    ("upsert_users", shop_sql.UPSERT_USERS_SQL),
    ("sales_by_product", shop_sql.SALES_BY_PRODUCT_SQL),
    ("sales_by_product_raw", shop_sql.SALES_BY_PRODUCT_RAW_SQL),
    ("inventory_by_product", shop_sql.INVENTORY_BY_PRODUCT_SQL),
    ("inventory_by_product_raw", shop_sql.INVENTORY_BY_PRODUCT_RAW_SQL),
    ("revenue_by_product_from_envelopes", shop_sql.REVENUE_BY_PRODUCT_FROM_ENVELOPES_SQL),
    ("restock_report_from_envelopes", shop_sql.RESTOCK_REPORT_FROM_ENVELOPES_SQL),
    ("conflicting_sale_versions", shop_sql.CONFLICTING_SALE_VERSIONS_SQL),
    ("user_renames", shop_sql.USER_RENAMES_SQL),
    ("orphan_sales", shop_sql.ORPHAN_SALES_SQL),
    ("late_events_by_hour", shop_sql.LATE_EVENTS_BY_HOUR_SQL),
    ("daily_revenue_by_product", shop_sql.DAILY_REVENUE_BY_PRODUCT_SQL),
]

# JSON text is compared after parsing, since layout is free.
_JSON_TEXT = {"decode_envelopes": 2, "route_envelopes": 2}


def _canon(rows, name):
    import json

    pos = _JSON_TEXT.get(name)
    if pos is None:
        return rows
    out = []
    for r in rows:
        r = list(r)
        if r[pos] is not None:
            try:
                r[pos] = json.dumps(json.loads(r[pos]), sort_keys=True)
            except ValueError:
                pass
        out.append(tuple(r))
    return out


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, root, duck, name, sql):
    actual = rows_of_spark(getattr(shop, name)(spark, root))
    expected = rows_of_duck(duck, sql)
    assert_same_rows(_canon(actual, name), _canon(expected, name))


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_on_odd_rows(spark, odd_root, duck_odd, name, sql):
    actual = rows_of_spark(getattr(shop, name)(spark, odd_root))
    expected = rows_of_duck(duck_odd, sql)
    assert_same_rows(_canon(actual, name), _canon(expected, name))
