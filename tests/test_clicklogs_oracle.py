"""The click-log reports agree with independent DuckDB statements."""

from __future__ import annotations

import json

import pytest

from compare import assert_same_rows, rows_of_duck, rows_of_spark
from glowcart.plans import clicklogs, clicklogs_sql

CASES = [
    ("parse_click_logs", clicklogs_sql.PARSE_CLICK_LOGS_SQL),
    ("log_coordinates", clicklogs_sql.LOG_COORDINATES_SQL),
    ("log_region_label", clicklogs_sql.LOG_REGION_LABEL_SQL),
    ("map_points", clicklogs_sql.MAP_POINTS_SQL),
    ("drop_unlocated", clicklogs_sql.DROP_UNLOCATED_SQL),
    ("keyword_filter", clicklogs_sql.KEYWORD_FILTER_SQL),
    ("browser_filter", clicklogs_sql.BROWSER_FILTER_SQL),
    ("locate_searchers", clicklogs_sql.LOCATE_SEARCHERS_SQL),
    ("capped_lookup", clicklogs_sql.CAPPED_LOOKUP_SQL),
    ("daily_log_partitions", clicklogs_sql.DAILY_LOG_PARTITIONS_SQL),
    ("log_date_from_event_time", clicklogs_sql.LOG_DATE_FROM_EVENT_TIME_SQL),
    ("search_origin_counts", clicklogs_sql.SEARCH_ORIGIN_COUNTS_SQL),
    ("expire_old_logs", clicklogs_sql.EXPIRE_OLD_LOGS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, root, duck, name, sql):
    assert_same_rows(rows_of_spark(getattr(clicklogs, name)(spark, root)), rows_of_duck(duck, sql))


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_on_odd_rows(spark, odd_root, duck_odd, name, sql):
    assert_same_rows(
        rows_of_spark(getattr(clicklogs, name)(spark, odd_root)), rows_of_duck(duck_odd, sql)
    )


def test_encoded_logs_parse_back_to_the_same_fields(spark, root):
    from glowcart.operators.logs import parse_logs
    from glowcart.schemas import CLICK_LOG_FIELDS

    parsed = clicklogs.parse_click_logs(spark, root)
    encoded = clicklogs.encode_click_logs(spark, root)
    reparsed = parse_logs(encoded).select("log_id", *CLICK_LOG_FIELDS)
    assert_same_rows(rows_of_spark(reparsed), rows_of_spark(parsed.select("log_id", *CLICK_LOG_FIELDS)))
    for row in encoded.limit(50).collect():
        assert isinstance(json.loads(row["message"]), dict)
