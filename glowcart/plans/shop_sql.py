"""DuckDB statements that state what the reports of :mod:`glowcart.plans.shop` return.

They run over the shop's tables registered as views under their own names
and serve as independent checks of the Spark plans: the same semantics,
written from the definition, with DuckDB's own JSON reader.
"""

from __future__ import annotations

_INT = "('BIGINT', 'UBIGINT')"
_NUM = "('BIGINT', 'UBIGINT', 'DOUBLE')"


def _text(field: str) -> str:
    return f"json_extract_string(p, '$.{field}') AS {field}"


def _int(field: str) -> str:
    return (
        f"CASE WHEN json_type(p, '$.{field}') IN {_INT} "
        f"THEN TRY_CAST(json_extract_string(p, '$.{field}') AS BIGINT) END AS {field}"
    )


def _num(field: str) -> str:
    return (
        f"CASE WHEN json_type(p, '$.{field}') IN {_NUM} "
        f"THEN TRY_CAST(json_extract_string(p, '$.{field}') AS DOUBLE) END AS {field}"
    )


# Envelopes decoded: tag only when a JSON string, payload text only when an
# object or a string.
DECODED_ENVELOPES_CTE = """
dec AS (
  SELECT msg_offset, arrival_ts, value,
         CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value::JSON END AS j
  FROM shop_envelopes
),
env AS (
  SELECT msg_offset, arrival_ts, value,
         CASE WHEN json_type(j, '$.table') = 'VARCHAR' THEN json_extract_string(j, '$.table') END AS tag,
         CASE json_type(j, '$.data')
              WHEN 'OBJECT' THEN json_extract(j, '$.data')::VARCHAR
              WHEN 'VARCHAR' THEN json_extract_string(j, '$.data') END AS data
  FROM dec
),
routed AS (
  SELECT msg_offset, arrival_ts, tag, data,
         CASE WHEN json_valid(data) AND json_type(data) = 'OBJECT' THEN data::JSON END AS p
  FROM env WHERE tag IN ('sales', 'inventory', 'user')
)"""

SALE_EVENTS_CTE = f"""
sale_events AS (
  SELECT msg_offset, arrival_ts, {_text('sale_id')}, {_text('product')}, {_text('user_id')},
         {_num('price')}, {_int('quantity')}, {_text('timestamp')}
  FROM routed WHERE tag = 'sales'
)"""

INVENTORY_EVENTS_CTE = f"""
inventory_events AS (
  SELECT msg_offset, arrival_ts, {_text('inventory_id')}, {_text('product')},
         {_int('stock_count')}, {_text('timestamp')}
  FROM routed WHERE tag = 'inventory'
)"""

USER_EVENTS_CTE = f"""
user_events AS (
  SELECT msg_offset, arrival_ts, {_text('user_id')}, {_text('user_name')}, {_text('email')},
         {_int('age')}, {_text('gender')}, {_text('registered_on')}
  FROM routed WHERE tag = 'user'
)"""

_EVENTS = f"WITH {DECODED_ENVELOPES_CTE},{SALE_EVENTS_CTE},{INVENTORY_EVENTS_CTE},{USER_EVENTS_CTE}"

DEDUP_CTES = """,
dedup_sales AS (
  SELECT sale_id, user_id, timestamp, price, product, quantity, msg_offset FROM (
    SELECT *, row_number() OVER (PARTITION BY sale_id, user_id, timestamp ORDER BY msg_offset DESC) AS rn
    FROM sale_events) WHERE rn = 1
),
dedup_inventory AS (
  SELECT inventory_id, timestamp, product, stock_count, msg_offset FROM (
    SELECT *, row_number() OVER (PARTITION BY inventory_id, timestamp ORDER BY msg_offset DESC) AS rn
    FROM inventory_events) WHERE rn = 1
),
dedup_users AS (
  SELECT user_id, user_name, email, age, gender, registered_on, msg_offset FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, user_name ORDER BY msg_offset DESC) AS rn
    FROM user_events) WHERE rn = 1
)"""


def _upsert(target: str, source: str, keys: list[str], values: list[str], cols: list[str], op: str) -> str:
    on = " AND ".join(f"t.{k} {op} s.{k}" for k in keys)
    sel = ", ".join(
        f"CASE WHEN s._in IS NOT NULL THEN s.{c} ELSE t.{c} END AS {c}"
        if c in values
        else f"CASE WHEN t._in IS NOT NULL THEN t.{c} ELSE s.{c} END AS {c}"
        for c in cols
    )
    return (
        f"SELECT {sel} FROM (SELECT *, true AS _in FROM {target}) t "
        f"FULL OUTER JOIN (SELECT *, true AS _in FROM {source}) s ON {on}"
    )


_SALES_COLS = ["sale_id", "user_id", "price", "product", "quantity", "timestamp"]
_INV_COLS = ["inventory_id", "product", "stock_count", "timestamp"]
_USER_COLS = ["user_id", "user_name", "email", "age", "gender", "registered_on"]

_UPSERT_SALES = _upsert(
    "wh_sales", "dedup_sales", ["sale_id", "user_id", "timestamp"],
    ["price", "product", "quantity"], _SALES_COLS, "IS NOT DISTINCT FROM",
)
_UPSERT_SALES_PLAIN = _upsert(
    "wh_sales", "dedup_sales", ["sale_id", "user_id", "timestamp"],
    ["price", "product", "quantity"], _SALES_COLS, "=",
)
_UPSERT_INVENTORY = _upsert(
    "wh_inventory", "dedup_inventory", ["inventory_id", "timestamp"],
    ["product", "stock_count"], _INV_COLS, "IS NOT DISTINCT FROM",
)
_UPSERT_USERS = _upsert(
    "wh_users", "dedup_users", ["user_id", "user_name"],
    ["email", "age", "gender", "registered_on"], _USER_COLS, "IS NOT DISTINCT FROM",
)


def _sales_summary(src: str) -> str:
    return (
        "SELECT product, CAST(sum(quantity) AS BIGINT) AS total_quantity_sold, "
        "CAST(sum(CAST(price AS DECIMAL(28,8)) * quantity) AS DOUBLE) AS total_revenue "
        f"FROM ({src}) GROUP BY product"
    )


def _inventory_summary(src: str) -> str:
    return (
        "SELECT product, inventory, inventory < 0 AS restock_needed FROM ("
        f"SELECT product, CAST(sum(stock_count) AS BIGINT) AS inventory FROM ({src}) GROUP BY product)"
    )


DECODE_ENVELOPES_SQL = f"WITH {DECODED_ENVELOPES_CTE} SELECT msg_offset, tag, data FROM env"

ROUTE_COUNTS_SQL = (
    f"WITH {DECODED_ENVELOPES_CTE} SELECT tag, CAST(count(*) AS BIGINT) AS messages FROM env GROUP BY tag"
)

ROUTE_ENVELOPES_SQL = (
    f"WITH {DECODED_ENVELOPES_CTE} SELECT msg_offset, tag, data FROM env "
    "WHERE tag IN ('sales', 'inventory', 'user')"
)

ENVELOPE_REJECTS_SQL = (
    f"WITH {DECODED_ENVELOPES_CTE} SELECT msg_offset, arrival_ts, value, tag FROM env "
    "WHERE tag IS NULL OR tag NOT IN ('sales', 'inventory', 'user')"
)

PARSE_SALE_EVENTS_SQL = f"{_EVENTS} SELECT * FROM sale_events"
PARSE_INVENTORY_EVENTS_SQL = f"{_EVENTS} SELECT * FROM inventory_events"
PARSE_USER_EVENTS_SQL = f"{_EVENTS} SELECT * FROM user_events"

INGEST_HOUR_LABELS_SQL = (
    f"WITH {DECODED_ENVELOPES_CTE} SELECT msg_offset, tag AS raw_table, "
    "strftime(arrival_ts AT TIME ZONE 'UTC', '%Y%m%d%H') AS ingest_hour FROM routed"
)

RAW_PARTITION_COUNTS_SQL = (
    f"SELECT raw_table, ingest_hour, CAST(count(*) AS BIGINT) AS rows FROM ({INGEST_HOUR_LABELS_SQL}) "
    "GROUP BY raw_table, ingest_hour"
)

_ISO = r"'^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?$'"

EVENT_HOUR_LABELS_SQL = f"""{_EVENTS},
payload_times AS (
  SELECT msg_offset, 'sales' AS raw_table, timestamp AS t FROM sale_events
  UNION ALL SELECT msg_offset, 'inventory', timestamp FROM inventory_events
  UNION ALL SELECT msg_offset, 'user', registered_on FROM user_events
)
SELECT msg_offset, raw_table,
       CASE WHEN regexp_matches(t, {_ISO}) THEN strftime(TRY_CAST(t AS TIMESTAMP), '%Y%m%d%H') END
         AS event_hour
FROM payload_times"""

DEDUP_SALES_SQL = f"{_EVENTS}{DEDUP_CTES} SELECT * FROM dedup_sales"
DEDUP_INVENTORY_SQL = f"{_EVENTS}{DEDUP_CTES} SELECT * FROM dedup_inventory"
DEDUP_USERS_SQL = f"{_EVENTS}{DEDUP_CTES} SELECT * FROM dedup_users"

UPSERT_SALES_SQL = f"{_EVENTS}{DEDUP_CTES} {_UPSERT_SALES}"
UPSERT_SALES_PLAIN_EQUALITY_SQL = f"{_EVENTS}{DEDUP_CTES} {_UPSERT_SALES_PLAIN}"
UPSERT_INVENTORY_SQL = f"{_EVENTS}{DEDUP_CTES} {_UPSERT_INVENTORY}"
UPSERT_USERS_SQL = f"{_EVENTS}{DEDUP_CTES} {_UPSERT_USERS}"

SALES_BY_PRODUCT_SQL = f"{_EVENTS}{DEDUP_CTES} {_sales_summary(_UPSERT_SALES)}"
SALES_BY_PRODUCT_RAW_SQL = f"{_EVENTS} {_sales_summary('SELECT * FROM sale_events')}"
INVENTORY_BY_PRODUCT_SQL = f"{_EVENTS}{DEDUP_CTES} {_inventory_summary(_UPSERT_INVENTORY)}"
INVENTORY_BY_PRODUCT_RAW_SQL = f"{_EVENTS} {_inventory_summary('SELECT * FROM inventory_events')}"
REVENUE_BY_PRODUCT_FROM_ENVELOPES_SQL = f"{_EVENTS}{DEDUP_CTES} {_sales_summary('SELECT * FROM dedup_sales')}"
RESTOCK_REPORT_FROM_ENVELOPES_SQL = (
    f"{_EVENTS}{DEDUP_CTES} {_inventory_summary('SELECT * FROM dedup_inventory')}"
)

CONFLICTING_SALE_VERSIONS_SQL = f"""{_EVENTS}
SELECT sale_id, user_id, timestamp, CAST(count(*) AS BIGINT) AS versions,
       CAST(sum(n) AS BIGINT) AS messages
FROM (SELECT sale_id, user_id, timestamp, price, product, quantity, count(*) AS n
      FROM sale_events GROUP BY ALL)
GROUP BY sale_id, user_id, timestamp HAVING count(*) >= 2"""

USER_RENAMES_SQL = f"""{_EVENTS}
SELECT user_id, CAST(count(*) AS BIGINT) AS names FROM (
  SELECT DISTINCT user_id, user_name FROM (
    SELECT user_id, user_name FROM wh_users UNION ALL SELECT user_id, user_name FROM user_events)
  WHERE user_id IS NOT NULL AND user_name IS NOT NULL)
GROUP BY user_id HAVING count(*) >= 2"""

ORPHAN_SALES_SQL = """
SELECT s.* FROM wh_sales s
WHERE s.user_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM wh_users u WHERE u.user_id = s.user_id)"""

WAREHOUSE_ROW_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS count FROM wh_sales"

INGEST_BUSINESS_EVENTS_SQL = f"""{_EVENTS},
labelled AS (
  SELECT msg_offset, tag AS raw_table, strftime(arrival_ts AT TIME ZONE 'UTC', '%Y%m%d%H') AS ingest_hour
  FROM routed
)
SELECT l.msg_offset, l.raw_table, l.ingest_hour,
       coalesce(u.user_id, s.user_id) AS user_id, u.user_name, u.email, u.age, u.gender, u.registered_on,
       s.sale_id, coalesce(s.product, i.product) AS product, s.price, s.quantity,
       coalesce(s.timestamp, i.timestamp) AS timestamp, i.inventory_id, i.stock_count
FROM labelled l
LEFT JOIN user_events u ON l.raw_table = 'user' AND u.msg_offset = l.msg_offset
LEFT JOIN sale_events s ON l.raw_table = 'sales' AND s.msg_offset = l.msg_offset
LEFT JOIN inventory_events i ON l.raw_table = 'inventory' AND i.msg_offset = l.msg_offset"""


def _table_counts(sales: str, inventory: str) -> str:
    return f"""{_EVENTS}{DEDUP_CTES}
SELECT 'sales' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ({_UPSERT_SALES})
UNION ALL SELECT 'inventory', CAST(count(*) AS BIGINT) FROM ({_UPSERT_INVENTORY})
UNION ALL SELECT 'users', CAST(count(*) AS BIGINT) FROM ({_UPSERT_USERS})
UNION ALL SELECT 'sales_aggregated', CAST(count(*) AS BIGINT) FROM ({_sales_summary(sales)})
UNION ALL SELECT 'inventory_aggregated', CAST(count(*) AS BIGINT) FROM ({_inventory_summary(inventory)})"""


REFRESH_WAREHOUSE_SQL = _table_counts(_UPSERT_SALES, _UPSERT_INVENTORY)
REFRESH_WAREHOUSE_RAW_SUMMARIES_SQL = _table_counts(
    "SELECT * FROM sale_events", "SELECT * FROM inventory_events"
)

# The example analyst query of the ad-hoc SQL entry point, over the warehouse tables.
RUN_WAREHOUSE_SQL_SQL = """
SELECT product, substr(timestamp, 1, 10) AS day, CAST(COUNT(*) AS BIGINT) AS sales,
       CAST(SUM(quantity) AS BIGINT) AS units, SUM(price * quantity) AS revenue
FROM wh_sales GROUP BY product, substr(timestamp, 1, 10)"""

LATE_EVENTS_BY_HOUR_SQL = f"""{_EVENTS},
payload_times AS (
  SELECT msg_offset, arrival_ts, 'sales' AS raw_table, timestamp AS t FROM sale_events
  UNION ALL SELECT msg_offset, arrival_ts, 'inventory', timestamp FROM inventory_events
  UNION ALL SELECT msg_offset, arrival_ts, 'user', registered_on FROM user_events
),
timed AS (
  SELECT raw_table, strftime(arrival_ts AT TIME ZONE 'UTC', '%Y%m%d%H') AS ingest_hour,
         CAST(arrival_ts AT TIME ZONE 'UTC' AS TIMESTAMP) AS arrived,
         CASE WHEN regexp_matches(t, {_ISO}) THEN TRY_CAST(t AS TIMESTAMP) END AS happened
  FROM payload_times
)
SELECT raw_table, ingest_hour, CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE epoch_us(arrived) - epoch_us(happened) > 3600000000) AS BIGINT) AS late_events,
       CAST(count(*) FILTER (WHERE happened IS NULL) AS BIGINT) AS unreadable
FROM timed GROUP BY raw_table, ingest_hour"""

DAILY_REVENUE_BY_PRODUCT_SQL = f"""{_EVENTS}{DEDUP_CTES}
SELECT product,
       CASE WHEN regexp_matches(timestamp, '^\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN substr(timestamp, 1, 10)
            ELSE 'unknown' END AS day,
       CAST(sum(quantity) AS BIGINT) AS total_quantity_sold,
       CAST(sum(CAST(price AS DECIMAL(28,8)) * quantity) AS DOUBLE) AS total_revenue
FROM ({_UPSERT_SALES}) GROUP BY 1, 2"""
