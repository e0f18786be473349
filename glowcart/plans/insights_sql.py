"""DuckDB statements that state what reports of :mod:`glowcart.plans.insights` return."""

from __future__ import annotations

from glowcart.plans.clicklogs_sql import PARSE_CLICK_LOGS_SQL
from glowcart.plans.shop_sql import UPSERT_SALES_SQL, UPSERT_USERS_SQL

ATTRIBUTE_SALES_TO_SEARCHES_SQL = rf"""
WITH merged AS MATERIALIZED (SELECT row_number() OVER () AS number, * FROM ({UPSERT_SALES_SQL})),
timed_sales AS (
  SELECT *, CASE WHEN regexp_full_match(timestamp, '\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}(\.\d+)?')
                 THEN TRY_CAST(timestamp AS TIMESTAMP) END AS sold
  FROM merged
),
searches AS MATERIALIZED (
  SELECT log_id, user_id, lower(search_keywords) AS keyword, timestamp AS searched_at,
         CASE WHEN regexp_full_match(timestamp, '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}')
              THEN TRY_CAST(timestamp AS TIMESTAMP) END AS searched
  FROM ({PARSE_CLICK_LOGS_SQL}) WHERE event = 'search' AND search_keywords != ''
),
best AS (
  SELECT number, arg_max((log_id, searched_at), (searched, log_id)) AS hit
  FROM timed_sales s JOIN searches q ON s.user_id = q.user_id AND searched <= sold AND contains(lower(product), keyword)
  GROUP BY number
)
SELECT sale_id, user_id, price, product, quantity, timestamp, hit[1] AS search_log_id, hit[2] AS searched_at
FROM merged LEFT JOIN best USING (number)
"""

_SOLD = r"""CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?') THEN TRY_CAST(timestamp AS TIMESTAMP) END"""
_LOGGED = r"""CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN TRY_CAST(timestamp AS TIMESTAMP) END"""

VISITOR_SESSIONS_SQL = f"""
WITH logs AS (SELECT DISTINCT message, user_id, event, len(page_views) AS pages, {_LOGGED} AS moment FROM ({PARSE_CLICK_LOGS_SQL})),
known AS (SELECT *, lag(moment) OVER (PARTITION BY user_id ORDER BY moment) AS before FROM logs WHERE user_id IS NOT NULL AND moment IS NOT NULL),
numbered AS (SELECT *, count(*) FILTER (moment > before + INTERVAL 30 MINUTE) OVER (PARTITION BY user_id ORDER BY moment) AS visit FROM known)
SELECT user_id, min(moment) AS started_at, max(moment) AS ended_at, count(*) AS logs, CAST(sum(coalesce(pages, 0)) AS BIGINT) AS pages,
       count(*) FILTER (event = 'search') AS searches, count(*) FILTER (event = 'purchase') AS purchases
FROM numbered GROUP BY user_id, visit
"""

REPEAT_BUYERS_SQL = f"""
WITH weeks AS (SELECT DISTINCT user_id, CAST(date_trunc('week', {_SOLD}) AS DATE) AS week FROM ({UPSERT_SALES_SQL}) WHERE user_id IS NOT NULL),
firsts AS (SELECT user_id, min(week) AS first_week FROM weeks GROUP BY user_id),
sizes AS (SELECT first_week, count(*) AS everyone FROM firsts GROUP BY first_week)
SELECT first_week, CAST((week - first_week) // 7 AS INTEGER) AS weeks_later, count(*) AS buyers, count(*) / any_value(everyone) AS share
FROM weeks JOIN firsts USING (user_id) JOIN sizes USING (first_week) WHERE week IS NOT NULL GROUP BY first_week, week
"""

CUSTOMER_OVERVIEW_SQL = f"""
WITH bought AS MATERIALIZED (SELECT *, {_SOLD} AS moment FROM ({UPSERT_SALES_SQL})),
seen AS MATERIALIZED (SELECT user_id, event, {_LOGGED} AS moment FROM ({PARSE_CLICK_LOGS_SQL})),
registered AS MATERIALIZED (SELECT DISTINCT user_id FROM ({UPSERT_USERS_SQL})),
sales AS (SELECT user_id, count(*) AS purchases, CAST(sum(quantity) AS BIGINT) AS units, sum(price * quantity) AS revenue, max(moment) AS last_purchase FROM bought GROUP BY user_id),
logs AS (SELECT user_id, count(*) AS logs, count(*) FILTER (event = 'search') AS searches, max(moment) AS last_seen FROM seen GROUP BY user_id),
everyone AS (SELECT user_id FROM registered UNION SELECT user_id FROM sales UNION SELECT user_id FROM logs)
SELECT e.user_id, r.user_id IS NOT NULL AS registered, coalesce(purchases, 0) AS purchases, units, revenue, last_purchase,
       coalesce(logs, 0) AS logs, coalesce(searches, 0) AS searches, last_seen
FROM everyone e LEFT JOIN registered r USING (user_id) LEFT JOIN sales s USING (user_id) LEFT JOIN logs l USING (user_id)
WHERE e.user_id IS NOT NULL
"""
