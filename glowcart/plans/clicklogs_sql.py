"""DuckDB statements that state what the reports of :mod:`glowcart.plans.clicklogs` return.

Map lookups are written here as plain nested-loop joins with ``contains``:
fine for checking small tables, and an independent statement of the
semantics the Spark plans implement with substring equi-joins.
"""

from __future__ import annotations

_INT = "('BIGINT', 'UBIGINT')"
_NUM = "('BIGINT', 'UBIGINT', 'DOUBLE')"
_PLAIN = r"'^[+-]?[0-9]+(\.[0-9]+)?$'"
_LOG_TIME = r"'^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$'"


def _array(field: str) -> str:
    return (
        f"CASE WHEN json_type(j, '$.{field}') = 'ARRAY' "
        f"THEN json_extract_string(j, '$.{field}[*]') END AS {field}"
    )


PARSED_LOGS_CTE = f"""
lj AS (
  SELECT log_id, arrival_ts, message,
         CASE WHEN json_valid(message) AND json_type(message) = 'OBJECT' THEN message::JSON END AS j
  FROM log_messages
),
logs AS (
  SELECT log_id, arrival_ts, message,
         json_extract_string(j, '$.search_keywords') AS search_keywords,
         CASE WHEN json_type(j, '$.session_duration') IN {_NUM}
              THEN TRY_CAST(json_extract_string(j, '$.session_duration') AS DOUBLE) END AS session_duration,
         json_extract_string(j, '$.ip_address') AS ip_address,
         json_extract_string(j, '$.event') AS event,
         json_extract_string(j, '$.user_agent') AS user_agent,
         {_array('location')},
         CASE WHEN json_type(j, '$.session_actions') IN {_INT}
              THEN TRY_CAST(json_extract_string(j, '$.session_actions') AS BIGINT) END AS session_actions,
         {_array('page_views')},
         json_extract_string(j, '$.timestamp') AS timestamp,
         json_extract_string(j, '$.user_id') AS user_id
  FROM lj
),
points AS (
  SELECT log_id, search_keywords, user_agent,
         CASE WHEN regexp_matches(location[1], {_PLAIN}) THEN TRY_CAST(location[1] AS DOUBLE) END AS lat,
         CASE WHEN regexp_matches(location[2], {_PLAIN}) THEN TRY_CAST(location[2] AS DOUBLE) END AS lon,
         location[3] AS place, location[4] AS country, location[5] AS zone
  FROM logs
)"""

_W = f"WITH {PARSED_LOGS_CTE}"

PARSE_CLICK_LOGS_SQL = f"""{_W}
SELECT log_id, message, search_keywords, session_duration, ip_address, event, user_agent,
       location, session_actions, page_views, timestamp, user_id FROM logs"""

LOG_COORDINATES_SQL = f"{_W} SELECT log_id, lat AS latitude, lon AS longitude FROM points"

LOG_REGION_LABEL_SQL = f"""{_W}
SELECT log_id, CASE WHEN location IS NOT NULL THEN array_to_string(location[3:], ', ') END AS region
FROM logs"""

MAP_POINTS_SQL = f"{_W} SELECT log_id, lat, lon, place, country, zone FROM points"

DROP_UNLOCATED_SQL = f"{MAP_POINTS_SQL} WHERE lat IS NOT NULL AND lon IS NOT NULL"

_KEYWORD_MATCH = "contains(lower(coalesce(p.search_keywords, '')), lower(r.keyword))"
_BROWSER_MATCH = (
    "(contains(coalesce(p.user_agent, ''), r.browser) "
    "OR contains(coalesce(p.user_agent, ''), lower(r.browser)))"
)

KEYWORD_FILTER_SQL = f"""{_W}
SELECT r.request_id, p.log_id FROM map_requests r JOIN points p ON {_KEYWORD_MATCH}"""

BROWSER_FILTER_SQL = f"""{_W}
SELECT r.request_id, p.log_id FROM map_requests r JOIN points p ON {_BROWSER_MATCH}"""

LOCATE_SEARCHERS_SQL = f"""{_W}
SELECT r.request_id, p.log_id, p.lat, p.lon, p.place, p.country, p.zone
FROM map_requests r JOIN points p ON {_KEYWORD_MATCH} AND {_BROWSER_MATCH}
WHERE p.lat IS NOT NULL AND p.lon IS NOT NULL"""

CAPPED_LOOKUP_SQL = f"""
SELECT request_id, log_id, lat, lon, place, country, zone FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY log_id) AS n
  FROM ({LOCATE_SEARCHERS_SQL})) WHERE n <= 10000"""

DAILY_LOG_PARTITIONS_SQL = """
SELECT CAST(arrival_ts AT TIME ZONE 'UTC' AS DATE) AS log_date, CAST(count(*) AS BIGINT) AS rows
FROM log_messages GROUP BY 1"""

LOG_DATE_FROM_EVENT_TIME_SQL = f"""{_W}
SELECT CASE WHEN regexp_matches(timestamp, {_LOG_TIME})
            THEN CAST(TRY_CAST(timestamp AS TIMESTAMP) AS DATE) END AS event_date,
       CAST(count(*) AS BIGINT) AS rows
FROM logs GROUP BY 1"""

SEARCH_ORIGIN_COUNTS_SQL = f"""{_W}
SELECT lower(search_keywords) AS keyword, location[4] AS country, CAST(count(*) AS BIGINT) AS searches
FROM logs WHERE event = 'search' GROUP BY 1, 2"""

EXPIRE_OLD_LOGS_SQL = """
SELECT log_id, CAST(arrival_ts AT TIME ZONE 'UTC' AS DATE) AS log_date FROM log_messages
WHERE CAST(arrival_ts AT TIME ZONE 'UTC' AS DATE) >= DATE '2026-03-27'"""

INGEST_CLICK_LOGS_SQL = f"""{_W}
SELECT l.log_id, CAST(l.arrival_ts AT TIME ZONE 'UTC' AS DATE) AS log_date, l.message,
       l.search_keywords, l.session_duration, l.ip_address, l.event, l.user_agent, l.location,
       l.session_actions, l.page_views, l.timestamp, l.user_id, p.lat AS latitude, p.lon AS longitude,
       CASE WHEN l.location IS NOT NULL THEN array_to_string(l.location[3:], ', ') END AS region
FROM logs l JOIN points p USING (log_id)"""
