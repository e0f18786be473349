"""Click-log operators: parse, geo-enrich, map lookups and log-store upkeep.

Map lookups match a request's keyword and browser against every log by
substring.  A substring test cannot be an equi-join, and a nested-loop join
of requests with logs would not survive scale, so matching runs on the
*distinct values* instead: every distinct haystack value (lower-cased search
keywords, user agents) is cut into its substrings of exactly the lengths
that requests ask for, and those are equi-joined with the requests'
needles.  Logs then join the texts that their values contain, salted by a
hash of their id so that a hot value (most logs have no search keyword) is
spread over many tasks, and the requests with these texts come in last.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glowcart.functions.jsontext import field_list, unwrapped, wrapped_object
from glowcart.functions.numbers import finite, plain_decimal
from glowcart.functions.timefmt import log_event_time, utc_date
from glowcart.schemas import CLICK_LOG_FIELDS, CLICK_LOG_SCHEMA

# Salt buckets for joins whose key can be hot; the small side is copied
# once per bucket.
DEFAULT_SALT_BUCKETS = 16

# Requests that every task may hold at once; more are joined by their texts.
COPIED_REQUESTS = 1_000_000


def parse_logs(df: DataFrame, message_col: str = "message") -> DataFrame:
    """Add the click-log fields parsed from ``message``; the raw text stays.

    A message that is not a JSON object gives nulls.  Numbers accept only
    their JSON kind (``session_actions`` an integer, ``session_duration``
    any number); text fields keep the JSON string as given.
    """
    parsed = unwrapped("_log")
    # The fields come out of a one-row generator so that filters on them
    # stay above the parse instead of being copied, parse included, into
    # the scan (which would parse each message twice).
    fields = F.struct(
        *[
            (finite(parsed.getField(c)) if c == "session_duration" else parsed.getField(c)).alias(c)
            for c in CLICK_LOG_FIELDS
        ]
    )
    read = df.withColumn("_log", wrapped_object(F.col(message_col), field_list(CLICK_LOG_SCHEMA)))
    return read.select(*df.columns, F.inline(F.array(fields)))


def with_geo(df: DataFrame) -> DataFrame:
    """``latitude`` = location[0], ``longitude`` = location[1], read as plain decimals."""
    return df.withColumns(
        {
            "latitude": plain_decimal(F.get(F.col("location"), 0)),
            "longitude": plain_decimal(F.get(F.col("location"), 1)),
        }
    )


def region_label(location: Column) -> Column:
    """Location elements from index 2 on, joined by ``", "``; ``""`` when none, null without location."""
    tail = F.slice(location, 3, F.greatest(F.size(location) - 2, F.lit(0)))
    return F.when(location.isNotNull(), F.array_join(tail, ", "))


def with_region(df: DataFrame) -> DataFrame:
    return df.withColumn("region", region_label(F.col("location")))


def map_point_columns() -> list[Column]:
    loc = F.col("location")
    return [
        plain_decimal(F.get(loc, 0)).alias("lat"),
        plain_decimal(F.get(loc, 1)).alias("lon"),
        F.get(loc, 2).alias("place"),
        F.get(loc, 3).alias("country"),
        F.get(loc, 4).alias("zone"),
    ]


def to_map_points(df: DataFrame, id_col: str = "log_id") -> DataFrame:
    """Spread ``location`` into ``lat, lon, place, country, zone``."""
    return df.select(id_col, *map_point_columns())


def drop_unlocated(df: DataFrame) -> DataFrame:
    """Keep rows that can be placed on a map (``lat`` and ``lon`` set); no range check."""
    return df.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())


def with_log_date(df: DataFrame, ts_col: str = "arrival_ts") -> DataFrame:
    """``log_date``: the UTC date of arrival, the log store's daily partition."""
    return df.withColumn("log_date", utc_date(F.col(ts_col)))


def with_event_date(df: DataFrame) -> DataFrame:
    """``event_date``: the date of the log's own ``timestamp``, null when unreadable."""
    return df.withColumn("event_date", F.to_date(log_event_time(F.col("timestamp"))))


def expire_logs(df: DataFrame, as_of: dt.date | str, days: int = 2) -> DataFrame:
    """Logs whose ``log_date`` is on or after ``as_of - days``."""
    cutoff = F.date_sub(F.lit(as_of).cast("date"), days)
    return df.filter(F.col("log_date") >= cutoff)


def encode_logs(df: DataFrame) -> DataFrame:
    """Click-log fields serialised as one-line JSON ``message`` text; nulls omitted."""
    return df.select(
        *[c for c in df.columns if c not in CLICK_LOG_FIELDS and c != "message"],
        F.to_json(F.struct(*[F.col(c) for c in CLICK_LOG_FIELDS])).alias("message"),
    )


def search_origins(logs: DataFrame) -> DataFrame:
    """Search events per lower-cased keyword and country code (location[3])."""
    searches = logs.filter(F.col("event") == "search")
    return searches.groupBy(
        F.lower(F.col("search_keywords")).alias("keyword"),
        F.get(F.col("location"), 3).alias("country"),
    ).agg(F.count(F.lit(1)).alias("searches"))


# -- substring matching -------------------------------------------------------


def needle_lengths(needles: DataFrame, needle_col: str = "needle") -> list[int]:
    """Distinct needle lengths: a handful of small integers, bounded by the longest needle."""
    rows = needles.select(F.char_length(needle_col).alias("n")).distinct().collect()
    return sorted(r["n"] for r in rows if r["n"] is not None)


def substring_pairs(hays: DataFrame, needles: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Distinct ``(hay, needle)`` where text ``hay`` contains ``needle``.

    ``hays`` has a ``hay`` column and ``needles`` a ``needle`` column.  Each
    distinct hay is cut into its distinct substrings of the needle lengths
    and equi-joined with the distinct needles.
    """
    hay = F.col("hay")
    n = F.char_length(hay)
    lens = F.array(*[F.lit(x) for x in lengths]) if lengths else F.array().cast("array<int>")
    fitting = F.filter(lens, lambda size: size <= n)
    cuts = F.flatten(
        F.transform(
            fitting,
            lambda size: F.transform(
                F.sequence(F.lit(0), n - size), lambda i: F.substring(hay, i + 1, size)
            ),
        )
    )
    subs = (
        hays.select("hay").filter(hay.isNotNull()).distinct()
        .select("hay", F.explode(F.array_distinct(cuts)).alias("needle"))
    )
    return subs.join(needles.select("needle").distinct(), "needle")


def salted_join(
    big: DataFrame,
    small: DataFrame,
    on: Sequence[str],
    salt_of: Column,
    buckets: int = DEFAULT_SALT_BUCKETS,
    how: str = "inner",
) -> DataFrame:
    """Equi-join where one key value may hold a large share of ``big``.

    ``big`` rows get a salt from a deterministic hash (``salt_of``) so that a
    retried task sees the same salts; ``small`` rows are copied once per
    salt.  Each hot key is then spread over ``buckets`` tasks.
    """
    salted_big = big.withColumn("_salt", F.pmod(F.xxhash64(salt_of), F.lit(buckets)))
    salted_small = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    return salted_big.join(salted_small, [*on, "_salt"], how).drop("_salt")


def keyword_matches(logs: DataFrame, requests: DataFrame) -> DataFrame:
    """``(kw, keywords)``: the requests' lower-cased keywords that each lower-cased ``kw`` contains.

    ``logs`` carries ``kw`` (lower-cased search keywords, missing as ``""``).
    """
    needles = requests.select(F.lower("keyword").alias("needle")).distinct()
    pairs = substring_pairs(logs.select(F.col("kw").alias("hay")), needles, needle_lengths(needles))
    return pairs.groupBy(F.col("hay").alias("kw")).agg(F.collect_set("needle").alias("keywords"))


def browser_matches(logs: DataFrame, requests: DataFrame) -> DataFrame:
    """``(ua, browsers)``: the requests' browsers that each ``ua`` contains as given or lower-cased."""
    forms = F.array_distinct(F.array(F.col("browser"), F.lower("browser")))
    needles = requests.select("browser").distinct().select("browser", F.explode(forms).alias("needle"))
    pairs = substring_pairs(logs.select(F.col("ua").alias("hay")), needles, needle_lengths(needles))
    return pairs.join(needles, "needle").groupBy(F.col("hay").alias("ua")).agg(F.collect_set("browser").alias("browsers"))


def _lower_keyword(requests: DataFrame) -> DataFrame:
    return requests.withColumn("keyword", F.lower("keyword"))


def join_requests(found: DataFrame, requests: DataFrame, on: Sequence[str], buckets: int = DEFAULT_SALT_BUCKETS) -> DataFrame:
    """Logs found for a request's texts, repeated for every request with these texts.

    Only this step makes rows in number of logs times requests.  It comes
    last and, while a task can hold all requests, moves none of these rows.
    """
    if requests.count() <= COPIED_REQUESTS:
        return found.join(F.broadcast(requests), list(on))
    return salted_join(found, requests, on, F.col("log_id"), buckets)


def with_match_keys(logs: DataFrame) -> DataFrame:
    """Add the texts map lookups match on, missing values counting as ``""``."""
    return logs.withColumns(
        {
            "kw": F.lower(F.coalesce(F.col("search_keywords"), F.lit(""))),
            "ua": F.coalesce(F.col("user_agent"), F.lit("")),
        }
    )


def filter_keyword(
    logs: DataFrame, requests: DataFrame, buckets: int = DEFAULT_SALT_BUCKETS
) -> DataFrame:
    """``(request_id, log_id)`` pairs whose search keywords contain the request's keyword."""
    logs = with_match_keys(logs).select("log_id", "kw")
    found = salted_join(logs, keyword_matches(logs, requests), ["kw"], F.col("log_id"), buckets)
    found = found.select("log_id", F.explode("keywords").alias("keyword"))
    return join_requests(found, _lower_keyword(requests), ["keyword"], buckets).select("request_id", "log_id")


def filter_browser(
    logs: DataFrame, requests: DataFrame, buckets: int = DEFAULT_SALT_BUCKETS
) -> DataFrame:
    """``(request_id, log_id)`` pairs whose user agent names the request's browser."""
    logs = with_match_keys(logs).select("log_id", "ua")
    found = salted_join(logs, browser_matches(logs, requests), ["ua"], F.col("log_id"), buckets)
    found = found.select("log_id", F.explode("browsers").alias("browser"))
    return join_requests(found, requests, ["browser"], buckets).select("request_id", "log_id")


def locate_searchers(
    logs: DataFrame,
    requests: DataFrame,
    limit: int | None = None,
    buckets: int = DEFAULT_SALT_BUCKETS,
) -> DataFrame:
    """Map points of the logs matching each request's keyword and browser.

    Both filters must hold; only logs with numeric ``lat`` and ``lon`` are
    returned.  ``limit`` keeps, per request, the matches with the smallest
    ``log_id``, without sorting a hot request's matches in one task.
    """
    points = drop_unlocated(
        with_match_keys(logs).select("log_id", "kw", "ua", *map_point_columns())
    )
    requests, texts = _lower_keyword(requests), ["keyword", "browser"]
    found = salted_join(points, keyword_matches(points, requests), ["kw"], F.col("log_id"), buckets)
    found = salted_join(found, browser_matches(points, requests), ["ua"], F.col("log_id"), buckets)
    columns = ["lat", "lon", "place", "country", "zone"]
    if limit is not None:
        found = found.drop(*columns)
    found = found.withColumn("keyword", F.explode("keywords")).withColumn("browser", F.explode("browsers"))
    found = found.drop("kw", "ua", "keywords", "browsers")
    if limit is not None:
        # Requests with the same texts share their first matches; only these get their map points.
        asked = join_requests(found, requests.select(*texts).distinct(), texts, buckets)
        firsts = first_per_group(asked.select("log_id", F.struct(*texts).alias("texts")), "texts", "log_id", limit, buckets)
        found = firsts.select("log_id", "texts.*").join(points.select("log_id", *columns), "log_id")
    return join_requests(found, requests, texts, buckets).select("request_id", "log_id", *columns)


def first_per_group(
    df: DataFrame, group: str, order: str, limit: int, buckets: int = DEFAULT_SALT_BUCKETS
) -> DataFrame:
    """Rows with the ``limit`` smallest ``order`` values per ``group``.

    Done in two steps so that no task sorts a whole hot group: first per
    group and salt (a hash of ``order``), which keeps at most ``limit`` rows
    per salt, then per group over those few.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(F.col(order)), F.lit(buckets)))
    w1 = Window.partitionBy(group, "_salt").orderBy(order)
    w2 = Window.partitionBy(group).orderBy(order)
    firsts = salted.withColumn("_n", F.row_number().over(w1)).filter(F.col("_n") <= limit)
    return (
        firsts.withColumn("_n", F.row_number().over(w2))
        .filter(F.col("_n") <= limit)
        .drop("_n", "_salt")
    )
