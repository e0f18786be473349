"""Operators that read events in the order of time: profile versions, stock periods, funnels."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FUNNEL = ("search", "view_product", "add_to_cart", "checkout", "purchase")


def versions(events: DataFrame, key: str, values: Sequence[str], order: str, time: str) -> DataFrame:
    """Successive versions of each key's ``values``, nulls equal: ``version``, ``valid_from``, ``valid_to``.

    An event opens a version when it differs from the one just before it.
    """
    by_key = Window.partitionBy(key).orderBy(order)
    state = F.struct(*values)
    opens = events.where(F.col(key).isNotNull()).withColumn("_before", F.lag(state).over(by_key))
    opens = opens.where(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(state))
    return opens.select(
        key,
        F.row_number().over(by_key).alias("version"),
        *values,
        F.col(time).alias("valid_from"),
        F.lead(time).over(by_key).alias("valid_to"),
    )


def _running(rows: DataFrame, value: str, out: str) -> DataFrame:
    """``out``: the sum of ``value`` over a product's rows up to each one, by ``time``, nulls first.

    Sums run within days and over days apart, so a product with many rows is
    spread over tasks.
    """
    days = rows.groupBy("product", "day").agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy("product").orderBy(F.col("day").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(F.col("product").alias("_product"), F.col("day").alias("_day"), F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_earlier"))
    same = F.col("product").eqNullSafe(F.col("_product")) & F.col("day").eqNullSafe(F.col("_day"))
    within = Window.partitionBy("product", "day").orderBy(F.col("time").asc_nulls_first())
    joined = rows.join(days, same).withColumn(out, F.col("_earlier") + F.sum(value).over(within))
    return joined.drop("_product", "_day", "_earlier")


def short_periods(changes: DataFrame) -> DataFrame:
    """Periods in which a product's stock was below zero, from ``changes(product, time, stock_count)``.

    Changes at one time take effect together, those without a time from the
    beginning.  ``short_from`` is null for a period that began there,
    ``short_to`` for one that hasn't ended.
    """
    rows = changes.groupBy("product", "time").agg(F.coalesce(F.sum("stock_count"), F.lit(0)).alias("change"))
    rows = _running(rows.withColumn("day", F.to_date("time")), "change", "stock")
    before = F.col("stock") - F.col("change")
    rows = rows.withColumn("begins", ((F.col("stock") < 0) & (before >= 0)).cast("int")).withColumn("ends", (F.col("stock") >= 0) & (before < 0))
    rows = _running(rows, "begins", "period").where((F.col("stock") < 0) | F.col("ends"))
    return rows.groupBy("product", "period").agg(
        F.max(F.when(F.col("begins") == 1, F.col("time"))).alias("short_from"),
        F.max(F.when(F.col("ends"), F.col("time"))).alias("short_to"),
        F.min(F.when(F.col("stock") < 0, F.col("stock"))).alias("lowest"),
    ).drop("period")


def funnel(events: DataFrame, stages: Sequence[str] = FUNNEL) -> DataFrame:
    """Users who reach each stage in turn, from ``events(user_id, event, time)``.

    A stage is reached at the first event of its name at or after the time
    of the stage before.  Rows without a user or time don't count.
    """
    events = events.where("user_id is not null and time is not null").where(F.col("event").isin(list(stages))).distinct()
    reached, counts = None, []
    for number, stage in enumerate(stages, 1):
        own = events.where(F.col("event") == stage).select("user_id", "time")
        if reached is not None:
            own = own.join(reached, "user_id").where(F.col("time") >= F.col("since")).select("user_id", "time")
        reached = own.groupBy("user_id").agg(F.min("time").alias("since"))
        counts.append(reached.agg(F.lit(number).alias("stage"), F.lit(stage).alias("event"), F.count("*").alias("users")))
    return reduce(DataFrame.unionByName, counts)


def _joined_visits(visits: DataFrame, keys: Sequence[str], gap: str, sums: Sequence[str]) -> DataFrame:
    by_key = Window.partitionBy(*keys).orderBy("started_at")
    opens = visits.withColumn("_opens", (F.col("started_at") > F.lag("ended_at").over(by_key) + F.expr(f"interval {gap}")).cast("int"))
    numbered = opens.withColumn("_visit", F.coalesce(F.sum("_opens").over(by_key), F.lit(0)))
    return numbered.groupBy(*keys, "_visit").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), *(F.sum(name).alias(name) for name in sums)
    ).drop("_visit")


def visits(events: DataFrame, user: str, time: str, gap: str, sums: Sequence[str]) -> DataFrame:
    """Each user's visits: events no more than ``gap`` apart, with the sums of some columns.

    Rows without a user or time don't count.  Visits are found within each
    hour first and then joined over the hours, so the events of a very busy
    user are shared by many tasks.
    """
    known = events.where(F.col(user).isNotNull() & F.col(time).isNotNull())
    hour = F.timestamp_diff("HOUR", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), F.col(time))
    single = known.select(user, hour.alias("_hour"), F.col(time).alias("started_at"), F.col(time).alias("ended_at"), *sums)
    return _joined_visits(_joined_visits(single, [user, "_hour"], gap, sums).drop("_hour"), [user], gap, sums)


def returning_buyers(sales: DataFrame) -> DataFrame:
    """Per week of first purchase and week after it, the buyers who buy again, from ``sales(user_id, time)``.

    Weeks begin on Monday; ``weeks_later`` is 0 for the first week itself.
    """
    known = sales.where("user_id is not null and time is not null")
    weeks = known.select("user_id", F.trunc(F.to_date("time"), "week").alias("week")).distinct()
    weeks = weeks.withColumn("first_week", F.min("week").over(Window.partitionBy("user_id")))
    later = F.floor(F.date_diff("week", "first_week") / 7).cast("int")
    counts = weeks.groupBy("first_week", later.alias("weeks_later")).agg(F.count("*").alias("buyers"))
    # All buyers of a first week buy in it.
    return counts.withColumn("share", F.col("buyers") / F.max("buyers").over(Window.partitionBy("first_week")))
