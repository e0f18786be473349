"""Warehouse operators: dedup, upsert (MERGE without a table format) and summaries."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Prices and quantities that these types hold unchanged are multiplied and
# summed as decimals, exactly and whatever the order of the partial sums.
EXACT_PRICE_TYPE = "decimal(20,8)"
EXACT_QUANTITY_TYPE = "decimal(10,0)"


def dedupe(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column] | None = None,
) -> DataFrame:
    """One row per key (nulls equal to nulls): the first row by ``order_by``.

    The default order is the latest arrival, ``msg_offset`` descending.  The
    ``row_number() == 1`` filter is planned with a partial window group limit
    before the shuffle, so replays of a hot key collapse map-side.
    """
    order = list(order_by) if order_by is not None else [F.col("msg_offset").desc()]
    w = Window.partitionBy(*keys).orderBy(*order)
    return (
        df.withColumn("_rank", F.row_number().over(w))
        .filter(F.col("_rank") == 1)
        .drop("_rank")
    )


def _key_match(target: DataFrame, source: DataFrame, keys: Sequence[str], null_safe: bool) -> Column:
    pairs = [
        target[k].eqNullSafe(source[k]) if null_safe else target[k] == source[k] for k in keys
    ]
    return reduce(lambda a, b: a & b, pairs)


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    null_safe: bool = True,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """MERGE ``source`` into ``target`` on ``keys``; returns the new contents.

    A target row whose key equals a source key takes the source's non-key
    values, nulls included; other target rows stay; unmatched source rows are
    added; nothing is deleted and target repeats stay.  ``source`` must be
    unique on ``keys`` (see :func:`dedupe`).  With ``null_safe=False`` a null
    key never matches, as with SQL ``=``.

    Planned as one full outer join, so each side is shuffled once.
    """
    cols = list(columns) if columns is not None else list(target.columns)
    values = [c for c in cols if c not in keys]
    t = target.select(*cols, F.lit(True).alias("_in_target")).alias("t")
    s = source.select(*cols, F.lit(True).alias("_in_source")).alias("s")
    joined = t.join(s, _key_match(t, s, keys, null_safe), "full_outer")
    from_source = F.col("s._in_source").isNotNull()
    out = []
    for c in cols:
        if c in values:
            out.append(F.when(from_source, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            out.append(
                F.when(F.col("t._in_target").isNotNull(), F.col(f"t.{c}"))
                .otherwise(F.col(f"s.{c}"))
                .alias(c)
            )
    return joined.select(*out)


def revenue_sums(price: Column, quantity: Column) -> tuple[Column, Column]:
    """The sum of ``price * quantity`` over lines that the exact types hold, and over the few others as doubles.

    Other lines have, for example, prices of many digits.
    """
    exact_price = price.try_cast(EXACT_PRICE_TYPE)
    exact = F.when(exact_price.cast("double") == price, exact_price * quantity.try_cast(EXACT_QUANTITY_TYPE))
    return F.sum(exact), F.sum(F.when(exact.isNull(), price * quantity))


def total_revenue(exact: Column, other: Column) -> Column:
    """Both sums of :func:`revenue_sums` as one double; null if both are."""
    exact = exact.cast("double")
    return F.coalesce(exact + other, exact, other)


def revenue(price: Column, quantity: Column) -> Column:
    """The sum of ``price * quantity`` over rows where both are set, as a double; null without such rows."""
    return total_revenue(*revenue_sums(price, quantity))


def sales_summary(sales: DataFrame) -> DataFrame:
    """Units sold and revenue per product, as published to ``sales_aggregated``.

    ``total_quantity_sold`` sums non-null quantities; ``total_revenue`` is
    their :func:`revenue`.
    Either is null for a group without such rows.  Partial aggregation runs
    before the shuffle, so a handful of hot products costs nothing extra.
    """
    return sales.groupBy("product").agg(
        F.sum("quantity").cast("bigint").alias("total_quantity_sold"),
        revenue(F.col("price"), F.col("quantity")).alias("total_revenue"),
    )


def daily_sales_summary(sales: DataFrame, day: Column) -> DataFrame:
    """Units sold and revenue per product and day, summed like :func:`sales_summary`."""
    return sales.groupBy("product", day.alias("day")).agg(
        F.sum("quantity").cast("bigint").alias("total_quantity_sold"),
        revenue(F.col("price"), F.col("quantity")).alias("total_revenue"),
    )


def restated_sales(changes: DataFrame) -> DataFrame:
    """What changed sales rows add to each product's totals per ``day``, new sales apart from corrections.

    ``changes`` holds added and changed rows, the latter with the values
    ``before``.  A correction takes the old values from the old product and
    gives the new ones to the new product.
    """
    values = lambda source, sign: F.struct(
        F.col(f"{source}product").alias("product"), F.col(f"{source}price").alias("price"), (sign * F.col(f"{source}quantity")).alias("quantity")
    )
    sides = F.when(F.col("change") == "insert", F.array(values("", 1))).otherwise(F.array(values("", 1), values("before.", -1)))
    lines = changes.select("day", "change", F.inline(sides))

    def sums(kind: str, name: str) -> list[Column]:
        quantity = F.when(F.col("change") == kind, F.col("quantity"))
        found = {"units": F.sum(quantity), "revenue": revenue(F.col("price"), quantity)}
        return [F.coalesce(value, F.lit(0)).alias(f"{name}_{what}") for what, value in found.items()]

    return lines.groupBy(F.to_date("day").alias("day"), "product").agg(*sums("insert", "new"), *sums("update", "corrected"))


def with_restock_flag(df: DataFrame, threshold: int = 0) -> DataFrame:
    """``restock_needed = inventory < threshold``; null stays null."""
    return df.withColumn("restock_needed", F.col("inventory") < F.lit(threshold))


def inventory_summary(inventory: DataFrame, threshold: int = 0) -> DataFrame:
    """Net stock change per product with a restock flag (sales are not subtracted)."""
    net = inventory.groupBy("product").agg(F.sum("stock_count").cast("bigint").alias("inventory"))
    return with_restock_flag(net, threshold)


def orphan_sales(sales: DataFrame, users: DataFrame) -> DataFrame:
    """Sales whose non-null ``user_id`` matches no user record (repeats kept)."""
    # Without a distinct() below the join, adaptive execution can split a hot user.
    known = users.select("user_id").filter(F.col("user_id").isNotNull())
    return sales.filter(F.col("user_id").isNotNull()).join(known, "user_id", "left_anti").select(
        *sales.columns
    )


def conflicting_versions(
    events: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Keys that arrived with two or more distinct value versions.

    ``versions`` counts distinct value tuples (nulls equal), ``messages``
    counts the key's rows.  Distinct versions are found with a grouped
    count on (key, version) first, so no group is ever collected.
    """
    per_version = events.groupBy(*keys, *values).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_version.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("versions"), F.sum("_n").alias("messages"))
        .filter(F.col("versions") >= 2)
    )


def renamed_users(*named: DataFrame) -> DataFrame:
    """Users known under two or more distinct names across the given frames."""
    pairs = [
        d.select("user_id", "user_name").filter(
            F.col("user_id").isNotNull() & F.col("user_name").isNotNull()
        )
        for d in named
    ]
    names = reduce(lambda a, b: a.unionByName(b), pairs).distinct()
    return (
        names.groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("names"))
        .filter(F.col("names") >= 2)
    )
