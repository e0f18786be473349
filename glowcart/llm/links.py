"""Connected components of a table of links, as joins and aggregates."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glowcart.sources.tables import materialize


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``links(a, b)``: ``node``, ``component``.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest neighbour, then every node hands its smaller
    neighbours to the smallest of them.  Links turn into stars around the
    smallest nodes within a few rounds, and no step gathers the neighbours of
    a node in one place.  Nodes that occur in no link are not returned; null
    ends are ignored.
    """

    def pointing_down(pairs: DataFrame) -> DataFrame:
        return pairs.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())

    stars = materialize(pointing_down(links), "links")
    before, now = None, state(stars)
    while before != now:
        both = stars.union(stars.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("lowest"))
        handed = pointing_down(both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("lowest").alias("b")))
        lowest = handed.groupBy("a").agg(F.min("b").alias("lowest"))
        met = handed.join(lowest, "a")
        stars = materialize(pointing_down(met.select("b", "lowest").toDF("a", "b").union(met.select("a", "lowest").toDF("a", "b"))), "links")
        before, now = now, state(stars)
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(stars.select("b", "b")).distinct()


def linked_groups(
    shared: DataFrame,
    describe: Callable[[DataFrame], DataFrame],
    possible: Callable[[Column, Column], Column],
    verify: Callable[[DataFrame], DataFrame],
    thin: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Groups of members that are linked: ``node``, ``component`` for every member with a link.

    ``shared(key, member)`` makes members with a common key candidates.
    ``describe`` gets the ``member`` of every candidate and returns it with a
    short ``sketch``; pairs whose sketches aren't ``possible`` can't be links.
    ``verify`` returns those of its ``pairs(a, b)``, ``a < b``, that are links.

    In a first round each member is compared with one other, the smallest one
    under most of its keys, which joins large groups of copies by few comparisons.  In a
    second round, members under one key that aren't in one group yet are
    compared, so no link between two groups is lost.  Before that, ``thin``
    may drop rows of ``shared`` that no link needs.
    """
    key = Window.partitionBy("key")
    shared = shared.withColumn("lowest", F.min("member").over(key)).withColumn("highest", F.max("member").over(key))
    shared = materialize(shared.where("lowest < highest").drop("highest").distinct(), "shared-keys")
    sketches = materialize(describe(shared.select("member").distinct()).select("member", "sketch"), "sketches")
    one, other = sketches.toDF("a", "one"), sketches.toDF("b", "other")
    alike = possible(F.col("one"), F.col("other"))

    nearest = shared.where("lowest < member").groupBy(F.col("lowest").alias("a"), F.col("member").alias("b")).agg(F.count("*").alias("times"))
    nearest = nearest.groupBy("b").agg(F.max(F.struct("times", "a")).alias("best")).select("best.a", "b")
    nearest = nearest.join(one, "a").join(other, "b").where(alike).select("a", "b")
    links = materialize(verify(materialize(nearest, "first-candidates")), "first-links")

    groups = components(links).select(F.col("node").alias("member"), "component")
    placed = shared.drop("lowest").join(groups, "member", "left").withColumn("component", F.coalesce("component", "member"))
    mixed = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("key")
    placed = thin(placed.join(mixed, "key", "left_semi")).select("key", "member", "component").distinct()
    placed = materialize(placed.join(sketches, "member").select("key", "member", "component", "sketch"), "open-keys")
    one, other = placed.toDF("key", "a", "of_a", "one"), placed.toDF("key", "b", "of_b", "other")
    met = (one["key"] == other["key"]) & (F.col("a") < F.col("b")) & (F.col("of_a") != F.col("of_b")) & alike
    rest = one.join(other, met).select("a", "b").distinct()
    return components(links.union(verify(materialize(rest, "further-candidates"))))
