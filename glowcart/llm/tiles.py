"""Dealing rows with a common key to tiles of bounded size, so that every two of them still meet.

A key with many rows is cut into parts by a hash; each part meets every
other one, and itself, in a tile of its own.  No task holds more than a tile,
however many rows a key has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows that a task takes together, at least, if it has as many.
STRIDE = 20_000


def tiled(rows: DataFrame, member: str, size: int) -> DataFrame:
    """Deal ``rows(key, member, ...)`` to tiles of about ``2 * size`` rows at most, sorted by tile.

    Adds ``low`` and ``high``, which with ``key`` name the tile, and
    ``part``.  Where ``low`` and ``high`` differ, only rows of different
    parts are to be compared; others meet elsewhere.
    """
    large = rows.groupBy("key").agg(F.ceil(F.count("*") / size).cast("int").alias("parts")).where("parts > 1")
    dealt = rows.join(large, "key", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64(member), F.col("parts")).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    dealt = dealt.withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other")).drop("parts", "other")
    return dealt.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high")


def whole_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows of whole tiles taken together, with the place where each tile starts (one more entry: the end)."""
    held: list[pa.Table] = []

    def joined() -> tuple[pa.Table, np.ndarray]:
        table = pa.concat_tables(held).combine_chunks()
        fresh = np.zeros(max(len(table) - 1, 0), bool)
        for name in ("key", "low", "high"):
            column = table[name].combine_chunks()
            fresh |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
        return table, np.concatenate([[0], np.flatnonzero(fresh) + 1, [len(table)]])

    for batch in batches:
        if len(batch):
            held.append(pa.Table.from_batches([batch]))
        if sum(map(len, held)) >= STRIDE:
            table, starts = joined()
            held = [table.slice(starts[-2])]
            if len(starts) > 2:
                yield table.slice(0, starts[-2]), starts[:-1]
    if held:
        yield joined()
