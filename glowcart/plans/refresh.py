"""The daily warehouse refresh: raw zone -> dedup -> upsert -> per-product summaries.

Tables live in a catalog database.  Plain Parquet tables cannot ``MERGE`` and
cannot be overwritten by a query that reads them.

* ``sales`` and ``inventory`` have the event ``timestamp`` in their key, so
  all rows of a key share its day.  They are stored partitioned by ``day``,
  and a refresh merges and rewrites only the days its events touch: the
  touched days are read (partition pruning), merged, staged on shared
  storage to cut the lineage to the table, and written back with a dynamic
  partition overwrite.  Other days are never read or written.
* ``users`` has no time in its key; the merged table is written to a new
  version folder made by this run and the table is pointed at it with
  ``ALTER TABLE ... SET LOCATION``; readers keep the old version until the
  switch.  Earlier version folders are left for the operator's retention.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from glowcart.functions.timefmt import event_day
from glowcart.operators import warehouse as wh
from glowcart.schemas import (
    INVENTORY,
    INVENTORY_SUMMARY_SCHEMA,
    SALES,
    SALES_SUMMARY_SCHEMA,
    SPEC_BY_TABLE,
    SPECS,
    WAREHOUSE_COLUMNS,
)
from glowcart.sources.rawzone import read_raw
from glowcart.sources.tables import materialize

# Tables stored by the day of the event time in their key.
DAY_PARTITIONED = {"sales": "timestamp", "inventory": "timestamp"}
DAY_COLUMN = "day"

SUMMARY_SCHEMAS = {
    "sales_aggregated": SALES_SUMMARY_SCHEMA,
    "inventory_aggregated": INVENTORY_SUMMARY_SCHEMA,
}
TABLE_ORDER = ("sales", "inventory", "users", "sales_aggregated", "inventory_aggregated")


def _table_schema(table: str):
    if table in SUMMARY_SCHEMAS:
        return SUMMARY_SCHEMAS[table]
    spec = SPEC_BY_TABLE[table]
    by_name = {f.name: f for f in spec.schema.fields}
    return T.StructType([by_name[c] for c in WAREHOUSE_COLUMNS[table]])


def day_of(event_time: Column) -> Column:
    """Partition day of a row: the date part of its ISO event time, else ``unknown``."""
    return event_day(event_time)


def by_day(df: DataFrame, table: str) -> DataFrame:
    """Range-partition rows on (day, first key column) before a day-partitioned write.

    Each task then holds a contiguous run of days, so a write makes about
    one file per day plus one per task, and a large day is still split
    between tasks by its keys.  Adaptive execution sets the number of tasks
    by the size of the data.
    """
    return df.repartitionByRange(DAY_COLUMN, SPEC_BY_TABLE[table].keys[0])


def _version_dir(warehouse_root: str, table: str) -> str:
    return f"{warehouse_root}/{table}/v-{uuid.uuid4().hex[:12]}"


def ensure_tables(
    spark: SparkSession,
    db: str,
    warehouse_root: str,
    seed: Mapping[str, DataFrame] | None = None,
) -> None:
    """Create the database and the five tables when absent; existing ones stay intact.

    ``seed`` optionally gives the first contents of a table being created,
    for example a warehouse exported from another system.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    for table in TABLE_ORDER:
        name = f"{db}.{table}"
        if spark.catalog.tableExists(name):
            continue
        schema = _table_schema(table)
        location = _version_dir(warehouse_root, table)
        first = spark.createDataFrame([], schema)
        if seed and table in seed:
            first = seed[table].select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        if table in DAY_PARTITIONED:
            first = by_day(first.withColumn(DAY_COLUMN, day_of(F.col(DAY_PARTITIONED[table]))), table)
            first.write.mode("errorifexists").partitionBy(DAY_COLUMN).parquet(location)
            spark.sql(
                f"CREATE TABLE {name} ({ddl}, `{DAY_COLUMN}` string) USING parquet "
                f"PARTITIONED BY ({DAY_COLUMN}) LOCATION '{location}'"
            )
            spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        else:
            first.write.mode("errorifexists").parquet(location)
            spark.sql(f"CREATE TABLE {name} ({ddl}) USING parquet LOCATION '{location}'")


def replace_contents(spark: SparkSession, name: str, df: DataFrame, warehouse_root: str, table: str) -> None:
    """Write ``df`` as the table's new version and switch the table to it."""
    location = _version_dir(warehouse_root, table)
    df.write.mode("errorifexists").parquet(location)
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
    spark.catalog.refreshTable(name)


def merge_touched_days(
    spark: SparkSession,
    name: str,
    table: str,
    events: DataFrame,
    updates: DataFrame,
    keys,
    null_safe: bool,
) -> None:
    """Upsert ``updates`` into a day-partitioned table, rewriting only the days they touch.

    The day is part of the key, so the days are read from the raw ``events``
    that the updates were reduced from, without reducing them twice.
    """
    cols = WAREHOUSE_COLUMNS[table]
    day = day_of(F.col(DAY_PARTITIONED[table]))
    touched = [r[DAY_COLUMN] for r in events.select(day.alias(DAY_COLUMN)).distinct().collect()]
    if not touched:
        return
    current = spark.table(name).filter(F.col(DAY_COLUMN).isin(touched)).select(*cols)
    merged = wh.upsert(current, updates.select(*cols), keys, null_safe, cols)
    staged = materialize(merged.withColumn(DAY_COLUMN, day), f"{table}-merge")
    # insertInto takes the overwrite mode from the session, not from write
    # options; it is switched to dynamic for this write only, so that days
    # absent from the staged rows are kept.
    mode_key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(mode_key)
    spark.conf.set(mode_key, "dynamic")
    try:
        by_day(staged.select(*cols, DAY_COLUMN), table).write.insertInto(name, overwrite=True)
    finally:
        spark.conf.set(mode_key, previous)
    spark.catalog.refreshTable(name)


def publish(spark: SparkSession, name: str, df: DataFrame, schema) -> None:
    """Overwrite a summary table with ``df`` cast to the table's declared types."""
    typed = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    typed.write.insertInto(name, overwrite=True)


def refresh_warehouse(
    spark: SparkSession,
    raw_root: str,
    db: str,
    warehouse_root: str,
    aggregate_from: str = "merged",
    null_safe: bool = True,
    seed: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Run the refresh; returns ``(table_name, row_count)`` for the five tables after it.

    ``aggregate_from="merged"`` summarises the merged tables, so a replayed
    event counts once; ``"raw"`` summarises every raw event, replays
    included, as the original daily job did.
    """
    if aggregate_from not in ("merged", "raw"):
        raise ValueError("aggregate_from must be 'merged' or 'raw'")
    ensure_tables(spark, db, warehouse_root, seed)
    raw = {spec.table: read_raw(spark, raw_root, spec) for spec in SPECS}
    for spec in SPECS:
        updates = wh.dedupe(raw[spec.table], spec.keys)
        updates.createOrReplaceTempView(f"{spec.table}_updates")
        name = f"{db}.{spec.table}"
        cols = WAREHOUSE_COLUMNS[spec.table]
        if spec.table in DAY_PARTITIONED:
            merge_touched_days(spark, name, spec.table, raw[spec.table], updates, spec.keys, null_safe)
        else:
            merged = wh.upsert(spark.table(name), updates.select(*cols), spec.keys, null_safe, cols)
            replace_contents(spark, name, merged, warehouse_root, spec.table)
    if aggregate_from == "merged":
        sales, inventory = spark.table(f"{db}.sales"), spark.table(f"{db}.inventory")
    else:
        sales, inventory = raw[SALES.table], raw[INVENTORY.table]
    publish(spark, f"{db}.sales_aggregated", wh.sales_summary(sales), SALES_SUMMARY_SCHEMA)
    publish(
        spark, f"{db}.inventory_aggregated", wh.inventory_summary(inventory), INVENTORY_SUMMARY_SCHEMA
    )
    counts = [(t, spark.table(f"{db}.{t}").count()) for t in TABLE_ORDER]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def run_sql(spark: SparkSession, text: str) -> DataFrame:
    """Run a caller's SQL over the registered tables (Spark SQL dialect, trusted callers)."""
    return spark.sql(text)
