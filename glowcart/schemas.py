"""Record schemas and table specs of the shop's business events and click logs.

A ``TableSpec`` ties together everything the pipeline needs to know about one
business entity: the envelope tag it arrives under, the warehouse table it is
merged into, the typed payload schema and the key used for dedup and upsert.
Routing, dedup, upsert and DDL are all driven by these specs, so a fourth
entity is one more spec.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    """One business entity: envelope tag, warehouse table, payload schema, key."""

    tag: str
    table: str
    schema: T.StructType
    keys: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def values(self) -> list[str]:
        """Non-key columns, the ones an upsert overwrites."""
        return [c for c in self.columns if c not in self.keys]


USER_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("age", T.LongType()),
        T.StructField("gender", T.StringType()),
        T.StructField("registered_on", T.StringType()),
    ]
)

SALES_SCHEMA = T.StructType(
    [
        T.StructField("sale_id", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("timestamp", T.StringType()),
    ]
)

INVENTORY_SCHEMA = T.StructType(
    [
        T.StructField("inventory_id", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("stock_count", T.LongType()),
        T.StructField("timestamp", T.StringType()),
    ]
)

USERS = TableSpec("user", "users", USER_SCHEMA, ("user_id", "user_name"))
SALES = TableSpec("sales", "sales", SALES_SCHEMA, ("sale_id", "user_id", "timestamp"))
INVENTORY = TableSpec("inventory", "inventory", INVENTORY_SCHEMA, ("inventory_id", "timestamp"))

SPECS: tuple[TableSpec, ...] = (USERS, SALES, INVENTORY)
SPEC_BY_TAG = {s.tag: s for s in SPECS}
SPEC_BY_TABLE = {s.table: s for s in SPECS}

# Column order of the warehouse tables as they are stored.
WAREHOUSE_COLUMNS = {
    "sales": ["sale_id", "user_id", "price", "product", "quantity", "timestamp"],
    "inventory": ["inventory_id", "product", "stock_count", "timestamp"],
    "users": ["user_id", "user_name", "email", "age", "gender", "registered_on"],
}

SALES_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("product", T.StringType()),
        T.StructField("total_quantity_sold", T.LongType()),
        T.StructField("total_revenue", T.DoubleType()),
    ]
)

INVENTORY_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("product", T.StringType()),
        T.StructField("inventory", T.LongType()),
        T.StructField("restock_needed", T.BooleanType()),
    ]
)

# Union of all payload columns, in the order the raw zone lists them.
RAW_EVENT_COLUMNS = [
    "user_id",
    "user_name",
    "email",
    "age",
    "gender",
    "registered_on",
    "sale_id",
    "product",
    "price",
    "quantity",
    "timestamp",
    "inventory_id",
    "stock_count",
]

_FIELD_TYPES = {f.name: f.dataType for s in (USER_SCHEMA, SALES_SCHEMA, INVENTORY_SCHEMA) for f in s.fields}
RAW_EVENT_SCHEMA = T.StructType([T.StructField(c, _FIELD_TYPES[c]) for c in RAW_EVENT_COLUMNS])

# A message on the business-event topic as a source delivers it.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

# A click-log message as a source delivers it.
LOG_TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("log_id", T.LongType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("message", T.StringType()),
    ]
)

# The fields of a click-log message.
CLICK_LOG_SCHEMA = T.StructType(
    [
        T.StructField("search_keywords", T.StringType()),
        T.StructField("session_duration", T.DoubleType()),
        T.StructField("ip_address", T.StringType()),
        T.StructField("event", T.StringType()),
        T.StructField("user_agent", T.StringType()),
        T.StructField("location", T.ArrayType(T.StringType())),
        T.StructField("session_actions", T.LongType()),
        T.StructField("page_views", T.ArrayType(T.StringType())),
        T.StructField("timestamp", T.StringType()),
        T.StructField("user_id", T.StringType()),
    ]
)

CLICK_LOG_FIELDS = [f.name for f in CLICK_LOG_SCHEMA.fields]
