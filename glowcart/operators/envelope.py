"""Business-event envelopes: decode, route by tag, type payloads, encode.

Every message on the business-event topic is a JSON envelope
``{"table": TAG, "data": {...}}``.  These operators are pure transforms: they
work the same on batch and streaming DataFrames and never trigger a job.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from glowcart.functions.jsontext import field_list, unwrapped, wrapped_object
from glowcart.functions.numbers import finite
from glowcart.functions.timefmt import hour_label, iso_local_time, utc_hour_label
from glowcart.schemas import RAW_EVENT_COLUMNS, RAW_EVENT_SCHEMA, SPECS, TableSpec

ROUTED_TAGS = tuple(s.tag for s in SPECS)

# The envelope is read with both fields as text: the payload keeps Jackson's
# own rendering (numbers as written), which typing depends on.  Reading a
# field as text also renders numbers, booleans and arrays, so the rare rows
# whose tag is not a routed one, or whose payload does not start with "{",
# are read a second time as variants to learn the JSON kind of the field.
_ENVELOPE_DDL = "table: string, data: string"
_KIND_DDL = "table variant, data variant"


def decode_envelopes(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``tag`` and ``data`` decoded from the envelope text in ``value_col``.

    ``tag`` is the envelope's ``table`` field when it is a JSON string, else
    null.  ``data`` is the payload as JSON text when it is an object, the
    string itself when it is a JSON string, else null.  Null, empty or
    malformed text gives null for both.  Other columns pass through.
    """
    text = F.col(value_col).cast("string")
    kinds = F.from_json(text, _KIND_DDL)
    tag_text = unwrapped("_env")["table"]
    data_text = unwrapped("_env")["data"]
    tag = F.when(tag_text.isin(list(ROUTED_TAGS)), tag_text).when(
        F.schema_of_variant(kinds.getField("table")) == "STRING", tag_text
    )
    data = F.when(data_text.startswith("{"), data_text).when(
        F.schema_of_variant(kinds.getField("data")) == "STRING", data_text
    )
    # The decoded pair comes out of a one-row generator: Catalyst pushes a
    # filter on ``tag`` below a projection (and into the scan) by copying
    # the parse into it, which would parse every message twice; it keeps a
    # filter on generator output above the generator.
    pair = F.struct(tag.alias("tag"), data.alias("data"))
    return (
        df.withColumn("_env", wrapped_object(text, _ENVELOPE_DDL))
        .select(*df.columns, F.inline(F.array(pair)))
    )


def route(df: DataFrame, tags: str | Iterable[str] = ROUTED_TAGS) -> DataFrame:
    """Keep decoded envelopes whose tag equals one of ``tags`` exactly."""
    wanted = [tags] if isinstance(tags, str) else list(tags)
    return df.filter(F.col("tag").isin(wanted))


def rejects(df: DataFrame, tags: Iterable[str] = ROUTED_TAGS) -> DataFrame:
    """Decoded envelopes that no route takes: null, unknown or differently cased tags."""
    return df.filter(~F.coalesce(F.col("tag").isin(list(tags)), F.lit(False)))


def route_counts(decoded: DataFrame) -> DataFrame:
    """Messages per decoded tag, null (undecodable or untagged) included."""
    return decoded.groupBy("tag").agg(F.count(F.lit(1)).alias("messages"))


def parse_payload(routed: DataFrame, spec: TableSpec) -> DataFrame:
    """Type the ``data`` text of envelopes routed to ``spec`` into its columns.

    Text fields keep the JSON string as given; numeric fields accept only the
    JSON number kind of the schema, so ``"3"`` or ``1.0`` for an integer gives
    null for that field alone while the other fields survive.
    """
    payload = unwrapped("_payload")
    rest = [c for c in routed.columns if c not in ("tag", "data")]
    return routed.filter(F.col("tag") == spec.tag).withColumn("_payload", wrapped_object(F.col("data"), field_list(spec.schema))).select(
        *rest, *[_typed_field(payload.getField(c), spec.schema[c].dataType).alias(c) for c in spec.columns]
    )


def _typed_field(value: Column, data_type) -> Column:
    return finite(value) if isinstance(data_type, T.DoubleType) else value


def typed_events(routed: DataFrame) -> DataFrame:
    """All routed envelopes typed into one wide frame, ``raw_table`` = tag.

    The payload is parsed once per row with the union of the three schemas
    (they agree on shared names); a column outside the row's own tag schema
    is nulled, so extra payload fields are ignored and columns of other tags
    are null.
    """
    rest = [c for c in routed.columns if c not in ("tag", "data")]
    cols = []
    for name in RAW_EVENT_COLUMNS:
        owners = [s.tag for s in SPECS if name in s.columns]
        value = _typed_field(unwrapped("_p")[name], RAW_EVENT_SCHEMA[name].dataType)
        cols.append(F.when(F.col("tag").isin(owners), value).alias(name))
    return (
        routed.select(*rest, "tag", wrapped_object(F.col("data"), field_list(RAW_EVENT_SCHEMA)).alias("_p"))
        .select(*rest, F.col("tag").alias("raw_table"), *cols)
    )


def with_ingest_hour(df: DataFrame, ts_col: str = "arrival_ts") -> DataFrame:
    """Label rows with the raw zone's hour bucket: arrival time in UTC as ``yyyyMMddHH``."""
    return df.withColumn("ingest_hour", utc_hour_label(F.col(ts_col)))


def event_time_of(raw_table: Column) -> Column:
    """A typed event's own payload time: ``registered_on`` for users, else ``timestamp``."""
    return F.when(raw_table == "user", F.col("registered_on")).otherwise(F.col("timestamp"))


def with_event_hour(df: DataFrame) -> DataFrame:
    """Label typed events by the UTC hour of their own payload time; null when unreadable."""
    ts = iso_local_time(event_time_of(F.col("raw_table")))
    return df.withColumn("event_hour", hour_label(ts))


def raw_line(spec: TableSpec, extra: Iterable[str] = ("msg_offset",)) -> Column:
    """The JSON line stored in the raw zone: non-null typed fields (nulls omitted)."""
    return F.to_json(F.struct(*[F.col(c) for c in spec.columns], *[F.col(c) for c in extra]))


def envelope_text(tag: str, columns: Iterable[str]) -> Column:
    """A row's columns as the text ``{"table": tag, "data": {...}}``, nulls omitted."""
    return F.to_json(F.struct(F.lit(tag).alias("table"), F.struct(*[F.col(c) for c in columns]).alias("data")))


def to_envelopes(df: DataFrame, tag: str, columns: Iterable[str] | None = None) -> DataFrame:
    """Encode rows as envelopes ``{"table": tag, "data": {...}}`` with nulls omitted.

    Returns ``table`` and ``value`` columns, ready for a topic writer.
    """
    cols = list(columns) if columns is not None else df.columns
    return df.select(F.lit(tag).alias("table"), envelope_text(tag, cols).alias("value"))
