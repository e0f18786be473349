"""Streaming ingest of the click-log topic into the daily log store.

Each message is parsed with the explicit log schema, keeps its raw text,
gains latitude, longitude and a region label, and is written as Parquet
partitioned by its UTC arrival date.  Writing goes through ``foreachBatch``
with a dynamic overwrite of the batch's own ``(log_date, stream, batch_id)``
partitions, so a replayed batch rewrites the same files and daily
partitions can later be dropped by retention.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from glowcart.operators import logs as lg
from glowcart.schemas import CLICK_LOG_FIELDS, CLICK_LOG_SCHEMA, LOG_TOPIC_SCHEMA
from glowcart.sources.tables import spread
from glowcart.sources.topics import TopicSource, read_topic, stream_id

STORED_COLUMNS = ["log_id", "message", *CLICK_LOG_FIELDS, "latitude", "longitude", "region"]

LOG_STORE_SCHEMA = T.StructType(
    [
        T.StructField("log_id", T.LongType()),
        T.StructField("message", T.StringType()),
        *CLICK_LOG_SCHEMA.fields,
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("region", T.StringType()),
        T.StructField("log_date", T.DateType()),
        T.StructField("stream", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def enrich_logs(messages: DataFrame) -> DataFrame:
    """Parse, geo-enrich and date raw log messages; the raw text stays in ``message``."""
    parsed = lg.parse_logs(messages.select("log_id", "arrival_ts", "message"))
    return lg.with_log_date(lg.with_region(lg.with_geo(parsed))).select(*STORED_COLUMNS, "log_date")


def write_log_batch(batch: DataFrame, batch_id: int, log_root: str) -> None:
    """``foreachBatch`` body: one batch into its daily partitions, replay-safe."""
    (
        enrich_logs(spread(batch))
        .withColumns({"stream": F.lit(stream_id(batch)), "batch_id": F.lit(batch_id).cast("long")})
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("log_date", "stream", "batch_id")
        .parquet(log_root)
    )


def ingest_logs(
    spark: SparkSession,
    source: TopicSource,
    log_root: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the log ingest stream; with ``available_now`` it stops once the topic is drained."""
    messages = read_topic(spark, source, LOG_TOPIC_SCHEMA, "log_id", "message")
    writer = messages.writeStream.foreachBatch(
        lambda df, bid: write_log_batch(df, bid, log_root)
    ).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_logs(spark: SparkSession, log_root: str, since=None) -> DataFrame:
    """The log store; ``since`` (a date) prunes older daily partitions at the scan."""
    logs = spark.read.schema(LOG_STORE_SCHEMA).parquet(log_root)
    if since is not None:
        logs = logs.filter(F.col("log_date") >= F.lit(since).cast("date"))
    return logs
