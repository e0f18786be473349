"""Reading the shop's stored tables and locating shared working folders."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def parallelism(spark: SparkSession) -> int:
    """Tasks the cluster runs at once (default parallelism, else shuffle partitions)."""
    try:
        return int(spark.sparkContext.defaultParallelism)
    except Exception:  # a Connect session exposes no SparkContext
        return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def spread(df: DataFrame) -> DataFrame:
    """Spread ``df`` over the cluster when its scan yields fewer partitions than cores.

    Per-row work here is CPU-heavy (JSON parsing, regular expressions), and
    a table stored as one large row group is read by a single task.  Large
    inputs arrive in many partitions and pass through unchanged.
    """
    want = parallelism(df.sparkSession)
    try:
        have = df.rdd.getNumPartitions()
    except Exception:  # no RDD view in a Connect session
        return df
    return df.repartition(want) if have < want else df


def load_table(spark: SparkSession, root: str, name: str, spread_out: bool = True) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``, spread over the cluster.

    ``spread_out=False`` leaves the scan as it is, for callers that
    repartition the rows themselves.
    """
    df = spark.read.parquet(os.path.join(root, f"{name}.parquet"))
    return spread(df) if spread_out else df


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and job state.

    This is ``spark.checkpoint.dir`` when the session names one, else the
    SQL warehouse folder, which a cluster also shares between executors.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        try:
            base = spark.sparkContext.getCheckpointDir()
        except Exception:  # a Connect session exposes no SparkContext
            base = None
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under :func:`shared_dir` for one run of one job."""
    return f"{shared_dir(spark)}/glowcart/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Compute ``df`` once and cut its lineage, for a result that several plans read.

    The rows are written as a Parquet table in a fresh folder under the
    session's checkpoint folder (or, without one, the SQL warehouse folder)
    and read back: columnar, compressed, pruned by later scans, and on shared
    storage, so the result survives the loss of an executor.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)
