"""Session-level helpers: where jobs keep durable intermediate data, and the
settings they are designed for."""

from __future__ import annotations

import tempfile
import uuid
import warnings
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The shared folder for durable job data, taken from ``spark.checkpoint.dir``.

    On a cluster this must name shared storage (HDFS, S3, ...). Only when the
    session has none (a local run) is a fresh local folder created and set as
    the checkpoint directory, with a warning.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root and not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
    if not root:
        root = tempfile.mkdtemp(prefix="martforge-")
        warnings.warn(
            f"{CHECKPOINT_CONF} is not set; using the local folder {root}",
            stacklevel=2,
        )
        spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def materialised(tables: Mapping[str, DataFrame], parallelism: int = 4) -> dict[str, DataFrame]:
    """Write each table as Parquet below the session's work folder and read it
    back, so that several checks or readers neither recompute it nor read columns
    they don't need. Up to ``parallelism`` tables are written at once."""
    if not tables:
        return {}
    spark = next(iter(tables.values())).sparkSession
    root = f"{work_root(spark)}/tables-{uuid.uuid4().hex}"

    def write(name: str) -> DataFrame:
        tables[name].write.parquet(f"{root}/{name}", compression="zstd")
        return spark.read.schema(tables[name].schema).parquet(f"{root}/{name}")

    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(tables)))) as pool:
        return dict(zip(tables, pool.map(write, tables)))


# Session settings the jobs are designed for. Shuffle partitions are a starting
# point that adaptive execution coalesces or splits at run time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def configure(builder: SparkSession.Builder, shuffle_partitions: int | None = None) -> SparkSession.Builder:
    """Apply ``RECOMMENDED_CONF`` to a session builder.

    ANSI mode makes bad casts fail inside the cast; skew join splitting and
    partition coalescing let one plan serve both small and very large inputs; the
    RocksDB state store keeps large streaming state (one entry per order or
    review id) off the JVM heap.
    """
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder
