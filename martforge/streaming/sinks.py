"""A keyed Parquet table that batches upsert into.

Each upsert appends a version folder that holds only its own rows, so a small
batch costs little however large the table is. Readers take the latest whole
version and lay the changes since over it. When the changes have grown as large
as the whole, they are merged into a new whole version, so over time each row is
rewritten about as often as the table doubles.

A version counts once its write has ended; one cut short is never read. Running
an upsert twice leaves the same rows. Superseded versions stay until the
storage's own retention removes them; together they are at most about twice as
large as the table.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.operators.relational import latest_per_key

FOLDER = re.compile(r"(\d{12})-(whole|changes)-\w+")
KEY = "upsert_key"  # marks key columns in the schema of the stored files


@dataclass(frozen=True)
class Version:
    number: int
    whole: bool
    path: str
    size: int


def versions(spark: SparkSession, path: str) -> list[Version]:
    """The finished versions that readers need: the latest whole one and the
    changes after it, oldest first."""
    root = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    found = []
    for status in fs.listStatus(root) if fs.exists(root) else ():
        folder = status.getPath()
        name = FOLDER.fullmatch(folder.getName())
        if name and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS")):
            found.append(Version(int(name[1]), name[2] == "whole", folder.toString(), fs.getContentSummary(folder).getLength()))
    start = max((v.number for v in found if v.whole), default=0)
    return sorted((v for v in found if v.number >= start), key=lambda v: v.number)


def _write(rows: DataFrame, path: str, key: Sequence[str], number: int, kind: str) -> None:
    marked = rows.select(*[F.col(c).alias(c, metadata={KEY: True}) if c in key else F.col(c) for c in rows.columns])
    marked.write.parquet(f"{path}/{number:012d}-{kind}-{uuid.uuid4().hex[:12]}")


def replace(rows: DataFrame, path: str, key: Sequence[str]) -> None:
    """Make ``rows`` (unique by ``key``) the whole contents of the table at ``path``."""
    stored = versions(rows.sparkSession, path)
    _write(rows, path, key, stored[-1].number + 1 if stored else 1, "whole")


def upsert(batch: DataFrame, path: str, key: Sequence[str]) -> None:
    """Insert or replace ``batch`` rows (unique by ``key``) in the table at ``path``."""
    spark = batch.sparkSession
    stored = versions(spark, path)
    if not stored:
        return replace(batch, path, key)
    _write(batch, path, key, stored[-1].number + 1, "changes")
    stored = versions(spark, path)
    if sum(v.size for v in stored[1:]) >= stored[0].size:
        replace(read_keyed(spark, path), path, key)


def read_keyed(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The current contents of a keyed table, with ``columns`` in that order when
    given. Only changed rows are shuffled to find the latest of each key."""
    whole, *changes = versions(spark, path)
    df = spark.read.parquet(whole.path)
    if changes:
        key = [f.name for f in df.schema if f.metadata.get(KEY)]
        written = F.element_at(F.split("_metadata.file_path", "/"), -2)
        fresh = spark.read.parquet(*[v.path for v in changes]).withColumn("_version", written)
        fresh = latest_per_key(fresh, key, [F.col("_version").desc()]).drop("_version")
        gone = fresh.select(*[F.col(c).alias(f"_{c}") for c in key])
        same = [df[c].eqNullSafe(gone[f"_{c}"]) for c in key]
        df = df.join(gone, same, "left_anti").unionByName(fresh)
    return df.select(*columns) if columns else df


def append_batch(batch: DataFrame, path: str, batch_id: int) -> None:
    """Write a micro-batch's rows under its batch id, replacing any rows an
    earlier attempt of the same batch wrote (exactly-once file output)."""
    (
        batch.withColumn("_batch_id", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("_batch_id")
        .parquet(path)
    )
