"""Intermediate tables that several later steps read."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from martforge.session import work_root

RELEASE = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Within this context Spark deletes a query's shuffle files when it ends,
    not when the driver next collects its garbage."""
    before = spark.conf.get(RELEASE)
    spark.conf.set(RELEASE, "true")
    try:
        yield
    finally:
        spark.conf.set(RELEASE, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the session's shared checkpoint folder and
    read it back, so later steps neither recompute it nor depend on the
    executors that made it. Its shuffle files go at once."""
    spark = df.sparkSession
    path = f"{work_root(spark)}/{name}-{uuid.uuid4().hex}"
    if (written := _written.get()) is not None:
        written.append(path)
    with shuffles_released(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def listing(written: list[str]) -> Iterator[None]:
    """Add the path of every table stored within this context to ``written``."""
    before = _written.set(written)
    try:
        yield
    finally:
        _written.reset(before)


def remove_listed(spark: SparkSession, written: list[str]) -> None:
    """Delete tables that ``listing`` has noted, and forget them."""
    while written:
        path = spark._jvm.org.apache.hadoop.fs.Path(written.pop())
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
