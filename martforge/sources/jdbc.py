"""Staging tables in a relational database over JDBC.

Writes replace a table whole (``overwrite`` with ``truncate`` off, so the
schema is replaced too); reads are split into parallel range queries on a
numeric column, so no single task pulls a whole table through one connection.
The JDBC driver jar for the database must be on the Spark classpath.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    batch_size: int = 10_000,
    connections: int = 8,
) -> None:
    """Replace ``table`` (schema-qualified, e.g. 'staging.raw_orders') with ``df``
    using at most ``connections`` concurrent writers."""
    (
        df.coalesce(connections)
        .write.mode("overwrite")
        .option("batchsize", batch_size)
        .option("truncate", False)
        .jdbc(url, table, properties=dict(properties or {}))
    )


def column_bounds(df: DataFrame, column: str) -> tuple[int, int]:
    """Minimum and maximum of a numeric column (one aggregate row)."""
    row = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    return int(row.lo or 0), int(row.hi or 0)


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    lower: int,
    upper: int,
    partitions: int = 8,
    properties: Mapping[str, str] | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read ``table`` as ``partitions`` parallel range queries on the numeric
    ``partition_column`` between ``lower`` and ``upper`` (rows outside the
    bounds still land in the first or last partition)."""
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower,
        upperBound=upper,
        numPartitions=partitions,
        properties=props,
    )


def stage_extracts(
    extracts: Mapping[str, DataFrame],
    url: str,
    schema: str = "staging",
    properties: Mapping[str, str] | None = None,
) -> dict[str, str]:
    """Write every extract to ``<schema>.<name>``, replacing earlier tables;
    returns the qualified table names."""
    names = {}
    for name, df in extracts.items():
        qualified = f"{schema}.{name}"
        write_table(df, url, qualified, properties)
        names[name] = qualified
    return names
