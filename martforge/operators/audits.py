"""Audits: key collisions, column profiles, wrong measures and the coverage of the facts."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.functions import composite_hash_key, to_whole
from martforge.operators.facts import DELIVERED, NOT_PURCHASED, delivered_with_times


def item_key_collision_audit(raw_items: DataFrame) -> DataFrame:
    """Composite item keys produced by more than one distinct (order, line)
    pair, because the key hashes the two parts with no separator."""
    pairs = (
        raw_items.filter(F.col("order_id").isNotNull() & F.col("order_item_id").isNotNull())
        .groupBy("order_id", "order_item_id")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn("order_item_pk", composite_hash_key("order_id", F.col("order_item_id").cast("bigint")))
    )
    return (
        pairs.groupBy("order_item_pk")
        .agg(F.count(F.lit(1)).alias("pairs"), F.sum("_rows").alias("rows"))
        .filter(F.col("pairs") > 1)
    )


def fact_reconciliation(items: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Order lines with their revenue and freight, by order status and by which
    of the three facts count them. Flags are set at order grain, before the
    lines join."""
    known = customers.select("customer_id", F.lit(True).alias("_known")).distinct()
    timed = delivered_with_times(orders).select("order_id", F.lit(True).alias("_timed"))
    flag = lambda c: F.coalesce(c, F.lit(False))
    status = F.col("order_status")
    flagged = (
        orders.select("order_id", "customer_id", "order_status")
        .join(known, "customer_id", "left")
        .join(timed, "order_id", "left")
        .select(
            "order_id",
            "order_status",
            flag((status == DELIVERED) & F.col("_known")).alias("in_sales"),
            flag(~status.isin(*NOT_PURCHASED) & F.col("_known")).alias("in_customers"),
            flag(F.col("_timed")).alias("in_product"),
        )
    )
    flags = ("in_sales", "in_customers", "in_product")
    return (
        items.join(flagged, "order_id", "left")
        .groupBy("order_status", *[flag(F.col(c)).alias(c) for c in flags])
        .agg(
            F.count(F.lit(1)).alias("units"),
            F.sum("price").cast("decimal(20,2)").alias("revenue"),
            F.sum("freight_value").cast("decimal(20,2)").alias("freight"),
        )
    )


def product_dimension_outliers(raw_products: DataFrame, times: int = 10) -> DataFrame:
    """Weights and volumes more than ``times`` above or below the median of the
    product's category, as named in the catalog. A measure with a missing part
    is left out."""
    size = lambda side: to_whole(f"product_{side}_cm", "bigint")
    measures = F.array(
        F.struct(F.lit("weight_g").alias("measure"), to_whole("product_weight_g", "bigint").alias("value")),
        F.struct(F.lit("volume_cm3").alias("measure"), (size("length") * size("height") * size("width")).alias("value")),
    )
    measured = (
        raw_products.filter("product_category_name is not null")
        .select("product_id", "product_category_name", F.inline(measures))
        .filter("value is not null")
    )
    typical = measured.groupBy("product_category_name", "measure").agg(
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY value)").cast("bigint").alias("typical_value")
    )
    value, middle = F.col("value"), F.col("typical_value")
    return (
        measured.join(typical, ["product_category_name", "measure"])
        .filter((value > times * middle) | (times * value < middle))
        .select("product_id", "measure", "product_category_name", "value", "typical_value")
    )


def column_profile(table_name: str, df: DataFrame) -> DataFrame:
    """Rows, nulls and exact distinct non-null values of every column.

    All columns are profiled in one pass: each row becomes one (column, value)
    pair per column, counted with a partial aggregation, then reduced per
    column. Values compare by their text form (-0.0 is folded into 0.0).
    """
    types = dict(df.dtypes)

    def text(c: str):
        col = F.col(f"`{c}`")
        if types[c] in ("double", "float"):
            col = col + F.lit(0.0)
        return col.cast("string")

    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), text(c).alias("_value")) for c in df.columns]
    )
    counted = (
        df.select(F.inline(pairs))
        .groupBy("column_name", "_value")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return counted.groupBy("column_name").agg(
        F.sum("_n").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("_value").isNull(), F.col("_n"))), F.lit(0)).alias("null_count"),
        F.count(F.col("_value")).alias("distinct_count"),
    ).select(F.lit(table_name).alias("table_name"), "column_name", "row_count", "null_count", "distinct_count")


def column_null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``column_profile`` of every table, unioned."""
    return reduce(DataFrame.unionByName, [column_profile(n, df) for n, df in tables.items()])


# Reference SQL (DuckDB) for the key-collision audit over the raw order lines.
ITEM_KEY_COLLISION_AUDIT_SQL = """
WITH pairs AS (
    SELECT order_id, order_item_id, COUNT(*) AS n,
           md5(order_id || CAST(order_item_id AS VARCHAR)) AS order_item_pk
    FROM raw_order_items
    WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
    GROUP BY order_id, order_item_id
)
SELECT order_item_pk, COUNT(*) AS pairs, SUM(n) AS rows
FROM pairs GROUP BY order_item_pk HAVING COUNT(*) > 1
"""
