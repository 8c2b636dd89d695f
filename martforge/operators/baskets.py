"""Products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def product_copurchase_pairs(raw_items: DataFrame, min_orders: int = 3) -> DataFrame:
    """Unordered pairs of different products that occur together in at least
    ``min_orders`` distinct orders (repeated lines of a product count once).

    A pair can only reach the threshold if each of its products is in at least
    ``min_orders`` orders, so rarer products are removed (exactly, by a semi
    join on their order counts) before the self-join on order id builds pairs.
    The self-join emits the pairs within each order, so its cost grows with the
    square of the distinct products per order; adaptive execution splits a
    skewed order partition across tasks.
    """
    baskets = raw_items.filter(F.col("order_id").isNotNull() & F.col("product_id").isNotNull()).select(
        "order_id", "product_id"
    ).distinct()
    frequent = (
        baskets.groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("_orders"))
        .filter(F.col("_orders") >= min_orders)
        .select("product_id")
    )
    kept = baskets.join(frequent, "product_id", "left_semi")
    a = kept.select("order_id", F.col("product_id").alias("product_a"))
    b = kept.select("order_id", F.col("product_id").alias("product_b"))
    return (
        a.join(b, "order_id")
        .filter(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders"))
        .filter(F.col("orders") >= min_orders)
    )


# Reference SQL (DuckDB): the plain self-join over distinct order lines.
PRODUCT_COPURCHASE_PAIRS_SQL = """
WITH b AS (
    SELECT DISTINCT order_id, product_id FROM raw_order_items
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
)
SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS orders
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
GROUP BY 1, 2 HAVING COUNT(*) >= 3
"""
