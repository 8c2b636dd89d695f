"""Order-grain aggregates.

Child tables (payments, items, reviews) are reduced to one row per order before
they are joined to anything, so joins never multiply rows. Each reduction is a
partial (map-side) aggregation followed by one shuffle on ``order_id``; every
consumer then joins on that same key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def order_payment_totals(payments: DataFrame) -> DataFrame:
    """order_id, total_payment_value decimal(20,2): sum of the order's payments."""
    return payments.groupBy("order_id").agg(F.sum("payment_value").alias("total_payment_value"))


def order_item_counts(items: DataFrame) -> DataFrame:
    """order_id, total_items: number of item rows (non-null item numbers)."""
    return items.groupBy("order_id").agg(F.count("order_item_id").alias("total_items"))


def order_review_scores(reviews: DataFrame) -> DataFrame:
    """order_id, avg_review_score: mean score of the order's deduplicated reviews."""
    return reviews.groupBy("order_id").agg(F.avg("review_score").alias("avg_review_score"))


def order_rollup(
    orders: DataFrame, payments: DataFrame, items: DataFrame, reviews: DataFrame
) -> DataFrame:
    """One row per core order: payment total (null if none), unit count (0 if
    none) and mean review score (null if none). Children of orders missing from
    the orders table are ignored."""
    return (
        orders.select("order_id")
        .join(order_payment_totals(payments), "order_id", "left")
        .join(order_item_counts(items), "order_id", "left")
        .join(order_review_scores(reviews), "order_id", "left")
        .select(
            "order_id",
            "total_payment_value",
            F.coalesce(F.col("total_items"), F.lit(0)).cast("bigint").alias("total_items"),
            "avg_review_score",
        )
    )


# Reference SQL (DuckDB) for the order-grain aggregates, as common table
# expressions over the core relations of ``CORE_RELATIONS_SQL``.
ORDER_AGGREGATES_SQL = """
order_payment_totals AS (
    SELECT order_id, SUM(payment_value) AS total_payment_value
    FROM core_order_payment GROUP BY order_id
),
order_item_counts AS (
    SELECT order_id, COUNT(order_item_id) AS total_items
    FROM core_order_items GROUP BY order_id
),
order_review_scores AS (
    SELECT order_id, AVG(review_score) AS avg_review_score
    FROM core_order_reviews GROUP BY order_id
)
"""

# Reference SQL (DuckDB) for ``order_rollup``; needs both CTE lists above.
ORDER_ROLLUP_SQL = """
SELECT o.order_id,
       CAST(p.total_payment_value AS DECIMAL(20,2)) AS total_payment_value,
       CAST(COALESCE(i.total_items, 0) AS BIGINT) AS total_items,
       r.avg_review_score
FROM core_orders o
LEFT JOIN order_payment_totals p ON o.order_id = p.order_id
LEFT JOIN order_item_counts i ON o.order_id = i.order_id
LEFT JOIN order_review_scores r ON o.order_id = r.order_id
"""
