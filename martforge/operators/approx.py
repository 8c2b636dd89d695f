"""Approximate summaries with stated error bounds, plus the exact heavy-hitter
report they are checked against.

* Distinct buyers use HyperLogLog++ (``approx_count_distinct``): fixed memory
  per group, mergeable partial sketches, relative standard error ``rsd``.
* Shipping-day quantiles use Spark's mergeable quantile summaries
  (``percentile_approx``): rank error at most ``1 / accuracy`` of the group.
* Heavy hitters are counted exactly: a partial aggregation per task keeps one
  counter per seller, so even a seller holding a third of all lines costs one
  row per task in the shuffle, and the share threshold is a scalar subquery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.functions import parse_timestamp


def approx_daily_buyers(raw_orders: DataFrame, raw_customers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buyers (customer_unique_id) per purchase date."""
    return (
        raw_orders.select("customer_id", F.to_date(parse_timestamp("order_purchase_timestamp")).alias("purchase_date"))
        .join(raw_customers.select("customer_id", "customer_unique_id"), "customer_id")
        .groupBy("purchase_date")
        .agg(F.approx_count_distinct("customer_unique_id", rsd).cast("double").alias("buyers"))
    )


def approx_shipping_quantiles(
    fct_product: DataFrame, orders: DataFrame, customers: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Units and approximate median and 90th percentile of shipping days per
    customer state, over delivered units whose customer is known."""
    states = orders.select("order_id", "customer_id").join(
        customers.select("customer_id", "customer_state"), "customer_id"
    )
    return (
        fct_product.select("order_id", "shipping_time_days")
        .join(states, "order_id")
        .groupBy("customer_state")
        .agg(
            F.count(F.lit(1)).alias("units"),
            F.percentile_approx("shipping_time_days", [0.5, 0.9], accuracy).alias("_q"),
        )
        .select(
            "customer_state",
            "units",
            F.col("_q")[0].cast("int").alias("p50_days"),
            F.col("_q")[1].cast("int").alias("p90_days"),
        )
    )


def top_sellers(raw_items: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Sellers holding at least ``min_share`` of all order lines, with their
    line counts (exact)."""
    total = raw_items.select(F.count(F.lit(1))).scalar()
    return (
        raw_items.groupBy("seller_id")
        .agg(F.count(F.lit(1)).alias("lines"))
        .filter(F.col("lines") >= total * F.lit(min_share))
    )
