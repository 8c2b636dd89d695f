"""Maintaining a fact by purchase month.

The sales fact is stored partitioned by ``order_month`` (yyyymm). When a batch
of orders arrives, only the months it touches are recomputed and rewritten
with dynamic partition overwrite; every other month keeps its files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.functions import year_month
from martforge.operators.facts import FCT_SALES_COLUMNS, fct_sales

MONTH = "order_month"


def _with_month(fact: DataFrame) -> DataFrame:
    return fact.withColumn(MONTH, (F.col("order_date_key") / 100).cast("int"))


def store_sales_by_month(fact: DataFrame, path: str) -> None:
    """Write the sales fact whole, one folder per purchase month."""
    _with_month(fact).hint("rebalance", F.col(MONTH)).write.mode("overwrite").partitionBy(MONTH).parquet(path)


def rewrite_sales_months(
    path: str,
    batch_orders: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
) -> None:
    """Recompute the sales fact for the purchase months present in
    ``batch_orders`` from the full inputs (which include the batch) and replace
    exactly those month partitions.

    A month that has no fact rows any more gets one row of nulls, which replaces
    its old rows and which ``read_sales`` leaves out. Large months are written by
    several tasks."""
    months = batch_orders.select(year_month("order_purchase_timestamp").alias(MONTH)).distinct()
    in_months = orders.withColumn(MONTH, year_month("order_purchase_timestamp")).join(
        months, MONTH, "left_semi"
    ).drop(MONTH)
    fresh = _with_month(fct_sales(in_months, items, customers, payments, reviews))
    whole = months.join(fresh, MONTH, "left").select(*FCT_SALES_COLUMNS, MONTH)
    (
        whole.hint("rebalance", F.col(MONTH))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(MONTH)
        .parquet(path)
    )


def read_sales(spark, path: str) -> DataFrame:
    return spark.read.parquet(path).filter("order_id is not null").select(*FCT_SALES_COLUMNS)
