"""Core relations, dimensions and facts against reference SQL in DuckDB."""

from __future__ import annotations

import pytest

from martforge import queries


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_bad_values_fail_the_job_with_or_without_ansi(spark, ansi):
    from pyspark.errors import PySparkException

    from martforge.operators import core

    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        # Made-up order line for the test: a price with nine integer digits.
        items = spark.createDataFrame(
            [("o1", 1, "p", "s", "2023-01-01 00:00:00", 100000000.0, 1.0)],
            "order_id string, order_item_id bigint, product_id string, seller_id string, "
            "shipping_limit_date string, price double, freight_value double",
        )
        with pytest.raises(PySparkException):
            core.core_order_items(items).collect()
        # Made-up order for the test: a purchase time that does not parse.
        orders = spark.createDataFrame(
            [("o1", "c1", "delivered", "2023-02-30 10:00:00", None, None, None, "2023-03-01 00:00:00")],
            "order_id string, customer_id string, order_status string, order_purchase_timestamp string, "
            "order_approved_at string, order_delivered_carrier_date string, "
            "order_delivered_customer_date string, order_estimated_delivery_date string",
        )
        with pytest.raises(PySparkException):
            core.core_orders(orders).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)
