"""Hand-computed answers for small, made-up inputs built in each test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from martforge.functions import composite_hash_key, surrogate_key
from martforge.operators import core, dimensions

ORDER_COLUMNS = (
    "order_id string, customer_id string, order_status string, order_purchase_timestamp string, "
    "order_approved_at string, order_delivered_carrier_date string, "
    "order_delivered_customer_date string, order_estimated_delivery_date string"
)
REVIEW_COLUMNS = (
    "review_id string, order_id string, review_score bigint, review_comment_title string, "
    "review_comment_message string, review_creation_date string, review_answer_timestamp string"
)


def test_surrogate_key_of_null_and_of_a_number(spark):
    row = (
        spark.createDataFrame([(None,), (1037,)], "z int")
        .select(surrogate_key("z").alias("k"))
        .collect()
    )
    assert [r.k for r in row] == [
        "f14cc5cdce0420f4a5a6b6d9d7b85f39",
        "eddb904a6db773755d2857aacadb1cb0",
    ]


def test_composite_keys_collide_without_separator(spark):
    rows = spark.createDataFrame([("a1", 1), ("a", 11), (None, 1)], "o string, n bigint")
    keys = [r.k for r in rows.select(composite_hash_key("o", "n").alias("k")).collect()]
    assert keys[0] == keys[1] and keys[2] is None


def test_calendar_attributes_of_new_year(spark):
    orders = spark.createDataFrame(
        [("o1", "c1", "created", "2017-01-01 08:00:00", None, None, None, "2017-01-20 00:00:00")],
        ORDER_COLUMNS,
    )
    row = dimensions.dim_date(core.core_orders(orders)).first()
    assert (row.date_key, row.year, row.week_of_year, row.quarter) == (20170101, 2017, 52, 1)
    assert (row.day_name, row.month_name) == ("Sunday   ", "January  ")


def test_geolocation_centroid_counts_repeats_and_maxes_text_separately(spark):
    points = spark.createDataFrame(
        [(1037, 1.0, 1.0, "a", "SP"), (1037, 1.0, 1.0, "a", "SP"), (1037, 4.0, 4.0, "b", "RJ")],
        "geolocation_zip_code_prefix bigint, geolocation_lat double, geolocation_lng double, "
        "geolocation_city string, geolocation_state string",
    )
    row = dimensions.dim_geolocation(core.core_geolocation(points)).first()
    assert (row.geolocation_city, row.geolocation_state) == ("b", "SP")
    assert row.avg_latitude == Decimal("2.000000000000")


def test_unanswered_review_survives(spark):
    reviews = spark.createDataFrame(
        [
            ("r1", "o1", 3, None, None, "2023-01-01 00:00:00", "2023-01-01 10:00:00"),
            ("r1", "o1", 4, None, None, "2023-01-01 00:00:00", "2023-01-02 10:00:00"),
            ("r1", "o2", 5, None, None, "2023-01-01 00:00:00", None),
        ],
        REVIEW_COLUMNS,
    )
    kept = core.core_order_reviews(reviews).collect()
    assert len(kept) == 1 and kept[0].order_id == "o2" and kept[0].review_score == 5


def test_untranslated_category_becomes_null_and_lengths_round(spark):
    products = spark.createDataFrame(
        [("p1", "moveis", 40.0, 2.5, 3.5, 100.0, 1.0, 2.0, 3.0), ("p2", "Moveis ", None, None, None, None, None, None, None)],
        "product_id string, product_category_name string, product_name_lenght double, "
        "product_description_lenght double, product_photos_qty double, product_weight_g double, "
        "product_length_cm double, product_height_cm double, product_width_cm double",
    )
    translation = spark.createDataFrame([("moveis", "furniture")], "product_category_name string, product_category_name_english string")
    rows = {r.product_id: r for r in core.core_product(products, translation).collect()}
    assert rows["p1"].product_category_name == "moveis" and rows["p1"].product_name_length == 40
    assert rows["p1"].product_description_length == 2 and rows["p1"].product_photos_qty == 4
    assert rows["p2"].product_category_name is None


def test_address_of_greatest_customer_id(spark):
    customers = spark.createDataFrame(
        [("a", "u1", 1000, "newer", "SP"), ("b", "u1", 2000, "older", "RJ")],
        "customer_id string, customer_unique_id string, customer_zip_code_prefix bigint, "
        "customer_city string, customer_state string",
    )
    row = dimensions.dim_customer(core.core_customers(customers)).first()
    assert (row.customer_city, row.customer_zip_code_prefix) == ("older", 2000)
