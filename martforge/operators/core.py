"""Core layer: typed, keyed relations built from the staged extracts.

Every model keeps one row per input row, except reviews (deduplicated to one
row per review id). Casts are plain ANSI casts: a value that does not fit fails
the job instead of turning into null.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.functions import (
    composite_hash_key,
    hash_key,
    packed,
    parse_date,
    parse_timestamp,
    to_money,
    to_whole,
    unpacked,
)
from martforge.functions.numeric import to_int
from martforge.operators.lazy import LazyTables
from martforge.operators.relational import latest_per_key, reduced_apart

# Names under which the core relations are stored, with the extract each reads.
CORE_TABLES = (
    "customers",
    "orders",
    "order_items",
    "order_payment",
    "order_reviews",
    "product",
    "product_category_translation",
    "sellers",
    "geolocation",
)


def core_customers(raw_customers: DataFrame) -> DataFrame:
    """One row per raw customer row (a customer id is one purchase)."""
    return raw_customers.select(
        hash_key("customer_id").alias("customer_pk"),
        "customer_id",
        "customer_unique_id",
        to_int("customer_zip_code_prefix").alias("customer_zip_code_prefix"),
        "customer_city",
        "customer_state",
    )


def core_orders(raw_orders: DataFrame) -> DataFrame:
    """Orders with four event timestamps and the estimated delivery date.
    Contradictory times (delivered before bought) are kept as they are."""
    return raw_orders.select(
        hash_key("order_id").alias("order_pk"),
        "order_id",
        "customer_id",
        "order_status",
        parse_timestamp("order_purchase_timestamp").alias("order_purchase_timestamp"),
        parse_timestamp("order_approved_at").alias("order_approved_at"),
        parse_timestamp("order_delivered_carrier_date").alias("order_delivered_carrier_date"),
        parse_timestamp("order_delivered_customer_date").alias("order_delivered_customer_date"),
        parse_date("order_estimated_delivery_date").alias("order_estimated_delivery_date"),
    )


def core_order_items(raw_order_items: DataFrame) -> DataFrame:
    """One row per unit sold; money as decimal(10,2). Lines of unknown orders stay."""
    return raw_order_items.select(
        composite_hash_key("order_id", F.col("order_item_id").cast("bigint")).alias(
            "order_item_pk"
        ),
        "order_id",
        to_int("order_item_id", "smallint").alias("order_item_id"),
        "product_id",
        "seller_id",
        parse_timestamp("shipping_limit_date").alias("shipping_limit_date"),
        to_money("price").alias("price"),
        to_money("freight_value").alias("freight_value"),
    )


def core_order_payment(raw_order_payments: DataFrame) -> DataFrame:
    """One row per payment row; gaps in sequence numbers are kept."""
    return raw_order_payments.select(
        composite_hash_key("order_id", F.col("payment_sequential").cast("bigint")).alias(
            "order_payment_pk"
        ),
        "order_id",
        to_int("payment_sequential", "smallint").alias("payment_sequential"),
        "payment_type",
        to_int("payment_installments", "smallint").alias("payment_installments"),
        to_money("payment_value").alias("payment_value"),
    )


def review_winner_order() -> list:
    """The order that picks the surviving row of a review id: the latest answer,
    with a never-answered row first; then order id ascending; then the latest
    creation; then the lowest score; then title and message, null first."""
    return [
        F.col("review_answer_timestamp").desc_nulls_first(),
        F.col("order_id").asc_nulls_first(),
        F.col("review_creation_date").desc_nulls_first(),
        F.col("review_score").asc_nulls_first(),
        F.col("review_comment_title").asc_nulls_first(),
        F.col("review_comment_message").asc_nulls_first(),
    ]


def typed_reviews(raw_order_reviews: DataFrame) -> DataFrame:
    """Raw review rows with the score and times typed (no deduplication)."""
    return raw_order_reviews.select(
        "review_id",
        "order_id",
        to_int("review_score", "smallint").alias("review_score"),
        "review_comment_title",
        "review_comment_message",
        parse_timestamp("review_creation_date").alias("review_creation_date"),
        parse_timestamp("review_answer_timestamp").alias("review_answer_timestamp"),
    )


def core_order_reviews(raw_order_reviews: DataFrame) -> DataFrame:
    """One row per non-null review id, keeping the row ``review_winner_order``
    puts first. A review filed for several orders survives for one order only.

    """
    return _keyed_reviews(_latest_reviews(typed_reviews(raw_order_reviews).filter(F.col("review_id").isNotNull())))


def core_order_reviews_apart(raw_order_reviews: DataFrame) -> DataFrame:
    """The rows of ``core_order_reviews``. Only reviews whose id repeats are
    shuffled, with their texts; finding them runs a job at once."""
    return _keyed_reviews(reduced_apart(typed_reviews(raw_order_reviews), "review_id", _latest_reviews))


def _latest_reviews(typed: DataFrame) -> DataFrame:
    latest = latest_per_key(typed.withColumn("review_id", packed("review_id")), ["review_id"], review_winner_order())
    return latest.withColumn("review_id", unpacked("review_id"))


def _keyed_reviews(reviews: DataFrame) -> DataFrame:
    return reviews.select(
        hash_key("review_id").alias("review_pk"),
        "review_id",
        "order_id",
        "review_score",
        "review_comment_title",
        "review_comment_message",
        "review_creation_date",
        "review_answer_timestamp",
    )


def core_product_category_translation(translation: DataFrame) -> DataFrame:
    """Category names in the local language and in English, keyed by the local name."""
    return translation.select(
        hash_key("product_category_name").alias("product_category_pk"),
        "product_category_name",
        "product_category_name_english",
    )


def core_product(raw_products: DataFrame, translation: DataFrame) -> DataFrame:
    """Products with whole-number measures; a category without an exact
    translation becomes null."""
    names = (
        translation.select(F.col("product_category_name").alias("_translated_name"))
    )
    joined = raw_products.join(
        names, raw_products["product_category_name"] == names["_translated_name"], "left"
    )
    return joined.select(
        hash_key("product_id").alias("product_pk"),
        "product_id",
        F.col("_translated_name").alias("product_category_name"),
        to_whole("product_name_lenght", "smallint").alias("product_name_length"),
        to_whole("product_description_lenght", "smallint").alias("product_description_length"),
        to_whole("product_photos_qty", "smallint").alias("product_photos_qty"),
        to_whole("product_weight_g", "int").alias("product_weight_g"),
        to_whole("product_length_cm", "int").alias("product_length_cm"),
        to_whole("product_height_cm", "int").alias("product_height_cm"),
        to_whole("product_width_cm", "int").alias("product_width_cm"),
    )


def core_sellers(raw_sellers: DataFrame) -> DataFrame:
    """Sellers with the zip prefix as an integer."""
    return raw_sellers.select(
        hash_key("seller_id").alias("seller_pk"),
        "seller_id",
        to_int("seller_zip_code_prefix").alias("seller_zip_code_prefix"),
        "seller_city",
        "seller_state",
    )


def core_geolocation(raw_geolocation: DataFrame) -> DataFrame:
    """Every geolocation point, repeats included, with 8-decimal coordinates."""
    return raw_geolocation.select(
        to_int("geolocation_zip_code_prefix").alias("geolocation_zip_code_prefix"),
        to_money("geolocation_lat", 10, 8).alias("geolocation_lat"),
        to_money("geolocation_lng", 11, 8).alias("geolocation_lng"),
        "geolocation_city",
        "geolocation_state",
    )


def build_core(
    staging: Mapping[str, DataFrame], reviews: Callable[[DataFrame], DataFrame] = core_order_reviews
) -> LazyTables:
    """All nine core relations from the staged extracts, keyed by stored name
    (each planned when first looked up). ``reviews`` deduplicates the reviews."""
    return LazyTables(
        {
            "customers": lambda: core_customers(staging["raw_customers"]),
            "orders": lambda: core_orders(staging["raw_orders"]),
            "order_items": lambda: core_order_items(staging["raw_order_items"]),
            "order_payment": lambda: core_order_payment(staging["raw_order_payments"]),
            "order_reviews": lambda: reviews(staging["raw_order_reviews"]),
            "product": lambda: core_product(
                staging["raw_products"], staging["category_translation"]
            ),
            "product_category_translation": lambda: core_product_category_translation(
                staging["category_translation"]
            ),
            "sellers": lambda: core_sellers(staging["raw_sellers"]),
            "geolocation": lambda: core_geolocation(staging["raw_geolocation"]),
        }
    )


# Reference SQL (DuckDB dialect) for the nine core relations, written as common
# table expressions over the raw extracts registered as views under their names.
# Tests compare each model with ``SELECT * FROM core_<name>`` built on it.
CORE_RELATIONS_SQL = """
core_customers AS (
    SELECT md5(customer_id) AS customer_pk, customer_id, customer_unique_id,
           CAST(customer_zip_code_prefix AS INTEGER) AS customer_zip_code_prefix,
           customer_city, customer_state
    FROM raw_customers
),
core_orders AS (
    SELECT md5(order_id) AS order_pk, order_id, customer_id, order_status,
           strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS order_purchase_timestamp,
           strptime(order_approved_at, '%Y-%m-%d %H:%M:%S') AS order_approved_at,
           strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') AS order_delivered_carrier_date,
           strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') AS order_delivered_customer_date,
           CAST(strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') AS DATE)
               AS order_estimated_delivery_date
    FROM raw_orders
),
core_order_items AS (
    SELECT md5(order_id || CAST(order_item_id AS VARCHAR)) AS order_item_pk, order_id,
           CAST(order_item_id AS SMALLINT) AS order_item_id, product_id, seller_id,
           strptime(shipping_limit_date, '%Y-%m-%d %H:%M:%S') AS shipping_limit_date,
           CAST(CAST(price AS VARCHAR) AS DECIMAL(10,2)) AS price,
           CAST(CAST(freight_value AS VARCHAR) AS DECIMAL(10,2)) AS freight_value
    FROM raw_order_items
),
core_order_payment AS (
    SELECT md5(order_id || CAST(payment_sequential AS VARCHAR)) AS order_payment_pk, order_id,
           CAST(payment_sequential AS SMALLINT) AS payment_sequential, payment_type,
           CAST(payment_installments AS SMALLINT) AS payment_installments,
           CAST(CAST(payment_value AS VARCHAR) AS DECIMAL(10,2)) AS payment_value
    FROM raw_order_payments
),
typed_reviews AS (
    SELECT review_id, order_id, CAST(review_score AS SMALLINT) AS review_score,
           review_comment_title, review_comment_message,
           strptime(review_creation_date, '%Y-%m-%d %H:%M:%S') AS review_creation_date,
           strptime(review_answer_timestamp, '%Y-%m-%d %H:%M:%S') AS review_answer_timestamp
    FROM raw_order_reviews
    WHERE review_id IS NOT NULL
),
ranked_reviews AS (
    SELECT *, row_number() OVER (
        PARTITION BY review_id
        ORDER BY review_answer_timestamp DESC NULLS FIRST, order_id ASC NULLS FIRST,
                 review_creation_date DESC NULLS FIRST, review_score ASC NULLS FIRST,
                 review_comment_title ASC NULLS FIRST, review_comment_message ASC NULLS FIRST
    ) AS review_rank
    FROM typed_reviews
),
core_order_reviews AS (
    SELECT md5(review_id) AS review_pk, review_id, order_id, review_score,
           review_comment_title, review_comment_message, review_creation_date,
           review_answer_timestamp
    FROM ranked_reviews WHERE review_rank = 1
),
core_product_category_translation AS (
    SELECT md5(product_category_name) AS product_category_pk, product_category_name,
           product_category_name_english
    FROM category_translation
),
core_product AS (
    SELECT md5(p.product_id) AS product_pk, p.product_id,
           t.product_category_name AS product_category_name,
           CAST(round_even(p.product_name_lenght, 0) AS SMALLINT) AS product_name_length,
           CAST(round_even(p.product_description_lenght, 0) AS SMALLINT) AS product_description_length,
           CAST(round_even(p.product_photos_qty, 0) AS SMALLINT) AS product_photos_qty,
           CAST(round_even(p.product_weight_g, 0) AS INTEGER) AS product_weight_g,
           CAST(round_even(p.product_length_cm, 0) AS INTEGER) AS product_length_cm,
           CAST(round_even(p.product_height_cm, 0) AS INTEGER) AS product_height_cm,
           CAST(round_even(p.product_width_cm, 0) AS INTEGER) AS product_width_cm
    FROM raw_products p
    LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name
),
core_sellers AS (
    SELECT md5(seller_id) AS seller_pk, seller_id,
           CAST(seller_zip_code_prefix AS INTEGER) AS seller_zip_code_prefix,
           seller_city, seller_state
    FROM raw_sellers
),
core_geolocation AS (
    SELECT CAST(geolocation_zip_code_prefix AS INTEGER) AS geolocation_zip_code_prefix,
           CAST(CAST(geolocation_lat AS VARCHAR) AS DECIMAL(10,8)) AS geolocation_lat,
           CAST(CAST(geolocation_lng AS VARCHAR) AS DECIMAL(11,8)) AS geolocation_lng,
           geolocation_city, geolocation_state
    FROM raw_geolocation
)
"""


def core_relation_sql(name: str) -> str:
    """Reference SQL returning one core relation, e.g. ``core_relation_sql('core_orders')``."""
    return f"WITH {CORE_RELATIONS_SQL} SELECT * FROM {name}"
