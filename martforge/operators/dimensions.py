"""The five dimensions of the star schema, rebuilt whole on every run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.functions import date_key, day_name, month_name, surrogate_key, tight, untight


ADDRESS = ("customer_zip_code_prefix", "customer_city", "customer_state")
LATEST = ("_digits", "_text")


def latest_rows() -> list[Column]:
    """A customer row led by its id, as one of the two columns ``LATEST``: ids of 32
    digits as bytes, which sort like their texts, and other ids as text.

    ``max`` of each is a partial aggregation, so a person with very many purchases is
    reduced on the map side. ``latest_address`` then picks the greatest id of both.
    """
    short = tight("customer_id")
    digits = F.octet_length(short) == 16
    return [
        F.when(digits, F.struct(short.alias("customer_id"), *ADDRESS)).alias("_digits"),
        F.when(~digits, F.struct("customer_id", *ADDRESS)).alias("_text"),
    ]


def latest_address() -> Column:
    """The row of the greatest customer id, from the maxima of ``latest_rows``."""
    digits = F.struct(untight("_digits.customer_id").alias("customer_id"), *[F.col(f"_digits.{c}").alias(c) for c in ADDRESS])
    return F.greatest(F.when(F.col("_digits").isNotNull(), digits), F.col("_text"))


def dim_customer(customers: DataFrame) -> DataFrame:
    """One row per person (customer_unique_id) with the address of the person's
    greatest customer_id. The address is chosen by id, not by time."""
    known = customers.filter(F.col("customer_id").isNotNull() & F.col("customer_unique_id").isNotNull())
    rows = known.select(tight("customer_unique_id").alias("_person"), *latest_rows())
    return dim_customer_of(rows.groupBy("_person").agg(*[F.max(c).alias(c) for c in LATEST]))


def dim_customer_of(people: DataFrame) -> DataFrame:
    """``dim_customer`` from people (``_person``) with the maxima of ``latest_rows``."""
    latest = people.select(untight("_person").alias("customer_unique_id"), latest_address().alias("_latest"))
    return latest.select(surrogate_key("customer_unique_id").alias("customer_key"), "customer_unique_id", *[F.col("_latest")[c].alias(c) for c in ADDRESS])


def dim_customer_history(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per person and run of purchases from one zip prefix, with the time
    from the run's first purchase to the next run's.

    A return to an earlier zip starts a new version; another spelling of the city
    doesn't. The address text is that of the version's first purchase. All steps
    share one shuffle by person.
    """
    by_time = Window.partitionBy("customer_unique_id").orderBy("order_purchase_timestamp", "customer_id")
    zip_code = F.col("customer_zip_code_prefix")
    before = F.lag(F.struct(zip_code)).over(by_time)
    starts = (
        customers.join(orders.select("customer_id", "order_purchase_timestamp"), "customer_id")
        .withColumn("_moved", before.isNull() | ~before["customer_zip_code_prefix"].eqNullSafe(zip_code))
        .filter("_moved")
    )
    until = F.lead("order_purchase_timestamp").over(by_time)
    return starts.select(
        surrogate_key("customer_unique_id").alias("customer_key"),
        "customer_unique_id",
        F.row_number().over(by_time).alias("version"),
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
        F.col("order_purchase_timestamp").alias("valid_from"),
        until.alias("valid_to"),
        F.lead(F.lit(1)).over(by_time).isNull().alias("is_current"),
    )


def dim_date(orders: DataFrame) -> DataFrame:
    """Calendar attributes of each distinct purchase date (no gap filling).

    Dates are made distinct first, so the attributes are computed once per date
    rather than once per order. ISO week sits beside the calendar year.
    """
    dates = orders.select(F.to_date("order_purchase_timestamp").alias("date_actual")).distinct()
    d = F.col("date_actual")
    return dates.select(
        date_key(d).alias("date_key"),
        d.alias("date_actual"),
        F.dayofmonth(d).alias("day"),
        F.month(d).alias("month"),
        F.year(d).alias("year"),
        day_name(d).alias("day_name"),
        month_name(d).alias("month_name"),
        F.quarter(d).alias("quarter"),
        F.weekofyear(d).alias("week_of_year"),
    )


def dim_geolocation(geolocation: DataFrame) -> DataFrame:
    """One row per zip prefix: the exact mean point (repeated points count each
    time) and the greatest city and state text, chosen separately."""
    return (
        geolocation.filter(F.col("geolocation_zip_code_prefix").isNotNull())
        .groupBy("geolocation_zip_code_prefix")
        .agg(
            F.max("geolocation_city").alias("geolocation_city"),
            F.max("geolocation_state").alias("geolocation_state"),
            F.avg("geolocation_lat").alias("avg_latitude"),
            F.avg("geolocation_lng").alias("avg_longitude"),
        )
        .select(
            surrogate_key("geolocation_zip_code_prefix").alias("geolocation_key"),
            "geolocation_zip_code_prefix",
            "geolocation_city",
            "geolocation_state",
            F.col("avg_latitude").cast("decimal(14,12)").alias("avg_latitude"),
            F.col("avg_longitude").cast("decimal(15,12)").alias("avg_longitude"),
        )
    )


def dim_product(product: DataFrame, translation: DataFrame) -> DataFrame:
    """Products with their (translated or null) category and its English name."""
    english = (
        translation.select(
            F.col("product_category_name").alias("_name"), "product_category_name_english"
        )
    )
    return (
        product.filter(F.col("product_id").isNotNull())
        .join(english, F.col("product_category_name") == F.col("_name"), "left")
        .select(
            surrogate_key("product_id").alias("product_key"),
            "product_id",
            "product_category_name",
            "product_category_name_english",
        )
    )


def dim_seller(sellers: DataFrame) -> DataFrame:
    """Every seller with key, city and state; the zip prefix is not carried."""
    return sellers.select(
        surrogate_key("seller_id").alias("seller_key"), "seller_id", "seller_city", "seller_state"
    )


# Reference SQL (DuckDB) for the dimensions, as common table expressions over the
# core relations of ``CORE_RELATIONS_SQL``. The mean point is computed with exact
# integer arithmetic and rounded half away from zero to 12 decimals.
DIMENSIONS_SQL = """
dim_customer AS (
    SELECT md5(COALESCE(customer_unique_id, '_dbt_utils_surrogate_key_null_')) AS customer_key,
           customer_unique_id, customer_zip_code_prefix, customer_city, customer_state
    FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_unique_id ORDER BY customer_id DESC) AS rn
        FROM core_customers
        WHERE customer_id IS NOT NULL AND customer_unique_id IS NOT NULL
    ) WHERE rn = 1
),
dim_date AS (
    SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key,
           d AS date_actual, CAST(day(d) AS INTEGER) AS day, CAST(month(d) AS INTEGER) AS month,
           CAST(year(d) AS INTEGER) AS year, rpad(dayname(d), 9, ' ') AS day_name,
           rpad(monthname(d), 9, ' ') AS month_name, CAST(quarter(d) AS INTEGER) AS quarter,
           CAST(weekofyear(d) AS INTEGER) AS week_of_year
    FROM (SELECT DISTINCT CAST(order_purchase_timestamp AS DATE) AS d FROM core_orders)
),
geo_sums AS (
    SELECT geolocation_zip_code_prefix,
           MAX(geolocation_city) AS geolocation_city, MAX(geolocation_state) AS geolocation_state,
           SUM(CAST(geolocation_lat * 100000000 AS HUGEINT)) AS s_lat,
           SUM(CAST(geolocation_lng * 100000000 AS HUGEINT)) AS s_lng,
           COUNT(*) AS n
    FROM core_geolocation WHERE geolocation_zip_code_prefix IS NOT NULL
    GROUP BY geolocation_zip_code_prefix
),
dim_geolocation AS (
    SELECT md5(CAST(geolocation_zip_code_prefix AS VARCHAR)) AS geolocation_key,
           geolocation_zip_code_prefix, geolocation_city, geolocation_state,
           CAST(CAST(sign(s_lat) * ((abs(s_lat) * 20000 + n) // (2 * n)) AS DECIMAL(38,0))
                * CAST(0.000000000001 AS DECIMAL(13,12)) AS DECIMAL(14,12)) AS avg_latitude,
           CAST(CAST(sign(s_lng) * ((abs(s_lng) * 20000 + n) // (2 * n)) AS DECIMAL(38,0))
                * CAST(0.000000000001 AS DECIMAL(13,12)) AS DECIMAL(15,12)) AS avg_longitude
    FROM geo_sums
),
dim_product AS (
    SELECT md5(p.product_id) AS product_key, p.product_id, p.product_category_name,
           t.product_category_name_english
    FROM core_product p
    LEFT JOIN core_product_category_translation t
      ON p.product_category_name = t.product_category_name
    WHERE p.product_id IS NOT NULL
),
dim_seller AS (
    SELECT md5(COALESCE(seller_id, '_dbt_utils_surrogate_key_null_')) AS seller_key,
           seller_id, seller_city, seller_state
    FROM core_sellers
)
"""
