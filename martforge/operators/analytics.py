"""Business reports over the star schema and core layer.

Each report aggregates before it joins wherever the result allows, so hot keys
(a seller with a tenth of all lines, best-selling products) reach joins as a
few pre-counted rows. Spark chooses broadcasts from size statistics.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.functions import days_between, haversine_km, year_month
from martforge.functions.text import fold_accents
from martforge.operators.facts import DELIVERED, NOT_PURCHASED, delivered_with_times
from martforge.operators.rollups import order_review_scores


def _late():
    """A unit or order is late when its delivery date is after the estimate."""
    return F.to_date("order_delivered_customer_date") > F.col("order_estimated_delivery_date")


def monthly_category_sales(fct_sales: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Units, distinct orders, revenue and freight per purchase month and
    English category (null category for unmatched or untranslated products)."""
    categories = dim_product.select(
        "product_key", F.col("product_category_name_english").alias("category")
    )
    return (
        fct_sales.join(categories, "product_key", "left")
        .groupBy((F.col("order_date_key") / 100).cast("int").alias("month"), "category")
        .agg(
            F.count(F.lit(1)).alias("units"),
            F.count_distinct("order_id").alias("orders"),
            F.sum("price").cast("decimal(20,2)").alias("revenue"),
            F.sum("freight_value").cast("decimal(20,2)").alias("freight"),
        )
    )


def seller_scorecard(fct_product: DataFrame, orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per seller: delivered units, orders, revenue, mean shipping days, late
    units and the mean over the seller's orders of each order's mean score."""
    # One row per seller and order comes first: it needs no shuffle beyond the
    # fact's own join by order, and a large seller's lines shrink before theirs.
    per_order = (
        fct_product.groupBy("order_id", "seller_id")
        .agg(
            F.count(F.lit(1)).alias("_units"),
            F.sum("revenue").alias("_revenue"),
            F.sum("shipping_time_days").alias("_days"),
        )
        .join(orders.select("order_id", _late().alias("_late")), "order_id")
        .join(order_review_scores(reviews), "order_id", "left")
    )
    return per_order.groupBy("seller_id").agg(
        F.sum("_units").alias("units"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("_revenue").cast("decimal(20,2)").alias("revenue"),
        (F.sum("_days") / F.sum("_units")).alias("avg_shipping_days"),
        F.coalesce(F.sum(F.when(F.col("_late"), F.col("_units"))), F.lit(0)).alias("late_units"),
        F.avg("avg_review_score").alias("avg_review_score"),
    )


def delivery_time_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer state: delivered orders, mean and lower-median days to
    delivery, and orders delivered after the estimate. The median is exact
    (``percentile_disc`` keeps one counter per distinct day value)."""
    delivered = (
        delivered_with_times(orders)
        .join(customers.select("customer_id", "customer_state"), "customer_id")
        .withColumn(
            "_days", days_between("order_delivered_customer_date", "order_purchase_timestamp")
        )
    )
    return delivered.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("_days").alias("avg_days"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY _days)").cast("int").alias("median_days"),
        F.count_if(_late()).alias("late_orders"),
    )


def late_delivery_by_route(
    fct_product: DataFrame, orders: DataFrame, customers: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Share of delivered units that arrived late, per seller and customer state.

    Each order has one customer, so its state joins at order grain. Units are then
    counted per seller and state, which leaves few rows of a large seller for the
    join with sellers.
    """
    placed = orders.join(customers.select("customer_id", "customer_state"), "customer_id").select(
        "order_id", "customer_state", _late().alias("_is_late")
    )
    routed = (
        fct_product.join(placed, "order_id")
        .groupBy("seller_id", "customer_state")
        .agg(F.count(F.lit(1)).alias("_units"), F.count_if("_is_late").alias("_late"))
        .join(sellers.select("seller_id", "seller_state"), "seller_id")
    )
    return (
        routed.groupBy("seller_state", "customer_state")
        .agg(F.sum("_units").alias("units"), F.sum("_late").alias("late_units"))
        .withColumn("late_share", F.col("late_units") / F.col("units"))
    )


def payment_mix_by_month(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Payment rows, orders, value and mean instalments per purchase month and
    payment type, over payments of known orders."""
    months = orders.select("order_id", year_month("order_purchase_timestamp").alias("month"))
    return (
        payments.join(months, "order_id")
        .groupBy("month", "payment_type")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.count_distinct("order_id").alias("orders"),
            F.sum("payment_value").cast("decimal(20,2)").alias("value"),
            F.avg("payment_installments").alias("avg_installments"),
        )
    )


def review_score_by_category(
    reviews: DataFrame, items: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Reviews, mean score and low-score share per English category of the
    reviewed order's items; a review counts once per category."""
    categories = dim_product.select(
        "product_id", F.col("product_category_name_english").alias("category")
    )
    order_categories = (
        items.select("order_id", "product_id")
        .join(categories, "product_id", "left")
        .select("order_id", "category")
        .distinct()
    )
    return (
        reviews.select("review_id", "order_id", "review_score")
        .join(order_categories, "order_id")
        .select("review_id", "category", "review_score")
        .distinct()
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.avg("review_score").alias("avg_score"),
            F.avg((F.col("review_score") <= 2).cast("double")).alias("low_share"),
        )
    )


def customer_rfm_segments(fct_customers: DataFrame) -> DataFrame:
    """Recency, frequency and spend scores (1-3) and their segment label."""
    days = F.col("days_since_last_purchase")
    spent = F.col("total_spent")
    return fct_customers.select(
        "customer_key",
        F.when(days <= 90, 3).when(days <= 365, 2).otherwise(1).alias("recency"),
        F.least(F.col("total_orders"), F.lit(3)).cast("int").alias("frequency"),
        F.when(spent < 100, 1).when(spent < 500, 2).otherwise(3).alias("monetary"),
    ).withColumn("segment", F.concat_ws("-", "recency", "frequency", "monetary"))


def monthly_cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Active buyers of each first-purchase-month cohort, by months since."""
    activity = (
        orders.filter(~F.col("order_status").isin(*NOT_PURCHASED))
        .join(customers.select("customer_id", "customer_unique_id"), "customer_id")
        .select(
            "customer_unique_id",
            (F.year("order_purchase_timestamp") * 12 + F.month("order_purchase_timestamp") - 1).alias(
                "_month"
            ),
        )
        .distinct()
    )
    cohorts = activity.groupBy("customer_unique_id").agg(F.min("_month").alias("_cohort"))
    sizes = cohorts.groupBy("_cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (
        activity.join(cohorts, "customer_unique_id")
        .groupBy("_cohort", (F.col("_month") - F.col("_cohort")).alias("month_offset"))
        .agg(F.count(F.lit(1)).alias("active_buyers"))
        .join(sizes, "_cohort")
        .select(
            ((F.floor(F.col("_cohort") / 12)) * 100 + F.col("_cohort") % 12 + 1)
            .cast("int")
            .alias("cohort_month"),
            F.col("month_offset").cast("int").alias("month_offset"),
            "active_buyers",
            "cohort_size",
        )
    )


def top_products_per_category(
    fct_product: DataFrame, dim_product: DataFrame, top: int = 10
) -> DataFrame:
    """The ``top`` best-selling products of each English category by units,
    then revenue, then product id. Products are summed first; the per-category
    rank keeps only ``top`` rows per task before its shuffle."""
    per_product = fct_product.groupBy("product_key", "product_id").agg(
        F.count(F.lit(1)).alias("units"), F.sum("revenue").cast("decimal(20,2)").alias("revenue")
    )
    categories = dim_product.select(
        "product_key", F.col("product_category_name_english").alias("category")
    )
    ranked = per_product.join(categories, "product_key", "left").withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy("category").orderBy(
                F.col("units").desc(), F.col("revenue").desc(), F.col("product_id").asc()
            )
        ),
    )
    return ranked.filter(F.col("rank") <= top).select(
        "category", "rank", "product_id", "units", "revenue"
    )


def freight_by_distance(
    lines: DataFrame, customers: DataFrame, sellers: DataFrame, dim_geolocation: DataFrame
) -> DataFrame:
    """Mean freight and price of delivered units per 250 km band of the
    distance between the seller's and the customer's zip mean points.

    Units are reduced to one row per (seller zip, customer zip) before any
    distance is computed.
    """
    with_customer_zip = lines.select("customer_id", "seller_id", "price", "freight_value").join(
        customers.select("customer_id", F.col("customer_zip_code_prefix").alias("_czip")),
        "customer_id",
    )
    per_seller = with_customer_zip.groupBy("seller_id", "_czip").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("price").alias("_price"),
        F.sum("freight_value").alias("_freight"),
    )
    per_pair = (
        per_seller.join(
            sellers.select("seller_id", F.col("seller_zip_code_prefix").alias("_szip")), "seller_id"
        )
        .groupBy("_szip", "_czip")
        .agg(F.sum("_n").alias("_n"), F.sum("_price").alias("_price"), F.sum("_freight").alias("_freight"))
    )
    points = (
        dim_geolocation.select(
            F.col("geolocation_zip_code_prefix").alias("_zip"),
            F.col("avg_latitude").alias("_lat"),
            F.col("avg_longitude").alias("_lng"),
        )
    )
    s = points.select(F.col("_zip").alias("_szip"), F.col("_lat").alias("_slat"), F.col("_lng").alias("_slng"))
    c = points.select(F.col("_zip").alias("_czip"), F.col("_lat").alias("_clat"), F.col("_lng").alias("_clng"))
    distance = haversine_km(F.col("_slat"), F.col("_slng"), F.col("_clat"), F.col("_clng"))
    return (
        per_pair.join(s, "_szip")
        .join(c, "_czip")
        .withColumn("band_km", (F.floor(distance / 250) * 250).cast("int"))
        .groupBy("band_km")
        .agg(F.sum("_n").alias("units"), F.sum("_freight").alias("_freight"), F.sum("_price").alias("_price"))
        .select(
            "band_km",
            "units",
            (F.col("_freight").cast("double") / F.col("units")).alias("avg_freight"),
            (F.col("_price").cast("double") / F.col("units")).alias("avg_price"),
        )
    )


def freight_share_by_category(
    lines: DataFrame, customers: DataFrame, sellers: DataFrame, dim_geolocation: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Freight over price per English category and 250 km band, the ratio of the
    sums. Units are summed by both zips and category before distances are taken."""
    category = dim_product.select("product_id", F.col("product_category_name_english").alias("category"))
    sums = lambda units, price, freight: (
        F.sum(units).alias("units"), F.sum(price).alias("revenue"), F.sum(freight).alias("freight")
    )
    by_zips = (
        lines.select("customer_id", "seller_id", "product_id", "price", "freight_value")
        .join(customers.select("customer_id", F.col("customer_zip_code_prefix").alias("_czip")), "customer_id")
        .groupBy("seller_id", "product_id", "_czip")
        .agg(*sums(F.lit(1), "price", "freight_value"))
        .join(category, "product_id", "left")
        .join(sellers.select("seller_id", F.col("seller_zip_code_prefix").alias("_szip")), "seller_id")
        .groupBy("_szip", "_czip", "category")
        .agg(*sums("units", "revenue", "freight"))
    )
    point = lambda side: dim_geolocation.select(
        F.col("geolocation_zip_code_prefix").alias(f"_{side}zip"),
        F.col("avg_latitude").alias(f"_{side}lat"),
        F.col("avg_longitude").alias(f"_{side}lng"),
    )
    distance = haversine_km(F.col("_slat"), F.col("_slng"), F.col("_clat"), F.col("_clng"))
    return (
        by_zips.join(point("s"), "_szip")
        .join(point("c"), "_czip")
        .groupBy("category", (F.floor(distance / 250) * 250).cast("int").alias("band_km"))
        .agg(*sums("units", "revenue", "freight"))
        .select(
            "category",
            "band_km",
            "units",
            F.col("revenue").cast("decimal(20,2)").alias("revenue"),
            F.col("freight").cast("decimal(20,2)").alias("freight"),
            F.when(F.col("revenue") != 0, F.col("freight").cast("double") / F.col("revenue").cast("double")).alias("freight_share"),
        )
    )


def open_orders_daily(orders: DataFrame, as_of: dt.date) -> DataFrame:
    """For every date from the first purchase to ``as_of``: orders bought on or
    before it and not delivered by it, and those of them past their estimate.

    An order adds one on the date it opens or becomes overdue and takes one away
    on its delivery date. Running sums of these changes give the open orders, so
    cost doesn't grow with how long orders stay open. Only one row per date
    reaches the running sum.
    """
    bought = F.to_date("order_purchase_timestamp")
    delivered = F.to_date("order_delivered_customer_date")
    counted = ~F.col("order_status").isin(*NOT_PURCHASED) & ~((F.col("order_status") == DELIVERED) & delivered.isNull())
    spans = orders.filter(counted).select(
        bought.alias("opened"),
        F.coalesce(delivered, F.date_add(F.lit(as_of), 1)).alias("closed"),
        F.when(
            F.col("order_estimated_delivery_date").isNotNull(),
            F.greatest(bought, F.date_add("order_estimated_delivery_date", 1)),
        ).alias("overdue"),
    )
    late = F.col("overdue") < F.col("closed")
    changes = F.array(
        F.struct(F.col("opened").alias("date"), F.lit(1).alias("open"), F.lit(0).alias("overdue")),
        F.struct(F.col("closed").alias("date"), F.lit(-1).alias("open"), F.lit(0).alias("overdue")),
        F.struct(F.when(late, F.col("overdue")).alias("date"), F.lit(0).alias("open"), F.lit(1).alias("overdue")),
        F.struct(F.when(late, F.col("closed")).alias("date"), F.lit(0).alias("open"), F.lit(-1).alias("overdue")),
    )
    per_date = (
        spans.filter(F.col("opened") < F.col("closed"))
        .select(F.inline(changes))
        .groupBy("date")
        .agg(F.sum("open").alias("open"), F.sum("overdue").alias("overdue"))
    )
    dates = orders.agg(F.min(bought).alias("first")).filter("first is not null").select(
        F.explode(F.sequence("first", F.lit(as_of))).alias("date")
    )
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    total = lambda c: F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast("bigint")
    return dates.join(per_date, "date", "left").select(
        "date", total("open").alias("open_orders"), total("overdue").alias("overdue_orders")
    )


def order_status_daily(orders: DataFrame) -> DataFrame:
    """Orders per purchase date and status (status as stored)."""
    return (
        orders.groupBy(F.to_date("order_purchase_timestamp").alias("purchase_date"), "order_status")
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def category_translation_coverage(
    raw_products: DataFrame, translation: DataFrame, raw_items: DataFrame
) -> DataFrame:
    """Per raw category name: products, whether a translation exists, and units
    sold (any status). Units are counted per product before the join."""
    names = (
        translation.select(F.col("product_category_name").alias("_name")).distinct()
    ).withColumn("_translated", F.lit(True))
    units = raw_items.groupBy("product_id").agg(F.count(F.lit(1)).alias("_units"))
    return (
        raw_products.select("product_id", "product_category_name")
        .join(units, "product_id", "left")
        .groupBy("product_category_name")
        .agg(
            F.count(F.lit(1)).alias("products"),
            F.coalesce(F.sum("_units"), F.lit(0)).cast("bigint").alias("units"),
        )
        .join(names, F.col("product_category_name") == F.col("_name"), "left")
        .select(
            "product_category_name",
            "products",
            F.coalesce(F.col("_translated"), F.lit(False)).alias("translated"),
            "units",
        )
    )


def buyer_address_changes(raw_customers: DataFrame) -> DataFrame:
    """People who bought from more than one (zip, city, state) address."""
    return (
        raw_customers.groupBy("customer_unique_id")
        .agg(
            F.count_distinct(
                F.struct("customer_zip_code_prefix", "customer_city", "customer_state")
            ).alias("addresses"),
            F.count(F.lit(1)).alias("purchases"),
        )
        .filter(F.col("addresses") > 1)
    )


def shared_review_audit(raw_reviews: DataFrame, core_reviews: DataFrame) -> DataFrame:
    """Review ids filed for more than one order, and the order deduplication keeps."""
    shared = (
        raw_reviews.filter(F.col("review_id").isNotNull())
        .groupBy("review_id")
        .agg(F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("rows"))
        .filter(F.col("orders") > 1)
    )
    kept = core_reviews.select("review_id", F.col("order_id").alias("kept_order_id"))
    return shared.join(kept, "review_id", "left")


def payment_reconciliation(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order with items or payments: charged (price + freight) against paid."""
    charged = items.groupBy("order_id").agg(
        F.sum(F.col("price") + F.col("freight_value")).alias("_items")
    )
    paid = payments.groupBy("order_id").agg(F.sum("payment_value").alias("_paid"))
    items_total = F.coalesce(F.col("_items"), F.lit(0)).cast("decimal(20,2)")
    payments_total = F.coalesce(F.col("_paid"), F.lit(0)).cast("decimal(20,2)")
    return (
        orders.select("order_id", "order_status")
        .join(charged, "order_id", "left")
        .join(paid, "order_id", "left")
        .filter(F.col("_items").isNotNull() | F.col("_paid").isNotNull())
        .select(
            "order_id",
            "order_status",
            items_total.alias("items_total"),
            payments_total.alias("payments_total"),
        )
        .withColumn(
            "difference",
            (F.col("payments_total") - F.col("items_total")).cast("decimal(21,2)"),
        )
        .withColumn("matched", F.abs(F.col("difference")) <= F.lit(0.01).cast("decimal(3,2)"))
    )


def geolocation_outliers(
    geolocation: DataFrame, dim_geolocation: DataFrame, threshold_km: float = 300.0
) -> DataFrame:
    """Points more than ``threshold_km`` from their zip's mean point."""
    centres = (
        dim_geolocation.select(
            F.col("geolocation_zip_code_prefix"),
            F.col("avg_latitude").alias("_lat"),
            F.col("avg_longitude").alias("_lng"),
        )
    )
    distance = haversine_km(
        F.col("geolocation_lat"), F.col("geolocation_lng"), F.col("_lat"), F.col("_lng")
    )
    return (
        geolocation.join(centres, "geolocation_zip_code_prefix")
        .select(
            "geolocation_zip_code_prefix",
            "geolocation_lat",
            "geolocation_lng",
            distance.alias("distance_km"),
        )
        .filter(F.col("distance_km") > threshold_km)
    )


def city_spelling_variants(raw_geolocation: DataFrame) -> DataFrame:
    """Per zip prefix: exact city spellings, spellings left after trimming,
    lower-casing and removing accents, and the most frequent normalised one
    (ties to the smallest). Points are counted per (zip, spelling) before the
    accent folding, so the Python helper sees each spelling once per zip."""
    spellings = (
        raw_geolocation.filter(F.col("geolocation_city").isNotNull())
        .groupBy("geolocation_zip_code_prefix", "geolocation_city")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_normal", fold_accents("geolocation_city"))
    )
    per_normal = spellings.groupBy("geolocation_zip_code_prefix", "_normal").agg(
        F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_spellings")
    )
    zips = raw_geolocation.select("geolocation_zip_code_prefix").distinct()
    summary = per_normal.groupBy("geolocation_zip_code_prefix").agg(
        F.sum("_spellings").alias("spellings"),
        F.count(F.lit(1)).alias("normalized"),
        F.min(F.struct((-F.col("_n")).alias("n"), F.col("_normal").alias("v"))).alias("_top"),
    )
    return zips.join(summary, "geolocation_zip_code_prefix", "left").select(
        F.col("geolocation_zip_code_prefix").cast("int").alias("geolocation_zip_code_prefix"),
        F.coalesce(F.col("spellings"), F.lit(0)).cast("bigint").alias("spellings"),
        F.coalesce(F.col("normalized"), F.lit(0)).cast("bigint").alias("normalized"),
        F.col("_top.v").alias("canonical"),
    )


# Reference SQL (DuckDB) for the reports, as selects over the common table
# expressions of the core, order-aggregate, dimension and fact SQL.
MONTHLY_CATEGORY_SALES_SQL = """
SELECT CAST(s.order_date_key // 100 AS INTEGER) AS month,
       d.product_category_name_english AS category, COUNT(*) AS units,
       COUNT(DISTINCT s.order_id) AS orders,
       CAST(SUM(s.price) AS DECIMAL(20,2)) AS revenue,
       CAST(SUM(s.freight_value) AS DECIMAL(20,2)) AS freight
FROM fct_sales s LEFT JOIN dim_product d ON s.product_key = d.product_key
GROUP BY 1, 2
"""

SELLER_SCORECARD_SQL = """
, lines AS (
    SELECT f.*, CAST(o.order_delivered_customer_date AS DATE) > o.order_estimated_delivery_date AS late
    FROM fct_product f JOIN core_orders o ON f.order_id = o.order_id
), totals AS (
    SELECT seller_id, COUNT(*) AS units, COUNT(DISTINCT order_id) AS orders,
           CAST(SUM(revenue) AS DECIMAL(20,2)) AS revenue,
           AVG(shipping_time_days) AS avg_shipping_days,
           COUNT(*) FILTER (WHERE late) AS late_units
    FROM lines GROUP BY seller_id
), scores AS (
    SELECT so.seller_id, AVG(r.avg_review_score) AS avg_review_score
    FROM (SELECT DISTINCT seller_id, order_id FROM fct_product) so
    JOIN order_review_scores r ON so.order_id = r.order_id
    GROUP BY so.seller_id
)
SELECT t.*, s.avg_review_score FROM totals t LEFT JOIN scores s ON t.seller_id = s.seller_id
"""

DELIVERY_TIME_BY_STATE_SQL = """
, d AS (
    SELECT c.customer_state,
           CAST(CAST(o.order_delivered_customer_date AS DATE)
                - CAST(o.order_purchase_timestamp AS DATE) AS INTEGER) AS days,
           CAST(o.order_delivered_customer_date AS DATE) > o.order_estimated_delivery_date AS late
    FROM core_orders o JOIN core_customers c ON o.customer_id = c.customer_id
    WHERE o.order_status = 'delivered' AND o.order_purchase_timestamp IS NOT NULL
      AND o.order_delivered_customer_date IS NOT NULL
)
SELECT customer_state, COUNT(*) AS orders, AVG(days) AS avg_days,
       CAST(quantile_disc(days, 0.5) AS INTEGER) AS median_days,
       COUNT(*) FILTER (WHERE late) AS late_orders
FROM d GROUP BY customer_state
"""

LATE_DELIVERY_BY_ROUTE_SQL = """
SELECT s.seller_state, c.customer_state, COUNT(*) AS units,
       COUNT(*) FILTER (WHERE CAST(o.order_delivered_customer_date AS DATE)
                        > o.order_estimated_delivery_date) AS late_units,
       CAST(COUNT(*) FILTER (WHERE CAST(o.order_delivered_customer_date AS DATE)
                             > o.order_estimated_delivery_date) AS DOUBLE) / COUNT(*) AS late_share
FROM fct_product f
JOIN core_orders o ON f.order_id = o.order_id
JOIN core_customers c ON o.customer_id = c.customer_id
JOIN core_sellers s ON f.seller_id = s.seller_id
GROUP BY 1, 2
"""

PAYMENT_MIX_BY_MONTH_SQL = """
SELECT CAST(year(o.order_purchase_timestamp) * 100 + month(o.order_purchase_timestamp) AS INTEGER) AS month,
       p.payment_type, COUNT(*) AS payments, COUNT(DISTINCT p.order_id) AS orders,
       CAST(SUM(p.payment_value) AS DECIMAL(20,2)) AS value,
       AVG(p.payment_installments) AS avg_installments
FROM core_order_payment p JOIN core_orders o ON p.order_id = o.order_id
GROUP BY 1, 2
"""

REVIEW_SCORE_BY_CATEGORY_SQL = """
, oc AS (
    SELECT DISTINCT i.order_id, d.product_category_name_english AS category
    FROM core_order_items i LEFT JOIN dim_product d ON i.product_id = d.product_id
), rc AS (
    SELECT DISTINCT r.review_id, oc.category, r.review_score
    FROM core_order_reviews r JOIN oc ON r.order_id = oc.order_id
)
SELECT category, COUNT(*) AS reviews, AVG(review_score) AS avg_score,
       AVG(CASE WHEN review_score <= 2 THEN 1.0 ELSE 0.0 END) AS low_share
FROM rc GROUP BY category
"""

MONTHLY_COHORT_RETENTION_SQL = """
, act AS (
    SELECT DISTINCT c.customer_unique_id AS buyer,
           year(o.order_purchase_timestamp) * 12 + month(o.order_purchase_timestamp) - 1 AS m
    FROM core_orders o JOIN core_customers c ON o.customer_id = c.customer_id
    WHERE o.order_status NOT IN ('canceled', 'unavailable', 'created')
), coh AS (SELECT buyer, MIN(m) AS cm FROM act GROUP BY buyer),
sizes AS (SELECT cm, COUNT(*) AS cohort_size FROM coh GROUP BY cm)
SELECT CAST((coh.cm // 12) * 100 + coh.cm % 12 + 1 AS INTEGER) AS cohort_month,
       CAST(a.m - coh.cm AS INTEGER) AS month_offset, COUNT(*) AS active_buyers,
       s.cohort_size
FROM act a JOIN coh ON a.buyer = coh.buyer JOIN sizes s ON coh.cm = s.cm
GROUP BY coh.cm, a.m - coh.cm, s.cohort_size
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = """
, pp AS (
    SELECT product_key, product_id, COUNT(*) AS units,
           CAST(SUM(revenue) AS DECIMAL(20,2)) AS revenue
    FROM fct_product GROUP BY product_key, product_id
), ranked AS (
    SELECT d.product_category_name_english AS category, pp.product_id, pp.units, pp.revenue,
           row_number() OVER (PARTITION BY d.product_category_name_english
                              ORDER BY pp.units DESC, pp.revenue DESC, pp.product_id ASC) AS rank
    FROM pp LEFT JOIN dim_product d ON pp.product_key = d.product_key
)
SELECT category, CAST(rank AS INTEGER) AS rank, product_id, units, revenue
FROM ranked WHERE rank <= 10
"""

FREIGHT_BY_DISTANCE_SQL = """
, units AS (
    SELECT c.customer_zip_code_prefix AS czip, s.seller_zip_code_prefix AS szip,
           i.price, i.freight_value
    FROM core_order_items i
    JOIN core_orders o ON i.order_id = o.order_id
    JOIN core_customers c ON o.customer_id = c.customer_id
    JOIN core_sellers s ON i.seller_id = s.seller_id
    WHERE o.order_status = 'delivered'
), placed AS (
    SELECT u.*, CAST(gs.avg_latitude AS DOUBLE) AS slat, CAST(gs.avg_longitude AS DOUBLE) AS slng,
           CAST(gc.avg_latitude AS DOUBLE) AS clat, CAST(gc.avg_longitude AS DOUBLE) AS clng
    FROM units u
    JOIN dim_geolocation gs ON gs.geolocation_zip_code_prefix = u.szip
    JOIN dim_geolocation gc ON gc.geolocation_zip_code_prefix = u.czip
), measured AS (
    SELECT *, 2 * 6371.0 * asin(least(1.0, sqrt(
               pow(sin((radians(clat) - radians(slat)) / 2), 2)
               + cos(radians(slat)) * cos(radians(clat))
                 * pow(sin((radians(clng) - radians(slng)) / 2), 2)))) AS km
    FROM placed
)
SELECT CAST(floor(km / 250) * 250 AS INTEGER) AS band_km, COUNT(*) AS units,
       AVG(CAST(freight_value AS DOUBLE)) AS avg_freight, AVG(CAST(price AS DOUBLE)) AS avg_price
FROM measured GROUP BY 1
"""

ORDER_STATUS_DAILY_SQL = """
SELECT CAST(order_purchase_timestamp AS DATE) AS purchase_date, order_status, COUNT(*) AS orders
FROM core_orders GROUP BY 1, 2
"""

CATEGORY_TRANSLATION_COVERAGE_SQL = """
, u AS (SELECT product_id, COUNT(*) AS n FROM raw_order_items GROUP BY product_id),
t AS (SELECT DISTINCT product_category_name, TRUE AS x FROM category_translation)
SELECT p.product_category_name, COUNT(*) AS products,
       COALESCE(bool_or(t.x), FALSE) AS translated,
       CAST(COALESCE(SUM(u.n), 0) AS BIGINT) AS units
FROM raw_products p
LEFT JOIN u ON p.product_id = u.product_id
LEFT JOIN t ON p.product_category_name = t.product_category_name
GROUP BY p.product_category_name
"""

BUYER_ADDRESS_CHANGES_SQL = """
SELECT customer_unique_id,
       COUNT(DISTINCT struct_pack(z := customer_zip_code_prefix, c := customer_city,
                                  s := customer_state)) AS addresses,
       COUNT(*) AS purchases
FROM raw_customers GROUP BY customer_unique_id
HAVING COUNT(DISTINCT struct_pack(z := customer_zip_code_prefix, c := customer_city,
                                  s := customer_state)) > 1
"""

SHARED_REVIEW_AUDIT_SQL = """
, shared AS (
    SELECT review_id, COUNT(DISTINCT order_id) AS orders, COUNT(*) AS rows
    FROM raw_order_reviews WHERE review_id IS NOT NULL
    GROUP BY review_id HAVING COUNT(DISTINCT order_id) > 1
)
SELECT s.review_id, s.orders, s.rows, k.order_id AS kept_order_id
FROM shared s LEFT JOIN core_order_reviews k ON s.review_id = k.review_id
"""

PAYMENT_RECONCILIATION_SQL = """
, it AS (SELECT order_id, SUM(price + freight_value) AS s FROM core_order_items GROUP BY order_id),
pt AS (SELECT order_id, SUM(payment_value) AS s FROM core_order_payment GROUP BY order_id),
r AS (
    SELECT o.order_id, o.order_status,
           CAST(COALESCE(it.s, 0) AS DECIMAL(20,2)) AS items_total,
           CAST(COALESCE(pt.s, 0) AS DECIMAL(20,2)) AS payments_total
    FROM core_orders o
    LEFT JOIN it ON o.order_id = it.order_id
    LEFT JOIN pt ON o.order_id = pt.order_id
    WHERE it.s IS NOT NULL OR pt.s IS NOT NULL
)
SELECT *, CAST(payments_total - items_total AS DECIMAL(21,2)) AS difference,
       abs(payments_total - items_total) <= 0.01 AS matched
FROM r
"""

GEOLOCATION_OUTLIERS_SQL = """
, measured AS (
    SELECT g.geolocation_zip_code_prefix, g.geolocation_lat, g.geolocation_lng,
           2 * 6371.0 * asin(least(1.0, sqrt(
               pow(sin((radians(CAST(d.avg_latitude AS DOUBLE))
                        - radians(CAST(g.geolocation_lat AS DOUBLE))) / 2), 2)
               + cos(radians(CAST(g.geolocation_lat AS DOUBLE)))
                 * cos(radians(CAST(d.avg_latitude AS DOUBLE)))
                 * pow(sin((radians(CAST(d.avg_longitude AS DOUBLE))
                            - radians(CAST(g.geolocation_lng AS DOUBLE))) / 2), 2)))) AS distance_km
    FROM core_geolocation g
    JOIN dim_geolocation d ON g.geolocation_zip_code_prefix = d.geolocation_zip_code_prefix
)
SELECT * FROM measured WHERE distance_km > 300
"""

CITY_SPELLING_VARIANTS_SQL = """
, g AS (
    SELECT geolocation_zip_code_prefix AS z, geolocation_city AS city,
           strip_accents(lower(trim(geolocation_city))) AS norm
    FROM raw_geolocation WHERE geolocation_city IS NOT NULL
), nc AS (SELECT z, norm, COUNT(*) AS n FROM g GROUP BY z, norm),
top AS (
    SELECT z, norm AS canonical FROM (
        SELECT *, row_number() OVER (PARTITION BY z ORDER BY n DESC, norm ASC) AS rk FROM nc
    ) WHERE rk = 1
), agg AS (
    SELECT z, COUNT(DISTINCT city) AS spellings, COUNT(DISTINCT norm) AS normalized
    FROM g GROUP BY z
), zips AS (SELECT DISTINCT geolocation_zip_code_prefix AS z FROM raw_geolocation)
SELECT CAST(zips.z AS INTEGER) AS geolocation_zip_code_prefix,
       CAST(COALESCE(agg.spellings, 0) AS BIGINT) AS spellings,
       CAST(COALESCE(agg.normalized, 0) AS BIGINT) AS normalized, top.canonical
FROM zips LEFT JOIN agg ON zips.z = agg.z LEFT JOIN top ON zips.z = top.z
"""


def review_response_time(reviews: DataFrame) -> DataFrame:
    """How fast reviews are answered, per score and creation month: reviews,
    answered reviews, and mean and maximum whole days from creation to answer
    over the answered ones (deduplicated reviews)."""
    days = F.datediff(F.to_date("review_answer_timestamp"), F.to_date("review_creation_date"))
    return reviews.groupBy(
        year_month("review_creation_date").alias("month"), "review_score"
    ).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("review_answer_timestamp").alias("answered"),
        F.avg(days).alias("avg_days_to_answer"),
        F.max(days).alias("max_days_to_answer"),
    )


def seller_cancellation_rate(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller: orders with at least one of its lines, how many of those were
    canceled or unavailable, and the share. Lines are reduced to distinct
    (seller, order) pairs before the join, so a seller's many lines of one
    order count once."""
    pairs = items.select("seller_id", "order_id").distinct()
    lost = F.col("order_status").isin("canceled", "unavailable")
    return (
        pairs.join(orders.select("order_id", "order_status"), "order_id")
        .groupBy("seller_id")
        .agg(F.count(F.lit(1)).alias("orders"), F.count_if(lost).alias("lost_orders"))
        .withColumn("lost_share", F.col("lost_orders") / F.col("orders"))
    )


REVIEW_RESPONSE_TIME_SQL = """
SELECT CAST(year(review_creation_date) * 100 + month(review_creation_date) AS INTEGER) AS month,
       review_score, COUNT(*) AS reviews, COUNT(review_answer_timestamp) AS answered,
       AVG(CAST(review_answer_timestamp AS DATE) - CAST(review_creation_date AS DATE)) AS avg_days_to_answer,
       CAST(MAX(CAST(review_answer_timestamp AS DATE) - CAST(review_creation_date AS DATE)) AS INTEGER)
           AS max_days_to_answer
FROM core_order_reviews GROUP BY 1, 2
"""

SELLER_CANCELLATION_RATE_SQL = """
, pairs AS (SELECT DISTINCT seller_id, order_id FROM core_order_items)
SELECT p.seller_id, COUNT(*) AS orders,
       COUNT(*) FILTER (WHERE o.order_status IN ('canceled', 'unavailable')) AS lost_orders,
       CAST(COUNT(*) FILTER (WHERE o.order_status IN ('canceled', 'unavailable')) AS DOUBLE) / COUNT(*)
           AS lost_share
FROM pairs p JOIN core_orders o ON p.order_id = o.order_id
GROUP BY p.seller_id
"""


def payment_type_mix_by_state(payments: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Payment rows, orders, value and mean instalments per customer state and
    payment type, over payments of orders whose customer is known. Payments are
    reduced to (order, type) first, so the joins see one row per pair."""
    per_order = payments.groupBy("order_id", "payment_type").agg(
        F.count(F.lit(1)).alias("_payments"),
        F.sum("payment_value").alias("_value"),
        F.sum("payment_installments").alias("_installments"),
    )
    states = orders.select("order_id", "customer_id").join(
        customers.select("customer_id", "customer_state"), "customer_id"
    )
    return (
        per_order.join(states, "order_id")
        .groupBy("customer_state", "payment_type")
        .agg(
            F.sum("_payments").alias("payments"),
            F.count_distinct("order_id").alias("orders"),
            F.sum("_value").cast("decimal(20,2)").alias("value"),
            (F.sum("_installments") / F.sum("_payments")).alias("avg_installments"),
        )
    )


PAYMENT_TYPE_MIX_BY_STATE_SQL = """
SELECT c.customer_state, p.payment_type, COUNT(*) AS payments,
       COUNT(DISTINCT p.order_id) AS orders,
       CAST(SUM(p.payment_value) AS DECIMAL(20,2)) AS value,
       AVG(p.payment_installments) AS avg_installments
FROM core_order_payment p
JOIN core_orders o ON p.order_id = o.order_id
JOIN core_customers c ON o.customer_id = c.customer_id
GROUP BY 1, 2
"""
