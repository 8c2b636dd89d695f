"""The raw extracts as delivered by the marketplace: Parquet or headered CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martforge.operators.lazy import LazyTables
from martforge.sources.csv import read_csv_extract

# The nine order-side extracts that the daily refresh loads, in load order.
EXTRACTS = (
    "raw_orders",
    "raw_customers",
    "raw_order_items",
    "raw_order_payments",
    "raw_order_reviews",
    "raw_products",
    "raw_sellers",
    "raw_geolocation",
    "category_translation",
)

# Columns of the extracts that aren't text, with their types.
NUMBERS = {
    "customer_zip_code_prefix": "bigint",
    "order_item_id": "bigint",
    "price": "double",
    "freight_value": "double",
    "payment_sequential": "bigint",
    "payment_installments": "bigint",
    "payment_value": "double",
    "review_score": "bigint",
    "product_name_lenght": "double",
    "product_description_lenght": "double",
    "product_photos_qty": "double",
    "product_weight_g": "double",
    "product_length_cm": "double",
    "product_height_cm": "double",
    "product_width_cm": "double",
    "seller_zip_code_prefix": "bigint",
    "geolocation_zip_code_prefix": "bigint",
    "geolocation_lat": "double",
    "geolocation_lng": "double",
}

# The flat invoice feed, validated on its own and never loaded by the refresh.
INVOICES = "raw_invoices"


def extract_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_extract(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one extract by name from a folder of ``<name>.parquet`` datasets."""
    return spark.read.parquet(extract_path(source_dir, name))


def read_extract_csv(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one extract from a folder of ``<name>.csv`` files (or folders of
    them), with the columns of its header typed as in the Parquet delivery."""
    path = f"{source_dir.rstrip('/')}/{name}.csv"
    header = spark.read.option("header", True).csv(path).columns
    return read_csv_extract(spark, path, [(column, NUMBERS.get(column, "string")) for column in header])


READERS = {"parquet": read_extract, "csv": read_extract_csv}


def read_extracts(spark: SparkSession, source_dir: str) -> LazyTables:
    """All nine extracts, keyed by name; each is opened when first looked up."""
    return LazyTables(
        {name: (lambda name=name: read_extract(spark, source_dir, name)) for name in EXTRACTS}
    )
