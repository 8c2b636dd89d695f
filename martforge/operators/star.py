"""Assembles the star schema (five dimensions, three facts) from the core layer."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame

from martforge.operators.dimensions import (
    dim_customer,
    dim_customer_of,
    dim_date,
    dim_geolocation,
    dim_product,
    dim_seller,
)
from martforge.operators.facts import (
    fct_customers,
    fct_customers_of,
    fct_product,
    fct_product_of,
    fct_sales,
    fct_sales_of,
    people_of,
    purchase_lines,
)
from martforge.operators.lazy import LazyTables

DIMENSIONS = ("dim_customer", "dim_date", "dim_geolocation", "dim_product", "dim_seller")
FACTS = ("fct_sales", "fct_customers", "fct_product")
MART_TABLES = DIMENSIONS + FACTS
ROWS_PER_FILE = 250_000


def build_marts(core: Mapping[str, DataFrame], as_of: dt.date) -> LazyTables:
    """All eight mart tables from the nine core relations (stored names), each
    planned when first looked up."""
    marts: LazyTables = LazyTables(
        {
            "dim_customer": lambda: dim_customer(core["customers"]),
            "dim_date": lambda: dim_date(core["orders"]),
            "dim_geolocation": lambda: dim_geolocation(core["geolocation"]),
            "dim_product": lambda: dim_product(
                core["product"], core["product_category_translation"]
            ),
            "dim_seller": lambda: dim_seller(core["sellers"]),
            "fct_sales": lambda: fct_sales(
                core["orders"],
                core["order_items"],
                core["customers"],
                core["order_payment"],
                core["order_reviews"],
            ),
            "fct_customers": lambda: fct_customers(
                core["orders"],
                core["customers"],
                core["order_payment"],
                core["order_items"],
                core["order_reviews"],
                marts["dim_customer"],
                as_of,
            ),
            "fct_product": lambda: fct_product(core["order_items"], core["orders"]),
        }
    )
    return marts


@contextmanager
def all_marts(core: Mapping[str, DataFrame], as_of: dt.date) -> Iterator[LazyTables]:
    """The tables of ``build_marts``, for jobs that need all of them: the facts share
    one join of orders with their lines, buyers, payments and reviews, and both tables
    of people one aggregation. Spark caches these, in memory as far as it fits, until
    the block ends."""
    marts = build_marts(core, as_of)
    purchases = purchase_lines(
        core["orders"], core["order_items"], core["customers"], core["order_payment"], core["order_reviews"]
    ).persist()
    people = people_of(purchases, core["customers"]).persist()

    def merged(df: DataFrame) -> DataFrame:
        """``df`` in fewer partitions where these are small, and so in fewer files.
        Counting fills the cache before several writes ask for it at once."""
        return df.coalesce(max(df.sparkSession.sparkContext.defaultParallelism, df.count() // ROWS_PER_FILE))

    try:
        lines, persons = merged(purchases), merged(people)
        shared = {
            "dim_customer": lambda: dim_customer_of(persons.filter("_digits is not null or _text is not null")),
            "fct_sales": lambda: fct_sales_of(lines),
            "fct_customers": lambda: fct_customers_of(persons, as_of),
            "fct_product": lambda: fct_product_of(lines),
        }
        yield LazyTables({name: shared.get(name, lambda name=name: marts[name]) for name in MART_TABLES})
    finally:
        people.unpersist()
        purchases.unpersist()
