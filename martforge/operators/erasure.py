"""Leaving people out of the raw extracts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from martforge.operators.lazy import LazyTables

PERSON = "customer_unique_id"
PERSONAL_EXTRACTS = (
    "raw_customers",
    "raw_orders",
    "raw_order_items",
    "raw_order_payments",
    "raw_order_reviews",
)


def without_people(extracts: Mapping[str, DataFrame], people: DataFrame) -> LazyTables:
    """The extracts without the ``people`` (ids in ``customer_unique_id``): their
    customer rows, the orders placed with these, and the lines, payments and
    reviews of those orders. The other extracts stay as they are.

    Rows without a customer or order id belong to nobody and stay. A review id
    that other people's orders share stays for those.
    """

    def theirs(name: str, key: str, link: str, owners) -> DataFrame:
        return extracts[name].join(owners(), link, "left_semi").select(key)

    people_ids = lambda: people.select(PERSON)
    customer_ids = lambda: theirs("raw_customers", "customer_id", PERSON, people_ids)
    order_ids = lambda: theirs("raw_orders", "order_id", "customer_id", customer_ids)
    links = {"raw_customers": (PERSON, people_ids), "raw_orders": ("customer_id", customer_ids)}

    def remaining(name: str) -> DataFrame:
        if name not in PERSONAL_EXTRACTS:
            return extracts[name]
        link, owners = links.get(name, ("order_id", order_ids))
        return extracts[name].join(owners(), link, "left_anti").select(*extracts[name].columns)

    return LazyTables({name: (lambda name=name: remaining(name)) for name in extracts})
