"""What a new load of a table changes against the previous one."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Key columns of the raw extracts; the other two have no key.
EXTRACT_KEYS = {
    "raw_orders": ("order_id",),
    "raw_customers": ("customer_id",),
    "raw_order_items": ("order_id", "order_item_id"),
    "raw_order_payments": ("order_id", "payment_sequential"),
    "raw_order_reviews": (),
    "raw_products": ("product_id",),
    "raw_sellers": ("seller_id",),
    "raw_geolocation": (),
    "category_translation": ("product_category_name",),
}


def keyed_changes(new: DataFrame, old: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row: keys only in ``new``, only in ``old``, in both with another value
    in any column, and in both with equal values. Null equals null."""
    rest = [c for c in new.columns if c not in key]
    packed = lambda df, name: df.select(*key, F.struct(F.lit(1).alias("row"), *rest).alias(name))
    both = packed(new, "new").join(packed(old, "old"), list(key), "full")
    is_new, is_old = F.col("new").isNotNull(), F.col("old").isNotNull()
    return both.agg(
        F.count_if(is_new & ~is_old).alias("added"),
        F.count_if(~is_new & is_old).alias("removed"),
        F.count_if(is_new & is_old & ~F.col("new").eqNullSafe(F.col("old"))).alias("changed"),
        F.count_if(is_new & is_old & F.col("new").eqNullSafe(F.col("old"))).alias("unchanged"),
    )


def unkeyed_changes(new: DataFrame, old: DataFrame) -> DataFrame:
    """One row, like ``keyed_changes``: equal rows pair off one to one, and the
    surplus of either side is added or removed. Copies of a row are counted before
    they are shuffled."""
    counted = (
        new.withColumn("_new", F.lit(1))
        .unionByName(old.select(*new.columns).withColumn("_new", F.lit(0)))
        .groupBy(*new.columns)
        .agg(F.sum("_new").alias("new"), F.sum(1 - F.col("_new")).alias("old"))
    )
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    return counted.agg(
        total(F.greatest(F.lit(0), F.col("new") - F.col("old"))).alias("added"),
        total(F.greatest(F.lit(0), F.col("old") - F.col("new"))).alias("removed"),
        F.lit(None).cast("bigint").alias("changed"),
        total(F.least("new", "old")).alias("unchanged"),
    )


def extract_changes(
    new: Mapping[str, DataFrame], old: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]] = EXTRACT_KEYS
) -> DataFrame:
    """Rows added, removed, changed and unchanged per table."""
    reports = [
        (keyed_changes(new[name], old[name], key) if key else unkeyed_changes(new[name], old[name])).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, key in keys.items()
    ]
    return reduce(DataFrame.unionByName, reports)
