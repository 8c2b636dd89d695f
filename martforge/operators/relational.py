"""Relational building blocks used by several models."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.functions import tight, untight
from martforge.session import materialised

ID_COLUMNS = ("order_id", "customer_id", "customer_unique_id", "product_id", "seller_id", "review_id", "order_item_pk")


def packed_ids(df: DataFrame) -> DataFrame:
    """``df`` with its ids packed, for joins and aggregations that shuffle them.
    These give the same rows as with the ids as text; ``text_ids`` turns them back."""
    return df.withColumns({c: tight(c) for c in df.columns if c in ID_COLUMNS})


def text_ids(df: DataFrame) -> DataFrame:
    """``df`` with the ids that ``packed_ids`` packed as text again."""
    return df.withColumns({c: untight(c) for c in df.columns if c in ID_COLUMNS})


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """The first row per ``keys`` under ``order_by`` (a total order makes the
    choice deterministic).

    Filtering on ``row_number() == 1`` lets Spark insert a partial per-key
    limit before the shuffle, so a key repeated many times sends one row per
    map task instead of all of its rows to a single task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter(F.col("_rank") == 1).drop("_rank")


def repeated_hashes(df: DataFrame) -> DataFrame:
    """The values of ``_hash`` that stand in more than one row of ``df``, computed
    now and stored, marked by ``_shared``. Nothing but hashes is shuffled."""
    repeated = df.groupBy("_hash").count().filter("count > 1").select("_hash")
    return materialised({"shared-hashes": repeated})["shared-hashes"].withColumn("_shared", F.lit(True))


def short_hash(*columns: str) -> Column:
    """40 bits: among a thousand million keys, one in a thousand shares its hash."""
    return F.shiftright(F.xxhash64(*columns), 24)


def reduced_apart(df: DataFrame, key: str, reduce: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``reduce(df)`` for a ``reduce`` that keeps one row per non-null ``key``, where
    few keys repeat: rows with a key of their own stay where they are, and only
    the others are reduced, so shuffled."""
    hashed = df.filter(F.col(key).isNotNull()).withColumn("_hash", short_hash(key))
    marked = hashed.join(repeated_hashes(hashed), "_hash", "left").drop("_hash")
    single = marked.filter("_shared is null").drop("_shared")
    return single.unionByName(reduce(marked.filter("_shared").drop("_shared")))
