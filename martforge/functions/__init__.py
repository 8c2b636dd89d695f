"""Column expressions shared by the models. All are built-in Spark SQL functions
except ``fold_accents``, a vectorised pandas UDF for Unicode decomposition."""

from martforge.functions.keys import composite_hash_key, hash_key, packed, surrogate_key, tight, unpacked, untight
from martforge.functions.numeric import to_money, to_whole
from martforge.functions.temporal import (
    date_key,
    day_name,
    days_between,
    month_name,
    parse_date,
    parse_timestamp,
    year_month,
)
from martforge.functions.geo import haversine_km

__all__ = [
    "composite_hash_key",
    "date_key",
    "day_name",
    "days_between",
    "hash_key",
    "haversine_km",
    "month_name",
    "packed",
    "parse_date",
    "parse_timestamp",
    "surrogate_key",
    "tight",
    "to_money",
    "to_whole",
    "unpacked",
    "untight",
    "year_month",
]
