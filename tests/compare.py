"""Order-insensitive comparison of query results from Spark and DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def _norm(value, float_digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, float_digits)
    if isinstance(value, decimal.Decimal):
        return value.normalize()
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    return value


def _counter(rows, float_digits: int) -> Counter:
    return Counter(tuple(_norm(v, float_digits) for v in row) for row in rows)


def rows_of_spark(df, float_digits: int = 9):
    return list(df.columns), _counter(df.collect(), float_digits)


def rows_of_duckdb(con, sql: str, float_digits: int = 9):
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, _counter(rel.fetchall(), float_digits)
