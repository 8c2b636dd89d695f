"""Numeric casts with the warehouse's rounding rules.

A value that does not fit fails the job rather than becoming null: ANSI mode
(Spark's default) raises in the cast itself, and ``strict`` raises explicitly
when a session runs with ANSI mode off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strict(converted: Column, original: Column, what: str) -> Column:
    """``converted``, but fail the job when a non-null ``original`` converts to
    null (the non-ANSI outcome of a bad or overflowing value)."""
    lost = original.isNotNull() & converted.isNull()
    message = F.concat(F.lit(f"cannot convert to {what}: "), original.cast("string"))
    return F.when(lost, F.raise_error(message)).otherwise(converted)


def to_int(c: Column | str, type_name: str = "int") -> Column:
    """Whole number to a narrower whole type; out of range fails the job."""
    col = F.col(c) if isinstance(c, str) else c
    return strict(col.cast(type_name), col, type_name)


def to_money(c: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """Double to decimal, rounding half away from zero from the shortest decimal
    text of the double (so 1.005 becomes 1.01). A value with too many integer
    digits raises."""
    col = F.col(c) if isinstance(c, str) else c
    return strict(col.cast(f"decimal({precision},{scale})"), col, f"decimal({precision},{scale})")


def to_whole(c: Column | str, type_name: str) -> Column:
    """Number to a whole type ('smallint', 'int', ...), rounding half to even.

    Extracts store whole numbers as doubles where the source had gaps; a plain
    cast would truncate 2.7 to 2, so round first. Out of range raises.
    """
    col = F.col(c) if isinstance(c, str) else c
    return strict(F.bround(col.cast("double"), 0).cast(type_name), col, type_name)
