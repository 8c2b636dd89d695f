"""Hash keys.

Every key in the warehouse is the lower-case hex MD5 of text, computed by Spark's
built-in ``md5`` so it stays inside whole-stage code generation. Keys are derived,
never looked up, so facts carry dimension keys without joining the dimensions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands in for a null part of a surrogate key, so the key is never null.
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"


def _as_text(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("string")


def hash_key(c: Column | str) -> Column:
    """MD5 of the value as text; null stays null (core primary keys)."""
    return F.md5(_as_text(c))


def composite_hash_key(*cols: Column | str) -> Column:
    """MD5 of the parts concatenated with no separator; any null part gives null.

    ``concat`` (not ``concat_ws``) keeps the null semantics. Because there is no
    separator, ('a1', 1) and ('a', 11) share a key; the uniqueness checks catch it.
    """
    return F.md5(F.concat(*[_as_text(c) for c in cols]))


def surrogate_key(*cols: Column | str) -> Column:
    """Mart surrogate key: nulls become a sentinel and parts join with '-'.

    For one non-null column this equals ``hash_key``; unlike it, it is never null.
    """
    parts = [F.coalesce(_as_text(c), F.lit(SURROGATE_NULL)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def packed(c: Column | str) -> Column:
    """An id as bytes, half as long where it is lower-case hexadecimal text.

    Random digits don't compress, so shuffles and sorts of ids move about half
    the bytes this way. Different ids have different bytes, null stays null, and
    ``unpacked`` gives the id back.
    """
    text = _as_text(c)
    digits = F.unhex(text)
    return F.when(F.lower(F.hex(digits)) == text, F.concat(F.unhex(F.lit("01")), digits)).otherwise(
        F.concat(F.unhex(F.lit("00")), text.cast("binary"))
    )


def unpacked(c: Column | str) -> Column:
    """The id that ``packed`` turned into bytes."""
    col = F.col(c) if isinstance(c, str) else c
    rest = F.substring(col, 2, 2**31 - 1)
    return F.when(F.substring(col, 1, 1) == F.unhex(F.lit("01")), F.lower(F.hex(rest))).otherwise(rest.cast("string"))


def tight(c: Column | str) -> Column:
    """An id as bytes: 16 where it has 32 lower-case hexadecimal digits, as MD5 and
    UUIDs have, otherwise its text behind a marker that makes it longer or shorter.

    16 bytes fill whole words of Spark's rows, so shuffles move less than with the
    marked bytes of ``packed``. ``untight`` gives the id back.
    """
    text = _as_text(c)
    digits = F.unhex(text)
    marker = F.when(F.octet_length(text) == 15, F.unhex(F.lit("0202"))).otherwise(F.unhex(F.lit("00")))
    return F.when((F.octet_length(text) == 32) & (F.lower(F.hex(digits)) == text), digits).otherwise(
        F.concat(marker, text.cast("binary"))
    )


def untight(c: Column | str) -> Column:
    """The id that ``tight`` turned into bytes."""
    col = F.col(c) if isinstance(c, str) else c
    start = F.when(F.substring(col, 1, 1) == F.unhex(F.lit("02")), 3).otherwise(2)
    return F.when(F.octet_length(col) == 16, F.lower(F.hex(col))).otherwise(
        F.substring(col, start, F.lit(2**31 - 1)).cast("string")
    )
