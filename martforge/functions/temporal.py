"""Time parsing and calendar attributes.

Extract times are naive local text ``yyyy-MM-dd HH:mm:ss``; they become
``timestamp_ntz`` so no result depends on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: Column | str) -> Column:
    """Text to timestamp without time zone. Null stays null; a text that does
    not parse fails the job (with or without ANSI mode) instead of silently
    becoming null."""
    from martforge.functions.numeric import strict

    text = _col(c)
    return strict(F.to_timestamp_ntz(text, F.lit(TIMESTAMP_TEXT)), text, "timestamp_ntz")


def parse_date(c: Column | str) -> Column:
    """Calendar date of a timestamp text (the time part must still parse)."""
    return F.to_date(parse_timestamp(c))


def date_key(c: Column | str) -> Column:
    """Integer yyyymmdd of the calendar date of a date or timestamp."""
    d = F.to_date(_col(c))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def year_month(c: Column | str) -> Column:
    """Integer yyyymm of a date or timestamp."""
    d = F.to_date(_col(c))
    return (F.year(d) * 100 + F.month(d)).cast("int")


def day_name(c: Column | str) -> Column:
    """English day name, blank-padded to 9 characters ('Sunday   ')."""
    return F.rpad(F.date_format(_col(c), "EEEE"), 9, " ")


def month_name(c: Column | str) -> Column:
    """English month name, blank-padded to 9 characters ('May      ')."""
    return F.rpad(F.date_format(_col(c), "MMMM"), 9, " ")


def days_between(end: Column | str, start: Column | str) -> Column:
    """Calendar days from the date of ``start`` to the date of ``end``; may be
    negative. 23:59 to 00:01 the next day is 1."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def ntz_literal(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal. Unlike ``lit(datetime)``, which goes through
    the Python process's local time zone, it means the same wall-clock time in
    any session."""
    return F.to_timestamp_ntz(F.lit(value.strftime("%Y-%m-%d %H:%M:%S")), F.lit(TIMESTAMP_TEXT))
