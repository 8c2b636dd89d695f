"""Loading a feed line by line: conforming lines are stored, others are set
aside with the reasons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.operators.quality import Check, failing_checks
from martforge.plans.storage import Warehouse

REASONS = "reasons"
QUARANTINE = "_quarantine"


def load_feed(warehouse: Warehouse, name: str, feed: DataFrame, checks: Sequence[Check], run_id: str) -> None:
    """Replace the staging table ``name`` by the lines of ``feed`` that pass all
    ``checks``, and ``<name>_quarantine`` by the others, with the columns that
    they fail by in ``reasons``. Readers find both tables of one load or both of
    the one before.

    A feed whose columns are not the expected ones is refused with a
    ``ValueError``; what was stored before stays. Repeated lines are all kept,
    and an empty feed gives two empty tables.
    """
    for check in checks:
        if check.kind == "columns_match" and (wrong := set(check.columns) ^ set(feed.columns)):
            raise ValueError(f"{name}: missing or unexpected columns {sorted(wrong)}")
    checked = failing_checks(feed, [c for c in checks if c.kind != "columns_match"], REASONS)
    conforming = F.size(REASONS) == 0
    stored = warehouse.write_all(
        "staging", {name: checked.filter(conforming).drop(REASONS), name + QUARANTINE: checked.filter(~conforming)}, run_id
    )
    warehouse.publish(stored.values(), run_id)


def stored_feed(warehouse: Warehouse, name: str) -> DataFrame:
    """All lines of the latest load; conforming ones have no ``reasons``."""
    tables = warehouse.tables("staging")
    nothing = F.array().cast("array<string>")
    return tables[name].withColumn(REASONS, nothing).unionByName(tables[name + QUARANTINE])
