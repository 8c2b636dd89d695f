"""The invoice feed: which lines are stored, which are set aside, and why."""

from __future__ import annotations

import duckdb
import pytest

from martforge import queries
from martforge.operators.quality import between, columns_match, failing_checks, not_null, unique
from martforge.plans.feeds import load_feed, stored_feed
from martforge.plans.storage import Warehouse
from tests.conftest import data_dir

CHECKS = [columns_match(("id", "n")), unique("id"), not_null("id"), between("n", 0)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_invoice_lines(spark, scale):
    folder = data_dir(scale)
    got = queries.invoice_feed_load(spark, folder)
    sql = queries.INVOICE_FEED_LOAD_SQL.replace("FROM raw_invoices", f"FROM '{folder}/raw_invoices.parquet'")
    want = duckdb.sql(sql)
    assert got.columns == want.columns
    rows = sorted(repr(tuple(r)) for r in got.collect())
    assert rows == sorted(map(repr, want.fetchall())) and any("'gender'" in r for r in rows)


def test_a_load_replaces_the_one_before_or_nothing(spark, tmp_path):
    """Made-up lines: one repeated id, one null, one negative number."""
    warehouse = Warehouse(spark, str(tmp_path))
    feed = spark.createDataFrame([(1, 5), (2, 5), (2, -5), (None, 5), (None, None)], "id int, n int")
    want = [(1, 5, []), (2, -5, ["id", "n"]), (2, 5, ["id"]), (None, 5, ["id"]), (None, None, ["id"])]
    for run in ("first", "again"):
        load_feed(warehouse, "lines", feed, CHECKS, run)
        assert sorted(map(repr, map(tuple, stored_feed(warehouse, "lines").collect()))) == sorted(map(repr, want))
        assert [tuple(r) for r in warehouse.tables("staging")["lines"].collect()] == [(1, 5)]
    with pytest.raises(ValueError, match="other"):
        load_feed(warehouse, "lines", feed.withColumnRenamed("n", "other"), CHECKS, "wrong")
    assert stored_feed(warehouse, "lines").count() == 5
    load_feed(warehouse, "lines", feed.limit(0), CHECKS, "empty")
    assert stored_feed(warehouse, "lines").count() == 0


def test_checks_of_whole_tables_judge_no_single_row(spark):
    with pytest.raises(ValueError, match="columns_match"):
        failing_checks(spark.range(1), [columns_match(("id",))], "reasons")
