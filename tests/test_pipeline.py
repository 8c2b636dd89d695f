"""The daily rebuild: gates, publishing, history and restarts, on small copies
of the extracts with deliberate faults."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from martforge import queries
from martforge.plans.history import read_history
from martforge.plans.refresh import STAGES, RefreshRun
from martforge.plans.storage import Warehouse
from martforge.sources.extracts import EXTRACTS

AS_OF = dt.date(2023, 10, 1)


def _copy_extracts(src: str) -> str:
    folder = tempfile.mkdtemp(prefix="extracts-")
    for name in EXTRACTS:
        shutil.copyfile(os.path.join(src, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    return folder


def _edit(folder: str, name: str, change) -> None:
    path = os.path.join(folder, f"{name}.parquet")
    pq.write_table(change(pq.read_table(path)), path)


def _run(spark, source, root, **kw):
    run = RefreshRun(spark, source, root, AS_OF, **kw)
    run.run()
    return run


def _statuses(run):
    return {r.stage: r.status for r in run.results}


def test_clean_run_passes_and_publishes(spark, sf_tiny):
    root = tempfile.mkdtemp(prefix="wh-")
    run = _run(spark, sf_tiny, root)
    assert _statuses(run) == {s: "passed" for s in STAGES}
    assert run.manifest().count() == 3
    assert len(Warehouse(spark, root).current("marts")) == 8
    assert read_history(spark, run.history_path, run.run_id).count() == 108


def test_unknown_status_stops_at_staging_and_publishes_nothing(spark, sf_tiny):
    # Made-up fault for the test: one order with a status outside the eight.
    source = _copy_extracts(sf_tiny)

    def lose_first(t: pa.Table) -> pa.Table:
        status = t.column("order_status").to_pylist()
        status[0] = "lost"
        return t.set_column(t.schema.get_field_index("order_status"), "order_status", pa.array(status))

    _edit(source, "raw_orders", lose_first)
    root = tempfile.mkdtemp(prefix="wh-")
    run = _run(spark, source, root)
    st = _statuses(run)
    assert st["staging_checks"] == "failed"
    assert all(st[s] == "skipped" for s in STAGES[2:])
    assert run.manifest().count() == 0
    assert Warehouse(spark, root).current("marts") == {}

    # The stored history covers every suite all the same, once.
    history = queries.validation_history_append(spark, source)
    assert history.count() == 108
    assert history.filter("suite = 'suite_staging_orders' and not success").count() == 1


def test_unknown_product_fails_marts_and_keeps_previous_marts(spark, sf_tiny):
    source = _copy_extracts(sf_tiny)
    root = tempfile.mkdtemp(prefix="wh-")
    first = _run(spark, source, root)
    before = Warehouse(spark, root).current("marts")
    assert len(before) == 8

    # Made-up fault for the test: drop a product that delivered lines refer to.
    sold = pq.read_table(os.path.join(source, "raw_order_items.parquet")).column("product_id")[0]
    _edit(source, "raw_products", lambda t: t.filter(pc.not_equal(t.column("product_id"), sold)))
    second = _run(spark, source, root, run_id="second")
    st = _statuses(second)
    assert st["core_checks"] == "passed"
    assert st["mart_checks"] == "failed"
    assert st["publish"] == "skipped" and st["soft_checks"] == "skipped"
    assert Warehouse(spark, root).current("marts") == before
    assert first.manifest().count() == 3 and second.manifest().count() == 0


def test_negative_price_is_published_with_soft_failures(spark, sf_tiny):
    source = _copy_extracts(sf_tiny)

    # Made-up fault for the test: every price negated.
    def negate(t: pa.Table) -> pa.Table:
        i = t.schema.get_field_index("price")
        return t.set_column(i, "price", pc.negate(t.column("price")))

    _edit(source, "raw_order_items", negate)
    run = _run(spark, source, tempfile.mkdtemp(prefix="wh-"))
    st = _statuses(run)
    assert st["publish"] == "passed"
    assert st["soft_checks"] == "failed"
    soft = read_history(spark, run.history_path, run.run_id).filter(F.col("severity") == "soft")
    failed = {(r.suite, r.column_name) for r in soft.filter(~F.col("success")).collect()}
    assert ("suite_mart_sales", "price") in failed
    assert ("suite_mart_product", "revenue") in failed


def test_missing_extract_is_reported_and_blocks(spark, sf_tiny):
    source = _copy_extracts(sf_tiny)
    os.remove(os.path.join(source, "raw_sellers.parquet"))
    run = _run(spark, source, tempfile.mkdtemp(prefix="wh-"))
    st = _statuses(run)
    assert st["ingest"] == "failed"
    assert all(st[s] == "skipped" for s in STAGES[1:])


@pytest.mark.parametrize("stop_after", ["ingest", "core", "marts", "publish"])
def test_restart_after_stop_matches_uninterrupted_run(spark, sf_tiny, stop_after):
    reference = _run(spark, sf_tiny, tempfile.mkdtemp(prefix="wh-"))
    expected = {r.table_name: r.row_count for r in reference.published_marts().collect()}
    root = tempfile.mkdtemp(prefix="wh-")
    _run(spark, sf_tiny, root, stop_after=stop_after)
    again = _run(spark, sf_tiny, root)
    assert {r.table_name: r.row_count for r in again.published_marts().collect()} == expected
    history = read_history(spark, again.history_path, again.run_id)
    assert history.count() == 108
    assert history.select("suite", "table_name", "check_name", "column_name").distinct().count() == 108
