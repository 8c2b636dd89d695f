"""Erasing people from a warehouse, against layers built without them."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from martforge.operators.core import build_core
from martforge.operators.erasure import PERSONAL_EXTRACTS, without_people
from martforge.operators.star import build_marts
from martforge.plans.erasure import erase_people, outdated_versions
from martforge.plans.refresh import RefreshRun
from martforge.plans.storage import Warehouse
from martforge.sources.extracts import EXTRACTS, read_extracts

AS_OF = dt.date(2023, 10, 1)


def rows(df) -> Counter:
    return Counter(str(r) for r in df.select(*sorted(df.columns)).collect())


def plain_remaining(spark, extracts, people: set[str]):
    """The extracts without ``people``, filtered on lists in Python."""
    pick = lambda name, column, link, ids: {r[column] for r in extracts[name].collect() if r[link] in ids}
    customers = pick("raw_customers", "customer_id", "customer_unique_id", people)
    orders = pick("raw_orders", "order_id", "customer_id", customers)
    links = {"raw_customers": ("customer_unique_id", people), "raw_orders": ("customer_id", customers)}
    out = {name: extracts[name] for name in EXTRACTS}
    for name in PERSONAL_EXTRACTS:
        link, ids = links.get(name, ("order_id", orders))
        kept = [r for r in extracts[name].collect() if r[link] not in ids]
        out[name] = spark.createDataFrame(kept, extracts[name].schema)
    return out


def test_an_erased_warehouse_equals_one_built_without_these_people(spark, sf_tiny, tmp_path):
    extracts = read_extracts(spark, sf_tiny)
    everyone = sorted({r["customer_unique_id"] for r in extracts["raw_customers"].collect()})
    people = set(everyone[::3])
    asked = spark.createDataFrame([(p,) for p in [*people, None, "nobody"]], "customer_unique_id string")
    run = RefreshRun(spark, sf_tiny, str(tmp_path), AS_OF)
    run.run()

    report = {r["table_name"]: (r["rows_before"], r["rows_after"]) for r in erase_people(run.warehouse, asked).collect()}

    core = build_core(plain_remaining(spark, extracts, people))
    marts = build_marts(core, AS_OF)
    found = {**run.warehouse.tables("core"), **run.warehouse.tables("marts")}
    assert len(found) == len(report) == 17
    for name, df in found.items():
        expected = rows(core[name] if name in core else marts[name])
        assert rows(df) == expected, name
        assert report[name][1] == expected.total()
    assert report["customers"][0] > report["customers"][1] and report["sellers"][0] == report["sellers"][1]

    # Nothing else of them is stored, no withdrawal brings them back, and later loads leave them out.
    assert outdated_versions(run.warehouse) == []
    again = {r["table_name"]: r["rows_after"] for r in erase_people(run.warehouse, asked).collect()}
    assert again == {name: after for name, (_, after) in report.items()}
    later = RefreshRun(spark, sf_tiny, str(tmp_path), AS_OF, run_id="later")
    later.run()
    assert {n: t.row_count for layer in ("core", "marts") for n, t in later.warehouse.current(layer).items()} == again
    later.warehouse.withdraw("marts", "later")
    assert {n: t.row_count for n, t in later.warehouse.current("marts").items()}.items() <= again.items()
    later.warehouse.withdraw("marts", run.run_id)
    assert later.warehouse.current("marts") == {}


def test_rows_of_nobody_stay_and_shared_reviews_stay_for_others(spark):
    # Made-up ids: person p asks; o1 is theirs, o2 another's, and one order names no customer.
    tables = {
        "raw_customers": spark.createDataFrame([("c1", "p"), ("c2", "q"), (None, None)], "customer_id string, customer_unique_id string"),
        "raw_orders": spark.createDataFrame([("o1", "c1"), ("o2", "c2"), ("o3", None)], "order_id string, customer_id string"),
        "raw_order_reviews": spark.createDataFrame([("r", "o1"), ("r", "o2"), ("s", None)], "review_id string, order_id string"),
        "raw_sellers": spark.createDataFrame([("s1",)], "seller_id string"),
    }
    left = without_people(tables, spark.createDataFrame([("p",), ("p",)], "customer_unique_id string"))
    plain = {name: sorted(map(tuple, df.collect()), key=str) for name, df in left.items()}
    assert plain == {
        "raw_customers": [("c2", "q"), (None, None)],
        "raw_orders": [("o2", "c2"), ("o3", None)],
        "raw_order_reviews": [("r", "o2"), ("s", None)],
        "raw_sellers": [("s1",)],
    }


def test_tables_of_several_runs_are_not_mixed(spark, sf_tiny, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    first = RefreshRun(spark, sf_tiny, str(tmp_path), AS_OF, run_id="first", stop_after="core", warehouse=warehouse)
    first.run()
    RefreshRun(spark, sf_tiny, str(tmp_path), AS_OF, run_id="second", stop_after="ingest", warehouse=warehouse).run()
    people = read_extracts(spark, sf_tiny)["raw_customers"].limit(1)
    with pytest.raises(ValueError, match="finish the refresh"):
        erase_people(warehouse, people)
    # The request is noted: the finished refresh leaves this person out.
    rest = RefreshRun(spark, sf_tiny, str(tmp_path), AS_OF, run_id="second", stop_after="core", warehouse=warehouse)
    rest.run()
    gone = people.select("customer_unique_id")
    assert warehouse.tables("core")["customers"].join(gone, "customer_unique_id", "left_semi").isEmpty()
