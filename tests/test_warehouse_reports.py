"""Address history, open orders, load comparison and catalog reports against
plain Python over the same extracts."""

from __future__ import annotations

import datetime as dt
import statistics
from collections import Counter, defaultdict
from decimal import Decimal

import duckdb
import pytest

from martforge import queries
from martforge.operators.changes import keyed_changes, unkeyed_changes

DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module")
def rows(sf_small):
    """All rows of an extract, as plain dictionaries."""

    def read(name: str) -> list[dict]:
        found = duckdb.sql(f"SELECT * FROM read_parquet('{sf_small}/{name}.parquet')")
        return [dict(zip(found.columns, row)) for row in found.fetchall()]

    return read


def time(text: str | None) -> dt.datetime | None:
    return text and dt.datetime.fromisoformat(text)


def test_address_history(spark, sf_small, rows):
    bought = {o["customer_id"]: time(o["order_purchase_timestamp"]) for o in rows("raw_orders")}
    people = defaultdict(list)
    for c in rows("raw_customers"):
        if c["customer_id"] in bought:
            people[c["customer_unique_id"]].append((bought[c["customer_id"]], c["customer_id"], c["customer_zip_code_prefix"], c["customer_city"]))
    expected = []
    for person, purchases in people.items():
        purchases.sort()
        versions = [p for before, p in zip([None, *purchases], purchases) if before is None or before[2] != p[2]]
        ends = [p[0] for p in versions[1:]] + [None]
        expected += [(person, k, p[2], p[3], p[0], end, end is None) for k, (p, end) in enumerate(zip(versions, ends), 1)]
    columns = ("customer_unique_id", "version", "customer_zip_code_prefix", "customer_city", "valid_from", "valid_to", "is_current")
    got = [tuple(r[c] for c in columns) for r in queries.dim_customer_history(spark, sf_small).collect()]
    assert sorted(got, key=lambda r: r[:2]) == sorted(expected, key=lambda r: r[:2])
    assert any(r[1] > 2 for r in got)


def test_return_to_an_earlier_address_starts_a_version(spark):
    """Made-up purchases: from one zip, another, and the first again in other spelling."""
    from martforge.operators.dimensions import dim_customer_history

    places = [("a", 1, "X"), ("b", 1, "x "), ("c", 2, "Y"), ("d", 1, "x")]
    customers = spark.createDataFrame([(c, "p", z, city, "S") for c, z, city in places], "customer_id string, customer_unique_id string, customer_zip_code_prefix int, customer_city string, customer_state string")
    times = [(c, dt.datetime(2023, 1, 1 + max(0, k - 1))) for k, (c, *_) in enumerate(places)]
    orders = spark.createDataFrame(times, "customer_id string, order_purchase_timestamp timestamp_ntz")
    got = [(r["version"], r["customer_city"], r["is_current"]) for r in dim_customer_history(customers, orders).collect()]
    assert sorted(got) == [(1, "X", False), (2, "Y", False), (3, "x", True)]


def test_open_orders(spark, sf_small, rows):
    as_of = dt.date(2023, 10, 1)
    open_, overdue, first = Counter(), Counter(), as_of
    for o in rows("raw_orders"):
        day, end = time(o["order_purchase_timestamp"]).date(), time(o["order_delivered_customer_date"])
        first = min(first, day)
        if o["order_status"] in ("canceled", "unavailable", "created") or (o["order_status"] == "delivered" and not end):
            continue
        last = end.date() - DAY if end else as_of
        while day <= last:
            open_[day] += 1
            overdue[day] += time(o["order_estimated_delivery_date"]).date() < day
            day += DAY
    days = [first + k * DAY for k in range((as_of - first).days + 1)]
    got = sorted(tuple(r) for r in queries.open_orders_daily(spark, sf_small).collect())
    assert got == [(day, open_[day], overdue[day]) for day in days]
    assert sum(overdue.values()) > 0


def test_product_outliers(spark, sf_small, rows):
    values = defaultdict(dict)
    for p in rows("raw_products"):
        sides = [p[f"product_{side}_cm"] for side in ("length", "height", "width")]
        measures = {"weight_g": p["product_weight_g"], "volume_cm3": None if None in sides else sides[0] * sides[1] * sides[2]}
        for measure, value in measures.items():
            if p["product_category_name"] is not None and value is not None:
                values[p["product_category_name"], measure][p["product_id"]] = int(value)
    expected = set()
    for (category, measure), found in values.items():
        middle = statistics.median_low(found.values())
        expected |= {(i, measure, category, v, middle) for i, v in found.items() if v > 10 * middle or 10 * v < middle}
    got = queries.product_dimension_outliers(spark, sf_small).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected) > 0


def test_changes_between_loads(spark):
    """Made-up loads with nulls, repeated rows and values that swap columns."""
    schema = "k int, a string, b string"
    old = spark.createDataFrame([(1, "x", None), (2, "x", None), (3, None, None), (4, "q", "q")], schema)
    new = spark.createDataFrame([(1, "x", None), (2, None, "x"), (3, None, None), (5, "q", "q"), (6, "", None)], schema)
    assert tuple(keyed_changes(new, old, ["k"]).first()) == (2, 1, 1, 2)
    rows = lambda *n: spark.createDataFrame([("x", None)] * n[0] + [(None, "x")] * n[1] + [(None, None)] * n[2], "a string, b string")
    assert tuple(unkeyed_changes(rows(3, 1, 2), rows(1, 4, 2)).first()) == (2, 3, None, 4)
    assert tuple(unkeyed_changes(rows(0, 0, 0), rows(0, 0, 0)).first()) == (0, 0, None, 0)
