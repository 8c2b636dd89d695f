"""The customer fact and its segments, recomputed from the raw extracts order by
order in plain Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal
from hashlib import md5
from statistics import mean

import pyarrow.parquet as pq
import pytest

from martforge import queries


def extract(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def test_customer_fact_from_raw_orders(spark, sf_tiny):
    person = {c["customer_id"]: c["customer_unique_id"] for c in extract(sf_tiny, "raw_customers")}
    bought = defaultdict(list)
    for order in extract(sf_tiny, "raw_orders"):
        if order["order_status"] not in {"created", "canceled", "unavailable"}:
            bought[person[order["customer_id"]]].append(order)
    paid, units, scores = defaultdict(Decimal), defaultdict(int), defaultdict(list)
    for payment in extract(sf_tiny, "raw_order_payments"):
        paid[payment["order_id"]] += Decimal(str(payment["payment_value"]))
    for item in extract(sf_tiny, "raw_order_items"):
        units[item["order_id"]] += 1
    for review in queries.core_order_reviews(spark, sf_tiny).collect():
        scores[review["order_id"]].append(review["review_score"])

    facts = {r["customer_key"]: r for r in queries.fct_customers(spark, sf_tiny).collect()}
    segments = {r["customer_key"]: r for r in queries.customer_rfm_segments(spark, sf_tiny).collect()}
    assert len(facts) == len(segments) == len(bought)
    for who, orders in bought.items():
        key = md5(who.encode()).hexdigest()
        got, segment = facts[key], segments[key]
        ids = [o["order_id"] for o in orders]
        last = max(o["order_purchase_timestamp"] for o in orders)[:10]
        days = (queries.AS_OF - dt.date.fromisoformat(last)).days
        spent = sum((paid[i] for i in ids), Decimal(0))
        reviewed = [mean(scores[i]) for i in ids if scores[i]]
        assert got["total_orders"] == len(orders)
        assert got["total_spent"] == spent
        assert got["total_items_purchased"] == sum(units[i] for i in ids)
        assert got["avg_review_score"] == (pytest.approx(mean(reviewed)) if reviewed else None)
        assert got["last_order_date_key"] == int(last.replace("-", ""))
        assert got["days_since_last_purchase"] == days
        assert segment["recency"] == 3 - (days > 90) - (days > 365)
        assert segment["frequency"] == min(len(orders), 3)
        assert segment["monetary"] == 1 + (spent >= 100) + (spent >= 500)
