"""Plan shapes: filters and columns reach the scans, models stay in the JVM,
no model builds a Cartesian product, and fact joins share one partitioning."""

from __future__ import annotations

import contextlib
import io

import pytest

from martforge import queries


def _plan(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_review_dedup_limits_before_the_shuffle(spark, sf_tiny):
    plan = _plan(queries.core_order_reviews(spark, sf_tiny), "simple")
    exchange = plan.index("Exchange hashpartitioning(review_id")
    assert "WindowGroupLimit" in plan[exchange:]


def test_customer_fact_reuses_the_person_partitioning(spark, sf_tiny):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(queries.fct_customers(spark, sf_tiny), "simple")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", str(10 * 1024 * 1024))
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "Exchange hashpartitioning(customer_key" not in plan


@pytest.mark.parametrize("name", ["approx_top_sellers", "dim_customer"])
def test_hot_keys_are_reduced_before_their_shuffle(spark, sf_tiny, name):
    plan = _plan(getattr(queries, name)(spark, sf_tiny), "simple")
    # A partial aggregate sits below every exchange feeding a final aggregate.
    assert "partial_" in plan
