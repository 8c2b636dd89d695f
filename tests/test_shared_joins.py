"""The facts share their joins, reviews are shuffled only where ids repeat, and a
stopped rebuild goes on with the tables it has published."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from martforge.operators.core import build_core, core_order_reviews, core_order_reviews_apart
from martforge.operators.star import FACTS, all_marts, build_marts
from martforge.plans.refresh import RefreshRun

AS_OF = dt.date(2023, 10, 1)
TIMES = "order_purchase_timestamp string, order_approved_at string, order_delivered_carrier_date string, order_delivered_customer_date string, order_estimated_delivery_date string"


def made_up_extracts(spark) -> dict:
    """Invented rows with repeated and missing keys."""
    day = lambda n: f"2023-01-{n:02d} 10:00:00"
    order = lambda o, c, status, bought=day(1), came=day(9): (o, c, status, bought, None, None, came, day(20))
    rows = {
        "raw_orders": (
            [order("o1", "c1", "delivered"), order("o1", "c1", "delivered"), order("o2", "c2", "delivered", day(2), None), order("o3", "c3", "shipped")]
            + [order("o4", "c4", "canceled"), order("o5", "nobody", "delivered"), order(None, "c1", "delivered"), order("o6", None, "delivered"), order("o7", "c3", None)],
            f"order_id string, customer_id string, order_status string, {TIMES}",
        ),
        "raw_customers": (
            [("c1", "p1", 1, "a", "SP"), ("c2", "p1", 2, "b", "SP"), ("c2", "p2", 3, "c", "RJ"), ("c3", None, 4, "d", "RJ"), ("c4", "p4", 5, "e", "RJ"), (None, "p5", 6, "f", "RJ")],
            "customer_id string, customer_unique_id string, customer_zip_code_prefix bigint, customer_city string, customer_state string",
        ),
        "raw_order_items": (
            [(o, n, "x", "s", day(3), 10.5, 1.0) for o, n in (("o1", 1), ("o1", 2), ("o1", 2), ("o2", 1), ("o4", 1), ("o5", 1), ("o6", 1), (None, 1), ("gone", 1))],
            "order_id string, order_item_id bigint, product_id string, seller_id string, shipping_limit_date string, price double, freight_value double",
        ),
        "raw_order_payments": (
            [(o, 1, "card", 1, 7.25) for o in ("o1", "o1", "o3", None)],
            "order_id string, payment_sequential bigint, payment_type string, payment_installments bigint, payment_value double",
        ),
        "raw_order_reviews": (
            [(r, o, s, None, "made up", day(4), answered) for r, o, s, answered in
             (("r1", "o1", 5, day(5)), ("r1", "o2", 1, day(6)), ("r2", "o1", 4, None), ("r2", "o1", 2, None), ("r3", "o3", 3, day(5)), (None, "o1", 1, day(5)), ("r4", None, 1, day(5)))],
            "review_id string, order_id string, review_score bigint, review_comment_title string, review_comment_message string, review_creation_date string, review_answer_timestamp string",
        ),
    }
    return {name: spark.createDataFrame(*given) for name, given in rows.items()}


def contents(df) -> list[str]:
    return sorted(map(str, df.collect()))


def test_facts_from_shared_joins_are_those_built_alone(spark):
    core = build_core(made_up_extracts(spark))
    alone = build_marts(core, AS_OF)
    with all_marts(core, AS_OF) as together:
        for name in (*FACTS, "dim_customer"):
            assert together[name].schema.simpleString() == alone[name].schema.simpleString()
            assert contents(together[name]) == contents(alone[name]), name
            assert together[name].count() > 0


def test_three_facts_read_the_order_lines_once(spark):
    core = build_core(made_up_extracts(spark))
    seen = spark.sparkContext.accumulator(0)

    def count(_):
        seen.add(1)
        return True

    passes = F.udf(count, "boolean").asNondeterministic()
    items = core["order_items"].coalesce(1).filter(passes("price"))
    tables = {name: items if name == "order_items" else core[name] for name in ("orders", "order_items", "customers", "order_payment", "order_reviews")}
    with all_marts(tables, AS_OF) as marts:
        for name in FACTS:
            marts[name].collect()
    assert seen.value == 9


def test_reviews_with_an_id_of_their_own_stay_in_place(spark):
    raw = made_up_extracts(spark)["raw_order_reviews"]
    assert contents(core_order_reviews_apart(raw)) == contents(core_order_reviews(raw))
    assert core_order_reviews_apart(raw).count() == 4


def test_a_resumed_run_keeps_what_it_has_published(spark, sf_tiny, tmp_path):
    run = lambda **kw: RefreshRun(spark, sf_tiny, str(tmp_path), AS_OF, **kw)
    paths = lambda r, layer: {t.path for t in r.warehouse.current(layer).values()}
    first = run(stop_after="core")
    rows = {r.stage: r.row_count for r in first.run()}
    staged, built = paths(first, "staging"), paths(first, "core")
    again = run(resume=True)
    assert [r.status for r in again.run()] == ["passed"] * 8
    assert {r.stage: r.row_count for r in again.results if r.stage in rows} == rows
    assert (paths(again, "staging"), paths(again, "core")) == (staged, built)
    # Core tables older than the staged extracts are built anew.
    run(stop_after="ingest").run()
    later = run(resume=True, stop_after="core")
    later.run()
    assert not paths(later, "staging") & staged and not paths(later, "core") & built
