"""Approximate summaries stay within their stated bounds of exact answers;
co-purchase pairs equal a brute-force self-join."""

from __future__ import annotations

from martforge import queries


def test_daily_buyers_within_five_percent(spark, sf_small, duck):
    got = {r.purchase_date: r.buyers for r in queries.approx_daily_buyers(spark, sf_small).collect()}
    exact = dict(
        duck.execute(
            """
            SELECT CAST(strptime(o.order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS DATE),
                   COUNT(DISTINCT c.customer_unique_id)
            FROM raw_orders o JOIN raw_customers c ON o.customer_id = c.customer_id GROUP BY 1
            """
        ).fetchall()
    )
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_top_sellers_threshold(spark, sf_small, duck):
    got = {r.seller_id: r.lines for r in queries.approx_top_sellers(spark, sf_small).collect()}
    total = duck.execute("SELECT COUNT(*) FROM raw_order_items").fetchone()[0]
    exact = dict(duck.execute("SELECT seller_id, COUNT(*) FROM raw_order_items GROUP BY 1").fetchall())
    heavy = {s for s, n in exact.items() if n >= 0.01 * total}
    assert heavy <= set(got)
    assert all(exact[s] >= 0.005 * total for s in got)
    assert all(abs(got[s] - exact[s]) <= 0.001 * total for s in got)


def test_copurchase_pairs_match_brute_force(spark, sf_small, same_rows):
    same_rows(queries.product_copurchase_pairs(spark, sf_small), queries.PRODUCT_COPURCHASE_PAIRS_SQL)
