"""Each check kind passes on clean rows, fails on dirty rows with the right
counts, and passes an empty table; single-check jobs match reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from martforge import queries
from martforge.operators import quality as qc
from martforge.operators import suites


def _one(spark_df, checks, parents=None):
    rows = qc.run_checks("t", spark_df, checks, parents).collect()
    return {(r.check_name, r.column_name): r for r in rows}


def test_unique_counts_rows_and_values(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), ("b",), (None,), (None,)], "v string")
    r = _one(df, [qc.unique("v")])[("unique", "v")]
    assert (r.row_count, r.failing_rows, r.failing_values, r.success) == (6, 3, 1, False)


def test_unique_is_exact_about_case_and_blanks(spark):
    df = spark.createDataFrame([("a",), ("A",), ("a ",)], "v string")
    assert _one(df, [qc.unique("v")])[("unique", "v")].success


def test_unique_combination_nulls_equal_all_null_ignored(spark):
    rows = [("r1", "o1"), ("r1", "o1"), ("r1", None), ("r1", None), (None, None), (None, None)]
    df = spark.createDataFrame(rows, "a string, b string")
    r = _one(df, [qc.unique_combination("a", "b")])[("unique_combination", "a,b")]
    assert (r.row_count, r.failing_rows, r.failing_values) == (6, 4, 2)


def test_not_null_and_between_and_expression(spark):
    df = spark.createDataFrame([(-1,), (0,), (None,), (5,)], "x int")
    got = _one(df, [qc.not_null("x"), qc.between("x", 0), qc.expression("x >= 0")])
    assert got[("not_null", "x")].failing_rows == 1
    assert got[("between", "x")].failing_rows == 1
    assert _one(df, [qc.between("x", 1, 1)])[("between", "x")].failing_rows == 3
    assert _one(df, [qc.between("x", None, 0)])[("between", "x")].failing_rows == 1
    assert got[("expression", "x >= 0")].failing_rows == 1
    assert got[("expression", "x >= 0")].failing_values is None


def test_between_min_equals_max_tests_a_constant(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "x int")
    r = qc.run_checks("t", df, [qc.between("x", 1, 1)]).collect()[0]
    assert (r.failing_rows, r.success) == (1, False)


def test_accepted_values_exact_and_nulls_pass(spark):
    df = spark.createDataFrame(
        [("delivered",), ("Delivered",), ("delivered ",), ("Delivered",), (None,)], "s string"
    )
    r = _one(df, [qc.accepted_values("s", suites.ORDER_STATUSES)])[("accepted_values", "s")]
    assert (r.failing_rows, r.failing_values, r.success) == (3, 2, False)


def test_relationship_counts_child_rows(spark):
    child = spark.createDataFrame([("1",), ("2",), ("2",), (None,)], "k string")
    parent = spark.createDataFrame([("1",)], "id string")
    r = _one(child, [qc.relationship("k", "p", "id")], {"p": parent})[("relationship", "k")]
    assert (r.row_count, r.failing_rows, r.failing_values, r.success) == (4, 2, None, False)


def test_columns_match_any_order_and_extra_fails(spark):
    df = spark.createDataFrame([(1, 2)], "b int, a int")
    assert _one(df, [qc.columns_match(["a", "b"])])[("columns_match", "*")].success
    r = _one(df, [qc.columns_match(["a"])])[("columns_match", "*")]
    assert (r.failing_rows, r.failing_values, r.success) == (None, 1, False)


def test_every_kind_passes_on_an_empty_table(spark):
    df = spark.createDataFrame([], "k string, x int")
    parent = spark.createDataFrame([], "id string")
    checks = [
        qc.not_null("k"),
        qc.unique("k"),
        qc.unique_combination("k", "x"),
        qc.accepted_values("k", ["a"]),
        qc.between("x", 0, 1),
        qc.expression("x >= 0"),
        qc.relationship("k", "p", "id"),
    ]
    rows = qc.run_checks("t", df, checks, {"p": parent}).collect()
    assert len(rows) == len(checks)
    assert all(r.success and r.row_count == 0 for r in rows)
    assert all(r.failing_rows == 0 for r in rows)


def test_suite_sizes():
    assert suites.SUITE_STAGING_ORDERS.check_count == 5
    assert suites.SUITE_CORE.check_count == 46
    assert suites.SUITE_MARTS.check_count == 40
    assert [s.check_count for s in suites.SOFT_SUITES] == [6, 4, 7]
    assert suites.SUITE_INVOICE_CONFORMANCE.check_count == 7


CHECK_JOBS = [
    ("check_not_null", queries.CHECK_NOT_NULL_SQL),
    ("check_unique", queries.CHECK_UNIQUE_SQL),
    ("check_unique_combination", queries.CHECK_UNIQUE_COMBINATION_SQL),
    ("check_accepted_values", queries.CHECK_ACCEPTED_VALUES_SQL),
    ("check_between", queries.CHECK_BETWEEN_SQL),
    ("check_expression", queries.CHECK_EXPRESSION_SQL),
    ("check_relationship", queries.CHECK_RELATIONSHIP_SQL),
    ("suite_staging_orders", queries.SUITE_STAGING_ORDERS_SQL),
    ("suite_invoice_conformance", queries.SUITE_INVOICE_CONFORMANCE_SQL),
]


@pytest.mark.parametrize("name,sql", CHECK_JOBS, ids=[c[0] for c in CHECK_JOBS])
def test_check_job_matches_reference_sql(spark, sf_small, same_rows, name, sql):
    same_rows(getattr(queries, name)(spark, sf_small), sql)


def test_suites_report_every_check_once(spark, sf_small):
    report = queries.suite_core(spark, sf_small)
    assert report.count() == 46
    keys = report.select("suite", "table_name", "check_name", "column_name").distinct().count()
    assert keys == 46
    assert report.filter(F.col("severity") != "strict").count() == 0


@pytest.mark.parametrize(
    "suite",
    [
        suites.SUITE_STAGING_ORDERS,
        suites.SUITE_CORE,
        suites.SUITE_MARTS,
        *suites.SOFT_SUITES,
        suites.SUITE_INVOICE_CONFORMANCE,
    ],
    ids=lambda s: s.name,
)
def test_suite_specs_round_trip_through_json(suite):
    import json

    text = json.dumps(suites.suite_to_spec(suite))
    assert suites.suite_from_spec(json.loads(text)) == suite


def test_suite_spec_rejects_unknown_fields():
    spec = suites.suite_to_spec(suites.SUITE_STAGING_ORDERS)
    spec["tables"][0]["checks"][0]["colour"] = "red"
    with pytest.raises(ValueError):
        suites.suite_from_spec(spec)


def test_keys_that_share_a_hash_do_not_fail(spark, monkeypatch):
    same_hash = lambda *columns: F.lit(1 << 20).cast("bigint")
    monkeypatch.setattr(qc.F, "xxhash64", same_hash)
    df = spark.createDataFrame([("a", 1), ("b", 1), ("b", 2), (None, 3)], "v string, w int")
    got = _one(df, [qc.unique("v"), qc.unique("w"), qc.unique_combination("v", "w")])
    assert [(r.row_count, r.failing_rows, r.failing_values) for r in got.values()] == [(4, 2, 1), (4, 2, 1), (4, 0, 0)]


def test_unique_shuffles_hashes_not_keys(spark):
    """Of keys that don't repeat, only fixed-width hashes are stored and shuffled."""
    df = spark.range(10).select(F.repeat(F.lit("k"), 1000).alias("prefix"), "id").select(F.concat("prefix", "id").alias("v"))
    hashes = qc._repeated_keys(qc._tagged([("t", df, [(0, qc.unique("v"))])]))
    assert [(r["_key"], r["_n"]) for r in hashes.collect()] == [(None, 10)]


def test_a_key_and_what_it_is_the_md5_of_are_judged_apart(spark):
    """Made-up keys: repeated ids under different keys, and one key of two ids."""
    rows = [("a", 1), ("a", 1), ("b", 1), ("b1", 1), ("b", 11), (None, 1), (None, 1), ("c", 2)]
    df = spark.createDataFrame(rows, "id string, n int").withColumn("pk", F.md5(F.concat("id", "n")))
    moved = df.withColumn("pk", F.when(F.col("id") == "a", F.uuid()).otherwise(F.col("pk")))
    for table, expected in ((df, (4, 2)), (moved, (2, 1))):
        checks = [qc.unique_combination("id", "n"), qc.unique("pk", md5_of=["id", "n"])]
        got = _one(table.localCheckpoint(), checks)
        assert (got["unique_combination", "id,n"].failing_rows, got["unique_combination", "id,n"].failing_values) == (4, 2)
        assert (got["unique", "pk"].failing_rows, got["unique", "pk"].failing_values) == expected


def test_a_key_shares_its_hash_with_what_it_is_the_md5_of(spark):
    df = spark.range(10).select(F.col("id").cast("string").alias("v")).withColumn("pk", F.md5("v"))
    tagged = qc._tagged([("t", df, [(0, qc.unique("pk", md5_of=["v"])), (1, qc.unique("v"))])])
    assert (tagged.count(), tagged.filter("_first").count()) == (20, 10)


def test_relationships_to_one_parent_are_counted_apart(spark):
    parent = spark.createDataFrame([("1",), ("2",)], "id string")
    child = spark.createDataFrame([("1", "3"), ("3", "3"), (None, "2")], "a string, b string")
    got = _one(child, [qc.relationship("a", "p", "id"), qc.relationship("b", "p", "id")], {"p": parent})
    assert [(r.row_count, r.failing_rows) for r in (got["relationship", "a"], got["relationship", "b"])] == [(3, 1), (3, 2)]
