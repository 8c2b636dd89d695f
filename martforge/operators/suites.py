"""The validation suites: which checks run on which table, and how strictly.

A strict suite gates the next layer; a soft suite is recorded and blocks nothing.
Every suite returns the check report with ``suite`` and ``severity`` in front.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.operators.quality import (
    REPORT_COLUMNS,
    Check,
    accepted_values,
    between,
    columns_match,
    expression,
    key,
    not_null,
    relationship,
    run_check_sets,
    unique,
    unique_combination,
)

SUITE_COLUMNS = ("suite", "severity") + REPORT_COLUMNS
SUITE_ORDER = (
    "suite",
    "table_name",
    "check_name",
    "column_name",
    "severity",
    "row_count",
    "failing_rows",
    "failing_values",
    "success",
)

# The eight order statuses of the marketplace.
ORDER_STATUSES = (
    "delivered",
    "shipped",
    "invoiced",
    "processing",
    "created",
    "canceled",
    "unavailable",
    "approved",
)

# The eight columns of the raw order extract.
ORDER_EXTRACT_COLUMNS = (
    "order_id",
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

# The sixteen columns of the flat invoice feed.
INVOICE_COLUMNS = (
    "invoice_no",
    "invoice_date",
    "customer_id",
    "customer_name",
    "gender",
    "product_id",
    "product_name",
    "quantity",
    "unit_price",
    "payment_id",
    "payment_date",
    "payment_method",
    "country",
    "email",
    "signup_date",
    "category",
)


@dataclass(frozen=True)
class Suite:
    """A named list of (table, checks) with one severity."""

    name: str
    severity: str
    tables: tuple[tuple[str, tuple[Check, ...]], ...]

    @property
    def check_count(self) -> int:
        return sum(len(checks) for _, checks in self.tables)


def _suite(name: str, severity: str, tables: Sequence[tuple[str, Sequence[Check]]]) -> Suite:
    return Suite(name, severity, tuple((t, tuple(cs)) for t, cs in tables))


SUITE_STAGING_ORDERS = _suite(
    "suite_staging_orders",
    "strict",
    [
        (
            "raw_orders",
            [
                columns_match(ORDER_EXTRACT_COLUMNS),
                *key("order_id"),
                not_null("customer_id"),
                accepted_values("order_status", ORDER_STATUSES),
            ],
        )
    ],
)

SUITE_CORE = _suite(
    "suite_core",
    "strict",
    [
        ("customers", [*key("customer_pk", md5_of=["customer_id"]), *key("customer_id"), not_null("customer_unique_id")]),
        (
            "orders",
            [
                *key("order_pk", md5_of=["order_id"]),
                *key("order_id"),
                not_null("customer_id"),
                not_null("order_status"),
                accepted_values("order_status", ORDER_STATUSES),
            ],
        ),
        ("product", [*key("product_pk", md5_of=["product_id"]), *key("product_id"), expression("product_weight_g >= 0")]),
        ("sellers", [*key("seller_pk", md5_of=["seller_id"]), *key("seller_id")]),
        (
            "order_items",
            [
                unique_combination("order_id", "order_item_id"),
                *key("order_item_pk", md5_of=["order_id", "order_item_id"]),
                not_null("order_id"),
                not_null("order_item_id"),
                not_null("product_id"),
                not_null("seller_id"),
            ],
        ),
        (
            "order_payment",
            [
                unique_combination("order_id", "payment_sequential"),
                *key("order_payment_pk", md5_of=["order_id", "payment_sequential"]),
                not_null("order_id"),
            ],
        ),
        (
            "order_reviews",
            [
                unique_combination("review_id", "order_id"),
                *key("review_pk", md5_of=["review_id"]),
                *key("review_id"),
                not_null("order_id"),
                not_null("review_score"),
                accepted_values("review_score", (1, 2, 3, 4, 5)),
            ],
        ),
        ("geolocation", [not_null("geolocation_zip_code_prefix")]),
        (
            "product_category_translation",
            [
                *key("product_category_pk", md5_of=["product_category_name"]),
                *key("product_category_name"),
                not_null("product_category_name_english"),
            ],
        ),
    ],
)


def _fk(column: str, dim: str, field: str) -> list[Check]:
    return [not_null(column), relationship(column, dim, field)]


SUITE_MARTS = _suite(
    "suite_marts",
    "strict",
    [
        ("dim_customer", [*key("customer_key", md5_of=["customer_unique_id"]), *key("customer_unique_id")]),
        ("dim_date", [*key("date_key")]),
        ("dim_geolocation", [*key("geolocation_key", md5_of=["geolocation_zip_code_prefix"]), *key("geolocation_zip_code_prefix")]),
        ("dim_product", [*key("product_key", md5_of=["product_id"]), *key("product_id")]),
        ("dim_seller", [*key("seller_key", md5_of=["seller_id"]), *key("seller_id")]),
        (
            "fct_customers",
            [
                *key("customer_key"),
                relationship("customer_key", "dim_customer", "customer_key"),
                relationship("first_order_date_key", "dim_date", "date_key"),
                relationship("last_order_date_key", "dim_date", "date_key"),
            ],
        ),
        (
            "fct_sales",
            [
                *_fk("customer_key", "dim_customer", "customer_key"),
                *_fk("product_key", "dim_product", "product_key"),
                *_fk("seller_key", "dim_seller", "seller_key"),
                *_fk("order_date_key", "dim_date", "date_key"),
                not_null("order_id"),
            ],
        ),
        (
            "fct_product",
            [
                *key("product_performance_pk"),
                *_fk("product_key", "dim_product", "product_key"),
                *_fk("seller_key", "dim_seller", "seller_key"),
                *_fk("order_date_key", "dim_date", "date_key"),
            ],
        ),
    ],
)

SUITE_MART_SALES = _suite(
    "suite_mart_sales",
    "soft",
    [
        (
            "fct_sales",
            [
                not_null("order_id"),
                not_null("order_date_key"),
                not_null("customer_key"),
                not_null("product_key"),
                not_null("seller_key"),
                between("price", 0),
            ],
        )
    ],
)

SUITE_MART_CUSTOMERS = _suite(
    "suite_mart_customers",
    "soft",
    [("fct_customers", [*key("customer_key"), between("total_orders", 0), between("total_spent", 0)])],
)

SUITE_MART_PRODUCT = _suite(
    "suite_mart_product",
    "soft",
    [
        (
            "fct_product",
            [
                *key("product_performance_pk"),
                not_null("product_key"),
                not_null("seller_key"),
                not_null("order_date_key"),
                between("revenue", 0),
                between("units_sold", 1, 1),
            ],
        )
    ],
)

SUITE_INVOICE_CONFORMANCE = _suite(
    "suite_invoice_conformance",
    "soft",
    [
        (
            "raw_invoices",
            [
                columns_match(INVOICE_COLUMNS),
                not_null("invoice_no"),
                not_null("customer_id"),
                accepted_values("gender", ("M", "F", "U")),
                between("quantity", 0),
                between("unit_price", 0.01),
                unique_combination("invoice_no", "product_id"),
            ],
        )
    ],
)

SOFT_SUITES = (SUITE_MART_SALES, SUITE_MART_CUSTOMERS, SUITE_MART_PRODUCT)


def run_suite(suite: Suite, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Evaluate every check of ``suite`` on ``tables`` (keyed by table name;
    relationship parents are looked up in the same mapping)."""
    sets = [(table_name, tables[table_name], checks) for table_name, checks in suite.tables]
    return (
        run_check_sets(sets, tables)
        .withColumn("suite", F.lit(suite.name))
        .withColumn("severity", F.lit(suite.severity))
        .select(*SUITE_ORDER)
    )


# ---- suites as configuration ---------------------------------------------------------

_CHECK_FIELDS = ("columns", "values", "min_value", "max_value", "predicate", "parent", "parent_field", "md5_of")


def check_to_spec(check: Check) -> dict:
    """A check as a JSON-ready dict, omitting empty fields."""
    spec: dict = {"kind": check.kind}
    for name in _CHECK_FIELDS:
        value = getattr(check, name)
        if value not in (None, ()):
            spec[name] = list(value) if isinstance(value, tuple) else value
    return spec


def check_from_spec(spec: dict) -> Check:
    fields = {k: (tuple(v) if isinstance(v, list) else v) for k, v in spec.items() if k != "kind"}
    unknown = set(fields) - set(_CHECK_FIELDS)
    if unknown:
        raise ValueError(f"unknown check fields: {sorted(unknown)}")
    return Check(spec["kind"], **fields)


def suite_to_spec(suite: Suite) -> dict:
    """A suite as a JSON-ready dict: name, severity and checks per table."""
    return {
        "name": suite.name,
        "severity": suite.severity,
        "tables": [
            {"table": table, "checks": [check_to_spec(c) for c in checks]}
            for table, checks in suite.tables
        ],
    }


def suite_from_spec(spec: dict) -> Suite:
    """Build a suite from ``suite_to_spec``'s shape (e.g. loaded from JSON)."""
    if spec.get("severity") not in ("strict", "soft"):
        raise ValueError("severity must be 'strict' or 'soft'")
    return _suite(
        spec["name"],
        spec["severity"],
        [(t["table"], [check_from_spec(c) for c in t["checks"]]) for t in spec["tables"]],
    )


# Reference SQL (DuckDB) for the two suites on raw extracts, over the extracts
# registered as views under their names.
SUITE_STAGING_ORDERS_SQL = """
WITH counted AS (SELECT order_id, COUNT(*) AS n FROM raw_orders GROUP BY order_id),
totals AS (SELECT COUNT(*) AS rows FROM raw_orders),
bad_status AS (
    SELECT COUNT(*) AS rows_out, COUNT(DISTINCT order_status) AS values_out FROM raw_orders
    WHERE order_status NOT IN ('delivered', 'shipped', 'invoiced', 'processing', 'created',
                               'canceled', 'unavailable', 'approved')
)
SELECT 'suite_staging_orders' AS suite, 'raw_orders' AS table_name, check_name, column_name,
       'strict' AS severity, row_count, failing_rows, failing_values,
       COALESCE(CASE WHEN check_name = 'columns_match' THEN failing_values ELSE failing_rows END, 0) = 0
           AS success
FROM (
    SELECT 'columns_match' AS check_name, '*' AS column_name, (SELECT rows FROM totals) AS row_count,
           CAST(NULL AS BIGINT) AS failing_rows,
           CAST((SELECT COUNT(*) FROM information_schema.columns WHERE table_name = 'raw_orders'
                 AND column_name NOT IN ('order_id', 'customer_id', 'order_status',
                     'order_purchase_timestamp', 'order_approved_at', 'order_delivered_carrier_date',
                     'order_delivered_customer_date', 'order_estimated_delivery_date'))
                + 8 - (SELECT COUNT(*) FROM information_schema.columns WHERE table_name = 'raw_orders'
                 AND column_name IN ('order_id', 'customer_id', 'order_status',
                     'order_purchase_timestamp', 'order_approved_at', 'order_delivered_carrier_date',
                     'order_delivered_customer_date', 'order_estimated_delivery_date')) AS BIGINT)
               AS failing_values
    UNION ALL
    SELECT 'unique', 'order_id', (SELECT rows FROM totals),
           CAST(COALESCE(SUM(n) FILTER (WHERE order_id IS NOT NULL AND n > 1), 0) AS BIGINT),
           COUNT(*) FILTER (WHERE order_id IS NOT NULL AND n > 1)
    FROM counted
    UNION ALL
    SELECT 'not_null', 'order_id', COUNT(*), COUNT(*) FILTER (WHERE order_id IS NULL), NULL
    FROM raw_orders
    UNION ALL
    SELECT 'not_null', 'customer_id', COUNT(*), COUNT(*) FILTER (WHERE customer_id IS NULL), NULL
    FROM raw_orders
    UNION ALL
    SELECT 'accepted_values', 'order_status', (SELECT rows FROM totals), rows_out, values_out
    FROM bad_status
)
"""

SUITE_INVOICE_CONFORMANCE_SQL = """
WITH totals AS (SELECT COUNT(*) AS rows FROM raw_invoices),
pairs AS (
    SELECT invoice_no, product_id, COUNT(*) AS n FROM raw_invoices GROUP BY invoice_no, product_id
)
SELECT 'suite_invoice_conformance' AS suite, 'raw_invoices' AS table_name, check_name,
       column_name, 'soft' AS severity, row_count, failing_rows, failing_values,
       COALESCE(CASE WHEN check_name = 'columns_match' THEN failing_values ELSE failing_rows END, 0) = 0
           AS success
FROM (
    SELECT 'columns_match' AS check_name, '*' AS column_name, (SELECT rows FROM totals) AS row_count,
           CAST(NULL AS BIGINT) AS failing_rows,
           CAST((SELECT COUNT(*) FROM information_schema.columns WHERE table_name = 'raw_invoices'
                 AND column_name NOT IN ('invoice_no', 'invoice_date', 'customer_id', 'customer_name', 'gender', 'product_id', 'product_name', 'quantity', 'unit_price', 'payment_id', 'payment_date', 'payment_method', 'country', 'email', 'signup_date', 'category'))
                + 16 - (SELECT COUNT(*) FROM information_schema.columns
                        WHERE table_name = 'raw_invoices' AND column_name IN ('invoice_no', 'invoice_date', 'customer_id', 'customer_name', 'gender', 'product_id', 'product_name', 'quantity', 'unit_price', 'payment_id', 'payment_date', 'payment_method', 'country', 'email', 'signup_date', 'category')) AS BIGINT)
               AS failing_values
    UNION ALL
    SELECT 'not_null', 'invoice_no', COUNT(*), COUNT(*) FILTER (WHERE invoice_no IS NULL), NULL
    FROM raw_invoices
    UNION ALL
    SELECT 'not_null', 'customer_id', COUNT(*), COUNT(*) FILTER (WHERE customer_id IS NULL), NULL
    FROM raw_invoices
    UNION ALL
    SELECT 'accepted_values', 'gender', COUNT(*),
           COUNT(*) FILTER (WHERE gender NOT IN ('M', 'F', 'U')),
           COUNT(DISTINCT gender) FILTER (WHERE gender NOT IN ('M', 'F', 'U'))
    FROM raw_invoices
    UNION ALL
    SELECT 'between', 'quantity', COUNT(*), COUNT(*) FILTER (WHERE quantity < 0), NULL
    FROM raw_invoices
    UNION ALL
    SELECT 'between', 'unit_price', COUNT(*), COUNT(*) FILTER (WHERE unit_price < 0.01), NULL
    FROM raw_invoices
    UNION ALL
    SELECT 'unique_combination', 'invoice_no,product_id', (SELECT rows FROM totals),
           CAST(COALESCE(SUM(n) FILTER (WHERE (invoice_no IS NOT NULL OR product_id IS NOT NULL)
                                        AND n > 1), 0) AS BIGINT),
           COUNT(*) FILTER (WHERE (invoice_no IS NOT NULL OR product_id IS NOT NULL) AND n > 1)
    FROM pairs
)
"""
