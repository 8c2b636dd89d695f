"""Runnable jobs: each takes a session and the folder holding the raw extracts
(``<name>.parquet`` per extract) and returns the job's result as a DataFrame.

These are the entry points a scheduler or notebook calls; the models they
compose live in ``martforge.operators`` and take DataFrames.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from martforge.operators import (
    analytics,
    approx,
    audits,
    baskets,
    dimensions,
    quality,
    rollups,
    suites,
)
from martforge.operators import core as core_models
from martforge.operators.core import CORE_RELATIONS_SQL
from martforge.operators.dimensions import DIMENSIONS_SQL
from martforge.operators.rollups import ORDER_AGGREGATES_SQL, ORDER_ROLLUP_SQL
from martforge.operators.star import FACTS, all_marts, build_marts
from martforge.session import materialised
from martforge.sources.extracts import INVOICES, extract_path, read_extract, read_extracts

# Report date of the registered customer-value jobs; recency counts to it.
AS_OF = dt.date(2023, 10, 1)


def _core(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return core_models.build_core(read_extracts(spark, source_dir))


def _marts(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> dict[str, DataFrame]:
    return build_marts(_core(spark, source_dir), as_of)


# ---- core relations -------------------------------------------------------


def core_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer rows typed and keyed: one per purchase, zip prefix as an integer."""
    return core_models.core_customers(read_extract(spark, source_dir, "raw_customers"))


def core_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders with a hash key, four event timestamps and the estimated delivery date."""
    return core_models.core_orders(read_extract(spark, source_dir, "raw_orders"))


def core_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines, one per unit, with a composite key and two-decimal money."""
    return core_models.core_order_items(read_extract(spark, source_dir, "raw_order_items"))


def core_order_payment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment rows of each order with a composite key; sequence gaps kept."""
    return core_models.core_order_payment(read_extract(spark, source_dir, "raw_order_payments"))


def core_order_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews deduplicated to one row per review id (latest answer wins, unanswered first)."""
    return core_models.core_order_reviews(read_extract(spark, source_dir, "raw_order_reviews"))


def core_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product catalog with whole-number measures; untranslated categories become null."""
    return core_models.core_product(
        read_extract(spark, source_dir, "raw_products"),
        read_extract(spark, source_dir, "category_translation"),
    )


def core_product_category_translation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category translation list keyed by the local name."""
    return core_models.core_product_category_translation(
        read_extract(spark, source_dir, "category_translation")
    )


def core_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sellers with a hash key and the zip prefix as an integer."""
    return core_models.core_sellers(read_extract(spark, source_dir, "raw_sellers"))


def core_geolocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every zip-prefix geolocation point, repeats included, as 8-decimal coordinates."""
    return core_models.core_geolocation(read_extract(spark, source_dir, "raw_geolocation"))


# ---- dimensions and facts -------------------------------------------------


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per person with the address of their greatest customer id."""
    return dimensions.dim_customer(core_customers(spark, source_dir))


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar attributes of every purchase date that occurs."""
    return dimensions.dim_date(core_orders(spark, source_dir))


def dim_geolocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per zip prefix: exact mean point and greatest city and state text."""
    return dimensions.dim_geolocation(core_geolocation(spark, source_dir))


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per product with its category and English category name."""
    return dimensions.dim_product(
        core_product(spark, source_dir), core_product_category_translation(spark, source_dir)
    )


def dim_seller(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per seller with key, city and state."""
    return dimensions.dim_seller(core_sellers(spark, source_dir))


def fct_customers(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """One row per person over purchased orders: orders, spend, items, score, dates and recency."""
    return _marts(spark, source_dir, as_of)["fct_customers"]


def order_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order: payment total, unit count and mean review score, reduced before any join."""
    core = _core(spark, source_dir)
    return rollups.order_rollup(
        core["orders"], core["order_payment"], core["order_items"], core["order_reviews"]
    )


# ---- single checks on raw extracts ---------------------------------------


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews that were never answered."""
    reviews = read_extract(spark, source_dir, "raw_order_reviews")
    return quality.run_checks(
        "raw_order_reviews", reviews, [quality.not_null("review_answer_timestamp")]
    )


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review ids filed more than once."""
    reviews = read_extract(spark, source_dir, "raw_order_reviews")
    return quality.run_checks("raw_order_reviews", reviews, [quality.unique("review_id")])


def check_unique_combination(spark: SparkSession, source_dir: str) -> DataFrame:
    """The same review id filed twice for the same order."""
    reviews = read_extract(spark, source_dir, "raw_order_reviews")
    return quality.run_checks(
        "raw_order_reviews", reviews, [quality.unique_combination("review_id", "order_id")]
    )


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order statuses outside the eight known ones."""
    orders = read_extract(spark, source_dir, "raw_orders")
    return quality.run_checks(
        "raw_orders", orders, [quality.accepted_values("order_status", suites.ORDER_STATUSES)]
    )


def check_between(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment instalments below one."""
    payments = read_extract(spark, source_dir, "raw_order_payments")
    return quality.run_checks(
        "raw_order_payments", payments, [quality.between("payment_installments", 1)]
    )


def check_expression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Negative product weights."""
    products = read_extract(spark, source_dir, "raw_products")
    return quality.run_checks(
        "raw_products", products, [quality.expression("product_weight_g >= 0")]
    )


def check_relationship(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines whose order is missing from the order extract."""
    items = read_extract(spark, source_dir, "raw_order_items")
    orders = read_extract(spark, source_dir, "raw_orders")
    return quality.run_checks(
        "raw_order_items",
        items,
        [quality.relationship("order_id", "raw_orders", "order_id")],
        {"raw_orders": orders},
    )


def check_columns_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order extract has exactly the eight expected columns."""
    orders = read_extract(spark, source_dir, "raw_orders")
    return quality.run_checks(
        "raw_orders", orders, [quality.columns_match(suites.ORDER_EXTRACT_COLUMNS)]
    )


# ---- suites -----------------------------------------------------------------


def suite_staging_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five strict checks on the raw order extract."""
    return suites.run_suite(
        suites.SUITE_STAGING_ORDERS, {"raw_orders": read_extract(spark, source_dir, "raw_orders")}
    )


def suite_core(spark: SparkSession, source_dir: str) -> DataFrame:
    """The strict core suite on the nine core relations. Deduplicated reviews are
    stored first; the others are plain projections, so each check scan reads just
    its columns of the extracts."""
    core = _core(spark, source_dir)
    reviews = materialised({"order_reviews": core["order_reviews"]})
    return suites.run_suite(suites.SUITE_CORE, {**{name: core[name] for name in core}, **reviews})


def suite_marts(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The strict mart suite on the eight materialised mart tables."""
    return suites.run_suite(suites.SUITE_MARTS, materialised(_marts(spark, source_dir, as_of)))


def _facts(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> dict[str, DataFrame]:
    marts = _marts(spark, source_dir, as_of)
    return materialised({name: marts[name] for name in FACTS})


def suite_mart_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The six soft checks on the sales fact, materialised first."""
    marts = _marts(spark, source_dir)
    return suites.run_suite(suites.SUITE_MART_SALES, materialised({"fct_sales": marts["fct_sales"]}))


def suite_mart_customers(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The four soft checks on the customer fact, materialised first."""
    marts = _marts(spark, source_dir, as_of)
    return suites.run_suite(
        suites.SUITE_MART_CUSTOMERS, materialised({"fct_customers": marts["fct_customers"]})
    )


def suite_mart_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """The seven soft checks on the product delivery fact, materialised first."""
    marts = _marts(spark, source_dir)
    return suites.run_suite(
        suites.SUITE_MART_PRODUCT, materialised({"fct_product": marts["fct_product"]})
    )


def suite_invoice_conformance(spark: SparkSession, source_dir: str) -> DataFrame:
    """The seven conformance checks on the flat invoice feed."""
    return suites.run_suite(
        suites.SUITE_INVOICE_CONFORMANCE,
        {"raw_invoices": read_extract(spark, source_dir, "raw_invoices")},
    )


def soft_mart_validation(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The three soft suites on the facts as built (17 checks), appended to a
    validation history; returns the run's rows as stored. Nothing is blocked."""
    from martforge.plans.history import append_history, read_history

    facts_ = _facts(spark, source_dir, as_of)
    history = f"{_fresh_root(spark)}/validation_history"
    run_id = f"soft-{as_of.isoformat()}"
    for suite in suites.SOFT_SUITES:
        append_history(suites.run_suite(suite, facts_), history, run_id)
    return read_history(spark, history, run_id).drop("run_id")


# Reference SQL (DuckDB) for the single-check jobs over the raw extracts.
CHECK_NOT_NULL_SQL = """
SELECT 'raw_order_reviews' AS table_name, 'not_null' AS check_name,
       'review_answer_timestamp' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE review_answer_timestamp IS NULL) AS failing_rows,
       CAST(NULL AS BIGINT) AS failing_values,
       COUNT(*) FILTER (WHERE review_answer_timestamp IS NULL) = 0 AS success
FROM raw_order_reviews
"""

CHECK_UNIQUE_SQL = """
WITH counted AS (SELECT review_id, COUNT(*) AS n FROM raw_order_reviews GROUP BY review_id)
SELECT 'raw_order_reviews' AS table_name, 'unique' AS check_name, 'review_id' AS column_name,
       CAST(COALESCE(SUM(n), 0) AS BIGINT) AS row_count,
       CAST(COALESCE(SUM(n) FILTER (WHERE review_id IS NOT NULL AND n > 1), 0) AS BIGINT) AS failing_rows,
       COUNT(*) FILTER (WHERE review_id IS NOT NULL AND n > 1) AS failing_values,
       COUNT(*) FILTER (WHERE review_id IS NOT NULL AND n > 1) = 0 AS success
FROM counted
"""

CHECK_UNIQUE_COMBINATION_SQL = """
WITH counted AS (
    SELECT review_id, order_id, COUNT(*) AS n FROM raw_order_reviews GROUP BY review_id, order_id
)
SELECT 'raw_order_reviews' AS table_name, 'unique_combination' AS check_name,
       'review_id,order_id' AS column_name, CAST(COALESCE(SUM(n), 0) AS BIGINT) AS row_count,
       CAST(COALESCE(SUM(n) FILTER (WHERE (review_id IS NOT NULL OR order_id IS NOT NULL) AND n > 1), 0)
            AS BIGINT) AS failing_rows,
       COUNT(*) FILTER (WHERE (review_id IS NOT NULL OR order_id IS NOT NULL) AND n > 1) AS failing_values,
       COUNT(*) FILTER (WHERE (review_id IS NOT NULL OR order_id IS NOT NULL) AND n > 1) = 0 AS success
FROM counted
"""

CHECK_ACCEPTED_VALUES_SQL = """
SELECT 'raw_orders' AS table_name, 'accepted_values' AS check_name, 'order_status' AS column_name,
       COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE order_status NOT IN ('delivered', 'shipped', 'invoiced', 'processing',
           'created', 'canceled', 'unavailable', 'approved')) AS failing_rows,
       COUNT(DISTINCT order_status) FILTER (WHERE order_status NOT IN ('delivered', 'shipped',
           'invoiced', 'processing', 'created', 'canceled', 'unavailable', 'approved')) AS failing_values,
       COUNT(*) FILTER (WHERE order_status NOT IN ('delivered', 'shipped', 'invoiced', 'processing',
           'created', 'canceled', 'unavailable', 'approved')) = 0 AS success
FROM raw_orders
"""

CHECK_BETWEEN_SQL = """
SELECT 'raw_order_payments' AS table_name, 'between' AS check_name,
       'payment_installments' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE payment_installments < 1) AS failing_rows,
       CAST(NULL AS BIGINT) AS failing_values,
       COUNT(*) FILTER (WHERE payment_installments < 1) = 0 AS success
FROM raw_order_payments
"""

CHECK_EXPRESSION_SQL = """
SELECT 'raw_products' AS table_name, 'expression' AS check_name,
       'product_weight_g >= 0' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE NOT (product_weight_g >= 0)) AS failing_rows,
       CAST(NULL AS BIGINT) AS failing_values,
       COUNT(*) FILTER (WHERE NOT (product_weight_g >= 0)) = 0 AS success
FROM raw_products
"""

CHECK_RELATIONSHIP_SQL = """
SELECT 'raw_order_items' AS table_name, 'relationship' AS check_name, 'order_id' AS column_name,
       COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE i.order_id IS NOT NULL AND i.order_id NOT IN
           (SELECT order_id FROM raw_orders WHERE order_id IS NOT NULL)) AS failing_rows,
       CAST(NULL AS BIGINT) AS failing_values,
       COUNT(*) FILTER (WHERE i.order_id IS NOT NULL AND i.order_id NOT IN
           (SELECT order_id FROM raw_orders WHERE order_id IS NOT NULL)) = 0 AS success
FROM raw_order_items i
"""


# ---- pipeline jobs ------------------------------------------------------------
# Each registered run works in a fresh warehouse folder under the session's
# checkpoint directory; a production schedule passes its own fixed root instead.


def _fresh_root(spark: SparkSession) -> str:
    import uuid

    from martforge.session import work_root

    return f"{work_root(spark)}/warehouse-{uuid.uuid4().hex[:12]}"


def _run(spark: SparkSession, source_dir: str, stop_after: str | None = None, **kw):
    from martforge.plans.refresh import RefreshRun

    root = kw.pop("root", None) or _fresh_root(spark)
    run = RefreshRun(spark, source_dir, root, AS_OF, stop_after=stop_after, **kw)
    run.run()
    return run


def warehouse_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily rebuild: one row per stage with its status and row count."""
    return _run(spark, source_dir).report()


def raw_extract_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the nine extracts into staging; one row per extract."""
    from martforge.plans.storage import Warehouse
    from martforge.sources.staging import ingest_extracts, ingest_report

    warehouse = Warehouse(spark, _fresh_root(spark))
    return ingest_report(spark, ingest_extracts(warehouse, source_dir, "ingest"))


def _stages(spark: SparkSession, source_dir: str, **kw):
    from martforge.plans.refresh import RefreshRun

    return RefreshRun(spark, source_dir, _fresh_root(spark), AS_OF, **kw)


def core_layer_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the extracts, build and store the nine core relations, then run the
    strict core suite on the stored tables (its verdict gates the marts)."""
    run = _stages(spark, source_dir)
    run.ingest()
    run.build_core_layer()
    run.check("core_checks", suites.SUITE_CORE, run.warehouse.tables("core"))
    current = run.warehouse.current("core")
    return spark.createDataFrame(
        [(name, t.row_count) for name, t in sorted(current.items())],
        "table_name string, row_count bigint",
    )


def mart_layer_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the eight mart tables from stored core relations into new folders,
    run the strict mart suite on them, and publish them only if it passes. No
    mart is built, and no row returned, when the strict core suite fails."""
    run = _stages(spark, source_dir)
    run.ingest()
    run.build_core_layer()
    core = run.check("core_checks", suites.SUITE_CORE, run.warehouse.tables("core"))
    if core.status != "passed":
        return spark.createDataFrame([], "table_name string, row_count bigint")
    run.build_mart_layer()
    verdict = run.check("mart_checks", suites.SUITE_MARTS, run.warehouse.read(run.pending_marts))
    if verdict.status == "passed":
        run.publish()
    return spark.createDataFrame(
        [(name, t.row_count) for name, t in sorted(run.pending_marts.items())],
        "table_name string, row_count bigint",
    )


def publish_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The manifest rows of a run: the three facts once every strict check passed."""
    return _run(spark, source_dir, stop_after="publish").manifest()


def refresh_restart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stop a rebuild after its marts are written (before they are checked and
    published), resume it, and list the published mart tables."""
    first = _run(spark, source_dir, stop_after="marts")
    second = _run(spark, source_dir, root=first.root, resume=True)
    return second.published_marts().drop("run_date")


def warehouse_cleanup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild a warehouse twice and remove what the second run replaced: stored
    versions and rows of every core and mart table that readers find."""
    from martforge.plans.storage import Warehouse

    warehouse = Warehouse(spark, _fresh_root(spark))
    for run_id in ("first", "second"):
        _run(spark, source_dir, root=warehouse.root, run_id=run_id, warehouse=warehouse)
    warehouse.clean_up()
    found = [t for layer in ("core", "marts") for t in warehouse.current(layer).values()]
    return spark.createDataFrame(
        [(t.name, len(warehouse.stored_versions(t.layer, t.name)), t.row_count) for t in found],
        "table_name string, versions bigint, row_count bigint",
    )


def invoice_feed_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the flat invoice feed and return every line as stored: conforming
    ones without reasons, the others with the columns they fail by."""
    from martforge.plans.feeds import load_feed, stored_feed
    from martforge.plans.storage import Warehouse

    warehouse = Warehouse(spark, _fresh_root(spark))
    checks = [check for _, checks in suites.SUITE_INVOICE_CONFORMANCE.tables for check in checks]
    load_feed(warehouse, INVOICES, read_extract(spark, source_dir, INVOICES), checks, "load")
    return stored_feed(warehouse, INVOICES)


INVOICE_FEED_LOAD_SQL = """
SELECT *, list_filter([
    CASE WHEN invoice_no IS NULL THEN 'invoice_no' END,
    CASE WHEN customer_id IS NULL THEN 'customer_id' END,
    CASE WHEN gender NOT IN ('M', 'F', 'U') THEN 'gender' END,
    CASE WHEN quantity < 0 THEN 'quantity' END,
    CASE WHEN unit_price < 0.01 THEN 'unit_price' END,
    CASE WHEN COUNT(*) OVER (PARTITION BY invoice_no, product_id) > 1
              AND (invoice_no IS NOT NULL OR product_id IS NOT NULL) THEN 'invoice_no,product_id' END
], lambda x: x IS NOT NULL) AS reasons
FROM raw_invoices
"""


def validation_history_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run every suite of the rebuild under run id 'r1', retry the whole run,
    and return the run's history (the retry adds no rows)."""
    from martforge.plans.history import read_history

    run = _stages(spark, source_dir, run_id="r1")
    run.validate_all()
    run.validate_all()
    return read_history(spark, run.history_path, "r1")


def validation_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Checks, passed, failed and verdict per suite and table over one run."""
    from martforge.plans.history import read_history
    from martforge.plans.history import validation_summary as summarize

    run = _stages(spark, source_dir)
    run.validate_all()
    return summarize(read_history(spark, run.history_path, run.run_id))


def quality_gate_verdict(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Strict failures per layer and whether later layers are blocked. All three
    strict suites are evaluated on the tables as built, blocked or not."""
    from martforge.plans.history import quality_gate

    core = materialised(core_models.build_core(read_extracts(spark, source_dir), core_models.core_order_reviews_apart))
    with all_marts(core, as_of) as built:
        marts = materialised(built)
    report = (
        suite_staging_orders(spark, source_dir)
        .unionByName(suites.run_suite(suites.SUITE_CORE, core))
        .unionByName(suites.run_suite(suites.SUITE_MARTS, marts))
    )
    return quality_gate(report)


# ---- reports and audits ---------------------------------------------------------



def monthly_category_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered units, orders, revenue and freight per purchase month and English category."""
    marts = _marts(spark, source_dir)
    return analytics.monthly_category_sales(marts["fct_sales"], marts["dim_product"])


def delivery_time_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer state: delivered orders, mean and median delivery days, late orders."""
    return analytics.delivery_time_by_state(
        core_orders(spark, source_dir), core_customers(spark, source_dir)
    )


def payment_mix_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment rows, orders, value and mean instalments per purchase month and type."""
    return analytics.payment_mix_by_month(
        core_order_payment(spark, source_dir), core_orders(spark, source_dir)
    )


def review_score_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews, mean score and low-score share per English category of the order."""
    return analytics.review_score_by_category(
        core_order_reviews(spark, source_dir),
        core_order_items(spark, source_dir),
        dim_product(spark, source_dir),
    )


def customer_rfm_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and spend scores per person and their segment label."""
    return analytics.customer_rfm_segments(fct_customers(spark, source_dir))


def monthly_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active buyers of each first-purchase-month cohort by months since."""
    return analytics.monthly_cohort_retention(
        core_orders(spark, source_dir), core_customers(spark, source_dir)
    )


def open_orders_daily(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Orders bought but not yet delivered, and those overdue, on every calendar date."""
    return analytics.open_orders_daily(core_orders(spark, source_dir), as_of)


def dim_customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every address a person has bought from, with the time it was valid."""
    return dimensions.dim_customer_history(core_customers(spark, source_dir), core_orders(spark, source_dir))


def fact_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines, revenue and freight by the facts that count them."""
    return audits.fact_reconciliation(
        core_order_items(spark, source_dir), core_orders(spark, source_dir), core_customers(spark, source_dir)
    )


def product_dimension_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products whose weight or volume is far from their category's median."""
    return audits.product_dimension_outliers(read_extract(spark, source_dir, "raw_products"))


def order_status_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders per purchase date and status."""
    return analytics.order_status_daily(core_orders(spark, source_dir))


def category_translation_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per raw category: products, whether it translates, and units sold."""
    return analytics.category_translation_coverage(
        read_extract(spark, source_dir, "raw_products"),
        read_extract(spark, source_dir, "category_translation"),
        read_extract(spark, source_dir, "raw_order_items"),
    )


def buyer_address_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """People who bought from more than one address."""
    return analytics.buyer_address_changes(read_extract(spark, source_dir, "raw_customers"))


def shared_review_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review ids filed for several orders and the order deduplication keeps."""
    raw = read_extract(spark, source_dir, "raw_order_reviews")
    return analytics.shared_review_audit(raw, core_models.core_order_reviews(raw))


def payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order: charged (price plus freight) against paid, and whether they match."""
    return analytics.payment_reconciliation(
        core_orders(spark, source_dir),
        core_order_items(spark, source_dir),
        core_order_payment(spark, source_dir),
    )


def geolocation_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Geolocation points more than 300 km from their zip prefix mean point."""
    geo = core_geolocation(spark, source_dir)
    return analytics.geolocation_outliers(geo, dimensions.dim_geolocation(geo))


def city_spelling_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per zip prefix: city spellings before and after normalisation, and the usual one."""
    return analytics.city_spelling_variants(read_extract(spark, source_dir, "raw_geolocation"))


def item_key_collision_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Composite item keys shared by different (order, line) pairs."""
    return audits.item_key_collision_audit(read_extract(spark, source_dir, "raw_order_items"))


def column_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, nulls and exact distinct values of every column of every raw extract."""
    from martforge.sources.extracts import EXTRACTS

    names = list(EXTRACTS) + [INVOICES]
    return audits.column_null_profile({n: read_extract(spark, source_dir, n) for n in names})
BUYER_ADDRESS_CHANGES_SQL = analytics.BUYER_ADDRESS_CHANGES_SQL
ITEM_KEY_COLLISION_AUDIT_SQL = audits.ITEM_KEY_COLLISION_AUDIT_SQL


# ---- approximate summaries and baskets -----------------------------------------------



def approx_daily_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct buyers per purchase date (HyperLogLog++, 1% standard error)."""
    return approx.approx_daily_buyers(
        read_extract(spark, source_dir, "raw_orders"), read_extract(spark, source_dir, "raw_customers")
    )


def approx_top_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sellers holding at least 1% of all order lines, with their line counts."""
    return approx.top_sellers(read_extract(spark, source_dir, "raw_order_items"))


def product_copurchase_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products bought together in at least three orders."""
    return baskets.product_copurchase_pairs(read_extract(spark, source_dir, "raw_order_items"))


PRODUCT_COPURCHASE_PAIRS_SQL = baskets.PRODUCT_COPURCHASE_PAIRS_SQL


# ---- streaming jobs ---------------------------------------------------------------------
# Each registered run streams one extract file from a fresh sink and checkpoint.



def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    base = f"{_fresh_root(spark)}/{name}"
    return f"{base}/sink", f"{base}/checkpoint"


def stream_orders_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the order extract, quarantine bad rows and return the typed good rows."""
    from martforge.streaming import jobs

    sink, checkpoint = _stream_dirs(spark, "orders_ingest")
    jobs.stream_orders_ingest(
        spark, extract_path(source_dir, "raw_orders"), sink, f"{sink}_quarantine", checkpoint
    )
    return spark.read.parquet(sink).drop("_batch_id")


def stream_review_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream reviews in any order and return the per-review winners from the keyed sink."""
    from martforge.streaming import jobs
    from martforge.streaming.sinks import read_keyed

    sink, checkpoint = _stream_dirs(spark, "review_dedup")
    jobs.stream_review_dedup(spark, extract_path(source_dir, "raw_order_reviews"), sink, checkpoint)
    return read_keyed(spark, sink, jobs.REVIEW_COLUMNS)


def stream_daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream order lines and return running delivered units and revenue per purchase date."""
    from martforge.streaming import jobs
    from martforge.streaming.sinks import read_keyed

    sink, checkpoint = _stream_dirs(spark, "daily_sales")
    jobs.stream_daily_sales(
        spark,
        extract_path(source_dir, "raw_order_items"),
        core_orders(spark, source_dir),
        core_customers(spark, source_dir),
        sink,
        checkpoint,
    )
    return read_keyed(spark, sink, jobs.DAILY_SALES_COLUMNS)


def stream_payment_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream payments and return running count and total per order from the keyed sink."""
    from martforge.streaming import jobs
    from martforge.streaming.sinks import read_keyed

    sink, checkpoint = _stream_dirs(spark, "payment_totals")
    jobs.stream_payment_totals(spark, extract_path(source_dir, "raw_order_payments"), sink, checkpoint)
    return read_keyed(spark, sink, jobs.PAYMENT_TOTAL_COLUMNS)


def stream_hourly_orders_watermark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream orders and return hourly counts without rows over two hours late."""
    from martforge.streaming import jobs
    from martforge.streaming.sinks import read_keyed

    sink, checkpoint = _stream_dirs(spark, "hourly_orders")
    jobs.stream_hourly_orders(spark, extract_path(source_dir, "raw_orders"), sink, checkpoint)
    return read_keyed(spark, sink, jobs.HOURLY_ORDER_COLUMNS)


# ---- learned models and clustering -----------------------------------------------------


def review_response_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews, answers and days to answer per score and creation month."""
    return analytics.review_response_time(core_order_reviews(spark, source_dir))


def seller_cancellation_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per seller: orders with its lines that were canceled or unavailable, and the share."""
    return analytics.seller_cancellation_rate(
        core_order_items(spark, source_dir), core_orders(spark, source_dir)
    )


def payment_type_mix_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment rows, orders, value and mean instalments per customer state and type."""
    return analytics.payment_type_mix_by_state(
        core_order_payment(spark, source_dir),
        core_orders(spark, source_dir),
        core_customers(spark, source_dir),
    )


SUITE_STAGING_ORDERS_SQL = suites.SUITE_STAGING_ORDERS_SQL
SUITE_INVOICE_CONFORMANCE_SQL = suites.SUITE_INVOICE_CONFORMANCE_SQL
