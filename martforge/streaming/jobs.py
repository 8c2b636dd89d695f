"""The streaming jobs. Each takes the source path, a sink path and a checkpoint
path. By default a job drains what is available (``availableNow``) and returns;
with ``every`` it keeps running on a processing-time trigger and returns the
running query.

Run again with the same checkpoint, a job continues where it stopped: the
source offsets and aggregation state are in the checkpoint, and the sinks are
idempotent per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions import date_key, hash_key, parse_timestamp, to_money
from martforge.operators.core import core_order_items, typed_reviews
from martforge.operators.facts import DELIVERED
from martforge.operators.suites import ORDER_STATUSES
from martforge.streaming.sinks import append_batch, upsert
from martforge.streaming.sources import read_stream

ORDERS_SCHEMA = (
    "order_id string, customer_id string, order_status string, "
    "order_purchase_timestamp string, order_approved_at string, "
    "order_delivered_carrier_date string, order_delivered_customer_date string, "
    "order_estimated_delivery_date string"
)
REVIEWS_SCHEMA = (
    "review_id string, order_id string, review_score bigint, review_comment_title string, "
    "review_comment_message string, review_creation_date string, review_answer_timestamp string"
)
ITEMS_SCHEMA = (
    "order_id string, order_item_id bigint, product_id string, seller_id string, "
    "shipping_limit_date string, price double, freight_value double"
)
PAYMENTS_SCHEMA = (
    "order_id string, payment_sequential bigint, payment_type string, "
    "payment_installments bigint, payment_value double"
)

REVIEW_COLUMNS = (
    "review_pk",
    "review_id",
    "order_id",
    "review_score",
    "review_comment_title",
    "review_comment_message",
    "review_creation_date",
    "review_answer_timestamp",
)
DAILY_SALES_COLUMNS = ("order_date_key", "units", "revenue")
HOURLY_ORDER_COLUMNS = ("hour_start", "orders")
PAYMENT_TOTAL_COLUMNS = ("order_id", "payments", "total")

TIME_COLUMNS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)
TIME_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def _drain(stream_writer, every: str | None = None):
    """Start the query. By default it drains what is available and stops
    (a scheduled catch-up run); with ``every`` (e.g. '1 minute') it keeps
    running on that processing-time trigger and the query handle is returned."""
    if every:
        return stream_writer.trigger(processingTime=every).start()
    query = stream_writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


# ---- orders ingest with quarantine -------------------------------------------------


def order_problems(df: DataFrame) -> F.Column:
    """Why a raw order row is bad, or null when it is good."""
    reasons = [
        F.when(F.col("order_id").isNull(), F.lit("order_id is null")),
        F.when(F.col("customer_id").isNull(), F.lit("customer_id is null")),
        F.when(
            F.col("order_status").isNull() | ~F.col("order_status").isin(*ORDER_STATUSES),
            F.lit("unknown order_status"),
        ),
    ]
    for c in TIME_COLUMNS:
        text = F.col(c)
        parsed = F.expr(f"try_cast(`{c}` AS timestamp_ntz)")
        bad = text.isNotNull() & (~text.rlike(TIME_TEXT) | parsed.isNull())
        reasons.append(F.when(bad, F.lit(f"{c} does not parse")))
    return F.concat_ws("; ", *reasons)


def typed_orders(df: DataFrame) -> DataFrame:
    return df.select(
        hash_key("order_id").alias("order_pk"),
        "order_id",
        "customer_id",
        "order_status",
        *[parse_timestamp(c).alias(c) for c in TIME_COLUMNS[:-1]],
        F.to_date(parse_timestamp("order_estimated_delivery_date")).alias(
            "order_estimated_delivery_date"
        ),
    )


def stream_orders_ingest(
    spark: SparkSession,
    source: str,
    sink_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    every: str | None = None,
):
    """Validate order rows as they arrive; bad rows go to the quarantine with
    their raw text and a reason, good rows are typed and appended to the sink."""
    raw = read_stream(spark, source, ORDERS_SCHEMA, max_files_per_trigger)
    checked = raw.withColumn("_reason", order_problems(raw))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        good = batch.filter(F.col("_reason") == "")
        bad = batch.filter(F.col("_reason") != "").withColumnRenamed("_reason", "reason")
        append_batch(typed_orders(good), sink_path, batch_id)
        append_batch(bad, quarantine_path, batch_id)
        batch.unpersist()

    return _drain(
        checked.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_path),
        every,
    )


# ---- review deduplication ------------------------------------------------------------


def _micros(c: str) -> F.Column:
    return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `{c}`)")


def review_rank_key(df: DataFrame) -> F.Column:
    """A struct whose minimum is the row core deduplication keeps: never
    answered first, then latest answer, lowest order id, latest creation,
    lowest score, then title and message (null first)."""
    return F.struct(
        F.col("review_answer_timestamp").isNotNull().alias("answered"),
        (-_micros("review_answer_timestamp")).alias("answer_desc"),
        F.col("order_id"),
        (-_micros("review_creation_date")).alias("creation_desc"),
        F.col("review_score"),
        F.col("review_comment_title"),
        F.col("review_comment_message"),
        F.col("review_creation_date"),
        F.col("review_answer_timestamp"),
    )


def stream_review_dedup(
    spark: SparkSession,
    source: str,
    sink_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    every: str | None = None,
):
    """Keep the winning row per review id while review rows arrive in any order.

    The winner per id is a streaming ``min`` over ``review_rank_key`` (state in
    the checkpoint); each micro-batch upserts the ids whose winner changed.
    """
    raw = read_stream(spark, source, REVIEWS_SCHEMA, max_files_per_trigger)
    typed = typed_reviews(raw).filter(F.col("review_id").isNotNull())
    winners = typed.groupBy("review_id").agg(F.min(review_rank_key(typed)).alias("w")).select(
        hash_key("review_id").alias("review_pk"),
        "review_id",
        F.col("w.order_id").alias("order_id"),
        F.col("w.review_score").alias("review_score"),
        F.col("w.review_comment_title").alias("review_comment_title"),
        F.col("w.review_comment_message").alias("review_comment_message"),
        F.col("w.review_creation_date").alias("review_creation_date"),
        F.col("w.review_answer_timestamp").alias("review_answer_timestamp"),
    )
    return _drain(
        winners.writeStream.outputMode("update")
        .foreachBatch(lambda batch, _id: upsert(batch, sink_path, ["review_id"]))
        .option("checkpointLocation", checkpoint_path),
        every,
    )


# ---- running totals --------------------------------------------------------------------


def stream_daily_sales(
    spark: SparkSession,
    lines_source: str,
    orders: DataFrame,
    customers: DataFrame,
    sink_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    every: str | None = None,
):
    """Running delivered units and revenue per purchase date. Order lines
    stream in; orders and customers are read whole and joined to each batch.
    No watermark: a line arriving months late still updates its date."""
    lines = core_order_items(read_stream(spark, lines_source, ITEMS_SCHEMA, max_files_per_trigger))
    delivered = (
        orders.filter(F.col("order_status") == DELIVERED)
        .join(customers.select("customer_id"), "customer_id", "left_semi")
        .select("order_id", date_key("order_purchase_timestamp").alias("order_date_key"))
    )
    totals = (
        lines.join(delivered, "order_id")
        .groupBy("order_date_key")
        .agg(F.count(F.lit(1)).alias("units"), F.sum("price").cast("decimal(20,2)").alias("revenue"))
    )
    return _drain(
        totals.writeStream.outputMode("update")
        .foreachBatch(lambda batch, _id: upsert(batch, sink_path, ["order_date_key"]))
        .option("checkpointLocation", checkpoint_path),
        every,
    )


def stream_payment_totals(
    spark: SparkSession,
    source: str,
    sink_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    every: str | None = None,
):
    """Running payment count and total per order, upserted by order id."""
    payments = read_stream(spark, source, PAYMENTS_SCHEMA, max_files_per_trigger)
    totals = payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum(to_money("payment_value")).cast("decimal(20,2)").alias("total"),
    )
    return _drain(
        totals.writeStream.outputMode("update")
        .foreachBatch(lambda batch, _id: upsert(batch, sink_path, ["order_id"]))
        .option("checkpointLocation", checkpoint_path),
        every,
    )


def stream_hourly_orders(
    spark: SparkSession,
    source: str,
    sink_path: str,
    checkpoint_path: str,
    lateness: str = "2 hours",
    max_files_per_trigger: int | None = None,
    every: str | None = None,
):
    """Orders per purchase hour, dropping rows that arrive more than
    ``lateness`` behind the latest purchase time seen. Each micro-batch upserts
    the hours it changed, so hours that are still open are counted too.

    Spark judges lateness against the watermark in force at the previous
    micro-batch, so a row is dropped once it is behind that watermark."""
    raw = read_stream(spark, source, ORDERS_SCHEMA, max_files_per_trigger)
    timed = raw.select(parse_timestamp("order_purchase_timestamp").cast("timestamp").alias("purchased"))
    hourly = (
        timed.withWatermark("purchased", lateness)
        .groupBy(F.window("purchased", "1 hour"))
        .agg(F.count(F.lit(1)).alias("orders"))
        .select(F.col("window.start").alias("hour_start"), "orders")
    )
    return _drain(
        hourly.writeStream.outputMode("update")
        .foreachBatch(lambda batch, _id: upsert(batch, sink_path, ["hour_start"]))
        .option("checkpointLocation", checkpoint_path),
        every,
    )
