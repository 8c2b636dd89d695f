"""Validation history and the reports derived from check results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge.operators.suites import SUITE_ORDER

HISTORY_COLUMNS = ("run_id",) + SUITE_ORDER


def append_history(report: DataFrame, history_path: str, run_id: str) -> None:
    """Store a check report under ``run_id``, partitioned by run and suite.

    Dynamic partition overwrite replaces only the (run, suite) partitions the
    report covers, so a retried run replaces its own rows and never adds
    duplicates, while other runs stay untouched.
    """
    (
        report.withColumn("run_id", F.lit(run_id))
        .select(*HISTORY_COLUMNS)
        .repartition("run_id", "suite")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id", "suite")
        .parquet(history_path)
    )


def read_history(spark: SparkSession, history_path: str, run_id: str | None = None) -> DataFrame:
    df = spark.read.parquet(history_path)
    if run_id is not None:
        df = df.filter(F.col("run_id") == run_id)
    return df.select(*HISTORY_COLUMNS)


def validation_summary(report: DataFrame) -> DataFrame:
    """Verdict and passed/failed counts per suite and table."""
    return report.groupBy("suite", "table_name").agg(
        F.count(F.lit(1)).alias("checks"),
        F.count_if(F.col("success")).alias("passed"),
        F.count_if(~F.col("success")).alias("failed"),
        (F.count_if(~F.col("success")) == 0).alias("success"),
    )


# Layers gated by a strict suite, in the order they are built.
GATED_LAYERS = (("staging", "suite_staging_orders"), ("core", "suite_core"), ("marts", "suite_marts"))


def quality_gate(report: DataFrame) -> DataFrame:
    """Per gated layer: failing strict checks, and whether this layer or an
    earlier one blocks everything after it. Soft checks never count."""
    spark = report.sparkSession
    layers = spark.createDataFrame(
        [(i, layer, suite) for i, (layer, suite) in enumerate(GATED_LAYERS)],
        "layer_order int, layer string, suite string",
    )
    failures = (
        report.filter(F.col("severity") == "strict")
        .groupBy("suite")
        .agg(F.count_if(~F.col("success")).alias("strict_failures"))
    )
    # Three rows, one per layer: the running total needs no partitioning.
    so_far = Window.orderBy("layer_order").rowsBetween(Window.unboundedPreceding, 0)
    return (
        layers.join(failures, "suite", "left")
        .withColumn("strict_failures", F.coalesce(F.col("strict_failures"), F.lit(0)).cast("bigint"))
        .withColumn("blocked", F.sum("strict_failures").over(so_far) > 0)
        .select("layer", "strict_failures", "blocked")
    )
