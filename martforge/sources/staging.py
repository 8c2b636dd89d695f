"""Ingest: copy each raw extract whole into its staging table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from martforge.sources.extracts import EXTRACTS, read_extract


@dataclass(frozen=True)
class IngestResult:
    table_name: str
    status: str  # 'loaded' or 'missing'
    row_count: int | None


INGEST_SCHEMA = "table_name string, status string, row_count bigint"


def ingest_extracts(
    warehouse,
    source_dir: str,
    run_id: str,
    names: Sequence[str] = EXTRACTS,
    reader: Callable[[SparkSession, str, str], DataFrame] = read_extract,
    parallelism: int = 8,
) -> list[IngestResult]:
    """Load every extract in ``names`` into the staging layer.

    Each extract is written whole to a fresh folder (several at once), then all
    loaded ones are published together, replacing their previous staging
    tables. A missing or unreadable extract is reported as 'missing', its
    previous staging table stays readable, and the others still load. A failed
    write fails the load, and no staging table changes.
    """

    def load(name: str):
        try:
            df = reader(warehouse.spark, source_dir, name)
        except (PySparkException, Py4JJavaError, OSError, ValueError):
            return None  # missing or without a readable header
        return warehouse.write("staging", name, df, run_id)

    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(names)))) as pool:
        stored = dict(zip(names, pool.map(load, names)))
    warehouse.publish([t for t in stored.values() if t is not None], run_id)
    return [
        IngestResult(name, "missing", None)
        if stored[name] is None
        else IngestResult(name, "loaded", stored[name].row_count)
        for name in names
    ]


def ingest_report(spark: SparkSession, results: Sequence[IngestResult]) -> DataFrame:
    return spark.createDataFrame(
        [(r.table_name, r.status, r.row_count) for r in results], INGEST_SCHEMA
    )
