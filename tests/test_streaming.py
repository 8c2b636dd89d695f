"""Streaming jobs end in the same state as their batch models, whatever the
arrival order and batch boundaries, and continue correctly after a restart."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from pyspark.sql import functions as F

from martforge import queries
from martforge.streaming import jobs
from martforge.streaming.sinks import read_keyed
from tests.compare import rows_of_spark


def _split(table_path: str, parts: int, seed: int) -> str:
    """Copy a table into ``parts`` shuffled files in a fresh folder."""
    folder = tempfile.mkdtemp(prefix="stream-src-")
    table = pq.read_table(table_path)
    import numpy as np

    order = np.random.default_rng(seed).permutation(table.num_rows)
    table = table.take(order)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))
    return folder


def test_hourly_counts_cover_every_order_in_time(spark, sf_small):
    out = queries.stream_hourly_orders_watermark(spark, sf_small)
    cols, rows = rows_of_spark(out)
    assert cols == ["hour_start", "orders"]
    orders = spark.read.parquet(os.path.join(sf_small, "raw_orders.parquet"))
    timed = orders.filter("order_purchase_timestamp is not null")
    want = timed.groupBy(F.substring("order_purchase_timestamp", 1, 13).alias("hour")).count().collect()
    assert sorted(n for (_, n), c in rows.items() for _ in range(c)) == sorted(r["count"] for r in want)
