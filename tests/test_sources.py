"""Extract readers and the staging ingest."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from martforge.plans.refresh import RefreshRun
from martforge.plans.storage import Warehouse
from martforge.sources.csv import read_csv_extract, write_csv_extract
from martforge.sources.extracts import EXTRACTS, read_extract
from martforge.sources.staging import ingest_extracts
from martforge.streaming import jobs
from martforge.streaming.sinks import read_keyed


def test_csv_binds_by_header_and_keeps_text(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # Made-up review rows for the test: columns out of order, a quoted line
    # break, doubled quotes, blanks kept, NA tokens and an empty field.
    text = (
        'review_score,review_comment_message,review_id,review_comment_title\n'
        '5,"line one\nline two ""quoted"" ",r1,NA\n'
        '1,  padded  ,r2,\n'
        '3,"#N/A",r3,Título ç\n'
    )
    with open(os.path.join(folder, "part.csv"), "w", encoding="utf-8") as fh:
        fh.write(text)
    df = read_csv_extract(
        spark,
        folder,
        [
            ("review_id", "string"),
            ("review_score", "bigint"),
            ("review_comment_title", "string"),
            ("review_comment_message", "string"),
        ],
    )
    rows = sorted(df.collect(), key=lambda r: r.review_id)
    assert df.columns == ["review_id", "review_score", "review_comment_title", "review_comment_message"]
    assert rows[0].review_comment_message == 'line one\nline two "quoted" '
    assert rows[0].review_comment_title is None
    assert rows[1].review_comment_message == "  padded  " and rows[1].review_comment_title is None
    assert rows[2].review_comment_message is None and rows[2].review_comment_title == "Título ç"
    assert [r.review_score for r in rows] == [5, 1, 3]


def test_ingest_reports_corrupt_and_missing_extracts(spark, sf_tiny):
    source = tempfile.mkdtemp(prefix="extracts-")
    for name in EXTRACTS:
        shutil.copyfile(os.path.join(sf_tiny, f"{name}.parquet"), os.path.join(source, f"{name}.parquet"))
    with open(os.path.join(source, "raw_sellers.parquet"), "wb") as fh:
        fh.write(b"not a parquet file")
    os.remove(os.path.join(source, "raw_geolocation.parquet"))
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    results = {r.table_name: r for r in ingest_extracts(warehouse, source, "t1")}
    assert results["raw_sellers"].status == "missing" and results["raw_sellers"].row_count is None
    assert results["raw_geolocation"].status == "missing"
    loaded = {n for n, r in results.items() if r.status == "loaded"}
    assert loaded == set(EXTRACTS) - {"raw_sellers", "raw_geolocation"}
    assert set(warehouse.current("staging")) == loaded
    orders = pq.read_table(os.path.join(sf_tiny, "raw_orders.parquet"))
    assert results["raw_orders"].row_count == orders.num_rows


def test_refresh_loads_csv_extracts(spark, sf_tiny):
    source, root = tempfile.mkdtemp(prefix="csv-"), tempfile.mkdtemp(prefix="wh-")
    for name in EXTRACTS:
        write_csv_extract(read_extract(spark, sf_tiny, name), f"{source}/{name}.csv")
    run = RefreshRun(spark, source, root, dt.date(2023, 10, 1), stop_after="staging_checks", source_format="csv")
    assert [r.status for r in run.run()] == ["passed", "passed"]
    staged = Warehouse(spark, root).tables("staging")
    for name in EXTRACTS:
        given = read_extract(spark, sf_tiny, name)
        assert staged[name].dtypes == given.dtypes
        assert staged[name].count() == given.count()
        if name != "raw_order_reviews":  # its comments hold texts that CSV reads as missing
            assert staged[name].exceptAll(given).isEmpty()


def test_watermark_drops_rows_later_than_the_lateness(spark):
    src = tempfile.mkdtemp(prefix="hourly-src-")
    work = tempfile.mkdtemp(prefix="hourly-work-")
    names = [c.split()[0] for c in jobs.ORDERS_SCHEMA.split(", ")]

    def write(i: int, times: list[str]) -> None:
        rows = [
            {n: None for n in names}
            | {"order_id": f"o{i}{k}", "customer_id": "c", "order_status": "created",
               "order_purchase_timestamp": t, "order_estimated_delivery_date": "2023-01-09 00:00:00"}
            for k, t in enumerate(times)
        ]
        schema = pa.schema([(n, pa.string()) for n in names])
        path = os.path.join(src, f"part-{i}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema=schema), path)
        # The file source takes files in modification-time order.
        os.utime(path, (1_700_000_000 + 60 * i, 1_700_000_000 + 60 * i))

    # Made-up purchase times. File 1 moves the watermark to 13:30; Spark filters
    # input against the watermark of the previous micro-batch, so the 09:15 row
    # of file 3 (two batches later) is dropped.
    write(0, ["2023-01-01 10:05:00", "2023-01-01 10:10:00", "2023-01-01 11:00:00"])
    write(1, ["2023-01-01 15:30:00"])
    write(2, ["2023-01-01 15:45:00"])
    write(3, ["2023-01-01 09:15:00"])
    write(4, ["2023-01-01 20:00:00"])
    sink, ckpt = os.path.join(work, "sink"), os.path.join(work, "ckpt")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    jobs.stream_hourly_orders(spark, src, sink, ckpt, lateness="2 hours", max_files_per_trigger=1)
    got = {r.hour_start.replace(tzinfo=None): r.orders for r in read_keyed(spark, sink).collect()}
    assert got[dt.datetime(2023, 1, 1, 10)] == 2
    assert got[dt.datetime(2023, 1, 1, 11)] == 1
    assert got[dt.datetime(2023, 1, 1, 15)] == 2
    assert got[dt.datetime(2023, 1, 1, 20)] == 1  # still open
    assert dt.datetime(2023, 1, 1, 9) not in got
