"""Ids packed for shuffles: every text comes back, different texts stay apart,
and hexadecimal ids take half the room."""

from __future__ import annotations

from pyspark.sql import functions as F

from martforge.functions import packed, tight, unpacked, untight
from martforge.operators.relational import packed_ids, text_ids
from martforge.plans.storage import Warehouse
from martforge.session import work_root

IDS = ["0f" * 16, "0F" * 16, "abc", "ab", "AB", "", "é ", "01ab", "\x01\xab", "c-1", None]  # made up


def test_ids_come_back(spark):
    df = spark.createDataFrame([(i,) for i in IDS], "order_id string")
    assert [r.order_id for r in text_ids(packed_ids(df)).collect()] == IDS
    assert df.select(packed("order_id").alias("p")).distinct().count() == len(IDS)


def test_hexadecimal_ids_take_half_the_room(spark):
    size = spark.createDataFrame([("0f" * 16,)], "v string").select(F.octet_length(packed("v"))).first()[0]
    assert size == 17
    assert spark.range(1).select(unpacked(packed(F.lit("7")))).first()[0] == "7"


def test_ids_of_32_digits_fill_whole_words(spark):
    ids = [*IDS, "0f" * 15, "x" * 15, "x" * 16, "\x02" + "x" * 14, "01" * 17, "02" + "0f" * 15]
    df = spark.createDataFrame([(i,) for i in ids], "v string").select("v", tight("v").alias("t"))
    assert [r.v for r in df.select(untight("t").alias("v")).collect()] == ids
    assert df.select("t").distinct().count() == len(ids)
    assert [r.v for r in df.filter("octet_length(t) = 16").collect()] == ["0f" * 16, "02" + "0f" * 15]


def test_stored_random_ids_are_compressed(spark):
    ids = spark.range(20000).select(F.md5(F.col("id").cast("string")).alias("order_id")).coalesce(1)
    table = Warehouse(spark, f"{work_root(spark)}/compressed").write("core", "ids", ids, "r")
    size = spark.read.format("binaryFile").load(f"{table.path}/*.parquet").agg(F.sum("length")).first()[0]
    assert size < 20000 * 20
