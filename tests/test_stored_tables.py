"""The manifest through which readers find tables, and the keyed store."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from martforge.plans.storage import Warehouse
from martforge.streaming import sinks


def contents(warehouse: Warehouse) -> dict[str, list[int]]:
    return {name: sorted(r["id"] for r in df.collect()) for name, df in warehouse.tables("marts").items()}


def test_a_stop_between_any_two_writes_leaves_one_complete_set(spark, tmp_path, monkeypatch):
    """Two tables are replaced together; the work stops before each write in turn."""
    warehouse = Warehouse(spark, str(tmp_path))
    build = lambda run, n: warehouse.publish(
        [warehouse.write("marts", name, spark.range(n), run) for name in ("a", "b")], run, dt.date(2023, 1, n)
    )
    build("first", 1)
    old = contents(warehouse)
    writer = type(spark.range(1).write)
    plain = writer.parquet
    for stop in range(3):
        done = []

        def parquet(self, path, *args, **kw):
            if len(done) == stop:
                raise InterruptedError("stopped for the test")
            done.append(path)
            return plain(self, path, *args, **kw)

        monkeypatch.setattr(writer, "parquet", parquet)
        with pytest.raises(InterruptedError):
            build("second", 2)
        monkeypatch.setattr(writer, "parquet", plain)
        assert contents(Warehouse(spark, str(tmp_path))) == old
    build("second", 2)
    assert contents(warehouse) == {"a": [0, 1], "b": [0, 1]}
    assert warehouse.clean_up() == 7  # two tables of the first run, five that stopped ones had begun
    assert warehouse.clean_up() == 0
    assert contents(warehouse) == {"a": [0, 1], "b": [0, 1]}
    assert [len(warehouse.stored_versions("marts", name)) for name in "ab"] == [1, 1]


def test_a_withdrawn_run_gives_way_to_the_one_before(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    for n, run in enumerate(("first", "second", "third"), 1):
        warehouse.publish([warehouse.write("marts", "a", spark.range(n), run)], run, dt.date(2023, 1, n))
    warehouse.withdraw("marts", "second")  # not current
    assert contents(warehouse) == {"a": [0, 1, 2]}
    warehouse.withdraw("marts", "third")
    assert contents(warehouse) == {"a": [0, 1]}
    assert warehouse.current("marts")["a"].run_date == dt.date(2023, 1, 2)
    warehouse.publish([warehouse.write("marts", "a", spark.range(9), "fourth")], "fourth")
    assert len(contents(warehouse)["a"]) == 9


def test_withdrawing_the_only_run_leaves_no_tables(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.publish([warehouse.write("marts", "a", spark.range(1), "only")], "only")
    warehouse.withdraw("marts", "only")
    assert warehouse.current("marts") == {}


def test_upserts_write_little_and_read_like_a_dictionary(spark, tmp_path):
    path, rng, expected = str(tmp_path / "table"), random.Random(2), {}
    write = lambda rows: sinks.upsert(spark.createDataFrame(list(rows.items()), "k string, v int").coalesce(1), path, ["k"])
    for size in (3000, 5, 0, 7, 200, 2500, 4):
        batch = {f"key{rng.randrange(5000)}": rng.randrange(10**6) for _ in range(size)}
        before = set(os.listdir(path)) if os.path.exists(path) else set()
        write(batch)
        write(batch)  # a replayed batch changes nothing
        expected |= batch
        assert {r["k"]: r["v"] for r in sinks.read_keyed(spark, path).collect()} == expected
        assert sinks.read_keyed(spark, path).count() == len(expected)
        if size < 10:
            new = set(os.listdir(path)) - before
            assert len(new) == 2 and not any("whole" in name for name in new)
    assert len(sinks.versions(spark, path)) < 14  # merged along the way


def test_an_unfinished_version_is_not_read(spark, tmp_path):
    path = str(tmp_path / "table")
    row = lambda v: spark.createDataFrame([("a", v)], "k string, v int")
    sinks.replace(row(1), path, ["k"])
    (tmp_path / "table" / "000000000002-changes-cut").mkdir()
    assert [tuple(r) for r in sinks.read_keyed(spark, path).collect()] == [("a", 1)]
    sinks.upsert(row(2), path, ["k"])
    assert [tuple(r) for r in sinks.read_keyed(spark, path, ["v", "k"]).collect()] == [(2, "a")]
