"""Versioned table storage under one root folder on shared storage.

Every write goes to a fresh folder ``<root>/<layer>/<name>/<run_id>-<token>``,
so a write that fails half-way is never seen. Readers find tables through the
manifest ``<root>/_manifest`` alone. Publishing appends one file that names every
current table of the layer, so a layer switches from one complete set of tables
to the next at once, and a stop at any point leaves the old set or the new one.

Replaced versions stay readable, for a run can be withdrawn, until ``clean_up``
or the storage's own retention removes them.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

MANIFEST_SCHEMA = (
    "layer string, name string, path string, row_count bigint, run_id string, run_date date, version bigint"
)
# Stands in place of a layer: sets of tables published before it can't come back.
FINAL = "_final"


@dataclass(frozen=True)
class StoredTable:
    layer: str
    name: str
    path: str
    row_count: int
    run_id: str | None = None
    run_date: dt.date | None = None


class Warehouse:
    """Layers of Parquet tables under ``root``, resolved through a manifest."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.written: list[str] = []  # folders this object has begun to write

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/_manifest"

    def write(self, layer: str, name: str, df: DataFrame, run_id: str) -> StoredTable:
        """Write ``df`` whole to a fresh folder; not visible until published.

        The row count is observed while writing, so no second pass is needed.
        Most columns are random ids, which only an entropy coder makes smaller;
        Parquet's second format keeps the texts' lengths apart from them.
        """
        path = f"{self.root}/{layer}/{name}/{run_id}-{uuid.uuid4().hex[:12]}"
        self.written.append(path)
        observed = Observation(f"rows_{uuid.uuid4().hex[:8]}")
        writer = df.observe(observed, F.count(F.lit(1)).alias("rows")).write.option("parquet.writer.version", "PARQUET_2_0")
        writer.mode("errorifexists").parquet(path, compression="zstd")
        return StoredTable(layer, name, path, int(observed.get["rows"]))

    def write_all(
        self, layer: str, tables: Mapping[str, DataFrame], run_id: str, parallelism: int = 8
    ) -> dict[str, StoredTable]:
        """Write several independent tables, submitting up to ``parallelism``
        Spark jobs at once so small tables do not leave the cluster idle.
        Raises the first failure after all submitted writes finish."""
        with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(tables)))) as pool:
            futures = {name: pool.submit(self.write, layer, name, df, run_id) for name, df in tables.items()}
            return {name: f.result() for name, f in futures.items()}

    def publish(
        self, tables: Iterable[StoredTable], run_id: str, run_date: dt.date | None = None, final: bool = False
    ) -> None:
        """Point readers at ``tables``, all at once, also where they belong to several
        layers; other tables of these layers stay as they are. After a ``final``
        publication, no earlier set of tables can come back by ``withdraw``."""
        changed: dict[str, dict[str, StoredTable]] = {}
        for t in tables:
            changed.setdefault(t.layer, {})[t.name] = StoredTable(t.layer, t.name, t.path, t.row_count, run_id, run_date)
        if changed:
            sets = {layer: {**self.current(layer), **fresh} for layer, fresh in changed.items()}
            self._switch({**sets, FINAL: {}} if final else sets)

    def _switch(self, sets: Mapping[str, Mapping[str, StoredTable]]) -> None:
        """Make each layer's tables its whole current set, in one file. An empty
        set is a row without a table."""
        version = time.time_ns()
        rows = []
        for layer, tables in sets.items():
            named = [(layer, t.name, t.path, t.row_count, t.run_id, t.run_date, version) for t in tables.values()]
            rows += named or [(layer, *[None] * 5, version)]
        self.spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(self.manifest_path)

    def manifest(self) -> DataFrame:
        """Every set of tables published so far, by layer and version."""
        try:
            return self.spark.read.schema(MANIFEST_SCHEMA).parquet(self.manifest_path)
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], MANIFEST_SCHEMA)

    def _set(self, published: DataFrame) -> dict[str, StoredTable]:
        """The tables of the latest version among ``published`` (metadata only)."""
        latest = published.agg(F.max("version").alias("version"))
        rows = published.join(latest, "version").filter("name is not null").collect()
        return {r.name: StoredTable(r.layer, r.name, r.path, r.row_count, r.run_id, r.run_date) for r in rows}

    def current(self, layer: str) -> dict[str, StoredTable]:
        """The tables of ``layer`` that readers find now."""
        return self._set(self.manifest().filter(F.col("layer") == layer))

    def published_at(self, layer: str, run_id: str, names: Iterable[str]) -> int:
        """The version of the current tables of ``layer`` if ``run_id`` has published
        all of ``names`` among them, otherwise 0."""
        found = self.current(layer)
        if not all(name in found and found[name].run_id == run_id for name in names):
            return 0
        return self.manifest().filter(F.col("layer") == layer).agg(F.max("version")).first()[0]

    def withdraw(self, layer: str, run_id: str) -> None:
        """Return readers of ``layer`` to the set published before ``run_id``. A
        run that isn't current changes nothing; without an earlier set, readers
        find no tables."""
        if not any(t.run_id == run_id for t in self.current(layer).values()):
            return
        final = self.manifest().filter(F.col("layer") == FINAL).agg(F.max("version")).first()[0] or 0
        published = self.manifest().filter((F.col("layer") == layer) & (F.col("version") >= final))
        first = published.filter(F.col("run_id") == run_id).agg(F.min("version").alias("first"))
        self._switch({layer: self._set(published.join(first, F.col("version") < F.col("first"), "left_semi"))})

    def stored_versions(self, layer: str, name: str) -> list[str]:
        """Folders of a table's versions in storage, complete or not."""
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{layer}/{name}")
        fs = folder.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return [x.getPath().toString() for x in fs.listStatus(folder)] if fs.exists(folder) else []

    def clean_up(self) -> int:
        """Delete the versions that readers no longer find, out of those that this
        object has written, and return their number. Versions of earlier sessions
        are left to the storage's retention. Call it when no run is under way."""
        layers = [r.layer for r in self.manifest().select("layer").distinct().collect()]
        used = {t.path for layer in layers for t in self.current(layer).values()}
        replaced = [path for path in self.written if path not in used]
        for path in replaced:
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
        self.written = [path for path in self.written if path in used]
        return len(replaced)

    def read(self, tables: Mapping[str, StoredTable]) -> dict[str, DataFrame]:
        return {name: self.spark.read.parquet(t.path) for name, t in tables.items()}

    def tables(self, layer: str) -> dict[str, DataFrame]:
        """DataFrames of the published tables of ``layer``."""
        return self.read(self.current(layer))

    def register_views(self, layer: str) -> list[str]:
        """Expose the published tables of ``layer`` to SQL as temporary views
        named after the tables (e.g. ``SELECT * FROM fct_sales``)."""
        names = []
        for name, df in self.tables(layer).items():
            df.createOrReplaceTempView(name)
            names.append(name)
        return sorted(names)
