"""The daily full rebuild with strict and soft quality gates.

Stages, in order::

    ingest -> staging_checks -> core -> core_checks -> marts -> mart_checks
           -> publish -> soft_checks

A stage that errs, or a strict check stage that finds a failing check, marks
every later stage 'skipped'; a failing soft stage blocks nothing. Marts are written to new folders and only
published (named by the manifest, all at once) after the strict mart suite
passes, so readers keep the previous marts until then. Soft checks run on the
published facts, are recorded, and never block or undo anything. Every check
report is appended to the validation history under the run id, replacing the
run's own earlier rows on a retry.

Only verdicts and row counts reach the Spark driver; table rows stay on the
executors and in storage.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.operators.core import CORE_TABLES, build_core, core_order_reviews_apart
from martforge.operators.star import FACTS, all_marts
from martforge.operators.suites import (
    SOFT_SUITES,
    SUITE_CORE,
    SUITE_MARTS,
    SUITE_STAGING_ORDERS,
    Suite,
    run_suite,
)
from martforge.plans.erasure import Reader, erasure_requests, leaving_out
from martforge.plans.history import append_history, read_history
from martforge.plans.storage import StoredTable, Warehouse
from martforge.sources.extracts import EXTRACTS, READERS
from martforge.sources.staging import ingest_extracts

STAGES = (
    "ingest",
    "staging_checks",
    "core",
    "core_checks",
    "marts",
    "mart_checks",
    "publish",
    "soft_checks",
)

STAGE_SCHEMA = "stage string, status string, row_count bigint"
ANNOUNCED_SCHEMA = "table_name string, run_date date, row_count bigint"


@dataclass
class StageResult:
    stage: str
    status: str  # passed, failed or skipped
    row_count: int = 0
    error: str | None = None
    seconds: float = 0.0


@dataclass
class RefreshRun:
    """One run of the daily rebuild against a warehouse root.

    ``stop_after`` ends the run after the named stage (as an interrupted run
    would); running again with the same ``run_id`` redoes the work without
    duplicating history rows and publishes only complete tables. With ``resume``
    it keeps the staging and core tables that the stopped run has published, so
    the extracts must be the same; every check runs again all the same. A
    ``reader`` takes the place of the one for ``source_format``.
    """

    spark: SparkSession
    source_dir: str
    root: str
    as_of: dt.date
    run_id: str | None = None
    stop_after: str | None = None
    source_format: str = "parquet"  # or "csv"
    resume: bool = False
    reader: Reader | None = None
    results: list[StageResult] = field(default_factory=list)
    pending_marts: dict[str, StoredTable] = field(default_factory=dict)
    warehouse: Warehouse | None = None

    def __post_init__(self):
        self.warehouse = self.warehouse or Warehouse(self.spark, self.root)
        if self.run_id is None:
            self.run_id = f"refresh-{self.as_of.isoformat()}"

    @property
    def history_path(self) -> str:
        return f"{self.warehouse.root}/validation_history"

    # ---- stages (each usable on its own) --------------------------------------

    def _kept(self, layer: str) -> int | None:
        """Rows of the layer's tables if this run can go on with them."""
        staged = self.resume and self.warehouse.published_at("staging", self.run_id, EXTRACTS)
        if not staged or (layer == "core" and self.warehouse.published_at("core", self.run_id, CORE_TABLES) < staged):
            return None
        names = EXTRACTS if layer == "staging" else CORE_TABLES
        return sum(t.row_count for name, t in self.warehouse.current(layer).items() if name in names)

    def ingest(self) -> StageResult:
        if (kept := self._kept("staging")) is not None:
            return StageResult("ingest", "passed", kept)
        reader = leaving_out(erasure_requests(self.warehouse), self.reader or READERS[self.source_format])
        loaded = ingest_extracts(self.warehouse, self.source_dir, self.run_id, reader=reader)
        ok = all(r.status == "loaded" for r in loaded)
        rows = sum(r.row_count or 0 for r in loaded)
        return StageResult("ingest", "passed" if ok else "failed", rows)

    def check(self, stage: str, suite: Suite, tables: Mapping[str, DataFrame]) -> StageResult:
        failures = self.record(run_suite(suite, tables), suite.name)
        return StageResult(stage, "passed" if failures == 0 else "failed", failures)

    def record(self, report: DataFrame, *suite_names: str) -> int:
        """Append suite reports to the history; return their failing checks."""
        append_history(report, self.history_path, self.run_id)
        stored = read_history(self.spark, self.history_path, self.run_id)
        return stored.filter(F.col("suite").isin(*suite_names) & ~F.col("success")).count()

    def build_core_layer(self) -> StageResult:
        if (kept := self._kept("core")) is not None:
            return StageResult("core", "passed", kept)
        core = build_core(self.warehouse.tables("staging"), core_order_reviews_apart)
        stored = self.warehouse.write_all("core", core, self.run_id).values()
        self.warehouse.publish(stored, self.run_id)
        return StageResult("core", "passed", sum(t.row_count for t in stored))

    def build_mart_layer(self) -> StageResult:
        with all_marts(self.warehouse.tables("core"), self.as_of) as marts:
            self.pending_marts = self.warehouse.write_all("marts", marts, self.run_id)
        return StageResult("marts", "passed", sum(t.row_count for t in self.pending_marts.values()))

    def publish(self) -> StageResult:
        self.warehouse.publish(self.pending_marts.values(), self.run_id, self.as_of)
        return StageResult("publish", "passed", len(FACTS))

    def soft_checks(self) -> StageResult:
        facts = self.warehouse.tables("marts")
        reports = [run_suite(s, facts) for s in SOFT_SUITES]
        combined = reports[0]
        for report in reports[1:]:
            combined = combined.unionByName(report)
        failures = self.record(combined, *[s.name for s in SOFT_SUITES])
        return StageResult("soft_checks", "passed" if failures == 0 else "failed", failures)

    def validate_all(self) -> None:
        """Build every layer and record all suites, whatever the strict ones
        find. The marts built for it are checked but not published."""
        self.ingest()
        self.build_core_layer()
        self.build_mart_layer()
        marts = self.warehouse.read(self.pending_marts)
        runs = [
            (SUITE_STAGING_ORDERS, self.warehouse.tables("staging")),
            (SUITE_CORE, self.warehouse.tables("core")),
            (SUITE_MARTS, marts),
            *[(suite, marts) for suite in SOFT_SUITES],
        ]
        for suite, checked in runs:
            append_history(run_suite(suite, checked), self.history_path, self.run_id)

    # ---- running the stages ---------------------------------------------------

    def run(self) -> list[StageResult]:
        steps = {
            "ingest": self.ingest,
            "staging_checks": lambda: self.check(
                "staging_checks", SUITE_STAGING_ORDERS, self.warehouse.tables("staging")
            ),
            "core": self.build_core_layer,
            "core_checks": lambda: self.check(
                "core_checks", SUITE_CORE, self.warehouse.tables("core")
            ),
            "marts": self.build_mart_layer,
            "mart_checks": lambda: self.check(
                "mart_checks", SUITE_MARTS, self.warehouse.read(self.pending_marts)
            ),
            "publish": self.publish,
            "soft_checks": self.soft_checks,
        }
        self.results = []
        blocked = False
        for stage in STAGES:
            if blocked:
                self.results.append(StageResult(stage, "skipped"))
                continue
            started = time.perf_counter()
            try:
                result = steps[stage]()
            except Exception as err:
                result = StageResult(stage, "failed", 0, f"{type(err).__name__}: {err}")
            result.seconds = round(time.perf_counter() - started, 3)
            self.results.append(result)
            if result.status == "failed" and stage != "soft_checks":
                blocked = True
            if stage == self.stop_after:
                break
        return self.results

    def report(self) -> DataFrame:
        return self.spark.createDataFrame(
            [(r.stage, r.status, r.row_count) for r in self.results], STAGE_SCHEMA
        )

    def manifest(self) -> DataFrame:
        """The facts that this run has announced, out of the manifest through which
        readers find the marts (empty when nothing was published)."""
        ours = self.warehouse.manifest().filter((F.col("run_id") == self.run_id) & F.col("name").isin(*FACTS))
        latest = ours.agg(F.max("version").alias("version"))
        return ours.join(latest, "version").select(F.col("name").alias("table_name"), "run_date", "row_count")

    def published_marts(self) -> DataFrame:
        current = self.warehouse.current("marts")
        return self.spark.createDataFrame(
            [(name, t.run_date, t.row_count) for name, t in sorted(current.items())], ANNOUNCED_SCHEMA
        )
