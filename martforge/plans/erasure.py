"""Erasing people who ask for it from a warehouse.

The list of requests, ``<root>/erasure_requests``, is all that is kept of them.
Later loads read it and leave these people out.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from martforge.operators.core import build_core, core_order_reviews_apart
from martforge.operators.erasure import PERSON, PERSONAL_EXTRACTS, without_people
from martforge.operators.lazy import LazyTables
from martforge.operators.star import all_marts
from martforge.plans.storage import StoredTable, Warehouse
from martforge.sources.extracts import EXTRACTS

PERSONAL_CORE = ("customers", "orders", "order_items", "order_payment", "order_reviews")
PERSONAL_MARTS = ("dim_customer", "dim_date", "fct_sales", "fct_customers", "fct_product")
LAYERS = ("staging", "core", "marts")
REPORT_SCHEMA = "table_name string, rows_before bigint, rows_after bigint"

Reader = Callable[[SparkSession, str, str], DataFrame]


def _requests_path(warehouse: Warehouse) -> str:
    return f"{warehouse.root}/erasure_requests"


def erasure_requests(warehouse: Warehouse) -> DataFrame | None:
    """Ids of the people to leave out, or None if nobody has asked yet."""
    try:
        return warehouse.spark.read.schema(f"{PERSON} string").parquet(_requests_path(warehouse))
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def leaving_out(people: DataFrame | None, reader: Reader) -> Reader:
    """``reader`` of extracts, without the rows of ``people``. An order-side
    extract then also needs the customer and order extracts to be readable."""
    if people is None:
        return reader

    def read(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
        extracts = LazyTables({n: (lambda n=n: reader(spark, source_dir, n)) for n in EXTRACTS})
        return without_people(extracts, people)[name]

    return read


def erase_people(warehouse: Warehouse, people: DataFrame) -> DataFrame:
    """Erase ``people`` (ids in ``customer_unique_id``) from staging, core and mart
    tables, as if they had never bought, and return each core and mart table's rows
    before and after.

    Tables that hold nothing about people keep their files. The others are written
    anew from the remaining staging rows, and readers turn to all of them at once.
    Then the replaced versions are deleted, as far as this warehouse object has
    written them; ``outdated_versions`` names those of earlier sessions, which the
    storage's retention has to remove. Erased versions can't come back by
    withdrawing a run.

    Erasing again, with the same or unknown ids, changes nothing; stopped halfway,
    it is simply repeated. If the last refresh stopped between layers, the request
    is noted and a ``ValueError`` asks to finish the refresh, which leaves these
    people out. Call it when no run is under way.
    """
    known = erasure_requests(warehouse)
    fresh = people.select(PERSON).filter(f"{PERSON} is not null").distinct()
    if known is not None:
        fresh = fresh.join(known, PERSON, "left_anti")
    fresh.write.mode("append").parquet(_requests_path(warehouse))
    requests = erasure_requests(warehouse)

    before = {layer: warehouse.current(layer) for layer in LAYERS}
    staging = warehouse.read({n: t for n, t in before["staging"].items() if n in EXTRACTS})
    if staging and not staging["raw_customers"].join(requests, PERSON, "left_semi").isEmpty():
        _rewrite(warehouse, before, without_people(staging, requests))
    warehouse.clean_up()
    after = {layer: warehouse.current(layer) for layer in LAYERS}
    return warehouse.spark.createDataFrame(
        [(n, t.row_count, after[layer][n].row_count) for layer in ("core", "marts") for n, t in before[layer].items()],
        REPORT_SCHEMA,
    )


def _rewrite(warehouse: Warehouse, before: dict[str, dict[str, StoredTable]], remaining: LazyTables) -> None:
    runs = {t.run_id for layer in LAYERS for n, t in before[layer].items() if layer != "staging" or n in EXTRACTS}
    if len(runs) != 1:
        raise ValueError(f"tables of several runs are current ({sorted(runs)}): finish the refresh to erase people")
    run_id = runs.pop()
    run_date = next((t.run_date for t in before["marts"].values()), None)
    written: list[StoredTable] = []

    def replace(layer: str, names: tuple[str, ...], tables) -> dict[str, DataFrame]:
        """Write the tables that hold people's data; return the layer as it will be."""
        if not before[layer]:
            return {}
        stored = warehouse.write_all(layer, {name: tables[name] for name in names}, run_id)
        written.extend(stored.values())
        return warehouse.read({**before[layer], **stored})

    staging = replace("staging", PERSONAL_EXTRACTS, remaining)
    core = replace("core", PERSONAL_CORE, build_core(staging, core_order_reviews_apart))
    if core and before["marts"]:
        with all_marts(core, run_date) as marts:
            replace("marts", PERSONAL_MARTS, marts)
    warehouse.publish(written, run_id, run_date, final=True)


def outdated_versions(warehouse: Warehouse) -> list[str]:
    """Folders of stored table versions that readers no longer find. After an
    erasure these still hold the erased people's rows."""
    return sorted(
        path
        for layer in LAYERS
        for name, table in warehouse.current(layer).items()
        for path in warehouse.stored_versions(layer, name)
        if path.rstrip("/").rsplit("/", 1)[-1] != table.path.rsplit("/", 1)[-1]
    )
