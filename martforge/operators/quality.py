"""Declarative data-quality checks evaluated as Spark jobs.

A ``Check`` is plain data. ``run_checks`` turns the checks of one table into a
report with one row per check:

    table_name, check_name, column_name, row_count, failing_rows,
    failing_values, success

How each kind is evaluated, and why it scales:

* Row checks (not_null, accepted_values, between, expression) and the column-set
  check are fused into **one aggregate over one scan** of the table.
* Uniqueness and relationship checks are fused too, and counted with a partial
  (map-side) aggregation, so a value repeated millions of times ships one partial
  count per task. Uniqueness ships hashes, and whole keys only where a hash
  repeats; finding those runs a job when the report is planned. A key and the
  columns it is the MD5 of share one hash per row. Relationship keys are counted
  together with the parents' keys, which are shipped once for all checks.

Counts follow two conventions: ``failing_rows`` counts offending rows
(for a, a, a, b uniqueness gives 3) and ``failing_values`` counts distinct
offending values (gives 1). A check passes with zero failures; an empty table
passes with zero counts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.functions import composite_hash_key, tight
from martforge.operators.relational import repeated_hashes, short_hash
from martforge.session import materialised

REPORT_COLUMNS = (
    "table_name",
    "check_name",
    "column_name",
    "row_count",
    "failing_rows",
    "failing_values",
    "success",
)

ROW_KINDS = ("not_null", "accepted_values", "between", "expression")


@dataclass(frozen=True)
class Check:
    """One declared check. Use the constructors below rather than this class."""

    kind: str
    columns: tuple[str, ...] = ()
    values: tuple[Any, ...] = ()
    min_value: Any = None
    max_value: Any = None
    predicate: str | None = None
    parent: str | None = None
    parent_field: str | None = None
    md5_of: tuple[str, ...] = ()

    @property
    def column_name(self) -> str:
        if self.kind == "expression":
            return self.predicate or ""
        if self.kind == "columns_match":
            return "*"
        return ",".join(self.columns)


def not_null(column: str) -> Check:
    """Counts rows where ``column`` is null."""
    return Check("not_null", (column,))


def unique(column: str, md5_of: Sequence[str] = ()) -> Check:
    """Finds non-null values that occur in more than one row. ``md5_of`` names the
    columns whose joined text the value should be the MD5 of: their own uniqueness
    checks then cost little more. The result is right whether it is so or not."""
    return Check("unique", (column,), md5_of=tuple(md5_of))


def key(column: str, md5_of: Sequence[str] = ()) -> list[Check]:
    """A key: unique and not null (two checks)."""
    return [unique(column, md5_of), not_null(column)]


def unique_combination(*columns: str) -> Check:
    """Finds repeated tuples; nulls compare equal, rows null in every column are ignored."""
    return Check("unique_combination", tuple(columns))


def accepted_values(column: str, values: Sequence[Any]) -> Check:
    """Counts non-null values outside ``values`` (exact comparison)."""
    return Check("accepted_values", (column,), values=tuple(values))


def between(column: str, min_value: Any = None, max_value: Any = None) -> Check:
    """Counts non-null values outside the inclusive range; either bound may be None."""
    return Check("between", (column,), min_value=min_value, max_value=max_value)


def expression(predicate: str) -> Check:
    """Counts rows where a SQL predicate is false (null results pass)."""
    return Check("expression", predicate=predicate)


def relationship(column: str, parent: str, parent_field: str) -> Check:
    """Counts child rows whose non-null ``column`` equals no ``parent.parent_field``."""
    return Check("relationship", (column,), parent=parent, parent_field=parent_field)


def columns_match(names: Sequence[str]) -> Check:
    """The table's column names equal ``names`` as a set (order does not matter)."""
    return Check("columns_match", tuple(names))


def _report_row(
    check: Check,
    row_count: Column,
    failing_rows: Column,
    failing_values: Column,
    table_name: str | None = None,
) -> Column:
    measured = failing_values if check.kind == "columns_match" else failing_rows
    named = [F.lit(table_name).alias("table_name")] if table_name is not None else []
    return F.struct(
        *named,
        F.lit(check.kind).alias("check_name"),
        F.lit(check.column_name).alias("column_name"),
        row_count.cast("bigint").alias("row_count"),
        failing_rows.cast("bigint").alias("failing_rows"),
        failing_values.cast("bigint").alias("failing_values"),
        (F.coalesce(measured, F.lit(0)) == 0).alias("success"),
    )


def _row_failure(check: Check) -> Column:
    c = F.col(check.columns[0]) if check.columns else None
    if check.kind == "not_null":
        return c.isNull()
    if check.kind == "accepted_values":
        return c.isNotNull() & ~c.isin(*check.values)
    if check.kind == "between":
        out = F.lit(False)
        if check.min_value is not None:
            out = out | (c < F.lit(check.min_value))
        if check.max_value is not None:
            out = out | (c > F.lit(check.max_value))
        return c.isNotNull() & out
    if check.kind == "expression":
        return F.coalesce(~F.expr(check.predicate), F.lit(False))
    raise ValueError(f"not a row check: {check.kind}")


def _row_checks(table_name: str, df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """All row checks and column-set checks of a table in one aggregate."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, check in enumerate(checks):
        if check.kind in ROW_KINDS:
            failing = _row_failure(check)
            aggs.append(F.count_if(failing).alias(f"_f{i}"))
            if check.kind == "accepted_values":
                aggs.append(F.count_distinct(F.when(failing, F.col(check.columns[0]))).alias(f"_v{i}"))
    summary = df.agg(*aggs)
    rows = []
    present = set(df.columns)
    for i, check in enumerate(checks):
        if check.kind == "columns_match":
            expected = set(check.columns)
            mismatched = len(expected - present) + len(present - expected)
            rows.append(_report_row(check, F.col("_rows"), F.lit(None), F.lit(mismatched)))
        else:
            values = F.col(f"_v{i}") if check.kind == "accepted_values" else F.lit(None)
            rows.append(_report_row(check, F.col("_rows"), F.col(f"_f{i}"), values))
    return summary.select(F.inline(F.array(*rows))).select(
        F.lit(table_name).alias("table_name"), "*"
    )


def failing_checks(df: DataFrame, checks: Sequence[Check], name: str) -> DataFrame:
    """``df`` with the array ``name``: the column names of the checks that each
    row fails, in the order given; empty where it fails none.

    Row checks are decided in place. Repeated keys are counted first, with a
    partial aggregation, and stored once; they then meet the rows in a join that
    Spark can split where one key has many rows.
    """
    columns, failures = df.columns, []
    for i, check in enumerate(checks):
        if check.kind in ROW_KINDS:
            failures.append((check, _row_failure(check)))
        elif check.kind in ("unique", "unique_combination"):
            keyed = df.select(_key_bytes(df, check.columns).alias(f"_key{i}")).filter(f"_key{i} is not null")
            repeated = materialised({"repeated-keys": keyed.groupBy(f"_key{i}").count().filter("count > 1").drop("count")})["repeated-keys"]
            marked = repeated.withColumn(f"_again{i}", F.lit(True))
            df = df.withColumn(f"_key{i}", _key_bytes(df, check.columns)).join(marked, f"_key{i}", "left")
            failures.append((check, F.col(f"_again{i}").isNotNull()))
        else:
            raise ValueError(f"{check.kind} does not judge single rows")
    failed = F.array_compact(F.array(*[F.when(fails, F.lit(check.column_name)) for check, fails in failures]).cast("array<string>"))
    return df.select(*columns, failed.alias(name))


KEYED_KINDS = ("unique", "unique_combination", "relationship")


def _key_bytes(df: DataFrame, columns: Sequence[str]) -> Column:
    """A check's key as bytes, so keys of different checks and types share one
    grouping column. One column: its packed text. Several columns: each one's
    packed text behind its length (unambiguous; a null has a length of its own,
    so null compares equal to null). The key is null exactly when the check ignores the row
    (a null value, or null in every column of a tuple). Adding 0.0 folds -0.0
    into 0.0 for floating-point columns."""
    types = dict(df.dtypes)
    parts = []
    for c in columns:
        col = F.col(c)
        if types.get(c) in ("double", "float"):
            col = col + F.lit(0.0)
        parts.append(tight(col))
    if len(parts) == 1:
        return parts[0]
    all_null = reduce(lambda a, b: a & b, [p.isNull() for p in parts])
    length = lambda p: F.unhex(F.lpad(F.hex(F.octet_length(p)), 8, "0"))
    return F.when(~all_null, F.concat(*[F.coalesce(F.concat(length(p), p), F.unhex(F.lit("FFFFFFFF"))) for p in parts]))


def _key_hashes(df: DataFrame, checks: Sequence[tuple[int, Check]]) -> list[Column]:
    """A short hash per check of one table, null where the check ignores the row.
    Rows with equal keys have equal hashes.

    Where a key is the MD5 of other columns, a check of these (or of more columns)
    hashes their MD5, so that a row has one hash for both. Only the search for
    suspects depends on it, so a key that is something else just costs more.
    """
    table = checks[0][0]
    exact = {c for c, kind in df.dtypes if kind not in ("double", "float")}  # 0.0 and -0.0 are equal, their texts aren't
    digests = [c.md5_of for _, c in checks if c.md5_of and set(c.md5_of) <= exact]
    hashes = []
    for i, check in checks:
        key = _key_bytes(df, check.columns)
        own = short_hash(F.lit(i), key)
        part = next((d for d in digests if set(d) <= set(check.columns)), None)
        if check.md5_of:
            own = short_hash(F.lit(table), F.col(check.columns[0]).cast("string"))
        elif part:
            digest = composite_hash_key(*part)
            own = F.when(digest.isNotNull(), short_hash(F.lit(table), digest)).otherwise(own)
        hashes.append(F.when(key.isNotNull(), own))
    return hashes


def _tagged(sets: Sequence[tuple[str, DataFrame, Sequence[tuple[int, Check]]]]) -> DataFrame:
    """Every row of every table as one (check, key, hash) per check. ``_first``
    marks each different hash of a row once."""
    tables = []
    for _, df, checks in sets:
        keys = [_key_bytes(df, c.columns).alias(f"_key{i}") for i, c in checks]
        hashes = [h.alias(f"_hash{i}") for h, (i, _) in zip(_key_hashes(df, checks), checks)]
        pairs, earlier = [], []
        for i, _ in checks:
            hashed = F.col(f"_hash{i}")
            first = reduce(lambda a, b: a & b, [~hashed.eqNullSafe(h) for h in earlier], hashed.isNotNull())
            pairs.append(F.struct(F.lit(i).alias("_check"), F.col(f"_key{i}").alias("_key"), hashed.alias("_hash"), first.alias("_first")))
            earlier.append(hashed)
        tables.append(df.select(*keys, *hashes).select(F.inline(F.array(*pairs))))
    return reduce(DataFrame.unionByName, tables)


def _repeated_keys(tagged: DataFrame) -> DataFrame:
    """(check, key, n) of all keys that occur more than once, and the other rows
    of a check counted under null keys.

    Rows are first counted by the short hashes of their keys, the only thing of
    every row that is shuffled. Keys with a hash of their own are unique; only the
    others are counted whole, so keys that merely share a hash don't fail.
    """
    shared = repeated_hashes(tagged.filter("_first"))
    suspect = F.when(F.col("_shared"), F.col("_key")).alias("_key")
    return tagged.join(shared, "_hash", "left").groupBy("_check", suspect).agg(F.count(F.lit(1)).alias("_n"))


def _orphans(
    sets: Sequence[tuple[str, DataFrame, Sequence[tuple[int, Check]]]], parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Rows and failing rows of every relationship check.

    The keys of a parent and those of all its children are counted together, with
    one counter per check of that parent, so each side is shuffled once.
    """
    checks: dict[tuple[str, str], list[int]] = {}
    for _, _, related in sets:
        for i, c in related:
            checks.setdefault((c.parent, c.parent_field), []).append(i)
    order = list(checks)
    counters = [f"_n{j}" for j in range(max(map(len, checks.values())))]

    def counted(parent: tuple[str, str], key: Column, check: int | None) -> Column:
        place = None if check is None else checks[parent].index(check)
        ones = [F.lit(int(j == place)).alias(n) for j, n in enumerate(counters)]
        return F.struct(F.lit(order.index(parent)).alias("_parent"), key.alias("_key"), F.lit(check is None).alias("_found"), *ones)

    keys = [parents[p].select(F.inline(F.array(counted((p, field), tight(field), None)))) for p, field in order]
    for _, df, related in sets:
        children = [counted((c.parent, c.parent_field), _key_bytes(df, c.columns), i) for i, c in related]
        keys.append(df.select(F.inline(F.array(*children))))
    met = (
        reduce(DataFrame.unionByName, keys)
        .groupBy("_parent", "_key")
        .agg(F.max("_found").alias("_found"), *[F.sum(n).alias(n) for n in counters])
    )
    orphan = F.col("_key").isNotNull() & ~F.col("_found")
    sums = [s for n in counters for s in (F.sum(n).alias(n), F.sum(F.when(orphan, F.col(n))).alias(f"{n}_fail"))]
    numbers = F.array(*[F.array(*[F.lit(i) for i in checks[p]]) for p in order])
    per_check = [
        F.struct(F.get(F.get(numbers, F.col("_parent")), F.lit(j)).alias("_check"), F.col(n).alias("_rows"), F.col(f"{n}_fail").alias("_failing_rows"))
        for j, n in enumerate(counters)
    ]
    return met.groupBy("_parent").agg(*sums).select(F.inline(F.array(*per_check))).filter("_check is not null")


def _keyed_checks(
    sets: Sequence[tuple[str, DataFrame, Sequence[Check]]],
    parents: Mapping[str, DataFrame],
) -> DataFrame:
    """Uniqueness and relationship checks of several tables, each kind in one pass
    and one shuffle for all tables."""
    numbered: list[tuple[int, str, Check]] = []
    unique_sets, related_sets = [], []
    for table_name, df, checks in sets:
        own = list(enumerate(checks, len(numbered)))
        numbered += [(i, table_name, c) for i, c in own]
        for kind_sets, related in ((unique_sets, False), (related_sets, True)):
            if chosen := [(i, c) for i, c in own if (c.kind == "relationship") == related]:
                kind_sets.append((table_name, df, chosen))
    counted = []
    if unique_sets:
        fails = F.col("_key").isNotNull() & (F.col("_n") > 1)
        counted.append(
            _repeated_keys(_tagged(unique_sets))
            .groupBy("_check")
            .agg(
                F.sum("_n").alias("_rows"),
                F.sum(F.when(fails, F.col("_n"))).alias("_failing_rows"),
                F.count_if(fails).alias("_failing_values"),
            )
        )
    if related_sets:
        counted.append(_orphans(related_sets, parents).withColumn("_failing_values", F.lit(None).cast("bigint")))
    per_check = reduce(DataFrame.unionByName, counted)
    spark = per_check.sparkSession
    meta = spark.createDataFrame(
        [(i, t, c.kind, c.column_name) for i, t, c in numbered],
        "_check int, table_name string, check_name string, column_name string",
    )
    rows = F.coalesce(F.col("_rows"), F.lit(0))
    failing_rows = F.coalesce(F.col("_failing_rows"), F.lit(0))
    failing_values = F.when(
        F.col("check_name") != "relationship", F.coalesce(F.col("_failing_values"), F.lit(0))
    )
    # The metadata holds one row per check of the suite: a broadcast lookup.
    return F.broadcast(meta).join(per_check, "_check", "left").select(
        "table_name",
        "check_name",
        "column_name",
        rows.cast("bigint").alias("row_count"),
        failing_rows.cast("bigint").alias("failing_rows"),
        failing_values.cast("bigint").alias("failing_values"),
        (failing_rows == 0).alias("success"),
    )


def run_check_sets(
    sets: Sequence[tuple[str, DataFrame, Sequence[Check]]],
    parents: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Evaluate checks on several tables at once: one fused aggregate per
    table for its row checks, one shared shuffle for all key checks."""
    parents = parents or {}
    parts = []
    keyed_sets = []
    for table_name, df, checks in sets:
        fused = [c for c in checks if c.kind in ROW_KINDS or c.kind == "columns_match"]
        keyed = [c for c in checks if c.kind in KEYED_KINDS]
        unknown = [c.kind for c in checks if c not in fused and c not in keyed]
        if unknown:
            raise ValueError(f"unknown check kinds: {unknown}")
        if fused:
            parts.append(_row_checks(table_name, df, fused))
        if keyed:
            keyed_sets.append((table_name, df, keyed))
    if keyed_sets:
        parts.append(_keyed_checks(keyed_sets, parents))
    return reduce(DataFrame.unionByName, parts).select(*REPORT_COLUMNS)


def run_checks(
    table_name: str,
    df: DataFrame,
    checks: Sequence[Check],
    parents: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Evaluate ``checks`` on ``df`` and return the report (one row per check)."""
    return run_check_sets([(table_name, df, checks)], parents)
