"""Reports and audits against reference SQL in DuckDB."""

from __future__ import annotations

import pytest

from martforge import queries


def test_column_profile_matches_brute_force(spark, sf_small):
    import math
    import os

    import pyarrow.parquet as pq

    from tests.conftest import TABLES

    got = {
        (r.table_name, r.column_name): (r.row_count, r.null_count, r.distinct_count)
        for r in queries.column_null_profile(spark, sf_small).collect()
    }
    expected = {}
    for table in TABLES:
        frame = pq.read_table(os.path.join(sf_small, f"{table}.parquet")).to_pylist()
        columns = pq.read_schema(os.path.join(sf_small, f"{table}.parquet")).names
        for c in columns:
            values = [row[c] for row in frame]
            present = [v for v in values if v is not None]
            # NaN is a value, not a null, and all NaNs are one distinct value.
            distinct = {"NaN" if isinstance(v, float) and math.isnan(v) else v for v in present}
            expected[(table, c)] = (len(values), len(values) - len(present), len(distinct))
    assert got == expected


def test_columns_match_against_the_file_schema(spark, sf_small):
    import os

    import pyarrow.parquet as pq

    from martforge.operators.suites import ORDER_EXTRACT_COLUMNS

    names = pq.read_schema(os.path.join(sf_small, "raw_orders.parquet")).names
    row = queries.check_columns_match(spark, sf_small).first()
    mismatched = len(set(ORDER_EXTRACT_COLUMNS) ^ set(names))
    assert (row.failing_values, row.success, row.failing_rows) == (mismatched, mismatched == 0, None)
    assert row.row_count == pq.read_metadata(os.path.join(sf_small, "raw_orders.parquet")).num_rows
