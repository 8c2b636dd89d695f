"""Structured Streaming versions of the ingest and running totals.

Running totals are streaming aggregations whose state lives in the query's
checkpoint; each micro-batch upserts the *new absolute values* of the keys it
changed into a keyed Parquet table. Replaying a micro-batch after a failure
rewrites the same values, so a restart neither loses nor double-counts rows.
"""
