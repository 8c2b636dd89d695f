"""Merging batches into stored tables without a table format that has MERGE.

A merge appends the batch to a keyed table: rows whose key is in the batch are
replaced, new keys are inserted, and all others keep their files. Re-running the
same batch gives the same table, so a retried merge is safe.
"""

from __future__ import annotations

from martforge.streaming.sinks import read_keyed
from martforge.streaming.sinks import replace as write_keyed
from martforge.streaming.sinks import upsert as merge_by_key

__all__ = ["merge_by_key", "read_keyed", "write_keyed"]
