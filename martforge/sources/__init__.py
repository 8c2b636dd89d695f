"""Readers and writers for the raw extracts and staging tables."""

from martforge.sources.extracts import EXTRACTS, INVOICES, read_extract, read_extracts

__all__ = ["EXTRACTS", "INVOICES", "read_extract", "read_extracts"]
