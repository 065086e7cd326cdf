"""Readers of raw extracts and inbox files, and writers of published tables."""

from seatwise.sources.tables import RAW_TABLES, RawTables

__all__ = ["RAW_TABLES", "RawTables"]
