"""Readers for raw inputs and writers for produced tables."""

from cartograph.sources.tables import RawTables, read_raw_tables, read_table
from cartograph.sources.store import TableStore

__all__ = ["RawTables", "TableStore", "read_raw_tables", "read_table"]
