"""Readers and writers: the shop's raw tables, header CSV, staged facts, forecast files."""

from weekcast.sources.tables import TABLE_SCHEMAS, read_table

__all__ = ["TABLE_SCHEMAS", "read_table"]
