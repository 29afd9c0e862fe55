"""Readers for batch tables and streams."""

from clickflow.sources.tables import read_table, stream_table

__all__ = ["read_table", "stream_table"]
