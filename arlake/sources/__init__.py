"""Readers for the raw ERP extracts."""

from arlake.sources.extract import RawTables, read_raw, source_extract

__all__ = ["RawTables", "read_raw", "source_extract"]
