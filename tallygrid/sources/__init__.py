"""Readers: operational tables, sheet exports and database tables."""

from tallygrid.sources.database import read_sql
from tallygrid.sources.sheets import map_headers, read_sheet_export
from tallygrid.sources.tables import read_table

__all__ = ["map_headers", "read_sheet_export", "read_sql", "read_table"]
