"""Sources: declared schemas, table readers and synthetic shop data."""

from shopsight.sources.tables import COMPLETED, ShopTables, load_tables, read_table, table_path

__all__ = ["COMPLETED", "ShopTables", "load_tables", "read_table", "table_path"]
