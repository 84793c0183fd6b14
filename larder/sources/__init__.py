"""Reading and writing the plant tables."""

from larder.sources.tables import (Tables, load_rows, read_table, read_tables, scan_table, write_table,
                                   write_tables)

__all__ = ["Tables", "load_rows", "read_table", "read_tables", "scan_table", "write_table", "write_tables"]
