"""Table loading, CSV scan and CSV sink."""

from dialtone.sources.csv import preview, read_csv_table, write_csv, write_single_csv
from dialtone.sources.tables import load_table, load_tables

__all__ = [
    "load_table",
    "load_tables",
    "preview",
    "read_csv_table",
    "write_csv",
    "write_single_csv",
]
