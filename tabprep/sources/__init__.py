"""Readers for the input tables and CSV exports, and the one data sink."""

from tabprep.sources.tables import read_table, inline_table
from tabprep.sources.sinks import materialize, stored_table, assert_unique

__all__ = ["read_table", "inline_table",
           "materialize", "stored_table", "assert_unique"]
