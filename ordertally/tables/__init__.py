"""Result tables backed by plain Parquet, with atomic append, overwrite and merge."""

from ordertally.operators.merge_rules import MergeRule
from ordertally.tables.table import KeyedTable, LookupTable, Table, open_table

__all__ = ["KeyedTable", "LookupTable", "MergeRule", "Table", "open_table"]
