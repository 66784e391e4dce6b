"""Readers and writers for the demand tables."""

from demandkit.sources.tables import (
    DemandTables,
    create_tables,
    publish_table,
    read_history,
    read_lines,
    read_predictions,
    read_products,
    read_table,
    replace_table,
)

__all__ = [
    "DemandTables",
    "create_tables",
    "publish_table",
    "read_history",
    "read_lines",
    "read_predictions",
    "read_products",
    "read_table",
    "replace_table",
]
