"""Reading the raw shop tables with declared schemas and writing results."""

from bazaar.sources.schemas import SHOP_TABLES, SCHEMAS
from bazaar.sources.tables import ShopTables, load_report, load_tables, read_table
from bazaar.sources.sinks import format_forecast, write_table

__all__ = [
    "SHOP_TABLES", "SCHEMAS", "ShopTables", "load_report", "load_tables", "read_table",
    "format_forecast", "write_table",
]
