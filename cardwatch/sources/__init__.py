"""Sources: raw tables, file deliveries, delimited text and workbook feeds."""

from cardwatch.sources.deliveries import deliveries, first_deliveries, first_delivery_lines
from cardwatch.sources.tables import Inputs, read_table

__all__ = ["Inputs", "deliveries", "first_deliveries", "first_delivery_lines", "read_table"]
