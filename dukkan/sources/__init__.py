"""Reading and writing the shop's tables."""

from dukkan.sources.tables import apply_defaults, evolve_schema, read_table, read_tables
from dukkan.sources.store import Store

__all__ = ["apply_defaults", "evolve_schema", "read_table", "read_tables", "Store"]
