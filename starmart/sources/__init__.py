"""Reading raw sources, loading CSV exports, and storing warehouse tables."""

from starmart.sources.tables import RawSources, read_source
from starmart.sources.warehouse import Warehouse, storage_root

__all__ = ["RawSources", "read_source", "Warehouse", "storage_root"]
