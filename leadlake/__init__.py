"""CRM extraction, loading and sales reporting on Apache Spark."""

from leadlake.session import build_session
from leadlake.warehouse import Warehouse, WarehouseStore

__all__ = ["Warehouse", "WarehouseStore", "build_session"]
__version__ = "0.1.0"
