"""A retail star-schema warehouse on Spark: loads, quality gates, KPIs and dashboard measures."""

from tallyhouse.session import build_session
from tallyhouse.settings import Settings, Targets
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.warehouse import Warehouse, open_warehouse

__all__ = [
    "Settings",
    "TableStore",
    "Targets",
    "Warehouse",
    "build_session",
    "open_warehouse",
]
