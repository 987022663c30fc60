"""Shared load steps: checking for empty dimensions and quarantining rejected rows."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from tallyhouse.operators.constraints import ValidationResult
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import compacted
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.warehouse import Warehouse


class EmptyDimensionError(RuntimeError):
    """Raised when a fact load depends on an empty dimension."""


def require_dimensions(warehouse: Warehouse, names: Iterable[str]) -> None:
    """Raise if a dimension is empty, since the load would reject every fact row and wipe good data."""
    names = sorted(set(names))
    empty_flags = run_concurrently(
        warehouse.spark, lambda name: warehouse[name].isEmpty(), names
    )
    empty_dimensions = [
        name for name, is_empty in zip(names, empty_flags, strict=True) if is_empty
    ]
    if empty_dimensions:
        raise EmptyDimensionError(
            f"No facts were loaded, as {', '.join(empty_dimensions)} has no rows."
        )


def get_quarantine_table_name(table_name: str) -> str:
    return f"quarantine/{table_name}"


def quarantine_rejected_rows(
    store: TableStore, table_name: str, validation: ValidationResult
) -> DataFrame:
    """Overwrite the quarantine table with the rejected rows, and return the valid rows."""
    store.replace(get_quarantine_table_name(table_name), compacted(validation.refused))
    return validation.sound
