"""Tests that multi-table writes commit atomically."""

from unittest.mock import patch

import pytest

from tallyhouse import TableStore, open_warehouse
from tallyhouse.loads.refresh import warehouse_full_refresh
from tallyhouse.schema import WAREHOUSE_TABLES
from tallyhouse.sources.files import Location
from tests.rows import make_sale_row
from tests.support import SimulatedCrash, stopping_at, values

TABLE_PAIR = ("left", "right")


def write_table_pair(store: TableStore, row_count: int) -> None:
    for name in TABLE_PAIR:
        store.replace(name, store.spark.range(row_count, numPartitions=1))


def sizes(store: TableStore) -> list[int]:
    return [store.read(name).count() for name in TABLE_PAIR]


def test_uncommitted_writes_are_visible_only_to_writer(spark, store):
    reader = TableStore(spark, store.folder)
    write_table_pair(store, 1)
    with store.together(TABLE_PAIR):
        write_table_pair(store, 2)
        store.append("left", spark.range(3))
        store.replace("other", spark.range(1))
        assert (sizes(store), sizes(reader)) == ([5, 2], [1, 1]) and reader.exists(
            "other"
        )
    assert sizes(store) == sizes(reader) == [5, 2]


@pytest.mark.parametrize(("markers", "size"), [(0, 1), (1, 1), (2, 1), (3, 2), (4, 2)])
def test_crash_at_any_marker_write_leaves_tables_consistent(store, markers, size):
    original_write_text = Location.write_text
    allowed_writes = iter(range(markers))

    def write_or_crash(location: Location, text: str) -> None:
        if next(allowed_writes, None) is None:
            raise SimulatedCrash
        original_write_text(location, text)

    write_table_pair(store, 1)
    with patch.object(Location, "write_text", write_or_crash), pytest.raises(
        SimulatedCrash
    ):
        with store.together(TABLE_PAIR):
            write_table_pair(store, 2)
    assert sizes(store) == [size, size]
    with store.together(TABLE_PAIR):
        store.append("left", store.spark.range(10))
    assert sizes(store) == [size + 10, size]


def test_refresh_crash_before_fact_write_leaves_warehouse_unchanged(
    spark, landing, store
):
    def get_table_versions() -> set[int]:
        return {
            store.current_writes(table.name)[-1].number for table in WAREHOUSE_TABLES
        }

    def get_unit_prices() -> list:
        return values(open_warehouse(spark, store.folder)["fact_sales"], "unit_price")

    warehouse_full_refresh(
        spark, landing.put(fact_sales=[make_sale_row(price=1)]), store.folder
    )
    with stopping_at("fact_sales"):
        warehouse_full_refresh(
            spark, landing.put(fact_sales=[make_sale_row(price=2)]), store.folder
        )
    assert (get_table_versions(), get_unit_prices()) == ({1}, [1])
    warehouse_full_refresh(spark, landing.path, store.folder)
    assert 1 not in get_table_versions() and get_unit_prices() == [2]
