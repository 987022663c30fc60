"""Tests for Hilbert curve clustering of sales, which enables data skipping on any cluster key."""

import math
from itertools import pairwise, product
from pathlib import Path
from random import Random
from urllib.parse import urlparse

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyhouse import TableStore, open_warehouse
from tallyhouse.loads.catalog import publish_tables
from tallyhouse.loads.compaction import compact_sales_fact
from tallyhouse.loads.layout import cluster_fact_tables, get_sales_cluster_keys
from tallyhouse.loads.orders import append_new_orders, merge_order_updates
from tallyhouse.operators.curves import (
    spread_bits,
    with_curve_position,
    with_hilbert_index,
)
from tallyhouse.operators.frames import create_local_dataframe
from tallyhouse.session import session_options
from tests.rows import UNKNOWN_KEY, message, make_sale_row
from tests.support import assert_same_rows, plan_of, collect_scan_metrics, values

KEYS = ["product_id", "customer_id", "branch_id"]
KEYS_SCHEMA = ", ".join(f"{name} long" for name in ["id", *KEYS])

_random = Random(3)
KEY_PATTERNS = {
    "independent": lambda n: [_random.randrange(1000) for _ in KEYS],
    "a third on one key": lambda n: [_random.choice([7, n, -n]) for _ in KEYS],
    "all keys alike": lambda n: [n % 230] * 3,
    "ids with ever larger gaps": lambda n: [_random.randrange(1000) ** 6 for _ in KEYS],
    "too large for a double": lambda n: [
        2**63 - 1 - _random.randrange(200) for _ in KEYS
    ],
    "mostly null or constant": lambda n: [
        None if n % 3 else n,
        1,
        _random.randrange(200),
    ],
}


def mean_scan_fraction(key_values: list[int | None], num_chunks: int) -> float:
    """Return the mean fraction of equal-sized chunks whose min/max range covers a distinct value."""
    chunk_size = math.ceil(len(key_values) / num_chunks)
    chunks = [
        set(key_values[start : start + chunk_size]) - {None}
        for start in range(0, len(key_values), chunk_size)
    ]
    ranges = [(min(chunk), max(chunk)) for chunk in chunks if chunk]
    distinct_values = set(key_values) - {None}
    chunks_scanned = sum(
        low <= value <= high for value in distinct_values for low, high in ranges
    )
    return chunks_scanned / len(distinct_values) / len(chunks)


def list_input_files(store: TableStore) -> set[Path]:
    return {Path(urlparse(file).path) for file in store.read("fact_sales").inputFiles()}


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 5), (3, 4), (4, 3), (5, 3)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(spark, axes, bits):
    points = np.array(list(product(range(2**bits), repeat=axes)))
    cells = (spread_bits(points, axes) << np.arange(axes)).sum(axis=1)
    grid_df = create_local_dataframe(
        spark, zip(cells, points, strict=True), "cell long, point array<long>"
    )
    indexed_points = values(
        with_hilbert_index(grid_df, "cell", axes, bits, "place"), "place", "point"
    )
    assert [index for index, _ in indexed_points] == list(range(len(points)))
    assert {math.dist(prev[1], curr[1]) for prev, curr in pairwise(indexed_points)} == {
        1
    }


@pytest.mark.parametrize("pattern", KEY_PATTERNS)
def test_key_ranges_are_narrow_for_any_chunk_size(spark, pattern):
    df = create_local_dataframe(
        spark, [(n, *KEY_PATTERNS[pattern](n)) for n in range(6000)], KEYS_SCHEMA
    )
    sorted_rows = values(with_curve_position(df, KEYS, "id", "place"), "place", *KEYS)
    for key_values in list(zip(*sorted_rows, strict=True))[1:]:
        assert len(set(key_values)) == 1 or mean_scan_fraction(
            key_values, 60
        ) < 0.42 > 2 * mean_scan_fraction(key_values, 500)


def test_curve_position_avoids_shuffle_and_is_independent_of_partitioning(spark):
    def get_position_checksum(num_rows: int, num_partitions: int) -> list:
        key_exprs = [f"xxhash64(id, {n}) % 500 AS {key}" for n, key in enumerate(KEYS)]
        keyed_df = spark.range(num_rows, numPartitions=num_partitions).selectExpr(
            "id", *key_exprs
        )
        indexed_df = with_curve_position(keyed_df, KEYS, "id", "place")
        assert "Exchange" not in plan_of(indexed_df) and indexed_df.columns == [
            "id",
            *KEYS,
            "place",
        ]
        return indexed_df.selectExpr("count(*)", "bit_xor(xxhash64(id, place))").first()

    assert get_position_checksum(200_000, 1) == get_position_checksum(200_000, 7)
    assert get_position_checksum(0, 1) == (0, None)


def test_clustering_enables_data_skipping_on_each_key_and_is_idempotent(
    spark, landing, store
):
    key_rows = (
        dict(zip(KEYS, KEY_PATTERNS["independent"](n), strict=True))
        for n in range(20_000)
    )
    edge_case_rows = [
        make_sale_row(sale_date_id=UNKNOWN_KEY),
        make_sale_row("2024-06-06", product_id=None),
    ]
    source = landing.put(
        fact_sales=[
            *(make_sale_row("2025-01-05", **row) for row in key_rows),
            *edge_case_rows,
        ]
    )
    sales_df = open_warehouse(spark, source)["fact_sales"]
    publish_tables(spark, source, store.folder, "curved", None)
    reader_session = spark.newSession()

    def measure_scan_fractions() -> list[float]:
        fractions = []
        for key in KEYS:
            filtered_dfs = [
                reader_session.table("curved.fact_sales").where(f"{key} = {n}")
                for n in (90, 610)
            ]
            expected = sales_df.where(f"{key} = 90").collect()
            assert_same_rows(
                filtered_dfs[0].select(sales_df.columns).collect(), expected
            )
            fractions.append(
                sum(collect_scan_metrics(df).rows for df in filtered_dfs) / 2 / 20_000
            )
        return fractions

    assert measure_scan_fractions()[1:] == [1, 1]
    with session_options(spark, {"parquet.page.row.count.limit": "100"}):
        report_rows = cluster_fact_tables(
            spark, store.folder, store.folder, sales_key=KEYS
        ).collect()
    assert max(measure_scan_fractions()) < 0.33
    assert sorted(row.row_count for row in report_rows) == [1, 1, 20_000]
    stored_df = reader_session.table("curved.fact_sales").select(sales_df.columns)
    assert_same_rows(stored_df.collect(), sales_df.collect())

    files_before = list_input_files(store)
    rerun_df = cluster_fact_tables(spark, store.folder, store.folder, sales_key=KEYS)
    assert_same_rows(rerun_df.collect(), report_rows)
    assert list_input_files(store) == files_before


def test_append_merge_and_compaction_preserve_clustering(spark, landing, store):
    def make_random_keys() -> dict[str, int]:
        return {key: _random.randint(1, 64) for key in KEYS}

    dimensions = dict.fromkeys(["dim_product", "dim_customer", "dim_branch"], [{}] * 64)
    feed = [message(n, f"NEW{n}", **make_random_keys()) for n in range(2000)]
    sales = [make_sale_row("2025-01-05", **make_random_keys()) for _ in range(2000)]
    source = landing.put(
        **dimensions,
        fact_sales=sales,
        order_feed=[*feed, message(-1, "O2", status_id=3)],
    )
    cluster_fact_tables(spark, source, store.folder, sales_key=KEYS)
    steps = [
        lambda: append_new_orders(spark, source, store.folder),
        lambda: compact_sales_fact(spark, store.folder),
        lambda: merge_order_updates(spark, source, store.folder),
    ]
    for step in steps:
        files_before = list_input_files(store)
        step()
        largest_new_file = pq.ParquetFile(
            max(list_input_files(store) - files_before, key=lambda f: f.stat().st_size)
        )
        assert (
            get_sales_cluster_keys(store) == KEYS
            and "_on_curve" not in largest_new_file.schema.names
        )
        assert all(
            mean_scan_fraction(column.to_pylist(), 64) < 0.42
            for column in largest_new_file.read(KEYS)
        )
    assert values(store.read("fact_sales"), "sale_id") == list(range(1, 4001))


@pytest.mark.parametrize("keys", [[], ["product_id", "quantity"]])
def test_rejects_empty_or_non_lookup_cluster_keys(spark, landing, keys):
    with pytest.raises(ValueError, match="sales key"):
        cluster_fact_tables(spark, landing.path, sales_key=keys)
