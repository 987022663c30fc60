"""Tests for the sales block index that serves lookups by product, customer and branch."""

import math
from collections import defaultdict
from random import Random

import pytest

from tallyhouse import open_warehouse
from tallyhouse.loads.lookups import (
    INDEXED_SALES,
    LOOKUP_COLUMNS,
    SALES_BLOCKS,
    index_sales_lookups,
    list_sales_blocks,
    look_up_sales,
)
from tallyhouse.operators.star import passes
from tests.rows import UNKNOWN_KEY, make_sale_row
from tests.support import assert_same_rows, collect_scan_metrics, stopping_at, values

_random = Random(5)
KEY_PATTERNS = {
    "a third on one key": lambda n: [
        _random.choice([7, n, -n]) for _ in LOOKUP_COLUMNS
    ],
    "all keys alike": lambda n: [n % 23] * 3,
    "too large for a double": lambda n: [
        2**62 + _random.randrange(40) for _ in LOOKUP_COLUMNS
    ],
    "mostly null or constant": lambda n: [None if n % 30 else n, 1, n % 20],
}


def assert_within_bounds(
    indexed_rows: list, num_blocks: int = 64, max_scan_fraction: float = 0.33
) -> None:
    rows_by_block = defaultdict(list)
    for row in indexed_rows:
        rows_by_block[row.block_no].append(row)
    assert set(rows_by_block) <= set(range(num_blocks))
    assert max(map(len, rows_by_block.values())) <= math.ceil(
        1.3 * len(indexed_rows) / num_blocks
    )
    for key in LOOKUP_COLUMNS:
        block_stats = [
            ({row[key] for row in rows} - {None}, len(rows))
            for rows in rows_by_block.values()
        ]
        ranges = [
            (min(key_values), max(key_values), size)
            for key_values, size in block_stats
            if key_values
        ]
        distinct_values = {row[key] for row in indexed_rows} - {None}
        rows_scanned = sum(
            size
            for v in distinct_values
            for low, high, size in ranges
            if low <= v <= high
        )
        assert len(distinct_values) < 20 or rows_scanned / len(
            distinct_values
        ) <= max_scan_fraction * len(indexed_rows), key


@pytest.mark.parametrize("pattern", KEY_PATTERNS)
def test_blocks_are_balanced_with_narrow_ranges_for_any_key_distribution(
    spark, landing, pattern
):
    key_rows = (
        dict(zip(LOOKUP_COLUMNS, KEY_PATTERNS[pattern](n), strict=True))
        for n in range(1500)
    )
    indexed_rows = index_sales_lookups(
        spark, landing.put(fact_sales=[make_sale_row(**k) for k in key_rows])
    ).collect()
    assert sorted(row.sale_id for row in indexed_rows) == list(range(1, 1501))
    assert_within_bounds(indexed_rows)


@pytest.mark.parametrize(("rows", "blocks"), [(10, 64), (300, 37), (5, 1)])
def test_identical_keys_are_distributed_evenly_for_any_block_count(
    spark, landing, rows, blocks
):
    source = landing.put(fact_sales=[make_sale_row()] * rows)
    indexed_rows = index_sales_lookups(spark, source, blocks=blocks).collect()
    assert len(indexed_rows) == rows
    assert_within_bounds(indexed_rows, blocks)


def test_lookups_are_exact_and_prune_blocks_by_min_max(spark, data_dir, store):
    sales = open_warehouse(spark, str(data_dir / "sf0.01"))
    indexed_rows = index_sales_lookups(spark, sales, store.folder).collect()
    assert_within_bounds(indexed_rows)
    blocks = list_sales_blocks(spark, store.folder).collect()
    sales = sales["fact_sales"]
    assert (
        sum(block.row_count for block in blocks) == len(indexed_rows) == sales.count()
    )
    assert look_up_sales(spark, store.folder, where={}).exceptAll(sales).isEmpty()

    sample_row = next(
        row
        for row in sorted(indexed_rows)
        if row.product_id and row.customer_id % 7 == 3
    )
    for keys in (*([key] for key in LOOKUP_COLUMNS), LOOKUP_COLUMNS):
        filters = {key: sample_row[key] for key in keys}
        result_df = look_up_sales(spark, store.folder, where=filters)
        candidate_row_count = sum(
            block.row_count
            for block in blocks
            if all(
                block[f"min_{key}"] <= sample_row[key] <= block[f"max_{key}"]
                for key in keys
            )
        )
        assert (
            collect_scan_metrics(result_df).rows
            <= candidate_row_count
            < 0.6 * len(indexed_rows)
        )
        assert_same_rows(result_df.collect(), sales.where(passes(filters)).collect())
    for filters in (
        {"product_id": None},
        {"branch_id": [sample_row.branch_id, None], "quantity": 2},
    ):
        result_df = look_up_sales(spark, store.folder, where=filters)
        assert_same_rows(result_df.collect(), sales.where(passes(filters)).collect())
    assert (
        collect_scan_metrics(
            look_up_sales(spark, store.folder, where={"branch_id": -UNKNOWN_KEY})
        ).files
        == 0
    )


def test_indexing_resumes_after_failure_and_skips_unchanged_data(spark, landing, store):
    def run_indexing() -> list[int]:
        index_sales_lookups(
            spark, landing.path, store.folder, keys=["branch_id"], blocks=2
        )
        return [
            store.current_writes(name)[-1].number
            for name in (INDEXED_SALES, SALES_BLOCKS)
        ]

    def look_up_sale_ids() -> list[int]:
        return values(
            look_up_sales(spark, store.folder, where={"branch_id": 2}), "sale_id"
        )

    assert (run_indexing(), look_up_sale_ids()) == ([1, 1], [])
    sales = [make_sale_row(sale_id=n, order_number="O", branch_id=n) for n in (1, 2, 3)]
    landing.put(fact_sales=sales)
    with stopping_at(SALES_BLOCKS):
        run_indexing()
    assert look_up_sale_ids() == [2]
    assert (run_indexing(), look_up_sale_ids()) == ([2, 2], [2])
    landing.put(fact_sales=sales[::-1])
    assert run_indexing() == [2, 2]
