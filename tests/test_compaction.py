"""Tests for small-file compaction of the sales fact table."""

from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import lit

from tallyhouse import TableStore, open_warehouse
from tallyhouse.loads.compaction import compact_sales_fact, plan_merges
from tallyhouse.loads.orders import append_new_orders
from tallyhouse.plans.update import warehouse_update_run
from tallyhouse.schema import FACT_SALES, MONTH_COLUMNS
from tallyhouse.sources.files import Location
from tallyhouse.sources.namespace import Namespace
from tallyhouse.sources.warehouse import conform_to_schema
from tests.rows import UNKNOWN_KEY, message, make_sale_row
from tests.support import (
    SimulatedCrash,
    plan_of,
    collect_scan_metrics,
    session_setting,
    values,
)


def load(
    store: TableStore, start_id: int, size: int, month: int | None = 1, files: int = 1
) -> None:
    """Append synthetic sales with pseudo-random order numbers to one month partition."""
    ids_df = store.spark.range(start_id, start_id + size, numPartitions=files)
    sales_df = conform_to_schema(
        ids_df.selectExpr("id sale_id", "md5(string(id)) order_number"), FACT_SALES
    )
    partition_cols = {
        "cal_year": lit(month and 2025).cast("int"),
        "cal_month": lit(month).cast("int"),
    }
    store.append(
        "fact_sales", sales_df.withColumns(partition_cols), partition_by=MONTH_COLUMNS
    )


def read_fact_sales(store: TableStore) -> DataFrame:
    return store.read("fact_sales", f"{FACT_SALES.ddl}, cal_year int, cal_month int")


def get_file_stats(store: TableStore) -> dict[Path, tuple[int, int]]:
    paths = [Path(urlparse(file).path) for file in read_fact_sales(store).inputFiles()]
    return {path: (path.stat().st_size, path.stat().st_mtime_ns) for path in paths}


def test_compacts_fifty_appends_into_one_file_per_month(spark, store):
    load(store, -10, 10, month=2)
    initial_stats = get_file_stats(store)
    for batch in range(50):
        load(store, 10 * batch, 10, month=1 if batch % 10 else None)
    pre_compaction_df = read_fact_sales(store)
    assert plan_of(pre_compaction_df).count("FileScan") == 1

    report_df = compact_sales_fact(spark, store.folder)
    assert values(
        report_df, "cal_month", "row_count", "loads", "files_after", "rewritten"
    ) == [
        (1, 450, 45, 1, True),
        (2, 10, 1, 1, False),
        (None, 50, 5, 1, True),
    ]
    stats_after = get_file_stats(store)
    assert (
        initial_stats.items() < stats_after.items()
        and len(store.current_writes("fact_sales")) == 1
    )
    assert (
        values(read_fact_sales(store), "sale_id")
        == values(pre_compaction_df, "sale_id")
        == list(range(-10, 500))
    )
    assert collect_scan_metrics(
        read_fact_sales(store).where("cal_year = 2025 AND cal_month = 1")
    ) == (1, 450)
    assert len(store.superseded("fact_sales")) == 50

    assert not any(values(compact_sales_fact(spark, store.folder), "rewritten"))
    assert get_file_stats(store) == stats_after


@pytest.mark.parametrize("is_published", [False, True])
def test_skips_large_files_and_merges_small_files_to_target_size(
    spark, store, is_published
):
    if is_published:
        Namespace(spark, "compacted").create()
        store.publish_in(Namespace(spark, "compacted"))
    with session_setting(spark, "spark.sql.files.maxRecordsPerFile", "1000"):
        load(store, 0, 2010)
    load(store, 2010, 990)
    load(store, 3000, 3000, files=40)
    large_files = {
        path: stat for path, stat in get_file_stats(store).items() if stat[0] >= 20_000
    }
    assert len(large_files) == 3

    report = compact_sales_fact(spark, store.folder, file_bytes=40_000).first()
    stats_after = get_file_stats(store)
    assert (report.small_before, report.files_after) == (41, len(stats_after))
    assert (
        report.small_after
        == sum(size < 20_000 for size, _ in stats_after.values())
        <= 1
    )
    assert max(size for size, _ in stats_after.values()) <= 80_000
    assert len(large_files.items() & stats_after.items()) == (1 if is_published else 3)
    sales_df = (
        spark.table("compacted.fact_sales") if is_published else read_fact_sales(store)
    )
    assert values(sales_df, "sale_id") == list(range(6000))


def test_retries_oversized_merge_with_smaller_groups(spark, store):
    load(store, 0, 4000, files=16)
    size_multipliers = iter([8])

    def plan_oversized_once(
        small_files: list[Row], group_bytes: int
    ) -> list[list[Row]]:
        return plan_merges(small_files, group_bytes * next(size_multipliers, 1))

    with patch("tallyhouse.loads.compaction.plan_merges", plan_oversized_once):
        compact_sales_fact(spark, store.folder, file_bytes=40_000)
    assert max(size for size, _ in get_file_stats(store).values()) <= 80_000
    assert values(read_fact_sales(store), "sale_id") == list(range(4000))


def test_loads_are_unaffected_by_interrupted_or_completed_compaction(
    spark, landing, store
):
    feed = [
        message(1, "A"),
        message(2, "B", "2025-02-01"),
        message(3, "C", sale_date="2025-03-03"),
    ]
    sales = [make_sale_row("2025-01-02"), make_sale_row(sale_date_id=UNKNOWN_KEY)]
    source = landing.put(fact_sales=sales, order_feed=feed)
    warehouse_update_run(spark, source, store.folder)
    stats_before = get_file_stats(store)
    with patch.object(
        Location, "write_text", side_effect=SimulatedCrash
    ), pytest.raises(SimulatedCrash):
        compact_sales_fact(spark, store.folder)
    assert get_file_stats(store) == stats_before

    compact_sales_fact(spark, store.folder)
    stats_after = get_file_stats(store)
    replayed_df = append_new_orders(spark, source, store.folder)
    batches = values(replayed_df, "first_sale_id", "last_sale_id", "stored_rows")
    assert batches == [(3, 4, 4), (5, 5, 5)]
    assert get_file_stats(store) == stats_after and len(stats_after) == 3

    feed.append(message(4, "D", "2025-04-01"))
    feed.append(message(5, "C", "2025-04-01", delivery_date="2025-03-04"))
    restated_df = warehouse_update_run(
        spark, landing.put(order_feed=feed), store.folder
    )
    assert values(restated_df, "cal_month") == [1, 3]
    sales = open_warehouse(spark, store.folder)["fact_sales"]
    assert values(sales, "sale_id", "order_number")[2:] == [
        (3, "A"),
        (4, "C"),
        (5, "B"),
        (6, "D"),
    ]


def test_rejects_sales_not_partitioned_by_month(spark, landing, store):
    source_warehouse = open_warehouse(spark, landing.put(fact_sales=[make_sale_row()]))
    store.replace("fact_sales", source_warehouse["fact_sales"])
    with pytest.raises(ValueError, match="not stored by month"):
        compact_sales_fact(spark, store.folder)
