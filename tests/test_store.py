"""Tests for the table store, staged tables and warehouse data sources."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import assert_true, col, isnull

from tallyhouse import TableStore, Warehouse, open_warehouse
from tallyhouse.reports.sales import report_monthly_sales
from tallyhouse.sources.scratch import (
    discard_staged,
    get_shared_folder,
    stage,
    staging_scope,
)
from tallyhouse.sources.store import open_store
from tallyhouse.validation.profiles import profile_row_counts
from tests.rows import make_sale_row
from tests.support import plan_of, values


def test_read_returns_latest_replace_and_subsequent_appends(spark, store):
    store.append("numbers", spark.range(9))
    store.replace("numbers", store.read("numbers").where("id < 2"))
    store.append("numbers", spark.range(5, 6))

    assert values(store.read("numbers"), "id") == [0, 1, 5]
    assert [Path(path).name for path in store.superseded("numbers")] == ["00000001-add"]


@pytest.mark.parametrize("write", ["replace", "append"])
def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, store, write):
    store.replace("numbers", spark.range(2))
    failing_df = spark.range(10, 20, numPartitions=4).where(
        isnull(assert_true(col("id") < 19))
    )

    with pytest.raises(Exception, match="is not true"):
        getattr(store, write)("numbers", failing_df, label="second")
    assert values(store.read("numbers"), "id") == [0, 1]

    getattr(store, write)("numbers", spark.range(7, 8), label="second")
    assert values(store.read("numbers"), "id")[-1] == 7


def test_write_with_duplicate_label_is_skipped(spark, store):
    for label in ("one", "one", "two"):
        store.append("numbers", spark.range(1), label=label)
    assert store.read("numbers").count() == 2


def test_replace_partitions_overwrites_only_matching_partitions(spark, store):
    def make_numbers_df(*bounds: int):
        return spark.range(*bounds, numPartitions=1).selectExpr(
            "id", "nullif(id % 3, 0) rest"
        )

    store.replace("numbers", make_numbers_df(0, 3), partition_by=["rest"])
    store.append("numbers", make_numbers_df(3, 6), partition_by=["rest"])
    store.replace_partitions("numbers", make_numbers_df(6, 8), ["rest"])
    store.append("numbers", make_numbers_df(9, 10), partition_by=["rest"])
    assert values(store.read("numbers", "id long, rest long"), "id") == [2, 5, 6, 7, 9]

    store.append("numbers", make_numbers_df(0, 1))
    with pytest.raises(ValueError, match="outside any partition"):
        store.replace_partitions("numbers", make_numbers_df(0, 1), ["rest"])


def test_store_expires_only_old_versions_it_wrote(spark, store):
    TableStore(spark, store.folder).replace("numbers", spark.range(1))
    for i in range(20):
        store.replace("numbers", spark.range(i, i + 1, numPartitions=1))

    retained_versions = sorted(
        int(path.name[:8]) for path in Path(store.folder, "numbers").iterdir()
    )
    assert retained_versions == [1, 18, 19, 20, 21]
    assert values(store.read("numbers"), "id") == [19]


def test_open_store_rejects_landing_folder(spark, landing):
    with pytest.raises(ValueError, match="landed files"):
        open_store(spark, landing.path)


def test_staged_tables_persist_in_shared_folder_until_scope_exits(spark):
    with staging_scope():
        staged_file = Path(urlparse(stage(spark.range(3)).inputFiles()[0]).path)
        assert staged_file.exists() and staged_file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not staged_file.exists()


def test_staged_result_persists_until_outer_scope_exits(spark):
    with staging_scope():
        with staging_scope():
            staged_file = Path(
                urlparse(stage(spark.range(3), result=True).inputFiles()[0]).path
            )
        assert staged_file.exists()
    assert not staged_file.exists()


def test_only_staged_tables_can_be_discarded(spark, landing):
    staged_df = stage(spark.range(3))
    staged_file = Path(urlparse(staged_df.inputFiles()[0]).path)
    discard_staged(staged_df)
    assert not staged_file.exists()
    with pytest.raises(KeyError):
        discard_staged(open_warehouse(spark, landing.path)["dim_date"])


@pytest.mark.parametrize("master", ["local[2]", "yarn"])
def test_staging_falls_back_to_warehouse_dir_without_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.sql.warehouse.dir": "hdfs:///dw/"}
    )
    assert get_shared_folder(session) == "hdfs:///dw/tallyhouse-scratch"


def test_staging_on_cluster_rejects_local_warehouse_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.sql.warehouse.dir": "file:/dw"}
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(session)


def test_row_counts_use_parquet_footers_for_landing_and_stored_tables(
    spark, landing, store
):
    source = landing.put(
        fact_sales=[make_sale_row(), make_sale_row("2025-02-02")], dim_status=[{}] * 5
    )
    landing.put_file("dim_status", "second", [{}] * 2)
    sales_df = open_warehouse(spark, source)["fact_sales"]
    store.replace("fact_sales", sales_df, partition_by=["sale_date_id"])
    store.append("fact_sales", sales_df.limit(1))
    store.replace("fact_web", sales_df.limit(0), partition_by=["sale_date_id"])

    landing_counts_df = profile_row_counts(spark, source)
    stored_counts_df = profile_row_counts(
        spark, store.folder, tables=["fact_sales", "fact_web"]
    )
    assert dict(landing_counts_df.collect()) == {
        **dict.fromkeys(
            ["dim_product", "dim_customer", "dim_branch", "dim_employee"], 3
        ),
        **dict.fromkeys(["fact_finance", "fact_survey", "fact_web"], 0),
        **{"dim_date": 1067, "dim_channel": 3, "dim_status": 7, "fact_sales": 2},
    }
    assert dict(stored_counts_df.collect()) == {"fact_sales": 3, "fact_web": 0}
    for plan in map(plan_of, (landing_counts_df, stored_counts_df)):
        assert (
            plan.count("PushedAggregation: [COUNT(*)]")
            == plan.count("Scan parquet")
            > 2
        )


def test_reports_run_on_catalog_tables(spark, landing):
    open_warehouse(spark, landing.put(fact_sales=[make_sale_row()])).create_views()
    report_df = report_monthly_sales(spark, Warehouse(spark, spark.table))
    assert report_df.collect() == [(2024, 1, 1, 100)]
