"""Tests for sampling a test warehouse from the full warehouse."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import count_distinct

from tallyhouse import Warehouse, open_warehouse
from tallyhouse.loads.extract import SAMPLING_KEYS, extract_test_warehouse
from tallyhouse.operators.star import Star
from tallyhouse.plans.reporting import quality_gate
from tallyhouse.schema import MONTH_COLUMNS, WAREHOUSE_TABLES
from tests.awkward import write_edge_case_tables


def contents(warehouse: Warehouse) -> dict[str, Counter]:
    return {
        table.name: Counter(warehouse[table.name].collect())
        for table in WAREHOUSE_TABLES
    }


def test_extract_keeps_exactly_the_rows_related_to_sampled_facts(spark, landing, store):
    source = open_warehouse(spark, write_edge_case_tables(landing))
    manifest = extract_test_warehouse(
        spark, source, store.folder, scale=0.03, seed=2
    ).collect()
    expected = contents(source)
    extracted = contents(open_warehouse(spark, store.folder))

    def get_sampled_keys(column: str, *tables: str) -> set:
        return {
            row[column] for table in tables or SAMPLING_KEYS for row in extracted[table]
        }

    key_filters = {
        "fact_sales": ("order_number", get_sampled_keys("order_number", "fact_sales")),
        "fact_survey": ("survey_id", get_sampled_keys("survey_id", "fact_survey")),
        "dim_product": ("product_id", get_sampled_keys("product_id")),
        "dim_customer": ("customer_id", get_sampled_keys("customer_id")),
        "dim_employee": ("employee_id", get_sampled_keys("employee_id", "fact_sales")),
        "dim_branch": (
            "branch_id",
            get_sampled_keys("branch_id")
            | get_sampled_keys("home_branch_id", "dim_employee"),
        ),
        "fact_finance": ("branch_id", get_sampled_keys("branch_id", "dim_branch")),
    }
    for name, (column, keys) in key_filters.items():
        expected[name] = Counter(
            {row: n for row, n in expected[name].items() if row[column] in keys}
        )
    assert extracted == expected and 0 < len(extracted["dim_customer"]) < 30

    keys = Counter(
        (table.name, "|".join(map(str, row[: table.key_width])))
        for table in WAREHOUSE_TABLES
        for row in extracted[table.name].elements()
    )
    assert {(name, key): row_count for name, key, row_count in manifest} == keys

    repartitioned = Warehouse(spark, lambda name: source[name].repartition(3))
    rerun_manifest = extract_test_warehouse(
        spark, repartitioned, scale=0.03, seed=2
    ).collect()
    assert sorted(rerun_manifest) == sorted(manifest)


def test_extract_is_stratified_by_month_and_overwrites_previous_extract(
    spark, data_dir, landing, store
):
    source = str(data_dir / "sf0.1")
    extract_test_warehouse(spark, landing.path, store.folder)
    extract_test_warehouse(spark, source, store.folder)

    for fact, key in SAMPLING_KEYS.items():
        fact_dfs = (
            Star(spark, folder, fact).rows(MONTH_COLUMNS)
            for folder in (source, store.folder)
        )
        rollups = (
            df.rollup(*MONTH_COLUMNS).agg(count_distinct(key)).collect()
            for df in fact_dfs
        )
        full_counts, sample_counts = (
            {row[:2]: row[2] for row in rows} for rows in rollups
        )
        assert all(
            abs(sample_counts.get(m, 0) - n / 100) <= 0.5 * math.sqrt(n) + 1
            for m, n in full_counts.items()
        )
    assert quality_gate(spark, store.folder).where("actual IS NULL").isEmpty()
    with pytest.raises(ValueError, match="cut from"):
        extract_test_warehouse(spark, store.folder, f"{store.folder}/")
