"""Tests for atomic release promotion and rollback."""

from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from tallyhouse import open_warehouse
from tallyhouse.cli import main
from tallyhouse.loads.catalog import publish_warehouse_catalog
from tallyhouse.plans.promotion import (
    adopt_release,
    offer_release,
    refresh_release,
    roll_back_release,
)
from tallyhouse.sources.releases import ProductionNamespace
from tests.rows import UNKNOWN_KEY, LandingZone, make_fact_row, make_sale_row
from tests.support import SimulatedCrash, collect_scan_metrics, stopping_at, values

_ID_COUNTER = count()


def build_candidate_warehouse(
    landing: LandingZone, marker: int, **overrides: object
) -> str:
    """Write a candidate warehouse whose branch and sales rows are tagged with `marker`."""
    sales = [
        make_sale_row("2024-01-10", quantity=marker, **overrides),
        make_sale_row("2024-02-10", quantity=marker),
    ]
    return landing.put(
        dim_branch=[{"address": str(marker)}],
        fact_sales=sales,
        fact_survey=[make_fact_row()],
    )


class ProductionEnv:
    """A production namespace with an initial release and a long-lived reader session."""

    def __init__(self, spark, landing: LandingZone, folder: Path):
        self.name = f"shop_{next(_ID_COUNTER)}"
        self.folder = folder
        self.visitor = spark.newSession()
        adopt_release(
            spark,
            build_candidate_warehouse(landing, 1),
            str(folder),
            namespace=self.name,
        )
        self.visitor.sql(f"USE {self.name}")
        assert self.marks() == {1}

    def marks(self) -> set[int]:
        query = "SELECT quantity FROM fact_sales UNION ALL SELECT int(address) FROM dim_branch"
        rows = self.visitor.sql(query).collect()
        assert len(rows) == 3
        return {marker for (marker,) in rows}

    def data_files(self) -> set[Path]:
        return set(self.folder.glob("[df]*_*/**/*.parquet"))


@pytest.fixture
def shop(spark, landing, tmp_path) -> ProductionEnv:
    return ProductionEnv(spark, landing, tmp_path / "all releases")


def test_releases_are_gated_audited_and_rolled_back_one_at_a_time(spark, landing, shop):
    def submit_candidate(
        marker: int, overrides: dict, **options: object
    ) -> tuple[str, str, set[int]]:
        source = build_candidate_warehouse(landing, marker, **overrides)
        result = offer_release(spark, source, namespace=shop.name, **options).first()
        return result.verdict, result.outcome, shop.marks()

    null_employee = {"employee_id": None}
    waiver = {"waive": ["sales_employee"]}
    negative_margin = null_employee | {"unit_cost": 500}
    assert submit_candidate(2, null_employee, accept_warnings=True) == (
        "BLOCKED",
        "REFUSED",
        {1},
    )
    assert submit_candidate(3, null_employee, **waiver) == ("READY", "PROMOTED", {3})
    snapshot = open_warehouse(spark, f"catalog:{shop.name}")
    assert submit_candidate(4, negative_margin, **waiver) == ("REVIEW", "REFUSED", {3})
    assert submit_candidate(5, negative_margin, **waiver, accept_warnings=True) == (
        "REVIEW",
        "PROMOTED",
        {5},
    )

    assert values(snapshot["fact_sales"], "quantity") == [3, 3]
    month_df = shop.visitor.sql(
        "SELECT * FROM fact_sales WHERE cal_year = 2024 AND cal_month = 2"
    )
    assert collect_scan_metrics(month_df) == (1, 1)
    reports_df = spark.table(f"{shop.name}_releases.gate_reports")
    assert reports_df.count() == 4 * 13
    assert values(reports_df.where("waived AND status = 'FAIL'"), "release_no") == [
        3,
        4,
        5,
    ]

    files = shop.data_files()
    for marker in (3, 1, 1):
        assert (
            roll_back_release(spark, namespace=shop.name).first().release_no == marker
        )
        assert shop.marks() == {marker}
    assert shop.data_files() == files and files
    outcomes = values(
        spark.table(f"{shop.name}_releases.outcomes"), "decided_at", "outcome"
    )
    assert [outcome for _, outcome in outcomes] == [
        "ADOPTED",
        *["REFUSED", "PROMOTED"] * 2,
        *["ROLLED_BACK"] * 2,
    ]


def test_readers_see_consistent_release_after_crash_at_any_step(spark, landing, shop):
    @contextmanager
    def crash_before_write(table: str):
        original_add = ProductionNamespace.add

        def add_or_crash(
            production: ProductionNamespace, name: str, *args: object
        ) -> None:
            if name == table:
                raise SimulatedCrash
            original_add(production, name, *args)

        with patch.object(ProductionNamespace, "add", add_or_crash), pytest.raises(
            SimulatedCrash
        ):
            yield

    with stopping_at("fact_sales"):
        refresh_release(
            spark, build_candidate_warehouse(landing, 2), namespace=shop.name
        )
    assert shop.marks() == {1}
    for marker, table, live_marker in (
        (3, "fact_survey", 1),
        (4, "gate_reports", 1),
        (5, "outcomes", 5),
    ):
        with crash_before_write(table):
            offer_release(
                spark, build_candidate_warehouse(landing, marker), namespace=shop.name
            )
        assert shop.marks() == {live_marker}

    invalid_source = build_candidate_warehouse(landing, 6, product_id=UNKNOWN_KEY)
    assert (
        main(["offer_release", "--source", invalid_source, "--namespace", shop.name])
        == 1
    )
    assert main(["roll_back_release", "--namespace", shop.name]) == 0
    assert shop.marks() == {1}
    with pytest.raises(ValueError, match="only an offer"):
        publish_warehouse_catalog(spark, invalid_source, namespace=shop.name)


def test_releases_and_loaded_tables_use_zstd_compression(spark, landing, shop):
    original_codec = spark.conf.get("spark.sql.parquet.compression.codec")
    refresh_release(spark, build_candidate_warehouse(landing, 2), namespace=shop.name)

    assert shop.marks() == {2}
    for files in (shop.data_files(), shop.folder.glob("loaded/fact_sales/*/*.parquet")):
        footers = [footer for footer in map(pq.read_metadata, files) if footer.num_rows]
        assert {footer.row_group(0).column(0).compression for footer in footers} == {
            "ZSTD"
        }
    assert spark.conf.get("spark.sql.parquet.compression.codec") == original_codec


def test_rejects_unknown_waiver_and_namespace_already_in_use(spark, landing):
    with pytest.raises(ValueError, match="sales_seller"):
        offer_release(spark, landing.path, namespace="unmade", waive=["sales_seller"])
    spark.sql("CREATE NAMESPACE taken")
    spark.sql("CREATE VIEW taken.dim_date AS SELECT 1 date_id")
    with pytest.raises(ValueError, match="tables of its own"):
        adopt_release(spark, landing.path, namespace="taken")
