"""Tests that each deterministic job matches the rows and schema of its SQL definition."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from tallyhouse.catalog import JOBS, load_sql_definition
from tests.awkward import write_edge_case_tables
from tests.rows import LandingZone
from tests.support import assert_matches_sql, disable_broadcast_joins

# Jobs with columns that SQL cannot reproduce: job name -> (SQL definition, *excluded columns).
JOBS_WITH_PARTIAL_SQL = {
    "quality_gate": ("gate_results", "message"),
    "cluster_fact_tables": ("month_layout", "file_count"),
    "acceptance_suite_run": (
        "acceptance_findings",
        *("elapsed_ms", "status", "verdict", "report_line", "message"),
    ),
}
JOBS_WITH_SQL = [
    name for name in JOBS if name in JOBS_WITH_PARTIAL_SQL or load_sql_definition(name)
]


@pytest.fixture(
    scope="module", params=["realistic", "awkward and unbroadcast", "without facts"]
)
def comparisons(
    request, spark, data_dir, tmp_path_factory
) -> Iterator[dict[str, Future]]:
    """Run the selected jobs' comparisons on one source in threads, as each mostly waits on Spark."""
    landing = LandingZone(tmp_path_factory.mktemp("landing"))
    is_edge_case = request.param.startswith("awkward")
    source = write_edge_case_tables(landing) if is_edge_case else landing.path
    if request.param == "realistic":
        source = str(data_dir / "sf0.01")

    def compare_with_sql(name: str) -> None:
        definition, *excluded_columns = JOBS_WITH_PARTIAL_SQL.get(name, [name])
        result_df = JOBS[name](spark, source).drop(*excluded_columns)
        assert_matches_sql(result_df, load_sql_definition(definition), source)

    tests = [item for item in request.session.items if item.module is request.module]
    selected_jobs = dict.fromkeys(item.callspec.params["name"] for item in tests)
    with (
        disable_broadcast_joins(spark) if is_edge_case else nullcontext()
    ), ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(compare_with_sql, name) for name in selected_jobs}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_its_sql_definition(comparisons, name):
    comparisons[name].result()
