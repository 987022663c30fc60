"""Pre-release acceptance suite: the quality gate checks plus seven timed reports."""

import time
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64

from tallyhouse.operators.frames import create_local_dataframe
from tallyhouse.reports import sales
from tallyhouse.sources.files import Location
from tallyhouse.sources.scratch import new_folder_path
from tallyhouse.sources.warehouse import Source, Warehouse, open_warehouse
from tallyhouse.validation.checks import (
    CHECK_EXECUTION_ERRORS,
    FAIL,
    PASS,
    WARNING,
    run_checks,
    get_overall_verdict,
)
from tallyhouse.validation.profiles import ALL_TABLES, profile_row_counts

SUITE_SCHEMA = (
    "check_name string, actual double, data_status string, limit_ms bigint, elapsed_ms bigint,"
    " status string, verdict string, report_line string, message string"
)


class ReportCheck(NamedTuple):
    """A report that must run. It is timed against ``limit_ms`` if set; else its rows are listed."""

    name: str
    report: Callable[..., DataFrame]
    limit_ms: int | None = None


_COUNTED_TABLES = [
    name for name in ALL_TABLES if name not in ("dim_channel", "dim_status")
]
REPORT_CHECKS = (
    ReportCheck("category_mix", sales.report_category_mix),
    ReportCheck("report_top_customers", sales.report_top_customers),
    ReportCheck("channel_mix", sales.report_channel_mix),
    ReportCheck("table_counts", partial(profile_row_counts, tables=_COUNTED_TABLES)),
    ReportCheck("report_monthly_sales", sales.report_monthly_sales, 5000),
    ReportCheck("report_top_products", sales.report_top_products, 3000),
    ReportCheck("report_branch_activity", sales.report_branch_activity, 4000),
)


class _CheckOutcome(NamedTuple):
    check_name: str
    actual: float | None
    data_status: str
    limit_ms: int | None
    elapsed_ms: int
    message: str
    shown: Sequence[str] = ()

    @property
    def status(self) -> str:
        is_slow = self.limit_ms is not None and self.elapsed_ms > self.limit_ms
        return WARNING if self.data_status == PASS and is_slow else self.data_status


def acceptance_suite_run(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    reports: Sequence[ReportCheck] = REPORT_CHECKS,
) -> DataFrame:
    """Run all twenty pre-release checks and write a text report to the ``target`` folder.

    A check that cannot run fails without stopping the others, and a report that succeeds but
    exceeds its time limit gets a warning. Reports run sequentially so that each is timed in
    isolation. The file name includes the run timestamp, so earlier reports are not overwritten.
    """
    run_at = datetime.now(UTC)
    warehouse = open_warehouse(spark, source)
    outcomes = [
        _CheckOutcome(
            result.check_name,
            result.actual,
            result.status,
            None,
            result.elapsed_ms,
            result.message,
        )
        for result in run_checks(warehouse)
    ]
    outcomes += [_run_report_check(warehouse, check) for check in reports]
    verdict = get_overall_verdict(outcome.status for outcome in outcomes)

    output_dir = Location(spark, target or new_folder_path(spark, "trial"))
    report_file = output_dir / f"acceptance-{run_at:%Y%m%dT%H%M%S%f}.txt"
    report_file.write_text("\n".join(_format_report_lines(outcomes, verdict, run_at)))
    lines = report_file.read_text().split("\n")
    headings = {line.partition("] ")[2]: line for line in lines if line.startswith("[")}
    rows = [
        (*o[:5], o.status, verdict, headings[o.check_name], o.message) for o in outcomes
    ]
    return create_local_dataframe(spark, rows, SUITE_SCHEMA)


def _run_report_check(warehouse: Warehouse, check: ReportCheck) -> _CheckOutcome:
    start_time, output_lines = time.monotonic(), []
    try:
        report_df = check.report(warehouse.spark, warehouse)
        if check.limit_ms is None:
            output_lines = [
                " | ".join(map(str, row))
                for row in (report_df.columns, *report_df.collect())
            ]
            row_count = len(output_lines) - 1
        else:
            # The checksum forces Spark to evaluate every column, which a plain count would not.
            row_count, _ = report_df.agg(count("*"), bit_xor(xxhash64("*"))).first()
        actual, status, message = float(row_count), PASS, f"{row_count:,} rows"
    except CHECK_EXECUTION_ERRORS as error:
        actual, status, message = None, FAIL, f"Could not run: {error}".splitlines()[0]
    elapsed_ms = int(1000 * (time.monotonic() - start_time))
    return _CheckOutcome(
        check.name, actual, status, check.limit_ms, elapsed_ms, message, output_lines
    )


def _format_report_lines(
    outcomes: Sequence[_CheckOutcome], verdict: str, run_at: datetime
) -> Iterator[str]:
    status_counts = Counter(outcome.status for outcome in outcomes)
    yield f"Acceptance suite of {run_at:%Y-%m-%d %H:%M:%S} UTC: {verdict}"
    yield f"{status_counts[PASS]} passed, {status_counts[WARNING]} warned, {status_counts[FAIL]} failed"
    for status, heading in ((FAIL, "Failed"), (WARNING, "Warned")):
        if names := [
            outcome.check_name for outcome in outcomes if outcome.status == status
        ]:
            yield f"{heading}: {', '.join(names)}"
    yield ""
    for outcome in outcomes:
        limit_suffix = (
            "" if outcome.limit_ms is None else f" of {outcome.limit_ms} ms allowed"
        )
        yield f"[{outcome.status}] {outcome.check_name}"
        for detail in (
            outcome.message,
            f"{outcome.elapsed_ms} ms{limit_suffix}",
            *outcome.shown,
        ):
            yield "    " + " ".join(detail.splitlines())
        yield ""
