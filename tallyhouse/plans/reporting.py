"""The report runs that follow a load: validation, the quality gate and the KPIs."""

import logging
from collections import Counter
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from tallyhouse.kpis import KPI_REPORTS
from tallyhouse.operators.frames import create_local_dataframe
from tallyhouse.session import run_concurrently
from tallyhouse.settings import DEFAULTS, Settings
from tallyhouse.sources.scratch import staging_scope
from tallyhouse.sources.store import open_store
from tallyhouse.sources.warehouse import Source, open_warehouse
from tallyhouse.validation import audits, profiles
from tallyhouse.validation.checks import (
    FAIL,
    GATE_CHECKS,
    PASS,
    WARNING,
    Check,
    run_checks,
    get_overall_verdict,
)

log = logging.getLogger(__name__)

VALIDATION_REPORTS = (
    profiles.profile_row_counts,
    profiles.profile_calendar,
    profiles.profile_dimension_mix,
    profiles.profile_sales_by_month,
    profiles.profile_sales_by_category,
    profiles.profile_sales_by_channel,
    profiles.profile_sales_by_status,
    profiles.profile_finance_by_month,
    profiles.profile_finance_by_branch,
    profiles.profile_survey_scores,
    profiles.profile_survey_by_branch,
    profiles.profile_web_by_month,
    profiles.profile_conversion_spread,
    audits.audit_delivery_dates,
    audits.audit_orphan_keys,
    audits.audit_duplicate_codes,
    audits.audit_sales_values,
    audits.warehouse_summary,
)
MET_STATUSES = ["MET", "POSITIVE", "IN_RANGE"]
KPI_SUMMARY_SCHEMA = (
    "kpi_number int, report_name string, report_rows bigint, rows_met bigint"
)

QUALITY_REPORT = "reports/quality_gate"
QUALITY_REPORT_SCHEMA = (
    "run_at timestamp, check_name string, status string, expected double, actual double,"
    " message string, elapsed_ms bigint, verdict string, passes int, warnings int, failures int"
)


def get_report_table_name(report: Callable[..., DataFrame]) -> str:
    """The name under which a run stores a report."""
    return f"reports/{report.__name__}"


def validation_report_run(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Store every profile and audit, and return the executive summary. Findings stop nothing."""
    warehouse = open_warehouse(spark, source)
    store = open_store(spark, target)

    def write(report: Callable[..., DataFrame]) -> DataFrame:
        return store.replace(get_report_table_name(report), report(spark, warehouse))

    *_, summary = run_concurrently(spark, write, VALIDATION_REPORTS)
    return summary


def quality_gate(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    checks: Sequence[Check] = GATE_CHECKS,
) -> DataFrame:
    """Run the integrity and quality checks and say whether the warehouse may be released.

    Any failure makes the verdict BLOCKED, warnings alone make it REVIEW, and otherwise it is READY.
    The results are added to ``reports/quality_gate`` under the time of the run.
    """
    run_at = datetime.now(UTC)
    results = run_checks(open_warehouse(spark, source), checks)
    tally = Counter(result.status for result in results)
    summary = (get_overall_verdict(tally), tally[PASS], tally[WARNING], tally[FAIL])
    log.info("Quality gate %s: %d passed, %d warned, %d failed", *summary)

    rows = [(run_at, *result, *summary) for result in results]
    report = create_local_dataframe(spark, rows, QUALITY_REPORT_SCHEMA)
    open_store(spark, target).append(
        QUALITY_REPORT, report, label=f"{run_at:%Y%m%dT%H%M%S%f}"
    )
    return report.select(
        "check_name", "status", "expected", "actual", "verdict", "message"
    )


def kpi_report_run(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Store all twenty KPI reports for the year, as-of date and targets in ``settings``.

    Returns how many rows each stored report has and how many of them meet their target.
    """
    warehouse = open_warehouse(spark, source)
    store = open_store(spark, target)

    def write(report: Callable[..., DataFrame]) -> tuple[int, str, int, int]:
        stored = store.replace(
            get_report_table_name(report), report(spark, warehouse, settings)
        )
        tally = stored.agg(
            count("*"), count_if(col("status").isin(MET_STATUSES))
        ).first()
        return KPI_REPORTS.index(report) + 1, report.__name__, *tally

    with staging_scope():
        return create_local_dataframe(
            spark, run_concurrently(spark, write, KPI_REPORTS), KPI_SUMMARY_SCHEMA
        )
