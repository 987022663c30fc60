"""Declarative quality gate checks and the code that runs them."""

import time
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tallyhouse.operators.constraints import (
    get_match_flag_name,
    find_missing_ids,
    probe_small_dimensions,
)
from tallyhouse.operators.dates import with_dates
from tallyhouse.schema import TABLES
from tallyhouse.session import run_concurrently
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.validation.audits import orphans_under

PASS, WARNING, FAIL = "PASS", "WARNING", "FAIL"
CHECK_EXECUTION_ERRORS = (PySparkException, Py4JJavaError, OSError, LookupError)


@dataclass(frozen=True)
class Check:
    """Checks that a SQL aggregate over one table is within ``band`` if set, or at most ``limit``.

    ``dates`` lists the date roles whose ``<role>_date`` column must be joined from ``dim_date``.
    """

    name: str
    table: str
    measure: str
    description: str
    limit: float = 0
    band: tuple[float, float] | None = None
    dates: tuple[str, ...] = ()
    severity: str = WARNING

    def status(self, actual: float | None) -> str:
        if actual is None:
            return FAIL
        is_within_bounds = (
            self.band[0] <= actual <= self.band[1]
            if self.band
            else actual <= self.limit
        )
        return PASS if is_within_bounds else self.severity


@dataclass(frozen=True)
class OrphanCheck(Check):
    """Counts the rows whose foreign key, named by ``measure``, is null or not in its dimension."""

    severity: str = FAIL


GATE_CHECKS = (
    OrphanCheck("sales_product", "fact_sales", "product_id", "sales without a product"),
    OrphanCheck(
        "sales_customer", "fact_sales", "customer_id", "sales without a customer"
    ),
    OrphanCheck("sales_branch", "fact_sales", "branch_id", "sales without a branch"),
    OrphanCheck(
        "sales_employee", "fact_sales", "employee_id", "sales without a seller"
    ),
    OrphanCheck(
        "sales_date", "fact_sales", "sale_date_id", "sales outside the calendar"
    ),
    OrphanCheck(
        "employee_branch", "dim_employee", "home_branch_id", "staff without a branch"
    ),
    Check(
        "required_fields",
        "fact_sales",
        "count(*) - count(unit_price, quantity, product_id)",
        "sales that lack a price, quantity or product",
    ),
    Check(
        "price_covers_cost",
        "fact_sales",
        "count_if(unit_price < unit_cost)",
        "sales at a loss",
    ),
    Check(
        "discount_cap",
        "fact_sales",
        "count_if(2 * unit_discount > unit_price)",
        "sales discounted by more than half",
    ),
    Check(
        "date_order",
        "fact_sales",
        "count_if(order_date IS NOT NULL AND delivery_date IS NOT NULL"
        " AND sale_date NOT BETWEEN order_date AND delivery_date)",
        "sales dated before their order or after their delivery",
        dates=("order", "sale", "delivery"),
    ),
    Check(
        "inactive_customers",
        "dim_customer",
        "try_divide(100 * count_if(NOT customer_active), count(*))",
        "percent of customers inactive",
        limit=20,
    ),
    Check(
        "inactive_products",
        "dim_product",
        "try_divide(100 * count_if(NOT product_active), count(*))",
        "percent of products inactive",
        limit=30,
    ),
    Check(
        "mean_satisfaction",
        "fact_survey",
        "avg(overall_score)",
        "mean score",
        band=(6, 9),
    ),
)


class CheckResult(NamedTuple):
    check_name: str
    status: str
    expected: float
    actual: float | None
    message: str
    elapsed_ms: int


def run_checks(
    warehouse: Warehouse, checks: Sequence[Check] = GATE_CHECKS
) -> list[CheckResult]:
    """Run the checks, grouped by table to minimize scans; each reports its group's elapsed time.

    A check that cannot run, or whose measure is null, fails without stopping the others.
    """
    checks_by_table: dict[str, list[Check]] = {}
    for check in checks:
        checks_by_table.setdefault(check.table, []).append(check)
    group_results = run_concurrently(
        warehouse.spark,
        lambda group: _run_check_group(warehouse, group),
        checks_by_table.values(),
    )
    results_by_name = {
        result.check_name: result for results in group_results for result in results
    }
    return [results_by_name[check.name] for check in checks]


def _compute_check_values(
    warehouse: Warehouse, checks: Sequence[Check]
) -> list[float | None]:
    """Compute one table's check values in a single scan, plus a second if any dimension is large."""
    table = TABLES[checks[0].table]
    foreign_keys = {
        c.measure: table.foreign_keys[c.measure]
        for c in checks
        if isinstance(c, OrphanCheck)
    }
    df, large_dim_keys = probe_small_dimensions(
        warehouse[table.name], foreign_keys, warehouse
    )
    if date_roles := dict.fromkeys(role for check in checks for role in check.dates):
        df = with_dates(df, warehouse["dim_date"], *date_roles)

    values_by_measure = {}
    if first_scan_measures := [
        check.measure for check in checks if check.measure not in large_dim_keys
    ]:
        orphan_exprs = {
            key: f"count_if({get_match_flag_name(key)} IS NULL)" for key in foreign_keys
        }
        [values] = df.selectExpr(
            [orphan_exprs.get(measure, measure) for measure in first_scan_measures]
        ).collect()
        values_by_measure.update(zip(first_scan_measures, values, strict=True))
    if large_dim_keys:
        missing_df = find_missing_ids(warehouse[table.name], large_dim_keys, warehouse)
        values_by_measure.update(
            zip(
                large_dim_keys,
                missing_df.agg(*map(orphans_under, large_dim_keys)).first(),
                strict=True,
            )
        )
    return [values_by_measure[check.measure] for check in checks]


def _run_check_group(
    warehouse: Warehouse, checks: Sequence[Check]
) -> list[CheckResult]:
    start_time = time.monotonic()

    def build_result(check: Check, actual: float | None, message: str) -> CheckResult:
        elapsed_ms = int(1000 * (time.monotonic() - start_time))
        status = check.status(actual)
        return CheckResult(
            check.name, status, float(check.limit), actual, message, elapsed_ms
        )

    try:
        values = _compute_check_values(warehouse, checks)
    except CHECK_EXECUTION_ERRORS as error:
        if len(checks) > 1:
            return [
                result
                for check in checks
                for result in _run_check_group(warehouse, [check])
            ]
        return [
            build_result(checks[0], None, f"Could not run: {error}".splitlines()[0])
        ]
    return [
        (
            build_result(check, None, f"Undefined: {check.description}")
            if value is None
            else build_result(
                check, float(value), f"{check.description}: {float(value):,.15g}"
            )
        )
        for check, value in zip(checks, values, strict=True)
    ]


def get_overall_verdict(statuses: Iterable[str]) -> str:
    """Return the warehouse release verdict for the most severe check status."""
    statuses = set(statuses)
    return (
        "BLOCKED" if FAIL in statuses else "REVIEW" if WARNING in statuses else "READY"
    )
