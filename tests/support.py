"""Test helpers for result comparison, DuckDB reference queries, fault injection and plan inspection."""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path
from typing import NamedTuple
from unittest.mock import patch

import duckdb
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from tallyhouse import TableStore
from tallyhouse.schema import TABLES

SPARK_TYPES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


class QueryResult(NamedTuple):
    dtypes: list[tuple[str, str]]
    rows: list[tuple]


def query_duckdb(sql: str, folder: str) -> QueryResult:
    """Run SQL in DuckDB over the source tables in ``folder``, reporting Spark type names."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(folder, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        result = connection.sql(sql)
        types = [
            SPARK_TYPES.get(name, name)
            for name in (str(t).lower() for t in result.types)
        ]
        return QueryResult(
            list(zip(result.columns, types, strict=True)), result.fetchall()
        )


def _sort_key(row: Sequence) -> tuple:
    """Sort by non-float values first so that floating-point error does not reorder rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [value for value in row if isinstance(value, float)]


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-10, abs_tol=1e-10)
    return found == expected


def assert_same_rows(found: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows are equal, ignoring order and allowing a small tolerance for floats."""
    found, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (found, expected)
    )
    assert len(found) == len(expected), f"{len(found)} rows instead of {len(expected)}"
    for found_row, expected_row in zip(found, expected, strict=True):
        assert all(map(_values_match, found_row, expected_row)) and len(
            found_row
        ) == len(expected_row), f"{found_row} instead of {expected_row}"


def assert_matches_sql(result: DataFrame, sql: str, folder: str) -> None:
    expected = query_duckdb(sql, folder)
    assert (
        result.dtypes == expected.dtypes
    ), f"{result.dtypes} instead of {expected.dtypes}"
    assert_same_rows(result.collect(), expected.rows)


def values(result: DataFrame, *columns: str) -> list:
    """Collect columns as sorted tuples (scalars for a single column), with nulls last."""
    rows = sorted(map(tuple, result.select(*columns).collect()), key=_nulls_last_key)
    return [row[0] for row in rows] if len(columns) == 1 else rows


def _nulls_last_key(row: tuple) -> list:
    return [(value is None, 0 if value is None else value) for value in row]


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def disable_broadcast_joins(spark: SparkSession) -> AbstractContextManager[None]:
    return session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1")


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at(table: str, after: int = 0) -> Iterator[None]:
    """Allow ``after`` writes to ``table``, crash on the next, and assert that the block raises."""
    original_write = TableStore._write
    allowed_writes = iter(range(after))

    def write_or_crash(store: TableStore, name: str, *args: object) -> str | None:
        if name == table and next(allowed_writes, None) is None:
            raise SimulatedCrash("stopped for the test")
        return original_write(store, name, *args)

    with patch.object(TableStore, "_write", write_or_crash):
        with pytest.raises(
            (SimulatedCrash, StreamingQueryException), match="stopped for the test"
        ):
            yield


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is filled on exit with the final physical plan of each query in the block."""

    def list_executions() -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = spark._jsparkSession.sharedState().statusStore().executionsList()
        return [executions.apply(index) for index in range(executions.size())]

    previous_ids = {execution.executionId() for execution in list_executions()}
    plans = []
    with session_setting(spark, "spark.sql.ui.explainMode", "simple"):
        with session_setting(spark, "spark.sql.maxMetadataStringLength", "1000"):
            yield plans
    new_executions = [
        execution
        for execution in list_executions()
        if execution.executionId() not in previous_ids
    ]
    plans += [
        execution.physicalPlanDescription().rsplit("== Initial Plan", 1)[0]
        for execution in new_executions
    ]


def plan_of(result: DataFrame) -> str:
    return result._jdf.queryExecution().executedPlan().toString()


def collect_plan_metrics(
    result: DataFrame, metric: str, node_prefix: str = ""
) -> list[int]:
    """Run a query and return ``metric`` from each plan node that has it and matches ``node_prefix``."""

    def walk(node) -> Iterator[int]:
        if node.nodeName() == "AdaptiveSparkPlan":
            node = node.executedPlan()
        if node.nodeName().endswith("QueryStage"):
            node = node.plan()
        if node.nodeName().startswith(node_prefix) and node.metrics().contains(metric):
            yield node.metrics().apply(metric).value()
        for index in range(node.children().size()):
            yield from walk(node.children().apply(index))

    fresh_df = result.select("*")
    fresh_df.collect()
    return list(walk(fresh_df._jdf.queryExecution().executedPlan()))


class ScanMetrics(NamedTuple):
    files: int
    rows: int


def collect_scan_metrics(result: DataFrame) -> ScanMetrics:
    """Return the number of files and rows that a query scans."""
    return ScanMetrics(
        *(
            sum(collect_plan_metrics(result, metric, "Scan"))
            for metric in ("numFiles", "numOutputRows")
        )
    )
