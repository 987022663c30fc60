"""Full refresh of all eleven warehouse tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tallyhouse.functions.ratios import or_zero
from tallyhouse.loads.layout import LOOKUP_KEYS, cluster_by_month
from tallyhouse.loads.screening import (
    get_quarantine_table_name,
    require_dimensions,
    quarantine_rejected_rows,
)
from tallyhouse.operators.constraints import validate_table
from tallyhouse.operators.frames import create_local_dataframe, union_by_name
from tallyhouse.schema import DIMENSIONS, FACTS, MONTH_COLUMNS, WAREHOUSE_TABLES, Table
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import staging_scope
from tallyhouse.sources.store import TableStore, open_store
from tallyhouse.sources.warehouse import Source, Warehouse, open_warehouse

LOAD_REPORT = "reports/full_refresh"
LOAD_REPORT_SCHEMA = (
    "table_name string, rows_read bigint, rows_loaded bigint, rows_refused bigint"
)


def create_tables(store: TableStore) -> None:
    """Create each missing warehouse table as an empty table with its declared schema."""
    missing_tables = [
        table for table in WAREHOUSE_TABLES if not store.exists(table.name)
    ]
    run_concurrently(
        store.spark,
        lambda t: store.replace(t.name, create_local_dataframe(store.spark, [], t.ddl)),
        missing_tables,
    )


def warehouse_full_refresh(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    clustered: bool = False
) -> DataFrame:
    """Overwrite all dimensions and facts with the source rows that satisfy every constraint.

    A foreign key must reference a row that was itself loaded, so rejections cascade from branches
    to employees to facts. No table is overwritten if a dimension would end up empty. ``clustered``
    partitions the large facts by month and clusters them by lookup key. Returns the counts of rows
    read, loaded and rejected.

    The eleven tables are staged and then committed atomically, so an interrupted run never leaves
    new dimensions alongside old facts.
    """
    source_warehouse = open_warehouse(spark, source)
    store = open_store(spark, target)
    with staging_scope(), store.together([table.name for table in WAREHOUSE_TABLES]):
        dimensions = _refresh_dimensions(source_warehouse, store)
        reference_warehouse = source_warehouse.replacing(**dimensions)

        def refresh_fact(table: Table) -> DataFrame:
            df = _validate_and_quarantine(
                table, source_warehouse, reference_warehouse, store
            )
            if not clustered or table.name not in LOOKUP_KEYS:
                return store.replace(table.name, df)
            df = cluster_by_month(
                df, table, LOOKUP_KEYS[table.name], dimensions["dim_date"]
            )
            return store.replace(table.name, df, partition_by=MONTH_COLUMNS)

        stored_tables = dimensions | _map_tables_concurrently(
            spark, FACTS, refresh_fact
        )

    def count_rows(name: str) -> Row:
        rejected_df = store.read(get_quarantine_table_name(name), "copies bigint")
        dfs = [
            source_warehouse[name].selectExpr("1 read"),
            stored_tables[name].selectExpr("1 loaded"),
            rejected_df,
        ]
        aggregates = lit(name), count("read"), count("loaded"), or_zero(F.sum("copies"))
        return union_by_name(dfs).agg(*aggregates).first()

    counts = run_concurrently(spark, count_rows, stored_tables)
    return store.replace(
        LOAD_REPORT, create_local_dataframe(spark, counts, LOAD_REPORT_SCHEMA)
    )


def _refresh_dimensions(
    source_warehouse: Warehouse, store: TableStore
) -> dict[str, DataFrame]:
    """Validate all dimensions before overwriting any; those with foreign keys are validated last."""

    def validate(
        tables: Sequence[Table], reference_warehouse: Warehouse
    ) -> dict[str, DataFrame]:
        return _map_tables_concurrently(
            store.spark,
            tables,
            lambda t: _validate_and_quarantine(
                t, source_warehouse, reference_warehouse, store
            ),
        )

    dependent_tables = [table for table in DIMENSIONS if table.foreign_keys]
    valid_dfs = validate(
        [table for table in DIMENSIONS if table not in dependent_tables],
        source_warehouse,
    )
    valid_dfs |= validate(dependent_tables, source_warehouse.replacing(**valid_dfs))
    require_dimensions(source_warehouse.replacing(**valid_dfs), valid_dfs)
    return _map_tables_concurrently(
        store.spark, DIMENSIONS, lambda t: store.replace(t.name, valid_dfs[t.name])
    )


def _validate_and_quarantine(
    table: Table,
    source_warehouse: Warehouse,
    reference_warehouse: Warehouse,
    store: TableStore,
) -> DataFrame:
    validation = validate_table(
        source_warehouse.conformed(table.name), table, reference_warehouse
    )
    return quarantine_rejected_rows(store, table.name, validation)


def _map_tables_concurrently(
    spark: SparkSession, tables: Sequence[Table], job: Callable[[Table], DataFrame]
) -> dict[str, DataFrame]:
    return dict(run_concurrently(spark, lambda table: (table.name, job(table)), tables))
