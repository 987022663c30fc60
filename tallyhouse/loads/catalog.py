"""Publish the warehouse to the Spark catalog for SQL users in other sessions."""

from datetime import datetime, time

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from tallyhouse.functions import amounts
from tallyhouse.loads.layout import LOOKUP_KEYS, cluster_by_month
from tallyhouse.measures.routines import define_routines
from tallyhouse.operators.frames import create_local_dataframe
from tallyhouse.reports.views import PERSISTENT_VIEWS
from tallyhouse.schema import MONEY_TOTAL, WAREHOUSE_TABLES, Table
from tallyhouse.session import run_concurrently
from tallyhouse.settings import DEFAULTS, Settings
from tallyhouse.sources.namespace import AUDIT_COLUMNS, Namespace, get_partition_columns
from tallyhouse.sources.releases import ProductionNamespace
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.store import open_store
from tallyhouse.sources.warehouse import Source, open_warehouse

LOAD_TIME = datetime.combine(DEFAULTS.as_of, time())
LISTING_SCHEMA = (
    "object_name string, object_kind string, row_count bigint, created_rows bigint,"
    f" modified_rows bigint, net_sales {MONEY_TOTAL}"
)

# Calls every published routine and measure the way a SQL user would.
_ALL_CALLS_SQL = """
    WITH months AS (
        SELECT coalesce(left(string(calendar_date), 7), 'undated') AS item,
               sum({0}.net_sales(unit_price, unit_discount, quantity)) AS net_sales,
               sum({0}.cogs(unit_cost, quantity)) AS cogs
        FROM {0}.fact_sales LEFT JOIN {0}.dim_date ON date_id = sale_date_id
        GROUP BY 1
    ), measures AS (
        SELECT *, {0}.sales_attainment(net_sales) AS sales_attainment,
               {0}.gross_profit(net_sales, cogs) AS gross_profit,
               {0}.margin(net_sales, cogs) AS margin,
               CAST({0}.margin_met(net_sales, cogs) AS decimal(38,2)) AS margin_met
        FROM months
    )
    SELECT object_name, item, exact_value, ratio_value
    FROM measures LATERAL VIEW stack(6,
        'net_sales', net_sales, NULL, 'cogs', cogs, NULL, 'gross_profit', gross_profit, NULL,
        'margin_met', margin_met, NULL, 'margin', NULL, margin,
        'sales_attainment', NULL, sales_attainment) lines AS object_name, exact_value, ratio_value
    UNION ALL SELECT 'row_counts', table_name, row_count, NULL FROM {0}.row_counts
    UNION ALL SELECT 'scorecard', kpi, NULL, kpi_value FROM {0}.scorecard"""


def publish_warehouse_catalog(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    namespace: str = "tallyhouse",
    loaded_at: datetime = LOAD_TIME,
) -> DataFrame:
    """Publish the eleven tables, with audit timestamps, and both views under a namespace.

    Files are written to ``target``, which defaults to the namespace's folder. Any later load into
    that folder timestamps the rows it inserts and refreshes the catalog, including for sessions
    that are already open. The large fact tables are partitioned by ``cal_year`` and ``cal_month``.
    Returns each object's row counts and net sales, queried from a separate session.
    """
    target_namespace = publish_tables(spark, source, target, namespace, loaded_at)
    for name, query in PERSISTENT_VIEWS.items():
        target_namespace.define_view(name, query.format(namespace))

    reader_session = spark.newSession()

    def summarize_object(name: str) -> Row:
        df = reader_session.sql(f"SELECT * FROM {namespace}.{name}")
        is_view = (
            reader_session.catalog.getTable(f"{namespace}.{name}").tableType == "VIEW"
        )
        load_timestamp = lit(loaded_at.isoformat()).cast("timestamp_ntz")
        net_amount = (
            amounts.net(discount_per_unit=True) if name == "fact_sales" else lit(None)
        )
        return df.agg(
            lit(name),
            lit("VIEW" if is_view else "TABLE"),
            count("*"),
            *[
                (
                    count_if(col(column) == load_timestamp)
                    if column in df.columns
                    else lit(None)
                )
                for column in AUDIT_COLUMNS
            ],
            F.sum("net_sales" if is_view else net_amount),
        ).first()

    object_names = [*(table.name for table in WAREHOUSE_TABLES), *PERSISTENT_VIEWS]
    return create_local_dataframe(
        spark, run_concurrently(spark, summarize_object, object_names), LISTING_SCHEMA
    )


def publish_sql_measures(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    settings: Settings = DEFAULTS,
    *,
    namespace: str = "tallyhouse_measures",
) -> DataFrame:
    """Publish the eleven tables with routines and measures that SQL users call by name.

    The routines are ``row_counts`` and ``scorecard``, as of ``settings.as_of``. The measures are
    ``net_sales``, ``cogs``, ``sales_attainment``, ``gross_profit``, ``margin`` and ``margin_met``.
    All reflect later loads. Spark caches a function once a session has called it, so that session
    needs ``REFRESH FUNCTION`` after the budget or the margin target changes. Returns the results
    of both routines and of each measure per month, queried from a separate session.
    """
    loaded_at = datetime.combine(settings.as_of, time())
    define_routines(
        publish_tables(spark, source, target, namespace, loaded_at), settings
    )
    return stage(
        spark.newSession().sql(_ALL_CALLS_SQL.format(namespace)), read_with=spark
    )


def publish_tables(
    spark: SparkSession,
    source: Source,
    target: str | None,
    namespace: str,
    loaded_at: datetime,
) -> Namespace:
    """Write the source tables to a folder and register a namespace that stays in sync with it."""
    warehouse = open_warehouse(spark, source)
    target_namespace = Namespace(spark, namespace)
    if ProductionNamespace(spark, namespace).exists():
        raise ValueError(f"{namespace} shows releases, which only an offer may change.")
    target_namespace.create()
    store = open_store(spark, target or target_namespace.folder())
    store.publish_in(target_namespace)

    def publish_table(table: Table) -> None:
        df = target_namespace.stamped(table.name, warehouse[table.name], loaded_at)
        if table.name in LOOKUP_KEYS:
            df = cluster_by_month(
                df, table, LOOKUP_KEYS[table.name], warehouse["dim_date"]
            )
        store.replace(table.name, df, partition_by=get_partition_columns(table.name))

    run_concurrently(spark, publish_table, WAREHOUSE_TABLES)
    return target_namespace
