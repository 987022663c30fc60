"""Partitioning and clustering of the large fact tables, the Parquet counterpart of indexes.

Partitioning by month enables partition pruning for date ranges. Sorting each partition by a lookup
key lets reads skip files and row groups using their statistics. Sorting along a Hilbert curve
enables data skipping on several keys at once, in plain SQL and without a second copy of the data.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit

from tallyhouse.operators.curves import with_curve_position
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.joins import broadcast_if_small, stable_row_discriminator
from tallyhouse.schema import MONTH_COLUMNS, TABLES, Table
from tallyhouse.session import run_concurrently
from tallyhouse.sources.namespace import AUDIT_COLUMNS
from tallyhouse.sources.store import TableStore, open_store
from tallyhouse.sources.warehouse import Source, open_warehouse

LOOKUP_KEYS = {
    "fact_sales": "product_id",
    "fact_survey": "customer_id",
    "fact_finance": "branch_id",
}
SALES_KEYS = ("product_id", "customer_id", "branch_id", "status_id", "channel_id")

# A single clustering key, or several to combine with a Hilbert curve.
ClusterKeys = str | Sequence[str]


def with_sort_key(
    df: DataFrame, table: Table, keys: ClusterKeys
) -> tuple[DataFrame, str]:
    """Return the DataFrame and its sort column name: the only key, or an added Hilbert index."""
    keys = _normalize_keys(keys)
    if len(keys) == 1:
        return df, keys[0]
    return with_curve_position(df, keys, table.id_column, "_on_curve"), "_on_curve"


def cluster_by_month(
    df: DataFrame,
    table: Table,
    keys: ClusterKeys,
    dim_date: DataFrame,
    preclustered_df: DataFrame | None = None,
) -> DataFrame:
    """Repartition and sort a fact by month, key and date; unmatched dates get a null month.

    Range partitioning gives tasks about equal sizes, so skewed months, skewed keys and even exact
    duplicate rows are split across files. Existing month and audit columns are preserved.

    ``preclustered_df`` holds rows from other months, read from files that already have this layout.
    They are written by the task that reads them, without a shuffle.
    """
    date_key = table.key_to("dim_date")
    missing_columns = [name for name in MONTH_COLUMNS if name not in df.columns]
    date_lookup = dim_date.select(
        col("date_id").alias(date_key), "calendar_date", *missing_columns
    )
    df, sort_key = with_sort_key(df, table, keys)
    sort_columns = [*MONTH_COLUMNS, sort_key, "calendar_date", date_key]
    tiebreaker = table.id_column
    if table.key_width > 1:
        df, tiebreaker = (
            df.withColumn("_origin", stable_row_discriminator(df)),
            "_origin",
        )
    # Keep the date key next to its derived columns so they compress as one value in the shuffle.
    shuffle_columns = dict.fromkeys(
        [*MONTH_COLUMNS, "calendar_date", date_key, *df.columns]
    )
    dated_df = df.join(broadcast_if_small(date_lookup), date_key, "left")
    partitioned_df = dated_df.select(*shuffle_columns).repartitionByRange(
        *sort_columns, tiebreaker
    )
    if preclustered_df is not None:
        preclustered_df, _ = with_sort_key(preclustered_df, table, keys)
        partitioned_df = union_by_name(
            [
                partitioned_df,
                preclustered_df.join(broadcast_if_small(date_lookup), date_key, "left"),
            ]
        )
    audit_columns = [name for name in AUDIT_COLUMNS if name in df.columns]
    return partitioned_df.sortWithinPartitions(*sort_columns).select(
        *table.columns, *audit_columns, *MONTH_COLUMNS
    )


def get_sales_cluster_keys(store: TableStore) -> list[str]:
    """Return the latest clustering keys of the stored sales fact, which later writes reuse."""
    label_keys = (
        label.partition("-")[0].split(".")
        for label in store.labels("fact_sales")
        if label
    )
    layouts = [keys for keys in label_keys if set(keys) <= set(SALES_KEYS)]
    return layouts[-1] if layouts else [LOOKUP_KEYS["fact_sales"]]


def build_layout_report(stored_df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Report the row count, key range and file count for each month of a clustered fact."""
    is_first_row_in_file = stored_df.metadataColumn("_metadata")["row_index"] == 0
    return stored_df.groupBy(lit(table_name).alias("table_name"), *MONTH_COLUMNS).agg(
        count("*").alias("row_count"),
        count_if(isnull(key)).alias("null_keys"),
        F.min(key).alias("min_key"),
        F.max(key).alias("max_key"),
        count_if(is_first_row_in_file).alias("file_count"),
    )


def cluster_fact_tables(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    sales_key: ClusterKeys = LOOKUP_KEYS["fact_sales"],
) -> DataFrame:
    """Cluster the sales, survey and finance facts for fast reads, and return partition statistics.

    If ``sales_key`` has several columns, each month's sales are sorted along a Hilbert curve over
    them, including in later appends, merges and compactions. The report shows the range of the
    first column.

    A fact already clustered by the same key from the same source files is skipped, so an
    interrupted run resumes with the remaining tables. The target may be the same as the source.
    """
    keys_by_table = {
        name: _normalize_keys(key)
        for name, key in {**LOOKUP_KEYS, "fact_sales": sales_key}.items()
    }
    if not keys_by_table["fact_sales"] or not set(keys_by_table["fact_sales"]) <= set(
        SALES_KEYS
    ):
        raise ValueError(
            f"The sales key must be one of {', '.join(SALES_KEYS)}, or several."
        )
    warehouse = open_warehouse(spark, source)
    store = open_store(spark, target)
    dim_date_fingerprint = warehouse.fingerprint(["dim_date"])

    def cluster_table(name: str) -> DataFrame:
        label_prefix = f"{'.'.join(keys_by_table[name])}-{dim_date_fingerprint}-"
        last_label = store.last_label(name) or ""
        # An in-place run reads the previous run's output, so file fingerprints cannot be compared.
        is_clustered_in_place = warehouse.is_stored_in(
            store, name
        ) and last_label.startswith(label_prefix)
        label = (
            last_label
            if is_clustered_in_place
            else label_prefix + warehouse.fingerprint([name])
        )
        if label == last_label:
            store.show_in_catalog(name)
            stored_df = store.read(
                name, f"{TABLES[name].ddl}, cal_year int, cal_month int"
            )
        else:
            df = warehouse.as_found(name) if store.namespace() else warehouse[name]
            df = cluster_by_month(
                df, TABLES[name], keys_by_table[name], warehouse["dim_date"]
            )
            stored_df = store.replace(name, df, label=label, partition_by=MONTH_COLUMNS)
        return build_layout_report(stored_df, name, keys_by_table[name][0])

    return union_by_name(run_concurrently(spark, cluster_table, keys_by_table))


def _normalize_keys(keys: ClusterKeys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(dict.fromkeys(keys))
