"""Bucket the sales fact and one large dimension identically so that they join without a shuffle.

Bucketing by the join key alone is prone to skew: a key with a third of the sales would put them all
in one bucket. Each sale is therefore salted, with the number of salts per key proportional to its
share of the rows, and the dimension row is replicated once per salt. Both tables are bucketed and
sorted by key and salt.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, octet_length, zeroifnull

from tallyhouse.functions import amounts
from tallyhouse.operators.joins import (
    MAX_BUCKETS,
    SALT,
    find_hot_keys,
    salt_join_inputs,
)
from tallyhouse.schema import FACT_SALES, MONEY_TOTAL, TABLES, Table
from tallyhouse.session import run_concurrently
from tallyhouse.sources.files import Location
from tallyhouse.sources.namespace import Namespace
from tallyhouse.sources.scratch import new_folder_path, stage, staging_scope
from tallyhouse.sources.warehouse import (
    BucketedTables,
    Source,
    Warehouse,
    open_warehouse,
)

BUCKET_KEYS = ("customer_id", "product_id", "employee_id", "branch_id")
# Target in-memory size, since one task sorts a whole bucket. The file is many times smaller.
BUCKET_BYTES = 128 << 20
# Per-row sort overhead: null bits, length, pointer and key prefix.
_ROW_OVERHEAD_BYTES = 32
# The view joining sales to the dimension, and the metadata view naming the two active tables.
JOINED, PAIR = "bucketed_sales", "bucketed_pair"


def bucket_sales_fact(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    namespace: str = "tallyhouse_buckets",
    bucket_key: str = "customer_id",
    buckets: int | None = None,
) -> DataFrame:
    """Write the sales fact and a large dimension as bucketed tables that join without a shuffle.

    SQL users query the ``bucketed_sales`` view, which has every sale with its dimension attributes
    (null if unmatched). Jobs use a ``BucketedWarehouse`` as their source. Each run writes a new
    pair of tables and then switches to it, unless the active pair was built from the same files.
    By default a bucket takes about 128 MB in memory. Returns the sales totals per dimension
    member, read from the view.
    """
    if bucket_key not in BUCKET_KEYS:
        raise ValueError(f"The bucket key must be one of {', '.join(BUCKET_KEYS)}.")
    warehouse = open_warehouse(spark, source)
    home = Namespace(spark, namespace)
    dimension = TABLES[FACT_SALES.foreign_keys[bucket_key]]
    fingerprint = f"{bucket_key} {buckets} {warehouse.fingerprint(['fact_sales', dimension.name])}"

    home.create()
    if not home.holds(PAIR) or home.table(PAIR).first().made_from != fingerprint:
        folder = new_folder_path(spark, "buckets", inside=target)
        buckets = buckets or max(
            _estimate_bucket_count(warehouse, table)
            for table in (FACT_SALES, dimension)
        )
        sales_table, dim_table = _write_bucketed_tables(
            warehouse, home, folder, bucket_key, buckets
        )
        columns = ", ".join([*FACT_SALES.columns, *dimension.columns[1:]])
        join_clause = (
            f"{sales_table} LEFT JOIN {dim_table} USING ({bucket_key}, {SALT})"
        )
        home.define_view(JOINED, f"SELECT {columns} FROM {join_clause}")
        metadata = {
            "sales": sales_table,
            "members": dim_table,
            "dimension": dimension.name,
        }
        select_exprs = (
            f"'{value}' AS {name}"
            for name, value in (metadata | {"made_from": fingerprint}).items()
        )
        home.define_view(PAIR, f"SELECT {', '.join(select_exprs)}")

    net_sales = F.sum(amounts.billed_sales()).cast(MONEY_TOTAL).alias("net_sales")
    sales_by_member = home.table(JOINED).groupBy(bucket_key, dimension.business_key)
    return sales_by_member.agg(count("*").alias("sale_count"), net_sales)


class BucketedWarehouse(Warehouse):
    """A warehouse that reads sales and one dimension from the output of ``bucket_sales_fact``."""

    def __init__(self, spark: SparkSession, namespace: str, others: Source):
        metadata = Namespace(spark, namespace).table(PAIR).first()
        self._buckets = BucketedTables(
            spark.table(metadata.sales),
            metadata.dimension,
            spark.table(metadata.members),
        )
        unsalted = {
            "fact_sales": self._buckets.facts.drop(SALT),
            metadata.dimension: self._buckets.members.where(col(SALT) == 0).drop(SALT),
        }
        super().__init__(
            spark, open_warehouse(spark, others).replacing(**unsalted).__getitem__
        )

    def in_buckets(self, name: str) -> BucketedTables | None:
        return self._buckets if name == "fact_sales" else None


def _estimate_bucket_count(warehouse: Warehouse, table: Table) -> int:
    """Estimate the bucket count from the table's in-memory size, regardless of file compression."""
    string_lengths = (
        zeroifnull(octet_length(f.name)) for f in table.fields if f.type == "string"
    )
    row_bytes = sum(string_lengths, lit(_ROW_OVERHEAD_BYTES + 8 * len(table.fields)))
    total_bytes = warehouse[table.name].agg(F.sum(row_bytes)).first()[0] or 0
    parallelism = warehouse.spark.sparkContext.defaultParallelism
    return min(max(parallelism, math.ceil(total_bytes / BUCKET_BYTES)), MAX_BUCKETS)


def _write_bucketed_tables(
    warehouse: Warehouse, home: Namespace, folder: str, key: str, buckets: int
) -> list[str]:
    """Write both tables under new names, with one file per bucket, and return the names."""
    table_names = ["fact_sales", FACT_SALES.foreign_keys[key]]
    sales_df, dim_df = (warehouse[name] for name in table_names)

    def write_table(name: str) -> str:
        qualified_name = f"{home.name}.{name}_{folder[-12:]}"
        df = (
            salted_by_table[name]
            .select(*TABLES[name].columns, SALT)
            .repartition(buckets, key, SALT)
        )
        writer = df.write.bucketBy(buckets, key, SALT).sortBy(key, SALT)
        writer.saveAsTable(
            qualified_name,
            "parquet",
            path=(Location(home.spark, folder) / name).address(),
        )
        return qualified_name

    with staging_scope():
        # Use several salted splits per bucket to even out hash collisions.
        hot_keys_df = stage(find_hot_keys(sales_df, [key], 4 * buckets))
        salted_dfs = salt_join_inputs(
            sales_df, dim_df, [key], [FACT_SALES.id_column], hot_keys_df, 4 * buckets
        )
        salted_by_table = dict(zip(table_names, salted_dfs, strict=True))
        return run_concurrently(home.spark, write_table, table_names)
