"""Compact the small files that batch loads leave in a fact table partitioned by month.

Compaction is planned from file sizes alone. Only the small files are read, each merged file is
written by a single task, and the merged files replace the originals atomically.
"""

import logging
import posixpath
from collections.abc import Iterable, Sequence
from itertools import groupby

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    regexp_extract,
    regexp_replace,
    substring_index,
)

from tallyhouse.functions import amounts
from tallyhouse.loads.layout import ClusterKeys, get_sales_cluster_keys, with_sort_key
from tallyhouse.operators.frames import create_local_dataframe, outer_join_all
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.schema import FACT_SALES, MONEY_TOTAL, MONTH_COLUMNS, TABLES
from tallyhouse.sources.store import TableStore

log = logging.getLogger(__name__)

FILE_BYTES = 128 << 20


def compact_sales_fact(
    spark: SparkSession, source: str, *, file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Compact the sales fact in ``source`` until each month has at most one small file.

    A file is small if it is under half of ``file_bytes``, and no merged file exceeds twice
    ``file_bytes``. No row is modified and no file is deleted, so readers see each row exactly once
    during the run and after an interruption. Returns each month's totals after compaction, with
    its file counts before and after.
    """
    store = TableStore(spark, source)
    before_df = _list_files_by_month(store, FACT_SALES.name, file_bytes)
    compact_fact_table(
        store, FACT_SALES.name, get_sales_cluster_keys(store), file_bytes
    )
    after_df = _list_files_by_month(store, FACT_SALES.name, file_bytes)

    sales_df = store.read(
        FACT_SALES.name, f"{FACT_SALES.ddl}, cal_year int, cal_month int"
    )
    monthly_stats = [
        sales_df.groupBy(*MONTH_COLUMNS).agg(
            count("*").alias("row_count"),
            F.sum(col("sale_id").cast("decimal(38,0)")).alias("id_total"),
            F.sum(amounts.net(discount_per_unit=True))
            .cast(MONEY_TOTAL)
            .alias("net_sales"),
        ),
        before_df.groupBy(*MONTH_COLUMNS).agg(
            count_distinct(substring_index("file", "/", 1)).alias("loads"),
            count("*").alias("files_before"),
            count_if("is_small").alias("small_before"),
        ),
        after_df.groupBy(*MONTH_COLUMNS).agg(
            count("*").alias("files_after"), count_if("is_small").alias("small_after")
        ),
    ]
    return outer_join_all(monthly_stats, MONTH_COLUMNS).withColumn(
        "rewritten", col("small_before") > 1
    )


def compact_fact_table(
    store: TableStore,
    table: str,
    cluster_keys: ClusterKeys,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Compact a fact table to at most one small file per month, sorting merged files by key.

    A merged file's size is only known once it is written. Files that are still small are merged
    again, and a pass that produces an oversized file is discarded and retried with smaller groups.
    """
    if file_bytes < 1:
        raise ValueError("The size of a file must be positive.")
    if store.has_rows_outside_partitions(table):
        raise ValueError(
            f"{table} is not stored by month; cluster_fact_tables lays it out."
        )
    store.show_in_catalog(table)
    group_bytes = file_bytes
    while True:
        files_df = _list_files_by_month(store, table, file_bytes)
        files_per_month = count("*").over(Window.partitionBy(*MONTH_COLUMNS))
        small_files_df = (
            files_df.where("is_small")
            .withColumn("crowd", files_per_month)
            .where("crowd > 1")
        )
        groups = plan_merges(
            small_files_df.orderBy(*MONTH_COLUMNS, "file").collect(), group_bytes
        )
        if not groups:
            return
        sibling_files = (
            _get_sibling_files(files_df, groups) if store.namespace() else []
        )
        max_bytes = 2 * max([file_bytes, *(file.bytes for file in sibling_files)])
        if not _merge_files(
            store,
            table,
            groups + [[file] for file in sibling_files],
            cluster_keys,
            max_bytes,
        ):
            if max(map(len, groups)) == 2:
                raise RuntimeError(
                    f"Two small files merge into over {max_bytes} bytes."
                )
            group_bytes //= 2


def plan_merges(small_files: Iterable[Row], group_bytes: int) -> list[list[Row]]:
    """Pack each month's small files, in order, into groups of two or more.

    A group is closed as soon as it reaches ``group_bytes``; a month's last group may be smaller.
    """
    groups = []
    for _, files in groupby(small_files, lambda file: (file.cal_year, file.cal_month)):
        group, size = [], 0
        for file in files:
            group.append(file)
            size += file.bytes
            if size >= group_bytes and len(group) > 1:
                groups.append(group)
                group, size = [], 0
        if len(group) > 1:
            groups.append(group)
    return groups


def _list_files_by_month(store: TableStore, table: str, file_bytes: int) -> DataFrame:
    partition_cols = {
        n: regexp_extract("file", rf"/{n}=(-?\d+)/", 1).try_cast("int")
        for n in MONTH_COLUMNS
    }
    return store.files(table).withColumns(
        partition_cols | {"is_small": 2 * col("bytes") < file_bytes}
    )


def _get_sibling_files(
    files_df: DataFrame, groups: Sequence[Sequence[Row]]
) -> list[Row]:
    """Return the other files in the folders being compacted. The catalog tracks only whole
    folders, so in a published table these must be rewritten along with the merged files.
    """
    merged_files = {file.file for group in groups for file in group}
    folders = sorted(set(map(posixpath.dirname, merged_files)))
    folder_files = files_df.where(
        regexp_replace("file", "/[^/]*$", "").isin(folders)
    ).collect()
    return [file for file in folder_files if file.file not in merged_files]


def _merge_files(
    store: TableStore,
    table: str,
    groups: Sequence[Sequence[Row]],
    cluster_keys: ClusterKeys,
    max_bytes: int,
) -> bool:
    plan = [
        (f.file, f.cal_year, f.cal_month, n)
        for n, group in enumerate(groups)
        for f in group
    ]
    file_names = [name for name, *_ in plan]
    plan = create_local_dataframe(
        store.spark, plan, "_file string, cal_year int, cal_month int, _group int"
    )
    paths = [f"{store.folder}/{table}/{name}" for name in file_names]
    df = store.spark.read.parquet(*paths, mergeSchema=True, recursiveFileLookup=True)
    relative_path = substring_index(
        df.metadataColumn("_metadata")["file_path"], "/", -2 - len(MONTH_COLUMNS)
    )
    fact = TABLES[table]
    keyed_df, sort_key = with_sort_key(
        df.withColumn("_file", relative_path), fact, cluster_keys
    )
    merged_df = (
        keyed_df.join(broadcast_if_small(plan), "_file")
        .drop("_file")
        .repartitionById(len(groups), "_group")
        .sortWithinPartitions(
            *MONTH_COLUMNS, sort_key, fact.key_to("dim_date"), *fact.primary_key
        )
        .select(*df.columns, *MONTH_COLUMNS)
    )
    log.info("Merging %d files of %s into %d", len(file_names), table, len(groups))
    return store.replace_files(table, file_names, merged_df, MONTH_COLUMNS, max_bytes)
