"""Row-level diff between the current warehouse and a release candidate."""

import logging
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count_if, isnull, lit, struct, when
from pyspark.sql.types import NumericType

from tallyhouse.operators.frames import (
    create_local_dataframe,
    value_where,
    union_by_name,
)
from tallyhouse.schema import WAREHOUSE_TABLES, Table
from tallyhouse.session import run_concurrently
from tallyhouse.sources.store import open_store
from tallyhouse.sources.warehouse import Source, open_warehouse

log = logging.getLogger(__name__)

DIFF_REPORT = "reports/release_diff"
DIFF_SUMMARY_REPORT = "reports/release_tally"
COLUMN_CHANGES_REPORT = "reports/release_columns"
COLUMN_CHANGES_SCHEMA = (
    "table_name string, column_name string, old_type string, new_type string"
)
CHANGE_TYPES = ADDED, REMOVED, CHANGED = "ADDED", "REMOVED", "CHANGED"


def warehouse_release_diff(
    spark: SparkSession, source: Source, release: Source, target: str | None = None
) -> DataFrame:
    """Return every row that ``release`` adds, removes or changes relative to ``source``.

    Neither warehouse is modified. The diff is written to ``target``, along with change counts per
    table and schema changes (added, removed or retyped columns).
    """
    old_warehouse = open_warehouse(spark, source)
    new_warehouse = open_warehouse(spark, release)
    store = open_store(spark, target)
    table_pairs = run_concurrently(
        spark,
        lambda t: (t, old_warehouse.as_found(t.name), new_warehouse.as_found(t.name)),
        WAREHOUSE_TABLES,
    )

    column_changes = [change for pair in table_pairs for change in _diff_columns(*pair)]
    for change in column_changes:
        log.warning("%s.%s changes from %s to %s", *change)
    store.replace(
        COLUMN_CHANGES_REPORT,
        create_local_dataframe(spark, column_changes, COLUMN_CHANGES_SCHEMA),
    )

    diff_df = store.replace(
        DIFF_REPORT, union_by_name(diff_rows(*pair) for pair in table_pairs)
    )
    table_names_df = create_local_dataframe(
        spark, [[t.name] for t in WAREHOUSE_TABLES], "table_name string"
    )
    counts = [
        count_if(col("change_kind") == change_type).alias(change_type.lower())
        for change_type in CHANGE_TYPES
    ]
    store.replace(
        DIFF_SUMMARY_REPORT,
        union_by_name([diff_df, table_names_df]).groupBy("table_name").agg(*counts),
    )
    return diff_df


def diff_rows(table: Table, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the keys whose rows differ in the columns of ``old_df``.

    A column missing from ``new_df`` is treated as null. Identical rows are eliminated in a single
    aggregation, so duplicates and hot keys shrink before the shuffle and only the differing rows
    are matched by key.
    """

    def align_column(name: str, df: DataFrame) -> Column:
        data_types = {
            side.schema[name].dataType
            for side in (old_df, new_df)
            if name in side.columns
        }
        value = col(name) if name in df.columns else lit(None).cast(*data_types)
        is_compatible = len(data_types) == 1 or all(
            isinstance(dtype, NumericType) for dtype in data_types
        )
        return (value if is_compatible else value.cast("string")).alias(name)

    tagged_dfs = [
        df.select(
            *[align_column(name, df) for name in old_df.columns],
            lit(flag).alias("_is_new")
        )
        for df, flag in ((old_df, False), (new_df, True))
    ]
    unmatched_df = (
        union_by_name(tagged_dfs)
        .groupBy(old_df.columns)
        .agg(F.min("_is_new").alias("_only_new"), F.max("_is_new").alias("_in_new"))
        .where("_only_new = _in_new")
        .withColumn("_row", struct(old_df.columns))
    )
    is_new = col("_only_new")
    versions = value_where("_row", ~is_new).alias("old"), value_where(
        "_row", is_new
    ).alias("new")
    changed_cols = [
        when(~col("old")[n].eqNullSafe(col("new")[n]), n) for n in old_df.columns
    ]
    change_type = (
        when(isnull("old"), ADDED).when(isnull("new"), REMOVED).otherwise(CHANGED)
    )
    key_cols = [col(name).cast("string") for name in table.primary_key]
    return (
        unmatched_df.groupBy(table.primary_key)
        .agg(*versions)
        .select(
            lit(table.name).alias("table_name"),
            concat_ws("|", *key_cols).alias("key_value"),
            change_type.alias("change_kind"),
            when(change_type == CHANGED, concat_ws(",", *changed_cols)).alias(
                "changed_columns"
            ),
        )
    )


def _diff_columns(
    table: Table, old_df: DataFrame, new_df: DataFrame
) -> Iterator[tuple]:
    old_types = dict(old_df.dtypes)
    new_types = dict(new_df.dtypes)
    for name in old_types | new_types:
        if old_types.get(name) != new_types.get(name):
            yield table.name, name, old_types.get(name), new_types.get(name)
