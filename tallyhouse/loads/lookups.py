"""A single block-partitioned copy of the sales fact that supports indexed lookups on several keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    exists,
    isnull,
    lit,
    xxhash64,
)

from tallyhouse.operators.frames import all_of, alias_columns
from tallyhouse.operators.star import passes
from tallyhouse.operators.tiles import BLOCK_NO, CODEGEN_OPTIONS, with_block_numbers
from tallyhouse.schema import FACT_SALES
from tallyhouse.session import session_options
from tallyhouse.sources.scratch import staging_scope
from tallyhouse.sources.store import TableStore, open_store
from tallyhouse.sources.warehouse import Source, open_warehouse

INDEXED_SALES = "lookups/fact_sales"
SALES_BLOCKS = "lookups/blocks"
LOOKUP_COLUMNS = ("product_id", "customer_id", "branch_id")

# One or more key values to match; None matches a null key.
LookupValues = int | None | Sequence[int | None]

_SCHEMA = f"{FACT_SALES.ddl}, {BLOCK_NO} int"


def index_sales_lookups(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    keys: Sequence[str] = LOOKUP_COLUMNS,
    blocks: int = 64,
) -> DataFrame:
    """Write one copy of the sales in equal-sized blocks, so a lookup on any key skips most blocks.

    With three keys, a single-key lookup reads about 25% of 64 blocks or 1% of a million, so choose
    ``blocks`` to make each block about the size of one file. Rows are unchanged, including null
    keys and duplicate orders. The sales are not rewritten if the same rows are already stored with
    the same layout, regardless of the source file layout. Returns each stored sale's keys and block
    number.
    """
    keys = list(dict.fromkeys(keys))
    if blocks < 1 or not keys or not set(keys) <= set(FACT_SALES.columns):
        raise ValueError(
            "An index needs at least one block, and columns of the sales as its keys."
        )
    sales = open_warehouse(spark, source)["fact_sales"]
    store = open_store(spark, target)

    # xxhash64 skips nulls, so add null flags to distinguish which columns the values came from.
    row_hash = xxhash64(*FACT_SALES.columns, *map(isnull, FACT_SALES.columns))
    digest = xxhash64(lit(keys), F.sum(row_hash.cast("decimal(38,0)")))
    row_count, digest = sales.agg(count("*"), F.hex(digest)).first()
    label = f"{blocks}_blocks_{row_count}_rows_{digest}"

    if store.last_label(INDEXED_SALES) != label:
        with staging_scope(), session_options(spark, CODEGEN_OPTIONS):
            indexed_df = with_block_numbers(
                sales, keys, FACT_SALES.id_column, blocks, row_count
            )
            sorted_df = indexed_df.hint("rebalance", BLOCK_NO).sortWithinPartitions(
                BLOCK_NO, *keys
            )
            sorted_df = sorted_df.select(*FACT_SALES.columns, BLOCK_NO)
            store.replace(
                INDEXED_SALES, sorted_df, label=label, partition_by=[BLOCK_NO]
            )
    stored_df = store.read(INDEXED_SALES, _SCHEMA)
    store.replace(SALES_BLOCKS, _compute_block_stats(stored_df, keys), label=label)
    return stored_df.select(*dict.fromkeys([FACT_SALES.id_column, *keys]), BLOCK_NO)


def list_sales_blocks(spark: SparkSession, source: str) -> DataFrame:
    """Return each indexed sales block's row count, and its min, max and null count per key."""
    return TableStore(spark, source).read(SALES_BLOCKS)


def look_up_sales(
    spark: SparkSession, source: str, *, where: Mapping[str, LookupValues]
) -> DataFrame:
    """Return the indexed sales that match all key filters, pruning blocks by their statistics."""
    store = TableStore(spark, source)
    sales = store.read(INDEXED_SALES, _SCHEMA)
    # A run interrupted between the two writes leaves stale block statistics, so skip pruning then.
    if store.last_label(SALES_BLOCKS) == store.last_label(INDEXED_SALES):
        block_stats = store.read(SALES_BLOCKS)
        indexed_keys = [key for key in where if f"min_{key}" in block_stats.columns]
        block_stats = block_stats.where(
            all_of(_block_may_contain(key, where[key]) for key in indexed_keys)
        )
        sales = sales.where(
            col(BLOCK_NO).isin(block_stats.agg(collect_list(BLOCK_NO)).first()[0])
        )
    return sales.where(passes(where)).drop(BLOCK_NO)


def _compute_block_stats(stored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    aggregates = {"row_count": count("*")}
    for key in keys:
        aggregates |= {f"min_{key}": F.min(key), f"max_{key}": F.max(key)}
        aggregates[f"null_{key}"] = count_if(isnull(key))
    return stored_df.groupBy(BLOCK_NO).agg(*alias_columns(aggregates))


def _block_may_contain(key: str, wanted: LookupValues) -> Column:
    values = list(wanted) if isinstance(wanted, list | tuple | set) else [wanted]
    min_value = col(f"min_{key}")
    max_value = col(f"max_{key}")
    in_range = exists(lit(values), lambda value: value.between(min_value, max_value))
    return in_range | (col(f"null_{key}") > 0) if None in values else in_range
