"""Helpers for building column expressions and combining DataFrames."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_join, col, lit, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def sum_columns(names: Iterable[str]) -> dict[str, Column]:
    """Return a sum aggregate per column, keyed by column name, for merging partial totals."""
    return {name: F.sum(name) for name in names}


def value_where(name: str, condition: Column) -> Column:
    """Return an aggregate that selects a column from a group's single row matching a condition."""
    return F.max(when(condition, col(name)))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def is_in_combinations(
    columns: Sequence[str], combinations: Iterable[Sequence[object]]
) -> Column:
    """Build a null-safe IN predicate over integer columns for a small set of value combinations."""
    composite_key = array_join(array(*columns).cast("array<string>"), "/", str(None))
    return composite_key.isin(["/".join(map(str, values)) for values in combinations])


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def outer_join_all(dfs: Iterable[DataFrame], keys: Sequence[str] = ()) -> DataFrame:
    """Merge DataFrames that each have one row per key and disjoint non-key columns.

    Equivalent to a null-safe full outer join of any number of DataFrames, in one shuffle.
    Without keys, it combines single-row aggregates into one row.
    """
    union_df = union_by_name(dfs)
    value_columns = [name for name in union_df.columns if name not in keys]
    return union_df.groupBy(*keys).agg(
        *[F.max(name).alias(name) for name in value_columns]
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[object]], ddl: str
) -> DataFrame:
    """Create a small DataFrame through Arrow, so that reading it needs no Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
