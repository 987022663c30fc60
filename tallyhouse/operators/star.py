"""Star schema joins: filter and aggregate a fact table by its dimension attributes."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from copy import copy
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_distinct, lit, when

from tallyhouse.functions.ratios import Ratio
from tallyhouse.operators.frames import all_of, alias_columns, sum_columns
from tallyhouse.operators.joins import SALT, lookup, stable_row_discriminator
from tallyhouse.schema import DIMENSIONS, FACTS, MONTH_COLUMNS, TABLES, Table
from tallyhouse.sources.warehouse import Source, open_warehouse

# Maps an attribute name to a value, a list of values, or a function that builds a predicate from
# its column. Keying by attribute lets a measure override one filter and keep the others.
Filters = Mapping[str, object]


def found_in(dimension: str) -> str:
    """Return the name of the match flag: true if a row's key is in the dimension, else null."""
    return f"in_{dimension}"


DIMENSION_BY_ATTRIBUTE: dict[str, Table] = {
    attribute: table
    for table in DIMENSIONS
    for attribute in (*table.columns, found_in(table.name))
}
_FACT_COLUMNS = {column for table in FACTS for column in table.columns}


def passes(filters: Filters) -> Column:
    """Build a predicate that is true when all the filters match."""

    def build_predicate(column: Column, wanted: object) -> Column:
        if callable(wanted):
            return wanted(column)
        if isinstance(wanted, list | tuple | set | frozenset):
            in_list = column.isin(list(wanted))
            return in_list | column.isNull() if None in wanted else in_list
        return column.isNull() if wanted is None else column == wanted

    return all_of(
        build_predicate(col(name), wanted) for name, wanted in filters.items()
    )


def validate_filters(filters: Filters) -> None:
    """Reject filters on unknown columns, since a typo would otherwise be silently ignored."""
    unknown = set(filters) - set(DIMENSION_BY_ATTRIBUTE) - _FACT_COLUMNS
    if unknown:
        raise ValueError(f"No table has the filtered columns {sorted(unknown)}.")


def _aggregate(
    df: DataFrame, by: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    return (
        df.groupBy(*by).agg(*alias_columns(aggregates))
        if aggregates
        else df.select(*by).distinct()
    )


class _DimensionJoin(NamedTuple):
    """One dimension, filtered and pruned, with its key renamed to the fact's foreign key."""

    key: str
    members: DataFrame
    attributes: list[str]
    how: str
    is_small: bool
    dimension: Table

    def show_own_key(self, joined_df: DataFrame) -> DataFrame:
        """Add the dimension's key column if it was requested. It is null for unmatched rows."""
        if self.dimension.id_column not in self.attributes:
            return joined_df
        key = col(self.key)
        if self.how == "left":
            key = when(col(found_in(self.dimension.name)), key)
        return joined_df.withColumn(self.dimension.id_column, key)


class Star:
    """A table and the dimensions it references. Only the dimensions a query uses are joined.

    A dimension filter keeps the rows whose dimension row matches, and is ignored if the table has
    no foreign key to that dimension. Rows whose key is missing from a joined dimension are dropped,
    or get null attributes with ``keep_unmatched``. The date dimension is joined on the sale date.

    A fact table partitioned by month is pruned to the filtered months. A bucketed fact table joins
    its co-bucketed dimension without a shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        table: str,
        where: Filters | None = None,
        *,
        keep_unmatched: bool = False,
    ):
        self.warehouse = open_warehouse(spark, source)
        self._table = TABLES[table]
        self._keep_unmatched = keep_unmatched
        where = where or {}
        validate_filters(where)
        self._filters = {
            name: where[name] for name in where if self._dimension_with(name)
        }

        month_filters = {
            name: where[name] for name in MONTH_COLUMNS if name in self._filters
        }
        df = (
            self.warehouse.in_months(table, passes(month_filters))
            if month_filters
            else self.warehouse[table]
        )
        self._buckets = self.warehouse.in_buckets(table)
        df = self._buckets.facts if self._buckets else df
        fact_filters = {
            n: where[n]
            for n in self._table.columns
            if n in where and n not in self._filters
        }
        self._scanned = self._rows = (
            df.where(passes(fact_filters)) if fact_filters else df
        )

    def reaches(self, attribute: str) -> bool:
        """Return whether this table can be grouped or filtered by the attribute."""
        return (
            attribute in self._table.columns
            or self._dimension_with(attribute) is not None
        )

    def transform(self, func: Callable[..., DataFrame], *args: object) -> "Star":
        """Return a copy with ``func(df, *args)`` applied to its rows, e.g. to derive a column."""
        transformed = copy(self)
        transformed._rows = func(self._rows, *args)
        return transformed

    def rows(self, attributes: Iterable[str] = ()) -> DataFrame:
        """Return the filtered rows joined with the requested attributes."""
        df = self._rows
        spread_by = self._table.primary_key
        if self._table.key_width > 1:
            # A monthly fact has no row ID and may contain any number of duplicate rows.
            df = df.withColumn("_origin", stable_row_discriminator(df))
            spread_by = [*spread_by, "_origin"]
        df, shuffle_joins = self._join_small(df, list(attributes))
        return self._join_large(df, shuffle_joins, spread_by).drop("_origin")

    def totals(
        self,
        by: Sequence[str],
        *,
        means: Mapping[str, Column | str] | None = None,
        distinct: Mapping[str, str] | None = None,
        few_valued: Sequence[str] = (),
        **sums: Column,
    ) -> DataFrame:
        """Aggregate per group: sums and counts, then unrounded ``means``, then ``distinct`` counts.

        All aggregates use the table's own columns. Rows are pre-aggregated by foreign key before
        joining a dimension that is too large to broadcast, so the shuffle carries partial
        aggregates and a hot key shrinks to a few rows. The join is also salted if the grouping has
        further columns that are neither attributes of a fixed-size dimension nor listed as
        low-cardinality in ``few_valued``.
        """
        means, distinct = means or {}, distinct or {}
        partial_aggs = dict(sums)
        for name, value in means.items():
            partial_aggs |= {
                f"_{name}_sum": F.sum(value),
                f"_{name}_count": count(value),
            }

        distinct_cols = {name: col(column) for name, column in distinct.items()}
        df, shuffle_joins = self._join_small(self._rows.withColumns(distinct_cols), by)
        if shuffle_joins:
            pending_attributes = {
                attribute
                for dim_join in shuffle_joins
                for attribute in dim_join.attributes
            }
            group_cols = [name for name in by if name not in pending_attributes]
            group_cols += [
                *distinct_cols,
                *(dim_join.key for dim_join in shuffle_joins),
            ]
            low_cardinality = {
                *few_valued,
                *(n for n, table in DIMENSION_BY_ATTRIBUTE.items() if not table.grows),
            }
            high_cardinality = [
                name
                for name in dict.fromkeys(group_cols)
                if name not in low_cardinality
            ]
            df = _aggregate(df, list(dict.fromkeys(group_cols)), partial_aggs)
            df = self._join_large(
                df, shuffle_joins, high_cardinality if len(high_cardinality) > 1 else ()
            )
            partial_aggs = sum_columns(partial_aggs)

        aggregates = {name: partial_aggs[name] for name in sums}
        aggregates |= {
            n: Ratio(partial_aggs[f"_{n}_sum"], partial_aggs[f"_{n}_count"]).value
            for n in means
        }
        return _aggregate(
            df, by, aggregates | {name: count_distinct(name) for name in distinct_cols}
        )

    def _dimension_with(self, attribute: str) -> Table | None:
        dimension = DIMENSION_BY_ATTRIBUTE.get(attribute)
        return dimension if dimension and self._table.key_to(dimension.name) else None

    def _link(
        self, dimension: Table, wanted: Sequence[str], in_buckets: bool = False
    ) -> _DimensionJoin:
        join_key = self._table.key_to(dimension.name)
        match_flag = found_in(dimension.name)
        filters = {
            n: value
            for n, value in self._filters.items()
            if DIMENSION_BY_ATTRIBUTE[n] is dimension
        }
        attributes = [
            name for name in wanted if DIMENSION_BY_ATTRIBUTE.get(name) is dimension
        ]
        dim_df = self._buckets.members if in_buckets else self.warehouse[dimension.name]
        dim_df = dim_df.withColumn(match_flag, lit(True))
        if filters:
            dim_df = dim_df.where(passes(filters))
        select_cols = [
            name for name in attributes if name not in (dimension.id_column, match_flag)
        ]
        select_cols += [SALT] if in_buckets else []
        dim_df = dim_df.selectExpr(
            f"{dimension.id_column} AS {join_key}", match_flag, *select_cols
        )
        how = "left" if self._keep_unmatched and not filters else "inner"
        is_small = self.warehouse.is_small(dimension.name)
        dim_df = broadcast(dim_df) if is_small else dim_df
        return _DimensionJoin(join_key, dim_df, attributes, how, is_small, dimension)

    def _join_small(
        self, df: DataFrame, wanted: Sequence[str]
    ) -> tuple[DataFrame, list[_DimensionJoin]]:
        """Apply the bucketed and broadcast joins, and also return the joins that need a shuffle."""
        unreachable = [
            name
            for name in wanted
            if name in DIMENSION_BY_ATTRIBUTE and not self.reaches(name)
        ]
        if unreachable:
            raise ValueError(f"{self._table.name} cannot be grouped by {unreachable}.")
        required_dims = dict.fromkeys(
            map(self._dimension_with, [*self._filters, *wanted])
        )
        if self._buckets and SALT in df.columns:
            if (bucketed_dim := TABLES[self._buckets.dimension]) in required_dims:
                del required_dims[bucketed_dim]
                dim_join = self._link(bucketed_dim, wanted, in_buckets=True)
                df = dim_join.show_own_key(
                    df.join(dim_join.members, [dim_join.key, SALT], dim_join.how)
                )
            df = df.drop(SALT)
        dim_joins = [
            self._link(dimension, wanted) for dimension in required_dims if dimension
        ]
        for dim_join in dim_joins:
            if dim_join.is_small:
                df = dim_join.show_own_key(
                    df.join(dim_join.members, dim_join.key, dim_join.how)
                )
        return df, [dim_join for dim_join in dim_joins if not dim_join.is_small]

    def _join_large(
        self,
        df: DataFrame,
        dim_joins: Sequence[_DimensionJoin],
        spread_by: Sequence[str],
    ) -> DataFrame:
        """Apply the shuffle joins, salted by ``spread_by`` when a key can still be skewed."""
        salted_join = partial(lookup, spread_by=spread_by, counted_in=self._scanned)
        for dim_join in dim_joins:
            if spread_by:
                df = salted_join(df, dim_join.members, [dim_join.key], how=dim_join.how)
            else:
                df = df.join(dim_join.members, dim_join.key, dim_join.how)
            df = dim_join.show_own_key(df)
        return df
