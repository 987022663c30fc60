"""Helpers for aggregating a star schema at multiple grains in a single pass."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, when

from tallyhouse.operators.frames import alias_columns, sum_columns
from tallyhouse.operators.joins import left_join_null_safe
from tallyhouse.operators.star import Star

Grains = Mapping[str, Sequence[str]]

TOTAL: Grains = {"total": ()}


def get_grain_attributes(grains: Grains) -> list[str]:
    """Return the distinct grouping attributes, starting with those of the finest grain."""
    finest_first = sorted(grains.values(), key=len, reverse=True)
    return list(dict.fromkeys(attribute for by in finest_first for attribute in by))


def restrict_grains(grains: Grains, predicate: Callable[[str], bool]) -> Grains:
    """Restrict each grain to the attributes that satisfy ``predicate``.

    Use this for metrics that can only be grouped by a subset of the attributes.
    """
    return {
        name: [attribute for attribute in by if predicate(attribute)]
        for name, by in grains.items()
    }


def extend_grains(grains: Grains, *columns: str) -> Grains:
    """Append grouping columns to every grain."""
    return {name: (*by, *columns) for name, by in grains.items()}


def roll_up(df: DataFrame, grains: Grains, **aggregates: Column) -> DataFrame:
    """Aggregate to one row per ``grain`` and group, with nulls for attributes outside the grain.

    Equivalent to GROUPING SETS, except that two grains may have the same attributes.
    """
    grain_index = col("_grain")
    masked_attributes = {
        attribute: when(
            grain_index.isin(
                [index for index, by in enumerate(grains.values()) if attribute in by]
            ),
            col(attribute),
        )
        for attribute in get_grain_attributes(grains)
    }
    return (
        df.withColumn("_grain", explode(lit(list(range(len(grains))))))
        .groupBy("_grain", *alias_columns(masked_attributes))
        .agg(*alias_columns(aggregates))
        .select(
            lit(list(grains))[grain_index].alias("grain"),
            *masked_attributes,
            *aggregates
        )
    )


def aggregate_by_grain(star: Star, grains: Grains, **aggregates: Column) -> DataFrame:
    """Compute additive aggregates (sums and counts) per grain and group.

    With multiple grains, the fact table is pre-aggregated once and then rolled up to each grain.
    """
    if len(grains) == 1:
        return roll_up(star.rows(get_grain_attributes(grains)), grains, **aggregates)
    return roll_up(
        star.totals(get_grain_attributes(grains), **aggregates),
        grains,
        **sum_columns(aggregates)
    )


def join_metrics_by_grain(
    groups: DataFrame, metrics_df: DataFrame, grains: Grains
) -> DataFrame:
    """Left join each group to the metrics computed at its ``restrict_grains`` grain."""
    return left_join_null_safe(
        groups, metrics_df, ["grain", *get_grain_attributes(grains)]
    )
