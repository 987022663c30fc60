"""Tests that distributed operators match brute-force results and handle data skew."""

from itertools import accumulate, pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    sort_array,
    spark_partition_id,
)

from tallyhouse.operators.components import connected_components
from tallyhouse.operators.frames import create_local_dataframe
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ranking import (
    exact_percentiles,
    with_row_numbers,
    with_running_totals,
    with_rank_stats,
)
from tests.support import assert_same_rows, session_setting, values


@pytest.fixture(autouse=True)
def many_ranges(monkeypatch):
    """Split small test inputs into as many range buckets as a large input would use."""
    monkeypatch.setattr("tallyhouse.operators.ranking.LEAST_ROWS_PER_RANGE", 1)


def max_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    with session_setting(df.sparkSession, "spark.sql.adaptive.enabled", "false"):
        sizes = df.groupBy(spark_partition_id()).agg(count(F.hash("*")).alias("size"))
        sizes = values(sizes, "size")
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_lookup_matches_plain_join_without_skew(spark, large_dimensions, how):
    skewed_key = expr("CASE id % 5 WHEN 0 THEN NULL WHEN 1 THEN id ELSE 7 END")
    df = spark.range(10_000).withColumn("key", skewed_key)
    lookup_df = spark.range(5_000).selectExpr("id AS key", "id * 2 AS found")
    joined_df = lookup(df, lookup_df, ["key"], spread_by=["id"], how=how)

    assert_same_rows(joined_df.collect(), df.join(lookup_df, "key", how).collect())
    assert max_partition_share(joined_df) < 0.3


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_match_python_reference(spark, descending):
    rng = Random(1)
    keys = [*rng.sample(range(-500, 500), 200), 2**62, 2**62 + 1, -(2**63)]
    sorted_keys = [*sorted(keys, reverse=descending), None]
    groups = {group: [rng.randint(-9, 9) for _ in sorted_keys] for group in ("a", None)}
    expected = [
        (group, key, amount, running_total, sum(amounts))
        for group, amounts in groups.items()
        for key, amount, running_total in zip(
            sorted_keys, amounts, accumulate(amounts), strict=True
        )
    ]
    shuffled_rows = [row[:3] for row in rng.sample(expected, len(expected))]
    df = create_local_dataframe(
        spark, shuffled_rows, "team string, key bigint, amount int"
    )

    result_df = with_running_totals(
        df, "key", {"so_far": col("amount")}, group_by=["team"], descending=descending
    )
    assert_same_rows(result_df.collect(), expected)


@pytest.mark.parametrize("values_for_cuts", [1_000, 10_000])
def test_row_numbers_are_consecutive_and_evenly_partitioned_for_skewed_ids(
    spark, monkeypatch, values_for_cuts
):
    monkeypatch.setattr("tallyhouse.operators.ranking.VALUES_FOR_CUTS", values_for_cuts)
    ids_df = spark.range(5_000).selectExpr("if(id < 4990, id, id * 1000000000) AS id")
    numbered_df = with_row_numbers(ids_df, "id", "number")

    assert [number for _, number in values(numbered_df, "id", "number")] == list(
        range(1, 5_001)
    )
    assert max_partition_share(numbered_df.where("number > 0")) < 0.3


def test_large_tie_gets_same_rank_without_partition_skew(spark, large_dimensions):
    df = spark.range(6_000).selectExpr("id", "if(id < 3000, 0, id - 4000) AS amount")
    ranked_df = with_rank_stats(df, "amount", "id")

    assert values(
        ranked_df.where("amount = 0").select("ahead").distinct(), "ahead"
    ) == [1_999]
    assert max_partition_share(ranked_df) < 0.3


def test_percentiles_match_numpy(spark):
    rng = Random(2)
    ties = [rng.randint(0, 9) / 3 for _ in range(99)]
    samples = {"one": [4.0], "two": [1.0, 2.0], "ties": ties}
    rows = [
        (name, value) for name, sample in samples.items() for value in [*sample, None]
    ]
    result_df = exact_percentiles(
        create_local_dataframe(spark, rows, "name string, value double"),
        "value",
        (0, 60, 95, 100),
        ["name"],
    )
    expected = [
        (n, *np.percentile(s, (0, 60, 95, 100)).tolist()) for n, s in samples.items()
    ]
    assert_same_rows(result_df.collect(), expected)


def test_connected_components_handles_long_chains_cycles_and_stars(spark):
    chain = range(300)
    cycle = range(1_000, 1_020)
    star = range(2**40, 2**40 + 500)
    star_edges = [(star[-1], node) for node in star]
    edges = [*pairwise(chain), *pairwise([*cycle, cycle[0]]), *star_edges, (-1, -1)]
    labels_df = connected_components(
        create_local_dataframe(spark, edges, "left bigint, right bigint")
    )

    components_df = labels_df.groupBy("component").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    assert values(components_df, "nodes") == [list(chain), list(cycle), list(star)]
