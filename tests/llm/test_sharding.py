"""Test shard assignment against longest-processing-time-first (LPT) scheduling."""

from collections import Counter, defaultdict
from random import Random

import pyarrow.parquet as pq
from pyspark.sql.functions import col, octet_length

from tallyhouse.llm.sharding import assign_shards, write_shards
from tallyhouse.operators.frames import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    preserves_conflicting_columns,
)


def validated_shard_loads(rows: list, get_size, get_group) -> list[int]:
    """Return sorted shard loads, asserting that no group spans shards and slots are contiguous."""
    loads = Counter()
    slots = defaultdict(list)
    shard_by_group = {}
    for row in rows:
        loads[row.shard] += get_size(row)
        slots[row.shard].append(row.slot)
        assert shard_by_group.setdefault(get_group(row), row.shard) == row.shard
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    return sorted(loads.values())


def test_largest_groups_follow_lpt_schedule(spark, tmp_path):
    rng = Random(0)
    texts = (
        ["x" * rng.randrange(400) for _ in range(150)]
        + EDGE_CASE_TEXTS * 2
        + ["y" * 2_000_000]
    )
    rows = [*enumerate(texts), (3, texts[3]), (None, "z")]
    docs = create_documents_df(spark, tmp_path, rows)
    assigned_df = assign_shards(docs, 7, size=octet_length("text"), group=col("text"))
    result = assigned_df.collect()

    group_sizes, expected = Counter(), [0] * 7
    for _, text in rows:
        group_sizes[text] += len((text or "").encode())
    for _, size in group_sizes.most_common():
        expected[expected.index(min(expected))] += size
    actual = validated_shard_loads(
        result, lambda row: len((row.text or "").encode()), lambda row: row.text
    )
    assert actual == sorted(expected)
    assert len(result) == len(rows) and preserves_conflicting_columns(result)

    write_shards(assigned_df, str(tmp_path / "shards"))
    for shard, count in Counter(row.shard for row in result).items():
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        assert slots == list(range(count))


def test_lanes_balance_remaining_shards_when_one_group_is_skewed(
    spark, large_dimensions
):
    rng = Random(1)
    rows = [(n if n % 3 else None, int(rng.lognormvariate(4, 1))) for n in range(6000)]
    docs = create_local_dataframe(spark, rows, "family long, size long")
    options = {"largest_groups": 10, "groups_per_lane": 1000}
    result = assign_shards(
        docs, 8, size=col("size"), group=col("family"), **options
    ).collect()

    *other_loads, skewed_load = validated_shard_loads(
        result, lambda row: row.size, lambda row: row.family
    )
    assert len(result) == len(rows) and len(other_loads) == 7
    assert skewed_load == sum(size for family, size in rows if family is None)
    assert max(other_loads) - min(other_loads) < 0.001 * max(other_loads)


def test_lanes_approximate_global_lpt_regardless_of_partitioning(spark):
    rng = Random(2)
    rows = [(n, 16 + int(rng.lognormvariate(6, 1.2))) for n in range(8000)]
    docs = create_local_dataframe(spark, rows, "family long, size long")
    lpt_loads = [0] * 8
    options = {"size": col("size"), "group": col("family"), "largest_groups": 50}
    baseline, repartitioned = (
        sorted(assign_shards(df, 8, **options, groups_per_lane=1000).collect())
        for df in (docs, docs.repartition(5))
    )
    for size in sorted((size for _, size in rows), reverse=True):
        lpt_loads[lpt_loads.index(min(lpt_loads))] += size

    # The imbalance in each of the eight lanes is bounded by the size of its last (smallest) groups.
    loads = validated_shard_loads(
        baseline, lambda row: row.size, lambda row: row.family
    )
    assert baseline == repartitioned and max(loads) - max(lpt_loads) < 8 * 30
