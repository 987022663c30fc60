"""Build size-balanced shards with longest-processing-time (LPT) scheduling.

Groups are assigned, largest first, to the least-loaded shard (Graham, "Bounds on multiprocessing
timing anomalies", 1969). The largest groups determine the balance, so a bounded number of them are
scheduled with a single heap on the driver. The rest are hash-partitioned into lanes that continue
the schedule in parallel, each with its own heap initialized to its share of the loads so far.
"""

import heapq
import math
from collections.abc import Iterable, Sequence
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, greatest, lit, log2, pmod, xxhash64

from tallyhouse.llm.arrays import Batches
from tallyhouse.llm.columns import pack_input_columns, with_results
from tallyhouse.llm.tables import with_random_draws
from tallyhouse.operators.frames import create_local_dataframe
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ranking import with_row_numbers
from tallyhouse.sources.scratch import stage, staging_scope

NUM_LARGEST_GROUPS = 20_000
GROUPS_PER_LANE = 50_000
# A lane balances the shards well only if it has many groups per shard.
MIN_GROUPS_PER_SHARD = 100

_BANDS_PER_DOUBLING = 8


class _ShardLoadHeap:
    """Min-heap of shards keyed by load. ``turn`` rotates the tie-breaking order."""

    def __init__(self, loads: Sequence[float], turn: int = 0):
        self._heap = sorted(
            (load, (shard - turn) % len(loads), shard)
            for shard, load in enumerate(loads)
        )

    def place(self, sizes: Iterable[int]) -> list[int]:
        shards = []
        for size in sizes:
            load, tiebreaker, shard = self._heap[0]
            heapq.heapreplace(self._heap, (load + size, tiebreaker, shard))
            shards.append(shard)
        return shards

    def by_shard(self) -> list[float]:
        return [
            load for _, load in sorted((shard, load) for load, _, shard in self._heap)
        ]


def assign_shards(
    df: DataFrame,
    shards: int,
    *,
    size: Column,
    group: Column,
    largest_groups: int = NUM_LARGEST_GROUPS,
    groups_per_lane: int = GROUPS_PER_LANE,
    seed: int = 0,
) -> DataFrame:
    """Add a 0-based ``shard`` id and ``slot``, the row's contiguous 0-based position in its shard.

    Rows with the same ``group`` go to the same shard, and null is treated as a regular group. A
    group larger than the average shard, such as a very long text, gets its own shard. Groups of
    equal size are ordered by a hash of their value. Slots are ordered by a hash of the seed and the
    row, so each shard is shuffled deterministically, regardless of input partitioning.

    Duplicate rows each get a slot, a null or negative size counts as 0, and empty input gives an
    empty result. Other columns are preserved unless their names clash with an output column. They
    go through two shuffles, so pass only the ones you need.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    # A hash collision is harmless: it only puts both groups in the same shard.
    group = xxhash64(group)
    size = greatest(size.cast("long"), lit(0))
    with staging_scope():
        packed_row = pack_input_columns(df, ["shard", "slot"])
        keyed_df = with_random_draws(
            df.select(packed_row, group.alias("group"), size.alias("size")), seed
        )
        group_sizes_df = stage(
            keyed_df.groupBy("group").agg(F.sum("size").alias("size"))
        )
        lane_size = max(groups_per_lane, MIN_GROUPS_PER_SHARD * shards)
        schedule_df = stage(
            _schedule_groups(group_sizes_df, shards, largest_groups, lane_size)
        )

        assigned_df = lookup(
            keyed_df, schedule_df, ["group"], spread_by=["draw"], how="inner"
        )
        assigned_df = stage(assigned_df.select("row", "draw", "shard"), result=True)
    numbered_df = with_row_numbers(assigned_df, "draw", "place", group_by=["shard"])
    return with_results(numbered_df, "shard", (col("place") - 1).alias("slot"))


def write_shards(assigned_df: DataFrame, folder: str) -> None:
    """Write Parquet partitioned by ``shard``. Reading files in name order gives slot order."""
    sorted_df = assigned_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(folder)


def _schedule_groups(
    groups: DataFrame, shards: int, max_head_groups: int, lane_size: int
) -> DataFrame:
    """Return the ``shard`` assigned to each ``group``."""
    # A histogram of a few hundred log-scale size bands shows which fit within the driver's limit.
    groups = groups.withColumn(
        "band", floor(_BANDS_PER_DOUBLING * log2(col("size") + 1))
    )
    band_counts = sorted(groups.groupBy("band").count().collect(), reverse=True)
    cumulative_counts = list(accumulate(count for _, count in band_counts))
    in_head = col("band").isin(
        [
            band
            for (band, _), n in zip(band_counts, cumulative_counts)
            if n <= max_head_groups
        ]
    )

    head_groups = sorted(
        groups.where(in_head).select("size", "group").collect(), reverse=True
    )
    load_heap = _ShardLoadHeap([0] * shards)
    assignments = zip(
        [row["group"] for row in head_groups],
        load_heap.place(row["size"] for row in head_groups),
    )
    head_schedule_df = create_local_dataframe(
        groups.sparkSession, assignments, "group long, shard int"
    )

    num_lanes = math.ceil(
        (max(cumulative_counts, default=0) - len(head_groups)) / lane_size
    )
    if not num_lanes:
        return head_schedule_df
    initial_loads = [load / num_lanes for load in load_heap.by_shard()]
    return head_schedule_df.union(
        groups.where(~in_head)
        .repartitionById(num_lanes, pmod("group", num_lanes).cast("int"))
        .sortWithinPartitions(desc("size"), desc("group"))
        .mapInArrow(
            partial(_schedule_lane, opening=initial_loads), head_schedule_df.schema
        )
    )


def _schedule_lane(batches: Batches, opening: Sequence[float]) -> Batches:
    load_heap = _ShardLoadHeap(opening, turn=TaskContext.get().partitionId())
    for batch in batches:
        shards = pa.array(load_heap.place(batch["size"].to_pylist()), pa.int32())
        yield pa.record_batch({"group": batch["group"], "shard": shards})
