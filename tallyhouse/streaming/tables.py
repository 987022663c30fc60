"""Stored tables that apply each micro-batch of a stream exactly once.

A batch updates the tables derived from the job's state first, and the state itself last. A write
is skipped if the table already has the batch's label, so a batch replayed after an interruption
sees the original state and performs only the missing writes.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id

from tallyhouse.operators.frames import (
    create_local_dataframe,
    alias_columns,
    union_by_name,
)
from tallyhouse.operators.joins import with_accurate_size_stats
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.store import TableStore

KEY_RANGES = 32


@dataclass(frozen=True)
class MergeOnReadTable:
    """A stored table to which batches append partial rows that ``merge`` combines by key.

    Each batch writes only its own rows, and every ``fold_every`` batches the table is compacted by
    merging and rewriting it. Small tables compact on every batch; large ones amortize that cost
    over many batches, and ``read`` merges any uncompacted rows. Sorting files by the ``ordered_by``
    key lets ``parts_near`` skip most of them.
    """

    store: TableStore
    name: str
    schema: str
    merge: Callable[[DataFrame], DataFrame]
    fold_every: int = 1
    ordered_by: str | None = None

    def parts(self) -> DataFrame:
        """Return the stored rows without merging, so a key may appear more than once."""
        if self.store.exists(self.name):
            return self.store.read(self.name, self.schema)
        return create_local_dataframe(self.store.spark, [], self.schema)

    def parts_near(self, df: DataFrame) -> DataFrame:
        """Return the stored rows in a few key ranges covering ``df``; may include other keys."""
        if not self.store.exists(self.name):
            return self.parts()
        key = col(self.ordered_by)
        keys_df = df.select(key).repartitionByRange(KEY_RANGES, key)
        key_ranges = (
            keys_df.groupBy(spark_partition_id()).agg(F.min(key), F.max(key)).collect()
        )
        range_filters = (
            key.between(min_key, max_key) for _, min_key, max_key in key_ranges
        )
        return self.parts().where(reduce(operator.or_, range_filters, lit(False)))

    def read(self) -> DataFrame:
        is_merged = len(self.store.current_writes(self.name)) <= 1
        return self.parts() if is_merged else self.merge(self.parts())

    def add(self, df: DataFrame, label: str) -> None:
        """Write a batch's rows, unless the batch with this label has already been written."""
        if 0 < len(self.store.current_writes(self.name)) < self.fold_every:
            self.store.append(self.name, self._arranged(df), label=label)
        else:
            self.store.replace(
                self.name,
                self._arranged(union_by_name([df, self.parts()])),
                label=label,
            )

    def _arranged(self, df: DataFrame) -> DataFrame:
        return (
            self.merge(df).orderBy(self.ordered_by)
            if self.ordered_by
            else self.merge(df)
        )


class SeenMessageIds:
    """Tracks the message IDs a job has processed, for deduplication across batches."""

    def __init__(self, store: TableStore, job: str, fold_every: int):
        self._ids = MergeOnReadTable(
            store,
            f"state/{job}_messages",
            "message_id bigint",
            lambda df: df.select("message_id"),
            fold_every,
        )

    def mark_new(
        self, batch_df: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Deduplicate the batch, adding a ``copies`` count and an ``is_new`` flag to each message.

        ``metrics`` are aggregates over the deduplicated messages, returned as the second element.
        They are observed while the batch is staged, so they need no extra Spark job.
        """
        metrics |= {"lowest": F.min("message_id"), "highest": F.max("message_id")}
        observation = Observation()
        messages_df = batch_df.groupBy(batch_df.columns).agg(count("*").alias("copies"))
        messages_df = stage(messages_df.observe(observation, *alias_columns(metrics)))
        observed = observation.get
        # IDs mostly increase over time, so a range filter lets Parquet skip most of the history.
        in_range = col("message_id").between(observed["lowest"], observed["highest"])
        seen_df = self._ids.parts().where(in_range)
        duplicates_df = with_accurate_size_stats(
            seen_df.join(messages_df, "message_id", "left_semi")
        )
        flagged_df = messages_df.join(
            duplicates_df.withColumn("is_new", lit(False)), "message_id", "left"
        )
        return flagged_df.fillna({"is_new": True}), observed

    def remember(self, messages_df: DataFrame, label: str) -> None:
        self._ids.add(messages_df.where("is_new"), label)
