"""Helpers for processing a file stream in micro-batches."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schema import Table
from tallyhouse.sources.files import Location
from tallyhouse.sources.scratch import staging_scope
from tallyhouse.sources.store import TableStore


@dataclass(frozen=True)
class Pace:
    """Trigger and compaction settings for a stream.

    By default the stream processes all available files in one batch and stops. If ``every`` is set
    to an interval such as ``"1 minute"``, it polls for new files until stopped. Tables with a row
    per order or message are compacted every ``fold_every`` batches and appended to in between.
    """

    files_per_batch: int | None = None
    every: str | None = None
    fold_every: int = 100


AVAILABLE_NOW = Pace()

# By default Spark ignores files over a week older than the newest one, such as resent files.
MAX_FILE_AGE = "36500d"


def read_file_stream(
    spark: SparkSession, source: str, table: Table, trigger_config: Pace
) -> DataFrame:
    """Read a landed table's Parquet files as a stream."""
    if not Location(spark, f"{source}/{table.name}.parquet").exists():
        raise FileNotFoundError(f"There is no {table.name}.parquet in {source}.")
    reader = spark.readStream.schema(table.ddl).option("maxFileAge", MAX_FILE_AGE)
    if trigger_config.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", trigger_config.files_per_batch)
    # Use a glob pattern so that the path can be either a single file or a folder.
    return reader.parquet(f"{source}/{{{table.name}.parquet}}")


def run_stream(
    stream_df: DataFrame,
    store: TableStore,
    name: str,
    process_batch: Callable[[DataFrame, str], None],
    trigger_config: Pace,
) -> None:
    """Call ``process_batch`` on each micro-batch with a label that is stable across replays."""

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staging_scope():
            process_batch(batch_df, f"batch-{batch_id}")

    trigger = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    (
        stream_df.writeStream.option(
            "checkpointLocation", f"{store.folder}/checkpoints/{name}"
        )
        .foreachBatch(run_batch)
        .trigger(**trigger)
        .start()
        .awaitTermination()
    )
