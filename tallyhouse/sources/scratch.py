"""Stage intermediate tables on shared storage so that they survive executor loss."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.files import Location, ManagedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return a folder that all executors can access.

    Uses the checkpoint directory if set, otherwise a subfolder of Spark's warehouse directory.
    """
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    master = spark.sparkContext.master
    if warehouse_dir.startswith("file:") and not master.startswith("local"):
        raise ValueError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
        )
    return f"{warehouse_dir.rstrip('/')}/tallyhouse-scratch"


def new_folder_path(spark: SparkSession, prefix: str, inside: str | None = None) -> str:
    """Return a unique folder path under ``inside``, which defaults to the shared folder."""
    return (
        f"{str(inside or get_shared_folder(spark)).rstrip('/')}/{prefix}-{uuid4().hex}"
    )


# Stack of open scopes, innermost last, each listing the folders staged in it.
_scopes: ContextVar[tuple[list[ManagedFolder], ...]] = ContextVar("scopes", default=())
_staged_folders: WeakKeyDictionary[DataFrame, ManagedFolder] = WeakKeyDictionary()


def _allocate_folder(
    spark: SparkSession, result: bool = False
) -> tuple[str, ManagedFolder]:
    path = new_folder_path(spark, "staged")
    scopes = _scopes.get()
    folder = ManagedFolder(Location(spark, path))
    if enclosing_scopes := scopes[:-1] if result else scopes:
        enclosing_scopes[-1].append(folder)
    else:
        folder.remove_on_exit()
    return f"{path}/data", folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Allocate a folder that is deleted when the enclosing ``staging_scope`` or application exits."""
    return _allocate_folder(spark)[0]


def stage(
    df: DataFrame,
    partition_by: Sequence[str] = (),
    *,
    result: bool = False,
    read_with: SparkSession | None = None,
) -> DataFrame:
    """Materialize ``df`` as Parquet and read it back with ``read_with`` or its own session.

    This truncates lineage like a checkpoint, and also gives downstream steps column pruning and
    accurate size statistics. The files are deleted when the enclosing ``staging_scope`` exits, or
    on application exit if there is none. With ``result=True`` they outlive the current scope, as
    if staged in its parent.
    """
    path, folder = _allocate_folder(df.sparkSession, result)
    df.write.partitionBy(*partition_by).parquet(path)
    staged_df = (read_with or df.sparkSession).read.schema(df.schema).parquet(path)
    _staged_folders[staged_df] = folder
    return staged_df


def discard_staged(staged_df: DataFrame) -> None:
    """Delete the files backing a DataFrame returned by ``stage``. It must not be read afterwards."""
    _staged_folders.pop(staged_df).remove()


def compacted(df: DataFrame) -> DataFrame:
    """Rebalance sparsely populated partitions to avoid writing many small files."""
    return df.hint("rebalance")


@contextmanager
def staging_scope() -> Iterator[None]:
    """Delete data staged in the block on exit. Use for jobs that persist their results elsewhere."""
    folders: list[ManagedFolder] = []
    token = _scopes.set((*_scopes.get(), folders))
    try:
        yield
    finally:
        _scopes.reset(token)
        for folder in folders:
            folder.remove()
