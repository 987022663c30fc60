"""Versioned Parquet tables with atomic overwrites and appends.

Every write goes to a new numbered folder, such as ``<table>/00000007-full``, and is committed only
once Spark has written its ``_SUCCESS`` marker. A table consists of its latest ``full`` folder plus
any later ``add`` folders, with each ``swap`` folder overwriting the partitions it contains. An
interrupted job therefore leaves the previous version readable, and a job can overwrite the table it
is reading. Each table supports only one writer at a time.

A ``compact`` folder is treated as a ``full`` one and lists the earlier files that are still in use.
Folders written in a ``together`` block are committed atomically by a single shared marker.
"""

import json
import logging
import posixpath
import re
from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract
from pyspark.sql.types import StructType

from tallyhouse.operators.dates import with_months
from tallyhouse.operators.frames import union_by_name
from tallyhouse.schema import DIM_DATE, TABLES
from tallyhouse.session import run_concurrently
from tallyhouse.sources.files import Location, ManagedFolder
from tallyhouse.sources.namespace import (
    Namespace,
    get_partition_columns,
    parse_partition_values,
)
from tallyhouse.sources.scratch import new_folder_path

log = logging.getLogger(__name__)

RETAINED_VERSIONS_SETTING = "spark.tallyhouse.keptVersions"
DEFAULT_RETAINED_VERSIONS = 3

_FULL = "full"
_ADD = "add"
_SWAP = "swap"
_COMPACT = "compact"
_FOLDER_NAME_PATTERN = re.compile(
    rf"(\d+)-({_FULL}|{_ADD}|{_SWAP}|{_COMPACT})(?:-(.+))?"
)
_NAMESPACE_FILE = "_namespace"
_INHERITED_FILE = "_inherited.json"
_SWITCH_FILE, _SWITCHES = "_switch", "_switches"
_SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class TableWrite(NamedTuple):
    """A single write to a table, stored in a numbered folder."""

    number: int
    kind: str
    label: str | None
    path: str

    @property
    def version(self) -> int:
        """The number of the latest write, up to and including this one, that changed the data."""
        return int(self.label) if self.kind == _COMPACT else self.number


class TableStore:
    """Reads and writes the versioned tables under a root folder.

    A write with a ``label`` is idempotent: it is skipped if the table's last write has the same
    label, so a step can be retried without knowing whether it completed.

    Superseded versions written by this instance are expired so that a stream does not accumulate
    them, except for the latest ``spark.tallyhouse.keptVersions``, which in-flight readers may need.
    Versions from earlier runs are never deleted; use ``superseded`` to list them.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.root = Location(spark, self.folder)
        self._own: dict[str, ManagedFolder] = {}
        self._retired: dict[str, list[list[ManagedFolder]]] = defaultdict(list)
        self._held_back: dict[str, list[str]] = {}

    def current_writes(self, table: str) -> list[TableWrite]:
        """Return the committed writes from the last overwrite or compaction on, oldest first."""
        current = []
        for write in reversed(self._all_writes(table)):
            if write.path in self._held_back.get(table, ()) or self._is_finished(write):
                current.append(write)
                if write.kind in (_FULL, _COMPACT):
                    break
        return current[::-1]

    def partitions(self, write: TableWrite) -> set[str]:
        """Return the partitions a write has rows in, such as ``cal_year=2024/cal_month=1``."""
        leaves = (leaf for path in self._paths_of(write) for leaf in self._leaves(path))
        return set(filter(None, map(_get_partition_path, leaves)))

    def is_partitioned(self, table: str) -> bool:
        current = self.current_writes(table)
        return bool(current) and all(
            self._location(w.path).children("*=*") for w in current
        )

    def has_rows_outside_partitions(self, table: str) -> bool:
        return any(
            self._location(w.path).children("*.parquet")
            for w in self.current_writes(table)
        )

    def superseded(self, table: str) -> list[str]:
        """Return the folders that hold no live data, for a retention policy to expire."""
        current = self.current_writes(table)
        live_paths = [
            *(write.path for write in current[:1]),
            *self._live_paths(current),
        ]
        live_folders = {self._inside(table, path).split("/")[0] for path in live_paths}
        earlier = [
            write
            for write in self._all_writes(table)
            if current and write < current[-1]
        ]
        return [
            write.path
            for write in earlier
            if self._inside(table, write.path) not in live_folders
        ]

    def exists(self, table: str) -> bool:
        return bool(self.current_writes(table))

    def labels(self, table: str) -> list[str | None]:
        """Return the write labels from the last overwrite on, including compacted writes."""
        labels = []
        for write in self.current_writes(table):
            labels += (
                self._inherited(write)["labels"]
                if write.kind == _COMPACT
                else [write.label]
            )
        return labels

    def last_label(self, table: str) -> str | None:
        return next(reversed(self.labels(table)), None)

    def read(self, table: str, schema: StructType | str | None = None) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        return union_by_name(self.scans(table, schema))

    def scans(
        self, table: str, schema: StructType | str | None = None
    ) -> list[DataFrame]:
        """Return the table as at most three scans, regardless of the number of writes."""
        first, *later = paths = self._paths_or_fail(table)
        partitioned = {
            p: None
            for p in paths
            if _get_partition_path(p) or self._location(p).children("*=*")
        }
        unpartitioned = [
            [path for path in subset if path not in partitioned]
            for subset in ([first], later)
        ]
        # The numbered folders are not partitions, so partition discovery must ignore them.
        options = {
            "basePath": f"{self.folder}/{table}",
            "ignoreInvalidPartitionPaths": True,
        }
        groups = filter(None, [unpartitioned[0], list(partitioned), unpartitioned[1]])
        return [
            self.spark.read.load(group, "parquet", schema, **options)
            for group in groups
        ]

    def files(self, table: str) -> DataFrame:
        """List each data ``file``, relative to the table folder, with its size in ``bytes``."""
        return self._files_in(self._paths_or_fail(table))

    def replace(
        self,
        table: str,
        df: DataFrame,
        *,
        label: str | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite the table with ``df``, creating it if needed, and return the stored data."""
        path = self._write(table, df, _FULL, label, partition_by)
        if path is None:
            return self.read(table, df.schema).select(df.columns)
        return self.spark.read.schema(df.schema).parquet(path).select(df.columns)

    def append(
        self,
        table: str,
        df: DataFrame,
        *,
        label: str | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Append ``df`` to the table, creating it if needed."""
        self._write(table, df, _ADD, label, partition_by)

    def replace_partitions(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str],
        *,
        label: str | None = None,
    ) -> None:
        """Overwrite the partitions present in ``df``, leaving all other partitions untouched."""
        if self.has_rows_outside_partitions(table):
            raise ValueError(
                f"{table} has rows outside any partition, which would stay as well."
            )
        self._write(table, df, _SWAP, label, partition_by)

    def replace_files(
        self,
        table: str,
        files: Collection[str],
        df: DataFrame,
        partition_by: Sequence[str],
        max_file_bytes: int,
    ) -> bool:
        """Compact ``files`` of a partitioned table, using ``df``, which must hold the same rows.

        Other files stay in place. If any new file exceeds ``max_file_bytes``, leave the table
        unchanged and return False.
        """
        current = self.current_writes(table)
        manifest = {
            "paths": list(self._paths_besides(table, files)),
            "labels": self.labels(table),
        }
        path = self._claim(table, _COMPACT, str(current[-1].version))
        df.write.option(_SUCCESS_MARKER_SETTING, "false").partitionBy(
            *partition_by
        ).parquet(path)
        if not self._files_in([path]).where(col("bytes") > max_file_bytes).isEmpty():
            self._own.pop(path).remove()
            return False
        if self.current_writes(table) != current:
            raise RuntimeError(
                f"{table} was written to while its files were being merged."
            )
        (self._location(path) / _INHERITED_FILE).write_text(json.dumps(manifest))
        (self._location(path) / "_SUCCESS").write_text("")
        self.show_in_catalog(table)
        self._expire_own_versions(table)
        return True

    @contextmanager
    def together(self, tables: Collection[str]) -> Iterator[None]:
        """Commit the block's writes to ``tables`` atomically when it exits without an error.

        Uncommitted writes are visible only to this instance. Published tables are each synced to
        the catalog right after the commit.
        """
        if self._held_back:
            raise RuntimeError("Other writes are being held back already.")
        self._held_back = pending_writes = {table: [] for table in tables}
        try:
            yield
        finally:
            self._held_back = {}

        commit_id = uuid4().hex
        folders = [
            self._location(path) for paths in pending_writes.values() for path in paths
        ]
        run_concurrently(
            self.spark,
            lambda folder: (folder / _SWITCH_FILE).write_text(commit_id),
            folders,
        )
        (self.root / _SWITCHES / commit_id).write_text("")
        # The per-folder markers only save readers a lookup of the shared commit marker.
        run_concurrently(
            self.spark, lambda folder: (folder / "_SUCCESS").write_text(""), folders
        )
        run_concurrently(
            self.spark, self.show_in_catalog, filter(pending_writes.get, pending_writes)
        )
        for table in pending_writes:
            if len(self._all_writes(table)) > 1:
                self._expire_own_versions(table)

    def show_in_catalog(self, table: str) -> None:
        """Sync a published table's catalog partitions with its folders, as every write does."""
        namespace = self.namespace() if Namespace.takes(table) else None
        if not namespace:
            return
        folders = {}
        for leaf in (
            leaf for path in self._paths_or_fail(table) for leaf in self._leaves(path)
        ):
            folder = self._inside(table, leaf)
            partition_values = parse_partition_values(re.findall("=([^/]+)", folder))
            # An empty write partitioned by month has no partition folders.
            if len(partition_values) == len(get_partition_columns(table)):
                folders[*partition_values, int(folder.partition("-")[0])] = folder
        namespace.point_at(table, self.root / table, folders)

    def namespace(self) -> Namespace | None:
        """Return the catalog namespace this store's warehouse tables are published in, if any."""
        marker = self.root / _NAMESPACE_FILE
        return Namespace(self.spark, marker.read_text()) if marker.exists() else None

    def publish_in(self, namespace: Namespace) -> None:
        """Stamp all future writes to warehouse tables and publish them in ``namespace``."""
        existing = self.namespace()
        if existing is None:
            (self.root / _NAMESPACE_FILE).write_text(namespace.name)
        elif existing.name != namespace.name:
            raise ValueError(f"{self.folder} is published as {existing.name} already.")

    def _write(
        self,
        table: str,
        df: DataFrame,
        kind: str,
        label: str | None,
        partition_by: Sequence[str],
    ) -> str | None:
        namespace = self.namespace() if Namespace.takes(table) else None
        path = None
        in_transaction = table in self._held_back
        if label and label == self.last_label(table):
            log.info("%s already holds %s", table, label)
        else:
            path = self._claim(table, kind, label)
            df = namespace.stamped(table, df) if namespace else df
            if (
                namespace
                and not partition_by
                and (partition_by := get_partition_columns(table))
            ):
                calendar_df = self.read(DIM_DATE.name)
                date_key = TABLES[table].key_to(DIM_DATE.name)
                df = with_months(df, calendar_df, date_key).hint(
                    "rebalance", *partition_by
                )
            writer = df.write.option(_SUCCESS_MARKER_SETTING, not in_transaction)
            writer.partitionBy(*partition_by).parquet(path)
            log.info("Wrote %s", path)
        if in_transaction:
            self._held_back[table] += [path] if path else []
            return path
        if namespace:
            self.show_in_catalog(table)
        if path and kind != _ADD and len(self._all_writes(table)) > 1:
            self._expire_own_versions(table)
        return path

    def _is_finished(self, write: TableWrite) -> bool:
        folder = self._location(write.path)
        if (folder / "_SUCCESS").exists():
            return True
        commit_id = (folder / _SWITCH_FILE).exists() and (
            folder / _SWITCH_FILE
        ).read_text()
        return bool(commit_id) and (self.root / _SWITCHES / commit_id).exists()

    def _claim(self, table: str, kind: str, label: str | None) -> str:
        number = 1 + max((write.number for write in self._all_writes(table)), default=0)
        path = f"{self.folder}/{table}/{number:08d}-{kind}" + (
            f"-{label}" if label else ""
        )
        self._own[path] = ManagedFolder(self._location(path))
        return path

    def _expire_own_versions(self, table: str) -> None:
        retired = self._retired[table]
        if newly_retired := [
            self._own.pop(path) for path in self.superseded(table) if path in self._own
        ]:
            retired.append(newly_retired)
        while len(retired) > int(
            self.spark.conf.get(
                RETAINED_VERSIONS_SETTING, str(DEFAULT_RETAINED_VERSIONS)
            )
        ):
            for folder in retired.pop(0):
                folder.remove()

    def _paths_or_fail(self, table: str) -> list[str]:
        if paths := self._live_paths(self.current_writes(table)):
            return paths
        raise FileNotFoundError(f"There is no table {table} in {self.folder}.")

    def _live_paths(self, writes: Sequence[TableWrite]) -> list[str]:
        """Return the folders and files not superseded by a later write, oldest first."""
        live_paths, overwritten_partitions = [], set()
        for write in reversed(writes):
            for path in reversed(self._paths_of(write)):
                leaves = self._leaves(path) if overwritten_partitions else []
                remaining = [
                    leaf
                    for leaf in leaves
                    if _get_partition_path(leaf) not in overwritten_partitions
                ]
                live_paths += [path] if remaining == leaves else remaining[::-1]
            if write.kind == _SWAP:
                overwritten_partitions |= self.partitions(write)
        return live_paths[::-1]

    def _paths_besides(self, table: str, files: Collection[str]) -> Iterator[str]:
        """Yield a minimal set of relative paths that covers the table except for ``files``."""
        files, parent_folders = set(files), set(map(posixpath.dirname, files))
        affected_folders = parent_folders | {name.split("/")[0] for name in files}
        pending = [self._inside(table, path) for path in self._paths_or_fail(table)]
        for path in pending:
            if path in parent_folders:
                names = (self.root / table / path).children("*.parquet")
                pending += [f"{path}/{name}" for name in names]
            elif path in affected_folders:
                leaves = self._leaves(f"{self.folder}/{table}/{path}")
                pending += [self._inside(table, leaf) for leaf in leaves]
            elif path not in files:
                yield path

    def _paths_of(self, write: TableWrite) -> list[str]:
        inherited_paths = (
            self._inherited(write)["paths"] if write.kind == _COMPACT else []
        )
        return [
            *(f"{posixpath.dirname(write.path)}/{path}" for path in inherited_paths),
            write.path,
        ]

    def _inherited(self, write: TableWrite) -> dict[str, list]:
        return json.loads((self._location(write.path) / _INHERITED_FILE).read_text())

    def _leaves(self, path: str) -> list[str]:
        """Return the leaf partition folders of a write folder, or else just ``path`` itself."""
        leaves, pattern = [], "*=*"
        while not _get_partition_path(path) and (
            subfolders := self._location(path).children(pattern)
        ):
            leaves, pattern = subfolders, f"{pattern}/*=*"
        return [f"{path}/{name}" for name in sorted(leaves)] or [path]

    def _files_in(self, paths: Sequence[str]) -> DataFrame:
        files_df = self.spark.read.load(
            list(paths), "binaryFile", recursiveFileLookup=True
        )
        relative_path = regexp_extract("path", r"[^/]+(/[^/]+=[^/]+)*/[^/]+$", 0).alias(
            "file"
        )
        num_partitions = self.spark.sparkContext.defaultParallelism
        return files_df.select(relative_path, col("length").alias("bytes")).coalesce(
            num_partitions
        )

    def _inside(self, table: str, path: str) -> str:
        return path.removeprefix(f"{self.folder}/{table}/")

    def _location(self, path: str) -> Location:
        return self.root / path.removeprefix(f"{self.folder}/")

    def _all_writes(self, table: str) -> list[TableWrite]:
        folder = f"{self.folder}/{table}"
        matches = map(_FOLDER_NAME_PATTERN.fullmatch, (self.root / table).children())
        return sorted(
            TableWrite(int(match[1]), match[2], match[3], f"{folder}/{match[0]}")
            for match in matches
            if match
        )


def _get_partition_path(path: str) -> str:
    """Return the partition portion of a file or folder path; empty for a write's root folder."""
    folder = posixpath.dirname(path) if path.endswith(".parquet") else path
    return re.search(r"(/[^/]+=[^/]+)*$", folder)[0].lstrip("/")


def open_store(spark: SparkSession, target: str | None) -> TableStore:
    """Open the store at ``target``, or in a new shared folder for a trial run if none is given."""
    store = TableStore(spark, target or new_folder_path(spark, "trial"))
    if target and store.root.children("*.parquet"):
        raise ValueError(
            f"{target} holds landed files, which would hide the tables stored there."
        )
    return store
