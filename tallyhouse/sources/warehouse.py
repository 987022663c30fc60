"""Read access to warehouse tables by name, independent of where they are stored."""

from collections.abc import Callable, Iterable
from functools import partial
from typing import NamedTuple
from urllib.parse import urlparse
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, isnull, xxhash64

from tallyhouse.operators import joins
from tallyhouse.schema import (
    FACTS,
    MONTH_COLUMNS,
    TABLES,
    WAREHOUSE_TABLES,
    Field,
    Table,
)
from tallyhouse.session import clone_session
from tallyhouse.sources.namespace import WRITE_NO, Namespace
from tallyhouse.sources.releases import ProductionNamespace
from tallyhouse.sources.store import TableStore

CATALOG_PREFIX = "catalog:"

# Only the V2 Parquet reader can get counts from file footers, and only with aggregate pushdown on.
_AGGREGATE_PUSHDOWN_OPTIONS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


class BucketedTables(NamedTuple):
    """A fact table and one of its dimensions, both bucketed by their join key and a salt."""

    facts: DataFrame
    dimension: str
    members: DataFrame


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select the table's declared columns in order and cast them to their declared types.

    Missing columns get their default value; nulls in existing columns are preserved.
    """
    existing_columns = {name.lower() for name in df.columns}

    def build_cast_expr(field: Field) -> str:
        value = field.name if field.name in existing_columns else field.default
        return f"CAST({value} AS {field.type}) AS {field.name}"

    return df.selectExpr(*map(build_cast_expr, table.fields))


class Warehouse:
    """Looks up tables by name through a reader function, such as ``spark.table`` or ``dict.get``.

    Each table is opened once, so all reports in a job see the same snapshot.
    """

    def __init__(self, spark: SparkSession, read_table: Callable[[str], DataFrame]):
        self.spark = spark
        self._read = read_table
        self._opened: dict[str, DataFrame] = {}
        self._small: dict[str, bool] = {}
        self._with_months: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened.setdefault(name, self._read(name))
        return self._opened[name]

    def replacing(self, **tables: DataFrame) -> "Warehouse":
        """Return a view of this warehouse with the given tables overridden."""
        return Warehouse(
            self.spark, lambda name: tables[name] if name in tables else self[name]
        )

    def is_small(self, name: str) -> bool:
        """Return whether a table can be broadcast. Growing tables use the session's threshold."""
        if name not in self._small:
            can_broadcast = (
                joins.fits_in_broadcast if TABLES[name].grows else joins.is_small
            )
            self._small[name] = can_broadcast(self[name])
        return self._small[name]

    def as_found(self, name: str) -> DataFrame:
        """Return a table with its actual schema, which may differ from the declared one."""
        return self[name]

    def conformed(self, name: str) -> DataFrame:
        """Return a table for loading: cast to the declared types, missing columns defaulted."""
        return conform_to_schema(self.as_found(name), TABLES[name])

    def in_months(self, name: str, month_filter: Column) -> DataFrame:
        """Prune a fact table by ``cal_year`` and ``cal_month``; non-matching rows may remain."""
        df = self[name]
        if name not in self._with_months:
            return df
        # Unpartitioned rows have a null year and could belong to any month.
        return (
            self._with_months[name]
            .where(month_filter | isnull("cal_year"))
            .drop(*MONTH_COLUMNS)
        )

    def in_buckets(self, name: str) -> BucketedTables | None:
        """Return the bucketed version of a fact table, if there is one."""
        return None

    def is_stored_in(self, store: TableStore, name: str) -> bool:
        """Return whether writing the table to ``store`` would overwrite the one read here."""
        return False

    def for_counting(self) -> Callable[[str], list[DataFrame]]:
        """Return a function that opens a table as a list of scans optimized for row counts."""
        return lambda name: [self[name]]

    def fingerprint(self, names: Iterable[str]) -> str:
        """Return a fingerprint that repeats only if these tables are known to be unchanged."""
        return uuid4().hex

    def create_views(self) -> None:
        """Register the eleven warehouse tables as temporary views for ``spark.sql``."""
        for table in WAREHOUSE_TABLES:
            self[table.name].createOrReplaceTempView(table.name)


class FolderWarehouse(Warehouse):
    """Tables in a folder, either landed as ``<name>.parquet`` or written there by a load job."""

    def __init__(
        self, spark: SparkSession, folder: str, fallback: Warehouse | None = None
    ):
        super().__init__(spark, self._read_declared)
        self._store = TableStore(spark, folder)
        self._fallback = fallback

    def otherwise(self, fallback: Warehouse) -> Warehouse:
        """Return a warehouse that uses ``fallback`` for tables missing from this folder."""
        return FolderWarehouse(self.spark, self._store.folder, fallback)

    def as_found(self, name: str) -> DataFrame:
        if landed_path := self._landed(name):
            return self.spark.read.option("mergeSchema", "true").parquet(landed_path)
        if self._fallback and not self._store.exists(name):
            return self._fallback.as_found(name)
        try:
            df = self._store.read(name)
        except AnalysisException:
            # An empty write partitioned by month has no files to infer the schema from.
            return self[name]
        return df.drop(*MONTH_COLUMNS) if TABLES[name] in FACTS else df

    def is_stored_in(self, store: TableStore, name: str) -> bool:
        if self._fallback and not self._landed(name) and not self._store.exists(name):
            return self._fallback.is_stored_in(store, name)
        return not self._landed(name) and self._store.root.uri() == store.root.uri()

    def for_counting(self) -> Callable[[str], list[DataFrame]]:
        store = TableStore(
            clone_session(self.spark, _AGGREGATE_PUSHDOWN_OPTIONS), self._store.folder
        )

        def get_scans(name: str) -> list[DataFrame]:
            if landed_path := self._landed(name):
                return [store.spark.read.schema(TABLES[name].ddl).parquet(landed_path)]
            return (
                store.scans(name, TABLES[name].ddl)
                if store.exists(name)
                else [self[name]]
            )

        return get_scans

    def fingerprint(self, names: Iterable[str]) -> str:
        paths, missing_tables = [], []
        for name in names:
            landed_path = self._landed(name)
            table_paths = (
                [landed_path]
                if landed_path
                else [w.path for w in self._store.current_writes(name)]
            )
            paths = paths + table_paths
            missing_tables = missing_tables + ([] if table_paths else [name])
        fallback_digest = (
            self._fallback.fingerprint(missing_tables)
            if self._fallback and missing_tables
            else ""
        )
        files_df = self.spark.read.format("binaryFile").load(
            paths, recursiveFileLookup=True
        )
        digest = F.hex(bit_xor(xxhash64("path", "length", "modificationTime")))
        return (files_df.agg(digest).first()[0] or "empty") + fallback_digest

    def _landed(self, name: str) -> str | None:
        file = f"{name}.parquet"
        return (
            f"{self._store.folder}/{file}"
            if (self._store.root / file).exists()
            else None
        )

    def _read_declared(self, name: str) -> DataFrame:
        table = TABLES[name]
        landed_path = self._landed(name)
        if landed_path:
            return self.spark.read.schema(table.ddl).parquet(landed_path)
        if self._fallback and not self._store.exists(name):
            return self._fallback[name]
        if table not in FACTS:
            return self._store.read(name, table.ddl)
        df = self._store.read(name, f"{table.ddl}, cal_year int, cal_month int")
        return self._with_months.setdefault(name, df).drop(*MONTH_COLUMNS)


class CatalogWarehouse(Warehouse):
    """Tables in the Spark catalog, with partition pruning by month for fact tables."""

    def __init__(self, spark: SparkSession, read_table: Callable[[str], DataFrame]):
        super().__init__(spark, self._read_declared)
        self._table = read_table

    @classmethod
    def of(cls, spark: SparkSession, namespace: str) -> "CatalogWarehouse":
        """Open a namespace. A production namespace is pinned to its current live release."""
        production = ProductionNamespace(spark, namespace)
        if production.exists():
            return cls(spark, partial(production.table, number=production.live()))
        return cls(spark, Namespace(spark, namespace).table)

    def as_found(self, name: str) -> DataFrame:
        return self._table(name).drop(
            WRITE_NO, *(MONTH_COLUMNS if TABLES[name] in FACTS else ())
        )

    def is_stored_in(self, store: TableStore, name: str) -> bool:
        folder = urlparse((store.root / name).uri()).path
        return any(
            urlparse(file).path.startswith(f"{folder}/")
            for file in self[name].inputFiles()
        )

    def _read_declared(self, name: str) -> DataFrame:
        df = self._table(name)
        columns = TABLES[name].columns
        if TABLES[name] in FACTS and set(MONTH_COLUMNS) <= set(df.columns):
            self._with_months[name] = df.select(*columns, *MONTH_COLUMNS)
        return df.select(columns)


Source = str | Warehouse


def open_warehouse(spark: SparkSession, source: Source) -> Warehouse:
    """Open a job's ``source``: a folder, ``catalog:<namespace>`` or an existing ``Warehouse``."""
    if isinstance(source, Warehouse):
        return source
    if str(source).startswith(CATALOG_PREFIX):
        return CatalogWarehouse.of(spark, source.removeprefix(CATALOG_PREFIX))
    return FolderWarehouse(spark, source)
