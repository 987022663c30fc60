"""Register warehouse tables in the Spark catalog so that other sessions can query them.

A session caches the file listing of an unpartitioned table, but fetches a partitioned table's
partitions from the catalog on every query. Each stored folder is therefore registered as a
partition, keyed by month and write number. Sessions then see new loads without ``REFRESH TABLE``,
and filters on ``cal_year`` and ``cal_month`` prune file listing and reads to that month's folders.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, localtimestamp

from tallyhouse.schema import DIM_DATE, FACTS, MONTH_COLUMNS, TABLES, WAREHOUSE_TABLES
from tallyhouse.sources.files import Location

AUDIT_COLUMNS = ("created_at", "modified_at")
WRITE_NO = "write_no"

# Partition column values: the year and month (if partitioned by month), then the write number.
PartitionValues = tuple[int | None, ...]

_COMMENT = "Published by tallyhouse, a partition for each stored folder"
# Spark's placeholder for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def get_audit_columns(table: str) -> tuple[str, ...]:
    """Return no audit columns for ``dim_date``, ``created_at`` for facts, and both otherwise."""
    return AUDIT_COLUMNS[
        : 0 if TABLES[table] is DIM_DATE else 1 if TABLES[table] in FACTS else 2
    ]


def build_ddl_with_audit_columns(table: str) -> str:
    return ", ".join(
        [TABLES[table].ddl, *(f"{n} timestamp_ntz" for n in get_audit_columns(table))]
    )


def get_partition_columns(table: str) -> tuple[str, ...]:
    """Return the month columns for fact tables that scale with business volume, otherwise none."""
    return MONTH_COLUMNS if TABLES[table] in FACTS and TABLES[table].grows else ()


def parse_partition_values(raw_values: Iterable[str]) -> PartitionValues:
    return tuple(
        None if value == _NULL_PARTITION else int(value) for value in raw_values
    )


@dataclass(frozen=True)
class Namespace:
    """A catalog database of views and external tables; dropping them never deletes data files."""

    spark: SparkSession
    name: str

    def __post_init__(self) -> None:
        if not self.name.isidentifier():
            raise ValueError(
                f"A namespace is named with letters, digits and _, not {self.name!r}."
            )

    @staticmethod
    def takes(table: str) -> bool:
        return TABLES.get(table) in WAREHOUSE_TABLES

    def create(self, folder: str | None = None) -> None:
        location_clause = (
            f" LOCATION {Location(self.spark, folder).sql()}" if folder else ""
        )
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {self.name}{location_clause}")

    def folder(self) -> str:
        """Return the default table location, which is also the ``target`` for subsequent loads."""
        return unquote(self.spark.catalog.getDatabase(self.name).locationUri)

    def holds(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.name}.{name}")

    def table(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.name}.{name}")

    def define_view(self, name: str, query: str) -> None:
        """Create or alter a view. Avoids ``CREATE OR REPLACE``, which briefly drops the view."""
        command = "ALTER" if self.holds(name) else "CREATE"
        self.spark.sql(f"{command} VIEW {self.name}.{name} AS {query}")

    def define_table(
        self,
        name: str,
        ddl: str,
        partition_by: tuple[str, ...],
        folder: Location,
        comment: str,
        codec: str | None = None,
    ) -> None:
        """Create a Parquet table if it does not exist, appending integer partition columns."""
        columns = ", ".join([ddl, *(f"{column} int" for column in partition_by)])
        options = f" OPTIONS (compression '{codec}')" if codec else ""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name}.{name} ({columns}) USING parquet{options}"
            f" PARTITIONED BY ({', '.join(partition_by)}) LOCATION {folder.sql()} COMMENT '{comment}'"
        )

    def stamped(
        self, table: str, df: DataFrame, loaded_at: datetime | None = None
    ) -> DataFrame:
        """Fill missing or null audit columns with ``loaded_at``, by default the current time."""
        now = (
            lit(loaded_at.isoformat()).cast("timestamp_ntz")
            if loaded_at
            else localtimestamp()
        )
        audit_exprs = {
            n: coalesce(n, now) if n in df.columns else now
            for n in get_audit_columns(table)
        }
        return df.withColumns(audit_exprs)

    def point_at(
        self, table: str, root: Location, folders: Mapping[PartitionValues, str]
    ) -> None:
        """Replace the table's partitions with ``folders`` under ``root``, atomically for readers.

        Partitions are added and dropped only while they point to an empty folder. Between those
        two steps, a single catalog call updates all partition locations.
        """
        name = f"{self.name}.{table}"
        partition_by = (*get_partition_columns(table), WRITE_NO)
        empty_folder = root / "empty"
        self._make_room_for(table)
        self.define_table(
            table,
            build_ddl_with_audit_columns(table),
            partition_by,
            empty_folder,
            _COMMENT,
        )

        def format_spec(partition: PartitionValues) -> str:
            values = ("NULL" if value is None else value for value in partition)
            return f"PARTITION ({', '.join(map('{}={}'.format, partition_by, values))})"

        if folders:
            add_clauses = " ".join(
                f"{format_spec(p)} LOCATION {empty_folder.sql()}" for p in folders
            )
            self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {add_clauses}")
        locations = {partition: root / folder for partition, folder in folders.items()}
        if obsolete := self._relocate(name, partition_by, locations, empty_folder):
            self.spark.sql(
                f"ALTER TABLE {name} DROP IF EXISTS {', '.join(map(format_spec, obsolete))}"
            )
        self.spark.catalog.refreshTable(name)
        if not TABLES[table].grows:
            # Size statistics enable broadcast joins. Sessions cache them, so skip growing tables.
            self.spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS NOSCAN")

    def _relocate(
        self,
        name: str,
        partition_by: tuple[str, ...],
        locations: Mapping[PartitionValues, Location],
        empty_folder: Location,
    ) -> list[PartitionValues]:
        """Update all partition locations in one catalog call and return the obsolete partitions.

        Uses the JVM catalog API because SQL's ``SET LOCATION`` handles one partition at a time.
        """
        state = self.spark._jsparkSession.sessionState()
        jvm = self.spark._jvm
        catalog = state.catalog()
        table = state.sqlParser().parseTableIdentifier(name)
        option = getattr(jvm, "scala.Option")
        registered = catalog.listPartitions(table, option.empty())
        updated = []
        obsolete = []
        for existing in map(registered.toVector().apply, range(registered.size())):
            spec = existing.spec()
            storage = existing.storage()
            partition = parse_partition_values(map(spec.apply, partition_by))
            if partition not in locations:
                obsolete.append(partition)
            target_uri = option.apply(locations.get(partition, empty_folder).java_uri())
            if not target_uri.equals(storage.locationUri()):
                formats = storage.inputFormat(), storage.outputFormat(), storage.serde()
                storage = storage.copy(
                    target_uri, *formats, storage.compressed(), storage.properties()
                )
                timestamps = existing.createTime(), existing.lastAccessTime()
                updated.append(
                    existing.copy(
                        spec,
                        storage,
                        existing.parameters(),
                        *timestamps,
                        option.empty(),
                    )
                )
        if updated:
            catalog.alterPartitions(table, jvm.PythonUtils.toSeq(updated))
        return obsolete

    def _make_room_for(self, table: str) -> None:
        if not self.holds(table):
            return
        name = f"{self.name}.{table}"
        existing = self.spark.catalog.getTable(name)
        if existing.tableType == "MANAGED":
            raise ValueError(
                f"{name} is a managed table; replacing it would delete its files."
            )
        if existing.description != _COMMENT:
            self.spark.sql(
                f"DROP {'VIEW' if existing.tableType == 'VIEW' else 'TABLE'} {name}"
            )
