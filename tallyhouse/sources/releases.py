"""Versioned warehouse releases in the Spark catalog, with exactly one visible to readers.

Each release is a ``release_no`` partition of the eleven tables in ``<namespace>_releases``. The
namespace itself contains eleven views filtered to the release in the single-row ``live_release``
view, so redefining that view switches all tables atomically. Spark resolves it once per query and
constant-folds it into a partition filter, so a query never mixes releases or reads files from
another release.
"""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.operators.frames import create_local_dataframe
from tallyhouse.schema import TABLES, WAREHOUSE_TABLES
from tallyhouse.session import run_concurrently
from tallyhouse.sources.files import Location
from tallyhouse.sources.namespace import Namespace, get_partition_columns

RELEASE_NO = "release_no"
LIVE_RELEASE = "live_release"
OUTCOMES = "outcomes"
GATE_REPORTS = "gate_reports"
GATE_REPORT_SCHEMA = (
    "check_name string, status string, expected double, actual double, message string,"
    " elapsed_ms bigint, waived boolean, verdict string"
)
# Each release is a full warehouse snapshot retained indefinitely, so favor a high compression ratio.
CODEC = "zstd"

_OUTCOME_SCHEMA = "outcome string, decided_at timestamp"
_COMMENT = "Kept by tallyhouse, a partition for each release"


class ProductionNamespace:
    """The namespace that readers query. Assumes a single writer and retains every release."""

    def __init__(self, spark: SparkSession, namespace: str):
        self.spark = spark
        self.shown = Namespace(spark, namespace)
        self.archive = Namespace(spark, f"{namespace}_releases")

    def exists(self) -> bool:
        return self.shown.holds(LIVE_RELEASE)

    def create(self, folder: str | None = None) -> None:
        """Create any missing catalog objects. The table views are empty until a release is live."""
        if not self.exists() and any(
            self.shown.holds(table.name) for table in WAREHOUSE_TABLES
        ):
            raise ValueError(
                f"{self.shown.name} has tables of its own, which cannot be switched."
            )
        self.shown.create()
        self.archive.create(folder)
        if not self.exists():
            self.switch([])
        root = self._root()
        live_view = f"{self.shown.name}.{LIVE_RELEASE}"
        for name, ddl in (
            (OUTCOMES, _OUTCOME_SCHEMA),
            (GATE_REPORTS, GATE_REPORT_SCHEMA),
        ):
            self.archive.define_table(name, ddl, (RELEASE_NO,), root / name, _COMMENT)
        for name in (
            table.name for table in WAREHOUSE_TABLES if not self.shown.holds(table.name)
        ):
            table, month_columns = TABLES[name], get_partition_columns(name)
            partition_by = (RELEASE_NO, *month_columns)
            self.archive.define_table(
                name, table.ddl, partition_by, root / name, _COMMENT, CODEC
            )
            self.shown.define_view(
                name,
                f"SELECT {', '.join([*table.columns, *month_columns])} FROM {self.archive.name}.{name}"
                f" WHERE {RELEASE_NO} = (SELECT {RELEASE_NO} FROM {live_view})",
            )

    def stage(self, get_table: Callable[[str], DataFrame]) -> int:
        """Write a new release without making it live, and return its number.

        The number is reserved first and never reused, so partial output from an interrupted run
        is never exposed. Fact tables partitioned by month must include their month columns.
        """
        reserved = (self._root() / OUTCOMES).children(f"{RELEASE_NO}=*")
        number = 1 + max((int(name.partition("=")[2]) for name in reserved), default=0)
        outcomes_table = f"{self.archive.name}.{OUTCOMES}"
        self.spark.sql(
            f"ALTER TABLE {outcomes_table} ADD PARTITION ({RELEASE_NO}={number})"
        )
        names = [table.name for table in WAREHOUSE_TABLES]
        run_concurrently(
            self.spark, lambda name: self.add(name, number, get_table(name)), names
        )
        return number

    def add(self, name: str, number: int, df: DataFrame) -> None:
        """Append rows to the given release's partition of an archive table."""
        df = df.withColumn(RELEASE_NO, lit(number)).select(
            self.archive.table(name).columns
        )
        df.write.insertInto(f"{self.archive.name}.{name}")

    def record(self, number: int, outcome: str) -> None:
        outcome_df = create_local_dataframe(
            self.spark, [(outcome, datetime.now(UTC))], _OUTCOME_SCHEMA
        )
        self.add(OUTCOMES, number, outcome_df)

    def table(self, name: str, number: int | None) -> DataFrame:
        """Read a table from the given release, whether or not that release is live."""
        return (
            self.archive.table(name).where(col(RELEASE_NO) == number).drop(RELEASE_NO)
        )

    def history(self) -> list[int]:
        """Return the live release number followed by its predecessors, most recent first."""
        return self.shown.table(LIVE_RELEASE).first().history

    def live(self) -> int | None:
        return next(iter(self.history()), None)

    def switch(self, history: list[int]) -> None:
        """Make the first release in ``history`` live with a single catalog update."""
        history_expr = f"CAST(array({', '.join(map(str, history))}) AS array<int>)"
        query = (
            f"SELECT get({history_expr}, 0) AS {RELEASE_NO}, {history_expr} AS history"
        )
        self.shown.define_view(LIVE_RELEASE, query)

    def _root(self) -> Location:
        return Location(self.spark, self.archive.folder())
