"""Read and write warehouse tables in a SQL database over JDBC."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schema import TABLES

URL_SETTING = "spark.tallyhouse.jdbc.url"
_PROPERTY_PREFIX = "spark.tallyhouse.jdbc."


@dataclass(frozen=True)
class Database:
    """Connection settings. ``properties`` holds the JDBC options, such as user and password.

    ``connections`` is the maximum number of concurrent connections from the cluster per table.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    batch_size: int = 10_000
    connections: int = 8

    def __post_init__(self) -> None:
        if not (self.url or "").startswith("jdbc:"):
            raise ValueError(
                f"A JDBC URL is required: pass a Database or set {URL_SETTING}."
            )

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Database":
        """Build connection settings from the session's ``spark.tallyhouse.jdbc.*`` config."""
        properties = {
            name.removeprefix(_PROPERTY_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(_PROPERTY_PREFIX)
        }
        return cls(properties.pop("url", ""), properties)

    @classmethod
    def embedded(cls, spark: SparkSession, name: str = "tallyhouse") -> "Database":
        """Use Spark's bundled Derby as an in-memory database, for local trial runs only."""
        if spark.sparkContext.master.split("[")[0] != "local":
            raise ValueError(
                f"Executors cannot reach an embedded database: set {URL_SETTING}."
            )
        # Prevent Derby from writing a log file to the working directory.
        system = spark._jvm.java.lang.System
        system.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        # Derby stores strings as CLOBs, which it cannot compare, so disable predicate pushdown.
        return cls(
            f"jdbc:derby:memory:{name};create=true", {"pushDownPredicate": "false"}
        )

    def replace(self, name: str, df: DataFrame) -> None:
        """Create or truncate a table, then insert rows in batches, one transaction per task."""
        writer = df.write.options(
            batchsize=self.batch_size, numPartitions=self.connections
        )
        writer.jdbc(
            self.url, name, "overwrite", {"truncate": "true", **self.properties}
        )

    def read(
        self, spark: SparkSession, name: str, split_points: Sequence[int] = ()
    ) -> DataFrame:
        """Read a table with one partition per ID range, as delimited by ``split_points``."""
        dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        column = dialect.quoteIdentifier(TABLES[name].id_column)
        bounds = sorted(set(split_points))
        predicates = [
            f"{column} >= {low} AND {column} < {high}" for low, high in pairwise(bounds)
        ]
        if bounds:
            predicates += [
                f"{column} < {bounds[0]} OR {column} IS NULL",
                f"{column} >= {bounds[-1]}",
            ]
        properties = {"fetchsize": str(self.batch_size), **self.properties}
        return spark.read.jdbc(
            self.url, name, predicates=predicates or None, properties=properties
        )
