"""JDBC database access. Executors read and write rows; the Spark driver only issues SQL statements."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from punctuality.session import is_local_mode

_DERBY_URL_PREFIX = "jdbc:derby:"

# JDBC driver classes by URL prefix. Other URLs rely on Java's driver discovery.
_JDBC_DRIVERS = {"jdbc:postgresql:": "org.postgresql.Driver"}


@dataclass(frozen=True)
class Database:
    """A JDBC URL and credentials. At most ``connections`` tasks access the database concurrently."""

    url: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    connections: int = 4

    def __post_init__(self) -> None:
        if not self.url.startswith("jdbc:"):
            raise ValueError(
                "the database address must be a JDBC URL, such as jdbc:postgresql://host:5432/name"
            )

    @property
    def ignores_trailing_blanks(self) -> bool:
        """Whether string comparisons ignore trailing spaces, so that ``'a'`` equals ``'a '``."""
        return self.url.startswith(_DERBY_URL_PREFIX)

    def options(self) -> dict[str, str]:
        """Return the connection options for Spark's JDBC data source."""
        driver_class = next(
            (
                name
                for prefix, name in _JDBC_DRIVERS.items()
                if self.url.startswith(prefix)
            ),
            None,
        )
        options = {
            "url": self.url,
            "user": self.user,
            "password": self.password,
            "driver": driver_class,
        }
        return {name: value for name, value in options.items() if value is not None}

    def read(
        self, spark: SparkSession, relation: str, predicates: list[str] | None = None
    ) -> DataFrame:
        """Read a table or aliased subquery, with one partition per predicate.

        Timestamps without a time zone are read as ``timestamp_ntz``, regardless of the hosts' time zones.
        """
        properties = {
            **self.options(),
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
        }
        return spark.read.jdbc(
            self.url, relation, predicates=predicates, properties=properties
        )

    def append(self, df: DataFrame, table: str) -> None:
        """Append rows to an existing table. Task retries may insert duplicates."""
        writer = df.write.format("jdbc").options(**self.options())
        writer.options(
            dbtable=table, numPartitions=self.connections, batchsize=10_000
        ).mode("append").save()

    def execute(self, spark: SparkSession, *statements: str) -> None:
        """Execute SQL statements in a single transaction."""
        with self._transaction(spark) as connection:
            jdbc_statement = connection.createStatement()
            for sql in statements:
                jdbc_statement.execute(sql)

    def has_table(self, spark: SparkSession, table: str) -> bool:
        """Return whether a table with this unquoted name exists in the connection's current schema."""
        with self._transaction(spark) as connection:
            metadata = connection.getMetaData()
            name = (
                table.upper()
                if metadata.storesUpperCaseIdentifiers()
                else table.lower()
            )
            candidates = metadata.getTables(None, connection.getSchema(), name, None)
            while candidates.next():
                if candidates.getString("TABLE_NAME") == name:
                    return True
            return False

    @contextmanager
    def _transaction(self, spark: SparkSession) -> Iterator[Any]:
        jvm = spark.sparkContext._jvm
        if driver_class := self.options().get("driver"):
            # DriverManager cannot find a driver in a JAR passed to spark-submit until Spark registers its class.
            jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
                driver_class
            )
        connection = jvm.java.sql.DriverManager.getConnection(
            self.url, self.user, self.password
        )
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


def get_embedded_database(spark: SparkSession) -> Database:
    """Return the in-memory Derby database bundled with Spark. It is visible to one JVM only, so it needs local mode."""
    if not is_local_mode(spark):
        raise ValueError(
            "the executors of a cluster cannot reach an embedded database; name a shared one"
        )
    # Prevent Derby from writing a log file to the working directory.
    spark.sparkContext.setSystemProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return Database(f"{_DERBY_URL_PREFIX}memory:punctuality;create=true")
