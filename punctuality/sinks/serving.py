"""JDBC serving table for the daily statistics."""

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctuality.schemas import MAX_STATE_LENGTH, MEASURES, SERVING_SCHEMA, STATS_KEY
from punctuality.settings import WriteMode
from punctuality.sinks.database import Database
from punctuality.sinks.tables import conform_to_schema

DEFAULT_TABLE = "delays"

_COLUMNS = ", ".join(f'"{column}"' for column in SERVING_SCHEMA)
_TRUE_PREDICATE = "1 = 1"


class ServingTable:
    """A daily statistics table with non-nullable columns and a primary key on day and state."""

    def __init__(
        self, spark: SparkSession, database: Database, name: str = DEFAULT_TABLE
    ) -> None:
        if not re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII):
            raise ValueError(
                f"a table name may hold letters, digits and '_', got {name!r}"
            )
        self.spark = spark
        self.database = database
        self.name = name

    def create(self) -> None:
        """Create the table if it does not exist."""
        if not self.database.has_table(self.spark, self.name):
            measures_ddl = ", ".join(
                f'"{measure}" INTEGER NOT NULL' for measure in MEASURES
            )
            table_ddl = f"{self._key_definitions()}, {measures_ddl}, PRIMARY KEY ({', '.join(self._key())})"
            self.database.execute(self.spark, f"CREATE TABLE {self.name} ({table_ddl})")

    def write(
        self,
        df: DataFrame,
        mode: WriteMode = WriteMode.UPSERT,
        delete_keys: DataFrame | None = None,
    ) -> None:
        """Write ``df``, which must satisfy the table's constraints, and delete the rows matching ``delete_keys``.

        Spark's JDBC writer has no upsert, so executors load a staging table that is then applied in one transaction.
        Writes are atomic, the primary key is preserved, and upserts are idempotent.
        """
        staging_df = conform_to_schema(df, SERVING_SCHEMA)
        if delete_keys is not None:
            staging_df = staging_df.unionByName(
                delete_keys.select(*STATS_KEY), allowMissingColumns=True
            )
        staging_table = f"staging_{uuid.uuid4().hex}"
        measures_ddl = ", ".join(f'"{measure}" INTEGER' for measure in MEASURES)
        self.database.execute(
            self.spark,
            f"CREATE TABLE {staging_table} ({self._key_definitions()}, {measures_ddl})",
        )
        try:
            self.database.append(
                staging_df.withColumn("day", F.col("day").cast("timestamp_ntz")),
                staging_table,
            )
            self.database.execute(
                self.spark, *self._apply_statements(staging_table, mode)
            )
        finally:
            self.database.execute(self.spark, f"DROP TABLE {staging_table}")

    def read(self) -> DataFrame:
        """Read the full table in parallel, partitioned by date range."""
        bounds_query = f'(SELECT MIN("day") AS "first", MAX("day") AS "last" FROM {self.name}) bounds'
        min_day, max_day = self.database.read(self.spark, bounds_query).first()
        if min_day is None:
            return self._select(self.name)
        stride = (max_day - min_day) / self.database.connections
        boundaries = [
            f"'{(min_day + stride * i).date()} 00:00:00'"
            for i in range(1, self.database.connections)
        ]
        lower_bounds = [
            _TRUE_PREDICATE,
            *(f'"day" >= {boundary}' for boundary in boundaries),
        ]
        upper_bounds = [
            *(f'"day" < {boundary}' for boundary in boundaries),
            _TRUE_PREDICATE,
        ]
        return self._select(
            self.name,
            [
                f"{low} AND {high}"
                for low, high in zip(lower_bounds, upper_bounds, strict=True)
            ],
        )

    def read_latest_days(self, min_rows: int) -> DataFrame:
        """Read all rows for the most recent days that together contain at least ``min_rows`` rows.

        The database finds these days using the primary key index. Sorting by state is left to Spark, as collations differ.
        """
        latest_days_query = f'SELECT "day" FROM {self.name} ORDER BY "day" DESC FETCH FIRST {min_rows:d} ROWS ONLY'
        cutoff_query = f'SELECT MIN("day") FROM ({latest_days_query}) newest'
        return self._select(
            f'(SELECT {_COLUMNS} FROM {self.name} WHERE "day" >= ({cutoff_query})) latest'
        )

    def _select(self, relation: str, predicates: list[str] | None = None) -> DataFrame:
        return conform_to_schema(
            self.database.read(self.spark, relation, predicates), SERVING_SCHEMA
        )

    def _key(self) -> dict[str, str]:
        """Return the primary key columns mapped to their SQL definitions."""
        key_columns = {
            '"day"': "TIMESTAMP NOT NULL",
            '"state"': f"VARCHAR({MAX_STATE_LENGTH}) NOT NULL",
        }
        if self.database.ignores_trailing_blanks:
            # Derby needs the length to distinguish states with trailing spaces, and measures it in UTF-16 code units.
            key_columns['"state"'] = f"VARCHAR({2 * MAX_STATE_LENGTH}) NOT NULL"
            key_columns['"state_length"'] = (
                'INTEGER NOT NULL GENERATED ALWAYS AS (LENGTH("state"))'
            )
        return key_columns

    def _key_definitions(self) -> str:
        return ", ".join(
            f"{column} {definition}" for column, definition in self._key().items()
        )

    def _apply_statements(self, staging_table: str, mode: WriteMode) -> list[str]:
        """Build the SQL that applies staged rows. Null measures mark deletes; GROUP BY drops duplicates from task retries."""
        join_condition = " AND ".join(
            f"staged.{column} = {self.name}.{column}" for column in self._key()
        )
        is_tombstone = f'staged."{MEASURES[0]}" IS NULL'

        def exists_in_staging(condition: str) -> str:
            day_filter = f'"day" >= (SELECT MIN("day") FROM {staging_table})'
            return f"{day_filter} AND EXISTS (SELECT 1 FROM {staging_table} staged WHERE {join_condition} AND {condition})"

        delete_predicates = {
            WriteMode.UPSERT: exists_in_staging(_TRUE_PREDICATE),
            WriteMode.APPEND: exists_in_staging(is_tombstone),
            WriteMode.OVERWRITE: _TRUE_PREDICATE,
        }
        dedup_columns = ", ".join(
            [*self._key(), *(f'"{measure}"' for measure in MEASURES)]
        )
        source_query = f"SELECT {_COLUMNS} FROM {staging_table} staged WHERE NOT ({is_tombstone}) GROUP BY {dedup_columns}"
        return [
            f'CREATE INDEX {staging_table}_key ON {staging_table} ("day", "state")',
            f"DELETE FROM {self.name} WHERE {delete_predicates[mode]}",
            f"INSERT INTO {self.name} ({_COLUMNS}) {source_query}",
        ]
