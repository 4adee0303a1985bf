"""Read and write tables in any SQL warehouse that has a JDBC driver."""

import logging
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime
from itertools import pairwise
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from wirefold.functions.times import as_utc, from_timestamp_ntz, to_timestamp_ntz
from wirefold.operators.columns import conform
from wirefold.schemas import TRAFFIC_STATS
from wirefold.session import observe_metrics, get_settings_by_prefix
from wirefold.storage.jdbc_views import view_definitions
from wirefold.storage.warehouse import TEXT_WIDTHS, time_columns

logger = logging.getLogger(__name__)

SETTINGS_PREFIX = "spark.wirefold.warehouse."

_SQL_TYPES = {
    BooleanType(): "BOOLEAN",
    IntegerType(): "INTEGER",
    LongType(): "BIGINT",
    DoubleType(): "DOUBLE PRECISION",
    TimestampType(): "TIMESTAMP",
}
_STAGING_ATTEMPTS = 3


@dataclass(frozen=True)
class JdbcWarehouse:
    """A JDBC database. ``options`` are passed to Spark's JDBC data source and include the credentials."""

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "JdbcWarehouse | None":
        """Build a warehouse from the ``spark.wirefold.warehouse.*`` settings, or return None if ``url`` is not set."""
        options = get_settings_by_prefix(spark, SETTINGS_PREFIX)
        return cls(spark, options.pop("url"), options) if "url" in options else None

    def table(self, name: str, schema: StructType) -> "JdbcTable":
        """Return a table with the given schema, creating it if it does not exist."""
        return JdbcTable(self, name, schema)

    def publish_views(self, stats_table: str, now: datetime | None = None) -> None:
        """Create the per-minute flow stats table if needed, then create or replace the four views over it."""
        self.table(stats_table, TRAFFIC_STATS).replace_views(
            view_definitions(stats_table, now)
        )

    def view(self, name: str) -> DataFrame:
        """Read a published view. Its query runs in the warehouse."""
        df = self.spark.read.jdbc(self.url, name, properties=self.reader_options())
        timestamp_cols = {
            name: from_timestamp_ntz(name)
            for name, dtype in df.dtypes
            if dtype == "timestamp_ntz"
        }
        long_cols = {
            name: F.col(name).cast("long")
            for name, dtype in df.dtypes
            if dtype.startswith(("int", "decimal"))
        }
        return df.withColumns(timestamp_cols | long_cols)

    def reader_options(self) -> dict[str, str]:
        """Return the read options for Spark's JDBC data source."""
        return {"fetchsize": "10000", **self.options, "preferTimestampNTZ": "true"}


class JdbcTable:
    """A warehouse table that stores strings as bounded VARCHARs and timestamps as UTC without a time zone.

    Executors write each load to a staging table in parallel. A single transaction then copies it into the target
    table and records its ID in a load ledger, so loads are atomic and idempotent.
    """

    def __init__(self, warehouse: JdbcWarehouse, name: str, schema: StructType):
        self.warehouse = warehouse
        self.name = name
        self.schema = schema
        self._ledger = f"{name}_loads"
        self._times = time_columns(schema)
        self._jvm = warehouse.spark._jvm
        self._dialect = self._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            warehouse.url
        )
        columns_ddl = ", ".join(
            f"{column.name} {self._sql_type(column)}" for column in schema
        )
        with self._connection() as connection:
            for table, definition in (
                (name, columns_ddl),
                (self._ledger, "load_id VARCHAR(200) PRIMARY KEY"),
            ):
                if not self._exists(connection, table):
                    connection.createStatement().executeUpdate(
                        f"CREATE TABLE {table} ({definition})"
                    )

    def _sql_type(self, column: StructField) -> str:
        if column.dataType != StringType():
            return _SQL_TYPES[column.dataType]
        # Derby measures VARCHAR length in UTF-16 code units, and one code point can take two.
        units_per_char = 2 if self.warehouse.url.startswith("jdbc:derby:") else 1
        return f"VARCHAR({TEXT_WIDTHS[column.name] * units_per_char})"

    def _options(self, table: str) -> dict[str, str]:
        return {
            "batchsize": "10000",
            **self.warehouse.options,
            "url": self.warehouse.url,
            "dbtable": table,
        }

    def _jvm_options(self, table: str) -> Any:
        jdbc = self._jvm.org.apache.spark.sql.execution.datasources.jdbc
        return jdbc.JdbcOptionsInWrite(
            self._jvm.PythonUtils.toScalaMap(self._options(table))
        )

    def _exists(self, connection: Any, table: str) -> bool:
        jdbc = self._jvm.org.apache.spark.sql.execution.datasources.jdbc
        return jdbc.JdbcUtils.tableExists(connection, self._jvm_options(table))

    @contextmanager
    def _connection(self) -> Iterator[Any]:
        """Open a connection through Spark's connection factory so that the same JARs and options apply."""
        connection = self._dialect.createConnectionFactory(
            self._jvm_options(self.name)
        ).apply(-1)
        try:
            yield connection
        finally:
            connection.close()

    def replace_views(self, queries: Mapping[str, str]) -> None:
        """Create or replace views in the table's database."""
        with self._connection() as connection:
            for name, query in queries.items():
                if self._exists(connection, name):
                    connection.createStatement().executeUpdate(f"DROP VIEW {name}")
                connection.createStatement().executeUpdate(
                    f"CREATE VIEW {name} AS {query}"
                )

    def append_once(self, rows: DataFrame, load_id: str) -> bool:
        """Append ``rows`` exactly once per ``load_id``. Return whether this call read ``rows``."""
        ntz_df = rows.withColumns(
            {name: to_timestamp_ntz(name) for name in self._times}
        )
        with self._connection() as connection:
            if _count_rows(connection, f"{self._ledger} WHERE load_id = ?", load_id):
                return False
            for _ in range(_STAGING_ATTEMPTS):
                if self._load(
                    connection, ntz_df.select(*self.schema.fieldNames()), load_id
                ):
                    return True
                logger.warning(
                    "A repeated task doubled rows of load %s; staging it again", load_id
                )
        raise RuntimeError(
            f"Could not stage load {load_id} for {self.name} without doubled rows"
        )

    def forget_load(self, load_id: str) -> None:
        """Do nothing. Load IDs are retained in the ledger as the table's load history."""

    def _load(self, connection: Any, df: DataFrame, load_id: str) -> bool:
        """Stage and commit a load, or return False if the staged row count does not match.

        The count check detects duplicates from a task that was retried after it had committed.
        """
        staging_table = f"{self.name}_{uuid.uuid4().hex[:16]}"
        try:
            observed_df, observation = observe_metrics(df, rows=F.count("*"))
            observed_df.write.format("jdbc").options(
                **self._options(staging_table)
            ).save()
            if _count_rows(connection, staging_table) != observation.get["rows"]:
                return False
            self._commit(connection, staging_table, load_id)
            return True
        finally:
            if self._exists(connection, staging_table):
                connection.createStatement().executeUpdate(
                    f"DROP TABLE {staging_table}"
                )

    def _commit(self, connection: Any, staging_table: str, load_id: str) -> None:
        columns = ", ".join(self.schema.fieldNames())
        casts = ", ".join(
            f"CAST({self._dialect.quoteIdentifier(column.name)} AS {self._sql_type(column)})"
            for column in self.schema
        )
        connection.setAutoCommit(False)
        try:
            _prepare_statement(
                connection, f"INSERT INTO {self._ledger} VALUES (?)", load_id
            ).executeUpdate()
            _prepare_statement(
                connection,
                f"INSERT INTO {self.name} ({columns}) SELECT {casts} FROM {staging_table}",
            ).executeUpdate()
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.setAutoCommit(True)

    def read(
        self, since: datetime | None = None, num_connections: int | None = None
    ) -> DataFrame:
        """Read the table, optionally pushing down a filter for event times at or after ``since``.

        The read is partitioned by minute of the hour, so incorrect clocks cannot cause partition skew. It uses
        ``num_connections`` parallel connections (one per core by default, at most 60).
        """
        num_connections = min(
            num_connections or self.warehouse.spark.sparkContext.defaultParallelism, 60
        )
        event_time = self._times[0]
        minute = f"{{fn MINUTE({event_time})}}"
        bounds = [60 * i // num_connections for i in range(num_connections + 1)]
        predicates = [
            f"{minute} >= {lower} AND {minute} < {upper}"
            for lower, upper in pairwise(bounds)
        ]
        predicates[0] = f"{event_time} IS NULL OR {predicates[0]}"
        if since is not None:
            since_filter = (
                f"{event_time} >= {{ts '{as_utc(since):%Y-%m-%d %H:%M:%S.%f}'}}"
            )
            predicates = [
                f"{since_filter} AND ({predicate})" for predicate in predicates
            ]

        reader = self.warehouse.spark.read
        options = self.warehouse.reader_options()
        df = reader.jdbc(
            self.warehouse.url, self.name, predicates=predicates, properties=options
        )
        df = df.toDF(*(name.lower() for name in df.columns))
        return conform(
            df.withColumns({name: from_timestamp_ntz(name) for name in self._times}),
            self.schema,
        )


def _prepare_statement(connection: Any, sql: str, *params: str) -> Any:
    statement = connection.prepareStatement(sql)
    for position, param in enumerate(params, 1):
        statement.setString(position, param)
    return statement


def _count_rows(connection: Any, from_clause: str, *params: str) -> int:
    result_set = _prepare_statement(
        connection, f"SELECT COUNT(*) FROM {from_clause}", *params
    ).executeQuery()
    try:
        result_set.next()
        return result_set.getLong(1)
    finally:
        result_set.close()
