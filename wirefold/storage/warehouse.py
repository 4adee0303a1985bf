"""Warehouse loading: text length limits, timezone-naive UTC timestamps and idempotent appends.

Use :class:`LakeWarehouse` for warehouses that query Parquet in place, and :mod:`wirefold.storage.jdbc` for the rest.
"""

from datetime import datetime
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

from wirefold.functions.times import from_timestamp_ntz, to_timestamp_ntz, utc_date
from wirefold.schemas import TRAFFIC_STATS
from wirefold.storage.tables import Database, by_date
from wirefold.storage.views import STATS_VIEWS, create_views

# Maximum lengths of the warehouse's text columns, in Unicode code points.
TEXT_WIDTHS = {
    "src_ip": 45,
    "dst_ip": 45,
    "protocol": 10,
    "tcp_flags": 50,
    "transport": 10,
    "dns_query": 500,
    "http_host": 500,
    "http_method": 10,
    "packet_size_category": 20,
    "src_ip_class": 10,
    "service": 50,
}


def first_oversized_column(schema: StructType) -> Column:
    """Return the name of the first column in a row that exceeds its length limit, or null if none does."""
    text_columns = [name for name in schema.fieldNames() if name in TEXT_WIDTHS]
    return F.coalesce(
        *(F.when(F.length(name) > TEXT_WIDTHS[name], name) for name in text_columns)
    )


def time_columns(schema: StructType) -> list[str]:
    """Return the names of the timestamp columns. The first is the table's event time."""
    return [field.name for field in schema if field.dataType == TimestampType()]


class WarehouseTable(Protocol):
    """A warehouse table whose reads and writes use the schema it was opened with."""

    def append_once(self, df: DataFrame, load_id: str) -> bool:
        """Append ``df`` unless ``load_id`` is already committed. Return whether ``df`` was evaluated."""

    def forget_load(self, load_id: str) -> None:
        """Signal that ``load_id`` will not be retried."""

    def read(self) -> DataFrame:
        """Read the table."""


class Warehouse(Protocol):
    """Interface for creating and accessing warehouse tables and views."""

    def table(self, name: str, schema: StructType) -> WarehouseTable:
        """Get or create a table with the given schema."""

    def publish_views(self, stats_table: str, now: datetime | None = None) -> None:
        """Create the per-minute flow stats table if it is missing, and create or replace its four views."""

    def view(self, name: str) -> DataFrame:
        """Read a published view."""


class LakeWarehouse:
    """Date-partitioned Parquet tables in a catalog database, which a warehouse mounts as external tables."""

    def __init__(self, database: Database):
        self.database = database

    def table(self, name: str, schema: StructType) -> WarehouseTable:
        """Get or create a table with the given schema."""
        return _LakeTable(self.database, name, schema)

    def publish_views(self, stats_table: str, now: datetime | None = None) -> None:
        """Create the per-minute flow stats table if it is missing, and create or replace its four views."""
        self.table(stats_table, TRAFFIC_STATS)
        create_views(self.database, STATS_VIEWS, stats_table, now)

    def view(self, name: str) -> DataFrame:
        """Read a published view."""
        return self.database.read(name)


def _to_warehouse_column(column: StructField) -> StructField:
    if column.dataType == StringType():
        return StructField(column.name, VarcharType(TEXT_WIDTHS[column.name]))
    if column.dataType == TimestampType():
        return StructField(column.name, TimestampNTZType())
    return column


class _LakeTable:
    def __init__(self, database: Database, name: str, schema: StructType):
        self._times = time_columns(schema)
        self._table = database.table(
            name, StructType(list(map(_to_warehouse_column, schema))), by_date()
        )

    def append_once(self, df: DataFrame, load_id: str) -> bool:
        storage_columns = {name: to_timestamp_ntz(name) for name in self._times} | {
            "event_date": utc_date(self._times[0])
        }
        return self._table.append_once(df.withColumns(storage_columns), load_id)

    def forget_load(self, load_id: str) -> None:
        self._table.forget_load(load_id)

    def read(self) -> DataFrame:
        return (
            self._table.read()
            .drop("event_date")
            .withColumns({name: from_timestamp_ntz(name) for name in self._times})
        )
