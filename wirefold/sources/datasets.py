"""Input tables for named queries, read from a data folder or a live database.

A data folder contains one Parquet file or folder per table, named ``<table>.parquet``. Pass
``catalog:<database>`` instead to read from a database, where ``packets`` and ``flow_minutes`` map to
``raw_packets`` and ``traffic_stats``.
"""

from pyspark.sql import DataFrame, SparkSession

from wirefold import schemas
from wirefold.operators.columns import conform
from wirefold.storage.files import file_stream, glob_escape
from wirefold.storage.tables import Database
from wirefold.workspace import Workspace

TABLES = {
    "capture_files": schemas.CAPTURE_FILES,
    "consumer_commits": schemas.CONSUMER_COMMITS,
    "flow_minutes": schemas.TRAFFIC_STATS,
    "frames": schemas.FRAMES,
    "geo_ranges": schemas.GEO_RANGES,
    "packet_messages": schemas.MESSAGES,
    "packets": schemas.PACKETS,
    "payload_frames": schemas.FRAMES,
    "reviewed_packets": schemas.REVIEWED_PACKETS,
    "threat_indicators": schemas.THREAT_INDICATORS,
}
_CATALOG_PREFIX = "catalog:"
_INGESTED = {"packets": Database.raw_packets, "flow_minutes": Database.traffic_stats}


def _resolve_database(spark: SparkSession, data_dir: str) -> Database | None:
    """Return the database that ``data_dir`` refers to, or None if it is a folder path."""
    if not str(data_dir).startswith(_CATALOG_PREFIX):
        return None
    name = data_dir.removeprefix(_CATALOG_PREFIX)
    if not spark.catalog.databaseExists(name):
        raise ValueError(f"There is no database named {name}")
    return Database(spark, name)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its fixed schema. Ingested tables keep ``event_date`` for partition pruning in lookbacks."""
    schema = TABLES[name]
    database = _resolve_database(spark, data_dir)
    if database is None:
        return spark.read.schema(schema).parquet(
            f"{glob_escape(data_dir)}/{name}.parquet"
        )
    if name in _INGESTED:
        return (
            _INGESTED[name](database).read().select(*schema.fieldNames(), "event_date")
        )
    return conform(database.read(name), schema)


def stream_table(workspace: Workspace, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream for a workspace's queries. The first micro-batch contains all existing data."""
    spark = workspace.spark
    schema = TABLES[name]
    database = _resolve_database(workspace.spark, data_dir)
    if database is None:
        # The file stream source accepts a single file only when its path is a glob pattern.
        return (
            file_stream(spark)
            .schema(schema)
            .parquet(f"{glob_escape(data_dir)}/{{{name}.parquet}}")
        )
    if name in _INGESTED:
        return (
            _INGESTED[name](database)
            .stream(workspace.runner.at_first_start)
            .select(*schema.fieldNames())
        )
    return conform(file_stream(spark).table(database.qualified(name)), schema)
