"""Shared CLI options and helpers that build objects from the parsed arguments."""

from argparse import Action, ArgumentParser, Namespace
from collections.abc import Callable
from datetime import datetime, timedelta
from functools import reduce
from operator import and_
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession

from wirefold.operators.filters import in_subnet, server_name_contains, tcp_ports
from wirefold.operators.packets import LabelRules
from wirefold.session import get_settings_by_prefix
from wirefold.sources.topics import (
    DEFAULT_TOPIC,
    FolderTopic,
    KafkaTopic,
    StartPosition,
    Topic,
)
from wirefold.storage.files import write_files
from wirefold.storage.jdbc import SETTINGS_PREFIX, JdbcWarehouse
from wirefold.storage.tables import Database
from wirefold.storage.warehouse import LakeWarehouse, Warehouse
from wirefold.streaming.runner import QueryRunner

KAFKA_SETTINGS_PREFIX = "spark.wirefold.topic."
KAFKA_BATCH_SIZE = 10_000


def add_command(
    subparsers: Action,
    name: str,
    handler: Callable[[SparkSession, Namespace], None],
    *option_groups: Callable,
) -> ArgumentParser:
    """Add a subcommand with the given option groups, using the docstring of ``handler`` as its help text."""
    parser = subparsers.add_parser(
        name, help=handler.__doc__, description=handler.__doc__
    )
    parser.set_defaults(run=handler)
    for add_options in option_groups:
        add_options(parser)
    return parser


def seconds(text: str) -> timedelta:
    """Parse a number of seconds into a timedelta."""
    return timedelta(seconds=float(text))


def _parse_start_position(text: str) -> StartPosition:
    return text if text in ("earliest", "latest") else datetime.fromisoformat(text)


def topic_options(parser: ArgumentParser) -> None:
    """Add the option for the packet topic's location."""
    parser.add_argument(
        "--topic",
        required=True,
        help="kafka://HOST:PORT[,HOST:PORT][/NAME], or a folder",
    )


def reading_options(parser: ArgumentParser) -> None:
    """Add options for the stream's start position and maximum batch size."""
    parser.add_argument(
        "--start",
        type=_parse_start_position,
        help="earliest, latest or a time (default: Kafka latest, a folder earliest)",
    )
    parser.add_argument(
        "--batch-size",
        type=int,
        help=f"most messages per batch (default: {KAFKA_BATCH_SIZE} on Kafka)",
    )


def _load_label_rules(path: str) -> LabelRules:
    return LabelRules.from_json(Path(path).read_text(encoding="utf-8"))


def decoding_options(parser: ArgumentParser) -> None:
    """Add options for decoding messages into labelled packets."""
    parser.add_argument(
        "--rules",
        type=_load_label_rules,
        help="JSON file with the site's own ports, prefixes or sizes",
    )
    parser.add_argument(
        "--sensor-zone",
        help="time zone of event times without an offset (default: UTC)",
    )


def runner_options(parser: ArgumentParser) -> None:
    """Add checkpoint, trigger and state options for streaming queries."""
    parser.add_argument(
        "--checkpoints",
        required=True,
        help="shared folder for the queries' checkpoints",
    )
    parser.add_argument(
        "--interval",
        type=seconds,
        help="seconds between batches (default: 10, console 5)",
    )
    parser.add_argument(
        "--once", action="store_true", help="work off what has arrived, then stop"
    )
    parser.add_argument(
        "--state-partitions",
        type=int,
        help="partitions of the state; fixed by the first run",
    )


def database_options(parser: ArgumentParser) -> None:
    """Add options for the database and its two main tables."""
    parser.add_argument(
        "--database", default="network_analytics", help="default: %(default)s"
    )
    parser.add_argument(
        "--location", help="folder for the database, if it has to be created"
    )
    parser.add_argument(
        "--raw-table", default="raw_packets", help="default: %(default)s"
    )
    parser.add_argument(
        "--stats-table", default="traffic_stats", help="default: %(default)s"
    )
    parser.set_defaults(table_format=None)


def target_options(parser: ArgumentParser, *more_targets: str) -> None:
    """Add options for the storage backend and format of the two main tables."""
    parser.add_argument(
        "--target",
        choices=("tables", "warehouse", "lake", *more_targets),
        default="tables",
    )
    parser.add_argument(
        "--table-format",
        help="the format of new tables, such as orc or delta (default: parquet)",
    )


def clock_options(parser: ArgumentParser) -> None:
    """Add the option that sets the reference time for lookback windows."""
    parser.add_argument(
        "--now",
        type=datetime.fromisoformat,
        help="ISO time to use instead of the clock",
    )


def filter_options(parser: ArgumentParser) -> None:
    """Add capture filter options. A frame must match every specified filter."""
    parser.add_argument(
        "--tcp-ports",
        type=int,
        nargs="*",
        help="keep TCP on these ports; none keeps everything",
    )
    parser.add_argument("--source-subnet", help="keep sources inside this CIDR block")
    parser.add_argument(
        "--server-name", help="keep TLS ClientHellos for names that contain this text"
    )


def output_options(parser: ArgumentParser) -> None:
    """Add options for writing or printing a result."""
    parser.add_argument(
        "--output", help="write all rows to this new Parquet folder instead of printing"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="rows to print (default: %(default)s)"
    )


def get_topic(spark: SparkSession, args: Namespace) -> Topic:
    """Return the configured topic. Extra Kafka connector options come from ``spark.wirefold.topic.*`` settings."""
    if not args.topic.startswith("kafka://"):
        return FolderTopic(spark, args.topic)
    servers, _, name = args.topic.removeprefix("kafka://").partition("/")
    return KafkaTopic(
        spark,
        servers,
        name or DEFAULT_TOPIC,
        get_settings_by_prefix(spark, KAFKA_SETTINGS_PREFIX),
    )


def read_message_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the topic as a streaming DataFrame."""
    topic = get_topic(spark, args)
    if isinstance(topic, KafkaTopic):
        return topic.stream(args.start or "latest", args.batch_size or KAFKA_BATCH_SIZE)
    return topic.stream(args.start or "earliest", args.batch_size)


def create_runner(
    args: Namespace, default_interval: timedelta = timedelta(seconds=10)
) -> QueryRunner:
    """Create the runner for a command's streaming queries."""
    return QueryRunner(
        args.checkpoints,
        None if args.once else args.interval or default_interval,
        args.state_partitions,
    )


def get_or_create_database(spark: SparkSession, args: Namespace) -> Database:
    """Return the database, creating it if it does not exist."""
    return Database(
        spark,
        args.database,
        args.location,
        args.raw_table,
        args.stats_table,
        args.table_format,
    )


def get_jdbc_warehouse(spark: SparkSession) -> JdbcWarehouse:
    """Return the JDBC warehouse, configured through Spark settings to keep credentials off the command line."""
    warehouse = JdbcWarehouse.from_settings(spark)
    if warehouse is None:
        raise SystemExit(
            f"Set {SETTINGS_PREFIX}url, and any user and password, in Spark's properties file"
        )
    return warehouse


def get_target_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    """Return the warehouse selected by ``--target``."""
    return (
        LakeWarehouse(get_or_create_database(spark, args))
        if args.target == "lake"
        else get_jdbc_warehouse(spark)
    )


def get_capture_filter(args: Namespace) -> Column | None:
    """Combine the specified capture filters into one predicate, or return None if there are none."""
    filter_specs = (
        (tcp_ports, args.tcp_ports),
        (in_subnet, args.source_subnet),
        (server_name_contains, args.server_name),
    )
    conditions = [build_filter(value) for build_filter, value in filter_specs if value]
    return reduce(and_, conditions) if conditions else None


def deliver(df: DataFrame, args: Namespace) -> None:
    """Write the DataFrame to ``--output`` if set, otherwise print it."""
    if args.output:
        write_files(df, args.output)
    else:
        df.show(args.rows, truncate=False)
