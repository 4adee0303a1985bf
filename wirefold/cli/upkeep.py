"""Commands for database setup and maintenance."""

from argparse import Action, ArgumentParser, Namespace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirefold.cli import options
from wirefold.schemas import FLOW_MINUTE_KEYS, RAW_PACKETS
from wirefold.storage import upkeep
from wirefold.storage.changes import apply_changes, append_change_feed
from wirefold.storage.current import UPDATES_SUFFIX, compact_updates
from wirefold.storage.tables import CatalogTable, Table
from wirefold.storage.views import publish_views

# State tables of streaming jobs, mapped to their event-time columns. They share the main tables' retention period.
_WORKING_TABLES = {
    "flow_sums": "window_start",
    "dns_events": "seen_at",
    f"dns_lookups{UPDATES_SUFFIX}": "asked_at",
}


def _tables(spark: SparkSession, args: Namespace) -> tuple[Table, Table]:
    """Return both main tables for rewriting. Exit if their format requires its own maintenance commands."""
    database = options.get_or_create_database(spark, args)
    tables = database.raw_packets(), database.traffic_stats()
    for table in tables:
        if not isinstance(table, Table):
            raise SystemExit(
                f"{table.name} must be maintained with the commands of {table.table_format}"
            )
    return tables


def _add_date_options(parser: ArgumentParser) -> None:
    parser.add_argument("first_date", type=date.fromisoformat)
    parser.add_argument("last_date", type=date.fromisoformat)


def _read_date_range(table: CatalogTable, args: Namespace) -> DataFrame:
    return table.read().filter(
        F.col("event_date").between(args.first_date, args.last_date)
    )


def _install(spark: SparkSession, args: Namespace) -> None:
    """Create the database and both tables if they are missing, and create or replace the views."""
    if args.target == "tables":
        publish_views(options.get_or_create_database(spark, args), args.now)
    else:
        warehouse = options.get_target_warehouse(spark, args)
        warehouse.table(args.raw_table, RAW_PACKETS)
        warehouse.publish_views(args.stats_table, args.now)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact small files in every table's recent date partitions, and merge dashboard and alert updates."""
    database = options.get_or_create_database(spark, args)
    for name, table in database.written_tables().items():
        if name.endswith(UPDATES_SUFFIX) and "updated_at" in table.schema.names:
            compact_updates(database, name.removesuffix(UPDATES_SUFFIX), table)
        else:
            upkeep.compact(table, args.now, timedelta(days=args.days))


def _expire(spark: SparkSession, args: Namespace) -> None:
    """Delete rows past the retention period from both main tables and the state tables of streaming jobs."""
    written_tables = options.get_or_create_database(spark, args).written_tables()
    state_tables = (
        (written_tables[name], time_col)
        for name, time_col in _WORKING_TABLES.items()
        if name in written_tables
    )
    for table, time_col in (
        *zip(_tables(spark, args), ("packet_timestamp", "window_start")),
        *state_tables,
    ):
        upkeep.expire(table, time_col, args.now, timedelta(hours=args.hours))


def _list_obsolete_dirs(spark: SparkSession, args: Namespace) -> None:
    """List directories that the tables no longer reference and that can be deleted."""
    for table in options.get_or_create_database(spark, args).written_tables().values():
        for directory in table.retired_folders():
            print(directory)


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Recompute flow aggregates for closed minute windows in a date range from stored packets, including late ones."""
    raw_table, stats_table = _tables(spark, args)
    packets = _read_date_range(raw_table, args)
    upkeep.backfill(
        stats_table,
        (
            packets
            if args.open_minutes
            else upkeep.filter_closed_minutes(packets, stats_table)
        ),
    )


def _downsample(spark: SparkSession, args: Namespace) -> None:
    """Downsample per-minute flow aggregates in a date range into the hourly and daily tables."""
    database = options.get_or_create_database(spark, args)
    upkeep.downsample(_read_date_range(database.traffic_stats(), args), database)


def _consume_changes(spark: SparkSession, args: Namespace) -> None:
    """Append both tables' inserts, updates and deletes since a consumer's last run to its change feeds."""
    database = options.get_or_create_database(spark, args)
    sources = {
        args.raw_table: (database.raw_packets(), ()),
        args.stats_table: (database.traffic_stats(), FLOW_MINUTE_KEYS),
    }
    for name, (table, keys) in sources.items():
        change_feed = append_change_feed(
            table,
            database,
            f"{name}_{args.consumer}",
            args.checkpoints,
            keys,
            args.run_no,
        )
        if args.copy:
            apply_changes(
                change_feed, database, f"{name}_{args.consumer}_copy", args.checkpoints
            )


def register(subparsers: Action) -> None:
    """Register the setup and maintenance commands."""
    common_options = (options.database_options, options.clock_options)
    options.add_command(
        subparsers, "install", _install, *common_options, options.target_options
    )

    parser = options.add_command(subparsers, "compact", _compact, *common_options)
    parser.add_argument(
        "--days", type=int, default=7, help="how far back to go (default: %(default)s)"
    )

    parser = options.add_command(subparsers, "expire", _expire, *common_options)
    parser.add_argument(
        "--hours", type=int, default=168, help="how much to keep (default: %(default)s)"
    )

    options.add_command(
        subparsers, "retired", _list_obsolete_dirs, options.database_options
    )
    parser = options.add_command(
        subparsers, "backfill", _backfill, options.database_options, _add_date_options
    )
    parser.add_argument(
        "--open-minutes",
        action="store_true",
        help="rebuild them too, since no ingest will resume",
    )

    options.add_command(
        subparsers,
        "downsample",
        _downsample,
        options.database_options,
        _add_date_options,
    )

    parser = options.add_command(
        subparsers, "changes", _consume_changes, options.database_options
    )
    parser.add_argument("consumer", help="the ending of the downstream tables' names")
    parser.add_argument(
        "--checkpoints",
        required=True,
        help="shared folder that keeps the consumer's position",
    )
    parser.add_argument(
        "--run-no", type=int, help="a number to tag this run's rows with"
    )
    parser.add_argument(
        "--copy",
        action="store_true",
        help="also keep a copy of each table from the changes",
    )
