"""CLI commands for reporting and analysis."""

from argparse import Action, Namespace
from functools import partial

from pyspark.sql import SparkSession

from wirefold import jobs
from wirefold.cli import options
from wirefold.functions.times import HOUR, WEEK, as_utc
from wirefold.operators import anomalies, reports
from wirefold.operators.monitoring import consumer_lag
from wirefold.operators.wire import decode_records
from wirefold.schemas import RAW_PACKETS, TRAFFIC_STATS
from wirefold.sources.captures import CaptureFolder
from wirefold.sources.topics import KafkaTopic
from wirefold.streaming.status import checkpoint_commits

_STATS_REPORTS = {
    "top-flows": reports.top_flows,
    "top-talkers": reports.top_talkers,
    "services": reports.service_distribution,
    "service-totals": reports.service_totals,
    "realtime": reports.realtime_metrics,
    "anomalies": anomalies.traffic_anomalies,
    "recent-anomalies": partial(anomalies.traffic_anomalies, period=HOUR),
}
_PACKET_REPORTS = {"protocols": reports.protocol_distribution}


def _run_report(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined report against the database tables or the warehouse tables."""
    is_packet_report = args.name in _PACKET_REPORTS
    if args.warehouse:
        table_name, schema, lookback = (
            (args.raw_table, RAW_PACKETS, HOUR)
            if is_packet_report
            else (args.stats_table, TRAFFIC_STATS, WEEK)
        )
        df = (
            options.get_jdbc_warehouse(spark)
            .table(table_name, schema)
            .read(since=as_utc(args.now) - lookback)
        )
    else:
        database = options.get_or_create_database(spark, args)
        df = spark.table(
            database.qualified(args.raw_table if is_packet_report else args.stats_table)
        )
    options.deliver((_STATS_REPORTS | _PACKET_REPORTS)[args.name](df, args.now), args)


def _replay(spark: SparkSession, args: Namespace) -> None:
    """Decode the entire topic from the earliest offset without changing consumer offsets."""
    options.deliver(
        decode_records(options.get_topic(spark, args).read()).drop("message_value"),
        args,
    )


def _show_lag(spark: SparkSession, args: Namespace) -> None:
    """Show Kafka consumer lag for the streaming queries in a checkpoint directory."""
    topic = options.get_topic(spark, args)
    if not isinstance(topic, KafkaTopic):
        raise SystemExit(
            "Lag needs a Kafka topic, since the checkpoints of a folder topic hold no offsets"
        )
    options.deliver(
        consumer_lag(topic.read(), checkpoint_commits(spark, args.checkpoints)), args
    )


def _investigate(spark: SparkSession, args: Namespace) -> None:
    """Load capture files into an empty topic and database, and show the top flows of the last hour."""
    topic = options.get_topic(spark, args)
    database = options.get_or_create_database(spark, args)
    options.deliver(
        jobs.investigate(CaptureFolder(spark, args.folder), topic, database, args.now),
        args,
    )


def _monitor(spark: SparkSession, args: Namespace) -> None:
    """Aggregate the messages available on the topic and show the anomalous flow-minutes."""
    messages = options.read_message_stream(spark, args)
    database = options.get_or_create_database(spark, args)
    options.deliver(jobs.monitor(messages, database, args.checkpoints, args.now), args)


def register(subparsers: Action) -> None:
    """Register the analysis subcommands."""
    common_options = (
        options.database_options,
        options.clock_options,
        options.output_options,
    )

    parser = options.add_command(subparsers, "report", _run_report, *common_options)
    parser.add_argument("name", choices=[*_STATS_REPORTS, *_PACKET_REPORTS])
    parser.add_argument(
        "--warehouse", action="store_true", help="read the warehouse's tables"
    )

    options.add_command(
        subparsers, "replay", _replay, options.topic_options, options.output_options
    )

    parser = options.add_command(
        subparsers, "lag", _show_lag, options.topic_options, options.output_options
    )
    parser.add_argument(
        "--checkpoints",
        required=True,
        help="the folder that the queries were started with",
    )

    parser = options.add_command(
        subparsers, "investigate", _investigate, options.topic_options, *common_options
    )
    parser.add_argument("folder", help="the capture files")

    parser = options.add_command(
        subparsers,
        "monitor",
        _monitor,
        options.topic_options,
        options.reading_options,
        *common_options
    )
    parser.add_argument(
        "--checkpoints", required=True, help="shared folder for the rollup's checkpoint"
    )
