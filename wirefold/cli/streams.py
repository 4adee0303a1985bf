"""Commands that publish packets to the topic and stream them from the topic into tables."""

from argparse import Action, Namespace, RawDescriptionHelpFormatter
from datetime import timedelta

from pyspark.sql import SparkSession

from wirefold.cli import options
from wirefold.models.scoring import start_scoring
from wirefold.operators.filters import WEB_PORTS
from wirefold.operators.rollup import ALLOWED_LATENESS
from wirefold.schemas import FRAMES, RAW_PACKETS, THREAT_INDICATORS, TRAFFIC_STATS
from wirefold.sources.captures import CaptureFolder
from wirefold.storage.files import file_stream, glob_escape
from wirefold.streaming import alerts, dashboards, flows, ingest, sinks
from wirefold.streaming.producers import publish_captures, start_publishing_frames
from wirefold.streaming.runner import Sink
from wirefold.streaming.status import logged_progress

_MESSAGE_JOBS = {
    "validate": ingest.start_validation,
    "dedupe": ingest.start_deduplication,
}
_PACKET_JOBS = {
    "metrics": dashboards.start_minute_metrics,
    "estimated-metrics": dashboards.start_estimated_metrics,
    "inventory": dashboards.start_host_inventory,
    "floods": alerts.start_flood_alerts,
    "flows": flows.start_flow_export,
    "dns": flows.start_dns_pairing,
}
_JOBS = {
    **_MESSAGE_JOBS,
    **_PACKET_JOBS,
    "guarded-rollup": ingest.start_guarded_rollup,
    "threats": alerts.start_threat_alerts,
    "score": start_scoring,
}


def _publish_captures(spark: SparkSession, args: Namespace) -> None:
    """Publish packets from a directory of pcap and pcapng files."""
    captures = CaptureFolder(spark, args.folder)
    if publish_captures(
        captures, options.get_topic(spark, args), options.get_capture_filter(args)
    ).damaged_files:
        options.deliver(captures.damaged_files(), args)


def _publish_frames(spark: SparkSession, args: Namespace) -> None:
    """Publish frames as sensors write them to a directory. Defaults to web traffic only."""
    if args.capture_files:
        frames = CaptureFolder(spark, args.folder).stream_frames("file_counts")
    else:
        frames = file_stream(spark).schema(FRAMES).parquet(glob_escape(args.folder))
    topic = options.get_topic(spark, args)
    runner = options.create_runner(args)
    with logged_progress(spark):
        runner.wait(
            start_publishing_frames(
                frames, topic, runner, options.get_capture_filter(args), args.limit
            )
        )


def _create_ingest_sinks(spark: SparkSession, args: Namespace) -> list[Sink]:
    """Create the sinks for raw packets and per-minute flow aggregates."""
    if args.target == "console":
        return [sinks.console_sink(), sinks.console_sink()]
    database = options.get_or_create_database(spark, args)
    table_schemas = {args.raw_table: RAW_PACKETS, args.stats_table: TRAFFIC_STATS}
    if args.target in ("warehouse", "lake"):
        warehouse = options.get_target_warehouse(spark, args)
        return [
            ingest.warehouse_sink(warehouse, name, schema, database)
            for name, schema in table_schemas.items()
        ]
    return [
        sinks.table_sink(database.raw_packets()),
        sinks.table_sink(database.traffic_stats()),
    ]


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Decode, label and store every packet from the topic, and aggregate packets by minute and flow."""
    runner = options.create_runner(
        args, timedelta(seconds=5 if args.target == "console" else 10)
    )
    with logged_progress(spark):
        queries = ingest.start_ingest(
            options.read_message_stream(spark, args),
            runner,
            *_create_ingest_sinks(spark, args),
            lateness=args.lateness,
            clock_tolerance=args.clock_tolerance,
            rules=args.rules,
            sensor_zone=args.sensor_zone,
        )
        runner.wait(*queries.values())


def _watch(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming analysis job, which maintains its own table in the database."""
    database = options.get_or_create_database(spark, args)
    runner = options.create_runner(args)
    messages = options.read_message_stream(spark, args)
    packets = ingest.decode_and_label_packets(
        messages, rules=args.rules, sensor_zone=args.sensor_zone
    )
    if args.job in ("threats", "score") and not args.using:
        raise SystemExit(f"The {args.job} job needs --using")
    with logged_progress(spark):
        if args.job in _MESSAGE_JOBS:
            runner.wait(
                _MESSAGE_JOBS[args.job](messages, database, runner, args.sensor_zone)
            )
        elif args.job in _PACKET_JOBS:
            runner.wait(_PACKET_JOBS[args.job](packets, database, runner))
        elif args.job == "guarded-rollup":
            runner.wait(
                *ingest.start_guarded_rollup(packets, database, runner).values()
            )
        elif args.job == "threats":
            indicators = spark.read.schema(THREAT_INDICATORS).parquet(args.using)
            runner.wait(
                alerts.start_threat_alerts(packets, indicators, database, runner)
            )
        elif args.job == "score":
            runner.wait(start_scoring(packets, args.using, database, runner))


def _alert_anomalies(spark: SparkSession, args: Namespace) -> None:
    """Alert on each new per-minute flow aggregate that deviates from the baseline as of the preceding midnight."""
    database = options.get_or_create_database(spark, args)
    runner = options.create_runner(args)
    stats_table = database.traffic_stats()
    stats_stream = stats_table.stream(runner.at_first_start)
    with logged_progress(spark):
        runner.wait(
            alerts.start_anomaly_alerts(
                stats_stream, stats_table.read(), database, runner, args.now
            )
        )


def register(subparsers: Action) -> None:
    """Register the publishing and streaming commands."""
    producer_options = (options.topic_options, options.filter_options)
    consumer_options = (
        options.topic_options,
        options.reading_options,
        options.decoding_options,
        options.runner_options,
        options.database_options,
    )

    parser = options.add_command(
        subparsers,
        "publish-captures",
        _publish_captures,
        *producer_options,
        options.output_options,
    )
    parser.add_argument(
        "folder", help="the capture files; damaged ones are listed at the end"
    )

    parser = options.add_command(
        subparsers,
        "publish-frames",
        _publish_frames,
        *producer_options,
        options.runner_options,
    )
    parser.add_argument(
        "folder", help="the folder that receives Parquet files of frames"
    )
    parser.add_argument(
        "--capture-files",
        action="store_true",
        help="the folder receives pcap or pcapng files",
    )
    parser.add_argument(
        "--limit", type=int, help="publish no more than this many packets"
    )
    parser.set_defaults(tcp_ports=WEB_PORTS)

    parser = options.add_command(subparsers, "ingest", _ingest, *consumer_options)
    options.target_options(parser, "console")
    parser.add_argument(
        "--lateness",
        type=options.seconds,
        default=ALLOWED_LATENESS,
        help="seconds (default: 300)",
    )
    parser.add_argument(
        "--clock-tolerance",
        type=options.seconds,
        help="roll up no packet dated this many seconds after its arrival",
    )

    parser = options.add_command(subparsers, "watch", _watch, *consumer_options)
    parser.add_argument(
        "job", choices=_JOBS, metavar="JOB", help="one of the jobs listed below"
    )
    parser.formatter_class = RawDescriptionHelpFormatter
    parser.epilog = "\n".join(
        f"{name:19}{start_job.__doc__.splitlines()[0]}"
        for name, start_job in _JOBS.items()
    )
    parser.add_argument(
        "--using",
        help="the Parquet threat feed for 'threats', or the saved model for 'score'",
    )

    alert_options = (
        options.runner_options,
        options.database_options,
        options.clock_options,
    )
    options.add_command(subparsers, "alert-anomalies", _alert_anomalies, *alert_options)
