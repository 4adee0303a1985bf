"""End-to-end jobs that chain pipeline stages from source to result."""

from datetime import datetime

from pyspark.sql import DataFrame

from wirefold.operators.reports import top_flows
from wirefold.operators.rollup import flow_minutes
from wirefold.sources.captures import CaptureFolder
from wirefold.sources.topics import Topic
from wirefold.storage.tables import Database
from wirefold.storage.views import publish_views
from wirefold.streaming.ingest import decode_and_label_packets, start_ingest
from wirefold.streaming.producers import publish_captures
from wirefold.streaming.runner import QueryRunner
from wirefold.streaming.sinks import table_sink


def investigate(
    captures: CaptureFolder,
    topic: Topic,
    database: Database,
    now: datetime | None = None,
) -> DataFrame:
    """Load capture files into a new database through a dedicated topic, and return the top flows.

    The input is bounded, so it is aggregated in batch, with no watermark to delay windows or drop late packets.
    """
    raw_table = database.raw_packets()
    stats_table = database.traffic_stats()
    if raw_table.partitions() or stats_table.partitions() or not topic.read().isEmpty():
        raise ValueError(
            "An investigation needs an empty topic and database, or packets would count twice"
        )
    publish_captures(captures, topic)
    raw_table.append(decode_and_label_packets(topic.read()))
    stats_table.replace(flow_minutes(raw_table.read()))
    return top_flows(stats_table.read(), now)


def monitor(
    messages: DataFrame,
    database: Database,
    checkpoint_dir: str,
    now: datetime | None = None,
) -> DataFrame:
    """Update ``traffic_stats`` from a message stream and return the ``traffic_anomalies`` view."""
    stats_table = database.traffic_stats()
    runner = QueryRunner(checkpoint_dir)
    runner.wait(
        *start_ingest(messages, runner, traffic_stats=table_sink(stats_table)).values()
    )
    publish_views(database, now)
    return database.read("traffic_anomalies")
