"""Plans that ingest the packet topic into tables and warehouses, and monitor the ingest pipeline."""

import math
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirefold import jobs
from wirefold.functions.times import utc_date
from wirefold.operators import monitoring
from wirefold.operators.columns import alias_columns, sum_or_zero
from wirefold.operators.packets import label_packets
from wirefold.operators.wire import decode_records
from wirefold.plans import SNAPSHOT_TIME, sql
from wirefold.schemas import FLOW_MINUTE_KEYS, RAW_PACKETS, TRAFFIC_STATS, WIRE_RECORD
from wirefold.sources.datasets import read_table, stream_table
from wirefold.sources.topics import FolderTopic
from wirefold.storage.warehouse import Warehouse
from wirefold.streaming import ingest
from wirefold.streaming.runner import QueryRunner, Sink, stopping
from wirefold.streaming.sinks import append_to
from wirefold.streaming.status import recorded_progress, status_report
from wirefold.workspace import Workspace

# Default maximum fraction of the log per replayed micro-batch, which gives at least three batches.
_REPLAY_BATCH_SHARE = 0.45
_SMALL_SEGMENT, _LARGE_SEGMENT = 10_000, 1_000_000


def _run_ingest(ws: Workspace, data_dir: str, **sinks: Sink) -> None:
    messages = stream_table(ws, data_dir, "packet_messages")
    ws.runner.wait(*ingest.start_ingest(messages, ws.runner, **sinks).values())


def _replay_in_batches(
    ws: Workspace, data_dir: str, batch_size: int | None
) -> DataFrame:
    """Return a stream that replays the stored log in arrival order, in size-limited micro-batches."""
    messages = read_table(ws.spark, data_dir, "packet_messages")
    batch_size = batch_size or max(int(messages.count() * _REPLAY_BATCH_SHARE), 1)
    parallelism = min(
        ws.spark.sparkContext.defaultParallelism, batch_size // _SMALL_SEGMENT
    )
    segments_per_batch = max(parallelism, math.ceil(batch_size / _LARGE_SEGMENT))
    topic = FolderTopic(
        ws.spark, f"{ws.folder}/topic", segment_size=batch_size // segments_per_batch
    )
    topic.restore(messages)
    return topic.stream(batch_size=batch_size)


def replay_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every message from the earliest offset, keeping its partition and offset.

    This is a batch read for inspecting raw sensor output, so it does not advance checkpoints or committed offsets.
    Payload timestamps remain strings, and a malformed message produces a row with all payload fields null.
    """
    records = decode_records(read_table(spark, data_dir, "packet_messages"))
    return records.select(
        "kafka_partition", "kafka_offset", "kafka_timestamp", *WIRE_RECORD.fieldNames()
    )


REPLAY_TOPIC_SQL = f"""
    SELECT kafka_partition, kafka_offset, kafka_timestamp, "timestamp", capture_timestamp, {sql.PACKET_FIELDS}
    FROM {sql.RECORDS}"""


def ingest_raw_packets(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the topic into ``raw_packets``: one decoded and labelled row per message.

    Nothing is filtered, so the table is a full record of the topic. Rows are partitioned by event date; those with
    no parseable timestamp go to the null partition. ``wirefold ingest`` runs the same job against a live topic.
    """
    ws = Workspace(spark, work_dir)
    _run_ingest(ws, data_dir, raw_packets=append_to(ws.database.raw_packets()))
    return ws.database.read("raw_packets").drop("processing_time")


INGEST_RAW_PACKETS_SQL = f"""
    SELECT packet_timestamp, capture_timestamp, kafka_timestamp, {sql.PACKET_FIELDS},
        is_outbound, packet_size_category, src_ip_class, service
    FROM {sql.MESSAGE_PACKETS}"""


def ingest_traffic_stats(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the topic into ``traffic_stats``: one row per flow and closed one-minute window.

    A window closes once the latest event time is five minutes past its end. Open windows stay in checkpointed
    state for the next run, so each row is written once and is final.
    """
    ws = Workspace(spark, work_dir)
    _run_ingest(ws, data_dir, traffic_stats=append_to(ws.database.traffic_stats()))
    return ws.database.read("traffic_stats").drop("processed_at")


_CLOSED_MINUTES = sql.closed_flow_minutes(sql.MESSAGE_PACKETS)

INGEST_TRAFFIC_STATS_SQL = f"SELECT * FROM {_CLOSED_MINUTES}"


def ingest_both_tables(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load ``raw_packets`` and ``traffic_stats`` concurrently, and reconcile them by date and service.

    ``raw_rows`` exceeds ``stats_packets`` by the packets that have no event time or whose window is still open.
    """
    ws = Workspace(spark, work_dir)
    raw_table = ws.database.raw_packets()
    stats_table = ws.database.traffic_stats()
    _run_ingest(
        ws,
        data_dir,
        raw_packets=append_to(raw_table),
        traffic_stats=append_to(stats_table),
    )
    return monitoring.reconcile(
        raw_table.read(), stats_table.read(), lambda _: ["event_date", "service"]
    )


INGEST_BOTH_TABLES_SQL = f"""
    SELECT event_date, service, raw_rows, raw_bytes, coalesce(n, 0) AS stats_rows,
        coalesce(packets, 0)::BIGINT AS stats_packets, coalesce(bytes, 0)::BIGINT AS stats_bytes
    FROM (SELECT packet_timestamp::DATE AS event_date, service, count(*) AS raw_rows,
              coalesce(sum(length), 0)::BIGINT AS raw_bytes
          FROM {sql.MESSAGE_PACKETS} GROUP BY ALL)
    LEFT JOIN (SELECT window_start::DATE AS event_date, service, count(*) AS n, sum(packet_count) AS packets,
                   sum(total_bytes) AS bytes
               FROM {_CLOSED_MINUTES} GROUP BY ALL) USING (event_date, service)"""


def warehouse_load_packets(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Stream packets into the warehouse, and return totals for loaded and rejected rows.

    ``outcome`` is 'loaded' or the first column that exceeds its length limit. The target is ``warehouse``, falling
    back to the JDBC database in the session's ``spark.wirefold.warehouse.*`` settings, then to lake tables in the
    workspace. The checkpoint tracks load progress, so reuse the same ``work_dir`` for a persistent warehouse.
    """
    ws = Workspace(spark, work_dir)
    warehouse = warehouse or ws.warehouse
    _run_ingest(
        ws,
        data_dir,
        raw_packets=ingest.warehouse_sink(
            warehouse, "raw_packets", RAW_PACKETS, ws.database
        ),
    )
    loaded = (
        warehouse.table("raw_packets", RAW_PACKETS)
        .read()
        .withColumn("reason", F.lit("loaded"))
    )
    return (
        loaded.unionByName(ws.database.read("raw_packets_oversized"))
        .groupBy(
            *alias_columns(
                event_date=utc_date("packet_timestamp"),
                service="service",
                outcome="reason",
            )
        )
        .agg(*alias_columns(row_count=F.count("*"), total_bytes=sum_or_zero("length")))
    )


WAREHOUSE_LOAD_PACKETS_SQL = f"""
    SELECT packet_timestamp::DATE AS event_date, service,
        CASE WHEN len(src_ip) > 45 THEN 'src_ip' WHEN len(dst_ip) > 45 THEN 'dst_ip'
             WHEN len(protocol) > 10 THEN 'protocol' WHEN len(tcp_flags) > 50 THEN 'tcp_flags'
             WHEN len(transport) > 10 THEN 'transport' WHEN len(dns_query) > 500 THEN 'dns_query'
             WHEN len(http_host) > 500 THEN 'http_host' WHEN len(http_method) > 10 THEN 'http_method'
             ELSE 'loaded' END AS outcome,
        count(*) AS row_count, coalesce(sum(length), 0)::BIGINT AS total_bytes
    FROM {sql.MESSAGE_PACKETS} GROUP BY ALL"""


def warehouse_load_traffic_stats(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Stream closed flow-minutes into the warehouse, and return the loaded table.

    Rows whose addresses exceed the column length limit are quarantined. The target is resolved as in
    :func:`warehouse_load_packets`.
    """
    ws = Workspace(spark, work_dir)
    warehouse = warehouse or ws.warehouse
    sink = ingest.warehouse_sink(warehouse, "traffic_stats", TRAFFIC_STATS, ws.database)
    _run_ingest(ws, data_dir, traffic_stats=sink)
    return warehouse.table("traffic_stats", TRAFFIC_STATS).read().drop("processed_at")


WAREHOUSE_LOAD_TRAFFIC_STATS_SQL = f"""
    SELECT * FROM {_CLOSED_MINUTES} WHERE (len(src_ip) > 45 OR len(dst_ip) > 45) IS NOT TRUE"""


def topic_to_anomalies(
    spark: SparkSession,
    data_dir: str,
    now: datetime = SNAPSHOT_TIME,
    work_dir: str | None = None,
) -> DataFrame:
    """Run end-to-end monitoring: stream the topic into ``traffic_stats`` and return the anomalies view.

    Only closed windows are evaluated, so an incomplete window is never reported as a drop in traffic.
    """
    ws = Workspace(spark, work_dir)
    return jobs.monitor(
        stream_table(ws, data_dir, "packet_messages"),
        ws.database,
        ws.runner.checkpoints,
        now,
    )


TOPIC_TO_ANOMALIES_SQL = sql.anomalies(_CLOSED_MINUTES, "24 HOUR")


def quarantine_bad_messages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Split the topic into valid packets and quarantined messages, and return the latter with their reasons.

    Regular ingest stores a malformed message as a row of nulls, which hides sensor failures. ``reason`` is the first
    of 'empty', 'not_object', 'wrong_type', 'bad_time', 'no_length' and 'bad_address' that applies.
    """
    ws = Workspace(spark, work_dir)
    messages = stream_table(ws, data_dir, "packet_messages")
    ws.runner.wait(ingest.start_validation(messages, ws.database, ws.runner))
    value_bytes = F.coalesce(F.octet_length("message_value"), F.lit(0)).alias(
        "value_bytes"
    )
    return ws.database.read("bad_messages").select(
        "kafka_partition", "kafka_offset", "reason", value_bytes
    )


QUARANTINE_BAD_MESSAGES_SQL = f"""
    SELECT kafka_partition, kafka_offset,
        CASE WHEN size = 0 THEN 'empty' WHEN doc IS NULL THEN 'not_object'
             WHEN (doc ->> '$.length') IS NOT NULL AND length IS NULL
               OR (doc ->> '$.ttl') IS NOT NULL AND ttl IS NULL
               OR (doc ->> '$.src_port') IS NOT NULL AND src_port IS NULL
               OR (doc ->> '$.dst_port') IS NOT NULL AND dst_port IS NULL THEN 'wrong_type'
             WHEN packet_timestamp IS NULL THEN 'bad_time' WHEN length IS NULL THEN 'no_length'
             WHEN src_ip IS NOT NULL AND {sql.address_number("src_ip")} IS NULL
               OR dst_ip IS NOT NULL AND {sql.address_number("dst_ip")} IS NULL THEN 'bad_address' END AS reason,
        size AS value_bytes
    FROM (SELECT *, coalesce(len(hex(message_value)) // 2, 0)::INTEGER AS size FROM {sql.MESSAGE_PACKETS})
    WHERE reason IS NOT NULL"""


def stream_dedupe_messages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the topic into ``unique_packets``, deduplicating resent messages.

    Only byte-identical messages are duplicates, so re-extracting a capture produces new records.
    Messages without a parseable event time are dropped.
    """
    ws = Workspace(spark, work_dir)
    messages = stream_table(ws, data_dir, "packet_messages")
    ws.runner.wait(ingest.start_deduplication(messages, ws.database, ws.runner))
    return ws.database.read("unique_packets").drop("kafka_timestamp", "digest")


STREAM_DEDUPE_MESSAGES_SQL = f"""
    SELECT DISTINCT ON (message_value) packet_timestamp, capture_timestamp, {sql.PACKET_FIELDS}
    FROM {sql.MESSAGE_PACKETS} WHERE packet_timestamp IS NOT NULL"""


def stream_rollup_late_data(
    spark: SparkSession,
    data_dir: str,
    batch_size: int | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Run the rollup in size-limited micro-batches, as in production, so the watermark can drop late packets.

    Closed windows are never updated. Late packets are still written to ``raw_packets``, where they are available
    for backfill, and their count is logged.
    """
    ws = Workspace(spark, work_dir)
    raw_table = ws.database.raw_packets()
    stats_table = ws.database.traffic_stats()
    messages = _replay_in_batches(ws, data_dir, batch_size)
    queries = ingest.start_ingest(
        messages, ws.runner, append_to(raw_table), append_to(stats_table)
    )
    ws.runner.wait(*queries.values())
    ingest.count_late_packets(raw_table, stats_table, queries["traffic_stats"])
    return stats_table.read().select(*FLOW_MINUTE_KEYS, "packet_count", "total_bytes")


def stream_status_report(
    spark: SparkSession,
    data_dir: str,
    batch_size: int | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Report row counts, rates, watermark, state and late rows per micro-batch for both ingest queries.

    The stored log is replayed in size-limited micro-batches to show whether the cluster can sustain the load. The
    report is collected from the running queries once they have processed all available data.
    """
    ws = Workspace(spark, work_dir)
    sinks = append_to(ws.database.raw_packets()), append_to(ws.database.traffic_stats())
    zero_interval_runner = QueryRunner(ws.runner.checkpoints, interval=timedelta(0))
    with recorded_progress(spark) as history:
        queries = ingest.start_ingest(
            _replay_in_batches(ws, data_dir, batch_size), zero_interval_runner, *sinks
        )
        with stopping(*queries.values()):
            for query in queries.values():
                query.processAllAvailable()
            return status_report(spark, history, queries)


def stream_rollup_clock_guard(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the streaming rollup with a clock skew check, so future-dated packets cannot close windows early.

    Packets whose event time is missing or more than five minutes after their arrival go to ``bad_clocks`` instead.
    """
    ws = Workspace(spark, work_dir)
    packets = label_packets(stream_table(ws, data_dir, "packets"))
    ws.runner.wait(
        *ingest.start_guarded_rollup(packets, ws.database, ws.runner).values()
    )
    return ws.database.read("traffic_stats").select(
        *FLOW_MINUTE_KEYS, "packet_count", "total_bytes"
    )


_ACCEPTED = f"(FROM {sql.LABELLED_PACKETS} WHERE packet_timestamp <= kafka_timestamp + INTERVAL 5 MINUTE)"

STREAM_ROLLUP_CLOCK_GUARD_SQL = f"""
    SELECT window_start, src_ip, dst_ip, service, packet_count, total_bytes
    FROM {sql.closed_flow_minutes(_ACCEPTED)}"""


def late_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the messages that a rollup with a ten-second trigger and a five-minute watermark delay would drop.

    Each row includes the ``watermark`` set by earlier batches and the end of the message's window, which together
    show how late it was.
    """
    return monitoring.find_late_messages(read_table(spark, data_dir, "packet_messages"))


LATE_MESSAGE_AUDIT_SQL = f"""
    SELECT kafka_partition, kafka_offset, packet_timestamp,
        date_trunc('minute', packet_timestamp) + INTERVAL 1 MINUTE AS window_end,
        max(packet_timestamp) OVER (
            ORDER BY epoch_us(kafka_timestamp) // 10000000 RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) - INTERVAL 5 MINUTE AS watermark
    FROM {sql.MESSAGE_PACKETS} QUALIFY window_end <= watermark"""


def ingest_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly latency from event time to topic arrival, for use in choosing a watermark delay.

    Percentiles are exact, in microseconds. A negative delay means that a sensor's clock is ahead.
    """
    return monitoring.delivery_delay(read_table(spark, data_dir, "packets"))


INGEST_DELAY_SQL = """
    SELECT date_trunc('hour', kafka_timestamp) AS arrival_hour, count(*) AS packet_count,
        count(*) - count(delay) AS untimed_count, count(*) FILTER (delay < 0) AS ahead_count,
        count(*) FILTER (delay > 300000000) AS late_count,
        list(delay ORDER BY delay NULLS LAST)[(count(delay) + 1) // 2] AS median_us,
        list(delay ORDER BY delay NULLS LAST)[(99 * count(delay) + 99) // 100] AS p99_us, max(delay) AS max_us
    FROM (SELECT *, epoch_us(kafka_timestamp) - epoch_us(packet_timestamp) AS delay FROM packets) GROUP BY ALL"""


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lag per consumer group and topic partition.

    A group's position is its most recent commit, even if that rewound the offset. If it has no commit for a
    partition, ``lag`` is null and the whole partition is pending.
    """
    messages = read_table(spark, data_dir, "packet_messages")
    return monitoring.consumer_lag(
        messages, read_table(spark, data_dir, "consumer_commits")
    )


CONSUMER_LAG_SQL = """
    WITH latest AS (
        SELECT DISTINCT ON (consumer_group, kafka_partition) * FROM consumer_commits
        ORDER BY committed_at DESC, committed_offset DESC),
    readers AS (
        SELECT *, unnest((SELECT list(DISTINCT consumer_group) FROM consumer_commits)) AS consumer_group
        FROM packet_messages)
    SELECT consumer_group, kafka_partition, max(kafka_offset) + 1 AS log_end_offset, committed_offset,
        max(kafka_offset) + 1 - committed_offset AS lag,
        count(*) FILTER ((kafka_offset < committed_offset) IS NOT TRUE) AS pending_messages,
        min(kafka_timestamp) FILTER ((kafka_offset < committed_offset) IS NOT TRUE) AS oldest_pending
    FROM readers LEFT JOIN latest USING (consumer_group, kafka_partition)
    GROUP BY consumer_group, kafka_partition, committed_offset"""


def topic_partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report messages and bytes per hour and topic partition, for sizing the topic and the ingest job's batches.

    ``peak_per_batch`` is the maximum message count in one ten-second batch. ``imbalance`` measures partition skew:
    a partition's message count divided by the mean across the partitions that received messages in that hour.
    """
    return monitoring.partition_load(read_table(spark, data_dir, "packet_messages"))


TOPIC_PARTITION_LOAD_SQL = """
    SELECT arrival_hour, kafka_partition, count(*) AS message_count,
        coalesce(sum(octet_length(message_value)), 0)::BIGINT AS total_bytes, max(in_batch) AS peak_per_batch,
        count(*) / avg(count(*)) OVER (PARTITION BY arrival_hour) AS imbalance
    FROM (SELECT *, date_trunc('hour', kafka_timestamp) AS arrival_hour,
              count(*) OVER (PARTITION BY kafka_partition, epoch_us(kafka_timestamp) // 10000000) AS in_batch
          FROM packet_messages)
    GROUP BY arrival_hour, kafka_partition"""
