"""Ingestion from the packet topic into ``raw_packets`` and ``traffic_stats``, plus validation and deduplication."""

import logging
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType
from pyspark.sql.streaming import StreamingQuery

from wirefold.functions.times import MINUTE, floor_time, add_duration, utc_date
from wirefold.operators.columns import all_not_null
from wirefold.operators.packets import LabelRules, label_packets
from wirefold.operators.rollup import ALLOWED_LATENESS, flow_minutes
from wirefold.operators.wire import decode_packets, validate_messages
from wirefold.schemas import FLOW_FIELDS, MESSAGES, PACKETS, RAW_PACKETS, WIRE_FIELDS
from wirefold.session import cached
from wirefold.storage.tables import Database, Table, by_date
from wirefold.storage.warehouse import Warehouse, first_oversized_column, time_columns
from wirefold.streaming.runner import QueryRunner, Sink
from wirefold.streaming.sinks import (
    append_batch,
    append_to,
    foreach_batch_sink,
    quarantine_sink,
    read_nearby_rows,
)

logger = logging.getLogger(__name__)

CLOCK_TOLERANCE = timedelta(minutes=5)
RESEND_WINDOW = timedelta(minutes=5)


def decode_and_label_packets(
    messages: DataFrame,
    fields: Sequence[str] = WIRE_FIELDS,
    rules: LabelRules | None = None,
    sensor_zone: str | None = None,
) -> DataFrame:
    """Return one labelled packet per message, including malformed ones, with a ``processing_time`` column.

    ``fields`` lists the wire fields to decode and must include :data:`wirefold.schemas.FLOW_FIELDS`.
    """
    packets = decode_packets(messages, fields, sensor_zone).drop(
        "topic", "message_key", "message_value"
    )
    return label_packets(packets, rules).withColumn(
        "processing_time", F.current_timestamp()
    )


def start_ingest(
    messages: DataFrame,
    runner: QueryRunner,
    raw_packets: Sink | None = None,
    traffic_stats: Sink | None = None,
    *,
    lateness: timedelta = ALLOWED_LATENESS,
    clock_tolerance: timedelta | None = None,
    rules: LabelRules | None = None,
    sensor_zone: str | None = None,
) -> dict[str, StreamingQuery]:
    """Decode and label a message stream, start one query per given sink, and return the queries by name.

    The queries read the topic independently and have separate checkpoints, so one sink never blocks the
    other. Late packets are excluded from ``traffic_stats`` but still written to ``raw_packets``. If
    ``clock_tolerance`` is set, the same applies to packets timestamped more than that long after their arrival.
    """
    packets = decode_and_label_packets(
        messages, WIRE_FIELDS, rules, sensor_zone
    ).select(*RAW_PACKETS.fieldNames())
    rollup_packets = decode_and_label_packets(messages, FLOW_FIELDS, rules, sensor_zone)
    if clock_tolerance is not None:
        rollup_packets = rollup_packets.filter(~is_future_dated(clock_tolerance))
    minute_stats = flow_minutes(rollup_packets, lateness)
    outputs = {
        "raw_packets": (
            packets.withColumn("event_date", utc_date("packet_timestamp")),
            raw_packets,
        ),
        "traffic_stats": (
            minute_stats.withColumn("event_date", utc_date("window_start")),
            traffic_stats,
        ),
    }
    return runner.start_all(
        {name: (df, sink) for name, (df, sink) in outputs.items() if sink is not None}
    )


def count_late_packets(
    packets: Table, stats: Table, rollup_query: StreamingQuery
) -> int:
    """Log and return the number of stored packets the rollup dropped as late. Call once both queries have caught up.

    Spark measures dropped rows after partial aggregation, so its metric counts groups. This counts
    packets: the number stored for closed windows minus the number aggregated into those windows.
    """
    watermark = rollup_query.lastProgress and rollup_query.lastProgress.eventTime.get(
        "watermark"
    )
    if not watermark:
        return 0
    cutoff = floor_time(F.lit(datetime.fromisoformat(watermark)), MINUTE)
    raw_counts = (
        packets.read()
        .filter(F.col("packet_timestamp") < cutoff)
        .select(F.lit(1).alias("packets"))
    )
    negated_rollup_counts = (
        stats.read()
        .filter(F.col("window_start") < cutoff)
        .select(-F.col("packet_count"))
    )
    late_count = (
        raw_counts.union(negated_rollup_counts).agg(F.sum("packets")).first()[0] or 0
    )
    logger.info("%d messages came too late for the rollup", late_count)
    return late_count


def quarantine_table(
    database: Database, name: str, schema: StructType, time_column: str
) -> Table:
    """Get or create a table for rejected rows, with a ``reason`` column added to ``schema``."""
    quarantine_schema = StructType([*schema, StructField("reason", StringType())])
    return database.table(name, quarantine_schema, by_date(time_column))


def warehouse_sink(
    warehouse: Warehouse, name: str, schema: StructType, database: Database
) -> Sink:
    """Return a sink that loads the warehouse table ``name``, creating the table if it is missing.

    Rows that exceed a text length limit are quarantined in ``<name>_oversized`` rather than truncated.
    """
    quarantine = quarantine_table(
        database, f"{name}_oversized", schema, time_columns(schema)[0]
    )
    return quarantine_sink(
        first_oversized_column(schema), warehouse.table(name, schema), quarantine
    )


def start_validation(
    messages: DataFrame,
    database: Database,
    runner: QueryRunner,
    sensor_zone: str | None = None,
) -> StreamingQuery:
    """Decode valid messages into ``clean_packets``; quarantine the rest in ``bad_messages`` with payload and reason."""
    position_fields = [MESSAGES["kafka_partition"], MESSAGES["kafka_offset"]]
    clean_table = database.table(
        "clean_packets",
        StructType([*position_fields, *PACKETS]),
        by_date("packet_timestamp"),
    )
    quarantine = quarantine_table(database, "bad_messages", MESSAGES, "kafka_timestamp")
    reason = F.col("reason")
    payload_if_invalid = F.when(reason.isNotNull(), F.col("message_value"))
    validated_messages = validate_messages(messages, sensor_zone).withColumn(
        "message_value", payload_if_invalid
    )
    return runner.start(
        "validation",
        validated_messages,
        quarantine_sink(reason, clean_table, quarantine),
    )


def is_future_dated(tolerance: timedelta = CLOCK_TOLERANCE) -> Column:
    """Check whether a packet is dated more than ``tolerance`` after its Kafka timestamp, indicating clock skew."""
    return F.col("packet_timestamp") > add_duration("kafka_timestamp", tolerance)


def start_guarded_rollup(
    packets: DataFrame,
    database: Database,
    runner: QueryRunner,
    tolerance: timedelta = CLOCK_TOLERANCE,
) -> dict[str, StreamingQuery]:
    """Aggregate labelled packets into ``traffic_stats``, quarantining null or future timestamps in ``bad_clocks``.

    A single future-dated packet would advance the watermark and cause valid traffic to be dropped as late.
    """
    reason = F.when(F.col("packet_timestamp").isNull(), "no_time").when(
        is_future_dated(tolerance), "ahead"
    )
    quarantine = quarantine_table(database, "bad_clocks", PACKETS, "kafka_timestamp")
    rejected_packets = packets.withColumn("reason", reason).filter(
        all_not_null("reason")
    )
    minute_stats = flow_minutes(packets.filter(reason.isNull()))
    return runner.start_all(
        {
            "traffic_stats": (minute_stats, append_to(database.traffic_stats())),
            "bad_clocks": (rejected_packets, append_to(quarantine)),
        }
    )


def start_deduplication(
    messages: DataFrame,
    database: Database,
    runner: QueryRunner,
    sensor_zone: str | None = None,
    window: timedelta = RESEND_WINDOW,
) -> StreamingQuery:
    """Deduplicate records and append those with a parseable timestamp to ``unique_packets``.

    A duplicate has the same payload and arrives within ``window`` of the stored record. Each batch is first
    aggregated by payload, which collapses bursts of duplicates before the shuffle, and then anti-joined against
    the digests stored for that time range. Unlike watermark-based deduplication, this never drops a first
    occurrence just because its partition lags.
    """
    schema = StructType([*PACKETS, StructField("digest", BinaryType())])
    table = database.table("unique_packets", schema, by_date("kafka_timestamp"))
    digest = F.unhex(F.sha2("message_value", 256)).alias("digest")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        unique_messages = batch_df.groupBy("message_value").agg(
            F.min("kafka_timestamp").alias("kafka_timestamp")
        )
        timestamped_packets = decode_packets(
            unique_messages, sensor_zone=sensor_zone
        ).filter(all_not_null("packet_timestamp"))
        with cached(
            timestamped_packets.select(*PACKETS.fieldNames(), digest)
        ) as records:
            existing_records = read_nearby_rows(
                table, records, "kafka_timestamp", window
            )
            append_batch(
                table, records.join(existing_records, "digest", "anti"), batch_id
            )

    return runner.start(
        "unique_packets",
        messages.select("kafka_timestamp", "message_value"),
        foreach_batch_sink(process_batch),
    )
