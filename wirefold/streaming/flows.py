"""Streaming jobs that combine packets into unidirectional flow records and DNS lookups."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wirefold.functions.labels import DNS_PORT
from wirefold.functions.names import normalize_dns_name
from wirefold.functions.times import add_duration
from wirefold.operators.columns import all_not_null, alias_columns
from wirefold.operators.connections import IDLE_TIMEOUT, build_request_reply_events
from wirefold.operators.filters import matches_port
from wirefold.operators.joins import join_summary
from wirefold.operators.ordering import join_first_replies
from wirefold.operators.rollup import ALLOWED_LATENESS
from wirefold.schemas import ENDPOINT_KEYS
from wirefold.session import cached
from wirefold.storage.current import LatestRecordTable
from wirefold.storage.tables import Database, by_date
from wirefold.streaming.runner import QueryRunner
from wirefold.streaming.sinks import (
    append_batch,
    append_to,
    foreach_batch_sink,
    read_nearby_rows,
)

DNS_TIMEOUT = timedelta(seconds=5)
_LOOKUP_COLUMNS = ("asked_at", "client_ip", "client_port", "resolver_ip", "name")
_EXCHANGE_KEYS = (*ENDPOINT_KEYS, "name")
# A new stream's watermark starts at the epoch. Shift event times forward so pre-epoch rows are not dropped as late.
_EPOCH_OFFSET = timedelta(days=2000 * 365)


def start_flow_export(
    packets: DataFrame,
    database: Database,
    runner: QueryRunner,
    idle_gap: timedelta = IDLE_TIMEOUT,
    lateness: timedelta = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Append each unidirectional flow to ``flow_records`` once it has been idle for ``idle_gap`` plus ``lateness``."""
    aggregations = alias_columns(
        started_at=F.min("packet_timestamp"),
        ended_at=F.max("packet_timestamp"),
        packet_count=F.count("*"),
        total_bytes=F.sum("length"),
    )
    flow_records = (
        packets.filter(all_not_null("packet_timestamp", "transport", *ENDPOINT_KEYS))
        .withColumn("event_clock", add_duration("packet_timestamp", _EPOCH_OFFSET))
        .withWatermark("event_clock", f"{lateness.total_seconds()} seconds")
        .groupBy(
            "transport",
            *ENDPOINT_KEYS,
            F.session_window("event_clock", f"{idle_gap.total_seconds()} seconds"),
        )
        .agg(*aggregations)
        .drop("session_window")
    )
    table = database.table("flow_records", flow_records.schema, by_date("started_at"))
    return runner.start("flow_records", flow_records, append_to(table))


def _match_dns_lookups(events: DataFrame, timeout: timedelta) -> DataFrame:
    lookups = join_first_replies(
        events.withColumn("at", F.unix_micros("seen_at")), _EXCHANGE_KEYS, timeout
    )
    return lookups.select(
        *alias_columns(
            asked_at=F.timestamp_micros("at"),
            client_ip="src_ip",
            client_port="src_port",
            resolver_ip="dst_ip",
            name="name",
            response_us="wait",
        )
    )


def start_dns_pairing(
    packets: DataFrame,
    database: Database,
    runner: QueryRunner,
    timeout: timedelta = DNS_TIMEOUT,
) -> StreamingQuery:
    """Match each DNS query to its first response and expose the results in the ``dns_lookups`` view.

    A query is emitted immediately, even if unanswered, and again when a later batch has related events. The view
    keeps each lookup's shortest response time. A stream-stream join would delay the newest queries and match
    every query from a noisy client to every response, so past packets are stored in ``dns_events`` instead.
    """
    is_dns = (
        (F.col("transport") == "UDP")
        & matches_port(DNS_PORT)
        & all_not_null("dns_query")
    )
    dns_packets = packets.filter(is_dns).withColumn(
        "name", normalize_dns_name(F.col("dns_query"))
    )
    is_query = F.col("dst_port") == DNS_PORT
    response = F.when(F.col("src_port") == DNS_PORT, 0)
    events_stream = build_request_reply_events(
        dns_packets, is_query, response, "name"
    ).select(F.timestamp_micros("at").alias("seen_at"), *_EXCHANGE_KEYS, "reply")
    events_table = database.table(
        "dns_events", events_stream.schema, by_date("seen_at")
    )
    schema = _match_dns_lookups(events_table.read(), timeout).schema
    lookups_table = LatestRecordTable(
        database,
        "dns_lookups",
        schema,
        by_date("asked_at"),
        _LOOKUP_COLUMNS,
        best="response_us NULLS LAST",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as new_events:
            # A retried batch may read back its own events. Matching handles them like any other duplicates.
            nearby_events = read_nearby_rows(
                events_table, new_events, "seen_at", timeout
            ).drop("event_date")
            related_events = join_summary(
                nearby_events,
                new_events.select(*_EXCHANGE_KEYS).distinct(),
                _EXCHANGE_KEYS,
                "semi",
            )
            append_batch(
                lookups_table,
                _match_dns_lookups(new_events.unionByName(related_events), timeout),
                batch_id,
            )
            append_batch(events_table, new_events, batch_id)

    return runner.start("dns_lookups", events_stream, foreach_batch_sink(process_batch))
