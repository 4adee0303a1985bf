"""Streaming alerts for per-minute flow anomalies, threat indicator matches and SYN floods."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wirefold.functions.flags import parse_tcp_flags, is_syn_ack, is_initial_syn
from wirefold.functions.times import (
    HOUR,
    MINUTE,
    WEEK,
    floor_time,
    add_duration,
    start_of_day,
    utc_date,
)
from wirefold.operators.anomalies import find_outliers, pair_baselines
from wirefold.operators.columns import all_not_null, alias_columns, sum_or_zero
from wirefold.operators.filters import filter_lookback
from wirefold.operators.rollup import ALLOWED_LATENESS
from wirefold.operators.threats import match_threat_destinations
from wirefold.schemas import PAIR_KEYS
from wirefold.session import cached
from wirefold.storage.current import LatestRecordTable
from wirefold.storage.tables import Database, Table, by_date
from wirefold.streaming.lateness import with_expiry
from wirefold.streaming.runner import QueryRunner
from wirefold.streaming.sinks import append_batch, append_to, foreach_batch_sink


def store_baselines(
    stats: DataFrame, baselines_table: Table, day: date, lookback: timedelta = WEEK
) -> None:
    """Compute IP pair baselines over the ``lookback`` period before ``day`` and overwrite that day's partition."""
    midnight = datetime.combine(day, time(), UTC)
    prior_stats = filter_lookback(stats, "window_start", lookback, midnight).filter(
        F.col("window_start") < midnight
    )
    baselines_table.replace(
        pair_baselines(prior_stats).withColumn("event_date", F.lit(day))
    )


def start_anomaly_alerts(
    stats_stream: DataFrame,
    history: DataFrame,
    database: Database,
    runner: QueryRunner,
    now: datetime | None = None,
) -> StreamingQuery:
    """Score per-minute flow stats against their date's baseline and append outliers to ``anomaly_alerts``.

    Alerts begin at the midnight before the job's first run, or before ``now`` if given. Each date's baseline is
    computed from the stats in ``history`` when its first row arrives and persisted in ``pair_baselines``, so scores
    do not depend on processing time. Rows dated after today because of clock skew use today's baseline.
    """
    since = datetime.fromisoformat(
        runner.at_first_start("anomaly_alerts_since", start_of_day(now).isoformat)
    )
    baselines_table = database.table(
        "pair_baselines", pair_baselines(history).schema, by_date()
    )

    def with_event_date(stats: DataFrame) -> DataFrame:
        return stats.withColumn(
            "event_date",
            F.least(utc_date("window_start"), F.lit(start_of_day(now).date())),
        )

    def detect_anomalies(stats: DataFrame, days: list[date]) -> DataFrame:
        return find_outliers(stats, baselines_table.read(days), also_by=["event_date"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(with_event_date(batch_df)) as stats:
            days = [day for (day,) in stats.select("event_date").distinct().collect()]
            for day in set(days) - set(baselines_table.partitions()):
                store_baselines(history, baselines_table, day)
            append_batch(alerts_table, detect_anomalies(stats, days), batch_id)

    recent_stats = stats_stream.filter(F.col("window_start") >= since)
    alerts_table = database.table(
        "anomaly_alerts",
        detect_anomalies(with_event_date(recent_stats), []).schema,
        by_date("window_start"),
    )
    return runner.start(
        "anomaly_alerts", recent_stats, foreach_batch_sink(process_batch)
    )


def start_threat_alerts(
    packets: DataFrame, indicators: DataFrame, database: Database, runner: QueryRunner
) -> StreamingQuery:
    """Maintain one row in ``threat_alerts`` per hour, source and destination that matches a threat indicator.

    There is no watermark: a match matters however late it arrives, and the state holds only one row per alert.
    """
    aggregations = alias_columns(
        packet_count=F.count("*"),
        total_bytes=sum_or_zero("length"),
        first_seen=F.min("packet_timestamp"),
        max_confidence=F.max("confidence"),
    )
    matches = match_threat_destinations(packets, indicators)
    alerts = matches.groupBy(
        floor_time("packet_timestamp", HOUR).alias("hour_start"), *PAIR_KEYS
    ).agg(*aggregations)
    table = LatestRecordTable(
        database,
        "threat_alerts",
        alerts.schema,
        by_date("hour_start"),
        ["hour_start", *PAIR_KEYS],
    )
    return runner.start("threat_alerts", alerts, append_to(table), "update")


def start_flood_alerts(
    packets: DataFrame,
    database: Database,
    runner: QueryRunner,
    min_openings: int = 50,
    openings_per_answer: int = 2,
    lateness: timedelta = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Maintain alerts in ``syn_floods`` for hosts that receive a burst of SYNs but send few SYN-ACKs.

    Uses one-minute windows that slide every 30 seconds. An alert is retracted if enough SYN-ACKs arrive later.
    """
    flag_bits, slide = F.col("bits"), MINUTE / 2
    latest_start = floor_time("packet_timestamp", slide)
    handshakes = (
        packets.filter(
            (F.col("transport") == "TCP") & all_not_null("packet_timestamp", *PAIR_KEYS)
        )
        .withColumn("bits", parse_tcp_flags(F.col("tcp_flags")))
        .filter(is_initial_syn(flag_bits) | is_syn_ack(flag_bits))
        .withColumn(
            "target_ip",
            F.when(is_initial_syn(flag_bits), F.col("dst_ip")).otherwise(
                F.col("src_ip")
            ),
        )
        .withColumn(
            "window_start",
            F.explode(F.array(latest_start, add_duration(latest_start, -slide))),
        )
    )
    counts = {
        "syn_count": F.count_if(is_initial_syn(flag_bits)),
        "synack_count": F.count_if(is_syn_ack(flag_bits)),
    }
    bursts = (
        with_expiry(handshakes, "window_start", MINUTE + lateness)
        .groupBy("window_start", "target_ip", "expiry")
        .agg(*alias_columns(**counts))
        .filter(F.col("syn_count") >= min_openings)
        .select(
            "window_start",
            add_duration("window_start", MINUTE).alias("window_end"),
            "target_ip",
            *counts,
        )
    )
    keys = ["window_start", "target_ip"]
    is_flood = f"syn_count > synack_count * {openings_per_answer}"
    table = LatestRecordTable(
        database,
        "syn_floods",
        bursts.schema,
        by_date("window_start"),
        keys,
        keep=is_flood,
    )
    return runner.start("syn_floods", bursts, append_to(table), "update")
