"""Tests for streaming jobs across multiple micro-batches, restarts and batch retries."""

import os
import random
from datetime import timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.comparing import (
    assert_matches_sql,
    assert_rows,
    get_data_dir,
    collect_rows,
    run_sql,
)
from tests.rows import (
    MicroBatchSource,
    utc_time,
    make_flow_minute,
    delete_last_commit,
    message,
    packet,
    table,
    write_table,
)
from wirefold.functions.times import DAY, MINUTE, SECOND, format_time
from wirefold.operators.packets import label_packets
from wirefold.plans import live, sql
from wirefold.plans import ingest as ingest_plans
from wirefold.schemas import FRAMES, MESSAGES, PACKETS, TRAFFIC_STATS
from wirefold.session import scoped_conf
from wirefold.sources.datasets import TABLES, read_table
from wirefold.sources.topics import FolderTopic
from wirefold.storage.current import compact_updates
from wirefold.storage.tables import by_date
from wirefold.storage.upkeep import backfill
from wirefold.storage.views import publish_views
from wirefold.streaming import alerts, dashboards, flows, ingest, producers, sinks
from wirefold.streaming.runner import QueryRunner
from wirefold.streaming.status import recorded_progress, status_report

NOON = utc_time("12:00")


def test_ingest_restores_open_windows_and_writes_late_packets_to_raw_packets_only(
    spark, tmp_path, database, runner
):
    source = MicroBatchSource(spark, tmp_path, MESSAGES)
    raw = database.raw_packets()
    stats = database.traffic_stats()

    def run_ingest():
        queries = ingest.start_ingest(
            source.stream, runner, *map(sinks.append_to, (raw, stats))
        )
        runner.wait(*queries.values())
        return queries["traffic_stats"]

    source.deliver(
        *(
            message(utc_time(event_time))
            for event_time in ("12:00:10", "12:00:50", "12:01:00", "12:06:00")
        )
    )
    run_ingest()
    assert collect_rows(stats.read(), "window_start", "packet_count") == [(NOON, 2)]

    source.deliver(
        *(
            message(utc_time(event_time))
            for event_time in ("12:00:20", "12:00:30", "12:01:59", "12:07:00")
        )
    )
    assert ingest.count_late_packets(raw, stats, run_ingest()) == 2
    for query_name in ("raw_packets", "traffic_stats"):
        delete_last_commit(runner.checkpoints, query_name)
    for _ in range(2):
        run_ingest()
        assert_rows(
            stats.read().select("window_start", "packet_count"),
            [(NOON, 2), (utc_time("12:01"), 2)],
        )
        assert raw.read().count() == 8


def test_packet_is_late_only_after_earlier_batch_emits_its_window(
    spark, tmp_path, database, runner
):
    source = MicroBatchSource(spark, tmp_path, MESSAGES)
    stats = database.traffic_stats()
    batches = [
        ("12:00:10", "12:00:50"),
        ("12:10:30",),
        ("12:00:20",),
        ("12:00:30", "12:05:10"),
        ("12:20:00",),
    ]
    for event_times in batches:
        source.deliver(*(message(utc_time(event_time)) for event_time in event_times))
    runner.wait(
        *ingest.start_ingest(
            source.stream, runner, traffic_stats=sinks.append_to(stats)
        ).values()
    )
    assert_rows(
        stats.read().select("window_start", "packet_count"),
        [(NOON, 3), (utc_time("12:05"), 1), (utc_time("12:10"), 1)],
    )


def test_ten_seconds_of_web_traffic_produce_no_stats_until_backfill(
    spark, tmp_path, database, runner
):
    source = MicroBatchSource(spark, tmp_path, MESSAGES)
    raw = database.raw_packets()
    stats = database.traffic_stats()
    endpoints = [
        {
            "src_ip": f"192.168.1.{n}",
            "dst_ip": f"192.0.2.{n}",
            "dst_port": (443, 80)[n % 2],
        }
        for n in range(10)
    ]
    source.deliver(
        *(
            message(NOON + n * SECOND, length=100 + 10 * n, **fields)
            for n, fields in enumerate(endpoints)
        )
    )
    runner.wait(
        *ingest.start_ingest(
            source.stream, runner, *map(sinks.append_to, (raw, stats))
        ).values()
    )
    publish_views(database, utc_time("12:30"))
    assert set(
        collect_rows(raw.read(), "is_outbound", "packet_size_category", "src_ip_class")
    ) == {(True, "medium", "C")}
    assert collect_rows(database.read("protocol_distribution")) == [
        ("TCP", "HTTP", 5, 750),
        ("TCP", "HTTPS", 5, 700),
    ]
    assert stats.read().isEmpty()

    backfill(stats, raw.read())
    assert collect_rows(database.read("realtime_metrics")) == [
        (NOON, 10, 10, 10, 1450, 145.0)
    ]
    assert database.read("traffic_anomalies").isEmpty()


def test_extreme_timestamps_do_not_fail_ingest(spark, tmp_path, database, runner):
    boundary_times = [
        "0001-01-01 00:00:00",
        "9999-12-31 23:59:59.999999",
        "1582-10-10 00:00:00",
    ]
    out_of_range_times = ["0001-01-01 00:00:00+05:00", "9999-12-31 23:59:59-05:00"]
    source = MicroBatchSource(spark, tmp_path, MESSAGES)
    raw = database.raw_packets()
    for _ in range(2):
        source.deliver(
            *(
                message(NOON, timestamp=text)
                for text in boundary_times + out_of_range_times
            )
        )
    runner.wait(
        *ingest.start_ingest(source.stream, runner, sinks.append_to(raw)).values()
    )
    stored = raw.read().select(format_time("packet_timestamp"))
    assert_rows(stored, [(text,) for text in (*boundary_times, None, None)] * 2)


def test_rate_limited_batches_drop_only_potentially_late_messages(spark, awkward_dir):
    bounds_sql = f"""
        WITH judged AS (
            SELECT *, date_trunc('minute', packet_timestamp) AS minute,
                minute + INTERVAL 6 MINUTE <= max(packet_timestamp) OVER (ORDER BY kafka_timestamp) AS at_risk
            FROM {sql.MESSAGE_PACKETS} QUALIFY minute + INTERVAL 6 MINUTE <= max(packet_timestamp) OVER ())
        SELECT minute, src_ip, dst_ip, service, count(*) FILTER (NOT at_risk), count(*) FROM judged GROUP BY ALL"""
    expected = {row[:4]: row[4:] for row in run_sql(awkward_dir, bounds_sql)}
    rows = collect_rows(ingest_plans.stream_rollup_late_data(spark, awkward_dir))
    actual = {row[:4]: row[4] for row in rows}
    assert len(actual) == len(rows) and set(actual) <= set(expected)
    assert all(
        on_time <= actual.get(key, 0) <= total
        for key, (on_time, total) in expected.items()
    )
    assert sum(actual.values()) < sum(total for _, total in expected.values())


def test_status_report_counts_all_messages_across_at_least_three_batches(spark):
    data_dir = get_data_dir("sf0.001")
    with scoped_conf(spark, {"spark.sql.streaming.numRecentProgressUpdates": "2"}):
        report = ingest_plans.stream_status_report(spark, data_dir).filter(
            "input_rows > 0"
        )
    for name in ("raw_packets", "traffic_stats"):
        batches = report.filter(report.query_name == name).collect()
        assert len(batches) >= 3 and all(batch.is_active for batch in batches)
        assert (
            sum(batch.input_rows for batch in batches)
            == read_table(spark, data_dir, "packet_messages").count()
        )
        assert all(
            (batch.state_rows > 0) == (name == "traffic_stats") for batch in batches
        )


def test_rejected_frames_are_counted_beyond_recent_progress_limit(
    spark, tmp_path, runner
):
    source = MicroBatchSource(spark, tmp_path, FRAMES)
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    for _ in range(4):
        # Deliberately truncated frame.
        source.deliver({"link_type": 1, "frame_bytes": b"\0"})
    with scoped_conf(
        spark, {"spark.sql.streaming.numRecentProgressUpdates": "2"}
    ), recorded_progress(spark) as history:
        query = producers.start_publishing_frames(source.stream, topic, runner)
        runner.wait(query)
        assert producers.count_rejected_frames(query, history) == 4


def test_sink_failure_fails_job_and_stops_other_query(spark, tmp_path, runner):
    def fail_batch(batch_df, batch_id):
        raise OSError("disk full")

    source = MicroBatchSource(spark, tmp_path, MESSAGES)
    continuous_runner = QueryRunner(runner.checkpoints, timedelta(seconds=0.2), 2)
    source.deliver(message(NOON))
    with recorded_progress(spark) as history:
        queries = ingest.start_ingest(
            source.stream,
            continuous_runner,
            sinks.console_sink(),
            sinks.foreach_batch_sink(fail_batch),
        )
        with pytest.raises(StreamingQueryException, match="disk full"):
            continuous_runner.wait(*queries.values())
        report = status_report(spark, history, queries)
    statuses = {
        row.query_name: (row.is_active, bool(row.failure)) for row in report.collect()
    }
    assert statuses == {"raw_packets": (False, False), "traffic_stats": (False, True)}


def run_out_of_order_batches(
    spark, tmp_path, data_dir, table_name, query_name, start_query, runner
):
    """Stream a table's shuffled rows in three micro-batches, with a restart and batch retry before the third."""
    rows = pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    random.Random(0).shuffle(rows)
    source = MicroBatchSource(spark, tmp_path, TABLES[table_name])
    source.deliver(*rows[0::3])
    source.deliver(*rows[1::3])
    runner.wait(start_query(source.stream))
    delete_last_commit(runner.checkpoints, query_name)
    source.deliver(*rows[2::3])
    runner.wait(start_query(source.stream))


@pytest.mark.parametrize(
    "name",
    [
        "minute_metrics",
        "host_inventory",
        "threat_alerts",
        "anomaly_alerts",
        "dns_lookups",
    ],
)
def test_batching_restarts_and_retries_do_not_change_output(
    spark, tmp_path, awkward_dir, database, runner, name
):
    indicators, history = (
        read_table(spark, awkward_dir, table_name)
        for table_name in ("threat_indicators", "flow_minutes")
    )

    def start_minute_metrics(stream):
        return dashboards.start_minute_metrics(
            ingest.decode_and_label_packets(stream), database, runner
        )

    def start_threat_alerts(stream):
        return alerts.start_threat_alerts(
            ingest.decode_and_label_packets(stream), indicators, database, runner
        )

    def start_anomaly_alerts(stream):
        return alerts.start_anomaly_alerts(stream, history, database, runner, NOON)

    start_host_inventory = partial(
        dashboards.start_host_inventory, database=database, runner=runner
    )
    start_dns_lookups = partial(
        flows.start_dns_pairing, database=database, runner=runner
    )
    source_table, start_query, expected_sql = {
        "minute_metrics": (
            "packet_messages",
            start_minute_metrics,
            live.STREAM_REALTIME_METRICS_SQL,
        ),
        "threat_alerts": (
            "packet_messages",
            start_threat_alerts,
            live.STREAM_THREAT_ALERTS_SQL,
        ),
        "anomaly_alerts": (
            "flow_minutes",
            start_anomaly_alerts,
            live.STREAM_ANOMALY_ALERTS_SQL,
        ),
        "host_inventory": (
            "packets",
            start_host_inventory,
            live.STREAM_HOST_INVENTORY_SQL,
        ),
        "dns_lookups": (
            "packets",
            start_dns_lookups,
            live.STREAM_DNS_RESPONSE_TIMES_SQL,
        ),
    }[name]
    run_out_of_order_batches(
        spark, tmp_path, awkward_dir, source_table, name, start_query, runner
    )
    assert_matches_sql(database.read(name), awkward_dir, expected_sql)


def test_spike_before_midnight_alerts_once_using_event_date_baseline(
    spark, tmp_path, database, runner
):
    samples = [(NOON - DAY, 99), (NOON - DAY, 101), (NOON, 9000), (NOON, 9000)]
    history = table(
        spark, TRAFFIC_STATS, [make_flow_minute(*sample) for sample in samples]
    )
    source = MicroBatchSource(spark, tmp_path, TRAFFIC_STATS)
    spike = make_flow_minute(utc_time("23:57"), 9000)
    batches_by_run_time = {
        utc_time("23:59"): [
            spike | {"service": "early"},
            make_flow_minute(NOON - DAY, 9000),
        ],
        utc_time("00:04")
        + DAY: [
            spike | {"service": "late"},
            make_flow_minute(utc_time("00:00") + DAY, 9000),
        ],
    }
    for now, rows in batches_by_run_time.items():
        source.deliver(*rows)
        runner.wait(
            alerts.start_anomaly_alerts(source.stream, history, database, runner, now)
        )
        delete_last_commit(runner.checkpoints, "anomaly_alerts")
    expected = [(service, 8900 / 2**0.5) for service in ("early", "late")]
    assert_rows(database.read("anomaly_alerts").select("service", "z_score"), expected)


def test_small_batch_writes_only_updated_hosts_and_compaction_merges_them(
    spark, tmp_path, database, runner
):
    source = MicroBatchSource(spark, tmp_path, PACKETS)
    source.deliver(
        *(packet(NOON, src_ip=f"10.0.{n // 250}.{n % 250}") for n in range(5000))
    )
    source.deliver(packet(NOON))
    runner.wait(dashboards.start_host_inventory(source.stream, database, runner))
    updates = database.written_tables()["host_inventory_updates"]
    inventory = collect_rows(database.read("host_inventory"))
    assert_rows(
        updates.read().groupBy("updated_at").count().select("count"), [(5001,), (2,)]
    )
    compact_updates(database, "host_inventory", updates)
    assert updates.read().count() == 5001
    assert_rows(database.read("host_inventory"), inventory)


@pytest.mark.parametrize("delayed", [1, 200])
def test_batch_with_late_packets_does_not_read_intervening_hours(
    spark, database, delayed
):
    packets_table = database.table("packets", PACKETS, by_date("packet_timestamp"))
    packets_table.append(
        table(spark, PACKETS, [packet(NOON - n * SECOND) for n in range(50_000)])
    )
    times = [NOON, *(NOON - 13 * 60 * MINUTE + n * MINUTE for n in range(delayed))]
    nearby = sinks.read_nearby_rows(
        packets_table,
        table(spark, PACKETS, list(map(packet, times))),
        "packet_timestamp",
        SECOND,
    )
    actual = {time for (time,) in collect_rows(nearby, "packet_timestamp")}
    assert actual >= {*times, *(time - SECOND for time in times)} and len(
        actual
    ) < 40 * len(times)


def test_file_with_old_modification_time_is_still_ingested(
    spark, tmp_path, database, runner
):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    raw = database.raw_packets()
    for name, modified_at in (("new", NOON), ("old", NOON - 400 * DAY)):
        messages = topic.stream()
        path = tmp_path / "topic" / f"{name}.parquet"
        write_table(path, MESSAGES, [message(NOON)])
        os.utime(path, (modified_at.timestamp(),) * 2)
        runner.wait(
            *ingest.start_ingest(messages, runner, sinks.append_to(raw)).values()
        )
    assert raw.read().count() == 2


def test_startup_failure_leaves_no_active_queries(spark, tmp_path, runner):
    def unreachable_sink(writer):
        raise OSError("no route to host")

    with pytest.raises(OSError, match="no route"):
        ingest.start_ingest(
            MicroBatchSource(spark, tmp_path, MESSAGES).stream,
            runner,
            sinks.console_sink(),
            unreachable_sink,
        )
    assert spark.streams.active == []


def test_validation_routes_each_message_once_to_clean_or_quarantine(
    spark, tmp_path, awkward_dir, database, runner
):
    start_query = partial(ingest.start_validation, database=database, runner=runner)
    run_out_of_order_batches(
        spark,
        tmp_path,
        awkward_dir,
        "packet_messages",
        "validation",
        start_query,
        runner,
    )
    messages = dict(
        collect_rows(
            read_table(spark, awkward_dir, "packet_messages"),
            "kafka_offset",
            "message_value",
        )
    )
    quarantined = collect_rows(
        database.read("bad_messages"), "kafka_offset", "message_value"
    )
    assert all(messages[offset] == value for offset, value in quarantined)
    assert sorted(
        row[0]
        for row in quarantined
        + collect_rows(database.read("clean_packets"), "kafka_offset")
    ) == sorted(messages)


def test_deduplication_drops_duplicates_across_restarts_and_keeps_late_originals(
    spark, tmp_path, database, runner
):
    source = MicroBatchSource(spark, tmp_path, MESSAGES)
    midnight = utc_time("00:00")
    source.deliver(
        message(NOON, midnight - MINUTE),
        message(NOON, midnight),
        message(NOON, NOON, length=1),
    )
    runner.wait(ingest.start_deduplication(source.stream, database, runner))
    delete_last_commit(runner.checkpoints, "unique_packets")
    source.deliver(
        message(NOON, midnight + 4 * MINUTE), message(NOON, midnight - DAY, length=2)
    )
    runner.wait(ingest.start_deduplication(source.stream, database, runner))
    assert_rows(database.read("unique_packets").select("length"), [(100,), (1,), (2,)])


def test_clock_skew_guard_prevents_future_packet_from_closing_windows(
    spark, tmp_path, database, runner
):
    source = MicroBatchSource(spark, tmp_path, PACKETS)
    source.deliver(
        packet(NOON),
        packet(NOON + 365 * DAY, kafka_timestamp=NOON),
        packet(None, kafka_timestamp=NOON),
    )
    source.deliver(packet(NOON))
    source.deliver(
        packet(NOON), packet(utc_time("12:06"), kafka_timestamp=utc_time("12:01"))
    )
    runner.wait(
        *ingest.start_guarded_rollup(
            label_packets(source.stream), database, runner
        ).values()
    )
    assert collect_rows(
        database.read("traffic_stats"), "window_start", "packet_count"
    ) == [(NOON, 3)]
    assert_rows(
        database.read("bad_clocks").select("reason"), [("ahead",), ("no_time",)]
    )


def test_clock_tolerance_excludes_future_packets_from_rollup_only(
    spark, tmp_path, database, runner
):
    source = MicroBatchSource(spark, tmp_path, MESSAGES)
    raw = database.raw_packets()
    stats = database.traffic_stats()
    source.deliver(message(NOON), message(NOON + 365 * DAY, arrived=NOON))
    source.deliver(message(NOON))
    source.deliver(message(NOON), message(utc_time("12:06")))
    queries = ingest.start_ingest(
        source.stream,
        runner,
        *map(sinks.append_to, (raw, stats)),
        clock_tolerance=MINUTE,
    )
    runner.wait(*queries.values())
    assert collect_rows(stats.read(), "window_start", "packet_count") == [(NOON, 3)]
    assert raw.read().count() == 5


@pytest.mark.parametrize(
    ("start", "output"),
    [
        (ingest.start_validation, "clean_packets"),
        (ingest.start_deduplication, "unique_packets"),
    ],
)
def test_message_jobs_apply_sensor_time_zone(
    spark, tmp_path, database, runner, start, output
):
    source = MicroBatchSource(spark, tmp_path, MESSAGES)
    source.deliver(message(NOON))
    runner.wait(start(source.stream, database, runner, "Europe/Berlin"))
    assert collect_rows(database.read(output), "packet_timestamp") == [
        (utc_time("11:00"),)
    ]


def test_estimated_metrics_evict_old_state_unaffected_by_clock_skew(
    spark, tmp_path, database, runner
):
    source = MicroBatchSource(spark, tmp_path, PACKETS)
    next_year = NOON + 365 * DAY
    source.deliver(packet(NOON), packet(next_year, kafka_timestamp=NOON))
    for event_time in ("12:00:01", "12:00:02", "13:00", "13:00", "12:00:03"):
        source.deliver(packet(utc_time(event_time), src_ip=event_time))
    query = dashboards.start_estimated_metrics(source.stream, database, runner)
    runner.wait(query)
    actual = database.read("estimated_metrics").select(
        "minute", "unique_sources", "total_packets"
    )
    assert_rows(actual, [(NOON, 3, 3), (utc_time("13:00"), 1, 2), (next_year, 1, 1)])
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2


def test_syn_flood_alert_accumulates_across_restarts_and_is_retracted_after_synacks(
    spark, tmp_path, database, runner
):
    source = MicroBatchSource(spark, tmp_path, PACKETS)
    syn = packet(NOON + 10 * SECOND, tcp_flags="0x0002")
    synack = packet(NOON + 40 * SECOND, tcp_flags="0x0012", src_ip=syn["dst_ip"])
    steps = [
        ([syn] * 49, []),
        ([syn], [(NOON - 30 * SECOND, 50, 0), (NOON, 50, 0)]),
        ([synack] * 25, [(NOON - 30 * SECOND, 50, 0)]),
    ]
    for batch, expected in steps:
        source.deliver(*batch)
        runner.wait(alerts.start_flood_alerts(source.stream, database, runner))
        assert_rows(
            database.read("syn_floods").select(
                "window_start", "syn_count", "synack_count"
            ),
            expected,
        )


def test_late_packet_merges_two_open_flow_records(spark, tmp_path, database, runner):
    source = MicroBatchSource(spark, tmp_path, PACKETS)
    for event_times in (("12:00", "12:02", "12:03:00.000001"), ("12:01", "12:08")):
        source.deliver(*(packet(utc_time(event_time)) for event_time in event_times))
        query = flows.start_flow_export(source.stream, database, runner)
        runner.wait(query)
    assert collect_rows(
        database.read("flow_records"), "started_at", "ended_at", "packet_count"
    ) == [(NOON, utc_time("12:02"), 3)]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2
