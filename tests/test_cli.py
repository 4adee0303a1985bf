"""End-to-end tests for the CLI, from capture files to reports."""

import inspect
import re
import uuid
from pathlib import Path

import pytest

from tests import wire_bytes as wire
from tests.comparing import assert_rows, get_data_dir, collect_rows
from tests.rows import utc_time, message, packet, table, write_table
from wirefold.cli import main
from wirefold.functions.times import SECOND
from wirefold.models.scoring import save_rate_model
from wirefold.operators.packets import label_packets
from wirefold.plans.index import named_queries
from wirefold.schemas import MESSAGES, REVIEWED_PACKETS, THREAT_INDICATORS
from wirefold.session import scoped_conf

NOW_ARG = "--now=2024-01-31T12:30"


@pytest.fixture
def site(spark, tmp_path):
    """Publish three packets to a topic and return a CLI runner. The first two fall in a closed one-minute window."""

    class Site:
        name = f"site_{uuid.uuid4().hex}"
        topic = [f"--topic={tmp_path}/topic"]
        database = [f"--database={name}", f"--location={tmp_path}/database"]
        once = [
            f"--checkpoints={tmp_path}/checkpoints",
            "--once",
            "--state-partitions=2",
        ]
        consuming = [*topic, *database, *once]

        def run(self, *argv):
            assert main(argv, spark) == 0

        def result(self, *argv):
            output_path = f"{tmp_path}/{uuid.uuid4().hex}"
            self.run(*argv, f"--output={output_path}")
            return spark.read.parquet(output_path)

        def count(self, table_name):
            return spark.table(f"{self.name}.{table_name}").count()

    frame = wire.ethernet(wire.ipv4(wire.tcp()))
    (tmp_path / "captures").mkdir()
    timestamps_ns = [
        int(utc_time(time_str).timestamp()) * 10**9
        for time_str in ("12:00:01", "12:00:02", "12:10")
    ]
    (tmp_path / "captures" / "a.pcap").write_bytes(
        wire.pcap([(time, frame) for time in timestamps_ns])
    )
    Site().run(
        "publish-captures",
        f"{tmp_path}/captures",
        *Site.topic,
        "--source-subnet=10.0.0.0/8",
    )
    return Site()


TOP_FLOWS = [("10.0.0.1", "192.0.2.1", "HTTPS", 128, 2)]


def test_ingest_report_and_maintenance_commands(site, tmp_path, capsys):
    site.run("install", *site.database, NOW_ARG)
    for _ in range(2):
        site.run("ingest", *site.consuming)
    assert_rows(site.result("report", "top-flows", *site.database, NOW_ARG), TOP_FLOWS)
    assert site.count("realtime_metrics") == 1

    site.run("changes", "billing", *site.database, f"--checkpoints={tmp_path}/billing")
    site.run("backfill", "2024-01-31", "2024-01-31", *site.database)
    site.run("downsample", "2024-01-31", "2024-01-31", *site.database)
    site.run("compact", *site.database, NOW_ARG)
    expected = {
        "raw_packets": 3,
        "raw_packets_billing": 3,
        "traffic_stats": 1,
        "traffic_days": 1,
    }
    assert {name: site.count(name) for name in expected} == expected

    site.run("expire", *site.database)
    site.run("retired", *site.database)
    assert site.count("raw_packets") == 0
    assert "event_date=2024-01-31" in capsys.readouterr().out


def test_tables_new_streams_and_consumers_are_consistent_after_maintenance(
    spark, site, tmp_path
):
    def ingest(*timestamps):
        write_table(
            tmp_path / "topic" / f"{uuid.uuid4().hex}.parquet",
            MESSAGES,
            list(map(message, timestamps)),
        )
        site.run("ingest", *site.consuming)

    def read_rows(name, *columns):
        return collect_rows(spark.table(f"{site.name}.{name}"), *columns)

    changes_args = (
        "changes",
        "billing",
        "--copy",
        *site.database,
        f"--checkpoints={tmp_path}/billing",
    )
    ingest(utc_time("12:00", "2024-01-11"))
    ingest(utc_time("11:00"), utc_time("12:00:03"))
    site.run(*changes_args)
    site.run("backfill", "2024-01-31", "2024-01-31", *site.database)
    site.run("compact", *site.database, NOW_ARG)
    site.run("expire", *site.database, NOW_ARG)
    ingest(utc_time("12:20"))
    site.run(*changes_args)

    expected_counts = [
        (utc_time("11:00"), 1),
        (utc_time("12:00"), 3),
        (utc_time("12:10"), 1),
    ]
    assert_rows(
        read_rows("traffic_stats", "window_start", "packet_count"), expected_counts
    )
    assert (
        read_rows("traffic_stats_billing", "window_start", "change_type").count(
            (utc_time("11:00"), "insert")
        )
        == 1
    )
    for name in ("raw_packets", "traffic_stats"):
        assert_rows(read_rows(f"{name}_billing_copy"), read_rows(name))
    inventory_df = site.result("query", "stream_host_inventory", f"catalog:{site.name}")
    assert site.count("raw_packets") == 6
    assert_rows(inventory_df.select("packets_sent"), [(6,), (0,)])


@pytest.mark.parametrize(
    ("target", "commands"),
    [
        *(
            (target, ("install", "ingest"))
            for target in ("--table-format=orc", "--table-format=json", "--target=lake")
        ),
        *(
            (target, ("ingest", "install"))
            for target in ("--table-format=orc", "--table-format=json", "--target=lake")
        ),
    ],
)
def test_views_work_for_any_target_and_install_order(spark, tmp_path, target, commands):
    name = f"site_{uuid.uuid4().hex}"
    noon = utc_time("12:00")
    web_messages = [
        message(noon + n * SECOND, length=100 + 10 * n, src_ip=f"192.168.1.{n}")
        for n in range(10)
    ]
    (tmp_path / "topic").mkdir()
    write_table(
        tmp_path / "topic" / "web.parquet",
        MESSAGES,
        [*web_messages, message(utc_time("12:06"))],
    )
    command_args = {
        "install": [NOW_ARG, *([target] if "lake" in target else [])],
        "ingest": [
            target,
            f"--topic={tmp_path}/topic",
            f"--checkpoints={tmp_path}/checkpoints",
            "--once",
        ],
    }
    for command in commands:
        assert (
            main(
                [
                    command,
                    f"--database={name}",
                    f"--location={tmp_path}/db",
                    *command_args[command],
                ],
                spark,
            )
            == 0
        )
    assert collect_rows(spark.table(f"{name}.realtime_metrics")) == [
        (noon, 10, 1, 10, 1450, 145.0)
    ]
    assert spark.table(f"{name}.traffic_anomalies").isEmpty()


def test_ingest_into_warehouse(spark, site, jdbc_url):
    with scoped_conf(spark, {"spark.wirefold.warehouse.url": jdbc_url}):
        site.run("ingest", *site.consuming, "--target=warehouse")
        assert_rows(
            site.result("report", "top-flows", "--warehouse", NOW_ARG), TOP_FLOWS
        )


@pytest.mark.parametrize("table_format", ["orc", "json"])
def test_reports_consumers_and_streams_read_any_table_format_by_name(
    site, tmp_path, table_format
):
    site.run(
        "ingest",
        *site.consuming,
        f"--table-format={table_format}",
        "--stats-table=minutes",
    )
    assert_rows(
        site.result(
            "report", "top-flows", *site.database, "--stats-table=minutes", NOW_ARG
        ),
        TOP_FLOWS,
    )
    for _ in range(2):
        site.run(
            "changes",
            "billing",
            *site.database,
            "--stats-table=minutes",
            f"--checkpoints={tmp_path}/billing",
        )
    assert (site.count("raw_packets_billing"), site.count("minutes_billing")) == (3, 1)
    inventory_df = site.result("query", "stream_host_inventory", f"catalog:{site.name}")
    assert_rows(inventory_df.select("packets_sent"), [(3,), (0,)])


def test_every_batch_is_logged_before_command_exits(site, caplog):
    site.run("ingest", *site.consuming)
    assert caplog.text.count("input_rows=3 ") == caplog.text.count(" stopped") == 2


def test_masking_requires_secret(spark):
    with pytest.raises(SystemExit, match="mask.secret"):
        main(["query", "mask_packets", get_data_dir("sf0.001")], spark)
    with pytest.raises(ValueError, match="mask.secret"):
        named_queries()["mask_packets"](spark, get_data_dir("sf0.001"))


def test_lag_rejects_non_kafka_topic(spark, tmp_path):
    with pytest.raises(SystemExit, match="Kafka"):
        main(["lag", f"--topic={tmp_path}", f"--checkpoints={tmp_path}"], spark)


def test_failed_stream_returns_nonzero_exit_code(spark, site, tmp_path):
    # Deliberately corrupted for the test.
    (tmp_path / "topic" / "broken.parquet").write_bytes(b"not Parquet at all")
    assert main(["ingest", *site.consuming, "--target=console"], spark) == 1


def test_ingest_into_lake_tables_with_custom_rules(spark, site, tmp_path):
    (tmp_path / "rules.json").write_text(
        '{"service_ports": {"443": "Portal"}, "outbound_prefixes": ["172."]}'
    )
    site.run(
        "ingest", *site.consuming, "--target=lake", f"--rules={tmp_path}/rules.json"
    )
    assert_rows(
        spark.table(f"{site.name}.raw_packets").select("service", "is_outbound"),
        [("Portal", False)] * 3,
    )
    assert_rows(
        spark.table(f"{site.name}.traffic_stats").select("service", "packet_count"),
        [("Portal", 2)],
    )


@pytest.mark.parametrize(
    ("job", "output", "rows"),
    [
        ("validate", "clean_packets", 3),
        ("dedupe", "unique_packets", 3),
        ("metrics", "minute_metrics", 2),
        ("estimated-metrics", "estimated_metrics", 2),
        ("inventory", "host_inventory", 2),
        ("floods", "syn_floods", 0),
        ("flows", "flow_records", 1),
        ("dns", "dns_lookups", 0),
        ("guarded-rollup", "traffic_stats", 1),
    ],
)
def test_watch(site, job, output, rows):
    site.run("watch", job, *site.consuming)
    assert site.count(output) == rows


def test_maintenance_includes_dashboard_backing_tables(site, tmp_path):
    site.run("watch", "metrics", *site.consuming)
    site.run("publish-captures", f"{tmp_path}/captures", *site.topic)
    site.run("watch", "metrics", *site.consuming)
    assert site.count("minute_metrics_updates") == site.count("flow_sums") == 4
    site.run("compact", *site.database, NOW_ARG)
    site.run("expire", *site.database)
    assert [
        site.count(name)
        for name in ("minute_metrics", "minute_metrics_updates", "flow_sums")
    ] == [2, 2, 0]


def test_watch_with_threat_feed_or_model(spark, site, tmp_path):
    write_table(
        tmp_path / "feed",
        THREAT_INDICATORS,
        [{"kind": "ip", "indicator_text": "192.0.2.1"}],
    )
    site.run("watch", "threats", *site.consuming, f"--using={tmp_path}/feed")
    assert_rows(
        spark.table(f"{site.name}.threat_alerts").select("dst_ip", "packet_count"),
        [("192.0.2.1", 3)],
    )

    reviews_df = table(
        spark,
        REVIEWED_PACKETS,
        [packet(None, length=64, tcp_flags="0x0018", is_malicious=True)] * 2,
    )
    save_rate_model(label_packets(reviews_df), f"{tmp_path}/model")
    site.run("watch", "score", *site.consuming, f"--using={tmp_path}/model")
    assert_rows(
        spark.table(f"{site.name}.scored_packets").select("score", "predicted"),
        [(0.75, True)] * 3,
    )


def test_spike_in_rotated_captures_triggers_anomaly_alert(spark, site, tmp_path):
    def publish_capture(filename, times_and_sizes):
        frames = [
            (
                int(time.timestamp()) * 10**9,
                wire.ethernet(wire.ipv4(wire.tcp(bytes(size)))),
            )
            for time, size in times_and_sizes
        ]
        (tmp_path / "live" / filename).write_bytes(wire.pcap(frames))
        site.run(
            "publish-frames",
            f"{tmp_path}/live",
            "--capture-files",
            *site.topic,
            *site.once,
        )

    (tmp_path / "live").mkdir()
    publish_capture(
        "yesterday.pcap",
        [
            (utc_time(f"09:{minute:02d}", "2024-01-30"), minute * 5)
            for minute in range(20)
        ],
    )
    publish_capture("today.pcap", [(utc_time("11:00"), 9000)])
    expected = [(utc_time("11:00"), 9064)]
    result_df = site.result(
        "monitor",
        *site.topic,
        *site.database,
        f"--checkpoints={tmp_path}/checkpoints",
        NOW_ARG,
    )
    assert_rows(result_df.select("window_start", "total_bytes"), expected)
    site.run("alert-anomalies", *site.database, *site.once, NOW_ARG)
    assert_rows(
        spark.table(f"{site.name}.anomaly_alerts").select(
            "window_start", "total_bytes"
        ),
        expected,
    )


def test_batch_from_multiple_segments_writes_single_file(spark, site, tmp_path):
    site.run("publish-captures", f"{tmp_path}/captures", *site.topic)
    site.run("ingest", *site.consuming)
    packets_df = spark.table(f"{site.name}.raw_packets")
    assert_rows(
        packets_df.groupBy("_metadata.file_path").count().select("count"), [(6,)]
    )


def test_replay_query_and_investigate_commands(site, tmp_path):
    assert site.result("replay", *site.topic).count() == 3
    assert (
        site.result(
            "query", "top_traffic_sources", get_data_dir("sf0.001"), NOW_ARG
        ).count()
        == 20
    )
    result_df = site.result(
        "investigate",
        f"{tmp_path}/captures",
        f"--topic={tmp_path}/case",
        *site.database,
        NOW_ARG,
    )
    assert_rows(result_df.select("total_packets"), [(3,)])


def test_named_queries_run_against_live_database(site, tmp_path):
    site.run("ingest", *site.consuming)
    source = f"catalog:{site.name}"
    assert_rows(site.result("query", "top_traffic_sources", source, NOW_ARG), TOP_FLOWS)
    assert site.result("query", "top_traffic_sources", source).isEmpty()
    assert (
        site.result(
            "query", "filter_source_subnet", source, "--block=10.0.0.0/30"
        ).count()
        == 3
    )

    inventory_args = (
        "query",
        "stream_host_inventory",
        source,
        f"--work-dir={tmp_path}/inventory",
    )
    assert_rows(site.result(*inventory_args).select("packets_sent"), [(3,), (0,)])
    site.run("publish-captures", f"{tmp_path}/captures", *site.topic)
    site.run("ingest", *site.consuming)
    assert_rows(site.result(*inventory_args).select("packets_sent"), [(6,), (0,)])


def test_help_lists_and_describes_every_named_query(capsys):
    def get_help_text(*argv):
        with pytest.raises(SystemExit, match="0"):
            main([*argv, "--help"])
        return capsys.readouterr().out

    overview = get_help_text("query")
    for name, plan in named_queries().items():
        assert name in overview
        assert inspect.getdoc(plan) in get_help_text("query", name)


def test_query_docs_match_named_queries():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert re.findall(r"^\| `(\w+)` \|", query_docs, re.MULTILINE) == list(
        named_queries()
    )
