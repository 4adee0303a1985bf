"""Data skew tests: hot keys must be aggregated before the shuffle or split across tasks after it."""

from datetime import timedelta
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tests import wire_bytes as wire
from tests.rows import utc_time, make_flow_minute, packet, table
from wirefold.operators import (
    anomalies,
    connections,
    detection,
    frames,
    reports,
    sketches,
    tcp,
    usage,
)
from wirefold.operators.ordering import join_first_replies, with_gaps
from wirefold.operators.packets import label_packets, remove_copies
from wirefold.operators.rollup import flow_hours, flow_minutes
from wirefold.schemas import FRAMES, PACKETS, TRAFFIC_STATS
from wirefold.session import scoped_conf
from wirefold.storage.tables import Table
from wirefold.storage.upkeep import downsample

SKEWED_ROW_COUNT = 100_000


def make_skewed_df(spark, schema, row):
    """Repeat one row SKEWED_ROW_COUNT times, using expressions that prevent constant folding."""
    columns = (
        F.when(F.col("id") >= 0, row.get(field.name))
        .cast(field.dataType)
        .alias(field.name)
        for field in schema
    )
    return spark.range(0, SKEWED_ROW_COUNT, numPartitions=4).select(*columns)


def collect_operator_metrics(df, operator_name, metric_name):
    """Run the query and return the metric's value for each physical operator with the given name."""

    def walk_plan(node):
        if node.nodeName() == operator_name:
            yield node.metrics().apply(metric_name).value()
        for index in range(node.children().size()):
            yield from walk_plan(node.children().apply(index))

    with scoped_conf(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
        return list(walk_plan(df._jdf.queryExecution().executedPlan()))


def count_shuffled_rows(df):
    return sum(collect_operator_metrics(df, "Exchange", "shuffleRecordsWritten"))


@pytest.mark.parametrize(
    "operator",
    [
        flow_minutes,
        remove_copies,
        connections.sessions,
        connections.handshake_health,
        detection.scans,
        detection.dns_tunnels,
        usage.top_names,
        sketches.size_quantiles,
    ],
)
def test_duplicate_packets_are_aggregated_before_shuffle(spark, operator):
    packets_df = make_skewed_df(
        spark,
        PACKETS,
        packet(utc_time("12:00"), tcp_flags="0x0002", dst_port=53, dns_query="a.test"),
    )
    assert 0 < count_shuffled_rows(operator(label_packets(packets_df))) < 20


@pytest.mark.parametrize(
    "operator",
    [
        reports.minute_metrics,
        flow_hours,
        anomalies.pair_baselines,
        anomalies.trailing_anomalies,
        usage.subnet_matrix,
        sketches.daily_fanout_sketches,
    ],
)
def test_duplicate_flow_minutes_are_aggregated_before_shuffle(spark, operator):
    assert (
        0
        < count_shuffled_rows(
            operator(
                make_skewed_df(
                    spark, TRAFFIC_STATS, make_flow_minute(utc_time("12:00"))
                )
            )
        )
        < 20
    )


def test_downsampling_aggregates_minutes_into_hours_before_shuffle(spark, database):
    minutes_df = table(
        spark,
        TRAFFIC_STATS,
        [make_flow_minute(utc_time(f"12:{n:02}")) for n in range(60)],
    ).coalesce(1)
    with patch.object(
        Table, "write_version", autospec=True, side_effect=Table.write_version
    ) as write_spy:
        downsample(
            minutes_df.union(
                make_skewed_df(
                    spark, TRAFFIC_STATS, make_flow_minute(utc_time("12:00"))
                )
            ),
            database,
        )
    hourly_df, _ = (call.args[1] for call in write_spy.mock_calls)
    assert 0 < count_shuffled_rows(hourly_df) < 20


@pytest.mark.parametrize("step", [10, 0], ids=["in order", "resent"])
def test_retransmission_summary_shuffles_each_segment_of_hot_stream_three_times(
    spark, step
):
    # Synthetic traffic on a single TCP stream.
    raw_frames = [
        wire.ethernet(wire.ipv4(wire.tcp(bytes(10), sequence=n * step)))
        for n in range(1000)
    ]
    rows = [
        {
            "frame_id": n,
            "sensor": "tap",
            "frame_time": utc_time(f"12:00:{n // 20:02}"),
            "link_type": 1,
            "frame_bytes": data,
        }
        for n, data in enumerate(raw_frames)
    ]
    headers_df = frames.extract_headers(table(spark, FRAMES, rows))
    with (
        scoped_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
        patch.object(
            type(headers_df),
            "checkpoint",
            autospec=True,
            side_effect=type(headers_df).checkpoint,
        ) as checkpoint_spy,
    ):
        result_df = tcp.summarize_retransmissions(headers_df)
        query_dfs = [*(call.args[0] for call in checkpoint_spy.mock_calls), result_df]
        assert (
            len(rows)
            < sum(count_shuffled_rows(df.select("*")) for df in query_dfs)
            < 3.2 * len(rows)
        )


@pytest.mark.parametrize(
    ("operator", "column"),
    [
        (lambda events_df: with_gaps(events_df, ["key"]), "gap"),
        (
            lambda events_df: join_first_replies(
                events_df, ["key"], timedelta(seconds=3)
            ),
            "wait",
        ),
    ],
    ids=["gaps", "replies"],
)
def test_hot_key_burst_is_split_across_window_partitions(spark, operator, column):
    burst_df = spark.range(SKEWED_ROW_COUNT).selectExpr(
        "sign(id + 1) AS key", "id * 600 AS at", "nullif(id % 2, 0) AS reply"
    )

    def spills_at_threshold(row_threshold):
        buffer_conf = {
            f"spark.sql.windowExec.buffer.{name}.threshold": row_threshold
            for name in ("in.memory", "spill")
        }
        with scoped_conf(spark, buffer_conf):
            return any(
                collect_operator_metrics(
                    operator(burst_df).agg(F.sum(column)), "Window", "spillSize"
                )
            )

    assert spills_at_threshold(SKEWED_ROW_COUNT // 100)
    assert not spills_at_threshold(SKEWED_ROW_COUNT // 10)
