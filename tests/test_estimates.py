"""Tests that compare sketches with exact counts and evaluate models on held-out data."""

import math
from bisect import bisect_left, bisect_right

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows, get_data_dir, collect_rows, run_sql
from tests.rows import utc_time, make_flow_minute, packet, table, write_table
from wirefold.functions.labels import SERVICES
from wirefold.functions.times import DAY
from wirefold.models import classifier, scoring
from wirefold.models.forecast import forecast_day
from wirefold.operators import connections, sketches
from wirefold.operators.wire import decode_packets
from wirefold.plans import estimates, live, packets, sql
from wirefold.schemas import REVIEWED_PACKETS, TRAFFIC_STATS
from wirefold.session import new_shared_path
from wirefold.sources.datasets import read_table


@pytest.fixture(params=["ordinary", "awkward"])
def data_dir(request, awkward_dir):
    return awkward_dir if request.param == "awkward" else get_data_dir("sf0.01")


def assert_close_counts(estimated, exact, num_keys):
    """Assert the first ``num_keys`` columns match exactly and the remaining distinct counts are within tolerance."""
    exact_by_key = {row[:num_keys]: row[num_keys:] for row in exact}
    assert_rows([row[:num_keys] for row in estimated], exact_by_key)
    for column in range(len(exact[0]) - num_keys):
        pairs = [
            (row[num_keys + column], exact_by_key[row[:num_keys]][column])
            for row in estimated
        ]
        errors = [
            (abs(estimate - exact_count), exact_count)
            for estimate, exact_count in pairs
        ]
        assert all(error <= max(0.2 * exact_count, 3) for error, exact_count in errors)
        assert sum(
            error <= max(0.05 * exact_count, 1) for error, exact_count in errors
        ) >= 0.95 * len(errors)


def test_estimated_minute_metrics(spark, data_dir):
    query = """
        SELECT date_trunc('minute', packet_timestamp), count(*), sum(length)::BIGINT,
            count(DISTINCT src_ip), count(DISTINCT dst_ip)
        FROM packets WHERE packet_timestamp IS NOT NULL GROUP BY 1"""
    columns = (
        "minute",
        "total_packets",
        "total_bytes",
        "unique_sources",
        "unique_destinations",
    )
    assert_close_counts(
        collect_rows(live.approx_realtime_metrics(spark, data_dir), *columns),
        run_sql(data_dir, query),
        3,
    )


def test_weekly_fanout(spark, data_dir):
    query = """
        WITH sent AS (
            SELECT DISTINCT src_ip, window_start::DATE AS day, dst_ip FROM flow_minutes
            WHERE src_ip IS NOT NULL AND dst_ip IS NOT NULL)
        SELECT d.src_ip, d.day, count(DISTINCT s.day), count(*) FILTER (s.day = d.day), count(DISTINCT dst_ip)
        FROM (SELECT DISTINCT src_ip, day FROM sent) d
        JOIN sent s ON s.src_ip = d.src_ip AND s.day BETWEEN d.day - 6 AND d.day GROUP BY 1, 2"""
    assert_close_counts(
        collect_rows(estimates.approx_weekly_fanout(spark, data_dir)),
        run_sql(data_dir, query),
        3,
    )


def test_fanout_sketch_stays_small_at_high_cardinality(spark):
    stats_df = spark.range(200_000).select(
        F.lit("scanner").alias("src_ip"),
        F.col("id").cast("string").alias("dst_ip"),
        F.lit(utc_time("12:00")).alias("window_start"),
    )
    daily_df = sketches.daily_fanout_sketches(stats_df)
    assert len(daily_df.first().destinations) < 9000
    assert sketches.rolling_fanout(daily_df).first().week_destinations == pytest.approx(
        200_000, rel=0.05
    )


def test_size_quantiles(spark, data_dir):
    query = f"""
        SELECT packet_timestamp::DATE, service, list(length ORDER BY length) FROM {sql.LABELLED_PACKETS}
        WHERE length IS NOT NULL GROUP BY ALL"""
    groups = {row[:2]: row[2] for row in run_sql(data_dir, query)}
    actual = collect_rows(estimates.approx_packet_size_quantiles(spark, data_dir))
    assert_rows(
        [row[:3] for row in actual],
        [(*key, len(lengths)) for key, lengths in groups.items()],
    )
    for day, service, count, *values in actual:
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            lo_rank = bisect_left(groups[day, service], value) + 1
            hi_rank = bisect_right(groups[day, service], value)
            assert (
                lo_rank <= hi_rank
                and lo_rank - 0.005 * count - 1
                <= quantile * count
                <= hi_rank + 0.005 * count + 1
            )


def assert_heavy_hitters(actual, exact_counts):
    total = sum(exact_counts.values())
    assert {pair for pair, count in exact_counts.items() if count >= 0.002 * total} <= {
        row[:2] for row in actual
    }
    for src_ip, dst_ip, estimate, reported_total in actual:
        assert reported_total == total
        assert (
            exact_counts[src_ip, dst_ip]
            >= 0.001 * total
            >= abs(exact_counts[src_ip, dst_ip] - estimate)
        )


def test_heavy_flows(spark, data_dir):
    query = "SELECT src_ip, dst_ip, count(*) FROM packets WHERE src_ip IS NOT NULL AND dst_ip IS NOT NULL GROUP BY ALL"
    exact_counts = {row[:2]: row[2] for row in run_sql(data_dir, query)}
    assert_heavy_hitters(
        collect_rows(estimates.approx_heavy_flows(spark, data_dir)), exact_counts
    )


def test_finds_heavy_hitters_when_pairs_outnumber_counters(spark):
    row_id = F.col("id")
    heavy_source = F.when(row_id % 500 == 0, "spread thin").when(
        row_id < 402, "at the start"
    )
    source = heavy_source.otherwise(row_id.cast("string"))
    pairs_df = spark.range(0, 200_000, numPartitions=3).select(
        source.alias("src_ip"), F.lit("x").alias("dst_ip")
    )
    exact_counts = {
        row[:2]: row[2]
        for row in collect_rows(pairs_df.groupBy("src_ip", "dst_ip").count())
    }
    actual = collect_rows(sketches.find_heavy_hitter_pairs(pairs_df))
    assert len(actual) == 2
    assert_heavy_hitters(actual, exact_counts)


def test_sampled_connections_are_complete_and_independent_of_other_rows(
    spark, data_dir
):
    query = """
        SELECT transport, a.ip, a.port, b.ip, b.port, count(*), coalesce(sum(length), 0)::BIGINT
        FROM (SELECT *, least({ip: src_ip, port: src_port}, {ip: dst_ip, port: dst_port}) AS a,
                  greatest({ip: src_ip, port: src_port}, {ip: dst_ip, port: dst_port}) AS b
              FROM packets WHERE transport || src_ip || dst_ip || src_port || dst_port IS NOT NULL) GROUP BY ALL"""
    population = set(run_sql(data_dir, query))
    sample = set(collect_rows(packets.sample_flows(spark, data_dir)))
    assert sample <= population
    assert (
        abs(len(sample) - 0.1 * len(population)) <= 1.5 * math.sqrt(len(population)) + 1
    )
    udp_sample_df = connections.sample_connections(
        read_table(spark, data_dir, "packets").filter("transport = 'UDP'")
    )
    assert_rows(
        connections.connection_totals(udp_sample_df),
        [row for row in sample if row[0] == "UDP"],
    )


def test_classifier_meets_auc_threshold_on_held_out_reviews(spark):
    data_dir = get_data_dir("sf0.01")
    scored = collect_rows(estimates.train_packet_classifier(spark, data_dir))
    holdout_query = """
        SELECT review_id, is_malicious FROM reviewed_packets
        WHERE (is_malicious IS NOT NULL AND packet_timestamp < '2024-01-29') IS NOT TRUE"""
    assert_rows([row[:2] for row in scored], run_sql(data_dir, holdout_query))
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, _, score, predicted in scored
    )
    malicious, benign = (
        np.array([row[2] for row in scored if row[1] is label])
        for label in (True, False)
    )
    assert (np.sign(malicious[:, None] - benign).mean() + 1) / 2 >= 0.85


def test_saved_pipeline_gives_same_streaming_and_batch_scores(spark, awkward_dir):
    model_path = new_shared_path(spark, "model")
    classifier.fit_classifier(
        read_table(spark, awkward_dir, "reviewed_packets"), trees=3, depth=3
    ).save(model_path)
    messages_df = read_table(spark, awkward_dir, "packet_messages")
    batch_df = decode_packets(messages_df).transform(
        scoring.load_scorer(spark, model_path)
    )
    streamed_df = estimates.score_packet_stream(spark, awkward_dir, model_path)
    assert_rows(
        streamed_df.select("kafka_offset", "score"),
        collect_rows(batch_df, "kafka_offset", "score"),
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_host_clusters_are_compact_and_converged(spark, scale):
    data_dir, counts_by_host = get_data_dir(scale), {}
    query = "SELECT src_ip, service, sum(packet_count)::BIGINT FROM flow_minutes WHERE src_ip IS NOT NULL GROUP BY ALL"
    for host, service, count in run_sql(data_dir, query):
        counts_by_host.setdefault(host, dict.fromkeys(sorted(SERVICES), 0))[
            service
        ] = count
    actual = collect_rows(estimates.cluster_hosts(spark, data_dir))
    totals = [
        (ip, sum(counts.values()), max(counts, key=counts.get))
        for ip, counts in counts_by_host.items()
    ]
    assert_rows([row[:3] for row in actual], totals)

    features = np.array(
        [
            np.array(list(counts_by_host[host].values())) / total
            for host, total, _, _ in actual
        ]
    )
    cluster_ids, labels = np.unique([row[3] for row in actual], return_inverse=True)
    centroids = np.array(
        [features[labels == label].mean(axis=0) for label in range(len(cluster_ids))]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert set(cluster_ids) <= set(range(6))
    assert (
        distances[np.arange(len(labels)), labels].sum()
        <= 0.4 * ((features - features.mean(axis=0)) ** 2).sum()
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95


@pytest.mark.parametrize(
    "plan", [estimates.cluster_hosts, estimates.learn_flow_anomalies]
)
def test_saved_model_reproduces_results(spark, tmp_path, plan):
    data_dir = get_data_dir("sf0.001")
    expected = collect_rows(plan(spark, data_dir, work_dir=str(tmp_path)))
    (model_path,) = tmp_path.glob("*/*")
    assert_rows(
        plan(spark, data_dir, model_path=str(model_path), work_dir=str(tmp_path)),
        expected,
    )
    assert list(tmp_path.glob("*/*")) == [model_path]


def test_score_defaults_to_one_half_without_labels(spark, tmp_path):
    write_table(
        tmp_path / "reviewed_packets.parquet",
        REVIEWED_PACKETS,
        [packet(None, review_id=7)],
    )
    assert collect_rows(estimates.train_packet_classifier(spark, str(tmp_path))) == [
        (7, None, 0.5, True)
    ]


def test_forecast_outperforms_previous_day_baseline(spark):
    data_dir = get_data_dir("sf0.01")
    query = "SELECT service, date_trunc('hour', window_start), sum(packet_count)::BIGINT FROM flow_minutes GROUP BY ALL"
    counts = {row[:2]: row[2] for row in run_sql(data_dir, query)}
    forecasts = collect_rows(estimates.forecast_service_traffic(spark, data_dir))
    service_hours = [
        (service, utc_time(f"{hour:02d}:00", "2024-01-30"))
        for service in SERVICES
        for hour in range(24)
    ]
    assert_rows(
        [row[:3] for row in forecasts],
        [(*key, counts.get(key, 0)) for key in service_hours],
    )
    error = sum(abs(forecast - actual) for _, _, actual, forecast in forecasts)
    assert error < sum(
        abs(counts.get((service, hour - DAY), 0) - actual)
        for service, hour, actual, _ in forecasts
    )


def test_forecast_counts_idle_hours_and_excludes_target_day(spark):
    day = utc_time("00:00")
    rows = [
        make_flow_minute(day - lag * DAY, packet_count=count)
        for lag, count in ((4, 10), (2, 30), (1, 9000), (0, 77))
    ]
    rows.append(make_flow_minute(day, service="new today"))
    forecasts = collect_rows(
        forecast_day(table(spark, TRAFFIC_STATS, rows), day).orderBy("hour_start")
    )
    assert len(forecasts) == 24
    assert forecasts[:2] == [
        ("HTTPS", day, 77, 20.0),
        ("HTTPS", utc_time("01:00"), 0, 0.0),
    ]


def test_forecast_uses_full_history_and_tolerates_clock_reset(spark):
    day = utc_time("00:00")
    rows = [
        make_flow_minute(day - lag * DAY, packet_count=5 if lag <= 30 else 50)
        for lag in range(1, 101)
    ]
    rows.append(make_flow_minute(utc_time("00:00", "1970-01-01")))
    assert ("HTTPS", day, 0, 50.0) in collect_rows(
        forecast_day(table(spark, TRAFFIC_STATS, rows), day)
    )
