"""Sketch and ML plans: approximate aggregates, classification, clustering and forecasting."""

import logging
from datetime import datetime

from pyspark.ml.clustering import KMeansModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirefold.functions.times import DAY, as_utc, start_of_day
from wirefold.models import classifier, flow_shapes, host_roles, scoring
from wirefold.models.forecast import forecast_day
from wirefold.operators import sketches
from wirefold.operators.packets import label_packets
from wirefold.plans import SNAPSHOT_TIME, sql
from wirefold.schemas import FLOW_MINUTE_KEYS
from wirefold.session import checkpoint
from wirefold.sources.datasets import read_table, stream_table
from wirefold.storage.files import glob_escape, write_files
from wirefold.storage.tables import by_date
from wirefold.streaming.ingest import decode_and_label_packets
from wirefold.workspace import Workspace

logger = logging.getLogger(__name__)


def approx_weekly_fanout(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store one sketch per host and day, and estimate each host's distinct destinations over a rolling week.

    The weekly window reveals scans that are too slow to detect in one day. The sketches are retained longer than
    the flow-minutes.
    """
    daily_sketches = sketches.daily_fanout_sketches(
        read_table(spark, data_dir, "flow_minutes")
    )
    table = Workspace(spark, work_dir).database.table(
        "fanout_sketches", daily_sketches.schema, by_date()
    )
    table.replace(daily_sketches)
    return sketches.rolling_fanout(table.read())


def approx_packet_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily packet-size quantiles per service, to show the distribution beyond mean, min and max.

    Each quantile is an observed packet length, with a rank error of at most 0.1%.
    """
    return sketches.size_quantiles(
        label_packets(read_table(spark, data_dir, "packets"))
    )


def approx_heavy_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter address pairs with at least 0.2% of all packets, without keeping a counter per pair.

    There are no false negatives, and no pair under 0.1% is returned. Estimates undercount by at most 0.05% of
    all packets.
    """
    return sketches.find_heavy_hitter_pairs(read_table(spark, data_dir, "packets"))


def train_packet_classifier(
    spark: SparkSession,
    data_dir: str,
    now: datetime = SNAPSHOT_TIME,
    work_dir: str | None = None,
) -> DataFrame:
    """Train and save a classifier on labelled packets up to two days ago, and score the held-out reviews.

    The time-based split estimates performance on future traffic. The held-out ROC AUC is logged along with
    the model path, which can be passed to :func:`score_packet_stream`.
    """
    reviews = read_table(spark, data_dir, "reviewed_packets")
    path = Workspace(spark, work_dir).new_path("classifier")
    is_before_cutoff = F.coalesce(
        F.col("packet_timestamp") < start_of_day(now) - 2 * DAY, F.lit(False)
    )
    is_training = is_before_cutoff & F.col("is_malicious").isNotNull()
    classifier.fit_classifier(reviews.filter(is_training)).save(path)

    held_out = reviews.filter(~is_training).transform(scoring.load_scorer(spark, path))
    predicted = (F.col("score") >= classifier.DEFAULT_SCORE).alias("predicted")
    scored = checkpoint(
        held_out.select("review_id", "is_malicious", "score", predicted)
    )
    logger.info(
        "Saved %s; area under the ROC curve on held-out reviews: %.3f",
        path,
        classifier.area_under_roc(scored),
    )
    return scored


def score_packet_stream(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Score every packet in the topic with a saved model, by default one trained on all reviews.

    ``model_path`` can point to any Spark ML pipeline. The default model uses the rate of malicious labels among
    reviewed packets with the same service, size category, address class and TCP flags.
    """
    ws = Workspace(spark, work_dir)
    if model_path is None:
        model_path = ws.new_path("rates")
        scoring.save_rate_model(
            label_packets(read_table(spark, data_dir, "reviewed_packets")), model_path
        )
    packets = decode_and_label_packets(stream_table(ws, data_dir, "packet_messages"))
    ws.runner.wait(scoring.start_scoring(packets, model_path, ws.database, ws.runner))
    scored = ws.database.read("scored_packets")
    return scored.select(
        "kafka_partition", "kafka_offset", "service", "score", "predicted"
    )


SCORE_PACKET_STREAM_SQL = f"""
    WITH rates AS (
        SELECT service, packet_size_category, src_ip_class, tcp_flags,
            (count(*) FILTER (is_malicious) + 1) / (count(is_malicious) + 2) AS rate
        FROM (SELECT *, {sql.LABELS} FROM reviewed_packets) GROUP BY ALL)
    SELECT kafka_partition, kafka_offset, p.service, coalesce(rate, 0.5) AS score, score > 0.5 AS predicted
    FROM {sql.MESSAGE_PACKETS} p LEFT JOIN rates r
        ON r.service = p.service AND r.packet_size_category = p.packet_size_category
        AND r.src_ip_class = p.src_ip_class AND r.tcp_flags IS NOT DISTINCT FROM p.tcp_flags"""


def learn_flow_anomalies(
    spark: SparkSession,
    data_dir: str,
    now: datetime = SNAPSHOT_TIME,
    model_path: str | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Fit and save a baseline model per service, and score the last day's flow-minutes for anomalies.

    No per-pair history is needed, so this also detects anomalous new address pairs, such as one sending many large
    DNS packets. The scored day is excluded from training. Pass ``model_path`` to reuse saved models instead.
    """
    stats = read_table(spark, data_dir, "flow_minutes")
    is_training = F.col("window_start") < as_utc(now) - DAY
    if model_path is None:
        model_path = Workspace(spark, work_dir).new_path("flow-shapes")
        write_files(flow_shapes.fit_flow_shapes(stats.filter(is_training)), model_path)
        logger.info("Saved %s", model_path)
    scored = flow_shapes.score_flow_shapes(
        stats.filter(~is_training), spark.read.parquet(glob_escape(model_path))
    )
    return scored.select(
        *FLOW_MINUTE_KEYS, "packet_count", "total_bytes", "score", "is_anomaly"
    )


LEARN_FLOW_ANOMALIES_SQL = f"""
    WITH points AS (
        SELECT *, ln(1 + packet_count) AS x, ln(1 + avg_packet_size) AS y,
            window_start < {sql.NOW} - INTERVAL 1 DAY AS is_training
        FROM flow_minutes WHERE packet_count >= 0 AND avg_packet_size >= 0),
    models AS (
        SELECT service, avg(x) AS mx, avg(y) AS my, var_samp(x) + 0.001 AS vx, var_samp(y) + 0.001 AS vy,
            covar_samp(x, y) AS c
        FROM points WHERE is_training GROUP BY service HAVING count(*) >= 10)
    SELECT window_start, src_ip, dst_ip, service, packet_count, total_bytes,
        (x - mx) ** 2 / vx + (y - my - c / vx * (x - mx)) ** 2 / (vy - c * c / vx) AS score,
        coalesce(score > 13.8, false) AS is_anomaly
    FROM points LEFT JOIN models USING (service) WHERE NOT is_training"""


def cluster_hosts(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Cluster hosts into six roles by destination service, save the model, and assign each host a role.

    Features are each host's share of packets per service, so similar hosts get the same role regardless of
    traffic volume. Pass ``model_path`` to assign roles from a saved model without refitting.
    """
    profiles = checkpoint(
        host_roles.build_host_profiles(read_table(spark, data_dir, "flow_minutes"))
    )
    if profiles.isEmpty():
        return profiles.drop("profile").withColumn("cluster_id", F.lit(0))
    if model_path is None:
        model_path = Workspace(spark, work_dir).new_path("roles")
        host_roles.fit_roles(profiles).save(model_path)
        logger.info("Saved %s", model_path)
    return host_roles.assign_roles(profiles, KMeansModel.load(model_path))


def forecast_service_traffic(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Forecast yesterday's hourly packet counts per service from earlier days, and return them with the actuals.

    The forecast day is excluded from the model's input, so comparing the two columns backtests the method.
    """
    return forecast_day(
        read_table(spark, data_dir, "flow_minutes"), start_of_day(now) - DAY
    )
