"""Plans that set up the analytics database and run table maintenance."""

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirefold.functions.times import as_utc, utc_date
from wirefold.operators.columns import alias_columns, sum_or_zero
from wirefold.operators.joins import join_summary
from wirefold.operators.packets import label_packets
from wirefold.plans import SNAPSHOT_TIME, reports, sql
from wirefold.schemas import FLOW_MINUTE_KEYS, TRAFFIC_STATS
from wirefold.sources.datasets import TABLES, read_table, stream_table
from wirefold.storage import upkeep
from wirefold.storage.changes import apply_changes, append_change_feed
from wirefold.storage.files import FileSystem, written
from wirefold.storage.tables import by_date
from wirefold.storage.views import STATS_VIEWS, VIEWS, publish_views
from wirefold.storage.warehouse import Warehouse, first_oversized_column
from wirefold.streaming.ingest import quarantine_table, start_ingest
from wirefold.streaming.sinks import table_sink
from wirefold.workspace import Workspace

# Maps each fact table to its (event time column, byte count column).
FACT_TABLES = {
    "packets": ("packet_timestamp", "length"),
    "flow_minutes": ("window_start", "total_bytes"),
}
# A fixed load ID makes the initial load idempotent across runs in the same workspace.
_FIRST_LOAD = "history"


def publish_sql_views(
    spark: SparkSession,
    data_dir: str,
    now: datetime = SNAPSHOT_TIME,
    work_dir: str | None = None,
) -> DataFrame:
    """Create both tables and the five views, then query each view's row count and total bytes with SQL.

    The tables are seeded with the packets and flow-minutes in ``data_dir``. Each view returns the same result as
    the plan of the same name and scans only the date partitions in its lookback window.
    """
    database = Workspace(spark, work_dir).database
    labelled = label_packets(read_table(spark, data_dir, "packets"))
    database.raw_packets().append_once(
        labelled.withColumn("processing_time", F.current_timestamp()), _FIRST_LOAD
    )
    database.traffic_stats().append_once(
        read_table(spark, data_dir, "flow_minutes"), _FIRST_LOAD
    )
    totals = "count(*) AS row_count, coalesce(sum(total_bytes), 0) AS total_bytes"
    views = publish_views(database, now)
    return spark.sql(
        " UNION ALL ".join(
            f"SELECT '{view}' AS view_name, {totals} FROM {database.qualified(view)}"
            for view in views
        )
    )


_VIEWS = {
    "top_talkers_by_volume": reports.TOP_TALKERS_BY_VOLUME_SQL,
    "service_distribution": reports.SERVICE_DISTRIBUTION_SQL,
    "traffic_anomalies": reports.TRAFFIC_ANOMALIES_SQL,
    "realtime_metrics": reports.REALTIME_METRICS_SQL,
    "protocol_distribution": reports.PROTOCOL_DISTRIBUTION_SQL,
}

PUBLISH_SQL_VIEWS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS view_name, count(*) AS row_count, coalesce(sum(total_bytes), 0)::BIGINT AS total_bytes
    FROM ({query})"""
    for name, query in _VIEWS.items()
)


# The combined column list for all views, followed by a mapping from view-specific names to these common names.
_VIEW_COLUMNS = (
    "period_start",
    "src_ip",
    "dst_ip",
    "transport",
    "service",
    "packet_count",
    "total_bytes",
    "unique_sources",
    "unique_destinations",
    "avg_packet_size",
    "avg_bytes",
    "z_score",
)
_COMMON_NAMES = {
    **dict.fromkeys(("hour", "minute", "window_start"), "period_start"),
    **dict.fromkeys(("total_packets", "connection_count"), "packet_count"),
}


def _union_views(
    names: Sequence[str], read_view: Callable[[str], DataFrame]
) -> DataFrame:
    """Union the given views by column name, filling missing columns with nulls."""
    views = (
        read_view(name)
        .withColumnsRenamed(_COMMON_NAMES)
        .withColumn("view_name", F.lit(name))
        for name in names
    )
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), views
    )
    return combined.select(
        "view_name", *(column for column in _VIEW_COLUMNS if column in combined.columns)
    )


def _union_views_sql(names: Sequence[str]) -> str:
    union_sql = " UNION ALL BY NAME ".join(
        f"(SELECT '{name}' AS view_name, * FROM ({_VIEWS[name]}))" for name in names
    )
    has_protocol_view = "protocol_distribution" in names
    return f"""
        SELECT view_name, coalesce(hour, minute, window_start) AS period_start, src_ip, dst_ip,
            {"transport," * has_protocol_view} service,
            coalesce({"connection_count," * has_protocol_view} packet_count, total_packets) AS packet_count, total_bytes,
            unique_sources, unique_destinations, avg_packet_size, avg_bytes, z_score
        FROM ({union_sql})"""


def ingest_to_views(
    spark: SparkSession,
    data_dir: str,
    now: datetime | None = SNAPSHOT_TIME,
    table_format: str = "orc",
    work_dir: str | None = None,
) -> DataFrame:
    """Create the database in ``table_format``, stream the topic into it, and return the rows of all five views.

    The views reference the live tables, so they reflect new data and can be created before or after ingestion.
    If ``now`` is None, they use the current time. ``wirefold install`` and ``ingest`` do this for any named database.
    """
    workspace = Workspace(spark, work_dir, table_format)
    publish_views(workspace.database, now)
    sinks = table_sink(workspace.database.raw_packets()), table_sink(
        workspace.database.traffic_stats()
    )
    workspace.runner.wait(
        *start_ingest(
            stream_table(workspace, data_dir, "packet_messages"),
            workspace.runner,
            *sinks,
        ).values()
    )
    return _union_views(VIEWS, workspace.database.read)


INGEST_TO_VIEWS_SQL = f"""
    WITH decoded AS MATERIALIZED {sql.MESSAGE_PACKETS},
        packets AS (SELECT packet_timestamp, {sql.PACKET_FIELDS} FROM decoded),
        flow_minutes AS {sql.closed_flow_minutes("decoded")}
    {_union_views_sql(VIEWS)}"""


def publish_warehouse_views(
    spark: SparkSession,
    data_dir: str,
    now: datetime | None = SNAPSHOT_TIME,
    warehouse: Warehouse | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Load the flow history into the warehouse, publish its four views there, and return their rows.

    Rows with strings that exceed the warehouse's column limits are quarantined intact. The target is ``warehouse``,
    falling back to the JDBC database in the session's ``spark.wirefold.warehouse.*`` settings, and then to lake
    tables in the workspace.
    """
    workspace = Workspace(spark, work_dir)
    warehouse = warehouse or workspace.warehouse
    history = read_table(spark, data_dir, "flow_minutes").withColumn(
        "reason", first_oversized_column(TRAFFIC_STATS)
    )
    quarantine = quarantine_table(
        workspace.database, "traffic_stats_oversized", TRAFFIC_STATS, "window_start"
    )
    quarantine.append_once(history.filter("reason IS NOT NULL"), _FIRST_LOAD)
    warehouse.table("traffic_stats", TRAFFIC_STATS).append_once(
        history.filter("reason IS NULL"), _FIRST_LOAD
    )
    warehouse.publish_views("traffic_stats", now)
    return _union_views(STATS_VIEWS, warehouse.view)


PUBLISH_WAREHOUSE_VIEWS_SQL = f"""
    WITH fitting AS (FROM flow_minutes WHERE (len(src_ip) > 45 OR len(dst_ip) > 45 OR len(service) > 50) IS NOT TRUE)
    FROM (WITH flow_minutes AS (FROM fitting) {_union_views_sql(STATS_VIEWS)})"""


def expire_old_rows(
    spark: SparkSession,
    data_dir: str,
    now: datetime = SNAPSHOT_TIME,
    retention: timedelta = upkeep.RETENTION,
    work_dir: str | None = None,
) -> DataFrame:
    """Load both fact tables, apply ``retention`` (168 hours by default), and count kept and removed rows per date.

    Rows with a null event time never expire. ``wirefold expire`` runs the same job on a live database.
    """
    database = Workspace(spark, work_dir).database

    def load_and_expire(name: str) -> DataFrame:
        time_col, size_col = FACT_TABLES[name]
        source_df = read_table(spark, data_dir, name)
        table = database.table(name, TABLES[name], by_date(time_col))
        table.append_once(source_df, _FIRST_LOAD)
        upkeep.expire(table, time_col, now, retention)
        before_df = source_df.select(
            *alias_columns(
                event_date=utc_date(time_col), size=F.lit(None), stayed=F.lit(False)
            )
        )
        after_df = table.read().select(
            "event_date", *alias_columns(size=size_col, stayed=F.lit(True))
        )
        return before_df.unionByName(after_df).withColumn("table_name", F.lit(name))

    is_after_expiry = F.col("stayed")
    agg_exprs = alias_columns(
        rows_kept=F.count_if(is_after_expiry),
        rows_removed=F.count_if(~is_after_expiry) - F.count_if(is_after_expiry),
        bytes_kept=sum_or_zero("size"),
    )
    combined = reduce(DataFrame.unionByName, map(load_and_expire, FACT_TABLES))
    return combined.groupBy("table_name", "event_date").agg(*agg_exprs)


EXPIRE_OLD_ROWS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, {time_col}::DATE AS event_date, count(*) FILTER (stays) AS rows_kept,
        count(*) FILTER (NOT stays) AS rows_removed, coalesce(sum({size_col}) FILTER (stays), 0)::BIGINT AS bytes_kept
    FROM (SELECT *, coalesce({time_col} >= {sql.NOW} - INTERVAL 168 HOUR, true) AS stays FROM {name}) GROUP BY ALL"""
    for name, (time_col, size_col) in FACT_TABLES.items()
)


def backfill_traffic_stats(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Recompute flow-minutes from all packets, upsert them, and return every row with its merge action.

    This recovers data that the stream missed due to late arrival or an outage. For recomputed rows, ``merge_action``
    is 'replaced' if the flow-minute key already existed and 'inserted' otherwise. All other rows are 'kept'.
    """
    database = Workspace(spark, work_dir).database
    backfill_time = as_utc()
    stats = database.traffic_stats()
    history = read_table(spark, data_dir, "flow_minutes")
    stats.append_once(history, _FIRST_LOAD)
    upkeep.backfill(
        stats, label_packets(read_table(spark, data_dir, "packets")), backfill_time
    )

    merged = database.read("traffic_stats")
    is_backfilled = F.col("processed_at") == backfill_time
    existing_keys = (
        history.select(*FLOW_MINUTE_KEYS)
        .distinct()
        .withColumn("merge_action", F.lit("replaced"))
    )
    backfilled = join_summary(
        merged.filter(is_backfilled), existing_keys, FLOW_MINUTE_KEYS, "left"
    )
    unchanged = merged.filter(~is_backfilled).withColumn("merge_action", F.lit("kept"))
    return (
        backfilled.fillna({"merge_action": "inserted"})
        .unionByName(unchanged)
        .drop("processed_at")
    )


_FLOW_MINUTE_KEY = "to_json([window_start::VARCHAR, src_ip, dst_ip, service])::VARCHAR"

BACKFILL_TRAFFIC_STATS_SQL = f"""
    WITH fresh AS {sql.flow_minutes(sql.LABELLED_PACKETS)}
    SELECT *, CASE WHEN {_FLOW_MINUTE_KEY} IN (SELECT {_FLOW_MINUTE_KEY} FROM flow_minutes)
        THEN 'replaced' ELSE 'inserted' END AS merge_action
    FROM fresh
    UNION ALL SELECT * EXCLUDE (processed_at), 'kept' FROM flow_minutes
    WHERE {_FLOW_MINUTE_KEY} NOT IN (SELECT {_FLOW_MINUTE_KEY} FROM fresh)"""


def replicate_traffic_stats(
    spark: SparkSession,
    data_dir: str,
    now: datetime = SNAPSHOT_TIME,
    work_dir: str | None = None,
) -> DataFrame:
    """Keep a replica of ``traffic_stats`` in sync across a load, a backfill, a compaction and an expiry.

    After each job, the change feed is applied to the replica. The result aggregates the changes by ``run_no``, date
    and change type, along with the replica's row count after that run. Compaction produces no changes.
    """
    workspace = Workspace(spark, work_dir)
    database = workspace.database
    checkpoints = workspace.runner.checkpoints
    stats = workspace.database.traffic_stats()
    jobs = (
        lambda: stats.append_once(
            read_table(spark, data_dir, "flow_minutes"), _FIRST_LOAD
        ),
        lambda: upkeep.backfill(
            stats, label_packets(read_table(spark, data_dir, "packets")), as_utc()
        ),
        lambda: upkeep.compact(stats, now),
        lambda: upkeep.expire(stats, "window_start", now),
    )
    is_resumed = bool(FileSystem(spark, stats.location).find(stats.location, "*"))
    replica_counts, files = [], {}
    for run_no, job in enumerate(jobs, 1):
        job()
        change_feed = append_change_feed(
            stats,
            database,
            "traffic_stats_changes",
            checkpoints,
            FLOW_MINUTE_KEYS,
            run_no,
        )
        replica = apply_changes(
            change_feed, database, "traffic_stats_copy", checkpoints
        )
        # Report only dates with changes. On resume, an earlier attempt may have written this run's changes to any date.
        previous_files, files = files, change_feed.files()
        changed_partitions = replica.read(
            [
                day
                for day in files
                if is_resumed or files[day] != previous_files.get(day)
            ]
        )
        row_counts = changed_partitions.groupBy(
            F.lit(run_no).alias("run_no"), "event_date"
        ).agg(F.count("*").alias("copy_rows"))
        replica_counts.append(written(row_counts, workspace.new_path("copy_sizes")))
    agg_exprs = alias_columns(
        row_count=F.count("*"),
        total_packets=sum_or_zero("packet_count"),
        total_bytes=sum_or_zero("total_bytes"),
    )
    change_summary = (
        change_feed.read()
        .groupBy("run_no", "change_type", "event_date")
        .agg(*agg_exprs)
    )
    with_counts = join_summary(
        change_summary,
        reduce(DataFrame.union, replica_counts),
        ["run_no", "event_date"],
        "left",
    )
    return with_counts.fillna({"copy_rows": 0})


REPLICATE_TRAFFIC_STATS_SQL = f"""
    WITH loaded AS (SELECT window_start, packet_count, total_bytes, {_FLOW_MINUTE_KEY} AS flow FROM flow_minutes),
    fresh AS (
        SELECT window_start, packet_count, total_bytes, {_FLOW_MINUTE_KEY} AS flow
        FROM {sql.flow_minutes(sql.LABELLED_PACKETS)}),
    changes AS (
        SELECT 1 AS run_no, 'insert' AS change_type, 1 AS effect, * FROM loaded
        UNION ALL SELECT 2, 'update_preimage', -1, * FROM loaded WHERE flow IN (SELECT flow FROM fresh)
        UNION ALL SELECT 2, if(flow IN (SELECT flow FROM loaded), 'update_postimage', 'insert'), 1, * FROM fresh
        UNION ALL SELECT 4, 'delete', -1, *
        FROM (FROM fresh UNION ALL FROM loaded WHERE flow NOT IN (SELECT flow FROM fresh))
        WHERE window_start < {sql.NOW} - INTERVAL 168 HOUR)
    SELECT run_no, change_type, event_date, count(*) AS row_count, sum(packet_count)::BIGINT AS total_packets,
        coalesce(sum(total_bytes), 0)::BIGINT AS total_bytes,
        (sum(sum(effect)) OVER (PARTITION BY event_date ORDER BY run_no))::BIGINT AS copy_rows
    FROM (SELECT *, window_start::DATE AS event_date FROM changes) GROUP BY run_no, change_type, event_date"""


def downsample_traffic_stats(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write hourly and daily rollups, which are small enough to retain longer than the flow-minutes.

    Returns the union of both tables, distinguished by ``grain``. ``bytes_per_packet`` is computed from the sums,
    since averaging the per-minute averages would overweight low-traffic minutes.
    """
    tables = upkeep.downsample(
        read_table(spark, data_dir, "flow_minutes"), Workspace(spark, work_dir).database
    )
    hourly_df, daily_df = (
        table.read().select(F.lit(grain).alias("grain"), *table.schema.fieldNames())
        for grain, table in zip(("hour", "day"), tables)
    )
    return hourly_df.unionByName(daily_df)


DOWNSAMPLE_TRAFFIC_STATS_SQL = " UNION ALL ".join(
    f"""SELECT '{grain}' AS grain, date_trunc('{grain}', window_start) AS period_start, src_ip, dst_ip, service,
        count(DISTINCT window_start) AS active_minutes, sum(f.packet_count)::BIGINT AS packet_count,
        sum(f.total_bytes)::BIGINT AS total_bytes,
        sum(f.total_bytes) / nullif(sum(f.packet_count), 0) AS bytes_per_packet,
        max(max_packet_size) AS max_packet_size, min(min_packet_size) AS min_packet_size
    FROM flow_minutes f GROUP BY ALL"""
    for grain in ("hour", "day")
)
