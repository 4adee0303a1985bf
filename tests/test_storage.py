"""Tests for tables, table maintenance and views, including recovery from interrupted runs."""

from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_matches_sql, assert_rows, get_data_dir, collect_rows
from tests.rows import utc_time, make_flow_minute, packet, table, write_table
from wirefold.functions.times import DAY, HOUR, MINUTE, SECOND, WEEK, as_utc
from wirefold.operators.packets import label_packets
from wirefold.plans import SNAPSHOT_TIME as NOW
from wirefold.plans.index import named_queries, sql_of
from wirefold.schemas import FLOW_MINUTE_KEYS, PACKETS, TRAFFIC_STATS
from wirefold.session import scoped_conf
from wirefold.sources.datasets import read_table
from wirefold.storage import upkeep
from wirefold.storage.changes import apply_changes, append_change_feed
from wirefold.storage.files import FileSystem
from wirefold.storage.tables import (
    FILE_FORMATS,
    ConcurrentWriteError,
    Database,
    Table,
    by_date,
)
from wirefold.storage.views import publish_views

TIMES = [None, NOW - 9 * DAY, NOW - WEEK - MINUTE, NOW - WEEK, NOW, NOW + 400 * DAY]
# Spark's default 4 MB file open cost would put these tiny files in separate partitions regardless of their size.
LOW_OPEN_COST_CONF = {"spark.sql.files.openCostInBytes": "1"}


class SimulatedCrashError(Exception):
    pass


def fail_on_nth_call(target, method_name, call_number):
    """Patch a method to raise on its n-th call, simulating a job crash at that point."""
    original = getattr(target, method_name)
    call_counter = iter(range(1, 10**6))

    def wrapper(*args):
        if next(call_counter) == call_number:
            raise SimulatedCrashError
        return original(*args)

    return patch.object(target, method_name, wrapper)


@pytest.fixture
def load(spark):
    return table(spark, PACKETS, [packet(time) for time in TIMES]).coalesce(1)


@pytest.fixture
def stored(database):
    return database.table("packets", PACKETS, by_date("packet_timestamp"))


def assert_times(packets_table, expected_times):
    assert_rows(
        packets_table.read().select("packet_timestamp"),
        [(time,) for time in expected_times],
    )


def test_append_once_completes_interrupted_load_without_duplicates(stored, load):
    with fail_on_nth_call(FileSystem, "move", 3), pytest.raises(SimulatedCrashError):
        stored.append_once(load, "first")
    assert not stored.append_once(load, "first")
    assert not stored.append_once(load, "first")
    assert_times(stored, TIMES)
    assert set(stored.partitions()) == {time and time.date() for time in TIMES}


def test_compaction_rewrites_only_recent_partitions_and_recovers_from_crash(
    stored, load
):
    for _ in range(3):
        stored.append(load)
    untouched_files = {
        day: stored.files_in(stored.folder_of(day)) for day in (None, date(2024, 1, 22))
    }
    with fail_on_nth_call(Table, "publish", 2), pytest.raises(SimulatedCrashError):
        upkeep.compact(stored, NOW)
    assert_times(stored, TIMES * 3)
    assert list(upkeep.compact(stored, NOW).values()) == [(3, 1), (3, 1)]
    assert upkeep.compact(stored, NOW) == {}
    assert_times(stored, TIMES * 3)
    assert {
        day: stored.files_in(stored.folder_of(day)) for day in untouched_files
    } == untouched_files


def test_compaction_merges_small_files_in_partition_with_mostly_large_files(
    spark, stored
):
    large_df = table(
        spark, PACKETS, [packet(NOW, length=length) for length in range(5000)]
    ).coalesce(1)
    for df in (large_df, large_df, large_df, large_df.limit(1)):
        stored.append(df)
    file_bytes = 3 * max(entry.size for entry in stored.files()[NOW.date()])
    assert upkeep.compact(stored, NOW, file_bytes=file_bytes) == {}
    stored.append(large_df.limit(1))
    assert upkeep.compact(stored, NOW, file_bytes=file_bytes) == {NOW.date(): (5, 4)}
    assert stored.read().count() == 15_002


def append_files(packets_table, start_time, num_files, rows_per_file):
    """Append files with equal row counts to a date partition and return each row's (timestamp, length)."""
    rows = [
        (start_time + n * MINUTE, length)
        for n in range(num_files)
        for length in range(rows_per_file // 2)
    ] * 2
    with scoped_conf(
        packets_table.spark, {"spark.sql.files.maxRecordsPerFile": str(rows_per_file)}
    ):
        packets_table.append(
            table(
                packets_table.spark,
                PACKETS,
                [packet(time, length=size) for time, size in rows],
            ).coalesce(1)
        )
    return rows


def count_rows_per_file(packets_table, day):
    return sorted(
        count
        for _, count in collect_rows(
            packets_table.read([day]).groupBy("_metadata.file_path").count()
        )
    )


def test_compaction_splits_large_partition_across_tasks(spark, stored):
    rows = append_files(stored, NOW, 18, 1000) + append_files(
        stored, NOW - DAY, 3, 1000
    )
    file_bytes = 5 * max(entry.size for entry in stored.files()[NOW.date()])
    with scoped_conf(spark, LOW_OPEN_COST_CONF):
        file_counts = upkeep.compact(stored, NOW, file_bytes=file_bytes)
    assert count_rows_per_file(stored, NOW.date()) == [3000, 5000, 5000, 5000]
    assert file_counts == {NOW.date(): (18, 4), (NOW - DAY).date(): (3, 1)}
    assert_rows(stored.read().select("packet_timestamp", "length"), rows)


@pytest.mark.parametrize("table_format", FILE_FORMATS)
def test_compaction_copies_each_large_file_in_separate_task(
    spark, database, table_format
):
    format_database = Database(spark, database.name, table_format=table_format)
    packets_table = format_database.table(
        "packets", PACKETS, by_date("packet_timestamp")
    )
    hashed_lengths_df = spark.range(20_000).select(F.hash("id").alias("length"))
    large_df = (
        table(spark, PACKETS, [packet(NOW)])
        .drop("length")
        .crossJoin(hashed_lengths_df)
        .coalesce(1)
    )
    for _ in range(3):
        packets_table.append(large_df)
    rows = collect_rows(large_df, "packet_timestamp", "length") * 3 + append_files(
        packets_table, NOW, 2, 2
    )
    file_bytes = max(entry.size for entry in packets_table.files()[NOW.date()]) * 3 // 4
    with scoped_conf(spark, LOW_OPEN_COST_CONF):
        assert upkeep.compact(packets_table, NOW, file_bytes=file_bytes) == {
            NOW.date(): (5, 4)
        }
    assert count_rows_per_file(packets_table, NOW.date()) == [4, 20_000, 20_000, 20_000]
    assert_rows(packets_table.read().select("packet_timestamp", "length"), rows)


def test_compaction_merges_many_tiny_files_in_one_run(stored):
    rows = append_files(stored, NOW, 40, 2)
    assert upkeep.compact(stored, NOW) == {NOW.date(): (40, 1)}
    assert_rows(stored.read().select("packet_timestamp", "length"), rows)


def simulate_concurrent_append(target_table, df):
    """Simulate another writer appending rows just after a rewrite has read the table."""
    write_version = target_table.write_version

    def write_then_append(*args, **kwargs):
        folders = write_version(*args, **kwargs)
        target_table.append(df)
        return folders

    return patch.object(target_table, "write_version", write_then_append)


def test_compaction_skips_partition_with_concurrent_append(stored, load):
    stored.append(load)
    stored.append(load)
    with simulate_concurrent_append(
        stored, load.filter(F.col("packet_timestamp") == NOW)
    ):
        assert set(upkeep.compact(stored, NOW)) == {TIMES[3].date(), TIMES[5].date()}
    assert_times(stored, [*TIMES, *TIMES, NOW])
    assert not any(
        folder.endswith(str(NOW.date())) for folder in stored.retired_folders()
    )


def test_expiry_retains_rows_at_cutoff_and_deletes_no_files(stored, load):
    stored.append(load)
    with fail_on_nth_call(Table, "publish", 1), pytest.raises(SimulatedCrashError):
        upkeep.expire(stored, "packet_timestamp", NOW)
    for _ in range(2):
        upkeep.expire(stored, "packet_timestamp", NOW)
        assert_times(stored, [None, *TIMES[3:]])
    dropped_date, replaced_date, orphaned_date = (
        folder[-10:] for folder in stored.retired_folders()
    )
    assert (dropped_date, replaced_date, orphaned_date) == (
        "2024-01-22",
        "2024-01-24",
        "2024-01-24",
    )
    stored.append(load.filter(F.col("packet_timestamp") == TIMES[1]))
    assert_times(stored, [None, TIMES[1], *TIMES[3:]])


def test_new_catalog_recovers_existing_table_state(spark, database, stored, load):
    stored.append(load)
    stored.append(load)
    assert upkeep.compact(stored, NOW)
    stored.append(load)
    upkeep.expire(stored, "packet_timestamp", NOW)
    recovered_table = Database(spark, f"{database.name}_2", database.location).table(
        "packets", PACKETS, stored.partitioning
    )
    assert_times(recovered_table, [None, *TIMES[3:]] * 3)


def test_upsert_matches_null_keys_and_supports_deletes(spark, stored, load):
    stored.append(load.union(load))
    changes_df = table(
        spark,
        PACKETS,
        [packet(None, length=1), packet(NOW, length=0), packet(NOW - DAY, length=2)],
    )
    for _ in range(2):
        stored.upsert(changes_df, ["packet_timestamp"], keep=F.col("length") > 0)
        unchanged_rows = [(time, 100) for time in TIMES if time not in (None, NOW)]
        assert_rows(
            stored.read().select("packet_timestamp", "length"),
            [*unchanged_rows, *unchanged_rows, (None, 1), (NOW - DAY, 2)],
        )


def test_upsert_raises_on_concurrent_append_without_data_loss(stored, load):
    stored.append(load)
    with simulate_concurrent_append(stored, load), pytest.raises(ConcurrentWriteError):
        stored.upsert(load, ["packet_timestamp"])
    assert_times(stored, TIMES * 2)
    assert stored.retired_folders() == []


def test_append_writes_one_file_per_date_regardless_of_input_partitions(stored, load):
    stored.append(load.union(load).union(load))
    assert {len(files) for files in stored.files().values()} == {1}


def test_rerun_completes_interrupted_backfill(spark, database):
    stats = database.traffic_stats()
    window_starts = (utc_time("12:00"), utc_time("12:00") - DAY)
    stats.append(
        table(
            spark,
            TRAFFIC_STATS,
            [
                make_flow_minute(start, 1)
                for start in (*window_starts, *window_starts, NOW)
            ],
        )
    )
    packets_df = label_packets(
        table(spark, PACKETS, [packet(start) for start in window_starts])
    )
    with fail_on_nth_call(FileSystem, "make_folder", 2), pytest.raises(
        SimulatedCrashError
    ):
        upkeep.backfill(stats, packets_df)
    upkeep.backfill(stats, packets_df)
    assert_rows(
        stats.read().select("window_start", "total_bytes"),
        [(window_starts[0], 100), (window_starts[1], 100), (NOW, 1)],
    )


def test_downsampling_rerun_overwrites_only_affected_partitions(spark, database):
    upkeep.downsample(
        table(
            spark,
            TRAFFIC_STATS,
            [make_flow_minute(NOW - DAY, 1), make_flow_minute(NOW, 2)],
        ),
        database,
    )
    today_df = table(
        spark,
        TRAFFIC_STATS,
        [make_flow_minute(NOW, 20), make_flow_minute(NOW - HOUR, 300)],
    )
    hourly, daily = upkeep.downsample(today_df, database)
    assert_rows(hourly.read().select("total_bytes"), [(1,), (20,), (300,)])
    assert_rows(
        daily.read().select("total_bytes", "active_minutes"), [(1, 1), (320, 2)]
    )


@pytest.mark.parametrize(
    "seconds", [(), (0.000001, 30)], ids=["whole minutes", "starts within a minute"]
)
def test_downsampling_counts_distinct_window_starts(spark, database, seconds):
    noon = utc_time("12:00")
    pre_epoch = utc_time("23:00", "1969-12-31")
    window_starts = [noon + n * MINUTE for n in range(61)] + [
        noon + n * SECOND for n in seconds
    ]
    rows = [make_flow_minute(start, 1, src_ip=None) for start in window_starts]
    rows += [make_flow_minute(pre_epoch + n * MINUTE, None) for n in (0, 27, 59)] + [
        make_flow_minute(noon, 5, window_start=None)
    ]
    hourly, daily = upkeep.downsample(table(spark, TRAFFIC_STATS, rows * 2), database)
    columns = ("period_start", "active_minutes", "total_bytes")
    count = len(window_starts)
    expected_hourly = [
        (noon, count - 1, 2 * count - 2),
        (noon + HOUR, 1, 2),
        (pre_epoch, 3, None),
        (None, 0, 10),
    ]
    expected_daily = [
        (utc_time("00:00"), count, 2 * count),
        (pre_epoch - 23 * HOUR, 3, None),
        (None, 0, 10),
    ]
    assert_rows(hourly.read().select(*columns), expected_hourly)
    assert_rows(daily.read().select(*columns), expected_daily)
    assert hourly.retired_folders() == []


def test_downsampling_empty_input_preserves_history(spark, database):
    stats = database.traffic_stats()
    stats.append(table(spark, TRAFFIC_STATS, [make_flow_minute(NOW, 2)]))
    for df in (
        stats.read(),
        stats.read([]),
        stats.read([date(2000, 1, 1)]),
        stats.read().filter("total_bytes > 2"),
    ):
        for rollup_table in upkeep.downsample(df, database):
            assert collect_rows(rollup_table.read(), "total_bytes") == [(2,)]


def test_change_feed_delivers_rows_exactly_once_across_compactions(
    database, runner, stored, load
):
    def capture_changes(run_no):
        append_change_feed(
            stored, database, "downstream", runner.checkpoints, run_no=run_no
        )

    stored.append(load)
    capture_changes(1)
    stored.append(load)
    upkeep.compact(stored, NOW)
    stored.append(load)
    capture_changes(2)
    upkeep.compact(stored, NOW)
    capture_changes(3)
    expected = [(run_no, time, "insert") for run_no in (1, 2, 2) for time in TIMES]
    assert_rows(
        database.read("downstream").select("run_no", "packet_timestamp", "change_type"),
        expected,
    )


def test_interrupted_consumer_resumes_without_duplicates_and_replica_catches_up(
    spark, database, runner
):
    stats = database.traffic_stats()
    expired_time = NOW - 9 * DAY

    def capture_changes(run_no):
        return append_change_feed(
            stats, database, "changes", runner.checkpoints, FLOW_MINUTE_KEYS, run_no
        )

    stats.append(
        table(
            spark,
            TRAFFIC_STATS,
            [
                make_flow_minute(start, 1)
                for start in (expired_time, NOW - DAY, NOW, NOW)
            ],
        )
    )
    with fail_on_nth_call(FileSystem, "move", 2), pytest.raises(SimulatedCrashError):
        capture_changes(1)
    feed = capture_changes(1)
    with fail_on_nth_call(FileSystem, "write_text", 1), pytest.raises(
        SimulatedCrashError
    ):
        apply_changes(feed, database, "copy", runner.checkpoints)
    upkeep.backfill(
        stats, label_packets(table(spark, PACKETS, [packet(NOW), packet(NOW - HOUR)]))
    )
    upkeep.expire(stats, "window_start", NOW)
    for run_no in (2, 3):
        assert_rows(
            apply_changes(
                capture_changes(run_no), database, "copy", runner.checkpoints
            ).read(),
            collect_rows(stats.read()),
        )
    expected = [
        (1, "insert", start) for start in (expired_time, NOW - DAY, NOW, NOW)
    ] + [(2, "update_preimage", NOW)] * 2
    expected += [
        (2, "update_postimage", NOW),
        (2, "insert", NOW - HOUR),
        (2, "delete", expired_time),
    ]
    assert_rows(feed.read().select("run_no", "change_type", "window_start"), expected)


def spy_on(target, method_name):
    return patch.object(
        target, method_name, autospec=True, side_effect=getattr(target, method_name)
    )


def get_scanned_dates(read_spy, table_name):
    """Return the sorted partition dates for each recorded date-filtered read of the table."""
    call_args = (call.args for call in read_spy.mock_calls if len(call.args) > 1)
    return [
        sorted(dates)
        for source, dates in call_args
        if source.name.endswith(f".`{table_name}`")
    ]


def test_change_feed_reads_rewritten_partition_once_and_skips_shuffle_after_compaction(
    spark, database, runner
):
    stats = database.traffic_stats()
    expired_time = NOW - 9 * DAY
    dataframe_cls = type(stats.read())

    def profile_change_feed():
        with spy_on(Table, "read") as read_spy, spy_on(
            dataframe_cls, "checkpoint"
        ) as checkpoint_spy, spy_on(dataframe_cls, "join") as join_spy:
            append_change_feed(
                stats, database, "changes", runner.checkpoints, FLOW_MINUTE_KEYS
            )
        return (
            get_scanned_dates(read_spy, "traffic_stats"),
            checkpoint_spy.call_count,
            join_spy.call_count,
        )

    for _ in range(2):
        stats.append(
            table(
                spark,
                TRAFFIC_STATS,
                [make_flow_minute(expired_time), make_flow_minute(NOW)],
            )
        )
        feed = append_change_feed(
            stats, database, "changes", runner.checkpoints, FLOW_MINUTE_KEYS
        )
    for target_table in (feed, stats):
        assert upkeep.compact(target_table, NOW)
        assert profile_change_feed() == ([[NOW.date()]], 0, 0)
    upkeep.backfill(stats, label_packets(table(spark, PACKETS, [packet(NOW)])))
    assert profile_change_feed() == ([[NOW.date()]], 1, 1)
    upkeep.expire(stats, "window_start", NOW)
    assert profile_change_feed() == ([[expired_time.date()]], 1, 0)


def test_change_feed_matches_null_keys_and_emits_no_changes_for_identical_rewrite(
    spark, database, runner, stored
):
    def replicate_and_verify(run_no):
        feed = append_change_feed(
            stored,
            database,
            "changes",
            runner.checkpoints,
            ["packet_timestamp", "src_ip"],
            run_no,
        )
        assert_rows(
            apply_changes(feed, database, "copy", runner.checkpoints).read(),
            collect_rows(stored.read()),
        )

    stored.append(
        table(
            spark,
            PACKETS,
            [packet(None, src_ip=None, length=None), packet(None, length=1)] * 2,
        )
    )
    with spy_on(type(stored.read()), "distinct") as distinct_spy:
        replicate_and_verify(1)
    removed_rows_scan = (
        distinct_spy.call_args.args[0]
        ._jdf.queryExecution()
        .sparkPlan()
        .collectLeaves()
        .head()
    )
    assert "change_type" in removed_rows_scan.metadata().apply("PushedFilters")
    for run_no in (2, 3):
        stored.replace(
            table(
                spark,
                PACKETS,
                [
                    packet(None, src_ip=None, length=2),
                    packet(None, src_ip="", length=3),
                ],
            )
        )
        replicate_and_verify(run_no)
    expected = [
        (1, "insert", None),
        (1, "insert", 1),
        (2, "update_preimage", None),
        (2, "delete", 1),
    ] * 2
    expected += [(2, "update_postimage", 2), (2, "insert", 3)]
    assert_rows(
        database.read("changes").select("run_no", "change_type", "length"), expected
    )


def test_replication_counts_rows_only_in_reported_partitions(spark, tmp_path):
    window_starts = (NOW - WEEK - MINUTE, NOW - WEEK, NOW)
    query_name = "replicate_traffic_stats"
    write_table(
        tmp_path / "flow_minutes.parquet",
        TRAFFIC_STATS,
        [make_flow_minute(start) for start in window_starts],
    )
    write_table(tmp_path / "packets.parquet", PACKETS, [packet(NOW)])
    with spy_on(Table, "read") as read_spy:
        result_df = named_queries()[query_name](
            spark, str(tmp_path), work_dir=str(tmp_path / "work")
        )
    assert_matches_sql(result_df, str(tmp_path), sql_of(query_name))
    first_date = window_starts[0].date()
    last_date = NOW.date()
    assert get_scanned_dates(read_spy, "traffic_stats_copy") == [
        [first_date, last_date],
        [last_date],
        [],
        [first_date],
    ]
    resumed_df = named_queries()[query_name](
        spark, str(tmp_path), work_dir=str(tmp_path / "work")
    )
    assert collect_rows(
        resumed_df.filter("run_no = 4"), "event_date", "row_count", "copy_rows"
    ) == [(first_date, 1, 1)]


def test_rejects_existing_table_with_incompatible_schema_or_format(database, stored):
    with pytest.raises(ValueError, match="other columns"):
        database.table("packets", TRAFFIC_STATS, by_date("window_start"))
    Path(stored.location.removeprefix("file:"), "_spark_metadata").mkdir()
    with pytest.raises(ValueError, match="its own format"):
        database.table("packets", PACKETS, stored.partitioning)


def test_views_match_report_functions(spark, database):
    data_dir = get_data_dir("sf0.01")
    packets_df = label_packets(read_table(spark, data_dir, "packets")).withColumn(
        "processing_time", F.lit(NOW)
    )
    database.raw_packets().append(packets_df)
    database.traffic_stats().append(read_table(spark, data_dir, "flow_minutes"))
    publish_views(database, NOW)
    for view in publish_views(database, NOW):
        expected_df = named_queries()[view](spark, data_dir)
        assert database.read(view).dtypes == expected_df.dtypes
        assert_rows(database.read(view), collect_rows(expected_df))


def test_views_use_current_time_and_prune_partitions(spark, database):
    stats = database.traffic_stats()
    month_ago = as_utc() - 30 * DAY
    publish_views(database)
    stats.append(
        table(
            spark,
            TRAFFIC_STATS,
            [make_flow_minute(as_utc(), 5), make_flow_minute(month_ago, 7)],
        )
    )
    for entry in stats.files_in(stats.folder_of(month_ago.date())):
        # Deliberately corrupt the file so the query fails unless this partition is pruned.
        Path(entry.path.removeprefix("file:")).write_bytes(bytes(entry.size))
    assert collect_rows(database.read("top_talkers_by_volume"), "total_bytes") == [(5,)]
