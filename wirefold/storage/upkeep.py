"""Scheduled maintenance for date-partitioned tables: compaction, retention, backfill and downsampling.

Each job is safe to interrupt and rerun because every date partition is updated atomically.
"""

import logging
from datetime import datetime, timedelta
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirefold.functions.times import MINUTE, WEEK, as_utc, floor_time
from wirefold.operators.rollup import flow_days, flow_hours, flow_minutes
from wirefold.schemas import FLOW_MINUTE_KEYS
from wirefold.session import observe_metrics, scoped_conf
from wirefold.storage.tables import Database, Partition, Table, by_date

logger = logging.getLogger(__name__)

RETENTION = timedelta(hours=168)


class FileCounts(NamedTuple):
    """The number of data files in a partition before and after compaction."""

    before: int
    after: int


def compact(
    table: Table,
    now: datetime | None = None,
    period: timedelta = WEEK,
    file_bytes: int = 128 << 20,
) -> dict[Partition, FileCounts]:
    """Compact small files in partitions dated ``now - period`` or later, and return file counts for those changed.

    Every partition with more than one small file is eligible. Each task merges at most ``file_bytes`` of input,
    regardless of partition size, and no shuffle is needed. Large files are copied too, so that the partition can be
    swapped atomically. A partition is skipped if rows were appended to it during compaction.
    """
    start_date = (as_utc(now) - period).date()
    files_before = table.files(
        day for day in table.partitions() if day is not None and day >= start_date
    )
    small_files_by_date, large_files = [], []
    for files in files_before.values():
        small_files = [entry.path for entry in files if entry.size < file_bytes / 4]
        if len(small_files) > 1:
            small_files_by_date.append(small_files)
            large_files += [
                entry.path for entry in files if entry.size >= file_bytes / 4
            ]
    if not small_files_by_date:
        return {}

    # Bin-pack files into tasks by size only, regardless of the number of files or idle cores.
    bin_packing_conf = {
        "spark.sql.files.maxPartitionBytes": str(file_bytes),
        "spark.sql.files.openCostInBytes": "0",
        "spark.sql.files.minPartitionNum": "1",
    }
    # Scan each date separately so that each task reads a single date and writes a single file.
    small_files_df = reduce(DataFrame.union, map(table.read_files, small_files_by_date))
    with scoped_conf(table.spark, bin_packing_conf):
        folders = table.write_version(
            small_files_df,
            rebalance=False,
            copied=large_files,
            split_bytes=4 * file_bytes,
        )

    compacted = {}
    for day, folder in folders.items():
        counts = FileCounts(len(files_before[day]), len(table.files_in(folder)))
        if counts.after < counts.before and table.files([day]) == {
            day: files_before[day]
        }:
            table.publish({day: folder})
            compacted[day] = counts
            logger.info(
                "Compacted %s of %s from %d files to %d", day, table.name, *counts
            )
    table.discard_unpublished()
    return compacted


def expire(
    table: Table,
    time_column: str,
    now: datetime | None = None,
    retention: timedelta = RETENTION,
) -> None:
    """Delete rows whose event time is older than ``retention``. Rows with a null event time are kept.

    Fully expired partitions are dropped without being read; only the partition containing the cutoff is rewritten.
    """
    cutoff = as_utc(now) - retention
    dates = [day for day in table.partitions() if day is not None]
    table.drop(day for day in dates if day < cutoff.date())
    if cutoff.date() in dates:
        table.spark.catalog.refreshTable(table.name)
        df = table.read([cutoff.date()])
        is_expired = F.col(time_column) < cutoff
        if not df.filter(is_expired).isEmpty():
            table.replace(df.filter(~is_expired), emptied=[cutoff.date()])


def filter_closed_minutes(packets_df: DataFrame, stats_table: Table) -> DataFrame:
    """Return the packets in minute windows that the streaming rollup has closed, which are safe to backfill.

    The rollup closes windows in order, so the latest stored window is the cutoff. Later windows may still be open in
    its checkpoint, and backfilling them would create duplicates.
    """
    latest_date = sorted(day for day in stats_table.partitions() if day is not None)[
        -1:
    ]
    cutoff = (
        stats_table.read(latest_date).agg(F.max("window_end")).toArrow()[0][0].as_py()
    )
    logger.info(
        "Minutes from %s on are left to the stream, which has not closed them",
        cutoff or "the start",
    )
    return packets_df.filter(
        F.col("packet_timestamp") < F.lit(cutoff).cast("timestamp")
    )


def backfill(
    stats_table: Table, packets_df: DataFrame, now: datetime | None = None
) -> None:
    """Recompute per-minute flow stats from labelled packets, including late data, and upsert into ``stats_table``.

    Each recomputed row is timestamped with ``now`` and replaces the existing rows for its minute and flow rather than
    adding to them.
    """
    stats_table.upsert(flow_minutes(packets_df, now=now), FLOW_MINUTE_KEYS)


def downsample(stats_df: DataFrame, database: Database) -> tuple[Table, Table]:
    """Roll up full days of per-minute flow stats into the hourly and daily tables, overwriting those dates in both.

    The rollup assumes that windows are minute-aligned and verifies this during the read. If any are not, the hourly
    aggregates are recomputed without that assumption before anything is published.
    """
    is_misaligned = F.col("window_start") != floor_time("window_start", MINUTE)
    observed_df, observation = observe_metrics(
        stats_df, off_minute=F.count_if(is_misaligned)
    )
    hourly_df = flow_hours(observed_df, whole_minutes=True)
    hourly_table = database.table(
        "traffic_hours", hourly_df.schema, by_date("period_start")
    )
    daily_table = database.table(
        "traffic_days", hourly_df.schema, by_date("period_start")
    )
    folders = hourly_table.write_version(hourly_df)
    if folders and observation.get["off_minute"]:
        logger.info(
            "%(off_minute)d rows do not start on the minute, so the hours are condensed again",
            observation.get,
        )
        hourly_table.discard_unpublished()
        folders = hourly_table.write_version(flow_hours(stats_df))
    hourly_table.publish(folders)
    daily_table.replace(flow_days(hourly_table.read(list(folders))))
    return hourly_table, daily_table
