"""Change data capture (CDC): a feed of a table's changes since the last run, and a replica maintained from it.

No writer support is needed. A consumer's checkpoint is a manifest of the files it has seen. In append-only date
partitions, rows from new files become inserts. Rewritten partitions are diffed against their history in the feed,
which detects changes from backfills or retention and emits nothing for compaction. An interrupted run leaves files
that are missing from the manifest, so the next run also diffs those partitions and emits no duplicates.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from wirefold.operators.columns import alias_columns, repeat_rows
from wirefold.operators.joins import join_summary
from wirefold.session import checkpoint_with_metric
from wirefold.storage.files import FileSystem, parent_path
from wirefold.storage.tables import CatalogTable, Database, Partition, Table

_FEED_COLUMNS = [
    StructField("change_type", StringType()),
    StructField("run_no", IntegerType()),
]


class _SourceChanges(NamedTuple):
    """Files appended to a source, and the date partitions that may have changes other than appends.

    ``edited_dates`` is the subset of ``changed_dates`` that were dropped, or rewritten other than by compaction.
    """

    added_files: list[str]
    changed_dates: list[Partition]
    edited_dates: list[Partition]


def _list_data_files(table: CatalogTable) -> set[str]:
    """Return the data file paths of a plain file table, or an empty set for formats that manage their own files."""
    return (
        {entry.path for files in table.files().values() for entry in files}
        if isinstance(table, Table)
        else set()
    )


@contextmanager
def _pending_changes(
    source: CatalogTable, target: Table, folder: str
) -> Iterator[_SourceChanges]:
    """Yield the ``source`` changes not yet applied to ``target``. On success, advance the checkpoint in ``folder``."""

    def parse_partition(path: str) -> Partition:
        return source.partitioning.parse(parent_path(path))

    filesystem = FileSystem(source.spark, folder)
    seen_files = {
        path
        for manifest in filesystem.find(folder, "*.txt")[-1:]
        for path in filesystem.read_text(manifest.path).splitlines()
    }
    source_files = _list_data_files(source)
    target_files = _list_data_files(target)
    changed_dates = set(
        map(parse_partition, (seen_files - source_files) ^ target_files)
    )
    for table in (source, target):
        table.spark.catalog.refreshTable(table.name)
    if not isinstance(source, Table):
        changed_dates |= {
            *target.partitions(),
            *(
                day
                for (day,) in source.read().select("event_date").distinct().collect()
            ),
        }
    removed_counts = Counter(
        parse_partition(path)
        for path in seen_files - source_files
        if path.startswith(f"{source.location}/")
    )
    current_counts = Counter(map(parse_partition, source_files))
    # Compaction reduces a partition's file count, but never to zero.
    edited_dates = [
        day
        for day in changed_dates
        if removed_counts[day] and not 0 < current_counts[day] < removed_counts[day]
    ]
    pending = _SourceChanges(
        sorted(
            path
            for path in source_files - seen_files
            if parse_partition(path) not in changed_dates
        ),
        list(changed_dates),
        edited_dates,
    )
    yield pending
    if any(pending):
        filesystem.write_text(
            f"{folder}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}.txt",
            "\n".join(source_files | _list_data_files(target)),
        )


def _row_count_delta() -> Column:
    """Return +1 for change records that add a row and -1 for those that remove one."""
    return F.when(F.col("change_type").isin("insert", "update_postimage"), 1).otherwise(
        -1
    )


def _diff_changed_partitions(
    source: CatalogTable, feed: Table, pending: _SourceChanges, keys: Sequence[str]
) -> list[DataFrame]:
    """Diff the changed source partitions against the state recorded in the feed and return any change records."""
    columns = source.schema.fieldNames()
    delta = F.col("gain")

    def read_row_deltas(partitions: list[Partition]) -> DataFrame:
        negated_feed_df = feed.read(partitions).select(
            *columns, "event_date", (-_row_count_delta()).alias("gain")
        )
        return (
            source.read(partitions)
            .withColumn("gain", F.lit(1))
            .unionByName(negated_feed_df)
        )

    # Checksums avoid shuffling the rows of partitions that were only compacted. For edited ones they just add a scan.
    dates_to_check = [
        day for day in pending.changed_dates if day not in pending.edited_dates
    ]
    row_hash = F.xxhash64(*columns, *map(F.isnull, columns)).cast("decimal(20)")
    checksums = (
        read_row_deltas(dates_to_check)
        .groupBy("event_date")
        .agg(F.sum(row_hash * delta))
        .collect()
        if dates_to_check
        else []
    )
    dates_to_diff = pending.edited_dates + [
        day for day, checksum in checksums if checksum
    ]
    if not dates_to_diff:
        return []
    diff_df = (
        read_row_deltas(dates_to_diff)
        .groupBy(*columns)
        .agg(F.sum(delta).alias("gain"))
        .filter(delta != 0)
    )
    has_deletes_and_inserts = (F.min(delta) < 0) & (F.max(delta) > 0)
    diff_df, may_have_updates = checkpoint_with_metric(diff_df, has_deletes_and_inserts)
    is_update = F.lit(False)
    if keys and may_have_updates:
        diff_df = join_summary(
            diff_df,
            diff_df.groupBy(*keys)
            .agg(has_deletes_and_inserts.alias("both"))
            .filter("both"),
            keys,
            "left",
        )
        is_update = F.col("both").isNotNull()
    postimage = F.when(is_update, "update_postimage")
    preimage = F.when(is_update, "update_preimage")
    change_type = F.when(delta > 0, postimage.otherwise("insert")).otherwise(
        preimage.otherwise("delete")
    )
    return [
        repeat_rows(diff_df, F.abs(delta)).select(
            *columns, change_type.alias("change_type")
        )
    ]


def append_change_feed(
    source: CatalogTable,
    database: Database,
    name: str,
    checkpoint_dir: str,
    keys: Sequence[str] = (),
    run_no: int | None = None,
) -> Table:
    """Append the changes since the last run, as full rows, to the feed table ``name`` and return that table.

    ``change_type`` is 'insert' or 'delete', or 'update_preimage' and 'update_postimage' when the same ``keys`` have
    both deletes and inserts. The feed table also serves as the consumer's state, so nothing else may modify it.
    """
    feed = database.table(
        name, StructType([*source.schema, *_FEED_COLUMNS]), source.partitioning
    )
    with _pending_changes(source, feed, f"{checkpoint_dir}/{name}") as pending:
        change_dfs = _diff_changed_partitions(source, feed, pending, keys)
        if pending.added_files:
            inserts_df = source.read_files(pending.added_files)
            change_dfs.append(
                inserts_df.select(
                    *source.schema.fieldNames(),
                    *alias_columns(change_type=F.lit("insert")),
                )
            )
        if change_dfs:
            feed.append(
                reduce(DataFrame.union, change_dfs).withColumn("run_no", F.lit(run_no))
            )
    return feed


def apply_changes(
    feed: Table, database: Database, name: str, checkpoint_dir: str
) -> Table:
    """Update the replica table ``name`` using only the change feed, and return the replica.

    Inserts are appended. Partitions with deletes or updates are rebuilt from their net changes.
    """
    schema = StructType(feed.schema.fields[: -len(_FEED_COLUMNS)])
    row_count = F.col("copies")
    replica = database.table(name, schema, feed.partitioning)
    with _pending_changes(feed, replica, f"{checkpoint_dir}/{name}") as pending:
        stale_dates = set(pending.changed_dates)
        if pending.added_files:
            # This form of the predicate is pushed down to the scan, which then skips insert-only files.
            removals_df = feed.read_files(pending.added_files).filter(
                F.col("change_type").isin("delete", "update_preimage")
            )
            stale_dates |= {
                day for (day,) in removals_df.select("event_date").distinct().collect()
            }
        if insert_files := [
            path
            for path in pending.added_files
            if feed.partitioning.parse(parent_path(path)) not in stale_dates
        ]:
            replica.append(feed.read_files(insert_files))
        if stale_dates:
            counts_df = (
                feed.read(list(stale_dates))
                .groupBy(*schema.fieldNames())
                .agg(F.sum(_row_count_delta()).alias("copies"))
            )
            replica.replace(
                repeat_rows(counts_df.filter(row_count > 0), row_count),
                emptied=list(stale_dates),
            )
    return replica
