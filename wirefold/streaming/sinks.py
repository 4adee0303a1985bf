"""Idempotent sinks for streaming queries. Retrying a failed batch never duplicates stored rows."""

from collections.abc import Callable, Iterator, Sequence
from datetime import date, timedelta
from itertools import pairwise
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wirefold.functions.times import (
    DAY,
    SECOND,
    floor_div,
    to_micros,
    add_duration,
    time_bucket_index,
)
from wirefold.operators.columns import any_of
from wirefold.session import cached
from wirefold.storage.tables import CatalogTable, Table
from wirefold.streaming.runner import Sink

_TIME_BUCKET_SIZE = 10 * SECOND
_MAX_TIME_RANGES = 128


class Appendable(Protocol):
    """A table, warehouse table or topic that supports idempotent appends keyed by load ID."""

    def append_once(self, df: DataFrame, load_id: str) -> bool:
        """Append ``df`` unless ``load_id`` is already committed. Return whether ``df`` was evaluated."""

    def forget_load(self, load_id: str) -> None:
        """Signal that ``load_id`` will not be retried."""


def append_batch(target: Appendable, df: DataFrame, batch_id: int) -> bool:
    """Append a micro-batch idempotently from within ``foreachBatch``. Return whether ``df`` was evaluated."""
    # The query ID is stored in the checkpoint, so it survives restarts and changes when batch IDs reset.
    query_id = df.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    if query_id is None:
        raise RuntimeError(
            "append_batch must be called on the thread of a streaming query"
        )
    target.forget_load(f"{query_id}-{batch_id - 1}")
    return target.append_once(df, f"{query_id}-{batch_id}")


def _merge_bucket_ranges(buckets: Sequence[int]) -> Iterator[tuple[int, int]]:
    """Merge sorted bucket indices into inclusive ranges, combining the closest ranges if there are too many."""
    gaps = sorted(
        (right - left, left, right)
        for left, right in pairwise(buckets)
        if right > left + 1
    )
    splits = sorted(gap[1:] for gap in gaps[-_MAX_TIME_RANGES:])
    return zip(
        [*buckets[:1], *(right for _, right in splits)],
        [*(left for left, _ in splits), *buckets[-1:]],
    )


def read_nearby_rows(
    table: Table, df: DataFrame, time_column: str, margin: timedelta
) -> DataFrame:
    """Read the stored rows within ``margin`` of any timestamp in ``df``. The result may include some extra rows.

    The table must be date-partitioned on ``time_column``, with files sorted by it. The scan is pruned to the ten-second
    buckets that ``df`` covers, so a late packet adds only its own bucket rather than all the hours since.
    """
    buckets_per_day = DAY // _TIME_BUCKET_SIZE
    partition_dates = {
        (day - date(1970, 1, 1)).days: day
        for day in table.partitions()
        if day is not None
    }
    bucket_index = F.explode(
        F.sequence(
            *(
                time_bucket_index(add_duration(time_column, offset), _TIME_BUCKET_SIZE)
                for offset in (-margin, margin)
            )
        )
    )
    buckets_df = (
        df.select(bucket_index.alias("slot"))
        .filter(floor_div(F.col("slot"), buckets_per_day).isin(list(partition_dates)))
        .distinct()
    )
    buckets = (
        sorted(bucket for (bucket,) in buckets_df.collect()) if partition_dates else []
    )
    time_ranges = [
        (
            first * to_micros(_TIME_BUCKET_SIZE),
            (last + 1) * to_micros(_TIME_BUCKET_SIZE),
        )
        for first, last in _merge_bucket_ranges(buckets)
    ]
    range_filters = [
        F.expr(
            f"{time_column} >= timestamp_micros({start}) AND {time_column} < timestamp_micros({end})"
        )
        for start, end in time_ranges
    ]
    return table.read(
        list({partition_dates[bucket // buckets_per_day] for bucket in buckets})
    ).filter(any_of(range_filters))


def foreach_batch_sink(process_batch: Callable[[DataFrame, int], None]) -> Sink:
    """Return a sink that calls ``process_batch`` with each micro-batch and its ID."""
    return lambda writer: writer.foreachBatch(process_batch).start()


def _force_evaluation(df: DataFrame) -> None:
    """Evaluate a batch with a no-op write, because a stateful query only commits state when the batch is evaluated."""
    df.write.format("noop").mode("append").save()


def append_to(target: Appendable) -> Sink:
    """Return a sink that appends every row to ``target`` exactly once."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not append_batch(target, batch_df, batch_id):
            _force_evaluation(batch_df)

    return foreach_batch_sink(process_batch)


def quarantine_sink(reason: Column, target: Appendable, quarantine: Appendable) -> Sink:
    """Return a sink that routes rows with a null ``reason`` to ``target``, and the rest to ``quarantine`` with it."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.withColumn("reason", reason)) as validated_df:
            was_evaluated = append_batch(
                quarantine, validated_df.filter(F.col("reason").isNotNull()), batch_id
            )
            was_evaluated |= append_batch(
                target, validated_df.filter(F.col("reason").isNull()), batch_id
            )
            if not was_evaluated:
                _force_evaluation(validated_df)

    return foreach_batch_sink(process_batch)


def table_sink(table: CatalogTable) -> Sink:
    """Return a sink that appends to a plain file table, or uses the streaming writer of a format such as ``delta``."""
    if isinstance(table, Table):
        return append_to(table)
    return (
        lambda writer: writer.format(table.table_format)
        .partitionBy(table.partitioning.column)
        .toTable(table.name)
    )


def console_sink(truncate: bool = False, num_rows: int = 20) -> Sink:
    """Return a sink that prints the first ``num_rows`` rows of each micro-batch."""
    return (
        lambda writer: writer.format("console")
        .options(truncate=truncate, numRows=num_rows)
        .start()
    )
