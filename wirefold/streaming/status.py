"""Report streaming query status and progress as a DataFrame or as log messages."""

import logging
import threading
from collections import defaultdict
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from uuid import UUID

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryProgress,
)

from wirefold.operators.columns import conform, alias_columns
from wirefold.schemas import CONSUMER_COMMITS
from wirefold.storage.files import glob_escape

logger = logging.getLogger(__name__)

_LAST_EVENT_SECONDS = 60
_REPORT_SCHEMA = """
    query_name string, is_active boolean, status string, failure string, batch_id long, started_at timestamp,
    duration_ms long, input_rows long, input_rows_per_second double, processed_rows_per_second double,
    watermark timestamp, state_rows long, state_bytes long, dropped_as_late long
"""


def _extract_progress_metrics(progress: StreamingQueryProgress) -> dict[str, object]:
    watermark = progress.eventTime.get("watermark")
    state_operators = progress.stateOperators
    return {
        "batch_id": progress.batchId,
        "started_at": datetime.fromisoformat(progress.timestamp),
        "duration_ms": progress.batchDuration,
        "input_rows": progress.numInputRows,
        "input_rows_per_second": float(progress.inputRowsPerSecond),
        "processed_rows_per_second": float(progress.processedRowsPerSecond),
        "watermark": datetime.fromisoformat(watermark) if watermark else None,
        "state_rows": sum(operator.numRowsTotal for operator in state_operators),
        "state_bytes": sum(operator.memoryUsedBytes for operator in state_operators),
        "dropped_as_late": sum(
            operator.numRowsDroppedByWatermark for operator in state_operators
        ),
    }


class ProgressHistory(StreamingQueryListener):
    """Listener that records the progress of every micro-batch, since a query retains only the last 100."""

    def __init__(self) -> None:
        self._batches: dict[str, dict[int, StreamingQueryProgress]] = defaultdict(dict)
        self._arrival = threading.Condition()

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        """Do nothing; a newly started query has no progress to record."""

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        """Record the batch's progress and notify waiting threads."""
        with self._arrival:
            self._batches[str(event.progress.runId)][
                event.progress.batchId
            ] = event.progress
            self._arrival.notify_all()

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        """Do nothing; progress history is retained after a query terminates."""

    def batches(self, query: StreamingQuery) -> list[StreamingQueryProgress]:
        """Return the progress of a query's completed batches, waiting for any pending listener events."""
        completed_ids = {
            progress.batchId
            for progress in query.recentProgress
            if "addBatch" in progress.durationMs
        }
        with self._arrival:
            progress_by_batch = self._batches[query.runId]
            if not self._arrival.wait_for(
                lambda: completed_ids <= progress_by_batch.keys(), _LAST_EVENT_SECONDS
            ):
                raise TimeoutError(f"The progress of {query.name} did not arrive")
            return list(progress_by_batch.values())


@contextmanager
def recorded_progress(spark: SparkSession) -> Iterator[ProgressHistory]:
    """Record the progress of every micro-batch while the context is active."""
    history = ProgressHistory()
    spark.streams.addListener(history)
    try:
        yield history
    finally:
        spark.streams.removeListener(history)


def status_report(
    spark: SparkSession,
    history: ProgressHistory,
    queries: Mapping[str, StreamingQuery] | None = None,
) -> DataFrame:
    """Return one row per micro-batch of each query, defaulting to all active queries.

    A query with no completed batches gets a single status-only row. ``dropped_as_late`` counts the
    partially aggregated rows dropped by the watermark, each of which represents one or more packets.
    """
    if queries is None:
        queries = {query.name or query.id: query for query in spark.streams.active}
    rows = []
    for name, query in queries.items():
        exception = query.exception()
        status = {
            "query_name": name,
            "is_active": query.isActive,
            "status": query.status["message"],
            "failure": str(exception) if exception else None,
        }
        rows += [
            status | _extract_progress_metrics(progress)
            for progress in history.batches(query)
        ] or [status]
    return spark.createDataFrame(rows, _REPORT_SCHEMA)


def checkpoint_commits(spark: SparkSession, checkpoint_root: str) -> DataFrame:
    """Read the committed Kafka offsets of the queries under ``checkpoint_root`` as ``consumer_commits`` rows.

    Streaming queries do not join a consumer group, so the broker cannot report their lag. A checkpoint has one
    file of end offsets per batch, and a file of the same name under ``commits`` once that batch completes.
    """

    def read_checkpoint_log(log_name: str) -> DataFrame:
        path_col = "_metadata.file_path"
        return spark.read.text(f"{glob_escape(checkpoint_root)}/*/{log_name}").select(
            "value",
            *alias_columns(
                consumer_group=F.regexp_extract(
                    path_col, f"([^/]+)/{log_name}/[^/]+$", 1
                ),
                batch="_metadata.file_name",
                committed_at="_metadata.file_modification_time",
            ),
        )

    # A Kafka source's line in the offset log maps its topic to the next offset of each partition.
    topic_offsets = F.map_values(
        F.from_json("value", "map<string, map<string, bigint>>")
    )
    return (
        read_checkpoint_log("offsets")
        .drop("committed_at")
        .join(
            read_checkpoint_log("commits").drop("value").distinct(),
            ["consumer_group", "batch"],
        )
        .select(
            "*",
            F.explode(F.get(topic_offsets, 0)).alias(
                "kafka_partition", "committed_offset"
            ),
        )
        .transform(conform, CONSUMER_COMMITS)
    )


class _ProgressLogger(StreamingQueryListener):
    def __init__(self) -> None:
        self.endings: dict[UUID, threading.Event] = {}

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        self.endings[event.runId] = threading.Event()
        logger.info("Started %s as %s", event.name, event.id)

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        metrics = _extract_progress_metrics(event.progress)
        for observed_metrics in event.progress.observedMetrics.values():
            metrics |= observed_metrics.asDict()
        logger.info(
            "%s %s",
            event.progress.name,
            " ".join(f"{key}={value}" for key, value in metrics.items()),
        )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if event.exception:
            logger.error("Query %s failed: %s", event.id, event.exception)
        else:
            logger.info("Query %s stopped", event.id)
        if event.runId in self.endings:
            self.endings[event.runId].set()


@contextmanager
def logged_progress(spark: SparkSession) -> Iterator[None]:
    """Log progress and observed metrics for every micro-batch of every query while the context is active."""
    listener = _ProgressLogger()
    spark.streams.addListener(listener)
    try:
        yield
    finally:
        # Listener events are asynchronous, so wait for each stopped query's termination event, which arrives last.
        active_run_ids = {query.runId for query in spark.streams.active}
        for run_id, termination_event in list(listener.endings.items()):
            if str(run_id) not in active_run_ids:
                termination_event.wait(_LAST_EVENT_SECONDS)
        spark.streams.removeListener(listener)
