"""Producers that encode captured frames as wire records and publish them to the packet topic."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wirefold.operators.frames import extract_headers, to_packets
from wirefold.operators.wire import encode_records
from wirefold.sources.captures import CaptureFolder
from wirefold.sources.topics import Topic
from wirefold.streaming.runner import QueryRunner
from wirefold.streaming.status import ProgressHistory

logger = logging.getLogger(__name__)

FRAME_COUNTS = "frame_counts"


class CaptureReport(NamedTuple):
    """Frame and error counts from processing capture files."""

    frames: int
    rejected_frames: int
    damaged_files: int


def _encode_messages(headers: DataFrame, keep: Column | None) -> DataFrame:
    packets = to_packets(headers if keep is None else headers.filter(keep))
    return encode_records(packets).select(F.col("message_value").alias("value"))


def publish_captures(
    captures: CaptureFolder, topic: Topic, keep: Column | None = None
) -> CaptureReport:
    """Publish all valid frames that match the ``keep`` filter from a folder of capture files."""
    file_counts = Observation()
    frame_counts = Observation()
    topic.publish(
        _encode_messages(
            extract_headers(captures.frames(file_counts), frame_counts), keep
        )
    )
    report = CaptureReport(**frame_counts.get, **file_counts.get)
    logger.info(
        "Read %d frames and dropped %d of them as damaged; %d files were damaged or unreadable",
        *report
    )
    return report


def start_publishing_frames(
    frames: DataFrame,
    topic: Topic,
    runner: QueryRunner,
    keep: Column | None = None,
    limit: int | None = None,
) -> StreamingQuery:
    """Publish a stream's valid frames that match the ``keep`` filter, up to ``limit`` in total."""
    records = _encode_messages(extract_headers(frames, FRAME_COUNTS), keep)
    return runner.start(
        "frames_to_topic",
        records if limit is None else records.limit(limit),
        topic.sink(),
    )


def count_rejected_frames(query: StreamingQuery, history: ProgressHistory) -> int:
    """Log and return the number of malformed frames dropped by a publishing query."""
    batch_metrics = (
        progress.observedMetrics.get(FRAME_COUNTS)
        for progress in history.batches(query)
    )
    rejected_count = sum(
        metrics["rejected_frames"] for metrics in batch_metrics if metrics
    )
    logger.info("Dropped %d damaged frames", rejected_count)
    return rejected_count
