"""Kafka-backed and folder-backed packet topics. Both are read with the :data:`wirefold.schemas.MESSAGES` schema."""

import math
import re
import time
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirefold.functions.times import as_utc
from wirefold.operators.columns import alias_columns
from wirefold.schemas import MESSAGES
from wirefold.storage.files import (
    FileSystem,
    StagingArea,
    file_stream,
    glob_escape,
    basename,
    write_files,
)
from wirefold.streaming.runner import Sink
from wirefold.streaming.sinks import append_to

DEFAULT_TOPIC = "network-packets"
KAFKA_FORMAT = "kafka"
_SEGMENT_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

# Starting position of a new stream: "earliest", "latest" or an arrival timestamp. A checkpoint takes precedence.
StartPosition = str | datetime


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector; ``options`` are passed to it, e.g. for authentication."""

    spark: SparkSession
    servers: str
    name: str = DEFAULT_TOPIC
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def reader_options(
        self, start: StartPosition = "earliest", batch_size: int | None = None
    ) -> dict[str, str]:
        """Return the Kafka source options. The reader does not join a consumer group or commit offsets."""
        options = {"kafka.bootstrap.servers": self.servers, "subscribe": self.name}
        # Without this, decoding parallelism would be limited to the number of Kafka partitions.
        options["minPartitions"] = str(self.spark.sparkContext.defaultParallelism)
        if isinstance(start, datetime):
            options["startingTimestamp"] = str(int(as_utc(start).timestamp() * 1000))
            options["startingOffsetsByTimestampStrategy"] = "latest"
        else:
            options["startingOffsets"] = start
        if batch_size is not None:
            options["maxOffsetsPerTrigger"] = str(batch_size)
        return options | dict(self.options)

    def writer_options(self) -> dict[str, str]:
        """Return the Kafka sink options."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.compression.type": "gzip",
        }
        return options | dict(self.options)

    def read(self) -> DataFrame:
        """Read all messages retained in the topic."""
        return from_kafka_records(
            self.spark.read.format(KAFKA_FORMAT).options(**self.reader_options()).load()
        )

    def stream(
        self, start: StartPosition = "latest", batch_size: int | None = None
    ) -> DataFrame:
        """Stream messages from ``start``, with at most ``batch_size`` per micro-batch."""
        reader = self.spark.readStream.format(KAFKA_FORMAT).options(
            **self.reader_options(start, batch_size)
        )
        return from_kafka_records(reader.load())

    def publish(self, df: DataFrame) -> None:
        """Publish each row's ``value`` as an unkeyed, gzip-compressed message."""
        df.select("value").write.format(KAFKA_FORMAT).options(
            **self.writer_options()
        ).mode("append").save()

    def sink(self) -> Sink:
        """Return a streaming sink with at-least-once delivery. Retries can produce duplicates."""
        return (
            lambda writer: writer.format(KAFKA_FORMAT)
            .options(**self.writer_options())
            .start()
        )


def from_kafka_records(df: DataFrame) -> DataFrame:
    """Rename and cast the Kafka connector's columns to match the ``MESSAGES`` schema."""
    return df.select(
        *alias_columns(
            kafka_offset="offset",
            kafka_partition=F.col("partition").cast("long"),
            topic="topic",
            kafka_timestamp="timestamp",
            message_key="key",
            message_value="value",
        )
    )


class FolderTopic:
    """A topic stored as gzip-compressed Parquet segments in a folder, for deployments and replays without a broker.

    Each segment contains at most ``segment_size`` messages, and micro-batches consist of whole segments.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        name: str = DEFAULT_TOPIC,
        segment_size: int = 1_000_000,
    ):
        self.spark = spark
        self.path = path
        self.name = name
        self.segment_size = segment_size
        self._files = FileSystem(spark, path)
        self._inbox = StagingArea(self._files, path)

    def read(self) -> DataFrame:
        """Read all messages in the folder."""
        self._files.make_folder(self.path)
        return self.spark.read.schema(MESSAGES).parquet(glob_escape(self.path))

    def stream(
        self, start: StartPosition = "earliest", batch_size: int | None = None
    ) -> DataFrame:
        """Stream messages from ``start``. ``batch_size`` is rounded down to whole segments, with a minimum of one."""
        if isinstance(start, str) and start != "earliest":
            raise ValueError("A folder topic starts at 'earliest' or at a time")
        self._files.make_folder(self.path)
        reader = file_stream(self.spark).schema(MESSAGES)
        if batch_size is not None:
            reader = reader.option(
                "maxFilesPerTrigger", max(batch_size // self.segment_size, 1)
            )
        messages_df = reader.parquet(glob_escape(self.path))
        return (
            messages_df
            if start == "earliest"
            else messages_df.filter(F.col("kafka_timestamp") >= as_utc(start))
        )

    def publish(self, df: DataFrame) -> None:
        """Publish each row's ``value`` as an unkeyed message."""
        load_id = uuid.uuid4().hex
        self.append_once(df, load_id)
        self.forget_load(load_id)

    def sink(self) -> Sink:
        """Return a streaming sink with exactly-once delivery."""
        return append_to(self)

    def append_once(self, df: DataFrame, load_id: str) -> bool:
        """Publish a load idempotently by ``load_id`` and return whether it was new.

        Each task writes one partition. Offsets start at the current time in nanoseconds, so they increase
        across loads, with gaps, and there is no need to scan the log for its end offset.
        """
        row_index = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
        messages_df = df.select(
            *alias_columns(
                kafka_offset=row_index + time.time_ns(),
                kafka_partition=F.spark_partition_id().cast("long"),
                topic=F.lit(self.name),
                kafka_timestamp=F.current_timestamp(),
                message_key=F.lit(None).cast("binary"),
                message_value=F.col("value").cast("binary"),
            )
        )
        return self._add_segments(messages_df, load_id)

    def forget_load(self, load_id: str) -> None:
        """Remove the idempotency marker of a load that will not be retried."""
        self._inbox.forget(load_id)

    def restore(self, messages_df: DataFrame) -> None:
        """Idempotently load a stored message log into the topic, sorted so that streams read it in arrival order."""
        # Range boundaries are estimated by sampling, so target partitions slightly smaller than a full segment.
        num_partitions = max(
            math.ceil(messages_df.count() / (self.segment_size * 0.8)), 1
        )
        sort_keys = ("kafka_timestamp", "kafka_offset")
        self._add_segments(
            messages_df.repartitionByRange(
                num_partitions, *sort_keys
            ).sortWithinPartitions(*sort_keys),
            "restored",
        )

    def _add_segments(self, messages_df: DataFrame, load_id: str) -> bool:
        def write_segments(folder: str) -> None:
            write_files(
                messages_df,
                folder,
                maxRecordsPerFile=self.segment_size,
                **_SEGMENT_OPTIONS,
            )

        staging_dir, is_new = self._inbox.stage(load_id, write_segments)
        segments = sorted(
            (entry.path for entry in self._files.find(staging_dir, "*.parquet")),
            key=_segment_sort_key,
        )
        # The file stream source orders files by modification time, at millisecond precision.
        for epoch_millis, segment in enumerate(segments, time.time_ns() // 1_000_000):
            self._files.set_modified(segment, epoch_millis)
            self._files.move(segment, f"{self.path}/{basename(segment)}")
        return is_new


def _segment_sort_key(segment: str) -> tuple[int, ...]:
    """Parse the task number and file counter from a name like ``part-00012-<id>-c003.gz.parquet``."""
    return tuple(
        map(int, re.fullmatch(r"part-(\d+)-.*c(\d+)\..*", basename(segment)).groups())
    )


Topic = KafkaTopic | FolderTopic
