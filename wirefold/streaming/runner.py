"""Utilities for starting streaming queries with shared settings and awaiting their termination."""

import json
import zlib
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from datetime import timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wirefold.session import is_local_mode, scoped_conf, get_unset_defaults
from wirefold.storage.files import FileSystem

# Takes a writer with its checkpoint, trigger and output mode set, configures the destination and starts the query.
Sink = Callable[[DataStreamWriter], StreamingQuery]

_STREAMING = "org.apache.spark.sql.execution.streaming"
_STATE_DEFAULTS = {
    # A network scan or flood creates millions of groups at once, so keep state off the heap.
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Merge sessions before the shuffle, since all packets of a high-volume flow go to a single task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
_LOCAL_DISK_DEFAULTS = {
    # On local disk, the default manager spawns several child processes for every file it renames.
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}
_POLL_SECONDS = 0.1


@contextmanager
def stopping(*queries: StreamingQuery) -> Iterator[None]:
    """Stop the queries when the block exits, even if it raises."""
    try:
        yield
    finally:
        for query in queries:
            query.stop()


@dataclass(frozen=True)
class QueryRunner:
    """Starts streaming queries, each with its own checkpoint directory under ``checkpoints``.

    With an ``interval``, queries trigger at that interval until stopped. Otherwise they process all available
    data and stop, which suits scheduled runs. ``state_partitions`` is fixed by a query's first run. It defaults
    to the session's shuffle partitions, or to the core count in a local session where those are not configured.
    """

    checkpoints: str
    interval: timedelta | None = None
    state_partitions: int | None = None

    def start(
        self, name: str, df: DataFrame, sink: Sink, output_mode: str = "append"
    ) -> StreamingQuery:
        """Start the query ``name``, or resume it if its checkpoint exists."""
        writer = (
            df.writeStream.queryName(
                f"{name}_{zlib.crc32(self.checkpoints.encode()):08x}"
            )
            .outputMode(output_mode)
            .option("checkpointLocation", f"{self.checkpoints}/{name}")
        )
        if self.interval is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{self.interval.total_seconds()} seconds"
            )
        # A query copies the session's settings when it starts.
        with scoped_conf(df.sparkSession, self._settings(df.sparkSession, output_mode)):
            return sink(writer)

    def start_all(
        self, outputs: Mapping[str, tuple[DataFrame, Sink]]
    ) -> dict[str, StreamingQuery]:
        """Start one query per output. If any fails to start, stop those already started."""
        queries = {}
        with ExitStack() as on_failure:
            for name, (df, sink) in outputs.items():
                queries[name] = self.start(name, df, sink)
                on_failure.callback(queries[name].stop)
            on_failure.pop_all()
        return queries

    def at_first_start(self, name: str, compute_value: Callable[[], Any]) -> Any:
        """Return a value computed once and persisted as JSON with the checkpoints, so it is stable across restarts."""
        fs = FileSystem(SparkSession.active(), self.checkpoints)
        path = f"{self.checkpoints}/{name}.json"
        if fs.read_text(path) is None:
            fs.write_text(path, json.dumps(compute_value()))
        return json.loads(fs.read_text(path))

    def _settings(self, spark: SparkSession, output_mode: str) -> dict[str, str]:
        defaults = dict(_STATE_DEFAULTS)
        if (
            FileSystem(spark, self.checkpoints)
            .qualify(self.checkpoints)
            .startswith("file:")
        ):
            defaults |= _LOCAL_DISK_DEFAULTS
        if is_local_mode(spark):
            # State partitions are never coalesced, and Spark's default of 200 adds seconds per batch on one machine.
            defaults["spark.sql.shuffle.partitions"] = str(
                spark.sparkContext.defaultParallelism
            )
        if output_mode == "update":
            # Output does not wait for the watermark, so state eviction can be deferred to the next batch with data.
            defaults["spark.sql.streaming.noDataMicroBatches.enabled"] = "false"
        settings = get_unset_defaults(spark, defaults)
        if self.state_partitions is not None:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        return settings

    def wait(self, *queries: StreamingQuery) -> None:
        """Block until the queries terminate, stop any still running, and raise the first failure.

        With a trigger interval, the wait ends as soon as any one query stops.
        """
        with stopping(*queries):
            running = list(queries)
            while running:
                running = [
                    query
                    for query in running
                    if not query.awaitTermination(_POLL_SECONDS)
                ]
                if self.interval is not None and len(running) < len(queries):
                    break
