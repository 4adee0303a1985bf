"""Helpers for building small test tables and streams."""

import json
import os
import time
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wirefold.functions.times import MINUTE


def utc_time(time_of_day: str, day: str = "2024-01-31") -> datetime:
    """Build a UTC datetime from ISO time and date strings."""
    return datetime.fromisoformat(f"{day}T{time_of_day}").replace(tzinfo=UTC)


def packet(when: datetime | None, **fields) -> dict:
    """Build a ``packets`` row for an HTTPS segment with no ingestion delay; ``fields`` override the defaults."""
    defaults = {
        "packet_timestamp": when,
        "kafka_timestamp": when,
        "length": 100,
        "src_ip": "10.0.0.1",
        "dst_ip": "192.0.2.1",
        "src_port": 40000,
        "dst_port": 443,
        "transport": "TCP",
        "tcp_flags": "0x0010",
    }
    return defaults | fields


def message(when: datetime, arrived: datetime | None = None, **fields) -> dict:
    """Build a ``packet_messages`` row whose value is the JSON wire record for :func:`packet`."""
    record = {
        key: value for key, value in packet(None, **fields).items() if value is not None
    }
    payload = json.dumps(
        {"timestamp": str(when.replace(tzinfo=None)), **record}
    ).encode()
    return {
        "kafka_partition": 0,
        "kafka_offset": 0,
        "kafka_timestamp": arrived or when,
        "message_value": payload,
    }


def make_flow_minute(start: datetime, total_bytes: int | None = 100, **fields) -> dict:
    """Build a ``traffic_stats`` row for a one-minute window."""
    defaults = {
        "window_start": start,
        "window_end": start + MINUTE,
        "src_ip": "10.0.0.1",
        "dst_ip": "192.0.2.1",
        "service": "HTTPS",
        "packet_count": 1,
        "total_bytes": total_bytes,
        "processed_at": start + 6 * MINUTE,
    }
    return defaults | fields


def _to_arrow_table(schema: StructType, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def table(spark: SparkSession, schema: StructType, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from dict rows, filling missing fields with null."""
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write_table(path: Path, schema: StructType, rows: list[dict]) -> None:
    """Write rows as one Parquet file."""
    pq.write_table(_to_arrow_table(schema, rows), path)


class MicroBatchSource:
    """A file-based streaming source that produces one micro-batch per ``deliver`` call."""

    def __init__(self, spark: SparkSession, folder: Path, schema: StructType):
        self.folder = folder / "feed"
        self.schema = schema
        self.deliveries = 0
        self.folder.mkdir()
        self.stream = (
            spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", 1)
            .parquet(str(self.folder))
        )

    def deliver(self, *rows: dict) -> None:
        self.deliveries += 1
        staging_path = self.folder / "_unfinished"
        write_table(staging_path, self.schema, list(rows))
        os.utime(staging_path, (time.time() + self.deliveries,) * 2)
        staging_path.rename(self.folder / f"{self.deliveries}.parquet")


def delete_last_commit(checkpoint_root: str, query_name: str) -> None:
    """Delete the latest checkpoint commit, simulating a crash between write and commit so the batch is retried."""
    commits_dir = Path(checkpoint_root.removeprefix("file:")) / query_name / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)
