"""Tests for KafkaTopic, using a fake connector that stores a single partition in a local directory."""

import uuid
from pathlib import Path
from unittest.mock import Mock, call

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from tests import wire_bytes as wire
from tests.comparing import assert_rows
from tests.rows import utc_time
from wirefold.cli import main
from wirefold.schemas import MESSAGES
from wirefold.session import scoped_conf, pickle_module_by_value
from wirefold.sources.topics import KafkaTopic
from wirefold.streaming.status import checkpoint_commits

pickle_module_by_value(__name__)

ARRIVAL_TIME = utc_time("12:00")


class FileTopicReader(DataSourceReader, DataSourceWriter):
    """Read and write one message per line in a file named after the topic, using the broker option as the directory."""

    def __init__(self, options):
        self.topic = options.get("subscribe") or options["topic"]
        self.path = Path(options["kafka.bootstrap.servers"], self.topic)

    def read(self, partition=None):
        for offset, value in enumerate(self.path.read_bytes().splitlines()):
            yield None, value, self.topic, 0, offset, ARRIVAL_TIME

    def write(self, iterator):
        with self.path.open("a") as log_file:
            log_file.writelines(f"{row.value}\n" for row in iterator)
        return WriterCommitMessage()


class FileTopicStreamReader(SimpleDataSourceStreamReader):
    """Stream a file-backed topic using the Kafka connector's offset format."""

    def __init__(self, options):
        self.log = FileTopicReader(options)
        self.options = options

    def _offset(self, position):
        return {self.log.topic: {"0": position}}

    def _position(self, offset):
        return offset[self.log.topic]["0"]

    def initialOffset(self):
        return self._offset(
            0
            if self.options["startingOffsets"] == "earliest"
            else len(list(self.log.read()))
        )

    def read(self, start):
        limit = self._position(start) + int(self.options["maxOffsetsPerTrigger"])
        end = self._offset(min(limit, len(list(self.log.read()))))
        return self.readBetweenOffsets(start, end), end

    def readBetweenOffsets(self, start, end):
        return iter(list(self.log.read())[self._position(start) : self._position(end)])


class FakeKafkaDataSource(DataSource):
    def schema(self):
        return "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"

    def reader(self, schema):
        return FileTopicReader(self.options)

    def writer(self, schema, overwrite):
        return FileTopicReader(self.options)

    def simpleStreamReader(self, schema):
        return FileTopicStreamReader(self.options)


@pytest.fixture
def stand_in(spark, tmp_path, monkeypatch):
    spark.dataSource.register(FakeKafkaDataSource)
    monkeypatch.setattr(
        "wirefold.sources.topics.KAFKA_FORMAT", FakeKafkaDataSource.name()
    )
    with scoped_conf(
        spark, {"spark.wirefold.topic.kafka.bootstrap.servers": str(tmp_path)}
    ):
        yield


def test_publish_ingest_and_lag_commands(spark, stand_in, tmp_path):
    database = f"site_{uuid.uuid4().hex}"
    checkpoints_arg = f"--checkpoints={tmp_path}/checkpoints"

    def run_cli(*argv):
        assert main([*argv, "--topic=kafka://broker:9092/packets"], spark) == 0

    (tmp_path / "captures").mkdir()
    (tmp_path / "captures" / "a.pcap").write_bytes(
        wire.pcap([(10**18, wire.ethernet(wire.ipv4(wire.tcp())))] * 3)
    )
    run_cli("publish-captures", f"{tmp_path}/captures")
    run_cli(
        "ingest",
        "--once",
        "--start=earliest",
        checkpoints_arg,
        f"--database={database}",
        f"--location={tmp_path}/tables",
    )
    assert_rows(
        spark.table(f"{database}.raw_packets").select("kafka_timestamp", "service"),
        [(ARRIVAL_TIME, "HTTPS")] * 3,
    )

    run_cli("publish-captures", f"{tmp_path}/captures")
    run_cli("lag", checkpoints_arg, f"--output={tmp_path}/lag")
    expected = [
        (query, 0, 6, 3, 3, 3, ARRIVAL_TIME)
        for query in ("raw_packets", "traffic_stats")
    ]
    assert_rows(spark.read.parquet(f"{tmp_path}/lag"), expected)
    assert KafkaTopic(spark, str(tmp_path), "packets").read().schema == MESSAGES


def test_connector_options(spark):
    topic = KafkaTopic(
        spark, "broker:9092", "packets", {"kafka.security.protocol": "SSL"}
    )
    common_options = {
        "kafka.bootstrap.servers": "broker:9092",
        "kafka.security.protocol": "SSL",
    }
    reader_options = {
        "subscribe": "packets",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "500",
    }
    reader_options["minPartitions"] = str(spark.sparkContext.defaultParallelism)
    assert topic.reader_options("latest", 500) == common_options | reader_options
    assert (
        topic.reader_options(utc_time("00:00:01", "1970-01-01"))["startingTimestamp"]
        == "1000"
    )
    assert topic.writer_options() == common_options | {
        "topic": "packets",
        "kafka.compression.type": "gzip",
    }


def test_streaming_sink_uses_kafka_format_and_options(spark):
    writer = Mock()
    KafkaTopic(spark, "broker:9092", "packets", {"kafka.acks": "all"}).sink()(writer)
    options = {
        "kafka.bootstrap.servers": "broker:9092",
        "kafka.compression.type": "gzip",
        "kafka.acks": "all",
    }
    assert (
        writer.mock_calls
        == call.format("kafka").options(topic="packets", **options).start().call_list()
    )


def test_checkpoint_commits_ignores_uncommitted_batches(spark, tmp_path):
    # Synthetic files that follow the checkpoint layout of a query with a Kafka source.
    files = {
        "offsets/0": 'v1\n{"batchWatermarkMs":0,"conf":{"spark.sql.shuffle.partitions":"8"}}\n'
        '{"packets":{"0":5,"1":7}}',
        "offsets/1": 'v1\n{"batchWatermarkMs":0,"conf":{}}\n{"packets":{"0":9,"1":9}}',
        "commits/0": 'v1\n{"nextBatchWatermarkMs":0}',
    }
    for name, text in files.items():
        path = tmp_path / "raw_packets" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)
    commits_df = checkpoint_commits(spark, str(tmp_path)).drop("committed_at")
    assert_rows(commits_df, [("raw_packets", 0, 5), ("raw_packets", 1, 7)])
