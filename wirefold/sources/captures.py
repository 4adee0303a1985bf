"""Read capture files from a folder or an archive table into a DataFrame of frames.

Capture formats have no sync markers, so files are not splittable and reads are parallelised per file.
"""

import io
import itertools
from collections.abc import Callable, Iterator
from functools import cache, partial

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from wirefold.operators.columns import sum_or_zero
from wirefold.operators.joins import join_summary
from wirefold.session import checkpoint, checkpoint_with_metric, pickle_module_by_value
from wirefold.sources.capture_formats import CaptureReader
from wirefold.sources.stores import StoreFolder
from wirefold.storage.files import FileSystem, file_stream, glob_escape

pickle_module_by_value(__name__)

# Yields a CaptureReader for each row of a batch.
CaptureOpener = Callable[[pa.RecordBatch], Iterator[CaptureReader]]

# Dissection costs far more per byte than a plain scan, so use smaller partitions than usual.
_TASK_BYTES = 32 << 20
_READ_AHEAD_BYTES = 1 << 20
_BATCH_BYTES = 16 << 20
_ROW_OVERHEAD_BYTES = 256
_FILES_PER_FOLDER = 1000
_FRAME_COLUMNS = (
    "frame_no long, frame_time long, wire_length int, link_type int, frame_bytes binary"
)
_SUMMARY_COLUMNS = "file_format string, status string, frame_count long, wire_bytes long, first_time long, last_time long"


def _open_contents(batch: pa.RecordBatch) -> Iterator[CaptureReader]:
    for content in batch["content"]:
        data = content.as_py()
        yield CaptureReader(io.BytesIO(data), len(data))


def _open_paths(folder: StoreFolder, batch: pa.RecordBatch) -> Iterator[CaptureReader]:
    filesystem, root = folder.connect()
    for path in batch["file_path"].to_pylist():
        with filesystem.open_input_file(f"{root}/{path}") as stream:
            yield CaptureReader(
                io.BufferedReader(stream, _READ_AHEAD_BYTES), stream.size()
            )


def _build_output_batch(
    batch: pa.RecordBatch, rows: list[tuple], types: dict[str, pa.DataType]
) -> pa.RecordBatch:
    """Build a batch from (row index in ``batch``, new values...) tuples, keeping input columns except ``content``."""
    file_indices, *values = zip(*rows)
    result = batch.select(
        [name for name in batch.schema.names if name != "content"]
    ).take(list(file_indices))
    for (name, data_type), column in zip(types.items(), values):
        result = result.append_column(name, pa.array(column, data_type))
    return result


def _extract_frame_batches(
    opener: CaptureOpener, types: dict, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield batches with one row per frame, plus a sentinel row with a null ``frame_no`` for each damaged file."""
    for batch in batches:
        rows, buffered_bytes = [], 0
        for file_index, reader in enumerate(opener(batch)):
            for frame_no, frame in enumerate(reader, 1):
                rows.append((file_index, frame_no, *frame))
                buffered_bytes += len(frame[-1]) + _ROW_OVERHEAD_BYTES
                if buffered_bytes >= _BATCH_BYTES:
                    yield _build_output_batch(batch, rows, types)
                    rows, buffered_bytes = [], 0
            if reader.status != "complete":
                rows.append((file_index, *itertools.repeat(None, len(types))))
        if rows:
            yield _build_output_batch(batch, rows, types)


def _summarise_batches(
    opener: CaptureOpener, types: dict, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for file_index, reader in enumerate(opener(batch)):
            frame_count = 0
            wire_bytes = 0
            min_ts = None
            max_ts = None
            for ts, wire_length, _, _ in reader:
                frame_count = frame_count + 1
                wire_bytes = wire_bytes + wire_length
                if ts is not None:
                    min_ts, max_ts = (
                        (ts, ts)
                        if min_ts is None
                        else (min(min_ts, ts), max(max_ts, ts))
                    )
            rows.append(
                (
                    file_index,
                    reader.file_format,
                    reader.status,
                    frame_count,
                    wire_bytes,
                    min_ts,
                    max_ts,
                )
            )
        if rows:
            yield _build_output_batch(batch, rows, types)


def _map_capture_files(
    files_df: DataFrame, opener: CaptureOpener, map_func: Callable, added_ddl: str
) -> DataFrame:
    added_schema = StructType.fromDDL(added_ddl)
    types = {field.name: field.type for field in to_arrow_schema(added_schema)}
    return files_df.mapInArrow(
        partial(map_func, opener, types),
        StructType([*files_df.drop("content").schema, *added_schema]),
    )


def _read_frames(
    files_df: DataFrame,
    opener: CaptureOpener,
    observation: Observation | str | None = None,
) -> DataFrame:
    frames_df = _map_capture_files(
        files_df, opener, _extract_frame_batches, _FRAME_COLUMNS
    )
    is_sentinel = F.col("frame_no").isNull()
    if observation is not None:
        frames_df = frames_df.observe(
            observation, F.count_if(is_sentinel).alias("damaged_files")
        )
    return frames_df.where(~is_sentinel).withColumn(
        "frame_time", F.timestamp_micros("frame_time")
    )


def _read_summaries(files_df: DataFrame, opener: CaptureOpener) -> DataFrame:
    summaries_df = _map_capture_files(
        files_df, opener, _summarise_batches, _SUMMARY_COLUMNS
    )
    return summaries_df.withColumns(
        {name: F.timestamp_micros(name) for name in ("first_time", "last_time")}
    )


def read_archive_frames(archive_df: DataFrame) -> DataFrame:
    """Read the frames of every file in an archive table. Damaged files are read up to the first error."""
    files_df = archive_df.select("file_id", "content")
    parallelism = archive_df.sparkSession.sparkContext.defaultParallelism
    # A table with few files may have too few row groups to keep every core busy.
    return _read_frames(
        (
            files_df.repartition(parallelism, "file_id")
            if len(archive_df.inputFiles()) < parallelism
            else files_df
        ),
        _open_contents,
    )


def audit_archive(archive_df: DataFrame) -> DataFrame:
    """Return each file's format, status, frame totals, time range and, for duplicates, the original ID in ``copy_of``.

    The archive is scanned once, and content hashes are shuffled instead of the contents.
    """
    hashed_df = archive_df.select(
        "file_id", F.sha2("content", 256).alias("digest"), "content"
    )
    summaries_df = checkpoint(_read_summaries(hashed_df, _open_contents))
    originals_df = summaries_df.groupBy("digest").agg(F.min("file_id").alias("copy_of"))
    audit_df = join_summary(summaries_df, originals_df, ["digest"]).drop("digest")
    return audit_df.withColumn("copy_of", F.nullif("copy_of", "file_id"))


def _write_files(
    folder: StoreFolder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = folder.connect()
    ensure_dir = cache(filesystem.create_dir)
    for batch in batches:
        for file_id, content in zip(batch["file_id"].to_pylist(), batch["content"]):
            parent = f"{root}/{file_id // _FILES_PER_FOLDER}"
            ensure_dir(parent)
            with filesystem.open_output_stream(f"{parent}/{file_id}.cap") as stream:
                stream.write(content.as_py())
        yield batch.select(["file_id"])


class CaptureFolder:
    """A folder tree of pcap and pcapng files. The format is detected from file content, not the file name.

    Files of any size are streamed in constant memory.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._store = StoreFolder.of(spark, path)
        self._opener = partial(_open_paths, self._store)

    def _files(self) -> DataFrame:
        files_df, total_bytes = checkpoint_with_metric(
            self._store.files(self.spark), sum_or_zero("file_size")
        )
        num_partitions = max(
            total_bytes // _TASK_BYTES, self.spark.sparkContext.defaultParallelism
        )
        return files_df.select("file_path").repartition(num_partitions, "file_path")

    def frames(self, observation: Observation | None = None) -> DataFrame:
        """Read all frames with their relative ``file_path``. ``observation`` collects the ``damaged_files`` metric."""
        return _read_frames(self._files(), self._opener, observation)

    def stream_frames(self, observation_name: str | None = None) -> DataFrame:
        """Stream frames from files as they are moved into the folder, e.g. by a sensor rotating its captures.

        Files whose names start with ``_`` or ``.`` are treated as still being written and are ignored until
        they are renamed.
        """
        schema = "path string, modificationTime timestamp, length long, content binary"
        reader = (
            file_stream(self.spark)
            .schema(schema)
            .format("binaryFile")
            .option("recursiveFileLookup", True)
        )
        root = FileSystem(self.spark, self.path).qualify(self.path)
        files_df = reader.load(glob_escape(self.path)).select(
            F.substr("path", F.lit(len(root) + 2)).alias("file_path")
        )
        return _read_frames(files_df, self._opener, observation_name)

    def damaged_files(self) -> DataFrame:
        """Summarise the readable part of each file that cannot be fully parsed, including empty files."""
        return _read_summaries(self._files(), self._opener).where(
            F.col("status") != "complete"
        )

    def restore(self, archive_df: DataFrame) -> int:
        """Extract the files of an archive table into the folder and return the number written.

        Files are named by ``file_id`` to prevent path traversal through stored paths.
        """
        FileSystem(self.spark, self.path).make_folder(self.path)
        write_func = partial(_write_files, self._store)
        return (
            archive_df.select("file_id", "content")
            .mapInArrow(write_func, "file_id long")
            .count()
        )
