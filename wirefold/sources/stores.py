"""List, read and write files on executors using the session's file system configuration.

Spark's file sources load each file in full and skip files that are empty or whose names start with ``_`` or ``.``.
Capture files can have any name and size, so tasks open them through Arrow instead.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from wirefold.session import pickle_module_by_value
from wirefold.storage.files import FileSystem

pickle_module_by_value(__name__)

# Maps Hadoop S3A config keys to Arrow S3FileSystem options.
_S3_OPTIONS = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
}
_ENTRY_COLUMNS = "file_path string, file_size long"


@dataclass(frozen=True)
class StoreFolder:
    """A folder URI and the settings needed to access it from an executor."""

    uri: str
    settings: Mapping[str, str] = field(repr=False)

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> "StoreFolder":
        """Create a StoreFolder for ``path`` from the session's Hadoop configuration."""
        settings = (
            spark._jsparkSession.sessionState()
            .newHadoopConf()
            .getValByRegex(r"^(fs|dfs|hadoop\.security)\.")
        )
        uri = FileSystem(spark, path).uri(path)
        return cls(uri, {} if uri.startswith("file:") else dict(settings))

    def s3_options(self) -> dict[str, str]:
        """Return the credentials and endpoint for Arrow's S3 client. Per-bucket settings override global ones."""
        prefixes = ("fs.s3a.", f"fs.s3a.bucket.{urlsplit(self.uri).netloc}.")
        option_keys = (
            (option, prefix + key)
            for prefix in prefixes
            for key, option in _S3_OPTIONS.items()
        )
        return {
            option: self.settings[conf_key]
            for option, conf_key in option_keys
            if self.settings.get(conf_key)
        }

    def connect(self) -> tuple[fs.FileSystem, str]:
        """Return the Arrow file system and the folder's path in it. Uses Hadoop's client unless it is local or S3."""
        scheme, authority, path, *_ = urlsplit(self.uri)
        path = unquote(path).rstrip("/")
        if scheme == "file":
            return fs.LocalFileSystem(), path
        if scheme in ("s3", "s3a", "s3n"):
            return fs.S3FileSystem(**self.s3_options()), authority + path
        settings = {**self.settings, "fs.defaultFS": f"{scheme}://{authority}"}
        return fs.HadoopFileSystem("default", 0, extra_conf=settings), path

    def _open_folders(
        self, recursive: bool, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Expand each folder row (null ``file_size``) into its entries and pass file rows through."""
        filesystem, root = self.connect()
        for batch in batches:
            yield batch.drop_null()
            for folder in (
                batch["file_path"].filter(batch["file_size"].is_null()).to_pylist()
            ):
                entries = filesystem.get_file_info(
                    fs.FileSelector(f"{root}/{folder}".rstrip("/"), recursive=recursive)
                )
                entries = [entry for entry in entries if entry.is_file or not recursive]
                paths = [entry.path.removeprefix(f"{root}/") for entry in entries]
                yield pa.record_batch(
                    [paths, [entry.size for entry in entries]], batch.schema
                )

    def files(self, spark: SparkSession) -> DataFrame:
        """List the relative ``file_path`` and ``file_size`` of every file, parallelised by subfolder."""
        root_df = spark.range(1, numPartitions=1).selectExpr(
            "'' AS file_path", "bigint(NULL) AS file_size"
        )
        entries_df = root_df.mapInArrow(
            lambda batches: self._open_folders(False, batches), _ENTRY_COLUMNS
        )
        repartitioned_df = entries_df.repartition(
            spark.sparkContext.defaultParallelism, "file_path"
        )
        return repartitioned_df.mapInArrow(
            lambda batches: self._open_folders(True, batches), _ENTRY_COLUMNS
        )
