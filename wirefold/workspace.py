"""A single working directory for a job's tables, checkpoints and other outputs."""

import hashlib
import uuid
from functools import cached_property

from pyspark.sql import SparkSession

from wirefold.functions.times import as_utc
from wirefold.session import new_shared_path
from wirefold.storage.files import FileSystem
from wirefold.storage.jdbc import JdbcWarehouse
from wirefold.storage.tables import Database
from wirefold.storage.warehouse import LakeWarehouse, Warehouse
from wirefold.streaming.runner import QueryRunner


class Workspace:
    """A job's working directory: ``work_dir`` if given, otherwise a new path under the shared directory.

    A job rerun with the same directory resumes from its existing tables and checkpoints.
    """

    def __init__(
        self,
        spark: SparkSession,
        work_dir: str | None = None,
        table_format: str | None = None,
    ):
        folder = work_dir or new_shared_path(spark, "work")
        self.spark = spark
        self.table_format = table_format
        self.folder = FileSystem(spark, folder).qualify(folder)
        self.runner = QueryRunner(f"{self.folder}/checkpoints")

    @cached_property
    def database(self) -> Database:
        """The workspace's database, named using a hash of the workspace path."""
        digest = hashlib.sha256(self.folder.encode()).hexdigest()
        return Database(
            self.spark,
            f"wirefold_{digest[:16]}",
            f"{self.folder}/tables",
            table_format=self.table_format,
        )

    @cached_property
    def warehouse(self) -> Warehouse:
        """The JDBC warehouse configured in the session settings, falling back to lake tables in the workspace."""
        return JdbcWarehouse.from_settings(self.spark) or LakeWarehouse(self.database)

    def new_path(self, label: str) -> str:
        """Return a unique path for a per-run output, such as a model. Paths sort chronologically."""
        return f"{self.folder}/{label}/{as_utc():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
