"""Merge-on-read tables, where the cost of an upsert depends only on the size of the update.

Updates are appended to ``<name>_updates``, and the view ``<name>`` returns the current row for each key. Table
maintenance compacts the updates down to those rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from wirefold.functions.times import as_utc
from wirefold.storage.tables import Database, Partitioning, Table

UPDATES_SUFFIX = "_updates"


class LatestRecordTable:
    """A table deduplicated on ``keys``. Keeps the first row by SQL ordering ``best`` if it matches filter ``keep``."""

    def __init__(
        self,
        database: Database,
        name: str,
        schema: StructType,
        partitioning: Partitioning,
        keys: Sequence[str],
        best: str = "updated_at DESC",
        keep: str = "true",
    ):
        updates_schema = StructType(
            [*schema, StructField("updated_at", TimestampType())]
        )
        self.updates = database.table(
            name + UPDATES_SUFFIX, updates_schema, partitioning
        )
        # Include the partition column in the window keys so that partition pruning still works through the view.
        row_number_sql = f"row_number() OVER (PARTITION BY {partitioning.column}, {', '.join(keys)} ORDER BY {best})"
        database.spark.sql(
            f"CREATE OR REPLACE VIEW {database.qualified(name)} AS FROM {self.updates.name} "
            f"|> EXTEND {row_number_sql} AS place |> WHERE place = 1 AND ({keep}) |> DROP place, updated_at"
        )

    def append_once(self, df: DataFrame, load_id: str) -> bool:
        """Upsert a load idempotently by ``load_id`` and return whether ``df`` was evaluated."""
        return self.updates.append_once(
            df.withColumn("updated_at", F.lit(as_utc())), load_id
        )

    def forget_load(self, load_id: str) -> None:
        """Remove the idempotency marker of a load that will not be retried."""
        self.updates.forget_load(load_id)


def compact_updates(database: Database, name: str, updates: Table) -> None:
    """Rewrite the updates table to contain only the rows returned by the view ``name``."""
    current_df = database.spark.table(database.qualified(name)).withColumn(
        "updated_at", F.lit(as_utc())
    )
    updates.replace(current_df, emptied=updates.partitions())
