"""Helpers for reading and sampling corpus tables and materializing intermediate results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from itertools import count
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wirefold.session import observe_metrics, new_shared_path, scoped_conf
from wirefold.storage.files import FileSystem, glob_escape, written

# Shuffle files are no longer needed once the result has been written to the shared folder.
_FREE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
_LOTTERY_TICKETS = 1 << 48


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir`` without enforcing a schema."""
    return spark.read.parquet(f"{glob_escape(data_dir)}/{name}.parquet")


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``rows`` to ``folder`` and read them back. Defaults to a new path in the shared folder."""
    with scoped_conf(rows.sparkSession, _FREE_SHUFFLES):
        return written(rows, folder or new_shared_path(rows.sparkSession, "corpus"))


class ScratchTables:
    """Temporary tables scoped to a single operator run."""

    def __init__(self, folder: str):
        self._folders = (f"{folder}/{number}" for number in count())

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as a scratch table."""
        return materialize(rows, next(self._folders))

    def keep_measured(self, rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
        """Materialize ``rows`` and compute the aggregate ``metric`` in the same pass."""
        observed, observation = observe_metrics(rows, value=metric)
        return self.keep(observed), observation.get["value"]


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[ScratchTables]:
    """Yield scratch tables backed by a new folder that is deleted on exit."""
    folder = new_shared_path(spark, "scratch")
    try:
        yield ScratchTables(folder)
    finally:
        FileSystem(spark, folder).remove(folder)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def map_lookup(key: Column, mapping: Mapping) -> Column:
    """Look up ``key`` in a small literal mapping, returning null if it is missing."""
    if not mapping:
        return F.lit(None)
    return F.try_element_at(
        F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values()))), key
    )


def is_sampled(key: Column | str, fraction: Column | float) -> Column:
    """Return whether a row is in a deterministic, hash-based sample of about ``fraction`` of all keys."""
    return (
        F.pmod(F.xxhash64(key), F.lit(_LOTTERY_TICKETS)) / _LOTTERY_TICKETS < fraction
    )


def sample_per_label(
    docs: DataFrame, label: str, label_counts: Mapping[Any, int], limit: int
) -> DataFrame:
    """Sample about ``limit`` documents per label, or all if fewer. ``label_counts`` holds each label's document count."""
    fractions = {value: limit / doc_count for value, doc_count in label_counts.items()}
    return docs.filter(is_sampled("text", map_lookup(F.col(label), fractions)))
