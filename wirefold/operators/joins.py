"""Join helpers for data with skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructType

from wirefold.session import checkpoint_with_metric

BROADCAST_LIMIT_SETTING = "spark.wirefold.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = 64 << 20
_WORD_BYTES = 8


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a DataFrame to an aggregate over the same keys, using null-safe equality.

    Adaptive query execution (AQE) splits a skewed partition only if both sides read directly from a shuffle,
    and an aggregate that is already partitioned by the keys does not. Using a hash of the keys as the first join
    key forces a shuffle of the summary. Its actual size is then known, so a small summary is broadcast
    and a large one gets a skew join, whose sort mostly compares numbers instead of strings.
    """
    column_types = {field.name: field.dataType for field in df.schema}
    summary_keys = {
        f"_summary_{key}": F.col(key).cast(column_types[key]) for key in keys
    }
    hashed_df = df.withColumn("_hash", F.xxhash64(*keys))
    hashed_summary = (
        summary.withColumns(summary_keys)
        .drop(*keys)
        .withColumn("_summary_hash", F.xxhash64(*summary_keys))
    )
    hash_condition = F.col("_hash") == F.col("_summary_hash")
    key_conditions = [
        F.col(key).eqNullSafe(F.col(summary_key))
        for key, summary_key in zip(keys, summary_keys)
    ]
    return hashed_df.join(hashed_summary, [hash_condition, *key_conditions], how).drop(
        "_hash", "_summary_hash", *summary_keys
    )


def estimate_row_bytes(schema: StructType) -> Column:
    """Return an upper bound on the in-memory size of each row, in bytes. The schema must be flat."""
    size = F.lit(_WORD_BYTES * (1 + len(schema)))
    for field in schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size += F.coalesce(F.octet_length(field.name) + _WORD_BYTES, F.lit(0))
        elif not isinstance(field.dataType, AtomicType):
            raise TypeError(f"Cannot measure the nested column {field.name}")
    return size


def checkpoint_with_size(df: DataFrame) -> tuple[DataFrame, int | None]:
    """Checkpoint a DataFrame and return it with its size in bytes, measured in the same pass."""
    return checkpoint_with_metric(df, F.sum(estimate_row_bytes(df.schema)))


def is_broadcastable(spark: SparkSession, measured_bytes: int | None) -> bool:
    """Return whether a measured size is within the session's broadcast limit."""
    return (measured_bytes or 0) <= int(
        spark.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT))
    )


def broadcast_if_small(df: DataFrame, measured_bytes: int | None) -> DataFrame:
    """Add a broadcast hint if the DataFrame's measured size is within the session's limit.

    Otherwise hint a sort-merge join, in which AQE can split skewed partitions.
    """
    return (
        F.broadcast(df)
        if is_broadcastable(df.sparkSession, measured_bytes)
        else df.hint("merge")
    )


def prepare_lookup_table(df: DataFrame) -> DataFrame:
    """Checkpoint and measure a lookup table once, for reuse across joins and micro-batches."""
    return broadcast_if_small(*checkpoint_with_size(df))
