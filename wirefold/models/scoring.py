"""Score labelled packets with a saved model: any Spark ML pipeline, or the default rate lookup table."""

from collections.abc import Callable
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wirefold.models.classifier import DEFAULT_SCORE, apply_pipeline
from wirefold.operators.joins import join_summary, prepare_lookup_table
from wirefold.storage.files import FileSystem, glob_escape, write_files
from wirefold.storage.tables import Database, by_date
from wirefold.streaming.runner import QueryRunner
from wirefold.streaming.sinks import append_to

_GROUP_KEYS = ("service", "packet_size_category", "src_ip_class", "tcp_flags")


def save_rate_model(reviews: DataFrame, path: str) -> None:
    """Compute and save the malicious rate of labelled reviews for each feature combination.

    Laplace (add-one) smoothing shrinks the rate of small groups towards 0.5.
    """
    rate = (F.count_if("is_malicious") + 1) / (F.count("*") + 2)
    write_files(
        reviews.filter(F.col("is_malicious").isNotNull())
        .groupBy(*_GROUP_KEYS)
        .agg(rate.alias("score")),
        path,
    )


def _apply_rates(rates: DataFrame, packets: DataFrame) -> DataFrame:
    return join_summary(packets, rates, _GROUP_KEYS, "left").withColumn(
        "score", F.coalesce("score", F.lit(DEFAULT_SCORE))
    )


def load_scorer(spark: SparkSession, path: str) -> Callable[[DataFrame], DataFrame]:
    """Load a saved model as a batch or streaming transformation that adds ``score`` to labelled packets."""
    if FileSystem(spark, path).find(path, "stages"):
        return partial(apply_pipeline, PipelineModel.load(path))
    return partial(
        _apply_rates, prepare_lookup_table(spark.read.parquet(glob_escape(path)))
    )


def start_scoring(
    packets: DataFrame, model_path: str, database: Database, runner: QueryRunner
) -> StreamingQuery:
    """Start a query that appends labelled packets to ``scored_packets`` with a ``score`` and a binary prediction."""
    scored = packets.transform(load_scorer(database.spark, model_path))
    scored = scored.withColumn("predicted", F.col("score") > DEFAULT_SCORE)
    table = database.table("scored_packets", scored.schema, by_date("kafka_timestamp"))
    return runner.start("scored_packets", scored, append_to(table))
