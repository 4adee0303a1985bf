"""Corpus preprocessing pipeline: filter toxic text, deduplicate, decontaminate, pseudonymize PII and tokenize.

Each stage is a function ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing ``labels`` and
``benchmark``. Each stage consumes the full output of the previous one, and all but the last preserve the input
columns. Null and empty texts pass every filter and produce no tokens. Empty input produces empty output.

Arrow batches sent to Python are limited to 2 MB unless the session sets ``spark.sql.execution.arrow.maxBytesPerBatch``.
Calling a stage directly leaves this limit set so that it applies to later actions; ``run`` restores the original config.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirefold.llm.decontamination import drop_contaminated
from wirefold.llm.near_duplicates import drop_near_duplicates
from wirefold.llm.pieces import encode_texts, load_tokenizer
from wirefold.llm.queries import get_labelled_texts, get_surrogate_secret
from wirefold.llm.surrogates import replace_personal_data
from wirefold.llm.tables import (
    read_corpus_table,
    scratch_tables,
    materialize,
    unique_column_name,
)
from wirefold.llm.toxicity import drop_toxic, learn_lexicon
from wirefold.session import scoped_conf, get_unset_defaults

# Arrow batches default to a 64 MB limit, and executors and Python workers retain those buffers through later stages.
_SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}


def _configure_small_batches(spark: SparkSession) -> None:
    for key, value in get_unset_defaults(spark, _SMALL_BATCHES).items():
        spark.conf.set(key, value)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon trained on the labelled documents in ``sf_dir``."""
    _configure_small_batches(spark)
    training_docs, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return drop_toxic(
        docs, learn_lexicon(get_labelled_texts(training_docs, labels, "toxic"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest id in each group."""
    _configure_small_batches(spark)
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    _configure_small_batches(spark)
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values and recompute ``n_chars`` for modified texts."""
    entity_count_col = unique_column_name(docs, "n_entities")
    pseudonymized_df = replace_personal_data(
        docs, get_surrogate_secret(docs), entity_count_col
    )
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col(entity_count_col) > 0, F.length("text")).otherwise(
            F.col("n_chars")
        )
        pseudonymized_df = pseudonymized_df.withColumn("n_chars", n_chars)
    return pseudonymized_df.drop(entity_count_col)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece token ids and flag whether they decode back to the original text."""
    _configure_small_batches(spark)
    return encode_texts(docs, load_tokenizer(), verify=True).select(
        "doc_id", "token_ids", "n_tokens", "round_trip"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii", hide_personal_data),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with scoped_conf(spark, get_unset_defaults(spark, _SMALL_BATCHES)), scratch_tables(
        spark
    ) as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
