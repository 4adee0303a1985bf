"""Test the cleaning pipeline on a corpus with one synthetic case per stage."""

import random

import pytest

import corpus_pipeline
from tests.comparing import collect_rows
from tests.llm.corpus import (
    collect_by_doc_id,
    make_df,
    random_text,
    with_conflicting_columns,
)
from wirefold.llm.pieces import decode_tokens, load_tokenizer
from wirefold.llm.tables import read_corpus_table, materialize
from wirefold.session import scoped_conf

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
RNG = random.Random(0)
CLEAN, OTHER, ITEM, LONG = (
    random_text(RNG, n_words) for n_words in (200, 200, 20, 100_000)
)
TEXTS = [
    CLEAN + " you idiot, you m0r0n, you imbecile",
    CLEAN,
    CLEAN.upper(),
    CLEAN + " again",
    f"{OTHER} {ITEM}",
    "Write to pat@example.com or to Dr. Elizabeth Quill.",
    None,
    "",
    LONG,
]


def write_data_dir(spark, output_dir, rows):
    tables = {
        "documents": make_df(
            spark,
            "doc_id long, text string, lang string, source string, n_chars long",
            rows,
        ),
        "labels": make_df(
            spark,
            "doc_id long, quality int, toxic int",
            [(1, 1, 0), (2, None, None), (None, 1, 1)],
        ),
        "benchmark": make_df(
            spark, "item_id long, text string", [(0, ITEM), (None, None)]
        ),
    }
    for name, df in tables.items():
        with_conflicting_columns(df, "score", "n_entities", "kept").write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    rows = [
        (doc_id, text, None, None, len(text) if text else None)
        for doc_id, text in enumerate(TEXTS)
    ]
    return write_data_dir(
        spark,
        tmp_path_factory.mktemp("corpus"),
        [*rows, rows[1], (None, "no id", "en", "web", 5)],
    )


@pytest.fixture(autouse=True)
def no_batch_limit(spark):
    """Reset the Arrow batch limit to Spark's default for each test and restore it afterwards."""
    with scoped_conf(spark, {MAX_BATCH_BYTES_KEY: spark.conf.get(MAX_BATCH_BYTES_KEY)}):
        spark.conf.unset(MAX_BATCH_BYTES_KEY)
        yield


def test_each_cleaning_stage_takes_effect_and_preserves_schema(spark, data_dir):
    docs = original_docs = read_corpus_table(spark, data_dir, "documents")
    ids_per_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
        assert (
            docs.dtypes == original_docs.dtypes
            and docs.filter("doc_id IS NULL").count() == 1
        )
        ids_per_stage.append(
            sorted(
                doc_id
                for (doc_id,) in collect_rows(docs.dropna(subset="doc_id"), "doc_id")
            )
        )
    assert ids_per_stage == [
        [1, 1, 2, 3, 4, 5, 6, 7, 8],
        [1, 1, 4, 5, 6, 7, 8],
        [1, 1, 5, 6, 7, 8],
        [1, 1, 5, 6, 7, 8],
    ]
    assert all(
        n_chars == len(text)
        for text, n_chars in collect_by_doc_id(docs, "text", "n_chars")
        if text
    )


def test_tokens_decode_to_cleaned_texts(spark, data_dir):
    texts = collect_by_doc_id(
        decode_tokens(corpus_pipeline.run(spark, data_dir), load_tokenizer()), "text"
    )
    pseudonymized_text = texts.pop(2)
    assert texts == [CLEAN, CLEAN, "", "", LONG, "no id"]
    assert pseudonymized_text.startswith("Write to ") and not any(
        pii in pseudonymized_text for pii in ("pat@", "Elizabeth", "Quill")
    )


def test_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, [])).isEmpty()


@pytest.mark.parametrize(
    "stage", ["toxicity", "near_duplicates", "decontamination", "sentencepiece"]
)
def test_partition_of_long_texts_is_split_into_small_arrow_batches(
    spark, data_dir, stage
):
    def check_batch_sizes(batches):
        for batch in batches:
            if batch.nbytes > 3 << 20:
                raise MemoryError(f"A batch of {batch.nbytes} bytes")
            yield batch

    docs = spark.range(0, 40, 1, 1).selectExpr(
        "id AS doc_id", "repeat(concat(md5(string(id)), ' '), 4000) AS text"
    )
    result = dict(corpus_pipeline.STAGES)[stage](
        spark, docs.mapInArrow(check_batch_sizes, docs.schema), data_dir
    )
    assert sorted(doc_id for (doc_id,) in collect_rows(result, "doc_id")) == list(
        range(40)
    )


@pytest.mark.parametrize("limit", [None, "8m"])
def test_run_preserves_session_batch_limit(spark, data_dir, monkeypatch, limit):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    if limit:
        spark.conf.set(MAX_BATCH_BYTES_KEY, limit)
    corpus_pipeline.run(spark, data_dir)
    assert spark.conf.get(MAX_BATCH_BYTES_KEY, None) == limit
