"""Run the corpus jobs on a data directory and check them against SQL, held-out labels and brute-force results."""

import re

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows, get_data_dir, collect_rows
from tests.llm.corpus import collect_by_doc_id
from wirefold.llm import queries
from wirefold.llm.tables import read_corpus_table


@pytest.fixture(scope="module")
def data_dir():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="module")
def texts(spark, data_dir):
    return collect_by_doc_id(read_corpus_table(spark, data_dir, "documents"), "text")


def test_near_duplicates_match_reference_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        expected = connection.sql(queries.NEAR_DUPLICATE_DOCUMENTS_SQL).fetchall()
    assert_rows(queries.near_duplicate_documents(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("job", "truth", "is_right", "least"),
    [
        (queries.document_languages, "documents", "lang_pred = lang", 0.98),
        (queries.document_toxicity, "labels", "predicted = toxic", 0.95),
        (queries.document_quality, "labels", "int(keep) = quality", 0.98),
    ],
)
def test_held_out_accuracy(spark, data_dir, texts, job, truth, is_right, least):
    predictions_df = job(spark, data_dir).join(
        read_corpus_table(spark, data_dir, truth), "doc_id", "left"
    )
    accuracy, count = predictions_df.agg(
        F.avg(F.expr(f"if(held_out, int({is_right}), NULL)")), F.count("*")
    ).first()
    assert accuracy >= least and count == len(texts)


def test_flags_exactly_the_documents_containing_benchmark_text(spark, data_dir, texts):
    benchmark_items = [
        text
        for (text,) in collect_rows(
            read_corpus_table(spark, data_dir, "benchmark"), "text"
        )
    ]
    expected = [any(item in text for item in benchmark_items) for text in texts]
    assert (
        any(expected)
        and collect_by_doc_id(
            queries.contaminated_documents(spark, data_dir), "contaminated"
        )
        == expected
    )


def test_nearest_neighbour_search_meets_recall_target(spark, data_dir):
    ids, vectors = map(
        np.array,
        zip(
            *collect_rows(
                read_corpus_table(spark, data_dir, "embeddings"), "vec_id", "embedding"
            )
        ),
    )
    similarities = vectors @ vectors.T
    np.fill_diagonal(similarities, -np.inf)
    nearest_ids = ids[similarities.argsort()[:, -20:]]
    expected = {
        (query_id, vec_id)
        for query_id, vec_ids in zip(ids, nearest_ids)
        if query_id % 20 == 0
        for vec_id in vec_ids
    }
    actual = collect_rows(
        queries.nearest_embeddings(spark, data_dir), "query_id", "vec_id"
    )
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.9 * len(expected)


def test_tokenization_round_trips_every_document(spark, data_dir, texts):
    assert collect_by_doc_id(
        queries.document_tokens(spark, data_dir), "round_trip"
    ) == [True] * len(texts)


def test_replaces_pii_and_preserves_other_text(spark, data_dir, texts):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\b\d{16}\b|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+"
    )
    pseudonymised = collect_by_doc_id(
        queries.pseudonymised_documents(spark, data_dir), "text"
    )
    pii_before, pii_after = (
        {value for text in corpus for value in pii_pattern.findall(text)}
        for corpus in (texts, pseudonymised)
    )
    assert len(pii_before) == len(pii_after) > 50 and pii_before.isdisjoint(pii_after)
    assert [pii_pattern.sub("", text) for text in pseudonymised] == [
        pii_pattern.sub("", text) for text in texts
    ]
