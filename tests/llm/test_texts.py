"""Test the shared helpers that prepare text for each task."""

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    collect_by_doc_id,
    make_documents,
    get_physical_plan,
    with_conflicting_columns,
)
from wirefold.llm.tables import sample_per_label, scratch_tables
from wirefold.llm.texts import iter_slices, split_words, with_text_analysis
from wirefold.storage.files import FileSystem, parent_path

TEXTS = st.lists(st.text(" \t\n\x0b\x1c\xa0abé", max_size=12), min_size=1)


@settings(database=None)
@given(TEXTS, st.integers(1, 40))
def test_slices_cover_each_text_once_and_respect_soft_byte_limit(texts, byte_limit):
    chunks = [
        chunk.to_pylist()
        for chunk in iter_slices(pa.array(texts), byte_limit, row_bytes=1)
    ]
    assert sum(chunks, []) == texts
    assert all(
        sum(len(text.encode()) + 1 for text in chunk[:-1]) < byte_limit
        for chunk in chunks
    )


@settings(database=None)
@given(TEXTS)
def test_splits_words_on_ascii_whitespace_only(texts):
    words = split_words(pa.array(["skipped", *texts])[1:])
    actual = list(
        zip(words.owner.tolist(), words.vocabulary.take(words.index).to_pylist())
    )
    assert actual == [
        (i, word.decode())
        for i, text in enumerate(texts)
        for word in text.encode().split()
    ]


def test_text_analysis_runs_once_and_handles_nulls_invalid_utf8_and_conflicting_columns(
    spark,
):
    # The last text is deliberately invalid UTF-8.
    text_col = F.when(F.col("doc_id") == 2, F.lit(b"a\xff").cast("string")).otherwise(
        F.col("text")
    )
    docs = with_conflicting_columns(
        make_documents(spark, ["abc", None, ""]).withColumn("text", text_col),
        "analysis",
        "SIZE",
    )
    result = with_text_analysis(docs, lambda texts: [pc.utf8_length(texts)], "size int")
    assert collect_by_doc_id(result, "size", "analysis") == [
        (3, "extra"),
        (0, "extra"),
        (2, "extra"),
    ]
    assert get_physical_plan(result.filter("size > 0")).count("ArrowEvalPython") == 1


def test_downsamples_only_frequent_labels(spark):
    docs = spark.range(5020).selectExpr("string(id) AS text", "id < 20 AS rare")
    counts = dict(
        sample_per_label(docs, "rare", {True: 20, False: 5000}, 200)
        .groupBy("rare")
        .count()
        .collect()
    )
    assert counts == {True: 20, False: pytest.approx(200, rel=0.25)}


def test_scratch_tables_are_cleaned_up_on_failure(spark):
    with pytest.raises(OSError, match="stopped"), scratch_tables(spark) as scratch:
        folder = parent_path(scratch.keep(spark.range(3)).inputFiles()[0])
        raise OSError("stopped")
    assert not FileSystem(spark, folder).find(folder, "*")
