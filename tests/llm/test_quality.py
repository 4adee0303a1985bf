"""Test quality scoring against held-out labels, and hierarchical priors against hand-computed values."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    collect_by_doc_id,
    make_df,
    random_text,
    with_conflicting_columns,
    random_words,
)
from wirefold.llm.quality import TextModel, train_text_model, score_quality


def make_labelled_df(spark, rows):
    return make_df(spark, "text string, quality int", rows)


def score_rows(spark, model, rows):
    docs = make_df(spark, "doc_id long, site string, section string, text string", rows)
    return score_quality(
        with_conflicting_columns(docs, "host", "score", "evidence"),
        model,
        F.col("site"),
        F.col("section"),
    )


def sample_text(rng, is_good):
    size = rng.randint(20, 300)
    junk_texts = [
        " | ".join(random_words(rng, size)),
        "!! ".join(random_words(rng, size)).upper(),
        " ".join(random_words(rng, 1) * size),
    ]
    return random_text(rng, size) if is_good else rng.choice(junk_texts)


def make_stub_model():
    """Return a stub model that parses each text as a float and uses it as the evidence value."""

    class StubTextModel(TextModel):
        def evidence(self, texts):
            return (np.array(texts.to_pylist(), float),)

    return StubTextModel()


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [(sample_text(rng, i % 4), int(i % 4 > 0)) for i in range(400)]
    return train_text_model(
        make_labelled_df(spark, [*rows, *rows[:9], (None, 1), ("unjudged", None)]),
        documents_per_label=150,
    )


def test_classifies_held_out_texts(spark, model):
    rng = random.Random(1)
    labels = [i % 3 > 0 for i in range(300)]
    rows = [
        (doc_id, f"host{doc_id % 7}", "/", sample_text(rng, is_good))
        for doc_id, is_good in enumerate(labels)
    ]
    assert collect_by_doc_id(score_rows(spark, model, rows), "keep") == labels


def test_neutral_text_falls_back_to_path_then_host_then_corpus_prior(spark):
    site_counts = {
        ("good", "/a"): (50, 0),
        ("good", "/b"): (50, 0),
        ("good", "/spam"): (0, 20),
        ("bad", "/a"): (2, 80),
    }
    site_counts["sparse", "/a"] = (0, 1)
    rows = [
        (9, *site, text)
        for site, (n_good, n_bad) in site_counts.items()
        for text in ["30"] * n_good + ["-30"] * n_bad
    ]
    test_sites = [
        ("good", "/a"),
        ("good", "/new"),
        ("new", "/a"),
        ("sparse", "/a"),
        ("good", "/spam"),
        ("bad", "/a"),
    ]
    neutral_rows = [(doc_id, *site, "0") for doc_id, site in enumerate(test_sites)]
    scores = collect_by_doc_id(
        score_rows(spark, make_stub_model(), neutral_rows + rows), "score"
    )
    assert scores[:6] == sorted(scores[:6], reverse=True)
    assert scores[0] > 0.95 and scores[3] > 0.2 and scores[4] < 0.1
    assert scores[2] == pytest.approx((102 + 3 + 1) / (len(rows) + 6 + 2))


def test_pools_sites_that_differ_only_by_sampling_noise(spark):
    rows = [
        (doc_id, f"host{doc_id // 10}", "/", "30" if doc_id % 2 else "-30")
        for doc_id in range(400)
    ]
    assert collect_by_doc_id(
        score_rows(spark, make_stub_model(), rows), "path_prior"
    ) == pytest.approx([0.5] * 400, abs=1e-4)


def test_handles_nulls_duplicates_and_long_texts(spark, model):
    rng = random.Random(2)
    trailing_junk_text = random_text(rng, 300) + " BUY!!" * 200_000
    rows = [
        (0, None, None, None),
        (0, None, None, ""),
        *[(1, "a", None, random_text(rng, 90))] * 2,
    ]
    actual = collect_by_doc_id(
        score_rows(spark, model, [*rows, (None, "b", "/", trailing_junk_text)]),
        "score",
        "keep",
    )
    assert (
        actual[0] == actual[1]
        and actual[2] == actual[3]
        and [keep for _, keep in actual[2:]] == [True, True, False]
    )
    assert all(math.isfinite(score) and 0 <= score <= 1 for score, _ in actual)


def test_handles_empty_tables_and_single_label(spark, model):
    assert score_rows(spark, model, []).isEmpty()
    assert collect_by_doc_id(
        score_rows(
            spark,
            train_text_model(make_labelled_df(spark, [])),
            [(0, "a", "/", "text")],
        ),
        "score",
    ) == [0.5]
    assert train_text_model(make_labelled_df(spark, [("fine", 1)])) == TextModel(
        good_share=2 / 3
    )
