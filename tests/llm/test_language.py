"""Test language identification on held-out texts and against exact n-gram sets."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    collect_by_doc_id,
    make_documents,
    make_df,
    get_physical_plan,
    random_text,
    with_conflicting_columns,
)
from wirefold.llm.language import (
    LanguageFilters,
    identify_languages,
    train_language_filters,
)

# More languages than there are bits in a byte. Some share syllables, and some use distinct scripts.
SYLLABLES = {
    "aa": "ta ko mi ra su",
    "bb": "ta ko sch ung ei",
    "cc": "eau oi ç ré ta",
    "dd": "ción ñe ll os ra",
    "ee": "sz cz ów prz ko",
    "ff": "ää yy kk en mi",
    "gg": "ство не ый по ра",
    "hh": "και το ος με να",
    "ii": "的 一 是 不 了",
    "jj": "कि ता में रो है",
}


def make_labelled_df(spark, rows):
    return make_df(spark, "lang string, text string", rows)


@pytest.fixture(scope="module")
def filters(spark):
    rng = random.Random(0)
    rows = [
        (lang, random_text(rng, 80, syllables))
        for lang, syllables in SYLLABLES.items()
        for _ in range(12)
    ]
    return train_language_filters(
        make_labelled_df(spark, [*rows, (None, "no label"), ("zz", None)]),
        documents_per_language=10,
    )


def test_identifies_held_out_texts_without_shuffle(spark, filters):
    rng = random.Random(1)
    languages = list(SYLLABLES) * 10
    docs = make_documents(
        spark, [random_text(rng, 12, SYLLABLES[lang]).upper() for lang in languages]
    )
    predictions_df = identify_languages(docs, filters)
    assert collect_by_doc_id(predictions_df, "lang_pred") == languages
    assert all(0.5 < score <= 1 for score in collect_by_doc_id(predictions_df, "score"))
    assert get_physical_plan(predictions_df).count("Exchange") == get_physical_plan(
        docs
    ).count("Exchange")


def test_handles_edge_case_texts_and_conflicting_columns(spark, filters):
    rng = random.Random(2)
    mixed_language_text = (
        random_text(rng, 20_000, SYLLABLES["aa"])
        + " "
        + random_text(rng, 150_000, SYLLABLES["gg"])
    )
    texts = [
        None,
        "",
        " 12 ?! ",
        "\N{COMBINING ACUTE ACCENT}",
        "的",
        "的",
        mixed_language_text,
        "q",
    ]
    predictions = collect_by_doc_id(
        identify_languages(
            with_conflicting_columns(make_documents(spark, texts), "score"), filters
        ),
        "lang_pred",
        "score",
    )
    assert predictions[:4] == [("und", 0.0)] * 4
    assert [lang for lang, _ in predictions[4:7]] == ["ii", "ii", "gg"]
    assert predictions[7] == ("aa", 0.0)


def test_score_is_known_ngram_fraction_and_ties_favour_most_frequent_language(spark):
    trained_filters = train_language_filters(
        make_labelled_df(spark, [("rare", "abc"), ("usual", "abc"), ("usual", "abc")])
    )
    train_ngrams, query_ngrams = (
        {text[i : i + n] for n in (2, 3, 4) for i in range(6 - n)}
        for text in (" abc ", " abd ")
    )
    assert collect_by_doc_id(
        identify_languages(make_documents(spark, ["Abd!"]), trained_filters),
        "lang_pred",
        "score",
    ) == [
        ("usual", pytest.approx(len(train_ngrams & query_ngrams) / len(query_ngrams)))
    ]


def test_saturated_filter_false_positives_do_not_inflate_score():
    random_hashes = np.random.default_rng(0).integers(-(2**63), 2**63, 600_000)
    saturated_filters = LanguageFilters.of({"noise": random_hashes})
    _, scores = saturated_filters.identify(
        pa.array(
            [
                random_text(
                    random.Random(3), 20_000, " ".join("abcdefghijklmnopqrstuvwxyz")
                )
            ]
        )
    )
    assert saturated_filters.false_positive_rates[0] > 0.5 and scores[0] < 0.1


def test_handles_empty_inputs(spark, filters):
    assert identify_languages(make_documents(spark, []), filters).isEmpty()
    empty_filters = train_language_filters(make_labelled_df(spark, []))
    assert collect_by_doc_id(
        identify_languages(make_documents(spark, ["text"]), empty_filters),
        "lang_pred",
        "score",
    ) == [("und", 0.0)]


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 1 languages"):
        train_language_filters(
            make_labelled_df(spark, [("a", "a"), ("b", "b")]), max_languages=1
        )
