"""Test toxicity scores against hand-computed values, and a learned lexicon on held-out data. Insults are synthetic."""

import random

import pytest

from tests.llm.corpus import (
    collect_by_doc_id,
    make_documents,
    make_df,
    random_text,
    with_conflicting_columns,
    random_words,
)
from wirefold.llm.toxicity import Lexicon, drop_toxic, learn_lexicon, score_toxicity

LEXICON = Lexicon(
    {
        "idiot*": 0.5,
        "idiots": 1.0,
        "loser": 1.0,
        "trash": 1.0,
        "ass": 1.0,
        "shut up": 1.0,
        "bête": 1.0,
    }
)


def make_labelled_df(spark, rows):
    return make_df(spark, "text string, toxic int", rows)


@pytest.mark.parametrize(
    ("text", "terms"),
    [
        ("You IDIOT!!", ["idiot*"]),
        ("1d10t, id!ot and ídíótic", ["idiot*"] * 3),
        (
            "\N{CYRILLIC SMALL LETTER TE}r\N{GREEK SMALL LETTER ALPHA}sh ＬＯＳＥＲ",
            ["trash", "loser"],
        ),
        (
            "tr@$h 1o5er lo\N{ZERO WIDTH SPACE}ser @loser loser$$$",
            ["trash"] + ["loser"] * 4,
        ),
        ("idiots", ["idiots"]),
        ("Shut\n  up.", ["shut up"]),
        ("a closer class of 455 assets", []),
        ("Empty the trash can, loser; it is idiot-proof trash", ["loser", "trash"]),
        ("trash cannot", ["trash"]),
        ("BÊTE, be\N{COMBINING CIRCUMFLEX ACCENT}te, Rote Bete", ["bête"] * 2),
    ],
)
def test_lexicon_handles_obfuscation_word_boundaries_and_allowlisted_phrases(
    text, terms
):
    assert [term for _, term in LEXICON.hits(text)] == terms


def test_scores_decrease_with_length_and_handle_edge_cases(spark):
    filler = random_text(random.Random(0), 200_000)
    texts = [
        None,
        "",
        "loser".ljust(500),
        "loser".ljust(500),
        f"loser {filler}",
        filler + " loser" * 100,
    ]
    docs = with_conflicting_columns(make_documents(spark, texts), "score", "predicted")
    actual = collect_by_doc_id(
        score_toxicity(docs, LEXICON), "score", "predicted", "n_hits"
    )
    assert (
        actual[:4]
        == [(0.0, 0, 0)] * 2 + [(pytest.approx(1 / (1 + 0.75 * 3 / 7)), 1, 1)] * 2
    )
    assert [row[1:] for row in actual[4:]] == [(0, 1), (1, 100)]
    assert collect_by_doc_id(drop_toxic(docs, LEXICON), "text", "score") == [
        (texts[i], "extra") for i in (0, 1, 4)
    ]


def test_learned_lexicon_matches_unseen_variants_and_ignores_benign_cooccurring_words(
    spark,
):
    rng = random.Random(1)

    def make_text(is_toxic):
        words = random_words(rng, rng.randint(30, 300)) + [
            f"zorg{suffix}" for suffix in random_words(rng, 3 * is_toxic)
        ]
        return " ".join(rng.sample(words, len(words)))

    rows = [(make_text(i % 8 == 0), int(i % 8 == 0)) for i in range(400)]
    rows += [(make_text(True) + " bystander", 1) for _ in range(6)] + [
        (None, 1),
        ("zorgba", None),
        rows[1],
        rows[1],
    ]
    lexicon = learn_lexicon(
        with_conflicting_columns(make_labelled_df(spark, rows), "label", "words"),
        documents_per_label=200,
    )
    assert not lexicon.hits("bystander")
    labels = [i % 2 for i in range(200)]
    assert (
        collect_by_doc_id(
            score_toxicity(make_documents(spark, map(make_text, labels)), lexicon),
            "predicted",
        )
        == labels
    )


def test_handles_empty_tables_and_empty_lexicon(spark):
    assert (
        learn_lexicon(make_labelled_df(spark, []))
        == learn_lexicon(make_labelled_df(spark, [("fine", 0)]))
        == Lexicon()
    )
    assert score_toxicity(make_documents(spark, [])).isEmpty()
    assert collect_by_doc_id(
        score_toxicity(make_documents(spark, ["idiot"]), Lexicon({}, ())), "score"
    ) == [0.0]
