"""Test benchmark overlap detection against a brute-force reference that checks every alignment."""

import random
from itertools import combinations

import pytest

from tests.comparing import assert_rows, collect_rows
from tests.llm.corpus import (
    collect_by_doc_id,
    make_documents,
    make_df,
    get_physical_plan,
    random_text,
    with_conflicting_columns,
    random_words,
)
from wirefold.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from wirefold.operators.joins import BROADCAST_LIMIT_SETTING
from wirefold.session import scoped_conf

BENCHMARK_WORDS = [f"w{i}" for i in range(13)]


def make_benchmark(spark, texts):
    return make_df(spark, "item_id long, text string", enumerate(texts))


def reference_overlaps(doc, item):
    for offset in range(-len(item), len(doc)):
        matches = [
            0 <= i + offset < len(doc) and doc[i + offset] == word
            for i, word in enumerate(item)
        ]
        if len(item) >= 7 and any(
            sum(matches[i : i + 13]) >= min(11, len(item)) for i in range(len(item))
        ):
            return True
    return False


def test_tolerates_at_most_two_substitutions(spark):
    cases = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    texts = [
        " ".join(
            [
                "before",
                *("x" if i in positions else w for i, w in enumerate(BENCHMARK_WORDS)),
            ]
        )
        for positions in cases
    ]
    flagged_df = flag_contaminated(
        make_documents(spark, texts), make_benchmark(spark, [" ".join(BENCHMARK_WORDS)])
    )
    assert collect_by_doc_id(flagged_df, "contaminated") == [
        len(positions) <= 2 for positions in cases
    ]


@pytest.mark.parametrize("broadcast_limit", ["0", "1000000"])
def test_overlaps_match_brute_force(spark, broadcast_limit):
    rng = random.Random(0)
    items = [rng.choices("abc", k=rng.randint(5, 20)) for _ in range(25)]
    docs = [rng.choices("abc", k=rng.randint(0, 50)) for _ in range(400)]
    expected = [
        (d, i)
        for d, doc in enumerate(docs)
        for i, item in enumerate(items)
        if reference_overlaps(doc, item)
    ]
    assert len(expected) > 30
    with scoped_conf(spark, {BROADCAST_LIMIT_SETTING: broadcast_limit}):
        overlaps_df = find_overlaps(
            make_documents(spark, map(" ".join, docs)),
            make_benchmark(spark, map(" ".join, items)),
        )
        assert ("Broadcast" in get_physical_plan(overlaps_df)) == (
            broadcast_limit != "0"
        )
        assert_rows(overlaps_df.select("doc_id", "item_id"), expected)


def test_detects_overlaps_despite_case_punctuation_unspaced_scripts_and_long_prefix(
    spark,
):
    ideographs = "".join(map(chr, range(0x4E00, 0x4E0F)))
    texts = [
        random_text(random.Random(1), 300_000)
        + "\n"
        + ",".join(BENCHMARK_WORDS).upper()
        + "!",
        f"前{ideographs}。",
    ]
    overlaps_df = find_overlaps(
        make_documents(spark, texts),
        make_benchmark(spark, [" ".join(BENCHMARK_WORDS), ideographs]),
    )
    assert_rows(overlaps_df, [(0, 0, 300_000, 300_012), (1, 1, 1, 15)])


def test_overlaps_do_not_cross_document_boundaries(spark):
    docs = spark.createDataFrame(
        [(0, " ".join(BENCHMARK_WORDS[:7])), (1, " ".join(BENCHMARK_WORDS[7:]))],
        "doc_id long, text string",
    )
    assert find_overlaps(
        docs.coalesce(1), make_benchmark(spark, [" ".join(BENCHMARK_WORDS)])
    ).isEmpty()


def test_handles_nulls_duplicates_and_conflicting_columns(spark):
    leaked_text = " ".join(BENCHMARK_WORDS)
    clean_text = " ".join(random_words(random.Random(2), 30))
    rows = [
        (0, None),
        (1, ""),
        (2, leaked_text),
        (2, leaked_text),
        (3, clean_text),
        (None, leaked_text),
    ]
    docs = with_conflicting_columns(
        make_df(spark, "doc_id long, text string", rows), "item_id", "seed", "leak_id"
    )
    items = with_conflicting_columns(
        make_benchmark(spark, [None, "", leaked_text, leaked_text]), "doc_id", "seeds"
    )
    clean = (False, 0, None)
    contaminated = (True, 2, 2)
    actual = collect_by_doc_id(
        flag_contaminated(docs, items.union(items)),
        "contaminated",
        "n_items",
        "item_id",
    )
    assert actual == [clean, clean, contaminated, contaminated, clean, contaminated]
    assert_rows(
        drop_contaminated(docs, items), collect_rows(docs.filter("doc_id != 2"))
    )


def test_handles_empty_inputs(spark):
    assert collect_by_doc_id(
        flag_contaminated(make_documents(spark, ["text"]), make_benchmark(spark, [])),
        "contaminated",
    ) == [False]
    assert flag_contaminated(
        make_documents(spark, []), make_benchmark(spark, [" ".join(BENCHMARK_WORDS)])
    ).isEmpty()


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        OverlapRule(masks=("1111111", "1110010111"))
