"""Test the Jaccard similarity join against a brute-force all-pairs reference."""

import random
from collections import Counter
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_rows
from tests.llm.corpus import (
    collect_by_doc_id,
    make_documents,
    make_df,
    random_text,
    with_conflicting_columns,
    random_words,
)
from wirefold.llm import near_duplicates
from wirefold.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from wirefold.llm.shingles import Similarity


def reference_shingles(text, width):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def reference_similarity_join(texts, similarity):
    """Return each text's shingle count and component id, and the similar pairs among each shingle set's first texts."""
    shingle_sets = [reference_shingles(text, similarity.width) for text in texts]
    groups, pairs = list(range(len(texts))), []
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= similarity.percent * len(left | right):
            merged_groups = groups[a], groups[b]
            groups = [
                min(merged_groups) if group in merged_groups else group
                for group in groups
            ]
            if (shingle_sets.index(left), shingle_sets.index(right)) == (a, b):
                pairs.append((a, b, len(left & right) / len(left | right)))
    return [
        (len(shingles), group) for shingles, group in zip(shingle_sets, groups)
    ], pairs


def apply_random_edits(rng, words, n_edits):
    edited = list(words)
    for _ in range(n_edits):
        position = rng.randrange(len(edited) + 1)
        edited[position : position + rng.randint(0, 1)] = random_words(
            rng, rng.randint(0, 1)
        )
    return edited


def generate_near_duplicates(rng):
    """Generate texts of varying length by chaining edits near the similarity threshold. Some share a long passage."""
    shared_passage, texts = random_words(rng, 60), []
    for size in (1, 4, 6, 9, 14, 25, 40, 70, 70, 150, 400):
        variants = [random_words(rng, size) + shared_passage * (size % 2)]
        for _ in range(24):
            variants.append(
                apply_random_edits(
                    rng, rng.choice(variants), rng.randint(0, 2 + size // 30)
                )
            )
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "similarity",
    [Similarity(), Similarity(class_limits=(1, 8)), Similarity(50, 2, (2, 4, 16))],
    ids=repr,
)
def test_groups_and_pairs_match_brute_force(spark, similarity):
    texts = generate_near_duplicates(random.Random(repr(similarity)))
    expected_groups, expected_pairs = reference_similarity_join(texts, similarity)
    assert len(expected_pairs) > 100
    assert (
        collect_by_doc_id(
            find_near_duplicate_groups(make_documents(spark, texts), similarity),
            "n_shingles",
            "component_id",
        )
        == expected_groups
    )
    assert_rows(
        find_similar_pairs(make_documents(spark, texts), similarity), expected_pairs
    )


@settings(max_examples=500, deadline=None, database=None)
@given(st.integers(1, 150), st.integers(30, 100), st.randoms(use_true_random=True))
def test_similar_sets_always_share_a_signature_within_size_bounds(
    n_shared, percent, rng
):
    similarity = Similarity(percent, class_limits=(2, 5))
    n_different = n_shared * 100 // percent - n_shared
    tokens = [rng.getrandbits(63) for _ in range(n_shared + n_different)]
    counts = dict(
        zip(
            tokens,
            rng.choices(
                [2, 4, 9], [rng.random() ** 4 + 1e-9 for _ in range(3)], k=len(tokens)
            ),
        )
    )
    n_left_only = rng.randint(0, n_different)
    left = tokens[: n_shared + n_left_only]
    right = tokens[n_left_only:]
    signatures = [
        similarity.signatures(len(s), np.array(s), np.array([counts[t] for t in s]))
        for s in (left, right)
    ]
    assert any(
        max_size >= len(right) and signatures[1].get(key, 0) >= len(left)
        for key, max_size in signatures[0].items()
    )


def test_handles_edge_case_texts_and_exact_threshold(spark):
    long_text = random_text(random.Random(0), 200_000)
    threshold_texts = [" ".join(map(str, range(count))) for count in (24, 20, 16)]
    texts = [
        None,
        None,
        "",
        " \n",
        "A b",
        "a\tB ",
        "É",
        "é",
        "a\xa0b",
        "x " * 50,
        "x " * 5,
        *threshold_texts,
    ]
    texts += [long_text, long_text + " more", long_text[: len(long_text) // 2]]
    actual = collect_by_doc_id(
        find_near_duplicate_groups(make_documents(spark, texts)),
        "n_shingles",
        "component_id",
    )
    assert actual == reference_similarity_join(texts, Similarity())[0]
    assert [group for _, group in actual] == [
        0,
        1,
        2,
        3,
        4,
        4,
        6,
        7,
        8,
        9,
        9,
        11,
        11,
        13,
        14,
        14,
        16,
    ]


def test_handles_null_ids_duplicate_ids_and_conflicting_columns(spark):
    text_a, text_b, text_c = (random_text(random.Random(seed), 60) for seed in range(3))
    rows = [
        (None, text_a),
        (5, text_a + " x"),
        (5, text_a + " x"),
        (7, text_a),
        (7, text_b),
        (8, text_b),
        (None, text_c),
    ]
    docs = with_conflicting_columns(
        make_df(spark, "doc_id long, text string", rows), "node", "kept", "component_id"
    )
    expected = [(None, 5), (5, 5), (5, 5), (7, 5), (7, 7), (8, 7), (None, None)]
    assert_rows(
        find_near_duplicate_groups(docs).select("doc_id", "component_id"), expected
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows(
        deduplicated_df.select("doc_id", "text"), [row for row in rows if row[0] != 8]
    )


def test_comparison_count_is_linear_for_large_near_duplicate_group(spark):
    rng = random.Random(1)
    pair_counts = []
    original_verify = near_duplicates._verified
    base_words = random_words(rng, 150)
    shared_passage = random_text(rng, 60)
    texts = [
        " ".join(apply_random_edits(rng, base_words, rng.randint(0, 2)))
        for _ in range(1500)
    ]
    texts += [f"{random_text(rng, 12)} {shared_passage}" for _ in range(1500)]

    def count_and_verify(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    with patch.object(near_duplicates, "_verified", count_and_verify):
        group_sizes = Counter(
            collect_by_doc_id(
                find_near_duplicate_groups(make_documents(spark, texts)), "component_id"
            )
        )
    assert group_sizes[0] == 1500 and len(group_sizes) == 1501
    assert sum(pair_counts) < 2 * len(texts)


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).isEmpty()
