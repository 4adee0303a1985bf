"""Test multi-index hashing against a linear scan, and nearest-neighbour search against brute force."""

import math

import numpy as np
import pytest

from tests.comparing import assert_rows, collect_rows
from tests.llm.corpus import make_df, with_conflicting_columns
from wirefold.llm.neighbours import Coder, MultiIndex, find_nearest_neighbours


def make_embeddings(spark, rows):
    return make_df(spark, "vec_id long, embedding array<float>", rows)


def generate_clustered_vectors(rng, count, dim):
    return rng.standard_normal((30, dim))[
        rng.integers(30, size=count)
    ] + 0.3 * rng.standard_normal((count, dim))


@pytest.mark.parametrize("count", [1, 40, 5000])
def test_probing_retrieves_exactly_the_codes_within_hamming_radius(count):
    rng = np.random.default_rng(count)
    query = rng.integers(2**64, dtype=np.uint64)
    codes = (
        query
        ^ np.packbits(rng.random((count, 64)) < rng.random((count, 1)), axis=1)
        .view(np.uint64)
        .ravel()
    )
    index = MultiIndex(codes)
    for radius in range(65):
        expected = np.flatnonzero(np.bitwise_count(codes ^ query) <= radius)
        assert sorted(index.within(query, radius)) == list(expected)


def test_learned_rotation_quantises_better_than_random_rotation():
    rng = np.random.default_rng(0)
    sample = generate_clustered_vectors(rng, 1000, 64)
    coder = Coder.fit(sample)
    random_rotation = np.linalg.qr(rng.standard_normal((64, 64))).Q
    assert np.allclose(coder.rotation @ coder.rotation.T, np.eye(64))
    centred = sample - coder.centre
    assert (
        np.abs(centred @ coder.rotation).sum()
        > 1.1 * np.abs(centred @ random_rotation).sum()
    )


@pytest.mark.parametrize("shape", ["uniform", "clustered", "uneven lengths"])
def test_recall_against_brute_force_across_shards_and_blocks(spark, shape):
    rng = np.random.default_rng(1)
    vectors = (
        {
            "uniform": rng.standard_normal((3000, 64)),
            "clustered": generate_clustered_vectors(rng, 3000, 100) + 2,
            "uneven lengths": rng.standard_normal((3000, 12))
            * rng.lognormal(size=(3000, 1)),
        }[shape]
        .astype(np.float32)
        .astype(float)
    )
    embeddings_df = make_embeddings(spark, enumerate(vectors.tolist()))
    queries_df = embeddings_df.filter("vec_id % 10 = 0")
    actual = sorted(
        collect_rows(
            find_nearest_neighbours(
                embeddings_df, queries_df, 10, shard_rows=1100, block_rows=160
            )
        )
    )
    assert [row[:2] for row in actual] == [
        (query, rank) for query in range(0, 3000, 10) for rank in range(1, 11)
    ]
    dot_products = vectors @ vectors.T
    np.fill_diagonal(dot_products, -np.inf)
    assert all(
        math.isclose(score, dot_products[query, neighbour], rel_tol=1e-9)
        for query, _, neighbour, score in actual
    )
    tenth_best = np.sort(dot_products)[:, -10]
    assert (
        np.mean(
            [
                dot_products[query, neighbour] >= tenth_best[query]
                for query, _, neighbour, _ in actual
            ]
        )
        >= 0.9
    )


def test_handles_ties_duplicates_invalid_vectors_and_conflicting_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [1, math.nan],
        [-math.inf, 1],
        [1, 2, 3],
    ]
    valid_rows = [(0, [1, 0]), (3, [2, 1]), (2, [2, 5]), (2, [2, 5]), (1, [-1, 0])]
    embeddings_df = make_embeddings(
        spark, [*valid_rows, (None, [9, 9]), *enumerate(invalid_vectors, 10)]
    )
    embeddings_df = with_conflicting_columns(
        embeddings_df, "score", "rank", "shard", "query_id"
    )
    neighbours_df = find_nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id NOT IN (1, 2, 3)")
    )
    assert_rows(neighbours_df, [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -1.0)])


def test_identical_vectors_are_ranked_by_id(spark):
    embeddings_df = make_embeddings(
        spark, [(vec_id, [0.1, 0.7, 0.3]) for vec_id in range(500)]
    )
    neighbours_df = find_nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id = 1"), 3, shard_rows=100
    )
    assert_rows(neighbours_df.select("rank", "vec_id"), [(1, 0), (2, 2), (3, 3)])


def test_handles_empty_inputs_and_single_vector(spark):
    empty_df = make_embeddings(spark, [])
    single_df = make_embeddings(spark, [(0, [1.0])])
    results = [
        find_nearest_neighbours(*inputs)
        for inputs in (
            (empty_df, single_df),
            (single_df, empty_df),
            (single_df, single_df),
        )
    ]
    assert all(
        result.isEmpty() and result.dtypes == results[0].dtypes for result in results
    )
