"""Approximate maximum inner product search using multi-index hashing of binary codes.

Vectors are encoded as sign bits after a rotation learned by iterative quantisation (Gong and Lazebnik, 2011). Each
code substring has its own hash table. By the pigeonhole principle, a code within the search radius is close to the
query in at least one table (Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing", 2012).
Candidates are re-ranked using the original vectors.
"""

import math
from collections.abc import Callable
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirefold.llm.tables import is_sampled, materialize
from wirefold.llm.texts import sizes_to_offsets, concat_ranges
from wirefold.operators.columns import alias_columns
from wirefold.operators.ordering import top_n_per_group

CODE_BITS = 64
_MATCH_SCHEMA = "query_id long, vec_id long, score double, distance long"
_ROTATION_STEPS = 30


class Coder(NamedTuple):
    """Encodes vectors as 64-bit binary codes."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray) -> "Coder":
        """Learn the rotation that minimises the binary quantisation error of the centred sample."""
        centre = sample.mean(axis=0)
        centred = (sample - centre) / np.abs(sample).max()
        target = np.random.default_rng(0).standard_normal((sample.shape[1], CODE_BITS))
        for _ in range(_ROTATION_STEPS):
            u, _, vh = np.linalg.svd(target, full_matrices=False)
            rotation = u @ vh
            target = centred.T @ np.sign(centred @ rotation)
        return cls(centre, rotation)

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Rotate each vector and pack the signs of its coordinates into a 64-bit code."""
        return np.packbits(vectors @ self.rotation > 0, axis=1).view(np.uint64).ravel()


class MultiIndex:
    """Hamming index with one hash table per code substring, sized for about one code per bucket."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        num_tables = math.ceil(CODE_BITS / np.clip(len(codes).bit_length() - 1, 4, 20))
        self._tables = []
        for low, high in pairwise(
            CODE_BITS * n // num_tables for n in range(num_tables + 1)
        ):
            masks = np.arange(1 << (high - low))
            keys = (codes >> np.uint64(low)).astype(np.int64) & masks[-1]
            sizes = np.bincount(keys, minlength=len(masks))
            popcounts = np.bitwise_count(masks)
            masks_by_radius = [
                masks[popcounts <= radius] for radius in range(high - low + 1)
            ]
            self._tables.append(
                (
                    low,
                    masks_by_radius,
                    sizes_to_offsets(sizes),
                    sizes,
                    np.argsort(keys, kind="stable"),
                )
            )

    def within(self, code: np.uint64, radius: int) -> np.ndarray:
        """Return the indices of all codes within Hamming distance ``radius`` of ``code``.

        The search is exact: ``table_radius + 1`` sums to ``radius + 1`` across the tables, so a code missed by
        every table must be outside the radius.
        """
        seen = np.zeros(len(self.codes), bool)
        for table_index, (low, masks_by_radius, offsets, sizes, rows) in enumerate(
            self._tables[: radius + 1]
        ):
            table_radius = min(
                (radius - table_index) // len(self._tables), len(masks_by_radius) - 1
            )
            buckets = masks_by_radius[table_radius] ^ (
                (int(code) >> low) & (len(sizes) - 1)
            )
            seen[rows[concat_ranges(offsets[buckets], sizes[buckets])]] = True
        candidates = np.flatnonzero(seen)
        return candidates[np.bitwise_count(self.codes[candidates] ^ code) <= radius]


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(table), -1)
    )


def _search_shard(
    coder: Coder, k: int, radius: int, shard: pa.Table, queries: pa.Table
) -> pa.Table:
    """Return each query's top ``k`` matches in the shard, expanding ``radius`` if there are too few candidates."""
    matches = [
        (
            np.zeros(0, np.int64),
            np.zeros(0, np.int64),
            np.zeros(0),
            np.zeros(0, np.int64),
        )
    ]
    if len(shard) and len(queries):
        ids = shard["vec_id"].to_numpy()
        vectors = _to_embedding_matrix(shard)
        query_vectors = _to_embedding_matrix(queries)
        # Centring the candidates preserves their inner product ranking. Centring a query would not.
        index = MultiIndex(coder.codes(vectors - coder.centre))
        for query_id, query, code in zip(
            queries["vec_id"].to_numpy(), query_vectors, coder.codes(query_vectors)
        ):
            for search_radius in range(radius, CODE_BITS + 1):
                hits = (
                    index.within(code, search_radius)
                    if search_radius < CODE_BITS
                    else np.arange(len(ids))
                )
                hits = hits[ids[hits] != query_id]
                if len(hits) >= k:
                    break
            scores = np.einsum("ij,j->i", vectors[hits], query)
            shortlist = (
                np.flatnonzero(scores >= np.partition(scores, -k)[-k])
                if len(hits) > k
                else np.arange(len(hits))
            )
            top_k = shortlist[
                np.lexsort((ids[hits[shortlist]], -scores[shortlist]))[:k]
            ]
            distances = np.bitwise_count(index.codes[hits[top_k]] ^ code).astype(
                np.int64
            )
            matches.append(
                (
                    np.full(len(top_k), query_id),
                    ids[hits[top_k]],
                    scores[top_k],
                    distances,
                )
            )
    return pa.table(
        [np.concatenate(column) for column in zip(*matches)],
        ["query_id", "vec_id", "score", "distance"],
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep rows with a non-null id and a finite, non-zero vector. Relies on Spark ordering NaN above infinity."""
    max_abs = F.greatest(
        F.abs(F.array_max("embedding")), F.abs(F.array_min("embedding"))
    )
    has_no_nulls = F.forall("embedding", lambda component: component.isNotNull())
    is_valid = (
        F.col("vec_id").isNotNull()
        & (max_abs > 0)
        & (max_abs < math.inf)
        & has_no_nulls
    )
    return vectors.select(F.col("vec_id").cast("long"), "embedding").filter(is_valid)


def _sample(df: DataFrame, row_count: int, limit: int) -> DataFrame:
    """Return a deterministic sample of at most ``limit`` out of ``row_count`` rows."""
    return (
        df.filter(is_sampled("vec_id", 2 * limit / max(row_count, 1)))
        .orderBy(F.hash("vec_id"), "vec_id")
        .limit(limit)
    )


def _search_in_blocks(
    vectors: DataFrame,
    num_shards: int,
    queries: DataFrame,
    num_blocks: int,
    search: Callable,
    k: int,
) -> DataFrame:
    """Search every pair of vector shard and query block, then rank the top ``k`` matches per query."""

    def replicate_and_group(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ):
        bucket_id = F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(num_buckets)).cast(
            "int"
        )
        replica_id = F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        return df.select(
            "*", *alias_columns(**{bucket_col: bucket_id, replica_col: replica_id})
        ).groupBy("shard", "block")

    cogrouped = replicate_and_group(
        vectors, "shard", num_shards, "block", num_blocks
    ).cogroup(replicate_and_group(queries, "block", num_blocks, "shard", num_shards))
    matches = cogrouped.applyInArrow(
        lambda shard, block: search(shard, block), _MATCH_SCHEMA
    )
    return top_n_per_group(
        matches, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.96,
    training_rows: int = 10_000,
    calibration_queries: int = 128,
    shard_rows: int = 16_384,
    block_rows: int = 16_384,
) -> DataFrame:
    """Return each query's ``k`` nearest neighbours: ``query_id``, 1-based ``rank``, ``vec_id`` and exact ``score``.

    Both inputs need ``vec_id`` and ``embedding``. All vectors are indexed in shards of about ``shard_rows``, and each
    shard is searched with query blocks of about ``block_rows``. The rotation is trained on at most ``training_rows``
    vectors. The search uses the smallest radius that achieves ``recall`` against a full brute-force search on at
    most ``calibration_queries`` queries, so poorly clustered data increases runtime rather than reducing accuracy.

    Self-matches are excluded and ties go to the smaller id. If there are fewer than ``k`` candidates, all are
    returned. Rows are dropped if their id is null, or their vector is null, zero, not of the most common dimension,
    or has a null or non-finite component. Identical rows are deduplicated, and queries with the same id share one
    result list.
    """
    dimension_counts = (
        _filter_valid_vectors(vectors)
        .groupBy(F.size("embedding").alias("length"))
        .count()
    )
    most_common = dimension_counts.orderBy(F.desc("count"), "length").first()
    if most_common is None:
        return vectors.sparkSession.createDataFrame(
            [], "query_id long, rank int, vec_id long, score double"
        )
    dimension_matches = F.size("embedding") == most_common["length"]
    vectors, queries = (
        materialize(_filter_valid_vectors(df).filter(dimension_matches).distinct())
        for df in (vectors, queries)
    )
    vector_count = vectors.count()
    query_count = queries.count()
    coder = Coder.fit(
        _to_embedding_matrix(_sample(vectors, vector_count, training_rows).toArrow())
    )
    num_shards = math.ceil(vector_count / shard_rows)
    num_blocks = max(math.ceil(query_count / block_rows), 1)

    query_sample = _sample(queries, query_count, calibration_queries)
    ground_truth = _search_in_blocks(
        vectors,
        num_shards,
        query_sample,
        1,
        partial(_search_shard, coder, k, CODE_BITS),
        k,
    )
    radius = ground_truth.agg(F.ceil(F.percentile("distance", recall))).first()[0] or 0
    neighbours = _search_in_blocks(
        vectors,
        num_shards,
        queries,
        num_blocks,
        partial(_search_shard, coder, k, radius),
        k,
    )
    return neighbours.select("query_id", "rank", "vec_id", "score")
