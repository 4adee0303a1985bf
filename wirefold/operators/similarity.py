"""Detection of hosts with similar destination sets, using MinHash LSH followed by exact verification.

Two hosts become a candidate pair only if all hashes in a band match, so widely shared destinations such as a server
pool or a DNS resolver generate very few candidates.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirefold.operators.columns import all_not_null, alias_columns
from wirefold.operators.joins import join_summary
from wirefold.schemas import PAIR_KEYS
from wirefold.session import checkpoint

# False negative rate for a pair exactly at the threshold. It is far lower for more similar pairs.
_MISS_CHANCE = 0.001
# Use the longest band for which such a pair still has at least this collision probability per band.
_BAND_CHANCE = 0.04
_LONGEST_BAND = 16
_ROWS_PER_SHARD = 1024


def _group_identical_sets(edges: DataFrame, min_destinations: int) -> DataFrame:
    """Group hosts that have identical destination sets.

    Each host is returned with its set ``size``, its group's representative (``leader``) and the number of hosts in
    the group (``twins``).
    """
    digests = {
        f"digest_{seed}": F.bit_xor(F.xxhash64(F.lit(seed), "dst_ip"))
        for seed in (1, 2)
    }
    hosts = (
        edges.groupBy(F.col("src_ip").alias("ip"))
        .agg(*alias_columns(size=F.count("*"), **digests))
        .filter(F.col("size") >= min_destinations)
    )
    fingerprint = ["size", *digests]
    host_groups = hosts.groupBy(*fingerprint).agg(
        *alias_columns(leader=F.min("ip"), twins=F.count("*"))
    )
    return join_summary(hosts, host_groups, fingerprint).drop(*digests)


def _compute_lsh_buckets(entries: DataFrame, percent: int) -> DataFrame:
    """Compute each representative's LSH ``bucket`` in every band.

    MinHash values are partially aggregated before the shuffle, so this scales to huge sets such as a scanner's.
    """
    threshold = min(percent, 99) / 100
    rows_per_band = min(max(int(math.log(_BAND_CHANCE, threshold)), 1), _LONGEST_BAND)
    num_bands = math.ceil(math.log(_MISS_CHANCE, 1 - threshold**rows_per_band))
    min_hashes = (F.min(F.xxhash64("seed", F.lit(row))) for row in range(rows_per_band))
    return (
        entries.withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(num_bands))))
        .withColumn("seed", F.xxhash64("band", "dst_ip"))
        .groupBy("leader", "size", "band")
        .agg(F.xxhash64(*min_hashes).alias("bucket"))
        .drop("band")
    )


def _salted_join(
    left: DataFrame, right: DataFrame, key: str, group_size_column: str, salt: str
) -> DataFrame:
    """Equi-join on ``key`` with salting to spread skewed keys across tasks. Both sides need ``group_size_column``."""
    num_shards = F.ceil(F.col(group_size_column) / _ROWS_PER_SHARD).cast("int")
    salted = left.withColumn("shard", F.pmod(F.hash(salt), num_shards))
    replicated = right.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), num_shards - 1))
    )
    return (
        salted.drop(group_size_column)
        .join(replicated.drop(group_size_column), [key, "shard"])
        .drop("shard")
    )


def _find_candidate_pairs(entries: DataFrame, percent: int) -> DataFrame:
    """Find pairs of representatives that share a bucket and whose set sizes are close enough to meet the threshold."""
    buckets = checkpoint(_compute_lsh_buckets(entries, percent))
    collisions = join_summary(
        buckets,
        buckets.groupBy("bucket").count().filter(F.col("count") > 1),
        ["bucket"],
    )
    left, right = (
        collisions.withColumnsRenamed(
            {"leader": f"leader_{side}", "size": f"size_{side}"}
        )
        for side in "ab"
    )
    sizes = F.col("size_a"), F.col("size_b")
    return (
        _salted_join(left, right, "bucket", "count", salt="leader_a")
        .filter(
            (F.col("leader_a") < F.col("leader_b"))
            & (F.least(*sizes) * 100 >= F.greatest(*sizes) * percent)
        )
        .select("leader_a", "leader_b", (sizes[0] + sizes[1]).alias("sizes"))
        .distinct()
    )


def _verified(candidates: DataFrame, entries: DataFrame, percent: int) -> DataFrame:
    intersection_size = F.col("shared_destinations")
    union_size = F.col("sizes") - intersection_size
    return (
        candidates.join(
            entries.select(F.col("leader").alias("leader_a"), "dst_ip"), "leader_a"
        )
        .join(
            entries.select(F.col("leader").alias("leader_b"), "dst_ip"),
            ["leader_b", "dst_ip"],
            "semi",
        )
        .groupBy("leader_a", "leader_b", "sizes")
        .agg(F.count("*").alias("shared_destinations"))
        .filter(intersection_size * 100 >= union_size * percent)
        .select(
            "leader_a",
            "leader_b",
            intersection_size,
            (intersection_size / union_size).alias("similarity"),
        )
    )


def find_similar_hosts(
    stats: DataFrame, percent: int = 60, min_destinations: int = 8
) -> DataFrame:
    """Find pairs of sources whose destination sets have a Jaccard similarity of at least ``percent``.

    Reported metrics are exact, and the false negative rate is at most 0.1%. Hosts with identical sets are never missed:
    they are deduplicated to one representative for comparison and expanded again in the result.
    """
    edges = checkpoint(
        stats.filter(all_not_null(*PAIR_KEYS)).select(*PAIR_KEYS).distinct()
    )
    hosts = checkpoint(_group_identical_sets(edges, min_destinations))
    representatives = hosts.filter(F.col("ip") == F.col("leader"))
    entries = checkpoint(
        edges.withColumnRenamed("src_ip", "leader").join(
            representatives.select("leader", "size"), "leader"
        )
    )

    self_pairs = representatives.filter(F.col("twins") > 1).select(
        *alias_columns(
            leader_a="leader",
            leader_b="leader",
            shared_destinations="size",
            similarity=F.lit(1.0),
        )
    )
    set_pairs = _verified(
        _find_candidate_pairs(entries, percent), entries, percent
    ).unionByName(self_pairs)
    left_expanded = set_pairs.join(
        hosts.select(*alias_columns(leader_a="leader", one="ip")), "leader_a"
    ).join(
        representatives.select(*alias_columns(leader_b="leader", twins="twins")),
        "leader_b",
    )
    right_hosts = hosts.select(
        *alias_columns(leader_b="leader", other="ip", twins="twins")
    )
    addresses = alias_columns(
        ip_a=F.least("one", "other"), ip_b=F.greatest("one", "other")
    )
    return (
        _salted_join(left_expanded, right_hosts, "leader_b", "twins", salt="one")
        .filter(
            (F.col("leader_a") != F.col("leader_b")) | (F.col("one") < F.col("other"))
        )
        .select(*addresses, "shared_destinations", "similarity")
    )
