"""Host graph algorithms: connected components, PageRank, and potential lateral movement.

All three are iterative. Each iteration is materialized to shared storage, so executor loss costs at most one iteration.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wirefold.operators.columns import (
    all_not_null,
    alias_columns,
    explode_structs,
    named_struct,
    sum_or_zero,
)
from wirefold.operators.joins import (
    broadcast_if_small,
    join_summary,
    prepare_lookup_table,
    estimate_row_bytes,
)
from wirefold.operators.threats import get_ip_indicators
from wirefold.schemas import PAIR_KEYS
from wirefold.session import (
    cached,
    checkpoint,
    checkpoint_with_metric,
    observe_metrics,
    new_shared_path,
)
from wirefold.storage.files import FileSystem, written

LINK_SERVICES = ("SSH", "MySQL", "PostgreSQL")
_EDGES_PER_TASK = 2_000_000
_HOPS_PER_STEP = 8


def _star_step(edges: DataFrame) -> DataFrame:
    """Apply one large-star and one small-star step to edges from a ``high`` address to a ``low`` one.

    Large-star replaces each edge's low endpoint with that endpoint's minimum neighbour. Small-star connects all
    lower neighbours of an address to the smallest of them. Both preserve connectivity.
    """
    high = F.col("high")
    low = F.col("low")
    min_neighbour = F.col("least")

    def get_min_neighbours(df: DataFrame, key: str) -> DataFrame:
        return (
            df.groupBy("high")
            .agg(F.min(low).alias("least"))
            .withColumnRenamed("high", key)
        )

    large_star = join_summary(
        edges, get_min_neighbours(edges, "low"), ["low"], "left"
    ).select(
        high,
        *alias_columns(
            low=F.coalesce(min_neighbour, low), moved=min_neighbour.isNotNull()
        ),
    )
    small_star = join_summary(
        large_star, get_min_neighbours(large_star, "high"), ["high"]
    ).select(
        *alias_columns(
            high=F.when(low == min_neighbour, high).otherwise(low),
            low=min_neighbour,
            moved=F.col("moved") | (low != min_neighbour),
        )
    )
    return small_star.groupBy("high", "low").agg(F.bool_or("moved").alias("moved"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Rewrite ``high``-to-``low`` edges until each node points to the minimum node of its connected component.

    This is the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014), which converges in a polylogarithmic number of steps regardless of graph diameter. Steps are written as
    Parquet, because a checkpoint keeps its size estimate and repeated self-joins would inflate that.
    """
    spark = edges.sparkSession
    previous_path = None
    while True:
        path = new_shared_path(spark, "links")
        step_df, observation = observe_metrics(
            _star_step(edges), moved=F.count_if("moved")
        )
        edges = written(step_df.drop("moved"), path)
        if previous_path is not None:
            FileSystem(spark, previous_path).remove(previous_path)
        if observation.get["moved"] == 0:
            return edges
        previous_path = path


def find_host_groups(
    stats: DataFrame, services: Sequence[str] = LINK_SERVICES
) -> DataFrame:
    """Group hosts connected directly or transitively by ``services``, identifying each group by its minimum address."""
    edges = checkpoint(
        stats.filter(
            F.col("service").isin(*services) & (F.col("src_ip") != F.col("dst_ip"))
        )
        .select(*alias_columns(high=F.greatest(*PAIR_KEYS), low=F.least(*PAIR_KEYS)))
        .distinct()
    )
    peer_counts = (
        edges.select(F.explode(F.array("high", "low")).alias("ip"))
        .groupBy("ip")
        .count()
    )
    members = peer_counts.join(
        connected_components(edges).withColumnRenamed("high", "ip"), "ip", "left"
    ).select("ip", *alias_columns(group_ip=F.coalesce("low", "ip"), peer_count="count"))
    group_sizes = members.groupBy("group_ip").agg(F.count("*").alias("group_size"))
    return join_summary(members, group_sizes, ["group_ip"]).select(
        "ip", "group_ip", "group_size", "peer_count"
    )


def _shard_edges(
    edges: DataFrame, hosts: DataFrame, edges_per_shard: int, num_partitions: int
) -> DataFrame:
    """Partition and sort edges once for all iterations, salting high-degree sources across several shards."""
    num_shards = F.floor(F.col("out_degree") / edges_per_shard).cast("int") + 1
    sources = hosts.select(
        *alias_columns(src_ip="ip", out_degree="out_degree", src_shards=num_shards)
    )
    targets = hosts.select(
        *alias_columns(
            dst_ip="ip", dst_shards=num_shards, dst_sends=F.col("out_degree") > 0
        )
    )
    shard = F.pmod(F.hash("dst_ip"), F.col("src_shards")).alias("shard")
    return (
        edges.join(sources, "src_ip")
        .join(targets, "dst_ip")
        .select(*PAIR_KEYS, shard, "out_degree", "dst_shards", "dst_sends")
        .repartition(num_partitions, "src_ip", "shard")
        .sortWithinPartitions("src_ip", "shard")
    )


def _compute_degrees(edges: DataFrame) -> DataFrame:
    endpoints = explode_structs(
        named_struct(ip="src_ip", sends=F.lit(True)),
        named_struct(ip="dst_ip", sends=F.lit(False)),
    )
    degrees = alias_columns(
        in_degree=F.count_if(~F.col("sends")), out_degree=F.count_if("sends")
    )
    return edges.select(endpoints).groupBy("ip").agg(*degrees)


def compute_pagerank(
    stats: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    edges_per_shard: int = 250_000,
) -> DataFrame:
    """Compute PageRank on the traffic graph. Dangling hosts (no outgoing edges) distribute their score to all hosts.

    A score is a base score common to all hosts, plus the contributions ``received`` over incoming edges. Scores sum
    to 1, so the total dangling score is 1 minus the senders' total. Individual dangling scores are therefore needed
    only at the end, and their incoming edges (millions per network scan) are joined only in the last iteration.
    """
    edges = checkpoint(
        stats.filter(F.col("src_ip") != F.col("dst_ip")).select(*PAIR_KEYS).distinct()
    )
    degrees = _compute_degrees(edges)
    is_sender = F.col("out_degree") > 0
    row_bytes = estimate_row_bytes(degrees.schema)
    degrees, observation = observe_metrics(
        degrees,
        hosts=F.count("*"),
        senders=F.count_if(is_sender),
        edges=sum_or_zero("out_degree"),
        host_bytes=F.sum(row_bytes),
        relay_bytes=F.sum(F.when(is_sender & (F.col("in_degree") > 0), row_bytes)),
    )
    hosts = checkpoint(degrees)
    totals = observation.get
    host_count = max(totals["hosts"], 1)
    num_partitions = max(
        totals["edges"] // _EDGES_PER_TASK,
        stats.sparkSession.sparkContext.defaultParallelism,
    )
    sharded_edges = _shard_edges(
        edges,
        broadcast_if_small(hosts, totals["host_bytes"]),
        edges_per_shard,
        num_partitions,
    )

    def compute_score(base_score: float) -> Column:
        return base_score + damping * F.coalesce("received", F.lit(0.0))

    base_score, total_sender_score = 1 / host_count, totals["senders"] / host_count
    contributions = hosts.select(
        *alias_columns(ip="ip", dst_shards=F.lit(1), received=F.lit(0.0))
    ).limit(0)
    exploded_shards = F.explode(F.sequence(F.lit(0), F.col("dst_shards") - 1)).alias(
        "shard"
    )
    with cached(sharded_edges) as cached_edges:
        for iteration in range(1, iterations + 1):
            active_edges = (
                cached_edges
                if iteration == iterations
                else cached_edges.filter("dst_sends")
            )
            relays = contributions.select(
                F.col("ip").alias("src_ip"), exploded_shards, "received"
            )
            contributions, total_contributions = checkpoint_with_metric(
                active_edges.join(
                    broadcast_if_small(relays, totals["relay_bytes"]),
                    ["src_ip", "shard"],
                    "left",
                )
                .groupBy(F.col("dst_ip").alias("ip"), "dst_shards")
                .agg(
                    F.sum(compute_score(base_score) / F.col("out_degree")).alias(
                        "received"
                    )
                ),
                sum_or_zero("received"),
            )
            base_score = (1 - damping * total_sender_score) / host_count
            total_sender_score = (
                base_score * totals["senders"] + damping * total_contributions
            )
    ranked = hosts.join(
        broadcast_if_small(contributions, totals["host_bytes"]), "ip", "left"
    )
    return ranked.select(
        "ip", compute_score(base_score).alias("score"), "in_degree", "out_degree"
    )


def _expand_frontier(logins: DataFrame, frontier: DataFrame) -> DataFrame:
    """Return each host's earliest inbound login from a frontier host that was already exposed."""
    frontier_logins = join_summary(
        logins, frontier.withColumnRenamed("ip", "src_ip"), ["src_ip"]
    )
    post_exposure_logins = frontier_logins.filter(
        F.col("window_start") > F.col("exposed_at")
    )
    return post_exposure_logins.groupBy(F.col("dst_ip").alias("ip")).agg(
        F.min("window_start").alias("exposed_at")
    )


def _propagate_exposures(
    exposures: DataFrame, frontier: DataFrame, logins: DataFrame, hops: int
) -> DataFrame:
    """Propagate exposures by ``hops`` hops, recording in ``last_hop`` the exposure time found on the final hop."""
    for hop in range(1, hops + 1):
        frontier = _expand_frontier(logins, frontier)
        candidates = frontier.withColumn(
            "last_hop", F.when(F.lit(hop == hops), F.col("exposed_at"))
        )
        exposures = exposures.unionByName(candidates, allowMissingColumns=True)
    return exposures.groupBy("ip").agg(
        *(F.min(name).alias(name) for name in exposures.columns[1:])
    )


def trace_threat_spread(
    stats: DataFrame, indicators: DataFrame, login_service: str = "SSH"
) -> DataFrame:
    """Return the earliest time each host could have been exposed, directly or through a chain of logins.

    A host is exposed when it sends to an indicator address, or receives a login from a host that was exposed
    strictly earlier. Each iteration prunes logins that cannot lower their target's exposure time, shuffles the rest
    once, and traverses them for several hops. The number of iterations depends on the longest chain.
    """
    spark = stats.sparkSession
    flows = stats.filter(all_not_null(*PAIR_KEYS))
    indicator_ips = prepare_lookup_table(
        get_ip_indicators(indicators)
        .select(F.col("address").alias("dst_ip"))
        .distinct()
    )
    contacts = flows.join(indicator_ips, "dst_ip", "semi").groupBy(
        F.col("src_ip").alias("ip")
    )
    exposures = checkpoint(
        contacts.agg(
            *alias_columns(
                exposed_at=F.min("window_start"), first_contact=F.min("window_start")
            )
        )
    )
    logins = (
        flows.filter(F.col("service") == login_service)
        .select(*PAIR_KEYS, "window_start")
        .distinct()
    )

    frontier = exposures.select("ip", "exposed_at")
    hops = 2
    previous_path = None
    is_frontier = F.col("exposed_at") == F.col("last_hop")
    while True:
        path = new_shared_path(spark, "spread")
        logins_with_exposure = join_summary(
            logins,
            exposures.select(*alias_columns(dst_ip="ip", known_at="exposed_at")),
            ["dst_ip"],
            "left",
        )
        candidate_logins = logins_with_exposure.filter(
            "known_at IS NULL OR window_start < known_at"
        ).select(*PAIR_KEYS, "window_start")
        logins = written(candidate_logins, f"{path}/logins")
        propagated, observation = observe_metrics(
            _propagate_exposures(exposures, frontier, logins, hops),
            open_hosts=F.count_if(is_frontier),
        )
        step_df = written(propagated, f"{path}/exposures")
        exposures = step_df.drop("last_hop")
        frontier = step_df.filter(is_frontier).select("ip", "exposed_at")
        if previous_path is not None:
            FileSystem(spark, previous_path).remove(previous_path)
        if not observation.get["open_hosts"]:
            return exposures
        hops = min(2 * hops, _HOPS_PER_STEP)
        previous_path = path
