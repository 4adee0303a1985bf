"""Tests for the iterative graph jobs on topologies not found in typical traffic."""

import random
from collections import Counter
from itertools import pairwise
from unittest.mock import patch

import pytest

from tests.comparing import assert_rows, collect_rows
from tests.rows import utc_time, make_flow_minute, table
from wirefold.functions.times import MINUTE
from wirefold.operators import graphs
from wirefold.operators.joins import BROADCAST_LIMIT_SETTING
from wirefold.schemas import THREAT_INDICATORS, TRAFFIC_STATS
from wirefold.session import scoped_conf
from wirefold.sources.datasets import read_table

NOON = utc_time("12:00")


def make_ssh_flow(src_ip, dst_ip, minute=0):
    return make_flow_minute(
        NOON + minute * MINUTE, src_ip=src_ip, dst_ip=dst_ip, service="SSH"
    )


def test_long_chain_forms_one_component_regardless_of_address_order(spark):
    ascending, shuffled = ([f"{prefix}{n:03d}" for n in range(300)] for prefix in "ab")
    random.Random(0).shuffle(shuffled)
    rows = [
        make_ssh_flow(*edge)
        for chain in (ascending, shuffled)
        for edge in pairwise(chain)
    ]
    expected = [
        (host, min(chain), 300, 1 if host in (chain[0], chain[-1]) else 2)
        for chain in (ascending, shuffled)
        for host in chain
    ]
    assert_rows(graphs.find_host_groups(table(spark, TRAFFIC_STATS, rows)), expected)


@pytest.mark.parametrize(
    ("settings", "options"),
    [
        ({}, {"iterations": 20}),
        ({BROADCAST_LIMIT_SETTING: "0"}, {"iterations": 4, "edges_per_shard": 3}),
    ],
    ids=["broadcast", "sharded"],
)
def test_pagerank_matches_reference_implementation(
    spark, awkward_dir, settings, options
):
    stats_df = read_table(spark, awkward_dir, "flow_minutes")
    edges = {
        (src, dst)
        for src, dst in collect_rows(stats_df, "src_ip", "dst_ip")
        if None not in (src, dst) and src != dst
    }
    out_degree = Counter(src for src, _ in edges)
    in_degree = Counter(dst for _, dst in edges)
    hosts = set(out_degree) | set(in_degree)
    scores = dict.fromkeys(hosts, 1 / len(hosts))
    for _ in range(options["iterations"]):
        contributions = dict.fromkeys(
            hosts, sum(scores[host] for host in hosts - set(out_degree)) / len(hosts)
        )
        for src, dst in edges:
            contributions[dst] += scores[src] / out_degree[src]
        scores = {
            host: 0.15 / len(hosts) + 0.85 * contribution
            for host, contribution in contributions.items()
        }
    with scoped_conf(spark, settings):
        assert_rows(
            graphs.compute_pagerank(stats_df, **options),
            [(ip, scores[ip], in_degree[ip], out_degree[ip]) for ip in hosts],
        )


def test_threat_spread_requires_strictly_later_logins_and_uses_earliest_path(spark):
    rows = [
        make_flow_minute(NOON, src_ip="a", dst_ip="listed"),
        make_ssh_flow("a", "same minute", 0),
        make_ssh_flow("a", "d", 50),
        make_ssh_flow("a", "b", 1),
        make_ssh_flow("b", "c", 2),
        make_ssh_flow("c", "d", 3),
        make_ssh_flow("d", "e", 4),
        make_ssh_flow("e", "a", 5),
        make_flow_minute(NOON + 9 * MINUTE, src_ip="e", dst_ip="listed"),
    ]
    indicators_df = table(
        spark, THREAT_INDICATORS, [{"kind": "ip", "indicator_text": " listed"}] * 2
    )
    spread_df = graphs.trace_threat_spread(
        table(spark, TRAFFIC_STATS, rows), indicators_df
    )
    first_contacts = {"a": NOON, "e": NOON + 9 * MINUTE}
    assert_rows(
        spread_df,
        [
            (host, NOON + hop * MINUTE, first_contacts.get(host))
            for hop, host in enumerate("abcde")
        ],
    )


def test_threat_spread_traverses_long_chain_with_fewer_writes_than_hops(spark):
    rows = [
        make_flow_minute(NOON, src_ip="0", dst_ip="listed"),
        *(make_ssh_flow(str(n - 1), str(n), n) for n in range(1, 21)),
    ]
    indicators_df = table(
        spark, THREAT_INDICATORS, [{"kind": "ip", "indicator_text": "listed"}]
    )
    with patch.object(graphs, "written", wraps=graphs.written) as write_spy:
        spread_df = graphs.trace_threat_spread(
            table(spark, TRAFFIC_STATS, rows), indicators_df
        )
    assert_rows(
        spread_df.drop("first_contact"),
        [(str(n), NOON + n * MINUTE) for n in range(21)],
    )
    assert write_spy.call_count < 10
