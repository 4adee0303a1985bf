"""Test the skew-resistant operators against brute-force results."""

import math
import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows, collect_rows
from wirefold.operators.intervals import flatten_intervals
from wirefold.operators.ordering import (
    exact_percentiles,
    top_n_per_group,
    join_first_replies,
    with_gaps,
)


@pytest.fixture
def draw():
    return random.Random(0)


@pytest.mark.parametrize("count", [3, 1200])
def test_top_n_per_group(spark, count):
    df = spark.range(0, 5000, numPartitions=3).withColumn(
        "key", F.least(F.col("id") % 100, F.lit(1))
    )
    groups = {0: range(0, 5000, 100), 1: [n for n in range(5000) if n % 100]}
    expected = [
        (n, key, rank)
        for key, ids in groups.items()
        for rank, n in enumerate(ids[::-1][:count], 1)
    ]
    assert_rows(top_n_per_group(df, ["key"], [F.desc("id")], count, "place"), expected)


def test_exact_percentiles_across_full_integer_range(spark, draw):
    groups = {
        key: [draw.randrange(-(2**bits), 2**bits) for _ in range(size)]
        for key, (size, bits) in enumerate(
            (size, bits) for size in (1, 2, 100, 301) for bits in (1, 22, 43, 63)
        )
    }
    histogram = [
        (key, *entry)
        for key, values in groups.items()
        for entry in Counter(values).items()
    ]
    percentiles = {"least": 1, "median": 50, "p99": 99, "greatest": 100}
    expected = [
        (
            key,
            *(
                sorted(values)[math.ceil(len(values) * percentile / 100) - 1]
                for percentile in percentiles.values()
            ),
        )
        for key, values in groups.items()
    ]
    df = spark.createDataFrame(histogram, "key int, value long, count long")
    assert_rows(exact_percentiles(df, ["key"], percentiles), expected)


def test_gaps_within_and_across_minutes(spark, draw):
    groups = {
        key: sorted(draw.sample(range(-(10**8), 10**9, 10**6), size))
        for key, size in enumerate((1, 5, 300))
    }
    expected = [
        (key, ts, None if prev_ts is None else ts - prev_ts)
        for key, timestamps in groups.items()
        for prev_ts, ts in zip([None, *timestamps], timestamps)
    ]
    df = spark.createDataFrame([row[:2] for row in expected], "key int, at long")
    assert_rows(with_gaps(df, ["key"]), expected)


def test_joins_each_request_to_first_reply_within_timeout(spark, draw):
    events = [
        (draw.randrange(3), draw.randrange(-400, 400), draw.choice([None, None, 0, 1]))
        for _ in range(900)
    ]
    expected = []
    for key, request_ts in {(key, ts) for key, ts, reply in events if reply is None}:
        replies = [
            (ts - request_ts, reply)
            for event_key, ts, reply in events
            if event_key == key and reply is not None
        ]
        latency, reply = min(
            (entry for entry in replies if 0 <= entry[0] <= 4), default=(None, None)
        )
        expected.append((key, request_ts, reply, latency))
    df = spark.createDataFrame(events, "key int, at long, reply int")
    assert_rows(join_first_replies(df, ["key"], timedelta(microseconds=4)), expected)


def test_flattened_intervals_cover_each_position_once_with_minimum_choice(spark, draw):
    starts = [(draw.randrange(2), draw.randrange(-300, 300)) for _ in range(120)]
    intervals = [
        (key, start, start + draw.choice([1, 2, 7, 64, 65]), draw.randrange(50))
        for key, start in starts
    ]
    expected = {}
    for key, start, end, choice in sorted(intervals, key=lambda interval: -interval[3]):
        expected |= {(key, position): choice for position in range(start, end)}
    df = spark.createDataFrame(intervals, "key int, start long, end long, choice int")
    segments = collect_rows(flatten_intervals(df, ["key"]))
    actual = [
        ((key, position), choice)
        for key, start, end, choice in segments
        for position in range(start, end)
    ]
    assert sorted(actual) == sorted(expected.items())
