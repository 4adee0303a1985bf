"""Test URL rules against hand-written expectations, and the block list against exact set membership."""

import re

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows, collect_rows
from tests.llm.corpus import make_df, get_physical_plan, with_conflicting_columns
from wirefold.llm.urls import BlockList, UrlRule, canonical_url, classify_urls

RULES = [
    UrlRule("block", "net"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("allow", "tie.org", "/"),
    UrlRule("block", "org", "/tied"),
]


def make_urls_df(spark, urls):
    return make_df(spark, "url string", [(url,) for url in urls])


def test_equivalent_urls_share_a_canonical_form(spark):
    expected = {
        "HTTPS://user:pw@WWW.Example.com.:443//a//b/?utm_source=x&z=1&a=2#top": "example.com/a/b?a=2&z=1",
        " http://example.com/a/b?a=2&&z=1&ref=feed ": "example.com/a/b?a=2&z=1",
        "http://example.com:8080/A?referrer=1": "example.com:8080/A?referrer=1",
        "http://example.com/#?a=1": "example.com",
        "http://example.com?": "example.com",
        "http://%45xample.com/%7euser/a%2Db?%61=%31": "example.com/~user/a-b?a=1",
        "http://example.com/a%2Fb+c%20d/100%/%zz%2541%4": "example.com/a%2Fb+c%20d/100%/%zz%2541%4",
        "http://example.com/../a/./x/y/..//%2E%2e/.b/...": "example.com/a/.b/...",
        "http://example.com/" + "a/" * 20_000 + "../" * 19_999: "example.com/a",
        "example.com/a": None,
        "file:///a": None,
        None: None,
    }
    assert (
        dict(
            collect_rows(
                make_urls_df(spark, expected).select("url", canonical_url(F.col("url")))
            )
        )
        == expected
    )


def test_applies_longest_matching_rule_with_block_list_fallback(spark):
    long_path = "/" + "a/" * 100_000
    expected = [
        ("http://A.NET/x?y#z", "a.net", "/x", "net/", "block"),
        (
            "http://www.example.net/en/listed",
            "www.example.net",
            "/en/listed",
            "example.net/en/",
            "allow",
        ),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://a.net?/", "a.net", "", None, "allow"),
        ("http://planet/", "planet", "/", None, "allow"),
        ("http://Ä.com/to/http://b.net/", "Ä.com", "/to/http://b.net/", None, "allow"),
        ("http://tie.org/tied", "tie.org", "/tied", "org/tied", "block"),
        *[("https://www.spam.com/1/#top", "www.spam.com", "/1/", None, "block")] * 2,
        ("https://spam.com/2", "spam.com", "/2", None, "allow"),
        (f"http://spam.com{long_path}", "spam.com", long_path, None, "block"),
        *((url, "", "", None, "allow") for url in (None, "", "a.net/")),
    ]
    listed_urls = [
        "http://spam.com/1",
        "http://SPAM.com/1",
        "http://example.net/en/listed",
        f"ftp://spam.com{long_path}",
    ]
    urls_df = with_conflicting_columns(
        make_urls_df(spark, [row[0] for row in expected]),
        "host",
        "listed",
        "canonical",
        "block",
        "words",
    )
    classified_df = classify_urls(
        urls_df, BlockList.of(make_urls_df(spark, [*listed_urls, None, ""])), RULES
    )
    assert_rows(
        classified_df.select("url", "host", "path", "rule", "verdict"), expected
    )
    assert set(collect_rows(classified_df, "canonical", "block", "words")) == {
        ("extra",) * 3
    }
    assert "ShuffledHashJoin" in get_physical_plan(classified_df) and not re.search(
        "Python|Arrow|NestedLoop", get_physical_plan(classified_df)
    )


@pytest.mark.parametrize(
    ("filter_bytes", "false_positives"),
    [(1 << 20, range(100)), (64, range(17_000, 18_001))],
)
def test_bloom_filter_prunes_join_input_and_join_removes_false_positives(
    spark, filter_bytes, false_positives
):
    urls_df = spark.range(20_000).withColumn(
        "url", F.concat(F.lit("http://example.com/"), "id")
    )
    block_list = BlockList.of(
        urls_df.filter("id % 10 = 0"), max_filter_bytes=filter_bytes
    )
    screened_df = block_list.screen(
        urls_df.withColumn("canonical", canonical_url(F.col("url"))),
        "canonical",
        "possible",
    )
    assert screened_df.filter("possible").count() - 2000 in false_positives
    assert_rows(
        block_list.flag(urls_df).select("id", "listed"),
        [(n, n % 10 == 0) for n in range(20_000)],
    )


def test_handles_empty_tables(spark):
    urls_df = make_urls_df(spark, ["http://a.com/"])
    empty_df = make_urls_df(spark, [])
    assert collect_rows(
        classify_urls(urls_df, BlockList.of(empty_df)), "rule", "verdict"
    ) == [(None, "allow")]
    assert classify_urls(empty_df, BlockList.of(urls_df), RULES).isEmpty()
