"""URL filtering by host and path rules, and by a block list of any size prefiltered with a blocked Bloom filter.

Uses only built-in Spark functions and joins.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wirefold.llm.tables import materialize, unique_column_name
from wirefold.operators.columns import named_struct
from wirefold.session import observe_metrics

# Query parameters that identify the traffic source rather than the page.
_TRACKING_PARAMETER = r"(?i)^(utm_[a-z]+|ref|fbclid|gclid|msclkid)(=|\z)"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# Matches a percent sign that does not encode an unreserved character (a letter, a digit or one of "-._~").
_PRESERVED_PERCENT_PATTERN = r"(?i)%(?!2[DE]|3\d|[46][1-9A-F]|[57][\dA]|5F|7E)"
# A block is one cache line of eight words, and a URL sets one bit in each of them.
_BLOCK_WORDS = 8
_BLOCK_BYTES = 64


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The rule as results show it, such as ``example.net/en/``."""
        return self.host + self.path


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty if there is none."""
    host = F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, 1), F.lit(""))
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty if there is none."""
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, 2), F.lit(""))


def _decode_unreserved(url: Column) -> Column:
    """Decode percent-encoded unreserved characters, which never changes a URL's meaning (RFC 3986, section 2.3)."""
    escaped = F.replace(
        F.regexp_replace(url, _PRESERVED_PERCENT_PATTERN, "%25"),
        F.lit("+"),
        F.lit("%2B"),
    )
    return F.when(url.contains("%"), F.url_decode(escaped)).otherwise(url)


def _normalize_path(path: Column) -> Column:
    """Remove empty and ``.`` segments from a path and resolve ``..`` segments."""

    def prepend_segment(acc: Column, segment: Column) -> Column:
        levels_up = F.when(segment == "..", acc["climbs"] + 1).otherwise(
            acc["climbs"] - 1
        )
        new_path = F.when(
            levels_up < 0, F.concat(F.lit("/"), segment, acc["path"])
        ).otherwise(acc["path"])
        return named_struct(path=new_path, climbs=F.greatest(levels_up, F.lit(0)))

    segments = F.filter(F.split(path, "/"), lambda segment: ~segment.isin("", "."))
    resolved = F.aggregate(
        F.reverse(segments),
        named_struct(path=F.lit(""), climbs=F.lit(0)),
        prepend_segment,
    )["path"]
    return F.when(path.contains("/."), resolved).otherwise(
        F.regexp_replace(path, r"/(?=/|\z)", "")
    )


def canonical_url(url: Column) -> Column:
    """Return the canonical form shared by equivalent URLs, or null for a URL without a host.

    Drops the scheme, credentials, ``www.``, a default port, trailing dots and slashes, tracking parameters and the
    fragment, decodes unreserved characters, normalizes the path and sorts the remaining parameters.
    """
    url = _decode_unreserved(F.trim(url))
    host = F.regexp_replace(url_host(url), r"^(.*@)?(www\.)?|\.*(:80|:443)?\z", "")
    path = _normalize_path(url_path(url))
    parameters = F.split(F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1), "&")
    query = F.array_join(
        F.sort_array(
            F.filter(parameters, lambda p: (p != "") & ~p.rlike(_TRACKING_PARAMETER))
        ),
        "&",
    )
    return F.when(
        url_host(url) != "",
        F.rtrim(F.concat(host, path, F.lit("?"), query), F.lit("?")),
    )


def _bloom_block_index(digest: Column, block_count: int) -> Column:
    return F.pmod(F.xxhash64(digest), F.lit(block_count))


def _bloom_bit_masks(digest: Column) -> list[Column]:
    """Return the single-bit mask that a URL's hash sets in each word of its block."""
    one = F.lit(1).cast("long")
    bit_positions = (
        F.shiftright(digest, 6 * word).bitwiseAND(63).cast("int")
        for word in range(_BLOCK_WORDS)
    )
    return [F.call_function("shiftleft", one, position) for position in bit_positions]


class BlockList(NamedTuple):
    """Distinct ``canonical`` URLs and their Bloom filter, stored as a table of ``block`` indices and ``words``."""

    urls: DataFrame
    bloom: DataFrame
    blocks: int

    @classmethod
    def of(
        cls,
        blocked_urls: DataFrame,
        bits_per_url: int = 16,
        max_filter_bytes: int = 32 << 20,
    ) -> "BlockList":
        """Build a block list by canonicalizing the ``url`` column. Duplicates, nulls and URLs without a host are ignored.

        The Bloom filter is broadcast, so its size is capped at ``max_filter_bytes``. A longer list only sends more
        false positives to the exact join.
        """
        distinct_urls = (
            blocked_urls.select(canonical_url(F.col("url")).alias("canonical"))
            .distinct()
            .dropna()
        )
        observed, observation = observe_metrics(distinct_urls, urls=F.count("*"))
        urls = materialize(observed)
        block_count = max(
            min(observation.get["urls"] * bits_per_url // 8, max_filter_bytes)
            // _BLOCK_BYTES,
            1,
        )
        digest = F.xxhash64("canonical")
        words = F.array(*map(F.bit_or, _bloom_bit_masks(digest)))
        bloom = urls.groupBy(
            _bloom_block_index(digest, block_count).alias("block")
        ).agg(words.alias("words"))
        return cls(urls, materialize(bloom), block_count)

    def screen(
        self, pages: DataFrame, canonical_col: str, output_col: str
    ) -> DataFrame:
        """Probe the Bloom filter and add ``output_col``: false if the URL in ``canonical_col`` is definitely not listed."""
        block_col = unique_column_name(pages, "block")
        words_col = unique_column_name(pages, "words")
        digest = F.xxhash64(canonical_col)
        bit_checks = (
            F.col(words_col)[word].bitwiseAND(mask) != 0
            for word, mask in enumerate(_bloom_bit_masks(digest))
        )
        might_contain = (
            F.col(canonical_col).isNotNull()
            & F.col(words_col).isNotNull()
            & reduce(and_, bit_checks)
        )
        bloom = F.broadcast(self.bloom.toDF(block_col, words_col))
        probed = pages.join(
            bloom, _bloom_block_index(digest, self.blocks) == F.col(block_col), "left"
        )
        return probed.withColumn(output_col, might_contain).drop(block_col, words_col)

    def flag(self, pages: DataFrame) -> DataFrame:
        """Add an exact ``listed`` flag. Only pages that pass the Bloom filter are shuffled for the join with the list."""
        canonical_col = unique_column_name(pages, "canonical")
        match_col = unique_column_name(pages, "match")
        # The generator blocks predicate pushdown, so the canonical URL is not recomputed for each use.
        canonicalized = pages.withColumn(
            canonical_col, F.explode(F.array(canonical_url(F.col("url"))))
        )
        screened = self.screen(canonicalized, canonical_col, "listed")
        verified = (
            screened.filter("listed")
            .join(
                self.urls.toDF(match_col).hint("shuffle_hash"),
                F.col(canonical_col) == F.col(match_col),
                "left",
            )
            .withColumn("listed", F.col(match_col).isNotNull())
            .drop(match_col)
        )
        return screened.filter("NOT listed").union(verified).drop(canonical_col)


def classify_urls(
    pages: DataFrame, block_list: BlockList, rules: Sequence[UrlRule] = ()
) -> DataFrame:
    """Add ``listed``, ``host``, ``path``, the matching ``rule`` and the ``verdict`` for each page's ``url``.

    The longest matching rule applies, with ties going to block rules. If no rule matches, a page is blocked
    if it is listed. A URL that is null or lacks ``://`` has an empty host and path and is allowed. Duplicate rows
    are preserved, and adaptive query execution handles join skew from heavily duplicated URLs.
    """
    host, path = F.col("host"), F.col("path")
    default_rule = F.lit(None).cast("string")
    default_verdict = F.when(F.col("listed"), "block").otherwise("allow")
    ranked = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != "block", rule.name)
    )
    conditions = [
        ((host == rule.host) | host.endswith(f".{rule.host}"))
        & path.startswith(rule.path)
        for rule in ranked
    ]
    return (
        block_list.flag(pages)
        .withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
        .withColumn(
            "rule",
            F.coalesce(
                *(F.when(cond, rule.name) for cond, rule in zip(conditions, ranked)),
                default_rule,
            ),
        )
        .withColumn(
            "verdict",
            F.coalesce(
                *(F.when(cond, rule.verdict) for cond, rule in zip(conditions, ranked)),
                default_verdict,
            ),
        )
    )
