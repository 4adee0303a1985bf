"""Matching traffic against threat feed indicators: IP addresses, CIDR blocks and domains."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wirefold.functions.addresses import ADDRESS_BITS, cidr_join_key, ipv4_to_long
from wirefold.functions.labels import DNS_PORT
from wirefold.functions.names import normalize_host_name, label_count, last_labels
from wirefold.operators.columns import (
    all_not_null,
    evaluate_once,
    alias_columns,
    named_struct,
)
from wirefold.operators.intervals import flatten_intervals
from wirefold.operators.joins import (
    broadcast_if_small,
    checkpoint_with_size,
    is_broadcastable,
    join_summary,
    prepare_lookup_table,
)

# Sentinel for an open-ended validity bound, in microseconds beyond any calendar date.
_UNBOUNDED_TIME = 1 << 61
# CIDR blocks are expanded into /32, /24, /16 or /8 subnets for indexing, so an address needs four lookups.
_INDEXED_HOST_BITS = (0, 8, 16, 24)
# A feed too large to broadcast is replicated across this many salt buckets, and each packet joins to one of them.
_SALT_BUCKETS = 64


def get_ip_indicators(indicators: DataFrame) -> DataFrame:
    """Return the non-empty indicators of kind ``ip``, with their trimmed text as ``address``."""
    ip_indicators = indicators.filter(F.col("kind") == "ip").withColumn(
        "address", F.trim("indicator_text")
    )
    return ip_indicators.filter(F.col("address") != "")


def _build_validity_intervals(indicators: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build disjoint validity intervals per key, each with its highest-confidence active indicator."""
    intervals = indicators.select(
        *keys,
        *alias_columns(
            start=F.greatest(F.unix_micros("valid_from"), F.lit(-_UNBOUNDED_TIME)),
            end=F.least(F.unix_micros("valid_until"), F.lit(_UNBOUNDED_TIME)),
            choice=named_struct(
                nulls_last=F.col("confidence").isNull(),
                doubt=-F.col("confidence").cast("long"),
                indicator_id="indicator_id",
                confidence="confidence",
            ),
        ),
    )
    disjoint = flatten_intervals(intervals.filter(F.col("start") < F.col("end")), keys)
    return disjoint.select(*keys, "start", "end", "choice.*")


def _is_active_at(timestamp_micros: Column) -> Column:
    return (timestamp_micros >= F.col("listed.start")) & (
        timestamp_micros < F.col("listed.end")
    )


def _index_indicator_blocks(indicators: DataFrame) -> DataFrame:
    """Explode well-formed ``ip`` and ``cidr`` indicators into one row per indexed subnet that they cover."""
    text = F.trim("indicator_text")
    kind = F.col("kind")
    cidr_host_bits = F.col("free_bits")
    cidr_pattern = r"\A([0-9.]+)/(3[0-2]|[12]?[0-9])\z"
    cidr_columns = {
        "address": F.when(kind == "ip", text).otherwise(
            F.regexp_extract(text, cidr_pattern, 1)
        ),
        "free_bits": F.when(kind == "ip", 0).otherwise(
            ADDRESS_BITS - F.regexp_extract(text, cidr_pattern, 2).try_cast("int")
        ),
    }
    parsed = indicators.filter(kind.isin("ip", "cidr")).withColumns(cidr_columns)
    encoded = evaluate_once(
        parsed.withColumn("address", ipv4_to_long(F.col("address"))), *cidr_columns
    )

    host_bits = F.least(
        cidr_host_bits - cidr_host_bits % 8, F.lit(max(_INDEXED_HOST_BITS))
    )
    max_subnet_offset = (
        F.call_function("shiftleft", F.lit(1), cidr_host_bits - host_bits) - 1
    )
    last_subnet = F.call_function("shiftright", F.col("address"), host_bits).bitwiseOR(
        max_subnet_offset.cast("long")
    )
    subnets = encoded.filter(all_not_null("address")).withColumn(
        "network", F.explode(F.sequence(last_subnet - max_subnet_offset, last_subnet))
    )
    return subnets.withColumn("network", cidr_join_key(F.col("network"), host_bits))


def flag_addresses(packets: DataFrame, indicators: DataFrame) -> DataFrame:
    """Add ``src_indicator_id``, ``dst_indicator_id`` and ``is_threat`` without adding or dropping rows.

    Each endpoint is matched against the IP and CIDR indicators active at the packet's time. The highest confidence is
    chosen, with ties broken by lowest id. Packets without an event time fall back to their Kafka timestamp.
    """
    intervals = prepare_lookup_table(
        _build_validity_intervals(_index_indicator_blocks(indicators), ["network"])
    ).alias("listed")
    hit = F.when(
        all_not_null("listed.network"),
        F.struct("listed.nulls_last", "listed.doubt", "listed.indicator_id"),
    )

    enriched = packets.withColumn(
        "_at", F.unix_micros(F.coalesce("packet_timestamp", "kafka_timestamp"))
    )
    for endpoint in ("src", "dst"):
        enriched = enriched.withColumn(
            "_address", ipv4_to_long(F.col(f"{endpoint}_ip"))
        )
        hit_columns = [f"_hit_{host_bits}" for host_bits in _INDEXED_HOST_BITS]
        for host_bits, hit_column in zip(_INDEXED_HOST_BITS, hit_columns):
            join_key = cidr_join_key(F.shiftright("_address", host_bits), host_bits)
            join_condition = (join_key == F.col("listed.network")) & _is_active_at(
                F.col("_at")
            )
            enriched = (
                enriched.alias("row")
                .join(intervals, join_condition, "left")
                .select("row.*", hit.alias(hit_column))
            )
        enriched = enriched.withColumn(
            f"{endpoint}_indicator_id", F.least(*hit_columns)["indicator_id"]
        ).drop(*hit_columns)
    is_threat = F.coalesce("src_indicator_id", "dst_indicator_id").isNotNull()
    return enriched.drop("_at", "_address").withColumn("is_threat", is_threat)


def match_threat_destinations(packets: DataFrame, indicators: DataFrame) -> DataFrame:
    """Return one row per packet whose destination had an active IP indicator, with the highest ``confidence``.

    Skewed keys are not split automatically in stateful streaming, so the join is salted when it needs a shuffle.
    """
    intervals, size = checkpoint_with_size(
        _build_validity_intervals(get_ip_indicators(indicators), ["address"])
    )
    join_condition = (F.col("dst_ip") == F.col("listed.address")) & _is_active_at(
        F.unix_micros("packet_timestamp")
    )
    if not is_broadcastable(packets.sparkSession, size):
        intervals = intervals.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), F.lit(_SALT_BUCKETS - 1)))
        )
        join_condition &= F.pmod(
            F.hash("packet_timestamp", "src_ip"), F.lit(_SALT_BUCKETS)
        ) == F.col("listed.salt")
    lookup = broadcast_if_small(intervals, size).alias("listed")
    return (
        packets.alias("row")
        .join(lookup, join_condition)
        .select("row.*", "listed.confidence")
    )


def find_domain_hits(packets: DataFrame, indicators: DataFrame) -> DataFrame:
    """Aggregate DNS queries and HTTP requests for listed domains or their subdomains, per source and indicator.

    Validity intervals are ignored because threat hunting is retrospective. Each host name is exploded into its domain
    suffixes, up to the maximum label count in the feed, which turns the suffix match into an equi-join.
    """
    host_name = F.col("name")
    domains = (
        indicators.filter(F.col("kind") == "domain")
        .select(
            "indicator_id",
            normalize_host_name(F.col("indicator_text")).alias("listed_domain"),
        )
        .filter(F.col("listed_domain") != "")
    )
    max_depth = domains.agg(F.max(label_count(F.col("listed_domain")))).first()[0] or 1

    requested_name = F.when(
        F.col("dst_port") == DNS_PORT, F.col("dns_query")
    ).otherwise(F.col("http_host"))
    candidates = (
        packets.select("src_ip", "packet_timestamp", requested_name.alias("name"))
        .filter(host_name.isNotNull())
        .withColumn("name", normalize_host_name(host_name))
        .withColumn(
            "depth",
            F.explode(
                F.sequence(F.lit(1), F.least(label_count(host_name), F.lit(max_depth)))
            ),
        )
        .withColumn("listed_domain", last_labels(host_name, F.col("depth")))
    )
    aggregates = {
        "packet_count": F.count("*"),
        "distinct_names": F.count_distinct(host_name),
        "first_seen": F.min("packet_timestamp"),
        "last_seen": F.max("packet_timestamp"),
    }
    hits = (
        candidates.join(
            prepare_lookup_table(domains.select("listed_domain").distinct()),
            "listed_domain",
            "semi",
        )
        .groupBy("src_ip", "listed_domain")
        .agg(*alias_columns(**aggregates))
    )
    indicator_hits = join_summary(hits, domains, ["listed_domain"])
    return indicator_hits.select("src_ip", "indicator_id", "listed_domain", *aggregates)
