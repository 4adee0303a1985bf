"""Analyze server responses that are only available in raw frames: DNS resolutions and HTTP status codes.

Input rows come from :func:`wirefold.operators.frames.extract_headers`.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirefold.functions import payloads
from wirefold.functions.addresses import long_to_ipv4
from wirefold.functions.flags import parse_tcp_flags, is_initial_syn
from wirefold.functions.names import lower_ascii
from wirefold.functions.times import SECOND, to_micros, time_bucket_index
from wirefold.operators.columns import evaluate_once, alias_columns, named_struct
from wirefold.operators.connections import build_request_reply_events
from wirefold.operators.frames import extract_dns_questions
from wirefold.operators.ordering import join_first_replies, with_running_max
from wirefold.schemas import ENDPOINT_KEYS, PAIR_KEYS
from wirefold.session import checkpoint


def extract_dns_resolutions(headers: DataFrame) -> DataFrame:
    """Return one row per queried name and resolved IPv4 address, including addresses resolved via CNAMEs."""
    addresses = F.array_distinct(payloads.dns_resolutions(F.col("payload"))["address"])
    agg_exprs = alias_columns(
        response_count=F.count("*"),
        client_count=F.count_distinct("dst_ip"),
        first_seen=F.min("frame_time"),
        last_seen=F.max("frame_time"),
    )
    return (
        extract_dns_questions(headers)
        .filter("is_response")
        .withColumn("address", F.explode(addresses))
        .groupBy(lower_ascii(F.col("dns_query")).alias("name"), "address")
        .agg(*agg_exprs)
        .withColumn("address", long_to_ipv4(F.col("address")))
    )


def match_connections_to_dns(headers: DataFrame) -> DataFrame:
    """Match each initial IPv4 SYN to the ``name`` that the same client last resolved to the destination address.

    ``status`` is 'fresh' if ``age_us`` is within the DNS answer's TTL, 'expired' if not, and 'no_lookup' if there
    is no match. This as-of join unions and sorts the lookups and SYNs instead of joining them pairwise.
    """
    ipv4_headers = headers.filter(F.col("ip_version") == 4)
    answer = named_struct(
        frame_time="frame_time",
        frame_id="frame_id",
        ttl="resolution.ttl",
        name=lower_ascii(F.col("dns_query")),
    )
    lookups = (
        extract_dns_questions(ipv4_headers)
        .filter(F.col("is_response") & (F.col("dns_query") != ""))
        .withColumn("resolution", F.explode(payloads.dns_resolutions(F.col("payload"))))
        .select(
            "frame_time",
            *alias_columns(
                src_ip="dst_ip",
                dst_ip=long_to_ipv4(F.col("resolution.address")),
                answer=answer,
            )
        )
    )
    syn_cols = ("frame_id", "frame_time", *PAIR_KEYS, "dst_port")
    syn_packets = ipv4_headers.filter(
        is_initial_syn(parse_tcp_flags(F.col("tcp_flags")))
    ).select(*syn_cols)
    events = checkpoint(syn_packets.unionByName(lookups, allowMissingColumns=True))

    latest_answer = F.col("latest")
    matched_events = with_running_max(
        events.withColumn("is_opening", F.col("answer").isNull()),
        PAIR_KEYS,
        time_bucket_index("frame_time", 10 * SECOND),
        ["frame_time", "is_opening"],
        latest=F.col("answer"),
    )
    age_us = F.unix_micros("frame_time") - F.unix_micros(latest_answer["frame_time"])
    status = F.when(latest_answer.isNull(), "no_lookup").when(
        age_us <= latest_answer["ttl"] * to_micros(SECOND), "fresh"
    )
    match_cols = alias_columns(
        name=latest_answer["name"], age_us=age_us, status=status.otherwise("expired")
    )
    return matched_events.filter("is_opening").select(*syn_cols, *match_cols)


def summarize_http_health(
    headers: DataFrame, timeout: timedelta = timedelta(seconds=30)
) -> DataFrame:
    """Count HTTP requests that succeeded, failed or got no response within ``timeout``, per IPv4 server and port."""
    payload, status = F.col("payload"), F.col("reply")
    http_cols = {
        "is_request": payloads.http_method(payload).isNotNull(),
        "status": payloads.http_status(payload),
    }
    segments = headers.filter(F.col("transport") == "TCP").withColumnRenamed(
        "frame_time", "packet_timestamp"
    )
    parsed = evaluate_once(segments.withColumns(http_cols), *http_cols)
    exchanges = join_first_replies(
        build_request_reply_events(parsed, F.col("is_request"), F.col("status")),
        ENDPOINT_KEYS,
        timeout,
    )
    agg_exprs = alias_columns(
        requests=F.count("*"),
        succeeded=F.count_if(status < 400),
        client_errors=F.count_if(status.between(400, 499)),
        server_errors=F.count_if(status >= 500),
        unanswered=F.count_if(status.isNull()),
        mean_response_ms=F.avg("wait") / 1000,
    )
    return exchanges.groupBy("dst_ip", "dst_port").agg(*agg_exprs)
