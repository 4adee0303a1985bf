"""Row-level transformations on decoded packets: labelling, deduplication and masking."""

import hashlib
import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wirefold.functions import labels
from wirefold.functions.addresses import is_ipv4
from wirefold.operators.columns import alias_columns, repeat_rows
from wirefold.schemas import PACKET_FIELDS, PACKETS

REDACTED = "[redacted]"
_SHA256_BLOCK_BYTES = 64
# This range of microseconds covers about 15,000 years on either side of the epoch.
_TIME_RANKS = 10**18
_EARLIEST_MICROS = -_TIME_RANKS // 2


@dataclass(frozen=True)
class LabelRules:
    """Configurable rules for the four packet labels, for networks with non-standard ports or address plans."""

    service_ports: Mapping[int, str] = field(default_factory=labels.SERVICE_PORTS.copy)
    outbound_prefixes: Sequence[str] = labels.OUTBOUND_PREFIXES
    class_prefixes: Mapping[str, str] = field(
        default_factory=labels.CLASS_PREFIXES.copy
    )
    size_limits: Mapping[int, str] = field(default_factory=labels.SIZE_LIMITS.copy)

    @classmethod
    def from_json(cls, text: str) -> "LabelRules":
        """Parse rules from JSON like ``{"service_ports": {"8443": "HTTPS"}}``. Each key fully replaces its default."""
        rules = json.loads(text)
        for name in rules.keys() & {"service_ports", "size_limits"}:
            rules[name] = {int(number): label for number, label in rules[name].items()}
        return cls(**rules)


def label_packets(packets: DataFrame, rules: LabelRules | None = None) -> DataFrame:
    """Add ``is_outbound``, ``packet_size_category``, ``src_ip_class`` and ``service``."""
    rules = rules or LabelRules()
    return packets.withColumns(
        {
            "is_outbound": labels.is_outbound(F.col("src_ip"), rules.outbound_prefixes),
            "packet_size_category": labels.classify_size(
                F.col("length"), rules.size_limits
            ),
            "src_ip_class": labels.classify_address(
                F.col("src_ip"), rules.class_prefixes
            ),
            "service": labels.classify_service(F.col("dst_port"), rules.service_ports),
        }
    )


def _encode_time_sort_key(timestamp_col: str) -> Column:
    """Encode a timestamp as an order-preserving, non-negative integer of at most 18 digits, with nulls last."""
    return F.coalesce(
        F.unix_micros(timestamp_col) - _EARLIEST_MICROS, F.lit(_TIME_RANKS - 1)
    )


def _decode_time_sort_key(sort_key: Column) -> Column:
    return F.timestamp_micros(
        F.nullif(sort_key.cast("long"), F.lit(_TIME_RANKS - 1)) + _EARLIEST_MICROS
    )


def remove_copies(packets: DataFrame) -> DataFrame:
    """Deduplicate packets, keeping the earliest arrival and adding its occurrence count as ``copies``.

    Duplicates match on everything but their two arrival timestamps. Packets without an event time cannot be reliably
    identified as duplicates and are all kept. Both arrival timestamps are packed into one number, so this needs only
    one scan and one hash aggregate, which combines duplicates before the shuffle.
    """
    has_event_time = F.col("packet_timestamp").isNotNull()
    arrival = F.col("arrival")
    count = F.col("count")
    radix = F.lit(_TIME_RANKS).cast("decimal(19)")
    packed_arrival = _encode_time_sort_key("kafka_timestamp").cast(
        "decimal(18)"
    ) * radix + _encode_time_sort_key("capture_timestamp")
    first_arrivals = (
        packets.withColumn("arrival", packed_arrival)
        .groupBy(
            "packet_timestamp",
            *PACKET_FIELDS,
            F.when(~has_event_time, arrival).alias("own_arrival")
        )
        .agg(*alias_columns(arrival=F.min(arrival), count=F.count("*")))
    )
    unpacked_cols = {
        "kafka_timestamp": _decode_time_sort_key(
            F.call_function("div", arrival, radix)
        ),
        "capture_timestamp": _decode_time_sort_key(arrival % radix),
        "copies": F.when(has_event_time, count).otherwise(1),
    }
    deduplicated = repeat_rows(
        first_arrivals.withColumns(unpacked_cols),
        F.when(has_event_time, 1).otherwise(count),
    )
    return deduplicated.select(*PACKETS.fieldNames(), "copies")


def _hmac_pads(key: bytes) -> dict[str, bytes]:
    """Return the inner and outer padded keys for HMAC-SHA256 (RFC 2104)."""
    if len(key) > _SHA256_BLOCK_BYTES:
        key = hashlib.sha256(key).digest()
    padded_key = key.ljust(_SHA256_BLOCK_BYTES, b"\0")
    return {
        "inner": bytes(byte ^ 0x36 for byte in padded_key),
        "outer": bytes(byte ^ 0x5C for byte in padded_key),
    }


def mask_packets(packets: DataFrame, key: bytes) -> DataFrame:
    """Mask packets for sharing: redact hostnames and replace each address with its /24 subnet and a token.

    Tokens are the HMAC-SHA256 of the address string, so they are deterministic for a given key and cannot be
    brute-forced without it. The key is passed through a scalar subquery to keep it out of query plans and event logs.
    """
    if not key:
        raise ValueError("The masking key must not be empty")
    pads = packets.sparkSession.createDataFrame(pa.Table.from_pylist([_hmac_pads(key)]))
    inner_pad = pads.select("inner").scalar()
    outer_pad = pads.select("outer").scalar()

    def to_token(address: Column) -> Column:
        return F.sha2(
            F.concat(
                outer_pad,
                F.unhex(F.sha2(F.concat(inner_pad, address.cast("binary")), 256)),
            ),
            256,
        )

    def to_subnet(address: Column) -> Column:
        return F.when(
            is_ipv4(address), F.concat(F.substring_index(address, ".", 3), F.lit(".0"))
        )

    masked_cols = alias_columns(
        src_subnet=to_subnet(F.col("src_ip")),
        dst_subnet=to_subnet(F.col("dst_ip")),
        src_token=to_token(F.col("src_ip")),
        dst_token=to_token(F.col("dst_ip")),
        dns_query=F.when(F.col("dns_query").isNotNull(), REDACTED),
        http_host=F.when(F.col("http_host").isNotNull(), REDACTED),
    )
    passthrough_cols = (
        "packet_timestamp",
        "kafka_timestamp",
        "length",
        "src_port",
        "dst_port",
        "transport",
    )
    return packets.select(*passthrough_cols, *masked_cols)
