"""Explicit schemas for all input and stored datasets. Every field is nullable."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_BINARY = BinaryType()
_BOOLEAN = BooleanType()
_DOUBLE = DoubleType()
_INT = IntegerType()
_LONG = LongType()
_STRING = StringType()
_TIMESTAMP = TimestampType()


def _schema(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


_PACKET_FIELD_TYPES = {
    "length": _INT,
    "src_ip": _STRING,
    "dst_ip": _STRING,
    "protocol": _STRING,
    "ttl": _INT,
    "src_port": _INT,
    "dst_port": _INT,
    "tcp_flags": _STRING,
    "transport": _STRING,
    "dns_query": _STRING,
    "http_host": _STRING,
    "http_method": _STRING,
}

PACKET_FIELDS = tuple(_PACKET_FIELD_TYPES)
PAIR_KEYS = ("src_ip", "dst_ip")
FLOW_KEYS = (*PAIR_KEYS, "service")
FLOW_MINUTE_KEYS = ("window_start", *FLOW_KEYS)
ENDPOINT_KEYS = ("src_ip", "src_port", "dst_ip", "dst_port")

CAPTURE_FILES = _schema(
    file_id=_LONG, file_path=_STRING, modified_at=_TIMESTAMP, content=_BINARY
)

FRAMES = _schema(
    frame_id=_LONG,
    sensor=_STRING,
    frame_time=_TIMESTAMP,
    wire_length=_INT,
    link_type=_INT,
    frame_bytes=_BINARY,
)

WIRE_RECORD = _schema(
    timestamp=_STRING, capture_timestamp=_STRING, **_PACKET_FIELD_TYPES
)
WIRE_FIELDS = tuple(WIRE_RECORD.fieldNames())
# Wire fields required for labelling and the rollup. Decoding only these takes half the time.
FLOW_FIELDS = ("timestamp", "length", "src_ip", "dst_ip", "dst_port")

MESSAGES = _schema(
    kafka_offset=_LONG,
    kafka_partition=_LONG,
    topic=_STRING,
    kafka_timestamp=_TIMESTAMP,
    message_key=_BINARY,
    message_value=_BINARY,
)

PACKETS = _schema(
    packet_timestamp=_TIMESTAMP,
    capture_timestamp=_TIMESTAMP,
    kafka_timestamp=_TIMESTAMP,
    **_PACKET_FIELD_TYPES,
)

RAW_PACKETS = _schema(
    packet_timestamp=_TIMESTAMP,
    capture_timestamp=_TIMESTAMP,
    processing_time=_TIMESTAMP,
    kafka_timestamp=_TIMESTAMP,
    **_PACKET_FIELD_TYPES,
    is_outbound=_BOOLEAN,
    packet_size_category=_STRING,
    src_ip_class=_STRING,
    service=_STRING,
)

TRAFFIC_STATS = _schema(
    window_start=_TIMESTAMP,
    window_end=_TIMESTAMP,
    src_ip=_STRING,
    dst_ip=_STRING,
    service=_STRING,
    packet_count=_LONG,
    total_bytes=_LONG,
    avg_packet_size=_DOUBLE,
    max_packet_size=_INT,
    min_packet_size=_INT,
    processed_at=_TIMESTAMP,
)

CONSUMER_COMMITS = _schema(
    consumer_group=_STRING,
    kafka_partition=_LONG,
    committed_offset=_LONG,
    committed_at=_TIMESTAMP,
)

REVIEWED_PACKETS = _schema(
    review_id=_LONG,
    packet_timestamp=_TIMESTAMP,
    **_PACKET_FIELD_TYPES,
    is_malicious=_BOOLEAN,
)

GEO_RANGES = _schema(
    range_id=_LONG, first_ip=_STRING, last_ip=_STRING, country=_STRING, city=_STRING
)

THREAT_INDICATORS = _schema(
    indicator_id=_LONG,
    feed=_STRING,
    kind=_STRING,
    indicator_text=_STRING,
    category=_STRING,
    confidence=_INT,
    valid_from=_TIMESTAMP,
    valid_until=_TIMESTAMP,
)
