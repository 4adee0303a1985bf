"""Parse captured frames into packet fields, using column expressions that work in batch and streaming.

Input rows have ``frame_time``, ``wire_length``, ``link_type`` and ``frame_bytes``; other columns are kept.
"""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from wirefold.functions import payloads
from wirefold.functions.addresses import long_to_ipv4
from wirefold.functions.binary import bytes_at, bytes_from, uint_at
from wirefold.functions.labels import DNS_PORT
from wirefold.operators.columns import evaluate_once, alias_columns, named_struct
from wirefold.operators.filters import matches_port
from wirefold.schemas import PACKET_FIELDS

# Header sizes by link type: Ethernet and Linux cooked capture. Both headers end with the EtherType.
_LINK_HEADER_BYTES = {1: 14, 113: 16}
_VLAN_TYPES = (b"\x81\x00", b"\x88\xa8")
_IPV4_TYPE, _IPV6_TYPE = b"\x08\x00", b"\x86\xdd"
_TCP_PROTOCOL, _UDP_PROTOCOL = b"\x06", b"\x11"
IPV6_HEADER_BYTES = 40
_TCP_HEADER_BYTES = 20
_UDP_HEADER_BYTES = 8


def _vlan_tag_bytes(frame: Column, type_offset: Column) -> Column:
    """Return the total length of any VLAN tags in bytes, including the captured part of a truncated tag."""
    tag_pattern = "|".join(tag_type.hex().upper() for tag_type in _VLAN_TYPES)
    tags_hex = F.regexp_extract(
        F.hex(bytes_from(frame, type_offset)), rf"\A(?:(?:{tag_pattern}).{{0,4}})*+", 0
    )
    return (
        F.when(~bytes_at(frame, type_offset, 2).isin(*_VLAN_TYPES), 0)
        .when(~bytes_at(frame, type_offset + 4, 2).isin(*_VLAN_TYPES), 4)
        .otherwise(F.shiftright(F.length(tags_hex), 1))
    )


def _locate_layers(frames: DataFrame) -> DataFrame:
    """Add ``ip_version``, ``ip_at``, ``transport``, ``transport_at`` and ``is_damaged``."""
    frame = F.col("frame_bytes")
    ip_offset = F.col("ip_at")
    transport_offset = F.col("transport_at")
    is_v4 = F.col("ip_version") == 4
    is_v6 = F.col("ip_version") == 6
    link_header_bytes = F.coalesce(
        *(
            F.when(F.col("link_type") == link_type, size)
            for link_type, size in _LINK_HEADER_BYTES.items()
        )
    )

    ether_type = bytes_at(frame, ip_offset - 2, 2)
    ip_version = F.when(ether_type == _IPV4_TYPE, 4).when(ether_type == _IPV6_TYPE, 6)
    ip_header_bytes = F.when(
        is_v4, uint_at(frame, ip_offset).bitwiseAND(0x0F) * 4
    ).when(is_v6, IPV6_HEADER_BYTES)

    is_first_fragment = uint_at(frame, ip_offset + 6, 2).bitwiseAND(0x1FFF) == 0
    ip_protocol = bytes_at(
        frame, ip_offset + F.when(is_v4 & is_first_fragment, 9).when(is_v6, 6), 1
    )
    transport = F.when(ip_protocol == _TCP_PROTOCOL, "TCP").when(
        ip_protocol == _UDP_PROTOCOL, "UDP"
    )

    headers_end = (
        F.when(F.col("transport") == "TCP", transport_offset + _TCP_HEADER_BYTES)
        .when(F.col("transport") == "UDP", transport_offset + _UDP_HEADER_BYTES)
        .otherwise(F.coalesce(transport_offset, ip_offset))
    )
    # The first IPv4 byte holds the version (4) and the header length in 32-bit words (IHL, 5 to 15).
    is_invalid_ipv4 = is_v4 & ~bytes_at(frame, ip_offset, 1).between(b"\x45", b"\x4f")
    is_malformed = F.coalesce(
        is_invalid_ipv4 | (F.octet_length(frame) < headers_end), F.lit(False)
    )

    with_offsets = (
        frames.withColumn("ip_at", link_header_bytes)
        .withColumn("ip_at", ip_offset + _vlan_tag_bytes(frame, ip_offset - 2))
        .withColumn("ip_version", ip_version)
        .withColumns(
            {"transport_at": ip_offset + ip_header_bytes, "transport": transport}
        )
        .withColumn("is_damaged", is_malformed)
    )
    return evaluate_once(
        with_offsets, "ip_version", "ip_at", "transport", "transport_at", "is_damaged"
    )


def tcp_header_bytes() -> Column:
    """Return the TCP header length in bytes, including options."""
    header_words = F.shiftright(
        uint_at(F.col("frame_bytes"), F.col("transport_at") + 12), 4
    )
    return F.greatest(header_words * 4, F.lit(_TCP_HEADER_BYTES))


def extract_headers(
    frames: DataFrame, observation: Observation | str | None = None
) -> DataFrame:
    """Add the header fields and ``payload`` to each frame, dropping frames with malformed or truncated headers.

    Frames that lack a layer are kept, with that layer's fields null. Addresses are parsed for IPv4 only.
    ``observation`` receives the metrics ``frames`` and ``rejected_frames``: pass an Observation in batch, or
    for streaming the name under which they are reported in the query progress.
    """
    with_offsets = _locate_layers(frames)
    if observation is not None:
        with_offsets = with_offsets.observe(
            observation,
            *alias_columns(
                frames=F.count("*"), rejected_frames=F.count_if("is_damaged")
            ),
        )

    frame = F.col("frame_bytes")
    ip_offset = F.col("ip_at")
    transport_offset = F.col("transport_at")
    is_v4 = F.col("ip_version") == 4
    is_tcp = F.col("transport") == "TCP"
    is_udp = F.col("transport") == "UDP"

    # Decode each header word to an integer once, then extract its fields with shifts and bit masks.
    header_words = {
        "src_ip": F.when(is_v4, uint_at(frame, ip_offset + 12, 4)),
        "dst_ip": F.when(is_v4, uint_at(frame, ip_offset + 16, 4)),
        "_ttl_and_protocol": F.when(is_v4, uint_at(frame, ip_offset + 8, 2)),
        "_ports": F.when(is_tcp | is_udp, uint_at(frame, transport_offset, 4)),
    }
    flags_hex = F.lower(
        F.substring(F.hex(bytes_at(frame, transport_offset + 12, 2)), 2, 3)
    )
    header_bytes = F.when(is_tcp, tcp_header_bytes()).when(is_udp, _UDP_HEADER_BYTES)
    fields = {
        "length": F.col("wire_length"),
        "src_ip": long_to_ipv4(F.col("src_ip")),
        "dst_ip": long_to_ipv4(F.col("dst_ip")),
        "protocol": F.col("_ttl_and_protocol").bitwiseAND(0xFF).cast("string"),
        "ttl": F.shiftright("_ttl_and_protocol", 8),
        "src_port": F.shiftright("_ports", 16).cast("int"),
        "dst_port": F.col("_ports").bitwiseAND(0xFFFF).cast("int"),
        "tcp_flags": F.when(is_tcp, F.concat(F.lit("0x0"), flags_hex)),
        "payload": bytes_from(frame, transport_offset + header_bytes),
    }
    headers = (
        with_offsets.filter(~F.col("is_damaged"))
        .withColumns(header_words)
        .withColumns(fields)
    )
    return headers.drop("is_damaged", "_ttl_and_protocol", "_ports")


def _dns_message() -> Column:
    """Extract the DNS message from a frame's payload, skipping the two-byte length prefix used over TCP."""
    offset = F.when(F.col("transport") == "TCP", 2).otherwise(0)
    return F.when(matches_port(DNS_PORT), bytes_from(F.col("payload"), offset))


def _with_required_column(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add a column and drop the rows where it is null."""
    return evaluate_once(df.withColumn(col_name, expr), col_name).filter(
        F.col(col_name).isNotNull()
    )


def extract_dns_questions(headers: DataFrame) -> DataFrame:
    """Return frames that contain a complete DNS question, adding ``dns_query`` and ``is_response``."""
    messages = headers.filter(matches_port(DNS_PORT)).withColumn(
        "payload", _dns_message()
    )
    questions = _with_required_column(
        messages, "dns_query", payloads.dns_question(F.col("payload"))
    )
    return questions.withColumn(
        "is_response", payloads.dns_is_response(F.col("payload"))
    )


def http_requests(headers: DataFrame) -> DataFrame:
    """Return TCP frames on any port that start an HTTP request, adding ``http_method`` and ``http_host``."""
    segments = headers.filter(F.col("transport") == "TCP")
    requests = _with_required_column(
        segments, "http_method", payloads.http_method(F.col("payload"))
    )
    return requests.withColumn("http_host", payloads.http_host(F.col("payload")))


def extract_client_hellos(headers: DataFrame) -> DataFrame:
    """Return TCP frames on any port that contain a TLS ClientHello with SNI, adding ``server_name``."""
    client_hellos = headers.filter(
        (F.col("transport") == "TCP") & payloads.is_client_hello(F.col("payload"))
    )
    return _with_required_column(
        client_hellos, "server_name", payloads.tls_server_name(F.col("payload"))
    )


def extract_messaging_events(
    headers: DataFrame, mqtt_port: int = 1883, amqp_port: int = 5672
) -> DataFrame:
    """Return MQTT PUBLISH and AMQP protocol header frames, adding ``app_protocol`` and ``detail`` (topic or version)."""
    segments = headers.filter(
        (F.col("transport") == "TCP") & matches_port(mqtt_port, amqp_port)
    )
    details = named_struct(
        topic=F.when(matches_port(mqtt_port), payloads.mqtt_topic(F.col("payload"))),
        version=F.when(
            matches_port(amqp_port), payloads.amqp_version(F.col("payload"))
        ),
    )
    events = evaluate_once(
        segments.withColumn("detail", details), "detail"
    ).withColumns(
        {
            "app_protocol": F.when(F.col("detail.topic").isNotNull(), "MQTT").otherwise(
                "AMQP"
            ),
            "detail": F.coalesce("detail.topic", "detail.version"),
        }
    )
    return events.filter(F.col("detail").isNotNull())


def to_packets(headers: DataFrame) -> DataFrame:
    """Convert each frame to a packet with all wire record fields, using the extraction time as ``capture_timestamp``."""
    with_payloads = headers.withColumns(
        {
            "_dns": _dns_message(),
            "_segment": F.when(F.col("transport") == "TCP", F.col("payload")),
        }
    )
    packets = with_payloads.withColumns(
        {
            "packet_timestamp": F.col("frame_time"),
            "capture_timestamp": F.current_timestamp(),
            "dns_query": payloads.dns_question(F.col("_dns")),
            "http_host": payloads.http_host(F.col("_segment")),
            "http_method": payloads.http_method(F.col("_segment")),
        }
    )
    return packets.select("packet_timestamp", "capture_timestamp", *PACKET_FIELDS)
