"""Application-layer field extraction from TCP and UDP payloads. Missing or truncated fields yield null."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from wirefold.functions.binary import bytes_at, bytes_from, decode_latin1, uint_at
from wirefold.functions.names import lower_ascii

_DNS_HEADER_BYTES = 12
# Matches one DNS label, whose size (1 to 63 bytes) is given by the preceding length byte.
_DNS_LABEL = "|".join(rf"(?<=\x{size:02x}).{{{size}}}" for size in range(1, 64))
# A name ends with the root label, or with a two-byte compression pointer to an earlier name.
_DNS_NAME = rf"(?s)\A((?:.(?:{_DNS_LABEL}))*+)(\x00|[\xc0-\xff].)"
# TYPE and CLASS bytes of A and CNAME records.
_DNS_ADDRESS = b"\x00\x01\x00\x01"
_DNS_ALIAS = b"\x00\x05\x00\x01"
# Size of the TYPE, CLASS, TTL and RDLENGTH fields between a record's NAME and RDATA.
_DNS_RECORD_HEADER_BYTES = 10

_HTTP_REQUEST_LINE = r"\A[A-Z-]++ \S++ HTTP/1\.[01]\r\n"
_HTTP_FINAL_STATUS = r"\AHTTP/1\.[01] ([2-5][0-9][0-9])"
# Matches the Host line or the empty line that ends the headers, whichever comes first.
_HTTP_HOST_OR_END = r"(?is)\r\n(?:\r\n|host(:.*?)\r\n)"

TLS_RECORD_HEADER_BYTES = 5
_TLS_HANDSHAKE_RECORD = b"\x16"
_TLS_CLIENT_HELLO = b"\x01"
_TLS_HELLO_BODY_OFFSET = 9
_TLS_SESSION_ID_OFFSET = 43

# A PUBLISH type byte, then the remaining length in one to four bytes.
_MQTT_PUBLISH_HEADER = r"\A[\x30-\x3f][\x80-\xff]{0,3}[\x00-\x7f]"


def dns_question(message: Column) -> Column:
    """Extract the first question name of a DNS message (RFC 1035), preserving case and omitting the trailing dot."""
    body = decode_latin1(bytes_from(message, _DNS_HEADER_BYTES))
    labels = F.regexp_substr(body, F.lit(rf"(?s)\A(?:.(?:{_DNS_LABEL}))*+\x00"))
    dotted_name = F.regexp_replace(labels, rf"(?s).({_DNS_LABEL})(?:\x00\z)?", ".$1")
    return F.when(uint_at(message, 4, 2) > 0, F.substr(dotted_name, F.lit(2)))


def dns_is_response(message: Column) -> Column:
    """Return whether the response (QR) bit of a DNS message is set."""
    return uint_at(message, 2) >= 0x80


def _raw_dns_name(message: Column, offset: Column, group: int) -> Column:
    """Extract the encoded name at ``offset`` (group 0), its labels (1) or its terminator (2). Empty if malformed."""
    return F.regexp_extract(
        decode_latin1(bytes_from(message, offset)), _DNS_NAME, group
    )


def _offset_after_name(message: Column, offset: Column) -> Column:
    return offset + F.nullif(F.length(_raw_dns_name(message, offset, 0)), F.lit(0))


def _decompress_dns_name(
    message: Column, offset: Column, max_pointers: Column
) -> Column:
    """Return a name's lowercased labels with compression pointers resolved, or null on invalid or cyclic pointers."""

    def follow_pointer(state: Column, _: Column) -> Column:
        labels, terminator = (
            _raw_dns_name(message, state["at"], group) for group in (1, 2)
        )
        name = F.when(terminator != "", F.concat(state["name"], labels))
        next_offset = F.when(
            F.length(terminator) == 2,
            uint_at(F.encode(terminator, "ISO-8859-1"), 0, 2).bitwiseAND(0x3FFF),
        )
        return F.when(state["at"].isNull(), state).otherwise(
            F.struct(name.alias("name"), next_offset.alias("at"))
        )

    initial_state = F.struct(F.lit("").alias("name"), offset.alias("at"))
    iterations = F.array_repeat(F.lit(0), max_pointers + 1)
    return F.aggregate(
        iterations,
        initial_state,
        follow_pointer,
        lambda state: F.when(state["at"].isNull(), lower_ascii(state["name"])),
    )


def _answer_offsets(message: Column) -> Column:
    """Return each answer's ``name`` and ``header`` offsets, stopping before the first truncated or malformed record."""

    def get_record_offsets(offset: Column) -> Column:
        return F.struct(
            offset.alias("name"), _offset_after_name(message, offset).alias("header")
        )

    def scan_record(state: Column, _: Column) -> Column:
        data_offset = state["next"]["header"] + _DNS_RECORD_HEADER_BYTES
        end_offset = data_offset + uint_at(message, data_offset - 2, 2)
        next_state = F.struct(
            get_record_offsets(end_offset).alias("next"),
            F.array_append(state["found"], state["next"]).alias("found"),
        )
        return F.when(end_offset <= F.octet_length(message), next_state).otherwise(
            state
        )

    first_offsets = get_record_offsets(
        _offset_after_name(message, F.lit(_DNS_HEADER_BYTES)) + 4
    )
    initial_state = F.struct(
        first_offsets.alias("next"),
        F.array().cast("array<struct<name: int, header: int>>").alias("found"),
    )
    max_records = F.least(
        uint_at(message, 6, 2),
        (F.octet_length(message) / _DNS_RECORD_HEADER_BYTES).cast("int"),
    )
    return F.aggregate(
        F.array_repeat(F.lit(0), max_records), initial_state, scan_record
    )["found"]


def dns_resolutions(message: Column) -> Column:
    """Extract the numeric IPv4 ``address`` and ``ttl`` of each complete answer that resolves a single-question message.

    An A record is included if its owner is the queried name or is reachable from it through a CNAME chain,
    regardless of record order. Records for other names are ignored, as they would be by a resolver.
    """
    max_pointers = F.regexp_count(decode_latin1(message), F.lit(r"[\xc0-\xff]"))

    def read_name(offset: Column) -> Column:
        return _decompress_dns_name(message, offset, max_pointers)

    def parse_record(offsets: Column) -> Column:
        header_offset = offsets["header"]
        data_offset = offsets["header"] + _DNS_RECORD_HEADER_BYTES
        type_and_class = bytes_at(message, header_offset, 4)
        data_length = uint_at(message, data_offset - 2, 2)
        return F.struct(
            read_name(offsets["name"]).alias("owner"),
            F.when(type_and_class == _DNS_ALIAS, read_name(data_offset)).alias(
                "target"
            ),
            F.when(
                (type_and_class == _DNS_ADDRESS) & (data_length == 4),
                uint_at(message, data_offset, 4),
            ).alias("address"),
            uint_at(message, header_offset + 4, 4).alias("ttl"),
        )

    def resolve_addresses(records: Column) -> Column:
        def filter_by_owner(names: Column) -> Column:
            return F.filter(
                records, lambda answer: F.array_contains(names, answer["owner"])
            )

        def follow_cnames(state: Column, _: Column) -> Column:
            new_names = F.array_except(
                F.array_compact(filter_by_owner(state["fresh"])["target"]),
                state["known"],
            )
            return F.struct(
                new_names.alias("fresh"),
                F.concat(state["known"], new_names).alias("known"),
            )

        query_names = F.array(read_name(F.lit(_DNS_HEADER_BYTES)))
        initial_state = F.struct(query_names.alias("fresh"), query_names.alias("known"))
        cname_targets = F.array_compact(records["target"])
        answers = F.aggregate(
            cname_targets,
            initial_state,
            follow_cnames,
            lambda state: filter_by_owner(state["known"]),
        )
        return F.filter(answers, lambda answer: answer["address"].isNotNull())

    return F.when(
        uint_at(message, 4, 2) == 1,
        _chain_steps(
            F.transform(_answer_offsets(message), parse_record), resolve_addresses
        ),
    )


def _is_http_request(payload: Column) -> Column:
    # Check the first byte up front to avoid decoding most payloads.
    return bytes_at(payload, 0, 1).between(b"-", b"Z") & decode_latin1(payload).rlike(
        _HTTP_REQUEST_LINE
    )


def http_method(payload: Column) -> Column:
    """Extract the method from a payload that starts with a complete HTTP/1.x request line."""
    return F.when(
        _is_http_request(payload), F.substring_index(decode_latin1(payload), " ", 1)
    )


def http_host(payload: Column) -> Column:
    """Extract the trimmed value of a request's first complete Host header, preserving case and port."""
    colon_and_value = F.nullif(
        F.regexp_extract(decode_latin1(payload), _HTTP_HOST_OR_END, 1), F.lit("")
    )
    return F.when(
        _is_http_request(payload),
        F.btrim(F.substr(colon_and_value, F.lit(2)), F.lit(" \t")),
    )


def http_status(payload: Column) -> Column:
    """Extract the HTTP/1.x status code from the start of the payload. Return null for interim 1xx responses."""
    status = F.regexp_extract(
        decode_latin1(bytes_at(payload, 0, len("HTTP/1.1 200"))), _HTTP_FINAL_STATUS, 1
    )
    return F.when(
        bytes_at(payload, 0, 5) == b"HTTP/", F.nullif(status, F.lit("")).cast("int")
    )


def is_client_hello(payload: Column) -> Column:
    """Return whether the payload starts with a TLS handshake record whose first message is a ClientHello."""
    return (bytes_at(payload, 0, 1) == _TLS_HANDSHAKE_RECORD) & (
        bytes_at(payload, TLS_RECORD_HEADER_BYTES, 1) == _TLS_CLIENT_HELLO
    )


def _chain_steps(value: Column, *steps: Callable[[Column], Column]) -> Column:
    """Apply steps in order, evaluating each step's input once no matter how often the step references it."""
    wrapped = F.array(value)
    for step in steps:
        wrapped = F.transform(wrapped, step)
    return F.get(wrapped, 0)


def _read_length_prefixed(data: Column, offset: int | Column) -> Column:
    """Read the field whose two-byte length prefix is at ``offset``. If truncated, return the captured bytes."""
    return bytes_at(data, offset + 2, uint_at(data, offset, 2))


def _seek_type_zero_entry(entries: Column, type_bytes: int) -> Column:
    """Scan TLV entries (type, two-byte length, value) and return the bytes from the first type 0 entry onward."""
    header_bytes = type_bytes + 2

    def advance(offset: Column, _: Column) -> Column:
        is_nonzero_type = bytes_at(entries, offset, type_bytes) > bytes(type_bytes)
        return F.when(
            is_nonzero_type,
            offset + header_bytes + uint_at(entries, offset + type_bytes, 2),
        ).otherwise(offset)

    max_entries = (F.octet_length(entries) / header_bytes).cast("int")
    return bytes_from(
        entries, F.aggregate(F.array_repeat(F.lit(0), max_entries), F.lit(0), advance)
    )


def tls_server_name(payload: Column) -> Column:
    """Extract the first host name from a ClientHello's Server Name Indication (SNI) extension (RFC 6066).

    Truncated ClientHellos are supported as long as the name itself is complete.
    """
    hello_end = F.least(
        TLS_RECORD_HEADER_BYTES + uint_at(payload, 3, 2),
        _TLS_HELLO_BODY_OFFSET + uint_at(payload, 6, 3),
    )
    name = _chain_steps(
        bytes_at(payload, _TLS_SESSION_ID_OFFSET, hello_end - _TLS_SESSION_ID_OFFSET),
        lambda session_id: bytes_from(session_id, 1 + uint_at(session_id, 0)),
        lambda cipher_suites: bytes_from(
            cipher_suites, 2 + uint_at(cipher_suites, 0, 2)
        ),
        lambda compression: bytes_from(compression, 1 + uint_at(compression, 0)),
        lambda extension_list: _read_length_prefixed(extension_list, 0),
        lambda extensions: _seek_type_zero_entry(extensions, type_bytes=2),
        lambda extension: bytes_from(_read_length_prefixed(extension, 2), 2),
        lambda names: _seek_type_zero_entry(names, type_bytes=1),
        lambda entry: F.when(
            F.octet_length(entry) >= 3 + uint_at(entry, 1, 2),
            _read_length_prefixed(entry, 1),
        ),
    )
    return F.when(is_client_hello(payload), decode_latin1(name))


def mqtt_topic(payload: Column) -> Column:
    """Extract the topic of an MQTT PUBLISH packet. Invalid UTF-8 bytes become replacement characters."""
    length_offset = F.length(
        F.regexp_substr(
            decode_latin1(bytes_at(payload, 0, 5)), F.lit(_MQTT_PUBLISH_HEADER)
        )
    )
    is_complete = F.octet_length(payload) >= length_offset + 2 + uint_at(
        payload, length_offset, 2
    )
    return F.when(
        is_complete,
        F.make_valid_utf8(_read_length_prefixed(payload, length_offset).cast("string")),
    )


def amqp_version(payload: Column) -> Column:
    """Extract the version from an AMQP protocol header, such as ``0-9-1``."""
    has_protocol_header = (bytes_at(payload, 0, 4) == b"AMQP") & (
        F.octet_length(payload) >= 8
    )
    return F.when(
        has_protocol_header,
        F.concat_ws(
            "-", *(uint_at(payload, offset).cast("string") for offset in (5, 6, 7))
        ),
    )
