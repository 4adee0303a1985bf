"""Pure-Python frame dissector, used as the reference implementation for testing the column expressions."""

import io
import string
from contextlib import suppress
from datetime import datetime

HEADER_FIELDS = (
    "src_ip",
    "dst_ip",
    "protocol",
    "ttl",
    "src_port",
    "dst_port",
    "tcp_flags",
    "transport",
)


class _ByteReader(io.BytesIO):
    def take(self, num_bytes: int) -> bytes:
        data = self.read(num_bytes)
        if len(data) < num_bytes:
            raise EOFError
        return data

    def number(self, num_bytes: int) -> int:
        return int.from_bytes(self.take(num_bytes))


def _none_on_error(parse):
    def wrapper(*args):
        try:
            return parse(*args)
        except EOFError:
            return None

    return wrapper


@_none_on_error
def headers(link_type: int, frame: bytes) -> dict | None:
    """Return the header fields of each layer present, or None if the frame is truncated or malformed."""
    if link_type not in (1, 113):
        return {}
    reader = _ByteReader(frame)
    fields = {}
    protocol = None
    reader.take(12 if link_type == 1 else 14)
    while (ether_type := reader.number(2)) in (0x8100, 0x88A8):
        reader.take(2)
    if ether_type == 0x0800:
        ip_header = reader.take(20)
        if ip_header[0] >> 4 != 4 or ip_header[0] & 15 < 5:
            return None
        reader.take((ip_header[0] & 15) * 4 - 20)
        src_ip, dst_ip = (
            ".".join(map(str, ip_header[start : start + 4])) for start in (12, 16)
        )
        fields = {
            "src_ip": src_ip,
            "dst_ip": dst_ip,
            "ttl": ip_header[8],
            "protocol": str(ip_header[9]),
        }
        protocol = None if int.from_bytes(ip_header[6:8]) & 0x1FFF else ip_header[9]
    elif ether_type == 0x86DD:
        protocol = reader.take(40)[6]
    if protocol in (6, 17):
        fields |= {"src_port": reader.number(2), "dst_port": reader.number(2)}
        header_tail = reader.take(16 if protocol == 6 else 4)
        if protocol == 6:
            fields["tcp_flags"] = f"0x{int.from_bytes(header_tail[8:10]) & 0xFFF:04x}"
            reader.read(max((header_tail[8] >> 4) * 4 - 20, 0))
        fields |= {
            "transport": "TCP" if protocol == 6 else "UDP",
            "payload": reader.read(),
        }
    return fields


@_none_on_error
def dns_question(message: bytes) -> tuple[str, bool] | None:
    reader, labels = _ByteReader(message), []
    header = reader.take(12)
    while size := reader.number(1):
        if size > 63:
            return None
        labels.append(reader.take(size).decode("latin-1"))
    return (".".join(labels), header[2] >= 128) if int.from_bytes(header[4:6]) else None


def parse_dns_addresses(message: bytes) -> dict[str, int]:
    """Map each IPv4 address of the queried name or its CNAME targets to its maximum TTL.

    Parsing stops at the first truncated or malformed record.
    """
    reader = _ByteReader(message)
    cname_records = []
    a_records = []

    def read_encoded_name(name_reader):
        labels = []
        while 0 < (size := name_reader.number(1)) < 64:
            labels.append(name_reader.take(size).lower())
        if 64 <= size < 192:
            raise EOFError
        return labels, (size - 192) * 256 + name_reader.number(1) if size else None

    @_none_on_error
    def decompress_name(offset):
        name, visited = [], set()
        while offset is not None and offset not in visited:
            visited.add(offset)
            labels, offset = read_encoded_name(_ByteReader(message[offset:]))
            name += labels
        return tuple(name) if offset is None else None

    with suppress(EOFError):
        header = reader.take(12)
        read_encoded_name(reader)
        reader.take(4)
        for _ in range(int.from_bytes(header[6:8]) if header[4:6] == b"\0\1" else 0):
            owner = decompress_name(reader.tell())
            read_encoded_name(reader)
            type_and_class, ttl, rdata = (
                reader.take(4),
                reader.number(4),
                reader.take(reader.number(2)),
            )
            if type_and_class == b"\0\1\0\1" and len(rdata) == 4:
                a_records.append((ttl, ".".join(map(str, rdata)), owner))
            elif type_and_class == b"\0\5\0\1":
                cname_records.append(
                    (owner, decompress_name(reader.tell() - len(rdata)))
                )
    names = {decompress_name(12)} - {None}
    for _ in cname_records:
        names |= {target for owner, target in cname_records if owner in names} - {None}
    return {
        address: ttl
        for ttl, address in sorted(
            answer[:2] for answer in a_records if answer[2] in names
        )
    }


def parse_http_request(payload: bytes) -> tuple[str, str | None] | None:
    lines = payload.decode("latin-1").split("\r\n")[:-1]
    parts = lines[0].split(" ") if lines else []
    if len(parts) != 3 or not all(parts) or parts[2] not in ("HTTP/1.0", "HTTP/1.1"):
        return None
    if set(parts[0]) - set(string.ascii_uppercase + "-") or set(parts[1]) & set(
        string.whitespace
    ):
        return None
    header_lines = lines[1 : lines.index("")] if "" in lines else lines[1:]
    return parts[0], next(
        (line[5:].strip(" \t") for line in header_lines if line[:5].lower() == "host:"),
        None,
    )


@_none_on_error
def server_name(payload: bytes) -> str | None:
    reader = _ByteReader(payload)
    if reader.take(3)[0] != 22:
        return None
    record = _ByteReader(reader.read(reader.number(2)))
    if record.number(1) != 1:
        return None
    client_hello = _ByteReader(record.read(record.number(3)))
    client_hello.take(34)
    for prefix_bytes in (1, 2, 1):
        client_hello.take(client_hello.number(prefix_bytes))
    extensions = _ByteReader(client_hello.read(client_hello.number(2)))
    while extensions.number(2):
        extensions.take(extensions.number(2))
    server_names = _ByteReader(extensions.read(extensions.number(2)))
    server_names.take(2)
    while server_names.number(1):
        server_names.take(server_names.number(2))
    return server_names.take(server_names.number(2)).decode("latin-1")


@_none_on_error
def mqtt_topic(payload: bytes) -> str | None:
    reader = _ByteReader(payload)
    if reader.number(1) >> 4 != 3 or all(reader.number(1) >= 128 for _ in range(4)):
        return None
    return reader.take(reader.number(2)).decode(errors="replace")


def parse_amqp_version(payload: bytes) -> str | None:
    return (
        "-".join(map(str, payload[5:8]))
        if payload.startswith(b"AMQP") and len(payload) >= 8
        else None
    )


def dissect(link_type: int, frame: bytes) -> dict | None:
    """Return the frame's header fields, plus application-layer fields keyed by protocol name."""
    fields = headers(link_type, frame)
    if fields and "transport" in fields:
        payload = fields["payload"]
        ports = (fields["src_port"], fields["dst_port"])
        is_tcp = fields["transport"] == "TCP"
        fields["dns"] = (
            dns_question(payload[2:] if is_tcp else payload) if 53 in ports else None
        )
        if is_tcp:
            fields |= {"http": parse_http_request(payload), "tls": server_name(payload)}
            fields["mqtt"] = mqtt_topic(payload) if 1883 in ports else None
            fields["amqp"] = parse_amqp_version(payload) if 5672 in ports else None
    return fields


def to_wire_record(timestamp: datetime, wire_length: int, fields: dict) -> tuple:
    """Return the wire record values for a dissected frame, excluding the extraction timestamp."""
    (query_name, _), (method, host) = (
        fields.get(layer) or (None, None) for layer in ("dns", "http")
    )
    return (
        str(timestamp.replace(tzinfo=None)),
        wire_length,
        *map(fields.get, HEADER_FIELDS),
        query_name,
        host,
        method,
    )
