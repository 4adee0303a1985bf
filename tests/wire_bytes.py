"""Building frames and capture files byte by byte. All traffic in them is made up for the tests."""

import ipaddress
import struct


def ethernet(
    payload: bytes,
    ether_type: int = 0x0800,
    tags: tuple[int, ...] = (),
    cooked: bool = False,
) -> bytes:
    tag_bytes = b"".join(struct.pack(">HH", tag, 7) for tag in tags)
    return (
        b"\x02" * (14 if cooked else 12)
        + tag_bytes
        + struct.pack(">H", ether_type)
        + payload
    )


def ipv4(
    payload: bytes,
    protocol: int = 6,
    src: str = "10.0.0.1",
    dst: str = "192.0.2.1",
    options: bytes = b"",
    fragment: int = 0,
) -> bytes:
    header_length = 20 + len(options)
    header = struct.pack(
        ">BxHxxHBBxx",
        0x40 + header_length // 4,
        header_length + len(payload),
        fragment,
        64,
        protocol,
    )
    return (
        header
        + ipaddress.ip_address(src).packed
        + ipaddress.ip_address(dst).packed
        + options
        + payload
    )


def ipv6(payload: bytes, protocol: int = 6) -> bytes:
    return (
        struct.pack(">IHBB", 6 << 28, len(payload), protocol, 64)
        + bytes(range(32))
        + payload
    )


def tcp(
    data: bytes = b"",
    dst_port: int = 443,
    flags: int = 0x18,
    sequence: int = 1,
    options: bytes = b"",
    src_port: int = 40000,
) -> bytes:
    data_offset = 5 + len(options) // 4
    return (
        struct.pack(
            ">HHI4xH6x", src_port, dst_port, sequence % 2**32, data_offset << 12 | flags
        )
        + options
        + data
    )


def udp(data: bytes = b"", dst_port: int = 53) -> bytes:
    return struct.pack(">HHHxx", 40000, dst_port, 8 + len(data)) + data


def dns(*labels: bytes, response: bool = False, questions: int = 1) -> bytes:
    name = b"".join(bytes([len(label)]) + label for label in labels) + b"\0"
    return (
        struct.pack(">HHH6x", 1, 0x8180 if response else 0x0100, questions)
        + name
        + b"\0\1\0\1"
    )


def length_prefixed(data: bytes, width: int = 2) -> bytes:
    return len(data).to_bytes(width) + data


def client_hello(
    server_name: bytes | None, extensions_before: int = 0, other_names: int = 0
) -> bytes:
    extensions = (b"\x0a\x0a" + length_prefixed(b"\0\0\0")) * extensions_before
    if server_name is not None:
        server_name_list = (
            (b"\x01" + length_prefixed(b"other")) * other_names
            + b"\0"
            + length_prefixed(server_name)
        )
        extensions += b"\0\0" + length_prefixed(length_prefixed(server_name_list))
    extensions += b"\x00\x17" + length_prefixed(b"")
    hello = (
        b"\3\3"
        + bytes(32)
        + length_prefixed(b"session", 1)
        + length_prefixed(b"\x13\x01")
        + length_prefixed(b"\0", 1)
        + length_prefixed(extensions)
    )
    return b"\x16\3\1" + length_prefixed(b"\x01" + length_prefixed(hello, 3))


def pcap(
    frames: list[tuple[int, bytes]],
    order: str = "<",
    nanos: bool = False,
    link_type: int = 1,
) -> bytes:
    """Build a pcap file from (timestamp in ns, bytes) frames, each 10 bytes longer on the wire than captured."""
    header = struct.pack(
        order + "IHH8xII", 0xA1B23C4D if nanos else 0xA1B2C3D4, 2, 4, 65535, link_type
    )
    return header + b"".join(
        struct.pack(
            order + "IIII",
            time_ns // 10**9,
            time_ns % 10**9 // (1 if nanos else 1000),
            len(data),
            len(data) + 10,
        )
        + data
        for time_ns, data in frames
    )


def block(block_type: int, body: bytes, order: str = "<") -> bytes:
    padded_body = body + bytes(-len(body) % 4)
    total_length = struct.pack(order + "I", len(padded_body) + 12)
    return (
        struct.pack(order + "I", block_type) + total_length + padded_body + total_length
    )


def section_header_block(order: str = "<") -> bytes:
    return block(0x0A0D0D0A, struct.pack(order + "IHHq", 0x1A2B3C4D, 1, 0, -1), order)


def interface_block(
    link_type: int = 1, resolution: int | None = None, order: str = "<"
) -> bytes:
    options = struct.pack(order + "HH", 2, 5) + b"tap-1\0\0\0"
    if resolution is not None:
        options += struct.pack(order + "HHB3x", 9, 1, resolution)
    return block(
        1, struct.pack(order + "HxxI", link_type, 0) + options + bytes(4), order
    )


def packet_block(
    ticks: int, data: bytes, interface_id: int = 0, order: str = "<"
) -> bytes:
    header = struct.pack(
        order + "IIIII",
        interface_id,
        ticks >> 32,
        ticks % 2**32,
        len(data),
        len(data) + 10,
    )
    return block(6, header + data, order)


HTTP_REQUEST = b"GET /a HTTP/1.1\r\nAccept: */*\r\nhOsT: \t Www.Example.com:8080 \r\nHost: second\r\n\r\n"


def dns_response(*records: tuple[bytes, int, bytes]) -> bytes:
    """Build a DNS response for Www.test with the given (owner name, type, data) answer records."""
    question = dns(b"Www", b"test", response=True)
    answers = b"".join(
        owner + struct.pack(">HHI", record_type, 1, 300) + length_prefixed(data)
        for owner, record_type, data in records
    )
    return question[:6] + len(records).to_bytes(2) + question[8:] + answers


CNAME_RESPONSE = dns_response(
    (b"\xc0\x0c", 5, b"\x01a\xc0\x10"),
    (b"\x01a\xc0\x10", 1, bytes([198, 51, 100, 7])),
    (b"\x01a\x04test\0", 28, bytes(16)),
    (b"\x01a\x04test\0", 1, bytes([255, 0, 0, 1])),
    (b"\xc0\x0c", 1, bytes([198, 51, 100, 7])),
)

PAYLOADS = [
    (80, HTTP_REQUEST),
    (8080, b"M-SEARCH * HTTP/1.0\r\nX-Host: no\r\n\r\nHost: in-the-body\r\n"),
    (80, b"POST / HTTP/1.1\r\nHost:\r\n\r\n"),
    (80, b"get / HTTP/1.1\r\nHost: lower\r\n\r\n"),
    (80, b"HTTP/1.1 200 OK\r\nHost: response\r\n\r\n"),
    (443, client_hello(b"www.example.com")),
    (8443, client_hello(b"caf\xe9.example.com", extensions_before=3, other_names=2)),
    (443, client_hello(None) + b"example.com"),
    (53, length_prefixed(dns(b"over", b"tcp"))),
    (53, length_prefixed(CNAME_RESPONSE)),
    (
        1883,
        b"\x31\x85\x01"
        + length_prefixed("zon\N{LATIN SMALL LETTER E WITH ACUTE}/1".encode())
        + b"on",
    ),
    (1883, b"\x30\x80\x80\x80\x80\x01" + length_prefixed(b"length-too-long")),
    (1883, b"\x10\x06" + length_prefixed(b"MQTT")),
    (5672, b"AMQP\0\0\x09\x01"),
]

SAMPLE_FRAMES = [
    *((1, ethernet(ipv4(tcp(data, port)))) for port, data in PAYLOADS),
    (
        1,
        ethernet(
            ipv4(
                tcp(HTTP_REQUEST, 80, flags=0x1C2, options=bytes(12)), options=bytes(8)
            ),
            tags=(0x8100,),
        ),
    ),
    (
        1,
        ethernet(
            ipv4(udp(dns(b"Mixed", b"a.b\0\n\xff", b"x" * 63)), 17),
            tags=(0x88A8, 0x8100, 0x8100),
        ),
    ),
    (113, ethernet(ipv6(udp(dns(response=True)), 17), 0x86DD, cooked=True)),
    (113, ethernet(ipv6(tcp(HTTP_REQUEST, 80)), 0x86DD, tags=(0x8100,), cooked=True)),
    (1, ethernet(ipv4(udp(dns(b"none", questions=0)), 17))),
    (1, ethernet(ipv4(udp(dns(b"a")[:14] + b"\xc0\x0c" + bytes(200)), 17))),
    (1, ethernet(ipv4(tcp(), fragment=0x2000))),
    (1, ethernet(ipv4(tcp(), fragment=0x00B9))),
    (1, ethernet(ipv4(b"\x08\0\0\0", 1))),
    (1, ethernet(ipv6(bytes(8) + tcp(), 0), 0x86DD)),
    (1, ethernet(b"\x65" + ipv4(tcp())[1:])),
    (1, ethernet(b"\x44" + ipv4(tcp())[1:])),
    (1, ethernet(bytes(28), 0x0806)),
    (147, ethernet(ipv4(tcp()))),
]
