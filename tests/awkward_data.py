"""A small data folder in which odd values are the rule. Everything here is made up for the tests.

Few keys and coarse times make ties, repeats and exact boundaries common.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.rows import utc_time, make_flow_minute, packet, write_table
from tests.wire_bytes import SAMPLE_FRAMES, pcap
from wirefold.functions.labels import SERVICES
from wirefold.functions.times import DAY, HOUR, MINUTE, SECOND, WEEK
from wirefold.plans import SNAPSHOT_TIME as NOW
from wirefold.schemas import PACKET_FIELDS
from wirefold.sources.datasets import TABLES

MICROSECOND = timedelta(microseconds=1)
HOSTS = ["10.0.0.1", "10.0.0.2", "192.168.1.7", "198.18.0.1"]
EDGE_CASE_HOSTS = [
    "0.0.0.0",
    "255.255.255.255",
    "192.168.10.5",
    "192.168.1.255",
    "172.217.0.1",
    "198.18.4.0",
]
LONG_TEXTS = ["\N{SNAKE}" * 45, "x" * 46]
INVALID_ADDRESSES = [
    None,
    "",
    " 10.0.0.1",
    "10.0.0.1\n",
    "192.168.1.256",
    "192.168.1.07",
    "::1",
    *LONG_TEXTS,
]
DOMAIN_NAMES = [
    None,
    "",
    ".",
    "bad.test",
    "A.Bad.Test.",
    " a.bad.test:80 ",
    "notbad.test",
    "\xc9.test",
    "test",
    "n" * 501,
]
TCP_FLAGS = [
    None,
    "0x0002",
    "0x0002",
    "0x0012",
    "0x0014",
    "0x0016",
    "0x0010",
    "0xC2",
    "0X02",
    "0x000000002",
    "SYN",
]
PORTS = [None, 22, 53, 53, 80, 443, 40000, 40000]


def _random_address(rng: random.Random) -> str | None:
    return rng.choice(
        rng.choices([HOSTS, EDGE_CASE_HOSTS, INVALID_ADDRESSES], [8, 1, 1])[0]
    )


def _random_timestamp(rng: random.Random) -> datetime:
    anchors = [
        NOW,
        NOW - HOUR,
        utc_time("11:00:30"),
        utc_time("00:00"),
        NOW - DAY,
        NOW - WEEK,
        utc_time("00:00", "1970-01-01"),
    ]
    step = rng.choice([SECOND, 30 * SECOND, MINUTE])
    return (
        rng.choice(anchors)
        + rng.randint(-7, 7) * step
        + rng.choice([0, 0, 0, 1, -1]) * MICROSECOND
    )


def _generate_packets(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(1200):
        event_time = _random_timestamp(rng)
        row = packet(
            rng.choices([event_time, None], [30, 1])[0],
            kafka_timestamp=max(event_time, NOW - 9 * DAY)
            + rng.choice([0, 0, 1, 300, 301, 4000, -300, -301]) * SECOND,
            capture_timestamp=rng.choice([None, event_time, event_time + SECOND]),
            length=rng.choice([None, 0, 99, 100, 999, 1000, 2**31 - 1]),
            src_ip=_random_address(rng),
            dst_ip=_random_address(rng),
            src_port=rng.choice(PORTS),
            dst_port=rng.choice(PORTS),
            transport=rng.choice(["TCP", "TCP", "TCP", "UDP", "UDP", "tcp", None]),
            tcp_flags=rng.choice(TCP_FLAGS),
            dns_query=rng.choice(DOMAIN_NAMES),
            http_host=rng.choice(DOMAIN_NAMES),
        )
        swapped = {"src_ip": row["dst_ip"], "src_port": row["dst_port"]}
        swapped |= {"dst_ip": row["src_ip"], "dst_port": row["src_port"]}
        rows.append(row)
        for _ in range(rng.randint(0, 2)):
            next_time = (
                event_time
                + rng.choice([0, 0, 3, 5, 60]) * SECOND
                + rng.choice([0, 0, 1, -1]) * MICROSECOND
            )
            rows.append(
                row
                | rng.choice([swapped, {}])
                | {"packet_timestamp": next_time, "tcp_flags": rng.choice(TCP_FLAGS)}
            )
    rows += [
        row | {"capture_timestamp": rng.choice([None, NOW])}
        for row in rng.choices(rows, k=200)
    ]

    syn_flags = {"tcp_flags": "0x0002"}
    rows += [
        packet(NOW - 2 * HOUR + n * SECOND, dst_port=n, **syn_flags) for n in range(70)
    ]
    rows += [
        packet(NOW - 3 * HOUR, dst_ip=f"198.18.1.{n}", **syn_flags) for n in range(20)
    ]
    rows += [
        packet(
            NOW - DAY + (100 * n + n % 3 // 2 * 10) * SECOND, dst_port=8443, **syn_flags
        )
        for n in range(12)
    ]
    rows += [
        packet(NOW, dst_port=53, dns_query=f"{n:031d}.out.test") for n in range(20)
    ]
    rows += [packet(NOW, src_ip=f"100.{n % 2}.{n % 7}.{n}") for n in range(150)]
    rng.shuffle(rows)
    return [*rows, packet(NOW - 8 * DAY, kafka_timestamp=NOW + HOUR)]


def _generate_messages(rng: random.Random, packets: list[dict]) -> list[dict]:
    invalid_fields = [
        {"length": "7"},
        {"ttl": 1.5},
        {"dst_port": 2**31},
        {"protocol": 6},
        {"timestamp": "2024-02-30 00:00:00"},
    ]
    malformed = [
        None,
        b"",
        b"{}",
        b"[]",
        b"7",
        b'{"length": 1',
        b'{"length": 1} x',
        b'{"src_ip": "\xff"}',
    ]
    rows = []
    for offset, row in enumerate(
        sorted(packets, key=lambda row: row["kafka_timestamp"])
    ):
        timestamps = {
            "timestamp": row["packet_timestamp"],
            "capture_timestamp": row.get("capture_timestamp"),
        }
        record = {
            key: ts.isoformat().removesuffix("+00:00")
            for key, ts in timestamps.items()
            if ts
        }
        record |= {key: row[key] for key in PACKET_FIELDS if row.get(key) is not None}
        payloads = [
            json.dumps(record).encode(),
            json.dumps(record | rng.choice(invalid_fields)).encode(),
            rng.choice(malformed),
        ]
        position = {
            "kafka_offset": 65_000 + offset,
            "kafka_partition": rng.choice([0, 0, 1, 4]),
            "topic": "packets",
        }
        payload = rng.choices(payloads, [20, 1, 1])[0]
        rows.append(
            position
            | {"kafka_timestamp": row["kafka_timestamp"], "message_value": payload}
        )
    return rows


def _generate_flow_minutes(rng: random.Random) -> list[dict]:
    def random_minute() -> datetime:
        return max(_random_timestamp(rng), NOW - 40 * DAY).replace(
            second=0, microsecond=0
        )

    rows = []
    for _ in range(1500):
        size = rng.choices(
            [None, 100, rng.randint(90, 110), 6 * 10**9], [3, 30, 30, 1]
        )[0]
        flow_key = {
            "src_ip": _random_address(rng),
            "dst_ip": _random_address(rng),
            "service": rng.choice(SERVICES),
        }
        size_stats = {
            "avg_packet_size": size and size / 3,
            "max_packet_size": size and size % 1500,
        }
        rows.append(
            make_flow_minute(
                random_minute(),
                size,
                packet_count=rng.randint(0, 3),
                **flow_key,
                **size_stats,
            )
        )
    rows += rng.choices(rows, k=100)
    for _ in range(110):
        src_ip, dst_ip = (f"10.9.0.{rng.randrange(70)}" for _ in range(2))
        rows.append(
            make_flow_minute(
                random_minute(), src_ip=src_ip, dst_ip=dst_ip, service="SSH"
            )
        )
    rows += [
        make_flow_minute(NOW - WEEK, src_ip=f"10.9.0.{n}", dst_ip="198.18.0.1")
        for n in range(6)
    ]
    for host in range(40):
        servers = rng.sample(range(14), rng.randint(7, 13)) if host > 3 else range(9)
        rows += [
            make_flow_minute(
                NOW - HOUR, None, src_ip=f"10.8.0.{host}", dst_ip=f"198.18.3.{n}"
            )
            for n in servers
        ]
    return rows


def _generate_frames() -> list[dict]:
    truncated_frames = [
        (link_type, data[:size])
        for link_type, data in SAMPLE_FRAMES
        for size in range(len(data) + 1)
    ]
    time_offsets = [
        timedelta(0),
        timedelta(0),
        timedelta(0),
        349 * SECOND,
        698 * SECOND + MICROSECOND,
        HOUR,
        DAY,
    ]
    return [
        {
            "frame_id": i,
            "sensor": f"tap-{i % 3}",
            "frame_time": NOW - i % 50 * SECOND - time_offsets[i % 7],
            "wire_length": len(data) + 4,
            "link_type": link_type,
            "frame_bytes": data,
        }
        for i, (link_type, data) in enumerate(truncated_frames)
    ]


def _generate_geo_ranges(rng: random.Random) -> list[dict]:
    boundary_ips = [
        *HOSTS,
        *EDGE_CASE_HOSTS[2:],
        "10.0.0.0",
        "198.18.3.255",
        "198.18.3.4",
        None,
        "::1",
        "10.0.0.01",
    ]
    bounds = [(rng.choice(boundary_ips), rng.choice(boundary_ips)) for _ in range(300)]
    ip_ranges = [
        (first, last)
        for first, last in bounds
        if not first or not last or first[:3] == last[:3]
    ]
    ip_ranges += [("0.0.0.0", "11.0.0.0"), ("255.254.0.1", "255.255.255.255")]
    return [
        {
            "range_id": -i,
            "first_ip": first,
            "last_ip": last,
            "country": rng.choice([None, "AA", "BB"]),
        }
        for i, (first, last) in enumerate(ip_ranges)
    ]


def _generate_indicators(rng: random.Random) -> list[dict]:
    cidr_blocks = [
        "0.0.0.0/0",
        "10.0.0.3/31",
        "10.0.0.2/32",
        " 192.168.9.9/20 ",
        "198.0.0.0/7",
        "10.0.0.0/33",
        "10.0.0.1",
    ]
    indicators = [
        *(
            ("ip", text)
            for text in ["198.18.0.1", " 10.0.0.2 ", "", "::1", "10.0.0.0/8"]
        ),
        *(("cidr", text) for text in cidr_blocks),
        *(
            ("domain", text)
            for text in ["bad.test", "BAD.test.", "a.bad.test:1", "", ".", "\xe9.test"]
        ),
        ("url", "10.0.0.1"),
    ]
    return [
        {
            "indicator_id": i,
            "feed": "made-up",
            "kind": kind,
            "indicator_text": text,
            "confidence": rng.choice([None, 0, 50, 100]),
            "valid_from": rng.choice(
                [None, _random_timestamp(rng), _random_timestamp(rng)]
            ),
            "valid_until": (
                rng.choice([None, _random_timestamp(rng), _random_timestamp(rng)])
                if "/0" not in text
                else NOW - DAY
            ),
        }
        for i, (kind, text) in enumerate(indicators * 3)
    ]


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> None:
    """Generate all edge-case tables and write them to ``data_dir`` as Parquet."""
    rng = random.Random(seed)
    packets = _generate_packets(rng)
    capture = pcap(
        [
            (int(NOW.timestamp()) * 10**9, data)
            for link_type, data in SAMPLE_FRAMES
            if link_type == 1
        ]
    )
    tables = {
        "packets": packets,
        "packet_messages": _generate_messages(rng, packets),
        "flow_minutes": _generate_flow_minutes(rng),
        "frames": _generate_frames(),
        "payload_frames": _generate_frames(),
        "geo_ranges": _generate_geo_ranges(rng),
        "threat_indicators": _generate_indicators(rng),
        "capture_files": [
            {
                "file_id": i - 1,
                "file_path": "../same name",
                "modified_at": NOW,
                "content": content,
            }
            for i, content in enumerate(
                [capture, capture, capture[:-5], b"", b"plain text"]
            )
        ],
        "reviewed_packets": [
            row | {"review_id": i, "is_malicious": rng.choice([None, True, False])}
            for i, row in enumerate(packets[:600])
        ],
        "consumer_commits": [
            {
                "consumer_group": rng.choice(["a", "A", "", "b"]),
                "kafka_partition": rng.choice([0, 0, 1, 9]),
                "committed_offset": rng.choice([0, 65_535, 65_536, 66_000, 200_000]),
                "committed_at": NOW - rng.randint(0, 3) * SECOND,
            }
            for _ in range(30)
        ],
    }
    for name, rows in tables.items():
        write_table(data_dir / f"{name}.parquet", TABLES[name], rows)
