"""Threat hunting queries: geolocation, threat feed matching, suspicious traffic detection and host graph analysis."""

from pyspark.sql import DataFrame, SparkSession

from wirefold.operators import detection, geolocation, graphs, similarity, threats
from wirefold.plans import sql
from wirefold.sources.datasets import read_table


def _places(addresses_sql: str) -> str:
    return f"""(
        SELECT DISTINCT ON (ip) ip, range_id, country, city
        FROM (SELECT DISTINCT ip, {sql.address_number("ip")} AS n FROM ({addresses_sql}) a(ip))
        JOIN (SELECT *, {sql.address_number("first_ip")} AS low, {sql.address_number("last_ip")} AS high
              FROM geo_ranges) ON n BETWEEN low AND high
        ORDER BY ip, high - low, range_id)"""


def enrich_geolocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each packet with the country and city of its source and destination.

    If ranges overlap, the narrowest is used. Malformed and unmatched addresses get a null location.
    """
    packets = read_table(spark, data_dir, "packets").select(
        "packet_timestamp", "src_ip", "dst_ip", "length"
    )
    return geolocation.geolocate_packets(
        packets, read_table(spark, data_dir, "geo_ranges")
    )


ENRICH_GEOLOCATION_SQL = f"""
    WITH places AS {_places("SELECT unnest([src_ip, dst_ip]) FROM packets")}
    SELECT packet_timestamp, src_ip, dst_ip, length,
        s.range_id AS src_range_id, s.country AS src_country, s.city AS src_city,
        d.range_id AS dst_range_id, d.country AS dst_country, d.city AS dst_city
    FROM packets LEFT JOIN places s ON s.ip = src_ip LEFT JOIN places d ON d.ip = dst_ip"""


def traffic_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily outbound traffic by destination country, with each country's share of the day's bytes.

    Destinations without a known country, including internal addresses, are grouped under a null country.
    """
    flow_minutes = read_table(spark, data_dir, "flow_minutes")
    return geolocation.traffic_by_country(
        flow_minutes, read_table(spark, data_dir, "geo_ranges")
    )


TRAFFIC_BY_COUNTRY_SQL = f"""
    WITH totals AS (
        SELECT window_start::DATE AS event_date, country, count(DISTINCT src_ip) AS source_count,
            sum(packet_count)::BIGINT AS total_packets, coalesce(sum(total_bytes), 0)::BIGINT AS total_bytes
        FROM flow_minutes LEFT JOIN {_places("SELECT dst_ip FROM flow_minutes")} ON ip = dst_ip
        WHERE src_ip LIKE '10.%' OR src_ip LIKE '192.168.%' GROUP BY ALL)
    SELECT *, total_bytes / nullif(sum(total_bytes) OVER (PARTITION BY event_date), 0) AS byte_share FROM totals"""


def flag_threat_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all packets, flagging those whose source or destination was on a threat feed at event time.

    Feeds list IP addresses and CIDR blocks. Each endpoint is tagged with its highest-confidence matching indicator.
    """
    packets = read_table(spark, data_dir, "packets").select(
        "packet_timestamp", "kafka_timestamp", "src_ip", "dst_ip"
    )
    return threats.flag_addresses(
        packets, read_table(spark, data_dir, "threat_indicators")
    ).drop("kafka_timestamp")


FLAG_THREAT_ADDRESSES_SQL = f"""
    WITH blocks AS (
        SELECT *, trim(indicator_text, ' ') || CASE WHEN kind = 'ip' THEN '/32' ELSE '' END AS block,
            1::BIGINT << (32 - TRY_CAST(regexp_extract(block, '^[0-9.]+/([12]?[0-9]|3[0-2])$', 1) AS INTEGER)) AS size,
            {sql.address_number("split_part(block, '/', 1)")} // size * size AS low
        FROM threat_indicators WHERE kind IN ('ip', 'cidr')),
    timed AS (SELECT *, coalesce(packet_timestamp, kafka_timestamp) AS t FROM packets),
    hits AS (
        SELECT DISTINCT ON (ip, t) ip, t, indicator_id
        FROM (SELECT *, {sql.address_number("ip")} AS n FROM (SELECT unnest([src_ip, dst_ip]) AS ip, t FROM timed))
        JOIN blocks ON n >= low AND n < low + size
        WHERE coalesce(t >= valid_from, true) AND coalesce(t < valid_until, true)
        ORDER BY ip, t, confidence DESC NULLS LAST, indicator_id)
    SELECT packet_timestamp, src_ip, dst_ip, s.indicator_id AS src_indicator_id, d.indicator_id AS dst_indicator_id,
        coalesce(s.indicator_id, d.indicator_id) IS NOT NULL AS is_threat
    FROM timed p LEFT JOIN hits s ON s.ip = src_ip AND s.t = p.t LEFT JOIN hits d ON d.ip = dst_ip AND d.t = p.t"""


def flag_threat_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hosts that sent a DNS or HTTP request for a threat feed domain or any of its subdomains.

    Returns one row per host and indicator. Expired indicators are included because threat hunting is retrospective.
    """
    packets = read_table(spark, data_dir, "packets")
    return threats.find_domain_hits(
        packets, read_table(spark, data_dir, "threat_indicators")
    )


FLAG_THREAT_DOMAINS_SQL = f"""
    WITH requests AS (
        SELECT *, {sql.host_name("CASE WHEN dst_port = 53 THEN dns_query ELSE http_host END")} AS name FROM packets),
    matches AS (
        FROM (SELECT DISTINCT name FROM requests)
        JOIN (SELECT indicator_id, {sql.host_name("indicator_text")} AS listed_domain
              FROM threat_indicators WHERE kind = 'domain' AND listed_domain <> '')
        ON ends_with('.' || name, '.' || listed_domain))
    SELECT src_ip, indicator_id, listed_domain, count(*) AS packet_count, count(DISTINCT name) AS distinct_names,
        min(packet_timestamp) AS first_seen, max(packet_timestamp) AS last_seen
    FROM requests JOIN matches USING (name) GROUP BY ALL"""

_OPENINGS = f"""(
    SELECT packet_timestamp AS t, src_ip, dst_ip, dst_port FROM packets
    WHERE transport = 'TCP' AND {sql.FLAG_BITS} & 18 = 2
        AND t IS NOT NULL AND src_ip IS NOT NULL AND dst_ip IS NOT NULL AND dst_port IS NOT NULL)"""


def detect_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sources that probed at least 20 ports on one host, or one port on at least 20 hosts, in a clock hour.

    A probe is a TCP SYN. ``target`` is the host when ``scan_kind`` is 'ports', and the port when it is 'hosts'.
    """
    return detection.scans(read_table(spark, data_dir, "packets"))


def _scans_sql(kind: str, target: str, distinct_col: str) -> str:
    return f"""
        SELECT date_trunc('hour', t) AS hour_start, src_ip, '{kind}' AS scan_kind, {target}::VARCHAR AS target,
            count(DISTINCT {distinct_col}) AS distinct_targets, count(*) AS probe_count,
            min(t) AS first_seen, max(t) AS last_seen
        FROM {_OPENINGS} GROUP BY ALL HAVING distinct_targets >= 20"""


DETECT_SCANS_SQL = f"{_scans_sql('ports', 'dst_ip', 'dst_port')} UNION ALL {_scans_sql('hosts', 'dst_port', 'dst_ip')}"


def detect_beacons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hosts that connect to one destination at regular intervals, typical of command-and-control beaconing.

    Requires at least ten connection attempts, with at least 80% of inter-arrival times within 10% of the median.
    """
    return detection.find_beacons(read_table(spark, data_dir, "packets"))


DETECT_BEACONS_SQL = f"""
    WITH gaps AS (
        SELECT *, epoch_us(t) - epoch_us(lag(t) OVER (PARTITION BY src_ip, dst_ip, dst_port ORDER BY t)) AS gap
        FROM (SELECT DISTINCT * FROM {_OPENINGS})),
    periods AS (
        SELECT src_ip, dst_ip, dst_port, list(gap ORDER BY gap NULLS LAST)[(count(gap) + 1) // 2] AS period_us
        FROM gaps GROUP BY ALL)
    SELECT src_ip, dst_ip, dst_port, count(*) AS opening_count, period_us,
        count(*) FILTER (10 * abs(gap - period_us) <= period_us) AS regular_gaps,
        min(t) AS first_seen, max(t) AS last_seen
    FROM gaps JOIN periods USING (src_ip, dst_ip, dst_port)
    GROUP BY ALL HAVING opening_count >= 10 AND 5 * regular_gaps >= 4 * count(gap)"""


def detect_dns_tunnels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hosts that query many long names under one base domain, which suggests DNS tunneling.

    Requires at least 20 distinct names averaging 40 or more characters. The base domain is the last two labels.
    """
    return detection.dns_tunnels(read_table(spark, data_dir, "packets"))


DETECT_DNS_TUNNELS_SQL = f"""
    WITH names AS (
        SELECT src_ip, {sql.dns_name("dns_query")} AS name, count(*) AS n
        FROM packets WHERE dst_port = 53 AND src_ip IS NOT NULL GROUP BY ALL)
    SELECT src_ip, regexp_extract(name, '[^.]*[.][^.]*$') AS base_domain, sum(n)::BIGINT AS query_count,
        count(*) AS distinct_names, avg(length(name)) AS mean_name_length
    FROM names WHERE contains(name, '.') GROUP BY ALL HAVING distinct_names >= 20 AND mean_name_length >= 40"""


def detect_bulk_uploads(
    spark: SparkSession, data_dir: str, min_bytes: int = 100_000
) -> DataFrame:
    """Detect hourly internal-to-external uploads of at least ``min_bytes`` and ten times the bytes received.

    Clients mostly download, so a high upload-to-download ratio suggests data exfiltration.
    """
    return detection.find_bulk_uploads(
        read_table(spark, data_dir, "packets"), min_bytes
    )


def _is_private_sql(address: str) -> str:
    pattern = "^(10|192[.]168|172[.](1[6-9]|2[0-9]|3[01]))[.]"
    return f"CASE WHEN {sql.address_number(address)} IS NOT NULL THEN regexp_matches({address}, '{pattern}') END"


DETECT_BULK_UPLOADS_SQL = f"""
    WITH hours AS (
        SELECT date_trunc('hour', packet_timestamp) AS hour_start, src_ip, dst_ip, count(*) AS n,
            coalesce(sum(length), 0)::BIGINT AS bytes
        FROM packets WHERE packet_timestamp IS NOT NULL GROUP BY ALL)
    SELECT up.hour_start, up.src_ip AS inside_ip, up.dst_ip AS outside_ip, up.n AS packets_sent,
        up.bytes AS bytes_sent, coalesce(down.bytes, 0) AS bytes_received
    FROM hours up LEFT JOIN hours down
        ON down.hour_start = up.hour_start AND down.src_ip = up.dst_ip AND down.dst_ip = up.src_ip
    WHERE {_is_private_sql("up.src_ip")} AND NOT {_is_private_sql("up.dst_ip")}
        AND bytes_sent >= 100000 AND bytes_sent >= 10 * bytes_received"""


def host_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find effective network segments as connected components of hosts linked by SSH or database traffic.

    An attacker with credentials can move laterally within a component. Each is identified by its minimum address.
    """
    return graphs.find_host_groups(read_table(spark, data_dir, "flow_minutes"))


HOST_GROUPS_SQL = """
    WITH RECURSIVE links AS (
        SELECT DISTINCT unnest([src_ip, dst_ip]) AS ip, unnest([dst_ip, src_ip]) AS peer
        FROM flow_minutes WHERE src_ip <> dst_ip AND service IN ('SSH', 'MySQL', 'PostgreSQL')),
    reach(ip, origin) AS (
        SELECT ip, ip FROM links UNION SELECT peer, origin FROM reach JOIN links USING (ip) WHERE origin < peer)
    SELECT ip, group_ip, count(*) OVER (PARTITION BY group_ip) AS group_size, peer_count
    FROM (SELECT ip, min(origin) AS group_ip FROM reach GROUP BY ip)
    JOIN (SELECT ip, count(*) AS peer_count FROM links GROUP BY ip) USING (ip)"""


def host_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each host's centrality in the traffic graph, to identify the hosts that most others depend on.

    Runs 20 PageRank iterations over unweighted source-to-destination edges. Scores sum to 1.
    """
    return graphs.compute_pagerank(read_table(spark, data_dir, "flow_minutes"))


def threat_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace possible lateral movement over SSH from hosts that contacted a threat feed address.

    Logins along a path must be in strictly increasing time order. ``exposed_at`` is a host's earliest exposure
    time, and so the starting point for reviewing its logs.
    """
    flow_minutes = read_table(spark, data_dir, "flow_minutes")
    return graphs.trace_threat_spread(
        flow_minutes, read_table(spark, data_dir, "threat_indicators")
    )


THREAT_SPREAD_SQL = """
    WITH RECURSIVE contacts AS (
        SELECT src_ip AS ip, min(window_start) AS first_contact FROM flow_minutes
        WHERE src_ip IS NOT NULL AND dst_ip <> ''
            AND dst_ip IN (SELECT trim(indicator_text, ' ') FROM threat_indicators WHERE kind = 'ip')
        GROUP BY ip),
    exposures(ip, t) AS (
        FROM contacts
        UNION SELECT dst_ip, window_start FROM exposures JOIN flow_minutes ON src_ip = ip AND window_start > t
        WHERE service = 'SSH' AND dst_ip IS NOT NULL)
    SELECT ip, min(t) AS exposed_at, first_contact FROM exposures LEFT JOIN contacts USING (ip) GROUP BY ALL"""


def similar_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find host pairs with similar destination sets, which suggests a shared role or a common infection.

    Both hosts need at least eight destinations and a Jaccard similarity of at least 0.6. The search is exact.
    """
    return similarity.find_similar_hosts(read_table(spark, data_dir, "flow_minutes"))


SIMILAR_HOSTS_SQL = """
    WITH edges AS (
        SELECT *, count(*) OVER (PARTITION BY src_ip) AS size
        FROM (SELECT DISTINCT src_ip, dst_ip FROM flow_minutes WHERE src_ip IS NOT NULL AND dst_ip IS NOT NULL)
        QUALIFY size >= 8)
    SELECT a.src_ip AS ip_a, b.src_ip AS ip_b, count(*) AS shared_destinations,
        count(*) / (a.size + b.size - count(*)) AS similarity
    FROM edges a JOIN edges b ON a.dst_ip = b.dst_ip AND a.src_ip < b.src_ip
    GROUP BY a.src_ip, b.src_ip, a.size, b.size HAVING 8 * count(*) >= 3 * (a.size + b.size)"""
