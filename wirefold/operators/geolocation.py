"""Geolocate IP addresses using a table of address ranges that may be nested or overlapping."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wirefold.functions.addresses import cidr_join_key, ipv4_to_long
from wirefold.functions.labels import is_outbound
from wirefold.functions.times import utc_date
from wirefold.operators.columns import (
    evaluate_once,
    alias_columns,
    named_struct,
    sum_or_zero,
)
from wirefold.operators.intervals import flatten_intervals, split_into_blocks
from wirefold.operators.joins import prepare_lookup_table

# Overlaps are resolved separately in each /12.
_REGION_BITS = 20
# Ranges at least as wide as a /16 are indexed by the /16 blocks they overlap, and narrower ones by /22 blocks, so
# the index size scales with the number of ranges rather than their width.
_COARSE_BITS, _FINE_BITS = 16, 10


def build_geo_index(ranges: DataFrame) -> DataFrame:
    """Build the lookup index for :func:`with_geolocation` from ``geo_ranges`` rows.

    Each address maps to the narrowest range that contains it, with ties broken by lowest ``range_id``. Ranges
    with invalid or reversed bounds are dropped.
    """
    start, end = F.col("start"), F.col("end")
    bounds = {
        "start": ipv4_to_long(F.col("first_ip")),
        "end": ipv4_to_long(F.col("last_ip")) + 1,
    }
    candidate = named_struct(
        size=end - start, range_id="range_id", country="country", city="city"
    )
    # Repartition first for parallelism: the range table has few files but explodes into many rows.
    repartitioned = ranges.repartition(
        ranges.sparkSession.sparkContext.defaultParallelism, "range_id"
    )
    valid_ranges = (
        evaluate_once(repartitioned.withColumns(bounds), *bounds)
        .filter(start < end)
        .withColumn("choice", candidate)
    )
    disjoint_ranges = flatten_intervals(
        split_into_blocks(valid_ranges, _REGION_BITS, "region"), ["region"]
    )
    host_bits = F.when(end - start >= 1 << _COARSE_BITS, _COARSE_BITS).otherwise(
        _FINE_BITS
    )
    geo_index = split_into_blocks(
        disjoint_ranges.withColumn("bits", host_bits), F.col("bits"), "block"
    )
    bucket = cidr_join_key(F.col("block"), F.col("bits")).alias("bucket")
    return prepare_lookup_table(
        geo_index.select(
            bucket, "start", "end", "choice.range_id", "choice.country", "choice.city"
        )
    )


def with_geolocation(
    df: DataFrame, geo_index: DataFrame, ip_col: str, prefix: str = ""
) -> DataFrame:
    """Add ``range_id``, ``country`` and ``city`` for the address in ``ip_col``, preserving the row count."""
    ip_long = F.col("_address")
    geo_cols = dict.fromkeys(("range_id", "country", "city"), F.lit(None))
    df = df.withColumn("_address", ipv4_to_long(F.col(ip_col)))
    for host_bits in (_FINE_BITS, _COARSE_BITS):
        join_condition = (
            (
                cidr_join_key(F.shiftright(ip_long, host_bits), host_bits)
                == F.col("place.bucket")
            )
            & (ip_long >= F.col("place.start"))
            & (ip_long < F.col("place.end"))
        )
        location = F.struct(*(f"place.{name}" for name in geo_cols)).alias(
            f"_place_{host_bits}"
        )
        df = (
            df.alias("row")
            .join(geo_index.alias("place"), join_condition, "left")
            .select("row.*", location)
        )
        geo_cols = {
            name: F.coalesce(value, f"_place_{host_bits}.{name}")
            for name, value in geo_cols.items()
        }
    enriched = df.withColumns(
        {prefix + name: value for name, value in geo_cols.items()}
    )
    return enriched.drop("_address", f"_place_{_FINE_BITS}", f"_place_{_COARSE_BITS}")


def geolocate_packets(packets: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add geolocation columns for both addresses, prefixed ``src_`` and ``dst_``. ``packets`` may be a stream."""
    geo_index = build_geo_index(ranges)
    return with_geolocation(
        with_geolocation(packets, geo_index, "src_ip", "src_"),
        geo_index,
        "dst_ip",
        "dst_",
    )


def traffic_by_country(stats: DataFrame, ranges: DataFrame) -> DataFrame:
    """Aggregate outbound traffic by UTC day and destination country, with each country's share of the day's bytes."""
    outbound = with_geolocation(
        stats.filter(is_outbound(F.col("src_ip"))), build_geo_index(ranges), "dst_ip"
    )
    agg_exprs = alias_columns(
        source_count=F.count_distinct("src_ip"),
        total_packets=F.sum("packet_count"),
        total_bytes=sum_or_zero("total_bytes"),
    )
    daily_bytes = F.sum("total_bytes").over(Window.partitionBy("event_date"))
    return (
        outbound.groupBy(utc_date("window_start").alias("event_date"), "country")
        .agg(*agg_exprs)
        .withColumn("byte_share", F.try_divide(F.col("total_bytes"), daily_bytes))
    )
