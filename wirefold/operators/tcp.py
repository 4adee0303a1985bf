"""TCP sequence analysis: segment ordering and detection of retransmissions, reordering and loss.

Input rows come from :func:`wirefold.operators.frames.extract_headers`. A *stream* is one direction of a connection
as seen by one sensor, and a *run* is its segments up to an idle timeout, after which the endpoints may be reused.
Streams are sorted only within small time slots or sequence number ranges, so no stream has to fit in one task.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wirefold.functions.addresses import long_to_ipv4
from wirefold.functions.binary import bytes_at, uint_at
from wirefold.functions.times import MINUTE, SECOND, floor_div, to_micros
from wirefold.operators.columns import evaluate_once, alias_columns, sum_or_zero
from wirefold.operators.frames import IPV6_HEADER_BYTES, tcp_header_bytes
from wirefold.operators.intervals import flatten_intervals, split_into_blocks
from wirefold.operators.joins import join_summary
from wirefold.session import checkpoint, scoped_conf

RUN_IDLE_TIMEOUT = 5 * MINUTE
STREAM_KEYS = ("sensor", "stream")
RUN_KEYS = (*STREAM_KEYS, "run")
_SEQUENCE_SPACE = 1 << 32
# Overlaps are resolved independently in each 64 KiB region of a run.
_REGION_BITS = 16


def extract_tcp_segments(headers: DataFrame) -> DataFrame:
    """Filter to TCP frames and add ``stream``, ``sequence`` number, timestamp ``at`` and on-the-wire payload ``size``.

    ``size`` is null if the IP length is 0, which happens with TCP segmentation offload (TSO).
    """
    frame = F.col("frame_bytes")
    ip_offset = F.col("ip_at")
    transport_offset = F.col("transport_at")
    is_v4 = F.col("ip_version") == 4
    addresses = F.when(is_v4, bytes_at(frame, ip_offset + 12, 8)).otherwise(
        bytes_at(frame, ip_offset + 8, 32)
    )
    ip_length = F.nullif(
        uint_at(frame, ip_offset + F.when(is_v4, 2).otherwise(4), 2), F.lit(0)
    )
    ip_end = ip_offset + ip_length + F.when(is_v4, 0).otherwise(IPV6_HEADER_BYTES)
    fields = {
        "stream": F.concat(addresses, bytes_at(frame, transport_offset, 4)),
        "sequence": uint_at(frame, transport_offset + 4, 4),
        "at": F.unix_micros("frame_time"),
        "size": ip_end - transport_offset - tcp_header_bytes(),
    }
    return evaluate_once(
        headers.filter(F.col("transport") == "TCP").withColumns(fields), "size"
    )


def _sequence_delta(sequence: Column, previous_sequence: Column) -> Column:
    """Return the shortest signed distance between sequence numbers with wraparound, or 0 if there is no previous one."""
    half_space = _SEQUENCE_SPACE // 2
    return F.zeroifnull(
        F.pmod(sequence - previous_sequence + half_space, F.lit(_SEQUENCE_SPACE))
        - half_space
    )


def assign_runs(
    segments: DataFrame, idle_timeout: timedelta = RUN_IDLE_TIMEOUT
) -> DataFrame:
    """Sessionize segments, adding ``run`` (the run's start time) and ``start`` (the offset from its first segment).

    ``reached`` is the maximum end offset of the run's earlier segments, null for the first. Sequence numbers wrap
    around, so each is unwrapped to the offset closest to the previous segment's.
    """
    timestamp = F.col("at")
    sequence = F.col("sequence")
    start = F.col("start")
    end = start + F.col("size")
    cumulative_rows = (Window.unboundedPreceding, 0)
    preceding_rows = (Window.unboundedPreceding, -1)

    slot_window = Window.partitionBy(*STREAM_KEYS, "slot").orderBy(
        timestamp, "frame_id"
    )
    previous_sequence = F.lag(sequence).over(slot_window)
    # The last segment of a slot serves as its summary row, so only that row gets the slot's first timestamp.
    first_timestamp = F.when(
        F.lead(timestamp).over(slot_window).isNull(),
        F.min(timestamp).over(slot_window.rowsBetween(*cumulative_rows)),
    )
    slot_segments = checkpoint(
        segments.withColumn(
            "slot", floor_div(timestamp, to_micros(min(idle_timeout, 10 * SECOND)))
        )
        .withColumns(
            {
                "start": _sequence_delta(sequence, previous_sequence),
                "first_at": first_timestamp,
            }
        )
        .withColumn(
            "start", F.sum(start).over(slot_window.rowsBetween(*cumulative_rows))
        )
        .withColumn(
            "reached", F.max(end).over(slot_window.rowsBetween(*preceding_rows))
        )
    )

    stream_window, run_window = (
        Window.partitionBy(*keys).orderBy("slot") for keys in (STREAM_KEYS, RUN_KEYS)
    )
    summary_columns = alias_columns(
        last_at=timestamp,
        origin=F.pmod(sequence - start, F.lit(_SEQUENCE_SPACE)),
        last_start=start,
        greatest_end=F.greatest("reached", end),
    )
    continues_run = F.col("first_at") - F.lag("last_at").over(
        stream_window
    ) <= to_micros(idle_timeout)
    last_start = F.lag("last_start", 1, 0).over(run_window)
    offset_delta = last_start + _sequence_delta(
        F.col("origin"), F.lag("origin").over(run_window) + last_start
    )
    base_offset = F.col("base")
    slot_summaries = (
        slot_segments.filter("first_at IS NOT NULL")
        .select(*STREAM_KEYS, "slot", "first_at", *summary_columns)
        .withColumn("run", F.when(continues_run, None).otherwise(F.col("first_at")))
        .withColumn(
            "run", F.max("run").over(stream_window.rowsBetween(*cumulative_rows))
        )
        .withColumn("base", offset_delta)
        .withColumn(
            "base", F.sum(base_offset).over(run_window.rowsBetween(*cumulative_rows))
        )
        .select(
            *RUN_KEYS,
            "slot",
            base_offset,
            F.max(base_offset + F.col("greatest_end"))
            .over(run_window.rowsBetween(*preceding_rows))
            .alias("top")
        )
    )
    run_offsets = {
        "start": base_offset + start,
        "reached": F.greatest(base_offset + F.col("reached"), "top"),
    }
    return (
        slot_segments.join(slot_summaries, [*STREAM_KEYS, "slot"])
        .withColumns(run_offsets)
        .drop("slot", "first_at", "base", "top")
    )


def _count_unseen_bytes(segments: DataFrame) -> DataFrame:
    """For each ``frame_id`` flagged ``in_doubt``, count the bytes not covered by earlier segments of its run.

    Frames with no new bytes are omitted.
    """
    start, end = F.col("start"), F.col("end")
    region_keys = (*RUN_KEYS, "region")
    clipped = split_into_blocks(
        segments.withColumn("end", start + F.col("size")), _REGION_BITS, "region"
    )
    candidates = (
        clipped.filter("in_doubt")
        .groupBy(*region_keys, start, end)
        .agg(F.min(F.struct("at", "frame_id")).alias("choice"))
        .select(*region_keys, start, end, "choice.*")
    )
    # The remaining segments are disjoint and were the first to cover their bytes. Their null timestamp sorts first.
    known_new = clipped.filter("NOT in_doubt").select(*region_keys, start, end)

    region_window = Window.partitionBy(*region_keys).orderBy(start, end, "at")
    is_duplicate = start.eqNullSafe(F.lag(start).over(region_window)) & end.eqNullSafe(
        F.lag(end).over(region_window)
    )
    max_previous_end = F.max(end).over(
        region_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    overlaps = F.coalesce(
        (start < max_previous_end) | (end > F.lead(start).over(region_window)),
        F.lit(False),
    )
    intervals = checkpoint(
        candidates.unionByName(known_new, allowMissingColumns=True)
        .withColumn("is_repeat", is_duplicate)
        .filter("NOT is_repeat")
        .select(
            *region_keys,
            start,
            end,
            *alias_columns(choice=F.struct("at", "frame_id"), overlaps=overlaps)
        )
        .filter("overlaps OR choice.at IS NOT NULL")
    )
    # Exact retransmissions are already deduplicated, so only the few partially overlapping segments need splitting.
    disjoint = (
        intervals.filter("NOT overlaps")
        .drop("overlaps")
        .unionByName(flatten_intervals(intervals.filter("overlaps"), region_keys))
    )
    return (
        disjoint.filter("choice.at IS NOT NULL")
        .groupBy("choice.frame_id")
        .agg(F.sum(end - start).alias("new_bytes"))
    )


def _with_new_bytes(segments: DataFrame) -> DataFrame:
    """Add ``new_bytes``, the number of bytes not covered by earlier segments of the run, or null if there are none.

    A segment is entirely new unless it is flagged ``is_behind``, so only flagged segments are joined. Bytes are
    attributed by ``frame_id``, so all segments are joined if there are duplicate ids.
    """
    # Ids compress so well that AQE, which coalesces by shuffle size, would put too many rows in each partition.
    with scoped_conf(
        segments.sparkSession,
        {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        has_duplicate_ids = (
            segments.groupBy("frame_id").count().filter("count > 1").count() > 0
        )
    flagged = segments.withColumn(
        "in_doubt", F.col("is_behind") | F.lit(has_duplicate_ids)
    )
    joined = join_summary(
        flagged.filter("in_doubt"), _count_unseen_bytes(flagged), ["frame_id"], "left"
    )
    return joined.unionByName(
        flagged.filter("NOT in_doubt").withColumn("new_bytes", F.col("size"))
    ).drop("in_doubt")


def _ipv4_endpoints(stream: Column) -> list[Column]:
    """Decode an IPv4 stream key into address and port columns."""
    return alias_columns(
        src_ip=long_to_ipv4(uint_at(stream, 0, 4)),
        src_port=uint_at(stream, 8, 2),
        dst_ip=long_to_ipv4(uint_at(stream, 4, 4)),
        dst_port=uint_at(stream, 10, 2),
    )


def summarize_retransmissions(
    headers: DataFrame, idle_timeout: timedelta = RUN_IDLE_TIMEOUT
) -> DataFrame:
    """Count segments, bytes, retransmissions, reordered segments and uncaptured bytes per IPv4 run.

    A segment is a retransmission if it repeats any byte. Otherwise it is reordered if it starts before the maximum end
    offset seen so far.
    """
    start, size = F.col("start"), F.col("size")
    data_segments = extract_tcp_segments(
        headers.filter(F.col("ip_version") == 4)
    ).filter(F.col("size") > 0)
    run_segments = assign_runs(
        data_segments.select(*STREAM_KEYS, "frame_id", "at", "sequence", "size"),
        idle_timeout,
    )
    is_out_of_sequence = F.coalesce(start < F.col("reached"), F.lit(False))
    segments = checkpoint(
        run_segments.select(
            *RUN_KEYS,
            "frame_id",
            "at",
            start,
            size,
            is_out_of_sequence.alias("is_behind")
        )
    )
    is_new = size.eqNullSafe(F.col("new_bytes"))
    aggregates = {
        "segment_count": F.count("*"),
        "payload_bytes": F.sum(size),
        "resent_segments": F.count_if(~is_new),
        "reordered_segments": F.count_if(is_new & F.col("is_behind")),
        "unique_bytes": sum_or_zero("new_bytes"),
        "missing_bytes": F.max(start + size) - F.min(start) - sum_or_zero("new_bytes"),
    }
    runs = (
        _with_new_bytes(segments).groupBy(*RUN_KEYS).agg(*alias_columns(**aggregates))
    )
    started_at = F.timestamp_micros("run").alias("started_at")
    return runs.select(
        "sensor", *_ipv4_endpoints(F.col("stream")), started_at, *aggregates
    )
