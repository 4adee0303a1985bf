"""TCP reassembly for extracting HTTP hosts and TLS server names that are split across frames.

A run's segments are sorted by offset and trimmed to non-overlapping *fragments*. Window functions flag gaps, header
terminators and candidate request starts, assigning each fragment to at most one request. The cost is linear in the
number of segments.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wirefold.functions import payloads
from wirefold.functions.binary import bytes_at, bytes_from, decode_latin1, uint_at
from wirefold.functions.flags import SYN
from wirefold.operators.columns import evaluate_once, alias_columns, named_struct
from wirefold.operators.joins import join_summary, prepare_lookup_table
from wirefold.operators.ordering import with_running_max
from wirefold.operators.tcp import (
    RUN_KEYS,
    RUN_IDLE_TIMEOUT,
    STREAM_KEYS,
    assign_runs,
    extract_tcp_segments,
)
from wirefold.schemas import ENDPOINT_KEYS
from wirefold.session import checkpoint

# Match the start of a request, which may be truncated at any byte.
_HTTP_START = r"\A[A-Z-]++(?:\z| \S*+(?:\z| (?:HTTP/1\.[01]\r\n|[HTP/.01\r]{0,9}\z)))"
_TLS_START = r"(?s)\A\x16(?:\z|\x03(?:.{0,3}\z|.{3}\x01))"
_AFTER_METHOD = r"(?<=[A-Z-]) \S++ HTTP/1\.[01]\r\n"
_METHOD_LETTERS = "-ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# HTTP methods defined in RFC 9110 and RFC 5789.
_COMMON_METHODS = (
    "CONNECT",
    "DELETE",
    "GET",
    "HEAD",
    "OPTIONS",
    "PATCH",
    "POST",
    "PUT",
    "TRACE",
)
# Control bytes that are invalid in an HTTP request line or header.
_CONTROL_BYTE = r"[\x00-\x08\x0b\x0c\x0e-\x1f]"

# Runs are sorted in 1 MiB blocks. Each block also includes the segments within a few bytes of its boundaries.
_BLOCK_BITS = 20
_CONTEXT_BYTES = 6


def _starts_http(data: Column) -> Column:
    return bytes_at(data, 0, 1).between(b"-", b"Z") & decode_latin1(data).rlike(
        _HTTP_START
    )


def _starts_tls(data: Column) -> Column:
    return (bytes_at(data, 0, 1) == b"\x16") & decode_latin1(
        bytes_at(data, 0, _CONTEXT_BYTES)
    ).rlike(_TLS_START)


def _tls_record_bytes(data: Column) -> Column:
    return payloads.TLS_RECORD_HEADER_BYTES + F.zeroifnull(uint_at(data, 3, 2))


def _parse_request(data: Column, segment_count: Column) -> Column:
    """Parse the HTTP request or TLS ClientHello at the start of ``data`` into a struct."""
    is_tls = bytes_at(data, 0, 1) == b"\x16"
    method = payloads.http_method(data)
    return named_struct(
        app_protocol=F.when(payloads.is_client_hello(data), "TLS").when(
            method.isNotNull(), "HTTP"
        ),
        http_method=method,
        host=F.coalesce(payloads.http_host(data), payloads.tls_server_name(data)),
        segment_count=segment_count,
        is_complete=F.when(
            is_tls, F.octet_length(data) >= _tls_record_bytes(data)
        ).otherwise(F.contains(data, F.lit(b"\r\n\r\n"))),
    )


def _extract_fragments(segments: DataFrame) -> DataFrame:
    """Trim segments to non-overlapping fragments that begin at offset ``since``, and flag request boundaries.

    Segments with the same start offset are deduplicated, keeping the longest and breaking ties by earliest time.
    """
    start = F.col("start")
    data = F.col("data")
    fragment_start = F.col("since")
    end = start + F.octet_length(data)
    blocks = F.sequence(
        *(
            F.shiftright(bound, _BLOCK_BITS)
            for bound in (start - _CONTEXT_BYTES, end + _CONTEXT_BYTES)
        )
    )
    block_window = Window.partitionBy(*RUN_KEYS, "block").orderBy(start)
    max_previous_end = F.max(end).over(
        block_window.rowsBetween(Window.unboundedPreceding, -1)
    )

    def concat_neighbours(offsets: range, chunk: Column) -> Column:
        return F.concat(
            *(
                F.coalesce(F.lead(chunk, offset).over(block_window), F.lit(b""))
                for offset in offsets
            )
        )

    lookbehind = F.col("behind")
    lookahead = F.col("ahead")
    context_columns = {
        "behind": concat_neighbours(range(-4, 0), F.substring(data, -4, 4)),
        "ahead": concat_neighbours(
            range(_CONTEXT_BYTES), bytes_at(data, 0, _CONTEXT_BYTES)
        ),
        "after_binary": F.lag(decode_latin1(data).rlike(_CONTROL_BYTE)).over(
            block_window
        ),
    }
    after_gap = ~fragment_start.eqNullSafe(F.col("covered"))
    boundary_columns = alias_columns(
        after_gap=after_gap,
        after_break=after_gap
        | F.col("after_binary")
        | (F.substring(lookbehind, -4, 4) == b"\r\n\r\n"),
        may_open=(fragment_start == start) & _starts_http(data),
        hello_end=F.when(
            (fragment_start == start) & _starts_tls(lookahead),
            start + _tls_record_bytes(lookahead),
        ),
    )
    return (
        segments.groupBy(*RUN_KEYS, start)
        .agg(
            F.min(named_struct(shortness=-F.octet_length(data), at="at", data=data))[
                "data"
            ].alias("data")
        )
        .withColumn("block", F.explode(blocks))
        .withColumn("covered", max_previous_end)
        .withColumn("since", F.greatest(start, "covered"))
        .filter(fragment_start < end)
        .withColumn("data", bytes_from(data, (fragment_start - start).cast("int")))
        .withColumns(context_columns)
        .filter(F.col("block") == F.shiftright(start, _BLOCK_BITS))
        .select(*RUN_KEYS, "block", start, fragment_start, data, *boundary_columns)
    )


def _group_request_fragments(fragments: DataFrame) -> DataFrame:
    """Collect fragments into one sorted ``pieces`` array per TLS ClientHello or contiguous span of text.

    A span of text is collected from its first candidate request start to its end.
    """
    start, hello = F.col("start"), F.col("hello")
    with_boundaries = with_running_max(
        fragments,
        RUN_KEYS,
        F.col("block"),
        ["start"],
        gap=F.when(F.col("after_gap"), start),
        paragraph=F.when(F.col("after_break"), start),
        opening=F.when(F.col("may_open"), start),
        hello=F.when(
            F.col("hello_end").isNotNull(), named_struct(start=start, end="hello_end")
        ),
    )
    in_hello = (hello["start"] >= F.col("gap")) & (F.col("since") < hello["end"])
    group_key = F.when(in_hello, hello["start"]).when(
        F.col("opening") >= F.col("paragraph"), F.col("paragraph")
    )
    fragment = named_struct(
        start=start, may_open="may_open", text=decode_latin1(F.col("data"))
    )
    request_fragments = with_boundaries.withColumn("head", group_key).dropna(
        subset="head"
    )
    return request_fragments.groupBy(*RUN_KEYS, "head").agg(
        F.sort_array(F.collect_list(fragment)).alias("pieces")
    )


def _merge_split_requests(fragment_groups: DataFrame) -> DataFrame:
    """Return the ``start`` of each segment of a split request, with the parsed request in ``whole`` on the first.

    Several segments may be candidate starts, since a method can be split and a body can end in uppercase letters. The
    first request line is assigned to the candidate that yields a common HTTP method, falling back to the earliest.
    """
    fragments = F.col("pieces")
    prefix = F.col("before")
    text = F.array_join(fragments["text"], "")

    def method_length(fragment: Column) -> Column:
        return (F.col("method_end") - fragment["start"]).cast("int")

    def is_candidate_start(fragment: Column) -> Column:
        return fragment["may_open"] & method_length(fragment).between(
            1, F.col("capitals")
        )

    def starts_common_method(fragment: Column) -> Column:
        return is_candidate_start(fragment) & F.right(
            "ending", method_length(fragment)
        ).isin(*_COMMON_METHODS)

    def has_request_line(fragment: Column) -> Column:
        return fragment["may_open"] & fragment["text"].contains("\n")

    method_columns = {
        "method_end": fragments[0]["start"] + F.length(prefix),
        "capitals": F.length(prefix)
        - F.length(F.rtrim(prefix, F.lit(_METHOD_LETTERS))),
        "ending": F.right(prefix, F.lit(max(map(len, _COMMON_METHODS)) + 1)),
    }
    candidates = (
        F.get(F.filter(fragments, predicate), 0)["start"]
        for predicate in (starts_common_method, is_candidate_start, has_request_line)
    )
    request_start = F.when(fragments[0]["may_open"], F.coalesce(*candidates)).otherwise(
        fragments[0]["start"]
    )
    up_to_method_end = F.left(text, F.regexp_instr(text, F.lit(_AFTER_METHOD)) - 1)
    with_method = evaluate_once(
        fragment_groups.withColumn("before", up_to_method_end).withColumns(
            method_columns
        ),
        *method_columns
    )
    requests = (
        evaluate_once(with_method.withColumn("first", request_start), "first")
        .withColumn(
            "pieces",
            F.filter(fragments, lambda fragment: fragment["start"] >= F.col("first")),
        )
        .filter(F.size(fragments) > 1)
        .withColumn("data", F.encode(text, "ISO-8859-1"))
        .select(
            *RUN_KEYS,
            "first",
            *alias_columns(
                starts=fragments["start"],
                whole=_parse_request(F.col("data"), F.size(fragments)),
            )
        )
        .withColumn("start", F.explode("starts"))
    )
    return requests.select(
        *RUN_KEYS,
        "start",
        F.when(F.col("start") == F.col("first"), F.col("whole")).alias("whole")
    )


def reassemble_requests(
    headers: DataFrame, idle_timeout: timedelta = RUN_IDLE_TIMEOUT
) -> DataFrame:
    """Return one row per frame that starts an HTTP request or a TLS ClientHello, reassembled across TCP segments.

    Segments may be out of order, duplicated or overlapping. Reassembly has no size or duration limit: it continues
    until the HTTP headers or the ClientHello end, a segment is missing, or the stream is idle for longer than
    ``idle_timeout``. ``is_complete`` is true only in the first case. ``host`` is the Host header or the TLS server
    name (SNI). Only streams that contain a split request are shuffled.
    """
    data, payload = F.col("data"), F.col("payload")
    has_syn = (
        uint_at(F.col("frame_bytes"), F.col("transport_at") + 13).bitwiseAND(SYN) != 0
    )
    segment_columns = {
        "data": F.coalesce(bytes_at(payload, 0, F.col("size")), payload),
        "sequence": F.col("sequence") + has_syn.cast("int"),
    }
    segments = evaluate_once(
        extract_tcp_segments(headers).withColumns(segment_columns), "data"
    ).filter(F.octet_length(data) > 0)
    id_columns = ("frame_id", "sensor", "frame_time", *ENDPOINT_KEYS)
    is_start = _starts_http(data) | _starts_tls(data)
    start_frames = checkpoint(
        segments.filter(is_start).select(
            *id_columns, "stream", _parse_request(data, F.lit(1)).alias("alone")
        )
    )

    split_streams = prepare_lookup_table(
        start_frames.filter("NOT alone.is_complete").select(*STREAM_KEYS).distinct()
    )
    required_columns = (
        *STREAM_KEYS,
        "frame_id",
        "at",
        "sequence",
        data,
        *alias_columns(size=F.octet_length(data), is_start=is_start),
    )
    run_segments = assign_runs(
        segments.join(split_streams, list(STREAM_KEYS), "semi").select(
            *required_columns
        ),
        idle_timeout,
    )
    reassembled = _merge_split_requests(
        _group_request_fragments(checkpoint(_extract_fragments(run_segments)))
    )
    reassembled_frames = join_summary(
        run_segments.filter("is_start"), reassembled, [*RUN_KEYS, "start"]
    ).select("frame_id", "whole", "is_start")

    # A frame that matches a start pattern inside another request is a continuation, so it produces no row.
    is_continuation = F.col("is_start").isNotNull() & F.col("whole").isNull()
    request = F.when(F.col("alone.is_complete"), F.col("alone")).otherwise(
        F.coalesce("whole", "alone")
    )
    requests = (
        start_frames.join(reassembled_frames, "frame_id", "left")
        .filter(~is_continuation)
        .withColumn("request", request)
    )
    return requests.select(*id_columns, "request.*").dropna(subset="app_protocol")
