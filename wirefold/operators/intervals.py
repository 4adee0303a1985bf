"""Resolve overlapping intervals before a join, so that each lookup value matches at most one row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wirefold.operators.columns import alias_columns, explode_structs, named_struct


def _block_index(position: Column, level: Column) -> Column:
    return F.call_function("shiftright", position, level)


def split_into_blocks(
    intervals: DataFrame, bits: int | Column, block_col: str
) -> DataFrame:
    """Return one row per block of ``2 ** bits`` positions that an interval overlaps, clipped to that block."""
    start, end, block, bits = (
        F.col("start"),
        F.col("end"),
        F.col(block_col),
        F.lit(bits),
    )
    block_start, block_end = (
        F.call_function("shiftleft", index, bits) for index in (block, block + 1)
    )
    blocks = F.explode(
        F.sequence(_block_index(start, bits), _block_index(end - 1, bits))
    )
    return intervals.withColumn(block_col, blocks).withColumns(
        {"start": F.greatest(start, block_start), "end": F.least(end, block_end)}
    )


def _split_into_aligned_blocks(
    intervals: DataFrame, keys: Sequence[str], levels: Column
) -> DataFrame:
    """Split each interval into aligned blocks of ``2 ** level`` positions, at most two per level."""
    level = F.col("level")
    left = F.col("left")
    right = F.col("right")
    covered_range = {
        "left": _block_index(F.col("start") - 1, level) + 1,
        "right": _block_index(F.col("end"), level),
    }
    # A covered block is needed on this level unless its sibling is covered too.
    boundary_blocks = explode_structs(
        named_struct(block=left, is_needed=left.bitwiseAND(1) == 1),
        named_struct(block=right - 1, is_needed=right.bitwiseAND(1) == 1),
    )
    return (
        intervals.withColumn("level", F.explode(levels))
        .withColumns(covered_range)
        .filter(left < right)
        .select(*keys, "level", "choice", boundary_blocks)
        .filter("is_needed")
    )


def flatten_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split each group's overlapping intervals into disjoint segments, each with the minimum ``choice`` covering it.

    Intervals are half-open, ``[start, end)``, and must not be empty. As in a segment tree, each is split into
    aligned blocks and each boundary is joined to the blocks that contain it. The cost is therefore logarithmic
    per interval regardless of nesting depth, whereas pairwise comparison is quadratic.
    """
    start = F.col("start")
    end = F.col("end")
    width = F.col("width")
    levels = F.sequence(F.lit(0), F.length(F.bin(width)) - 1)
    with_width = intervals.withColumn("width", end - start)
    blocks = (
        _split_into_aligned_blocks(with_width, keys, levels)
        .groupBy(*keys, "level", "block")
        .agg(F.min("choice").alias("choice"))
    )

    boundary_window = Window.partitionBy(*keys).orderBy("start")
    segments = (
        with_width.select(*keys, F.explode(F.array(start, end)).alias("start"), "width")
        .groupBy(*keys, "start")
        .agg(F.max(width).alias("width"))
        .select(
            *keys,
            "start",
            *alias_columns(
                end=F.lead(start).over(boundary_window),
                width=F.max(width).over(boundary_window),
            )
        )
    )
    return (
        segments.withColumn("level", F.explode(levels))
        .withColumn("block", _block_index(start, F.col("level")))
        .join(blocks, [*keys, "level", "block"])
        .groupBy(*keys, "start", "end")
        .agg(F.min("choice").alias("choice"))
    )
