"""Gaps-and-islands operators and running values that avoid sorting a whole key in one task.

A window partitioned only by key sends all of that key's rows to one task. These operators split
the ordering range into blocks and process each block independently. Only one or two rows per block
are passed to a wider window, which resolves results that cross block boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyflow.functions.numbers import floor_div


def frame_through_current_row(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all preceding rows and the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def frame_before_current_row(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all preceding rows, excluding the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def find_gaps(
    intervals_df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    gap_threshold: int,
    block_sizes: Sequence[int],
) -> DataFrame:
    """Return intervals whose end is more than ``gap_threshold`` before the next interval's start.

    An interval covers the integer positions ``start_col`` to ``end_col`` inclusive; intervals must
    not overlap within a key. The ``following`` struct holds the next interval. It is null for each
    key's last interval, which is always returned.

    ``block_sizes`` must be increasing, each a multiple of the previous one. Only a block's first
    and last intervals advance to the next level, so multiple levels bound the window partition
    size even when positions are so sparse that each small block holds only one.
    """
    interval = F.struct(*[name for name in intervals_df.columns if name not in keys])
    following = F.col("following")
    on_boundary = F.col("_on_border")
    is_gap_candidate = following.isNull() | (
        following[start_col] - F.col(end_col) > gap_threshold
    )
    block_window = Window.partitionBy(*keys, "_level", "_block").orderBy(start_col)
    is_first_or_last = following.isNull() | F.lag(start_col).over(block_window).isNull()

    null_columns = dict.fromkeys(("following", "_level", "_block"), F.lit(None))
    df = intervals_df.withColumns({**null_columns, "_on_border": F.lit(True)})
    single_block = F.lit(0)
    for level, block in enumerate(
        [*(floor_div(F.col(start_col), size) for size in block_sizes), single_block]
    ):
        # Resolved intervals keep their level and block, so they stay out of the wider partitions.
        partition_updates = {
            "_level": F.when(on_boundary, level).otherwise(F.col("_level")),
            "_block": F.when(on_boundary, block).otherwise(F.col("_block")),
        }
        df = (
            df.withColumns(partition_updates)
            .withColumn(
                "following", F.coalesce(following, F.lead(interval).over(block_window))
            )
            .withColumn("_on_border", on_boundary & is_first_or_last)
            .filter(is_gap_candidate | on_boundary)
        )
    return df.filter(is_gap_candidate).select(*intervals_df.columns, following)


def find_consecutive_runs(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    sum_cols: Sequence[str],
    block: int,
) -> DataFrame:
    """Return each maximal run of consecutive integer positions with ``first``, ``last`` and sums.

    Positions must be unique within a key.
    """
    block_window = Window.partitionBy(*keys, "_block").orderBy("first")

    def merge_adjacent(segments_df: DataFrame) -> DataFrame:
        # The end position minus the cumulative length is constant in a run and changes at each gap.
        cumulative_length = F.sum(F.expr("last - first + 1")).over(
            frame_through_current_row(block_window)
        )
        return (
            segments_df.withColumn("_run", F.col("last") - cumulative_length)
            .groupBy(*keys, "_block", "_run")
            .agg(
                F.min("first").alias("first"),
                F.max("last").alias("last"),
                *[F.sum(name).alias(name) for name in sum_cols],
            )
        )

    position = F.col(position_col)
    singletons_df = df.withColumns(
        {"first": position, "last": position, "_block": floor_div(position, block)}
    )
    is_interior = F.expr(
        f"pmod(first, {block}) > 0 AND pmod(last, {block}) < {block - 1}"
    )
    segments_df = merge_adjacent(singletons_df).withColumn(
        "_block", F.when(is_interior, F.col("_block"))
    )
    return merge_adjacent(segments_df).drop("_block", "_run")


def split_into_streaks(
    df: DataFrame, keys: Sequence[str], time_col: str, flag_col: str, block_seconds: int
) -> DataFrame:
    """Split each key's time-ordered rows into streaks based on the boolean ``flag_col``.

    A streak is a run of flagged rows followed by all unflagged rows up to the next flagged one.
    Returns one row per streak with its ``marked`` (flagged) and ``unmarked`` row counts and its
    ``last_time``. Timestamps must be unique within a key.
    """
    block_window = Window.partitionBy(*keys, "_block").orderBy("last_time")

    def merge_adjacent(segments_df: DataFrame) -> DataFrame:
        is_streak_start = (F.col("marked") > 0) & (
            F.lag("unmarked", default=0).over(block_window) > 0
        )
        return (
            segments_df.withColumn("_starts", is_streak_start)
            .withColumn(
                "_streak",
                F.count_if("_starts").over(frame_through_current_row(block_window)),
            )
            .groupBy(*keys, "_block", "_streak")
            .agg(
                F.sum("marked").alias("marked"),
                F.sum("unmarked").alias("unmarked"),
                F.max("last_time").alias("last_time"),
            )
        )

    singletons_df = df.select(
        *keys,
        floor_div(F.unix_seconds(time_col), block_seconds).alias("_block"),
        F.col(flag_col).cast("bigint").alias("marked"),
        (~F.col(flag_col)).cast("bigint").alias("unmarked"),
        F.col(time_col).alias("last_time"),
    )
    is_interior = (F.col("_streak") > 0) & F.lead("_streak").over(
        block_window
    ).isNotNull()
    segments_df = merge_adjacent(singletons_df).withColumn(
        "_block", F.when(is_interior, F.col("_block"))
    )
    return merge_adjacent(segments_df).drop("_block", "_streak")
