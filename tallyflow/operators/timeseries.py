"""Trailing window aggregates and resampling to regular time grids.

Windows are partitioned by key and time block, never by key alone. Rows near the end of a block
are replicated into the next one, so each block can be computed independently.
All durations are in seconds.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyflow.functions.numbers import floor_div
from tallyflow.functions.times import HOUR, ceil_time
from tallyflow.operators.ordered import frame_through_current_row
from tallyflow.operators.ranking import latest_per_key

BLOCK_SECONDS = 4 * HOUR


@dataclass(frozen=True)
class TrailingAggregate:
    """An aggregate over the trailing window (t - reach, t]. Spark recomputes it for every row."""

    aggregate: Column
    reach: int

    def over(self, window: WindowSpec, end_offset: int = 0) -> Column:
        """Apply the aggregate over a window ordered by epoch second, up to t + ``end_offset``."""
        return self.aggregate.over(window.rangeBetween(1 - self.reach, end_offset))


class TrailingTotal(TrailingAggregate):
    """A trailing count or integer sum, computed as the difference of two running totals.

    The cost is independent of the window length. Do not use it for floating-point sums, where
    values from before the window would introduce rounding error.
    """

    def over(self, window: WindowSpec, end_offset: int = 0) -> Column:
        total_at_end, total_at_start = (
            F.zeroifnull(
                self.aggregate.over(
                    window.rangeBetween(Window.unboundedPreceding, bound)
                )
            )
            for bound in (end_offset, -self.reach)
        )
        return total_at_end - total_at_start


def _replicate_to_blocks(df: DataFrame, time_col: str, reach: int) -> DataFrame:
    """Replicate each row to every block overlapping [t, t + reach), with t in whole seconds."""
    second = F.col("_second")
    blocks = F.sequence(
        floor_div(second, BLOCK_SECONDS), floor_div(second + (reach - 1), BLOCK_SECONDS)
    )
    return df.withColumn("_second", F.unix_seconds(time_col)).withColumn(
        "_block", F.explode(blocks)
    )


def _block_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys, "_block").orderBy("_second")


def _drop_block_replicas(df: DataFrame) -> DataFrame:
    return df.filter(f"_second >= _block * {BLOCK_SECONDS}").drop("_second", "_block")


def _forward_fill(
    steps_df: DataFrame, keys: Sequence[str], reach: int, step: int
) -> DataFrame:
    """Forward-fill each row until the key's next row, for at most ``reach`` seconds.

    The input must have at most one row per key and step.
    """
    if reach <= 0 or reach % step:
        raise ValueError(
            f"A range of {reach} s is not a positive multiple of the {step} s step"
        )
    fill_end = F.least(
        F.lead("_second").over(_block_window(keys)),
        F.expr(f"_second + {reach}"),
        F.expr(f"(_block + 1) * {BLOCK_SECONDS}"),
    )
    return (
        _replicate_to_blocks(steps_df, "step_time", reach)
        .withColumns({"_from": F.col("_second"), "_until": fill_end})
        .withColumn("_second", F.expr(f"explode(sequence(_from, _until - 1, {step}))"))
        .withColumn("step_time", F.timestamp_seconds("_second"))
        .withColumn("_is_repeat", F.expr("_second > _from"))
        .drop("_from", "_until")
    )


def with_trailing_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    aggregates: Mapping[str, TrailingAggregate],
    include_current: bool = True,
) -> DataFrame:
    """Add a column for each named trailing aggregate, computed per key.

    Timestamps have whole-second precision. If ``include_current`` is false, the windows exclude
    the current row's timestamp.
    """
    end_offset = 0 if include_current else -1
    columns = {
        name: aggregate.over(_block_window(keys), end_offset)
        for name, aggregate in aggregates.items()
    }
    max_reach = max(aggregate.reach for aggregate in aggregates.values())
    return _drop_block_replicas(
        _replicate_to_blocks(df, time_col, max_reach).withColumns(columns)
    )


def sum_over_time(
    samples_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    reach: int,
    step: int,
) -> DataFrame:
    """Compute the ``total`` and number of ``samples`` in (t - reach, t] at each ``step_time`` t.

    Output steps are the multiples of ``step`` with a sample in their window. Samples are
    pre-aggregated per step, so each step is shuffled once regardless of the window length.
    """
    steps_df = samples_df.groupBy(
        *keys, ceil_time(time_col, step).alias("step_time")
    ).agg(F.sum(value_col).alias("total"), F.count(value_col).alias("samples"))
    aggregates = {
        "total": TrailingAggregate(F.expr("sum(IF(_is_repeat, 0, total))"), reach),
        "samples": TrailingTotal(F.expr("sum(IF(_is_repeat, 0, samples))"), reach),
    }
    sums = {
        name: aggregate.over(_block_window(keys))
        for name, aggregate in aggregates.items()
    }
    return _drop_block_replicas(
        _forward_fill(steps_df, keys, reach, step).withColumns(sums)
    ).drop("_is_repeat")


def sample_and_hold(
    samples_df: DataFrame, keys: Sequence[str], time_col: str, reach: int, step: int
) -> DataFrame:
    """Return each key's latest sample in (t - reach, t], if any, at each ``step_time`` t."""
    aligned_df = samples_df.withColumn("step_time", ceil_time(time_col, step))
    steps_df = latest_per_key(aligned_df, [*keys, "step_time"], time_col)
    return _drop_block_replicas(_forward_fill(steps_df, keys, reach, step)).drop(
        "_is_repeat"
    )


def running_max(
    changes_df: DataFrame, keys: Sequence[str], time_col: str, value_col: str, step: int
) -> DataFrame:
    """Compute the running maximum at each ``step_time``, from a key's first change to its last.

    A change takes effect at the first step at or after its timestamp and is carried forward
    across gaps. ``changes_df`` is scanned twice.
    """
    block_seconds = BLOCK_SECONDS // step * step or step
    points_df = changes_df.select(
        *keys, value_col, F.unix_seconds(ceil_time(time_col, step)).alias("_second")
    ).withColumn("_block", floor_div(F.col("_second"), block_seconds))

    # Carry the maximum of earlier blocks forward as a point on each side of every block boundary,
    # so gaps of any length can be filled block by block.
    cross_block_window = Window.partitionBy(*keys).orderBy("_block")
    boundaries_df = (
        points_df.groupBy(*keys, "_block")
        .agg(F.max(value_col).alias(value_col))
        .withColumn(
            value_col,
            F.max(value_col).over(frame_through_current_row(cross_block_window)),
        )
        .withColumn("_next", F.lead("_block").over(cross_block_window))
        .withColumn("_after", F.expr("explode(sequence(_block + 1, _next))"))
        .withColumn("_border", F.col("_after") * block_seconds)
        .select(
            *keys,
            value_col,
            F.expr(f"explode(array(_border - {step}, _border))").alias("_second"),
        )
        .withColumn("_block", floor_div(F.col("_second"), block_seconds))
    )
    block_window = _block_window(keys)
    return (
        points_df.unionByName(boundaries_df)
        .withColumn(
            value_col, F.max(value_col).over(frame_through_current_row(block_window))
        )
        .withColumn(
            "_until",
            F.coalesce(F.lead("_second").over(block_window), F.col("_second") + step),
        )
        .filter("_until > _second")
        .withColumn(
            "_second", F.expr(f"explode(sequence(_second, _until - 1, {step}))")
        )
        .select(*keys, F.timestamp_seconds("_second").alias("step_time"), value_col)
    )
