"""Exact quantiles for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.operators.ordered import frame_through_current_row
from tallyflow.operators.relate import join_dimension
from tallyflow.plans.staging import materialize

VALUES_PER_TASK = 200_000
BUCKETS_PER_QUANTILE = 20


def exact_quantiles(
    counts_df: DataFrame,
    keys: Sequence[str],
    probabilities: Sequence[float],
    values_per_task: int = VALUES_PER_TASK,
) -> DataFrame:
    """Compute ``quantiles`` per group, linearly interpolated at zero-based position p * (n - 1).

    ``counts_df`` has one row per group and distinct ``number``, with its ``frequency``, and is
    scanned more than once. Spark's ``percentile`` holds all distinct values of a group in one task,
    so larger groups are first compacted until they fit within ``values_per_task``.
    """
    num_buckets = BUCKETS_PER_QUANTILE * len(probabilities)
    max_values = max(values_per_task, 2 * num_buckets)
    counts_df = counts_df.select(*keys, "number", "frequency")
    while (
        not counts_df.groupBy(*keys)
        .count()
        .filter(F.col("count") > max_values)
        .isEmpty()
    ):
        counts_df = materialize(
            _compact_buckets(counts_df, keys, probabilities, num_buckets, max_values)
        )
    quantiles = F.percentile("number", list(probabilities), F.col("frequency"))
    return counts_df.groupBy(*keys).agg(quantiles.alias("quantiles"))


def _compact_buckets(
    counts_df: DataFrame,
    keys: Sequence[str],
    probabilities: Sequence[float],
    num_buckets: int,
    max_values: int,
) -> DataFrame:
    """Shrink each oversized group about tenfold without changing the requested quantiles.

    Values are split into buckets of similar size. A bucket that contains no target position is
    collapsed to its minimum value, which preserves the ranks of all other values.
    """
    split_probabilities = [i / num_buckets for i in range(1, num_buckets)]
    boundaries = F.percentile_approx("number", split_probabilities, 10 * num_buckets)
    boundaries_df = materialize(
        counts_df.groupBy(*keys)
        .agg(boundaries.alias("_cuts"), F.count("*").alias("_size"))
        .filter(F.col("_size") > max_values)
        .drop("_size")
    )
    bucket_id = F.array_size(
        F.filter("_cuts", lambda boundary: boundary < F.col("number"))
    )
    bucketed_df = (
        join_dimension(counts_df, boundaries_df, keys)
        .withColumn("_bucket", bucket_id)
        .drop("_cuts")
    )

    window = Window.partitionBy(*keys)
    positions = F.transform(
        F.lit(list(probabilities)), lambda p: p * (F.col("_total") - 1)
    )
    contains_quantile = F.exists(
        positions,
        lambda pos: (F.ceil(pos) >= F.expr("_end - _rows")) & (pos < F.col("_end")),
    )
    collapsed_df = materialize(
        bucketed_df.filter("_bucket IS NOT NULL")
        .groupBy(*keys, "_bucket")
        .agg(F.min("number").alias("_least"), F.sum("frequency").alias("_rows"))
        .withColumn(
            "_end",
            F.sum("_rows").over(frame_through_current_row(window.orderBy("_bucket"))),
        )
        .withColumn("_total", F.sum("_rows").over(window))
        .filter(~contains_quantile)
        .select(*keys, "_bucket", "_least")
    )
    return (
        join_dimension(bucketed_df, collapsed_df, [*keys, "_bucket"])
        .groupBy(*keys, F.coalesce("_least", "number").alias("number"))
        .agg(F.sum("frequency").alias("frequency"))
    )
