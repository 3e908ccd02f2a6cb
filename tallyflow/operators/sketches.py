"""Approximate aggregations using sketches of bounded size."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SKETCH_SHARDS = 256

# Sketch sizes: about 0.8% standard error for distinct counts and 0.2% rank error for quantiles.
HLL_PRECISION_BITS = 14
QUANTILE_SKETCH_SIZE = 1_600


def sketch_shard() -> Column:
    """Return a shard key for a two-stage merge, so no task receives every partition's sketch."""
    return (F.spark_partition_id() % SKETCH_SHARDS).alias("shard")


def frequent_items(df: DataFrame, item: Column, min_support: float) -> DataFrame:
    """Return each ``item`` with a relative frequency of at least ``min_support``.

    There are no false negatives, and no item below half of ``min_support`` is reported. The error
    in ``estimated_count`` is less than min_support * row_count / 4. The result has at most
    2 / min_support rows.
    """
    sketch_size = math.ceil(16 / min_support)
    max_items = math.ceil(2 / min_support)
    return (
        df.select(sketch_shard(), item.alias("item"))
        .groupBy("shard")
        .agg(
            F.expr(f"approx_top_k_accumulate(item, {sketch_size}) AS sketch"),
            F.expr("count(*) AS seen"),
        )
        # Without a grouping key, an empty partition would emit an empty sketch, which makes Spark fail.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {sketch_size}) AS sketch"),
            F.expr("sum(seen) AS row_count"),
        )
        .selectExpr(f"inline(approx_top_k_estimate(sketch, {max_items}))", "row_count")
        .filter(F.col("count") >= 0.75 * min_support * F.col("row_count"))
        .withColumnRenamed("count", "estimated_count")
    )
