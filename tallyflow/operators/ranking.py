"""First, latest and top-N row selection, with map-side reduction to keep hot keys cheap."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.plans.staging import materialize

# For rank limits up to this threshold, Spark truncates each group before the shuffle.
WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"


def _select_row_per_key(
    agg_fn: Callable[..., Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Column | str,
    aggregates: dict[str, Column],
) -> DataFrame:
    # One aggregate per column lets Spark prune unused columns. If only fixed-width columns
    # remain, it can then use hash aggregation instead of sort aggregation.
    selected_cols = {
        name: agg_fn(name, order_by) for name in df.columns if name not in keys
    }
    return df.groupBy(*keys).agg(
        *[column.alias(name) for name, column in (selected_cols | aggregates).items()]
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str, **aggregates: Column
) -> DataFrame:
    """Return the row with the minimum ``order_by`` per key, plus any per-key aggregates.

    Rows with the same key and ordering value are assumed to be duplicates.
    """
    return _select_row_per_key(F.min_by, df, keys, order_by, aggregates)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str, **aggregates: Column
) -> DataFrame:
    """Like ``first_per_key``, but for the maximum ``order_by``. Nulls in that row are preserved."""
    return _select_row_per_key(F.max_by, df, keys, order_by, aggregates)


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based rank in ``rank_col``."""

    def rank_and_limit(candidates_df: DataFrame, *partition_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates_df.withColumn(rank_col, row_number).filter(
            F.col(rank_col) <= n
        )

    if n > int(df.sparkSession.conf.get(WINDOW_GROUP_LIMIT_CONF)):
        with_partition_id_df = df.withColumn("_task", F.spark_partition_id())
        df = rank_and_limit(with_partition_id_df, *keys, "_task").drop(
            "_task", rank_col
        )
    return rank_and_limit(df, *keys)


def top_n_rows(
    df: DataFrame, order_by: Sequence[Column | str], n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows overall with a 1-based rank, avoiding a full sort."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).withColumn(rank_col, row_number)


def add_global_rank(
    df: DataFrame, order_by: Sequence[Column | str], rank_col: str
) -> DataFrame:
    """Add a 1-based global rank using a distributed sort. The ordering must have no ties.

    Each range partition is numbered independently. Only the offsets, one row per partition, are
    computed in a single task.
    """
    position_cols = {
        "_range": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*order_by).withColumns(position_cols))
    offsets_df = sorted_df.groupBy("_range").agg(
        (F.sum(F.count("*")).over(Window.orderBy("_range")) - F.max("_place")).alias(
            "_offset"
        )
    )
    joined_df = sorted_df.join(F.broadcast(offsets_df), "_range")
    return joined_df.select(*df.columns, F.expr("_place + _offset").alias(rank_col))
