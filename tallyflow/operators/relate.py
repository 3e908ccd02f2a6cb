"""Joins, override merges and unions of DataFrames."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.operators.ranking import latest_per_key
from tallyflow.operators.sketches import frequent_items
from tallyflow.plans.sizing import fits_broadcast
from tallyflow.plans.staging import materialize

# Keys that account for at least this fraction of the fact rows are salted across several tasks.
HOT_KEY_THRESHOLD = 0.001
ROWS_PER_SALT = 10_000
MAX_SALTS = 10_000


def join_dimension(
    fact_df: DataFrame,
    dim_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
) -> DataFrame:
    """Join a possibly skewed fact table to a dimension table with few rows per key.

    The dimension is broadcast if it fits the session's broadcast threshold. Otherwise both sides
    are shuffled and hot keys are salted; a sketch detects them in one extra pass over the fact
    table's join keys. ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``, and
    ``condition`` is an additional join predicate on top of key equality.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be a {how!r} join")
    if not fits_broadcast(dim_df):
        # Spark greatly overestimates size after a filter or aggregation; materialize for the actual size.
        dim_df = materialize(dim_df)
    if fits_broadcast(dim_df):
        return _join(fact_df, F.broadcast(dim_df), keys, how, condition)
    salted_fact_df, replicated_dim_df = _salt_hot_keys(fact_df, dim_df, keys)
    return _join(
        salted_fact_df, replicated_dim_df, [*keys, "_salt"], how, condition
    ).drop("_salt")


def _salt_hot_keys(
    fact_df: DataFrame, dim_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Assign a salt to each fact row and replicate each dimension row once per salt of its key."""
    key_hash = F.xxhash64(
        *[F.col(key).try_cast(fact_df.schema[key].dataType) for key in keys]
    )
    # Materialize so that both sides see the same estimates. The result has at most 2,000 rows.
    hot_keys_df = materialize(
        frequent_items(fact_df, key_hash, HOT_KEY_THRESHOLD).selectExpr(
            "item AS _hot_key",
            f"least(ceil(estimated_count / {ROWS_PER_SALT}), {MAX_SALTS}) AS _salts",
        )
    )

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.join(
            F.broadcast(hot_keys_df), key_hash == F.col("_hot_key"), "left"
        )
        return (
            joined_df.fillna({"_salts": 1})
            .withColumn("_salt", salt)
            .drop("_hot_key", "_salts")
        )

    # The salt must be deterministic across task retries, so it cannot be random. Hashing the
    # partition ID still spreads out duplicate rows.
    row_hash = F.xxhash64(F.spark_partition_id(), *fact_df.columns)
    return (
        with_salt(fact_df, F.pmod(row_hash, "_salts")),
        with_salt(dim_df, F.expr("explode(sequence(0, _salts - 1))")),
    )


def _join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str,
    condition: Column | None,
) -> DataFrame:
    right_keys = {key: f"_right_{key}" for key in keys}
    predicates = [
        F.col(key) == F.col(right_key) for key, right_key in right_keys.items()
    ]
    if condition is not None:
        predicates.append(condition)
    joined_df = left_df.join(
        right_df.withColumnsRenamed(right_keys), reduce(operator.and_, predicates), how
    )
    return joined_df.drop(*right_keys.values())


def semi_join(
    fact_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the fact rows whose keys occur in ``lookup_df``.

    Null keys never match, and duplicate lookup keys do not duplicate rows.
    """
    return join_dimension(
        fact_df, lookup_df.select(*keys).distinct(), keys, "left_semi"
    )


def matches_unordered_pair(
    left: Column, right: Column, pair: tuple[str, str]
) -> Column:
    """Check whether the two columns equal the values in ``pair``, in either order."""
    first, second = pair
    return ((left == first) & (right == second)) | ((left == second) & (right == first))


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def merge_overrides(
    base_df: DataFrame, override_df: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Return one row per key, preferring ``override_df`` over ``base_df``.

    Within each input, the row with the maximum ``order_col`` is selected. Rows are replaced whole,
    so a null overrides a non-null value. ``overridden`` counts the key's discarded rows.
    """
    union_df = union_by_name(
        [
            base_df.withColumn("_layer", F.lit(0)),
            override_df.withColumn("_layer", F.lit(1)),
        ]
    )
    merged_df = latest_per_key(
        union_df, keys, F.struct("_layer", order_col), overridden=F.count("*") - 1
    )
    return merged_df.drop("_layer")
