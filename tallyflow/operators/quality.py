"""Row-level data quality rules and handling of missing-value markers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.names import column
from tallyflow.functions.text import nullify_missing_markers


def first_failed_rule(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first rule that evaluates to false or null, or null if all pass."""
    return F.coalesce(
        *[
            F.when(~condition.eqNullSafe(True), name)
            for name, condition in rules.items()
        ]
    )


def split_valid_invalid(validated_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the input into valid rows (null ``reason``) and invalid rows (all others)."""
    is_valid = F.col("reason").isNull()
    return validated_df.filter(is_valid).drop("reason"), validated_df.filter(~is_valid)


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [name for name, dtype in df.dtypes if dtype == "string"]


def normalize_missing(df: DataFrame, markers: Sequence[str]) -> DataFrame:
    """Replace exact matches of the missing-value markers with null in every string column."""
    return df.withColumns(
        {
            name: nullify_missing_markers(column(name), markers)
            for name in text_columns(df)
        }
    )


def count_missing(df: DataFrame, markers: Sequence[str]) -> DataFrame:
    """Count the nulls, missing-value markers and remaining values in each string column."""
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(column(name).isNull()).alias("null_count"),
            F.count_if(column(name).isin(*markers)).alias("marked_count"),
        )
        for name in text_columns(df)
    ]
    return (
        df.agg(F.array(*column_stats).alias("columns"))
        .select(F.inline("columns"))
        .withColumn("value_count", F.expr("row_count - null_count - marked_count"))
    )
