"""Keyword search by substring."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.plans.staging import with_columns_once


def find_keywords(
    df: DataFrame, columns: Sequence[str], keywords: Sequence[str]
) -> DataFrame:
    """Return the rows in which any of ``columns`` contains a keyword, ignoring case.

    Matches are listed in the ``keywords`` array column. Each text is lowercased once and searched
    map-side, so no join or shuffle is needed.
    """
    lowercased_df = df.withColumn("_texts", F.array(*map(F.lower, columns)))
    unique_keywords = F.lit(list(dict.fromkeys(keywords))).cast("array<string>")
    matches = F.filter(
        unique_keywords,
        lambda word: F.exists("_texts", lambda t: t.contains(F.lower(word))),
    )
    return (
        with_columns_once(lowercased_df, keywords=matches)
        .filter("size(keywords) > 0")
        .drop("_texts")
    )
