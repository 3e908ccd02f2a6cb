"""Tokenise post bodies and build word clouds from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.functions.text import (
    DIGITS_ONLY_PATTERN,
    nullify_missing_markers,
    singular,
    tokens,
    without_possessive,
    extract_raw_tokens,
)
from tallyflow.operators import terms
from tallyflow.plans.staging import materialize, with_columns_once
from tallyflow.sources.tables import WordLists

# Maximum number of terms in a word cloud, and the score above which a bigram counts as a phrase.
MAX_CLOUD_WORDS = 200
PHRASE_SCORE_THRESHOLD = 30


def with_tokens(posts_df: DataFrame, text_col: str, word_lists: WordLists) -> DataFrame:
    """Tokenise a text column into ``tokens``. Nulls and missing-value markers yield no tokens."""
    body = F.coalesce(
        nullify_missing_markers(F.col(text_col), word_lists.missing_marks), F.lit("")
    )
    return posts_df.withColumn("tokens", tokens(body))


def word_cloud(
    tokenised_df: DataFrame, word_lists: WordLists, size: int = MAX_CLOUD_WORDS
) -> DataFrame:
    """Return the most frequent terms and their weights, with plurals merged."""
    return terms.top_terms(
        terms.merge_plurals(terms.count_terms(tokenised_df, word_lists.stop_words)),
        size,
    )


def phrase_cloud(
    tokenised_df: DataFrame, word_lists: WordLists, size: int = MAX_CLOUD_WORDS
) -> DataFrame:
    """Like ``word_cloud``, but count collocations such as "world cup" as single terms."""
    materialized_df = materialize(tokenised_df.select("tokens"))
    counts_df = terms.count_terms_and_phrases(
        materialized_df, word_lists.stop_words, PHRASE_SCORE_THRESHOLD
    )
    return terms.top_terms(terms.merge_plurals(counts_df), size)


def select_display_spellings(
    posts_df: DataFrame, text_col: str, word_lists: WordLists
) -> DataFrame:
    """Select each term's most frequent spelling, merging plurals and breaking ties by first use.

    Raw tokens are aggregated first, so later steps run per distinct token, not per occurrence.
    """
    raw_tokens = extract_raw_tokens(
        nullify_missing_markers(F.col(text_col), word_lists.missing_marks)
    )
    # Pack post ID and position into one number: min over a struct would force a sort aggregate
    # instead of a hash aggregate.
    position_key = F.col("post_id").cast("decimal(19)") * 2**31 + F.col("place")
    min_first_use = F.min("first_use").alias("first_use")
    sum_uses = F.sum("uses").alias("uses")
    token = F.col("token")
    word = F.col("word")
    spelling = F.col("spelling")
    singular_spelling = F.when(
        word != F.col("term"), F.left(spelling, F.length(spelling) - 1)
    )
    token_counts_df = (
        posts_df.select(
            "post_id", F.posexplode_outer(raw_tokens).alias("place", "token")
        )
        .groupBy("token")
        .agg(F.count("*").alias("uses"), F.min(position_key).alias("first_use"))
    )
    return (
        with_columns_once(token_counts_df, word=without_possessive(F.lower(token)))
        .filter(~word.rlike(DIGITS_ONLY_PATTERN) & ~word.isin(*word_lists.stop_words))
        .withColumn("term", F.min("word").over(Window.partitionBy(singular(word))))
        .withColumn("spelling", without_possessive(token))
        .groupBy("term", singular_spelling.otherwise(spelling).alias("spelling"))
        .agg(sum_uses, min_first_use)
        .groupBy("term")
        .agg(
            F.min_by("spelling", F.struct(-F.col("uses"), "first_use")).alias(
                "display_term"
            ),
            F.max("uses").alias("display_count"),
            F.count("*").alias("spelling_count"),
            F.sum("uses").alias("occurrences"),
        )
    )
