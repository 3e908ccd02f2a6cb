"""Term and bigram counts. Each input row is one document with a ``tokens`` array column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.functions.text import singular
from tallyflow.operators.ranking import top_n_per_group, top_n_rows
from tallyflow.operators.relate import join_dimension, union_by_name
from tallyflow.operators.sketches import frequent_items
from tallyflow.plans.staging import materialize


def explode_terms(
    docs_df: DataFrame, stop_words: Sequence[str], *passthrough_cols: Column | str
) -> DataFrame:
    """Return one row per occurrence of a ``term``, excluding stop words."""
    terms_df = docs_df.select(
        *passthrough_cols, F.explode_outer("tokens").alias("term")
    )
    return terms_df.filter(_is_valid_term(F.col("term"), stop_words))


def _is_valid_term(token: Column, stop_words: Sequence[str]) -> Column:
    return token.isNotNull() & ~token.isin(*stop_words)


def count_terms(
    docs_df: DataFrame, stop_words: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Count the ``occurrences`` of each term, overall or per group."""
    terms_df = explode_terms(docs_df, stop_words, *keys)
    return terms_df.groupBy(*keys, "term").agg(F.count("*").alias("occurrences"))


def count_terms_and_texts(docs_df: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Compute each term's total ``occurrences`` and document frequency (``text_count``).

    Terms are deduplicated within each row, so no (term, document) pairs are shuffled.
    """
    all_and_distinct_tokens = F.concat("tokens", F.array_distinct("tokens"))
    return (
        docs_df.select(
            F.size("tokens").alias("uses"), all_and_distinct_tokens.alias("listed")
        )
        .select("uses", F.posexplode_outer("listed").alias("place", "term"))
        .filter(_is_valid_term(F.col("term"), stop_words))
        .groupBy("term")
        .agg(
            F.expr("count_if(place < uses) AS occurrences"),
            F.expr("count_if(place >= uses) AS text_count"),
        )
    )


def merge_plurals(counts_df: DataFrame) -> DataFrame:
    """Merge each plural's count into its singular form, if the singular also occurs."""
    return (
        counts_df.groupBy(singular(F.col("term")).alias("stem"))
        .agg(F.min("term").alias("term"), F.sum("occurrences").alias("occurrences"))
        .drop("stem")
    )


def top_terms(counts_df: DataFrame, n: int, keys: Sequence[str] = ()) -> DataFrame:
    """Return the top ``n`` terms, overall or per group, with ``weight`` relative to the top count."""
    order_by = [F.desc("occurrences"), "term"]
    if keys:
        top_df = top_n_per_group(counts_df, keys, order_by, n, "term_rank")
    else:
        top_df = top_n_rows(counts_df, order_by, n, "term_rank")
    max_occurrences = F.max("occurrences").over(Window.partitionBy(*keys))
    return top_df.withColumn("weight", F.col("occurrences") / max_occurrences)


def frequent_terms(
    docs_df: DataFrame, stop_words: Sequence[str], min_support: float
) -> DataFrame:
    """Return the terms that meet ``min_support``, within the error bounds of ``frequent_items``."""
    frequent_df = frequent_items(
        explode_terms(docs_df, stop_words), F.col("term"), min_support
    )
    return frequent_df.withColumnsRenamed({"item": "term", "row_count": "total_words"})


def find_collocations(
    docs_df: DataFrame, stop_words: Sequence[str], threshold: float
) -> DataFrame:
    """Return bigrams that occur more often than expected by chance and score above ``threshold``.

    The score is the log-likelihood ratio from Dunning, "Accurate methods for the statistics of
    surprise and coincidence" (1993).
    """
    first_word = F.col("first_word")
    second_word = F.col("second_word")
    bigrams_df = materialize(
        docs_df.selectExpr(
            "tokens AS first_word", "slice(tokens, 2, size(tokens)) AS second_word"
        )
        .select(F.inline(F.arrays_zip("first_word", "second_word")))
        .filter(
            _is_valid_term(first_word, stop_words)
            & _is_valid_term(second_word, stop_words)
        )
        .groupBy(first_word, second_word)
        .agg(F.count("*").alias("occurrences"))
    )
    count_sum = F.sum("occurrences").cast("double")
    stats_df = bigrams_df.withColumn("total", bigrams_df.agg(count_sum).scalar())
    for word_col, marginal_col in (("first_word", "starts"), ("second_word", "ends")):
        stats_df = join_dimension(
            stats_df,
            bigrams_df.groupBy(word_col).agg(count_sum.alias(marginal_col)),
            [word_col],
        )

    joint_count, first_count, second_count, total = map(
        F.col, ("occurrences", "starts", "ends", "total")
    )
    contingency_cells = (
        (joint_count, first_count, second_count),
        (first_count - joint_count, first_count, total - second_count),
        (second_count - joint_count, total - first_count, second_count),
        (
            total - first_count - second_count + joint_count,
            total - first_count,
            total - second_count,
        ),
    )
    score = 2 * sum(
        F.when(
            observed > 0,
            observed * F.log(F.try_divide(observed * total, row_total * col_total)),
        ).otherwise(0.0)
        for observed, row_total, col_total in contingency_cells
    )
    return (
        stats_df.filter(joint_count * total > first_count * second_count)
        .select(first_word, second_word, joint_count, score.alias("score"))
        .filter(F.col("score") > threshold)
    )


def count_terms_and_phrases(
    docs_df: DataFrame, stop_words: Sequence[str], threshold: float
) -> DataFrame:
    """Like ``count_terms``, but count each phrase from ``find_collocations`` as a single term.

    A phrase's occurrences are subtracted from both of its words. Words with no remaining
    occurrences are dropped.
    """
    adjustments_df = find_collocations(docs_df, stop_words, threshold).selectExpr(
        """stack(3,
            concat_ws(' ', first_word, second_word), occurrences,
            first_word, -occurrences,
            second_word, -occurrences
        ) AS (term, occurrences)"""
    )
    return (
        union_by_name([count_terms(docs_df, stop_words), adjustments_df])
        .groupBy("term")
        .agg(F.sum("occurrences").alias("occurrences"))
        .filter("occurrences > 0")
    )
