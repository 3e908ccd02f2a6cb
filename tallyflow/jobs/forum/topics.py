"""Topic modelling with a multinomial mixture model, fitted on all posts and the full vocabulary.

Expectation-maximisation (EM) alternates between counting words per topic and updating each post's
topic distribution (Nigam et al., "Text classification from labeled and unlabeled documents using
EM", 2000). Posts are scored with leave-one-out counts, so a post's own rare words cannot lock it
into its initial topic, and convergence is measured on held-out perplexity. The topic-word counts
are stored as a table, so neither the vocabulary nor the corpus has to fit in memory.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.jobs.evaluation import Evaluation
from tallyflow.operators.ranking import top_n_per_group
from tallyflow.operators.terms import explode_terms
from tallyflow.plans.staging import ScratchTables, materialize

NUM_TOPICS = 8
TOP_WORDS_PER_TOPIC = 10
SEED = 7
# Weight of the corpus-wide word distribution when it is interpolated with each topic's.
SMOOTHING = 0.1
# Topics whose token count falls below this fraction of the mean topic size are pruned.
MIN_TOPIC_SIZE = 0.05
# Training stops when an iteration reduces perplexity by less than this fraction.
CONVERGENCE_TOLERANCE = 0.002


def assign_topics(
    posts_df: DataFrame, stop_words: Sequence[str], topics: int = NUM_TOPICS
) -> tuple[DataFrame, Evaluation]:
    """Fit the model and return each post's ``topic_no``, ``topic_share`` and ``topic_words``.

    Expects tokenised posts. The three columns are null only for posts with no terms. The
    evaluation reports perplexity over the terms that also occur in another post.
    """
    spark = posts_df.sparkSession
    with ScratchTables(spark) as scratch, ScratchTables(spark) as checkpoints:
        tokenised_df = scratch.add(posts_df.select("post_id", "tokens"))
        docs_df = checkpoints.advance(
            _initialize_topics(tokenised_df, stop_words, topics)
        )
        perplexity = math.inf
        while True:
            counts_df = checkpoints.add(_count_words(docs_df, topics))
            docs_df = checkpoints.advance(
                _update_topic_distributions(docs_df, counts_df, topics)
            )
            prev_perplexity, (token_count, perplexity, baseline) = (
                perplexity,
                _compute_perplexities(docs_df),
            )
            if not token_count or perplexity > prev_perplexity * (
                1 - CONVERGENCE_TOLERANCE
            ):
                break

        labels = _get_top_words(checkpoints.add(_count_words(docs_df, topics)), topics)
        assignments_df = docs_df.selectExpr(
            "post_id",
            "int(array_position(shares, array_max(shares))) - 1 AS topic_no",
            "array_max(shares) AS topic_share",
        ).withColumn("topic_words", F.get(F.lit(labels), "topic_no"))
        result_df = materialize(
            tokenised_df.select("post_id").join(assignments_df, "post_id", "left")
        )
    return (
        result_df,
        Evaluation(
            "perplexity", "one topic", token_count or 0, perplexity, baseline
        ).logged(),
    )


def _sum_per_topic(values: Column, topics: int) -> Column:
    return F.array(
        *[F.coalesce(F.sum(values[topic]), F.lit(0.0)) for topic in range(topics)]
    )


def _initialize_topics(
    tokenised_df: DataFrame, stop_words: Sequence[str], topics: int
) -> DataFrame:
    """Build each post's ``bag`` of words and one-hot ``shares`` for a hash-assigned topic."""
    initial_topic = F.pmod(F.xxhash64("post_id", F.lit(SEED)), F.lit(topics))
    return (
        explode_terms(tokenised_df, stop_words, "post_id")
        .groupBy("post_id", "term")
        .agg(F.count("*").alias("uses"))
        .groupBy("post_id")
        .agg(F.collect_list(F.struct("term", "uses")).alias("bag"))
        .withColumn(
            "shares",
            F.array(
                *[(initial_topic == topic).cast("double") for topic in range(topics)]
            ),
        )
    )


def _count_words(docs_df: DataFrame, topics: int) -> DataFrame:
    """M-step: compute each term's weighted counts (``in_topics``) and total (``in_forum``)."""
    weighted_counts = F.array(
        *[F.col("uses") * F.col("shares")[topic] for topic in range(topics)]
    )
    return (
        docs_df.select("shares", F.inline("bag"))
        .groupBy("term")
        .agg(
            _sum_per_topic(weighted_counts, topics).alias("in_topics"),
            F.sum("uses").alias("in_forum"),
        )
    )


def _compute_topic_sizes(counts_df: DataFrame, topics: int) -> list[float]:
    return counts_df.agg(_sum_per_topic(F.col("in_topics"), topics)).first()[0]


def _update_topic_distributions(
    docs_df: DataFrame, counts_df: DataFrame, topics: int
) -> DataFrame:
    """E-step: update each post's ``shares`` and the log-likelihoods of its ``tested`` tokens."""
    topic_sizes = _compute_topic_sizes(counts_df, topics)
    term_count = F.col("uses")
    doc_length = F.col("length")
    corpus_prob = F.try_divide(
        F.nullif(F.col("in_forum") - term_count, F.lit(0)),
        sum(topic_sizes) - doc_length,
    )

    def compute_log_likelihood(topic: int) -> Column:
        topic_weight = F.col("shares")[topic]
        leave_one_out_count = F.greatest(
            F.col("in_topics")[topic] - term_count * topic_weight, F.lit(0)
        )
        topic_term_prob = leave_one_out_count / F.greatest(
            topic_sizes[topic] - doc_length * topic_weight, F.lit(1)
        )
        return term_count * F.log(
            (1 - SMOOTHING) * topic_term_prob + SMOOTHING * corpus_prob
        )

    min_size = MIN_TOPIC_SIZE * sum(topic_sizes) / topics
    log_priors = F.lit(
        [
            math.log(size / sum(topic_sizes)) if size > min_size else -math.inf
            for size in topic_sizes
        ]
    )
    return (
        docs_df.withColumn(
            "length", F.expr("aggregate(bag.uses, 0L, (total, uses) -> total + uses)")
        )
        .select("post_id", "shares", "length", F.inline("bag"))
        .join(counts_df, "term")
        .groupBy("post_id")
        .agg(
            F.collect_list(F.struct("term", "uses")).alias("bag"),
            _sum_per_topic(
                F.array(*map(compute_log_likelihood, range(topics))), topics
            ).alias("fits"),
            F.sum(term_count * F.log(corpus_prob)).alias("plain_fit"),
            F.sum(F.when(corpus_prob.isNotNull(), term_count)).alias("tested"),
        )
        .withColumn(
            "fits",
            F.zip_with(
                "fits",
                log_priors,
                lambda log_likelihood, log_prior: log_likelihood + log_prior,
            ),
        )
        .withColumn(
            "odds", F.expr("transform(fits, fit -> exp(fit - array_max(fits)))")
        )
        .withColumn(
            "total", F.expr("aggregate(odds, 0D, (total, part) -> total + part)")
        )
        .selectExpr(
            *("post_id", "bag", "plain_fit", "tested"),
            "transform(odds, part -> part / total) AS shares",
            "array_max(fits) + ln(total) AS fit",
        )
    )


def _compute_perplexities(
    docs_df: DataFrame,
) -> tuple[int | None, float | None, float | None]:
    perplexity_exprs = [
        f"exp(-sum({col_name}) / sum(tested))" for col_name in ("fit", "plain_fit")
    ]
    return tuple(docs_df.selectExpr("sum(tested)", *perplexity_exprs).first())


def _get_top_words(counts_df: DataFrame, topics: int) -> list[str]:
    """Return each topic's top words, ranked by count times log lift over the whole corpus."""
    topic_sizes = _compute_topic_sizes(counts_df, topics)
    lift = (
        F.col("uses")
        / F.get(F.lit(topic_sizes), "topic_no")
        / (F.col("in_forum") / sum(topic_sizes))
    )
    topic_terms_df = counts_df.select(
        "*", F.posexplode("in_topics").alias("topic_no", "uses")
    )
    order_by = [(F.col("uses") * F.log(lift)).desc(), F.desc("uses"), "term"]
    top_terms_df = top_n_per_group(
        topic_terms_df.filter("uses > 0"),
        ["topic_no"],
        order_by,
        TOP_WORDS_PER_TOPIC,
        "place",
    )
    ranked_rows = sorted(top_terms_df.select("place", "topic_no", "term").collect())
    return [
        ", ".join(term for _, topic_no, term in ranked_rows if topic_no == topic)
        for topic in range(topics)
    ]
