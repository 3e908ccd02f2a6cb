"""Collaborative filtering with a multinomial mixture model.

Each cluster is a probability distribution of plays over items. Clusters are fitted by expectation
maximisation (EM), as in Breese, Heckerman and Kadie, "Empirical analysis of predictive algorithms
for collaborative filtering" (1998). Each cluster ranks all items, and a user is recommended the top
unplayed items of their most likely cluster. No item-item or user-user pairs are generated, so
training and scoring both scale linearly with the number of plays.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.times import utc_date
from tallyflow.jobs.activity.events import event_day, is_action, parse_valid_logs
from tallyflow.jobs.evaluation import Evaluation
from tallyflow.operators.ranking import add_global_rank, top_n_per_group, top_n_rows
from tallyflow.operators.relate import join_dimension, union_by_name
from tallyflow.plans.staging import materialize

RECOMMENDATIONS_PER_USER = 5
HOLDOUT_DAYS = 3

NUM_CLUSTERS = 16
# EM stops when an iteration improves the mean log-likelihood per play by less than this.
CONVERGENCE_TOLERANCE = 0.01
# Add this fraction of each item's listener count to every cluster to avoid zero probabilities.
SMOOTHING = 0.005

# The popularity baseline ranks by listener count only. Its id follows the cluster ranking ids.
POPULARITY_RANKING_ID = NUM_CLUSTERS
RANKS_PER_TASK = 10_000

INTERACTION_KEY = ("user_id", "content_id")


def recommend(logs: DataFrame) -> tuple[DataFrame, Evaluation]:
    """Recommend unplayed items to each user and evaluate on the latest three days of plays."""
    plays = parse_valid_logs(
        logs.filter(is_action("play")).dropna(subset=INTERACTION_KEY)
    )
    latest_days = plays.select(event_day()).distinct().orderBy(F.desc("event_day"))
    holdout_start = latest_days.limit(HOLDOUT_DAYS).agg(F.min("event_day")).scalar()
    interactions = materialize(
        plays.groupBy(*INTERACTION_KEY)
        .agg(F.min("event_time").alias("found_at"))
        .select(
            *INTERACTION_KEY, (utc_date("found_at") >= holdout_start).alias("held_out")
        )
    )
    train_df = interactions.filter("NOT held_out").drop("held_out")

    ranked_items = materialize(_rank_unplayed_items(train_df, *_fit_clusters(train_df)))
    recommendations = ranked_items.filter(F.col("chart") != POPULARITY_RANKING_ID)
    evaluation = _evaluate_hit_rate(
        interactions.filter("held_out"),
        interactions.filter("NOT held_out"),
        ranked_items,
    )
    return recommendations.select("user_id", "item_rank", "content_id"), evaluation


def _sum_per_cluster(col_name: str) -> Column:
    sums = [
        F.coalesce(F.sum(F.col(col_name)[cluster]), F.lit(0.0))
        for cluster in range(NUM_CLUSTERS)
    ]
    return F.array(*sums).alias(col_name)


def _fit_clusters(train_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Run EM and return user memberships (``shares``) and each item's listeners per cluster."""
    item_stats = _aggregate_item_listeners(train_df, _initialize_clusters(train_df))
    log_likelihood = -math.inf
    while True:
        memberships = _update_user_memberships(train_df, item_stats)
        item_stats = _aggregate_item_listeners(train_df, memberships)
        prev_log_likelihood, (log_likelihood,) = (
            log_likelihood,
            memberships.agg(F.sum("fit") / F.sum("played")).first(),
        )
        if (
            log_likelihood is None
            or log_likelihood - prev_log_likelihood < CONVERGENCE_TOLERANCE
        ):
            return memberships, item_stats


def _initialize_clusters(train_df: DataFrame) -> DataFrame:
    """Seed each cluster with a top item, weighting rarer seeds higher as more informative."""
    order_by = [F.desc("count"), "content_id"]
    seed_items = top_n_rows(
        train_df.groupBy("content_id").count(), order_by, NUM_CLUSTERS, "place"
    ).selectExpr(
        "content_id",
        f"transform(sequence(1, {NUM_CLUSTERS}), n -> IF(n = place, 1 / count, 0)) AS odds",
    )
    seed_interactions = train_df.join(F.broadcast(seed_items), "content_id")
    return _normalize_memberships(
        seed_interactions.groupBy("user_id").agg(_sum_per_cluster("odds"))
    )


def _aggregate_item_listeners(train_df: DataFrame, memberships: DataFrame) -> DataFrame:
    return materialize(
        join_dimension(train_df, memberships, ["user_id"])
        .groupBy("content_id")
        .agg(F.count("*").alias("listeners"), _sum_per_cluster("shares"))
    )


def _update_user_memberships(train_df: DataFrame, item_stats: DataFrame) -> DataFrame:
    """Run the E-step: weight each cluster by its size and the likelihood of the user's plays."""
    smoothed_counts = item_stats.selectExpr(
        "content_id",
        f"transform(shares, share -> share + {SMOOTHING} * listeners) AS plays",
    )
    cluster_sizes = F.lit(smoothed_counts.agg(_sum_per_cluster("plays")).first().plays)
    log_probs = F.zip_with(
        "plays", cluster_sizes, lambda plays, size: F.log(plays / size)
    )
    weights = F.zip_with(
        "fit",
        cluster_sizes,
        lambda log_prob, size: size * F.exp(log_prob - F.array_max("fit")),
    )
    return _normalize_memberships(
        join_dimension(
            train_df,
            smoothed_counts.select("content_id", log_probs.alias("fit")),
            ["content_id"],
        )
        .groupBy("user_id")
        .agg(F.count("*").alias("played"), _sum_per_cluster("fit"))
        .select(
            "user_id", "played", weights.alias("odds"), F.array_max("fit").alias("fit")
        )
    )


def _normalize_memberships(user_weights: DataFrame) -> DataFrame:
    return materialize(
        user_weights.withColumn(
            "total", F.expr("aggregate(odds, 0D, (total, part) -> total + part)")
        )
        .withColumn("shares", F.expr("transform(odds, part -> part / total)"))
        .drop("odds", "total")
    )


def _rank_unplayed_items(
    train_df: DataFrame, memberships: DataFrame, item_stats: DataFrame
) -> DataFrame:
    """Return each user's top unplayed items under their cluster's ranking and the baseline.

    For a user with n played items, only the top n + 5 items of a ranking need to be considered.
    """
    item_scores = item_stats.selectExpr(
        "content_id",
        "listeners",
        "posexplode(shares || array(double(listeners))) AS (chart, fans)",
    )
    # All rankings share one global rank; each occupies a contiguous range with one rank per item.
    order_by = ["chart", F.desc("fans"), F.desc("listeners"), "content_id"]
    rankings = add_global_rank(item_scores, order_by, "place").select(
        "place", "content_id"
    )
    num_items = item_stats.count()

    best_cluster_sql = "array_position(shares, array_max(shares)) - 1"
    candidate_ranks = (
        memberships.withColumn(
            "chart",
            F.expr(f"explode(array({best_cluster_sql}, {POPULARITY_RANKING_ID}))"),
        )
        .selectExpr(
            "user_id",
            "chart",
            f"chart * {num_items} + 1 AS first",
            f"chart * {num_items} + least(played + {RECOMMENDATIONS_PER_USER}, {num_items}) AS last",
        )
        .withColumn(
            "first", F.expr(f"explode(sequence(first, last, {RANKS_PER_TASK}))")
        )
        .withColumn("last", F.expr(f"least(last, first + {RANKS_PER_TASK - 1})"))
        .repartition("user_id", "first")
        .selectExpr("user_id", "chart", "explode(sequence(first, last)) AS place")
    )
    unplayed_items = join_dimension(candidate_ranks, rankings, ["place"]).join(
        train_df, list(INTERACTION_KEY), "left_anti"
    )
    return top_n_per_group(
        unplayed_items,
        ["user_id", "chart"],
        ["place"],
        RECOMMENDATIONS_PER_USER,
        "item_rank",
    )


def _evaluate_hit_rate(
    holdout_df: DataFrame, train_df: DataFrame, ranked_items: DataFrame
) -> Evaluation:
    """Compute model and baseline hit rates over users in both the training and holdout sets.

    A user counts as a hit if at least one of their held-out items was recommended.
    """
    hit_stats = (
        union_by_name(
            [holdout_df.join(ranked_items, list(INTERACTION_KEY), "left"), train_df]
        )
        .groupBy("user_id")
        .agg(
            F.expr("any(held_out) AND any(NOT held_out) AS is_tested"),
            F.expr(f"sign(count_if(chart != {POPULARITY_RANKING_ID})) AS model"),
            F.expr(f"sign(count_if(chart = {POPULARITY_RANKING_ID})) AS baseline"),
        )
        .filter("is_tested")
        .selectExpr("count(*)", "avg(model)", "avg(baseline)")
    )
    return Evaluation(
        "hit share", "the most popular items", *hit_stats.first()
    ).logged()
