"""User session analytics. A session ID can be shared by multiple users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.jobs.activity.events import deduplicate_events
from tallyflow.jobs.activity.usage import event_count_aggregates
from tallyflow.operators.components import connected_components
from tallyflow.operators.relate import join_dimension
from tallyflow.plans.staging import materialize


def _find_shared_sessions(user_sessions: DataFrame) -> DataFrame:
    """Return sessions with multiple users, with the minimum user ID as ``lowest_user``."""
    return (
        user_sessions.groupBy("session_id")
        .agg(
            F.min("user_id").alias("lowest_user"),
            F.max("user_id").alias("highest_user"),
        )
        .filter("lowest_user != highest_user")
        .drop("highest_user")
    )


def aggregate_user_sessions(logs: DataFrame) -> DataFrame:
    """Aggregate events by user and session ID, flagging sessions shared with another user."""
    sessions = materialize(
        deduplicate_events(logs.dropna(subset=["user_id", "session_id"]))
        .groupBy("user_id", "session_id")
        .agg(
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("ended_at"),
            *event_count_aggregates(),
            F.count_distinct("content_id").alias("content_items"),
        )
    )
    joined = join_dimension(sessions, _find_shared_sessions(sessions), ["session_id"])
    return joined.selectExpr(*sessions.columns, "lowest_user IS NOT NULL AS is_shared")


def find_connected_user_groups(logs: DataFrame) -> DataFrame:
    """Group users connected by shared sessions and return each user's group ID and size.

    The group ID is the minimum user ID in the connected component. Edges link each user to the
    session's minimum user ID rather than to every other user, so the edge count stays linear in
    the number of rows.
    """
    user_sessions = logs.filter("user_id IS NOT NULL AND session_id != ''").select(
        "user_id", "session_id"
    )
    edges = join_dimension(
        user_sessions, _find_shared_sessions(user_sessions), ["session_id"], "inner"
    )
    components = connected_components(
        edges.selectExpr("user_id AS one", "lowest_user AS other")
    )
    group_sizes = components.groupBy("component").agg(F.count("*").alias("group_size"))
    user_groups = join_dimension(
        components, group_sizes, ["component"]
    ).withColumnRenamed("node", "user_id")
    users = logs.select("user_id").dropna().distinct()
    return users.join(user_groups, "user_id", "left").selectExpr(
        "user_id",
        "coalesce(component, user_id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )
