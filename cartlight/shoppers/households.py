"""Group accounts that are linked by shared sessions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlight.operators.graphs import connected_components
from cartlight.operators.joins import salted_join


def linked_accounts(events: DataFrame) -> DataFrame:
    """Return each user's `group_id` (lowest user id in its connected component) and `group_size`.

    Users in a session are linked only to that session's lowest user id, so the edge count is linear
    rather than quadratic in the number of users per session.
    """
    sessions = events.filter(F.col("user_session").isNotNull()).select(
        "user_session", "user_id"
    )
    session_users = sessions.distinct()
    shared_sessions = (
        session_users.groupBy("user_session")
        .agg(F.min("user_id").alias("lowest"), F.count("*").alias("users"))
        .filter(F.col("users") > 1)
    )
    edges = salted_join(session_users, shared_sessions, ["user_session"]).select(
        "user_id", "lowest"
    )

    components = connected_components(edges).toDF("user_id", "group_id")
    group_sizes = components.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return (
        events.select("user_id")
        .distinct()
        .join(salted_join(components, group_sizes, ["group_id"]), "user_id", "left")
        .select(
            "user_id",
            F.coalesce("group_id", "user_id").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )
