"""Rank users by purchase probability, breaking ties by ascending user id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlight.operators.ranking import RANK_COLUMN, top_k, with_positions
from cartlight.prediction.model import PROBABILITY_COLUMN

DEFAULT_TOP_K = 10


def top_predicted_users(predictions: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top `k` users by purchase probability, with their probability and `rank`."""
    return top_k(
        predictions.select("user_id", PROBABILITY_COLUMN),
        k,
        by=PROBABILITY_COLUMN,
        key="user_id",
    )


def with_top_rank(predictions: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Add `top_rank`, which is null for users outside the top `k`."""
    top_users = top_predicted_users(predictions, k).select(
        "user_id", F.col(RANK_COLUMN).alias("top_rank")
    )
    return predictions.join(F.broadcast(top_users), "user_id", "left")


def with_rank_and_decile(predictions: DataFrame) -> DataFrame:
    """Add each user's 1-based `rank` and `decile` (1 to 10)."""
    ranked = with_positions(
        predictions, [F.desc(PROBABILITY_COLUMN), "user_id"], RANK_COLUMN
    )
    user_count = ranked.agg(F.count("*")).scalar()
    return ranked.withColumn(
        "decile", (F.floor((F.col(RANK_COLUMN) - 1) * 10 / user_count) + 1).cast("int")
    )


def with_chart_labels(top_users: DataFrame) -> DataFrame:
    """Add chart labels: the id's last six characters, and the probability to three decimals."""
    short_id = F.right(F.col("user_id").cast("string"), F.lit(6))
    return top_users.withColumns(
        {
            "display_id": F.concat(F.lit("User "), short_id),
            "probability_text": F.format_string("%.3f", PROBABILITY_COLUMN),
        }
    )
