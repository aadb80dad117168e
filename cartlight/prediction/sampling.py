"""Train/test splitting and class weighting for labelled users."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlight.defaults import SEED
from cartlight.functions.numbers import deterministic_uniform

TRAIN, TEST = "train", "test"


def train_test_split(
    users: DataFrame, test_fraction: float = 0.25, seed: int = SEED
) -> DataFrame:
    """Add an unstratified `split` that depends only on the user id and the seed."""
    is_test = deterministic_uniform("user_id", "split", seed) < test_fraction
    return users.withColumn("split", F.when(is_test, TEST).otherwise(TRAIN))


def in_split(split_name: str) -> Column:
    """Return a predicate that matches users in the given split."""
    return F.col("split") == split_name


def count_users_by_class(train: DataFrame) -> dict[int, int]:
    """Return the user count per label, omitting labels with no users."""
    return dict(train.groupBy("label").count().collect())


def balanced_weight(class_counts: dict[int, int]) -> Column:
    """Return weights that give each class the same total and sum to the number of users."""
    weights = (
        F.when(
            F.col("label") == label,
            sum(class_counts.values()) / (len(class_counts) * count),
        )
        for label, count in class_counts.items()
    )
    return F.coalesce(*weights, F.lit(None).cast("double"))


def with_balanced_class_weights(users: DataFrame) -> DataFrame:
    """Add a balanced class `weight` computed from training users only. Test users get null."""
    weight = balanced_weight(count_users_by_class(users.filter(in_split(TRAIN))))
    return users.withColumn("weight", F.when(in_split(TRAIN), weight))
