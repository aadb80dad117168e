"""Frequent itemset mining over the categories each user interacted with."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlight.operators.filters import filter_known_values
from cartlight.operators.joins import salted_join
from cartlight.workspace import materialize, create_small_df

_ITEMSET_SCHEMA = "categories array<string>, size int, users long, support double"


def frequent_category_sets(
    events: DataFrame, min_support: float = 0.02, min_users: int = 20
) -> DataFrame:
    """Return the itemsets of known category codes that meet both `min_users` and `min_support`.

    Users with no known code are excluded from the support denominator. Infrequent codes cannot be
    part of a frequent itemset and are pruned before FP-growth, which keeps the baskets small.
    """
    user_categories = (
        filter_known_values(events, "category_code")
        .select("user_id", "category_code")
        .distinct()
    )
    user_categories = materialize(user_categories)
    user_count = user_categories.select("user_id").distinct().count()
    min_count = max(min_users, math.ceil(Fraction(str(min_support)) * user_count))

    frequent_categories = (
        user_categories.groupBy("category_code")
        .count()
        .filter(F.col("count") >= min_count)
    )
    baskets = materialize(
        salted_join(
            user_categories, frequent_categories, ["category_code"], "left_semi"
        )
        .groupBy("user_id")
        .agg(F.collect_list("category_code").alias("items"))
    )
    if not (basket_count := baskets.count()):
        return create_small_df(events.sparkSession, [], _ITEMSET_SCHEMA)

    # MLlib uses ceil(minSupport * basket_count); subtracting 0.5 makes that exactly min_count.
    itemsets = (
        FPGrowth(minSupport=(min_count - 0.5) / basket_count).fit(baskets).freqItemsets
    )
    return itemsets.select(
        F.sort_array("items").alias("categories"),
        F.size("items").alias("size"),
        F.col("freq").alias("users"),
        (F.col("freq") / user_count).alias("support"),
    )
