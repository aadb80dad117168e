"""Product recommendations from a mixture model of category affinities.

A user picks a category by personal affinity, then a product by its popularity in that category::

    score(user, product) = P(category | user) * P(product | category)

Both factors are estimated from the interaction strengths. A user's affinities are smoothed towards
a global prior, so a sparse history falls back on best sellers and every product has a score.

All users rank the products of one category in the same order. A user's best unseen products are
therefore near the top of their own categories' rankings or of the global ranking, and scoring only
those gives exact results at a cost linear in the number of interactions. Matrix factorisation would
have to score every user against every product.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlight.features.interactions import PAIR_KEYS
from cartlight.functions.events import (
    FUNNEL_TYPES,
    format_category_id,
    event_weight,
    is_event_type,
)
from cartlight.operators.joins import salted_join
from cartlight.operators.ranking import RANK_COLUMN, top_k_per_group, with_positions
from cartlight.workspace import materialize

# Interest is stored as integer hundredths so that sums do not depend on row order.
INTEREST_SCALE = 100

# Weight of the global prior, equivalent to about a dozen products viewed by the user.
GLOBAL_INTEREST = 10 * INTEREST_SCALE

PRODUCTS_PER_PAGE = 16
_GLOBAL_LIST_KEY = "whole shop"


def product_interests(events: DataFrame) -> DataFrame:
    """Return `interest` and category for each user-product pair with a positive interaction score.

    Interest is the log-scaled score, so that heavy repeat viewing does not dominate.
    """
    interest = F.rint(INTEREST_SCALE * F.log1p(F.sum(event_weight()))).cast("long")
    return (
        events.filter(is_event_type(*FUNNEL_TYPES))
        .groupBy(*PAIR_KEYS)
        .agg(interest.alias("interest"), F.max("category_id").alias("category_id"))
    )


def recommend_products(
    events: DataFrame, k: int = 10, prior_weight: int = GLOBAL_INTEREST
) -> DataFrame:
    """Return each user's top `k` products, with `rank`, excluding those they showed interest in.

    A product that has had several categories is assigned to the highest category id.
    """
    interests = materialize(product_interests(events))
    products = interests.groupBy("product_id").agg(
        F.sum("interest").alias("appeal"),
        format_category_id(F.max("category_id")).alias("category"),
    )
    sort_order = ["list", F.desc("appeal"), "product_id"]
    rankings = with_positions(
        _explode_category_and_global_lists(products), sort_order, "place"
    )
    scores = (
        _score_candidates(
            _compute_user_affinities(interests, products, rankings, k, prior_weight),
            rankings,
        )
        .groupBy(*PAIR_KEYS)
        .agg(F.max("score").alias("score"))
        .join(interests, list(PAIR_KEYS), "left_anti")
    )
    top_products = top_k_per_group(scores, ["user_id"], k, by="score", key="product_id")
    return top_products.select("user_id", RANK_COLUMN, "product_id", "score")


def _explode_category_and_global_lists(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "list", F.explode(F.array("category", F.lit(_GLOBAL_LIST_KEY)))
    )


def _compute_user_affinities(
    interests: DataFrame,
    products: DataFrame,
    rankings: DataFrame,
    k: int,
    prior_weight: int,
) -> DataFrame:
    """Return, per user and ranking, the position range to score and the `appeal` multiplier `factor`.

    The range is wide enough for `k` unseen products even if it includes every product the user has
    seen in that ranking. The global ranking contributes only the smoothing term, which is the full
    score in a category the user has no history in. The window runs over one row per category.
    """
    ranking_stats = rankings.groupBy("list").agg(
        F.min("place").alias("first"),
        F.max("place").alias("end"),
        F.sum("appeal").alias("total"),
    )
    user_list_stats = materialize(
        _explode_category_and_global_lists(
            salted_join(interests, products, ["product_id"])
        )
        .groupBy("user_id", "list")
        .agg(F.sum("interest").alias("interest"), F.count("*").alias("known"))
        .withColumn("user_total", F.max("interest").over(Window.partitionBy("user_id")))
    )
    user_term = F.when(F.col("list") == _GLOBAL_LIST_KEY, 0).otherwise(
        F.col("interest") / F.col("total")
    )
    smoothing_term = prior_weight / interests.agg(F.sum("interest")).scalar()
    return salted_join(user_list_stats, ranking_stats, ["list"]).select(
        "user_id",
        "first",
        F.least("end", F.col("first") + F.col("known") + (k - 1)).alias("last"),
        ((user_term + smoothing_term) / (F.col("user_total") + prior_weight)).alias(
            "factor"
        ),
    )


def _score_candidates(affinities: DataFrame, rankings: DataFrame) -> DataFrame:
    """Score the products in each position range, fetching them by page to keep the join small."""

    def page_index(position_col: str) -> Column:
        return F.floor(F.col(position_col) / PRODUCTS_PER_PAGE)

    product_pages = rankings.groupBy(page_index("place").alias("shelf")).agg(
        F.collect_list(F.struct("place", "product_id", "appeal")).alias("products")
    )
    page_indices = F.explode(F.sequence(page_index("first"), page_index("last")))
    requested_pages = materialize(affinities).withColumn("shelf", page_indices)
    return (
        salted_join(requested_pages, product_pages, ["shelf"])
        .select("user_id", "first", "last", "factor", F.inline("products"))
        .filter(F.col("place").between(F.col("first"), F.col("last")))
        .select(*PAIR_KEYS, (F.col("factor") * F.col("appeal")).alias("score"))
    )
