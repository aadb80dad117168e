"""Small, chart-ready summaries of the feature tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlight.functions.events import FUNNEL_TYPES, TYPE_COUNT_COLUMNS
from cartlight.functions.numbers import total
from cartlight.operators.distributions import density_curve, histogram
from cartlight.operators.merge import union_batches
from cartlight.operators.quantiles import exact_quantiles
from cartlight.operators.ranking import RANK_COLUMN, top_k
from cartlight.workspace import materialize

# Default segments for stored users without a score and for users not in the store, respectively.
UNKNOWN_SEGMENT = "Unknown"
NEW_SEGMENT = "New"

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
WHISKER_IQR_MULTIPLIER = 1.5


def user_summary(documents: DataFrame) -> DataFrame:
    """Select each user's activity status, spend and segment. Only these nested fields are read."""
    return documents.select(
        "user_id",
        "rfm_metrics.activity_status",
        "basic_metrics.total_spent",
        F.coalesce("rfm_metrics.rfm_score.segment", F.lit(UNKNOWN_SEGMENT)).alias(
            "rfm_segment"
        ),
    )


def activity_status_share(documents: DataFrame) -> DataFrame:
    """Return the count and percentage of users per activity status, excluding null statuses."""
    counts = (
        user_summary(documents)
        .filter(F.col("activity_status").isNotNull())
        .groupBy("activity_status")
        .agg(F.count("*").alias("users"))
    )
    total_users = counts.agg(F.sum("users")).scalar()
    return counts.withColumn("pct", F.round(100 * F.col("users") / total_users, 1))


def spend_histogram(documents: DataFrame, bins: int = 20) -> DataFrame:
    """Return a histogram of total spend per user, including users with zero spend."""
    return histogram(user_summary(documents), "total_spent", bins, "users")


def rfm_segment_counts(documents: DataFrame) -> DataFrame:
    """Count the users in each stored RFM segment."""
    segment = F.col("rfm_segment").alias("segment")
    return user_summary(documents).groupBy(segment).agg(F.count("*").alias("users"))


def top_viewed_products(products: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` products by view count."""
    return top_k(
        products.select("product_id", "view_count"),
        k,
        by="view_count",
        key="product_id",
    )


def top_cart_rate_products(
    products: DataFrame, min_views: int = 100, k: int = 10
) -> DataFrame:
    """Return the top `k` products by cart rate among those with more than `min_views` views."""
    eligible_products = products.filter(F.col("view_count") > min_views)
    rates = eligible_products.select(
        "product_id", "view_count", "cart_count", "cart_rate"
    )
    return top_k(rates, k, by="cart_rate", key="product_id")


def largest_categories(products: DataFrame, k: int = 8) -> DataFrame:
    """Return the top `k` category codes by product count, including 'unknown' but not null."""
    product_counts = (
        products.filter(F.col("category_code").isNotNull())
        .groupBy("category_code")
        .agg(F.count("*").alias("products"))
    )
    return top_k(product_counts, k, by="products", key="category_code")


def category_price_box(products: DataFrame, k: int = 8) -> DataFrame:
    """Compute box plot statistics for product prices in the `k` largest categories.

    Whiskers extend to the most extreme prices within 1.5 interquartile ranges of the box, and
    prices beyond them are outliers. Both broadcast tables have at most `k` rows.
    """
    products = materialize(products.select("category_code", "price"))
    top_categories = largest_categories(products, k).drop(RANK_COLUMN)
    category_prices = products.join(F.broadcast(top_categories), "category_code")
    quartiles = exact_quantiles(category_prices, ["category_code"], "price", QUARTILES)

    price = F.col("price")
    max_whisker_length = WHISKER_IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    is_inlier = price.between(
        F.col("q1") - max_whisker_length, F.col("q3") + max_whisker_length
    )
    return (
        category_prices.join(F.broadcast(quartiles), "category_code", "left")
        .groupBy("category_code", "products", *QUARTILES)
        .agg(
            F.min(F.when(is_inlier, price)).alias("whisker_low"),
            F.max(F.when(is_inlier, price)).alias("whisker_high"),
            F.count_if(~is_inlier).alias("outliers"),
        )
    )


def interaction_totals(pairs: DataFrame) -> DataFrame:
    """Return total views, carts and purchases in the interaction table, one row per event type."""
    labels = [event_type.capitalize() for event_type in FUNNEL_TYPES]
    totals = pairs.agg(*map(total, TYPE_COUNT_COLUMNS)).toDF(*labels)
    return totals.unpivot([], labels, "event_type", "events")


def products_per_user(pairs: DataFrame, bins: int = 30) -> DataFrame:
    """Return a histogram of distinct products per user."""
    return histogram(_count_pairs_by_key(pairs, "user_id"), "value", bins, "users")


def users_per_product(pairs: DataFrame, bins: int = 30) -> DataFrame:
    """Return a histogram of distinct users per product."""
    return histogram(
        _count_pairs_by_key(pairs, "product_id"), "value", bins, "products"
    )


def density_curves(
    documents: DataFrame, pairs: DataFrame, points: int = 200
) -> DataFrame:
    """Compute kernel density estimates for spend, products per user and users per product."""
    series = {
        "total_spent": user_summary(documents).select(
            F.col("total_spent").alias("value")
        ),
        "products_per_user": _count_pairs_by_key(pairs, "user_id"),
        "users_per_product": _count_pairs_by_key(pairs, "product_id"),
    }
    return union_batches(
        density_curve(values, "value", points).select(F.lit(name).alias("series"), "*")
        for name, values in series.items()
    )


def _count_pairs_by_key(pairs: DataFrame, key: str) -> DataFrame:
    return pairs.groupBy(key).agg(F.count("*").alias("value"))
