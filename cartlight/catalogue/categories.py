"""Rollups over the category hierarchy defined by dot-separated category codes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlight.functions.events import purchase_cents, event_type_count_aggs
from cartlight.functions.numbers import from_cents
from cartlight.operators.filters import filter_known_values

_NODE_KEYS = ["category_path", "depth"]


def category_tree_totals(events: DataFrame) -> DataFrame:
    """Aggregate distinct users and products, funnel counts and revenue per known category path.

    An event in `a.b.c` counts towards `a`, `a.b` and `a.b.c`. Events are pre-aggregated per code
    before being exploded to the code's ancestors.
    """
    events = filter_known_values(events, "category_code")
    category_users = _explode_category_paths(
        events.select("category_code", "user_id").distinct()
    )
    product_totals = _explode_category_paths(
        events.groupBy("category_code", "product_id").agg(
            *event_type_count_aggs(), F.sum(purchase_cents()).alias("cents")
        )
    )
    user_counts = category_users.groupBy(_NODE_KEYS).agg(
        F.count_distinct("user_id").alias("users")
    )
    totals = product_totals.groupBy(_NODE_KEYS).agg(
        F.count_distinct("product_id").alias("products"),
        F.sum("view_count").alias("views"),
        F.sum("cart_count").alias("carts"),
        F.sum("purchase_count").alias("purchases"),
        from_cents(F.sum("cents")).alias("revenue"),
    )
    return user_counts.join(totals, _NODE_KEYS)


def _explode_category_paths(df: DataFrame) -> DataFrame:
    levels = F.split("category_code", r"\.")
    return df.withColumn(
        "depth", F.explode(F.sequence(F.lit(1), F.size(levels)))
    ).withColumn("category_path", F.array_join(F.slice(levels, 1, F.col("depth")), "."))
