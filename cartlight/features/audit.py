"""Data quality and referential integrity checks for the stored feature tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlight.features.users import add_rfm_scores
from cartlight.functions.events import interaction_score
from cartlight.functions.numbers import safe_divide, total
from cartlight.operators.merge import union_batches

RATE_TOLERANCE = 1e-9

# Stored percentages are rounded to two decimals, so each may be off by up to 0.005.
PERCENT_TOLERANCE = 0.00501


def audit_store(
    documents: DataFrame, products: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Return the number of `checked` and `failed` rows for each data quality `rule`.

    Rows that lack a rule's inputs are not checked. Upserts retain unmatched rows, so over time a
    store accumulates rows computed with outdated logic, and orphaned pairs whose user or product
    is missing.
    """
    users = documents.select("rfm_metrics.*", "category_preferences", "time_patterns")
    user_rules = {
        "user has an RFM score": F.col("rfm_score").isNotNull(),
        "RFM score follows the thresholds": F.col("rfm_score.combined")
        == F.col("combined"),
        "category preferences sum to 100": _sums_to_100("category_preferences"),
        "time patterns sum to 100": _sums_to_100("time_patterns"),
    }
    rate_error = F.greatest(
        F.abs(F.col("cart_rate") - safe_divide("cart_count", "view_count")),
        F.abs(F.col("purchase_rate") - safe_divide("purchase_count", "cart_count")),
    )
    is_score_valid = F.col("interaction_score") == interaction_score()
    return union_batches(
        [
            _count_rule_violations(add_rfm_scores(users), user_rules),
            _count_rule_violations(
                products,
                {"product rates follow the counts": rate_error <= RATE_TOLERANCE},
            ),
            _count_rule_violations(
                pairs, {"pair score follows the counts": is_score_valid}
            ),
            _check_referential_integrity(
                pairs, documents, "user_id", "user of the pair is stored"
            ),
            _check_referential_integrity(
                pairs, products, "product_id", "product of the pair is stored"
            ),
        ]
    )


def _sums_to_100(map_column: str) -> Column:
    """Check that the map values sum to 100. Null if they sum to 0, as when all events are unscored."""
    percent_sum = F.aggregate(
        F.array_compact(F.map_values(map_column)), F.lit(0.0), lambda acc, x: acc + x
    )
    return F.when(
        percent_sum != 0,
        F.abs(percent_sum - 100) <= PERCENT_TOLERANCE * F.size(map_column),
    )


def _check_referential_integrity(
    pairs: DataFrame, parent_table: DataFrame, key: str, rule: str
) -> DataFrame:
    """Count pairs whose `key` is missing from `parent_table`, pre-aggregating to avoid join skew."""
    parent_keys = parent_table.select(key, F.lit(True).alias("stored"))
    counts = pairs.groupBy(key).count().join(parent_keys, key, "left")
    return _count_rule_violations(
        counts, {rule: F.col("stored").isNotNull()}, weight=F.col("count")
    )


def _count_rule_violations(
    df: DataFrame, rules: Mapping[str, Column], weight: Column | int = 1
) -> DataFrame:
    """Count checked and failed rows for all rules in one pass, skipping null rule results."""
    rule_results = (
        F.struct(
            F.lit(rule).alias("rule"),
            total(F.when(condition.isNotNull(), weight)).alias("checked"),
            total(F.when(~condition, weight)).alias("failed"),
        )
        for rule, condition in rules.items()
    )
    return df.agg(F.array(*rule_results).alias("outcomes")).select(F.inline("outcomes"))
