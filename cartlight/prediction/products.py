"""Purchase prediction for the products that each user has interacted with."""

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlight.defaults import AS_OF, CUTOFF, HORIZON_DAYS
from cartlight.features.interactions import PAIR_KEYS, aggregate_user_product_pairs
from cartlight.features.products import product_stats
from cartlight.features.users import user_event_stats
from cartlight.functions.events import (
    PURCHASE,
    TYPE_COUNT_COLUMNS,
    interaction_score,
    is_event_type,
)
from cartlight.functions.rfm import recency_days
from cartlight.operators.filters import filter_time_range
from cartlight.operators.joins import salted_join
from cartlight.operators.ranking import with_ranks_per_group
from cartlight.prediction import evaluation
from cartlight.prediction.model import (
    DEFAULT_FOREST_SETTINGS,
    PROBABILITY_COLUMN,
    ForestSettings,
    PurchaseModel,
    build_training_matrix,
)
from cartlight.prediction.sampling import TEST, TRAIN, in_split, train_test_split
from cartlight.sources.tables import publish
from cartlight.workspace import materialize

log = logging.getLogger(__name__)

_PAIR_COLUMNS = (*TYPE_COUNT_COLUMNS, "interaction_score", "pair_recency")
_USER_COLUMNS = (
    "recency",
    "total_events",
    "cart_count",
    "purchase_count",
    "unique_products_interacted",
)
_PRODUCT_COLUMNS = ("cart_rate", "purchase_rate", "purchase_count", "unique_users")

PAIR_FEATURES = (
    *_PAIR_COLUMNS,
    *(f"user_{name}" for name in _USER_COLUMNS),
    *(f"product_{name}" for name in _PRODUCT_COLUMNS),
)


def build_pair_training_set(
    events: DataFrame,
    as_of: datetime = AS_OF,
    horizon_days: int = HORIZON_DAYS,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Build `PAIR_FEATURES` at `as_of` and a future purchase `label` for each user-product pair."""
    pairs = materialize(
        aggregate_user_product_pairs(filter_time_range(events, cutoff, as_of))
    )
    user_stats = user_event_stats(pairs).withColumn(
        "recency", recency_days("last_event", as_of)
    )
    features_df = pairs.withColumns(
        {
            "interaction_score": interaction_score(),
            "pair_recency": recency_days("last_interaction", as_of),
        }
    )
    key_counts = pairs.withColumn("count", F.lit(1))
    dimensions = {
        "user": (user_stats, _USER_COLUMNS),
        "product": (product_stats(pairs), _PRODUCT_COLUMNS),
    }
    for entity, (stats, columns) in dimensions.items():
        lookup = stats.select(
            f"{entity}_id", *(F.col(c).alias(f"{entity}_{c}") for c in columns)
        )
        features_df = salted_join(
            features_df, lookup, [f"{entity}_id"], counts=key_counts
        )

    label_events = filter_time_range(
        events, as_of + timedelta.resolution, as_of + timedelta(days=horizon_days)
    )
    purchased_pairs = (
        label_events.filter(is_event_type(PURCHASE))
        .select(*PAIR_KEYS, F.lit(1).alias("label"))
        .distinct()
    )
    labelled_df = features_df.join(purchased_pairs, list(PAIR_KEYS), "left").fillna(
        0, "label"
    )
    return labelled_df.select(*PAIR_KEYS, *PAIR_FEATURES, "label")


def rank_interacted_products(
    events: DataFrame,
    output: str,
    as_of: datetime = AS_OF,
    horizon_days: int = HORIZON_DAYS,
    cutoff: datetime = CUTOFF,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
) -> DataFrame:
    """Train a random forest on user-product pairs and `rank` each user's products by probability.

    Ties go to the lower `product_id`. The train/test split is grouped by user, so the evaluation
    measures performance on unseen users. Writes the metrics to `product_model_quality` and the
    ranking to `product_scores`.
    """
    labelled_df = build_pair_training_set(events, as_of, horizon_days, cutoff)
    pairs = materialize(train_test_split(labelled_df, seed=settings.seed))
    forest = None
    if pairs.isEmpty():
        log.error("There are no pairs, so no model is trained")
    elif (
        matrix := build_training_matrix(
            pairs.filter(in_split(TRAIN)), PAIR_FEATURES, PAIR_KEYS
        )
    ) is not None:
        forest = settings.estimator().fit(matrix)

    output_columns = (
        *PAIR_KEYS,
        "interaction_score",
        "user_recency",
        "product_cart_rate",
        "label",
        "split",
    )
    scored_df = (
        PurchaseModel(PAIR_FEATURES, forest)
        .score(pairs)
        .select(*output_columns, PROBABILITY_COLUMN)
    )
    order_by = [F.desc(PROBABILITY_COLUMN), "product_id"]
    ranked_df = with_ranks_per_group(materialize(scored_df), ["user_id"], order_by)
    scores = publish(ranked_df, f"{output}/product_scores")
    test_metrics = evaluation.ranking_metrics(
        scores.filter(in_split(TEST)), PROBABILITY_COLUMN
    )
    column_renames = {"users": "pairs", "buyers": "bought"}
    publish(
        test_metrics.withColumnsRenamed(column_renames),
        f"{output}/product_model_quality",
    )
    return scores
