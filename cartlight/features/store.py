"""The feature store: three keyed tables under one directory, and the jobs that update them."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from cartlight.defaults import CUTOFF, REFERENCE_DATE
from cartlight.features.interactions import PAIR_KEYS, interaction_features
from cartlight.features.products import ATTRIBUTE_COLUMNS, product_features
from cartlight.features.users import fill_missing_rfm_scores, user_features
from cartlight.operators.filters import filter_since_cutoff
from cartlight.operators.joins import semi_join_keys
from cartlight.sources.schemas import (
    INTERACTION_FEATURES,
    PRODUCT_FEATURES,
    USER_FEATURES,
)
from cartlight.sources.tables import Table

USERS = "user_features"
PRODUCTS = "product_features"
INTERACTIONS = "interaction_features"
SCHEMAS = {
    USERS: USER_FEATURES,
    PRODUCTS: PRODUCT_FEATURES,
    INTERACTIONS: INTERACTION_FEATURES,
}


class FeatureStore:
    """User, product and interaction feature tables.

    Updates are atomic, so an interrupted job can safely be rerun. Each update overwrites the
    columns it computes and sets `last_updated`. Other rows, and manually maintained columns such
    as `staff_note`, are preserved.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.users = Table(spark, f"{path}/{USERS}", keys=["user_id"])
        self.products = Table(spark, f"{path}/{PRODUCTS}", keys=["product_id"])
        self.interactions = Table(spark, f"{path}/{INTERACTIONS}", keys=PAIR_KEYS)

    def tables(self) -> dict[str, Table]:
        """Return the three feature tables by name."""
        return {
            USERS: self.users,
            PRODUCTS: self.products,
            INTERACTIONS: self.interactions,
        }

    def import_table(self, name: str, features: DataFrame) -> None:
        """Initialize a new table from externally stored features."""
        table = self.tables()[name]
        if table.exists():
            raise FileExistsError(f"{table.path} exists already")
        table.replace(features)

    def build_users(
        self,
        events: DataFrame,
        cutoff: datetime = CUTOFF,
        reference_date: datetime = REFERENCE_DATE,
    ) -> DataFrame:
        """Upsert documents for all users with events; return the table with a `change` column."""
        self.users.upsert(user_features(events, cutoff, reference_date))
        return self.users.last_upsert()

    def build_products(self, events: DataFrame, cutoff: datetime = CUTOFF) -> DataFrame:
        """Upsert features for all products with events; return the table with a `change` column."""
        self.products.upsert(product_features(events, cutoff))
        return self.products.last_upsert()

    def build_interactions(
        self, events: DataFrame, cutoff: datetime = CUTOFF
    ) -> DataFrame:
        """Upsert features for all pairs with events; return the table with a `change` column."""
        self.interactions.upsert(interaction_features(events, cutoff))
        return self.interactions.last_upsert()

    def refresh_products(
        self, history: DataFrame, new_events: DataFrame, cutoff: datetime = CUTOFF
    ) -> datetime:
        """Recompute only the products in `new_events` and return their `last_updated` timestamp.

        Medians and distinct counts cannot be updated incrementally, so these products are
        recomputed from their `history`, which must not already include `new_events`.
        """
        columns = [
            "product_id",
            "user_id",
            "event_time",
            "event_type",
            "price",
            *ATTRIBUTE_COLUMNS,
        ]
        history, new_events = (
            filter_since_cutoff(df, cutoff).select(columns)
            for df in (history, new_events)
        )
        affected_events = semi_join_keys(
            history, new_events.select("product_id")
        ).unionByName(new_events)
        now = datetime.now(UTC)
        self.products.patch(product_features(affected_events, cutoff), now=now)
        return now

    def backfill_rfm_scores(self) -> datetime:
        """Backfill missing RFM scores and return the `last_updated` timestamp of those rows."""
        now = datetime.now(UTC)
        self.users.patch(fill_missing_rfm_scores(self.users.read()), now=now)
        return now
