"""Feature jobs and summaries over a data directory. Jobs that write use a copy of the store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlight.features import audit, cohorts, interactions, products, summaries, users
from cartlight.features.interactions import PAIR_KEYS, aggregate_user_product_pairs
from cartlight.features.store import INTERACTIONS, PRODUCTS, USERS, FeatureStore
from cartlight.functions.events import DAYPARTS
from cartlight.functions.rfm import SCORE_FIELDS
from cartlight.functions.times import timestamp_literal
from cartlight.operators.filters import filter_since_cutoff
from cartlight.operators.merge import CHANGE_COLUMN, union_batches
from cartlight.operators.nested import flatten
from cartlight.sources import dataset, json_documents
from cartlight.sources.tables import LAST_UPDATED
from cartlight.workspace import new_work_folder

_RFM_COLUMNS = ("recency", "frequency", "monetary", *SCORE_FIELDS, "activity_status")


def user_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's event counts, spend, distinct product counts and conversion rates."""
    return users.user_metrics(_read_recent_events(spark, data_dir))


def user_rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's RFM scores, segment and status, with recency from any event type."""
    base = users.user_rfm_base(_read_recent_events(spark, data_dir))
    return users.add_rfm_segments(base).select("user_id", *_RFM_COLUMNS)


def user_rfm_by_last_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return RFM segments with recency from the last purchase. Non-purchasers are inactive."""
    base = users.user_rfm_base(
        _read_recent_events(spark, data_dir), recency_basis="purchase"
    )
    last_purchase = F.col("last_event").alias("last_purchase")
    return users.add_rfm_segments(base).select("user_id", last_purchase, *_RFM_COLUMNS)


def user_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's views, carts and purchases per category."""
    return users.user_category_counts(_read_recent_events(spark, data_dir))


def user_category_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's share of a user's weighted interaction score."""
    return users.category_preferences(_read_recent_events(spark, data_dir))


def user_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's events per hour of the day."""
    return users.user_hour_counts(_read_recent_events(spark, data_dir))


def user_time_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of each user's events across the four dayparts."""
    return users.time_patterns(_read_recent_events(spark, data_dir))


def product_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct combinations of attributes and price for each product."""
    return products.product_variants(_read_recent_events(spark, data_dir))


def product_median_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median price of each product with a non-null price."""
    return products.product_median_price(_read_recent_events(spark, data_dir))


def user_id_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the events partitioned into cohorts of 10,000 users and return each user's cohort."""
    return cohorts.write_cohorts(
        _read_recent_events(spark, data_dir), new_work_folder(spark, "cohorts")
    )


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute nested user documents, including both map columns, without using a store."""
    return users.user_features(dataset.read_events(spark, data_dir))


def product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product features without using a store."""
    return products.product_features(dataset.read_events(spark, data_dir))


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user-product features without using a store."""
    return interactions.interaction_features(dataset.read_events(spark, data_dir))


def build_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert recomputed user documents and return the table with nested fields flattened."""
    store = _create_empty_store(spark)
    store.import_table(USERS, dataset.read_stored_users(spark, data_dir))
    preferences = F.col("category_preferences")
    return store.build_users(dataset.read_events(spark, data_dir)).select(
        "user_id",
        CHANGE_COLUMN,
        "basic_metrics.*",
        "conversion_metrics.*",
        "rfm_metrics.recency",
        "rfm_metrics.frequency",
        "rfm_metrics.monetary",
        "rfm_metrics.rfm_score.combined",
        "rfm_metrics.rfm_score.segment",
        "rfm_metrics.activity_status",
        F.when(preferences.isNotNull(), F.size(preferences)).alias(
            "preferred_categories"
        ),
        *(
            F.try_element_at("time_patterns", F.lit(daypart)).alias(daypart)
            for daypart in DAYPARTS
        ),
        "staff_note",
    )


def build_product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert recomputed product features and return the resulting table."""
    store = _create_empty_store(spark)
    store.import_table(PRODUCTS, dataset.read_stored_products(spark, data_dir))
    return _select_output_columns(
        store.build_products(dataset.read_events(spark, data_dir)),
        "product_id",
        CHANGE_COLUMN,
    )


def build_interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert recomputed user-product features and return the resulting table."""
    store = _create_empty_store(spark)
    store.import_table(INTERACTIONS, dataset.read_stored_interactions(spark, data_dir))
    return _select_output_columns(
        store.build_interactions(dataset.read_events(spark, data_dir)),
        *PAIR_KEYS,
        CHANGE_COLUMN,
    )


def refresh_products_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build product features from the event log, then refresh only the products in the feed."""
    store = _create_empty_store(spark)
    events = dataset.read_events(spark, data_dir)
    store.build_products(events)
    updated_at = store.refresh_products(events, dataset.read_feed(spark, data_dir))
    table = store.products.read().withColumn(
        "refreshed", F.col(LAST_UPDATED) == timestamp_literal(updated_at)
    )
    return _select_output_columns(table, "product_id", "refreshed")


def backfill_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing RFM scores for stored users and return the updated rows."""
    store = _create_empty_store(spark)
    store.import_table(USERS, dataset.read_stored_users(spark, data_dir))
    updated_at = store.backfill_rfm_scores()
    backfilled_users = store.users.read().filter(
        F.col(LAST_UPDATED) == timestamp_literal(updated_at)
    )
    return backfilled_users.select(
        "user_id", "rfm_metrics.rfm_score.*", "rfm_metrics.activity_status"
    )


def feature_store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows that violate each data quality rule."""
    return audit.audit_store(
        dataset.read_stored_users(spark, data_dir),
        dataset.read_stored_products(spark, data_dir),
        dataset.read_stored_interactions(spark, data_dir),
    )


def export_feature_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the three stored tables as JSON documents and return one row per exported line."""
    export_dir = new_work_folder(spark, "documents")
    tables = {
        USERS: dataset.read_stored_users(spark, data_dir),
        PRODUCTS: dataset.read_stored_products(spark, data_dir),
        INTERACTIONS: dataset.read_stored_interactions(spark, data_dir),
    }
    json_documents.export_documents(spark, tables, export_dir)

    def read_exported_documents(name: str) -> DataFrame:
        keys = [key for key in PAIR_KEYS if key in tables[name].columns]
        fields = json_documents.parse_document(
            "value", tables[name].select(*keys, LAST_UPDATED).schema
        )
        lines = spark.read.text(f"{export_dir}/{name}").withColumn("fields", fields)
        return lines.select(
            F.lit(name).alias("collection"),
            F.concat_ws(":", *(f"fields.{key}" for key in keys)).alias("document_id"),
            F.col("value").alias("document"),
            f"fields.{LAST_UPDATED}",
        )

    return union_batches(map(read_exported_documents, tables))


def stored_user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the activity status, spend and segment of each stored user."""
    return summaries.user_summary(dataset.read_stored_users(spark, data_dir))


def flatten_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the stored user documents into one wide table."""
    return flatten(dataset.read_stored_users(spark, data_dir))


def activity_status_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of stored users who are active, lapsed and inactive."""
    return summaries.activity_status_share(dataset.read_stored_users(spark, data_dir))


def spend_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 20-bin histogram of total spend per stored user."""
    return summaries.spend_histogram(dataset.read_stored_users(spark, data_dir))


def rfm_segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored users in each RFM segment."""
    return summaries.rfm_segment_counts(dataset.read_stored_users(spark, data_dir))


def top_viewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products by view count."""
    return summaries.top_viewed_products(
        products.product_demand(_read_recent_events(spark, data_dir))
    )


def top_cart_rate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products by cart rate among those with more than 100 views."""
    demand = products.product_demand(_read_recent_events(spark, data_dir))
    return summaries.top_cart_rate_products(demand)


def largest_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 8 categories by product count."""
    product_attributes = products.latest_product_attributes(
        _read_recent_events(spark, data_dir)
    )
    return summaries.largest_categories(product_attributes)


def category_price_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics for product prices in the 8 largest categories."""
    product_attributes = products.latest_product_attributes(
        _read_recent_events(spark, data_dir)
    )
    return summaries.category_price_box(product_attributes)


def interaction_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total views, carts and purchases in the stored interaction table."""
    return summaries.interaction_totals(
        dataset.read_stored_interactions(spark, data_dir)
    )


def products_per_user_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 30-bin histogram of distinct products per user."""
    return summaries.products_per_user(
        aggregate_user_product_pairs(_read_recent_events(spark, data_dir))
    )


def users_per_product_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 30-bin histogram of distinct users per product."""
    return summaries.users_per_product(
        aggregate_user_product_pairs(_read_recent_events(spark, data_dir))
    )


def density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return kernel density estimates for spend, products per user and users per product."""
    pairs = aggregate_user_product_pairs(_read_recent_events(spark, data_dir))
    return summaries.density_curves(dataset.read_stored_users(spark, data_dir), pairs)


def _read_recent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_since_cutoff(dataset.read_events(spark, data_dir))


def _create_empty_store(spark: SparkSession) -> FeatureStore:
    return FeatureStore(spark, new_work_folder(spark, "feature-store"))


def _select_output_columns(df: DataFrame, *leading_columns: str) -> DataFrame:
    """Move `leading_columns` to the front and drop `last_updated`, which differs on every run."""
    return df.select(*leading_columns, *df.drop(*leading_columns, LAST_UPDATED).columns)
