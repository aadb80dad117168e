"""Queries that run each streaming job over a dataset's full feed in a new working directory."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from cartlight.features.store import FeatureStore
from cartlight.prediction.model import split_and_train
from cartlight.prediction.snapshots import training_set
from cartlight.sources.dataset import read_events, read_feed, table_path
from cartlight.sources.schemas import EVENTS
from cartlight.streaming.carts import CartConversion
from cartlight.streaming.dashboards import (
    HourlyVolume,
    SegmentRevenue,
    TrendingProducts,
)
from cartlight.streaming.features import InteractionUpsert, PurchaseScores, UserRfm
from cartlight.streaming.feed import read_stream, replay
from cartlight.streaming.ingestion import DistinctEvents
from cartlight.streaming.jobs import StreamJob
from cartlight.workspace import new_work_folder

# The job stops after each delivery and resumes from its checkpoint for the next.
NUM_DELIVERIES = 2

# As-of timestamp for the user features behind streaming purchase scores.
SCORING_TIME = datetime(2019, 12, 8, tzinfo=UTC)


def stream_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly counts and price totals by event type, excluding rows over a day late."""
    return _replay_feed(
        HourlyVolume(spark, new_work_folder(spark, "hourly-volume")), data_dir
    )


def stream_distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed, removing repeated and redelivered events."""
    return _replay_feed(
        DistinctEvents(spark, new_work_folder(spark, "distinct-events")), data_dir
    )


def stream_interaction_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build user-product features from the event log, then upsert changes from the feed."""
    folder = new_work_folder(spark, "interaction-upsert")
    store = FeatureStore(spark, folder)
    store.build_interactions(read_events(spark, data_dir))
    return _replay_feed(InteractionUpsert(spark, folder, store.interactions), data_dir)


def stream_user_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM segments by streaming the event log rather than the feed."""
    job = UserRfm(spark, new_work_folder(spark, "user-rfm"))
    job.catch_up(read_stream(spark, table_path(data_dir, "shop_events"), EVENTS))
    return job.result()


def stream_cart_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conversion status of each add-to-cart event in the feed."""
    return _replay_feed(
        CartConversion(spark, new_work_folder(spark, "cart-conversion")), data_dir
    )


def stream_segment_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feed's daily revenue by the buyer's stored segment."""
    users_path = table_path(data_dir, "stored_user_features")
    job = SegmentRevenue(spark, new_work_folder(spark, "segment-revenue"), users_path)
    return _replay_feed(job, data_dir)


def stream_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products in each 24-hour sliding window of the feed."""
    return _replay_feed(
        TrendingProducts(spark, new_work_folder(spark, "trending")), data_dir
    )


def stream_purchase_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the model on the event log and save it, then rescore users as feed events arrive."""
    folder = new_work_folder(spark, "purchase-scores")
    events = read_events(spark, data_dir)
    model, _ = split_and_train(training_set(events))
    model.save(spark, f"{folder}/model")
    job = PurchaseScores(spark, folder, f"{folder}/model", SCORING_TIME)
    job.seed(events)
    return _replay_feed(job, data_dir)


def _replay_feed(job: StreamJob, data_dir: str) -> DataFrame:
    replay(
        read_feed(job.spark, data_dir),
        f"{job.folder}/inbox",
        job.catch_up,
        NUM_DELIVERIES,
    )
    return job.result()
