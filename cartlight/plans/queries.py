"""Batch job entry points that read a data directory and write to a new working directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlight.defaults import REFERENCE_DATE
from cartlight.features.store import INTERACTIONS, PRODUCTS, USERS, FeatureStore
from cartlight.functions.events import purchase_cents
from cartlight.functions.numbers import from_cents
from cartlight.operators.filters import EVENT_DATE
from cartlight.plans import predict
from cartlight.plans.explore import run_exploration
from cartlight.plans.features import build_features
from cartlight.prediction.model import PROBABILITY_COLUMN, split_and_train
from cartlight.prediction.snapshots import features_as_of, training_set
from cartlight.session import run_concurrently
from cartlight.sources import dataset, jdbc
from cartlight.sources.dataset import read_events, table_path
from cartlight.sources.tables import read_table
from cartlight.workspace import new_work_folder


def sql_table_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the event log into a new JDBC table and read back the purchases.

    Connects to the database configured in `spark.cartlight.jdbc.*`. A local session without these
    settings falls back to an embedded database.
    """
    work_dir = new_work_folder(spark, "database")
    database = jdbc.Database.from_settings(spark) or jdbc.Database.embedded(
        spark, work_dir
    )
    table = f"shop_events_{work_dir[-12:]}"
    jdbc.append_events_jdbc(read_events(spark, data_dir), database, table)
    columns = ("user_id", "event_time", "product_id", "category_id", "brand", "price")
    return jdbc.scan_purchases_jdbc(spark, database, table, columns)


def explore_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all ten exploratory analyses and return their chart data points."""
    result = run_exploration(
        spark,
        table_path(data_dir, "shop_events"),
        new_work_folder(spark, "exploration"),
    )
    result.raise_failures()
    return result.chart_points()


def build_all_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and summarise copies of the three stored feature tables; return a change report."""
    work_dir = new_work_folder(spark, "features")
    store = FeatureStore(spark, f"{work_dir}/store")
    stored_tables = {
        USERS: dataset.read_stored_users(spark, data_dir),
        PRODUCTS: dataset.read_stored_products(spark, data_dir),
        INTERACTIONS: dataset.read_stored_interactions(spark, data_dir),
    }
    run_concurrently(
        spark, lambda name: store.import_table(name, stored_tables[name]), stored_tables
    )
    events_path = table_path(data_dir, "shop_events")
    return build_features(
        spark, events_path, f"{work_dir}/store", f"{work_dir}/summaries"
    )


def predict_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the stored users, score them all and export the ten most likely buyers."""
    return predict.predict_purchases(
        spark,
        users=table_path(data_dir, "stored_user_features"),
        events=table_path(data_dir, "shop_events"),
        output=new_work_folder(spark, "predictions"),
    )


def purchase_model_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and evaluate the model without leakage; return every user's label and prediction."""
    _, predictions = predict.train_as_of(
        read_events(spark, data_dir), new_work_folder(spark, "model")
    )
    return predictions


def score_users_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the model, then load it to rank all users on features from a week later."""
    work_dir = new_work_folder(spark, "scoring")
    events = read_events(spark, data_dir)
    model, _ = split_and_train(training_set(events))
    model.save(spark, f"{work_dir}/model")
    scores = predict.score_users(
        features_as_of(events, REFERENCE_DATE), f"{work_dir}/model", work_dir
    )
    output_columns = (
        "total_events",
        "purchase_count",
        "recency",
        PROBABILITY_COLUMN,
        "rank",
        "decile",
    )
    return scores.select("user_id", *output_columns)
