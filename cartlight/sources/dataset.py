"""Readers for a data directory that stores each table as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartlight.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single file or a directory of files."""
    return f"{data_dir}/{name}.parquet"


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the append-only event log."""
    return _read(spark, data_dir, "shop_events", schemas.EVENTS)


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the events delivered after the log was loaded, with their arrival times."""
    return _read(spark, data_dir, "event_feed", schemas.FEED)


def read_stored_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the user documents written by previous runs."""
    return _read(spark, data_dir, "stored_user_features", schemas.USER_FEATURES)


def read_stored_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the product features written by previous runs."""
    return _read(spark, data_dir, "stored_product_features", schemas.PRODUCT_FEATURES)


def read_stored_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the user-product features written by previous runs."""
    return _read(
        spark, data_dir, "stored_interaction_features", schemas.INTERACTION_FEATURES
    )


def _read(
    spark: SparkSession, data_dir: str, name: str, schema: StructType
) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(data_dir, name))
