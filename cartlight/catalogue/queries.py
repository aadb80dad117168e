"""Catalogue queries over the event log in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cartlight.catalogue import affinity, categories, history
from cartlight.operators.filters import filter_since_cutoff
from cartlight.sources.dataset import read_events
from cartlight.sources.tables import publish
from cartlight.workspace import new_work_folder


def fill_unknown_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing brands and category codes, write the events and read them back."""
    cleaned = history.fill_unknown_attributes(read_events(spark, data_dir))
    return publish(cleaned, new_work_folder(spark, "cleaned-events"))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's prices with their validity intervals."""
    return history.product_price_history(read_events(spark, data_dir))


def category_tree_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user, product and funnel counts and revenue at every level of the category tree."""
    return categories.category_tree_totals(read_events(spark, data_dir))


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least two baskets."""
    return affinity.bought_together(read_events(spark, data_dir))


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's 10 nearest neighbours, based on user interactions since the cutoff."""
    return affinity.similar_products(filter_since_cutoff(read_events(spark, data_dir)))


def product_walk_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's PageRank in the graph of view-to-view transitions."""
    return affinity.product_pagerank(read_events(spark, data_dir))
