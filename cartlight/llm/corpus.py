"""Readers for the corpus tables in a data directory, and helpers shared by all operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlight.sources.dataset import table_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the 0/1 `quality` and `toxic` labels for a subset of documents, keyed by `doc_id`."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw web pages table: `page_id`, `url` and `html`."""
    return spark.read.parquet(table_path(data_dir, "pages"))


def sanitize_text(column: str = "text") -> Column:
    """Cast `column` to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(expr)`, evaluating `expr` only once even if it is referenced in a lambda."""
    return F.transform(F.array(expr), func)[0]


def repeat_rows(df: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row `count_column` times and drop that column. Counts must be positive."""
    exploded = F.explode(F.array_repeat(F.lit(True), F.col(count_column).cast("int")))
    return df.withColumn(count_column, exploded).drop(count_column)
