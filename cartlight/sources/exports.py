"""Export a small ranking as a single CSV file for consumers outside Spark."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlight.sources.commits import CommitLog
from cartlight.sources.filesystem import base_name

RANKING_SCHEMA = "user_id long, purchase_probability double"


def write_ranking_csv(ranking: DataFrame, export_dir: str) -> str:
    """Write a top-k ranking in descending order at full precision, and return the file path.

    Previous exports in the directory are retained. A single task writes the file, so pass only a
    small ranking.
    """
    commit_log = CommitLog(ranking.sparkSession, export_dir)
    commit = commit_log.latest()
    write_id = commit_log.unused_write_id(commit)
    (
        ranking.select("user_id", "purchase_probability")
        .repartition(1)
        .sortWithinPartitions(F.desc("purchase_probability"), "user_id")
        .write.csv(commit_log.folder(write_id), header=True)
    )
    (part_file,) = commit_log.files.children(commit_log.folder(write_id))
    commit_log.files.rename(part_file, _csv_path(commit_log, write_id))
    commit_log.publish(commit, [write_id])
    return _csv_path(commit_log, write_id)


def read_ranking_csv(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the latest ranking exported to a directory."""
    commit_log = CommitLog(spark, export_dir)
    path = _csv_path(commit_log, commit_log.published().writes[0])
    return spark.read.csv(path, schema=RANKING_SCHEMA, header=True, enforceSchema=False)


def _csv_path(commit_log: CommitLog, write_id: int) -> str:
    return f"{commit_log.folder(write_id)}/{base_name(commit_log.path)}.csv"
