"""Partition users or products into consecutive ID ranges that can be processed independently."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlight.operators.joins import salted_join
from cartlight.operators.ranking import with_positions
from cartlight.sources.tables import Table

COHORT_SIZE = 10_000

# Up to this many cohorts, send their lower bounds to every task to avoid joining the events.
MAX_SEARCHED_COHORTS = 200_000


def assign_cohorts(
    events: DataFrame, key: str = "user_id", size: int = COHORT_SIZE
) -> DataFrame:
    """Return each ID's `position` in ascending order, zero-based `cohort` and `events` count."""
    ids = with_positions(
        events.groupBy(key).agg(F.count("*").alias("events")), [key], "position"
    )
    cohort = F.floor((F.col("position") - 1) / size)
    return ids.select(key, "position", cohort.alias("cohort"), "events")


def filter_by_key_range(
    events: DataFrame, key: str, limit: int, offset: int = 0
) -> DataFrame:
    """Return the events for `limit` consecutive IDs, skipping the lowest `offset` IDs."""
    ids = with_positions(events.select(key).distinct(), [key], "position")
    selected_ids = ids.filter(
        F.col("position").between(offset + 1, offset + limit)
    ).select(key)
    return salted_join(events, selected_ids, [key], "left_semi").select(*events.columns)


def write_cohorts(
    events: DataFrame, path: str, key: str = "user_id", size: int = COHORT_SIZE
) -> DataFrame:
    """Write all events partitioned by cohort and return the `assign_cohorts` result."""
    cohorts = assign_cohorts(events, key, size)
    num_cohorts = math.ceil(cohorts.count() / size)
    if num_cohorts <= MAX_SEARCHED_COHORTS:
        events_with_cohort = _add_cohort_by_binary_search(
            events, cohorts, key, num_cohorts
        )
    else:
        events_with_cohort = salted_join(events, cohorts.select(key, "cohort"), [key])
    table = Table(events.sparkSession, path, partition_by=["cohort"])
    table.replace(events_with_cohort.select(*events.columns, "cohort"))
    return cohorts


def read_cohort(spark: SparkSession, path: str, cohort: int) -> DataFrame:
    """Read the events of one cohort. Partition pruning skips the other cohorts' files."""
    return Table(spark, path).read().filter(F.col("cohort") == cohort).drop("cohort")


def _add_cohort_by_binary_search(
    events: DataFrame, cohorts: DataFrame, key: str, count: int
) -> DataFrame:
    """Add each event's `cohort` by binary search over the lower bounds of the `count` cohorts."""
    min_ids = cohorts.groupBy("cohort").agg(F.min(key).alias("first"))
    lower_bounds = min_ids.agg(F.sort_array(F.collect_list("first"))).scalar()
    cohort = F.col("cohort")
    events = events.withColumn("cohort", F.lit(0).cast("long"))
    for bit in reversed(range(count.bit_length())):
        should_advance = F.get(lower_bounds, (cohort + 2**bit).cast("int")) <= F.col(
            key
        )
        events = events.withColumn(
            "cohort", F.when(should_advance, cohort + 2**bit).otherwise(cohort)
        )
    return events
