"""Test that duplicate rows are counted exactly without any task buffering a whole input split."""

import pytest
from pyspark.sql import functions as F

from cartlight.exploration.queries import event_quality_report
from cartlight.operators import joins, partitions
from tests.compare import rows
from tests.test_query_plans import get_plan_operators


def test_quality_report_has_no_map_side_aggregation_or_sort(spark, awkward_shop):
    operators = get_plan_operators(event_quality_report(spark, awkward_shop))
    assert not {"HashAggregate", "Sort"} & set(operators[: operators.index("Exchange")])


@pytest.mark.usefixtures("cluster_like")
def test_count_duplicates_bounds_partition_size_with_hot_key(spark, monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 200)
    monkeypatch.setattr(joins, "ROWS_PER_LANE", 80)
    key = F.when(F.col("id") % 3 > 0, F.floor(F.col("id") / 2))
    df = spark.range(9000).select(
        key.alias("key"), F.when(F.col("id") % 5 > 0, "x").alias("note")
    )
    duplicate_counts = partitions.count_duplicates(df, ["key"])
    assert rows(duplicate_counts) == rows(df.groupBy("key", "note").count())
    assert (
        max(
            size
            for _, size in rows(
                duplicate_counts.groupBy(F.spark_partition_id()).count()
            )
        )
        <= 200
    )
