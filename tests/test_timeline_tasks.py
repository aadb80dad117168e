"""Test that larger inputs increase the timeline's partition count rather than partition size."""

import re

from pyspark.sql import functions as F

from cartlight.operators.timeline import Timelines
from tests.test_query_plans import get_physical_plan


def test_timeline_partition_count_scales_with_row_count(spark):
    def count_partitions(num_rows: int) -> int:
        views = spark.range(num_rows).withColumn("session", F.floor(F.col("id") / 1000))
        lagged_df = Timelines(views, ["session"], ["id"]).look_back({"previous": "id"})
        return int(
            re.search(
                r"hashpartitioning\(session#\d+L, (\d+)\)", get_physical_plan(lagged_df)
            )[1]
        )

    base_row_count = 500_000 * spark.sparkContext.defaultParallelism
    assert count_partitions(3 * base_row_count) == 3 * count_partitions(base_row_count)
