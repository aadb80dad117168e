"""Shuffles that scale the partition count with the row count to bound per-task memory."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlight.operators.joins import split_hot_rows

ROWS_PER_TASK = 250_000

_BUCKETS_PER_TASK = 16


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], rows: int
) -> DataFrame:
    """Repartition by `keys` for a total of `rows` rows, targeting `ROWS_PER_TASK` per partition.

    Adaptive execution sizes partitions by compressed bytes, a poor proxy for memory use, and never
    creates more than `spark.sql.shuffle.partitions`. Only small inputs are left to it.
    """
    if rows <= ROWS_PER_TASK:
        return df.repartition(*keys)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(math.ceil(rows / ROWS_PER_TASK), parallelism), *keys)


def count_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each distinct row with its `count`, for a table in which `keys` are mostly unique.

    Map-side aggregation would hold a whole input split in memory and barely reduce the shuffle,
    so it is used only for hash buckets that are skewed by a large number of duplicates.
    """
    row_count = df.count()
    num_buckets = _BUCKETS_PER_TASK * (row_count // ROWS_PER_TASK + 1)
    bucketed = df.withColumn("_bucket", F.pmod(F.xxhash64(*keys), F.lit(num_buckets)))
    hot_rows, regular_rows = split_hot_rows(bucketed, ["_bucket"])
    counts = (
        repartition_by_row_count(regular_rows, keys, row_count)
        .groupBy(*df.columns)
        .count()
    )
    return (
        counts
        if hot_rows is None
        else counts.union(hot_rows.groupBy(*df.columns).count())
    )
