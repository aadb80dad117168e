"""Exact quantiles for groups of any size.

Spark's `percentile` holds all distinct values of a group in one task. Here values are first
counted in narrow log-scale buckets (bands). The cumulative counts identify the bucket containing
each target rank, and only the values within that bucket are sorted together.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

# A bucket has a relative width of about 0.1%, so values up to a billion need at most 21,000.
BANDS_PER_LOG_UNIT = 1000


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    weight: str | None = None,
) -> DataFrame:
    """Return one row per group with a quantile column for each entry in `probabilities`.

    Quantile p of n values is interpolated linearly at the zero-based position p * (n - 1).
    `weight` names an optional frequency column. Rows with a null key or value are skipped.
    """
    signed_log = F.signum("_value") * F.log1p(F.abs("_value"))
    # The keys and bucket are known to be non-null, so the join below adds no null filter to just
    # one of the two uses of `value_counts`. Their plans stay identical and share one scan and
    # one shuffle.
    value_counts = (
        df.filter(
            reduce(and_, (F.col(name).isNotNull() for name in (*keys, value_col)))
        )
        .groupBy(*keys, F.col(value_col).cast("double").alias("_value"))
        .agg(F.sum(weight or F.lit(1)).alias("_count"))
        .withColumn(
            "_band", F.coalesce(F.floor(signed_log * BANDS_PER_LOG_UNIT), F.lit(0))
        )
    )
    positions = {name: p * (F.col("_total") - 1) for name, p in probabilities.items()}
    ranks = [
        round_fn(position)
        for position in positions.values()
        for round_fn in (F.floor, F.ceil)
    ]

    group_window = Window.partitionBy(*keys)
    target_buckets = (
        value_counts.groupBy(*keys, "_band")
        .agg(F.sum("_count").alias("_count"))
        .withColumn("_start", _count_preceding(group_window.orderBy("_band")))
        .withColumn("_total", F.sum("_count").over(group_window))
        .filter(reduce(or_, map(_contains_rank, ranks)))
        .drop("_count")
    )
    bucket_window = Window.partitionBy(*keys, "_band").orderBy("_value")
    return (
        value_counts.join(target_buckets, [*keys, "_band"])
        .withColumn("_start", F.col("_start") + _count_preceding(bucket_window))
        .groupBy(*keys)
        .agg(
            *(
                _interpolate(position).alias(name)
                for name, position in positions.items()
            )
        )
    )


def _count_preceding(window: WindowSpec) -> Column:
    """Return the cumulative count of values before the current row."""
    return F.sum("_count").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("_count")


def _contains_rank(rank: Column) -> Column:
    """Return whether the zero-based `rank` falls within the row's range of ranks."""
    return (F.col("_start") <= rank) & (rank < F.col("_start") + F.col("_count"))


def _interpolate(position: Column) -> Column:
    lower = F.max(F.when(_contains_rank(F.floor(position)), F.col("_value")))
    upper = F.max(F.when(_contains_rank(F.ceil(position)), F.col("_value")))
    fraction = F.max(position - F.floor(position))
    return F.when(lower == upper, lower).otherwise(
        lower * (1 - fraction) + upper * fraction
    )
