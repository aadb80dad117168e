"""Compute histograms and kernel density estimates for distribution charts."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NEGLIGIBLE_DENSITY = 1e-100


def bin_index(value: Column, low: Column, high: Column, bins: int) -> Column:
    """Return the value's equal-width bin index from `low` to `high`; `high` is in the last bin."""
    index = F.least(F.floor((value - low) / (high - low) * bins), F.lit(bins - 1))
    return F.when(low == high, 0).otherwise(index).cast("int")


def value_range(df: DataFrame, column: str) -> DataFrame:
    """Return one row whose `span` struct holds the column's minimum (`low`) and maximum (`high`).

    Both are doubles, and are null if the column has no non-null values.
    """
    value = F.col(column).cast("double")
    return df.agg(
        F.struct(F.min(value).alias("low"), F.max(value).alias("high")).alias("span")
    )


def histogram(
    df: DataFrame, column: str, bins: int, count_col: str, weight: Column | None = None
) -> DataFrame:
    """Compute an equal-width histogram over the column's range: `bin`, `lo`, `hi` and `count_col`.

    Empty bins are included and nulls are skipped. A constant column produces one bin, and a column
    with no values produces no rows. Rows are weighted by `weight`, if given.
    """
    non_null_df = df.filter(F.col(column).isNotNull())
    range_df = value_range(non_null_df, column)
    span = range_df.scalar()
    counts_df = non_null_df.groupBy(
        bin_index(F.col(column).cast("double"), span["low"], span["high"], bins).alias(
            "bin"
        )
    ).agg(F.sum(F.lit(1) if weight is None else weight).alias(count_col))

    low = F.col("span.low")
    high = F.col("span.high")
    index = F.col("bin")
    last_bin = F.when(low < high, bins - 1).when(low == high, 0)
    return (
        range_df.withColumn("bin", F.explode(F.sequence(F.lit(0), last_bin)))
        .join(F.broadcast(counts_df), "bin", "left")
        .select(
            "bin",
            (low + index * (high - low) / bins).alias("lo"),
            (low + (index + 1) * (high - low) / bins).alias("hi"),
            F.coalesce(count_col, F.lit(0)).alias(count_col),
        )
    )


def density_curve(df: DataFrame, column: str, points: int = 200) -> DataFrame:
    """Compute a Gaussian kernel density estimate at evenly spaced points over the column's range.

    Returns `point`, `x` and `density`. The bandwidth follows Scott's rule. Values are
    pre-aggregated into counts, so kernels are evaluated once per distinct value. Returns no rows
    if there are fewer than two distinct values.
    """
    value = F.col("value")
    values_df = df.select(F.col(column).cast("double").alias("value")).filter(
        value.isNotNull()
    )
    stats = values_df.agg(
        F.struct(
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            F.count("*").alias("size"),
            (F.stddev_samp(value) * F.pow(F.count("*"), -1 / 5)).alias("bandwidth"),
        )
    ).scalar()
    low, high, sample_size, bandwidth = (
        stats[name] for name in ("low", "high", "size", "bandwidth")
    )

    x = low + F.col("point") * (high - low) / (points - 1)
    distance = (x - value) / bandwidth
    kernel = F.when(low < high, F.exp(-distance * distance / 2))
    density = F.col("mass") / (sample_size * bandwidth * math.sqrt(2 * math.pi))
    return (
        values_df.groupBy(value)
        .count()
        .withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
        .groupBy("point")
        .agg(F.sum(F.col("count") * kernel).alias("mass"))
        .filter(F.col("mass").isNotNull())
        .select(
            "point",
            x.alias("x"),
            F.when(density < NEGLIGIBLE_DENSITY, 0.0)
            .otherwise(density)
            .alias("density"),
        )
    )
