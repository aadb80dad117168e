"""Model monitoring: gains and lift analysis, and feature drift detection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlight.functions.numbers import safe_divide, total
from cartlight.operators.merge import union_batches
from cartlight.operators.ranking import with_running_totals
from cartlight.prediction.model import PROBABILITY_COLUMN
from cartlight.prediction.ranking import with_rank_and_decile
from cartlight.prediction.snapshots import FEATURES


def gains_table(scored_df: DataFrame) -> DataFrame:
    """Compute the buyer count and lift for each score `decile` of the labelled users.

    Balanced class weights inflate the probabilities, so estimate campaign results from `buy_rate`
    rather than `mean_probability`. `buyers_reached` is the cumulative share of all buyers up to and
    including the decile.
    """
    deciles = (
        with_rank_and_decile(scored_df.select("user_id", "label", PROBABILITY_COLUMN))
        .groupBy("decile")
        .agg(
            F.count("*").alias("users"),
            F.sum("label").alias("buyers"),
            F.avg(PROBABILITY_COLUMN).alias("mean_probability"),
            F.avg("label").alias("buy_rate"),
        )
    )
    # There are only ten rows, so attach all of them to each row as an array.
    with_all_deciles = deciles.agg(F.collect_list(F.struct("*")).alias("all")).select(
        "all", F.inline("all")
    )

    def sum_field(rows: Column, field: str) -> Column:
        return F.aggregate(
            rows, F.lit(0).cast("long"), lambda acc, row: acc + row[field]
        )

    total_users, total_buyers = (
        sum_field(F.col("all"), name) for name in ("users", "buyers")
    )
    cumulative_buyers = sum_field(
        F.filter("all", lambda row: row["decile"] <= F.col("decile")), "buyers"
    )
    return with_all_deciles.select(
        *deciles.columns,
        safe_divide(cumulative_buyers, total_buyers).alias("buyers_reached"),
        safe_divide(F.col("buy_rate") * total_users, total_buyers).alias("lift"),
    )


def feature_drift(
    training_df: DataFrame,
    current_df: DataFrame,
    feature_cols: Sequence[str] = FEATURES,
) -> DataFrame:
    """Compare two snapshots by each feature's means and exact Kolmogorov-Smirnov `distance`.

    The distance is the maximum difference between the empirical CDFs: 0 if they are equal, 1 if the
    distributions do not overlap, null if a snapshot is empty. As in the model, nulls count as 0.
    """
    snapshots = {"training": training_df, "current": current_df}
    feature_values = F.array(
        *(F.coalesce(F.col(name).cast("double"), F.lit(0.0)) for name in feature_cols)
    )
    value_counts = (
        union_batches(
            df.select(
                F.lit(name).alias("snapshot"),
                F.posexplode(feature_values).alias("axis", "value"),
            )
            for name, df in snapshots.items()
        )
        .groupBy("axis", "value")
        .agg(*(F.count_if(F.col("snapshot") == name).alias(name) for name in snapshots))
    )
    running_total_cols = {f"{name}_so_far": F.col(name) for name in snapshots}
    cumulative_counts = with_running_totals(
        value_counts, ["axis", "value"], running_total_cols
    )

    def cumulative_share(name: str) -> Column:
        """Return the CDF plus 1 per preceding feature; the offset cancels between snapshots."""
        user_count = (
            cumulative_counts.filter(F.col("axis") == 0).agg(total(name)).scalar()
        )
        return F.try_divide(f"{name}_so_far", user_count)

    def mean(name: str) -> Column:
        return F.try_divide(F.sum(F.col("value") * F.col(name)), F.sum(name)).alias(
            f"{name}_mean"
        )

    return (
        cumulative_counts.withColumn(
            "gap", F.abs(cumulative_share("training") - cumulative_share("current"))
        )
        .groupBy(F.lit(list(feature_cols))[F.col("axis")].alias("feature"))
        .agg(*map(mean, snapshots), F.max("gap").alias("distance"))
    )
