"""Behavioural clusters learned by k-means, as an alternative to the fixed RFM rules."""

from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlight.defaults import REFERENCE_DATE, SEED
from cartlight.functions.events import purchase_cents, event_type_count_aggs
from cartlight.functions.numbers import from_cents
from cartlight.functions.rfm import recency_days
from cartlight.workspace import materialize

CLUSTER_FEATURES = (
    "view_count",
    "cart_count",
    "purchase_count",
    "total_spent",
    "recency",
)


def cluster_users_by_behaviour(
    events: DataFrame,
    num_clusters: int = 8,
    reference_date: datetime = REFERENCE_DATE,
    seed: int = SEED,
) -> DataFrame:
    """Return each user's five features, standardised feature vector (`point`) and `cluster`.

    The features are long-tailed, so they are log-transformed before clustering; otherwise a few
    outlier accounts would take up most of the clusters.
    """
    users = materialize(
        events.groupBy("user_id").agg(
            *event_type_count_aggs(),
            from_cents(F.sum(purchase_cents())).alias("total_spent"),
            recency_days(F.max("event_time"), reference_date).alias("recency"),
        )
    )
    log_features = [
        F.log1p(F.greatest(F.col(name), F.lit(0))) for name in CLUSTER_FEATURES
    ]
    stats = users.agg(
        F.array(*map(F.avg, log_features)), F.array(*map(F.stddev_pop, log_features))
    )
    means, stddevs = stats.first()
    z_scores = (
        (value - mean) / stddev if stddev else F.lit(0.0)
        for value, mean, stddev in zip(log_features, means, stddevs)
    )
    points = users.withColumn("point", F.array(*z_scores))
    if not any(stddevs):
        return points.withColumn("cluster", F.lit(0))

    vectors = points.withColumn("features", array_to_vector("point"))
    kmeans = KMeans(
        predictionCol="cluster", k=num_clusters, seed=seed, maxIter=50, tol=1e-2
    )
    return kmeans.fit(vectors).transform(vectors).drop("features")


def cluster_centres(clustered: DataFrame) -> DataFrame:
    """Return each cluster's size, standardised centroid (`centre`) and unscaled feature means."""
    centroid = F.array(
        *(F.avg(F.col("point")[index]) for index in range(len(CLUSTER_FEATURES)))
    )
    return clustered.groupBy("cluster").agg(
        F.count("*").alias("users"),
        centroid.alias("centre"),
        *(F.avg(name).alias(f"mean_{name}") for name in CLUSTER_FEATURES),
    )
