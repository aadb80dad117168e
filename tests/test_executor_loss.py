"""Multi-step jobs give the same rows when the executors lose all they hold between steps."""

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from cartlight.catalogue.queries import bought_together, product_walk_rank
from cartlight.features.queries import user_id_cohorts
from cartlight.prediction.queries import baseline_threshold_curve
from cartlight.shoppers.queries import approx_similar_users, frequent_category_sets
from tests.compare import assert_same_rows, rows


def simulate_executor_loss(spark) -> None:
    """Drop every shuffle output and cached block, as the death of the only executor would."""
    environment = spark._jvm.org.apache.spark.SparkEnv.get()
    environment.mapOutputTracker().removeOutputsOnExecutor(environment.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs()):
        environment.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "query",
    [
        user_id_cohorts,
        baseline_threshold_curve,
        bought_together,
        product_walk_rank,
        approx_similar_users,
        frequent_category_sets,
    ],
    ids=lambda query: query.__name__,
)
def test_nothing_depends_on_what_an_executor_holds(
    spark, awkward_shop, monkeypatch, query
):
    undisturbed = rows(query(spark, awkward_shop))
    checkpoint, losses = DataFrame.checkpoint, []

    def checkpoint_then_lose(df: DataFrame) -> DataFrame:
        saved = checkpoint(df)
        losses.append(simulate_executor_loss(spark))
        return saved

    monkeypatch.setattr(DataFrame, "checkpoint", checkpoint_then_lose)
    result = query(spark, awkward_shop)
    simulate_executor_loss(spark)
    assert losses and undisturbed
    assert_same_rows(rows(result), undisturbed)
