"""Tests that node ID caching and training concurrency do not affect random forest results."""

from cartlight.prediction import backtest
from cartlight.prediction.model import (
    ForestSettings,
    train_purchase_model,
    build_training_matrix,
)
from cartlight.prediction.snapshots import training_set
from cartlight.sources.dataset import read_events
from cartlight.workspace import materialize
from tests.compare import rows

FOREST = ForestSettings(trees=5, max_depth=4)


def test_training_caches_node_ids_without_changing_forest(spark, sample_shop):
    users = materialize(training_set(read_events(spark, sample_shop)))
    forest = train_purchase_model(users, FOREST).forest
    uncached_forest = FOREST.estimator().fit(build_training_matrix(users))
    assert forest.getCacheNodeIds() and not uncached_forest.getCacheNodeIds()
    assert (
        forest.toDebugString.splitlines()[1:]
        == uncached_forest.toDebugString.splitlines()[1:]
    )


def test_sequential_and_concurrent_training_give_same_scores(
    spark, sample_shop, tmp_path, monkeypatch
):
    events = read_events(spark, sample_shop)
    dates = backtest.DEFAULT_AS_OF_DATES[-2:]
    concurrent_scores = backtest.backtest(
        events, f"{tmp_path}/together", dates, settings=FOREST
    )
    monkeypatch.setattr(backtest, "USERS_AT_ONCE", 1)
    sequential_scores = backtest.backtest(
        events, f"{tmp_path}/turns", dates, settings=FOREST
    )
    assert rows(sequential_scores) == rows(concurrent_scores)
