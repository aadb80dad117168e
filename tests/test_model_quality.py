"""Test full-size models on complete datasets for held-out accuracy and degenerate inputs."""

import math
from datetime import timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cartlight.defaults import AS_OF
from cartlight.functions.sql import RECENT_EVENTS, REFERENCE_DATE
from cartlight.operators import joins
from cartlight.plans import queries as plans
from cartlight.prediction import queries as prediction
from cartlight.prediction import sql
from cartlight.prediction.backtest import backtest
from cartlight.prediction.model import PROBABILITY_COLUMN, ForestSettings
from cartlight.prediction.snapshots import FEATURES, FeatureSnapshots, training_set
from cartlight.sources.dataset import read_events
from cartlight.sources.tables import read_table
from cartlight.streaming.queries import stream_purchase_scores
from cartlight.streaming.sql import FEATURES_OF_FEED_USERS
from tests.compare import assert_matches_sql, assert_same_rows, rows

pytestmark = pytest.mark.usefixtures("scalable_plans")


def roc_auc(predictions: pd.DataFrame) -> float:
    """Compute ROC AUC with the rank-sum formula, independently of the library implementation."""
    ranks = predictions[PROBABILITY_COLUMN].rank()
    is_positive = predictions.label == 1
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def sort_by_probability_desc(users: pd.DataFrame) -> pd.DataFrame:
    return users.sort_values([PROBABILITY_COLUMN, "user_id"], ascending=[False, True])


@pytest.mark.parametrize(
    ("query", "labels"),
    [
        (plans.predict_purchases, sql.PURCHASE_LABELS),
        (plans.purchase_model_as_of, sql.TRAINING_SET),
    ],
    ids=["stored users", "as of a past time"],
)
def test_model_meets_auc_threshold_on_held_out_users(spark, large_shop, query, labels):
    result = query(spark, large_shop)
    expected_sql = f"SELECT user_id, label FROM ({labels})"
    assert_matches_sql(result.select("user_id", "label"), large_shop, expected_sql)
    users = result.toPandas()
    held_out = users[users.split == "test"]
    assert abs(len(held_out) - len(users) / 4) <= 2 * math.sqrt(len(users))
    assert users[PROBABILITY_COLUMN].between(0, 1).all()
    assert (users.prediction == (users[PROBABILITY_COLUMN] > 0.5)).all()
    assert roc_auc(held_out) >= 0.75
    if "top_rank" in users:
        assert sort_by_probability_desc(users).top_rank.head(10).tolist() == list(
            range(1, 11)
        )
        assert users.top_rank.count() == 10


def test_report_and_gains_match_held_out_predictions(spark, sample_shop):
    users = plans.purchase_model_as_of(spark, sample_shop).toPandas()
    users = sort_by_probability_desc(users[users.split == "test"])

    report = (
        prediction.purchase_model_report(spark, sample_shop)
        .toPandas()
        .set_index("entry")
    )
    assert report.f1["accuracy"] == pytest.approx(
        (users.label == users.prediction).mean()
    )
    assert report.recall["1"] == pytest.approx(
        users.prediction[users.label == 1].mean()
    )

    gains = (
        prediction.purchase_model_gains(spark, sample_shop)
        .toPandas()
        .sort_values("decile")
    )
    labels_by_decile = users.label.groupby(
        [n * 10 // len(users) for n in range(len(users))]
    )
    assert gains.users.tolist() == labels_by_decile.size().tolist()
    assert gains.lift.tolist() == pytest.approx(
        list(labels_by_decile.mean() / users.label.mean())
    )
    cumulative_gain = labels_by_decile.sum().cumsum() / users.label.sum()
    assert gains.buyers_reached.tolist() == pytest.approx(list(cumulative_gain))


def test_report_and_gains_are_empty_without_users(spark, empty_shop):
    assert prediction.purchase_model_report(spark, empty_shop).isEmpty()
    assert prediction.purchase_model_gains(spark, empty_shop).isEmpty()


def test_backtest_meets_auc_threshold_every_week(spark, large_shop):
    weeks = (
        prediction.purchase_model_backtest(spark, large_shop)
        .toPandas()
        .groupby("as_of")
    )
    assert [f"{day:%m-%d}" for day, _ in weeks] == ["11-02", "11-09", "11-16", "11-23"]
    assert all(roc_auc(users) >= 0.7 and users.user_id.is_unique for _, users in weeks)


def test_backtest_has_no_future_leakage_and_metrics_match_scores(
    spark, sample_shop, tmp_path
):
    events = read_events(spark, sample_shop)
    forest_settings = ForestSettings(trees=10, max_depth=4)
    as_of = AS_OF - timedelta(weeks=1)
    past_events = events.where(F.col("event_time") <= as_of)
    scores, past_only_scores = (
        backtest(input_events, f"{tmp_path}/{name}", [as_of], settings=forest_settings)
        for name, input_events in {"all": events, "past": past_events}.items()
    )
    assert_same_rows(rows(scores.drop("label")), rows(past_only_scores.drop("label")))
    metrics = read_table(spark, f"{tmp_path}/all/backtest_metrics").first()
    users = scores.toPandas()
    predicted_positives = users[users[PROBABILITY_COLUMN] > 0.5]
    assert metrics.roc_auc == pytest.approx(roc_auc(users))
    assert metrics.precision == pytest.approx(predicted_positives.label.mean())
    assert metrics.recall == pytest.approx(
        predicted_positives.label.sum() / users.label.sum()
    )


def test_saved_model_ranks_every_user(spark, any_shop):
    result = plans.score_users_with_saved_model(spark, any_shop)
    columns = ["user_id", "total_events", "purchase_count", "recency"]
    features_sql = sql.features_as_of(RECENT_EVENTS, REFERENCE_DATE)
    assert_matches_sql(
        result[columns], any_shop, f"SELECT {', '.join(columns)} FROM ({features_sql})"
    )
    users = sort_by_probability_desc(result.toPandas())
    assert users["rank"].tolist() == list(range(1, len(users) + 1))
    assert users.decile.tolist() == [
        n * 10 // len(users) + 1 for n in range(len(users))
    ]


def test_streaming_features_match_batch_features(spark, any_shop):
    result = stream_purchase_scores(spark, any_shop)
    assert_matches_sql(
        result.drop(PROBABILITY_COLUMN), any_shop, FEATURES_OF_FEED_USERS
    )
    assert result.toPandas()[PROBABILITY_COLUMN].between(0, 1).all()


def test_every_feature_has_an_importance(spark, any_shop, sample_shop):
    result = prediction.purchase_model_importances(spark, any_shop)
    importances = result.toPandas().sort_values("rank")
    assert sorted(importances.feature) == sorted(FEATURES)
    assert importances.importance.is_monotonic_decreasing
    assert round(importances.importance.sum(), 9) in (
        (1,) if any_shop == sample_shop else (0, 1)
    )


def test_tuning_evaluates_only_best_candidate_on_test_set(spark, sample_shop):
    candidates = prediction.tune_purchase_model(spark, sample_shop).toPandas()
    assert candidates.cv_roc_auc.between(0.6, 1).all()
    assert (candidates.test_users.notna() == candidates.chosen).all()
    assert (
        candidates[candidates.chosen].cv_roc_auc.item() == candidates.cv_roc_auc.max()
    )


def test_tuning_selects_no_candidate_without_cv_scores(spark, empty_shop, caplog):
    candidates = prediction.tune_purchase_model(spark, empty_shop).toPandas()
    assert not candidates.chosen.any() and candidates.cv_roc_auc.isna().all()
    assert "No candidate is chosen" in caplog.text


def test_single_pass_snapshots_match_standalone_snapshots(spark, any_shop):
    events = read_events(spark, any_shop)
    week = timedelta(weeks=1)
    snapshots = FeatureSnapshots(
        events, [AS_OF - week, AS_OF - week / 2, AS_OF, AS_OF + week]
    )
    for as_of in (AS_OF - week, AS_OF):
        actual = snapshots.training_set(as_of, as_of + week)
        expected = training_set(events, as_of)
        assert actual.dtypes == expected.dtypes and rows(actual) == rows(expected)


def test_products_are_ranked_per_user_with_hot_keys(spark, awkward_shop, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_LANE", 5)
    result = prediction.predict_product_purchases(spark, awkward_shop)
    assert_matches_sql(
        result.drop("split", PROBABILITY_COLUMN, "rank"),
        awkward_shop,
        sql.LABELLED_PAIRS,
    )
    pairs = result.toPandas().sort_values(
        [PROBABILITY_COLUMN, "product_id"], ascending=[False, True]
    )
    assert (pairs["rank"] == pairs.groupby("user_id").cumcount() + 1).all()
    assert (pairs.groupby("user_id").split.nunique() == 1).all()


def test_product_model_generalises_to_unseen_users(spark, large_shop, empty_shop):
    pairs = prediction.predict_product_purchases(spark, large_shop).toPandas()
    assert roc_auc(pairs[pairs.split == "test"]) >= 0.75
    assert prediction.predict_product_purchases(spark, empty_shop).isEmpty()
