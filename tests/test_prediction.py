"""Test labelling, sampling, evaluation and the random forest on small synthetic datasets."""

import logging
import math
import random
from datetime import timedelta

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from cartlight.prediction import evaluation, labels, queries, ranking, sampling
from cartlight.prediction.model import (
    PROBABILITY_COLUMN,
    ForestSettings,
    PurchaseModel,
    train_purchase_model,
)
from cartlight.prediction.sampling import TEST, TRAIN, in_split
from cartlight.prediction.snapshots import FEATURES, training_set
from cartlight.prediction.sql import TRAINING_SET
from cartlight.prediction.tuning import tune_forest
from cartlight.workspace import create_small_df
from tests.compare import assert_matches_sql, assert_same_rows, rows
from tests.shops import parse_utc, make_event, make_df

pytestmark = pytest.mark.usefixtures("scalable_plans")

SMALL_FOREST = ForestSettings(trees=15, max_depth=5)
OUTCOME_SCHEMA = "label int, prediction int"
TICK = timedelta.resolution


@pytest.fixture(scope="module")
def planted(spark):
    """Return users with random, sometimes null features, labelled 1 iff `cart_count >= 15`."""
    random_features = {
        name: F.nullif(F.pmod(F.xxhash64(F.lit(name), "id"), F.lit(20)), F.lit(0))
        for name in FEATURES
    }
    users = (
        spark.range(2000)
        .withColumns(random_features)
        .withColumnRenamed("id", "user_id")
    )
    label = F.when(F.col("cart_count") >= 15, 1).otherwise(0)
    return sampling.train_test_split(users.withColumn("label", label))


@pytest.fixture(scope="module")
def model(planted):
    return train_purchase_model(planted.filter(in_split(TRAIN)), SMALL_FOREST)


def test_recency_window_is_start_exclusive_and_end_inclusive(spark):
    latest = parse_utc("2019-11-08 10:00")
    start = latest - timedelta(days=10)
    end = latest - timedelta(days=3)
    times = [start, start + TICK, end, end + TICK, latest, latest, latest]
    events = make_df(
        spark,
        [make_event(time, "purchase", user, 1) for user, time in enumerate(times)],
    )
    users = create_small_df(
        spark, enumerate([10, 10, 10, 10, 7, 6, None]), "user_id long, recency int"
    )
    labelled = rows(labels.with_purchase_labels(users, events))
    assert [row[-1] for row in labelled] == [0, 1, 1, 0, 1, 0, 0]
    assert [row[-2] for row in labelled] == [True] * 5 + [False] * 2


def test_training_set_splits_features_and_labels_at_as_of_time(spark):
    as_of = parse_utc("2019-10-10 12:00")
    horizon = timedelta(days=2)
    times = [as_of, as_of + TICK, as_of + horizon, as_of + horizon + TICK]
    events = [make_event(time, "purchase", user, 1) for user, time in enumerate(times)]
    events += [make_event("2019-10-05", "view", user, 1) for user in range(4)]
    events += [make_event(as_of + TICK, "purchase", 9, 1)]
    users = training_set(make_df(spark, events), as_of, horizon.days)
    assert rows(users.select("user_id", "purchase_count", "recency", "label")) == [
        (0, 1, 0, 0),
        (1, 0, 5, 1),
        (2, 0, 5, 1),
        (3, 0, 5, 0),
    ]


def test_split_is_independent_of_partitioning_and_row_order(planted):
    shuffled = (
        planted.drop("split").repartition(7).sortWithinPartitions(F.desc("user_id"))
    )
    assert rows(sampling.train_test_split(shuffled)) == rows(planted)


def test_class_weights_ignore_test_users(spark):
    users = [(0, TRAIN)] * 90 + [(1, TRAIN)] * 10 + [(1, TEST)] * 50
    weighted = sampling.with_balanced_class_weights(
        create_small_df(spark, users, "label int, split string")
    )
    expected = [(0, TRAIN, 100 / 180), (1, TRAIN, 5.0), (1, TEST, None)]
    assert_same_rows(rows(weighted.distinct()), expected)


def test_split_and_class_weights_on_full_dataset(spark, any_shop):
    users = queries.split_and_class_weights(spark, any_shop)
    expected_labels = f"SELECT user_id, label FROM ({TRAINING_SET})"
    assert_matches_sql(users.select("user_id", "label"), any_shop, expected_labels)
    num_users = users.count()
    train = users.filter(in_split(TRAIN))
    assert abs(train.count() - 0.75 * num_users) <= 2 * math.sqrt(num_users)
    class_totals = [total for _, total in rows(train.groupBy("label").sum("weight"))]
    assert class_totals == pytest.approx(
        [train.count() / len(class_totals) for _ in class_totals]
    )


def test_single_class_data_gets_ten_percent_synthetic_positives(
    spark, sample_shop, caplog
):
    with caplog.at_level(logging.WARNING):
        users = rows(queries.single_class_relabel(spark, sample_shop))
    assert "synthetic" in caplog.text
    assert {row[1:] for row in users} == {(0, 0, False), (0, 1, True)}
    assert abs(sum(row[3] for row in users) - len(users) / 10) <= 1 + 1.2 * math.sqrt(
        len(users)
    )
    assert users == rows(queries.single_class_relabel(spark, sample_shop))


def test_labels_are_unchanged_when_both_classes_are_present(planted):
    assert rows(labels.synthesize_labels_if_single_class(planted)) == rows(
        planted.withColumn("flag", F.lit(False))
    )


def test_classification_report(spark):
    outcomes = [(0, 0)] * 5 + [(0, 1)] + [(1, 0)] * 2 + [(1, 1)] * 2
    confusion = evaluation.confusion_matrix(
        create_small_df(spark, outcomes, OUTCOME_SCHEMA)
    )
    assert rows(confusion) == [(0, 0, 5), (0, 1, 1), (1, 0, 2), (1, 1, 2)]
    negative_metrics = (5 / 7, 5 / 6, 10 / 13)
    positive_metrics = (2 / 3, 1 / 2, 4 / 7)
    assert_same_rows(
        rows(evaluation.classification_report(confusion)),
        [
            ("0", *negative_metrics, 6),
            ("1", *positive_metrics, 4),
            ("accuracy", 0.7, 0.7, 0.7, 10),
            (
                "macro avg",
                *((a + b) / 2 for a, b in zip(negative_metrics, positive_metrics)),
                10,
            ),
            (
                "weighted avg",
                *(
                    0.6 * a + 0.4 * b
                    for a, b in zip(negative_metrics, positive_metrics)
                ),
                10,
            ),
        ],
    )


def test_class_with_no_support_has_zero_metrics(spark):
    confusion = evaluation.confusion_matrix(
        create_small_df(spark, [(0, 1)], OUTCOME_SCHEMA)
    )
    report = rows(evaluation.classification_report(confusion))
    assert report[:2] == [("0", 0.0, 0.0, 0.0, 1), ("1", 0.0, 0.0, 0.0, 0)]


@pytest.mark.usefixtures("cluster_like")
def test_roc_auc_with_ties_matches_mllib(spark):
    rng = random.Random(2)
    scores = [(label, rng.randrange(10 + 3 * label) / 13) for label in [0, 0, 1] * 100]
    scored = create_small_df(spark, scores, "label int, score double")
    expected = BinaryClassificationEvaluator(
        rawPredictionCol="score", numBins=0
    ).evaluate(scored)
    assert evaluation.ranking_metrics(scored, "score").first().roc_auc == pytest.approx(
        expected
    )


def test_forest_learns_synthetic_signal(spark, planted, model):
    held_out = model.predict(planted.filter(in_split(TEST)))
    assert held_out.filter("label = prediction").count() > 0.95 * held_out.count()
    importances = model.importances(spark).orderBy("rank").collect()
    assert importances[0].feature == "cart_count"
    assert sum(row.importance for row in importances) == pytest.approx(1)


def test_forest_training_is_independent_of_partitioning(planted, model):
    retrained = train_purchase_model(
        planted.repartition(3).filter(in_split(TRAIN)), SMALL_FOREST
    )
    assert_same_rows(rows(retrained.score(planted)), rows(model.score(planted)))


def test_save_and_load_preserve_features_and_scores(spark, planted, model, tmp_path):
    model.save(spark, str(tmp_path))
    loaded = PurchaseModel.load(spark, str(tmp_path))
    assert loaded.features == FEATURES
    reordered = loaded.score(planted.select(*reversed(planted.columns)))
    assert rows(reordered.select(*planted.columns, PROBABILITY_COLUMN)) == rows(
        model.score(planted)
    )


@pytest.mark.parametrize("only_label", [0, 1])
def test_single_class_model_predicts_zero_after_reload(
    spark, planted, tmp_path, only_label
):
    train_purchase_model(planted.withColumn("label", F.lit(only_label))).save(
        spark, str(tmp_path)
    )
    predicted = PurchaseModel.load(spark, str(tmp_path)).predict(planted)
    assert rows(predicted.select(PROBABILITY_COLUMN, "prediction").distinct()) == [
        (0.0, 0)
    ]


def test_tuning_selects_leaf_size_that_allows_splits(planted):
    tuning = tune_forest(
        planted, depths=[3], leaf_sizes=[5000, 5], folds=2, base=SMALL_FOREST
    )
    assert (
        tuning.settings.min_leaf_users,
        tuning.model.forest.getMinInstancesPerNode(),
    ) == (5, 5)
    chosen = tuning.candidates.filter("chosen").collect()
    assert [(row.min_leaf_users, row.cv_roc_auc > 0.9) for row in chosen] == [(5, True)]


def test_ranks_deciles_and_chart_labels(spark):
    scores = [(7, 0.5), (3, 0.5), (12_000_034, 0.6875), (9, 0.0005)]
    scored = create_small_df(
        spark, scores, f"user_id long, {PROBABILITY_COLUMN} double"
    )
    ranked = ranking.with_top_rank(ranking.with_rank_and_decile(scored), k=2)
    assert rows(
        ranking.with_chart_labels(ranked).drop("user_id", PROBABILITY_COLUMN)
    ) == [
        (1, 1, 1, "User 000034", "0.688"),
        (2, 3, 2, "User 3", "0.500"),
        (3, 6, None, "User 7", "0.500"),
        (4, 8, None, "User 9", "0.001"),
    ]
