"""Labelling, baseline and model evaluation queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlight.defaults import AS_OF, REFERENCE_DATE
from cartlight.features.users import add_rfm_segments, user_rfm_base
from cartlight.operators.filters import filter_since_cutoff
from cartlight.prediction import (
    baselines,
    evaluation,
    labels,
    monitoring,
    ranking,
    sampling,
    snapshots,
)
from cartlight.prediction.backtest import backtest
from cartlight.prediction.model import PROBABILITY_COLUMN, split_and_train
from cartlight.prediction.products import rank_interacted_products
from cartlight.prediction.sampling import TEST, TRAIN, in_split
from cartlight.prediction.tuning import tune_forest
from cartlight.sources.dataset import read_events, read_stored_users
from cartlight.sources.exports import read_ranking_csv, write_ranking_csv
from cartlight.workspace import materialize, new_work_folder


def purchase_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each stored user by whether they purchased in the week derived from their recency."""
    users = snapshots.extract_stored_features(read_stored_users(spark, data_dir))
    return labels.with_purchase_labels(users, read_events(spark, data_dir)).drop(
        *snapshots.FEATURES
    )


def label_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return diagnostics showing whether the stored users' labels are suitable for training."""
    events = read_events(spark, data_dir)
    time_range = labels.get_purchase_time_range(events)
    users = snapshots.extract_stored_features(read_stored_users(spark, data_dir))
    return labels.label_diagnostics(
        labels.with_purchase_labels(users, events, span=time_range), time_range
    )


def single_class_relabel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label fresh features by recency, adding synthetic positives if there is only one class."""
    events = read_events(spark, data_dir)
    users = add_rfm_segments(user_rfm_base(filter_since_cutoff(events)))
    labelled_df = labels.with_purchase_labels(users, events).select(
        "user_id", F.col("label").alias("original_label"), "label"
    )
    return labels.synthesize_labels_if_single_class(materialize(labelled_df))


def training_set_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model features at the as-of time, with labels from the following week."""
    return snapshots.training_set(read_events(spark, data_dir))


def split_and_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled user's split and the weight that balances the training classes."""
    users = baselines.baseline_outcomes(read_events(spark, data_dir)).select(
        "user_id", "label"
    )
    return sampling.with_balanced_class_weights(
        materialize(sampling.train_test_split(users))
    )


def baseline_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix for the baseline that predicts last week's buyers buy again."""
    return evaluation.confusion_matrix(
        baselines.baseline_outcomes(read_events(spark, data_dir))
    )


def baseline_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return precision, recall and F1 for the repeat-purchase baseline."""
    return evaluation.classification_report(baseline_confusion_matrix(spark, data_dir))


def baseline_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ROC and precision-recall curve points for the interaction score baseline."""
    outcomes = baselines.baseline_outcomes(read_events(spark, data_dir))
    return evaluation.threshold_curve(outcomes, "score")


def top_users_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ten most engaged users as CSV, then read them back and add chart labels."""
    export_path = f"{new_work_folder(spark, 'export')}/top_predicted_users"
    scored_df = baselines.engagement_probability(
        filter_since_cutoff(read_events(spark, data_dir))
    )
    write_ranking_csv(ranking.top_predicted_users(scored_df), export_path)
    return ranking.with_chart_labels(
        ranking.top_predicted_users(read_ranking_csv(spark, export_path))
    )


def purchase_model_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature importances of the trained model."""
    model, _ = split_and_train(training_set_as_of(spark, data_dir))
    return model.importances(spark)


def purchase_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trained model's precision, recall and F1 on the test set."""
    confusion_df = evaluation.confusion_matrix(_predict_test_users(spark, data_dir))
    return evaluation.classification_report(confusion_df)


def purchase_model_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trained model's gains and lift by decile on the test set."""
    return monitoring.gains_table(_predict_test_users(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift between the training date and the scoring date."""
    feature_snapshots = snapshots.FeatureSnapshots(
        read_events(spark, data_dir), [AS_OF, REFERENCE_DATE]
    )
    return monitoring.feature_drift(
        feature_snapshots.features(AS_OF), feature_snapshots.features(REFERENCE_DATE)
    )


def predict_product_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the products each user interacted with by the probability of purchase within a week."""
    return rank_interacted_products(
        read_events(spark, data_dir), new_work_folder(spark, "products")
    )


def purchase_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-time scores for four consecutive weeks."""
    return backtest(read_events(spark, data_dir), new_work_folder(spark, "backtest"))


def tune_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cross-validation results per candidate, with test metrics for the selected one."""
    users = materialize(sampling.train_test_split(training_set_as_of(spark, data_dir)))
    tuning_result = tune_forest(users.filter(in_split(TRAIN)))
    test_scores = tuning_result.model.score(users.filter(in_split(TEST)))
    test_metrics = evaluation.ranking_metrics(test_scores, PROBABILITY_COLUMN)
    metrics_if_chosen = F.when(
        F.col("chosen"), test_metrics.select(F.struct("*")).scalar()
    )
    test_metric_cols = {
        f"test_{name}": metrics_if_chosen[name] for name in test_metrics.columns
    }
    return tuning_result.candidates.withColumns(test_metric_cols)


def _predict_test_users(spark: SparkSession, data_dir: str) -> DataFrame:
    model, users = split_and_train(training_set_as_of(spark, data_dir))
    return model.predict(users.filter(in_split(TEST)))
