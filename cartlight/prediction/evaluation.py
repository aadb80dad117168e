"""Classification and ranking metrics for a binary `label`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlight.functions.numbers import safe_divide, total
from cartlight.operators.ranking import with_running_totals

CLASSES = (0, 1)
METRICS = ("precision", "recall", "f1")


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Count `users` for all four combinations of `label` and `prediction`."""
    cells = (
        F.struct(
            F.lit(label).alias("label"),
            F.lit(prediction).alias("prediction"),
            F.count_if(
                (F.col("label") == label) & (F.col("prediction") == prediction)
            ).alias("users"),
        )
        for label in CLASSES
        for prediction in CLASSES
    )
    return predictions.agg(F.array(*cells).alias("cells")).select(F.inline("cells"))


def classification_report(confusion_df: DataFrame) -> DataFrame:
    """Compute precision, recall, F1 and support from a `confusion_matrix`.

    There is an `entry` for each class that occurs as label or prediction, and for `accuracy`,
    `macro avg` and `weighted avg`. Undefined ratios are 0.
    """
    is_actual, is_predicted = (
        F.col(name) == F.col("class") for name in ("label", "prediction")
    )
    true_positives, actual_count, predicted_count = (
        total(F.when(condition, F.col("users")))
        for condition in (is_actual & is_predicted, is_actual, is_predicted)
    )
    class_metrics = (
        confusion_df.filter(F.col("users") > 0)
        .withColumn(
            "class", F.explode(F.array_distinct(F.array("label", "prediction")))
        )
        .groupBy("class")
        .agg(
            safe_divide(true_positives, predicted_count).alias("precision"),
            safe_divide(true_positives, actual_count).alias("recall"),
            safe_divide(2 * true_positives, actual_count + predicted_count).alias("f1"),
            actual_count.alias("support"),
        )
    )

    def build_entry(
        name: Column, weight: Column, source_cols: tuple[str, ...] = METRICS
    ) -> Column:
        values = (
            F.col(source_col).alias(metric)
            for metric, source_col in zip(METRICS, source_cols)
        )
        return F.struct(
            name.alias("entry"), weight.cast("long").alias("weight"), *values
        )

    # Every entry is a weighted mean over classes. Accuracy is the recall weighted by support.
    entries = F.array(
        build_entry(F.col("class").cast("string"), F.lit(1)),
        build_entry(F.lit("accuracy"), F.col("support"), ("recall",) * 3),
        build_entry(F.lit("macro avg"), F.lit(1)),
        build_entry(F.lit("weighted avg"), F.col("support")),
    )
    weight = F.col("weight")
    weighted_means = (
        (F.sum(weight * F.col(name)) / F.sum(weight)).alias(name) for name in METRICS
    )
    return (
        class_metrics.select("support", F.inline(entries))
        .groupBy("entry")
        .agg(*weighted_means, F.sum("support").alias("support"))
    )


def threshold_curve(scored_df: DataFrame, score_col: str) -> DataFrame:
    """Compute the ROC and precision-recall curve points, using each distinct score as a threshold.

    Users at or above a threshold are predicted positive, so tied scores share a single point.
    """
    threshold_counts = _cumulative_threshold_counts(scored_df, score_col)
    positives, negatives = (
        threshold_counts.agg(F.sum(name)).scalar()
        for name in ("positives", "negatives")
    )
    true_positives = F.col("true_positives")
    false_positives = F.col("false_positives")
    return threshold_counts.select(
        "threshold",
        true_positives,
        false_positives,
        safe_divide(true_positives, true_positives + false_positives).alias(
            "precision"
        ),
        safe_divide(true_positives, positives).alias("recall"),
        safe_divide(false_positives, negatives).alias("false_positive_rate"),
    )


def ranking_metrics(
    scored_df: DataFrame, score_col: str, threshold: float = 0.5
) -> DataFrame:
    """Return one row with `users`, `buyers`, exact `roc_auc`, `precision` and `recall`.

    Precision and recall treat scores strictly above `threshold` as positive. ROC AUC is the
    probability that a buyer scores higher than a non-buyer, with ties counting as 0.5. It is null
    unless both classes are present.
    """
    positives = F.col("positives")
    negatives = F.col("negatives")
    concordant_pairs = F.sum(negatives * (F.col("true_positives") - positives / 2))
    total_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    is_predicted_positive = F.col("threshold") > threshold
    true_positives = total(F.when(is_predicted_positive, positives))
    return _cumulative_threshold_counts(scored_df, score_col).agg(
        total(positives + negatives).alias("users"),
        total(positives).alias("buyers"),
        F.try_divide(concordant_pairs, total_pairs).alias("roc_auc"),
        safe_divide(
            true_positives, total(F.when(is_predicted_positive, positives + negatives))
        ).alias("precision"),
        safe_divide(true_positives, total(positives)).alias("recall"),
    )


def _cumulative_threshold_counts(scored_df: DataFrame, score_col: str) -> DataFrame:
    threshold_counts = scored_df.groupBy(F.col(score_col).alias("threshold")).agg(
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(F.col("label") == 0).alias("negatives"),
    )
    running_total_cols = {
        "true_positives": F.col("positives"),
        "false_positives": F.col("negatives"),
    }
    return with_running_totals(
        threshold_counts, [F.desc("threshold")], running_total_cols
    )
