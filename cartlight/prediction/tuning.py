"""Cross-validated grid search over the random forest's depth and leaf size."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlight.functions.numbers import deterministic_uniform
from cartlight.operators.ranking import with_positions
from cartlight.prediction.model import (
    DEFAULT_FOREST_SETTINGS,
    ForestSettings,
    PurchaseModel,
    train_purchase_model,
    build_training_matrix,
)
from cartlight.prediction.sampling import count_users_by_class
from cartlight.session import MAX_CONCURRENT_JOBS
from cartlight.workspace import create_small_df

log = logging.getLogger(__name__)

_CANDIDATE_SCHEMA = "max_depth int, min_leaf_users int, cv_roc_auc double, cv_roc_auc_std double, chosen boolean"


@dataclass(frozen=True)
class TuningResult:
    """Scores per candidate, the best settings, and the model refit on the full training set."""

    candidates: DataFrame
    settings: ForestSettings
    model: PurchaseModel


def tune_forest(
    train: DataFrame,
    depths: Sequence[int] = (4, 8),
    leaf_sizes: Sequence[int] = (10, 50),
    folds: int = 3,
    base: ForestSettings = DEFAULT_FOREST_SETTINGS,
) -> TuningResult:
    """Select the depth and leaf size with the best mean cross-validated ROC AUC.

    Folds are stratified by label. If either class has fewer users than folds, cross-validation is
    skipped: the scores are null, no candidate is chosen, and the `base` settings are used.
    """
    spark = train.sparkSession
    grid = list(product(depths, leaf_sizes))
    class_counts = count_users_by_class(train)
    if len(class_counts) < 2 or min(class_counts.values()) < folds:
        log.warning(
            "No candidate is chosen: users by label %s cannot fill %d folds",
            class_counts,
            folds,
        )
        rows = ((*candidate, None, None, False) for candidate in grid)
        candidates = create_small_df(spark, rows, _CANDIDATE_SCHEMA)
        return TuningResult(candidates, base, train_purchase_model(train, base))

    stratified_order = [
        "label",
        deterministic_uniform("user_id", "fold", base.seed),
        "user_id",
    ]
    train_with_folds = with_positions(train, stratified_order, "fold")
    train_with_folds = train_with_folds.withColumn(
        "fold", (F.col("fold") % folds).cast("int")
    )
    forest = base.estimator()
    cv_model = CrossValidator(
        estimator=forest,
        estimatorParamMaps=[
            {forest.maxDepth: depth, forest.minInstancesPerNode: leaf_size}
            for depth, leaf_size in grid
        ],
        evaluator=BinaryClassificationEvaluator(
            rawPredictionCol="probability", numBins=0
        ),
        numFolds=folds,
        foldCol="fold",
        parallelism=MAX_CONCURRENT_JOBS,
    ).fit(build_training_matrix(train_with_folds, keys=("user_id", "fold")))
    scores = list(zip(map(float, cv_model.avgMetrics), map(float, cv_model.stdMetrics)))
    best_index = max(range(len(grid)), key=lambda index: scores[index][0])

    rows = (
        (*grid[index], *score, index == best_index)
        for index, score in enumerate(scores)
    )
    settings = replace(
        base, max_depth=grid[best_index][0], min_leaf_users=grid[best_index][1]
    )
    model = PurchaseModel(forest=cv_model.bestModel)
    return TuningResult(
        create_small_df(spark, rows, _CANDIDATE_SCHEMA), settings, model
    )
