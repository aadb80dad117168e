"""The purchase model: a class-balanced MLlib random forest over the user features."""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlight.defaults import SEED
from cartlight.prediction.sampling import (
    TRAIN,
    balanced_weight,
    count_users_by_class,
    in_split,
    train_test_split,
)
from cartlight.prediction.snapshots import FEATURES
from cartlight.sources.commits import CommitLog
from cartlight.workspace import materialize, create_small_df

log = logging.getLogger(__name__)

PROBABILITY_COLUMN = "purchase_probability"

# Declaring both classes saves MLlib a pass over the labels, and keeps the probability vector at
# length two even when a cross-validation fold contains a single class.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. Depth and leaf size bound the model size at any data scale."""

    trees: int = 100
    max_depth: int = 8
    min_leaf_users: int = 10
    max_bins: int = 64
    seed: int = SEED

    def estimator(self) -> RandomForestClassifier:
        """Build a classifier with Gini impurity, bootstrap sampling and sqrt feature subsets."""
        return RandomForestClassifier(
            numTrees=self.trees,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_users,
            maxBins=self.max_bins,
            seed=self.seed,
            featureSubsetStrategy="sqrt",
            weightCol="weight",
        )


DEFAULT_FOREST_SETTINGS = ForestSettings()


@dataclass(frozen=True)
class PurchaseModel:
    """A fitted forest and its feature names in vector order. Without a forest, all scores are 0."""

    features: Sequence[str] = FEATURES
    forest: RandomForestClassificationModel | None = None

    def score(self, df: DataFrame) -> DataFrame:
        """Add `purchase_probability`, the probability of label 1."""
        if self.forest is None:
            return df.withColumn(PROBABILITY_COLUMN, F.lit(0.0))
        scored_df = self.forest.transform(assemble_features(df, self.features))
        return scored_df.select(
            *df.columns, vector_to_array("probability")[1].alias(PROBABILITY_COLUMN)
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `purchase_probability` and `prediction`, which is 1 above one half."""
        return self.score(df).withColumn(
            "prediction", (F.col(PROBABILITY_COLUMN) > 0.5).cast("int")
        )

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return the normalised impurity-based feature importances, ranked in descending order."""
        importances = [0.0] * len(self.features)
        if self.forest is not None:
            importances = self.forest.featureImportances.toArray().tolist()
        ranked = sorted(zip(self.features, importances), key=lambda entry: -entry[1])
        rows = (
            (name, importance, rank)
            for rank, (name, importance) in enumerate(ranked, start=1)
        )
        return create_small_df(
            spark, rows, "feature string, importance double, rank int"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Publish the model as an MLlib pipeline whose first stage stores the feature names."""
        commit_log = CommitLog(spark, path)
        latest_commit = commit_log.latest()
        write_id = commit_log.unused_write_id(latest_commit)
        assembler = VectorAssembler(inputCols=list(self.features), outputCol="features")
        stages = [assembler] if self.forest is None else [assembler, self.forest]
        PipelineModel(stages).save(commit_log.folder(write_id))
        commit_log.publish(latest_commit, [write_id])

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PurchaseModel":
        """Load the most recently saved model from `path`."""
        commit_log = CommitLog(spark, path)
        (write_id,) = commit_log.published().writes
        assembler, *forest = PipelineModel.load(commit_log.folder(write_id)).stages
        return cls(tuple(assembler.getInputCols()), *forest)


def assemble_features(
    df: DataFrame, feature_cols: Sequence[str] = FEATURES
) -> DataFrame:
    """Add the `features` vector column, imputing nulls with 0."""
    imputed_cols = {
        f"_{name}": F.coalesce(F.col(name).cast("double"), F.lit(0.0))
        for name in feature_cols
    }
    assembler = VectorAssembler(inputCols=list(imputed_cols), outputCol="features")
    return assembler.transform(df.withColumns(imputed_cols)).drop(*imputed_cols)


def build_training_matrix(
    train_df: DataFrame,
    feature_cols: Sequence[str] = FEATURES,
    keys: Sequence[str] = ("user_id",),
) -> DataFrame | None:
    """Return feature vectors, labels and balanced class weights, or None unless both classes occur.

    Bootstrap sampling depends on partitioning and row order, so rows are repartitioned and sorted
    by `keys`: the same input gives the same forest on any cluster and after any retry. Each
    partition shuffles one histogram per tree node, so the partition count grows only with the
    square root of the row count.
    """
    class_counts = count_users_by_class(train_df)
    if len(class_counts) < 2:
        log.warning(
            "Training users by label are %s, so every probability will be 0",
            class_counts,
        )
        return None
    num_partitions = math.ceil(math.sqrt(sum(class_counts.values())) / 16)
    partitioned_df = train_df.repartition(num_partitions, *keys).sortWithinPartitions(
        *keys
    )
    return assemble_features(partitioned_df, feature_cols).select(
        *keys,
        "features",
        F.col("label").cast("double").alias("label", metadata=_BINARY_LABEL_METADATA),
        balanced_weight(class_counts).alias("weight"),
    )


def train_purchase_model(
    train_df: DataFrame, settings: ForestSettings = DEFAULT_FOREST_SETTINGS
) -> PurchaseModel:
    """Fit the random forest. `train_df` is scanned several times, so pass a table or a checkpoint.

    Each row's node IDs are cached between tree levels to avoid traversing every tree from the root
    again. This uses more cache to reduce training time, and produces the same forest.
    """
    matrix = build_training_matrix(train_df)
    estimator = settings.estimator().setCacheNodeIds(True)
    return PurchaseModel(forest=None if matrix is None else estimator.fit(matrix))


def split_and_train(
    labelled_df: DataFrame, settings: ForestSettings = DEFAULT_FOREST_SETTINGS
) -> tuple[PurchaseModel, DataFrame]:
    """Hold out a test set and fit on the rest; return the model and all users with `split`."""
    users = materialize(train_test_split(labelled_df, seed=settings.seed))
    if users.isEmpty():
        log.error("There are no users, so no model is trained")
        return PurchaseModel(), users
    return train_purchase_model(users.filter(in_split(TRAIN)), settings), users
