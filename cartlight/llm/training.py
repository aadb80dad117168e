"""Shared utilities for document classifiers: holdout split, bounded sampling and scoring."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlight.llm.corpus import sanitize_text
from cartlight.llm.workers import make_text_udf
from cartlight.workspace import materialize, create_small_df

FOLDS, HELD_OUT_FOLD = 4, 2


class SampleLimits(NamedTuple):
    """Maximum document count and total text bytes of a training sample."""

    documents: int = 4096
    text_bytes: int = 16 << 20


class TrainingSample(NamedTuple):
    """Full texts and their binary labels, in a deterministic order based only on row content."""

    texts: pa.Array
    labels: np.ndarray


def is_held_out() -> Column:
    """Return whether `doc_id` is in the 25% evaluation fold. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(HELD_OUT_FOLD)


def collect_training_sample(
    docs: DataFrame,
    labels_df: DataFrame,
    label_col: str,
    limits: SampleLimits = SampleLimits(),
) -> TrainingSample:
    """Collect a pseudo-random sample of labelled documents within `limits`, excluding the holdout.

    Null ids and labels other than 0 and 1 are ignored. Conflicting labels for an id resolve to 1,
    and duplicate rows count once. Texts that exceed the remaining byte budget are skipped rather
    than truncated.
    """
    sampled_labels_df = (
        labels_df.filter(F.col("doc_id").isNotNull() & ~is_held_out())
        .select("doc_id", F.col(label_col).try_cast("int").alias("label"))
        .filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(limits.documents)
    )
    candidates_df = materialize(
        docs.select("doc_id", sanitize_text().alias("text"))
        .join(F.broadcast(sampled_labels_df), "doc_id")
        .select(F.xxhash64("doc_id", "text").alias("draw"), "text", "label")
    )
    sizes_df = (
        candidates_df.select("draw", F.octet_length("text")).distinct().orderBy("draw")
    )
    selected_keys = []
    remaining_bytes = limits.text_bytes
    for sample_key, num_bytes in sizes_df.take(limits.documents):
        if num_bytes <= remaining_bytes:
            selected_keys.append((sample_key,))
            remaining_bytes -= num_bytes
    selected_keys_df = F.broadcast(
        create_small_df(docs.sparkSession, selected_keys, "draw long")
    )
    sample = (
        candidates_df.join(selected_keys_df, "draw")
        .distinct()
        .toArrow()
        .sort_by("draw")
    )
    return TrainingSample(sample["text"].combine_chunks(), sample["label"].to_numpy())


def with_scores(
    docs: DataFrame, predict_proba: Callable[[pa.Array], np.ndarray], threshold: float
) -> DataFrame:
    """Add `score` and `predicted` (1 if `score >= threshold`) in one pass without a shuffle.

    `predict_proba` is a bound method of a fitted model. It is broadcast along with the model,
    whose size is limited by its settings.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(predict_proba)
    score_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: pa.array(broadcast_model.value(texts)),
        "double",
    )
    scored_df = docs.withColumn("score", score_udf(sanitize_text()))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def shuffled_epoch_indices(num_examples: int, epochs: int, seed: int) -> np.ndarray:
    """Return one seeded permutation of the example indices per epoch, concatenated."""
    rng = np.random.default_rng(seed)
    return np.concatenate([rng.permutation(num_examples) for _ in range(epochs)])
