"""Detect and redact credentials using fixed rules and a character-level CNN.

The network scores every candidate together with its surrounding text. Platt scaling calibrates
the logit into a probability, and each kind of candidate gets a threshold that meets a target
recall on held-out labelled findings.
"""

import math
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlight.llm.arrays import sigmoid
from cartlight.llm.corpus import sanitize_text
from cartlight.llm.secret_candidates import (
    AFTER_CHARS,
    BEFORE_CHARS,
    RULE_NAMES,
    find_candidates,
)
from cartlight.llm.secret_network import CharacterNetwork, fit_network
from cartlight.llm.workers import make_text_udf, ship_library
from cartlight.operators.ranking import RANK_COLUMN, top_k_per_group
from cartlight.workspace import materialize_as_table

PLACEHOLDER = "[SECRET]"

_BINS_PER_LOGIT = 50
_SPANS_DDL = "array<struct<kind: string, start: int, end: int, probability: double, value_start: int>>"
_SPAN_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "probability": pa.float64(),
        "value_start": pa.int32(),
    }
)

type Span = tuple[str, int, int, float, int]


@dataclass(frozen=True)
class ScannerSettings:
    """Target `recall` and training settings for the scanner.

    The network is trained on at most `max_examples` findings with values of up to
    `max_example_chars`, sampled evenly across kinds and labels. Calibration and threshold
    selection use every held-out finding, regardless of length.
    """

    recall: float = 0.98
    max_examples: int = 8_000
    max_example_chars: int = 256
    passes: int = 3
    seed: int = 42


@dataclass(frozen=True)
class SecretScanner:
    """A trained network with its Platt scaling coefficients and per-kind thresholds."""

    network: CharacterNetwork
    slope: float
    intercept: float
    thresholds: dict[str, float]

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        """Return each text's rule matches and accepted candidates, as in `find_secrets`."""
        candidates_by_text = find_candidates(texts)
        contexts = [
            (c.before, c.value, c.after)
            for candidates in candidates_by_text
            for c in candidates
        ]
        logits = self.network.logits(contexts)
        probabilities = iter(sigmoid(self.slope * logits + self.intercept).tolist())
        return [
            [
                (c.kind, c.start, c.end, probability, c.value_start)
                for c, probability in zip(candidates, probabilities)
                if c.kind in RULE_NAMES
                or probability >= self.thresholds.get(c.kind, 0.5)
            ]
            for candidates in candidates_by_text
        ]

    def redact(self, texts: pa.Array) -> pa.Array:
        """Replace each detected value with `PLACEHOLDER`, merging values that overlap."""
        redacted = []
        for text, spans in zip(texts.to_pylist(), self.spans(texts)):
            parts, cursor = [], 0
            for start, end in sorted((start, end) for _, _, end, _, start in spans):
                if start >= cursor:
                    parts += [text[cursor:start], PLACEHOLDER]
                cursor = max(cursor, end)
            redacted.append("".join([*parts, text[cursor:]]))
        return pa.array(redacted, pa.string())


def fit_scanner(
    findings: DataFrame, settings: ScannerSettings = ScannerSettings()
) -> SecretScanner:
    """Fit a scanner on rows of `kind`, `before`, `value`, `after` and `label` (1 for a secret).

    A quarter of the values are held out. Each kind's threshold is 0.5, or lower if needed to meet
    the target recall on its held-out secrets. Values are deduplicated per kind and label so that
    boilerplate does not bias the fit. Null context is treated as empty, and rows without a value
    or a label are ignored. Both labels must be present.
    """
    context = F.struct(
        F.right(sanitize_text("before"), F.lit(BEFORE_CHARS)).alias("before"),
        F.left(sanitize_text("after"), F.lit(AFTER_CHARS)).alias("after"),
    )
    labelled_df = materialize_as_table(
        findings.filter((F.col("value") != "") & F.col("label").isin(0, 1))
        .groupBy("kind", "value", F.col("label").cast("int").alias("label"))
        .agg(F.min_by(context, F.xxhash64(context)).alias("context"))
        .select("kind", "value", "label", "context.*")
    )
    is_held_out = F.pmod(F.xxhash64(F.lit(settings.seed), "value"), F.lit(4)) == 0
    network = _fit_on_sample(labelled_df.filter(~is_held_out), settings)

    bins = _collect_logit_histogram(labelled_df.filter(is_held_out), network)
    columns = (
        np.array([row[name] for row in bins], float)
        for name in ("logit", "label", "count")
    )
    slope, intercept = fit_platt_scaling(*columns)
    positives_by_kind = defaultdict(list)
    for row in bins:
        if row["label"]:
            positives_by_kind[row["kind"]].append(
                (sigmoid(slope * row["logit"] + intercept), row["count"])
            )
    thresholds = {
        kind: min(recall_threshold(score_counts, settings.recall), 0.5)
        for kind, score_counts in positives_by_kind.items()
    }
    return SecretScanner(network, slope, intercept, thresholds)


def find_secrets(docs: DataFrame, scanner: SecretScanner) -> DataFrame:
    """Add a `secrets` column of spans detected in the full `text`, in one pass without a shuffle.

    Each span has a `kind`, a `start` and an exclusive `end` in code points, and a `probability`.
    The secret itself begins at `value_start`, after any prefix such as `password=`. Spans are
    sorted by start, then kind, and may overlap. Null and empty texts have no spans. Duplicate rows
    are preserved, an existing `secrets` column is replaced, and empty input gives an empty result.
    """

    def scan_texts(texts: pa.Array) -> pa.Array:
        return pa.array(scanner.spans(texts), pa.list_(_SPAN_ARROW_TYPE))

    return docs.withColumn(
        "secrets",
        make_text_udf(docs.sparkSession, scan_texts, _SPANS_DDL)(sanitize_text()),
    )


def redact_secrets(docs: DataFrame, scanner: SecretScanner) -> DataFrame:
    """Replace the values that `find_secrets` detects with `PLACEHOLDER`. Null `text` stays null.

    If there is an `n_chars` column, it is recomputed for rows whose text changes.
    """
    redacted = make_text_udf(docs.sparkSession, scanner.redact, "string")(
        sanitize_text()
    )
    updates = {"text": F.when(F.col("text").isNotNull(), redacted)}
    if "n_chars" in docs.columns:
        length = F.length(redacted).cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = F.when(redacted != F.col("text"), length).otherwise(
            F.col("n_chars")
        )
    return docs.withColumns(updates)


def fit_platt_scaling(
    logits: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept that calibrate logits, using `counts` as sample weights.

    Labels are smoothed with one pseudo-count in each direction, so the fit stays finite when the
    classes are separable. Uses Newton's method with step halving. The slope is clamped to stay
    positive.
    """
    num_positives = counts @ labels
    num_negatives = counts @ (1 - labels)
    if not num_positives or not num_negatives:
        return 1.0, 0.0
    targets = np.where(
        labels, (num_positives + 1) / (num_positives + 2), 1 / (num_negatives + 2)
    )
    design, coefs = np.column_stack([logits, np.ones(len(logits))]), np.zeros(2)

    def log_loss(coefs: np.ndarray) -> float:
        return counts @ (np.logaddexp(0, design @ coefs) - targets * (design @ coefs))

    for _ in range(50):
        probabilities = sigmoid(design @ coefs)
        hessian = (
            design.T * counts * probabilities * (1 - probabilities)
        ) @ design + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (counts * (probabilities - targets)))
        while log_loss(coefs - step) > log_loss(coefs):
            step /= 2
        coefs -= step
    return max(float(coefs[0]), 1e-6), float(coefs[1])


def recall_threshold(score_counts: list[tuple[float, int]], recall: float) -> float:
    """Return the highest threshold that an unseen secret meets with probability at least `recall`.

    `score_counts` holds (score, count) pairs for the held-out secrets. A new secret is equally
    likely to take any rank among n held-out ones, so the lowest `(n + 1) * (1 - recall)` ranks may
    fall below the threshold. With too few samples for that, the lowest observed score is returned.
    """
    scores, counts = zip(*sorted(score_counts))
    rank = max(math.floor((sum(counts) + 1) * (1 - recall)), 1)
    return float(scores[np.searchsorted(np.cumsum(counts), min(rank, sum(counts)))])


def _fit_on_sample(findings: DataFrame, settings: ScannerSettings) -> CharacterNetwork:
    eligible_df = findings.filter(F.length("value") <= settings.max_example_chars)
    hashed_df = eligible_df.withColumn("draw", F.xxhash64(*findings.columns))
    ranked_df = top_k_per_group(
        hashed_df, ["kind", "label"], settings.max_examples, "draw", "value"
    )
    sample = (
        ranked_df.orderBy(RANK_COLUMN, "draw")
        .limit(settings.max_examples)
        .toArrow()
        .sort_by("draw")
    )
    labels = sample["label"].to_numpy()
    if labels.all() or not labels.any():
        raise ValueError("The scanner needs findings of both labels to learn from")
    contexts = zip(*(sample[name].to_pylist() for name in ("before", "value", "after")))
    return fit_network(list(contexts), labels, settings.passes, settings.seed)


def _collect_logit_histogram(findings: DataFrame, network: CharacterNetwork) -> list:
    """Collect counts by `kind`, `label` and `logit`, rounded down to its bin.

    The output weights bound the logits, and therefore the number of bins collected.
    """
    ship_library(findings.sparkSession)

    @F.arrow_udf("double")
    def predict_logit(before: pa.Array, value: pa.Array, after: pa.Array) -> pa.Array:
        contexts = zip(before.to_pylist(), value.to_pylist(), after.to_pylist())
        return pa.array(network.logits(list(contexts)))

    logit_bin = (
        F.floor(predict_logit("before", "value", "after") * _BINS_PER_LOGIT)
        / _BINS_PER_LOGIT
    )
    return findings.groupBy("kind", "label", logit_bin.alias("logit")).count().collect()
