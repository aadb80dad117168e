"""Exact token statistics computed from a histogram of document lengths.

The corpus is tokenized once and aggregated to one row per length. With T tokens in total, there
are at most about sqrt(2T) such rows. Suffix sums over them give the number of documents and tokens
beyond any length, from which totals, quantiles and truncation at each context limit are derived.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlight.functions.numbers import total
from cartlight.llm.bpe import encode_documents
from cartlight.llm.vocabulary import Vocabulary
from cartlight.operators.ranking import with_running_totals
from cartlight.workspace import materialize, create_small_df

CONTEXT_LIMITS = tuple(2**power for power in range(7, 18))
QUANTILES = (0.0, 0.01, 0.05, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99, 0.999, 1.0)


def length_histogram(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Count `documents` by the token length of their full text, `n_tokens`.

    Null and empty texts have length 0, and duplicate rows are counted separately. Only `doc_id`
    and `text` are read, and empty input gives an empty result. Histograms of several corpora can
    be unioned and passed to `context_limit_report` together.
    """
    encoded_df = encode_documents(docs, vocabulary)
    grouped_by_length = encoded_df.groupBy(
        F.size("token_ids").cast("long").alias("n_tokens")
    )
    return grouped_by_length.agg(F.count("*").alias("documents"))


def context_limit_report(
    histogram: DataFrame,
    limits: Sequence[int] = CONTEXT_LIMITS,
    quantiles: Sequence[float] = QUANTILES,
) -> DataFrame:
    """Report truncation statistics per `context_limit`, for each histogram length and `limits`.

    - `documents` counts documents of exactly that length, and `longer_documents` those that would
      be truncated.
    - `kept_tokens` and `lost_tokens` count the tokens retained and dropped by truncating at the
      limit. Up to the next row, each extra token of context retains `longer_documents` more.
    - `quantiles` lists the requested quantiles that fall on this length. Quantile q is the smallest
      document length that at least a fraction q of the documents do not exceed.
    - `total_documents` and `total_tokens` are totals for the whole corpus.

    An empty histogram gives one row per value in `limits`, with zero counts and no quantiles.
    """
    if min(limits, default=0) < 0 or not all(
        0 <= quantile <= 1 for quantile in quantiles
    ):
        raise ValueError("Limits cannot be negative, and quantiles lie between 0 and 1")
    limits_df = create_small_df(
        histogram.sparkSession,
        [(limit, 0) for limit in limits],
        "n_tokens long, documents long",
    )
    limit = F.col("context_limit")
    doc_count = F.col("documents")
    lengths_df = materialize(
        histogram.select(*limits_df.columns)
        .union(limits_df)
        .groupBy(F.col("n_tokens").alias("context_limit"))
        .agg(F.sum(doc_count).alias("documents"))
    )
    total_documents, total_tokens = lengths_df.agg(
        total(doc_count), total(doc_count * limit)
    ).first()
    suffix_sums = {"documents_from": doc_count, "tokens_from": doc_count * limit}
    lost_tokens = F.col("tokens_from") - limit * F.col("documents_from")
    shorter_count = total_documents - F.col("documents_from")

    def match_quantile(quantile: float) -> Column:
        rank = max(1, -(-Fraction(str(quantile)) * total_documents // 1))
        return F.when(
            F.lit(rank).between(shorter_count + 1, shorter_count + doc_count),
            float(quantile),
        )

    matched_quantiles = F.array_compact(F.array(*map(match_quantile, quantiles))).cast(
        "array<double>"
    )
    return with_running_totals(lengths_df, [limit.desc()], suffix_sums).select(
        limit,
        doc_count,
        (F.col("documents_from") - doc_count).alias("longer_documents"),
        (total_tokens - lost_tokens).alias("kept_tokens"),
        lost_tokens.alias("lost_tokens"),
        matched_quantiles.alias("quantiles"),
        F.lit(total_documents).cast("long").alias("total_documents"),
        F.lit(total_tokens).cast("long").alias("total_tokens"),
    )
