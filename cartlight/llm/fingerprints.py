"""Weighted MinHash fingerprints via consistent weighted sampling, using only built-in functions.

A document is a bag of terms weighted by term frequency. Each sample selects one term and a level
bounded by its weight, using Gamma-distributed values that depend only on the term (Ioffe,
"Improved Consistent Sampling, Weighted Minhash and L1 Sketching", 2010). The probability that two
documents' samples match equals their generalised Jaccard similarity: the sum of the per-term
minimum weights divided by the sum of the per-term maximum weights.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlight.llm.corpus import repeat_rows, sanitize_text

NUM_SAMPLES = 32

# Six hex digits give distinct samples a collision probability of about 1 in 16 million.
DIGITS_PER_SAMPLE = 6

_UNIFORM_BITS = 21


def weighted_fingerprints(
    docs: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    samples: int = NUM_SAMPLES,
    seed: int = 42,
) -> DataFrame:
    """Return each row's `keys` and a hexadecimal `fingerprint` of its full `text`.

    Terms are whitespace-delimited and case-sensitive. They are counted within each row and
    aggregated map-side, so only `samples` values per document are shuffled.

    Null, empty and blank texts are treated as a single empty term, so they match only each other.
    Keys may be null or non-unique, and duplicate rows are preserved. Other columns are ignored,
    and empty input produces an empty result.
    """
    key_aliases = [f"key_{i}" for i in range(len(keys))]
    # Duplicate rows are grouped and counted within each input partition, then restored afterwards.
    keyed_docs = docs.select(
        *(F.col(key).alias(alias) for key, alias in zip(keys, key_aliases)),
        F.xxhash64(sanitize_text(), F.spark_partition_id()).alias("digest"),
        sanitize_text().alias("text"),
    )
    min_draws = [
        F.min(_sample_term(F.col("term"), F.col("weight"), i)) for i in range(samples)
    ]
    terms = _explode_weighted_terms(keyed_docs, seed)
    signatures = terms.groupBy(*key_aliases, "digest").agg(
        F.count_if(F.col("place") == 0).alias("copies"),
        F.array(*min_draws).alias("draws"),
    )
    return repeat_rows(signatures, "copies").select(
        *(F.col(alias).alias(key) for key, alias in zip(keys, key_aliases)),
        F.array_join(F.transform("draws", _sample_to_hex), "").alias("fingerprint"),
    )


def estimate_jaccard_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching samples in two fingerprints, or null if either is null.

    This estimates the generalised Jaccard similarity J, with variance `J * (1 - J) / samples`.
    """
    width = F.lit(DIGITS_PER_SAMPLE)
    starts = F.sequence(
        F.lit(1), F.shiftright(F.length(F.concat(left, right)), 1), width
    )
    matches = F.filter(
        starts, lambda pos: F.substr(left, pos, width) == F.substr(right, pos, width)
    )
    return F.array_size(matches) / F.array_size(starts)


def _explode_weighted_terms(docs: DataFrame, seed: int) -> DataFrame:
    """Explode each text into one row per distinct `term`, with its index (`place`) and `weight`.

    Weights are the run lengths of the sorted term hashes. A text with no terms produces a single
    placeholder term with hash 0.
    """

    def hash_term(term: Column) -> Column:
        return F.xxhash64(F.lit(seed), term)

    def is_run_end(pos: Column) -> Column:
        return ~F.get("hashes", pos - 1).eqNullSafe(F.get("hashes", pos))

    hashes = F.array_remove(
        F.transform(F.split("text", r"\s+"), hash_term), hash_term(F.lit(""))
    )
    run_ends = F.filter(F.sequence(F.lit(1), F.size("hashes")), is_run_end)
    end = F.col("end")
    start = F.coalesce(F.get("ends", F.col("place") - 1), F.lit(0))
    # Explode a single-element array so the optimizer cannot inline and recompute the expression.
    return (
        docs.withColumn("hashes", F.explode(F.array(F.sort_array(hashes))))
        .withColumn("ends", F.explode(F.array(run_ends)))
        .select("*", F.posexplode_outer("ends").alias("place", "end"))
        .withColumns({"term": F.get("hashes", end - 1), "weight": end - start})
        .fillna({"place": 0, "term": 0, "weight": 1})
    )


def _sample_term(term: Column, weight: Column, sample_index: int) -> Column:
    """Compute a term's draw for one sample. The minimum identifies the selected term and level.

    With r and c from Gamma(2, 1) and a uniform b, the level is t = floor(ln(weight) / r + b) and
    the draw is c / exp(r * (t - b + 1)). For uniform u and v, r = -ln(uv) and b = ln(u) / ln(uv)
    have the required distributions. The draw then simplifies to c * v * (uv)^t, and t is 0
    whenever weight * v < 1, which skips two of the three logarithms for most terms.
    """
    uv_hash, gamma_hash = (
        F.xxhash64(F.lit(2 * sample_index + i), term) for i in range(2)
    )
    u = _uniform_from_hash(uv_hash, 0)
    v = _uniform_from_hash(uv_hash, 1)
    gamma = -F.log(
        _uniform_from_hash(gamma_hash, 0) * _uniform_from_hash(gamma_hash, 1)
    )
    level = F.floor(F.log(u / weight) / F.log(u * v))
    return gamma * v * F.when(weight * v < 1, 1.0).otherwise(F.pow(u * v, level))


def _uniform_from_hash(hash_value: Column, field_index: int) -> Column:
    """Map one of a hash's three independent bit fields to a uniform value in (0, 1)."""
    bit_field = F.shiftrightunsigned(
        hash_value, field_index * _UNIFORM_BITS
    ).bitwiseAND(2**_UNIFORM_BITS - 1)
    return (bit_field + 0.5) * 2.0**-_UNIFORM_BITS


def _sample_to_hex(draw: Column) -> Column:
    truncated_hash = F.shiftrightunsigned(F.xxhash64(draw), 64 - 4 * DIGITS_PER_SAMPLE)
    return F.format_string(f"%0{DIGITS_PER_SAMPLE}x", truncated_hash)
