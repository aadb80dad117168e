"""Joins and splits that keep partitions balanced under key skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlight.functions.numbers import total
from cartlight.workspace import materialize, materialize_as_table, create_small_df

ROWS_PER_LANE = 100_000

# The salt bucket (lane) size grows with the table, so that at most this many keys exceed it. That
# bounds the broadcast list of hot keys, at 12 bytes each, without omitting any of them.
MAX_HOT_KEYS = 10_000

MAX_BROADCAST_IDS = 1_000_000
MAX_BROADCAST_BYTES = 16 << 20


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_lane: int | None = None,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join skewed `rows` to a `lookup` with few rows per key, salting the hot keys.

    Equivalent to `rows.join(lookup, keys, how)`. Adaptive execution cannot split a skewed join
    when one side is an aggregate on the join key, as most lookups here are, so keys are counted
    first. The rows of a hot key are spread across salt buckets (lanes), and its lookup rows are
    replicated for each bucket. The salt is derived from the input partition ID, which also
    separates exact duplicates and is stable across task retries.

    Pass precomputed `counts`, with the keys and a `count` column, to avoid a scan of `rows`.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would return the repeated lookup rows")
    # `dtypes` ignores nested field nullability, which Parquet changes but does not affect hashes.
    if rows.select(*keys).dtypes != lookup.select(*keys).dtypes:
        raise ValueError(
            f"Both sides must have the same types for {keys}, so that they hash alike"
        )
    hot_keys = F.broadcast(
        _find_hot_keys(counts or _with_unit_count(rows, keys), keys, rows_per_lane)
    )
    num_buckets = F.coalesce("_lanes", F.lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.join(hot_keys, _matches_hot_key(keys), "left").select(
            *df.columns, salt.alias("_lane")
        )

    salted_rows = with_salt(rows, F.pmod(F.spark_partition_id(), num_buckets))
    replicated_lookup = with_salt(
        lookup, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted_rows.join(replicated_lookup, [*keys, "_lane"], how).drop("_lane")


def adaptive_lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join wide `rows` to a lookup of unknown size, avoiding a shuffle of `rows` where possible.

    The lookup is materialized and its size estimated. It is broadcast if it fits within
    `MAX_BROADCAST_BYTES`; otherwise the join is salted.
    """
    lookup = materialize_as_table(lookup)
    (size_bytes,) = lookup.agg(total(F.octet_length(F.to_json(F.struct("*"))))).first()
    if size_bytes <= MAX_BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, how)


def split_hot_rows(
    rows: DataFrame, keys: Sequence[str], rows_per_lane: int | None = None
) -> tuple[DataFrame | None, DataFrame]:
    """Return the rows of keys too large for one task (None if there are none), and the rest."""
    hot_keys = _find_hot_keys(_with_unit_count(rows, keys), keys, rows_per_lane)
    if not (collected_keys := hot_keys.collect()):
        return None, rows
    broadcast_keys = F.broadcast(
        create_small_df(rows.sparkSession, collected_keys, hot_keys.schema.toDDL())
    )
    is_hot = _matches_hot_key(keys)
    return rows.join(broadcast_keys, is_hot, "left_semi"), rows.join(
        broadcast_keys, is_hot, "left_anti"
    )


def semi_join_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose IDs appear in `keys_df`, which must contain only the ID columns.

    Up to `MAX_BROADCAST_IDS` distinct IDs are broadcast, so that `rows` is filtered without a
    shuffle. Larger sets use a salted join.
    """
    ids = materialize(keys_df.distinct())
    if ids.count() <= MAX_BROADCAST_IDS:
        return rows.join(F.broadcast(ids), ids.columns, "left_semi")
    return salted_join(rows, ids, ids.columns, "left_semi")


def _with_unit_count(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.select(*keys, F.lit(1).alias("count"))


def _find_hot_keys(
    counts: DataFrame, keys: Sequence[str], rows_per_lane: int | None
) -> DataFrame:
    """Return the hash and number of salt buckets for each key that exceeds the bucket size.

    The bucket size is `rows_per_lane`. If more than `MAX_HOT_KEYS` keys exceed that, it is raised
    to the row count of the largest key outside the top `MAX_HOT_KEYS`.
    """
    largest_keys = (
        counts.groupBy(F.xxhash64(*keys).alias("_digest"))
        .agg(F.sum("count").alias("count"))
        .filter(F.col("count") > (rows_per_lane or ROWS_PER_LANE))
        .orderBy(F.desc("count"), "_digest")
        .limit(MAX_HOT_KEYS + 1)
    )
    overflow_size = F.when(F.count("*") > MAX_HOT_KEYS, F.min("count"))
    bucket_size = F.coalesce(
        overflow_size, F.lit(rows_per_lane or ROWS_PER_LANE)
    ).alias("lane")
    return (
        largest_keys.agg(bucket_size, F.collect_list(F.struct("*")).alias("keys"))
        .select("lane", F.inline("keys"))
        .filter(F.col("count") > F.col("lane"))
        .select(
            "_digest",
            F.ceil(F.col("count") / F.col("lane")).cast("int").alias("_lanes"),
        )
    )


def _matches_hot_key(keys: Sequence[str]) -> Column:
    return F.xxhash64(*keys) == F.col("_digest")
