"""Top-k, global row numbers and running totals without a single-partition sort."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlight.functions.numbers import total
from cartlight.operators.joins import split_hot_rows
from cartlight.workspace import materialize, create_small_df

RANK_COLUMN = "rank"
SLICE, PLACE = "_slice", "_place"

# `monotonically_increasing_id` stores the row index within a partition in its lowest 33 bits.
_ROW_IN_PARTITION_MASK = (1 << 33) - 1


def top_k(df: DataFrame, k: int, by: str, key: str) -> DataFrame:
    """Return the top `k` rows by the numeric column `by`, with a 1-based `rank`.

    Ties are broken by ascending `key`.
    """
    top_rows = df.orderBy(F.desc(by), key).limit(k)
    entry = F.struct(
        F.col(by).isNull(), -F.col(by), F.col(key), F.struct("*").alias("row")
    )
    ranked = top_rows.agg(
        F.posexplode(F.sort_array(F.collect_list(entry))).alias("index", "entry")
    )
    return ranked.select("entry.row.*", (F.col("index") + 1).alias(RANK_COLUMN))


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], k: int, by: Column | str, key: str
) -> DataFrame:
    """Return the top `k` rows of each group, ranked as in `top_k`.

    Spark plans this filter as a window group limit before the shuffle, so every task emits at
    most `k` rows per group, regardless of group size.
    """
    window = Window.partitionBy(*group_cols).orderBy(F.desc(by), key)
    return df.withColumn(RANK_COLUMN, F.row_number().over(window)).filter(
        F.col(RANK_COLUMN) <= k
    )


def with_ranks_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based `rank` within each group. `order_by` must be unique within a group.

    Regular groups use a window function. Hot groups are ranked across multiple partitions.
    """
    hot_rows, regular_rows = split_hot_rows(df, group_cols)
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    ranked = regular_rows.withColumn(RANK_COLUMN, row_number)
    if hot_rows is None:
        return ranked
    numbered = with_positions(hot_rows, [*group_cols, *order_by], RANK_COLUMN)
    offsets = numbered.groupBy(*group_cols).agg(
        (F.min(RANK_COLUMN) - 1).alias("_before")
    )
    rank_in_group = (F.col(RANK_COLUMN) - F.col("_before")).cast("int")
    # Safe to broadcast: there is one row per hot group, and the number of hot groups is bounded.
    return ranked.union(
        numbered.join(F.broadcast(offsets), group_cols).select(
            *df.columns, rank_in_group
        )
    )


def range_partition(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort the rows by `order_by` into partitions of roughly equal size.

    Adds `SLICE`, the partition ID, and `PLACE`, the row index within the partition, both 0-based.
    Spark samples the range boundaries, so the result is checkpointed to keep them stable.
    """
    row_index = F.monotonically_increasing_id().bitwiseAND(_ROW_IN_PARTITION_MASK)
    return materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns({SLICE: F.spark_partition_id(), PLACE: row_index})
    )


def with_positions(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based global row number in `order_by` order, which must be unique."""
    partitioned = range_partition(df, order_by)
    return _add_partition_offsets(
        partitioned.withColumn(output_col, F.col(PLACE) + 1),
        partitioned,
        {output_col: F.lit(1)},
    )


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], amounts: Mapping[str, Column]
) -> DataFrame:
    """Add an inclusive running total of each integer amount. `order_by` must be unique."""
    partitioned = range_partition(df, order_by)
    window = (
        Window.partitionBy(SLICE)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_totals = {
        name: F.sum(amount).over(window) for name, amount in amounts.items()
    }
    return _add_partition_offsets(
        partitioned.withColumns(local_totals), partitioned, amounts
    )


def _add_partition_offsets(
    partial_totals: DataFrame, partitioned: DataFrame, amounts: Mapping[str, Column]
) -> DataFrame:
    """Convert per-partition running totals to global ones, collecting one row per partition."""
    offsets, prefix_sums = [], [0] * len(amounts)
    partition_totals = partitioned.groupBy(SLICE).agg(*map(total, amounts.values()))
    for partition_id, *sums in sorted(partition_totals.collect()):
        offsets.append((partition_id, *prefix_sums))
        prefix_sums = [acc + subtotal for acc, subtotal in zip(prefix_sums, sums)]
    schema = ", ".join([f"{SLICE} int", *(f"_before_{name} long" for name in amounts)])
    return (
        partial_totals.join(
            F.broadcast(create_small_df(partitioned.sparkSession, offsets, schema)),
            SLICE,
        )
        .withColumns({name: F.col(name) + F.col(f"_before_{name}") for name in amounts})
        .select(*partial_totals.drop(SLICE, PLACE).columns)
    )
