"""Operators that combine tables: upsert by key and union of batches."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHANGE_COLUMN = "change"
INSERTED, REPLACED, KEPT = CHANGES = ("inserted", "replaced", "kept")


def upsert_rows(
    target: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert `updates` into `target` and add a `change` column. Both must have unique keys.

    Each column of an update fully overwrites the existing value, even with a null or a smaller
    map. Columns missing from `updates` keep their values, and are null for new keys.
    """
    old = target.withColumn("_stored", F.lit(True)).alias("old")
    new = updates.withColumn("_updated", F.lit(True)).alias("new")
    is_updated = F.col("_updated").isNotNull()

    def merge_column(name: str) -> Column:
        if name in keys or name not in target.columns or name not in updates.columns:
            return F.col(name)
        return (
            F.when(is_updated, F.col(f"new.{name}"))
            .otherwise(F.col(f"old.{name}"))
            .alias(name)
        )

    change_type = (
        F.when(~is_updated, KEPT).when(F.col("_stored"), REPLACED).otherwise(INSERTED)
    )
    columns = dict.fromkeys([*target.columns, *updates.columns])
    return old.join(new, list(keys), "full").select(
        *map(merge_column, columns), change_type.alias(CHANGE_COLUMN)
    )


def union_batches(
    batches: Iterable[DataFrame], allow_missing_columns: bool = False
) -> DataFrame:
    """Union `batches` by column name, keeping duplicate rows."""
    return reduce(
        lambda acc, batch: acc.unionByName(batch, allow_missing_columns), batches
    )
