"""Previous and next non-null values per key, without sorting a hot key in a single task.

Regular keys use one shuffle and a standard window. The rows of hot keys are aggregated first and
split into chunks of bounded size, regardless of how they are distributed in time. The same window
then runs within each chunk, and a second window, over one row per key and chunk, propagates each
chunk's boundary value to the chunks that follow.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlight.operators import joins
from cartlight.operators.partitions import repartition_by_row_count
from cartlight.operators.ranking import PLACE, SLICE, range_partition

_CHUNK_KEYS = (SLICE, "_part")


@dataclass(frozen=True)
class Timelines:
    """`rows` partitioned by non-null `keys` and sorted by the `order` columns.

    Rows with the same key and order values are merged into one. `merge` maps each additional
    column to keep to its aggregate function, such as `min`.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    merge: Mapping[str, Callable[[str], Column]] = field(default_factory=dict)
    rows_per_lane: int = field(default_factory=lambda: joins.ROWS_PER_LANE)

    def look_back(
        self, columns: Mapping[str, str], include_current: bool = False
    ) -> DataFrame:
        """Add the previous non-null value of each column, given as `{output name: source name}`."""
        return self._carry(columns, include_current, forwards=True)

    def look_ahead(
        self, columns: Mapping[str, str], include_current: bool = False
    ) -> DataFrame:
        """Add the next non-null value of each column, with the same arguments as `look_back`."""
        return self._carry(columns, include_current, forwards=False)

    def _carry(
        self, columns: Mapping[str, str], include_current: bool, forwards: bool
    ) -> DataFrame:
        def last_non_null(name: str, partition_cols: Sequence[str]) -> Column:
            window = (
                Window.partitionBy(*partition_cols)
                .orderBy(*map(F.asc if forwards else F.desc, self.order))
                .rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
            )
            return F.last(name, ignorenulls=True).over(window)

        rows = self.rows.select(*self.keys, *self.order, *self.merge)
        hot_rows, regular_rows = joins.split_hot_rows(
            rows, self.keys, self.rows_per_lane
        )
        regular_rows = self._merge_ties(
            repartition_by_row_count(regular_rows, self.keys, rows.count())
        ).withColumns(
            {alias: last_non_null(name, self.keys) for alias, name in columns.items()}
        )
        if hot_rows is None:
            return regular_rows

        chunk_keys = [*self.keys, *_CHUNK_KEYS]
        chunked = range_partition(self._merge_ties(hot_rows), [*self.keys, *self.order])
        chunked = chunked.withColumn(
            "_part", F.floor(F.col(PLACE) / self.rows_per_lane)
        )
        # Set the partition count explicitly: one key's rows compress so well that adaptive
        # execution would otherwise coalesce the chunks again.
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        filled_cols = {
            alias: F.coalesce(last_non_null(name, chunk_keys), alias)
            for alias, name in columns.items()
        }
        return regular_rows.unionByName(
            chunked.repartition(num_partitions, *chunk_keys)
            .join(self._inherited(chunked, columns, forwards), chunk_keys)
            .withColumns(filled_cols)
            .drop(*_CHUNK_KEYS, PLACE)
        )

    def _merge_ties(self, rows: DataFrame) -> DataFrame:
        if not self.merge:
            return rows.distinct()
        agg_exprs = (agg_fn(name).alias(name) for name, agg_fn in self.merge.items())
        return rows.groupBy(*self.keys, *self.order).agg(*agg_exprs)

    def _inherited(
        self, chunked: DataFrame, columns: Mapping[str, str], forwards: bool
    ) -> DataFrame:
        """Return, per key and chunk, the last non-null values of preceding chunks in fill order."""
        direction, boundary_agg = (F.asc, F.max_by) if forwards else (F.desc, F.min_by)
        boundary_values = (
            boundary_agg(name, F.when(F.col(name).isNotNull(), F.col(PLACE))).alias(
                alias
            )
            for alias, name in columns.items()
        )
        preceding_chunks = (
            Window.partitionBy(*self.keys)
            .orderBy(*map(direction, _CHUNK_KEYS))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        propagated_cols = {
            alias: F.last(alias, ignorenulls=True).over(preceding_chunks)
            for alias in columns
        }
        return (
            chunked.groupBy(*self.keys, *_CHUNK_KEYS)
            .agg(*boundary_values)
            .withColumns(propagated_cols)
        )
