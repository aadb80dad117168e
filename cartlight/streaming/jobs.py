"""Base classes for streaming jobs: query lifecycle and exactly-once micro-batch processing.

Spark replays a batch if the query stopped before committing it to the checkpoint. To keep writes
idempotent, every table records its last batch ID in the same commit as that batch's rows, and a job
skips tables that already contain the batch.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartlight.functions.times import utc_date
from cartlight.operators.joins import MAX_BROADCAST_IDS
from cartlight.session import STATE_STORE_DEFAULTS, apply_defaults
from cartlight.sources.commits import CommitMetadata
from cartlight.sources.filesystem import FileSystem
from cartlight.sources.tables import Table


@dataclass(frozen=True)
class MicroBatch:
    """A cached micro-batch. `size` is its row count and `number` its batch ID in `checkpoint`."""

    checkpoint: str
    number: int
    rows: DataFrame
    size: int

    @property
    def marks(self) -> CommitMetadata:
        """Commit metadata that records this batch as written to a table."""
        return {f"last batch of {self.checkpoint}": self.number}

    def is_due(self, table: Table) -> bool:
        """Return whether the table still needs this batch. Empty batches only create the table."""
        if not table.exists():
            return True
        (key,) = self.marks
        return self.size > 0 and table.marks().get(key, -1) < self.number

    def event_days(self) -> list[date]:
        """Return the distinct UTC event dates in the batch, for partition pruning."""
        return [
            day
            for (day,) in self.rows.select(utc_date("event_time")).distinct().collect()
        ]

    def ids(self, rows: DataFrame, *columns: Column | str) -> DataFrame:
        """Return the distinct lookup keys of `rows`, which must not outnumber the batch's rows.

        For a small batch the keys are broadcast, so the table is filtered without a shuffle.
        """
        keys_df = rows.select(*columns).distinct()
        return F.broadcast(keys_df) if self.size <= MAX_BROADCAST_IDS else keys_df

    def unseen(
        self, rows: DataFrame, existing_df: DataFrame | None, key_columns: Sequence[str]
    ) -> DataFrame:
        """Return `rows` whose key is not in `existing_df`. Null-safe; keys may be long strings."""
        if existing_df is None:
            return rows
        key_hash = F.xxhash64(*key_columns).alias("_digest")
        candidates = existing_df.select(*key_columns, key_hash).join(
            self.ids(rows, key_hash), "_digest", "left_semi"
        )
        return rows.join(
            candidates,
            [rows[name].eqNullSafe(candidates[name]) for name in key_columns],
            "left_anti",
        )


class StreamFlow(NamedTuple):
    """One streaming query of a job: a streaming DataFrame and its micro-batch handler."""

    name: str
    rows: DataFrame
    apply: Callable[[MicroBatch], None]
    output_mode: str = "append"


class StreamJob(ABC):
    """A resumable streaming job that stores its tables and checkpoints under `folder`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def flows(self, stream: DataFrame) -> list[StreamFlow]:
        """Define the job's streaming queries over the input stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's result table."""

    def start(
        self, stream: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start the queries with a trigger `interval` (e.g. "1 minute"), or else `availableNow`."""
        apply_defaults(self.spark, STATE_STORE_DEFAULTS)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        checkpoint_root = FileSystem(self.spark).qualified(f"{self.folder}/checkpoints")
        return [
            flow.rows.writeStream.outputMode(flow.output_mode)
            .foreachBatch(
                partial(_process_cached_batch, flow, f"{checkpoint_root}/{flow.name}")
            )
            .option("checkpointLocation", f"{checkpoint_root}/{flow.name}")
            .trigger(**trigger)
            .start()
            for flow in self.flows(stream)
        ]

    def catch_up(self, stream: DataFrame) -> None:
        """Process the input that has arrived since the last run, then stop."""
        queries = self.start(stream)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def table(
        self, name: str, keys: Sequence[str] = (), partition_by: Sequence[str] = ()
    ) -> Table:
        """Return the named table under the job's directory."""
        return Table(self.spark, f"{self.folder}/{name}", keys, partition_by)

    def seeded(self, stream: DataFrame, seed_table: Table) -> DataFrame:
        """Union the rows of `seed_table` into the stream's first batch to initialize its state.

        The table must consist of a single write. `is_live` is false for its rows.
        """
        (write_id,) = seed_table.log.published().writes
        seed_stream = self.spark.readStream.schema(stream.schema).parquet(
            seed_table.log.folder(write_id)
        )
        live_stream = stream.withColumn("is_live", F.lit(True))
        return live_stream.union(seed_stream.withColumn("is_live", F.lit(False)))


def _process_cached_batch(
    flow: StreamFlow, checkpoint: str, rows: DataFrame, number: int
) -> None:
    """Cache and process a batch. `count()` evaluates it exactly once, as needed to commit state."""
    rows.persist()
    try:
        flow.apply(MicroBatch(checkpoint, number, rows, rows.count()))
    finally:
        rows.unpersist()
