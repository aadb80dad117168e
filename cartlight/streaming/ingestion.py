"""Streaming jobs that ingest data into an event table."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlight.operators.filters import EVENT_DATE
from cartlight.session import run_concurrently
from cartlight.sources import csv_files
from cartlight.sources.csv_files import (
    LOADED,
    QUARANTINE_SCHEMA,
    UNREADABLE,
    CsvFile,
    CsvFormat,
)
from cartlight.sources.event_table import SOURCE, append_events, event_table
from cartlight.sources.filesystem import FileSystem, base_name, is_hidden
from cartlight.sources.schemas import EVENT_COLUMNS
from cartlight.streaming.feed import create_stream_reader
from cartlight.streaming.jobs import StreamFlow, MicroBatch, StreamJob
from cartlight.workspace import Scratch, create_small_df

log = logging.getLogger(__name__)

# Prepended to delivered file names that start with `_` or `.`, which Spark would otherwise ignore.
_UNHIDDEN_PREFIX = "unhidden+"

_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


class FileIngestion(StreamJob):
    """Appends the valid lines of the CSV files that arrive in `inbox`, and quarantines the rest.

    Files must be moved in atomically. A subdirectory is treated as one multi-part file. The stream
    only lists new paths and each batch parses its files against the declared schema, so an
    unreadable file does not fail the query. Each skipped file gets a quarantine row with a null
    line.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        inbox: str,
        csv_format: CsvFormat = CsvFormat(),
    ):
        super().__init__(spark, folder)
        self.files = FileSystem(spark)
        self.inbox = self.files.qualified(inbox)
        self.layout = csv_format
        self.events = event_table(spark, f"{folder}/events")
        self.quarantine = self.table("quarantine")

    def deliver(self, path: str) -> None:
        """Move a complete file into the inbox, to load under its original name even if hidden."""
        name = base_name(path)
        needs_prefix = is_hidden(name) or name.startswith(_UNHIDDEN_PREFIX)
        self.files.rename(path, f"{self.inbox}/{_UNHIDDEN_PREFIX * needs_prefix}{name}")

    def hidden_entries(self) -> list[str]:
        """Log and return hidden inbox entries, which are skipped as incomplete by convention."""
        names = [base_name(path) for path in self.files.hidden_children(self.inbox)]
        if names:
            log.warning(
                "Not loading the hidden entries of %s: %s", self.inbox, ", ".join(names)
            )
        return names

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Return a stream of the paths of new files in the inbox."""
        reader = (
            create_stream_reader(self.spark, files_per_batch)
            .format("binaryFile")
            .schema(_FILE_SCHEMA)
        )
        return reader.load(self.inbox).select("path")

    def flows(self, stream: DataFrame) -> list[StreamFlow]:
        return [StreamFlow("files", stream, self._load)]

    def result(self) -> DataFrame:
        if not self.events.exists():
            return create_small_df(
                self.spark, [], f"file_name string, {self.layout.schema.toDDL()}"
            )
        events = self.events.read().drop(EVENT_DATE)
        return events.select(
            F.col(SOURCE).alias("file_name"), *events.drop(SOURCE).columns
        )

    def _load(self, batch: MicroBatch) -> None:
        self.hidden_entries()
        if not batch.is_due(self.events):
            return
        part_paths = [row.path for row in batch.rows.collect()]
        files = run_concurrently(self.spark, self._inspect, part_paths)
        with Scratch() as scratch:
            lines, unreadable_files = csv_files.parse_once(
                self.spark, files, self.layout, scratch
            )
            if batch.is_due(self.quarantine):
                file_statuses = {
                    (f.name, UNREADABLE if f in unreadable_files else f.status)
                    for f in files
                }
                skipped_files = [
                    (name, None, status, 1)
                    for name, status in file_statuses
                    if status != LOADED
                ]
                skipped_df = create_small_df(
                    self.spark, skipped_files, QUARANTINE_SCHEMA
                )
                self.quarantine.append(
                    csv_files.rejected_lines(lines).union(skipped_df), batch.marks
                )
            append_events(
                csv_files.valid_events(lines), self.events, batch.marks, widen=True
            )
        self.quarantine.fold_appends()
        self.events.fold_appends()

    def _inspect(self, part_path: str) -> CsvFile:
        name = (
            part_path.removeprefix(f"{self.inbox}/")
            .split("/")[0]
            .removeprefix(_UNHIDDEN_PREFIX)
        )
        csv_file = csv_files.inspect_file(self.spark, part_path, self.layout)
        return replace(csv_file, path=f"{self.inbox}/{name}")


class DistinctEvents(StreamJob):
    """Deduplicates an arrival-ordered feed, appending each event once with `first_received_at`.

    Duplicates can arrive weeks later, so no watermark could bound a state store. Instead, each
    batch is anti-joined against the event table's partitions for the batch's event dates.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.events = event_table(spark, f"{folder}/events")

    def flows(self, stream: DataFrame) -> list[StreamFlow]:
        return [StreamFlow("distinct-events", stream, self._append_new)]

    def result(self) -> DataFrame:
        return self.events.read().select(*EVENT_COLUMNS, "first_received_at")

    def _append_new(self, batch: MicroBatch) -> None:
        if not batch.is_due(self.events):
            return
        existing_df = None
        if self.events.exists():
            existing_df = self.events.read(
                where=F.col(EVENT_DATE).isin(batch.event_days())
            )
        first_received_at = F.min("received_at").alias("first_received_at")
        deduplicated_df = batch.rows.groupBy(*EVENT_COLUMNS).agg(first_received_at)
        append_events(
            batch.unseen(deduplicated_df, existing_df, EVENT_COLUMNS),
            self.events,
            batch.marks,
        )
        self.events.fold_appends()
