"""Parquet tables with crash-safe overwrite, append and upsert operations."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartlight.functions.times import timestamp_literal
from cartlight.operators.merge import CHANGE_COLUMN, upsert_rows
from cartlight.sources.commits import WRITE_ID, Commit, CommitLog, CommitMetadata
from cartlight.sources.filesystem import base_name
from cartlight.sources.schemas import SchemaMismatch, check_schema

LAST_UPDATED = "last_updated"
MAX_PATCHES = 16
MAX_PATCHED_SHARE = 0.2
MAX_APPENDS = 16
_LAST_UPSERT = "last_upsert"
_REVISION = "revision"


class Table:
    """A Parquet table backed by a `CommitLog`.

    `keys` are required for `upsert` and `patch`. Keys and partition columns are stored with the
    table, so an existing table can be opened by path alone. Every write accepts `marks`, metadata
    that is committed atomically with its rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.log = CommitLog(spark, path)
        self.path = self.log.path
        layout = self.log.latest().layout
        self.keys = list(layout.get("keys", keys))
        self.partition_by = list(layout.get("partition_by", partition_by))
        for requested, actual in ((keys, self.keys), (partition_by, self.partition_by)):
            if requested and list(requested) != actual:
                raise SchemaMismatch(
                    f"{path} is laid out by {actual}, not by {list(requested)}"
                )

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.log.latest().number > 0

    def marks(self) -> CommitMetadata:
        """Return the metadata accumulated across all commits."""
        return self.log.latest().marks

    def read(
        self, ids: DataFrame | None = None, where: Column | None = None
    ) -> DataFrame:
        """Return a snapshot of the current rows that is unaffected by later writes.

        `ids` is a DataFrame with a subset of the key columns, and `where` is a predicate whose
        result must be determined by a row's key. Both filter rows before patches are merged. Each
        directory is then scanned once, and if `ids` is broadcast, only matching rows are shuffled.
        """
        return self._rows(self.log.published(), ids, where)

    def revision(self) -> int:
        """Return the number of writes that changed the data, excluding compactions."""
        return self.marks().get(_REVISION, 0)

    def replace(self, rows: DataFrame, marks: CommitMetadata | None = None) -> None:
        """Overwrite the table with `rows`."""
        commit = self.log.latest()
        self._write(commit, rows, _increment_revision(commit, marks))

    def append(
        self, rows: DataFrame, marks: CommitMetadata | None = None, widen: bool = False
    ) -> None:
        """Append rows that match the table's schema, creating the table if it does not exist.

        With `widen`, the schemas are merged and columns missing on either side are null-filled.
        """
        commit = self.log.latest()
        if commit.number:
            schema = _schema(commit)
            if widen:
                missing_fields = [
                    field for field in schema if field.name not in rows.columns
                ]
                new_fields = [
                    field for field in rows.schema if field.name not in schema.names
                ]
                rows = rows.withColumns(
                    {f.name: F.lit(None).cast(f.dataType) for f in missing_fields}
                )
                schema = StructType([*schema.fields, *new_fields])
            check_schema(rows.schema, schema)
            rows = rows.select(*schema.fieldNames())
        self._write(
            commit, rows, _increment_revision(commit, marks), keep=commit.writes
        )

    def fold_appends(self) -> None:
        """Compact the latest appends into one write when there are over `MAX_APPENDS` directories.

        An older directory is included only if all later writes combined are at least as large, so
        historical data is rewritten a logarithmic number of times.
        """
        commit = self.log.latest()
        if len(commit.writes) <= MAX_APPENDS:
            return
        sizes = [
            self.log.files.size(self.log.folder(write_id)) for write_id in commit.writes
        ]
        candidates = (
            i for i in range(len(sizes) - 2) if sizes[i] <= sum(sizes[i + 1 :])
        )
        start = next(candidates, len(sizes) - 2)
        recent_rows = self._scan(commit.writes[start:], _schema(commit)).drop(WRITE_ID)
        self._write(commit, recent_rows, None, keep=commit.writes[:start])

    def upsert(
        self,
        updates: DataFrame,
        marks: CommitMetadata | None = None,
        now: datetime | None = None,
    ) -> None:
        """Insert new keys and update the supplied columns of existing ones.

        Both get a new `last_updated`; other rows and columns are unchanged. `updates` must have
        one row per key. This rewrites the whole table (copy-on-write), which suits large updates;
        use `patch` for small ones.
        """
        commit = self.log.latest()
        updates = self._stamped(updates, now)
        existing = self._rows(commit) if commit.number else updates.limit(0)
        merged = upsert_rows(existing, updates, self.keys)
        write_id = self._save(commit, merged)
        marks = {**_increment_revision(commit, marks), _LAST_UPSERT: write_id}
        self.log.publish(
            commit, [write_id], marks, self._layout(merged.drop(CHANGE_COLUMN))
        )

    def last_upsert(self) -> DataFrame:
        """Return the rows as of the latest `upsert`, with `change`: inserted, replaced or kept."""
        commit = self.log.published()
        schema = _schema(commit).add(CHANGE_COLUMN, "string")
        return self._scan([commit.marks[_LAST_UPSERT]], schema).drop(WRITE_ID)

    def patch(
        self,
        updates: DataFrame,
        marks: CommitMetadata | None = None,
        now: datetime | None = None,
    ) -> None:
        """Upsert by writing only the updated rows, which supersede older ones (merge-on-read).

        Accumulated patches are compacted. Updates that add columns fall back to a full `upsert`.
        """
        commit = self.log.latest()
        if not commit.number:
            self._write(
                commit, self._stamped(updates, now), _increment_revision(commit, marks)
            )
            return
        columns = _schema(commit).fieldNames()
        if not set(updates.columns) <= set(columns):
            self.upsert(updates, marks, now)
            return
        updates = self._stamped(updates, now)
        if missing_columns := [name for name in columns if name not in updates.columns]:
            existing = self._rows(commit, updates.select(*self.keys))
            updates = updates.join(
                existing.select(*self.keys, *missing_columns), self.keys, "left"
            )
        check_schema(updates.schema, _schema(commit))
        self._write(
            commit,
            updates.select(*columns),
            _increment_revision(commit, marks),
            keep=commit.writes,
        )
        if len(commit.writes) > MAX_PATCHES:
            self._fold_patches()

    def compact(self) -> None:
        """Rewrite the current rows as one write, so that readers open fewer files."""
        commit = self.log.published()
        self._write(commit, self._rows(commit), None)

    def _fold_patches(self) -> None:
        """Compact the patches, rewriting the base only if they exceed `MAX_PATCHED_SHARE` of it."""
        commit = self.log.latest()
        base = self._scan(commit.writes[:1], _schema(commit))
        patches = self._scan(commit.writes[1:], _schema(commit))
        if patches.count() > MAX_PATCHED_SHARE * base.count():
            self.compact()
        else:
            self._write(
                commit, _newest(patches, self.keys), None, keep=commit.writes[:1]
            )

    def _stamped(self, updates: DataFrame, now: datetime | None) -> DataFrame:
        if not self.keys:
            raise ValueError(f"{self.path} has no keys to upsert by")
        return updates.withColumn(
            LAST_UPDATED, timestamp_literal(now or datetime.now(UTC))
        )

    def _rows(
        self, commit: Commit, ids: DataFrame | None = None, where: Column | None = None
    ) -> DataFrame:
        schema = _schema(commit)
        keys = commit.layout["keys"]
        is_patched = keys and len(commit.writes) > 1
        if is_patched and ids is None and where is None:
            base, patches = (
                self._scan(w, schema) for w in (commit.writes[:1], commit.writes[1:])
            )
            unpatched = base.join(patches.select(*keys), keys, "left_anti")
            return unpatched.select(*schema.fieldNames()).unionByName(
                _newest(patches, keys)
            )
        rows = self._scan(commit.writes, schema)
        rows = _filter_by_ids(rows if where is None else rows.filter(where), ids)
        return _newest(rows, keys) if is_patched else rows.drop(WRITE_ID)

    def _scan(self, write_ids: Sequence[int], schema: StructType) -> DataFrame:
        schema = StructType(list(schema.fields)).add(WRITE_ID, "integer")
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(self.log.folder, write_ids)).select(
            *schema.fieldNames()
        )

    def _write(
        self,
        parent_commit: Commit,
        rows: DataFrame,
        marks: CommitMetadata | None,
        keep: Sequence[int] = (),
    ) -> None:
        self.log.publish(
            parent_commit,
            [*keep, self._save(parent_commit, rows)],
            marks,
            self._layout(rows),
        )

    def _save(self, parent_commit: Commit, rows: DataFrame) -> int:
        if not parent_commit.number and self._holds_plain_parquet():
            raise FileExistsError(
                f"{self.path} holds plain Parquet, which a table would hide"
            )
        if self.partition_by:
            # Rebalance to avoid small files while still splitting skewed partitions.
            rows = rows.hint("rebalance", *self.partition_by)
        if self.keys:
            # Sort so that key lookups can skip data using Parquet min/max statistics.
            rows = rows.sortWithinPartitions(*self.partition_by, *self.keys)
        write_id = self.log.unused_write_id(parent_commit)
        rows.write.parquet(
            self.log.folder(write_id), partitionBy=self.partition_by or None
        )
        return write_id

    def _holds_plain_parquet(self) -> bool:
        fs = self.log.files
        names = map(base_name, fs.children(self.path) if fs.exists(self.path) else [])
        unmanaged_names = (
            name for name in names if not name.startswith(f"{WRITE_ID}=")
        )
        return any(name.endswith(".parquet") or "=" in name for name in unmanaged_names)

    def _layout(self, rows: DataFrame) -> dict:
        return dict(
            schema=rows.schema.jsonValue(),
            keys=self.keys,
            partition_by=self.partition_by,
        )


def publish(rows: DataFrame, path: str) -> DataFrame:
    """Create or overwrite the result table at `path` and return a DataFrame that reads from it."""
    table = Table(rows.sparkSession, path)
    table.replace(rows)
    return table.read()


def read_table(
    spark: SparkSession, path: str, ids: DataFrame | None = None
) -> DataFrame:
    """Read a table written by this library, or any plain Parquet file or directory."""
    table = Table(spark, path)
    is_managed = table.exists() or table.log.files.exists(table.log.folder(1))
    return (
        table.read(ids) if is_managed else _filter_by_ids(spark.read.parquet(path), ids)
    )


def _newest(patches: DataFrame, keys: Sequence[str]) -> DataFrame:
    with_latest_id = patches.withColumn(
        "_newest", F.max(WRITE_ID).over(Window.partitionBy(*keys))
    )
    return with_latest_id.filter(F.col(WRITE_ID) == F.col("_newest")).drop(
        WRITE_ID, "_newest"
    )


def _filter_by_ids(rows: DataFrame, ids: DataFrame | None) -> DataFrame:
    return (
        rows
        if ids is None
        else rows.join(ids, ids.columns, "left_semi").select(*rows.columns)
    )


def _increment_revision(commit: Commit, marks: CommitMetadata | None) -> CommitMetadata:
    return {**(marks or {}), _REVISION: commit.marks.get(_REVISION, 0) + 1}


def _schema(commit: Commit) -> StructType:
    return StructType.fromJson(commit.layout["schema"])
