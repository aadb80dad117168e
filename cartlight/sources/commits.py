"""Atomic publishing of Spark output directories through a commit log.

A job writes to a new directory and then creates one small commit file that lists the directories
readers should use. A failure at any point leaves the previous commit intact, and nothing is ever
overwritten or deleted::

    <path>/write_id=1/...
    <path>/write_id=2/...
    <path>/_commits/00000001.json

A commit also stores metadata in `marks`, such as which files have been loaded or which batches have
been applied. It is committed atomically with the data, which gives exactly-once semantics across
restarts. Each path supports a single writer at a time.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import SparkSession

from cartlight.sources.filesystem import FileSystem

WRITE_ID = "write_id"

CommitMetadata = Mapping[str, Any]


@dataclass(frozen=True)
class Commit:
    """A published snapshot. Commit number 0 means that nothing has been published yet."""

    number: int = 0
    writes: Sequence[int] = ()
    marks: CommitMetadata = field(default_factory=dict)
    layout: Mapping[str, Any] = field(default_factory=dict)


class CommitLog:
    """The commit log for a single path."""

    def __init__(self, spark: SparkSession, path: str):
        self.files = FileSystem(spark)
        self.path = path.rstrip("/")
        self._known = Commit()

    def latest(self) -> Commit:
        """Return the latest commit.

        Commit numbers are contiguous, so an exponential search finds it without a directory listing.
        """
        number, stride = self._known.number, 1
        while stride:
            if self.files.exists(self._commit_file(number + stride)):
                number, stride = number + stride, stride * 2
            else:
                stride //= 2
        if number != self._known.number:
            self._known = Commit(
                **json.loads(self.files.read_text(self._commit_file(number)))
            )
        return self._known

    def published(self) -> Commit:
        """Return the latest commit, raising `FileNotFoundError` if there is none."""
        commit = self.latest()
        if not commit.number:
            raise FileNotFoundError(f"Nothing has been published at {self.path}")
        return commit

    def folder(self, write_id: int) -> str:
        """Return the output directory for a write id."""
        return f"{self.path}/{WRITE_ID}={write_id}"

    def unused_write_id(self, base_commit: Commit) -> int:
        """Return the next write id, skipping directories orphaned by interrupted runs."""
        write_id = max(base_commit.writes, default=0) + 1
        while self.files.exists(self.folder(write_id)):
            write_id += 1
        return write_id

    def publish(
        self,
        base_commit: Commit,
        write_ids: Sequence[int] = (),
        marks: CommitMetadata | None = None,
        layout: Mapping[str, Any] | None = None,
    ) -> None:
        """Commit on top of `base_commit`, merging `marks` into its metadata.

        Fails if another writer has committed since `base_commit`.
        """
        commit = Commit(
            base_commit.number + 1,
            write_ids,
            {**base_commit.marks, **(marks or {})},
            layout or {},
        )
        self.files.create_text(
            self._commit_file(commit.number), json.dumps(asdict(commit))
        )
        self._known = commit

    def _commit_file(self, number: int) -> str:
        return f"{self.path}/_commits/{number:08d}.json"
