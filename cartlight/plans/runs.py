"""Job progress tracking, so that a restarted job skips completed stages."""

import logging
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import SparkSession

from cartlight.sources.commits import CommitLog, CommitMetadata

log = logging.getLogger(__name__)


class Run:
    """Context manager for a resumable job run.

    On entry, resumes the last run in `base_path` if it is unfinished and has the same parameters.
    Otherwise starts a new run, which executes every stage again.
    """

    def __init__(self, spark: SparkSession, base_path: str, **parameters: object):
        self._commits = CommitLog(spark, f"{base_path}/_runs")
        self._parameters = {name: str(value) for name, value in parameters.items()}
        self._stays_open = False
        self.id = ""

    def __enter__(self) -> "Run":
        unfinished_run = self._commits.latest().marks.get("unfinished")
        if unfinished_run and unfinished_run["parameters"] == self._parameters:
            self.id = unfinished_run["id"]
            log.info("Resuming run %s", self.id)
        else:
            self.id = uuid.uuid4().hex
            self._record(
                {"unfinished": {"id": self.id, "parameters": self._parameters}}
            )
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_type is None and not self._stays_open:
            self._record({"unfinished": None})

    @property
    def marks(self) -> CommitMetadata:
        """Commit metadata that attributes a table write to this run."""
        return {"run": self.id}

    def wrote(self, table_metadata: CommitMetadata) -> bool:
        """Return whether the table with this commit metadata was written by this run."""
        return table_metadata.get("run") == self.id

    def stage(
        self,
        name: str,
        stage_fn: Callable[[], Mapping[str, str] | None],
        inputs: object = None,
    ) -> Mapping[str, str]:
        """Call `stage_fn` unless this run has already completed the stage with the same `inputs`.

        `stage_fn` may return a mapping of failed items, which is returned to the caller. Failed
        items or an interruption leave the stage incomplete, so it reruns from the beginning.
        """
        completion_marker = f"{self.id} on {inputs}"
        if self._commits.latest().marks.get(f"stage {name}") == completion_marker:
            log.info("Stage %s is finished already", name)
            return {}
        log.info("Starting stage %s", name)
        if failures := stage_fn():
            log.error("Stage %s is incomplete: %s", name, failures)
        else:
            self._record({f"stage {name}": completion_marker})
        return failures or {}

    def keep_open(self) -> None:
        """Leave this run unfinished so the next start resumes it, even after a clean exit."""
        self._stays_open = True

    def _record(self, metadata: CommitMetadata) -> None:
        self._commits.publish(self._commits.latest(), marks=metadata)
