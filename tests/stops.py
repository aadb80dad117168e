"""Fault injection: crash a job after its data files are written but before they are committed."""

from contextlib import contextmanager

import pytest

from cartlight.sources.commits import CommitLog


class SimulatedCrash(RuntimeError):
    """Raised to simulate a job being killed."""


@contextmanager
def stopped_before_commit(path_ending: str, after_commits: int = 0):
    """Inject a commit failure and assert that the enclosed block raises it.

    Commits to tables whose path ends with `path_ending` fail after `after_commits` have succeeded.
    """
    original_publish = CommitLog.publish
    allowed_commits = iter(range(after_commits))

    def publish_or_crash(log: CommitLog, *args, **kwargs):
        if log.path.endswith(path_ending) and next(allowed_commits, None) is None:
            raise SimulatedCrash("stopped on purpose")
        original_publish(log, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(CommitLog, "publish", publish_or_crash)
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
