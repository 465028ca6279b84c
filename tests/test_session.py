"""The shared folder for stateful jobs comes from the session, never from a local default."""

from __future__ import annotations

import pytest

from paystream.session import job_dir, shared_dir


def test_job_dirs_live_under_the_checkpoint_folder(spark):
    base = shared_dir(spark)
    assert job_dir(spark, "x").startswith(base + "/paystream/x")
    a, b = job_dir(spark, "x", fresh=True), job_dir(spark, "x", fresh=True)
    assert a != b and a.startswith(base)


class _Conf:
    def get(self, key, default=None):
        return default


class _Context:
    def getCheckpointDir(self):
        return None


class _SessionWithoutFolder:
    """Stands in for a session on which no checkpoint folder is configured."""
    conf = _Conf()
    sparkContext = _Context()


def test_missing_checkpoint_folder_is_an_error():
    with pytest.raises(RuntimeError):
        shared_dir(_SessionWithoutFolder())
