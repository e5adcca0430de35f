"""Where jobs write: the session's shared folder, a local folder only in local mode."""

from __future__ import annotations

import pytest

from ridelens.sources import workspace


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    # A stand-in for a SparkContext, made up for the test.
    def __init__(self, master, values):
        self.master, self.applicationId = master, f"app-{master}"
        self._conf, self.checkpoint_dirs = _Conf(values), []

    def getConf(self):
        return self._conf

    def setCheckpointDir(self, folder):
        self.checkpoint_dirs.append(folder)


class _Session:
    def __init__(self, master, values):
        self.conf = _Conf(values)
        self.sparkContext = _Context(master, values)


def test_uses_the_configured_shared_folder():
    session = _Session("yarn", {"spark.checkpoint.dir": "hdfs://cluster/shared/ckpt/"})
    assert workspace.shared_dir(session) == "hdfs://cluster/shared/ckpt"
    run = workspace.run_dir(session, "reports")
    assert run.startswith("hdfs://cluster/shared/ckpt/ridelens/reports-")
    assert run != workspace.run_dir(session, "reports")


def test_cluster_without_a_shared_folder_is_refused():
    with pytest.raises(ValueError):
        workspace.shared_dir(_Session("spark://master:7077", {}))


def test_local_session_gets_its_own_folder_once():
    session = _Session("local[2]", {})
    first = workspace.shared_dir(session)
    assert workspace.shared_dir(session) == first
    assert session.sparkContext.checkpoint_dirs == [first]
