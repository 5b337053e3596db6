"""The work folder comes from the session; a cluster without one is refused."""

import pytest

from feedsmith.session import fresh_dir, work_dir


class _Conf:
    def get(self, key, default=None):
        return default


class _Context:
    def __init__(self, master, ck=None):
        self.master = master
        self._ck = ck

    def getCheckpointDir(self):
        return self._ck

    def setCheckpointDir(self, path):
        self._ck = path


class _Session:
    def __init__(self, master, ck=None):
        self.sparkContext = _Context(master, ck)
        self.conf = _Conf()


def test_cluster_without_checkpoint_folder_is_refused():
    with pytest.raises(RuntimeError):
        work_dir(_Session("yarn"))


def test_configured_folder_is_used():
    session = _Session("yarn", "hdfs://nn/shared/ck")
    assert work_dir(session) == "hdfs://nn/shared/ck"
    assert fresh_dir(session, "x").startswith("hdfs://nn/shared/ck/x-")


def test_live_session_folder(spark):
    assert work_dir(spark)
