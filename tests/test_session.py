"""Where runs keep their checkpoints and written tables."""

from types import SimpleNamespace

import pytest

from shelfwatch.session import checkpoint_root


class _Context:
    def __init__(self, master: str, current: str | None = None):
        self.master = master
        self.current = current

    def getCheckpointDir(self):
        return self.current

    def setCheckpointDir(self, path: str):
        self.current = path


def _session(master: str, configured: str | None = None, current: str | None = None):
    conf = SimpleNamespace(get=lambda key, default=None: configured
                           if key == "spark.checkpoint.dir" and configured else default)
    return SimpleNamespace(sparkContext=_Context(master, current), conf=conf)


def test_cluster_without_shared_folder_is_refused():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(_session("yarn"))


# The cluster folder names below are made up for the test.
def test_cluster_uses_the_configured_shared_folder():
    assert checkpoint_root(_session("yarn", configured="hdfs://nn/shared/ckpt/")) == "hdfs://nn/shared/ckpt"


def test_an_already_set_folder_wins():
    assert checkpoint_root(_session("yarn", current="s3a://bucket/ckpt")) == "s3a://bucket/ckpt"


def test_local_session_gets_a_private_folder():
    spark = _session("local[2]")
    root = checkpoint_root(spark)
    assert root and spark.sparkContext.getCheckpointDir() == root
