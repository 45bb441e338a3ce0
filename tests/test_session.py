import pytest

from panelcast.session import checkpoint_root, new_work_dir


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, conf, checkpoint_dir=None):
        self.conf = conf
        self.checkpoint_dir = checkpoint_dir

    def getConf(self):
        return self.conf

    def getCheckpointDir(self):
        return self.checkpoint_dir


class _Session:
    # stand-in for a session, to exercise the folder lookup without a cluster
    def __init__(self, values, checkpoint_dir=None):
        self.sparkContext = _Context(_Conf(values), checkpoint_dir)
        self.conf = _Conf(values)


def test_checkpoint_root_prefers_the_configured_folder():
    assert checkpoint_root(_Session({"spark.checkpoint.dir": "hdfs:///ck/"})) == "hdfs:///ck"
    assert checkpoint_root(_Session({}, checkpoint_dir="hdfs:///ck/abc")) == "hdfs:///ck/abc"


def test_checkpoint_root_refuses_without_a_shared_folder():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(_Session({}))


def test_work_dirs_are_fresh():
    session = _Session({"spark.checkpoint.dir": "hdfs:///ck"})
    a, b = new_work_dir(session, "forecasts"), new_work_dir(session, "forecasts")
    assert a != b and a.startswith("hdfs:///ck/panelcast/forecasts-")
