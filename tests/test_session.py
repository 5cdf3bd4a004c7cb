import os
from types import SimpleNamespace

import pytest

from tabspark import session
from tabspark.session import CHECKPOINT_CONF, fresh_dir, shared_dir


def test_fresh_folders_are_new_and_shared(spark):
    one, two = fresh_dir(spark, "a"), fresh_dir(spark, "a")
    assert one != two and os.listdir(one) == os.listdir(two) == []
    assert os.path.dirname(one) == os.path.dirname(two)


def test_folders_follow_the_default_file_system(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "shared_dir", lambda spark: f"file:{tmp_path}")
    assert fresh_dir(spark, "a").startswith(f"{tmp_path}/")
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    default = conf.get("fs.defaultFS")
    try:
        conf.set("fs.defaultFS", "hdfs://elsewhere")
        assert fresh_dir(spark, "a").startswith("file:/")
    finally:
        conf.set("fs.defaultFS", default)


def test_a_local_session_without_a_folder_gets_one():
    made = []
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: made[-1] if made else None, setCheckpointDir=made.append)
    unset = SimpleNamespace(conf=SimpleNamespace(get=lambda key, default: default), sparkContext=context)
    assert shared_dir(unset) == shared_dir(unset) == made[0] and len(made) == 1


def test_a_cluster_without_a_shared_folder_is_an_error():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    unset = SimpleNamespace(conf=SimpleNamespace(get=lambda key, default: default), sparkContext=context)
    with pytest.raises(RuntimeError, match=CHECKPOINT_CONF):
        shared_dir(unset)
