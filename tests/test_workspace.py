from types import SimpleNamespace

import pytest

from ordertally.filesystem import HadoopDirectory
from ordertally.workspace import Scratch, session_settings, shared_root


def test_scratch_uses_checkpoint_dir_and_is_deleted_on_exit(spark):
    with Scratch(spark, "test") as scratch:
        (path,) = scratch.store(spark.range(1, numPartitions=1)).inputFiles()
        assert spark.conf.get("spark.checkpoint.dir") in path
    assert not HadoopDirectory(spark, scratch.path).exists()


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(sparkContext=context, conf={}))


def test_settings_are_restored_after_a_failure(spark):
    settings = {
        "spark.sql.shuffle.partitions": 77,
        "spark.sql.files.maxPartitionBytes": "1m",
    }
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    with pytest.raises(RuntimeError), session_settings(spark, settings):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "77"
        raise RuntimeError
    assert {key: spark.conf.get(key, None) for key in settings} == original_settings


def test_create_json_does_not_overwrite_existing_file(spark, tmp_path):
    directory = HadoopDirectory(spark, str(tmp_path))
    directory.create_json("notes/first.json", {"writer": 1})
    with pytest.raises(FileExistsError):
        directory.create_json("notes/first.json", {"writer": 2})
    assert directory.read_json("notes/first.json") == {"writer": 1}
    assert directory.list("notes") == ["first.json"]
