"""Tests for scratch directory resolution and temporary file cleanup."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from tidetable.filesystem import Folder
from tidetable.scratch import materialize, get_scratch_dir, temporary_path


def make_fake_session(master: str, conf: dict[str, str]) -> SimpleNamespace:
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_dir_uses_configured_checkpoint_dir():
    session = make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    assert get_scratch_dir(session) == "hdfs:///shared"


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_mode_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(make_fake_session(master, {}))


def test_local_mode_reuses_scratch_dir():
    session = make_fake_session("local[2]", {})
    assert get_scratch_dir(session) == get_scratch_dir(session)


def test_temporary_path_is_removed_on_exit(spark):
    with temporary_path(spark, "test") as path:
        assert materialize(spark.range(3), path).count() == 3
        assert Folder(spark, path).names()
    assert not Folder(spark, path).names()


def test_folder_does_not_overwrite_or_delete_unowned_files(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    owner = Folder(spark, str(tmp_path))
    name = owner.fresh_name()
    owner.publish_text(name, "first")
    with pytest.raises(FileExistsError):
        folder.publish_text(name, "second")
    assert not folder.remove_if_own(name) and not folder.remove_if_own("")
    assert folder.read_text(name) == "first"
    assert owner.remove_if_own(name)
