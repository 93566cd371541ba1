"""Tests for text file I/O, staging paths, shuffle cleanup and the shared folder."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from varve.storage import (
    SHUFFLE_CLEANUP_SETTING,
    StagingPath,
    Folder,
    materialize,
    get_shared_folder,
    short_lived_shuffles,
)


def test_write_text_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, tmp_path / "new")
    assert folder.names() == []
    folder.write_text("note", "één")
    with pytest.raises(FileExistsError):
        folder.write_text("note", "two")
    assert (folder.names(), folder.read_text("note")) == (["note"], "één")


def test_staging_path_cleans_up_only_its_own_files(spark, tmp_path):
    (tmp_path / "other").write_text("stays")
    with StagingPath(Folder(spark, tmp_path)) as staging:
        assert staging.hold(spark.range(3)).count() == 3
    assert [path.name for path in tmp_path.iterdir()] == ["other"]


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    (file,) = materialize(spark.range(0, 3, numPartitions=1), "numbers").inputFiles()
    assert file.startswith(Path(spark.conf.get("spark.checkpoint.dir")).as_uri())


def test_shuffle_cleanup_is_scoped_to_context_and_respects_session_config(
    spark, configure
):
    with short_lived_shuffles(spark):
        assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "true"
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None
    configure({SHUFFLE_CLEANUP_SETTING: "false"})
    with short_lived_shuffles(spark):
        assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "false"


def test_checkpoint_dir_is_required_outside_local_mode():
    def make_fake_session(master: str) -> SimpleNamespace:
        return SimpleNamespace(
            conf={},
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        )

    assert (
        get_shared_folder(make_fake_session("local[2]")).path
        == get_shared_folder(make_fake_session("local")).path
    )
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            get_shared_folder(make_fake_session(master))
