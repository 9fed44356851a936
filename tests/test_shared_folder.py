"""Tests for the location and cleanup of intermediate data."""

import tempfile

import pytest

from starloom.sources import files
from starloom.sources.tables import materialize


@pytest.fixture
def unconfigured(spark, monkeypatch):
    """Return the Spark session, patched to have no shared folder configured."""
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "setCheckpointDir", lambda folder: None)
    return spark


def test_output_folder_uses_configured_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(files.CHECKPOINT_SETTING, str(tmp_path))
    assert files.resolve_output_folder(session).startswith(f"{tmp_path}/")
    assert files.resolve_output_folder(session) != files.resolve_output_folder(session)


def test_local_session_falls_back_to_temp_dir(unconfigured, monkeypatch, tmp_path):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    assert files.get_shared_folder(unconfigured).startswith(f"{tmp_path}/")


def test_cluster_session_requires_configured_shared_folder(unconfigured, monkeypatch):
    monkeypatch.setattr(unconfigured.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match=files.CHECKPOINT_SETTING):
        files.get_shared_folder(unconfigured)


def test_scratch_scope_deletes_only_files_created_in_scope(spark):
    before = materialize(spark.range(1)).inputFiles()[0]
    with files.scratch_scope():
        within = materialize(spark.range(1)).inputFiles()[0]
        assert files.exists(spark, within)
    after = materialize(spark.range(1)).inputFiles()[0]
    assert [files.exists(spark, path) for path in (before, within, after)] == [
        True,
        False,
        True,
    ]
