"""Tests for scratch directories and session defaults."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from daybook import ConfigError
from daybook.session import apply_defaults
from daybook.sources.scratch import ScratchDir, get_checkpoint_dir
from tests.support import session_settings


def make_fake_cluster_session(conf):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_session_requires_checkpoint_dir():
    configured_session = make_fake_cluster_session(
        {"spark.checkpoint.dir": "hdfs:/shared/"}
    )
    assert get_checkpoint_dir(configured_session) == "hdfs:/shared"
    with pytest.raises(ConfigError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_fake_cluster_session({}))


def test_local_session_defaults_to_temporary_checkpoint_dir():
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert (
        get_checkpoint_dir(session) == get_checkpoint_dir(session) == checkpoint_dirs[1]
    )


def test_scratch_dir_cleans_up_only_its_own_files(spark):
    with ScratchDir(spark) as other_scratch:
        retained_df = other_scratch.store(spark.range(3))
        with pytest.raises(ConnectionError), ScratchDir(spark) as scratch:
            scratch.store(retained_df)
            raise ConnectionError
        assert scratch.root.startswith(get_checkpoint_dir(spark))
        assert not Path(urlparse(scratch.root).path).exists()
        assert retained_df.count() == 3


def test_defaults_do_not_override_session_settings(spark):
    key = "spark.sql.files.openCostInBytes"
    with session_settings(spark, {key: "7m"}):
        assert apply_defaults(spark).conf.get(key) == "7m"
