"""Checkpoint directory selection and error handling for concurrent steps."""

from unittest.mock import Mock

import pytest

from tallyhall.session import run_concurrently, get_shared_dir
from tests.support import SimulatedCrash, stop


def mock_cluster_session(checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = checkpoint_dir
    return session


def test_cluster_uses_configured_checkpoint_dir():
    session = mock_cluster_session("hdfs:///shared")
    get_shared_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_never_falls_back_to_local_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_cluster_session(None))


def test_run_concurrently_raises_after_other_steps_finish(spark):
    counts = []
    with pytest.raises(SimulatedCrash):
        run_concurrently(spark, stop, lambda: counts.append(spark.range(3).count()))
    assert counts == [3]
