from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from docketry import scratch
from docketry.threads import run_concurrently


def test_checkpoint_writes_files_to_scratch_dir(spark):
    df = scratch.checkpoint(spark.range(3))
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    assert checkpoint_dir.is_relative_to(urlparse(scratch.get_scratch_dir(spark)).path)
    assert any(checkpoint_dir.glob("rdd-*/part-*"))
    assert df.count() == 3


def test_get_scratch_dir_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_run_concurrently_waits_for_all_tasks_before_raising(spark):
    results = []
    assert run_concurrently(lambda: 1, lambda: 2) == [1, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(lambda: 1 / 0, lambda: results.append(spark.range(3).count()))
    assert results == [3]
