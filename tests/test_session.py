"""Tests for the shared checkpoint directory, concurrent actions and task serialisation."""

import subprocess
import sys
from functools import partial
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle

from linemetrics.models import health_states, time_to_breakdown
from linemetrics.operators import cycle_times, drift
from linemetrics.session import CHECKPOINT_DIR_KEY, run_concurrently, get_checkpoint_dir
from linemetrics.sources.files import create_scratch_dir


def test_scratch_dirs_are_created_under_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    first = create_scratch_dir(spark, "job")
    second = create_scratch_dir(spark, "job")
    assert first.path != second.path
    assert first.path.startswith(f"{checkpoint_dir.rstrip('/')}/job-")


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(9).count, spark.range(2).count) == [9, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(9).count, lambda: 1 / 0)


def test_task_functions_unpickle_without_package_installed():
    task_functions = [
        cycle_times._sigma_clip,
        drift._accumulate_cusum,
        time_to_breakdown._time_to_absorption,
        partial(health_states._expected_counts, health_states._initial_model()),
    ]
    load_script = "import pickle, sys; sys.modules['linemetrics'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", load_script],
        input=cloudpickle.dumps(task_functions),
        check=True,
    )
