"""Tests that unused checkpoints are cleaned up and all other checkpoints are preserved."""

import subprocess
import sys
from pathlib import Path
from urllib.parse import urlparse

import pytest

import stakebook
from stakebook.operators import pagerank
from stakebook.operators.fixpoint import expand_recursively
from stakebook.session import run_concurrently
from stakebook.sources.scratch import (
    checkpoint_counted,
    release_staged,
    scratch_scope,
    get_shared_folder,
    stage_result,
)
from tests.support import assert_same_rows

SHORT_APPLICATION = """
import sys
from stakebook import build_session
from stakebook.sources.scratch import checkpoint_counted
spark = build_session(
    "local[1]",
    {
        "spark.checkpoint.dir": sys.argv[1],
        "spark.cleaner.referenceTracking.cleanCheckpoints": "false",
    },
)
print(checkpoint_counted(spark.range(3))[1])
# Closing the file systems is what the end of the JVM does, but only after this process has gone.
spark._jvm.org.apache.hadoop.fs.FileSystem.closeAll()
"""


@pytest.fixture
def new_checkpoints(spark):
    """Return a function that lists the checkpoints created during the test that still exist."""
    checkpoint_dir = Path(urlparse(get_shared_folder(spark)).path)
    preexisting = set(checkpoint_dir.glob("*/rdd-*"))
    return lambda: set(checkpoint_dir.glob("*/rdd-*")) - preexisting


def test_releasing_checkpoint_preserves_other_checkpoints(spark, new_checkpoints):
    unmanaged_df = spark.range(4).checkpoint()
    first_df, _ = checkpoint_counted(unmanaged_df)
    second_df, count = checkpoint_counted(first_df, where="id > 0")
    assert count == 3 and len(new_checkpoints()) == 3
    for df in (first_df, first_df, unmanaged_df):
        release_staged(df)
    assert len(new_checkpoints()) == 2
    assert second_df.count() == unmanaged_df.count() == 4


def test_stage_result_releases_intermediate_checkpoints(spark, new_checkpoints):
    def decrement_ids(df, _):
        return df.filter("id > 0").selectExpr("id - 1 AS id")

    def build_countdown():
        expanded_df = expand_recursively(spark.range(2, 3), decrement_ids)
        assert new_checkpoints()
        return expanded_df

    result_df = stage_result(spark, build_countdown)
    assert not new_checkpoints()
    assert_same_rows(result_df, [(0,), (1,), (2,)])


def test_failed_scope_releases_worker_thread_checkpoints(spark, new_checkpoints):
    with pytest.raises(OSError, match="made-up"), scratch_scope(spark):
        checkpoints = list(
            run_concurrently(spark, lambda: checkpoint_counted(spark.range(0)))
        )
        assert len(new_checkpoints()) == len(checkpoints) == 1
        raise OSError("made-up failure")
    assert not new_checkpoints()


def test_pagerank_retains_at_most_two_checkpoints(spark, new_checkpoints, monkeypatch):
    checkpoints, live_counts = [], []

    def checkpoint_spy(df, where):
        checkpoints.append(checkpoint_counted(df, where))
        live_counts.append(len(new_checkpoints()))
        return checkpoints[-1]

    monkeypatch.setattr(pagerank, "checkpoint_counted", checkpoint_spy)
    monkeypatch.setattr(pagerank, "_STEPS_PER_JOB", 1)
    memberships = [("X", "a", 2), ("X", "b", 2), ("Y", "b", 2), ("Y", "c", 2)]
    memberships_df = spark.createDataFrame(
        memberships, "group string, member string, size long"
    )
    scores_df = pagerank.group_pagerank(memberships_df, damping=0.5, tolerance=0.1)
    expected = {"a": 5 / 6, "b": 4 / 3, "c": 5 / 6}
    assert {row.member: row.score for row in scores_df.collect()} == pytest.approx(
        expected, rel=0.1
    )
    assert len(live_counts) > 2 and max(live_counts) == 2


def test_checkpoints_are_deleted_on_application_exit(tmp_path):
    stdout = subprocess.check_output(
        [sys.executable, "-c", SHORT_APPLICATION, str(tmp_path)],
        cwd=Path(stakebook.__file__).parent.parent,
        text=True,
        timeout=300,
    )
    assert stdout.split()[-1] == "3" and not list(tmp_path.glob("*/rdd-*"))
