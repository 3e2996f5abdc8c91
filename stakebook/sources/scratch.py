"""Intermediate tables materialized in the cluster's shared checkpoint folder.

A staged table survives executor loss, truncates lineage in iterative jobs, and gives the
optimizer accurate size statistics, so that Spark broadcasts it only when it is actually small.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from typing import Any, NamedTuple
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from stakebook.sources.files import ManagedCheckpoint, ManagedFolder


class _ScratchScope(NamedTuple):
    spark: SparkSession
    folder: str
    at_end: ExitStack


_current_scope: ContextVar[_ScratchScope | None] = ContextVar(
    "scratch_scope", default=None
)
_staging_folders: WeakKeyDictionary[DataFrame, ManagedFolder] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Where that is unset, the session's warehouse serves, if every executor can reach it.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse_dir.startswith("file:") and sc.master.split("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(_get_session_folder(spark, warehouse_dir))
    return sc.getCheckpointDir()


@cache
def _get_session_folder(spark: SparkSession, parent: str) -> str:
    folder = ManagedFolder(spark, parent, "stakebook")
    folder.remove_at_exit()
    return folder.path


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path. Data written there is deleted when the application exits."""
    return f"{_get_session_folder(spark, get_shared_folder(spark))}/{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables staged or checkpointed inside the block when it exits.

    Long-running applications should wrap each unit of work in a scope. The tables are read through
    ``spark``, regardless of which session wrote them.
    """
    folder = ManagedFolder(spark, get_shared_folder(spark), "stakebook")
    with ExitStack() as stack:
        stack.callback(folder.remove)
        stack.callback(
            _current_scope.reset,
            _current_scope.set(_ScratchScope(spark, folder.path, stack)),
        )
        yield


def stage(rows: DataFrame, options: Mapping[str, Any] | None = None) -> DataFrame:
    """Eagerly write ``rows`` to Parquet with the writer ``options`` and return a scan of it."""
    scope = _current_scope.get()
    spark = scope.spark if scope else rows.sparkSession
    parent = (
        scope.folder if scope else _get_session_folder(spark, get_shared_folder(spark))
    )
    folder = ManagedFolder(spark, parent, "table")
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer.options(**options or {}).mode("append").parquet(folder.path)
    staged_df = spark.read.schema(rows.schema).parquet(folder.path)
    _staging_folders[staged_df] = folder
    return staged_df


def release_staged(staged_df: DataFrame) -> None:
    """Delete the files of a staged or checkpointed table, such as a previous iteration's state."""
    if folder := _staging_folders.pop(staged_df, None):
        folder.remove()


def stage_result(spark: SparkSession, compute: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of ``compute`` and release any intermediate tables it staged."""
    outer_context = copy_context()
    with scratch_scope(spark):
        return outer_context.run(stage, compute())


def stage_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Stage ``rows`` and compute aggregate metrics over them in the same pass."""
    observation = Observation()
    staged_df = stage(
        rows.observe(observation, *(m.alias(name) for name, m in metrics.items()))
    )
    return staged_df, observation.get


def stage_counted(rows: DataFrame, where: str = "true") -> tuple[DataFrame, int]:
    """Stage ``rows`` and count those matching a SQL predicate in the same pass."""
    staged_df, metrics = stage_with_metrics(rows, rows_found=expr(f"count_if({where})"))
    return staged_df, metrics["rows_found"]


def checkpoint_counted(rows: DataFrame, where: str = "true") -> tuple[DataFrame, int]:
    """Like ``stage_counted``, but use a reliable checkpoint, which has lower fixed overhead.

    A checkpoint retains the optimizer's size estimate instead of the actual size. This is fine
    for iterative state unless it is self-joined, which would square the estimate on every
    iteration. The files are deleted when the scope or application exits, or by ``release_staged``.
    """
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(rows.sparkSession))
    observation = Observation()
    checkpoint = ManagedCheckpoint(
        rows.observe(observation, expr(f"count_if({where}) AS rows_found"))
    )
    if scope := _current_scope.get():
        scope.at_end.callback(checkpoint.remove)
    else:
        checkpoint.remove_at_exit()
    # Use a new DataFrame as the weak key, since the checkpoint strongly references its own.
    checkpointed_df = checkpoint.rows.select("*")
    _staging_folders[checkpointed_df] = checkpoint
    return checkpointed_df, observation.get["rows_found"]
