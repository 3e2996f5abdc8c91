"""File system helpers for publishing, compatible with any file system Spark can access."""

import json
from collections.abc import Iterable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from stakebook.errors import OutputConflictError


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, independent of working directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted names in ``folder`` matching a glob, or ``[]`` if the folder is missing."""
    fs, glob_path = _get_filesystem_and_path(spark, f"{folder}/{pattern}")
    return sorted(
        status.getPath().getName() for status in fs.globStatus(glob_path) or []
    )


def size_of(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or the total size of all files under a folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def fingerprint(spark: SparkSession, paths: Iterable[str]) -> int:
    """Hash the path, length and modification time of every data file at or under ``paths``."""
    existing_paths = [path for path in paths if exists(spark, path)]
    files_df = spark.read.load(
        existing_paths, format="binaryFile", recursiveFileLookup=True
    )
    # Only metadata is read, so coalesce to avoid a task count based on the file sizes.
    hashes_df = files_df.selectExpr("xxhash64(path, length, modificationTime) AS hash")
    num_partitions = spark.sparkContext.defaultParallelism
    return (
        hashes_df.coalesce(num_partitions).selectExpr("bit_xor(hash)").first()[0] or 0
    )


def read_json(spark: SparkSession, path: str) -> dict:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: dict) -> None:
    write_bytes(spark, path, json.dumps(content, indent=2, sort_keys=True).encode())


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Atomically rename ``source`` to ``target``, failing if another writer created it first."""
    fs, source_path = _get_filesystem_and_path(spark, source)
    _, target_path = _get_filesystem_and_path(spark, target)
    # If the target folder is created concurrently, rename moves the source into it without failing.
    if (
        fs.exists(target_path)
        or not fs.rename(source_path, target_path)
        or exists(spark, f"{target}/{source_path.getName()}")
    ):
        raise OutputConflictError(
            f"could not publish {target}; is another run writing there?"
        )


class ManagedFolder:
    """A uniquely named folder created by this run. The library never deletes anything else."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent}/{prefix}-{uuid4().hex}"
        self._system, self._location = _get_filesystem_and_path(spark, self.path)
        self._system.mkdirs(self._location)

    def remove(self) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._location)


class ManagedCheckpoint(ManagedFolder):
    """The folder of an eager, reliable checkpoint. ``rows`` is the checkpointed DataFrame."""

    def __init__(self, rows: DataFrame):
        self.rows = rows.checkpoint()
        self.path = (
            self.rows._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
        )
        self._system, self._location = _get_filesystem_and_path(
            rows.sparkSession, self.path
        )
