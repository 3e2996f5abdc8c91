"""Atomic, versioned publishing of tables.

Output is written to a hidden path and renamed once complete, so an interrupted job never publishes
partial results. Published versions are immutable: a job with new input adds the next
``version-N`` folder, whose manifest references the tables it did not have to rewrite. Like
Structured Streaming checkpoints, this requires a file system with atomic renames.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from stakebook.errors import OutputConflictError
from stakebook.session import map_concurrently
from stakebook.sources import files
from stakebook.sources.scratch import new_scratch_path

MANIFEST_FILE = "_manifest.json"
INPUT_RECORD_FILE = "_input.json"


class Layout(Protocol):
    """A table with a custom file layout, written to a folder whose name ends with ``suffix``."""

    suffix: str

    def write_to(self, folder: str) -> None: ...


# A table to write: a DataFrame, a writer with options such as `partitionBy`, or a custom layout.
Output = DataFrame | DataFrameWriter | Layout


@dataclass(frozen=True)
class Version:
    """A set of tables published together."""

    spark: SparkSession
    folder: str
    change: str | None
    locations: Mapping[str, str]

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "Version":
        manifest = files.read_json(spark, f"{folder}/{MANIFEST_FILE}")
        suffixes = dict.fromkeys(manifest["written"], ".parquet") | manifest.get(
            "suffixes", {}
        )
        written_locations = {
            table: f"{folder}/{table}{suffix}" for table, suffix in suffixes.items()
        }
        return cls(
            spark, folder, manifest["change"], manifest["inherited"] | written_locations
        )

    def wrote(self, table: str) -> bool:
        """Return whether any part of ``table`` is stored in this version's own folder."""
        return self.locations.get(table, "").startswith(f"{self.folder}/")

    def read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.locations[table])


def get_version_folder(folder: str, number: int) -> str:
    return f"{folder}/version-{number:08d}"


def iter_versions(spark: SparkSession, folder: str) -> Iterator[Version]:
    """Yield the versions published in ``folder``, latest first."""
    for name in reversed(files.list_names(spark, folder, "version-*")):
        yield Version.open(spark, f"{folder}/{name}")


@contextmanager
def draft_of(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden temporary path that is atomically renamed to ``path`` on success."""
    if files.exists(spark, path):
        raise OutputConflictError(f"{path} already exists")
    parent, _, name = path.rpartition("/")
    temp_folder = files.ManagedFolder(spark, parent, "_draft")
    try:
        yield f"{temp_folder.path}/{name}"
        files.rename(spark, f"{temp_folder.path}/{name}", path)
    finally:
        temp_folder.remove()


def pin_input(spark: SparkSession, folder: str, input_state: str | int | None) -> None:
    """Record a resumable job's input state in ``folder``, and raise if a later run's differs.

    An ``input_state`` of None cannot be verified later, so the job cannot be resumed.
    """
    record_path = f"{folder}/{INPUT_RECORD_FILE}"
    if not files.exists(spark, record_path):
        with draft_of(spark, record_path) as temp_path:
            files.write_json(spark, temp_path, {"input": input_state})
    elif (
        input_state is None
        or files.read_json(spark, record_path)["input"] != input_state
    ):
        raise OutputConflictError(
            f"{folder} was begun on another state of its input;"
            " resume on that state, or start a new folder on this one"
        )


def _write_output(output: Output, base_path: str) -> str:
    """Write a table to ``base_path`` plus a format-specific suffix, and return the suffix."""
    if isinstance(output, DataFrame):
        output = output.write
    if isinstance(output, DataFrameWriter):
        output.parquet(f"{base_path}.parquet")
        return ".parquet"
    output.write_to(base_path + output.suffix)
    return output.suffix


def publish(
    spark: SparkSession,
    output_dir: str | None,
    change_id: str | None,
    build_tables: Callable[[], Mapping[str, Output]],
    inherited_locations: Mapping[str, str] | None = None,
    first_version: int = 1,
) -> Version:
    """Atomically publish the tables from ``build_tables`` as the next version in ``output_dir``.

    ``change_id`` identifies the job and its input. If a version already records it, that version
    is returned without calling ``build_tables``, which makes reruns idempotent.
    """
    folder = files.qualify_path(spark, str(output_dir or new_scratch_path(spark)))
    last_version = first_version - 1
    for version in iter_versions(spark, folder):
        if change_id is not None and version.change == change_id:
            return version
        last_version = max(last_version, int(version.folder.rpartition("-")[2]))

    tables = build_tables()
    version_folder = get_version_folder(folder, last_version + 1)
    with draft_of(spark, version_folder) as temp_path:
        suffixes = map_concurrently(
            spark,
            lambda name: _write_output(tables[name], f"{temp_path}/{name}"),
            tables,
        )
        manifest = {
            "change": change_id,
            "written": sorted(tables),
            "suffixes": dict(zip(tables, suffixes)),
            "inherited": {
                t: path
                for t, path in (inherited_locations or {}).items()
                if t not in tables
            },
        }
        files.write_json(spark, f"{temp_path}/{MANIFEST_FILE}", manifest)
    return Version.open(spark, version_folder)


def get_or_build_version(
    spark: SparkSession,
    folder: str,
    input_state: str | None,
    build_tables: Callable[[], Mapping[str, Output]],
) -> Version:
    """Return the version of the derived tables for ``input_state``, building it if missing.

    Also reuses a version carried forward from another, with change id ``<input_state> from ...``.
    """
    for version in iter_versions(spark, files.qualify_path(spark, folder)):
        if input_state is not None and str(version.change).startswith(
            f"{input_state} from "
        ):
            return version
    return publish(spark, folder, input_state, build_tables)
