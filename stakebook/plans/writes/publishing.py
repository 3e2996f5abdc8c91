"""Publish the register state produced by a write job so that downstream jobs can read it."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from stakebook.errors import OutputConflictError
from stakebook.operators.groups import union_all
from stakebook.session import run_concurrently
from stakebook.sources import files
from stakebook.sources.partitions import MOST_LAYERS, Partitions, PartitionUpdate
from stakebook.sources.register import Register
from stakebook.sources.schemas import (
    COLUMNS,
    STORED_TABLES,
    get_key_column,
    get_schema_ddl,
)
from stakebook.sources.versions import Output, Version, publish

Outputs = dict[str, Output]


def check_output_differs_from_input(register: Register, output_dir: str | None) -> None:
    """Raise ``OutputConflictError`` if the output directory is also the input directory.

    Otherwise a rerun would read its own output as input instead of detecting the completed run.
    """
    if (
        output_dir
        and files.qualify_path(register.spark, str(output_dir)) == register.folder
    ):
        raise OutputConflictError(
            f"{output_dir} is also the input; to add to it, read one of its version folders"
        )


def publish_register(
    register: Register,
    output_dir: str | None,
    job_name: str,
    feeds: Sequence[str],
    build_outputs: Callable[[], Mapping[str, Output]],
    first_number: int = 1,
) -> Version:
    """Publish the tables a job builds from ``feeds``. Other tables are inherited, not copied."""
    check_output_differs_from_input(register, output_dir)

    def build_all_outputs() -> Outputs:
        unsaved_tables = {
            name: df for name, df in register.frames.items() if name in STORED_TABLES
        }
        return {**unsaved_tables, **build_outputs()}

    change_id = register.change_id(job_name, [*STORED_TABLES, *feeds])
    inherited_locations = register.stored_locations()
    return publish(
        register.spark,
        output_dir,
        change_id,
        build_all_outputs,
        inherited_locations,
        first_number,
    )


def build_outputs_concurrently(
    register: Register, *steps: Callable[[], Outputs]
) -> Outputs:
    """Run independent steps concurrently and merge their outputs."""
    return {
        name: output
        for outputs in run_concurrently(register.spark, *steps)
        for name, output in outputs.items()
    }


def partition_table(register: Register, table: str, rows: DataFrame) -> Outputs:
    """Build an output that overwrites a table with ``rows``, partitioned for its current size."""
    return {
        table: PartitionUpdate(
            rows, get_key_column(table), Partitions.for_size(register.size_of(table))
        )
    }


def rewritten(
    register: Register,
    table: str,
    keys: DataFrame,
    change: Callable[[DataFrame], DataFrame],
    layer: DataFrame | None = None,
) -> Outputs:
    """Build the output of a ``change`` that only affects ``keys``; empty if there are no keys.

    ``change`` receives the stored rows of the partitions that contain the keys. No other partition
    is read or written. A table that is not partitioned yet, or has outgrown its partitioning,
    gets a one-time full rewrite.

    ``layer`` expresses the same change as delta rows to overlay on the partitions. If provided,
    only those rows are written, unless the partitions have reached the layer limit.
    """
    if table in register.frames:
        return {table: change(register.table(table))}
    partitions = register.partitions_of(table)
    if partitions is None or partitions.outgrown:
        if keys.isEmpty():
            return {}
        return partition_table(register, table, change(register.spread_table(table)))
    affected_ids = partitions.touched_by(keys)
    if not affected_ids:
        return {}
    affected_partitions = partitions.only(affected_ids)
    if (
        layer is not None
        and max(map(len, affected_partitions.folders.values()), default=0)
        <= MOST_LAYERS
    ):
        next_layer = 1 + max(
            (location.layer for location in partitions.homes), default=0
        )
        return {
            table: PartitionUpdate(layer, get_key_column(table), partitions, next_layer)
        }
    updated_df = change(affected_partitions.read(register.spark, get_schema_ddl(table)))
    return {
        table: PartitionUpdate(
            updated_df, get_key_column(table), partitions.without(affected_ids)
        )
    }


def recorded(
    register: Register, ledger: str, taken: DataFrame, layered: bool = False
) -> Outputs:
    """Build an output that upserts the processed feed rows in ``taken`` into a ledger by key."""
    entries = taken.select(*COLUMNS[ledger]).distinct()
    if ledger not in register.locations:
        return {ledger: entries}
    keys = entries.select(get_key_column(ledger))

    def upsert_entries(existing_df: DataFrame) -> DataFrame:
        return existing_df.join(keys, get_key_column(ledger), "left_anti").union(
            entries
        )

    return rewritten(
        register, ledger, keys, upsert_entries, entries if layered else None
    )


def read_annotated_table(
    version: Version, table: str, annotation_schema: str
) -> DataFrame:
    """Read a stored table as of ``version``, with the annotation columns written by its job.

    ``annotation_schema`` is their DDL. They are null in rows inherited from an earlier version.
    """
    spark = version.spark
    snapshot = Register(version.spark, version.locations)
    written_paths = [version.locations[table]] if version.wrote(table) else []
    reader = spark.read.schema(f"{get_schema_ddl(table)}, {annotation_schema}")
    annotated_df = reader.parquet(*written_paths, recursiveFileLookup=True)
    if not written_paths:
        return union_all([annotated_df, snapshot.table(table)])
    if partitions := snapshot.partitions_of(table):
        inherited_partitions = partitions.without(set(partitions.homes[0].parts))
        return union_all(
            [annotated_df, inherited_partitions.read(spark, get_schema_ddl(table))]
        )
    return annotated_df
