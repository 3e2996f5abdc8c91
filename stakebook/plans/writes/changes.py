"""Row-level diffs between two register states, for auditing a write or previewing a dry run."""

from pyspark.sql import DataFrame, SparkSession

from stakebook.operators.groups import union_all
from stakebook.plans.writes.replay import write_log_replay
from stakebook.sources.register import Register, Source, open_register
from stakebook.sources.schemas import COLUMNS, STORED_TABLES, get_schema_ddl
from stakebook.sources.scratch import new_scratch_path


def resolve_later_state(
    before: Register, after: Source | None, prefix: str = "later_"
) -> Register:
    """Open the register ``after``, or if it is None, the snapshot in the folder of ``before``.

    The snapshot's tables are named like the stored tables, with ``prefix`` prepended.
    """
    if after is not None:
        return open_register(before.spark, after)
    locations = {
        table: f"{before.folder}/{prefix}{table}.parquet" for table in STORED_TABLES
    }
    return Register(before.spark, locations, limits=before.limits)


def _read_unshared_files(
    before: Register, after: Register, table: str
) -> list[DataFrame]:
    """Read a table from both states, skipping shared files because they cannot differ."""
    location = before.location_of(table)
    if location is not None and location == after.location_of(table):
        return [state.table(table).limit(0) for state in (before, after)]
    old_parts = before.partitions_of(table)
    new_parts = after.partitions_of(table)
    if old_parts and new_parts:
        shared_parts = {
            part for part, _ in old_parts.folders.items() & new_parts.folders.items()
        }
        return [
            parts.without(shared_parts).read(before.spark, get_schema_ddl(table))
            for parts in (old_parts, new_parts)
        ]
    return [before.table(table), after.table(table)]


def diff_table(before: Register, after: Register, table: str) -> DataFrame:
    """Return ``table_name, row_key, outcome, changed_columns`` for each row that differs."""
    key_column, *value_columns = COLUMNS[table]
    # Compare arrays by hash to avoid shuffling the full portfolio text.
    values_sql = ", ".join(
        (
            f"sha2(to_json({name}), 256) AS {name}"
            if "array" in COLUMNS[table][name]
            else name
        )
        for name in value_columns
    )
    old_df, new_df = (
        df.selectExpr(f"{key_column} AS row_key", f"struct({values_sql}) AS {side}")
        for df, side in zip(_read_unshared_files(before, after, table), ("old", "new"))
    )
    changed_sql = ", ".join(
        f"if(old.{name} <=> new.{name}, NULL, '{name}')" for name in value_columns
    )
    return (
        old_df.join(new_df, "row_key", "full")
        .filter("old IS DISTINCT FROM new")
        .selectExpr(
            f"'{table}' AS table_name",
            "row_key",
            """CASE WHEN old IS NULL THEN 'added'
                    WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS outcome""",
            f"if(old IS NULL OR new IS NULL, NULL, concat_ws(',', {changed_sql})) AS changed_columns",
        )
    )


def register_changes(
    spark: SparkSession, source: Source, after: Source | None = None
) -> DataFrame:
    """Return the rows that are ``added``, ``removed`` or ``changed`` in the register ``after``.

    Without ``after`` this is a dry run of ``write_log_replay``: it shows the net effect of the
    pending statements and publishes nothing. Files shared by the two states are not read.
    """
    before = open_register(spark, source)
    if after is None:
        after = new_scratch_path(spark)
        write_log_replay(spark, before, after)
    after_register = open_register(spark, after)
    return union_all(
        diff_table(before, after_register, table) for table in STORED_TABLES
    )


def snapshot_changes(
    spark: SparkSession, source: Source, prefix: str = "later_"
) -> DataFrame:
    """Run ``register_changes`` against a second snapshot stored in the same folder.

    The snapshot's tables are named like the stored tables, with ``prefix`` prepended.
    """
    before = open_register(spark, source)
    return register_changes(spark, before, resolve_later_state(before, None, prefix))
