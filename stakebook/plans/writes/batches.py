"""Bulk inserts, updates and deletes read from ``write_requests``.

Each job publishes a version containing the key partitions it modified and inherits the rest. The
``rejected`` table holds every row of every rejected statement: ``reason`` is a rule that the
statement violated, and ``broken_rules`` lists the rules that the row itself violated. In a
rewritten partition, ``statement_id`` is the statement that wrote the row, or null. Every request
in the batch is recorded in the version's ledger, so jobs that read this version or a later one do
not reprocess it.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, lit

from stakebook.functions.lots import sum_long_shares
from stakebook.operators.groups import flag_members, union_all
from stakebook.plans.integrity.rules import TABLE_FIELDS, in_list_sql, filter_requests
from stakebook.plans.writes import statements
from stakebook.plans.writes.publishing import (
    Outputs,
    read_annotated_table,
    build_outputs_concurrently,
    publish_register,
    recorded,
    rewritten,
)
from stakebook.sources.register import Register, Source, open_register
from stakebook.sources.schemas import (
    COMPANY_TABLES,
    ENTITY_TABLES,
    LEDGERS,
    STORED_TABLES,
)
from stakebook.sources.versions import Version

_OP_HANDLERS = {
    "insert": (statements.judge_inserts, statements.with_inserts),
    "update": (statements.judge_updates, statements.with_changes),
    "delete": (statements.judge_deletes, statements.with_deletes),
}


def _flag_late_rows(
    register: Register, batch_df: DataFrame, op: str, tables: Sequence[str]
) -> DataFrame:
    """Flag rows as ``late`` if an earlier batch of this kind already processed their statement.

    Late rows are rejected, because applying them separately would break statement atomicity.
    """
    ledger_df = register.ledger("write_requests")
    if ledger_df is None:
        return batch_df.withColumn("late", lit(False))
    processed_df = ledger_df.filter(
        f"op = '{op}' AND {in_list_sql('target_table', tables)}"
    )
    return flag_members(
        batch_df, processed_df.select("statement_id").distinct(), "late"
    )


def write_batch(
    spark: SparkSession,
    source: Source,
    output_dir: str | None,
    op: str,
    tables: Sequence[str],
) -> Version:
    """Validate and apply the ``op`` requests that target ``tables``, and publish the result."""
    register = open_register(spark, source)
    validate_requests, apply_requests = _OP_HANDLERS[op]

    def rewrite_table(table: str, accepted_df: DataFrame) -> Outputs:
        keys_df = statements.get_requested_keys(table, accepted_df)
        return rewritten(
            register, table, keys_df, partial(apply_requests, table, accepted_df)
        )

    def build_outputs() -> Outputs:
        batch_df = filter_requests(
            register.pending("write_requests"), [op], tables
        ).distinct()
        flagged_df = _flag_late_rows(register, batch_df, op, tables)
        accepted_df, rejected_df = validate_requests(
            register, flagged_df.filter("NOT late").drop("late"), tables
        )
        late_df = (
            flagged_df.filter("late")
            .drop("late")
            .withColumn("reason", lit("late_rows"))
        )
        outputs = build_outputs_concurrently(
            register,
            partial(recorded, register, LEDGERS["write_requests"], batch_df),
            *(partial(rewrite_table, table, accepted_df) for table in tables),
        )
        if op == "delete":
            outputs["deleted"] = accepted_df.select("target_table", "row_id").distinct()
        return {**outputs, "rejected": union_all([rejected_df, late_df])}

    job_name = f"{op} {' '.join(tables)}"
    return publish_register(
        register, output_dir, job_name, ["write_requests"], build_outputs
    )


def _read_written_table(version: Version, table: str) -> DataFrame:
    return read_annotated_table(version, table, "statement_id bigint")


def _list_entities(version: Version) -> DataFrame:
    return union_all(
        _read_written_table(version, table)
        .toDF(*TABLE_FIELDS[table], "statement_id")
        .withColumn("table_name", lit(table))
        for table in ENTITY_TABLES
    ).selectExpr(
        "table_name",
        "row_id AS entity_id",
        "entity_name",
        "num_shares",
        "array_size(person_ids) AS seat_count",
        "statement_id",
    )


def _list_industries(version: Version) -> DataFrame:
    return _read_written_table(version, "company_industries").selectExpr(
        "company_id",
        "array_size(industry_names) AS industry_count",
        "array_join(industry_names, '|') AS industries",
        "statement_id",
    )


def _list_portfolios(version: Version) -> DataFrame:
    return _read_written_table(version, "portfolios").select(
        "owner_id",
        array_size("company_wise_shares").alias("element_count"),
        sum_long_shares("company_wise_shares").alias("long_shares"),
        "statement_id",
    )


def _count_table_rows(version: Version) -> DataFrame:
    return union_all(
        _read_written_table(version, table).selectExpr(
            f"'{table}' AS table_name",
            "count(*) AS row_count",
            "count(statement_id) AS rows_written",
        )
        for table in STORED_TABLES
    )


def validated_insert(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Apply inserts to all six tables as one version, and return row counts per table."""
    return _count_table_rows(
        write_batch(spark, source, output_dir, "insert", STORED_TABLES)
    )


def validated_insert_entities(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Insert persons, companies and boards. An id must not exist in any of the three tables."""
    return _list_entities(
        write_batch(spark, source, output_dir, "insert", ENTITY_TABLES)
    )


def validated_insert_prices(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Insert prices for companies that do not have one yet."""
    version = write_batch(spark, source, output_dir, "insert", ["share_prices"])
    return _read_written_table(version, "share_prices")


def validated_insert_industries(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Insert industry lists for companies that do not have one yet."""
    version = write_batch(spark, source, output_dir, "insert", ["company_industries"])
    return _list_industries(version)


def validated_insert_portfolios(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Insert portfolios for existing owners. Every element must be a lot in an existing company."""
    return _list_portfolios(
        write_batch(spark, source, output_dir, "insert", ["portfolios"])
    )


def validated_update(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Apply updates to all six tables as one version, and return row counts per table."""
    return _count_table_rows(
        write_batch(spark, source, output_dir, "update", STORED_TABLES)
    )


def validated_update_entities(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Update names, issued share counts and boards. The last accepted update of a row wins."""
    return _list_entities(
        write_batch(spark, source, output_dir, "update", ENTITY_TABLES)
    )


def validated_update_prices(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Update current prices without rewriting any other table."""
    version = write_batch(spark, source, output_dir, "update", ["share_prices"])
    return _read_written_table(version, "share_prices")


def validated_update_industries(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Update industry lists. A new list overwrites the old one and is never merged with it."""
    version = write_batch(spark, source, output_dir, "update", ["company_industries"])
    return _list_industries(version)


def validated_update_portfolios(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Overwrite entire portfolios. Every new element must be a lot in an existing company."""
    return _list_portfolios(
        write_batch(spark, source, output_dir, "update", ["portfolios"])
    )


def guarded_delete(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Delete companies unless a price or industry row still references them.

    Returns each previously stored company with outcome ``deleted``, ``refused`` or ``untouched``.
    """
    version = write_batch(spark, source, output_dir, "delete", COMPANY_TABLES)
    deleted_df, rejected_df = (
        version.read(table, "target_table string, row_id string").toDF(
            "table_name", "company_id"
        )
        for table in ("deleted", "rejected")
    )
    remaining_df = union_all(
        _read_written_table(version, table).selectExpr(
            f"'{table}' AS table_name", "company_id"
        )
        for table in COMPANY_TABLES
    )
    return (
        flag_members(remaining_df, rejected_df.distinct(), "refused")
        .selectExpr(
            "table_name", "company_id", "if(refused, 'refused', 'untouched') AS outcome"
        )
        .union(deleted_df.selectExpr("*", "'deleted'"))
    )
