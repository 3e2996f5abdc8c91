"""Validate and apply batches of write statements. One invalid row rejects its whole statement.

All statements in a batch are validated against the same stored state, using a few joins. If each
statement must see the effects of earlier ones, use ``write_log_replay``.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, length

from stakebook.operators.groups import get_latest_records, lookup_join, union_all
from stakebook.plans.integrity import rules
from stakebook.sources.register import Register
from stakebook.sources.schemas import (
    COLUMNS,
    COMPANY_TABLES,
    ENTITY_TABLES,
    get_key_column,
)
from stakebook.sources.scratch import stage

_REQUEST_KEY_COLUMNS = ["statement_id", "request_id"]


class ValidationResult(NamedTuple):
    """The rows of accepted statements, and those of rejected ones with their ``broken_rules``."""

    accepted: DataFrame
    rejected: DataFrame


def _build_validation_result(
    batch: DataFrame, *violations: DataFrame
) -> ValidationResult:
    failed_requests = stage(rules.broken_rules(union_all(violations)))
    failed_statements = failed_requests.groupBy("statement_id").agg(
        expr("min(broken_rules[0]) AS reason")
    )
    return ValidationResult(
        accepted=lookup_join(batch, failed_statements, "statement_id", "left_anti"),
        rejected=lookup_join(batch, failed_statements, "statement_id").join(
            failed_requests, _REQUEST_KEY_COLUMNS, "left"
        ),
    )


def _stage_matched_rows(
    register: Register, batch: DataFrame, tables: Sequence[str]
) -> DataFrame:
    """Stage the rows whose id exists in their target table. The other rows are no-ops."""
    join_condition = expr("row_id = stored_id AND target_table = stored_in")
    return stage(
        batch.join(rules.get_stored_keys(register, tables), join_condition, "left_semi")
    )


def judge_inserts(
    register: Register, batch: DataFrame, tables: Sequence[str]
) -> ValidationResult:
    """Validate inserts. An id conflicts if a stored row or an earlier request already uses it."""
    batch = stage(batch)
    existing_keys = rules.get_stored_keys(
        register, (t for table in tables for t in rules.get_key_space(table))
    )
    first_requests = batch.groupBy(
        expr(rules.key_space_name_sql("target_table")), "row_id"
    ).agg(F.min("request_id").alias("request_id"))
    duplicate_requests = batch.join(
        first_requests.select("request_id"), "request_id", "left_anti"
    )
    return _build_validation_result(
        batch,
        # A seat must reference a stored person's id, so its length is not checked here.
        rules.find_violations(
            register, batch, tables, _REQUEST_KEY_COLUMNS, unmeasured=["person_ids"]
        ),
        rules.find_key_conflicts(batch, existing_keys, _REQUEST_KEY_COLUMNS),
        duplicate_requests.selectExpr(*_REQUEST_KEY_COLUMNS, "'primary_key' AS rule"),
    )


def judge_updates(
    register: Register, batch: DataFrame, tables: Sequence[str]
) -> ValidationResult:
    """Validate updates, ignoring rows that do not match a stored row.

    The length of ``row_id`` is checked only for entities, not for the rows that reference them.
    """
    batch = _stage_matched_rows(register, batch, tables)
    entities = batch.filter(rules.in_list_sql("target_table", ENTITY_TABLES))
    oversized_ids = entities.filter(length("row_id") > register.limits.id_length)
    return _build_validation_result(
        batch,
        rules.find_violations(
            register, batch, tables, _REQUEST_KEY_COLUMNS, unmeasured=["row_id"]
        ),
        oversized_ids.selectExpr(*_REQUEST_KEY_COLUMNS, "'max_length' AS rule"),
    )


def judge_deletes(
    register: Register, batch: DataFrame, tables: Sequence[str], strict: bool = False
) -> ValidationResult:
    """Validate deletes. A company with a price or an industry row cannot be deleted.

    With ``strict``, neither can any entity still referenced by a portfolio, a lot or a seat.
    """
    batch = _stage_matched_rows(register, batch, tables)

    def find_blocked_deletes(
        target_tables: Sequence[str], referenced_ids: DataFrame
    ) -> DataFrame:
        deletes = batch.filter(rules.in_list_sql("target_table", target_tables))
        blocked_deletes = lookup_join(
            deletes, referenced_ids.toDF("row_id").distinct(), "row_id", "left_semi"
        )
        return blocked_deletes.selectExpr(
            *_REQUEST_KEY_COLUMNS, "'delete_guard' AS rule"
        )

    restricted_ids = rules.get_stored_keys(
        register, rules.DELETE_RESTRICTING_TABLES
    ).select("stored_id")
    violations = [find_blocked_deletes(COMPANY_TABLES, restricted_ids)]
    if strict:
        owner_ids = register.table("portfolios").select("owner_id")
        violations.append(
            find_blocked_deletes(
                COMPANY_TABLES, owner_ids.union(register.lots.select("company_id"))
            )
        )
        violations.append(
            find_blocked_deletes(
                ["persons"], owner_ids.union(register.seats.select("person_id"))
            )
        )
    return _build_validation_result(batch, *violations)


def _to_table_rows(table: str, requests: DataFrame) -> DataFrame:
    table_df = requests.filter(f"target_table = '{table}'").select(
        *rules.TABLE_FIELDS[table], "statement_id"
    )
    return table_df.toDF(*COLUMNS[table], "statement_id")


def get_requested_keys(table: str, accepted: DataFrame) -> DataFrame:
    """Return the keys that the accepted requests target in a table, including duplicates."""
    return accepted.filter(f"target_table = '{table}'").selectExpr(
        f"row_id AS {get_key_column(table)}"
    )


def with_inserts(table: str, accepted: DataFrame, stored: DataFrame) -> DataFrame:
    """Append the accepted inserts to ``stored``; ``statement_id`` identifies each row's origin."""
    return union_all([stored, _to_table_rows(table, accepted)])


def with_deletes(table: str, accepted: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the ``stored`` rows of a table, excluding those targeted by the accepted requests."""
    return stored.join(
        get_requested_keys(table, accepted).distinct(),
        get_key_column(table),
        "left_anti",
    )


def with_changes(table: str, accepted: DataFrame, stored: DataFrame) -> DataFrame:
    """Merge the latest accepted insert, update or delete for each id into the ``stored`` rows."""
    changes = accepted.filter(f"target_table = '{table}'")
    changes = changes.select(
        *_REQUEST_KEY_COLUMNS, "op", "target_table", *rules.TABLE_FIELDS[table]
    )
    upserts = get_latest_records(changes, ["row_id"], _REQUEST_KEY_COLUMNS).filter(
        "op != 'delete'"
    )
    return union_all(
        [with_deletes(table, accepted, stored), _to_table_rows(table, upserts)]
    )
