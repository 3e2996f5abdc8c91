"""Single-statement writes that return a new ``Register`` or raise an ``IntegrityError``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

from stakebook.errors import IntegrityError
from stakebook.plans.integrity.rules import to_write_requests
from stakebook.plans.writes import statements
from stakebook.sources.register import Register
from stakebook.sources.schemas import COLUMNS
from stakebook.sources.scratch import stage


def _stage_as_statement(op: str, requests: DataFrame) -> DataFrame:
    """Assign request ids within a single statement. Staging keeps the ids stable across reads."""
    id_exprs = ["0L AS statement_id", "monotonically_increasing_id() AS request_id"]
    return stage(requests.selectExpr(*id_exprs, f"'{op}' AS op", "*"))


def _to_typed_requests(table: str, df: DataFrame) -> DataFrame:
    columns = (col(name).cast(data_type) for name, data_type in COLUMNS[table].items())
    return to_write_requests(table, df.select(*columns))


def _get_accepted_rows(table: str, result: statements.ValidationResult) -> DataFrame:
    violations_by_rule = result.rejected.select(
        explode("broken_rules").alias("rule")
    ).groupBy("rule")
    if counts_by_rule := dict(violations_by_rule.count().collect()):
        raise IntegrityError(table, counts_by_rule)
    return result.accepted


def insert(register: Register, table: str, df: DataFrame) -> Register:
    """Atomically insert the rows of ``df``, which must have the table's columns."""
    result = statements.judge_inserts(
        register, _stage_as_statement("insert", _to_typed_requests(table, df)), [table]
    )
    updated_df = statements.with_inserts(
        table, _get_accepted_rows(table, result), register.table(table)
    )
    return register.with_tables(**{table: updated_df.drop("statement_id")})


def update(register: Register, table: str, df: DataFrame) -> Register:
    """Replace stored rows with the rows of ``df`` that match by key. Unmatched keys are ignored."""
    result = statements.judge_updates(
        register, _stage_as_statement("update", _to_typed_requests(table, df)), [table]
    )
    updated_df = statements.with_changes(
        table, _get_accepted_rows(table, result), register.table(table)
    )
    return register.with_tables(**{table: updated_df.drop("statement_id")})


def delete(
    register: Register, table: str, ids: DataFrame, strict: bool = False
) -> Register:
    """Delete the rows whose keys are in the single-column ``ids``, unless any is still referenced."""
    batch = _stage_as_statement(
        "delete", ids.toDF("row_id").withColumn("target_table", lit(table))
    )
    result = statements.judge_deletes(register, batch, [table], strict)
    updated_df = statements.with_deletes(
        table, _get_accepted_rows(table, result), register.table(table)
    )
    return register.with_tables(**{table: updated_df})
