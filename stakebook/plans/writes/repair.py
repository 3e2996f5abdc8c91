"""Remove dangling references from the register.

Deleting a person, or a company referenced only by holdings, leaves orphaned seats and lots.
``register_load`` would quarantine a whole board or portfolio for one such reference, and cascade to
every portfolio that holds the board's company. Repairing first drops only the invalid elements.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, expr, posexplode

from stakebook.operators.groups import union_all
from stakebook.plans.integrity import rules
from stakebook.plans.writes.publishing import publish_register
from stakebook.sources.register import (
    Register,
    Source,
    open_register,
    explode_portfolios,
)
from stakebook.sources.schemas import COLUMNS, get_key_column
from stakebook.sources.scratch import stage

REMOVED_SCHEMA = "table_name string, row_key string, element_no int, rule string"

_REFERENCING_TABLES = tuple(dict.fromkeys(rule.table for rule in rules.LINK_RULES))
_REFERENCE_LIST_FIELDS = {
    rule.table: rule.field for rule in rules.LINK_RULES if rule.field != "row_id"
}


def _extract_references(register: Register, rule: rules.LinkRule) -> DataFrame:
    """Return ``row_key, element_no, rule, stored_id`` for each foreign key that ``rule`` checks."""
    key_column = get_key_column(rule.table)
    if rule.field == "company_wise_shares":
        references = explode_portfolios(register.portfolios, key_column).selectExpr(
            key_column,
            "element_no",
            f"if(problem IS NULL, '{rule.name}', 'lot_format')",
            "if(problem IS NULL, company_id, NULL)",
        )
    elif rule.field == "row_id":
        references = register.table(rule.table).selectExpr(
            key_column, "int(NULL)", f"'{rule.name}'", key_column
        )
    else:
        elements = register.table(rule.table).select(key_column, posexplode(rule.field))
        references = elements.selectExpr(key_column, "pos + 1", f"'{rule.name}'", "col")
    return references.toDF("row_key", "element_no", "rule", "stored_id")


def _find_dangling_references(register: Register, rule: rules.LinkRule) -> DataFrame:
    return (
        _extract_references(register, rule)
        .join(rules.get_stored_keys(register, rule.parents), "stored_id", "left_anti")
        .selectExpr(f"'{rule.table}' AS table_name", "row_key", "element_no", "rule")
    )


def _apply_removals(register: Register, table: str, removals: DataFrame) -> DataFrame:
    """Drop the listed rows and array elements. Arrays are filtered in place, not re-aggregated."""
    key_column = get_key_column(table)
    removals_by_key = (
        removals.filter(col("table_name") == table)
        .groupBy(col("row_key").alias(key_column))
        .agg(
            expr("any(element_no IS NULL) AS whole"),
            collect_list("element_no").alias("cut"),
        )
    )
    repaired_df = (
        register.table(table)
        .join(removals_by_key, key_column, "left")
        .filter("whole IS NOT TRUE")
    )
    if array_column := _REFERENCE_LIST_FIELDS.get(table):
        positions_sql = f"array_except(sequence(1, size({array_column})), cut)"
        filtered_sql = (
            f"transform({positions_sql}, place -> element_at({array_column}, place))"
        )
        repaired_df = repaired_df.withColumn(
            array_column, expr(f"if(cut IS NULL, {array_column}, {filtered_sql})")
        )
    return repaired_df.select(*COLUMNS[table])


def register_repair(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Publish the register without its dangling rows, seats and lots, and return the removals.

    Malformed elements are also removed. In the ``removed`` table, ``element_no`` is the position in
    the input array, or null if the whole row was removed. Persons and companies are never removed.
    """
    register = open_register(spark, source)

    def build_outputs() -> dict[str, DataFrame]:
        removals = stage(
            union_all(
                _find_dangling_references(register, rule) for rule in rules.LINK_RULES
            )
        )
        repaired_tables = {
            table: _apply_removals(register, table, removals)
            for table in _REFERENCING_TABLES
        }
        return {**repaired_tables, "removed": removals}

    version = publish_register(
        register, output_dir, "register_repair", [], build_outputs
    )
    return version.read("removed", REMOVED_SCHEMA)
