"""Schema constraints shared by audits, loads, writes and streams.

Rules are checked on rows in the write request schema: ``target_table``, ``row_id`` and the target
table's columns. A *row rule* depends only on the row. A *link rule* is a foreign key constraint:
an id in the row must exist in a parent table, which is checked with a join.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, expr, sort_array

from stakebook.operators.groups import union_all
from stakebook.sources.register import Register, explode_portfolios
from stakebook.sources.schemas import (
    COMPANY_TABLES,
    ENTITY_TABLES,
    LengthLimits,
    get_key_column,
)

WRITE_OPS = ("insert", "update")

# The request columns that map to each table's columns, in the table's column order.
TABLE_FIELDS = {
    "persons": ("row_id", "entity_name"),
    "plain_companies": ("row_id", "entity_name", "num_shares"),
    "board_companies": ("row_id", "entity_name", "num_shares", "person_ids"),
    "share_prices": ("row_id", "share_price"),
    "company_industries": ("row_id", "industry_names"),
    "portfolios": ("row_id", "company_wise_shares"),
}

REQUIRED_FIELDS = ("entity_name", "person_ids", "share_price", "company_wise_shares")

# A company cannot be deleted while one of these tables has a row for it.
DELETE_RESTRICTING_TABLES = ("share_prices", "company_industries")


class RowRule(NamedTuple):
    """A constraint on ``field`` in every table that has it, with a SQL predicate for violations."""

    name: str
    field: str
    broken_if: str


class LinkRule(NamedTuple):
    """A foreign key constraint: each id in ``field`` of ``table`` must be a key in ``parents``."""

    name: str
    table: str
    field: str
    parents: tuple[str, ...]


LINK_RULES = (
    LinkRule("price_company", "share_prices", "row_id", COMPANY_TABLES),
    LinkRule("industry_company", "company_industries", "row_id", COMPANY_TABLES),
    LinkRule("board_persons", "board_companies", "person_ids", ("persons",)),
    LinkRule("ownership_owner", "portfolios", "row_id", ENTITY_TABLES),
    LinkRule("holding_company", "portfolios", "company_wise_shares", COMPANY_TABLES),
)


def build_row_rules(limits: LengthLimits) -> list[RowRule]:
    max_id_length, max_name_length = limits
    return [
        RowRule("primary_key", "row_id", "row_id IS NULL"),
        *(RowRule("not_null", field, f"{field} IS NULL") for field in REQUIRED_FIELDS),
        RowRule("positive", "num_shares", "num_shares <= 0"),
        RowRule(
            "positive", "share_price", "share_price <= 0 OR share_price >= float('inf')"
        ),
        RowRule("max_length", "row_id", f"length(row_id) > {max_id_length}"),
        RowRule(
            "max_length",
            "person_ids",
            f"exists(person_ids, id -> length(id) > {max_id_length})",
        ),
        RowRule(
            "max_length", "entity_name", f"length(entity_name) > {max_name_length}"
        ),
        RowRule(
            "max_length",
            "industry_names",
            f"exists(industry_names, name -> length(name) > {max_name_length})",
        ),
    ]


def get_key_space(table: str) -> tuple[str, ...]:
    """Return the tables across which a key of ``table`` must be unique."""
    return ENTITY_TABLES if table in ENTITY_TABLES else (table,)


def in_list_sql(column: str, values: Iterable[str]) -> str:
    """Build a SQL ``IN`` predicate on ``column``. The values must be plain names."""
    return f"{column} IN ({', '.join(map(repr, values))})"


def key_space_name_sql(table_column: str) -> str:
    """Build a SQL expression for the name of a table's key space."""
    return f"if({in_list_sql(table_column, ENTITY_TABLES)}, 'entities', {table_column})"


def get_table_fields(tables: Iterable[str]) -> list[str]:
    return list(
        dict.fromkeys(field for table in tables for field in TABLE_FIELDS[table])
    )


def to_write_requests(table: str, df: DataFrame) -> DataFrame:
    """Convert the rows of a stored table to the write request schema."""
    return df.toDF(*TABLE_FIELDS[table]).selectExpr(f"'{table}' AS target_table", "*")


def filter_requests(
    requests: DataFrame, ops: Sequence[str], tables: Sequence[str]
) -> DataFrame:
    """Filter requests by operation and target table, and select those tables' columns."""
    return requests.filter(
        f"{in_list_sql('op', ops)} AND {in_list_sql('target_table', tables)}"
    ).selectExpr(
        "request_id", "statement_id", "op", "target_table", *get_table_fields(tables)
    )


def get_stored_keys(register: Register, tables: Iterable[str]) -> DataFrame:
    """Return ``stored_in, stored_id`` for every row of the given stored tables."""
    return union_all(
        register.table(table).selectExpr(
            f"'{table}' AS stored_in", f"{get_key_column(table)} AS stored_id"
        )
        for table in dict.fromkeys(tables)
    )


def find_row_violations(
    df: DataFrame, tables: Sequence[str], row_rules: Iterable[RowRule]
) -> DataFrame:
    """Return each row once per row rule that it violates, with that ``rule`` and its ``field``."""
    check_exprs = [
        f"""if({in_list_sql('target_table', tables_with_field)} AND ({rule.broken_if}),
               struct('{rule.name}' AS rule, '{rule.field}' AS field), NULL)"""
        for rule in row_rules
        if (
            tables_with_field := [
                table for table in tables if rule.field in TABLE_FIELDS[table]
            ]
        )
    ]
    return df.selectExpr("*", f"inline(array({', '.join(check_exprs)}))").filter(
        "rule IS NOT NULL"
    )


def extract_foreign_keys(
    df: DataFrame, tables: Sequence[str], keep_cols: Sequence[str]
) -> DataFrame | None:
    """Return ``keep_cols``, ``rule`` and ``linked_id`` for every foreign key value.

    A malformed lot yields a ``lot_format`` row with a null id, which never matches a key. Returns
    None if no link rule applies to these tables.
    """

    def extract_for_rule(rule: LinkRule) -> DataFrame:
        table_df = df.filter(f"target_table = '{rule.table}'")
        if rule.field == "company_wise_shares":
            return explode_portfolios(table_df, *keep_cols).selectExpr(
                *keep_cols,
                f"if(problem IS NULL, '{rule.name}', 'lot_format') AS rule",
                "if(problem IS NULL, company_id, NULL) AS linked_id",
            )
        id_sql = "row_id" if rule.field == "row_id" else f"explode({rule.field})"
        return table_df.selectExpr(
            *keep_cols, f"'{rule.name}' AS rule", f"{id_sql} AS linked_id"
        )

    foreign_key_dfs = [
        extract_for_rule(rule) for rule in LINK_RULES if rule.table in tables
    ]
    return union_all(foreign_key_dfs) if foreign_key_dfs else None


def find_violations(
    register: Register,
    df: DataFrame,
    tables: Sequence[str],
    keep_cols: Sequence[str],
    unmeasured: Sequence[str] = (),
) -> DataFrame:
    """Return ``keep_cols`` and the ``rule`` for every violation of a row rule or a link rule.

    Foreign keys are resolved against ``register``. Fields in ``unmeasured`` are exempt from
    ``max_length``.
    """
    row_rules = [
        rule
        for rule in build_row_rules(register.limits)
        if rule.name != "max_length" or rule.field not in unmeasured
    ]
    row_violations = find_row_violations(df, tables, row_rules).select(
        *keep_cols, "rule"
    )
    foreign_keys = extract_foreign_keys(df, tables, keep_cols)
    if foreign_keys is None:
        return row_violations
    link_rules = [rule for rule in LINK_RULES if rule.table in tables]
    parent_keys = get_stored_keys(
        register, (parent for rule in link_rules for parent in rule.parents)
    )
    parent_match_sql = " OR ".join(
        f"(rule = '{rule.name}' AND {in_list_sql('stored_in', rule.parents)})"
        for rule in link_rules
    )
    dangling = foreign_keys.join(
        parent_keys,
        expr(f"linked_id = stored_id AND ({parent_match_sql})"),
        "left_anti",
    )
    return row_violations.union(dangling.select(*keep_cols, "rule"))


def find_key_conflicts(
    df: DataFrame, stored_keys: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Return ``primary_key`` violations for new rows whose id is already in ``stored_keys``."""
    same_key_space_sql = (
        f"{key_space_name_sql('target_table')} = {key_space_name_sql('stored_in')}"
    )
    conflicts = df.join(
        stored_keys, expr(f"row_id = stored_id AND {same_key_space_sql}"), "left_semi"
    )
    return conflicts.selectExpr(*keep_cols, "'primary_key' AS rule")


def broken_rules(violations: DataFrame) -> DataFrame:
    """Collect distinct rule names into a sorted ``broken_rules`` array, grouping by all other columns."""
    group_cols = [name for name in violations.columns if name != "rule"]
    return violations.groupBy(*group_cols).agg(
        sort_array(collect_set("rule")).alias("broken_rules")
    )
