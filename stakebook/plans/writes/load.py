"""Initial load: build a register that satisfies every integrity rule from the six raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import exists, expr, isnotnull

from stakebook.functions.lots import parse_portfolio, filter_valid_lots
from stakebook.operators.groups import union_all
from stakebook.plans.entities.hierarchy import to_entity_rows
from stakebook.plans.integrity import rules
from stakebook.session import run_concurrently
from stakebook.sources.buckets import Bucketed
from stakebook.sources.register import Register, Source, open_register
from stakebook.sources.schemas import (
    BUCKET_KEYS,
    ENTITY_TABLES,
    LEDGER_TABLES,
    LIST_COLUMNS,
    STORED_TABLES,
    get_key_column,
)
from stakebook.sources.scratch import stage
from stakebook.sources.versions import Output, publish

# If an id appears in several entity tables, the table listed first takes precedence.
_ENTITY_LOAD_ORDER = ("persons", "board_companies", "plain_companies")
_LIST_COLUMNS = {**LIST_COLUMNS, "portfolios": "lots"}


def _split_valid_invalid(
    register: Register,
    table: str,
    typed_df: DataFrame,
    requests_df: DataFrame,
    *extra_violations: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Return the valid rows of ``typed_df``, and the invalid raw rows with the rules they violate.

    ``requests_df`` holds the rows to validate, in the write request schema.
    """
    duplicate_keys_df = requests_df.groupBy("row_id").count().filter("count > 1")
    violation_dfs = [
        rules.find_violations(register, requests_df, [table], ["row_id"]),
        duplicate_keys_df.selectExpr("row_id", "'primary_key' AS rule"),
        *extra_violations,
    ]
    violations_df = stage(
        rules.broken_rules(union_all(violation_dfs)).withColumnRenamed(
            "row_id", "bad_id"
        )
    )
    raw_df = rules.to_write_requests(table, register.table(table))
    return (
        typed_df.join(
            violations_df, expr(f"{get_key_column(table)} <=> bad_id"), "left_anti"
        ),
        raw_df.join(violations_df, expr("row_id <=> bad_id")).drop("bad_id"),
    )


def _split_table(
    register: Register, table: str, prior_tables: tuple[str, ...] = ()
) -> tuple[DataFrame, DataFrame]:
    """Split a table loaded as is into valid and invalid rows.

    Ids that already exist in ``prior_tables`` are invalid.
    """
    requests_df = rules.to_write_requests(table, register.table(table))
    existing_key_dfs = (
        [rules.get_stored_keys(register, prior_tables)] if prior_tables else []
    )
    conflict_dfs = (
        rules.find_key_conflicts(requests_df, keys_df, ["row_id"])
        for keys_df in existing_key_dfs
    )
    return _split_valid_invalid(
        register, table, register.table(table), requests_df, *conflict_dfs
    )


def _split_portfolios(register: Register) -> tuple[DataFrame, DataFrame]:
    """Split portfolios into valid and invalid rows, parsing once for both lots and parse errors."""
    parsed_df = register.portfolios.select(
        "owner_id", parse_portfolio("company_wise_shares").alias("p")
    )
    has_parse_error = exists("p.problem", isnotnull).alias("unreadable")
    typed_df = stage(
        parsed_df.select(
            "owner_id", filter_valid_lots("p").alias("lots"), has_parse_error
        )
    )
    holdings_df = typed_df.selectExpr(
        "owner_id AS row_id", "explode(lots.company_id) AS company_id"
    )
    orphaned_df = holdings_df.join(register.company_ids(), "company_id", "left_anti")
    empty_portfolios_df = typed_df.selectExpr(
        "owner_id", "CAST(array() AS array<string>)"
    )
    return _split_valid_invalid(
        register,
        "portfolios",
        typed_df.drop("unreadable"),
        rules.to_write_requests("portfolios", empty_portfolios_df),
        typed_df.filter("unreadable").selectExpr(
            "owner_id AS row_id", "'lot_format' AS rule"
        ),
        orphaned_df.selectExpr("row_id", "'holding_company' AS rule"),
    )


def _build_load_outputs(register: Register) -> dict[str, Output]:
    loaded_register, quarantine_dfs = register, []
    for index, table in enumerate(_ENTITY_LOAD_ORDER):
        valid_df, invalid_df = _split_table(
            loaded_register, table, _ENTITY_LOAD_ORDER[:index]
        )
        loaded_register = loaded_register.with_tables(**{table: valid_df})
        quarantine_dfs.append(invalid_df)
    splits = run_concurrently(
        register.spark,
        lambda: _split_table(loaded_register, "share_prices"),
        lambda: _split_table(loaded_register, "company_industries"),
        lambda: _split_portfolios(loaded_register),
    )
    prices_df, industries_df, portfolios_df = (valid_df for valid_df, _ in splits)
    entities_df = union_all(
        to_entity_rows(table, loaded_register.table(table)) for table in ENTITY_TABLES
    )
    lots_df = portfolios_df.selectExpr("owner_id", "inline(lots)")
    portfolios_size = register.size_of("portfolios")
    return {
        "entities": entities_df.write.partitionBy("entity_kind"),
        "share_prices": prices_df,
        "company_industries": industries_df,
        "typed_portfolios": Bucketed(
            portfolios_df, BUCKET_KEYS["typed_portfolios"], portfolios_size
        ),
        "typed_lots": Bucketed(lots_df, BUCKET_KEYS["typed_lots"], portfolios_size),
        "quarantine": union_all(
            quarantine_dfs + [invalid_df for _, invalid_df in splits]
        ),
    }


def register_load(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Load the raw tables into a typed register, and return load counts per table.

    A row that violates any rule is written in full to ``quarantine`` with its ``broken_rules``,
    and rows that reference it are quarantined too. Every other query can use the output folder as
    its source, which avoids JSON parsing. Lots are bucketed, so they are not shuffled when joined
    to their owners or to board seats.
    """
    register = open_register(spark, source)
    change_id = register.change_id("register_load", STORED_TABLES)
    ledger_locations = {
        name: path for name, path in register.locations.items() if name in LEDGER_TABLES
    }
    version = publish(
        spark,
        output_dir,
        change_id,
        lambda: _build_load_outputs(register),
        ledger_locations,
    )
    loaded_register = Register(spark, version.locations)

    def count_rows(table: str) -> DataFrame:
        loaded_df = loaded_register.table(
            "typed_portfolios" if table == "portfolios" else table
        )
        elements_sql = (
            f"sum(array_size({_LIST_COLUMNS[table]}))"
            if table in _LIST_COLUMNS
            else "0L"
        )
        name_sql = f"'{table}' AS table_name"
        read_counts_df = register.table(table).selectExpr(
            name_sql, "count(*) AS rows_read"
        )
        loaded_counts_df = loaded_df.selectExpr(
            name_sql, "count(*) AS rows_loaded", f"{elements_sql} AS elements_loaded"
        )
        return union_all([read_counts_df, loaded_counts_df])

    quarantine_df = version.read("quarantine", "target_table string").selectExpr(
        "target_table AS table_name", "1L AS rows_quarantined"
    )
    metrics = ("rows_read", "rows_loaded", "rows_quarantined", "elements_loaded")
    return (
        union_all([quarantine_df, *map(count_rows, STORED_TABLES)])
        .groupBy("table_name")
        .agg(*(expr(f"coalesce(sum({name}), 0) AS {name}") for name in metrics))
    )
