"""One audit per schema constraint. An empty result means that there are no violations.

Audits cover stored rows, which have a null ``request_id``, and deduplicated pending inserts and
updates. Foreign keys are resolved against stored rows only, as pending requests are not applied.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnull, when

from stakebook.functions.prices import is_finite
from stakebook.operators.groups import flag_members, lookup_join, union_all
from stakebook.plans.integrity import rules
from stakebook.sources.register import (
    Register,
    Source,
    open_register,
    explode_portfolios,
)
from stakebook.sources.schemas import COMPANY_TABLES, STORED_TABLES


def _get_pending_rows(register: Register, tables: Sequence[str]) -> DataFrame:
    requests = register.pending("write_requests")
    return rules.filter_requests(requests, rules.WRITE_OPS, tables).distinct()


def _get_stored_rows(register: Register, tables: Sequence[str]) -> DataFrame:
    return union_all(
        rules.to_write_requests(table, register.spread_table(table)) for table in tables
    )


def _get_stored_and_pending_rows(register: Register, *tables: str) -> DataFrame:
    return union_all(
        [_get_pending_rows(register, tables), _get_stored_rows(register, tables)]
    )


def _find_rule_violations(
    register: Register, rule_name: str, df: DataFrame, tables: Sequence[str]
) -> DataFrame:
    matching_rules = [
        rule
        for rule in rules.build_row_rules(register.limits)
        if rule.name == rule_name
    ]
    return rules.find_row_violations(df, tables, matching_rules)


def check_primary_key(spark: SparkSession, source: Source) -> DataFrame:
    """Find null and duplicate primary keys across stored rows and pending inserts.

    Persons and companies share one key space, ``entities``.
    """
    register = open_register(spark, source)
    inserts = rules.filter_requests(
        register.pending("write_requests"), ["insert"], STORED_TABLES
    )
    all_keys = (
        inserts.select("target_table", "row_id", "request_id")
        .distinct()
        .union(rules.get_stored_keys(register, STORED_TABLES).selectExpr("*", "NULL"))
    )
    return (
        all_keys.selectExpr(
            f"{rules.key_space_name_sql('target_table')} AS key_space",
            "row_id AS row_key",
            "request_id",
        )
        .groupBy("key_space", "row_key")
        .agg(
            count_if(isnull("request_id")).alias("stored_rows"),
            count("request_id").alias("incoming_rows"),
        )
        .filter("row_key IS NULL OR stored_rows + incoming_rows > 1")
    )


def check_not_null(spark: SparkSession, source: Source) -> DataFrame:
    """Find pending rows with a null in a required field: name, board, price or holdings list."""
    register = open_register(spark, source)
    pending = rules.filter_requests(
        register.pending("write_requests"), rules.WRITE_OPS, STORED_TABLES
    )
    return (
        _find_rule_violations(register, "not_null", pending, STORED_TABLES)
        .selectExpr(
            "request_id",
            "field AS column_name",
            "target_table AS table_name",
            "row_id AS row_key",
        )
        .distinct()
    )


def check_positive(spark: SparkSession, source: Source) -> DataFrame:
    """Find issued share counts and prices that are zero, negative or not finite. Nulls pass."""
    register = open_register(spark, source)
    tables = (*COMPANY_TABLES, "share_prices")
    reason = when(is_finite("value"), expr("if(value = 0, 'zero', 'negative')"))
    return (
        _find_rule_violations(
            register,
            "positive",
            _get_stored_and_pending_rows(register, *tables),
            tables,
        )
        .selectExpr(
            "*", "if(field = 'num_shares', double(num_shares), share_price) AS value"
        )
        .select(
            "target_table",
            "request_id",
            "row_id",
            "field",
            reason.otherwise("not_finite"),
        )
        .toDF("table_name", "request_id", "row_key", "column_name", "reason")
    )


def check_max_length(spark: SparkSession, source: Source) -> DataFrame:
    """Find row ids, board member ids, names and industries that exceed the register's length limits."""
    register = open_register(spark, source)
    max_id_length, max_name_length = register.limits
    field_spec_sql = f"""CASE field
        WHEN 'row_id' THEN ('id', {max_id_length}, false, array(row_id))
        WHEN 'person_ids' THEN ('seat', {max_id_length}, true, person_ids AS col4)
        WHEN 'entity_name' THEN ('name', {max_name_length}, false, array(entity_name))
        ELSE ('industry', {max_name_length}, true, industry_names AS col4) END"""
    df = _get_stored_and_pending_rows(register, *STORED_TABLES)
    return (
        _find_rule_violations(register, "max_length", df, STORED_TABLES)
        .selectExpr(
            "*",
            f"inline(array({field_spec_sql})) AS (field_name, most, is_list, texts)",
        )
        .selectExpr("*", "posexplode(texts) AS (place, text)")
        .filter("length(text) > most")
        .selectExpr(
            "target_table AS table_name",
            "request_id",
            "row_id AS row_key",
            "field_name",
            "if(is_list, place + 1, NULL) AS element_no",
            "length(text) AS char_count",
        )
    )


def _find_invalid_company_refs(
    register: Register, df: DataFrame, id_col: str
) -> DataFrame:
    """Return the rows whose ``id_col`` does not reference a company, with the ``reason``."""
    dangling = df.join(register.company_ids(id_col), id_col, "left_anti")
    return flag_members(dangling, register.person_ids(id_col), "is_person").selectExpr(
        *df.columns,
        f"CASE WHEN {id_col} IS NULL THEN 'null' WHEN is_person THEN 'person' ELSE 'unknown' END"
        " AS reason",
    )


def _find_invalid_company_keys(register: Register, table: str) -> DataFrame:
    keys = _get_stored_and_pending_rows(register, table).selectExpr(
        "request_id", "row_id AS row_key"
    )
    return _find_invalid_company_refs(register, keys, "row_key")


def check_price_company(spark: SparkSession, source: Source) -> DataFrame:
    """Find prices whose id does not reference a company."""
    return _find_invalid_company_keys(open_register(spark, source), "share_prices")


def check_industry_company(spark: SparkSession, source: Source) -> DataFrame:
    """Find industry rows whose id does not reference a company."""
    return _find_invalid_company_keys(
        open_register(spark, source), "company_industries"
    )


def check_board_persons(spark: SparkSession, source: Source) -> DataFrame:
    """Find board seats whose person id is null, references a company, or is unknown."""
    register = open_register(spark, source)
    unmatched_seats = (
        _get_stored_and_pending_rows(register, "board_companies")
        .selectExpr(
            "request_id", "row_id", "posexplode(person_ids) AS (place, person_id)"
        )
        .join(register.person_ids(), "person_id", "left_anti")
    )
    company_ids = register.companies.selectExpr("company_id AS person_id")
    return flag_members(unmatched_seats, company_ids, "is_company").selectExpr(
        "request_id",
        "row_id AS row_key",
        "place + 1 AS element_no",
        "person_id",
        "CASE WHEN person_id IS NULL THEN 'null' WHEN is_company THEN 'company' ELSE 'unknown' END"
        " AS reason",
    )


def check_ownership_owner(spark: SparkSession, source: Source) -> DataFrame:
    """Find portfolios whose owner is neither a person nor a company."""
    register = open_register(spark, source)
    return (
        _get_stored_and_pending_rows(register, "portfolios")
        .selectExpr(
            "request_id", "row_id AS row_key", "array_size(company_wise_shares) AS size"
        )
        .join(register.owner_ids("row_key"), "row_key", "left_anti")
        .selectExpr("request_id", "row_key", "size AS element_count")
    )


def _get_portfolio_elements(register: Register) -> DataFrame:
    portfolios = _get_stored_and_pending_rows(register, "portfolios").withColumnRenamed(
        "row_id", "row_key"
    )
    return explode_portfolios(portfolios, "request_id", "row_key")


def check_holding_company(spark: SparkSession, source: Source) -> DataFrame:
    """Find lots whose ``company_id`` does not reference a company."""
    register = open_register(spark, source)
    lots = _get_portfolio_elements(register).filter("problem IS NULL")
    lots = lots.select("request_id", "row_key", "element_no", "company_id")
    return _find_invalid_company_refs(register, lots, "company_id")


def check_lot_format(spark: SparkSession, source: Source) -> DataFrame:
    """Find portfolio elements that cannot be parsed as a lot, with the ``reason``."""
    return (
        _get_portfolio_elements(open_register(spark, source))
        .filter("problem IS NOT NULL")
        .selectExpr(
            "request_id", "row_key", "element_no", "element_text", "problem AS reason"
        )
    )


def check_delete_blockers(spark: SparkSession, source: Source) -> DataFrame:
    """Report the remaining references to each company with a pending delete request.

    A price or an industry row blocks the delete. The company's own portfolio, and the lots held
    in it, do not block it and would be left dangling.
    """
    register = open_register(spark, source)
    pending_deletes = rules.filter_requests(
        register.pending("write_requests"), ["delete"], COMPANY_TABLES
    )
    references = (
        rules.get_stored_keys(
            register, [*rules.DELETE_RESTRICTING_TABLES, "portfolios"]
        )
        .union(register.lots.selectExpr("'lots'", "company_id"))
        .union(pending_deletes.selectExpr("'deletes'", "row_id"))
    )
    return (
        references.groupBy(col("stored_id").alias("company_id"))
        .agg(
            expr("any(stored_in = 'share_prices') AS has_price"),
            expr("any(stored_in = 'company_industries') AS has_industries"),
            expr(
                f"any({rules.in_list_sql('stored_in', rules.DELETE_RESTRICTING_TABLES)}) AS blocked"
            ),
            expr("any(stored_in = 'portfolios') AS has_portfolio"),
            expr("count_if(stored_in = 'lots') AS lots_held_in"),
            expr("any(stored_in = 'deletes') AS doomed"),
        )
        .filter("doomed AND company_id IS NOT NULL")
        .drop("doomed")
    )


def integrity_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Count the violating stored rows per table and rule, with an example key to investigate.

    Use this audit for scheduled runs: it applies every rule and parses the portfolios only once.
    """
    register = open_register(spark, source)
    key_cols = ["target_table", "row_id"]
    keys = rules.get_stored_keys(register, STORED_TABLES).toDF(*key_cols)
    keys = keys.withColumn("key_space", expr(rules.key_space_name_sql("target_table")))
    duplicate_keys = keys.groupBy("key_space", "row_id").count().filter("count > 1")
    key_conflicts = lookup_join(
        keys, duplicate_keys, ["key_space", "row_id"], "left_semi"
    )
    return (
        rules.find_violations(
            register, _get_stored_rows(register, STORED_TABLES), STORED_TABLES, key_cols
        )
        .union(key_conflicts.selectExpr(*key_cols, "'primary_key'"))
        .distinct()
        .groupBy(col("target_table").alias("table_name"), "rule")
        .agg(count("*").alias("broken_rows"), F.min("row_id").alias("first_key"))
    )
