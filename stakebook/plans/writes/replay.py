"""Replay a statement log with serial semantics, without executing the statements one by one.

A statement depends on earlier ones only through which tables contain which ids. Each row is
therefore expanded into *probes*: an id, plus the table membership states that violate a rule.
Most probes refer to an id that no earlier statement inserts or deletes, and are resolved by one
join with the stored keys. Only the remaining, contested probes go through ``compute_serial_states``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from stakebook.operators.groups import flag_members, lookup_join, union_all
from stakebook.operators.transactions import compute_serial_states
from stakebook.plans.integrity import rules
from stakebook.plans.writes.publishing import Outputs, publish_register, recorded
from stakebook.plans.writes.statements import with_changes
from stakebook.sources.register import Register, Source, open_register
from stakebook.sources.schemas import COMPANY_TABLES, LEDGERS, STORED_TABLES
from stakebook.sources.scratch import stage, stage_counted

_ROW_KEY_COLUMNS = ["statement_id", "op", "target_table", "row_id"]

# Pseudo-rule that triggers when an update or delete matches an existing row.
_MATCH_PROBE = "match"

# The state of an id is a bitmask with one bit set for each table that contains it.
_TABLE_BIT_FLAGS = {table: 1 << index for index, table in enumerate(STORED_TABLES)}
_PARENT_TABLES_BY_RULE = {rule.name: rule.parents for rule in rules.LINK_RULES}


def _is_probe_triggered(rule: str, target_table: str, tables_with_id: set[str]) -> bool:
    """Return whether a probe for ``target_table`` triggers when its id is in ``tables_with_id``."""
    if rule == _MATCH_PROBE:
        return target_table in tables_with_id
    if rule == "primary_key":
        return not tables_with_id.isdisjoint(rules.get_key_space(target_table))
    if rule == "delete_guard":
        return target_table in tables_with_id and not tables_with_id.isdisjoint(
            rules.DELETE_RESTRICTING_TABLES
        )
    return tables_with_id.isdisjoint(_PARENT_TABLES_BY_RULE[rule])


def _build_trigger_bitmask() -> Column:
    """Build a bigint column in which bit *s* is set if the probe triggers in state *s*."""
    tables_by_state = [
        {table for table, flag in _TABLE_BIT_FLAGS.items() if state & flag}
        for state in range(64)
    ]
    probe_types = [(rule.name, rule.table) for rule in rules.LINK_RULES]
    probe_types += [
        (rule, t)
        for rule in (_MATCH_PROBE, "primary_key", "delete_guard")
        for t in STORED_TABLES
    ]

    def build_when_clause(rule: str, target_table: str) -> str:
        mask = sum(
            _is_probe_triggered(rule, target_table, tables) << state
            for state, tables in enumerate(tables_by_state)
        )
        signed_mask = int.from_bytes(mask.to_bytes(8), signed=True)
        return f"WHEN rule = '{rule}' AND target_table = '{target_table}' THEN {signed_mask}L"

    return expr(
        f"CASE {' '.join(build_when_clause(*probe_type) for probe_type in probe_types)} END"
    )


def _table_flag_sql(table_column: str) -> str:
    when_clauses = " ".join(
        f"WHEN '{table}' THEN {flag}" for table, flag in _TABLE_BIT_FLAGS.items()
    )
    return f"CASE {table_column} {when_clauses} END"


def _validate_statements(requests: DataFrame, ledger: DataFrame | None) -> DataFrame:
    """Return ``statement_id, flaw``, where ``flaw`` is why the statement cannot run, or null.

    All rows of a statement must share one known op and one known target table. The statement must
    not have been processed before, because late-arriving rows cannot be applied separately from it.
    """
    is_known_op = rules.in_list_sql("op", [*rules.WRITE_OPS, "delete"])
    is_known_target = rules.in_list_sql("target_table", STORED_TABLES)
    is_well_formed = f"count(*) = 1 AND every({is_known_op} AND {is_known_target})"
    statements = (
        requests.select("statement_id", "op", "target_table")
        .distinct()
        .groupBy("statement_id")
        .agg(expr(f"if({is_well_formed}, NULL, 'statement_shape') AS flaw"))
    )
    if ledger is None:
        return statements
    flagged_df = flag_members(
        statements, ledger.select("statement_id").distinct(), "settled"
    )
    return flagged_df.selectExpr(
        "statement_id", "if(settled, 'late_rows', flaw) AS flaw"
    )


def _build_probes(register: Register, requests: DataFrame) -> DataFrame:
    """Expand requests into probes on a ``linked_id``. A null id marks an unconditional violation."""
    writes = requests.filter("op != 'delete'")
    row_id_rules_sql = f"""explode(CASE
        WHEN op = 'insert' THEN array('primary_key')
        WHEN op = 'delete' AND {rules.in_list_sql("target_table", COMPANY_TABLES)}
            THEN array('{_MATCH_PROBE}', 'delete_guard')
        ELSE array('{_MATCH_PROBE}') END) AS rule"""
    row_violations = rules.find_row_violations(
        writes, STORED_TABLES, rules.build_row_rules(register.limits)
    )
    duplicate_inserts = (
        requests.filter("op = 'insert'")
        .groupBy(*_ROW_KEY_COLUMNS)
        .count()
        .filter("count > 1")
    )
    return union_all(
        [
            requests.selectExpr(
                *_ROW_KEY_COLUMNS, row_id_rules_sql, "row_id AS linked_id"
            ),
            rules.extract_foreign_keys(writes, STORED_TABLES, _ROW_KEY_COLUMNS),
            row_violations.select(*_ROW_KEY_COLUMNS, "rule"),
            duplicate_inserts.selectExpr(*_ROW_KEY_COLUMNS, "'primary_key' AS rule"),
        ]
    )


def _join_stored_state(
    register: Register, requests: DataFrame, probes: DataFrame
) -> DataFrame:
    """Add each probe's ``stored`` state, and flag it if an earlier statement may change that state."""
    id_occurrences = union_all(
        [
            rules.get_stored_keys(register, STORED_TABLES).withColumnRenamed(
                "stored_id", "linked_id"
            ),
            requests.filter("op != 'update'").selectExpr(
                "row_id AS linked_id", "statement_id"
            ),
        ]
    )
    id_states = id_occurrences.groupBy("linked_id").agg(
        F.min("statement_id").alias("first_move"),
        expr(f"bit_or({_table_flag_sql('stored_in')}) AS stored"),
    )
    return lookup_join(probes, id_states, "linked_id", "left").select(
        *probes.columns,
        _build_trigger_bitmask().alias("fires_on"),
        expr("coalesce(stored, 0) AS stored"),
        expr("coalesce(first_move < statement_id, false) AS contested"),
    )


def _resolve_contested_states(probes: DataFrame, can_abort: str) -> DataFrame:
    """Return ``statement_id, linked_id, state`` for the ids of the contested ``probes``."""
    contested_ids = probes.filter("contested").select("linked_id").distinct()
    target_flag_sql = _table_flag_sql("target_table")
    entries = (
        lookup_join(
            probes.filter("contested OR op != 'update'"),
            contested_ids,
            "linked_id",
            "left_semi",
        )
        .groupBy(col("statement_id").alias("serial"), col("linked_id").alias("key"))
        .agg(
            F.max("stored").alias("initial"),
            expr(f"bit_or(if({can_abort}, fires_on, 0)) AS aborts_on"),
            expr(f"max(if(rule = 'primary_key', {target_flag_sql}, 0)) AS sets"),
            expr(f"max(if(op = 'delete', {target_flag_sql}, 0)) AS clears"),
        )
    )
    return compute_serial_states(entries, len(_TABLE_BIT_FLAGS)).toDF(
        "statement_id", "linked_id", "state"
    )


def _compute_row_outcomes(register: Register, requests: DataFrame) -> DataFrame:
    """Return the ``statement_id, row_id`` of applicable rows, with a violated ``rule`` or null."""
    always_triggers = (
        "linked_id IS NULL OR (NOT contested AND bit_get(fires_on, stored) = 1)"
    )
    probes = _join_stored_state(register, requests, _build_probes(register, requests))
    # Most probes are foreign keys satisfied by the stored keys. They never trigger or change state.
    probes = stage(
        probes.filter(
            f"{always_triggers} OR contested OR rule = 'primary_key' OR op = 'delete'"
        )
    )
    # Updates never change an id's state, so only insert and delete outcomes affect later statements.
    can_abort = f"op != 'update' AND rule != '{_MATCH_PROBE}'"
    aborted_ids = stage(
        probes.filter(always_triggers)
        .filter(can_abort)
        .select("statement_id")
        .distinct()
    )
    pending_probes = probes.join(aborted_ids, "statement_id", "left_anti")
    states = _resolve_contested_states(pending_probes, can_abort)
    resolved_probes = lookup_join(
        pending_probes.filter("contested"), states, ["statement_id", "linked_id"]
    )
    # An insert applies even if no probe triggers, so keep its primary key probe to represent it.
    static_outcomes = probes.filter(
        f"{always_triggers} OR rule = 'primary_key'"
    ).selectExpr(*_ROW_KEY_COLUMNS, f"if({always_triggers}, rule, NULL) AS rule")
    return (
        union_all(
            [static_outcomes, resolved_probes.filter("bit_get(fires_on, state) = 1")]
        )
        .groupBy("statement_id", "row_id")
        .agg(
            expr(f"any(op = 'insert' OR rule = '{_MATCH_PROBE}') AS applies"),
            expr(f"min(nullif(rule, '{_MATCH_PROBE}')) AS rule"),
        )
        .filter("applies")
    )


def replay_statements(register: Register) -> Outputs:
    """Replay pending statements and return the tables, ledger, ``verdicts`` and ``rejected``."""
    requests = register.pending("write_requests")
    statements, invalid_count = stage_counted(
        _validate_statements(requests, register.ledger("write_requests")),
        where="flaw IS NOT NULL",
    )
    invalid_statements = statements.filter("flaw IS NOT NULL")
    valid_requests = requests.filter("op = 'insert' OR row_id IS NOT NULL")
    if invalid_count:
        valid_requests = lookup_join(
            valid_requests, invalid_statements, "statement_id", "left_anti"
        )
    valid_requests = stage(valid_requests.distinct())
    outcomes = stage(_compute_row_outcomes(register, valid_requests))
    rejected = stage(
        outcomes.filter("rule IS NOT NULL")
        .groupBy("statement_id")
        .agg(F.min(struct("rule", "row_id")).alias("breach"))
        .select("statement_id", "breach.*")
        .union(invalid_statements.selectExpr("statement_id", "flaw", "NULL"))
    )
    applied = outcomes.join(rejected, "statement_id", "left_anti")
    changes = stage(
        valid_requests.join(applied, ["statement_id", "row_id"], "left_semi")
    )
    verdicts = (
        statements.join(rejected, "statement_id", "left")
        .join(outcomes.groupBy("statement_id").count(), "statement_id", "left")
        .selectExpr(
            "statement_id",
            "rule IS NULL AS accepted",
            "if(rule IS NULL, coalesce(count, 0), 0) AS rows_changed",
        )
    )
    tables = {
        t: with_changes(t, changes, register.spread_table(t)) for t in STORED_TABLES
    }
    ledger = recorded(register, LEDGERS["write_requests"], requests)
    return {**tables, **ledger, "verdicts": verdicts, "rejected": rejected}


def write_log_replay(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Apply ``write_requests`` in statement order, each statement atomically and under all rules.

    Publishes the final state of all six tables as one version, along with the returned ``verdicts``
    and a ``rejected`` table that lists one violated rule and one row for each failed statement.
    A replay that starts from that version resumes incrementally as the log grows.
    """
    register = open_register(spark, source)
    version = publish_register(
        register,
        output_dir,
        "write_log_replay",
        ["write_requests"],
        lambda: replay_statements(register),
    )
    return version.read(
        "verdicts", "statement_id bigint, accepted boolean, rows_changed bigint"
    )
