"""Incremental referential integrity audit across snapshots of the register.

A *reference* is a distinct ``rule_name, row_key, target_id``: a row and one of its foreign keys,
which a link rule requires to exist. Each audit version stores all ``references`` and the
``dangling`` ones. A reference's validity can change only if its row changes or its target is added
or removed, so a later snapshot is audited by extracting the foreign keys of its changed rows and
looking up the references to its changed ids.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, expr, when

from stakebook.operators.groups import flag_members, lookup_join, union_all
from stakebook.plans.integrity import rules
from stakebook.plans.writes.changes import resolve_later_state, diff_table
from stakebook.session import run_concurrently
from stakebook.sources.register import Register, Source, open_register
from stakebook.sources.schemas import ENTITY_TABLES, STORED_TABLES, get_key_column
from stakebook.sources.scratch import new_scratch_path, stage
from stakebook.sources.versions import Version, publish, get_or_build_version

REFERENCE_SCHEMA = "rule_name string, row_key string, target_id string"

_REFERENCE_COLUMNS = ["rule_name", "row_key", "target_id"]
_REFERENCING_TABLES = list(dict.fromkeys(rule.table for rule in rules.LINK_RULES))
# The set of tables that contain an id is encoded as a bitmask.
_TABLE_BIT_FLAGS = {table: 1 << bit for bit, table in enumerate(ENTITY_TABLES)}
_TARGET_CHANGED_SQL = "before IS DISTINCT FROM after"


def references_in(register: Register) -> DataFrame:
    """Return a snapshot's references. Malformed lots are skipped; null seats have a null target."""

    def get_foreign_keys(table: str) -> DataFrame:
        rows = rules.to_write_requests(table, register.spread_table(table))
        return rules.extract_foreign_keys(rows, [table], ["row_id"])

    foreign_keys = union_all(map(get_foreign_keys, _REFERENCING_TABLES)).filter(
        "rule != 'lot_format'"
    )
    return (
        foreign_keys.select("rule", "row_id", "linked_id")
        .toDF(*_REFERENCE_COLUMNS)
        .distinct()
    )


def _get_table_membership(**snapshots: Register) -> DataFrame:
    """Return ``target_id`` and, per named snapshot, a bitmask of the entity tables containing it."""
    keys = union_all(
        snapshot.table(table).selectExpr(
            f"{get_key_column(table)} AS target_id", f"{flag} AS {name}"
        )
        for name, snapshot in snapshots.items()
        for table, flag in _TABLE_BIT_FLAGS.items()
    )
    return keys.groupBy("target_id").agg(
        *(bit_or(name).alias(name) for name in snapshots)
    )


def _is_dangling(bitmask_col: str) -> Column:
    """Test whether a reference is dangling, given its target's table bitmask in ``bitmask_col``."""
    when_clauses = (
        f"WHEN '{r.name}' THEN {sum(map(_TABLE_BIT_FLAGS.get, r.parents))}"
        for r in rules.LINK_RULES
    )
    return expr(
        f"coalesce({bitmask_col}, 0) & CASE rule_name {' '.join(when_clauses)} END = 0"
    )


class _TargetLookup:
    """Resolves the earlier snapshot's reference targets once for the full and incremental audits."""

    def __init__(self, before: Register, after: Register):
        self._before, self._after = before, after
        self._found: DataFrame | None = None

    @cached_property
    def holders(self) -> DataFrame:
        """``target_id`` with its ``before`` and ``after`` table membership bitmasks."""
        return stage(_get_table_membership(before=self._before, after=self._after))

    def dangling(self, references: DataFrame) -> DataFrame:
        """Return the earlier snapshot's dangling references, also staging the rows for ``moved``."""
        with_membership = lookup_join(references, self.holders, "target_id", "left")
        self._found = stage(
            with_membership.filter(_is_dangling("before") | expr(_TARGET_CHANGED_SQL))
        )
        return self._found.filter(_is_dangling("before")).select(_REFERENCE_COLUMNS)

    def moved(self, references: DataFrame) -> DataFrame:
        """Return references whose target was added, removed or changed tables, with its bitmasks."""
        if self._found is not None:
            return self._found.filter(_TARGET_CHANGED_SQL)
        return lookup_join(
            references, self.holders.filter(_TARGET_CHANGED_SQL), "target_id"
        )


def _run_full_audit(
    register: Register, target_lookup: _TargetLookup
) -> dict[str, DataFrame]:
    references = stage(references_in(register))
    return {"references": references, "dangling": target_lookup.dangling(references)}


def _find_changed_rows(before: Register, after: Register) -> DataFrame:
    """Return ``rule_name, row_key`` where a row was added or removed, or the rule's field changed."""
    affected_rules_sql = ", ".join(f"""if(table_name = '{rule.table}'
               AND (outcome != 'changed' OR contains(changed_columns, '{rule.field}')),
               '{rule.name}', NULL)""" for rule in rules.LINK_RULES)
    changes = union_all(
        diff_table(before, after, table) for table in _REFERENCING_TABLES
    )
    return changes.selectExpr(
        "table_name",
        "row_key",
        f"explode(array_compact(array({affected_rules_sql}))) AS rule_name",
    )


def _filter_register(register: Register, rows: DataFrame) -> Register:
    """Return a snapshot with its referencing tables filtered to the given ``table_name, row_key``."""

    def filter_table(table: str) -> DataFrame:
        keys = rows.filter(f"table_name = '{table}'").selectExpr(
            f"row_key AS {get_key_column(table)}"
        )
        return register.table(table).join(keys, get_key_column(table), "left_semi")

    return register.with_tables(
        **{table: filter_table(table) for table in _REFERENCING_TABLES}
    )


def _run_incremental_audit(
    audit: Version, before: Register, after: Register, target_lookup: _TargetLookup
) -> dict[str, DataFrame]:
    references, dangling = (
        audit.read(t, REFERENCE_SCHEMA) for t in ("references", "dangling")
    )
    changed_rows, membership = run_concurrently(
        before.spark,
        lambda: stage(_find_changed_rows(before, after)),
        lambda: target_lookup.holders,
    )
    join_keys = ["rule_name", "row_key"]
    new_refs = stage(
        lookup_join(
            references_in(_filter_register(after, changed_rows)),
            changed_rows,
            join_keys,
            "left_semi",
        )
    )
    unchanged_refs = lookup_join(references, changed_rows, join_keys, "left_anti")
    # Any other previous reference was valid and stays valid if still present, so needs no recheck.
    previous_candidates = [
        target_lookup.moved(references).selectExpr("*", "true AS moved"),
        dangling.selectExpr("*", "true AS dangled"),
    ]
    candidates = [
        flag_members(
            union_all(previous_candidates),
            changed_rows.select(join_keys).distinct(),
            "rewritten",
        ).selectExpr("*", "true AS existed", "moved AND NOT rewritten AS remains"),
        lookup_join(new_refs, membership, "target_id", "left").selectExpr(
            "*", "true AS remains"
        ),
    ]
    flag_aggs = (
        expr(f"count_if({flag}) > 0 AS {flag}")
        for flag in ("existed", "remains", "dangled", "rewritten")
    )
    # A stored violation is carried over if neither its row nor its target has changed.
    is_dangling_after = when(col("remains"), _is_dangling("after")).otherwise(
        ~col("rewritten")
    )
    evaluated_refs = stage(
        union_all(candidates)
        .groupBy(_REFERENCE_COLUMNS)
        .agg(F.max("after").alias("after"), *flag_aggs)
        .withColumn("dangles", is_dangling_after)
        .filter("dangles OR dangled")
    )
    return {
        "references": unchanged_refs.select(_REFERENCE_COLUMNS).unionByName(new_refs),
        "dangling": evaluated_refs.filter("dangles").select(_REFERENCE_COLUMNS),
        "changes": evaluated_refs.filter("dangles != dangled").selectExpr(
            *_REFERENCE_COLUMNS,
            "if(dangles, 'broken', 'mended') AS outcome",
            "if(existed AND remains, 'target', 'reference') AS cause",
        ),
    }


def integrity_changes(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    after: Source | None = None,
) -> DataFrame:
    """Return the references that are ``broken`` or ``mended`` in a later snapshot.

    The ``cause`` is ``target`` if the referenced id was added or removed, and ``reference`` if the
    reference itself was. The earlier snapshot's audit is published unless it already exists in the
    output directory, and the audit of ``after`` is published as the next version. ``after``
    defaults to the snapshot in the ``later_`` tables. List order, duplicate elements and JSON
    formatting do not affect the result.
    """
    before = open_register(spark, source)
    later = resolve_later_state(before, after)
    audit_dir = str(output_dir or new_scratch_path(spark))
    before_id, after_id = (
        snapshot.change_id("references", STORED_TABLES) for snapshot in (before, later)
    )
    target_lookup = _TargetLookup(before, later)
    audit = get_or_build_version(
        spark, audit_dir, before_id, lambda: _run_full_audit(before, target_lookup)
    )
    change_id = before_id and after_id and f"{after_id} from {before_id}"
    version = publish(
        spark,
        audit_dir,
        change_id,
        lambda: _run_incremental_audit(audit, before, later, target_lookup),
    )
    return version.read("changes", f"{REFERENCE_SCHEMA}, outcome string, cause string")
