"""Resolve the outcomes of serially ordered atomic transactions from their dependencies.

Each key's state is a small set of flags. A transaction reads the state of its keys and either
aborts or updates them, so it depends only on earlier transactions that write to those keys.

1. A window over each key's entries bounds the state that each entry can read, regardless of how
   the unresolved transactions end. If the bounds allow only one outcome, the transaction is
   resolved. Each iteration resolves at least one level of the dependency graph, however wide, in
   plain SQL.
2. If an iteration resolves less than half of the entries, the graph is deep. The unresolved
   transactions are then split into independent connected components, which run in parallel, each
   once.
3. If a component is too large for one task, only its earliest transactions run. The next iteration
   handles the rest.

Resolved transactions are dropped from the loop, and read-only transactions never enter it.
"""

import math
from functools import reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, shiftrightunsigned

from stakebook.operators.graphs import component_labels
from stakebook.operators.groups import lookup_join, get_shuffle_partitions, union_all
from stakebook.operators.ordered import Sliced
from stakebook.sources.scratch import stage, stage_counted, stage_with_metrics

TASK_ENTRIES = 200_000
# Up to this many entries, running them in one task is faster than starting a component search.
FEW_ENTRIES = 1_000

_ENTRY_COLUMNS = ["serial", "key", "initial", "aborts_on", "sets", "clears"]


def _narrow_flag_bounds(entries: DataFrame, flags: list[int]) -> DataFrame:
    """Narrow the bounds on the state each entry reads: flags that must (``low``) or may (``high``) be set.

    A flag on which both bounds agree stays known after the entries that determined it are dropped.
    """
    # The conditions under which an entry's sets and clears apply to each bound.
    # A null ``committed`` means the transaction is unresolved.
    is_committed = "committed"
    may_commit = "committed IS NOT FALSE"
    bound_conditions = {
        "low": (is_committed, may_commit),
        "high": (may_commit, is_committed),
    }

    def known_flag_sql(flag: int) -> str:
        return f"if((low ^ high) & {flag} = 0, low & {flag}, NULL)"

    flags_after_entry = {
        f"{bound}_{flag}": expr(
            f"""CASE WHEN sets & {flag} > 0 AND {set_condition} THEN {flag}
                                           WHEN clears & {flag} > 0 AND {clear_condition} THEN 0
                                           ELSE {known_flag_sql(flag)} END"""
        )
        for bound, (set_condition, clear_condition) in bound_conditions.items()
        for flag in flags
    }

    def bound_sql(bound: str) -> str:
        values = (
            f"coalesce({known_flag_sql(flag)}, {bound}_{flag}, initial & {flag})"
            for flag in flags
        )
        return f"{' + '.join(values)} AS {bound}"

    forward_filled = Sliced.cut(entries, ["key"], ["serial"]).carry_forward(
        **flags_after_entry
    )
    return forward_filled.selectExpr(
        *_ENTRY_COLUMNS, "committed", *map(bound_sql, bound_conditions)
    )


def _possible_states_mask(flags: list[int]) -> Column:
    """Return a bigint mask with bit *s* set if state *s* lies between ``low`` and ``high``."""

    def allowed_states_mask(flag: int) -> Column:
        unset_mask = sum(1 << state for state in range(64) if not state & flag)
        return expr(
            f"""CASE WHEN low & {flag} > 0 THEN ~{unset_mask}L
                               WHEN high & {flag} = 0 THEN {unset_mask}L ELSE -1L END"""
        )

    all_states_mask = shiftrightunsigned(lit(-1).cast("long"), 64 - 2 * flags[-1])
    return reduce(
        lambda acc, flag: acc.bitwiseAND(allowed_states_mask(flag)),
        flags,
        all_states_mask,
    )


def _still_open(entries: DataFrame, flags: list[int]) -> DataFrame:
    """Return the unresolved entries that write or may abort, with their ``possible`` states."""
    return (
        _narrow_flag_bounds(entries, flags)
        .withColumn("possible", _possible_states_mask(flags))
        .filter(
            "committed IS NULL AND (sets | clears > 0 OR possible & aborts_on != 0)"
        )
        .drop("committed")
    )


def _resolve_certain_outcomes(entries: DataFrame) -> DataFrame:
    """Return ``serial, committed, entries`` where all possible states give the same outcome."""
    outcome_sql = """CASE WHEN any(possible & ~aborts_on = 0) THEN false
                      WHEN every(possible & aborts_on = 0) THEN true END AS committed"""
    outcomes = entries.groupBy("serial").agg(
        expr(outcome_sql), F.count("*").alias("entries")
    )
    return outcomes.filter("committed IS NOT NULL")


def _schedule_ready_entries(entries: DataFrame, count: int) -> DataFrame:
    """Return the entries that can run now, each in the same ``task`` as all its dependencies."""
    key_stats = entries.groupBy("key").agg(F.min("serial"), expr("any(low != high)"))
    uncertain_keys = key_stats.toDF("key", "target", "doubtful").filter("doubtful")
    edges = lookup_join(entries, uncertain_keys, "key").selectExpr(
        "serial AS source", "target"
    )
    components = component_labels(edges.distinct()).toDF("serial", "label")
    entry_counts = entries.groupBy("serial").count().join(components, "serial", "left")
    entry_counts = stage(entry_counts.withColumn("label", coalesce("label", "serial")))
    num_tasks = max(get_shuffle_partitions(entries), math.ceil(count / TASK_ENTRIES))
    task_assignments = (
        Sliced.cut(entry_counts, ["label"], ["serial"])
        .running_sum(so_far=col("count"))
        .filter(f"so_far <= {TASK_ENTRIES}")
        .selectExpr("serial", f"pmod(xxhash64(label), {num_tasks}) AS task")
    )
    return lookup_join(entries, task_assignments, "serial").repartition(
        num_tasks, "task"
    )


def _run(scheduled: DataFrame) -> DataFrame:
    """Run each task's transactions in serial order and return ``serial, committed``."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    def run_serially(task_table: pa.Table) -> pa.Table:
        states, outcomes = {}, {}
        for serial, entries in groupby(
            task_table.sort_by("serial").to_pylist(), itemgetter("serial")
        ):
            pending_writes, outcomes[serial] = {}, True
            for entry in entries:
                key = entry["key"]
                states[key] = states.get(key, 0) & entry["high"] | entry["low"]
                pending_writes[key] = states[key] & ~entry["clears"] | entry["sets"]
                outcomes[serial] &= not entry["aborts_on"] >> states[key] & 1
            if outcomes[serial]:
                states.update(pending_writes)
        return pa.table(
            {"serial": list(outcomes), "committed": list(outcomes.values())}
        )

    return scheduled.groupBy("task").applyInArrow(
        run_serially, "serial long, committed boolean"
    )


def _resolve_commit_status(writer_entries: DataFrame, flags: list[int]) -> DataFrame:
    """Return ``serial, committed`` for every transaction in ``writer_entries``."""
    entries = writer_entries.selectExpr("*", "boolean(NULL) AS committed")
    resolved_dfs = [entries.select("serial", "committed").limit(0)]
    while True:
        entries, count = stage_counted(_still_open(entries, flags))
        if not count:
            return union_all(resolved_dfs)
        if count <= FEW_ENTRIES:
            return union_all(
                [*resolved_dfs, stage(_run(entries.withColumn("task", lit(0))))]
            )
        outcomes, metrics = stage_with_metrics(
            _resolve_certain_outcomes(entries), done=F.sum("entries")
        )
        outcomes = outcomes.drop("entries")
        if 2 * metrics["done"] < count:
            outcomes = stage(
                outcomes.union(_run(_schedule_ready_entries(entries, count))).distinct()
            )
        resolved_dfs.append(outcomes)
        entries = lookup_join(entries.drop("possible"), outcomes, "serial", "left")


def compute_serial_states(entries: DataFrame, flags: int) -> DataFrame:
    """Return ``serial, key, state``: the state each entry reads in ascending ``serial`` order.

    ``entries`` has one row per ``serial`` and ``key``. States are bitmasks of at most six
    ``flags``, and ``initial`` is the key's state before the first transaction. If bit *s* of
    ``aborts_on`` is set, state *s* aborts the whole transaction; otherwise the entry ``sets`` some
    flags and ``clears`` others. Only row counts are collected to the driver.
    """
    masks = [1 << bit for bit in range(flags)]
    entries = stage(entries.select(_ENTRY_COLUMNS)).selectExpr(
        "*", "0 AS low", f"{sum(masks)} AS high"
    )
    writer_serials = entries.filter("sets | clears > 0").select("serial").distinct()
    outcomes = _resolve_commit_status(
        lookup_join(entries, writer_serials, "serial", "left_semi"), masks
    )
    resolved_entries = lookup_join(entries, outcomes, "serial", "left")
    return _narrow_flag_bounds(resolved_entries, masks).selectExpr(
        "serial", "key", "low AS state"
    )
