"""Detect defects in conversations and repair their structure at minimum edit cost.

Input rows have ``conv_id, turn, role, text``. A row's defect (``fault``) is the first that applies:
*blank* (only ASCII whitespace), *duplicate* (same role and text as an earlier row) or *truncated*
(does not end in ``.``, ``!`` or ``?``). ``alternation`` defines the edit costs and finds the
minimum-cost edit sequence. It operates only on a conversation's *shape*, a string with one symbol
per row, and runs once per distinct shape in a batch.

A conversation too large for one task is split into *segments*. Each segment is reduced to a single
step, the same search over those steps determines the states at the segment boundaries, and all
segments are then repaired in parallel. The result is independent of where the boundaries fall.
"""

import hashlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import replace
from itertools import groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    right,
    row_number,
    rtrim,
    sha2,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from stakebook.llm import alternation
from stakebook.llm.alternation import ANSWERED, FORCED_DELETE, START, Transition
from stakebook.llm.workers import ship_library
from stakebook.operators.groups import lookup_join, union_all
from stakebook.operators.ordered import Sliced
from stakebook.sources.scratch import stage, stage_with_metrics

SEGMENT_BYTES = 1 << 20
STEPS_PER_TASK = 1024
DEFECT_TYPES = ("blank", "duplicate", "truncated")

_ROW_OVERHEAD_BYTES = 64
_SORT_COLUMNS = ["turn", "role", "text"]
_SEGMENT_KEYS = ["conv", "segment"]
_WHITESPACE = " \t\n\x0b\x0c\r"
# Allowed pairs of consecutive roles, identified by their first letters.
_VALID_ROLE_PAIRS = ("su", "ua", "au")

_INT = pa.int32()
_STEP_TYPE = pa.list_(
    pa.struct({"before": _INT, "after": _INT, "cost": pa.int64(), "audit": pa.utf8()})
)
_BOUNDARY_STATES_TYPE = pa.list_(pa.struct({"first": _INT, "last": _INT}))
_EDITS_TYPE = pa.list_(
    pa.struct({"letter": pa.utf8(), "row": _INT, "role": pa.utf8(), "cost": _INT})
)
_SUM_COLUMNS = (*DEFECT_TYPES, "illegal", "cost")
_REPORT_SCHEMA = pa.schema(
    dict.fromkeys(("conv_id", "gaps", *_SUM_COLUMNS), pa.int64())
    | dict.fromkeys(("audit", "repaired_sha256"), pa.utf8())
)


def _apply_memoized_udf(
    func: Callable[..., Any], kind: pa.DataType, *columns: str
) -> Column:
    """Apply ``func`` to short-valued columns as an Arrow UDF, once per distinct row in a batch."""

    def process_batch(keys: pa.Array, *arrays: pa.Array) -> pa.Array:
        encoded_keys = keys.dictionary_encode()
        first_indices = pc.index_in(encoded_keys.dictionary, keys)
        rows = zip(*(array.take(first_indices).to_pylist() for array in arrays))
        return pa.array([func(*row) for row in rows], kind).take(encoded_keys.indices)

    cache_key = concat_ws(" ", *(col(name).cast("string") for name in columns))
    return arrow_udf(process_batch, from_arrow_type(kind))(cache_key, *columns)


def _apply_steps_udf(
    func: Callable[..., Iterable], kind: pa.DataType, *columns: str
) -> Column:
    """Apply ``func`` as an Arrow UDF, deserializing the first column into a list of steps."""

    def process_batch(*arrays: pa.Array) -> pa.Array:
        results = (
            func([[Transition(**fields) for fields in step] for step in steps], *args)
            for steps, *args in zip(*(array.to_pylist() for array in arrays))
        )
        return pa.array(map(list, results), kind)

    return arrow_udf(process_batch, from_arrow_type(kind))(*columns)


def _role_code_sql(role: str) -> str:
    return f"if(left({role}, 1) IN ('s', 'u', 'a'), left({role}, 1), 'o')"


def _collect_segment_rows(rows: DataFrame) -> DataFrame:
    """Flag defects and aggregate each segment into ``conv, segment, rows, shape``.

    The input column ``seen`` marks rows whose role and text occur in an earlier segment.
    """
    last_char = right(rtrim("text", lit(_WHITESPACE)), lit(1))
    defect = (
        when(last_char == "", "blank")
        .when(expr("seen OR nth > 1"), "duplicate")
        .when(~last_char.isin(*".!?"), "truncated")
    )
    symbol_sql = f"""CASE WHEN r.fault IS NULL THEN {_role_code_sql("r.role")}
                      WHEN r.fault = 'truncated' THEN upper({_role_code_sql("r.role")})
                      ELSE '{FORCED_DELETE}' END"""
    dedup_window = Window.partitionBy(*_SEGMENT_KEYS, "role", "text").orderBy("turn")
    return (
        rows.repartition(*_SEGMENT_KEYS)
        .withColumn("nth", row_number().over(dedup_window))
        .withColumn("fault", defect)
        .groupBy(*_SEGMENT_KEYS)
        .agg(
            sort_array(collect_list(struct(*_SORT_COLUMNS, "nth", "fault"))).alias(
                "rows"
            )
        )
        .withColumn(
            "shape", expr(f"array_join(transform(rows, r -> {symbol_sql}), '')")
        )
    )


def _assign_segments(rows: DataFrame, segment_bytes: int) -> DataFrame:
    """Assign each row to the ``segment`` containing its first byte, and add the ``seen`` flag.

    Identical rows are collapsed into one row with a count, and expanded again only after they are
    shuffled to their segments, however many segments they span.
    """
    row_counts = rows.groupBy(rows.columns).agg(count("*").alias("copies"))
    # Range boundaries use only a prefix of the text. Rows are still sorted by the full text.
    with_prefix = row_counts.withColumn("lead", expr("left(text, 48)"))
    sliced = replace(
        Sliced.cut(with_prefix, ["conv"], ["turn", "role", "lead"]), order=_SORT_COLUMNS
    )

    def copies_before_sql(segment: str) -> str:
        bytes_before = f"greatest({segment} * {segment_bytes} - start, 0)"
        return f"least(copies, ({bytes_before} + bytes - 1) div bytes)"

    segment_range_sql = (
        f"sequence(start div {segment_bytes}, (stop - bytes) div {segment_bytes})"
    )
    assigned = stage(
        sliced.running_sum(stop=expr("copies * bytes"))
        .withColumn("start", expr("stop - copies * bytes"))
        .withColumn("segment", explode(expr(segment_range_sql)))
        .selectExpr(
            *_SEGMENT_KEYS,
            *_SORT_COLUMNS,
            "sha2(text, 256) AS digest",
            f"int({copies_before_sql('(segment + 1)')} - {copies_before_sql('segment')}) AS copies",
        )
        .where("copies > 0")
    )
    dedup_keys = ["conv", "role", "digest"]
    first_segments = assigned.groupBy(*dedup_keys).agg(
        F.min("segment").alias("first_in")
    )
    return (
        lookup_join(assigned, first_segments, dedup_keys)
        .repartition(*_SEGMENT_KEYS)
        .withColumn("copy", expr("explode(array_repeat(0, copies))"))
        .selectExpr(*_SEGMENT_KEYS, *_SORT_COLUMNS, "first_in < segment AS seen")
    )


def _with_default_boundary_states(rows: DataFrame) -> DataFrame:
    return rows.withColumns({"first": lit(START), "last": lit(ANSWERED)})


def _compute_boundary_states(steps: DataFrame, highest: int) -> DataFrame:
    """Return ``conv, segment, first, last``: the states before and after each ``step``.

    If a conversation has too many steps for one task, runs of steps are first combined recursively.
    """
    runs = steps.groupBy("conv", expr(f"segment div {STEPS_PER_TASK} AS run")).agg(
        sort_array(collect_list(struct("segment", "step"))).alias("parts")
    )
    runs = runs.withColumnRenamed("run", "segment")
    if highest < STEPS_PER_TASK:
        runs = _with_default_boundary_states(runs)
    else:
        runs = stage(runs)
        step = _apply_steps_udf(alternation.combined, _STEP_TYPE, "parts.step").alias(
            "step"
        )
        run_states = _compute_boundary_states(
            runs.select(*_SEGMENT_KEYS, step), highest // STEPS_PER_TASK
        )
        runs = runs.join(run_states, _SEGMENT_KEYS)
    states = _apply_steps_udf(
        alternation.crossings, _BOUNDARY_STATES_TYPE, "parts.step", "first", "last"
    )
    with_states = runs.select("conv", "parts.segment", states.alias("states"))
    return with_states.selectExpr("conv", "inline(arrays_zip(segment, states))").select(
        *_SEGMENT_KEYS, "states.*"
    )


def _split_conversations(rows: DataFrame, segment_bytes: int) -> DataFrame:
    """Split large conversations into segments, each with its boundary states."""
    segments, metrics = stage_with_metrics(
        _collect_segment_rows(_assign_segments(rows, segment_bytes)),
        highest=F.max("segment"),
    )
    last_segments = segments.groupBy("conv").agg(F.max("segment").alias("final"))
    segments = lookup_join(segments, last_segments, "conv").withColumn(
        "closes", expr("segment = final")
    )

    def reduce_to_step(shape: str, is_last_segment: bool) -> alternation.Step:
        return alternation.combined(alternation.build_steps(shape, is_last_segment))

    steps = segments.select(
        *_SEGMENT_KEYS,
        _apply_memoized_udf(reduce_to_step, _STEP_TYPE, "shape", "closes").alias(
            "step"
        ),
    )
    return segments.drop("final").join(
        stage(_compute_boundary_states(steps, metrics["highest"])), _SEGMENT_KEYS
    )


def plan_repairs(turns: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Compute each conversation's minimum-cost repair as ``conv_id, segment, split, edits``.

    Each edit has a ``letter`` and ``cost``, the resulting ``role`` and ``text``, and the ``turn``,
    ``old_role`` and ``fault`` of its source row, which are null for an insert. A conversation larger
    than ``segment_bytes`` is marked ``split`` and spans multiple rows, in ascending ``segment``.

    Rows are ordered by turn, nulls first, with ties broken by role and text. A null role or text is
    treated as empty, and text is never truncated. All but the first of a set of identical rows are
    flagged as duplicates. Rows with a null ``conv_id`` form one conversation. Extra columns are
    ignored, and empty input produces an empty plan.
    """
    ship_library(turns.sparkSession)
    rows = turns.selectExpr(
        "struct(bigint(conv_id) AS id) AS conv",
        "bigint(turn) AS turn",
        "coalesce(string(role), '') AS role",
        "coalesce(string(text), '') AS text",
    ).withColumn(
        "bytes",
        expr(f"{_ROW_OVERHEAD_BYTES}L + octet_length(role) + octet_length(text)"),
    )
    conv_sizes = rows.groupBy("conv").agg(F.sum("bytes").alias("size"))
    large_convs, metrics = stage_with_metrics(
        conv_sizes.where(col("size") > segment_bytes).drop("size"), count=count("*")
    )

    small_conv_rows = lookup_join(rows, large_convs, "conv", "left_anti").selectExpr(
        "*", "0L AS segment", "false AS seen"
    )
    segment_dfs = [
        _with_default_boundary_states(
            _collect_segment_rows(small_conv_rows)
        ).selectExpr("*", "true AS closes", "false AS split")
    ]
    if metrics["count"]:
        split_segments = _split_conversations(
            lookup_join(rows, large_convs, "conv", "left_semi"), segment_bytes
        )
        segment_dfs.append(split_segments.withColumn("split", lit(True)))

    min_cost_edits = _apply_memoized_udf(
        alternation.cheapest_edits, _EDITS_TYPE, "shape", "closes", "first", "last"
    )
    edit_sql = """struct(e.letter AS letter, e.cost AS cost,
        coalesce(e.role, get(rows, e.row).role) AS role, coalesce(get(rows, e.row).text, '') AS text,
        get(rows, e.row).turn AS turn, get(rows, e.row).role AS old_role,
        get(rows, e.row).fault AS fault)"""
    return (
        union_all(segment_dfs)
        .withColumn("chosen", min_cost_edits)
        .selectExpr(
            "conv.id AS conv_id",
            "segment",
            "split",
            f"transform(chosen, e -> {edit_sql}) edits",
        )
    )


def apply_repairs(plan: DataFrame) -> DataFrame:
    """Apply a repair plan and return ``conv_id, turn, role, text``, renumbering turns from 0.

    Turn numbers have no gaps. A conversation whose rows are all deleted is omitted.
    """
    retained = plan.selectExpr(
        "struct(conv_id) AS conv",
        "segment",
        "split",
        "filter(edits, e -> e.letter != 'D') AS kept",
    )
    ordered_segments = Sliced.cut(retained.where("split"), ["conv"], ["segment"])
    with_end_offsets = union_all(
        [
            retained.where("NOT split").withColumn("stop", size("kept").cast("long")),
            ordered_segments.running_sum(stop=size("kept")),
        ]
    )
    return with_end_offsets.selectExpr(
        "conv", "stop - size(kept) AS start", "posexplode(kept)"
    ).selectExpr("conv.conv_id", "start + pos AS turn", "col.role", "col.text")


def _summarize_segments(plan: DataFrame) -> DataFrame:
    """Compute a partial report per segment, including its first and last turn and role code."""
    invalid_pair_sql = (
        f"concat(initial, get(initials, at + 1)) NOT IN {_VALID_ROLE_PAIRS}"
    )
    return (
        plan.withColumn("rows", expr("filter(edits, e -> e.letter != 'I')"))
        .selectExpr(
            "*",
            "array_distinct(array_compact(rows.turn)) AS turns",
            f"transform(rows.old_role, role -> {_role_code_sql('role')}) AS initials",
        )
        .selectExpr(
            "conv_id",
            "segment",
            "split",
            """if(size(turns) = 0, 0,
                  try_subtract(array_max(turns) - (size(turns) - 1), array_min(turns))) AS gaps""",
            *(
                f"bigint(size(filter(rows.fault, f -> f = '{f}'))) AS {f}"
                for f in DEFECT_TYPES
            ),
            f"bigint(size(filter(initials, (initial, at) -> {invalid_pair_sql}))) AS illegal",
            "aggregate(edits.cost, 0L, (total, cost) -> total + cost) AS cost",
            "array_join(edits.letter, '') AS audit",
            r"""array_join(transform(edits, e -> if(e.letter = 'D', NULL, e.role || ':' || e.text)),
                           '\n') AS repaired""",
            "array_compact(array(array_min(turns), array_max(turns))) AS outer_turns",
            "initials[0] || element_at(initials, -1) AS outer_initials",
        )
    )


def _merge_segment_reports(
    conv_id: int | None, segments: Iterable[dict]
) -> pa.RecordBatch:
    """Merge a conversation's segment reports in order, loading one segment's text at a time."""
    totals = Counter()
    audits = []
    digest = hashlib.sha256()
    gaps = 0
    prev_turn = None
    prev_role = None
    separator = ""
    for segment in segments:
        totals.update({name: segment[name] for name in _SUM_COLUMNS})
        audits.append(segment["audit"])
        if (
            prev_role
            and prev_role + segment["outer_initials"][0] not in _VALID_ROLE_PAIRS
        ):
            totals["illegal"] += 1
        prev_role = segment["outer_initials"][1]
        gaps += 2**63 if segment["gaps"] is None else segment["gaps"]
        if segment["outer_turns"]:
            gaps += (
                0
                if prev_turn is None
                else max(0, segment["outer_turns"][0] - prev_turn - 1)
            )
            prev_turn = segment["outer_turns"][1]
        if segment["repaired"]:
            digest.update((separator + segment["repaired"]).encode())
            separator = "\n"
    report = {"conv_id": conv_id, "gaps": gaps if gaps < 2**63 else None, **totals}
    report.update(audit="".join(audits), repaired_sha256=digest.hexdigest())
    return pa.RecordBatch.from_pylist([report], _REPORT_SCHEMA)


def _merge_reports_by_conversation(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    segments = (
        batch[i : i + 1].to_pylist()[0] for batch in batches for i in range(len(batch))
    )
    return (
        _merge_segment_reports(*group)
        for group in groupby(segments, itemgetter("conv_id"))
    )


def build_repair_report(
    plan: DataFrame, expected: DataFrame | None = None
) -> DataFrame:
    """Return one row per conversation in a plan, summarizing its defects and repairs.

    ``gaps`` counts missing turn numbers and is null on 64-bit overflow. ``illegal`` counts adjacent
    rows whose roles do not alternate. ``repaired_sha256`` is the digest of the repaired
    ``role:text`` lines. Partial digests cannot be merged, so a single task streams all segments of
    a split conversation. Every ``conv_id`` in ``expected`` is reported, even if it has no rows.
    """
    summaries = _summarize_segments(plan)
    unsplit = summaries.where("NOT split").withColumn(
        "repaired_sha256", sha2("repaired", 256)
    )
    split = (
        summaries.where("split")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "segment")
    )
    report = unsplit.select(_REPORT_SCHEMA.names).union(
        split.mapInArrow(
            _merge_reports_by_conversation, from_arrow_schema(_REPORT_SCHEMA)
        )
    )
    if expected is None:
        return report
    zeros = (f"0L AS {name}" for name in ("gaps", *_SUM_COLUMNS))
    empty_report = expr(
        f"struct({', '.join(zeros)}, '' AS audit, sha2('', 256) AS repaired_sha256)"
    )
    expected_ids = expected.selectExpr(
        "struct(bigint(conv_id) AS conv_id) AS conv"
    ).distinct()
    return (
        report.select(
            struct("conv_id").alias("conv"),
            struct(_REPORT_SCHEMA.names[1:]).alias("found"),
        )
        .join(expected_ids, "conv", "full")
        .withColumn("found", coalesce("found", empty_report))
        .select("conv.conv_id", "found.*")
    )
