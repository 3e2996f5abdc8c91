"""Tests that repairs match the reference search regardless of segmentation. Data is synthetic."""

import random
from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size

from stakebook.llm import conversation_repair
from stakebook.llm.alternation import cheapest_edits
from stakebook.llm.conversation_repair import (
    plan_repairs,
    build_repair_report,
    apply_repairs,
)
from stakebook.sources.scratch import stage
from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.llm.plain_repair import find_best_repair, sort_turns, reference_report
from tests.support import assert_same_rows, collect_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = ["user", "assistant"] * 4 + ["system", "tool", "User", "agent", "", None]


def create_turns_df(spark, rows):
    clashing_names = (
        "conv segment split bytes rows shape seen nth fault copies first last".split()
    )
    return spark.createDataFrame(rows, TURNS_SCHEMA).withColumns(
        {n: lit(n) for n in clashing_names}
    )


def compute_cost_and_audit(shape: str) -> tuple[int, str]:
    edits = cheapest_edits(shape)
    return sum(edit.cost for edit in edits), "".join(edit.letter for edit in edits)


@pytest.fixture(scope="module")
def conversations() -> dict[int | None, list[tuple]]:
    rng = random.Random(11)
    turns_by_conv = defaultdict(list)
    for conv_id in (None, -(2**63), *range(150)):
        num_turns = rng.choice([1, 2, 3, 5, 8, 8, 60])
        for turn in range(num_turns):
            base_text = f"Line {rng.randrange(3 * num_turns)}{rng.choice(['.', '!', '? \n', '.', ''])}"
            text = rng.choice(
                [base_text] * 12
                + [f"{'x' * 60} {base_text}", rng.choice(EDGE_CASE_TEXTS)]
            )
            turn_number = rng.choice([turn] * 8 + [None, turn + 7, 0])
            turns_by_conv[conv_id] += [
                (turn_number, rng.choice(ROLES), text)
            ] * rng.choice([1] * 9 + [2, 7])
    turns_by_conv[900] = [
        (0, "user", "long " * 100_000 + "end."),
        (1, "assistant", "long " * 100_000),
    ]
    turns_by_conv[901] = [(None, None, None)] * 20
    return turns_by_conv


@pytest.mark.parametrize(
    "shape, expected",
    [
        ("", (0, "")),
        ("suaua", (0, "KKKKK")),
        ("s", (4, "D")),
        ("a", (3, "IK")),
        ("U", (4, "D")),
        ("uu", (3, "KR")),
        ("ss", (6, "KIR")),
        ("u-ua", (7, "KDIKK")),
        ("uAo", (7, "KDR")),
    ],
)
def test_repairs_match_hand_computed_results(shape, expected):
    assert compute_cost_and_audit(shape) == expected


def test_all_short_shapes_match_reference_cost_and_audit():
    for shape in (
        symbols
        for length in range(5)
        for symbols in product("suaoSUAO-", repeat=length)
    ):
        texts = (
            "" if s == "-" else f"{n}{'.' * s.islower()}" for n, s in enumerate(shape)
        )
        rows = [(0, symbol.lower(), text) for symbol, text in zip(shape, texts)]
        assert compute_cost_and_audit("".join(shape)) == find_best_repair(rows)[:2]


@pytest.mark.parametrize("segment_bytes", [2 << 20, 300], ids=["whole", "in_segments"])
def test_repairs_match_reference_implementation(
    spark, conversations, many_partitions, monkeypatch, segment_bytes
):
    monkeypatch.setattr(conversation_repair, "STEPS_PER_TASK", 16)
    rows = [
        (conv_id, *row) for conv_id, turns in conversations.items() for row in turns
    ]
    plan_df = stage(plan_repairs(create_turns_df(spark, rows), segment_bytes))
    assert plan_df.filter("split").isEmpty() == (segment_bytes > 300)
    assert_same_rows(
        build_repair_report(plan_df),
        [reference_report(*item) for item in conversations.items()],
    )
    assert_same_rows(
        apply_repairs(plan_df),
        [
            (conv_id, turn, *message)
            for conv_id, turns in conversations.items()
            for turn, message in enumerate(find_best_repair(sort_turns(turns))[2])
        ],
    )


def test_large_conversation_with_heavily_duplicated_row_is_split_into_segments(spark):
    turns_df = spark.range(60_000).selectExpr(
        "7 AS conv_id",
        "least(id, 30000) AS turn",
        "if(turn % 2 = 0, 'user', 'assistant') AS role",
        "concat('Line ', turn, '.') AS text",
    )
    plan_df = stage(plan_repairs(turns_df, segment_bytes=40_000))
    assert plan_df.agg(F.max(size("edits"))).first()[0] < 600
    (report,) = build_repair_report(plan_df).collect()
    assert report.audit == "K" * 30_001 + "D" * 29_999 + "I"
    assert report[:7] == (7, 0, 0, 29_999, 0, 29_999, 4 * 29_999 + 3)


def test_report_handles_missing_conversations_and_turn_gap_overflow(spark):
    large_gap_df = create_turns_df(
        spark, [(1, -(2**63), "user", "Hi."), (1, 2**63 - 1, "assistant", "Ho.")]
    )
    expected_convs_df = create_turns_df(
        spark, [(2, 0, "user", "Lost."), (2, 1, "user", "Too."), (None,) * 4]
    )
    reports = {
        row[0]: row
        for row in collect_rows(
            build_repair_report(plan_repairs(large_gap_df), expected_convs_df)
        )
    }
    assert reports.pop(1)[1:8] == (None, 0, 0, 0, 0, 0, "KK")
    assert reports == {conv_id: reference_report(conv_id, []) for conv_id in (2, None)}


def test_empty_input_returns_no_repairs(spark):
    plan_df = plan_repairs(create_turns_df(spark, []))
    assert build_repair_report(plan_df).isEmpty() and apply_repairs(plan_df).isEmpty()
