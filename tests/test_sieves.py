"""Tests for Sieve pre-filtering and the shuffles it avoids in stake computations."""

import pytest

from stakebook.operators import fixpoint, sieves
from stakebook.operators.sieves import Sieve
from stakebook.plans.control.refresh import control_changes
from tests.crowd import LOT_COUNT, NO_BROADCASTS, TABLES
from tests.support import (
    assert_same_rows,
    make_lot_json,
    read_latest_table,
    collect_rows,
    traffic,
    write_register,
)


@pytest.mark.parametrize("words", [1, sieves.MOST_WORDS], ids=["overfull", "roomy"])
def test_sieve_has_no_false_negatives_even_when_saturated(spark, monkeypatch, words):
    monkeypatch.setattr(sieves, "MOST_WORDS", words)
    df = spark.range(2000).selectExpr("nullif(id % 1000, 1) AS key")
    multiples_filter = Sieve.of(
        df.filter("key % 3 = 0").selectExpr("int(key) AS third")
    )
    complement_filter = Sieve.of(df.filter("NOT key % 3 <=> 0"))
    assert_same_rows(
        multiples_filter.matching(df, "key"), collect_rows(multiples_filter.keys)
    )
    assert_same_rows(
        complement_filter.rather_than(multiples_filter, df, "key"),
        collect_rows(complement_filter.keys),
    )
    assert Sieve.of(df.limit(0)).sift(df, "key").isEmpty()


@pytest.mark.parametrize("size, links", [(50_000, 500), (500, 50_000)])
def test_edge_traversal_does_not_shuffle_unmatched_rows(
    spark, settings, monkeypatch, size, links
):
    settings(NO_BROADCASTS)
    monkeypatch.setattr(fixpoint, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(fixpoint, "SMALL_JOIN_ROWS", 0)
    edges = fixpoint.Links.stage(
        spark.range(links).selectExpr("id AS via_id", "-id AS next")
    )
    with traffic(spark) as metrics:
        actual = collect_rows(edges.follow(spark.range(size), "id", size))
    assert_same_rows(actual, [(node, -node) for node in range(500)])
    assert 0 < metrics["shuffled"] < 15_000


def test_single_sale_does_not_shuffle_unaffected_stakes(spark, settings, tmp_path):
    settings(NO_BROADCASTS)
    before_dir = write_register(tmp_path / "before", **TABLES)
    updated_portfolios = [
        ("boss", [make_lot_json("top", 20), make_lot_json("c0", 1)]),
        *TABLES["portfolios"][1:],
    ]
    after_dir = write_register(
        tmp_path / "after", **TABLES | {"portfolios": updated_portfolios}
    )
    with traffic(spark) as metrics:
        changes = collect_rows(
            control_changes(spark, before_dir, tmp_path / "stakes", after_dir)
        )
    assert_same_rows(
        changes,
        [
            ("boss", "top", 60.0, 20.0, "lowered"),
            ("boss", "sub", 36.0, 12.0, "lowered"),
        ],
    )
    stakes_df = read_latest_table(spark, tmp_path / "stakes", "stakes").filter(
        "owner_id = 'boss' OR is_new"
    )
    expected_flags = [("top", True), ("sub", True), ("c0", False)]
    assert_same_rows(stakes_df.select("company_id", "is_new"), expected_flags)
    assert 0 < metrics["shuffled"] < 4 * LOT_COUNT
