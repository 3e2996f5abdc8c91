"""Tests for extreme but valid input: 18-digit share counts, hub nodes and very long arrays."""

import random
from decimal import Decimal

import pytest
from pyspark.sql.functions import spark_partition_id

from stakebook import NotSettledError
from stakebook.catalog import QUERIES
from stakebook.functions.fractions import scale_units_decimal
from stakebook.operators import fixpoint
from stakebook.operators.overlaps import SHORT_LIST_LENGTH
from stakebook.session import map_concurrently
from tests.support import (
    assert_same_rows,
    make_timestamp,
    make_lot_json,
    collect_rows,
    write_register,
)

LARGE_VALUE = 10**18 - 1


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_sums_and_fractions_beyond_64_bits(spark, tmp_path, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    folder = write_register(
        tmp_path,
        persons=[("p", "Pat"), ("q", "Quinn")],
        plain_companies=[("BIG", "Big", LARGE_VALUE), ("TINY", "Tiny", 100)],
        portfolios=[
            ("p", [make_lot_json("BIG", LARGE_VALUE)] * 10),
            ("q", [make_lot_json("TINY", 10**17)]),
        ],
        lot_filings=[
            (n, "q" if n else "p", "BIG", LARGE_VALUE, make_timestamp(4))
            for n in range(12)
        ],
    )
    fractions = [("p", "BIG", 10.0), ("q", "TINY", 1e15)]
    expected = {
        "ultimate_parents": [("BIG", "p", "p", 1), ("TINY", "q", "q", 1)],
        "majority_control": [("p", "BIG", None, None), ("q", "TINY", 10**17, 10**17)],
        "beneficial_owners": [
            # The ten identical lots are deduplicated into one stake.
            ("BIG", "p", "ownership", 100.0),
            ("TINY", "q", "ownership", 1e17),
        ],
        "stream_stake_alerts": [("q", "BIG", 1, make_timestamp(4), LARGE_VALUE)],
        "summed_direct_stakes": fractions,
        "large_direct_stakes": fractions,
        "direct_percentages": [("p", "BIG", 1e3), ("q", "TINY", 1e17)],
    }
    results = map_concurrently(
        spark, lambda name: collect_rows(QUERIES[name](spark, folder)), expected
    )
    for actual_rows, expected_rows in zip(results, expected.values()):
        assert_same_rows(actual_rows, expected_rows)
    assert ("controlling", 50, 2) in collect_rows(
        QUERIES["disclosure_bands"](spark, folder)
    )
    with pytest.raises(NotSettledError, match="overflows"):
        QUERIES["ownership_closure"](spark, folder)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_share_sums_do_not_wrap_or_raise_on_overflow(spark, tmp_path, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    overflow_lots = [make_lot_json("BIG", LARGE_VALUE)] * 10 + [
        make_lot_json("BIG", -LARGE_VALUE)
    ] * 10
    folder = write_register(
        tmp_path,
        persons=[("p", "Pat"), ("q", "Quinn")],
        board_companies=[("BIG", "Big", LARGE_VALUE, ["p"]), ("A", "Ay", 100, ["p"])],
        plain_companies=[("B", "Bee", 100)],
        share_prices=[("BIG", 2.0)],
        company_industries=[("BIG", ["mining"]), ("A", ["mining"])],
        portfolios=[
            ("p", overflow_lots),
            ("q", [make_lot_json("BIG", 1)]),
            ("A", [make_lot_json("B", 3), *overflow_lots * 2]),
            ("B", [make_lot_json("A", 4)]),
        ],
        lot_filings=[
            (n, "p" if n else "q", "BIG", LARGE_VALUE, make_timestamp(4))
            for n in range(11)
        ],
    )
    # For these queries, only the rows that reference company BIG are compared.
    expected_filtered = {
        "long_share_totals": [("BIG", None)],
        "top_up_filings": [
            (n, "p" if n else "q", "BIG", LARGE_VALUE, None if n else 1)
            for n in range(11)
        ],
        "director_rival_holdings": [("A", "p", "BIG", None, True)],
        "insider_stakes": [("BIG", 1, 1, 1, None, 10.0)],
        "shareholder_index": [
            ("BIG", "A", 40, None, None),
            ("BIG", "p", 20, None, None),
            ("BIG", "q", 1, 1, 0),
        ],
        "top_shareholders": [
            ("BIG", "A", None, 1, 20.0),
            ("BIG", "p", None, 2, 10.0),
            ("BIG", "q", 1, 3, 1e-18),
        ],
        "ownership_concentration": [("BIG", 3, None, 5 / 9, 1)],
        "share_reconciliation": [("BIG", LARGE_VALUE, None, None, 30.0, "over")],
        "free_float": [("BIG", LARGE_VALUE, 0, None, None, 0, 0.0)],
        "stream_insider_filings": [("BIG", make_timestamp(4).date(), 10, 1, None, 0)],
        "ownership_graph_export": [
            ("directs", 3, 2, "p", "BIG", None),
            ("holds", 4, 2, "q", "BIG", 1),
            *((edge_type, 0, 2, "A", "BIG", None) for edge_type in ("holds", "shorts")),
            *((edge_type, 3, 2, "p", "BIG", None) for edge_type in ("holds", "shorts")),
        ],
    }
    expected_full = {
        "reciprocal_holdings": [("A", "B", 3, 4), ("B", "A", 4, 3)],
        "wealth_ranking": [("p", "Pat", None, 1, 1.0), ("q", "Quinn", 200, 2, 1.0)],
        "group_consolidation": [("A", 2, 2e18, 4e19, -3.8e19, 2e19, 0.0)],
    }
    query_names = [*expected_filtered, *expected_full]
    results = map_concurrently(
        spark, lambda name: collect_rows(QUERIES[name](spark, folder)), query_names
    )
    for name, rows in zip(query_names, results):
        actual_rows = [row for row in rows if name in expected_full or "BIG" in row]
        assert_same_rows(actual_rows, (expected_filtered | expected_full)[name])


def test_beneficial_owners_raises_on_divergent_ownership_cycle(spark, tmp_path):
    folder = write_register(
        tmp_path,
        persons=[("p", "Pat")],
        plain_companies=[("A", "Ay", 1000), ("B", "Bee", 1000)],
        portfolios=[
            ("p", [make_lot_json("A", 1)]),
            ("A", [make_lot_json("B", 10**9)]),
            ("B", [make_lot_json("A", 10**9)]),
        ],
    )
    with pytest.raises(NotSettledError, match="overflows"):
        QUERIES["beneficial_owners"](spark, folder)


def test_scale_units_decimal_is_exact(spark):
    rng = random.Random(2)
    max_digits = [(28, 18, 18), (9, 18, 3), (27, 1, 1), (20, 18, 12), (1, 1, 1)]
    cases = [
        [rng.randrange(1, 10**digits) for digits in row]
        for row in max_digits
        for _ in range(60)
    ]
    df = spark.createDataFrame(
        [(Decimal(units), *rest) for units, *rest in cases],
        "units decimal(28, 0), shares long, num_shares long",
    )
    for units, shares, num_shares, scaled in collect_rows(
        df.withColumn("scaled", scale_units_decimal())
    ):
        exact = (2 * int(units) * shares + num_shares) // (2 * num_shares)
        assert scaled == (exact if exact < 9e27 else None)


@pytest.mark.parametrize(
    "name, spokes, rows, tiled",
    [
        ("ownership_closure", 2000, 2000 * 2002, False),
        ("ownership_closure", 700, 700 * 702, True),
        ("corporate_reach", 700, 700 * 702, False),
        ("shortest_ownership_chains", 700, 700 * 702, True),
        ("majority_control", 700, 700 * 702, True),
        ("look_through_stakes", 700, 702, False),
    ],
)
def test_join_through_hub_avoids_partition_skew(
    spark, tmp_path, monkeypatch, name, spokes, rows, tiled
):
    if tiled:
        monkeypatch.setattr(fixpoint, "BROADCAST_ROWS", 0)
    holders, investees = ([f"{prefix}{i}" for i in range(spokes)] for prefix in "ab")
    portfolios = [(holder, [make_lot_json("hub", 60)]) for holder in holders]
    portfolios.append(("hub", [make_lot_json(investee, 60) for investee in investees]))
    folder = write_register(
        tmp_path,
        persons=[("p", "Pat")],
        plain_companies=[
            (company, company, 100) for company in ("hub", *holders, *investees)
        ],
        portfolios=portfolios
        + [("p", [make_lot_json("a0", 1)])] * (name == "look_through_stakes"),
    )
    sizes_per_hop = []
    original_follow = fixpoint.Links.follow

    def follow_and_record_sizes(links, *args):
        joined_df = original_follow(links, *args)
        sizes_per_hop.append(
            [
                size
                for _, size in collect_rows(
                    joined_df.groupBy(spark_partition_id()).count()
                )
            ]
        )
        return joined_df

    monkeypatch.setattr(fixpoint.Links, "follow", follow_and_record_sizes)
    assert QUERIES[name](spark, folder).count() == rows
    partition_sizes = max(sizes_per_hop, key=sum)
    assert (
        sum(partition_sizes) == spokes**2
        and max(partition_sizes) <= 2 * sum(partition_sizes) / 8
    )


def test_covered_directors_deduplicates_across_shared_industries(spark, tmp_path):
    industries = [f"i{i}" for i in range(SHORT_LIST_LENGTH + 1)]
    folder = write_register(
        tmp_path,
        board_companies=[
            ("W", "Wide", 1, ["w"]),
            ("V", "Vast", 1, ["v"]),
            ("N", "Wide", 1, ["n"]),
        ],
        company_industries=[
            ("W", industries),
            ("V", industries),
            ("N", industries[:2]),
        ],
    )
    expected = [("W", "v"), ("N", "v"), ("V", "w"), ("V", "n")]
    assert_same_rows(QUERIES["covered_directors"](spark, folder), expected)
