"""Tests for disclosure inputs: stakes of any size and majority-control vote counts."""

import pytest

from stakebook import Register
from stakebook.plans.control.majority import majority_control
from stakebook.plans.control.stakes import compute_owner_stakes
from tests.crowd import LOT_COUNT, NO_BROADCASTS, TABLES
from tests.support import (
    assert_same_rows,
    make_lot_json,
    collect_rows,
    traffic,
    write_register,
)


@pytest.mark.parametrize("shares, kind", [(1, "bigint"), (10**17, "decimal(28,0)")])
def test_units_widen_to_decimal_only_on_bigint_overflow(spark, tmp_path, shares, kind):
    source_dir = write_register(
        tmp_path,
        plain_companies=[("X", "Ex", 1)],
        portfolios=[("p", [make_lot_json("X", shares)])],
    )
    units_df = compute_owner_stakes(Register.read(spark, source_dir), wide=True).select(
        "units"
    )
    assert units_df.dtypes == [("units", kind)] and collect_rows(units_df) == [
        (shares * 10**8,)
    ]


def test_minority_votes_are_shuffled_only_for_aggregation(spark, settings, tmp_path):
    settings(NO_BROADCASTS)
    with traffic(spark) as metrics:
        actual = collect_rows(
            majority_control(spark, write_register(tmp_path, **TABLES))
        )
    expected = [("boss", "top", 60, 60), ("top", "sub", 60, 60), ("boss", "sub", 0, 60)]
    assert_same_rows(actual, expected)
    assert 0 < metrics["shuffled"] < 2.5 * LOT_COUNT
