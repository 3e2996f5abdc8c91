"""Tests that reports sharing staged lots avoid shuffling lots that match no board seat."""

from stakebook import Register
from stakebook.plans.boards.insiders import insider_owned_companies, top_board_holders
from tests.crowd import LOT_COUNT, NO_BROADCASTS, TABLES
from tests.support import collect_rows, traffic, write_register


def test_board_reports_shuffle_small_fraction_of_staged_lots(spark, settings, tmp_path):
    settings(NO_BROADCASTS)
    staged_register, _ = Register.read(
        spark, write_register(tmp_path, **TABLES)
    ).with_staged_lots()
    with traffic(spark) as metrics:
        assert collect_rows(insider_owned_companies(spark, staged_register)) == [
            ("top",)
        ]
        assert collect_rows(top_board_holders(spark, staged_register)) == [
            ("top", "boss")
        ]
    assert 0 < metrics["shuffled"] < LOT_COUNT / 10
