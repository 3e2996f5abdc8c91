"""Small stakes are filtered out before the name joins, unless a duplicate name could add to them."""

from stakebook.plans.control.stakes import control_percentage
from tests.crowd import LOT_COUNT, NO_BROADCASTS, TABLES
from tests.support import make_lot_json, collect_rows, traffic, write_register


def test_small_stakes_are_summed_across_duplicate_names(spark, settings, tmp_path):
    settings(NO_BROADCASTS)
    extra_rows = {
        "persons": [("a", "Twin"), ("b", "Twin"), ("s", "Solo")],
        "plain_companies": [("x", "Same", 100), ("y", "Same", 100)],
        "portfolios": [
            ("a", [make_lot_json("sub", 6)]),
            ("b", [make_lot_json("sub", 6)]),
            ("s", [make_lot_json("x", 7), make_lot_json("y", 7)]),
        ],
    }
    source = write_register(
        tmp_path, **{t: rows + extra_rows.get(t, []) for t, rows in TABLES.items()}
    )
    with traffic(spark) as metrics:
        report = collect_rows(control_percentage(spark, source))
    assert report == [
        ("Solo", "Same", 14.0),
        ("Twin", "sub", 12.0),
        ("boss", "sub", 36.0),
        ("boss", "top", 60.0),
    ]
    assert 0 < metrics["shuffled"] < 2.5 * LOT_COUNT
