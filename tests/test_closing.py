"""Tests for the period close, which atomically applies the write log and then the other feeds."""

import pytest

from stakebook import Register
from stakebook.plans.writes.closing import register_close
from stakebook.sources import files
from tests.support import (
    assert_same_rows,
    make_timestamp,
    make_lot_json,
    read_latest_table,
    make_request,
    collect_rows,
    traffic,
    write_register,
)

PERIOD_TABLES = {
    "persons": [("p", "Pat")],
    "plain_companies": [("OLD", "Old", 5), ("X", "Stale", 1)],
    "board_companies": [
        ("X", "Ex", 100, ["p", "p", None, "ghost"]),
        ("E", "Empty", 9, [None]),
    ],
    "share_prices": [("X", 2.0)],
    "company_industries": [("X", None)],
    "portfolios": [
        ("p", [make_lot_json("X", 4), "junk"]),
        ("X", [make_lot_json("E", 10**18 - 1)] * 10),
    ],
    "write_requests": [
        make_request(1, 1, "insert", "persons", "n", entity_name="New"),
        make_request(
            2, 2, "insert", "plain_companies", "NEW", entity_name="Newco", num_shares=7
        ),
        make_request(3, 3, "delete", "plain_companies", "OLD"),
        make_request(4, 4, "delete", "board_companies", "X"),
    ],
    "board_appointments": [("NEW", "n"), ("NEW", "n"), ("OLD", "p")],
    "price_updates": [
        (1, "NEW", 3.0, make_timestamp(3)),
        (2, "OLD", 1.0, make_timestamp(3)),
    ],
    "lot_filings": [
        (1, "n", "NEW", 2, make_timestamp(3)),
        (2, "p", "OLD", 1, make_timestamp(3)),
        (3, "p", "X", 6, make_timestamp(3)),
    ],
}
EXPECTED_CLOSED_ROWS = [
    ("persons", "p", "Pat", None, None, None, None),
    ("persons", "n", "New", None, None, None, None),
    ("plain_companies", "E", "Empty", 9, None, None, None),
    ("board_companies", "X", "Ex", 100, None, 2, None),
    ("board_companies", "NEW", "Newco", 7, None, 1, None),
    ("share_prices", "X", None, None, 2.0, None, None),
    ("share_prices", "NEW", None, None, 3.0, None, None),
    ("company_industries", "X", None, None, None, None, None),
    ("portfolios", "p", None, None, None, 3, 10),
    ("portfolios", "n", None, None, None, 1, 2),
    ("portfolios", "X", None, None, None, 10, None),
]


def test_close_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    source = write_register(tmp_path / "in", **PERIOD_TABLES)
    output = tmp_path / "out"

    def simulate_crash(*_):
        raise OSError("made-up crash just before publishing")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(files, "rename", simulate_crash)
        register_close(spark, source, output)
    assert not list(output.iterdir())

    assert_same_rows(register_close(spark, source, output), EXPECTED_CLOSED_ROWS)
    assert_same_rows(register_close(spark, source, output), EXPECTED_CLOSED_ROWS)
    assert len(list(output.glob("version-*"))) == 1
    assert collect_rows(read_latest_table(spark, output, "rejected_statements")) == [
        (4, "delete_guard", "X")
    ]
    for table in (
        "rejected_appointments",
        "rejected_price_updates",
        "rejected_filings",
    ):
        rejected_df = read_latest_table(spark, output, table).select(
            "company_id", "reason"
        )
        assert collect_rows(rejected_df) == [("OLD", "unknown_company")]

    next_period = Register.read(spark, output, incoming=source)
    assert next_period.pending("write_requests").isEmpty()
    assert [row.filing_id for row in next_period.pending("lot_filings").collect()] == [
        2
    ]


def test_close_scans_price_feed_twice_and_does_not_rescan_valid_references(
    spark, tmp_path
):
    count = 5000
    source = write_register(
        tmp_path,
        persons=[("p", "Pat")],
        plain_companies=[("X", "Ex", 100)],
        write_requests=[
            make_request(
                1,
                1,
                "insert",
                "portfolios",
                "p",
                company_wise_shares=[make_lot_json("X", 1)] * count,
            )
        ],
        price_updates=[(i, "X", i + 1.0, make_timestamp(3)) for i in range(count)],
    )
    with traffic(spark) as metrics:
        closed_df = register_close(spark, source)
    assert 2 * count <= metrics["read"] < 3 * count
    assert_same_rows(
        closed_df.filter("table_name IN ('share_prices', 'portfolios')"),
        [
            ("share_prices", "X", None, None, float(count), None, None),
            ("portfolios", "p", None, None, None, count, count),
        ],
    )


def test_close_validates_null_invalid_and_duplicate_rows(spark, tmp_path):
    updates = [
        (1, "X", 2.0, make_timestamp(3)),
        (2, "X", -1.0, make_timestamp(4)),
        (3, "X", 9.0, None),
        (4, "Y", float("nan"), make_timestamp(3)),
        (5, "Y", None, make_timestamp(3)),
        (6, "ghost", None, None),
        (7, None, 1.0, make_timestamp(3)),
    ]
    requests = [
        make_request(1, 1, "insert", "persons", None, entity_name="No id"),
        make_request(2, 2, "insert", "persons", "q", entity_name="Quinn"),
        make_request(3, 2, "insert", "persons", "q", entity_name="Quinn again"),
        make_request(
            4,
            3,
            "insert",
            "portfolios",
            "p",
            company_wise_shares=[make_lot_json("X", 1), None],
        ),
        make_request(
            5,
            4,
            "insert",
            "portfolios",
            "p",
            company_wise_shares=[make_lot_json("Z", 1)],
        ),
        make_request(6, 5, "delete", "plain_companies", "Z"),
        make_request(
            7,
            6,
            "update",
            "portfolios",
            "p",
            company_wise_shares=[make_lot_json("Z", 2)],
        ),
        make_request(8, 7, "update", "persons", "ghost", entity_name=None),
    ]
    source = write_register(
        tmp_path / "in",
        persons=[("p", "Pat")],
        plain_companies=[("X", "Ex", 1), ("Y", "Why", 1), ("Z", "Zed", 1)],
        share_prices=[("Y", 5.0)],
        write_requests=requests * 2,
        price_updates=updates * 2,
    )
    output = tmp_path / "out"
    register_close(spark, source, output)
    prices_df = read_latest_table(spark, output, "share_prices").select(
        "company_id", "share_price"
    )
    assert_same_rows(prices_df, [("X", 2.0), ("Y", 5.0)])
    assert collect_rows(read_latest_table(spark, output, "settled_quotes")) == [
        ("X", make_timestamp(3), 1)
    ]
    reasons = (
        "bad_price null_time bad_price null_price unknown_company null_company".split()
    )
    rejected_df = read_latest_table(spark, output, "rejected_price_updates").select(
        "update_id", "reason"
    )
    assert_same_rows(rejected_df, enumerate(reasons, start=2))
    assert_same_rows(
        read_latest_table(spark, output, "rejected_statements"),
        [
            (1, "primary_key", None),
            (2, "primary_key", "q"),
            (3, "lot_format", "p"),
            (6, "holding_company", "p"),
        ],
    )
    accepted_df = (
        read_latest_table(spark, output, "verdicts").filter("accepted").drop("accepted")
    )
    assert_same_rows(accepted_df, [(4, 1), (5, 1), (7, 0)])
