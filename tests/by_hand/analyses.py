"""Test data and expected analyses for ownership cycles, duplicate names, unknown IDs and dirty feeds."""

from datetime import date

from tests.support import make_timestamp, make_lot_json

TABLES = {
    "persons": [("s", "ann"), ("r", "Pat"), ("q", "Quinn"), ("p", "Pat")],
    "plain_companies": [("C", "Cog", 50), ("D", "Axle", None), ("A", "Stale", 1)],
    "board_companies": [
        ("B", "Bolt", 200, ["q", "u"]),
        ("A", "Axle", 100, ["p", "p", "q", None]),
        ("E", "Echo", 10, []),
    ],
    "share_prices": [("A", 2.0), ("B", 0.5), ("D", 1.0), ("Z", 4.0)],
    "company_industries": [
        ("A", ["mills", "mills", "ships", None]),
        ("B", ["ships", "mills"]),
        ("C", ["mills"]),
        ("D", ["ships"]),
        ("E", None),
        ("Z", ["mills"]),
    ],
    "portfolios": [
        (
            "p",
            [
                make_lot_json("A", 30),
                make_lot_json("A", 30),
                "junk",
                make_lot_json("B", -5),
                make_lot_json("Z", 1),
            ],
        ),
        (
            "q",
            [
                make_lot_json("A", 10),
                make_lot_json("B", 20),
                make_lot_json("A", -4),
                make_lot_json("C", 0),
            ],
        ),
        (
            "r",
            [
                '{"SharesOwned": "5", "CompanyId": "C", "Note": null}',
                make_lot_json("B", None),
            ],
        ),
        ("A", [make_lot_json("B", 120), make_lot_json("C", 15), make_lot_json("A", 5)]),
        ("B", [make_lot_json("C", 15), make_lot_json("D", 7)]),
        ("C", [make_lot_json("A", 20)]),
        ("x", [make_lot_json("E", 11)]),
    ],
    "price_updates": [
        (1, "A", 3.0, make_timestamp(3)),
        (2, "A", 4.0, make_timestamp(3)),
        (3, "A", 1.0, make_timestamp(3, 9, 59)),
        *[(4, "B", 1.0, make_timestamp(4))] * 2,
        (5, "Z", 9.0, make_timestamp(5)),
        (6, None, 1.0, make_timestamp(5)),
        (7, "A", None, make_timestamp(5)),
        (8, "A", float("nan"), make_timestamp(5)),
        (9, "A", 7.0, None),
        (10, "C", 8.0, make_timestamp(4, 11)),
    ],
    "lot_filings": [
        *[(1, "q", "A", 1, make_timestamp(3))] * 2,
        (2, "q", "B", -3, make_timestamp(3, 12)),
        (3, "s", "C", 10_000, make_timestamp(4, 9)),
        (4, "u", "B", 7, make_timestamp(4)),
        (5, "p", "A", None, make_timestamp(4)),
        (6, "p", "Z", 2, make_timestamp(4)),
    ],
    "board_appointments": [
        ("C", "s"),
        ("C", "s"),
        ("A", "r"),
        ("A", "u"),
        ("Z", "p"),
        ("B", None),
    ],
}

_MONDAY = date(2025, 3, 3)
_TUESDAY = date(2025, 3, 4)

# (owner, 1-based array position, company, shares) for every parseable portfolio element.
_LOTS = [
    *[("p", 1, "A", 30), ("p", 2, "A", 30), ("p", 4, "B", -5), ("p", 5, "Z", 1)],
    *[("q", 1, "A", 10), ("q", 2, "B", 20), ("q", 3, "A", -4), ("q", 4, "C", 0)],
    *[("r", 1, "C", 5), ("r", 2, "B", None), ("x", 1, "E", 11)],
    *[("A", 1, "B", 120), ("A", 2, "C", 15), ("A", 3, "A", 5)],
    *[("B", 1, "C", 15), ("B", 2, "D", 7), ("C", 1, "A", 20)],
]
_LOT_TEXTS = [(*row, None if shares is None else str(shares)) for *row, shares in _LOTS]
_PERCENTAGES = [
    *[
        ("p", "A", 60.0),
        ("q", "A", 10.0),
        ("q", "B", 10.0),
        ("r", "C", 10.0),
        ("x", "E", 110.0),
    ],
    *[
        ("A", "A", 5.0),
        ("A", "B", 60.0),
        ("A", "C", 30.0),
        ("B", "C", 30.0),
        ("C", "A", 20.0),
    ],
]
_BOARDS = [("A", "Axle", 100, 4), ("B", "Bolt", 200, 2), ("E", "Echo", 10, 0)]

_EXPECTED_HOLDINGS = {
    "position_values": [
        *[("p", 1, "A", 30, 60.0), ("p", 2, "A", 30, 60.0), ("p", 5, "Z", 1, 4.0)],
        *[("q", 1, "A", 10, 20.0), ("q", 2, "B", 20, 10.0), ("C", 1, "A", 20, 40.0)],
        *[("A", 1, "B", 120, 60.0), ("A", 3, "A", 5, 10.0), ("B", 2, "D", 7, 7.0)],
    ],
    "wealth_ranking": [
        ("p", "Pat", 12_400, 1, 124 / 154),
        ("q", "Quinn", 3_000, 2, 1.0),
        ("r", "Pat", 0, 3, 1.0),
        ("s", "ann", 0, 3, 1.0),
    ],
    "shareholder_index": [
        *[
            ("A", "p", 2, 60, 0),
            ("A", "q", 2, 10, 4),
            ("A", "A", 1, 5, 0),
            ("A", "C", 1, 20, 0),
        ],
        *[
            ("B", "p", 1, 0, 5),
            ("B", "q", 1, 20, 0),
            ("B", "r", 1, 0, 0),
            ("B", "A", 1, 120, 0),
        ],
        *[
            ("C", "q", 1, 0, 0),
            ("C", "r", 1, 5, 0),
            ("C", "A", 1, 15, 0),
            ("C", "B", 1, 15, 0),
        ],
        *[("D", "B", 1, 7, 0), ("E", "x", 1, 11, 0), ("Z", "p", 1, 1, 0)],
    ],
    "top_shareholders": [
        *[("A", "p", 60, 1, 0.6), ("A", "C", 20, 2, 0.2), ("A", "q", 10, 3, 0.1)],
        *[("A", "A", 5, 4, 0.05), ("B", "A", 120, 1, 0.6), ("B", "q", 20, 2, 0.1)],
        *[("C", "A", 15, 1, 0.3), ("C", "B", 15, 1, 0.3), ("C", "r", 5, 3, 0.1)],
        *[("D", "B", 7, 1, None), ("E", "x", 11, 1, 1.1)],
    ],
    "ownership_concentration": [
        ("A", 4, 95, 4125 / 9025, 1),
        ("B", 2, 140, 14_800 / 19_600, 1),
        ("C", 3, 35, 475 / 1225, 2),
        ("D", 1, 7, 1.0, 1),
        ("E", 1, 11, 1.0, 1),
    ],
    "share_reconciliation": [
        ("A", 100, 95, 4, 0.04, "under"),
        ("B", 200, 140, 5, 0.025, "under"),
        ("C", 50, 35, 0, 0.0, "under"),
        ("D", None, 7, 0, None, "unknown"),
        ("E", 10, 11, 0, 0.0, "over"),
    ],
    "free_float": [
        ("A", 100, 5, 70, 20, 5, 10.0),
        ("B", 200, 0, 20, 120, 60, 30.0),
        ("C", 50, 0, 0, 35, 15, None),
        ("E", 10, 0, 0, 11, 0, None),
    ],
    "table_roundtrip": _LOTS,
    "lot_field_census": [
        ("CompanyId", 17, 0, 7),
        ("SharesOwned", 17, 1, 7),
        ("Note", 1, 1, 1),
    ],
    "lot_fields": [
        *(
            (owner, position, "CompanyId", company)
            for owner, position, company, _ in _LOT_TEXTS
        ),
        *(
            (owner, position, "SharesOwned", shares)
            for owner, position, _, shares in _LOT_TEXTS
        ),
        ("r", 1, "Note", None),
    ],
}

_EXPECTED_BOARDS_AND_INDUSTRIES = {
    "board_holdings": [
        *[("A", "p", 30, 30)] * 4,
        ("A", "q", 10, 30),
        ("B", "q", 20, 20),
    ],
    "max_board_holding": [("A", 30), ("B", 20)],
    "insider_stakes": [
        ("A", 2, 2, 1, 70, 0.7),
        ("B", 2, 1, 0, 20, 0.1),
        ("E", 0, 0, 0, 0, 0.0),
    ],
    "board_portfolio": [
        (board, director, company, shares)
        for board, director in ["Ap", "Ap", "Aq", "Bq"]
        for owner, _, company, shares in _LOTS
        if owner == director
    ],
    "covered_directors": [("A", "q"), ("A", "u"), ("B", "q"), ("C", "u"), ("D", "u")],
    "person_board_index": [("p", 1, "A"), ("q", 2, "A,B"), ("u", 1, "B")],
    "board_interlocks": [("A", "B", 1, True)],
    "industry_peers": [tuple(pair) for pair in "AB BA AC CA BC CB BD DB".split()],
    "director_rival_holdings": [("A", "q", "B", 20, True), ("B", "q", "A", 10, True)],
    "peer_common_ownership": [
        ("A", "B", 2, 0.15),
        ("A", "C", 1, 0.05),
        ("B", "C", 1, 0.3),
    ],
    "industry_market_value": [("mills", 3, 2, 300.0, "A"), ("ships", 3, 2, 300.0, "A")],
    "industry_exposure": [
        ("p", "mills", 124.0, 1.0),
        ("p", "ships", 120.0, 120 / 124),
        ("q", "mills", 30.0, 1.0),
        ("q", "ships", 30.0, 1.0),
    ],
}

_EXPECTED_CONTROL = {
    "direct_ownership": [
        *[
            ("p", 1, "A", 0.3),
            ("p", 2, "A", 0.3),
            ("q", 1, "A", 0.1),
            ("q", 2, "B", 0.1),
        ],
        *[
            ("A", 1, "B", 0.6),
            ("A", 2, "C", 0.3),
            ("A", 3, "A", 0.05),
            ("B", 1, "C", 0.3),
        ],
        *[("C", 1, "A", 0.2), ("r", 1, "C", 0.1), ("x", 1, "E", 1.1)],
    ],
    "extend_ownership": [
        *[("p", "A", "A", 0.015), ("p", "A", "B", 0.18), ("p", "A", "C", 0.09)],
        *[("q", "A", "A", 0.005), ("q", "A", "B", 0.06), ("q", "A", "C", 0.03)],
        *[("A", "A", "A", 0.0025), ("A", "A", "B", 0.03), ("A", "A", "C", 0.015)],
        *[("C", "A", "A", 0.01), ("C", "A", "B", 0.12), ("C", "A", "C", 0.06)],
        *[("q", "B", "C", 0.03), ("A", "B", "C", 0.18)],
        *[("r", "C", "A", 0.02), ("A", "C", "A", 0.06), ("B", "C", "A", 0.06)],
    ],
    "look_through_stakes": [
        *[("p", "A", 1, 0.6, 0.6), ("p", "B", 1, 0.0, 0.36), ("p", "C", 2, 0.0, 0.288)],
        *[
            ("q", "A", 2, 0.1, 0.106),
            ("q", "B", 2, 0.1, 0.16),
            ("q", "C", 3, 0.0, 0.078),
        ],
        *[("r", "A", 1, 0.0, 0.02), ("r", "B", 1, 0.0, 0.012), ("r", "C", 1, 0.1, 0.1)],
    ],
    "majority_control": [
        *[("p", "A", 60, 80), ("p", "B", 0, 120), ("p", "C", 0, 30)],
        *[("A", "B", 120, 120), ("A", "C", 15, 30), ("x", "E", 11, 11)],
    ],
    "ultimate_parents": [
        ("A", "p", "p", 1),
        ("B", "A", "p", 2),
        ("C", None, "C", 0),
        ("D", None, "D", 0),
        ("E", "x", "x", 1),
    ],
    "ownership_cycles": [
        ("A", "A", 3, True),
        ("B", "A", 3, False),
        ("C", "A", 3, False),
    ],
    "corporate_groups": [
        ("A", "A", 3),
        ("B", "A", 3),
        ("C", "A", 3),
        ("D", "D", 1),
        ("E", "E", 1),
    ],
    "corporate_reach": [(owner, company) for owner in "ABC" for company in "ABCD"],
    "shortest_ownership_chains": [
        (chain[0], chain[-1], chain.count(">"), chain)
        for chain in "A>B A>C A>B>D B>C B>D B>C>A C>A C>A>B C>A>B>D".split()
    ],
}

_EXPECTED_ENTITIES = {
    "boardless_companies": [("company", *row) for row in TABLES["plain_companies"]],
    "scan_hierarchy": [
        *(("owner", "person", *row, None, None, True) for row in TABLES["persons"]),
        *(
            ("owner", "company", *row[:2], None, None, False)
            for row in TABLES["plain_companies"]
        ),
        *(("owner", "board_company", *row[:2], None, None, False) for row in _BOARDS),
        *(
            ("company", "company", *row, None, True)
            for row in TABLES["plain_companies"]
        ),
        *(("company", "board_company", *row[:3], None, False) for row in _BOARDS),
        *(("board", "board_company", *row, True) for row in _BOARDS),
    ],
    "build_hierarchy": [
        *((person, "person", name, None, None) for person, name in TABLES["persons"]),
        ("A", "board_company", "Axle", 100, "p,q,r"),
        ("B", "board_company", "Bolt", 200, "q,u"),
        ("C", "board_company", "Cog", 50, "s"),
        ("D", "company", "Axle", None, None),
        ("E", "company", "Echo", 10, None),
    ],
    "namesake_report": [
        *[("person", "p", "Pat", 2, "p"), ("person", "r", "Pat", 2, "p")],
        *[("company", "A", "Axle", 2, "A"), ("company", "D", "Axle", 2, "A")],
    ],
}

_EXPECTED_FEEDS = {
    "price_feed_upsert": [
        *[
            ("A", 4.0, 2, "updated"),
            ("B", 1.0, 4, "updated"),
            ("C", 8.0, 10, "inserted"),
        ],
        *[("D", 1.0, None, "kept"), ("Z", 4.0, None, "kept")],
    ],
    "append_filed_lots": [
        *[("q", 6, 2, 31, "B"), ("s", 1, 1, 10_000, "C")],
        *[("p", 5, 0, 61, None), ("r", 2, 0, 5, None), ("x", 1, 0, 11, None)],
        *[("A", 3, 0, 140, None), ("B", 2, 0, 22, None), ("C", 1, 0, 20, None)],
    ],
    "daily_closing_prices": [
        *[("A", _MONDAY, 4.0, 3, None), ("A", _TUESDAY, 4.0, 0, 0.0)],
        *[("B", _MONDAY, 0.5, 0, None), ("B", _TUESDAY, 1.0, 1, 1.0)],
        *[("D", _MONDAY, 1.0, 0, None), ("D", _TUESDAY, 1.0, 0, 0.0)],
        ("C", _TUESDAY, 8.0, 1, None),
    ],
    "net_worth_history": [
        *[("p", _MONDAY, 3, 244.0), ("q", _MONDAY, 2, 50.0)],
        *[
            ("p", _TUESDAY, 3, 244.0),
            ("q", _TUESDAY, 2, 60.0),
            ("r", _TUESDAY, 1, 40.0),
        ],
    ],
    "filing_values_as_of": [
        (1, "A", 1, 2, 4.0, 4.0),
        (2, "B", -3, None, 0.5, -1.5),
        (3, "C", 10_000, None, None, None),
    ],
    "stream_current_prices": [
        ("A", 4.0, make_timestamp(3), 2),
        ("B", 1.0, make_timestamp(4), 4),
        ("C", 8.0, make_timestamp(4, 11), 10),
    ],
    "stream_price_rejects": [
        (5, "Z", make_timestamp(5), "unknown_company"),
        (6, None, make_timestamp(5), "null_company"),
        (7, "A", make_timestamp(5), "null_price"),
        (8, "A", make_timestamp(5), "bad_price"),
        (9, "A", None, "null_time"),
    ],
    "stream_hourly_price_bars": [
        ("A", make_timestamp(3, 9), 1.0, 1.0, 1.0, 1.0, 1),
        ("A", make_timestamp(3, 10), 3.0, 4.0, 3.0, 4.0, 2),
        ("B", make_timestamp(4, 10), 1.0, 1.0, 1.0, 1.0, 1),
        ("C", make_timestamp(4, 11), 8.0, 8.0, 8.0, 8.0, 1),
    ],
    "stream_net_worth": [("p", 3, 244.0), ("q", 2, 60.0), ("r", 1, 40.0)],
    "stream_stake_alerts": [
        ("q", "A", 1, make_timestamp(3), 11),
        ("s", "C", 3, make_timestamp(4, 9), 10_000),
    ],
    "stream_insider_filings": [
        ("A", _MONDAY, 1, 1, 1, 0),
        ("B", _MONDAY, 1, 1, 0, 3),
        ("B", _TUESDAY, 1, 1, 7, 0),
    ],
}

_EXPECTED_LISTINGS = {
    "disclosure_bands": [
        *[("undisclosed", 0, 0), ("notifiable", 3, 0), ("substantial", 5, 1)],
        *[("significant", 10, 4), ("blocking", 25, 2), ("controlling", 50, 3)],
    ],
    "company_directory": [
        ("A", "Axle", 1e-4, 4),
        ("B", "Bolt", 2e-4, 2),
        ("E", "Echo", 1e-5, 0),
    ],
    "block_filings": [(3, "s", "C", 10_000, make_timestamp(4, 9))],
    "treasury_lots": [("A", 3, "A", 5)],
    "portfolio_breadths": [(1, 3), (2, 3), (3, 1)],
    "named_positions": [
        *[("Pat", "Axle", 30, 60.0)] * 2,
        ("Quinn", "Axle", 10, 20.0),
        ("Quinn", "Bolt", 20, 10.0),
    ],
    "top_up_filings": [(1, "q", "A", 1, 10), (6, "p", "Z", 2, 1)],
    "short_positions": [("p", 4, "Bolt", -5), ("q", 3, "Axle", -4)],
    "reciprocal_holdings": [("A", "C", 15, 20), ("C", "A", 20, 15)],
    "named_seats": [
        *[("A", 1, "p", "Pat"), ("A", 2, "p", "Pat")],
        *[("A", 3, "q", "Quinn"), ("B", 1, "q", "Quinn")],
    ],
    "investing_persons": [("p", "Pat"), ("q", "Quinn"), ("r", "Pat")],
    "quoted_companies": [("A", "Axle"), ("B", "Bolt"), ("C", "Cog")],
    "companies_with_blocks": [("A", 100), ("B", 200), ("C", 50), ("E", 10)],
    "unpriced_companies": [("C", "Cog"), ("E", "Echo")],
    "unknown_appointees": [("A", "u")],
    "fully_invested_boards": [("A", "Axle"), ("E", "Echo")],
    "long_share_totals": [
        ("A", 95),
        ("B", 140),
        ("C", 35),
        ("D", 7),
        ("E", 11),
        ("Z", 1),
    ],
    "largest_lots": [("A", 30), ("B", 120), ("C", 15), ("D", 7), ("E", 11), ("Z", 1)],
    "direct_percentages": _PERCENTAGES,
    "summed_direct_stakes": [(*pair, percent / 100) for *pair, percent in _PERCENTAGES],
    "large_direct_stakes": [
        *[("p", "A", 0.6), ("A", "B", 0.6), ("A", "C", 0.3)],
        *[("B", "C", 0.3), ("C", "A", 0.2), ("x", "E", 1.1)],
    ],
    "largest_lot_holders": [
        *[("p", 1, "A", 30), ("p", 2, "A", 30), ("A", 1, "B", 120), ("A", 2, "C", 15)],
        *[("B", 1, "C", 15), ("B", 2, "D", 7), ("x", 1, "E", 11), ("p", 5, "Z", 1)],
    ],
    "undeletable_company_ids": [(company,) for company in "ABCDEZ"],
    "directors_without_shares": [("u",)],
    "person_roles": [
        ("p", "director,owner"),
        ("q", "director,owner"),
        ("r", "owner"),
        ("s", ""),
    ],
    "industry_tags": [
        *((company, "mills") for company in "AABCZ"),
        *((company, "ships") for company in "ABD"),
        ("A", None),
    ],
    "portfolio_readability": [
        *[("p", 5, 1), ("q", 4, 0), ("r", 2, 0), ("x", 1, 0)],
        *[("A", 3, 0), ("B", 2, 0), ("C", 1, 0)],
    ],
    "raw_lot_fields": [*_LOT_TEXTS, ("p", 3, None, None)],
    "share_count_spellings": [
        *((str(shares), 2, shares) for shares in (5, 15, 20, 30)),
        *((str(shares), 1, shares) for shares in (-5, -4, 0, 1, 7, 10, 11, 120)),
    ],
    "market_caps": [("A", 200.0), ("B", 100.0)],
    "market_weights": [("A", 2 / 3), ("B", 1 / 3)],
    "filed_fractions": [(1, 0.01), (3, 200.0), (4, 0.035)],
}

# Row order is significant for these results.
SORTED_RESULTS = {
    "persons_by_name": [("p", "Pat"), ("r", "Pat"), ("q", "Quinn"), ("s", "ann")],
    "industry_directory": [
        *[("mills", "Axle"), ("mills", "Bolt"), ("mills", "Cog")],
        *[("ships", "Axle"), ("ships", "Axle"), ("ships", "Bolt")],
    ],
}

RESULTS = (
    _EXPECTED_HOLDINGS
    | _EXPECTED_BOARDS_AND_INDUSTRIES
    | _EXPECTED_CONTROL
    | _EXPECTED_ENTITIES
    | _EXPECTED_FEEDS
    | _EXPECTED_LISTINGS
    | SORTED_RESULTS
)
