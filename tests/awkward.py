"""Edge-case rows for every rule. All names and malformed strings are synthetic test data."""

from math import inf, nan

from tests.support import make_timestamp, make_lot_json, make_request

# U+FF21 sorts before U+1F600 by code point, but after it in UTF-16.
_WIDE, _EMOJI = "_Ａ", "_\U0001f600"

_EDGE_CASE_ELEMENTS = [
    None,
    "",
    "null",
    "[]",
    '[{"CompanyId": "_A", "SharesOwned": 1}]',
    "{'CompanyId': '_A', 'SharesOwned': 1}",
    '{"CompanyId": "_A", "SharesOwned": 1} trailing',
    '{"CompanyId": "_A", "SharesOwned": 1,}',
    '{"CompanyId": "_A", "SharesOwned": NaN}',
    '{"CompanyId": "_A", "SharesOwned": 007}',
    '{"CompanyId": "_A", "SharesOwned": 2.5}',
    '{"CompanyId": "_A", "SharesOwned": true}',
    '{"CompanyId": "_A", "SharesOwned": 1000000000000000000}',
    '{"CompanyId": "_A", "SharesOwned": " +007 "}',
    '{"CompanyId": "_A", "SharesOwned": 5, "SharesOwned": null}',
    '{"CompanyId": "_A", "CompanyId": "_B", "SharesOwned": 3}',
    '{"Company\\u0049d": "\\u005fB", "SharesOwned": "4", "Note": null, "": 1}',
    '{"CompanyId": 12345, "SharesOwned": 60}',
    '{"companyid": "_A", "SharesOwned": 1}',
]

EDGE_CASE_ROWS = {
    "persons": [
        ("_p", "Pat Twin"),
        ("_q", "Pat Twin"),
        ("_r", " pat  twin"),
        ("_s", "Ünï, 名前 "),
        ("_both", "Person And Company"),
        ("_longid", "Long Id"),
        ("_n", "n" * 51),
        ("_" + "\U0001f600" * 4, "\U0001f600" * 50),
    ],
    "plain_companies": [
        ("_A", "Stale Row", 7),
        ("_P", "No Board", 100),
        ("_zero", "Nothing Issued", 0),
        ("_neg", "Less Than Nothing", -5),
        ("12345", "Numeric Id", 100),
        ("_like", "Like Size", 1000),
        ("_near", "Near Size", 2001),
        ("_huge", "Very Many Shares", 9_000_000_000_000_000_000),
        (_WIDE, "Wide Id", 100),
        (_EMOJI, "Emoji Id", 100),
    ],
    "board_companies": [
        ("_A", "Alpha", 100, ["_p", "_p", "_q", None, "_who", "_B"]),
        ("_B", "Beta", 100, ["_q", "_both"]),
        ("_C", "Beta", 101, ["_r", "_longid"]),
        ("_null", "Unknown Issue", None, ["_p"]),
        ("_none", "Empty Board", 100, []),
        ("_both", "Company And Person", 100, ["_s"]),
    ],
    "share_prices": [
        ("_A", 0.125),
        ("_B", 2.675),
        ("_C", 0.0),
        ("_P", -3.5),
        ("_null", nan),
        ("_none", inf),
        ("_gone", 4.0),
        ("_like", 2.0),
        ("_near", 1.0),
        ("_p", 1.0),
    ],
    "company_industries": [
        ("_A", ["_x", "_x", None, "_y"]),
        ("_B", ["_y", "_x"]),
        ("_C", ["_x", "_X"]),
        ("_P", ["_x", "i" * 51]),
        ("_both", ["_y"]),
        ("_null", None),
        ("_none", [None]),
        ("_neg", ["_only"]),
        ("_gone", ["_x"]),
        ("_q", []),
    ],
    "portfolios": [
        (
            "_p",
            [
                make_lot_json("_A", 30),
                make_lot_json("_A", 30),
                make_lot_json("_A", -9),
                make_lot_json("_B", 6),
                make_lot_json("_gone", 2),
            ],
        ),
        (
            "_q",
            [
                make_lot_json("_A", 30),
                make_lot_json("_B", 5),
                make_lot_json("_C", 51),
                make_lot_json("_P", 10),
                make_lot_json("_zero", 1),
            ],
        ),
        (
            "_r",
            [make_lot_json("_C", 101), make_lot_json("_huge", 999_999_999_999_999_999)],
        ),
        (
            "_s",
            [
                make_lot_json("_null", 1),
                make_lot_json("_none", 1),
                make_lot_json("_both", 0),
                make_lot_json("_both", None),
            ],
        ),
        (
            "_who",
            [make_lot_json("_A", 30), make_lot_json("_p", 1), *_EDGE_CASE_ELEMENTS],
        ),
        ("_n", []),
        (
            "_A",
            [
                make_lot_json("_A", 50),
                make_lot_json("_B", 45),
                make_lot_json(_WIDE, 30),
                make_lot_json(_EMOJI, 30),
            ],
        ),
        (
            "_B",
            [
                make_lot_json("_A", 30),
                make_lot_json("_both", 60),
                make_lot_json("_null", 5),
            ],
        ),
        ("_both", [make_lot_json("_B", 55), make_lot_json("_P", 11)]),
        ("_null", [make_lot_json("_A", 1)]),
        ("_huge", [make_lot_json("_P", 33)]),
        (_WIDE, [make_lot_json("_P", 51)]),
        (_EMOJI, [make_lot_json("_P", 51)]),
    ],
    "write_requests": [
        make_request(
            -1,
            -1,
            "insert",
            "persons",
            "_new",
            entity_name="Mixed Targets",
            num_shares=-1,
        ),
        make_request(
            -2, -1, "insert", "plain_companies", "_new2", entity_name="Mixed Targets"
        ),
        make_request(-3, -2, "upsert", "persons", "_new3", entity_name="Unknown Op"),
        make_request(-4, -3, "insert", "nowhere", None),
        make_request(
            -5, -4, "insert", "board_companies", "_new", entity_name="", person_ids=[]
        ),
        make_request(
            -6,
            -5,
            "insert",
            "board_companies",
            "_D",
            entity_name="D",
            person_ids=["_longid"],
        ),
        make_request(-7, -6, "update", "persons", "_longid", entity_name="Still Long"),
        make_request(-8, -7, "update", "share_prices", "_A", share_price=-inf),
        make_request(-8, -7, "update", "share_prices", "_A", share_price=-inf),
        make_request(-9, -8, "update", "share_prices", "_B", share_price=1.5),
        make_request(-10, -8, "update", "share_prices", "_B", share_price=2.5),
        make_request(-11, -8, "update", "share_prices", "_nope", share_price=-0.0),
        make_request(-12, -9, "update", "company_industries", "_A"),
        make_request(
            -13,
            -10,
            "update",
            "portfolios",
            "_p",
            company_wise_shares=_EDGE_CASE_ELEMENTS,
        ),
        make_request(-14, -11, "update", "portfolios", "_q", company_wise_shares=[]),
        make_request(
            -15,
            -12,
            "insert",
            "portfolios",
            "_P",
            company_wise_shares=[make_lot_json("_A", None)],
        ),
        make_request(-16, -13, "delete", "plain_companies", "_zero"),
        make_request(-17, -14, "delete", "plain_companies", "_zero"),
        make_request(-18, -14, "delete", "plain_companies", "_A"),
        make_request(-19, -15, "delete", "board_companies", None),
        make_request(
            -20,
            -16,
            "insert",
            "company_industries",
            "_zero",
            industry_names=[None, None],
        ),
        make_request(-21, -16, "insert", "share_prices", "_nope", share_price=1.0),
        make_request(-22, -17, "insert", "share_prices", "_zero", share_price=nan),
    ],
    "price_updates": [
        (-1, "_A", 1.0, make_timestamp(3)),
        (-1, "_A", 1.0, make_timestamp(3)),
        (-2, "_A", 2.0, make_timestamp(3)),
        (-3, "_A", 3.0, make_timestamp(3, 11)),
        # Falls in the US spring-forward DST gap, on a day with no other quote.
        (-4, "_C", 4.0, make_timestamp(9, 2, 30)),
        (-5, "_zero", 5.0, make_timestamp(5)),
        (-6, "_gone", 6.0, make_timestamp(1)),
        (-7, " _A", nan, None),
        (-8, "_A", nan, make_timestamp(14)),
        (-9, "_A", 1.0, None),
        (-10, None, None, None),
    ],
    "lot_filings": [
        (-1, "_p", "_B", 4, make_timestamp(3)),
        (-2, "_p", "_B", 1, make_timestamp(4)),
        (-2, "_p", "_B", 1, make_timestamp(4)),
        (-3, "_p", "_A", -7, make_timestamp(3)),
        (-4, "_who", "_A", 0, make_timestamp(3)),
        (-5, "_C", "_A", 11, make_timestamp(3, 9)),
        (-6, "_longid", "_zero", 5, make_timestamp(4)),
        (-7, "_q", "_p", 5, make_timestamp(4)),
        (-8, "_q", "_A", None, make_timestamp(4)),
        (-9, None, None, None, None),
    ],
    "board_appointments": [
        ("_P", "_p"),
        ("_P", "_p"),
        ("_A", "_q"),
        ("_none", "_B"),
        ("_gone", "_p"),
        (None, None),
    ],
}
