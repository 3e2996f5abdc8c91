"""Register tables and write requests that violate every constraint, with the expected results."""

from math import nan

from tests.support import make_lot_json, make_request

_PERSONS = "persons"
_PLAIN = "plain_companies"
_BOARDS = "board_companies"
_PRICES = "share_prices"
_INDUSTRIES = "company_industries"
_PORTFOLIOS = "portfolios"
_NO_COMPANY = '{"SharesOwned": 1}'
_LONG_NAME = "n" * 51

_INSERTS = [
    *[make_request(1, 1, "insert", _PERSONS, "a", entity_name="Ann")] * 2,
    make_request(2, 2, "insert", _PLAIN, "K", entity_name="Kay"),
    make_request(
        3, 3, "insert", _BOARDS, "L", entity_name="El", num_shares=7, person_ids=["p"]
    ),
    make_request(4, 4, "insert", _PERSONS, "b", entity_name="Bea"),
    make_request(5, 4, "insert", _PERSONS, "c"),
    make_request(6, 5, "insert", _PLAIN, "b", entity_name="Second claim", num_shares=1),
    make_request(7, 6, "insert", _PERSONS, "Y", entity_name="Taken"),
    make_request(
        8, 7, "insert", _BOARDS, "M", entity_name="Em", num_shares=-1, person_ids=["a"]
    ),
    make_request(9, 8, "insert", _PERSONS, None, entity_name=_LONG_NAME),
    make_request(10, 10, "insert", _PRICES, "N", share_price=3.0),
    make_request(11, 11, "insert", _PRICES, "X", share_price=4.0),
    make_request(12, 12, "insert", _PRICES, "K", share_price=1.0),
    make_request(13, 13, "insert", _PRICES, "F", share_price=0.0),
    make_request(14, 14, "insert", _INDUSTRIES, "Y", industry_names=["a", None, "a"]),
    make_request(15, 15, "insert", _INDUSTRIES, "F"),
    make_request(16, 16, "insert", _INDUSTRIES, "p", industry_names=[]),
    make_request(
        17,
        17,
        "insert",
        _PORTFOLIOS,
        "Y",
        company_wise_shares=[make_lot_json("X", 2), make_lot_json("N", -9)],
    ),
    make_request(
        18, 18, "insert", _PORTFOLIOS, "F", company_wise_shares=[make_lot_json("K", 1)]
    ),
    make_request(19, 19, "insert", _PORTFOLIOS, "a"),
]
_UPDATES = [
    make_request(20, 20, "update", _PERSONS, "p", entity_name="Patricia"),
    make_request(21, 21, "update", _PERSONS, "p", entity_name="Pat II"),
    make_request(22, 21, "update", _PERSONS, "nobody"),
    make_request(23, 22, "update", _PERSONS, "toolong", entity_name="Renamed"),
    make_request(
        24, 23, "update", _BOARDS, "Y", entity_name="Why Not", person_ids=["toolong"]
    ),
    make_request(25, 24, "update", _PLAIN, "X", entity_name="Ex II"),
    make_request(26, 25, "update", _PRICES, "X", share_price=6.0),
    make_request(27, 25, "update", _PRICES, "X", share_price=7.0),
    make_request(28, 26, "update", _PRICES, "Y", share_price=1.0),
    make_request(29, 26, "update", _PRICES, "p", share_price=9.0),
    make_request(30, 27, "update", _INDUSTRIES, "X"),
    make_request(31, 28, "update", _INDUSTRIES, "gone", industry_names=["x"]),
    make_request(32, 29, "update", _PORTFOLIOS, "p", company_wise_shares=[]),
    make_request(33, 30, "update", _PORTFOLIOS, "X", company_wise_shares=[None]),
]
_DELETES = [
    make_request(34, 31, "delete", _PLAIN, "F"),
    make_request(35, 31, "delete", _PLAIN, "N"),
    make_request(36, 32, "delete", _PLAIN, "G"),
    make_request(37, 32, "delete", _BOARDS, "X"),
]

TABLES = {
    _PERSONS: [("p", "Pat"), ("toolong", "Long Id"), ("X", "Also a company")],
    _PLAIN: [("X", "Ex", 100), ("N", "Nil", 0), ("F", "Free", 5), ("G", "Gone", 5)],
    _BOARDS: [("Y", "Why", None, ["p", None, "N", "u", "toolong"])],
    _PRICES: [("X", 2.0), ("p", 1.0), ("Y", nan)],
    _INDUSTRIES: [("X", ["mills"]), ("gone", None), ("N", [_LONG_NAME])],
    _PORTFOLIOS: [
        (
            "p",
            [
                make_lot_json("X", 5),
                "junk",
                _NO_COMPANY,
                make_lot_json("X", 1.5),
                make_lot_json("p", 1),
                make_lot_json("gone", 2),
            ],
        ),
        ("u", []),
        ("X", [make_lot_json("Y", 3)]),
    ],
    "write_requests": _INSERTS + _UPDATES + _DELETES,
}

_UNTOUCHED_ENTITIES = [
    (_PERSONS, "toolong", "Long Id", None, None, None),
    (_PERSONS, "X", "Also a company", None, None, None),
    (_PLAIN, "N", "Nil", 0, None, None),
    (_PLAIN, "F", "Free", 5, None, None),
    (_PLAIN, "G", "Gone", 5, None, None),
    (_BOARDS, "Y", "Why", None, 5, None),
]

_EXPECTED_AUDITS = {
    "check_primary_key": [
        ("entities", "X", 2, 0),
        ("entities", "Y", 1, 1),
        ("entities", "b", 0, 2),
        ("entities", None, 0, 1),
        (_PRICES, "X", 1, 1),
    ],
    "check_not_null": [
        (5, "entity_name", _PERSONS, "c"),
        (19, "company_wise_shares", _PORTFOLIOS, "a"),
        (22, "entity_name", _PERSONS, "nobody"),
    ],
    "check_positive": [
        (_PLAIN, None, "N", "num_shares", "zero"),
        (_PRICES, None, "Y", "share_price", "not_finite"),
        (_BOARDS, 8, "M", "num_shares", "negative"),
        (_PRICES, 13, "F", "share_price", "zero"),
    ],
    "check_max_length": [
        (_PERSONS, None, "toolong", "id", None, 7),
        (_BOARDS, None, "Y", "seat", 5, 7),
        (_INDUSTRIES, None, "N", "industry", 1, 51),
        (_PERSONS, 9, None, "name", None, 51),
        (_PERSONS, 22, "nobody", "id", None, 6),
        (_PERSONS, 23, "toolong", "id", None, 7),
        (_BOARDS, 24, "Y", "seat", 1, 7),
    ],
    "check_price_company": [
        (None, "p", "person"),
        (12, "K", "unknown"),
        (29, "p", "person"),
    ],
    "check_industry_company": [
        (None, "gone", "unknown"),
        (16, "p", "person"),
        (31, "gone", "unknown"),
    ],
    "check_board_persons": [
        (None, "Y", 2, None, "null"),
        (None, "Y", 3, "N", "company"),
        (None, "Y", 4, "u", "unknown"),
        (8, "M", 1, "a", "unknown"),
    ],
    "check_ownership_owner": [(None, "u", 0), (19, "a", None)],
    "check_holding_company": [
        (None, "p", 5, "p", "person"),
        (None, "p", 6, "gone", "unknown"),
        (18, "F", 1, "K", "unknown"),
    ],
    "check_lot_format": [
        (None, "p", 2, "junk", "not_object"),
        (None, "p", 3, _NO_COMPANY, "no_company"),
        (None, "p", 4, make_lot_json("X", 1.5), "bad_shares"),
        (33, "X", 1, None, "not_object"),
    ],
    "check_delete_blockers": [
        ("F", False, False, False, False, 0),
        ("G", False, False, False, False, 0),
        ("N", False, True, True, False, 0),
        ("X", True, True, True, True, 1),
    ],
    "integrity_summary": [
        (_PERSONS, "primary_key", 1, "X"),
        (_PERSONS, "max_length", 1, "toolong"),
        (_PLAIN, "primary_key", 1, "X"),
        (_PLAIN, "positive", 1, "N"),
        (_BOARDS, "max_length", 1, "Y"),
        (_BOARDS, "board_persons", 1, "Y"),
        (_PRICES, "price_company", 1, "p"),
        (_PRICES, "positive", 1, "Y"),
        (_INDUSTRIES, "industry_company", 1, "gone"),
        (_INDUSTRIES, "max_length", 1, "N"),
        (_PORTFOLIOS, "lot_format", 1, "p"),
        (_PORTFOLIOS, "holding_company", 1, "p"),
        (_PORTFOLIOS, "ownership_owner", 1, "u"),
    ],
    "stream_write_validation": [
        *(
            (n, 1, 0, None, True)
            for n in (1, 2, 3, 5, 6, 10, 11, 14, 15, 17, 20, 24, 27, 29)
        ),
        *((n, 1, 1, n, False) for n in (12, 13, 16, 18, 19)),
        *((n, 1, 1, n + 1, False) for n in (7, 8, 22, 23)),
        *((n, 1, 1, n + 3, False) for n in (28, 30)),
        *[(4, 2, 1, 5, False), (21, 2, 1, 22, False), (26, 2, 1, 29, False)],
        (25, 2, 0, None, True),
    ],
}

_EXPECTED_WRITES = {
    "validated_insert": [
        *[(_PERSONS, 4, 1), (_PLAIN, 5, 1), (_BOARDS, 2, 1)],
        *[(_PRICES, 4, 1), (_INDUSTRIES, 5, 2), (_PORTFOLIOS, 4, 1)],
    ],
    "validated_insert_entities": [
        *_UNTOUCHED_ENTITIES,
        (_PERSONS, "p", "Pat", None, None, None),
        (_PLAIN, "X", "Ex", 100, None, None),
        (_PERSONS, "a", "Ann", None, None, 1),
        (_PLAIN, "K", "Kay", None, None, 2),
        (_BOARDS, "L", "El", 7, 1, 3),
    ],
    "validated_insert_prices": [
        *[("X", 2.0, None), ("p", 1.0, None), ("Y", nan, None)],
        ("N", 3.0, 10),
    ],
    "validated_insert_industries": [
        *[
            ("X", 1, "mills", None),
            ("gone", None, None, None),
            ("N", 1, _LONG_NAME, None),
        ],
        *[("Y", 3, "a|a", 14), ("F", None, None, 15)],
    ],
    "validated_insert_portfolios": [
        *[("p", 6, 8, None), ("u", 0, 0, None), ("X", 1, 3, None)],
        ("Y", 2, 2, 17),
    ],
    "validated_update": [
        *[(_PERSONS, 3, 1), (_PLAIN, 4, 1), (_BOARDS, 1, 0)],
        *[(_PRICES, 3, 1), (_INDUSTRIES, 3, 1), (_PORTFOLIOS, 3, 1)],
    ],
    "validated_update_entities": [
        *_UNTOUCHED_ENTITIES,
        (_PERSONS, "p", "Pat II", None, None, 21),
        (_PLAIN, "X", "Ex II", None, None, 24),
    ],
    "validated_update_prices": [("X", 7.0, 25), ("p", 1.0, None), ("Y", nan, None)],
    "validated_update_industries": [
        ("X", None, None, 27),
        ("gone", None, None, None),
        ("N", 1, _LONG_NAME, None),
    ],
    "validated_update_portfolios": [
        ("p", 0, 0, 29),
        ("u", 0, 0, None),
        ("X", 1, 3, None),
    ],
    "guarded_delete": [
        *[(_PLAIN, "F", "refused"), (_PLAIN, "N", "refused"), (_PLAIN, "G", "deleted")],
        *[(_PLAIN, "X", "untouched"), (_BOARDS, "Y", "untouched")],
    ],
}

RESULTS = _EXPECTED_AUDITS | _EXPECTED_WRITES
