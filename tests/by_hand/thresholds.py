"""Boundary test data with holdings exactly at a threshold, or one share above or below it."""

from tests.support import make_lot_json

TABLES = {
    "persons": [(person, person) for person in "pqrd"],
    "plain_companies": [
        (company, company, 100) for company in "HALF OVER MID END AT UNDER".split()
    ],
    "board_companies": [("BOARD", "Board", 100, ["d", "ghost"])],
    "portfolios": [
        (
            "p",
            [
                make_lot_json("HALF", 50),
                make_lot_json("OVER", 51),
                make_lot_json("BOARD", 25),
            ],
        ),
        ("OVER", [make_lot_json("MID", 60), make_lot_json("HALF", 10)]),
        ("MID", [make_lot_json("END", 60)]),
        (
            "q",
            [
                make_lot_json("AT", 5),
                make_lot_json("UNDER", 4),
                make_lot_json("UNDER", 4),
                make_lot_json("BOARD", 25),
            ],
        ),
        ("five", [make_lot_json(company, 1) for company in "abcde"]),
        ("six", [make_lot_json(company, 9) for company in "abcdeff"]),
        ("seven", [make_lot_json(company, 1) for company in "abcdefg"]),
        (
            "four",
            [
                *(make_lot_json(company, 1) for company in "abcd"),
                make_lot_json("e", -1),
            ],
        ),
    ],
}

RESULTS = {
    "beneficial_owners": [
        ("HALF", "p", "ownership", 55.1),
        ("OVER", "p", "ownership", 51.0),
        ("MID", "p", "ownership", 30.6),
        ("END", "p", "control", None),
        ("BOARD", "d", "board", None),
        ("AT", None, "none", None),
        ("UNDER", None, "none", None),
    ],
    "ultimate_parents": [
        *((company, None, company, 0) for company in ("HALF", "AT", "UNDER", "BOARD")),
        *[("OVER", "p", "p", 1), ("MID", "OVER", "p", 2), ("END", "MID", "p", 3)],
    ],
    "corporate_groups": [
        *((company, company, 1) for company in ("HALF", "AT", "UNDER", "BOARD")),
        *((company, "END", 3) for company in ("OVER", "MID", "END")),
    ],
    "companies_with_blocks": [
        (company, 100) for company in "HALF OVER MID END AT BOARD".split()
    ],
    "similar_portfolios": [("five", "six", 5, 5 / 6), ("seven", "six", 6, 6 / 7)],
}
