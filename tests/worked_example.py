"""Example register from FIXTURES.md (eight persons, nine companies) and its expected reports."""

from tests.support import make_lot_json

_LOTS = {
    "P1": {"C1": 20000, "C2": 20000, "C5": 800000},
    "P2": {"C5": 30000, "C8": 100000},
    "P3": {"C2": 30000, "C5": 40000, "C3": 500000},
    "P4": {"C7": 40000, "C4": 20000},
    "P5": {"C8": 90000, "C1": 50000, "C6": 50000, "C2": 70000},
    "P6": {"C8": -10000, "C9": -40000, "C3": 500000, "C2": 40000},
    "P7": {"C7": 80000, "C4": 30000, "C1": 30000, "C5": 300000, "C2": -9000},
    "P8": {"C2": 60000, "C6": -40000, "C9": -80000, "C8": 30000},
    "C1": {"C2": 10000, "C4": 20000, "C8": 30000},
    "C3": {"C9": -100000, "C4": 400000, "C8": 100000},
    "C4": {"C6": 5000},
    "C5": {"C6": 30000, "C7": 50000, "C1": 200000},
    "C8": {"C5": 20000, "C4": 30000},
}

# Fields: ID, name, issued shares, board members, share price, industries.
_COMPANIES = [
    ("C1", "QUE", 150000, ["P1", "P2", "P3"], 30, ["Software", "Accounting"]),
    ("C2", "RHC", 250000, ["P2", "P4", "P5"], 20, ["Accounting"]),
    ("C3", "Alf", 10000000, ["P6", "P7", "P2"], 700, ["Software", "Automotive"]),
    ("C4", "Elgog", 1000000, ["P6", "P7", "P5"], 400, ["Software", "Search"]),
    ("C5", "Tfos", 10000000, ["P3", "P4", "P5"], 300, ["Software", "Hardware"]),
    ("C6", "Ohay", 180000, ["P4", "P3", "P8"], 50, ["Search"]),
    ("C7", "Gnow", 150000, ["P4", "P1", "P3"], 300, ["Search"]),
    ("C8", "Elpa", 9000000, ["P4", "P1", "P8"], 300, ["Software", "Hardware"]),
    ("C9", "Ydex", 5000000, ["P6", "P1", "P8"], 100, ["Software", "Search"]),
]

TABLES = {
    "persons": [
        ("P1", "John Smyth"),
        ("P2", "Bill Doe"),
        ("P3", "Anne Smyle"),
        ("P4", "Bill Seth"),
        ("P5", "Steve Lamp"),
        ("P6", "May Serge"),
        ("P7", "Bill Public"),
        ("P8", "Muck Lain"),
    ],
    "board_companies": [company[:4] for company in _COMPANIES],
    "share_prices": [(company[0], float(company[4])) for company in _COMPANIES],
    "company_industries": [(company[0], company[5]) for company in _COMPANIES],
    "portfolios": [
        (owner, [make_lot_json(*lot) for lot in holdings.items()])
        for owner, holdings in _LOTS.items()
    ],
}

EXPECTED_REPORTS = {
    "insider_owned_companies": [
        (name,) for name in ("Alf", "Elgog", "Elpa", "Gnow", "QUE", "RHC", "Tfos")
    ],
    "net_worth": [
        ("Anne Smyle", 362_600_000.0),
        ("Bill Doe", 39_000_000.0),
        ("Bill Public", 126_900_000.0),
        ("Bill Seth", 20_000_000.0),
        ("John Smyth", 241_000_000.0),
        ("May Serge", 350_800_000.0),
        ("Muck Lain", 10_200_000.0),
        ("Steve Lamp", 32_400_000.0),
    ],
    "top_board_holders": [
        ("Alf", "May Serge"),
        ("Elgog", "Bill Public"),
        ("Elpa", "Muck Lain"),
        ("Gnow", "Bill Seth"),
        ("QUE", "John Smyth"),
        ("RHC", "Steve Lamp"),
        ("Tfos", "Anne Smyle"),
    ],
    "board_dominance": [("Elgog", "Ohay"), ("Elgog", "Tfos")],
    "control_percentage": [
        ("Anne Smyle", "RHC", 12.0213),
        ("Bill Public", "Gnow", 54.3334),
        ("Bill Public", "QUE", 24.0002),
        ("Bill Seth", "Gnow", 26.6667),
        ("John Smyth", "QUE", 24.0002),
        ("May Serge", "RHC", 16.0),
        ("Muck Lain", "RHC", 24.0),
        ("Steve Lamp", "Ohay", 27.7976),
        ("Steve Lamp", "QUE", 33.3363),
        ("Steve Lamp", "RHC", 29.3335),
    ],
}
