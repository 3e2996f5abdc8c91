"""Test register with many small shareholders and one person who controls two companies."""

from tests.support import make_lot_json

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

HOLDERS = [f"p{i}" for i in range(200)]
WIDELY_HELD = [f"c{i}" for i in range(100)]
LOT_COUNT = len(HOLDERS) * len(WIDELY_HELD)
TABLES = {
    "persons": [(person, person) for person in ("boss", *HOLDERS)],
    "plain_companies": [
        ("sub", "sub", 100),
        *((company, company, 10**6) for company in WIDELY_HELD),
    ],
    "board_companies": [("top", "top", 100, ["boss"])],
    "portfolios": [
        ("boss", [make_lot_json("top", 60), make_lot_json("c0", 1)]),
        ("top", [make_lot_json("sub", 60)]),
        *(
            (holder, [make_lot_json(company, 1) for company in WIDELY_HELD])
            for holder in HOLDERS
        ),
    ],
}
