"""Incrementally updated stakes and integrity audits must match a full recomputation."""

import pytest

from stakebook import NotSettledError
from stakebook.plain_sql import prepend_view_definitions
from stakebook.plans.control import refresh
from stakebook.plans.control.refresh import control_changes
from stakebook.plans.integrity import references
from stakebook.plans.integrity.references import integrity_changes
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    make_lot_json,
    read_latest_table,
    collect_rows,
    traffic,
    write_register,
)


def recompute_with_duckdb(folder: str, query: str) -> list[tuple]:
    with connect_duckdb(folder) as connection:
        return connection.sql(prepend_view_definitions(query)).fetchall()


def companies(ids: str, issued: int = 100) -> list[tuple]:
    return [(company_id, company_id, issued) for company_id in ids]


def test_incremental_stakes_match_full_recompute(spark, dirty_register, tmp_path):
    control_changes(spark, dirty_register, tmp_path)
    expected = recompute_with_duckdb(
        dirty_register, "FROM in_later_state(stakes) WHERE units > 0"
    )
    assert_same_rows(
        read_latest_table(spark, tmp_path, "stakes").drop("depth", "is_new"), expected
    )


def test_recomputes_only_affected_owners(spark, tmp_path, monkeypatch):
    persons = [
        (person_id, person_id) for person_id in ("sells", "above", "idle", "thin")
    ]
    unchanged_portfolios = [
        ("A", [make_lot_json("B", 1)]),
        ("B", [make_lot_json("A", 1)]),
        ("above", [make_lot_json("C", 50)]),
        ("idle", [make_lot_json("D", 30)]),
        ("thin", [make_lot_json("E", 60)]),
        ("heir", [make_lot_json("F", 20)]),
    ]
    before = write_register(
        tmp_path / "before",
        persons=persons,
        plain_companies=companies("ABCDEF"),
        portfolios=[
            *unchanged_portfolios,
            ("sells", [make_lot_json("A", 50)]),
            ("C", [make_lot_json("D", 40)]),
        ],
    )
    after = write_register(
        tmp_path / "after",
        persons=[*persons, ("heir", "Heir")],
        plain_companies=companies("ABCDF") + companies("E", issued=200),
        portfolios=[*unchanged_portfolios, ("C", [make_lot_json("D", 60)])],
    )
    output = tmp_path / "stakes"
    recomputed_owners = []
    original_close_stakes = refresh.close_stakes

    def spy_close_stakes(seed, hop):
        recomputed_owners.append(
            {owner for (owner,) in collect_rows(seed.select("owner_id"))}
        )
        return original_close_stakes(seed, hop)

    monkeypatch.setattr(refresh, "close_stakes", spy_close_stakes)
    assert_same_rows(
        control_changes(spark, before, output, after),
        [
            ("sells", "A", 50.005001, 0.0, "lost"),
            ("above", "D", 20.0, 30.0, "raised"),
            ("thin", "E", 60.0, 30.0, "lowered"),
            ("heir", "F", 0.0, 20.0, "gained"),
        ],
    )
    assert (
        read_latest_table(spark, output, "stakes")
        .filter("owner_id = 'sells'")
        .isEmpty()
    )

    # The next run reuses the stored stakes, and identical snapshots leave no owners to recompute.
    assert control_changes(spark, after, output, after).isEmpty()
    assert recomputed_owners[1:] == [{"above", "thin", "C"}, set()]


def test_non_converging_stakes_preserve_previous_version(spark, tmp_path):
    tables = {"persons": [("p", "Pat")], "plain_companies": companies("A")}
    portfolios = [("p", [make_lot_json("A", 50)])]
    before = write_register(tmp_path / "before", **tables, portfolios=portfolios)
    portfolios.append(("A", [make_lot_json("A", 10**9)]))
    after = write_register(tmp_path / "after", **tables, portfolios=portfolios)
    with pytest.raises(NotSettledError):
        control_changes(spark, before, tmp_path / "stakes", after)
    stakes_df = read_latest_table(spark, tmp_path / "stakes", "stakes")
    assert collect_rows(stakes_df) == [("p", "A", 50_000_000, 0, False)]


def test_incremental_audit_matches_full_recompute(spark, dirty_register, tmp_path):
    integrity_changes(spark, dirty_register, tmp_path)
    expected = recompute_with_duckdb(
        dirty_register, "FROM in_later_state(judged_references)"
    )
    assert_same_rows(
        read_latest_table(spark, tmp_path, "references"), [row[:3] for row in expected]
    )
    assert_same_rows(
        read_latest_table(spark, tmp_path, "dangling"),
        [row[:3] for row in expected if row[3]],
    )


def test_extracts_references_only_from_changed_rows(spark, tmp_path, monkeypatch):
    unchanged_portfolios = [
        (
            "p",
            [
                make_lot_json("gone", None),
                make_lot_json("comes", -1),
                make_lot_json("never", 1),
                "unreadable",
            ],
        )
    ]
    before = write_register(
        tmp_path / "before",
        persons=[("p", "Pat"), ("q", "Quinn"), ("r", "Ray")],
        plain_companies=[("gone", "Gone", 1), ("moves", "Moves", 1)],
        board_companies=[("B", "Bee", 1, ["q", None]), ("N", "En", 1, [None, None])],
        share_prices=[("gone", 1.0), ("moves", 1.0)],
        portfolios=[
            *unchanged_portfolios,
            ("r", [make_lot_json("never", 1), make_lot_json("moves", 1)]),
        ],
    )
    after = write_register(
        tmp_path / "after",
        persons=[("p", "Pat"), ("r", "Ray")],
        plain_companies=[("comes", "Comes", 1), ("q", "Now a company", 1)],
        board_companies=[
            ("B", "New", 2, ["q", None]),
            ("N", "En", 1, []),
            ("moves", "M", 1, []),
        ],
        share_prices=[("gone", 2.0), ("moves", 2.0)],
        company_industries=[("p", None)],
        portfolios=[
            *unchanged_portfolios,
            (
                "r",
                [
                    make_lot_json("moves", 5),
                    '{ "CompanyId" : "never" }',
                    make_lot_json("typo", 1),
                ],
            ),
        ],
    )
    scanned_keys = []
    original_references_in = references.references_in

    def spy_references_in(state):
        scanned_keys.append(
            {row_key for _, row_key, _ in collect_rows(original_references_in(state))}
        )
        return original_references_in(state)

    monkeypatch.setattr(references, "references_in", spy_references_in)
    expected_forward = [
        ("holding_company", "p", "gone", "broken", "target"),
        ("holding_company", "p", "comes", "mended", "target"),
        ("holding_company", "r", "typo", "broken", "reference"),
        ("price_company", "gone", "gone", "broken", "target"),
        ("industry_company", "p", "p", "broken", "reference"),
        ("board_persons", "B", "q", "broken", "target"),
        ("board_persons", "N", None, "mended", "reference"),
    ]
    assert_same_rows(
        integrity_changes(spark, before, tmp_path / "audit", after), expected_forward
    )
    opposite = {"broken": "mended", "mended": "broken"}
    expected_reverse = [
        (*reference, opposite[outcome], cause)
        for *reference, outcome, cause in expected_forward
    ]
    assert_same_rows(
        integrity_changes(spark, after, tmp_path / "audit", before), expected_reverse
    )
    # Here "p" is the new industry row. The reverse run starts from the incrementally updated audit.
    assert scanned_keys[1:] == [{"r", "p"}, {"r", "N"}]


def test_unaffected_references_are_looked_up_once(spark, tmp_path):
    owner_ids = [f"p{n}" for n in range(100)]
    company_ids = [f"C{n}" for n in range(200)]
    tables = {
        "persons": [(owner, "Name") for owner in owner_ids],
        "portfolios": [
            (owner, [make_lot_json(company, 1) for company in company_ids])
            for owner in owner_ids
        ],
    }
    company_rows = [(company, "Name", 1) for company in company_ids]
    before = write_register(tmp_path / "before", **tables, plain_companies=company_rows)
    after = write_register(
        tmp_path / "after", **tables, plain_companies=company_rows[1:]
    )
    reference_count = len(owner_ids) * len(company_ids)
    # Each version copies the references, and one more pass looks up their targets.
    for old, new, outcome, passes in [
        (before, after, "broken", 3),
        (after, before, "mended", 2),
    ]:
        with traffic(spark) as metrics:
            changes_df = integrity_changes(spark, old, tmp_path / "audit", new)
        assert reference_count <= metrics["read"] < (passes + 0.5) * reference_count
        assert_same_rows(
            changes_df,
            [
                ("holding_company", owner, "C0", outcome, "target")
                for owner in owner_ids
            ],
        )


def test_audit_handles_null_keys_and_duplicate_rows(spark, tmp_path):
    before = write_register(
        tmp_path / "before",
        persons=[("p", "Pat")] * 2,
        plain_companies=[("gone", "Gone", 1), (None, "No id", 1)],
        portfolios=[
            *[
                (
                    "p",
                    [
                        make_lot_json("gone", 1),
                        make_lot_json("comes", 1),
                        make_lot_json("never", 1),
                        make_lot_json("sold", 1),
                    ],
                )
            ]
            * 2,
            (None, [make_lot_json("gone", 1)]),
        ],
    )
    after = write_register(
        tmp_path / "after",
        persons=[("p", "Pat")] * 2,
        plain_companies=[("comes", "Comes", 1), ("sold", "Sold", 1)],
        portfolios=[
            *[
                (
                    "p",
                    [
                        make_lot_json("gone", 2),
                        make_lot_json("comes", 2),
                        make_lot_json("never", 2),
                        None,
                    ],
                )
            ]
            * 2,
            (None, [make_lot_json("gone", 1)]),
        ],
    )
    assert_same_rows(
        integrity_changes(spark, before, tmp_path / "audit", after),
        [
            ("holding_company", "p", "gone", "broken", "target"),
            ("holding_company", "p", "comes", "mended", "target"),
            ("holding_company", "p", "sold", "mended", "reference"),
            ("holding_company", None, "gone", "broken", "target"),
        ],
    )
    assert_same_rows(
        read_latest_table(spark, tmp_path / "audit", "dangling"),
        [
            ("holding_company", "p", "gone"),
            ("holding_company", "p", "never"),
            ("holding_company", None, "gone"),
            ("ownership_owner", None, None),
        ],
    )
