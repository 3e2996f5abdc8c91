"""Tests for register maintenance: incremental loads, repairs, snapshot diffs and price outliers."""

import random
from collections import defaultdict
from statistics import median

from stakebook import Register
from stakebook.plain_sql import prepend_view_definitions
from stakebook.plans.control.refresh import control_refresh
from stakebook.plans.integrity.audits import integrity_summary
from stakebook.plans.market.history import filing_values_as_of
from stakebook.plans.market.spikes import price_spikes
from stakebook.plans.writes.batches import guarded_delete, validated_insert_entities
from stakebook.plans.writes.changes import register_changes, snapshot_changes
from stakebook.plans.writes.merges import append_filed_lots, price_feed_upsert
from stakebook.plans.writes.repair import register_repair
from stakebook.plans.writes.replay import write_log_replay
from stakebook.sources.schemas import COLUMNS, STORED_TABLES
from stakebook.streaming.filings import stream_stake_alerts
from tests.serial_replay import SerialRegister
from tests.support import (
    assert_same_rows,
    make_timestamp,
    connect_duckdb,
    make_lot_json,
    read_latest_table,
    read_lot,
    read_table,
    make_request,
    collect_rows,
    write_register,
    write_table,
)


def test_redelivered_filing_is_applied_once(spark, tmp_path):
    initial_filings = [(1, "p", "X", 6, make_timestamp(3))]
    source_dir = write_register(
        tmp_path / "in",
        persons=[("p", "Pat")],
        plain_companies=[("X", "Ex", 100)],
        lot_filings=initial_filings,
    )
    feeds_dir = write_register(
        tmp_path / "grown",
        lot_filings=[*initial_filings, (2, "p", "X", 5, make_timestamp(4))] * 2,
    )
    append_filed_lots(spark, source_dir, tmp_path / "filed")
    price_feed_upsert(
        spark, Register.read(spark, tmp_path / "filed", source_dir), tmp_path / "priced"
    )

    next_day_register = Register.read(spark, tmp_path / "priced", feeds_dir)
    assert collect_rows(stream_stake_alerts(spark, next_day_register)) == [
        ("p", "X", 2, make_timestamp(4), 11)
    ]
    assert collect_rows(
        append_filed_lots(spark, next_day_register, tmp_path / "out")
    ) == [("p", 2, 1, 11, "X")]
    final_register = Register.read(spark, tmp_path / "out", feeds_dir)
    assert final_register.pending("lot_filings").isEmpty()
    assert sorted(
        row.filing_id for row in filing_values_as_of(spark, final_register).collect()
    ) == [1, 2]


def test_incremental_stake_refresh_matches_full_recompute(spark, tmp_path):
    entities = {
        "persons": [("p", "Pat")],
        "plain_companies": [(id_, id_, 100) for id_ in "XYZ"],
    }
    day1_filings = [
        (1, "X", "Y", 50, make_timestamp(3)),
        (2, "p", "Z", -5, make_timestamp(3)),
    ]
    day2_filings = [
        (3, "Y", "Z", 80, make_timestamp(4)),
        (4, "p", "Y", 1, make_timestamp(4)),
    ]
    source_dir = write_register(
        tmp_path / "in",
        **entities,
        portfolios=[("p", [make_lot_json("X", 40)])],
        lot_filings=day1_filings,
    )
    stakes_dir = tmp_path / "stakes"
    assert collect_rows(control_refresh(spark, source_dir, stakes_dir)) == [
        ("p", "Y", 0.0, 20.0, "gained")
    ]
    append_filed_lots(spark, source_dir, tmp_path / "filed")

    feeds_dir = write_register(
        tmp_path / "feeds", lot_filings=day1_filings + day2_filings
    )
    assert_same_rows(
        control_refresh(
            spark, Register.read(spark, tmp_path / "filed", feeds_dir), stakes_dir
        ),
        [("p", "Y", 20.0, 21.0, "raised"), ("p", "Z", 0.0, 16.8, "gained")],
    )
    assert len(list(stakes_dir.glob("version-*"))) == 3

    final_portfolios = [
        ("p", [make_lot_json("X", 40), make_lot_json("Y", 1)]),
        ("X", [make_lot_json("Y", 50)]),
        ("Y", [make_lot_json("Z", 80)]),
    ]
    with connect_duckdb(
        write_register(tmp_path / "whole", **entities, portfolios=final_portfolios)
    ) as conn:
        expected = conn.sql(prepend_view_definitions("SELECT * FROM stakes")).fetchall()
    assert_same_rows(
        read_latest_table(spark, stakes_dir, "stakes").drop("depth", "is_new"), expected
    )


def test_redelivered_quotes_do_not_overwrite_later_corrections(spark, tmp_path):
    initial_quotes = [
        (update_id, company, 500.0, make_timestamp(3))
        for update_id, company in enumerate("XYZ")
    ]
    source_dir = write_register(
        tmp_path / "in",
        plain_companies=[(id_, id_, 100) for id_ in "XYZ"],
        price_updates=initial_quotes,
        write_requests=[
            make_request(1, 1, "update", "share_prices", "X", share_price=5.0),
            make_request(2, 2, "delete", "share_prices", "Y"),
        ],
    )
    price_feed_upsert(spark, source_dir, tmp_path / "priced")
    write_log_replay(
        spark,
        Register.read(spark, tmp_path / "priced", source_dir),
        tmp_path / "edited",
    )
    feeds_dir = write_register(
        tmp_path / "grown",
        price_updates=[*initial_quotes, (9, "Z", 6.0, make_timestamp(4))],
    )
    assert_same_rows(
        price_feed_upsert(spark, Register.read(spark, tmp_path / "edited", feeds_dir)),
        [("X", 5.0, None, "kept"), ("Z", 6.0, 9, "updated")],
    )


def test_redelivered_insert_does_not_restore_deleted_company(spark, tmp_path):
    requests = [
        make_request(1, 1, "insert", "plain_companies", "X", entity_name="Ex"),
        make_request(2, 2, "delete", "plain_companies", "X"),
    ]
    state_dir = feeds_dir = write_register(tmp_path / "in", write_requests=requests)
    company_counts = []
    for day, job in enumerate([validated_insert_entities, guarded_delete] * 2):
        job(spark, Register.read(spark, state_dir, feeds_dir), tmp_path / str(day))
        state_dir = tmp_path / str(day)
        company_counts.append(Register.read(spark, state_dir).company_ids().count())
    assert company_counts == [1, 0, 0, 0]


def test_late_rows_of_rejected_statement_are_also_rejected(spark, tmp_path):
    missing_name_request = make_request(1, 1, "insert", "persons", "p")
    later_requests = [
        make_request(2, 1, "insert", "persons", "q", entity_name="Straggler"),
        make_request(3, 2, "insert", "persons", "r", entity_name="Fine"),
    ]
    source_dir = write_register(tmp_path / "in", write_requests=[missing_name_request])
    feeds_dir = write_register(
        tmp_path / "grown", write_requests=[missing_name_request, *later_requests]
    )
    validated_insert_entities(spark, source_dir, tmp_path / "a")
    validated_insert_entities(
        spark, Register.read(spark, tmp_path / "a", feeds_dir), tmp_path / "b"
    )
    assert collect_rows(Register.read(spark, tmp_path / "b").persons) == [("r", "Fine")]
    rejected_df = read_latest_table(spark, tmp_path / "b", "rejected")
    assert collect_rows(rejected_df.select("request_id", "reason")) == [
        (2, "late_rows")
    ]


def test_replay_resumes_after_last_processed_request(spark, tmp_path):
    initial_requests = [
        make_request(1, 1, "insert", "share_prices", "X", share_price=1.0),
        make_request(2, 2, "insert", "plain_companies", "X", entity_name="Ex"),
    ]
    later_requests = [
        make_request(3, 2, "insert", "plain_companies", "Y", entity_name="Straggler"),
        make_request(4, 3, "insert", "share_prices", "X", share_price=2.0),
    ]
    source_dir = write_register(tmp_path / "in", write_requests=initial_requests)
    assert_same_rows(
        write_log_replay(spark, source_dir, tmp_path / "a"),
        [(1, False, 0), (2, True, 1)],
    )

    feeds_dir = write_register(
        tmp_path / "grown", write_requests=initial_requests + later_requests
    )
    results_df = write_log_replay(
        spark, Register.read(spark, tmp_path / "a", feeds_dir), tmp_path / "b"
    )
    assert_same_rows(results_df, [(2, False, 0), (3, True, 1)])
    assert collect_rows(read_latest_table(spark, tmp_path / "b", "rejected")) == [
        (2, "late_rows", None)
    ]
    changes_df = register_changes(spark, tmp_path / "a", tmp_path / "b")
    assert collect_rows(changes_df) == [("share_prices", "X", "added", None)]
    assert collect_rows(Register.read(spark, tmp_path / "b").prices) == [("X", 2.0)]


def test_dry_run_diff_matches_serial_replay(spark, dirty_register):
    replayed_tables = SerialRegister(dirty_register).tables
    expected = []
    for table in STORED_TABLES:
        old_rows, new_rows = {
            row[0]: row for row in read_table(dirty_register, table)
        }, replayed_tables[table]
        expected += [
            (table, key, "added", None) for key in new_rows.keys() - old_rows.keys()
        ]
        expected += [
            (table, key, "removed", None) for key in old_rows.keys() - new_rows.keys()
        ]
        for key in old_rows.keys() & new_rows.keys():
            column_values = zip(COLUMNS[table], old_rows[key], new_rows[key])
            if changed_columns := [
                name for name, old, new in column_values if repr(old) != repr(new)
            ]:
                expected.append((table, key, "changed", ",".join(changed_columns)))
    assert {row[2] for row in expected} == {"added", "removed", "changed"}
    assert_same_rows(register_changes(spark, dirty_register), expected)


def test_diff_detects_array_changes_and_skips_shared_tables(spark, tmp_path):
    arrays = [None, [], [None], ["a"], ["a", None], ["a", "b"], ["b", "a"], ["a,b"]]
    cases = {
        f"{m}-{n}": (old, new)
        for m, old in enumerate(arrays)
        for n, new in enumerate(arrays)
    }
    before_dir, after_dir = (
        write_register(
            tmp_path / str(side),
            company_industries=[(key, case[side]) for key, case in cases.items()],
        )
        for side in (0, 1)
    )
    industries_df = Register.read(spark, after_dir).table("company_industries")
    updated_register = Register.read(spark, before_dir).with_tables(
        company_industries=industries_df
    )
    changes_df = register_changes(spark, before_dir, updated_register)
    assert_same_rows(
        changes_df.select("row_key"), [(k,) for k, (a, b) in cases.items() if a != b]
    )
    assert all("company_industries" in path for path in changes_df.inputFiles())


def test_snapshot_diff_reads_later_snapshot_from_same_directory(spark, tmp_path):
    register_dir = write_register(
        tmp_path, persons=[("p", "Pat"), ("q", "Quinn"), ("r", "Ray")]
    )
    later_snapshot = {
        "persons": [("p", "PAT"), ("r", "Ray")],
        "share_prices": [("X", 1.0)],
    }
    for table in STORED_TABLES:
        write_table(
            tmp_path / f"later_{table}.parquet", table, later_snapshot.get(table, [])
        )
    assert_same_rows(
        snapshot_changes(spark, register_dir),
        [
            ("persons", "p", "changed", "person_name"),
            ("persons", "q", "removed", None),
            ("share_prices", "X", "added", None),
        ],
    )


def test_repair_preserves_valid_data_and_restores_referential_integrity(
    spark, dirty_register, tmp_path
):
    register_repair(spark, dirty_register, tmp_path)
    persons, plain_companies, board_companies = (
        read_table(dirty_register, table) for table in STORED_TABLES[:3]
    )
    person_ids = {row[0] for row in persons}
    company_ids = {row[0] for row in plain_companies + board_companies}

    def is_valid_lot(raw_lot: str | None) -> bool:
        return (
            isinstance(read_lot(raw_lot), tuple) and read_lot(raw_lot)[0] in company_ids
        )

    version_dir = f"{tmp_path}/version-00000001"
    assert_same_rows(
        read_table(version_dir, "board_companies"),
        [
            (*row[:3], [director for director in row[3] if director in person_ids])
            for row in board_companies
        ],
    )
    assert_same_rows(
        read_table(version_dir, "portfolios"),
        [
            (owner_id, list(filter(is_valid_lot, raw_lots)))
            for owner_id, raw_lots in read_table(dirty_register, "portfolios")
            if owner_id in person_ids | company_ids
        ],
    )
    remaining_violations = {
        row[1] for row in collect_rows(integrity_summary(spark, tmp_path))
    }
    assert remaining_violations <= {"primary_key", "positive", "max_length"}


def test_repair_reports_orphaned_portfolio_and_its_invalid_lots(spark, tmp_path):
    register_dir = write_register(
        tmp_path, portfolios=[("gone", [make_lot_json("X", 1)])]
    )
    assert_same_rows(
        register_repair(spark, register_dir).drop("table_name"),
        [("gone", None, "ownership_owner"), ("gone", 1, "holding_company")],
    )


def test_price_spikes_use_median_of_deduplicated_quotes(spark, tmp_path):
    rng = random.Random(4)
    quotes = [
        (
            rng.choice("AAABC"),
            rng.randint(20, 30) * rng.choice([1] * 8 + [128, 1 / 128]),
        )
        for _ in range(200)
    ]
    quotes += [
        ("two", 1.0),
        ("two", 500.0),
        *(("edge", price) for price in (2.0, 2.0, 20.0)),
    ]
    quotes += [("flood", 1.0), ("flood", 1.0), ("flood", 100.0)]
    valid_updates = [
        (update_id, company, price, make_timestamp(3))
        for update_id, (company, price) in enumerate(quotes)
    ]
    invalid_updates = [
        (900, "A", float("inf"), make_timestamp(3)),
        (901, "A", 0.0, make_timestamp(3)),
        (902, "A", 9e3, None),
    ]
    invalid_updates += [
        (910 + n, "alien", price, make_timestamp(3))
        for n, price in enumerate([1.0, 1.0, 99.0])
    ]
    prices_by_company = defaultdict(list)
    for company, price in quotes:
        prices_by_company[company].append(price)
    register_dir = write_register(
        tmp_path,
        plain_companies=[(company, company, 1) for company in prices_by_company],
        price_updates=valid_updates + invalid_updates + valid_updates[-1:] * 50,
    )

    median_prices = {
        company: median(prices) for company, prices in prices_by_company.items()
    }
    expected = [
        (update_id, company, timestamp, float(price), float(median_prices[company]))
        for update_id, company, price, timestamp in valid_updates
        if not 0.1 <= price / median_prices[company] <= 10
    ]
    assert {row[1] for row in expected} == {"A", "B", "C", "flood", "two"}
    assert_same_rows(price_spikes(spark, register_dir), expected)
