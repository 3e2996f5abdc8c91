"""Tests for partition-level copy-on-write and the daily versions built on it."""

import json
from datetime import date
from pathlib import Path

import pytest

from stakebook import OutputConflictError, Register
from stakebook.plans.writes import daily, publishing
from stakebook.plans.writes.batches import (
    validated_update,
    validated_update_prices,
    write_batch,
)
from stakebook.plans.writes.changes import diff_table
from stakebook.plans.writes.daily import register_history, read_register_as_of
from stakebook.plans.writes.merges import append_filed_lots, price_feed_upsert
from stakebook.sources import partitions
from tests.support import (
    assert_same_rows,
    make_timestamp,
    read_files_recursively,
    make_lot_json,
    make_request,
    collect_rows,
    write_register,
)

COMPANY_IDS = [f"c{number}" for number in range(200)]
STORED_TABLES = {
    "persons": [("p", "Pat"), ("q", "Quinn")],
    "plain_companies": [(company_id, company_id, 100) for company_id in COMPANY_IDS],
    "share_prices": [(company_id, 1.0) for company_id in COMPANY_IDS[:100]],
    "portfolios": [
        ("p", [make_lot_json("c0", 1), "unreadable"]),
        *((company_id, []) for company_id in COMPANY_IDS[:50]),
    ],
}


def count_written_partitions(version_dir: Path) -> dict[str, int]:
    """Return the number of partitions a version wrote for each stored table."""
    written_tables = json.loads((version_dir / "_manifest.json").read_text())["written"]
    return {
        t: len(list(version_dir.glob(f"{t}.parts/part=*")))
        for t in written_tables
        if t in STORED_TABLES
    }


def test_single_row_update_rewrites_one_partition(spark, tmp_path):
    def make_price_update(request_id: int, company_id: str) -> list[tuple]:
        return [
            make_request(
                request_id,
                request_id,
                "update",
                "share_prices",
                company_id,
                share_price=5.0,
            )
        ]

    source = write_register(
        tmp_path / "in", **STORED_TABLES, write_requests=make_price_update(1, "c1")
    )
    validated_update(spark, source, tmp_path / "first")
    assert count_written_partitions(tmp_path / "first/version-00000001") == {
        "share_prices": 8
    }

    original_files = read_files_recursively(tmp_path / "first")
    feeds = write_register(
        tmp_path / "feeds", write_requests=make_price_update(2, "c2")
    )
    before = Register.read(spark, tmp_path / "first", feeds)
    prices_df = validated_update_prices(spark, before, tmp_path / "second")
    assert count_written_partitions(tmp_path / "second/version-00000001") == {
        "share_prices": 1
    }
    assert read_files_recursively(tmp_path / "first") == original_files
    updated_prices = {"c1": (5.0, None), "c2": (5.0, 2)}
    assert_same_rows(
        prices_df,
        [
            (company_id, *updated_prices.get(company_id, (1.0, None)))
            for company_id in COMPANY_IDS[:100]
        ],
    )

    changes_df = diff_table(
        before, Register.read(spark, tmp_path / "second"), "share_prices"
    )
    assert collect_rows(changes_df) == [
        ("share_prices", "c2", "changed", "share_price")
    ]
    assert len(changes_df.inputFiles()) == 2


def test_successive_writes_preserve_earlier_versions(spark, tmp_path, monkeypatch):
    table = "plain_companies"
    state = {company_id: (company_id, "First", 1) for company_id in COMPANY_IDS[:6]}
    folder = write_register(tmp_path / "0", plain_companies=state.values())
    steps = [
        ("update", COMPANY_IDS[4:8]),
        ("delete", COMPANY_IDS),
        ("insert", COMPANY_IDS),
        ("delete", COMPANY_IDS[::70]),
    ]
    snapshots = []
    for step, (op, ids) in enumerate(steps, 1):
        if step == len(steps):
            monkeypatch.setattr(partitions, "PART_BYTES", 300)
        log = [
            make_request(
                1000 * step + n,
                step,
                op,
                table,
                company_id,
                entity_name=op,
                num_shares=step,
            )
            for n, company_id in enumerate(ids)
        ]
        feeds = write_register(tmp_path / f"feeds{step}", write_requests=log)
        write_batch(
            spark,
            Register.read(spark, folder, feeds),
            tmp_path / str(step),
            op,
            [table],
        )
        affected_keys = set(ids) if op == "insert" else state.keys() & ids
        state = {key: row for key, row in state.items() if key not in affected_keys}
        state |= {key: (key, op, step) for key in affected_keys if op != "delete"}
        folder = tmp_path / str(step)
        snapshots.append((Register.read(spark, folder), state))
    for register, expected in snapshots:
        assert_same_rows(register.table(table), expected.values())
    *earlier_counts, repartitioned_count = (
        register.partitions_of(table).count for register, _ in snapshots
    )
    assert earlier_counts == [8, 8, 8] and repartitioned_count >= 32


QUOTES = [
    (1, "c0", 2.0, make_timestamp(3, 9)),
    (2, "c0", 3.0, make_timestamp(3, 11)),
    (3, "c0", 3.0, make_timestamp(5)),
    (4, "c150", 7.0, make_timestamp(5)),
    (5, "c1", -1.0, make_timestamp(6)),
]
FILINGS = [
    (1, "p", "c1", 5, make_timestamp(4)),
    (2, "q", "c1", -5, make_timestamp(5)),
    (3, "p", "nobody", 5, make_timestamp(7)),
] * 2


def collect_changed_history_rows(history_df) -> list[tuple]:
    return collect_rows(
        history_df.filter("first_version > 0 OR next_version > 0").drop("table_name")
    )


def test_daily_versions_support_time_travel(spark, tmp_path):
    source = write_register(
        tmp_path / "in", **STORED_TABLES, price_updates=QUOTES, lot_filings=FILINGS
    )
    output = tmp_path / "out"
    assert_same_rows(
        collect_changed_history_rows(register_history(spark, source, output)),
        [
            ("c0", 0, None, 1, 1.0, None),
            ("c0", 1, date(2025, 3, 3), None, 3.0, None),
            ("c150", 3, date(2025, 3, 5), None, 7.0, None),
            ("p", 0, None, 2, None, 2),
            ("p", 2, date(2025, 3, 4), None, None, 3),
            ("q", 3, date(2025, 3, 5), None, None, 1),
        ],
    )
    assert count_written_partitions(output / "version-00000001") == {"share_prices": 1}
    assert count_written_partitions(output / "version-00000002") == {"portfolios": 1}

    initial_snapshot = Register.read(spark, output, number=0)
    for table, rows in STORED_TABLES.items():
        assert_same_rows(initial_snapshot.table(table), rows)
    as_of_snapshot = read_register_as_of(spark, output, date(2025, 3, 4))
    assert_same_rows(
        as_of_snapshot.prices, [("c0", 3.0), *STORED_TABLES["share_prices"][1:]]
    )
    with pytest.raises(FileNotFoundError):
        Register.read(spark, output, number=4)

    for table, job in (
        ("share_prices", price_feed_upsert),
        ("portfolios", append_filed_lots),
    ):
        job(spark, source, tmp_path / table)
        single_batch_rows = collect_rows(
            Register.read(spark, tmp_path / table).table(table)
        )
        assert_same_rows(Register.read(spark, output).table(table), single_batch_rows)


def test_interrupted_history_resumes_and_applies_late_rows_once(
    spark, tmp_path, monkeypatch
):
    source = write_register(tmp_path / "in", **STORED_TABLES, price_updates=QUOTES[:3])
    output = tmp_path / "out"
    original_with_day = daily._with_day
    should_succeed = iter([True, False])

    def interrupt_on_second_day(*args):
        if not next(should_succeed):
            raise KeyboardInterrupt
        return original_with_day(*args)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(daily, "_with_day", interrupt_on_second_day)
        register_history(spark, source, output)
    committed_files = read_files_recursively(output / "version-00000001")

    late_quotes = [
        (8, "c0", 9.0, make_timestamp(3, 10)),
        (9, "c1", 9.0, make_timestamp(3)),
    ]
    extended_feeds = write_register(
        tmp_path / "grown",
        price_updates=QUOTES[:3] + late_quotes,
        lot_filings=[(1, "q", "c1", 5, make_timestamp(2))],
    )
    for _ in range(2):
        history_df = register_history(
            spark, Register.read(spark, source, extended_feeds), output
        )
    assert_same_rows(
        history_df.filter("first_version = 2").select("row_key", "first_day"),
        [("c1", date(2025, 3, 5)), ("q", date(2025, 3, 5))],
    )
    assert len(list(output.glob("version-*"))) == 3
    assert read_files_recursively(output / "version-00000001") == committed_files
    with pytest.raises(OutputConflictError):
        register_history(spark, extended_feeds, output)


def test_daily_version_writes_only_changed_rows_until_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(publishing, "MOST_LAYERS", 2)
    days = range(1, 5)
    source = write_register(
        tmp_path / "in",
        **STORED_TABLES,
        price_updates=[(day, "c0", 9.0 - day, make_timestamp(day)) for day in days],
        lot_filings=[(day, "p", "c1", 9 - day, make_timestamp(day)) for day in days],
    )
    output = tmp_path / "out"
    history_df = register_history(spark, source, output).filter("row_key = 'p'")
    element_counts_df = history_df.select("first_version", "element_count")
    assert_same_rows(element_counts_df, [(day, 2 + day) for day in (0, *days)])

    for day in days:
        for table in ("share_prices", "portfolios"):
            rows_written = spark.read.parquet(
                f"{output}/version-{day:08d}/{table}.parts"
            ).count()
            assert rows_written > 1 if day == 3 else rows_written == 1
        snapshot = Register.read(spark, output, number=day)
        assert_same_rows(
            snapshot.prices, [("c0", 9.0 - day), *STORED_TABLES["share_prices"][1:]]
        )
        filed_lots = [
            ("p", 2 + filing_day, "c1", 9 - filing_day) for filing_day in days[:day]
        ]
        assert_same_rows(snapshot.lots, [("p", 1, "c0", 1), *filed_lots])
    assert_same_rows(snapshot.ledger("lot_filings"), [(day,) for day in days])
    changes_df = diff_table(
        Register.read(spark, output, number=3), snapshot, "portfolios"
    )
    assert collect_rows(changes_df) == [
        ("portfolios", "p", "changed", "company_wise_shares")
    ]
