"""Distributed log replay must produce the same statement outcomes and tables as serial replay."""

import random
from collections import Counter
from itertools import groupby

import pytest

from stakebook.operators import transactions
from stakebook.plans.writes.replay import write_log_replay
from stakebook.sources.schemas import STORED_TABLES
from tests.serial_replay import SerialRegister
from tests.support import (
    assert_same_rows,
    make_lot_json,
    read_table,
    make_request,
    collect_rows,
    write_register,
)


def assert_replays_serially(spark, folder: str, output) -> None:
    serial_register = SerialRegister(folder)
    assert_same_rows(write_log_replay(spark, folder, output), serial_register.verdicts)
    version_dir = f"{output}/version-00000001"
    for table in STORED_TABLES:
        assert_same_rows(
            read_table(version_dir, table), serial_register.tables[table].values()
        )
    rejection_reasons = dict(
        collect_rows(
            spark.read.parquet(f"{version_dir}/rejected.parquet").drop("row_id")
        )
    )
    assert set(rejection_reasons) == {
        statement for statement, accepted, _ in serial_register.verdicts if not accepted
    }
    assert all(rejection_reasons.values())


def test_generated_log_matches_serial_replay(spark, dirty_register, tmp_path):
    assert_replays_serially(spark, dirty_register, tmp_path)


def test_high_contention_log_too_large_for_one_task(
    spark, tmp_path, many_partitions, monkeypatch
):
    monkeypatch.setattr(transactions, "TASK_ENTRIES", 300)
    monkeypatch.setattr(transactions, "FEW_ENTRIES", 150)
    rng = random.Random(5)
    ids = list("abcdefgh")
    log = []
    for statement in range(600):
        op = rng.choice(["insert", "insert", "update", "delete"])
        table = rng.choice(STORED_TABLES)
        for row_id in rng.choices(ids, k=rng.choice([1, 1, 2])):
            fields = {
                "entity_name": f"name {len(log)}",
                "num_shares": rng.randint(0, 12),
                "person_ids": rng.sample(ids, rng.randint(0, 1)),
                "share_price": float(rng.randint(0, 12)),
                "company_wise_shares": [make_lot_json(rng.choice(ids), 1)],
            }
            log.append(make_request(len(log), statement, op, table, row_id, **fields))
    folder = write_register(
        tmp_path / "in", persons=[("a", "First")], write_requests=log
    )
    assert_replays_serially(spark, folder, tmp_path / "out")


def test_chain_of_conflicting_inserts(spark, tmp_path):
    log = [
        make_request(
            2 * n + offset,
            n,
            "insert",
            "persons",
            f"p{n + offset}",
            entity_name="Someone",
        )
        for n in range(2000)
        for offset in (0, 1)
    ]
    outcomes_df = write_log_replay(spark, write_register(tmp_path, write_requests=log))
    assert_same_rows(
        outcomes_df, [(n, n % 2 == 0, 0 if n % 2 else 2) for n in range(2000)]
    )


@pytest.fixture
def work(monkeypatch) -> dict[str, list]:
    """Record the entry count of each wave and the ``(task, serial)`` of each executed transaction."""
    metrics = {"waves": [], "run": []}
    original_still_open = transactions._still_open
    original_run = transactions._run

    def spy_still_open(entries, flags):
        metrics["waves"].append(entries.count())
        return original_still_open(entries, flags)

    def spy_run(scheduled):
        metrics["run"] += collect_rows(scheduled.select("task", "serial").distinct())
        return original_run(scheduled)

    monkeypatch.setattr(transactions, "FEW_ENTRIES", 0)
    monkeypatch.setattr(transactions, "_still_open", spy_still_open)
    monkeypatch.setattr(transactions, "_run", spy_run)
    return metrics


def make_claim_entry(serial: int, key: str) -> tuple:
    """Build an entry that claims a free key and aborts if the key is already claimed."""
    return serial, key, 0, 0b10, 1, 0


def assert_finds_serial_states(spark, entries: list[tuple]) -> None:
    states, expected = {}, []
    for _, txn_entries in groupby(sorted(entries), key=lambda entry: entry[0]):
        txn_entries = [(entry, states.get(entry[1], entry[2])) for entry in txn_entries]
        expected += [(*entry[:2], state) for entry, state in txn_entries]
        if not any(entry[3] >> state & 1 for entry, state in txn_entries):
            states |= {
                entry[1]: state & ~entry[5] | entry[4] for entry, state in txn_entries
            }
    schema = (
        "serial long, key string, initial int, aborts_on long, sets int, clears int"
    )
    actual_df = transactions.compute_serial_states(
        spark.createDataFrame(entries, schema), flags=1
    )
    assert_same_rows(actual_df, expected)


def test_independent_chains_run_in_parallel_exactly_once(spark, work):
    num_chains, chain_length = 60, 12
    entries = [
        make_claim_entry(position * num_chains + chain, f"{chain}:{position + offset}")
        for chain in range(num_chains)
        for position in range(chain_length)
        for offset in (0, 1)
    ]
    # Every transaction also reads a shared key, which adds no dependencies because it is never written.
    entries += [
        (serial, "common", 1, 0b01, 0, 0) for serial in range(num_chains * chain_length)
    ]
    assert_finds_serial_states(spark, entries)
    assert sorted(serial for _, serial in work["run"]) == list(
        range(num_chains * chain_length)
    )
    assert (
        max(Counter(task for task, _ in work["run"]).values())
        < num_chains * chain_length / 3
    )
    assert sum(work["waves"]) <= 2 * len(entries)


def test_claimed_and_released_hot_key_is_never_sent_to_one_task(
    spark, work, many_partitions
):
    entries = [
        (n, "hot", 0, 0, 0, 1) if n % 2 else make_claim_entry(n, "hot")
        for n in range(4000)
    ]
    assert_finds_serial_states(spark, entries)
    # The first wave resolves every release of the key, plus the first claim.
    assert work == {"waves": [4000, 4000, 1999], "run": []}


def test_statement_too_large_for_one_task_fails_atomically(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(transactions, "TASK_ENTRIES", 15)
    monkeypatch.setattr(transactions, "FEW_ENTRIES", 15)
    ids = [f"p{number:02}" for number in range(20)]
    statements = [ids[:1], ids, *([row_id] for row_id in reversed(ids))]
    log = [
        make_request(
            100 * n + position, n, "insert", "persons", row_id, entity_name=f"From {n}"
        )
        for n, row_ids in enumerate(statements)
        for position, row_id in enumerate(row_ids)
    ]
    folder = write_register(tmp_path / "in", write_requests=log)
    assert_replays_serially(spark, folder, tmp_path / "out")
