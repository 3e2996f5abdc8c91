"""Tests that streams produce the same tables regardless of batching, late data or restarts."""

import random
import re

import pytest
from pyspark.errors import StreamingQueryException

from stakebook import OutputConflictError, Register
from stakebook.catalog import QUERIES
from stakebook.plain_sql import load_query_sql
from stakebook.plans.writes.merges import append_filed_lots
from stakebook.sources.scratch import stage
from stakebook.streaming import tables
from stakebook.streaming.filings import stream_stake_alerts
from stakebook.streaming.prices import stream_net_worth
from stakebook.streaming.runner import TriggerConfig, deduplicate_arrow_batches
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_timestamp,
    make_lot_json,
    plan_of,
    read_table,
    collect_rows,
    write_register,
    write_table,
)

FEEDS = {
    "stream_current_prices": "price_updates",
    "stream_price_rejects": "price_updates",
    "stream_hourly_price_bars": "price_updates",
    "stream_net_worth": "price_updates",
    "stream_stake_alerts": "lot_filings",
    "stream_insider_filings": "lot_filings",
    "stream_write_validation": "write_requests",
}


@pytest.mark.parametrize("name", FEEDS)
def test_recovers_from_crash_with_late_and_duplicate_rows(
    spark, dirty_register, tmp_path, monkeypatch, name
):
    feed = FEEDS[name]
    rows = read_table(dirty_register, feed)
    random.Random(2).shuffle(rows)
    third = len(rows) // 3
    for i, batch_rows in enumerate([rows[: 2 * third], rows[third:]]):
        write_table(
            tmp_path / "in" / f"{feed}.parquet" / f"{i}.parquet", feed, batch_rows
        )
    register = Register.read(spark, dirty_register, incoming=tmp_path / "in")

    def run_stream():
        return QUERIES[name](
            spark, register, tmp_path / "out", TriggerConfig(files_per_batch=1)
        )

    original_write = tables.LogTable.write

    def write_then_crash(table, batch_id, df):
        original_write(table, batch_id, df)
        if batch_id == 1:
            raise OSError("made-up crash between a write and its commit")

    with monkeypatch.context() as patch:
        patch.setattr(tables.LogTable, "write", write_then_crash)
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            run_stream()
    assert_matches_sql(run_stream(), load_query_sql(name), dirty_register)

    if name == "stream_price_rejects":
        routed_df = spark.read.parquet(
            f"{tmp_path}/out/{{accepted,quarantine}}/batch-*"
        )
        assert_same_rows(routed_df.select("update_id"), {row[:1] for row in rows})


def test_arrow_batch_deduplication_uses_only_ids_and_avoids_shuffle(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "1000"})
    # Consecutive IDs this large would collide if cast to double.
    base_id = 2**62
    df = spark.range(6000, numPartitions=2).selectExpr(
        f"CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN NULL ELSE {base_id} + id END AS filing_id",
        "string(id) AS payload",
    )
    deduplicated_df = deduplicate_arrow_batches(stage(df), "filing_id")
    unique_ids = [(base_id + i,) for i in range(2, 6000, 3)]
    assert_same_rows(
        deduplicated_df.select("filing_id"), unique_ids + [(-1,), (None,)] * 6
    )
    plan = plan_of(deduplicated_df)
    assert (
        re.search(r"first_in_batch\(filing_id#\w+\)", plan) and "Exchange" not in plan
    )


def test_late_filing_updates_existing_alert(spark, tmp_path):
    source_dir = write_register(
        tmp_path / "stored",
        persons=[("p", "Pat")],
        plain_companies=[("X", "Ex", 100)],
        portfolios=[("p", [make_lot_json("X", 4)])],
    )
    register = Register.read(spark, source_dir, incoming=tmp_path)

    def ingest_and_collect_alerts(file_name: str, *filings: tuple) -> list[tuple]:
        write_table(
            tmp_path / "lot_filings.parquet" / file_name, "lot_filings", filings
        )
        return collect_rows(stream_stake_alerts(spark, register, tmp_path / "out"))

    on_time_filings = (1, "p", "X", 6, make_timestamp(4)), (
        2,
        "p",
        "X",
        6,
        make_timestamp(5),
    )
    assert ingest_and_collect_alerts("on-time.parquet", *on_time_filings) == [
        ("p", "X", 2, make_timestamp(5), 16)
    ]
    assert ingest_and_collect_alerts(
        "late.parquet", (3, "p", "X", 1, make_timestamp(3))
    ) == [("p", "X", 1, make_timestamp(4), 11)]


@pytest.mark.parametrize(
    "stream, expected",
    [(stream_stake_alerts, []), (stream_net_worth, [("p", 2, 10.0)])],
)
def test_stream_rejects_resume_from_different_register_state(
    spark, tmp_path, stream, expected
):
    source_dir = write_register(
        tmp_path / "stored",
        persons=[("p", "Pat")],
        plain_companies=[("X", "Ex", 100)],
        portfolios=[("p", [make_lot_json("X", 1)])],
    )
    write_table(
        tmp_path / "price_updates.parquet/0",
        "price_updates",
        [(1, "X", 2.0, make_timestamp(3))],
    )
    write_table(
        tmp_path / "lot_filings.parquet/0",
        "lot_filings",
        [(1, "p", "X", 4, make_timestamp(3))],
    )
    old_register = Register.read(spark, source_dir, incoming=tmp_path)
    stream(spark, old_register, tmp_path / "out")
    append_filed_lots(spark, old_register, tmp_path / "filed")

    write_table(
        tmp_path / "lot_filings.parquet/1",
        "lot_filings",
        [(2, "p", "X", 2, make_timestamp(4))],
    )
    new_register = Register.read(spark, tmp_path / "filed", incoming=tmp_path)
    with pytest.raises(OutputConflictError, match="another state"):
        stream(spark, new_register, tmp_path / "out")
    assert collect_rows(stream(spark, new_register, tmp_path / "fresh")) == expected


def get_max_rows_scanned(df) -> int:
    """Execute the DataFrame and return the most rows read by any scan. Requires AQE to be off."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = map(leaves.apply, range(leaves.size()))
    return max(scan.metrics().apply("numOutputRows").value() for scan in scans)


def track_lookup_scan_rows(settings, monkeypatch) -> list[int]:
    """Return a list that records the rows scanned by each subsequent bucketed table lookup."""
    settings({"spark.sql.adaptive.enabled": "false"})
    scan_counts = []
    original_nearby = tables.BucketLayout.nearby

    def nearby_spy(*args):
        scan_counts.append(get_max_rows_scanned(original_nearby(*args)))
        return original_nearby(*args)

    monkeypatch.setattr(tables.BucketLayout, "nearby", nearby_spy)
    return scan_counts


def test_bulk_key_lookup_scans_small_fraction_of_large_log(
    spark, tmp_path, settings, monkeypatch
):
    monkeypatch.setattr(tables, "_PAGE_ROWS", 32)
    row_count, step = 3_000_000, 300
    log = tables.IndexedLog(spark, str(tmp_path), "id long", tables.BucketLayout("id"))
    log.write(0, spark.range(row_count))
    scan_counts = track_lookup_scan_rows(settings, monkeypatch)
    matched_df = log.matching(spark.range(-step, row_count, step))
    assert_same_rows(matched_df, [(i,) for i in range(0, row_count, step)])
    assert scan_counts[0] < row_count / 8


@pytest.mark.parametrize("keys", [0, 5, 6])
def test_lookup_returns_all_matches_below_and_above_key_limit(
    spark, tmp_path, monkeypatch, keys
):
    monkeypatch.setattr(tables, "_MOST_SOUGHT", 5)
    log = tables.IndexedLog(spark, str(tmp_path), "id long", tables.BucketLayout("id"))
    log.write(0, spark.range(200).selectExpr("nullif(id % 100, 99) AS id"))
    assert_same_rows(log.matching(spark.range(keys)), [(i,) for i in range(keys)] * 2)


@pytest.mark.parametrize(
    "stream, searches, expected",
    [
        (stream_stake_alerts, 1, ("7", "7", -7, make_timestamp(4), 11)),
        (stream_net_worth, 2, ("7", 1, 3.0)),
    ],
)
def test_micro_batch_scans_small_fraction_of_stored_rows(
    spark, tmp_path, settings, monkeypatch, stream, searches, expected
):
    ids = [str(i) for i in range(50_000)]
    source_dir = write_register(
        tmp_path / "stored",
        persons=[(id_, id_) for id_ in ids],
        plain_companies=[(id_, id_, 100) for id_ in ids],
        portfolios=[(id_, [make_lot_json(id_, 1)]) for id_ in ids],
    )
    filings = [(int(id_), id_, id_, 1, make_timestamp(3)) for id_ in ids]
    write_table(tmp_path / "lot_filings.parquet/0", "lot_filings", filings)
    write_table(
        tmp_path / "price_updates.parquet/0",
        "price_updates",
        [(1, "7", 2.0, make_timestamp(3))],
    )
    register = Register.read(spark, source_dir, incoming=tmp_path)
    stream(spark, register, tmp_path / "out")

    scan_counts = track_lookup_scan_rows(settings, monkeypatch)
    filings = [
        (-n, str(n), str(n), 9 if n == 7 else 1, make_timestamp(4))
        for n in range(1, 10_001)
    ]
    write_table(tmp_path / "lot_filings.parquet/1", "lot_filings", filings)
    write_table(
        tmp_path / "price_updates.parquet/1",
        "price_updates",
        [(2, "7", 3.0, make_timestamp(4))],
    )
    assert collect_rows(stream(spark, register, tmp_path / "out")) == [expected]
    assert len(scan_counts) == searches and max(scan_counts) < len(ids) / 20


def test_indexed_log_compacts_batches_without_duplicating_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "SNAPSHOT_EVERY", 2)
    for batch_id in (0, 1, 1, 2, 3, 4):
        log = tables.IndexedLog(
            spark, str(tmp_path), "id long, batch int", tables.BucketLayout("id")
        )
        log.write(
            batch_id,
            spark.range(3, numPartitions=1).selectExpr("id", f"{batch_id} AS batch"),
        )
    assert_same_rows(
        log.matching(spark.range(1, 2)), [(1, batch_id) for batch_id in range(5)]
    )
    monkeypatch.setattr(tables, "stage", lambda df: df)
    scanned_dirs = {
        path.split("/")[-2] for path in log.matching(spark.range(1, 2)).inputFiles()
    }
    assert scanned_dirs == {"merged2-0000000003", "batch-0000000004"}


def test_net_worth_uses_stored_prices_when_feed_is_empty(spark, tmp_path):
    source_dir = write_register(
        tmp_path / "stored",
        persons=[("p", "Pat")],
        share_prices=[("X", 2.0)],
        portfolios=[("p", [make_lot_json("X", 4)])],
    )
    (tmp_path / "price_updates.parquet").mkdir()
    register = Register.read(spark, source_dir, incoming=tmp_path)
    assert collect_rows(stream_net_worth(spark, register)) == [("p", 1, 8.0)]


def test_keyed_table_reads_latest_rows_across_snapshots(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "SNAPSHOT_EVERY", 2)
    table = tables.KeyedTable(spark, str(tmp_path), "id bigint, batch int", ["id"])
    for batch_id in (0, 1, 2, 2, 3):
        ids_df = spark.range(batch_id, batch_id + 2, numPartitions=1)
        table.write(batch_id, ids_df.selectExpr("id", f"{batch_id} AS batch"))
    assert [path.name for path in tmp_path.glob("snapshot-*")] == [
        "snapshot-0000000002"
    ]
    assert_same_rows(table.read(), [(0, 0), (1, 1), (2, 2), (3, 3), (4, 3)])
    assert_same_rows(table.read(before=2), [(0, 0), (1, 1), (2, 1)])
