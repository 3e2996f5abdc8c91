"""Tests for write job outputs: versioning, quarantine tables, idempotency and job chaining."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from stakebook import IntegrityError, OutputConflictError, Register
from stakebook.plans.control import refresh
from stakebook.plans.holdings.formats import table_roundtrip
from stakebook.plans.holdings.valuation import net_worth
from stakebook.plans.integrity.audits import check_max_length
from stakebook.plans.market.history import daily_closing_prices
from stakebook.plans.writes import single
from stakebook.plans.writes.batches import (
    validated_insert_entities,
    validated_update_prices,
)
from stakebook.plans.writes.load import register_load
from stakebook.plans.writes.merges import append_filed_lots, price_feed_upsert
from stakebook.session import run_concurrently
from stakebook.sources.schemas import LengthLimits
from stakebook.sources.scratch import scratch_scope, get_shared_folder, stage
from stakebook.sources.versions import publish, iter_versions
from tests.support import (
    assert_same_rows,
    make_timestamp,
    read_files_recursively,
    make_lot_json,
    read_latest_table,
    read_lot,
    read_table,
    make_request,
    collect_rows,
    write_register,
    write_table,
)

STORED_TABLES = {
    "persons": [("p", "Pat")],
    "plain_companies": [("X", "Ex", 100), ("Y", "Why", 100)],
    "share_prices": [("X", 2.0)],
    "portfolios": [("p", [make_lot_json("X", 10), make_lot_json("Y", 1)])],
}


def test_failed_publish_preserves_previous_version(spark, tmp_path):
    publish(
        spark, tmp_path, "first", lambda: {"a": spark.range(1), "b": spark.range(1)}
    )
    files_before = read_files_recursively(tmp_path)
    failing_df = spark.range(4).filter("assert_true(id < 3) IS NULL")
    with pytest.raises(Exception, match="is not true"):
        publish(
            spark, tmp_path, "second", lambda: {"a": spark.range(2), "b": failing_df}
        )
    assert read_files_recursively(tmp_path / "version-00000001") == files_before
    assert [version.change for version in iter_versions(spark, str(tmp_path))] == [
        "first"
    ]

    publish(
        spark, tmp_path, "second", lambda: {"a": spark.range(2), "b": spark.range(2)}
    )
    assert read_latest_table(spark, tmp_path, "b").count() == 2


def test_concurrent_publish_raises_output_conflict(spark, tmp_path):
    def build_tables_with_concurrent_publish():
        publish(spark, tmp_path, "quick", lambda: {"a": spark.range(1)})
        return {"a": spark.range(2)}

    with pytest.raises(OutputConflictError):
        publish(spark, tmp_path, "slow", build_tables_with_concurrent_publish)
    assert read_latest_table(spark, tmp_path, "a").count() == 1


def test_scratch_tables_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        staged_dfs = [
            stage(spark.range(1)),
            *run_concurrently(spark, lambda: stage(spark.range(1))),
        ]
        paths = [Path(df.inputFiles()[0].removeprefix("file://")) for df in staged_dfs]
        assert all(path.exists() for path in paths)
    assert not any(path.exists() for path in paths)


def test_cluster_requires_configured_scratch_folder():
    local_warehouse_conf = {
        "spark.sql.warehouse.dir": "file:/home/someone/spark-warehouse"
    }
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(
            SimpleNamespace(sparkContext=context, conf=local_warehouse_conf)
        )
    configured_spark = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_shared_folder(configured_spark) == "hdfs:///shared"


def test_all_requests_in_rejected_statement_are_written_with_reasons(spark, tmp_path):
    requests = [
        make_request(1, 1, "insert", "persons", "q", entity_name="Fine"),
        make_request(2, 1, "insert", "persons", "X"),
        make_request(3, 2, "insert", "persons", "r", entity_name="Also Fine"),
    ]
    source = write_register(tmp_path / "in", **STORED_TABLES, write_requests=requests)
    validated_insert_entities(spark, source, tmp_path / "out")
    rejected_df = read_latest_table(spark, tmp_path / "out", "rejected")
    assert_same_rows(
        rejected_df.select("request_id", "reason", "broken_rules"),
        [(1, "not_null", None), (2, "not_null", ["not_null", "primary_key"])],
    )
    updated_register = Register.read(spark, tmp_path / "out")
    assert_same_rows(updated_register.persons, [("p", "Pat"), ("r", "Also Fine")])


def test_append_is_idempotent_and_does_not_modify_input(spark, tmp_path):
    filings = [
        (2, "p", "X", 5, make_timestamp(4)),
        (1, "p", "Y", -3, make_timestamp(4)),
        (3, "p", "X", 0, make_timestamp(3)),
    ]
    source = write_register(tmp_path / "in", **STORED_TABLES, lot_filings=filings)
    output = tmp_path / "out"
    source_files = read_files_recursively(source)
    append_filed_lots(spark, source, output)
    published_files = read_files_recursively(output)
    append_filed_lots(spark, source, output)
    assert (read_files_recursively(source), read_files_recursively(output)) == (
        source_files,
        published_files,
    )

    ((_, elements),) = collect_rows(Register.read(spark, output).portfolios)
    assert list(map(read_lot, elements)) == [
        ("X", 10),
        ("Y", 1),
        ("X", 0),
        ("Y", -3),
        ("X", 5),
    ]
    with pytest.raises(OutputConflictError):
        append_filed_lots(spark, Register.read(spark, output, incoming=source), output)


def test_price_upsert_handles_out_of_order_batches(spark, tmp_path):
    source = write_register(
        tmp_path / "in",
        **STORED_TABLES,
        price_updates=[(1, "X", 5.0, make_timestamp(5))],
    )
    late_source = write_register(
        tmp_path / "late",
        price_updates=[
            (2, "X", 4.0, make_timestamp(4)),
            (3, "Y", 7.0, make_timestamp(4)),
        ],
    )
    output = tmp_path / "out"
    price_feed_upsert(spark, source, output)
    register_v1 = Register.read(
        spark, output / "version-00000001", incoming=late_source
    )
    assert_same_rows(
        price_feed_upsert(spark, register_v1, output),
        [("X", 5.0, None, "kept"), ("Y", 7.0, 3, "inserted")],
    )


def test_overwritten_file_of_same_size_is_detected_as_new_input(spark, tmp_path):
    source = write_register(tmp_path / "in", **STORED_TABLES)
    part_file = tmp_path / "feed/price_updates.parquet/0.parquet"
    file_sizes = set()
    for price in (500.0, 5.0):
        write_table(part_file, "price_updates", [(1, "X", price, make_timestamp(3))])
        file_sizes.add(part_file.stat().st_size)
        register = Register.read(spark, source, incoming=tmp_path / "feed")
        merged_df = price_feed_upsert(spark, register, tmp_path / "out")
        assert collect_rows(merged_df) == [("X", price, 1, "updated")]
    assert len(file_sizes) == 1


def test_loaded_register_can_be_queried_and_updated(spark, tmp_path):
    source = write_register(
        tmp_path / "in",
        persons=[("p", "Pat"), ("toolong", "Set Aside")],
        board_companies=[("X", "Ex", 100, ["p"]), ("Y", "Why", 100, ["toolong"])],
        plain_companies=[("X", "Stale", 1)],
        share_prices=[("X", 2.0), ("Y", 3.0)],
        portfolios=[
            ("p", [make_lot_json("X", 10), make_lot_json("X", None)]),
            ("X", [make_lot_json("X", 1), make_lot_json("Y", 1)]),
        ],
        write_requests=[
            make_request(1, 1, "update", "share_prices", "X", share_price=4.0)
        ],
    )
    register_load(spark, source, tmp_path / "loaded")
    quarantine_df = read_latest_table(spark, tmp_path / "loaded", "quarantine")
    assert_same_rows(
        quarantine_df.select("target_table", "row_id", "broken_rules"),
        [
            ("persons", "toolong", ["max_length"]),
            ("board_companies", "Y", ["board_persons", "max_length"]),
            ("plain_companies", "X", ["primary_key"]),
            ("share_prices", "Y", ["price_company"]),
            ("portfolios", "X", ["holding_company"]),
        ],
    )
    assert collect_rows(net_worth(spark, tmp_path / "loaded")) == [("Pat", 20.0)]
    loaded_register = Register.read(spark, tmp_path / "loaded", incoming=source)
    assert list(map(read_lot, loaded_register.portfolios.first()[1])) == [
        ("X", 10),
        ("X", None),
    ]

    validated_update_prices(spark, loaded_register, tmp_path / "repriced")
    assert collect_rows(net_worth(spark, tmp_path / "repriced")) == [("Pat", 40.0)]
    written_tables = {path.stem for path in (tmp_path / "repriced").glob("*/*/")}
    assert written_tables == {"share_prices", "rejected", "settled_requests"}


def test_every_portfolio_element_is_parsed_or_quarantined(
    spark, dirty_register, tmp_path
):
    parsed_df = table_roundtrip(spark, dirty_register, tmp_path)
    elements = [
        (owner, position, raw_lot, read_lot(raw_lot))
        for owner, raw_lots in read_table(dirty_register, "portfolios")
        for position, raw_lot in enumerate(raw_lots, 1)
    ]
    assert_same_rows(
        parsed_df, [(*e[:2], *e[3]) for e in elements if isinstance(e[3], tuple)]
    )
    assert_same_rows(
        read_latest_table(spark, tmp_path, "quarantine"),
        [e for e in elements if isinstance(e[3], str)],
    )


def test_closing_prices_overwrite_only_requested_day_partition(spark, tmp_path):
    def write_price_source(name: str, *prices: float) -> str:
        updates = [
            (n, "X", price, make_timestamp(3 + n)) for n, price in enumerate(prices)
        ]
        return write_register(tmp_path / name, **STORED_TABLES, price_updates=updates)

    output = tmp_path / "out"
    daily_closing_prices(spark, write_price_source("first", 4.0, 8.0), output)
    closing_prices_df = daily_closing_prices(
        spark, write_price_source("revised", 3.0, 6.0), output, day="2025-03-04"
    )
    assert_same_rows(
        closing_prices_df.select("trading_day", "close_price"),
        [(date(2025, 3, 3), 4.0), (date(2025, 3, 4), 6.0)],
    )
    rewritten_partitions = output.glob("version-00000002/*/trading_day=*")
    assert [path.name for path in rewritten_partitions] == ["trading_day=2025-03-04"]


@pytest.mark.parametrize("hop_budget", [100, 1], ids=["incremental", "from_scratch"])
def test_refresh_keeps_previous_stakes_version_readable(
    spark, tmp_path, monkeypatch, hop_budget
):
    monkeypatch.setattr(refresh, "MAX_HOPS", hop_budget)
    filings = [
        (1, "p", "X", 20, make_timestamp(3)),
        (2, "X", "Y", 50, make_timestamp(3)),
        (3, "p", "Y", -90, make_timestamp(3)),
    ]
    source = write_register(tmp_path / "in", **STORED_TABLES, lot_filings=filings)
    assert_same_rows(
        refresh.control_refresh(spark, source, tmp_path / "out"),
        [("p", "X", 10.0, 30.0, "gained"), ("p", "Y", 1.0, 16.0, "gained")],
    )
    versions = iter_versions(spark, str(tmp_path / "out"))
    assert [
        version.read("stakes", refresh.STAKES_SCHEMA).count() for version in versions
    ] == [6, 2]


def test_single_writes_apply_atomically_or_raise(spark, tmp_path):
    register = Register.read(spark, write_register(tmp_path, **STORED_TABLES))

    def make_prices_df(values: str):
        return spark.sql(
            f"SELECT * FROM VALUES {values} AS prices(company_id, share_price)"
        )

    with pytest.raises(IntegrityError) as exc_info:
        single.insert(register, "share_prices", make_prices_df("('Y', 1), ('p', 0)"))
    assert exc_info.value.rows_by_rule == {"positive": 1, "price_company": 1}

    updated_register = single.insert(
        register, "share_prices", make_prices_df("('Y', 1)")
    )
    updated_register = single.update(
        updated_register, "share_prices", make_prices_df("('X', 3), ('none', -1)")
    )
    assert_same_rows(updated_register.prices, [("X", 3.0), ("Y", 1.0)])
    assert_same_rows(register.prices, [("X", 2.0)])


def test_strict_delete_also_rejects_companies_referenced_by_lots(spark, tmp_path):
    register = Register.read(spark, write_register(tmp_path, **STORED_TABLES))
    priced_ids_df = spark.sql("SELECT 'X'")
    held_only_ids_df = spark.sql("SELECT 'Y'")
    with pytest.raises(IntegrityError, match="delete_guard"):
        single.delete(register, "plain_companies", priced_ids_df)
    with pytest.raises(IntegrityError, match="delete_guard"):
        single.delete(register, "plain_companies", held_only_ids_df, strict=True)
    assert collect_rows(
        single.delete(register, "plain_companies", held_only_ids_df).company_ids()
    ) == [("X",)]


def test_length_limits_are_configurable_per_register(spark, tmp_path):
    register = Register.read(
        spark, write_register(tmp_path, persons=[("P14999", "Pat")])
    )
    violations_df = check_max_length(
        spark, register.with_limits(LengthLimits(id_length=6, name_length=2))
    )
    assert collect_rows(violations_df) == [("persons", None, "P14999", "name", None, 3)]
