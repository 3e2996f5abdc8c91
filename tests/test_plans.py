"""Tests for physical plan properties and independence from the Spark session config."""

import re
from itertools import takewhile

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import broadcast

from stakebook import Register
from stakebook.catalog import QUERIES
from stakebook.plain_sql import load_query_sql
from stakebook.plans.entities.hierarchy import build_hierarchy
from stakebook.plans.writes.load import register_load
from stakebook.sources.schemas import STORED_TABLES
from tests.support import assert_matches_sql, plan_of, collect_rows, write_register

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "SinglePartition",
)


@pytest.mark.parametrize(
    "name",
    ["top_board_holders", "board_dominance", "peer_common_ownership", "wealth_ranking"],
)
def test_plans_contain_no_unscalable_operators(
    spark, dirty_register, monkeypatch, name
):
    written_dfs: list[DataFrame] = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path):
        written_dfs.append(writer._df)
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    result_df = QUERIES[name](spark, dirty_register)
    for plan in map(plan_of, [*written_dfs, result_df]):
        assert not [
            operator for operator in UNSCALABLE_OPERATORS if operator in plan
        ], plan


def get_operators_above_scan(df: DataFrame, scan_marker: str) -> list[str]:
    """Return the physical plan operators from the scan containing ``scan_marker`` up to the root."""
    lines = [
        re.split(r"(?=[A-Z])", line, maxsplit=1) for line in plan_of(df).splitlines()
    ]
    operators, depth = [], None
    for indent, operator in reversed(lines):
        if scan_marker in operator if depth is None else len(indent) < depth:
            operators.append(operator)
            depth = len(indent)
    return operators


def test_bucketed_lots_join_owners_and_board_seats_without_shuffle(
    spark, dirty_register, tmp_path, settings
):
    register_load(spark, dirty_register, tmp_path / "it's loaded")
    loaded_register = Register.read(spark, tmp_path / "it's loaded")
    tables = {
        table: collect_rows(loaded_register.table(table)) for table in STORED_TABLES
    }
    unbucketed_folder = write_register(tmp_path / "plain", **tables)
    # Only the prices are small enough to be broadcast.
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    loaded_register = loaded_register.with_tables(
        share_prices=broadcast(loaded_register.prices)
    )
    for name in ("insider_owned_companies", "net_worth", "top_board_holders"):
        report_df = QUERIES[name](spark, loaded_register)
        operators = get_operators_above_scan(report_df, "Bucketed: true")
        before_shuffle = takewhile(
            lambda operator: not operator.startswith("Exchange"), operators
        )
        assert [
            operator
            for operator in before_shuffle
            if re.match("SortMergeJoin .*person_id", operator)
        ], operators
        assert (
            assert_matches_sql(report_df, load_query_sql(name), unbucketed_folder) > 0
        )
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_filtering_lots_does_not_repeat_json_parsing(spark, dirty_register):
    lots_df = Register.read(spark, dirty_register).long_lots.filter("company_id != 'x'")
    assert plan_of(lots_df).count("from_json") == 1


def test_reading_one_entity_kind_prunes_partitions_and_columns(
    spark, dirty_register, tmp_path
):
    build_hierarchy(spark, dirty_register, tmp_path)
    plan = plan_of(Register.read(spark, tmp_path).persons)
    assert "= person)], PushedFilters" in plan
    assert "ReadSchema: struct<entity_id:string,entity_name:string>" in plan


@pytest.mark.parametrize(
    "name",
    [
        "position_values",
        "extend_ownership",
        "check_ownership_owner",
        "daily_closing_prices",
        "ownership_concentration",
        "stream_hourly_price_bars",
    ],
)
def test_results_do_not_depend_on_session_config(spark, dirty_register, settings, name):
    settings(
        {
            "spark.sql.ansi.enabled": "false",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    assert_matches_sql(
        QUERIES[name](spark, dirty_register), load_query_sql(name), dirty_register
    )
