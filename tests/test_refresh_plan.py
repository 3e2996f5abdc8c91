"""The stake refresh report must sum stakes as bigints without losing precision."""

from stakebook.functions.fractions import unit_sum
from stakebook.plans.control.refresh import control_refresh
from tests.crowd import TABLES
from tests.support import make_timestamp, plan_of, collect_rows, write_register


def test_refreshed_stakes_are_summed_without_decimal_casts(spark, tmp_path):
    source = write_register(
        tmp_path, **TABLES, lot_filings=[(1, "top", "sub", 10, make_timestamp(3))]
    )
    report_df = control_refresh(spark, source)
    assert "partial_sum(" in plan_of(report_df) and "partial_sum(cast(" not in plan_of(
        report_df
    )
    assert collect_rows(report_df) == [("boss", "sub", 36.0, 42.0, "raised")]


def test_unit_sum_is_exact_beyond_64_bits(spark):
    units_df = spark.range(5).selectExpr(f"{2**63 - 1} - id AS units")
    assert collect_rows(units_df.agg(unit_sum("units"))) == [(5 * (2**63 - 1) - 10,)]
