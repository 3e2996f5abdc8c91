"""Test that links above the broadcast threshold are not collected to the driver on each hop."""

from stakebook.operators.fixpoint import Links
from stakebook.operators.groups import BROADCAST_ROWS
from tests.support import assert_same_rows, plan_of


def stage_links_above_broadcast_threshold(spark) -> Links:
    return Links.stage(
        spark.range(BROADCAST_ROWS + 1).selectExpr("id AS via_id", "-id AS next")
    )


def test_frontier_of_unknown_size_uses_sort_merge_join(spark):
    hop_df = stage_links_above_broadcast_threshold(spark).follow(spark.range(3), "id")
    assert "SortMergeJoin [via_id" in plan_of(hop_df)
    assert_same_rows(hop_df, [(node, -node) for node in range(3)])


def test_small_frontier_filters_links_with_broadcast_semi_join(spark):
    hop_df = stage_links_above_broadcast_threshold(spark).follow(
        spark.range(3).selectExpr("id", "array(id) AS chain"), "id", 3
    )
    broadcast_joins = [
        line for line in plan_of(hop_df).splitlines() if "BroadcastHashJoin" in line
    ]
    assert broadcast_joins and all("LeftSemi" in line for line in broadcast_joins)
    assert_same_rows(hop_df, [(node, [node], -node) for node in range(3)])
