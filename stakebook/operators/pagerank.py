"""PageRank over members of overlapping groups, without expanding the groups into cliques.

A member's neighbours are the other members of its largest group (its ``home``), plus any it shares
only other groups with. The home group contributes the same sum to all its members, so that sum is
stored once, on a group node. A member's score is its own node's value plus its home group node's.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from stakebook.errors import NotSettledError
from stakebook.operators.groups import lookup_join
from stakebook.operators.tiles import tiled_join
from stakebook.sources.scratch import checkpoint_counted, release_staged, stage

_STEPS_PER_JOB = 3
_MAX_JOBS = 400


def _member_node_sql(member_col: str) -> str:
    return f"concat('m', {member_col})"


def _group_node_sql(group_col: str) -> str:
    return f"concat('g', {group_col})"


def _build_graph(memberships: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the degrees (``member, home, degree``) and edges (``source, target, weight``)."""
    home_groups = memberships.groupBy("member").agg(
        expr("max(struct(size, group)) AS home")
    )
    home_groups = stage(
        home_groups.selectExpr("member AS receiver", "home.group AS home", "home.size")
    )
    members = memberships.select("group", "member")
    other_groups = (
        members.toDF("group", "receiver")
        .join(home_groups, "receiver")
        .filter("group != home")
    )
    external_neighbours = stage(
        tiled_join(other_groups, members, ["group"])
        .select("home", "member", "receiver")
        .distinct()
        .join(members.toDF("home", "member"), ["home", "member"], "left_anti")
    )
    degrees = stage(
        home_groups.selectExpr("receiver AS member", "home", "size - 1 AS neighbours")
        .union(external_neighbours.selectExpr("receiver", "home", "1"))
        .groupBy("member", "home")
        .agg(F.sum("neighbours").alias("degree"))
    )
    contributions = (
        external_neighbours.selectExpr(
            "member", f"{_member_node_sql('receiver')} AS target", "1 AS sign"
        ).union(members.selectExpr("member", _group_node_sql("group"), "1"))
        # Subtract the member's own contribution, which is included in its home group's sum.
        .union(home_groups.selectExpr("receiver", _member_node_sql("receiver"), "-1"))
    )
    # The last edge is a zero-weight self-loop that passes each node's state to the next iteration.
    sources_sql = f"""inline(array(({_member_node_sql('member')}, sign / degree),
                              ({_group_node_sql('home')}, sign / degree),
                              (target AS col1, 0D))) AS (source, weight)"""
    edges = (
        contributions.join(degrees, "member")
        .selectExpr("target", sources_sql)
        .groupBy("source", "target")
    )
    return degrees, stage(edges.agg(F.sum("weight").alias("weight")))


def group_pagerank(
    memberships: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Return ``member, degree, score``, treating members that share any group as neighbours.

    ``memberships`` must have distinct ``group, member`` rows with each group's ``size``. Scores
    average 1, and members without neighbours are excluded.

    The graph is undirected, so Chebyshev acceleration applies and converges in about a third of
    the steps of power iteration. Iteration stops when no score's residual exceeds
    ``tolerance * (1 - damping)``, which bounds each score's relative error by ``tolerance``.
    """
    degrees, edges = _build_graph(memberships.filter("size > 1"))
    state_cols = ["value", "previous", "boost"]
    agg_exprs = [expr("sum(value * weight) AS inflow")]
    agg_exprs += [
        expr(f"max(if(source = target, {name}, NULL)) AS {name}") for name in state_cols
    ]
    base_score = "double(startswith(target, 'm'))"
    power_step = f"({1 - damping}D * {base_score} + {damping}D * inflow)"
    update_exprs = [
        "target AS source",
        f"previous + boost * ({power_step} - previous) AS value",
        "value AS previous",
        f"1 / (1 - {damping**2}D * if(boost = 1, 0.5D, boost / 4)) AS boost",
        f"{power_step} AS plain",
    ]
    not_converged = f"abs(plain - previous) > {tolerance * (1 - damping) / 2}D"

    nodes = edges.filter("source = target").selectExpr(
        "source", f"{base_score} AS value", f"{base_score} AS previous", "1D AS boost"
    )
    for _ in range(_MAX_JOBS):
        stale_nodes = nodes
        for _ in range(_STEPS_PER_JOB):
            nodes = (
                lookup_join(edges, nodes, "source").groupBy("target").agg(*agg_exprs)
            )
            nodes = nodes.selectExpr(*update_exprs)
        nodes, unconverged_count = checkpoint_counted(nodes, where=not_converged)
        release_staged(stale_nodes)
        if not unconverged_count:
            node_ids = f"explode(array({_member_node_sql('member')}, {_group_node_sql('home')})) AS source"
            partial_scores = degrees.selectExpr("member", "degree", node_ids).join(
                nodes, "source"
            )
            return partial_scores.groupBy("member", "degree").agg(
                F.sum("plain").alias("score")
            )
    raise NotSettledError(f"scores do not come within {tolerance} of a solution")
