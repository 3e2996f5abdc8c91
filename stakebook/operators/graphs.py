"""Connected components and root finding for graphs given as ``source, target`` edges.

All three algorithms keep one row per node and use pointer jumping, so a long chain converges in
roughly logarithmic iterations and the transitive closure is never materialized.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, expr, lit

from stakebook.operators.groups import lookup_join, union_all, with_group_aggregates
from stakebook.sources.scratch import release_staged, stage, stage_counted

_STEPS_PER_JOB = 4
_TRIM_RATIO_THRESHOLD = 0.75


def _reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.withColumns({"source": col("target"), "target": col("source")})


def _label_by_first_ancestor(
    edges: DataFrame, seed: int, undirected: bool
) -> DataFrame:
    """Label each node with the first node, in hash order, from which it is reachable.

    Returns ``graph, node, label``. ``edges`` may contain several graphs, identified by ``graph``.
    Ordering by a hash seeded with ``seed`` prevents ids that happen to be sorted along a chain
    from slowing down pointer jumping.
    """
    labels = edges.selectExpr(
        "graph", "explode(array(source, target)) AS node"
    ).distinct()
    labels = labels.withColumn("label", col("node"))
    min_label = expr(f"min(struct(xxhash64({seed}, label), label)).label AS label")
    previous_label = expr("max(if(node = target, label, NULL)) AS previous")
    while True:
        stale_labels = labels
        shortcuts = [
            "(node AS source, node AS target)",
            "(label AS source, node AS target)",
        ]
        if undirected:
            shortcuts.append("(node AS source, label AS target)")
        shortcut_edges = labels.selectExpr(
            "graph", f"inline(array({', '.join(shortcuts)}))"
        )
        all_edges = edges.unionByName(shortcut_edges).withColumnRenamed(
            "source", "node"
        )
        for _ in range(_STEPS_PER_JOB):
            labels = (
                lookup_join(
                    all_edges,
                    labels.select("graph", "node", "label"),
                    ["graph", "node"],
                )
                .groupBy("graph", "target")
                .agg(min_label, previous_label)
                .withColumnRenamed("target", "node")
            )
        labels, changed_count = stage_counted(labels, where="label != previous")
        release_staged(stale_labels)
        if not changed_count:
            return labels.drop("previous")


def _name_components(labels: DataFrame) -> DataFrame:
    return with_group_aggregates(
        labels, ["label"], component=(F.min, "node"), size=(F.sum, lit(1))
    ).drop("label")


def component_labels(edges: DataFrame) -> DataFrame:
    """Return ``node, label`` for each node in ``edges``, using any one member as component label."""
    symmetric_sql = (
        "inline(array((source, target), (target AS source, source AS target)))"
    )
    edges = stage(edges.selectExpr("0 AS graph", symmetric_sql))
    return _label_by_first_ancestor(edges, 0, undirected=True).drop("graph")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component, size`` for each node in ``edges``, ignoring edge direction.

    A component is identified by its smallest node.
    """
    return _name_components(component_labels(edges))


def _trim_edges(edges: DataFrame, edge_count: int) -> tuple[DataFrame, int]:
    """Repeatedly drop the edges of source and sink nodes until a pass removes too few."""
    endpoints_sql = (
        "inline(array((source AS node, 1 AS way), (target AS node, 2 AS way)))"
    )
    while edge_count:
        internal = (
            edges.selectExpr(endpoints_sql)
            .groupBy("node")
            .agg(bit_or("way").alias("ways"))
        )
        internal = internal.filter("ways = 3").select("node").hint("merge")
        for endpoint in ("source", "target"):
            edges = lookup_join(edges, internal.toDF(endpoint), endpoint, "left_semi")
        previous_count = edge_count
        edges, edge_count = stage_counted(edges)
        if edge_count > previous_count * _TRIM_RATIO_THRESHOLD:
            break
    return edges, edge_count


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component, size`` for nodes on a cycle with at least one other node.

    Each iteration labels every node with its first ancestor and first descendant in hash order.
    If the two labels match, the node belongs to that label's component. An edge whose endpoints
    differ in either label cannot be on a cycle, so dropping it splits the remaining graph into
    progressively smaller subgraphs.
    """
    edges, edge_count = stage_counted(
        edges.filter("source != target").select("source", "target")
    )
    resolved = [edges.selectExpr("source AS node", "target AS label").limit(0)]
    for seed in count():
        edges, edge_count = _trim_edges(edges, edge_count)
        if not edge_count:
            break
        forward_and_reverse = edges.selectExpr("*", "0 AS graph").unionByName(
            _reverse_edges(edges).selectExpr("*", "1 AS graph")
        )
        labels = (
            _label_by_first_ancestor(forward_and_reverse, seed, undirected=False)
            .groupBy("node")
            .agg(
                expr("min_by(label, graph) AS above"),
                expr("max_by(label, graph) AS below"),
            )
        )
        resolved.append(
            labels.filter("above = below").selectExpr("node", "above AS label")
        )
        unresolved = labels.filter("above != below")
        edges = lookup_join(
            edges, unresolved.withColumnRenamed("node", "source"), "source"
        )
        edges = lookup_join(
            edges,
            unresolved.withColumnRenamed("node", "target"),
            ["target", "above", "below"],
            "left_semi",
        )
        edges, edge_count = stage_counted(edges.select("source", "target"))
    return _name_components(stage(union_all(resolved))).filter("size > 1")


def find_roots(parents: DataFrame) -> DataFrame:
    """Return ``node, root, hops`` for each ``node, parent`` row whose ancestry ends at a root.

    Each iteration doubles the distance a pointer covers. If an iteration resolves no new nodes,
    all remaining nodes lead into cycles and are excluded.
    """
    pointers = parents.selectExpr(
        "node", "parent AS root", "1L AS hops", "false AS arrived"
    )
    resolved_count = 0
    while True:
        next_pointers = pointers.toDF("root", "next_root", "next_hops", "next_arrived")
        advanced = (
            pointers.filter("NOT arrived")
            .join(next_pointers, "root", "left")
            .selectExpr(
                "node",
                "coalesce(next_root, root) AS root",
                "hops + coalesce(next_hops, 0) AS hops",
                "coalesce(next_arrived, true) AS arrived",
            )
        )
        stale_pointers = pointers
        previous_count = resolved_count
        pointers, resolved_count = stage_counted(
            pointers.filter("arrived").union(advanced), where="arrived"
        )
        release_staged(stale_pointers)
        if resolved_count == previous_count:
            return pointers.filter("arrived").drop("arrived")
