"""Reachability in a directed graph, computed on its condensation.

All nodes in a strongly connected component reach the same nodes. Each component is therefore
collapsed to one node, the transitive closure is computed on the resulting DAG, and components are
expanded to their members at the end. A cycle of n nodes adds no work to the closure loop, whereas
traversing its edges would cost up to O(n^3).
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from stakebook.operators.fixpoint import Links, fixpoint
from stakebook.operators.graphs import strongly_connected_components
from stakebook.operators.groups import lookup_join
from stakebook.operators.tiles import tiled_join
from stakebook.sources.scratch import stage


def _transitive_closure(dag_edges: DataFrame) -> DataFrame:
    links = Links.stage(dag_edges.selectExpr("source AS via_id", "target AS onward"))

    def extend_paths(paths: DataFrame, path_count: int) -> DataFrame:
        return links.follow(paths, "target", path_count).selectExpr(
            "source", "onward AS target"
        )

    direct_edges = links.rows.toDF("source", "target")
    return fixpoint(
        direct_edges, extend_paths, origin="source", seed_size=links.count
    ).drop("depth")


@dataclass(frozen=True)
class Condensation:
    """A directed graph with each strongly connected component collapsed to one node.

    ``members`` maps each ``node`` to its ``component``. ``reach`` holds the reachable
    ``source, target`` component pairs, and pairs a component with itself if it contains a cycle,
    including a self-loop.
    """

    members: DataFrame
    reach: DataFrame

    @classmethod
    def of(cls, edges: DataFrame) -> "Condensation":
        """Build the condensation from non-null ``source, target`` edges. Duplicates are allowed."""
        edges = stage(edges.select("source", "target"))
        nodes = edges.selectExpr("explode(array(source, target)) AS node").distinct()
        members = nodes.join(strongly_connected_components(edges), "node", "left")
        members = stage(
            members.selectExpr("node", "coalesce(component, node) AS component")
        )
        # Per-node tables grow with the graph, so hint a sort-merge join to prevent a broadcast.
        for endpoint in ("source", "target"):
            joined = lookup_join(
                edges, members.toDF(endpoint, "component").hint("merge"), endpoint
            )
            edges = joined.withColumn(endpoint, col("component")).select(
                "source", "target"
            )
        edges = stage(edges.distinct())
        closure = _transitive_closure(edges.filter("source != target"))
        return cls(members, stage(closure.union(edges.filter("source = target"))))

    def reachable_pairs(self) -> DataFrame:
        """Return the distinct ``source, target`` node pairs with a path from source to target."""
        source_nodes = stage(
            tiled_join(self.reach, self.members.toDF("start", "source"), ["source"])
        )
        pairs = tiled_join(
            source_nodes, self.members.toDF("finish", "target"), ["target"]
        )
        return pairs.selectExpr("start AS source", "finish AS target")

    def reach_counts(self) -> DataFrame:
        """Return ``node, descendants, ancestors``, with counts that exclude the node itself."""
        sizes = stage(self.members.groupBy("component").agg(count("*").alias("size")))
        component_pairs = self.reach.filter("source != target").selectExpr(
            "stack(2, source, target, true, target, source, false) AS (own, component, below)"
        )
        external_counts = lookup_join(
            component_pairs, sizes.hint("merge"), "component"
        ).selectExpr(
            "own AS component",
            "if(below, size, 0) AS descendants",
            "if(below, 0, size) AS ancestors",
        )
        totals = (
            external_counts.union(sizes.selectExpr("component", "size - 1", "size - 1"))
            .groupBy("component")
            .agg(*(F.sum(name).alias(name) for name in ("descendants", "ancestors")))
        )
        return lookup_join(self.members, totals.hint("merge"), "component").drop(
            "component"
        )
