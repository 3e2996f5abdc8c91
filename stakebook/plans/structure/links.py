"""Ownership graph queries: cycles, groups and paths formed by long positions between companies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakebook.functions.fractions import wide_sum
from stakebook.operators.fixpoint import Links, fixpoint
from stakebook.operators.graphs import (
    connected_components,
    strongly_connected_components,
)
from stakebook.operators.reachability import Condensation
from stakebook.sources.register import Register, Source, open_register
from stakebook.sources.scratch import stage


def _get_corporate_edges(register: Register) -> DataFrame:
    """Return the distinct ``source, target`` edges where one company is long in another."""
    return (
        register.corporate_lots.filter("shares > 0")
        .selectExpr("owner_id AS source", "company_id AS target")
        .distinct()
        .join(register.company_ids("target"), "target", "left_semi")
    )


def ownership_cycles(spark: SparkSession, source: Source) -> DataFrame:
    """Return the companies that directly or indirectly own part of themselves.

    Companies are grouped by strongly connected component; ``ring_id`` is its smallest company id.
    """
    edges_df = stage(_get_corporate_edges(open_register(spark, source)))
    self_loops_df = edges_df.filter("source = target").selectExpr(
        "source AS node", "true AS direct"
    )
    return (
        strongly_connected_components(edges_df)
        .join(self_loops_df, "node", "full")
        .selectExpr(
            "node AS company_id",
            "coalesce(component, node) AS ring_id",
            "coalesce(size, 1) AS ring_size",
            "direct IS NOT NULL AS holds_itself",
        )
    )


def corporate_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group companies by connected component, treating holdings above 10% as undirected edges."""
    register = open_register(spark, source)
    edges_df = (
        register.corporate_lots.filter("shares > 0 AND owner_id != company_id")
        .groupBy("owner_id", "company_id")
        .agg(wide_sum("shares"))
        .join(register.issuers, "company_id")
        .filter("shares > num_shares div 10")
        .selectExpr("owner_id AS source", "company_id AS target")
    )
    components_df = connected_components(edges_df).withColumnRenamed(
        "node", "company_id"
    )
    return register.companies.join(components_df, "company_id", "left").selectExpr(
        "company_id",
        "coalesce(component, company_id) AS group_id",
        "coalesce(size, 1) AS group_size",
    )


def corporate_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Return the transitive closure of corporate holdings, including self-pairs from cycles."""
    edges_df = _get_corporate_edges(open_register(spark, source))
    return Condensation.of(edges_df).reachable_pairs().toDF("owner_id", "company_id")


def corporate_footprints(spark: SparkSession, source: Source) -> DataFrame:
    """Count the other companies that each company ``holds`` and is ``held_by``, transitively.

    The counts correspond to ``corporate_reach``, but each strongly connected component is counted
    as a unit, so its pairs are never materialized. Companies with no edges are excluded.
    """
    edges_df = _get_corporate_edges(open_register(spark, source))
    return (
        Condensation.of(edges_df).reach_counts().toDF("company_id", "holds", "held_by")
    )


def shortest_ownership_chains(spark: SparkSession, source: Source) -> DataFrame:
    """Return the shortest path from each company to every other it reaches, breaking ties by id."""
    edges_df = _get_corporate_edges(open_register(spark, source)).filter(
        "source != target"
    )
    links = Links.stage(edges_df.selectExpr("source AS via_id", "target"))

    def extend_paths(paths_df: DataFrame, size: int) -> DataFrame:
        return (
            links.follow(paths_df, "company_id", size)
            .filter("NOT array_contains(chain, target)")
            .selectExpr(
                "owner_id",
                "target AS company_id",
                "array_append(chain, target) AS chain",
            )
        )

    seed_df = links.rows.selectExpr(
        "via_id AS owner_id", "target AS company_id", "array(via_id, target) AS chain"
    )
    return fixpoint(
        seed_df, extend_paths, origin="owner_id", key=["owner_id", "company_id"]
    ).selectExpr(
        "owner_id",
        "company_id",
        "depth + 1 AS hops",
        "array_join(chain, '>') AS chain_ids",
    )
