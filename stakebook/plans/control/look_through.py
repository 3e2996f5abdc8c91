"""Compute economic ownership by summing over all ownership chains that visit no owner twice."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from stakebook.operators.fixpoint import Links, expand_recursively
from stakebook.operators.graphs import strongly_connected_components
from stakebook.operators.groups import flag_members
from stakebook.operators.tiles import tiled_join
from stakebook.sources.register import Source, open_register
from stakebook.sources.scratch import stage


def _flag_cycle_edges(edges: DataFrame) -> Links:
    """Stage the edges with ``in_ring``: whether each is within a strongly connected component."""
    components = strongly_connected_components(
        edges.selectExpr("via_id AS source", "company_id AS target")
    )
    components = components.select("node", "component")
    return Links.stage(
        edges.join(components.toDF("via_id", "ring"), "via_id", "left")
        .join(components.toDF("company_id", "next_ring"), "company_id", "left")
        .selectExpr(*edges.columns, "ring = next_ring AS in_ring")
    )


def _aggregate_corporate_chains(corporate_edges: DataFrame) -> DataFrame:
    """Return ``owner_id, company_id, chains, value`` aggregated over all chains between companies.

    A chain can only revisit a company in its current strongly connected component, so its visited
    set (``passed``) is reset whenever it leaves one. Chains with the same endpoints and visited set
    are then merged, however many times their paths diverged and rejoined.
    """
    edges = _flag_cycle_edges(
        corporate_edges.selectExpr("owner_id AS via_id", "company_id", "weight")
    )
    sum_exprs = [F.sum("chains").alias("chains"), F.sum("value").alias("value")]

    def extend_chains(chains: DataFrame, row_count: int) -> DataFrame:
        return (
            edges.follow(chains, "company_id", row_count)
            .filter("NOT array_contains(passed, company_id)")
            .selectExpr(
                "owner_id",
                "company_id",
                "if(in_ring, sort_array(array_append(passed, via_id)), array()) AS passed",
                "chains",
                "value * weight AS value",
            )
            .groupBy("owner_id", "company_id", "passed")
            .agg(*sum_exprs)
        )

    one_hop_chains = edges.rows.selectExpr(
        "via_id AS owner_id",
        "company_id",
        "if(in_ring, array(via_id), array()) AS passed",
        "1L AS chains",
        "weight AS value",
    )
    return (
        expand_recursively(one_hop_chains, extend_chains)
        .groupBy("owner_id", "company_id")
        .agg(*sum_exprs)
    )


def look_through_stakes(spark: SparkSession, source: Source) -> DataFrame:
    """Return each person's unrounded stake in each company, summed over all chains between them.

    Chains between companies are computed once, and persons are joined to them in a single step.
    """
    register = open_register(spark, source)
    edges = (
        register.long_lots.filter("owner_id != company_id")
        .groupBy("owner_id", "company_id")
        .agg(expr("sum(double(shares)) AS shares"))
        .join(register.issuers, "company_id")
        .selectExpr("owner_id", "company_id", "shares / num_shares AS weight")
    )
    issuer_ids = register.issuers.selectExpr("company_id AS owner_id")
    edges = stage(flag_members(edges, issuer_ids, "corporate"))
    corporate_chains = stage(_aggregate_corporate_chains(edges.filter("corporate")))

    # A person who is also a company must not be revisited; using their corporate chains ensures this.
    person_edges = edges.join(register.person_ids("owner_id"), "owner_id", "left_semi")
    person_as_company_chains = corporate_chains.join(
        register.person_ids("owner_id"), "owner_id", "left_semi"
    )
    indirect_stakes = tiled_join(
        person_edges.filter("NOT corporate").selectExpr(
            "owner_id", "company_id AS via_id", "weight"
        ),
        corporate_chains.withColumnRenamed("owner_id", "via_id"),
        ["via_id"],
    )
    return (
        person_edges.selectExpr(
            "owner_id AS person_id",
            "company_id",
            "if(corporate, 0L, 1L) AS chains",
            "weight AS direct",
            "if(corporate, 0D, weight) AS value",
        )
        .union(
            indirect_stakes.selectExpr(
                "owner_id", "company_id", "chains", "0D", "weight * value"
            )
        )
        .union(
            person_as_company_chains.selectExpr(
                "owner_id", "company_id", "chains", "0D", "value"
            )
        )
        .groupBy("person_id", "company_id")
        .agg(
            F.sum("chains").alias("chains"),
            F.sum("direct").alias("direct_fraction"),
            F.sum("value").alias("total_fraction"),
        )
    )
