"""Majority control, defined as voting power over strictly more than half of the issued shares."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from stakebook.functions.fractions import wide_sum
from stakebook.operators.fixpoint import Links
from stakebook.operators.graphs import find_roots
from stakebook.operators.groups import broadcast_if_small, lookup_join, union_all
from stakebook.operators.sieves import Sieve
from stakebook.sources.register import Register, Source, open_register
from stakebook.sources.scratch import checkpoint_counted, stage


def _get_voting_shares(register: Register) -> DataFrame:
    """Return ``owner_id, company_id, shares, half``, excluding non-voting treasury shares."""
    voting_holdings = register.wide_holdings.filter("owner_id != company_id")
    return lookup_join(voting_holdings, register.issuers, "company_id").selectExpr(
        "owner_id", "company_id", "shares", "num_shares div 2 AS half"
    )


def _compute_indirect_votes(
    control_pairs: DataFrame, pair_count: int, corporate_edges: Links
) -> DataFrame:
    """Return the votes that owners hold through the ``pair_count`` rows of ``control_pairs``."""
    indirect_votes = corporate_edges.follow(
        control_pairs.select("owner_id", "company_id"), "company_id", pair_count
    )
    return indirect_votes.filter("owner_id != company_id").drop("via_id")


def _find_control_pairs(
    direct_votes: DataFrame, corporate_edges: Links
) -> tuple[DataFrame, int]:
    """Return the ``owner_id, company_id`` control pairs and their count.

    Each iteration adds the votes of newly controlled companies to their controller's totals,
    exactly once. An owner who gains no company in an iteration cannot gain one later and is pruned.
    """
    is_newly_controlled = "shares > half AND NOT followed"
    vote_totals, new_count = checkpoint_counted(
        direct_votes.withColumn("followed", lit(False)), where=is_newly_controlled
    )
    frontiers = [vote_totals.filter(is_newly_controlled)]
    total_count = new_count
    while new_count:
        active_owners = broadcast_if_small(
            frontiers[-1].select("owner_id").distinct(), new_count
        )
        active_totals = lookup_join(vote_totals, active_owners, "owner_id", "left_semi")
        active_totals = active_totals.withColumn("followed", expr("shares > half"))
        new_votes = _compute_indirect_votes(
            frontiers[-1], new_count, corporate_edges
        ).withColumn("followed", lit(False))
        vote_totals, new_count = checkpoint_counted(
            active_totals.unionByName(new_votes)
            .groupBy("owner_id", "company_id", "half")
            .agg(wide_sum("shares"), F.max("followed").alias("followed")),
            where=is_newly_controlled,
        )
        frontiers.append(vote_totals.filter(is_newly_controlled))
        total_count += new_count
    return (
        union_all(df.select("owner_id", "company_id") for df in frontiers),
        total_count,
    )


def majority_control(spark: SparkSession, source: Source) -> DataFrame:
    """Return the owners with a voting majority in each company, directly or via controlled companies.

    Control starts from a direct majority, so the traversal starts only from owners who have one. A
    share total that overflows 64 bits counts in full but is reported as null.
    """
    votes = stage(_get_voting_shares(open_register(spark, source)))
    controllers = votes.filter("shares > half").select("owner_id").distinct()
    direct_votes = stage(Sieve.of(controllers).matching(votes, "owner_id"))
    held_companies = votes.selectExpr("company_id AS via_id").distinct()
    corporate_edges = votes.withColumnRenamed("owner_id", "via_id")
    corporate_edges = Links.stage(
        Sieve.of(held_companies).matching(corporate_edges, "via_id")
    )
    indirect_votes = _compute_indirect_votes(
        *_find_control_pairs(direct_votes, corporate_edges), corporate_edges
    )
    return (
        union_all([direct_votes.withColumn("direct", col("shares")), indirect_votes])
        .groupBy("owner_id", "company_id", "half")
        .agg(wide_sum("direct"), wide_sum("shares"))
        .filter("shares > half")
        .selectExpr(
            "owner_id",
            "company_id",
            "try_cast(coalesce(direct, 0) AS bigint) AS direct_shares",
            "try_cast(shares AS bigint) AS commanded_shares",
        )
    )


def ultimate_parents(spark: SparkSession, source: Source) -> DataFrame:
    """Return each company's majority holder and the ultimate parent at the root of its parent chain.

    If over-issued shares produce several majority holders, the largest is chosen, with ties broken
    by smallest id. A chain that leads into a cycle has no ultimate parent.
    """
    register = open_register(spark, source)
    parents = stage(
        _get_voting_shares(register)
        .filter("shares > half")
        .groupBy(col("company_id").alias("node"))
        .agg(expr("min(struct(-shares, owner_id)).owner_id AS parent"))
    )
    return (
        register.companies.selectExpr("company_id AS node")
        .join(parents, "node", "left")
        .join(find_roots(parents), "node", "left")
        .selectExpr(
            "node AS company_id",
            "parent AS parent_id",
            "if(parent IS NULL, node, root) AS ultimate_id",
            "if(parent IS NULL, 0, int(hops)) AS hops",
        )
    )
