"""Compute the consolidated value of each corporate group, eliminating intra-group holdings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from stakebook.functions.fractions import wide_sum
from stakebook.functions.prices import is_finite, market_value
from stakebook.operators.groups import lookup_join, union_all
from stakebook.plans.control.majority import ultimate_parents
from stakebook.sources.register import Register, Source, open_register
from stakebook.sources.scratch import stage

_VALUE_COLUMNS = (
    "gross_value",
    "internal_value",
    "net_value",
    "minority_value",
    "outside_value",
)


def _assign_companies_to_groups(register: Register) -> DataFrame:
    """Return ``company_id, head_id, hops``, with ``num_shares, share_price`` if both are valid."""
    priced_issuers = register.issuers.join(
        register.prices.filter(is_finite()), "company_id"
    )
    group_heads = ultimate_parents(register.spark, register).withColumnRenamed(
        "ultimate_id", "head_id"
    )
    return group_heads.drop("parent_id").join(priced_issuers, "company_id", "left")


def group_consolidation(spark: SparkSession, source: Source) -> DataFrame:
    """Value the companies under each ultimate parent without double-counting shares.

    ``gross_value`` is the value of all shares issued by the ``members``, and ``net_value`` excludes
    the ``internal_value`` that they hold in one another. ``minority_value`` is held in members by
    anyone other than a member or the ultimate parent, and ``outside_value`` is held by members in
    other companies. Only companies with positive issued shares and a finite price are valued.
    """
    register, _ = open_register(spark, source).with_staged_lots()
    companies = stage(_assign_companies_to_groups(register))
    members = companies.filter("head_id IS NOT NULL")
    owners = members.selectExpr("company_id AS owner_id", "head_id AS owner_head")
    lots = lookup_join(
        register.long_lots, companies.filter("share_price IS NOT NULL"), "company_id"
    )
    # A company's outside owners are all treated alike, so aggregate them before staging.
    holdings = stage(
        lookup_join(lots, owners, "owner_id", "left")
        .withColumn("internal", expr("coalesce(owner_head = head_id, false)"))
        .withColumn("minority", expr("NOT internal AND owner_id != head_id"))
        .groupBy("company_id", "share_price", "owner_head", "internal", "minority")
        .agg(wide_sum("shares"))
    )
    share_totals = holdings.groupBy("company_id").agg(
        *(
            expr(f"sum(if({category}, shares, 0)) AS {category}")
            for category in ("internal", "minority")
        )
    )
    member_values = members.join(share_totals, "company_id", "left").select(
        "head_id",
        "hops",
        market_value("num_shares").alias("gross_value"),
        market_value("internal").alias("internal_value"),
        market_value("num_shares - coalesce(internal, 0)").alias("net_value"),
        market_value("minority").alias("minority_value"),
    )
    outside_values = holdings.filter("owner_head IS NOT NULL AND NOT internal").select(
        col("owner_head").alias("head_id"), market_value().alias("outside_value")
    )
    sum_exprs = (
        expr(f"coalesce(sum({column}), 0D) AS {column}") for column in _VALUE_COLUMNS
    )
    return (
        union_all([member_values, outside_values])
        .groupBy("head_id")
        .agg(count("hops").alias("members"), *sum_exprs, F.max("hops").alias("depth"))
        .filter("depth > 0")
        .drop("depth")
    )
