"""Aggregates by industry. A company is counted in full in each of its industries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
)

from stakebook.functions.prices import is_finite, market_value
from stakebook.operators.groups import lookup_join
from stakebook.sources.register import Source, open_register

# 2^14 HyperLogLog buckets give a standard error of 0.8%; small sets are counted almost exactly.
_SKETCH_BITS = 14


def industry_market_value(spark: SparkSession, source: Source) -> DataFrame:
    """Return each industry's market value and most valuable company; the smallest id breaks ties."""
    register = open_register(spark, source)
    leader_sql = "min(if(value IS NULL, NULL, struct(-value, company_id))).company_id AS leader_id"
    return (
        register.industry_members.join(
            register.prices.filter(is_finite()), "company_id", "left"
        )
        .withColumn("value", market_value("num_shares"))
        .groupBy("industry")
        .agg(
            count("*").alias("companies"),
            count("value").alias("valued_companies"),
            F.sum("value").alias("market_value"),
            expr(leader_sql),
        )
    )


def industry_exposure(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the market value and portfolio weight of each person's holdings per industry."""
    register = open_register(spark, source)
    # Each lot is also emitted once with a null industry, which aggregates to the portfolio total. A
    # portfolio is one stored row, so a single shuffle by owner covers the aggregation, window and join.
    industry_sql = "explode(concat(coalesce(industries, array()), array(string(NULL)))) AS industry"
    portfolio_total_sql = (
        "max(if(industry IS NULL, market_value, NULL)) OVER (PARTITION BY person_id)"
    )
    lots = register.long_lots.withColumnRenamed("owner_id", "person_id")
    priced_companies = register.prices.join(
        register.industry_lists, "company_id", "left"
    )
    return (
        lookup_join(lots, priced_companies, "company_id")
        .select("person_id", market_value().alias("value"), expr(industry_sql))
        .repartition("person_id")
        .groupBy("person_id", "industry")
        .agg(F.sum("value").alias("market_value"))
        .selectExpr("*", f"try_divide(market_value, {portfolio_total_sql}) AS weight")
        .filter("industry IS NOT NULL")
        .join(register.person_ids(), "person_id")
    )


def approx_industry_holders(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each industry's distinct shareholders by merging per-company HyperLogLog sketches."""
    register = open_register(spark, source)
    return (
        register.long_lots.groupBy("company_id")
        .agg(hll_sketch_agg(xxhash64("owner_id"), _SKETCH_BITS).alias("holders"))
        .join(register.industry_members, "company_id")
        .groupBy("industry")
        .agg(
            count("*").alias("held_companies"),
            hll_sketch_estimate(hll_union_agg("holders")).alias("holders"),
        )
    )
