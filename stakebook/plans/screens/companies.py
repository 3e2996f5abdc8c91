"""Queries on companies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, try_sum

from stakebook.functions.prices import is_valid_price, market_value
from stakebook.sources.feeds import filter_valid_quotes
from stakebook.sources.register import Source, open_register


def company_directory(spark: SparkSession, source: Source) -> DataFrame:
    """Return each board company with its issued shares in millions and its seat count."""
    return open_register(spark, source).boards.selectExpr(
        "company_id",
        "company_name AS company",
        "num_shares / 1e6 AS million_shares",
        "array_size(person_ids) AS seat_count",
    )


def industry_tags(spark: SparkSession, source: Source) -> DataFrame:
    """Explode the stored industry lists into one row per entry, keeping nulls and duplicates."""
    industries = open_register(spark, source).table("company_industries")
    return industries.select("company_id", explode("industry_names").alias("industry"))


def industry_directory(spark: SparkSession, source: Source) -> DataFrame:
    """Return the company names in each industry, sorted by industry and then by name."""
    members = open_register(spark, source).industry_members
    return members.selectExpr("industry", "company_name AS company").orderBy(
        "industry", "company"
    )


def market_caps(spark: SparkSession, source: Source) -> DataFrame:
    """Return the market cap (issued shares times price) of each company that has both values."""
    register = open_register(spark, source)
    return register.issuers.join(
        register.prices.filter(is_valid_price()), "company_id"
    ).select("company_id", market_value("num_shares").alias("market_cap"))


def market_weights(spark: SparkSession, source: Source) -> DataFrame:
    """Return each company's fraction of the total market cap."""
    caps = market_caps(spark, source)
    total_cap = caps.agg(F.sum("market_cap")).scalar()
    return caps.select("company_id", (col("market_cap") / total_cap).alias("weight"))


def quoted_companies(spark: SparkSession, source: Source) -> DataFrame:
    """Return the companies with a valid quote in the price feed."""
    register = open_register(spark, source)
    quoted_ids = (
        filter_valid_quotes(register.table("price_updates"))
        .select("company_id")
        .distinct()
    )
    return register.companies.filter(col("company_id").isin(quoted_ids)).drop(
        "num_shares"
    )


def unpriced_companies(spark: SparkSession, source: Source) -> DataFrame:
    """Return the companies with no stored price, whose shares are excluded from valuations."""
    register = open_register(spark, source)
    return register.companies.join(register.prices, "company_id", "left_anti").drop(
        "num_shares"
    )


def undeletable_company_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Return the company ids that cannot be deleted as a price or industry row references them."""
    register = open_register(spark, source)
    classified_ids = register.table("company_industries").select("company_id")
    return register.prices.select("company_id").union(classified_ids).distinct()


def companies_with_blocks(spark: SparkSession, source: Source) -> DataFrame:
    """Return the companies in which a single lot accounts for at least 5% of the issued shares."""
    register = open_register(spark, source)
    largest_lots = register.long_lots.groupBy(col("company_id").alias("held_id")).agg(
        F.max("shares").alias("shares")
    )
    has_block = expr("held_id = company_id AND shares > (num_shares - 1) div 20")
    return register.issuers.join(largest_lots, has_block, "left_semi")


def fully_invested_boards(spark: SparkSession, source: Source) -> DataFrame:
    """Return the board companies in which every director is long. Empty boards are included."""
    register = open_register(spark, source)
    holdings = register.long_lots.selectExpr("company_id", "owner_id AS person_id")
    uninvested_directors = register.directorships.join(
        holdings, ["company_id", "person_id"], "left_anti"
    )
    return register.boards.join(uninvested_directors, "company_id", "left_anti").select(
        "company_id", "company_name"
    )


def reciprocal_holdings(spark: SparkSession, source: Source) -> DataFrame:
    """Return ordered pairs of distinct companies that hold each other, with both share totals.

    A total that overflows 64 bits is null.
    """
    holdings = (
        open_register(spark, source)
        .corporate_lots.filter("shares > 0")
        .groupBy("owner_id", "company_id")
        .agg(try_sum("shares").alias("shares"))
    )
    reciprocal_condition = "a.owner_id = b.company_id AND a.company_id = b.owner_id"
    return (
        holdings.alias("a")
        .join(
            holdings.alias("b"),
            expr(f"{reciprocal_condition} AND a.owner_id != b.owner_id"),
        )
        .selectExpr(
            "a.owner_id", "a.company_id", "a.shares", "b.shares AS shares_held_back"
        )
    )
