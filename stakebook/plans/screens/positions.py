"""Queries on lots, filings and the resulting ownership stakes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    count,
    expr,
    greatest,
    inline,
    try_sum,
    when,
)

from stakebook.functions.fractions import (
    as_fraction,
    as_rounded_percentage,
    percent_to_units,
    shares_to_units,
    shares_to_units_decimal,
)
from stakebook.functions.lots import (
    COMPANY_KEY,
    SHARES_KEY,
    parse_lot_fields,
    parse_portfolio,
    parse_share_count,
)
from stakebook.functions.prices import market_value
from stakebook.operators.groups import lookup_join, top_with_ties
from stakebook.plans.control.stakes import (
    CONTROL_PERCENT,
    join_issued_shares,
    sum_stakes,
)
from stakebook.sources.register import Source, open_register
from stakebook.sources.scratch import stage

# Common disclosure thresholds for holdings, as (band, inclusive lower bound in percent).
DISCLOSURE_BANDS = (
    ("undisclosed", 0),
    ("notifiable", 3),
    ("substantial", 5),
    ("significant", 10),
    ("blocking", 25),
    ("controlling", 50),
)


def block_filings(
    spark: SparkSession, source: Source, min_shares: int = 10_000
) -> DataFrame:
    """Return the deduplicated filings of at least ``min_shares`` shares."""
    filings = open_register(spark, source).table("lot_filings")
    return filings.filter(col("shares") >= min_shares).distinct()


def treasury_lots(spark: SparkSession, source: Source) -> DataFrame:
    """Return the long lots that an owner holds in itself."""
    return open_register(spark, source).lots.filter(
        "shares > 0 AND owner_id = company_id"
    )


def short_positions(spark: SparkSession, source: Source) -> DataFrame:
    """Return every short lot in a known company, with the company name."""
    register = open_register(spark, source)
    return (
        register.lots.filter("shares < 0")
        .join(register.companies, "company_id")
        .select("owner_id", "element_no", "company_name", "shares")
    )


def named_positions(spark: SparkSession, source: Source) -> DataFrame:
    """Return each person's long lots in known, priced companies, with names and market values."""
    register = open_register(spark, source)
    personal_lots = register.long_lots.join(
        register.persons.toDF("owner_id", "person"), "owner_id"
    )
    priced_companies = register.companies.join(register.prices, "company_id")
    return lookup_join(personal_lots, priced_companies, "company_id").select(
        "person", "company_name", "shares", market_value().alias("market_value")
    )


def top_up_filings(spark: SparkSession, source: Source) -> DataFrame:
    """Return the pending long filings that add to an existing holding, with that holding's size.

    Filings already merged into the portfolios are excluded, as they would match their own lot. A
    holding that overflows 64 bits is null.
    """
    register = open_register(spark, source)
    filings = register.pending("lot_filings").filter("shares > 0").distinct()
    holdings = register.holdings.withColumnRenamed("shares", "shares_held")
    return lookup_join(filings, holdings, ["owner_id", "company_id"]).select(
        "filing_id", "owner_id", "company_id", "shares", "shares_held"
    )


def portfolio_breadths(spark: SparkSession, source: Source) -> DataFrame:
    """Return a histogram of owners by the number of companies they hold long."""
    company_counts = (
        open_register(spark, source)
        .holdings.groupBy("owner_id")
        .agg(count("*").alias("companies"))
    )
    return company_counts.groupBy("companies").agg(count("*").alias("owners"))


def long_share_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return the total long shares per ``company_id``, or null on 64-bit overflow."""
    lots = open_register(spark, source).long_lots
    return lots.groupBy("company_id").agg(try_sum("shares").alias("long_shares"))


def largest_lots(spark: SparkSession, source: Source) -> DataFrame:
    """Return the size of the largest long lot per ``company_id``."""
    lots = open_register(spark, source).long_lots
    return lots.groupBy("company_id").agg(F.max("shares").alias("max_shares"))


def largest_lot_holders(spark: SparkSession, source: Source) -> DataFrame:
    """Return the largest long lot in each company, including ties."""
    lots = stage(open_register(spark, source).long_lots)
    return top_with_ties(lots, ["company_id"], "shares").drop("rank")


def _compute_direct_totals(spark: SparkSession, source: Source) -> DataFrame:
    register = open_register(spark, source)
    lots = join_issued_shares(register, register.lots).withColumn(
        "units", shares_to_units_decimal()
    )
    return sum_stakes(lots).filter("units > 0")


def summed_direct_stakes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the exact sum of long-lot fractions (8 decimal places each) per owner and company."""
    fraction = as_fraction(col("units")).alias("fraction")
    return _compute_direct_totals(spark, source).select(
        "owner_id", "company_id", fraction
    )


def direct_percentages(spark: SparkSession, source: Source) -> DataFrame:
    """Return the direct ownership percentage per owner and company, rounded half up to 4 places."""
    percentage = as_rounded_percentage(col("units")).alias("percentage")
    return _compute_direct_totals(spark, source).select(
        "owner_id", "company_id", percentage
    )


def large_direct_stakes(
    spark: SparkSession, source: Source, threshold: float = CONTROL_PERCENT
) -> DataFrame:
    """Return the owners whose direct stake in a company exceeds ``threshold`` percent."""
    large_stakes = _compute_direct_totals(spark, source).filter(
        col("units") > percent_to_units(threshold)
    )
    return large_stakes.select(
        "owner_id", "company_id", as_fraction(col("units")).alias("fraction")
    )


def disclosure_bands(spark: SparkSession, source: Source) -> DataFrame:
    """Count the direct holdings in each disclosure band, including empty bands."""
    values_sql = ", ".join(
        f"('{band}', {percent})" for band, percent in DISCLOSURE_BANDS
    )
    bands = spark.sql(f"SELECT * FROM VALUES {values_sql} AS bands(band, from_percent)")
    thresholds_met = (
        when(col("units") >= percent_to_units(p), p) for _, p in DISCLOSURE_BANDS
    )
    highest_threshold = greatest(*thresholds_met).alias("from_percent")
    counts = _compute_direct_totals(spark, source).groupBy(highest_threshold).count()
    return bands.join(counts, "from_percent", "left").selectExpr(
        "band", "from_percent", "coalesce(count, 0) AS holdings"
    )


def filed_fractions(spark: SparkSession, source: Source) -> DataFrame:
    """Return each long filing as an exact 8-decimal fraction of its company's issued shares."""
    register = open_register(spark, source)
    exact_fraction = as_fraction(shares_to_units())
    return (
        register.table("lot_filings")
        .filter("shares > 0")
        .distinct()
        .join(register.issuers, "company_id")
        .select(
            "filing_id",
            coalesce(exact_fraction, expr("shares / num_shares")).alias("fraction"),
        )
    )


def portfolio_readability(spark: SparkSession, source: Source) -> DataFrame:
    """Count each portfolio's elements and how many of them fail to parse as lots."""
    parse_errors = parse_portfolio("company_wise_shares")["problem"]
    return open_register(spark, source).portfolios.select(
        "owner_id",
        array_size("company_wise_shares").alias("element_count"),
        array_size(array_compact(parse_errors)).alias("unreadable_count"),
    )


def raw_lot_fields(spark: SparkSession, source: Source) -> DataFrame:
    """Extract each element's company and shares fields as raw strings, or null if not found."""
    elements = open_register(spark, source).portfolios.selectExpr(
        "owner_id", "posexplode(company_wise_shares) AS (place, text)"
    )
    return elements.select("*", inline(array(parse_lot_fields("text")))).selectExpr(
        "owner_id",
        "place + 1 AS element_no",
        f"{COMPANY_KEY} AS company_text",
        f"{SHARES_KEY} AS shares_text",
    )


def share_count_spellings(spark: SparkSession, source: Source) -> DataFrame:
    """Return each distinct raw share count string with its frequency and parsed value, if any."""
    return (
        raw_lot_fields(spark, source)
        .filter("shares_text IS NOT NULL")
        .groupBy("shares_text")
        .agg(count("*").alias("elements"))
        .withColumn("shares", parse_share_count("shares_text"))
    )
