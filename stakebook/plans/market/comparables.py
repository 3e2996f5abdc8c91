"""Companies with similar market caps, for matched samples and comparable company analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stakebook.operators.ranges import range_join
from stakebook.plans.screens.companies import market_caps
from stakebook.sources.register import Source
from stakebook.sources.scratch import stage


def comparable_companies(
    spark: SparkSession, source: Source, tolerance: float = 0.001
) -> DataFrame:
    """Pair each company with the others whose market cap is within a relative ``tolerance`` of it.

    Companies in any industry can match. Matches per company grow with the number of companies,
    so use a smaller tolerance for a large register.
    """
    company_caps = stage(market_caps(spark, source))
    market_cap = col("market_cap")
    cap_ranges = company_caps.withColumns(
        {"least": market_cap * (1 - tolerance), "most": market_cap * (1 + tolerance)}
    )
    candidates = company_caps.toDF("comparable_id", "comparable_cap")
    return (
        range_join(cap_ranges, candidates, "comparable_cap", "least", "most")
        .filter("company_id != comparable_id")
        .select("company_id", "comparable_id", "market_cap", "comparable_cap")
    )
