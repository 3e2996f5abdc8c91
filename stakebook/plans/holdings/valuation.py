"""Portfolio valuation at current prices. Only long lots are valued; unpriced lots are excluded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    percentile_approx,
    raise_error,
    try_divide,
    try_multiply,
    try_sum,
)

from stakebook.functions.fractions import try_cast_bigint
from stakebook.functions.prices import is_finite, market_value
from stakebook.operators.ordered import Sliced
from stakebook.sources.register import Register, Source, open_register
from stakebook.sources.scratch import stage_with_metrics

QUANTILES_PER_MILLE = (100, 250, 500, 750, 900, 990, 999)

# The sketch's relative rank error is 1/accuracy, here a tenth of the top 0.1% bucket.
_QUANTILE_ACCURACY = 10_000


def position_values(spark: SparkSession, source: Source) -> DataFrame:
    """Return every priced long lot with its market value, regardless of owner."""
    register = open_register(spark, source)
    return register.long_lots.join(register.prices, "company_id").select(
        "owner_id",
        "element_no",
        "company_id",
        "shares",
        market_value().alias("market_value"),
    )


def _compute_personal_worth(register: Register, prices: DataFrame) -> DataFrame:
    """Return ``person_id, person_name, worth`` for each person with a priced long lot."""
    return (
        register.long_lots.join(prices, "company_id")
        .groupBy(col("owner_id").alias("person_id"))
        .agg(F.sum(market_value()).alias("worth"))
        .join(register.persons, "person_id")
    )


def net_worth(spark: SparkSession, source: Source) -> DataFrame:
    """Return the market value of each person's long lots, sorted by name.

    The report is keyed by name, so persons with the same name are summed; ``wealth_ranking`` keeps
    them separate. A person with no priced long lot is omitted rather than reported as zero.
    """
    register = open_register(spark, source)
    return (
        _compute_personal_worth(register, register.prices)
        .groupBy(col("person_name").alias("person"))
        .agg(F.sum("worth").alias("net_worth"))
        .orderBy("person")
    )


def wealth_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Rank every person by net worth, with the cumulative share of wealth at that rank or above.

    Worth is computed in whole cents so that ties are exact. A value that overflows 64 bits is
    ranked correctly but reported as null. Ranks are computed over range slices of the distinct
    amounts, which avoids sorting all persons in a single task.
    """
    register = open_register(spark, source)
    price_cents_sql = (
        "try_cast(round(100 * double(share_price)) AS decimal(38, 0)) AS cents"
    )
    overflow_error = raise_error("a worth in cents exceeds 38 digits")
    lot_cents = coalesce(try_multiply("shares", "cents"), overflow_error)
    worth_by_person = (
        register.personal_lots.filter("shares > 0")
        .join(
            register.prices.filter(is_finite()).selectExpr(
                "company_id", price_cents_sql
            ),
            "company_id",
        )
        .groupBy(col("owner_id").alias("person_id"))
        .agg(coalesce(try_sum(lot_cents), overflow_error).alias("worth_cents"))
    )
    persons, metrics = stage_with_metrics(
        register.persons.join(worth_by_person, "person_id", "left").fillna(
            {"worth_cents": 0}
        ),
        total=F.sum("worth_cents").cast("double"),
    )
    worth_counts = (
        persons.groupBy("worth_cents")
        .count()
        .withColumn("poverty", -col("worth_cents"))
    )
    ranks = (
        Sliced.cut(worth_counts, [], ["poverty"])
        .running_sum(
            persons_so_far=col("count"), worth_so_far=expr("worth_cents * count")
        )
        .select(
            "worth_cents",
            expr("persons_so_far - count + 1 AS wealth_rank"),
            try_divide("worth_so_far", lit(metrics["total"] or 0.0)).alias(
                "cumulative_share"
            ),
        )
    )
    return persons.join(ranks, "worth_cents").select(
        "person_id",
        "person_name",
        try_cast_bigint("worth_cents"),
        "wealth_rank",
        "cumulative_share",
    )


def approx_net_worth_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate quantiles of personal net worth with a mergeable sketch, avoiding a global sort."""
    register = open_register(spark, source)
    probabilities = [per_mille / 1000 for per_mille in QUANTILES_PER_MILLE]
    return (
        _compute_personal_worth(register, register.prices.filter(is_finite()))
        .agg(
            count("*").alias("population"),
            percentile_approx("worth", probabilities, _QUANTILE_ACCURACY).alias(
                "net_worth"
            ),
        )
        .withColumn("per_mille", lit(list(QUANTILES_PER_MILLE)))
        .select("population", inline(arrays_zip("per_mille", "net_worth")))
        .select("per_mille", "population", "net_worth")
    )
