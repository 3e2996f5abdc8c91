"""Outlier detection for quotes that pass schema validation but are almost certainly wrong."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, expr, lit

from stakebook.operators.groups import lookup_join
from stakebook.operators.ordered import Sliced
from stakebook.sources.feeds import filter_valid_quotes
from stakebook.sources.register import Source, open_register
from stakebook.sources.scratch import stage

_PERIOD_KEY_COLUMNS = ["company_id", "month"]


def price_spikes(
    spark: SparkSession, source: Source, factor: float = 10.0
) -> DataFrame:
    """Return valid quotes more than ``factor`` times above or below the company's monthly median.

    A price with a misplaced decimal point or in cents is still finite and positive, so merges and
    streams accept it and it distorts every holder's net worth. Run this before merging a feed.

    ``usual_price`` is the exact median (the mean of the middle two for an even number of quotes).
    A month can only contain a spike if its max/min price ratio exceeds ``factor``, so only those
    months are sorted.
    """
    register = open_register(spark, source)
    quotes = filter_valid_quotes(register.table("price_updates"))
    quotes = quotes.withColumn("month", expr("trunc(date(quoted_at), 'month')"))
    volatile_months = stage(
        quotes.groupBy(*_PERIOD_KEY_COLUMNS)
        .agg(expr(f"max(share_price) > min(share_price) * {factor}D AS wide"))
        .filter("wide")
        .join(register.company_ids(), "company_id", "left_semi")
    )
    candidates = stage(
        lookup_join(
            quotes, volatile_months, _PERIOD_KEY_COLUMNS, "left_semi"
        ).distinct()
    )
    ranked = Sliced.cut(
        candidates, _PERIOD_KEY_COLUMNS, ["share_price", "update_id"]
    ).running_sum(place=lit(1))
    medians = (
        lookup_join(
            ranked,
            candidates.groupBy(*_PERIOD_KEY_COLUMNS).count(),
            _PERIOD_KEY_COLUMNS,
        )
        .filter("2 * place - count BETWEEN 0 AND 2")
        .groupBy(*_PERIOD_KEY_COLUMNS)
        .agg(avg("share_price").alias("usual_price"))
    )
    return (
        lookup_join(candidates, medians, _PERIOD_KEY_COLUMNS)
        .filter(
            f"share_price > usual_price * {factor}D OR share_price * {factor}D < usual_price"
        )
        .select("update_id", "company_id", "quoted_at", "share_price", "usual_price")
    )
