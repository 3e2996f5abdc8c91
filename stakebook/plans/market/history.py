"""Point-in-time prices: the latest valid quote as of a timestamp, or else the stored price.

Trading days are the dates with at least one valid quote.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    lag,
    lead,
    max_by,
    sort_array,
    struct,
)

from stakebook.functions.prices import market_value
from stakebook.operators.groups import lookup_join, union_all
from stakebook.operators.ordered import asof_join
from stakebook.sources.feeds import (
    QUOTE_ORDER,
    filter_valid_quotes,
    filter_valid_filings,
)
from stakebook.sources.register import Register, Source, open_register
from stakebook.sources.schemas import COMPANY_TABLES
from stakebook.sources.scratch import new_scratch_path, stage
from stakebook.sources.versions import Output, publish, iter_versions

CLOSES_SCHEMA = "company_id string, trading_day date, close_price float, updates bigint, daily_return double"
_ALL_DAYS_TABLE = "closes"
_DAY_TABLE_PREFIX = "closes_on_"


def _compute_daily_closes(register: Register, stored_prices: DataFrame) -> DataFrame:
    """Return ``company_id, trading_day, close_price, updates, daily_return`` for each daily close.

    Quotes are first aggregated to one row per company and day, so each window partition, like the
    calendar, has at most one entry per date. Each price is then forward-filled until the next one.
    """
    daily_quotes = stage(
        filter_valid_quotes(register.table("price_updates"))
        .distinct()
        .groupBy("company_id", expr("date(quoted_at) AS day"))
        .agg(max_by("share_price", struct(*QUOTE_ORDER)), count("*"))
        .toDF("company_id", "day", "share_price", "updates")
        .join(register.company_ids(), "company_id", "left_semi")
    )
    calendar = daily_quotes.agg(sort_array(collect_set("day"))).scalar()
    window = Window.partitionBy("company_id").orderBy("day")
    return (
        union_all([daily_quotes, stored_prices])
        .withColumns(
            {
                "next_day": lead("day").over(window),
                "before": lag("share_price").over(window),
            }
        )
        .withColumn("calendar", calendar)
        .selectExpr(
            "*",
            "int(coalesce(array_position(calendar, day), 1)) AS first",
            "int(coalesce(array_position(calendar, next_day), size(calendar) + 1)) AS until",
        )
        .selectExpr(
            "*",
            "posexplode(slice(calendar, first, until - first)) AS (age, trading_day)",
        )
        .selectExpr(
            "company_id",
            "trading_day",
            "share_price AS close_price",
            "if(age = 0, coalesce(updates, 0), 0) AS updates",
            """try_divide(double(share_price),
                   CASE WHEN age > 0 THEN share_price WHEN first > 1 THEN before END)
               - 1 AS daily_return""",
        )
    )


def read_closing_prices(spark: SparkSession, path: str) -> DataFrame:
    """Read the closing prices published at ``path``, using the latest version of each day."""
    dfs, overwritten_days = [], []
    for version in iter_versions(spark, str(path)):
        (table,) = version.locations
        closes = version.read(table, CLOSES_SCHEMA)
        dfs.append(closes.filter(~col("trading_day").isin(overwritten_days)))
        if table == _ALL_DAYS_TABLE:
            break
        overwritten_days.append(
            date.fromisoformat(table.removeprefix(_DAY_TABLE_PREFIX))
        )
    return union_all(dfs).select(
        "company_id", "trading_day", "close_price", "updates", "daily_return"
    )


def daily_closing_prices(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    day: str | None = None,
) -> DataFrame:
    """Publish each company's closing price and return per trading day, partitioned by day.

    If ``day`` (``YYYY-MM-DD``) is given, only that partition is written, replacing its previous
    version. Changing a closing price also affects the following day's return.
    """
    register = open_register(spark, source)
    output_path = output_dir or new_scratch_path(spark)
    target_day = date.fromisoformat(day) if day else None
    table = f"{_DAY_TABLE_PREFIX}{target_day}" if target_day else _ALL_DAYS_TABLE

    def build_outputs() -> dict[str, Output]:
        stored_prices = register.prices.join(
            register.company_ids(), "company_id", "left_semi"
        )
        closes = _compute_daily_closes(register, stored_prices)
        if target_day:
            closes = closes.filter(col("trading_day") == target_day)
        return {
            table: closes.hint("rebalance", "trading_day").write.partitionBy(
                "trading_day"
            )
        }

    change_id = register.change_id(
        table, [*COMPANY_TABLES, "share_prices", "price_updates"]
    )
    publish(spark, output_path, change_id, build_outputs)
    return read_closing_prices(spark, output_path)


def net_worth_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return the value of each person's stored portfolio at the close of each trading day.

    Each lot is joined to its company's full price series and exploded into days only after
    repartitioning by owner. This shuffles one row per lot instead of one per lot and day.
    """
    register = open_register(spark, source)
    price_series = (
        _compute_daily_closes(register, register.prices)
        .groupBy("company_id")
        .agg(collect_list(struct("trading_day", "close_price")).alias("closes"))
        .selectExpr(
            "company_id", "closes.trading_day AS days", "closes.close_price AS prices"
        )
    )
    lots = register.long_lots.selectExpr(
        "owner_id AS person_id", "company_id", "shares"
    )
    return (
        lookup_join(lots, price_series, "company_id")
        .repartition("person_id")
        .join(register.person_ids(), "person_id")
        .selectExpr("*", "posexplode(days) AS (place, trading_day)")
        .groupBy("person_id", "trading_day")
        .agg(
            count("*").alias("priced_lots"),
            F.sum(market_value(price="prices[place]")).alias("net_worth"),
        )
    )


def filing_values_as_of(spark: SparkSession, source: Source) -> DataFrame:
    """Value each valid filing at the price as of its filing time. Short lots are negative."""
    register = open_register(spark, source)
    # Valid filings reference known companies, so quotes for unknown ids never match and need
    # no filtering.
    quotes = filter_valid_quotes(register.table("price_updates")).distinct()
    filings = filter_valid_filings(register, register.table("lot_filings"))
    return (
        asof_join(filings, quotes, ["company_id"], "filed_at", QUOTE_ORDER)
        .join(register.prices.toDF("company_id", "stored_price"), "company_id", "left")
        .withColumn("share_price", coalesce("share_price", "stored_price"))
        .select("filing_id", "company_id", "shares", "update_id", "share_price")
        .withColumn("market_value", market_value())
    )
