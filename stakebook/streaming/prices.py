"""Streaming jobs that maintain tables from the live price feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, max_by, min_by, struct

from stakebook.functions.prices import market_value
from stakebook.sources.feeds import (
    QUOTE_ORDER,
    validate_quotes,
    get_latest_quotes,
    filter_valid_quotes,
)
from stakebook.sources.register import Source
from stakebook.sources.schemas import get_schema_ddl
from stakebook.sources.scratch import stage
from stakebook.streaming.runner import TriggerConfig, StreamJob, deduplicate_stream
from stakebook.streaming.tables import BucketLayout

PRICES_SCHEMA = (
    "company_id string, share_price float, quoted_at timestamp_ntz, update_id bigint"
)
BARS_SCHEMA = (
    "company_id string, hour_start timestamp_ntz, open_price float, high_price float,"
    " low_price float, close_price float, updates bigint"
)
WORTH_SCHEMA = "person_id string, priced_lots bigint, net_worth double"


def _filter_known_companies(job: StreamJob, df: DataFrame) -> DataFrame:
    return df.join(job.register.company_ids(), "company_id", "left_semi")


def stream_current_prices(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert each company's latest valid quote into ``prices``, ignoring late, older quotes."""
    job = StreamJob(spark, source, output_dir, pace)
    prices_table = job.keyed_table("prices", PRICES_SCHEMA, ["company_id"])
    job.run(
        get_latest_quotes(job.feed("price_updates")),
        lambda batch_id, batch_df: prices_table.write(
            batch_id, _filter_known_companies(job, batch_df)
        ),
    )
    return prices_table.read()


def stream_price_rejects(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Deduplicate price updates and append each to ``accepted`` or ``quarantine``.

    Returns the quarantined updates with their rejection reasons.
    """
    job = StreamJob(spark, source, output_dir, pace)
    accepted_table = job.log_table("accepted", get_schema_ddl("price_updates"))
    quarantine_table = job.log_table(
        "quarantine", f"{get_schema_ddl('price_updates')}, reason string"
    )

    def route_updates(batch_id: int, batch_df: DataFrame) -> None:
        validated_df = validate_quotes(job.register, stage(batch_df))
        accepted_table.write(
            batch_id, validated_df.filter("reason IS NULL").drop("reason")
        )
        quarantine_table.write(batch_id, validated_df.filter("reason IS NOT NULL"))

    job.run(deduplicate_stream(job.feed("price_updates"), "update_id"), route_updates)
    return quarantine_table.read().drop("share_price")


def stream_hourly_price_bars(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain hourly OHLC ``bars`` per company, updating them when late quotes arrive."""
    job = StreamJob(spark, source, output_dir, pace)
    bars_table = job.keyed_table("bars", BARS_SCHEMA, ["company_id", "hour_start"])
    # Avoid date_trunc, which converts through the session time zone and is affected by DST.
    hour_start_sql = (
        "timestampadd(HOUR, hour(quoted_at), CAST(date(quoted_at) AS timestamp_ntz))"
    )
    bars_df = (
        deduplicate_stream(filter_valid_quotes(job.feed("price_updates")), "update_id")
        .groupBy("company_id", expr(hour_start_sql).alias("hour_start"))
        .agg(
            min_by("share_price", struct(*QUOTE_ORDER)).alias("open_price"),
            F.max("share_price").alias("high_price"),
            F.min("share_price").alias("low_price"),
            max_by("share_price", struct(*QUOTE_ORDER)).alias("close_price"),
            count("*").alias("updates"),
        )
    )
    job.run(
        bars_df,
        lambda batch_id, batch_df: bars_table.write(
            batch_id, _filter_known_companies(job, batch_df)
        ),
    )
    return bars_table.read()


def stream_net_worth(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain each person's ``net_worth`` at the latest prices, falling back to stored prices.

    Each batch reads and revalues only the lots of people who hold a company quoted in that batch.
    Totals are recomputed rather than adjusted by deltas, so rounding errors do not accumulate.
    The stream can only resume against the register state it started from.
    """
    job = StreamJob(spark, source, output_dir, pace)
    job.pin_register()
    register = job.register
    prices_table = job.keyed_table("prices", PRICES_SCHEMA, ["company_id"])
    net_worth_table = job.keyed_table("net_worth", WORTH_SCHEMA, ["person_id"])
    person_layout = BucketLayout("person_id")
    company_layout = BucketLayout("company_id")
    lots_df = register.personal_lots.filter("shares > 0")
    lots_df = lots_df.selectExpr("owner_id AS person_id", "company_id", "shares")
    lots_df = job.index("lots", lots_df, person_layout)

    def compute_net_worth(holdings_df: DataFrame) -> DataFrame:
        prices_df = (
            prices_table.read()
            .join(
                register.prices.toDF("company_id", "stored_price"), "company_id", "full"
            )
            .selectExpr(
                "company_id", "coalesce(share_price, stored_price) AS share_price"
            )
        )
        return (
            holdings_df.join(prices_df, "company_id")
            .groupBy("person_id")
            .agg(
                count("*").alias("priced_lots"),
                F.sum(market_value()).alias("net_worth"),
            )
        )

    def update_net_worth(batch_id: int, batch_df: DataFrame) -> None:
        # Materialize the batch first: a join with an empty company table would not fully consume it.
        batch_df = stage(_filter_known_companies(job, stage(batch_df)))
        prices_table.write(batch_id, batch_df)
        if net_worth_table.is_new(before=batch_id):
            net_worth_table.write(batch_id, compute_net_worth(lots_df))
        else:
            holder_index_df = job.index(
                "holders", lots_df.select("company_id", "person_id"), company_layout
            )
            affected_holders_df = company_layout.matching(holder_index_df, batch_df)
            net_worth_table.write(
                batch_id,
                compute_net_worth(person_layout.matching(lots_df, affected_holders_df)),
            )

    job.run(get_latest_quotes(job.feed("price_updates")), update_net_worth)
    return (
        compute_net_worth(lots_df)
        if net_worth_table.is_new()
        else net_worth_table.read()
    )
