"""Merge the price feed and the filing feed into the stored tables.

Feed rows are validated individually. Invalid rows are written to the version's ``quarantine``
table with a ``reason``. Only the key partitions affected by valid rows are rewritten.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, collect_list, sort_array, struct

from stakebook.functions.lots import sum_long_shares, lot_to_json, parse_lot
from stakebook.plans.writes.publishing import (
    Outputs,
    read_annotated_table,
    build_outputs_concurrently,
    publish_register,
    recorded,
    rewritten,
)
from stakebook.session import run_concurrently
from stakebook.sources.feeds import (
    FILING_ORDER,
    validate_filings,
    validate_quotes,
    get_latest_quotes,
    filter_pending_quotes,
    filter_valid_quotes,
)
from stakebook.sources.register import Register, Source, open_register
from stakebook.sources.schemas import LEDGERS, QUOTE_LEDGER
from stakebook.sources.scratch import stage


def upsert_prices(
    register: Register, quotes_df: DataFrame, layered: bool = False
) -> Outputs:
    """Upsert quotes into ``share_prices`` and record them in the quote ledger.

    ``quotes_df`` must contain only valid quotes, at most one per company. If ``layered``, they are
    written as a delta layer and the stored partitions are not copied.
    """
    prices_df = quotes_df.selectExpr(
        "company_id", "share_price", "update_id", "'quoted' AS outcome"
    )
    delta_df = prices_df if layered else None

    def merge_quotes(stored_df: DataFrame) -> DataFrame:
        return (
            stored_df.selectExpr(
                "company_id", "share_price AS stored_price", "true AS stored"
            )
            .join(quotes_df, "company_id", "full")
            .selectExpr(
                "company_id",
                "coalesce(share_price, stored_price) AS share_price",
                "update_id",
                """CASE WHEN share_price IS NULL THEN 'kept'
                        WHEN stored THEN 'updated' ELSE 'inserted' END AS outcome""",
            )
        )

    return build_outputs_concurrently(
        register,
        lambda: rewritten(
            register,
            "share_prices",
            quotes_df.select("company_id"),
            merge_quotes,
            delta_df,
        ),
        lambda: recorded(register, QUOTE_LEDGER, quotes_df, layered),
    )


def with_newest_prices(register: Register) -> Outputs:
    """Merge the price feed, returning ``share_prices``, the quote ledger and ``quarantine``."""
    updates_df = register.table("price_updates")
    latest_df = stage(get_latest_quotes(updates_df, every_id=True))
    quotes_df, validated_df = run_concurrently(
        register.spark,
        lambda: stage(filter_pending_quotes(register, filter_valid_quotes(latest_df))),
        lambda: validate_quotes(register, updates_df, latest_df.select("company_id")),
    )
    quarantine_df = validated_df.filter("reason IS NOT NULL").distinct()
    return {**upsert_prices(register, quotes_df), "quarantine": quarantine_df}


def price_feed_upsert(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Upsert each company's latest valid quote, with outcome ``inserted``, ``updated`` or ``kept``.

    The version records the applied quotes, and later merges accept only newer ones. Feed batches
    can therefore arrive out of order or be redelivered, and a stale quote never overwrites a later
    price correction. ``update_id`` is the quote applied in this merge, or null for a kept price.
    """
    register = open_register(spark, source)
    build_outputs = partial(with_newest_prices, register)
    version = publish_register(
        register, output_dir, "price_feed_upsert", ["price_updates"], build_outputs
    )
    prices_df = read_annotated_table(
        version, "share_prices", "update_id bigint, outcome string"
    )
    return prices_df.fillna({"outcome": "kept"})


def with_lots_appended(
    register: Register, filings_df: DataFrame, layered: bool = False
) -> Outputs:
    """Append filings to ``portfolios`` as lots and record them in the filing ledger.

    ``filings_df`` must be deduplicated and contain only valid filings. If ``layered``, the new lots
    are written as a delta layer and the stored partitions are not copied.
    """
    lot_json = lot_to_json(col("company_id"), col("shares")).alias("lot")
    lots_by_owner_df = filings_df.groupBy("owner_id").agg(
        sort_array(collect_list(struct(*FILING_ORDER, lot_json)))["lot"].alias("filed")
    )
    new_lots_df = lots_by_owner_df.selectExpr(
        "owner_id", "filed AS company_wise_shares", "size(filed) AS lots_added"
    )
    delta_df = new_lots_df if layered else None

    def append_lots(stored_df: DataFrame) -> DataFrame:
        return stored_df.join(lots_by_owner_df, "owner_id", "full").selectExpr(
            "owner_id",
            "concat(coalesce(company_wise_shares, array()), coalesce(filed, array()))"
            " AS company_wise_shares",
            "array_size(filed) AS lots_added",
        )

    return build_outputs_concurrently(
        register,
        lambda: rewritten(
            register, "portfolios", filings_df.select("owner_id"), append_lots, delta_df
        ),
        lambda: recorded(register, LEDGERS["lot_filings"], filings_df, layered),
    )


def with_filed_lots(register: Register) -> Outputs:
    """Merge pending filings, returning ``portfolios``, the filing ledger and ``quarantine``."""
    filings_df = stage(validate_filings(register))
    outputs = with_lots_appended(register, filings_df.filter("reason IS NULL"))
    return {**outputs, "quarantine": filings_df.filter("reason IS NOT NULL")}


def append_filed_lots(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Append each valid filing to its owner's portfolio as a new lot, in filing order.

    The version records the applied filings, so a redelivered filing is not appended twice, while a
    previously invalid one is validated again. An owner's filings are collected into a single
    stored row, so together they must fit in one task's memory.
    """
    register = open_register(spark, source)
    build_outputs = partial(with_filed_lots, register)
    version = publish_register(
        register, output_dir, "append_filed_lots", ["lot_filings"], build_outputs
    )
    return (
        read_annotated_table(version, "portfolios", "lots_added int")
        .fillna({"lots_added": 0})
        .selectExpr(
            "*", "if(lots_added > 0, element_at(company_wise_shares, -1), NULL) AS last"
        )
        .select(
            "owner_id",
            array_size("company_wise_shares").alias("element_count"),
            "lots_added",
            sum_long_shares("company_wise_shares").alias("long_shares"),
            parse_lot("last")["company_id"].alias("last_company_id"),
        )
    )
