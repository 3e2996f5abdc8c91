"""Shareholder queries: portfolios inverted to give the holders of each company.

The data is skewed: one company may have a third of all lots, so no query here collects a
company's holders in a single task.

Share counts that overflow 64 bits are used at full precision for ranks, fractions and findings,
but are themselves reported as null.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from stakebook.functions.fractions import try_cast_bigint, ownership_fraction, wide_sum
from stakebook.functions.prices import is_valid_price, market_value
from stakebook.operators.groups import lookup_join, top_with_ties
from stakebook.operators.ordered import Sliced
from stakebook.sources.register import Source, open_register
from stakebook.sources.scratch import stage, stage_with_metrics
from stakebook.sources.versions import publish

POSITIONS_SCHEMA = "company_id string, owner_id string, lot_count bigint, long_shares bigint, short_shares bigint"

# Long and short lots are summed separately, both as positive numbers.
LONG_SHARES_SQL = "try_sum(greatest(shares, 0)) AS long_shares"
SHORT_SHARES_SQL = "try_sum(greatest(-shares, 0)) AS short_shares"


def shareholder_index(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Publish the ``positions`` table, with one row per company and holder.

    Files are range-partitioned and sorted by company and owner, so a lookup by company skips all
    but a few row groups while a widely held company is still spread across many files.
    """
    register = open_register(spark, source)

    def build_tables() -> dict[str, DataFrame]:
        key_cols = ["company_id", "owner_id"]
        positions = register.lots.groupBy(*key_cols).agg(
            count("*").alias("lot_count"), expr(LONG_SHARES_SQL), expr(SHORT_SHARES_SQL)
        )
        return {
            "positions": positions.repartitionByRange(*key_cols).sortWithinPartitions(
                *key_cols
            )
        }

    change_id = register.change_id("shareholder_index", ["portfolios"])
    return publish(spark, output_dir, change_id, build_tables).read(
        "positions", POSITIONS_SCHEMA
    )


def top_shareholders(
    spark: SparkSession, source: Source, places: int = 10
) -> DataFrame:
    """Return the largest holdings in each company. Ties share a rank and are all kept."""
    register = open_register(spark, source)
    top_holdings = top_with_ties(
        stage(register.wide_holdings), ["company_id"], "shares", places
    )
    return top_holdings.join(register.companies, "company_id").select(
        "company_id",
        "owner_id",
        try_cast_bigint("shares"),
        col("rank").alias("holder_rank"),
        ownership_fraction("shares").alias("fraction"),
    )


def ownership_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each held company's Herfindahl index and the fewest holders that form a majority.

    Both are relative to the shares on record, not the shares issued. Holdings are grouped by
    size, and the majority is found in the group where the running total, in descending order of
    size, exceeds one half.
    """
    register = open_register(spark, source)
    size_counts = (
        register.wide_holdings.groupBy("company_id", "shares")
        .count()
        .join(register.company_ids(), "company_id", "left_semi")
        .selectExpr("*", "shares * count AS subtotal", "-shares AS smallness")
    )
    sliced = Sliced.cut(size_counts, ["company_id"], ["smallness"])
    company_totals = sliced.rows.groupBy("company_id").agg(
        F.sum("count").alias("holders"),
        F.sum("subtotal").alias("held_shares"),
        expr("sum(double(shares) * subtotal) AS squares"),
    )
    running_totals = sliced.running_sum(
        holders_so_far=col("count"), shares_so_far=col("subtotal")
    )
    return (
        lookup_join(running_totals, company_totals, "company_id")
        .withColumn("twice_surplus", expr("2 * shares_so_far - held_shares - 1"))
        .filter("twice_surplus >= 0 AND twice_surplus < 2 * subtotal")
        .selectExpr(
            "company_id",
            "holders",
            "try_cast(held_shares AS bigint) AS held_shares",
            "squares / (double(held_shares) * held_shares) AS concentration",
            "holders_so_far - twice_surplus div (2 * shares) AS majority_holders",
        )
    )


def share_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each company's issued shares with its lots; ``over`` means more held than issued."""
    register = open_register(spark, source)
    long_short_lots = register.lots.selectExpr(
        "company_id",
        "greatest(shares, 0) AS long_shares",
        "greatest(-shares, 0) AS short_shares",
    )
    lot_totals = long_short_lots.groupBy("company_id").agg(
        wide_sum("long_shares"), wide_sum("short_shares")
    )
    return (
        register.companies.join(lot_totals, "company_id", "left")
        .fillna({"long_shares": 0, "short_shares": 0})
        .select(
            "company_id",
            "num_shares",
            try_cast_bigint("long_shares"),
            try_cast_bigint("short_shares"),
            ownership_fraction("short_shares").alias("short_fraction"),
            expr("""CASE WHEN num_shares IS NULL OR num_shares <= 0 THEN 'unknown'
                           WHEN long_shares > num_shares THEN 'over'
                           WHEN long_shares = num_shares THEN 'exact'
                           ELSE 'under' END AS finding"""),
        )
    )


def free_float(
    spark: SparkSession, source: Source, block_percent: int = 5
) -> DataFrame:
    """Compute each company's freely tradable shares and their market value.

    A holding is excluded from the float if, in order of precedence, it is the company's own
    (``treasury``), a director's (``insider``), or at least ``block_percent`` of the issued shares
    (``block``). Companies without a positive share count are omitted, and the float is zero if
    the excluded holdings exceed the issued shares.
    """
    register = open_register(spark, source)
    directors = register.directorships.selectExpr(
        "person_id AS owner_id", "company_id", "true AS on_board"
    )
    holder_type_sql = f"""CASE WHEN owner_id = company_id THEN 'treasury'
                      WHEN on_board THEN 'insider'
                      WHEN shares * 100BD >= num_shares * {block_percent}BD THEN 'block' END"""
    type_by_col = {
        f"{holder_type}_shares": holder_type
        for holder_type in ("treasury", "insider", "block")
    }
    holdings = register.wide_holdings.join(
        directors, ["owner_id", "company_id"], "left"
    )
    closely_held = (
        lookup_join(holdings, register.issuers, "company_id")
        .withColumn("holder", expr(holder_type_sql))
        .groupBy("company_id")
        .agg(
            *(
                expr(f"sum(if(holder = '{type_by_col[c]}', shares, 0)) AS {c}")
                for c in type_by_col
            )
        )
    )
    return (
        register.issuers.join(closely_held, "company_id", "left")
        .fillna(dict.fromkeys(type_by_col, 0))
        .withColumn(
            "float_shares", expr(f"greatest(num_shares - {' - '.join(type_by_col)}, 0)")
        )
        .join(register.prices.filter(is_valid_price()), "company_id", "left")
        .withColumn("float_value", market_value("float_shares"))
        .withColumns(
            {name: try_cast_bigint(name) for name in (*type_by_col, "float_shares")}
        )
        .drop("share_price")
    )


def approx_widely_held(
    spark: SparkSession, source: Source, min_share: float = 0.002
) -> DataFrame:
    """Return the companies that account for at least ``min_share`` of all long lots.

    An estimate would suffice, but the counts are exact: with partial aggregation before the
    shuffle, they cost no more than merging a frequent-items sketch from every task.
    """
    lot_counts = open_register(spark, source).long_lots.groupBy("company_id").count()
    lot_counts, metrics = stage_with_metrics(lot_counts, total=F.sum("count"))
    total_lots = metrics["total"] or 0
    return lot_counts.filter(col("count") >= min_share * total_lots).selectExpr(
        "company_id", "count AS lot_count", f"{total_lots}L AS total_lots"
    )
