"""Queries on directors' holdings, mainly in their own company.

A director is any non-null id on a board, whether or not it matches a known person.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, rank

from stakebook.functions.fractions import try_cast_bigint, ownership_fraction, wide_sum
from stakebook.operators.groups import with_group_aggregates
from stakebook.operators.tiles import tiled_join
from stakebook.plans.entities.hierarchy import scan_level
from stakebook.sources.register import Register, Source, open_register
from stakebook.sources.scratch import stage


def _join_own_company_lots(
    register: Register, seats: DataFrame, lot_filter: str = "shares > 0"
) -> DataFrame:
    """Join each board seat to the lots that its director holds in the same company.

    Only directors' portfolios are parsed.
    """
    lots = register.lots_for_seats.filter(lot_filter).withColumnRenamed(
        "owner_id", "person_id"
    )
    return seats.join(lots, ["company_id", "person_id"])


def _get_insider_lots(register: Register) -> DataFrame:
    return _join_own_company_lots(register, register.directorships)


def insider_owned_companies(spark: SparkSession, source: Source) -> DataFrame:
    """Return the sorted names of companies partly owned by one of their own directors.

    Each long lot is evaluated separately. A lot equal to all issued shares is not a partial holding.
    """
    return (
        _get_insider_lots(open_register(spark, source))
        .filter("shares != num_shares")
        .select("company_id", "company_name")
        .distinct()
        .orderBy("company_name", "company_id")
        .selectExpr("company_name AS company")
    )


def board_holdings(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per seat and long lot in the seat's company, with the company's largest such lot."""
    register = open_register(spark, source)
    insider_lots = stage(_join_own_company_lots(register, register.seats))
    return with_group_aggregates(
        insider_lots, ["company_id"], max_shares=(F.max, "shares")
    ).select("company_id", "person_id", "shares", "max_shares")


def max_board_holding(spark: SparkSession, source: Source) -> DataFrame:
    """Return the largest long lot held in each company by one of its own directors."""
    insider_lots = _get_insider_lots(open_register(spark, source))
    return insider_lots.groupBy("company_id").agg(F.max("shares").alias("max_shares"))


def top_board_holders(spark: SparkSession, source: Source) -> DataFrame:
    """Return the director with the largest single lot in each company, sorted by company.

    All ties are included, and a duplicate seat or lot produces a duplicate row. A director missing
    from the entity tables can set the maximum but has no name and is omitted from the output.
    """
    register = open_register(spark, source)
    # Aggregating duplicates first limits ties to one row per director, and Spark shuffles only
    # each task's top-ranked rows to the window.
    rank_window = Window.partitionBy("company_id").orderBy(desc("shares"))
    top_holders = (
        _join_own_company_lots(register, register.seats)
        .groupBy("company_id", "person_id", "shares")
        .count()
        .withColumn("rank", rank().over(rank_window))
        .filter("rank = 1")
    )
    owner_names = scan_level(register, "owner").withColumnRenamed(
        "entity_id", "person_id"
    )
    return (
        top_holders.join(register.boards, "company_id")
        .join(owner_names, "person_id")
        .withColumn("copy", expr("explode(sequence(1, count))"))
        .orderBy("company_name", "entity_name", "company_id", "copy")
        .selectExpr("company_name AS company", "entity_name AS top_board_member")
    )


def insider_stakes(spark: SparkSession, source: Source) -> DataFrame:
    """Return each board's stake in its own company and its counts of long and short directors.

    A share total that overflows 64 bits counts in full towards the fraction but is reported as null.
    """
    register = open_register(spark, source)
    insider_totals = (
        _join_own_company_lots(register, register.directorships, "shares != 0")
        .withColumn("insider_shares", expr("greatest(shares, 0)"))
        .groupBy("company_id", "person_id")
        .agg(wide_sum("insider_shares"), F.min("shares").alias("least"))
        .groupBy("company_id")
        .agg(
            expr("count_if(insider_shares > 0) AS long_directors"),
            expr("count_if(least < 0) AS short_directors"),
            wide_sum("insider_shares"),
        )
    )
    return (
        register.boards.join(insider_totals, "company_id", "left")
        .fillna(0, ["long_directors", "short_directors", "insider_shares"])
        .select(
            "company_id",
            expr(
                "bigint(size(array_compact(array_distinct(person_ids)))) AS directors"
            ),
            "long_directors",
            "short_directors",
            try_cast_bigint("insider_shares"),
            ownership_fraction("insider_shares").alias("insider_fraction"),
        )
    )


def board_portfolio(spark: SparkSession, source: Source) -> DataFrame:
    """Return all of each director's lots, long or not, once per board seat that they hold."""
    register = open_register(spark, source)
    seats = register.seats.selectExpr(
        "company_id AS board_id", "seat_no", "person_id AS owner_id"
    )
    return tiled_join(seats, stage(register.directors_lots), ["owner_id"]).selectExpr(
        "board_id", "owner_id AS person_id", "company_id", "shares"
    )
