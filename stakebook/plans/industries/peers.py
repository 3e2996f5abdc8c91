"""Relationships between industry peers: differently named companies that share an industry.

Only ``industry_peers`` enumerates all pairs in an industry, because those pairs are its output.
The other queries use a composite join key of the industry and the linking director or owner.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, try_sum

from stakebook.operators.groups import flag_members, lookup_join
from stakebook.operators.overlaps import overlap_join, stage_lists
from stakebook.operators.tiles import tiled_join
from stakebook.sources.register import Register, Source, open_register
from stakebook.sources.scratch import stage


def stage_classified_companies(register: Register) -> tuple[DataFrame, int]:
    """Stage ``company_id, company_name, industries`` and return it with the maximum list length."""
    classified = register.companies.drop("num_shares").join(
        register.industry_lists, "company_id"
    )
    return stage_lists(classified, "industries")


def industry_peers(spark: SparkSession, source: Source) -> DataFrame:
    """Return each ordered pair of peers once, regardless of how many industries they share."""
    classified, max_industries = stage_classified_companies(
        open_register(spark, source)
    )
    return overlap_join(
        classified.toDF("company1_id", "name1", "industries"),
        classified.toDF("company2_id", "name2", "industries"),
        "industries",
        max_industries,
        eligible="name1 != name2",
    ).select("company1_id", "company2_id")


def director_rival_holdings(spark: SparkSession, source: Source) -> DataFrame:
    """Find potential conflicts of interest: directors' holdings in peers of their own company.

    A share count that overflows 64 bits is reported as null.
    """
    register = open_register(spark, source)
    members = stage(
        register.industry_members.select("company_id", "company_name", "industry")
    )
    directors = register.directorships.select("company_id", "person_id")
    board_seats = directors.join(members, "company_id").toDF(
        "board_id", "person_id", "name", "industry"
    )
    director_holdings = stage(
        register.directors_lots.filter("shares > 0")
        .groupBy("company_id", "owner_id")
        .agg(try_sum("shares"))
        .join(members, "company_id")
        .toDF("rival_id", "person_id", "shares", "rival_name", "industry")
    )
    conflicts = (
        tiled_join(board_seats, director_holdings, ["person_id", "industry"])
        .filter("name != rival_name")
        .select("board_id", "person_id", "rival_id", "shares")
        .distinct()
    )
    flagged = flag_members(
        conflicts, directors.toDF("rival_id", "person_id"), "on_rival_board"
    )
    return flagged.select(*conflicts.columns, "on_rival_board")


def peer_common_ownership(spark: SparkSession, source: Source) -> DataFrame:
    """Compute ownership overlap between peers: the sum of each common holder's smaller fraction."""
    register = open_register(spark, source)
    holdings = register.long_lots.groupBy("owner_id", "company_id").agg(
        expr("sum(double(shares)) AS shares")
    )
    fractions = stage(
        lookup_join(
            holdings, register.industry_members.filter("num_shares > 0"), "company_id"
        ).selectExpr(
            "owner_id",
            "industry",
            "company_id",
            "company_name",
            "shares / num_shares AS fraction",
        )
    )
    overlap_by_industry = (
        tiled_join(
            fractions.toDF("owner_id", "industry", "company1_id", "name1", "fraction1"),
            fractions.toDF("owner_id", "industry", "company2_id", "name2", "fraction2"),
            ["owner_id", "industry"],
        )
        .filter("company1_id < company2_id AND name1 != name2")
        .groupBy("company1_id", "company2_id", "industry")
        .agg(
            count("*").alias("holders"),
            expr("sum(least(fraction1, fraction2)) AS overlap"),
        )
    )
    # Every industry that a pair shares yields the same values, so max() only deduplicates.
    return overlap_by_industry.groupBy("company1_id", "company2_id").agg(
        F.max("holders").alias("common_holders"), F.max("overlap").alias("overlap")
    )
