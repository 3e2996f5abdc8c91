"""Queries on persons and their board seats."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_join, col, when

from stakebook.operators.groups import flag_members, filter_not_in
from stakebook.sources.register import Source, open_register


def persons_by_name(spark: SparkSession, source: Source) -> DataFrame:
    """Return all persons, sorted by name in code point order."""
    return open_register(spark, source).persons.orderBy("person_name", "person_id")


def investing_persons(spark: SparkSession, source: Source) -> DataFrame:
    """Return the persons with at least one long lot."""
    register = open_register(spark, source)
    investors = register.long_lots.selectExpr("owner_id AS person_id").distinct()
    return register.persons.join(investors, "person_id", "left_semi")


def person_roles(spark: SparkSession, source: Source) -> DataFrame:
    """Return each person's comma-separated roles: ``director``, ``owner``, both or neither."""
    register = open_register(spark, source)
    directors = register.directorships.select("person_id").distinct()
    owners = register.table("portfolios").selectExpr("owner_id AS person_id")
    flagged = flag_members(
        flag_members(register.persons, directors, "director"), owners, "owner"
    )
    roles = array(*(when(col(role), role) for role in ("director", "owner")))
    return flagged.select("person_id", array_join(roles, ",").alias("roles"))


def named_seats(spark: SparkSession, source: Source) -> DataFrame:
    """Return every board seat held by a known person, with its 1-based seat number."""
    register = open_register(spark, source)
    seats = spark.tvf.posexplode(col("person_ids").outer()).toDF("place", "person_id")
    return (
        register.boards.lateralJoin(seats)
        .join(register.persons, "person_id")
        .selectExpr("company_id", "place + 1 AS seat_no", "person_id", "person_name")
    )


def directors_without_shares(spark: SparkSession, source: Source) -> DataFrame:
    """Return the directors with no long lot in any company."""
    register = open_register(spark, source)
    investors = register.long_lots.select("owner_id").distinct()
    return register.directorships.select("person_id").distinct().subtract(investors)


def unknown_appointees(spark: SparkSession, source: Source) -> DataFrame:
    """Return the appointments that reference an unknown person. Null ids are not reported."""
    register = open_register(spark, source)
    return filter_not_in(register.table("board_appointments"), register.person_ids())
