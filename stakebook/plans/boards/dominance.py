"""Find boards whose holdings match or exceed those of their industry peers' directors.

A board *covers* a director if, in every company where the director is long, some board member
has a lot at least as large as the director's smallest long lot in that company. Lots are not
summed. A director with no long lots is covered by every board. Peers are companies that have
different names and share an industry.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    isnotnull,
    lit,
    struct,
)

from stakebook.operators.division import find_covering_pairs
from stakebook.operators.groups import lookup_join, union_all, with_group_aggregates
from stakebook.operators.overlaps import SHORT_LIST_LENGTH, overlap_join
from stakebook.operators.tiles import tiled_join
from stakebook.plans.industries.peers import stage_classified_companies
from stakebook.session import run_concurrently
from stakebook.sources.register import Register, Source, open_register
from stakebook.sources.scratch import stage, stage_with_metrics

# A director sits on a peer's board unless all their companies in the industry have the same name
# as the company being compared.
_IS_PEER = "NOT sole_name <=> company_name"


def _compute_lot_ranges(register: Register) -> tuple[DataFrame, DataFrame]:
    """Return the ``needed`` and ``offered`` lot sizes per ``item``, by director and by board.

    ``needed`` is the size required to cover the holder; ``offered`` is the holder's largest lot.
    """
    directors = register.directorships.selectExpr(
        "company_id AS board_id", "person_id AS owner_id"
    )
    director_ranges = stage(
        register.directors_lots.filter("shares > 0")
        .groupBy("owner_id", col("company_id").alias("item"))
        .agg(F.min("shares").alias("needed"), F.max("shares").alias("offered"))
    )
    board_ranges = stage(
        tiled_join(directors, director_ranges, ["owner_id"])
        .groupBy("board_id", "item")
        .agg(F.max("needed").alias("needed"), F.max("offered").alias("offered"))
    )
    return director_ranges, board_ranges


def _explode_industries(companies: DataFrame) -> DataFrame:
    return companies.withColumn("pool", explode("industries")).drop("industries")


def board_dominance(spark: SparkSession, source: Source) -> DataFrame:
    """Return the names of peers where the first company's board covers all the second's directors.

    A board with no holdings is covered by all its peers. In a large industry those pairs make up
    most of the result, so they go directly from the join to the sort.
    """
    register = open_register(spark, source)
    (classified, max_industries), (_, board_ranges) = run_concurrently(
        spark,
        lambda: stage_classified_companies(register),
        lambda: _compute_lot_ranges(register),
    )
    providers = classified.toDF("provider", "company1", "industries")
    seekers = classified.toDF("seeker", "company2", "industries")
    offers = board_ranges.selectExpr("board_id AS provider", "item", "offered")
    needs = board_ranges.selectExpr("board_id AS seeker", "item", "needed")
    is_peer = "company1 != company2"

    def find_pairs_with_holdings() -> DataFrame:
        return (
            find_covering_pairs(
                _explode_industries(seekers),
                needs,
                _explode_industries(providers),
                offers,
                is_peer,
            )
            .join(providers.drop("industries"), "provider")
            .join(seekers.drop("industries"), "seeker")
        )

    def find_pairs_without_holdings() -> DataFrame:
        non_holders = stage(
            seekers.join(needs.select("seeker").distinct(), "seeker", "left_anti")
        )
        return overlap_join(
            providers, non_holders, "industries", max_industries, is_peer
        ).drop("shared")

    return (
        union_all(
            run_concurrently(
                spark, find_pairs_with_holdings, find_pairs_without_holdings
            )
        )
        # Sorting by id as well spreads the rows of a very common name across partitions.
        .orderBy("company1", "company2", "provider", "seeker").select(
            "company1", "company2"
        )
    )


def _pair_idle_directors_with_peers(
    non_holders: DataFrame, boards: DataFrame, max_industries: int
) -> DataFrame:
    """Return ``provider, seeker`` for each board and each of its peers' directors in ``non_holders``.

    The number of pairs is quadratic in industry size, so they are deduplicated without a shuffle:
    both sides carry their industry lists, and a pair is kept only for its first matching industry.
    Only pairs where either side has too many industries to carry fall back to ``distinct``.
    """
    non_holders, metrics = stage_with_metrics(
        with_group_aggregates(non_holders, ["seeker"], pools=(F.sum, lit(1))),
        most=F.max("pools"),
    )
    seat_lists = non_holders.filter(col("pools") <= SHORT_LIST_LENGTH).groupBy("seeker")
    seat_lists = seat_lists.agg(
        collect_list(struct("pool", "sole_name")).alias("seats")
    )
    short_list_sql = (
        f"if(size(industries) <= {SHORT_LIST_LENGTH}, industries, NULL) AS industries"
    )
    boards = boards.selectExpr(
        "provider", "company_name", "explode(industries) AS pool", short_list_sql
    )
    matches = tiled_join(
        lookup_join(non_holders, seat_lists, "seeker", "left"), boards, ["pool"]
    ).filter(_IS_PEER)

    has_both_lists = isnotnull("seats") & isnotnull("industries")
    has_earlier_match = expr(
        """exists(seats, seat -> seat.pool < pool
        AND array_contains(industries, seat.pool) AND NOT seat.sole_name <=> company_name)"""
    )
    pairs = matches.filter(has_both_lists & ~has_earlier_match).select(
        "provider", "seeker"
    )
    if max(max_industries, metrics["most"] or 0) <= SHORT_LIST_LENGTH:
        return pairs
    return pairs.union(matches.filter(~has_both_lists).select(pairs.columns).distinct())


def covered_directors(spark: SparkSession, source: Source) -> DataFrame:
    """Return, for each company, the directors of its peers that its board covers."""
    register = open_register(spark, source)
    (classified, max_industries), (director_ranges, board_ranges) = run_concurrently(
        spark,
        lambda: stage_classified_companies(register),
        lambda: _compute_lot_ranges(register),
    )
    boards = classified.toDF("provider", "company_name", "industries")
    sole_name_sql = "if(min(company_name) = max(company_name), min(company_name), NULL) AS sole_name"
    seekers = stage(
        register.directorships.selectExpr(
            "company_id AS provider", "person_id AS seeker"
        )
        .join(_explode_industries(boards), "provider")
        .groupBy("seeker", "pool")
        .agg(expr(sole_name_sql))
    )
    needs = director_ranges.selectExpr("owner_id AS seeker", "item", "needed")
    offers = board_ranges.selectExpr("board_id AS provider", "item", "offered")
    non_holders = lookup_join(
        seekers, needs.select("seeker").distinct(), "seeker", "left_anti"
    )
    pair_dfs = run_concurrently(
        spark,
        lambda: find_covering_pairs(
            seekers, needs, _explode_industries(boards), offers, _IS_PEER
        ),
        lambda: _pair_idle_directors_with_peers(non_holders, boards, max_industries),
    )
    return union_all(pair_dfs).toDF("board_id", "person_id")
