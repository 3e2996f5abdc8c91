"""Queries on the graph of boards linked by shared directors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, sort_array

from stakebook.operators.overlaps import overlap_join, stage_lists
from stakebook.operators.pagerank import group_pagerank
from stakebook.sources.register import Source, open_register
from stakebook.sources.versions import publish


def person_board_index(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Publish ``boards_by_person``, which maps each director to a sorted list of their companies.

    Each list is a single row of the index, so it is the only data here that must fit in one task.
    """
    register = open_register(spark, source)

    def build_tables() -> dict[str, DataFrame]:
        index = register.directorships.groupBy("person_id").agg(
            sort_array(collect_list("company_id")).alias("company_ids")
        )
        return {"boards_by_person": index.orderBy("person_id")}

    change_id = register.change_id("person_board_index", ["board_companies"])
    return (
        publish(spark, output_dir, change_id, build_tables)
        .read("boards_by_person", "person_id string, company_ids array<string>")
        .selectExpr(
            "person_id",
            "bigint(size(company_ids)) AS board_count",
            "array_join(company_ids, ',') AS company_ids",
        )
    )


def board_interlocks(spark: SparkSession, source: Source) -> DataFrame:
    """Return pairs of companies that share a director, flagging those that also share an industry."""
    register = open_register(spark, source)
    boards = register.director_lists.join(register.industry_lists, "company_id", "left")
    boards, max_board_size = stage_lists(boards, "directors")
    return overlap_join(
        boards.toDF("company1_id", "directors", "industries1"),
        boards.toDF("company2_id", "directors", "industries2"),
        "directors",
        max_board_size,
        eligible="company1_id < company2_id",
    ).selectExpr(
        "company1_id",
        "company2_id",
        "shared AS shared_directors",
        "coalesce(arrays_overlap(industries1, industries2), false) AS same_industry",
    )


def director_network_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each director's PageRank in the board co-membership graph, to within 0.1%."""
    memberships = open_register(spark, source).director_lists.selectExpr(
        "company_id AS group", "size(directors) AS size", "explode(directors) AS member"
    )
    return group_pagerank(memberships).toDF("person_id", "colleagues", "score")
