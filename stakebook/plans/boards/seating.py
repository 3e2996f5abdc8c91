"""Find the boards that include every person in a group, using a persisted inverted index."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, sha2, size, to_json, unhex

from stakebook.operators.groups import lookup_join, union_all
from stakebook.operators.postings import CHUNKS_SCHEMA, LENGTHS_SCHEMA, PostingLists
from stakebook.operators.tiles import tiled_join
from stakebook.plans.integrity.rules import WRITE_OPS, filter_requests
from stakebook.sources.register import Register, Source, open_register
from stakebook.sources.scratch import stage
from stakebook.sources.versions import publish


@dataclass(frozen=True)
class DirectorIndex:
    """An inverted index from directors to boards.

    ``postings`` lists each director's boards, and ``sizes`` holds each board's director count as
    ``company_id, directors``.
    """

    postings: PostingLists
    sizes: DataFrame

    @classmethod
    def of(cls, register: Register, index_dir: str | None = None) -> "DirectorIndex":
        """Open the index in ``index_dir``, publishing it first if none exists for these boards."""

        def build_tables() -> dict[str, DataFrame]:
            seats = register.directorships.selectExpr(
                "person_id AS term", "company_id AS item"
            )
            postings = PostingLists.of(seats)
            return {
                "list_lengths": postings.lengths.orderBy("term"),
                "list_chunks": postings.chunks.orderBy("term", "chunk"),
                "board_sizes": register.director_lists.withColumn(
                    "directors", size("directors")
                ),
            }

        change_id = register.change_id("director_index", ["board_companies"])
        version = publish(register.spark, index_dir, change_id, build_tables)
        postings = PostingLists(
            version.read("list_lengths", LENGTHS_SCHEMA),
            version.read("list_chunks", CHUNKS_SCHEMA),
        )
        return cls(
            postings, version.read("board_sizes", "company_id string, directors int")
        )

    def boards_seating(self, person_ids: Iterable[str]) -> DataFrame:
        """Return the ``company_id`` of each board that includes all of ``person_ids``.

        The index is sorted by director, so only row groups with their posting lists are read.
        """
        terms = sorted(set(person_ids))
        postings = self.postings.of_terms(terms)
        query_df = self.sizes.sparkSession.range(1).toDF("query")
        matched_boards = postings.having_all(
            query_df.withColumn("terms", lit(terms).cast("array<string>"))
        )
        return matched_boards.selectExpr("item AS company_id")

    def matches(self, lookups: DataFrame) -> DataFrame:
        """Join ``lookups`` to each board that includes all their distinct, non-null ``person_ids``.

        The output replaces ``person_ids`` with the board's ``company_id``, ``group_size`` and
        ``other_directors``. Identical groups are deduplicated, so each is searched for only once.
        """
        passthrough_cols = [name for name in lookups.columns if name != "person_ids"]
        terms_sql = "sort_array(array_distinct(array_compact(person_ids))) AS terms"
        lookups = stage(
            lookups.selectExpr(*passthrough_cols, terms_sql)
            .withColumn("query", unhex(sha2(to_json("terms"), 256)))
            .withColumn("group_size", size("terms"))
            .filter("group_size > 0")
        )
        matched_boards = self.postings.having_all(
            lookups.select("query", "terms").distinct()
        )
        matched_boards = stage(
            lookup_join(
                matched_boards.toDF("query", "company_id"), self.sizes, "company_id"
            )
        )
        return tiled_join(lookups.drop("terms"), matched_boards, ["query"]).selectExpr(
            *passthrough_cols,
            "company_id",
            "group_size",
            "directors - group_size AS other_directors"
        )


def boards_seating_all(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """For each stored or pending board, find the other stored boards that include all its directors.

    The same people on several boards suggest common control. The director index is published first
    and then queried. ``request_id`` is null for a stored board. Pending inserts and updates are
    looked up whether or not they are valid, and a board without directors has no matches.
    """
    register = open_register(spark, source)
    pending = filter_requests(
        register.pending("write_requests"), WRITE_OPS, ["board_companies"]
    )
    lookups = union_all(
        [
            pending.selectExpr(
                "request_id", "row_id AS row_key", "person_ids"
            ).distinct(),
            register.boards.selectExpr("company_id AS row_key", "person_ids"),
        ]
    )
    matches = DirectorIndex.of(register, output_dir).matches(lookups)
    return matches.filter("row_key IS DISTINCT FROM company_id")
