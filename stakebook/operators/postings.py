"""An inverted index with chunked posting lists and conjunctive (AND) search.

Items are hash-partitioned into chunks, and longer lists get more chunks. This keeps every chunk
small enough for one task, and a membership check only needs the chunks that the candidates hash
to. A search starts from its rarest term, so it only scans a long posting list in full when all of
its terms have long lists.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, count, expr, sort_array

from stakebook.operators.groups import lookup_join
from stakebook.operators.tiles import tiled_join
from stakebook.sources.scratch import stage

CHUNK_ITEMS = 256

LENGTHS_SCHEMA = "term string, length bigint, chunks bigint"
CHUNKS_SCHEMA = "term string, chunk bigint, items array<string>"

_CHUNK_KEYS = ["term", "chunk"]
_ITEM_CHUNK_SQL = "pmod(xxhash64(item), chunks)"


@dataclass(frozen=True)
class PostingLists:
    """An inverted index: per-term item and chunk counts (``lengths``) and sorted ``chunks``."""

    lengths: DataFrame
    chunks: DataFrame

    @classmethod
    def of(cls, postings: DataFrame) -> "PostingLists":
        """Build an index from distinct, non-null ``term, item`` pairs, reading them twice."""
        # With power-of-two chunk counts, a short list's chunk overlaps few chunks of a longer list.
        num_chunks_sql = (
            f"shiftleft(1L, int(ceil(log2(ceil(count / {CHUNK_ITEMS}))))) AS chunks"
        )
        lengths = stage(
            postings.groupBy("term")
            .count()
            .selectExpr("term", "count AS length", num_chunks_sql)
        )
        joined = lookup_join(
            postings, lengths.filter("chunks > 1"), "term", "left"
        ).fillna({"chunks": 1})
        by_chunk = joined.groupBy("term", expr(f"{_ITEM_CHUNK_SQL} AS chunk"))
        return cls(
            lengths, by_chunk.agg(sort_array(collect_list("item")).alias("items"))
        )

    def of_terms(self, terms: list[str]) -> "PostingLists":
        """Restrict the index to a few terms, using a filter that is pushed down to the file scan."""
        term_filter = col("term").isin(terms)
        return PostingLists(
            self.lengths.filter(term_filter), self.chunks.filter(term_filter)
        )

    def _candidates(self, terms: DataFrame) -> DataFrame:
        """Return ``query, candidates`` for each chunk of a query's rarest term.

        Queries with a term that is missing from the index are dropped.
        """
        rarest_chunks = (
            terms.groupBy("query", "wanted")
            .agg(
                count("*").alias("known"),
                expr("min(struct(length, term, chunks)) AS list"),
            )
            .filter("known = wanted")
            .selectExpr(
                "query", "list.term", "explode(sequence(0L, list.chunks - 1)) AS chunk"
            )
        )
        return lookup_join(rarest_chunks, self.chunks, _CHUNK_KEYS).selectExpr(
            "query", "items AS candidates"
        )

    def having_all(self, queries: DataFrame) -> DataFrame:
        """Return ``query, item`` for the items that match all of a query's ``terms``.

        ``queries`` must have one row per ``query``, with distinct terms. A query with no terms
        matches nothing.
        """
        terms = queries.selectExpr(
            "query", "size(terms) AS wanted", "explode(terms) AS term"
        )
        terms = stage(lookup_join(terms, self.lengths, "term"))
        chunk_ids_sql = (
            f"explode(array_distinct(transform(candidates, item -> {_ITEM_CHUNK_SQL})))"
        )
        chunk_candidates_sql = f"filter(candidates, item -> {_ITEM_CHUNK_SQL} = chunk)"
        probes = (
            tiled_join(stage(self._candidates(terms)), terms, ["query"])
            .withColumn("chunk", expr(chunk_ids_sql))
            .withColumn("candidates", expr(chunk_candidates_sql))
        )
        return (
            lookup_join(probes.drop("length", "chunks"), self.chunks, _CHUNK_KEYS)
            .selectExpr(
                "query", "wanted", "explode(array_intersect(items, candidates)) AS item"
            )
            .groupBy("query", "wanted", "item")
            .count()
            .filter("count = wanted")
            .select("query", "item")
        )
