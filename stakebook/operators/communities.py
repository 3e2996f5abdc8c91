"""Community detection in a bipartite graph, using label propagation with a modularity penalty.

Follows Barber and Clark, "Detecting network communities by propagating labels under constraints"
(2009). The cost is linear in the number of edges, as nodes on the same side are never paired.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from stakebook.operators.groups import lookup_join, get_shuffle_partitions
from stakebook.sources.scratch import release_staged, stage_with_metrics

# Nodes with more edges than this are salted into chunks to spread them across tasks.
CHUNK_EDGES = 100_000
_EDGES_PER_TASK = 1_000_000


def _get_partition_count(edges: DataFrame, edge_count: int) -> int:
    return max(get_shuffle_partitions(edges), edge_count // _EDGES_PER_TASK)


def _chunk_id_sql(side: str, hash_column: str) -> str:
    return (
        f"pmod(xxhash64({hash_column}), {side}_degree div {CHUNK_EDGES} + 1) AS chunk"
    )


@contextmanager
def _partition_edges_by(
    edges: DataFrame, edge_count: int, side: str, other: str
) -> Iterator[DataFrame]:
    """Persist the edges partitioned by their ``side`` node, so label joins don't reshuffle them."""
    rows = edges.selectExpr(side, _chunk_id_sql(side, other), other, f"{other}_degree")
    rows = rows.repartition(_get_partition_count(edges, edge_count), side, "chunk")
    persisted = rows.sortWithinPartitions(side, "chunk").persist(StorageLevel.DISK_ONLY)
    try:
        persisted.count()
        yield persisted
    finally:
        persisted.unpersist()


def _select_best_communities(
    candidates: DataFrame, side: str, score_sql: str
) -> tuple[DataFrame, float]:
    """Stage each node's highest-scoring community and return the result with the total score.

    A tiny hash term breaks ties deterministically. Chunked candidates are first pre-aggregated to
    one per node and chunk.
    """
    node_columns = [side, col(f"{side}_degree").alias("degree")]
    best_aggs = [
        expr("max_by(community, merit) AS community"),
        F.max("appeal").alias("appeal"),
    ]
    candidates = candidates.withColumn("appeal", expr(score_sql))
    candidates = candidates.withColumn(
        "merit", expr("appeal + xxhash64(community) * 1e-26")
    )
    if "chunk" in candidates.columns:
        by_chunk = candidates.groupBy(side, f"{side}_degree", "chunk")
        candidates = by_chunk.agg(*best_aggs, F.max("merit").alias("merit"))
    labels, metrics = stage_with_metrics(
        candidates.groupBy(*node_columns).agg(*best_aggs), total=F.sum("appeal")
    )
    return labels, metrics["total"] or 0


def _adopt(
    edges: DataFrame, edge_count: int, labels: DataFrame, side: str
) -> tuple[DataFrame, float]:
    """Assign each ``side`` node to the community where its edges most exceed the expected count.

    Also returns the total excess, which equals the modularity times ``edge_count``.
    ``edges`` must be partitioned by the opposite side, whose nodes ``labels`` describes.
    """
    other = labels.columns[0]
    volumes = labels.groupBy("community").agg(F.sum("degree").alias("volume"))
    chunks_sql = f"explode(sequence(0L, degree div {CHUNK_EDGES})) AS chunk"
    replicated_labels = (
        lookup_join(labels.drop("appeal"), volumes, "community")
        .selectExpr(other, "community", "volume", chunks_sql)
        .repartition(_get_partition_count(edges, edge_count), other, "chunk")
    )
    votes = edges.join(replicated_labels.hint("merge"), [other, "chunk"]).drop(
        other, "chunk"
    )
    # One shuffle serves both aggregations. A hot item may be on most edges, so salt its votes.
    if side == "member":
        votes = votes.repartition("member")
    else:
        votes = votes.selectExpr("*", _chunk_id_sql("item", "community")).repartition(
            "item", "chunk"
        )
    score_sql = f"count - {side}_degree * (volume / {edge_count}D)"
    result = _select_best_communities(
        votes.groupBy(votes.columns).count(), side, score_sql
    )
    release_staged(labels)
    return result


def detect_communities(
    edges: DataFrame, edge_count: int, tolerance: float = 0.01
) -> DataFrame:
    """Return ``member, degree, community``, identifying each community by one of its items.

    Modularity never decreases between iterations and cannot exceed 1. The labels have converged
    once an iteration improves it by no more than ``tolerance``.

    ``edges`` holds ``edge_count`` distinct ``member, item`` pairs with ``member_degree`` and
    ``item_degree``. They are shuffled once per side; each iteration shuffles only labels and votes.
    The edges of any single member must fit in one task.
    """
    # Every item starts as its own community, so each member first joins its lowest-degree item's.
    member_labels, _ = _select_best_communities(
        edges.withColumnRenamed("item", "community"), "member", "-item_degree"
    )
    previous_score = 0.0
    with (
        _partition_edges_by(edges, edge_count, "member", "item") as by_member,
        _partition_edges_by(edges, edge_count, "item", "member") as by_item,
    ):
        while True:
            item_labels, _ = _adopt(by_member, edge_count, member_labels, "item")
            member_labels, score = _adopt(by_item, edge_count, item_labels, "member")
            if score - previous_score <= tolerance * edge_count:
                return member_labels.drop("appeal")
            previous_score = score
