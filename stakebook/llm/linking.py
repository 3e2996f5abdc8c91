"""Near-duplicate clustering from candidate posting lists, without an all-pairs self-join.

A sketch indexes each document under a few keys, and near duplicates share at least one. A single
key may also cover a third of the corpus, so lists are resolved without enumerating their pairs:

1. Documents with identical word sequences are deduplicated into one node.
2. Each node is compared with the leader (most central node) of each of its lists. This merges
   large groups of near duplicates in linear time. A list with only one cluster left is resolved.
3. Unresolved lists are pruned of nodes with too many unshared shingles to match any other node.
   This resolves lists caused by boilerplate that unrelated documents share.
4. Lists that still hold many clusters are split by the combinations of passages in their nodes.
   This resolves lists of pages assembled from a common pool of passages.
5. The remaining nodes are compared across clusters, in bounded-size tiles that emit only merges.

No step loses a link between two nodes of a list. Hashes only generate candidates: each link is
verified on the full shingle sets, using the actual words.
"""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_intersect,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    first,
    greatest,
    lit,
    mode,
    monotonically_increasing_id,
    size,
)

from stakebook.llm.passages import build_passage_keys
from stakebook.llm.shingles import ShingleSimilarity, words_digest
from stakebook.llm.tables import filter_by_row_keys, row_key, join_texts
from stakebook.llm.workers import apply_text_udf
from stakebook.operators.graphs import component_labels
from stakebook.operators.groups import lookup_join
from stakebook.operators.ordered import Sliced
from stakebook.operators.tiles import tiled_join
from stakebook.sources.scratch import stage, stage_counted, stage_result

BLOCK_NODES = 256
_SHINGLES_PER_NODE = 4096
# Labels are non-negative, so this sentinel cannot collide with one.
_REBUCKETED_SIDE = -1
_SUMMARY_TYPE = pa.struct(
    {"n_shingles": pa.int64(), "digest": pa.binary(), "keys": pa.list_(pa.int64())}
)


class Sketch(ABC):
    """Candidate generation strategy for the similarity measure ``resemblance``."""

    resemblance: ShingleSimilarity

    @abstractmethod
    def keys(self, shingles: np.ndarray) -> np.ndarray:
        """Return the distinct 64-bit keys under which a shingle set is indexed."""

    def keys_in_common(self, n_shingles: Column) -> Column:
        """Return the minimum number of keys a set of this size must share with a candidate."""
        return lit(1)

    def plausible(
        self, shingles: np.ndarray, candidates: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Return a mask of the candidates that warrant a full set comparison."""
        return np.ones(len(candidates), bool)


def _sketch_documents(docs: DataFrame, sketch: Sketch) -> DataFrame:
    def summarize(text: str) -> tuple:
        shingles, count = sketch.resemblance.counted_shingles(text)
        return count, words_digest(text), sketch.keys(shingles).view(np.int64)

    summary = apply_text_udf(summarize, _SUMMARY_TYPE, "text").alias("summary")
    return docs.select(row_key(), summary).select("row_key", "summary.*")


def _build_nodes(summaries: DataFrame) -> DataFrame:
    """Return one node per distinct text, with the ``row_key`` of a representative document."""
    return (
        summaries.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles")
        .agg(
            F.min("row_key").alias("row_key"),
            F.min("row_key.doc_id").alias("first_id"),
            first("keys").alias("keys"),
        )
        .withColumn("node", monotonically_increasing_id())
    )


def _build_postings(nodes: DataFrame, sketch: Sketch) -> DataFrame:
    """Return ``key, node, n_shingles, centrality`` postings after prefix filtering.

    Two sets with t keys in common still share one after each drops its t - 1 most frequent keys.
    A node's centrality is the total size of the lists it shares with other nodes.
    """
    node_keys = nodes.selectExpr("explode(keys) AS key", "node", "n_shingles")
    shared_keys = node_keys.groupBy("key").count().filter("count > 1")
    prefix_length = size("keys") - sketch.keys_in_common(col("n_shingles")) + 1
    return (
        lookup_join(node_keys, shared_keys, "key")
        .groupBy("node", "n_shingles")
        .agg(
            expr("sort_array(collect_list(struct(count, key))).key AS keys"),
            F.sum("count").alias("centrality"),
        )
        .filter(prefix_length > 0)
        .withColumn("key", explode(F.slice("keys", 1, prefix_length.cast("int"))))
        .drop("keys")
    )


def _with_leaders(postings: DataFrame) -> DataFrame:
    """Add each list's most central node as ``leader``, dropping lists with a single node."""
    leader_expr = "max(struct(centrality, -n_shingles, node, n_shingles))"
    leaders = postings.groupBy("key").agg(
        expr(f"{leader_expr} AS top"), F.count("*").alias("nodes")
    )
    leaders = leaders.filter("nodes > 1")
    leaders = leaders.selectExpr(
        "key", "top.node AS leader", "top.n_shingles AS leader_size"
    )
    return lookup_join(postings.drop("centrality"), leaders, "key")


def _link_to_leaders(
    postings: DataFrame, texts: DataFrame, sketch: Sketch
) -> DataFrame:
    def is_near_duplicate(*pair: str) -> bool:
        left, right = map(sketch.resemblance.shingles, pair)
        return bool(sketch.plausible(left, [right])[0]) and sketch.resemblance.confirms(
            *pair
        )

    size_cols = "n_shingles, leader_size"
    pairs = (
        postings.filter("node != leader")
        .filter(
            f"100 * least({size_cols}) >= {sketch.resemblance.percent} * greatest({size_cols})"
        )
        .select("node", "leader")
        .distinct()
    )
    pairs = lookup_join(
        lookup_join(pairs, texts, "node"), texts.toDF("leader", "leader_text"), "leader"
    )
    links = pairs.filter(
        apply_text_udf(is_near_duplicate, pa.bool_(), "text", "leader_text")
    )
    return links.selectExpr("node AS source", "leader AS target")


def _relabel(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each ``label`` that matches a ``node`` in ``components`` with its ``component``."""
    joined = lookup_join(
        rows, components.selectExpr("node AS label", "component"), "label", "left"
    )
    return joined.withColumn("label", coalesce("component", "label")).select(
        rows.columns
    )


def _filter_unresolved_postings(postings: DataFrame) -> DataFrame:
    """Keep the postings of lists with multiple sides, adding each list's smallest set size.

    Nodes with the same ``side`` need no comparison within that list. Initially, a node's side is
    its cluster label.
    """
    list_stats = postings.groupBy("key").agg(
        expr("min(side) != max(side) AS open"),
        F.min("n_shingles").alias("smallest"),
    )
    return lookup_join(
        postings.drop("smallest"), list_stats.filter("open").drop("open"), "key"
    )


def _build_shingle_sets(
    postings: DataFrame, texts: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    hashes = apply_text_udf(
        lambda text: similarity.shingles(text).view(np.int64),
        pa.list_(pa.int64()),
        "text",
    )
    nodes = (
        postings.select("node", "label", "n_shingles").distinct().join(texts, "node")
    )
    return nodes.withColumn("shingles", hashes).drop("text")


def _filter_by_min_overlap(
    postings: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    """Keep the postings with enough ``common`` shingles to match the list's smallest set.

    At similarity t, the overlap of two sets is at least t / (1 + t) of the sum of their sizes.
    """
    percent = similarity.percent
    has_min_overlap = f"{100 + percent} * common >= {percent} * (n_shingles + smallest)"
    return postings.filter(has_min_overlap).drop("common")


def _prune_low_overlap_nodes(
    postings: DataFrame, shingle_sets: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    """Drop nodes that share too few shingles with other clusters."""
    occurrences = shingle_sets.selectExpr(
        "node", "label", "explode(shingles) AS shingle"
    )
    shingle_flags = occurrences.groupBy("shingle").agg(
        expr("min(label) != max(label) AS shared")
    )
    shared_counts = (
        lookup_join(occurrences, shingle_flags.filter("shared"), "shingle")
        .groupBy("node")
        .count()
    )
    return _filter_by_min_overlap(
        lookup_join(postings, shared_counts.toDF("node", "common"), "node"), similarity
    )


def _split_oversized_lists(
    postings: DataFrame,
    shingle_sets: DataFrame,
    similarity: ShingleSimilarity,
    block_nodes: int,
) -> DataFrame:
    """Rebucket by passage keys the nodes of lists with more than ``block_nodes`` clusters.

    Rebucketed nodes are compared in the new lists, so they share one side in the original lists.
    """
    hot_keys = postings.groupBy("key").agg(
        approx_count_distinct("label", 0.1).alias("classes")
    )
    hot_keys, count = stage_counted(
        hot_keys.filter(col("classes") > block_nodes).select("key")
    )
    if not count:
        return postings
    hot_nodes = lookup_join(postings, hot_keys, "key").select("node").distinct()
    passage_keys = build_passage_keys(shingle_sets.join(hot_nodes, "node"), similarity)
    rebucketed = passage_keys.selectExpr(
        "* EXCEPT (choices)", "label AS side", "inline(choices)"
    )
    rebucketed = stage(
        _filter_by_min_overlap(_filter_unresolved_postings(rebucketed), similarity)
    )
    leaders = rebucketed.groupBy("key").agg(F.min("node").alias("leader"))
    rebucketed = lookup_join(rebucketed, leaders, "key").select(postings.columns)
    original = lookup_join(
        postings,
        passage_keys.select("node", lit(_REBUCKETED_SIDE).alias("moved")),
        "node",
        "left",
    )
    original = original.withColumn("side", coalesce("moved", "side")).select(
        postings.columns
    )
    return stage(_filter_unresolved_postings(stage(original.unionByName(rebucketed))))


def _in_blocks(postings: DataFrame, block_nodes: int) -> DataFrame:
    """Assign each node a ``block``, co-locating by rebucketed status, then leader, then cluster."""
    nodes = postings.groupBy("node", "label", "n_shingles").agg(
        expr(f"any(side = {_REBUCKETED_SIDE}) AS refiled"),
        expr(f"mode(if(side = {_REBUCKETED_SIDE}, NULL, leader)) AS home"),
    )
    weight = greatest("n_shingles", lit(_SHINGLES_PER_NODE))
    sort_cols = ["refiled", "home", "label", "node"]
    cumulative = Sliced.cut(nodes, [], sort_cols).running_sum(reached=weight)
    block_expr = f"(reached - 1) div {block_nodes * _SHINGLES_PER_NODE} AS block"
    return postings.join(cumulative.selectExpr("node", block_expr), "node")


def _tile_members(postings: DataFrame) -> DataFrame:
    """Return the nodes to compare in each ``low, high`` tile, with their keys for that tile.

    Blocks that contain only a list's most common side need not be compared with each other.
    """
    sole_side = expr("if(min(side) = max(side), min(side), NULL) AS sole")
    blocks = stage(postings.groupBy("key", "block").agg(sole_side))
    main_sides = blocks.groupBy("key").agg(mode("sole", True).alias("main"))
    minority_blocks = (
        lookup_join(blocks, main_sides, "key")
        .filter("sole IS NULL OR sole != main")
        .drop("main")
    )
    tile_keys = (
        tiled_join(minority_blocks, blocks.toDF("key", "other", "other_sole"), ["key"])
        .filter("coalesce(sole != other_sole, true)")
        .selectExpr(
            "key", "least(block, other) AS low", "greatest(block, other) AS high"
        )
        .selectExpr("*", "explode(array(low, high)) AS block")
        .groupBy("low", "high", "block")
        .agg(collect_set("key").alias("wanted"))
    )
    nodes = postings.groupBy("block", "node", "label").agg(
        collect_list("key").alias("keys")
    )
    return (
        nodes.join(tile_keys, "block")
        .filter(arrays_overlap("keys", "wanted"))
        .withColumn("keys", array_intersect("wanted", "keys"))
        .drop("wanted")
    )


def _find_merges_in_tile(tile: pa.Table, sketch: Sketch) -> pa.Table:
    columns = tile.to_pydict()
    shingle_sets = [sketch.resemblance.shingles(text) for text in columns["text"]]
    old_labels = np.array(columns["label"])
    labels = old_labels.copy()
    blocks = np.array(columns["block"])
    inverted_index = defaultdict(set)
    for i in np.flatnonzero(blocks == columns["high"][0]).tolist():
        for key in columns["keys"][i]:
            inverted_index[key].add(i)
    for i in np.flatnonzero(blocks == columns["low"][0]).tolist():
        overlapping = set()
        for key in columns["keys"][i]:
            inverted_index[key].discard(i)
            overlapping |= inverted_index[key]
        candidates = np.fromiter(overlapping, int)
        candidates = candidates[labels[candidates] != labels[i]]
        if not len(candidates):
            continue
        for j in candidates[
            sketch.plausible(shingle_sets[i], [shingle_sets[idx] for idx in candidates])
        ]:
            labels_differ = labels[j] != labels[i]
            is_similar = labels_differ and sketch.resemblance.holds(
                shingle_sets[i], shingle_sets[j]
            )
            if is_similar and sketch.resemblance.confirms(
                columns["text"][i], columns["text"][j]
            ):
                labels[labels == labels[j]] = labels[i]
    return pa.table(
        {
            "source": old_labels[old_labels != labels],
            "target": labels[old_labels != labels],
        }
    )


def _find_remaining_links(
    postings: DataFrame, texts: DataFrame, sketch: Sketch, block_nodes: int
) -> DataFrame:
    """Return ``source, target`` label pairs for clusters still linked by nodes sharing a list."""
    postings, count = stage_counted(
        _filter_unresolved_postings(postings.withColumn("side", col("label")))
    )
    if count:
        shingle_sets = stage(_build_shingle_sets(postings, texts, sketch.resemblance))
        pruned = stage(
            _prune_low_overlap_nodes(postings, shingle_sets, sketch.resemblance)
        )
        postings, count = stage_counted(_filter_unresolved_postings(pruned))
    if not count:
        return postings.selectExpr("label AS source", "label AS target")
    postings = _split_oversized_lists(
        postings, shingle_sets, sketch.resemblance, block_nodes
    )
    members = _tile_members(stage(_in_blocks(postings, block_nodes)))
    tiles = lookup_join(members, texts, "node").groupBy("low", "high")
    merges = tiles.applyInArrow(
        lambda t: _find_merges_in_tile(t, sketch), "source long, target long"
    )
    return merges.distinct()


def _label_components(links: DataFrame) -> DataFrame:
    links, count = stage_counted(links)
    return (component_labels(links) if count else links).toDF("node", "component")


def _cluster_documents(docs: DataFrame, sketch: Sketch, block_nodes: int) -> DataFrame:
    summaries = stage(_sketch_documents(docs, sketch))
    nodes = stage(_build_nodes(summaries))
    postings = stage(_with_leaders(stage(_build_postings(nodes, sketch))))
    candidates = nodes.select("node", "row_key").join(
        postings.select("node"), "node", "left_semi"
    )
    texts = stage(join_texts(candidates, docs).select("node", "text"))

    leader_components = _label_components(_link_to_leaders(postings, texts, sketch))
    postings = postings.selectExpr("* EXCEPT (leader_size)", "node AS label")
    postings = stage(_relabel(postings, leader_components))
    remaining_components = _label_components(
        _find_remaining_links(postings, texts, sketch, block_nodes)
    )

    labelled = nodes.selectExpr("digest", "first_id", "node AS label")
    labelled = stage(
        _relabel(_relabel(labelled, leader_components), remaining_components)
    )
    cluster_ids = labelled.groupBy("label").agg(F.min("first_id").alias("class_id"))
    assignments = lookup_join(labelled, cluster_ids, "label").select(
        "digest", "class_id"
    )
    return lookup_join(
        summaries.drop("keys"), assignments, "digest", "left"
    ).selectExpr(
        "row_key", "n_shingles", "coalesce(class_id, row_key.doc_id) AS class_id"
    )


def _with_kept_flag(docs: DataFrame, sketch: Sketch, block_nodes: int) -> DataFrame:
    clusters = stage_result(
        docs.sparkSession, lambda: _cluster_documents(docs, sketch, block_nodes)
    )
    return clusters.withColumn("kept", expr("row_key.doc_id <=> class_id"))


def cluster_near_duplicates(
    docs: DataFrame, sketch: Sketch, block_nodes: int = BLOCK_NODES
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id, n_shingles, class_id, kept`` for every row.

    ``class_id`` is the smallest id in the row's connected component of near duplicates, and is null
    only if all of those ids are null. ``kept`` is true if it equals the row's own id. Texts without
    words are never linked. Duplicate rows get the same result; sharing an id alone does not link
    rows. Full texts are compared, other columns are ignored, and empty input gives empty output.
    ``block_nodes`` controls the tile size and does not affect the result.
    """
    flagged_df = _with_kept_flag(docs, sketch, block_nodes)
    return flagged_df.select("row_key.doc_id", "n_shingles", "class_id", "kept")


def drop_near_duplicates(docs: DataFrame, sketch: Sketch) -> DataFrame:
    """Return the rows of ``docs`` flagged as ``kept``, deduplicated by id and text."""
    return filter_by_row_keys(
        docs, _with_kept_flag(docs, sketch, BLOCK_NODES).filter("kept")
    )
