"""Selective blocking keys for texts assembled from boilerplate passages.

Every sketch value of such a text occurs in a fixed fraction of the corpus, so all of its posting
lists are long. Only its combination of passages is rare. Co-occurring shingles are therefore
grouped into passages, and a text is indexed under each combination it could share with a near
duplicate: all of its passages, or any subset that can still meet the similarity threshold.

How well these groups match the real passages affects only posting list length, not recall. Two
near duplicates that are both indexed always share a key, built from their common passages.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    collect_list,
    collect_set,
    count,
    expr,
    lit,
    sort_array,
    xxhash64,
)

from stakebook.llm.shingles import ShingleSimilarity
from stakebook.operators.groups import lookup_join
from stakebook.sources.scratch import stage

_PASSAGE_MINHASHES = 4
_PASSAGES_PER_TEXT = 25
_PASSAGES_PER_KEY = 6
_MAX_KEYS_PER_NODE = 256
_NODE_COLUMNS = ["node", "label", "n_shingles"]


def _count_passage_shingles(shingle_sets: DataFrame) -> DataFrame:
    """Count, per node and ``passage``, the shingles that also occur under another ``label``.

    A passage is identified by a few min-hashes of the nodes that contain it, so a single edited
    copy rarely splits it.
    """
    occurrences = shingle_sets.selectExpr(
        *_NODE_COLUMNS, "explode(shingles) AS shingle"
    )
    min_hashes = (
        F.min(xxhash64("node", lit(seed))) for seed in range(_PASSAGE_MINHASHES)
    )
    passages = occurrences.groupBy("shingle").agg(
        xxhash64(*min_hashes).alias("passage"),
        expr("min(label) != max(label) AS shared"),
    )
    shared_shingles = lookup_join(occurrences, passages.filter("shared"), "shingle")
    return shared_shingles.groupBy(*_NODE_COLUMNS, "passage").count()


def _rank_passages(counts: DataFrame, shingle_width: int) -> DataFrame:
    """Return each node's ``shareable`` shingle count and its ``passages``, rarest first.

    A node contains a passage if its shingle count for it is over half the maximum of any node.
    Other nodes have at most ``trace`` of those shingles, so the excess over that, the ``weight``,
    cannot overlap with any of them. Shingles spanning passage boundaries, and other fragments that
    are small relative to their nodes, are always assumed to be shared.
    """
    passages = (
        counts.groupBy("passage")
        .agg(
            count("*").alias("holders"),
            F.sum("n_shingles").alias("all_shingles"),
            collect_set("count").alias("counts"),
        )
        .withColumn("most", array_max("counts"))
        .filter(
            f"most >= {shingle_width} AND {_PASSAGES_PER_TEXT} * most * holders >= all_shingles"
        )
        .withColumn(
            "trace", expr("coalesce(array_max(filter(counts, n -> 2 * n <= most)), 0)")
        )
        .drop("most", "counts")
    )
    entry = expr(
        "if(count > trace, struct(holders, passage, count - trace AS weight), NULL)"
    )
    return (
        lookup_join(counts, passages, "passage", "left")
        .groupBy(*_NODE_COLUMNS)
        .agg(
            F.sum("count").alias("shareable"),
            sort_array(collect_list(entry)).alias("passages"),
        )
    )


def _passage_combinations(threshold_percent: int) -> Column:
    """Enumerate the possible prefixes of shared passages, each with its max overlap, ``common``.

    The result is null if there are too many combinations to enumerate.
    """
    return expr(f"""
        aggregate(
            passages,
            array(named_struct('key', 0L, 'taken', 0, 'common', shareable)),
            (choices, next) -> if(
                size(choices) <= {_MAX_KEYS_PER_NODE // 2},
                flatten(transform(choices, c -> if(
                    c.taken = {_PASSAGES_PER_KEY},
                    array(c),
                    filter(
                        array(
                            struct(xxhash64(c.key, next.passage) AS key, c.taken + 1 AS taken,
                                   c.common AS common),
                            struct(c.key AS key, c.taken AS taken,
                                   c.common - next.weight AS common)),
                        each -> 100 * each.common >= {threshold_percent} * n_shingles)))),
                NULL))
    """)


def build_passage_keys(
    shingle_sets: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    """Map ``node, label, n_shingles, shingles`` rows to their blocking keys, in ``choices``.

    Two similar nodes with a different ``label`` have choices with the same ``key``, whose
    ``common`` is an upper bound on their overlap. Nodes that do not consist mostly of passages, or
    that have too many combinations, are omitted and must still be compared with all candidates.
    """
    ranked = _rank_passages(
        stage(_count_passage_shingles(shingle_sets)), similarity.width
    )
    mostly_passages = (
        "2 * aggregate(passages.weight, 0L, (sum, each) -> sum + each) >= n_shingles"
    )
    combinations = _passage_combinations(similarity.percent).alias("choices")
    keyed_nodes = stage(
        ranked.filter(mostly_passages).select(*_NODE_COLUMNS, combinations)
    )
    return keyed_nodes.filter("choices IS NOT NULL")
