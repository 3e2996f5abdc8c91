"""Exact set similarity self-join using Jaccard similarity.

Uses the prefix and positional filters from Xiao, Wang, Lin and Yu, "Efficient Similarity Joins
for Near Duplicate Detection" (2008).
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, sort_array

from stakebook.operators.groups import lookup_join
from stakebook.operators.tiles import tiled_join
from stakebook.sources.scratch import stage, stage_with_metrics

# Expanding results to duplicate sets only needs a tiled join above this many copies of one set.
_DUPLICATE_SET_THRESHOLD = 30


def _ceil_fraction_sql(size_sql: str, ratio: Fraction) -> str:
    return f"((({size_sql}) * {ratio.numerator}L + {ratio.denominator - 1}) div {ratio.denominator})"


def _prefix_filter_join(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``id1, id2, common, similarity`` for the similar pairs in ``sets``.

    With items sorted by ascending frequency, two similar sets must share an item in their
    prefixes. Only prefix items are used as join keys, so very frequent items outside the prefixes
    generate no candidate pairs.
    """
    exploded = sets.selectExpr("id", "explode(items) AS item")
    sorted_sets = (
        lookup_join(exploded, exploded.groupBy("item").count(), "item")
        .groupBy("id")
        .agg(expr("sort_array(collect_list(struct(count, item))).item AS items"))
        .selectExpr("id", "size(items) AS size", "items")
    )
    prefix_sql = (
        f"slice(items, 1, int(size - {_ceil_fraction_sql('size', threshold)} + 1))"
    )
    prefixes = stage(
        sorted_sets.selectExpr(
            "id", "size", f"posexplode({prefix_sql}) AS (place, item)"
        )
    )

    # Two sets are similar if their intersection is at least this fraction of their summed sizes.
    overlap_ratio = threshold / (1 + threshold)
    index_prefixes = prefixes.filter(
        f"size - place >= {_ceil_fraction_sql('2 * size', overlap_ratio)}"
    )
    min_overlap_sql = _ceil_fraction_sql("size_a + size_b", overlap_ratio)
    candidates = (
        tiled_join(
            index_prefixes.toDF("a", "size_a", "place_a", "item"),
            prefixes.toDF("b", "size_b", "place_b", "item"),
            ["item"],
        )
        .filter("size_a < size_b OR (size_a = size_b AND a < b)")
        .filter(f"least(size_a - place_a, size_b - place_b) >= {min_overlap_sql}")
        .selectExpr("least(a, b) AS id1", "greatest(a, b) AS id2")
        .distinct()
    )
    return (
        candidates.join(sets.selectExpr("id AS id1", "items AS items1"), "id1")
        .join(sets.selectExpr("id AS id2", "items AS items2"), "id2")
        .selectExpr(
            "id1",
            "id2",
            "bigint(size(array_intersect(items1, items2))) AS common",
            "size(items1) + size(items2) AS sizes",
        )
        .filter(f"common >= {_ceil_fraction_sql('sizes', overlap_ratio)}")
        .selectExpr("id1", "id2", "common", "common / (sizes - common) AS similarity")
    )


def find_similar_sets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``id1, id2, common, similarity`` for pairs meeting ``threshold``, with ``id1 < id2``.

    ``sets`` must have a unique ``id`` and an array of distinct ``items``. It is read several times.

    Identical sets are deduplicated to the one with the smallest id before the search. Results are
    expanded to the duplicates last, so the pairs from a heavily duplicated set are never shuffled.
    """
    sets = sets.filter("size(items) > 0").withColumn("items", sort_array("items"))
    unique_sets, metrics = stage_with_metrics(
        sets.groupBy("items").agg(F.min("id").alias("id"), count("*").alias("copies")),
        most_copies=F.max("copies"),
    )
    id_mapping = lookup_join(
        sets, unique_sets.selectExpr("items", "id AS original"), "items"
    )
    id_mapping = stage(id_mapping.select("original", "id"))
    self_pairs = unique_sets.filter("copies > 1").selectExpr(
        "id", "id", "size(items)", "1D"
    )
    pairs = _prefix_filter_join(unique_sets, threshold).union(self_pairs)
    is_skewed = (metrics["most_copies"] or 0) > _DUPLICATE_SET_THRESHOLD
    for join_key, id_col in (("id1", "a"), ("id2", "b")):
        mapping = id_mapping.toDF(join_key, id_col)
        pairs = (
            tiled_join(stage(pairs), mapping, [join_key])
            if is_skewed
            else pairs.join(mapping, join_key)
        )
    return pairs.filter("id1 != id2 OR a < b").selectExpr(
        "least(a, b) AS id1", "greatest(a, b) AS id2", "common", "similarity"
    )
