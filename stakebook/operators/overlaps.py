"""Join rows whose arrays share an element, emitting each pair exactly once.

Pairs can far outnumber input rows, so shuffling them just to deduplicate is expensive. Instead,
each row is joined on every element together with the rest of its array, and a pair is kept only
for its first shared element.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, sort_array

from stakebook.operators.tiles import tiled_join
from stakebook.sources.scratch import stage_with_metrics

# Copying an array to each of its elements is quadratic, so longer arrays deduplicate with groupBy.
SHORT_LIST_LENGTH = 64


def stage_lists(df: DataFrame, array_col: str) -> tuple[DataFrame, int]:
    """Stage rows with a non-empty ``array_col`` and return them with the maximum array length."""
    non_empty = df.filter(array_size(array_col) > 0)
    staged, metrics = stage_with_metrics(
        non_empty, longest=F.max(array_size(array_col))
    )
    return staged, metrics["longest"] or 0


def _explode_elements(df: DataFrame, array_col: str, side: str) -> DataFrame:
    return (
        df.withColumn(array_col, sort_array(array_col))
        .selectExpr("*", f"posexplode({array_col}) AS (_place, _element)")
        .selectExpr(
            *(name for name in df.columns if name != array_col),
            "_element",
            f"slice({array_col}, 1, _place) AS _{side}_earlier",
            f"slice({array_col}, _place + 2, array_size({array_col})) AS _{side}_later",
        )
    )


def overlap_join(
    left: DataFrame, right: DataFrame, array_col: str, max_length: int, eligible: str
) -> DataFrame:
    """Return row pairs that overlap in ``array_col`` and satisfy the SQL condition ``eligible``.

    Each side must have distinct rows, with at most ``max_length`` distinct non-null elements in
    ``array_col``, and is read several times. The result has the other columns of both sides plus
    ``shared``, the number of common elements.
    """
    output_cols = [
        name for name in (*left.columns, *right.columns) if name != array_col
    ]

    def join_on_elements(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        sides = _explode_elements(left_df, array_col, "left"), _explode_elements(
            right_df, array_col, "right"
        )
        return tiled_join(*sides, ["_element"]).filter(eligible)

    is_short = array_size(array_col) <= SHORT_LIST_LENGTH
    short_pairs = (
        join_on_elements(left.filter(is_short), right.filter(is_short))
        .filter("NOT arrays_overlap(_left_earlier, _right_earlier)")
        .selectExpr(
            *output_cols,
            "1L + size(array_intersect(_left_later, _right_later)) AS shared",
        )
    )
    if max_length <= SHORT_LIST_LENGTH:
        return short_pairs
    long_matches = join_on_elements(left.filter(~is_short), right).unionByName(
        join_on_elements(left.filter(is_short), right.filter(~is_short))
    )
    return short_pairs.union(long_matches.groupBy(*output_cols).count())
