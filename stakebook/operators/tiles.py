"""A many-to-many equi-join that uses salting to balance partitions by output size.

Adaptive query execution detects skew from a join's input bytes. It cannot detect that a key with
100,000 small rows on each side produces ten billion rows, and assigns them all to one task.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, xxhash64

from stakebook.operators.groups import get_shuffle_partitions
from stakebook.sources.scratch import stage

MIN_TILE_ROWS = 10_000
_ROWS_PER_TASK = 20_000_000
_MAX_TASKS = 50_000
_TILES_PER_TASK = 16

# A join that produces at most this many rows is not worth repartitioning.
SMALL_JOIN_ROWS = MIN_TILE_ROWS * _TILES_PER_TASK


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    min_tile_rows: int = MIN_TILE_ROWS,
    may_broadcast: bool = True,
) -> DataFrame:
    """Inner join ``left`` and ``right``, splitting the output of skewed keys into tiles.

    Rows per key are counted first, so both sides are read twice. A key whose output exceeds one
    tile is salted over a grid: each left row is hashed to a grid row and replicated along it, and
    each right row likewise to a grid column, so every matching pair joins in exactly one tile.

    Iterative callers disable ``may_broadcast`` to avoid sending one side through the driver on
    every iteration.
    """
    on = list(on)

    def join(left_df: DataFrame, right_df: DataFrame, keys: list[str]) -> DataFrame:
        return left_df.join(right_df if may_broadcast else right_df.hint("merge"), keys)

    key_counts = (
        left.selectExpr(*on, "1D AS height", "0D AS width")
        .union(right.selectExpr(*on, "0D", "1D"))
        .dropna()
        .groupBy(*on)
        .agg(F.sum("height").alias("height"), F.sum("width").alias("width"))
    )
    total_rows, max_key_rows = key_counts.selectExpr(
        "sum(height * width)", "max(height * width)"
    ).first()
    if not total_rows or total_rows <= min_tile_rows * _TILES_PER_TASK:
        return join(left, right, on)

    num_tasks = min(
        max(get_shuffle_partitions(left), math.ceil(total_rows / _ROWS_PER_TASK)),
        _MAX_TASKS,
    )
    tile_rows = max(min_tile_rows, total_rows / (num_tasks * _TILES_PER_TASK))
    if max_key_rows <= tile_rows:
        return join(
            left.repartition(num_tasks, *on), right.repartition(num_tasks, *on), on
        )

    def num_splits_sql(split_dim: str, other_dim: str) -> str:
        return f"int(ceil({split_dim} / greatest(sqrt({tile_rows}D), {tile_rows}D / {other_dim})))"

    skewed_keys = key_counts.filter(f"height * width > {tile_rows}D").selectExpr(
        *on,
        f"{num_splits_sql('height', 'width')} AS _rows",
        f"{num_splits_sql('width', 'height')} AS _columns",
    )
    # Safe to broadcast: each skewed key produces more than one tile's share of the output, so
    # there are fewer than _MAX_TASKS * _TILES_PER_TASK of them.
    grid_sizes = broadcast(stage(skewed_keys))
    salted_keys = [*on, "_row", "_column"]

    def add_salt(df: DataFrame, hashed_col: str, replicated_col: str) -> DataFrame:
        return (
            df.withColumn("_hash", xxhash64(*df.columns))
            .join(grid_sizes, on, "left")
            .selectExpr(
                *df.columns,
                f"int(pmod(_hash, coalesce({hashed_col}s, 1))) AS {hashed_col}",
                f"explode(sequence(0, coalesce({replicated_col}s, 1) - 1)) AS {replicated_col}",
            )
            .repartition(num_tasks, *salted_keys)
        )

    joined = join(
        add_salt(left, "_row", "_column"),
        add_salt(right, "_column", "_row"),
        salted_keys,
    )
    return joined.drop("_row", "_column")
