"""Skew-resistant joins and aggregations that never send a whole group to a single task."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    isnotnull,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

BROADCAST_ROWS = 50_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def has_collection_columns(df: DataFrame) -> bool:
    """Return whether any column contains an array or a map."""
    return any("array<" in dtype or "map<" in dtype for _, dtype in df.dtypes)


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if ``row_count`` is small; otherwise let Spark pick the join strategy.

    DataFrames with arrays or maps are never hinted, since row count does not bound their size.
    """
    return (
        broadcast(df)
        if row_count <= BROADCAST_ROWS and not has_collection_columns(df)
        else df
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may have skewed keys, to ``lookup_df``, which has one row per key.

    Adaptive query execution (AQE) only splits a skewed key if the join does not share its
    partitioning with an upstream or downstream operator. An adjacent join or aggregation on the
    same key would pin the hot key to one task. Passing the key through a generator prevents that
    reuse at no cost to a broadcast join.
    """
    keys = [on] if isinstance(on, str) else on

    def hide_partitioning(input_df: DataFrame) -> DataFrame:
        other_cols = [name for name in input_df.columns if name not in keys]
        return input_df.selectExpr(
            f"inline(array(struct({', '.join(keys)})))", *other_cols
        )

    return hide_partitioning(
        hide_partitioning(df).join(hide_partitioning(lookup_df), keys, how)
    )


def flag_members(df: DataFrame, members: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean ``flag_col`` marking rows that match ``members``, which must be distinct."""
    joined = lookup_join(
        df, members.withColumn(flag_col, lit(True)), members.columns, "left"
    )
    return joined.withColumn(flag_col, isnotnull(flag_col))


def filter_not_in(df: DataFrame, values: DataFrame) -> DataFrame:
    """Filter ``df`` with SQL ``NOT IN`` semantics against the single column of ``values``.

    A null on either side makes the predicate unknown, unless ``values`` is empty. Spark's built-in
    ``NOT IN`` broadcasts the values regardless of size, so this uses a regular anti join instead.
    """
    (column,) = values.columns
    counts = values.selectExpr(
        f"struct(count(*) AS total, count({column}) AS filled)"
    ).scalar()
    unmatched = df.join(values, column, "left_anti").withColumn("_census", counts)
    null_check = f"_census.total = 0 OR ({column} IS NOT NULL AND _census.filled = _census.total)"
    return unmatched.filter(null_check).select(df.columns)


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row by ``order`` for each key, using map-side partial aggregation."""
    other_cols = [name for name in df.columns if name not in (*keys, *order)]
    latest = df.groupBy(*keys).agg(F.max(struct(*order, *other_cols)).alias("_row"))
    return latest.select(*keys, "_row.*").select(df.columns)


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    **aggregates: tuple[Callable[..., Column], str | Column],
) -> DataFrame:
    """Add group-level aggregates to each row, like a window partitioned by ``keys``.

    Each aggregate is a ``(function, column)`` pair whose function can also merge its own partial
    results: ``F.sum``, ``F.min`` or ``F.max``. Rows are salted so that only a group's partial
    aggregates reach a single task, and the results are joined back on key and salt. ``df`` is read
    twice, and keys must be non-null.
    """
    salt = pmod(xxhash64(*df.columns), lit(4 * get_shuffle_partitions(df)))
    salted = df.withColumn("_salt", salt)
    partial_aggs = salted.groupBy(*keys, "_salt").agg(
        *(
            agg_func(column).alias(name)
            for name, (agg_func, column) in aggregates.items()
        )
    )
    window = Window.partitionBy(*keys)
    group_aggs = partial_aggs.withColumns(
        {
            name: agg_func(name).over(window)
            for name, (agg_func, _) in aggregates.items()
        }
    )
    return salted.join(group_aggs, [*keys, "_salt"]).select(*df.columns, *aggregates)


def top_with_ties(
    df: DataFrame, keys: Sequence[str], value_col: str, max_rank: int = 1
) -> DataFrame:
    """Return rows with a ``rank`` of at most ``max_rank`` per group, by descending ``value_col``.

    Ranks are computed on distinct values, and each task emits only its top ``max_rank`` of them,
    so neither a large group nor a large tie ends up in a single task. ``df`` is read twice.
    """
    window = Window.partitionBy(*keys).orderBy(desc(value_col))
    rank = F.sum("count").over(window) - col("count") + 1
    top_values = (
        df.groupBy(*keys, value_col)
        .count()
        .withColumn("_level", row_number().over(window))
        .filter(f"_level <= {max_rank}")
        .select(*keys, value_col, rank.alias("rank"))
        .filter(f"rank <= {max_rank}")
    )
    return df.join(top_values, [*keys, value_col]).selectExpr(
        *df.columns, "int(rank) AS rank"
    )
