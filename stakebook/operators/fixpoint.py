"""Recursive queries implemented as iterative joins.

Spark's ``WITH RECURSIVE`` cannot deduplicate against earlier rows, so it never terminates on a
cycle. These loops can. Every step is checkpointed, and only its row count goes to the driver.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, struct

from stakebook.errors import NotSettledError
from stakebook.operators.groups import (
    BROADCAST_ROWS,
    broadcast_if_small,
    has_collection_columns,
    lookup_join,
    get_shuffle_partitions,
    union_all,
)
from stakebook.operators.sieves import Sieve
from stakebook.operators.tiles import SMALL_JOIN_ROWS, tiled_join
from stakebook.sources.scratch import checkpoint_counted, stage

# A step takes a frontier and its row count, and derives new rows from it.
Step = Callable[[DataFrame, int], DataFrame]

_ROWS_PER_READER = 20_000


@dataclass(frozen=True)
class Links:
    """Edges keyed by source ``via_id``, with their ``count`` and maximum fan-out, ``widest``."""

    rows: DataFrame
    count: int
    widest: int

    @classmethod
    def stage(cls, rows: DataFrame) -> "Links":
        rows = stage(rows)
        count, max_fanout = (
            rows.groupBy("via_id").count().agg(F.sum("count"), F.max("count")).first()
        )
        return cls(rows, count or 0, max_fanout or 0)

    def union(self, other: "Links") -> "Links":
        rows = self.rows.union(other.rows)
        return Links(rows, self.count + other.count, self.widest + other.widest)

    @cached_property
    def _starts(self) -> Sieve:
        return Sieve.of(self.rows.select("via_id").distinct())

    def _output_of(self, frontier: DataFrame) -> int:
        """Count the join's output rows for a small frontier, without shuffling the links."""
        key_counts = broadcast(frontier.coalesce(1).groupBy("via_id").count())
        return (
            self.rows.select("via_id")
            .join(key_counts, "via_id")
            .agg(F.sum("count"))
            .first()[0]
            or 0
        )

    def follow(
        self, frontier: DataFrame, join_key: str, size: float = math.inf
    ) -> DataFrame:
        """Join a frontier of ``size`` rows to the links whose ``via_id`` matches ``join_key``.

        A key may be skewed on both sides. Unless the output is guaranteed to be small, the frontier
        is therefore repartitioned evenly against a broadcast of the links, if they are few, or the
        join is tiled. Before a tiled join, most unmatched rows are filtered out of the larger side.
        """
        keyed_frontier = frontier.withColumnRenamed(join_key, "via_id")
        max_output_rows = size * self.widest if self.count else 0
        if self.count <= BROADCAST_ROWS:
            num_partitions = math.ceil(
                min(max_output_rows / SMALL_JOIN_ROWS, get_shuffle_partitions(frontier))
            )
            repartitioned = (
                keyed_frontier.repartition(num_partitions)
                if num_partitions > 1
                else keyed_frontier
            )
            return repartitioned.join(broadcast(self.rows), "via_id")
        if max_output_rows > SMALL_JOIN_ROWS and size <= BROADCAST_ROWS:
            max_output_rows = self._output_of(keyed_frontier)
        if max_output_rows <= SMALL_JOIN_ROWS:
            if size <= BROADCAST_ROWS and not has_collection_columns(keyed_frontier):
                return broadcast(keyed_frontier).join(self.rows, "via_id")
            # Only the ids are known to be small. Without hints, Spark would broadcast all the links.
            frontier_keys = broadcast(keyed_frontier.select("via_id"))
            matched_links = self.rows.join(frontier_keys, "via_id", "left_semi")
            return keyed_frontier.join(matched_links.hint("merge"), "via_id")
        links = self.rows
        if size >= self.count:
            keyed_frontier = self._starts.sift(keyed_frontier, "via_id")
        else:
            links = Sieve.of(keyed_frontier.select("via_id"), size).sift(
                links, "via_id"
            )
        return tiled_join(keyed_frontier, links, ["via_id"], may_broadcast=False)


def _advance(frontier: DataFrame, size: int, step: Step) -> tuple[DataFrame, int]:
    next_frontier, size = checkpoint_counted(step(frontier, size))
    return next_frontier.coalesce(1 + size // _ROWS_PER_READER), size


def _min_row_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the minimum row per key by ``order``, which must list all the non-key columns."""
    if not order:
        return rows.distinct()
    if len(order) == 1:
        return rows.groupBy(*key).agg(F.min(order[0]).alias(order[0]))
    return (
        rows.groupBy(*key)
        .agg(F.min(struct(*order)).alias("_row"))
        .select(*key, "_row.*")
    )


def fixpoint(
    seed: DataFrame,
    step: Step,
    *,
    origin: str,
    key: Sequence[str] | None = None,
    known: DataFrame | None = None,
    max_depth: int | None = None,
    seed_size: int | None = None,
    together: Sequence[str] = (),
) -> DataFrame:
    """Compute the least fixed point: ``seed`` and every row ``step`` derives from it recursively.

    Each row gets the ``depth`` at which it first appears, 0 for the seed. Rows are deduplicated on
    ``key`` (all columns by default), keeping the lowest depth and breaking ties by the lowest
    values in the other columns. ``origin`` is a column that ``step`` never changes.

    ``known`` holds rows whose derived rows are already in ``known`` or the seed. They are returned
    too, at depth -1. A new row beyond ``max_depth`` raises ``NotSettledError``. If ``seed_size`` is
    given, the seed is assumed to be checkpointed already. The result is partitioned by the key
    columns in ``together``, so grouping by them needs no further shuffle.

    Each step's output is deduplicated by key before it is checkpointed. As long as the frontier
    keeps shrinking, the loop is guaranteed to terminate. Whenever it does not shrink, it is also
    deduplicated against all earlier rows.
    """
    key = list(key or seed.columns)
    order = ["depth", *(name for name in seed.columns if name not in key)]

    def with_depth(depth: int, rows: DataFrame) -> DataFrame:
        return rows.selectExpr(*seed.columns, f"{depth} AS depth")

    def step_and_deduplicate(rows: DataFrame, count: int) -> DataFrame:
        return _min_row_per_key(step(rows, count), key, order[1:])

    frontier, size = (
        checkpoint_counted(seed) if seed_size is None else (seed, seed_size)
    )
    result = (
        with_depth(0, frontier)
        if known is None
        else with_depth(0, frontier).union(with_depth(-1, known))
    )
    # Rows that a new row could duplicate. Finished origins are pruned at each deduplication.
    visited = result
    depth = 0
    while size:
        depth, previous_size = depth + 1, size
        frontier, size = _advance(frontier, size, step_and_deduplicate)
        visited = visited.unionByName(with_depth(depth, frontier))
        exceeds_max_depth = max_depth is not None and depth > max_depth
        if size and (exceeds_max_depth or size >= previous_size):
            active_origins = broadcast_if_small(
                frontier.select(origin).distinct(), size
            )
            if size > BROADCAST_ROWS:
                visited = Sieve.of(frontier.select(origin), size).sift(visited, origin)
            first_seen = _min_row_per_key(
                lookup_join(visited, active_origins, origin, "left_semi"), key, order
            )
            visited, size = checkpoint_counted(first_seen, where=f"depth = {depth}")
            frontier = visited.filter(f"depth = {depth}").drop("depth")
        if size and exceeds_max_depth:
            raise NotSettledError(f"new rows still appear after {max_depth} steps")
        result = result.union(with_depth(depth, frontier))
    result = result.repartition(*together) if together else result
    return _min_row_per_key(result, key, order).select(*seed.columns, "depth")


def expand_recursively(seed: DataFrame, step: Step) -> DataFrame:
    """Union ``seed`` with the output of repeated steps. ``step`` must eventually return no rows."""
    frontier, size = checkpoint_counted(seed)
    frontiers = [frontier]
    while size:
        frontier, size = _advance(frontier, size, step)
        frontiers.append(frontier)
    return union_all(frontiers)
