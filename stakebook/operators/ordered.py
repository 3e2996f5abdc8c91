"""Running totals and as-of joins over groups that may be too large for a single task.

Rows are range-partitioned by group key and sort order into *slices* of roughly equal size, so a
large group spans many slices. A window function runs within each slice, and its result is merged
with a carry from the group's preceding slices, computed from one summary row per slice.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    isnotnull,
    isnull,
    last,
    max_by,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from stakebook.operators.groups import union_all
from stakebook.sources.scratch import stage_with_metrics


@dataclass(frozen=True)
class Sliced:
    """A DataFrame range-partitioned into slices by ascending ``keys`` and ``order``."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    slices: int

    @classmethod
    def cut(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        num_slices: int | None = None,
    ) -> "Sliced":
        """Range-partition and stage ``df``, by default with the usual shuffle partition count.

        Staging keeps the sampled partition boundaries stable across later reads.
        """
        partitioned = df.repartitionByRange(
            *([num_slices] if num_slices else []), *keys, *order
        )
        with_slice_id = partitioned.withColumn("_slice", spark_partition_id())
        staged, metrics = stage_with_metrics(with_slice_id, last=F.max("_slice"))
        return cls(staged, keys, order, (metrics["last"] or 0) + 1)

    def with_rows(self, df: DataFrame) -> "Sliced":
        """Reuse these slices for ``df``, derived from ``rows`` by filters, lookups or new columns."""
        return replace(self, rows=df)

    def running_sum(self, **amounts: Column) -> DataFrame:
        """Add a cumulative sum column, including the current row, for each non-null amount."""
        window = self._within_slice(until=Window.currentRow)
        local_sums = {
            name: F.sum(amount).over(window) for name, amount in amounts.items()
        }
        df = self.rows.withColumns(local_sums)
        if self.slices > 1:
            df = self._carry_in(
                df,
                {name: F.sum(amount) for name, amount in amounts.items()},
                {name: F.sum(name) for name in amounts},
                "{name} + coalesce({carried}, 0)",
            )
        return df.drop("_slice")

    def carry_forward(self, **values: Column) -> DataFrame:
        """Add a column per expression with its last non-null value before the current row."""
        window = self._within_slice(until=-1)
        local_values = {
            name: last(value, True).over(window) for name, value in values.items()
        }
        df = self.rows.withColumns(local_values)
        if self.slices > 1:
            sort_key = struct(*self.order)
            df = self._carry_in(
                df,
                {
                    name: max_by(v, when(isnotnull(v), sort_key))
                    for name, v in values.items()
                },
                {name: last(name, ignorenulls=True) for name in values},
                "coalesce({name}, {carried})",
            )
        return df.drop("_slice")

    def _within_slice(self, until: int) -> WindowSpec:
        window = Window.partitionBy(*self.keys, "_slice").orderBy(*self.order)
        return window.rowsBetween(Window.unboundedPreceding, until)

    def _at_boundaries(self) -> DataFrame:
        """Return a superset of the rows whose group spans multiple slices.

        Any such group must be the last group in at least one slice.
        """
        if not self.keys:
            return self.rows
        leading_key = self.keys[0]
        keys_by_slice = (
            self.rows.groupBy("_slice", leading_key).count().groupBy("_slice")
        )
        last_keys = keys_by_slice.agg(F.max(leading_key).alias(leading_key)).drop(
            "_slice"
        )
        return self.rows.join(broadcast(last_keys), leading_key, "left_semi")

    def _carry_in(
        self,
        df: DataFrame,
        slice_aggs: dict[str, Column],
        carry_aggs: dict[str, Column],
        merge_sql: str,
    ) -> DataFrame:
        """Merge the aggregates of each group's preceding slices into ``df``."""
        slice_keys = [*self.keys, "_slice"]
        window = Window.partitionBy(*self.keys).orderBy("_slice")
        window = window.rowsBetween(Window.unboundedPreceding, -1)
        carry_cols = {name: f"_carried_{name}" for name in slice_aggs}
        carries = (
            self._at_boundaries()
            .groupBy(*slice_keys)
            .agg(*(agg.alias(name) for name, agg in slice_aggs.items()))
            .select(
                *slice_keys,
                *(
                    agg.over(window).alias(carry_cols[name])
                    for name, agg in carry_aggs.items()
                ),
            )
            .dropna(how="all", subset=list(carry_cols.values()))
        )
        # Safe to broadcast: a boundary splits at most one group, so carries are fewer than slices.
        joined = df.join(broadcast(carries), slice_keys, "left")
        merged = {
            name: expr(merge_sql.format(name=name, carried=carry_cols[name]))
            for name in carry_cols
        }
        return joined.withColumns(merged).drop(*carry_cols.values())


def asof_join(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time_col: str,
    order: Sequence[str],
) -> DataFrame:
    """Join each row to the latest ``history`` row with the same key at or before its ``time_col``.

    ``order`` lists the history's time column followed by any tie-breakers. Unmatched rows get
    nulls. Keys and times must be non-null, and other column names must not overlap.
    """
    history_time_col, *tie_breakers = order
    value_cols = [name for name in history.columns if name not in keys]
    # History rows have a null hash and sort first; hashing spreads equal timestamps across slices.
    probes = df.withColumns(
        {history_time_col: col(time_col), "_hash": xxhash64(*df.columns)}
    )
    sliced = Sliced.cut(
        union_all([history, probes]), keys, [history_time_col, "_hash", *tie_breakers]
    )
    matched = sliced.carry_forward(_found=when(isnull("_hash"), struct(*value_cols)))
    return matched.filter("_hash IS NOT NULL").select(*df.columns, "_found.*")
