"""A range join that avoids the nested loop join Spark uses for inequality-only conditions.

Values and range bounds are sorted together using range partitioning, which assigns each row a
global position and maps each range to an interval of positions. Positions are bucketed into small
cells, and each range is replicated to the cells its interval overlaps. The result is an equi-join
in which only an interval's first and last cells can contain non-matching rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from stakebook.operators.groups import lookup_join, union_all
from stakebook.operators.ordered import Sliced
from stakebook.operators.tiles import tiled_join
from stakebook.session import run_concurrently
from stakebook.sources.scratch import stage, stage_with_metrics

ROWS_PER_CELL = 32
_CELLS_PER_SPAN = 1024


def _levels(values: DataFrame, bounds: list[DataFrame]) -> DataFrame:
    """Compute cumulative counts for each distinct value or range bound.

    ``_below`` counts the values less than ``_value``; ``_through`` also includes equal values.
    """
    points = [values.toDF("_value").withColumn("rows", lit(1))]
    points += [bound.toDF("_value").withColumn("rows", lit(0)) for bound in bounds]
    counts = (
        union_all(points).filter("_value IS NOT NULL").groupBy("_value").sum("rows")
    )
    sliced = Sliced.cut(counts.toDF("_value", "rows"), [], ["_value"])
    return sliced.running_sum(_through=col("rows")).selectExpr(
        "_value", "_through - rows AS _below", "_through"
    )


def _explode_cells(intervals: DataFrame) -> DataFrame:
    """Explode intervals to one row per ``_cell``, first splitting long ones across tasks."""
    first_cell = f"_first div {ROWS_PER_CELL}"
    last_cell = f"(_stop - 1) div {ROWS_PER_CELL}"
    spans = intervals.selectExpr(
        "*", f"explode(sequence({first_cell}, {last_cell}, {_CELLS_PER_SPAN})) AS _span"
    )
    cells_sql = f"explode(sequence(_span, least(_span + {_CELLS_PER_SPAN - 1}, {last_cell}))) AS _cell"
    return spans.hint("rebalance").selectExpr("*", cells_sql).drop("_span")


def range_join(
    ranges: DataFrame,
    rows: DataFrame,
    value_col: str,
    low: str | None = None,
    high: str | None = None,
    inclusive: tuple[bool, bool] = (True, True),
) -> DataFrame:
    """Join ``ranges`` to the ``rows`` whose ``value_col`` is between ``low`` and ``high``.

    All three columns must have the same orderable type. The two inputs must not share column
    names, and each is read twice. An omitted bound leaves that side unbounded, and ``inclusive``
    sets whether each bound itself matches. Nulls never match. Cost scales with input plus output
    size, and rows with the same value are spread over as many positions to avoid skew.
    """
    bounds = [ranges.select(bound) for bound in (low, high) if bound]
    ranks, metrics = stage_with_metrics(
        _levels(rows.select(value_col), bounds), total=F.max("_through")
    )

    intervals = ranges.selectExpr(
        "*", "0L AS _first", f"{metrics['total'] or 0}L AS _stop"
    )
    for bound, pos_col, rank_col in (
        (low, "_first", "_below" if inclusive[0] else "_through"),
        (high, "_stop", "_through" if inclusive[1] else "_below"),
    ):
        if bound:
            intervals = lookup_join(
                intervals.drop(pos_col),
                ranks.select("_value", rank_col).toDF(bound, pos_col),
                bound,
            )

    tie_offset = pmod(xxhash64(*rows.columns), col("_through") - col("_below"))
    bucketed = (
        lookup_join(rows, ranks.withColumnRenamed("_value", value_col), value_col)
        .select(*rows.columns, (col("_below") + tie_offset).alias("_place"))
        .withColumn("_cell", expr(f"_place div {ROWS_PER_CELL}"))
    )
    sides = run_concurrently(
        rows.sparkSession,
        lambda: stage(_explode_cells(intervals.filter("_first < _stop"))),
        lambda: stage(bucketed),
    )
    matched = tiled_join(*sides, ["_cell"]).filter(
        "_first <= _place AND _place < _stop"
    )
    return matched.select(*ranges.columns, *rows.columns)
