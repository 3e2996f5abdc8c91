"""Exact top-k maximum inner product search with LEMP pruning (Teflioudi et al., 2015).

Vectors are bucketed by norm. To reach a probe's score threshold, a vector in a given bucket must
lie within a certain angle of the probe. Either no angle is small enough and the bucket is skipped,
or each coordinate of the normalized vector is bounded to a range. For a few *focus* coordinates
that range is looked up in a sorted list, and only vectors within all of the ranges are scored.

On Spark, vectors are range-partitioned by norm into *stripes* and probes into blocks. One task
searches one stripe for one block. Stripes with the largest norms are searched first, and their
results raise the thresholds, so a probe is only sent to later stripes that could improve its top k.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    from_json,
    greatest,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    try_divide,
)

from stakebook.llm.workers import ship_library
from stakebook.operators.groups import get_shuffle_partitions
from stakebook.operators.ordered import Sliced
from stakebook.sources.scratch import release_staged, stage, stage_counted

_MAX_BUCKET_ROWS = 2048
_MIN_BUCKET_ROWS = 32
_BUCKET_NORM_RATIO = 0.9
_FOCUS_COORDINATES = 3
_PROBE_BATCH_SIZE = 256
_WAVE_GROWTH = 8
_TASKS_PER_PARTITION = 8
# Approximate per-pair cost of scoring pairs individually, relative to a matrix product.
_GATHER_COST = 32
# Tolerance added to every bound; far larger than the rounding error in norms and angles.
_EPSILON = 1e-6

_VECTOR_COLUMNS = "vec_id", "label", "vector"
_MATCH_SCHEMA = "probe long, vec_id long, score long"


class _Vectors:
    """Integer vectors, zero-padded to ``dimensions``, with their norms and unit directions."""

    def __init__(self, rows: pa.Table, dimensions: int):
        vectors = rows["vector"].combine_chunks()
        self.whole = np.zeros((len(rows), dimensions), np.int64)
        value_mask = np.arange(dimensions) < vectors.value_lengths().to_numpy()[:, None]
        self.whole[value_mask] = vectors.flatten().to_numpy()
        self.real = self.whole.astype(float)
        self.lengths = np.linalg.norm(self.real, axis=1)
        self.directions = self.real / np.maximum(self.lengths, 1)[:, None]
        self.ids = rows["vec_id"].to_numpy()
        self.labels = rows["label"].to_numpy()


class ProbeBatch(_Vectors):
    """A batch of probes (query vectors) with the running top ``k`` matches of each."""

    def __init__(self, rows: pa.Table, dimensions: int, k: int):
        super().__init__(rows, dimensions)
        self.k = k
        self.numbers = rows["probe"].to_numpy()
        self.most = rows["most"].to_numpy()
        self.focus = np.argsort(-np.abs(self.directions), axis=1)[
            :, :_FOCUS_COORDINATES
        ]
        # To enter the top k, a vector must score above `least`, or tie with an id <= `last_id`.
        self.least = rows["least"].to_numpy().copy()
        self.last_id = np.full(len(rows), np.iinfo(np.int64).max)
        self.best = np.empty((3, 0), np.int64)

    def offer(self, probe_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        eligible = (scores > self.least[probe_idx]) | (ids <= self.last_id[probe_idx])
        matches = np.hstack(
            [self.best, np.stack([probe_idx, ids, scores])[:, eligible]]
        )
        matches = matches[:, np.lexsort((matches[1], -matches[2], matches[0]))]
        ranks = (
            np.arange(matches.shape[1]) - np.searchsorted(matches[0], matches[0]) + 1
        )
        self.best = matches[:, ranks <= self.k]
        full_probes, ids, scores = matches[:, ranks == self.k]
        self.least[full_probes], self.last_id[full_probes] = scores, ids


class Bucket(_Vectors):
    """Vectors of similar norm, indexed by one sorted list of direction values per coordinate."""

    def __init__(self, rows: pa.Table, dimensions: int):
        super().__init__(rows, dimensions)
        order = np.argsort(self.directions.T, axis=1)
        self.places = np.argsort(order, axis=1).astype(np.uint16)
        # Offset the lists into disjoint ranges and concatenate, so one binary search covers all.
        values = np.take_along_axis(self.directions.T, order, axis=1)
        self.lists = (values + 4 * np.arange(dimensions)[:, None]).ravel()

    def candidates(self, probes: ProbeBatch) -> np.ndarray:
        """Return a probe-by-vector mask of the pairs feasible in every focus coordinate."""
        norms = np.where(probes.least > 0, self.lengths.max(), self.lengths.min())
        cosines = probes.least / np.maximum(probes.lengths * norms, _EPSILON) - _EPSILON
        max_angles = (
            np.arccos(np.where(probes.lengths > 0, cosines, -1).clip(-1, 1)) + _EPSILON
        )
        active = np.flatnonzero(cosines <= 1)
        in_range = np.ones((len(active), len(self.ids)), bool)
        for coordinate in probes.focus[active].T:
            angle = np.arccos(probes.directions[active, coordinate].clip(-1, 1))
            bounds = np.cos(
                (angle + np.outer([1, -1], max_angles[active])).clip(0, np.pi)
            )
            offsets = np.searchsorted(
                self.lists, bounds + [[-_EPSILON], [_EPSILON]] + 4 * coordinate
            )
            start, stop = (offsets - coordinate * len(self.ids)).astype(np.uint16)[
                :, :, None
            ]
            # Positions before `start` wrap around to large unsigned values and fail the check.
            in_range &= self.places[coordinate] - start < stop - start
        feasible = np.zeros((len(probes.ids), len(self.ids)), bool)
        feasible[active] = in_range
        return feasible

    def verified(self, probes: ProbeBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return probe indices, vector indices and exact scores of candidates within bounds."""
        feasible = self.candidates(probes)
        if np.count_nonzero(feasible) * _GATHER_COST < feasible.size:
            probe_idx, vec_idx = np.nonzero(feasible)
            scores = np.einsum("ij,ij->i", probes.whole[probe_idx], self.whole[vec_idx])
            in_bounds = (scores >= probes.least[probe_idx]) & (
                scores <= probes.most[probe_idx]
            )
            return probe_idx[in_bounds], vec_idx[in_bounds], scores[in_bounds]
        exact_in_doubles = probes.lengths.max() * self.lengths.max() < 2**52
        scores = (
            probes.real @ self.real.T
            if exact_in_doubles
            else probes.whole @ self.whole.T
        )
        lower, upper = (
            bound.astype(scores.dtype)[:, None] for bound in (probes.least, probes.most)
        )
        feasible &= (scores >= lower) & (scores <= upper)
        probe_idx, vec_idx = np.divmod(np.flatnonzero(feasible), len(self.ids))
        return probe_idx, vec_idx, scores[probe_idx, vec_idx].astype(np.int64)


def build_buckets(stripe: pa.Table, dimensions: int) -> Iterator[Bucket]:
    """Yield buckets by descending norm, splitting at a 10% drop in norm, within the size limits."""
    stripe = stripe.sort_by([("length", "descending"), ("vec_id", "ascending")])
    neg_norms, start = -stripe["length"].to_numpy(), 0
    while start < len(stripe):
        n_similar = (
            np.searchsorted(neg_norms, neg_norms[start] * _BUCKET_NORM_RATIO, "right")
            - start
        )
        bucket_size = np.clip(n_similar, _MIN_BUCKET_ROWS, _MAX_BUCKET_ROWS)
        yield Bucket(stripe.slice(start, bucket_size), dimensions)
        start += bucket_size


def _search_tile(
    stripe: pa.Table, block: pa.Table, dimensions: int, k: int, same_label: bool
):
    starts = range(0, len(block), _PROBE_BATCH_SIZE)
    batches = [
        ProbeBatch(block.slice(start, _PROBE_BATCH_SIZE), dimensions, k)
        for start in starts
    ]
    for bucket in build_buckets(stripe, dimensions):
        for probes in batches:
            probe_idx, vec_idx, scores = bucket.verified(probes)
            allowed = (bucket.labels[vec_idx] == probes.labels[probe_idx]) == same_label
            allowed &= bucket.ids[vec_idx] != probes.ids[probe_idx]
            probes.offer(
                probe_idx[allowed], bucket.ids[vec_idx[allowed]], scores[allowed]
            )
    matches = [
        np.vstack([batch.numbers[batch.best[0]], batch.best[1:]]) for batch in batches
    ]
    columns = np.hstack([np.empty((3, 0), np.int64), *matches])
    return pa.table(list(columns), ["probe", "vec_id", "score"])


def _assign_range_ids(
    rows: DataFrame, order: list[str], max_ranges: int, name: str
) -> DataFrame:
    """Add range id column ``name``, for at most ``max_ranges`` similar-sized ranges of ``order``.

    If there are more slices than that, adjacent ones are merged: each range adds a row of tiles.
    """
    sliced = Sliced.cut(rows, [], order, max_ranges)
    range_id = expr(
        f"int(bigint(_slice) * {min(max_ranges, sliced.slices)} div {sliced.slices})"
    )
    return sliced.rows.withColumn(name, range_id).drop("_slice")


@dataclass(frozen=True)
class VectorIndex:
    """Rows of ``vec_id, label, vector, length`` in ``stripes``, with each stripe's maximum norm."""

    stripes: DataFrame
    longest: list[float]
    dimensions: int
    tile_rows: int

    @classmethod
    def build(
        cls, rows: DataFrame, count: int, dimensions: int, tile_rows: int
    ) -> "VectorIndex":
        """Index ``count`` rows with distinct ids, for tasks of ``tile_rows`` vectors and probes."""
        ship_library(rows.sparkSession)
        keyed_df = rows.withColumn("shortness", -col("length"))
        n_stripes = math.ceil(count / tile_rows)
        stripes = _assign_range_ids(
            keyed_df, ["shortness", "vec_id"], n_stripes, "stripe"
        ).drop("shortness")
        norm_by_stripe = dict(stripes.groupBy("stripe").agg(F.max("length")).collect())
        max_norms = [
            norm_by_stripe.get(stripe, 0.0)
            for stripe in range(max(norm_by_stripe, default=0) + 1)
        ]
        return cls(stripes, max_norms, dimensions, tile_rows)

    def search(self, probes: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Return each probe's top ``k`` other vectors with the same label, or with a different one.

        Probes have the same columns as the indexed rows, plus the inclusive score bounds ``least``
        and ``most``. The result has one row per match, with ``found_id``, ``score`` and a 1-based
        ``rank``. Higher scores rank first, and ties go to the smaller id.
        """
        probes, count = stage_counted(
            probes.withColumn("probe", monotonically_increasing_id())
        )
        # Group probes by normalized threshold, so a few probes don't send a stripe to every block.
        keyed_df = probes.withColumn("demand", try_divide("least", "length"))
        blocks = _assign_range_ids(
            keyed_df, ["demand", "probe"], math.ceil(count / self.tile_rows), "block"
        )
        rank = row_number().over(
            Window.partitionBy("probe").orderBy(desc("score"), "vec_id")
        )
        top_k = probes.selectExpr(
            "probe", "vec_id", "least AS score", "0 AS rank"
        ).limit(0)
        start = 0
        while start < len(self.longest):
            stop = start * _WAVE_GROWTH + 1
            thresholds = top_k.filter(col("rank") == k).select("probe", "score")
            wave_probes = blocks.join(thresholds, "probe", "left")
            wave_probes = wave_probes.withColumn("least", greatest("least", "score"))
            matches = self._search_stripes(
                wave_probes, start, self.longest[start:stop], k, same_label
            )
            ranked = top_k.drop("rank").union(matches).withColumn("rank", rank)
            previous = top_k
            top_k = stage(ranked.filter(col("rank") <= k))
            start = stop
            release_staged(previous)
        return probes.join(top_k.withColumnRenamed("vec_id", "found_id"), "probe").drop(
            "probe"
        )

    def _search_stripes(
        self,
        probes: DataFrame,
        first: int,
        longest: list[float],
        k: int,
        same_label: bool,
    ) -> DataFrame:
        max_norms = from_json(lit(str(longest)), "array<double>")
        routed_probes = (
            probes.select("*", posexplode(max_norms).alias("step", "longest"))
            .filter(f"length * longest * {1 + _EPSILON}D >= least")
            .selectExpr(
                f"{first} + step AS stripe",
                "block",
                "probe",
                "least",
                "most",
                *_VECTOR_COLUMNS,
            )
        )
        tiles, count = stage_counted(routed_probes.select("stripe", "block").distinct())
        n_tasks = max(
            1, min(count, _TASKS_PER_PARTITION * get_shuffle_partitions(probes))
        )
        wave_vectors = self.stripes.filter(
            col("stripe").between(first, first + len(longest) - 1)
        )
        stripes, blocks = (
            df.repartition(n_tasks, "stripe", "block").groupBy("stripe", "block")
            for df in (wave_vectors.join(tiles, "stripe"), routed_probes)
        )
        search_args = self.dimensions, k, same_label
        return stripes.cogroup(blocks).applyInArrow(
            lambda stripe, block: _search_tile(stripe, block, *search_args),
            _MATCH_SCHEMA,
        )
