"""Bottom-k sketches: the k smallest shingle hashes of a text under a single hash function.

Each retained hash is a key in an inverted index, and documents that share a key are candidate
pairs. The k smallest values across two sketches are a uniform sample of the union of the two sets,
so the fraction present in both estimates their Jaccard similarity. ``linking`` verifies the
candidates that pass this filter.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import ceil, least, lit

from stakebook.llm.linking import Sketch
from stakebook.llm.shingles import ShingleSimilarity

_EMPTY_SLOT = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class BottomK(Sketch):
    """Bottom-k sketch of ``k`` values with a false negative rate of at most ``miss_rate``.

    The bound applies to a pair exactly at the similarity threshold; the rate drops sharply above it.
    """

    resemblance: ShingleSimilarity = ShingleSimilarity()
    k: int = 64
    miss_rate: float = 1e-7

    @cached_property
    def least_shared(self) -> int:
        """Minimum number of values in a full union sketch that must be present in both sets."""
        k = self.k
        similarity = self.resemblance.percent / 100
        pmf = (
            math.comb(k, n) * similarity**n * (1 - similarity) ** (k - n)
            for n in range(k)
        )
        return max(1, sum(cdf <= self.miss_rate for cdf in accumulate(pmf)))

    def keys(self, shingles: np.ndarray) -> np.ndarray:
        return shingles[: self.k]

    def keys_in_common(self, n_shingles: Column) -> Column:
        small_set_overlap = ceil(n_shingles * self.resemblance.percent / 100)
        return least(lit(self.least_shared), small_set_overlap)

    def plausible(
        self, query: np.ndarray, candidates: Sequence[np.ndarray]
    ) -> np.ndarray:
        sizes, overlaps = self.union_sketches(
            self.keys(query), [self.keys(c) for c in candidates]
        )
        # A union of fewer than k values fits entirely in the sketch, so its estimate is exact.
        return (overlaps >= self.least_shared) | (
            100 * overlaps >= self.resemblance.percent * sizes
        )

    def union_sketches(
        self, query: np.ndarray, candidates: Sequence[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the size and shared value count of each candidate's union sketch with ``query``."""
        merged = np.full((len(candidates), 2 * self.k), _EMPTY_SLOT, np.uint64)
        merged[:, : len(query)] = query
        for row, candidate in zip(merged, candidates):
            row[self.k : self.k + len(candidate)] = candidate
        merged.sort(axis=1)
        is_filled = merged != _EMPTY_SLOT
        is_duplicate = np.zeros_like(is_filled)
        is_duplicate[:, 1:] = is_filled[:, 1:] & (merged[:, 1:] == merged[:, :-1])
        ranks = np.cumsum(is_filled & ~is_duplicate, axis=1)
        return np.minimum(ranks[:, -1], self.k), (is_duplicate & (ranks <= self.k)).sum(
            axis=1
        )
