"""MinHash fingerprints: the minimum shingle hash of a text under each of many hash permutations.

Two fingerprints match at a position with a probability equal to the Jaccard similarity of the
texts. Split into LSH bands, they also provide the join keys ``linking`` uses to find near
duplicates.
"""

from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, sequence, substring

from stakebook.llm.linking import Sketch
from stakebook.llm.shingles import ShingleSimilarity, combine_hashes
from stakebook.llm.workers import apply_text_udf

_SIGNATURE_DTYPE = np.dtype(">u4")
_SHINGLE_BATCH_SIZE = 1024
_COMPARISON_TYPE = pa.list_(
    pa.struct({"fingerprint": pa.binary(), "likeness": pa.float64()})
)


@dataclass(frozen=True)
class MinHash(Sketch):
    """MinHash sketch with ``bands * rows`` permutations ``a * x + b`` modulo 2**32, ``a`` odd.

    Texts with similarity s share no band with probability ``(1 - s**rows) ** bands``. With the
    defaults, this false negative rate is 5 in 100,000 at 0.8 and 2 in 10 billion at 0.9.
    """

    resemblance: ShingleSimilarity = ShingleSimilarity()
    bands: int = 25
    rows: int = 5
    seed: int = 0

    @property
    def permutations(self) -> int:
        return self.bands * self.rows

    @cached_property
    def _coefficients(self) -> tuple[np.ndarray, np.ndarray]:
        indices = range(2 * self.permutations)
        hashes = [xxhash.xxh32_intdigest(b"%d" % index, self.seed) for index in indices]
        multipliers, offsets = np.array(hashes, np.uint32).reshape(2, -1, 1)
        return multipliers | np.uint32(1), offsets

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        multipliers, offsets = self._coefficients
        min_hashes = np.full(self.permutations, np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            permuted = multipliers * shingles[
                start : start + _SHINGLE_BATCH_SIZE
            ].astype(np.uint32)
            permuted += offsets
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
        return min_hashes

    def keys(self, shingles: np.ndarray) -> np.ndarray:
        band_keys = np.arange(self.bands, dtype=np.uint64) << np.uint64(32)
        for row in self.signature(shingles).reshape(self.bands, self.rows).T:
            band_keys = combine_hashes(band_keys, row)
        return band_keys

    def fingerprint(self, text: Column | str) -> Column:
        """Return the signature of the full text as bytes. All texts without words share one."""
        return apply_text_udf(
            lambda value: _compute_signature(self, value).tobytes(), pa.binary(), text
        )

    def compare(self, *texts: Column | str) -> Column:
        """Return each text's ``fingerprint`` and similarity (``likeness``) to the row's first."""

        def compare_row(*row: str) -> list[tuple[bytes, float]]:
            signatures = [_compute_signature(self, text) for text in row]
            match_counts = (
                np.count_nonzero(sig == signatures[0]) for sig in signatures
            )
            return [
                (sig.tobytes(), n / len(sig))
                for sig, n in zip(signatures, match_counts)
            ]

        return apply_text_udf(compare_row, _COMPARISON_TYPE, *texts)

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate Jaccard similarity as the fraction of positions where two fingerprints match."""
        size = _SIGNATURE_DTYPE.itemsize
        starts = sequence(lit(1), lit(size * self.permutations), lit(size))
        matches = F.filter(
            starts, lambda i: substring(left, i, size) == substring(right, i, size)
        )
        return F.size(matches) / self.permutations


# Cached because adjacent rows often repeat a text, e.g. when comparing each revision with the next.
@lru_cache(maxsize=4)
def _compute_signature(minhash: MinHash, text: str) -> np.ndarray:
    return minhash.signature(minhash.resemblance.shingles(text)).astype(
        _SIGNATURE_DTYPE
    )


def compute_fingerprints(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return ``doc_id, fingerprint`` for every row. Fingerprints are deterministic across runs.

    Texts are never truncated. Null, empty and blank texts share one fingerprint. Duplicate rows
    and rows with null ids are each fingerprinted, and other columns are ignored.
    """
    return docs.select("doc_id", minhash.fingerprint("text").alias("fingerprint"))
