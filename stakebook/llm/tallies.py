"""Compute corpus-wide word and n-gram counts and return them to each block of the corpus.

Each block partitions its distinct keys, sorted by hash, into one *piece* per shard. A shard sums
the counts of all its pieces and returns the totals for each piece in the same key order. No count
table is broadcast or collected, and even a heavily skewed key takes only one entry per block.
A piece is a single row of packed bytes, which shuffles a sixth as much data as one row per key.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

PIECES_SCHEMA = "block long, shard long, keys binary, counts binary"

_VARINT_LIMITS = np.array([1 << bits for bits in range(7, 64, 7)], np.uint64)


def encode_varints(numbers: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Varint-encode unsigned integers into one binary value per pair of consecutive ``bounds``."""
    numbers = numbers.astype(np.uint64)
    starts = np.append(
        0, np.cumsum(np.searchsorted(_VARINT_LIMITS, numbers, "right") + 1)
    )
    data = np.empty(starts[-1], np.uint8)
    positions = starts[:-1]
    while len(numbers):
        has_more = numbers > 127
        data[positions] = numbers.astype(np.uint8) | has_more.view(np.uint8) << 7
        numbers = numbers[has_more] >> 7
        positions = positions[has_more] + 1
    buffers = [None, pa.py_buffer(starts[bounds].astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def decode_varints(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``encode_varints`` back into its numbers and bounds."""
    data = np.frombuffer(b"".join(values.to_pylist()), np.uint8)
    ends = np.flatnonzero(data < 128)
    numbers = data[ends].astype(np.uint64)
    widths = np.diff(ends, prepend=-1)
    for offset in range(1, widths.max(initial=0)):
        np.copyto(
            numbers, numbers << 7 | data[ends - offset] & 127, where=widths > offset
        )
    value_ends = np.cumsum(pc.binary_length(values).to_numpy(), dtype=np.int64)
    return numbers, np.searchsorted(ends, np.append(0, value_ends))


def assign_hash_ranges(hashes: np.ndarray, num_ranges: int) -> np.ndarray:
    """Map each 64-bit hash to one of ``num_ranges`` equal-width, ascending ranges."""
    return ((hashes >> 32) * np.uint64(num_ranges) >> 32).view(np.int64)


def _build_pieces(
    block_id: int,
    hashes: np.ndarray,
    counts: np.ndarray,
    num_shards: int,
    keys: Callable,
) -> pa.RecordBatch:
    shard_ids = assign_hash_ranges(hashes, num_shards)
    bounds = np.append(np.flatnonzero(np.diff(shard_ids, prepend=-1)), len(shard_ids))
    columns = np.full(len(bounds) - 1, block_id), shard_ids[bounds[:-1]], keys(bounds)
    return pa.record_batch(
        [*columns, encode_varints(counts, bounds)], ["block", "shard", "keys", "counts"]
    )


def word_pieces(
    block_id: int,
    words: pa.Array,
    hashes: np.ndarray,
    counts: np.ndarray,
    num_shards: int,
) -> pa.RecordBatch:
    """Build pieces keyed by the words themselves, which must be sorted by their ``hashes``."""

    def encode_words(bounds: np.ndarray) -> pa.Array:
        return pc.binary_join(pa.ListArray.from_arrays(bounds, words), " ").cast(
            pa.binary()
        )

    return _build_pieces(block_id, hashes, counts, num_shards, encode_words)


def build_hash_pieces(
    block_id: int, hashes: np.ndarray, counts: np.ndarray, num_shards: int
) -> pa.RecordBatch:
    """Build pieces keyed by sorted 64-bit ``hashes``, using delta encoding."""

    def encode_deltas(bounds: np.ndarray) -> pa.Array:
        deltas = np.diff(hashes, prepend=np.uint64(0))
        deltas[bounds[:-1]] = hashes[bounds[:-1]]
        return encode_varints(deltas, bounds)

    return _build_pieces(block_id, hashes, counts, num_shards, encode_deltas)


def words_in(keys: pa.Array) -> pa.Array:
    return pc.split_pattern(keys.cast(pa.string()), " ").flatten()


def hashes_in(keys: pa.Array) -> pa.Array:
    deltas, bounds = decode_varints(keys)
    prefix_sums = np.cumsum(deltas)
    return pa.array(
        prefix_sums - np.repeat((prefix_sums - deltas)[bounds[:-1]], np.diff(bounds))
    )


def aggregate_piece_counts(
    pieces: DataFrame, decode_keys: Callable[[pa.Array], pa.Array]
) -> DataFrame:
    """Sum the counts per key and return ``block, shard, totals, found`` for each piece.

    The sum of ``found`` is the number of distinct keys with a nonzero total.
    """

    def aggregate_shard(shard: pa.Table) -> pa.Table:
        counts, bounds = decode_varints(shard["counts"])
        key_indices = (
            decode_keys(shard["keys"].combine_chunks())
            .dictionary_encode()
            .indices.to_numpy()
        )
        totals = np.bincount(key_indices, counts.view(np.int64))
        distinct_counts = np.zeros(len(shard), np.int64)
        distinct_counts[0] = np.count_nonzero(totals)
        columns = {
            "totals": encode_varints(totals[key_indices], bounds),
            "found": distinct_counts,
        }
        return pa.table({"block": shard["block"], "shard": shard["shard"], **columns})

    schema = "block long, shard long, totals binary, found long"
    return pieces.groupBy("shard").applyInArrow(aggregate_shard, schema)
