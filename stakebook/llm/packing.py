"""Pack documents into training sequences with balanced compute cost.

With attention masked per document, a sequence of one long document costs far more than a sequence
of many short ones, and a training step waits for its most expensive sequence. Documents are
therefore placed longest first, each in the lowest-cost sequence with enough free capacity.
"""

import heapq
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from stakebook.llm.tables import select_texts
from stakebook.llm.tokens import BLOCK_BYTES, TOKEN_ID_DTYPE, encoder_for, serialize_ids
from stakebook.llm.workers import ship_library, iter_text_blocks

_SEQUENCES_SCHEMA = """
    sequence_id long, n_tokens long, cost double, token_ids binary,
    pieces array<struct<
        doc_id: long, row_id: long, start: long, length: long, doc_tokens: long, offset: long>>
"""


@dataclass(frozen=True)
class AttentionCost:
    """Compute cost of one piece, in units of the dense-layer cost of one token.

    A transformer layer of width d takes about 24 * d**2 operations per token, plus 2 * d * n**2
    for causal attention over n tokens. The default ratio corresponds to d = 1024.
    """

    linear: float = 1.0
    quadratic: float = 1 / (12 * 1024)

    def of(self, length):
        return self.linear * length + self.quadratic * length * length


class Piece(NamedTuple):
    sequence: int
    offset: int
    document: int
    start: int
    length: int


def pack_documents(
    lengths: Sequence[int], capacity: int, cost: AttentionCost
) -> list[Piece]:
    """Pack documents of the given lengths into the fewest sequences and return the pieces.

    A document is split only when it fits in no sequence: its prefix fills the sequence with the
    most free space and the remainder is requeued. Ties go to the earlier document and the earlier
    sequence.
    """
    queue = [(-length, doc_idx, 0) for doc_idx, length in enumerate(lengths)]
    heapq.heapify(queue)
    space_heap = [
        (-capacity, 0.0, seq_idx)
        for seq_idx in range(math.ceil(sum(lengths) / capacity))
    ]
    # Lengths never increase, so a sequence that fits this document also fits any later one.
    cost_heap = []
    pieces = []
    while queue:
        neg_size, doc_idx, start = heapq.heappop(queue)
        remaining = -neg_size
        while space_heap and -space_heap[0][0] >= remaining:
            neg_size, seq_cost, seq_idx = heapq.heappop(space_heap)
            heapq.heappush(cost_heap, (seq_cost, seq_idx, -neg_size))
        if cost_heap:
            seq_cost, seq_idx, free_space = heapq.heappop(cost_heap)
        else:
            neg_size, seq_cost, seq_idx = heapq.heappop(space_heap)
            free_space = -neg_size
        length = min(remaining, free_space)
        pieces.append(Piece(seq_idx, capacity - free_space, doc_idx, start, length))
        if length < free_space:
            heapq.heappush(
                space_heap, (length - free_space, seq_cost + cost.of(length), seq_idx)
            )
        if length < remaining:
            heapq.heappush(queue, (length - remaining, doc_idx, start + length))
    return sorted(pieces)


def _pack_pool(
    pool: pa.RecordBatch,
    token_ids: np.ndarray,
    doc_bounds: np.ndarray,
    first_sequence_id: int,
    capacity: int,
    cost: AttentionCost,
) -> pa.RecordBatch:
    doc_tokens = np.diff(doc_bounds)
    placements = pack_documents(doc_tokens.tolist(), capacity, cost)
    seq_idx, offset, doc_idx, start, length = np.array(placements).T
    piece_bounds = np.append(np.flatnonzero(offset == 0), len(placements))
    token_bounds = np.append(0, np.cumsum(length))[piece_bounds]
    packed_ids = np.concatenate(
        [token_ids[i : i + n] for i, n in zip(doc_bounds[doc_idx] + start, length)]
    )
    pieces = {
        "doc_id": pool["doc_id"].take(doc_idx),
        "row_id": pool["row_id"].take(doc_idx),
        "start": start,
        "length": length,
        "doc_tokens": doc_tokens[doc_idx],
        "offset": offset,
    }
    pieces = pa.record_batch(pieces).to_struct_array()
    return pa.record_batch(
        {
            "sequence_id": first_sequence_id + seq_idx[piece_bounds[:-1]],
            "n_tokens": np.diff(token_bounds),
            "cost": np.bincount(seq_idx, cost.of(length)),
            "token_ids": serialize_ids(packed_ids, token_bounds),
            "pieces": pa.ListArray.from_arrays(
                pa.array(piece_bounds, pa.int32()), pieces
            ),
        }
    )


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    eos_id: int = 1,
    cost: AttentionCost = AttentionCost(),
    pool_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per packed sequence: ``sequence_id, n_tokens, cost, token_ids, pieces``.

    ``token_ids`` holds at most ``capacity`` little-endian 32-bit ids, unpadded. Each piece maps
    ``length`` tokens of a document, beginning at ``start``, to an ``offset`` in the sequence. Every
    document ends in ``eos_id``, so a null or empty text yields only that token; a long text spans
    multiple sequences. Duplicate rows and null ids are packed normally and distinguished by
    ``row_id``. Other columns are ignored, and empty input produces no sequences.

    No shuffle is needed. Each partition is sorted, so that task retries produce the same
    sequences, and packed in pools of ``pool_bytes`` of text. Each pool needs less than one sequence
    of padding. Sequence ids are unique but not consecutive.
    """
    if capacity < 1:
        raise ValueError("a sequence must have room for a token")
    ship_library(docs.sparkSession)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = None
        for pool in iter_text_blocks(batches, pool_bytes):
            if next_id is None:
                next_id = pool["row_id"][0].as_py()
            token_ids, doc_bounds = encoder_for(tokenizer_path).encode(
                pool["text"], eos_id
            )
            sequences = _pack_pool(pool, token_ids, doc_bounds, next_id, capacity, cost)
            next_id += len(sequences)
            yield sequences

    # Each partition gets its own range of 2**33 row ids, which is reused for its sequence ids.
    return (
        select_texts(docs)
        .sortWithinPartitions("doc_id", "text")
        .withColumn("row_id", monotonically_increasing_id())
        .mapInArrow(pack_partition, _SEQUENCES_SCHEMA)
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its ``token_ids`` and their CRC-32."""
    id_bytes = TOKEN_ID_DTYPE.itemsize
    piece_ids_expr = (
        f"substring(token_ids, int({id_bytes} * offset + 1), int({id_bytes} * length))"
    )
    return (
        sequences.selectExpr("sequence_id", "token_ids", "inline(pieces)")
        .withColumn("token_ids", expr(piece_ids_expr))
        .selectExpr(
            "doc_id",
            "start",
            "length",
            "crc32(token_ids) AS ids_crc32",
            "doc_tokens",
            "sequence_id",
            "offset",
            "row_id",
            "token_ids",
        )
    )
