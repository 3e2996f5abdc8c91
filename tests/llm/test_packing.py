"""Check that sequence packing preserves every token, wastes little capacity and balances cost."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from stakebook.llm.packing import (
    AttentionCost,
    Piece,
    pack,
    explode_pieces,
    pack_documents,
)
from stakebook.llm.queries import TOKENIZER_FILE, cost_balanced_packing
from stakebook.llm.tokens import vocabulary_path
from tests.llm.corpus import (
    token_ids_to_bytes,
    generate_edge_case_rows,
    generate_text,
    token_ids,
    write_documents,
)
from tests.support import plan_of

COST = AttentionCost(linear=1, quadratic=1 / 8)


def reference_packing(lengths: list[int], capacity: int) -> list[Piece]:
    num_sequences = math.ceil(sum(lengths) / capacity)
    used = [0] * num_sequences
    costs = [0.0] * num_sequences
    pieces = []
    pending = [(length, document, 0) for document, length in enumerate(lengths)]
    while pending:
        pending.sort(key=lambda item: (-item[0], item[1]))
        length, document, start = pending.pop(0)
        if candidates := [
            n for n in range(num_sequences) if used[n] + length <= capacity
        ]:
            sequence = min(candidates, key=lambda n: costs[n])
        else:
            sequence = min(range(num_sequences), key=lambda n: (used[n], costs[n]))
        piece_length = min(length, capacity - used[sequence])
        pieces.append(Piece(sequence, used[sequence], document, start, piece_length))
        used[sequence] += piece_length
        costs[sequence] += piece_length + piece_length * piece_length / 8
        if piece_length < length:
            pending.append((length - piece_length, document, start + piece_length))
    return sorted(pieces)


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 40), max_size=30), st.integers(1, 20))
def test_assigns_each_document_to_lowest_cost_sequence_with_capacity(lengths, capacity):
    assert pack_documents(lengths, capacity, COST) == reference_packing(
        lengths, capacity
    )


def test_quadratic_cost_separates_short_documents_from_long_ones():
    def get_first_sequence_lengths(cost: AttentionCost) -> list[int]:
        return [
            piece.length
            for piece in pack_documents([8, 3, 3, 3, 2], 12, cost)
            if piece.sequence == 0
        ]

    assert get_first_sequence_lengths(AttentionCost(1, 0)) == [8, 2]
    assert get_first_sequence_lengths(AttentionCost(1, 1)) == [8]


def test_costs_are_more_balanced_than_sequential_packing(chance):
    lengths = [chance.choice([20, 30, 40, 50, 900]) for _ in range(2000)]
    pieces = np.array(pack_documents(lengths, 2048, COST))
    balanced_costs = np.bincount(pieces[:, 0], COST.of(pieces[:, 4]))
    boundaries = np.union1d(np.cumsum(lengths), np.arange(0, sum(lengths), 2048))
    sequential_costs = np.bincount(
        boundaries[:-1] // 2048, COST.of(np.diff(boundaries))
    )
    assert (
        np.subtract(*np.percentile(balanced_costs, [75, 25]))
        < 0.1 * sequential_costs.std()
    )


def test_every_token_is_packed_exactly_once(documents, chance):
    rows = [
        (n, generate_text(chance, chance.randint(1, 300))) for n in range(300)
    ] + generate_edge_case_rows(chance)
    sequences = pack(
        documents(rows),
        vocabulary_path(TOKENIZER_FILE),
        capacity=256,
        pool_bytes=30_000,
    )
    assert "Exchange" not in plan_of(sequences)

    by_row = defaultdict(list)
    by_sequence = defaultdict(list)
    for piece in explode_pieces(sequences).collect():
        assert piece.ids_crc32 == zlib.crc32(piece.token_ids)
        by_row[piece.row_id, piece.doc_id, piece.doc_tokens].append(
            (piece.start, piece)
        )
        by_sequence[piece.sequence_id].append((piece.offset, piece))

    def concat_pieces(pieces: list[tuple]) -> bytes:
        buffer = b""
        for position, piece in sorted(pieces):
            assert 4 * position == len(buffer) and 0 < 4 * piece.length == len(
                piece.token_ids
            )
            buffer += piece.token_ids
        return buffer

    assert Counter(
        (*key[1:], concat_pieces(pieces)) for key, pieces in by_row.items()
    ) == Counter(
        (doc_id, len(token_ids(text)), token_ids_to_bytes(token_ids(text)))
        for doc_id, text in rows
    )
    recomputed = {row.sequence_id: row.token_ids for row in sequences.collect()}
    assert recomputed == {
        sequence_id: concat_pieces(pieces)
        for sequence_id, pieces in by_sequence.items()
    }
    sequence_lengths = [len(ids) // 4 for ids in recomputed.values()]
    assert max(sequence_lengths) == 256 and sum(sequence_lengths) > 0.98 * 256 * len(
        sequence_lengths
    )


def test_report_splits_documents_at_2048_tokens(spark, tmp_path):
    folder = write_documents(tmp_path, [(5, "a " * 4100)])
    pieces = sorted(cost_balanced_packing(spark, folder).collect())
    assert [(p.start, p.length, p.doc_tokens, p.offset) for p in pieces] == [
        (0, 2048, 4101, 0),
        (2048, 2048, 4101, 0),
        (4096, 5, 4101, 0),
    ]


def test_empty_input_returns_no_sequences(documents):
    assert pack(documents([]), vocabulary_path(TOKENIZER_FILE)).isEmpty()
