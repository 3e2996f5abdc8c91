"""Check that the caching encoder returns the same token IDs as the underlying tokenizer."""

from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stakebook.llm import tokens
from stakebook.llm.queries import TOKENIZER_FILE
from stakebook.llm.tokens import Encoder, encoder_for, vocabulary_path
from stakebook.llm.workers import iter_text_blocks
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, token_ids

FRAGMENTS = st.sampled_from(
    [*" \t\n\x0b\x0c\r\x1f\x85\u00a0\u0301Σ'.", "'s", "<|endoftext|>"]
)
FRAGMENTS |= st.text("abÉßÿЖ!,'", max_size=5)
TEXTS = st.lists(FRAGMENTS | st.text(max_size=4), max_size=12).map("".join)


def encode_to_lists(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    ids, bounds = encoder.encode(pa.array(["cut off", *texts])[1:], end_id=1)
    return [ids[start:stop].tolist() for start, stop in pairwise(bounds)]


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_per_word_encoding_matches_full_text_encoding(texts):
    encoder = encoder_for(vocabulary_path(TOKENIZER_FILE))
    assert encoder.by_word
    assert encode_to_lists(encoder, texts) == [token_ids(text) for text in texts]


def test_full_cache_does_not_change_token_ids(chance, monkeypatch):
    monkeypatch.setattr(tokens, "_MEMO_WORDS", 50)
    encoder = Encoder(vocabulary_path(TOKENIZER_FILE))
    for text in [generate_text(chance, 200) for _ in range(5)]:
        assert encode_to_lists(encoder, [text]) == [token_ids(text)]


def test_whitespace_preserving_tokenizer_uses_full_text_encoding():
    tokenizer_file = "byte_bpe_50k.json"
    texts = EDGE_CASE_TEXTS[1:]
    encoder = Encoder(vocabulary_path(tokenizer_file))
    assert not encoder.by_word
    assert encode_to_lists(encoder, texts) == [
        token_ids(text, tokenizer_file) for text in texts
    ]


@pytest.mark.parametrize("batch_rows", [1, 3, 100])
def test_text_blocks_are_independent_of_input_batch_size(batch_rows):
    table = pa.table(
        {"text": ["x" * size for size in (68, 68, 68, 5000, 0, 0, 168, 10)]}
    )
    blocks = list(iter_text_blocks(table.to_batches(batch_rows), 200))
    assert [len(block) for block in blocks] == [2, 2, 3, 1]
    assert pa.Table.from_batches(blocks) == table
