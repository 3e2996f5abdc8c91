"""Check the backoff automaton's probabilities against the smoothing formula on synthetic text."""

import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from stakebook.llm import lm_scoring, tallies
from stakebook.llm.backoff import BackoffAutomaton, Ngrams, Smoothing
from stakebook.llm.lm_scoring import perplexity, score_documents
from tests.llm.corpus import (
    lowercase_ascii,
    generate_edge_case_rows,
    generate_text,
    split_words,
    words,
)
from tests.support import assert_same_rows

START, END = object(), object()


def reference_scores(rows: list[tuple], smoothing: Smoothing) -> list[tuple]:
    """Score each row token by token, interpolating n-gram counts from the ``train`` rows."""
    texts = [(START, *split_words(lowercase_ascii(row[1])), END) for row in rows]
    train_mask = [row[3:] == ("train",) for row in rows]

    def histories(text: tuple, pos: int) -> list[tuple]:
        return [text[pos - n : pos] for n in range(min(smoothing.order, pos + 1))]

    ngram_counts = Counter()
    context_counts = Counter()
    for text in (text for text, is_train in zip(texts, train_mask) if is_train):
        for pos in range(1, len(text)):
            context_counts.update(histories(text, pos))
            ngram_counts.update(
                (history, text[pos]) for history in histories(text, pos)
            )
    vocab_size = sum(not history for history, _ in ngram_counts)

    def log_prob(word: object, contexts: list[tuple]) -> float:
        floor = smoothing.floor
        prob = (ngram_counts[(), word] + floor) / (
            context_counts[()] + floor * (vocab_size + 1)
        )
        for history in filter(context_counts.get, contexts[1:]):
            backoff_mass = (
                smoothing.novelty * context_counts[history] ** smoothing.growth
            )
            prob = (ngram_counts[history, word] + backoff_mass * prob) / (
                context_counts[history] + backoff_mass
            )
        return math.log10(prob)

    return [
        (
            row[0],
            is_train,
            len(text) - 1,
            sum(ngram_counts[(), word] > 0 for word in text[1:]),
            math.fsum(log_prob(word, []) for word in text[1:]),
            math.fsum(
                log_prob(text[pos], histories(text, pos)) for pos in range(1, len(text))
            ),
            context_counts[()],
        )
        for row, text, is_train in zip(rows, texts, train_mask)
    ]


@pytest.mark.parametrize("order, block_bytes", [(2, 1 << 20), (3, 2000), (5, 9000)])
def test_scores_match_reference_for_any_block_size(
    documents, chance, monkeypatch, order, block_bytes
):
    monkeypatch.setattr(lm_scoring, "SHARD_ENTRIES", 4000)
    repeated_phrase = generate_text(chance, 12)
    texts = [
        generate_text(chance, chance.randint(1, 80), chance.choice(["aa", "cc"]))
        for _ in range(200)
    ]
    texts += [
        f"{generate_text(chance, 3)} {repeated_phrase.upper()} {repeated_phrase}\n"
        for _ in range(100)
    ]
    rows = [
        *enumerate(texts),
        *generate_edge_case_rows(chance),
        *generate_edge_case_rows(chance),
    ]
    rows = [
        (*row, None, chance.choice(["train", "train", "other", None])) for row in rows
    ]
    smoothing = Smoothing(order, novelty=1.5)
    scores = score_documents(
        documents(rows), col("source") == "train", smoothing, block_bytes
    )
    assert_same_rows(scores, reference_scores(rows, smoothing))


def test_word_probabilities_sum_to_one_for_any_context(chance):
    end_id, unknown_id = 0, 6
    train_tokens = [
        *chance.choices(range(unknown_id), [3, 9, 5, 2, 1, 1], k=300),
        end_id,
    ]
    for context in (
        [],
        [1],
        [1, 2],
        [5, 5],
        [unknown_id, 1],
        [1, unknown_id],
        [4, 3, 2, 1],
    ):
        probes = [
            token
            for word in range(unknown_id + 1)
            for token in (*context, word, end_id)
        ]
        tokens = np.array(train_tokens + probes)
        train_mask = np.arange(len(tokens)) < len(train_tokens)
        ngrams = Ngrams.of(
            tokens, train_mask, np.arange(unknown_id + 1, dtype=np.uint64), end_id, 3
        )
        model = BackoffAutomaton(
            ngrams, ngrams.counts, end_id, Smoothing(), len(train_tokens), unknown_id
        )
        log_probs = model.traverse(tokens)[
            len(train_tokens) + len(context) :: len(context) + 2
        ]
        assert sum(10**log_probs) == pytest.approx(1)


def test_held_out_perplexity_is_below_shuffled_and_unigram_baselines(documents, chance):
    phrases = [words(chance, 4) for _ in range(60)]
    texts = [
        [word for phrase in chance.choices(phrases, k=20) for word in phrase]
        for _ in range(330)
    ]
    texts += [chance.sample(text, len(text)) for text in texts[300:]]
    scores = score_documents(
        documents(enumerate(map(" ".join, texts))), col("doc_id") < 300
    )
    perplexities = (
        scores.orderBy("doc_id")
        .select(perplexity(), perplexity("base_score"))
        .collect()
    )
    held_out = np.array(perplexities[300:330])
    shuffled = np.array(perplexities[330:])
    assert 5 * held_out[:, 0].max() < min(held_out[:, 1].min(), shuffled[:, 0].min())


def test_handles_empty_training_set_and_empty_input(documents):
    scores = score_documents(documents([(1, "two words"), (2, None)]), lit(False))
    assert_same_rows(
        scores, [(1, False, 3, 0, 0.0, 0.0, 0), (2, False, 1, 0, 0.0, 0.0, 0)]
    )
    assert score_documents(documents([]), lit(True)).isEmpty()


@settings(deadline=None, database=None, derandomize=True)
@given(st.sets(st.integers(0, 2**64 - 1), min_size=1), st.integers(1, 9))
def test_hash_pieces_round_trip_hashes_and_counts(keys, num_shards):
    hashes = np.array(sorted(keys), np.uint64)
    pieces = tallies.build_hash_pieces(0, hashes, hashes[::-1], num_shards)
    assert tallies.hashes_in(pieces["keys"]).to_pylist() == sorted(keys)
    counts, bounds = tallies.decode_varints(pieces["counts"])
    assert counts.tolist() == sorted(keys, reverse=True)
    shard_ids = np.repeat(pieces["shard"].to_numpy(), np.diff(bounds))
    assert shard_ids.tolist() == [
        (key >> 32) * num_shards >> 32 for key in sorted(keys)
    ]
