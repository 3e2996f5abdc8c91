"""A smoothed n-gram model as a weighted automaton with failure arcs (Allauzen et al., 2003).

Each context seen in training is a state, and each n-gram is an arc from its context, labeled with
its last word. A state with no arc for a word follows its failure arc, which drops the context's
first word and applies the backoff weight. The empty context has an arc for every word.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from stakebook.llm.shingles import combine_hashes

EMPTY_CONTEXT = -1

_LANE_TOKENS = 128


@dataclass(frozen=True)
class Smoothing:
    """Parameters for Witten-Bell-style interpolation of n-grams of up to ``order`` words.

    A context seen c times assigns ``novelty * c**growth`` pseudo-counts to the next lower order.
    This is a Heaps' law estimate of its number of distinct successors, so only the context's own
    count is needed. Unigrams, including the unknown-word token, get additive smoothing of ``floor``.
    """

    order: int = 3
    novelty: float = 8.0
    growth: float = 0.75
    floor: float = 0.5

    def __post_init__(self):
        if self.order < 2 or self.novelty <= 0 or self.floor <= 0:
            raise ValueError(
                "a model needs an order of at least 2, and positive pseudo-counts"
            )


def ngram_hashes(
    tokens: np.ndarray, word_hashes: np.ndarray, end: int, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the end positions and hashes of the n-grams for each n from 2 to ``order``."""
    hash_by_position = word_hashes[tokens]
    positions = np.arange(len(tokens))
    for _ in range(1, order):
        # Index -1 wraps around to the final end token, which serves as the first token's context.
        context_hashes = combine_hashes(hash_by_position[positions - 1], np.uint64(1))
        hash_by_position[positions] = hashes = combine_hashes(
            context_hashes, word_hashes[tokens[positions]]
        )
        yield positions, hashes
        positions = positions[tokens[positions] != end] + 1


@dataclass(frozen=True)
class Ngrams:
    """The distinct n-grams in a batch of documents, indexed by length; unigrams keep their word ids.

    Each has a ``context``, a last ``word`` and a backoff n-gram, ``shorter``, that omits its first
    word. N-grams of length n have ids from ``bounds[n - 1]`` to ``bounds[n]`` (exclusive).
    """

    context: np.ndarray
    word: np.ndarray
    shorter: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray
    bounds: list[int]

    @classmethod
    def of(
        cls,
        tokens: np.ndarray,
        count_mask: np.ndarray,
        word_hashes: np.ndarray,
        end: int,
        order: int,
    ) -> "Ngrams":
        """Count n-grams that end where ``count_mask`` is set. ``end`` is also the start token."""
        vocab_size = len(word_hashes)
        empty_contexts = np.full(vocab_size, EMPTY_CONTEXT)
        counts = np.bincount(tokens[count_mask], minlength=vocab_size)
        levels = [
            (empty_contexts, np.arange(vocab_size), empty_contexts, word_hashes, counts)
        ]
        bounds = [0, vocab_size]
        id_by_position = tokens.astype(np.int64)
        for positions, hashes in ngram_hashes(tokens, word_hashes, end, order):
            keys = id_by_position[positions - 1] * vocab_size + tokens[positions]
            keys, inverse = np.unique(keys, return_inverse=True)
            occurrence_idx = np.empty_like(keys)
            occurrence_idx[inverse] = np.arange(len(positions))
            counts = np.bincount(inverse[count_mask[positions]], minlength=len(keys))
            levels.append(
                (
                    *np.divmod(keys, vocab_size),
                    id_by_position[positions[occurrence_idx]],
                    hashes[occurrence_idx],
                    counts,
                )
            )
            id_by_position[positions] = bounds[-1] + inverse
            bounds.append(bounds[-1] + len(keys))
        return cls(*map(np.concatenate, zip(*levels)), bounds)


class BackoffAutomaton:
    """The subset of a corpus's backoff automaton reachable by texts with the given n-grams.

    ``totals`` holds the training counts of those n-grams over the whole corpus, which has
    ``num_train_tokens`` tokens and ``train_vocab_size`` distinct words. Weights are base-10 logs.
    """

    def __init__(
        self,
        ngrams: Ngrams,
        totals: np.ndarray,
        end: int,
        smoothing: Smoothing,
        num_train_tokens: int,
        train_vocab_size: int,
    ):
        self.end = end
        self.memory = smoothing.order - 1
        self.words = ngrams.bounds[1]
        num_states = ngrams.bounds[-2]
        pseudo_counts = (
            smoothing.novelty * np.maximum(totals[:num_states], 1) ** smoothing.growth
        )
        probs = (totals + smoothing.floor) / (
            num_train_tokens + smoothing.floor * (train_vocab_size + 1)
        )
        for level in (
            slice(*level_bounds) for level_bounds in pairwise(ngrams.bounds[1:])
        ):
            context = ngrams.context[level]
            smoothed_counts = (
                totals[level] + pseudo_counts[context] * probs[ngrams.shorter[level]]
            )
            probs[level] = smoothed_counts / (totals[context] + pseudo_counts[context])

        self.failure_target = ngrams.shorter[:num_states]
        self.failure_weight = np.log10(
            pseudo_counts / (totals[:num_states] + pseudo_counts)
        )
        arcs = np.flatnonzero((totals > 0) | (ngrams.context == EMPTY_CONTEXT))
        self.arc_label = ngrams.context[arcs] * self.words + ngrams.word[arcs]
        self.arc_weight = np.log10(probs[arcs])
        next_states = np.where(arcs < num_states, arcs, ngrams.shorter[arcs])
        self.arc_target = np.where(ngrams.word[arcs] == end, end, next_states)

    def _advance(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Advance each state in place by its word and return the transition log-probabilities."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            labels = states[pending] * self.words + words[pending]
            arcs = np.searchsorted(self.arc_label[:-1], labels)
            found = self.arc_label[arcs] == labels
            matched = pending[found]
            arcs = arcs[found]
            pending = pending[~found]
            weights[matched] += self.arc_weight[arcs]
            states[matched] = self.arc_target[arcs]
            weights[pending] += self.failure_weight[states[pending]]
            states[pending] = self.failure_target[states[pending]]
        return weights

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return each token's log-probability given its left context, for a batch of documents.

        Tokens are split into fixed-size lanes for vectorized scoring. A state depends only on the
        last ``order - 1`` tokens, so replaying those before each lane reproduces the state in which
        the previous lane ends.
        """
        padded = np.pad(tokens, (self.memory, _LANE_TOKENS), constant_values=self.end)
        lane_starts = np.arange(0, len(tokens), _LANE_TOKENS)
        states = np.full(len(lane_starts), EMPTY_CONTEXT)
        steps = range(self.memory + _LANE_TOKENS)
        weights = [self._advance(states, padded[lane_starts + step]) for step in steps]
        return np.stack(weights[self.memory :], axis=1).ravel()[: len(tokens)]

    def without_context(self, tokens: np.ndarray) -> np.ndarray:
        """Return the unigram log-probability of each token."""
        return self.arc_weight[tokens]
