"""Near-duplicate detection based on the Jaccard similarity of word shingles."""

import hashlib
from dataclasses import dataclass

import numpy as np
import xxhash

_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
_IS_WORD_BYTE = bytes(not bytes([byte]).isspace() for byte in range(256))
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_SHORT_WORD_BYTES = 16


def combine_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Mix one more value into each running 64-bit hash."""
    hashes = (hashes + values) * _HASH_MULTIPLIER
    return hashes ^ (hashes >> np.uint64(32))


def _split_words(text: str) -> list[bytes]:
    return text.encode().lower().split()


def words_digest(text: str) -> bytes:
    """Return a SHA-256 digest of the normalized word sequence, truncated to 128 bits."""
    return hashlib.sha256(b" ".join(_split_words(text))).digest()[:16]


def _hash_words(text: str) -> np.ndarray:
    """Hash each word. Short words are read in place, eight bytes at a time, without slicing."""
    data = f" {text}{' ' * _SHORT_WORD_BYTES}".encode().lower()
    in_word = np.frombuffer(data.translate(_IS_WORD_BYTE), bool)
    starts, ends = (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T
    lengths = ends - starts
    uint64_windows = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    hashes = lengths.view(np.uint64)
    for offset in range(0, _SHORT_WORD_BYTES, 8):
        masks = _LOW_BYTE_MASKS.take(lengths - offset, mode="clip")
        hashes = combine_hashes(
            hashes * _HASH_MULTIPLIER, uint64_windows[starts + offset] & masks
        )
    for index in np.flatnonzero(lengths > _SHORT_WORD_BYTES).tolist():
        hashes[index] = xxhash.xxh3_64_intdigest(data[starts[index] : ends[index]])
    return hashes


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    return values[np.append(True, values[1:] != values[:-1])[: len(values)]]


@dataclass(frozen=True)
class ShingleSimilarity:
    """Matches texts whose ``width``-word shingles reach a Jaccard similarity of ``percent``."""

    width: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the overlap is from 1 to 100 percent"
            )

    def _hashes(self, text: str) -> np.ndarray:
        """Return the sorted hashes of all shingles in a text, including duplicates."""
        hashes = _hash_words(text)
        if not len(hashes):
            return hashes
        width = min(self.width, len(hashes))
        shingles = np.zeros(len(hashes) - width + 1, np.uint64)
        for offset in range(width):
            shingles = combine_hashes(shingles, hashes[offset : offset + len(shingles)])
        shingles.sort()
        return shingles

    def _spelled_out(self, text: str) -> set[tuple[bytes, ...]]:
        words = _split_words(text)
        return set(
            zip(*(words[offset:] for offset in range(min(self.width, len(words)))))
        )

    def _enough(self, overlap: int, left_size: int, right_size: int) -> bool:
        return overlap > 0 and 100 * overlap >= self.percent * (
            left_size + right_size - overlap
        )

    def shingles(self, text: str) -> np.ndarray:
        """Return the sorted 64-bit hashes of a text's distinct shingles.

        Words are split on ASCII whitespace, and A-Z is lowercased. A text with fewer than
        ``width`` words yields a single shingle of all its words; a text with no words yields none.
        """
        return _deduplicate_sorted(self._hashes(text))

    def counted_shingles(self, text: str) -> tuple[np.ndarray, int]:
        """Return ``shingles`` and the exact distinct count, comparing words if hashes repeat."""
        hashes = self._hashes(text)
        distinct = _deduplicate_sorted(hashes)
        return distinct, len(
            hashes if len(distinct) == len(hashes) else self._spelled_out(text)
        )

    def holds(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check whether the Jaccard similarity of two complete hash sets meets the threshold."""
        intersection = np.intersect1d(left, right, assume_unique=True)
        return self._enough(len(intersection), len(left), len(right))

    def confirms(self, left_text: str, right_text: str) -> bool:
        """Run the ``holds`` check on the words themselves, ruling out hash collisions."""
        left = self._spelled_out(left_text)
        right = self._spelled_out(right_text)
        return self._enough(len(left & right), len(left), len(right))
