"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library.

The library encodes about one megabyte per second, but a corpus repeats the same words constantly.
If a tokenizer discards whitespace and splits off punctuation, a text's ids are the concatenated
ids of its words, so each executor encodes a word once and caches the result.
"""

import os
import string
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

TOKEN_ID_DTYPE = np.dtype("<u4")
BLOCK_BYTES = 4 << 20

_ID_LIST_TYPE = pa.list_(pa.uint32())
_MEMO_WORDS = 750_000
_MAX_CACHED_WORD_BYTES = 48
_ENCODE_BATCH_SIZE = 256

# Latin and Cyrillic letters that a tokenizer treats the same regardless of position.
_CODE_POINTS = [*range(0x80), *range(0xC0, 0x100), *range(0x410, 0x450)]
_LETTERS = "".join(filter(str.isalpha, map(chr, _CODE_POINTS)))
_LETTERS_AND_PUNCTUATION_PATTERN = f"^(?P<letters>[{_LETTERS}]+)(?P<tail>[[:punct:]]*)$"
_PROBE_TEXT = " ".join(
    [
        "One two,  THREE\n\n4 five\t's é 中文 . ",
        *(f"{letter} {letter}a{letter}" for letter in _LETTERS),
        *(f"word{mark} Word{mark}{mark}." for mark in string.punctuation),
    ]
)


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path executors open for a vocabulary in ``folder`` (default ``$TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def serialize_ids(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Serialize the ids between consecutive ``bounds`` as little-endian uint32 binary values."""
    offsets = pa.array(bounds * TOKEN_ID_DTYPE.itemsize, pa.int32())
    buffers = [
        None,
        offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(ids, TOKEN_ID_DTYPE)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


class Encoder:
    """Produces the ids of ``Tokenizer.encode(text, add_special_tokens=False)``, untruncated.

    The ``by_word`` fast path is enabled only if it matches the tokenizer on a set of edge cases.
    """

    def __init__(self, path: str):
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._spelling = {
            ord(letter): self._as_the_model_sees(letter) for letter in _LETTERS
        }
        self._memo = self._entries(pa.array([], pa.string()))
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probes = pa.array(
            [_PROBE_TEXT, *(f"{token} a{token}b" for token in added_tokens)]
        )
        self.by_word = self._word_by_word(probes) == self._whole(probes)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids, with ``end_id`` after each text, and the text boundaries."""
        id_lists = self._word_by_word(texts) if self.by_word else self._whole(texts)
        # Arrow's pool would otherwise retain several times the block size in freed memory.
        pa.default_memory_pool().release_unused()
        bounds = id_lists.offsets.to_numpy()
        ids = np.insert(id_lists.flatten().to_numpy(), bounds[1:], end_id)
        return ids, bounds + np.arange(len(bounds))

    def _whole(self, texts: pa.Array) -> pa.ListArray:
        chunks = [pa.array([], _ID_LIST_TYPE)]
        for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
            batch = texts[start : start + _ENCODE_BATCH_SIZE].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)
            )
        return pa.concat_arrays(chunks)

    def _word_by_word(self, texts: pa.Array) -> pa.ListArray:
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        letters, suffixes = pc.extract_regex(
            words.dictionary, _LETTERS_AND_PUNCTUATION_PATTERN
        ).flatten()
        parts = pa.concat_arrays(
            [pc.coalesce(letters, words.dictionary), suffixes.fill_null("")]
        )
        parts = parts.take(
            np.arange(len(parts)).reshape(2, -1).T.ravel()
        ).dictionary_encode()
        ids_per_part = self._recall(parts.dictionary).take(parts.indices)
        ids_per_word = _concat_lists(
            ids_per_part, np.arange(0, len(parts) + 1, 2)
        ).take(words.indices)
        return _concat_lists(ids_per_word, word_lists.offsets)

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words, using an LRU cache that holds short words."""
        is_hit = pc.is_in(self._memo["word"], words)
        hits = self._memo.filter(is_hit)
        misses = self._entries(words.filter(pc.invert(pc.is_in(words, hits["word"]))))
        cacheable = misses.filter(
            pc.less_equal(pc.binary_length(misses["word"]), _MAX_CACHED_WORD_BYTES)
        )
        unused = self._memo.filter(pc.invert(is_hit))
        self._memo = pa.concat_batches([hits, cacheable, unused])[:_MEMO_WORDS]
        entries = pa.concat_batches([hits, misses])
        return entries["ids"].take(pc.index_in(words, entries["word"]))

    def _entries(self, words: pa.Array) -> pa.RecordBatch:
        """Encode words into ``word, ids`` cache entries.

        Words made only of plain letters skip normalization and pre-tokenization, the slowest steps.
        """
        is_plain = pc.match_substring_regex(words, f"^[{_LETTERS}]+$")
        plain_words = words.filter(is_plain)
        other_words = words.filter(pc.invert(is_plain))
        tokenize = self._tokenizer.model.tokenize
        ids = []
        bounds = [0]
        for word in plain_words.to_numpy(zero_copy_only=False):
            ids += [token.id for token in tokenize(word.translate(self._spelling))]
            bounds.append(len(ids))
        id_lists = [
            pa.ListArray.from_arrays(bounds, pa.array(ids, pa.uint32())),
            self._whole(other_words),
        ]
        words = pa.concat_arrays([plain_words, other_words])
        return pa.record_batch({"word": words, "ids": pa.concat_arrays(id_lists)})

    def _as_the_model_sees(self, letter: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        letter = letter if normalizer is None else normalizer.normalize_str(letter)
        if pre_tokenizer is None:
            return letter
        return "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(letter))


def _concat_lists(lists: pa.ListArray, bounds: pa.Array | np.ndarray) -> pa.ListArray:
    """Concatenate the ``lists`` between each pair of consecutive ``bounds`` into one list."""
    return pa.ListArray.from_arrays(lists.offsets.take(bounds), lists.values)


@lru_cache(maxsize=1)
def encoder_for(path: str) -> Encoder:
    """Return this worker's encoder, whose word cache is reused across tasks."""
    return Encoder(path)
