"""Random-access file format for token ids, based on directly addressable codes (DACs).

The encoding follows Brisaboa, Ladra and Navarro, "DACs: Bringing direct access to
variable-length codes" (2013). Each id is replaced by its frequency rank and split into 8-bit
chunks. Level 0 stores the lowest chunk of every token, and a bitmap flags the tokens that continue
on the next level. A token's index on that level is the number of set bits before it, which a rank
directory stores for every 512th token. Looking up any token therefore takes a few small reads.

All numbers are little-endian. The file layout is:

    header      ``DAC1``, then uint64 counts of documents, documents with a null id, distinct
                token ids, and chunks on each of the four levels
    doc_ids     int64 per document; null ids come last
    bounds      int64 starting token offset per document, followed by the total token count
    symbols     uint32 per distinct token id, in descending order of frequency
    per level   one byte per chunk; on all but the last level, also the bitmap (64-byte blocks,
                least significant bit first) and the rank directory (int64 per block)
"""

import struct
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa

_MAGIC = b"DAC1"
_LEVELS = 4
_HEADER = struct.Struct(f"<4s{3 + _LEVELS}Q")
_BLOCK_BYTES = 64
_BLOCK_BITS = 8 * _BLOCK_BYTES
_CHUNK_BITS = 8


def _count_blocks(num_chunks: int) -> int:
    return num_chunks // _BLOCK_BITS + 1


def _build_bitmap_and_rank_index(has_next: np.ndarray) -> Iterator[np.ndarray]:
    bitmap = np.packbits(has_next, bitorder="little")
    bitmap = np.pad(
        bitmap, (0, _count_blocks(len(has_next)) * _BLOCK_BYTES - len(bitmap))
    )
    popcounts = (
        np.bitwise_count(bitmap).reshape(-1, _BLOCK_BYTES).sum(axis=1, dtype=np.int64)
    )
    yield bitmap
    yield (np.cumsum(popcounts) - popcounts).astype("<i8")


def encode_file(doc_ids: pa.Array, bounds: np.ndarray, ids: np.ndarray) -> bytes:
    """Encode token ``ids``, split into documents at ``bounds``. Null ``doc_ids`` must come last."""
    encoded = pa.array(ids).dictionary_encode()
    by_frequency = np.argsort(-np.bincount(encoded.indices), kind="stable")
    symbols = encoded.dictionary.to_numpy()[by_frequency]
    values = np.argsort(by_frequency).astype(np.uint32)[encoded.indices]
    sections = [
        doc_ids.fill_null(0).to_numpy().astype("<i8"),
        bounds.astype("<i8"),
        symbols.astype("<u4"),
    ]
    chunk_counts = []
    for _ in range(_LEVELS):
        chunk_counts.append(len(values))
        sections.append(values.astype(np.uint8))
        has_next = values >= 1 << _CHUNK_BITS
        values = values[has_next] >> _CHUNK_BITS
        if len(values):
            sections += _build_bitmap_and_rank_index(has_next)
    header = _HEADER.pack(
        _MAGIC, len(doc_ids), doc_ids.null_count, len(symbols), *chunk_counts
    )
    return b"".join([header, *(section.tobytes() for section in sections)])


class TokenFile:
    """Random-access reader for an open local or remote file. Fetches only the bytes it needs."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        header = source.read_at(_HEADER.size, 0)
        if len(header) < _HEADER.size or not header.startswith(_MAGIC):
            raise ValueError("not a file of directly addressable codes")
        _, num_docs, self._without_id, num_symbols, *chunk_counts = _HEADER.unpack(
            header
        )
        self._tokens = chunk_counts[0]
        self._levels = max(1, np.count_nonzero(chunk_counts))
        layout = [("doc_ids", "<i8", num_docs), ("bounds", "<i8", num_docs + 1)]
        layout.append(("symbols", "<u4", num_symbols))
        for level, count in enumerate(chunk_counts[: self._levels]):
            layout.append((f"chunks{level}", "u1", count))
            if level + 1 < self._levels:
                layout.append(
                    (f"bitmap{level}", "u1", _count_blocks(count) * _BLOCK_BYTES)
                )
                layout.append((f"directory{level}", "<i8", _count_blocks(count)))
        self._sections, offset = {}, _HEADER.size
        for name, dtype, length in layout:
            self._sections[name] = offset, np.dtype(dtype), length
            offset += np.dtype(dtype).itemsize * length
        if offset != source.size():
            raise ValueError(
                f"the file has {source.size()} bytes where {offset} were written"
            )

    def __len__(self) -> int:
        return self._tokens

    def __getitem__(self, position: int) -> int:
        return int(self.read(position, position + 1)[0])

    @cached_property
    def doc_ids(self) -> pa.Array:
        ids = self._section("doc_ids")
        return pa.array(ids, mask=np.arange(len(ids)) >= len(ids) - self._without_id)

    @cached_property
    def bounds(self) -> np.ndarray:
        """Token offsets: document i spans ``bounds[i]`` to ``bounds[i + 1]`` (exclusive)."""
        return self._section("bounds")

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids from position ``start`` to ``stop`` (exclusive)."""
        if not 0 <= start <= stop <= len(self):
            raise IndexError(f"tokens {start} to {stop} of {len(self)}")
        return self._symbols[self._values(0, int(start), int(stop))]

    @cached_property
    def _symbols(self) -> np.ndarray:
        return self._section("symbols")

    def _section(
        self, name: str, start: int = 0, stop: int | None = None
    ) -> np.ndarray:
        offset, dtype, length = self._sections[name]
        size = ((length if stop is None else stop) - start) * dtype.itemsize
        return np.frombuffer(
            self._source.read_at(size, offset + start * dtype.itemsize), dtype
        )

    def _values(self, level: int, start: int, stop: int) -> np.ndarray:
        values = self._section(f"chunks{level}", start, stop).astype(np.uint32)
        if level + 1 == self._levels or start == stop:
            return values
        block, bit_offset = divmod(start, _BLOCK_BITS)
        bitmap = self._section(f"bitmap{level}", block * _BLOCK_BYTES, (stop + 7) // 8)
        has_next = np.unpackbits(bitmap, bitorder="little").view(bool)
        continued_indices = np.flatnonzero(
            has_next[bit_offset : bit_offset + len(values)]
        )
        if len(continued_indices):
            (block_rank,) = self._section(f"directory{level}", block, block + 1)
            rank = int(block_rank) + np.count_nonzero(has_next[:bit_offset])
            high_bits = self._values(level + 1, rank, rank + len(continued_indices))
            values[continued_indices] |= high_bits << _CHUNK_BITS
        return values
