"""Fixed-size, array-backed cache of token IDs per word, with vectorized lookups."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from daytrail.llm.arrays import mix64


@dataclass(frozen=True)
class ArraySegments:
    """Segments of an array, such as word bytes or token IDs. Segment i has ``lengths[i]`` values from ``starts[i]``."""

    values: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def only(self, indices: np.ndarray) -> ArraySegments:
        """Select the segments at the given indices."""
        return ArraySegments(self.values, self.starts[indices], self.lengths[indices])

    def rows(self, width: int) -> np.ndarray:
        """Return a row of ``width`` values from the start of each segment, regardless of the segment's length."""
        padded = np.append(self.values, np.zeros(width, self.values.dtype))
        windows = np.ndarray(
            len(self.values) + 1,
            f"V{width * padded.itemsize}",
            padded,
            strides=padded.itemsize,
        )
        return windows[self.starts].view(padded.dtype).reshape(-1, width)


class KnownWords:
    """Direct-mapped cache of token IDs for words without spaces. Only cache misses are passed to ``encode``.

    Caches words of up to ``width`` bytes (16, 32 or 64) with fewer than ``width / 2`` token IDs. Each word hashes to
    one of ``2 ** slot_bits`` slots and evicts the previous entry. Lookups compare the full word, never just its hash.
    """

    def __init__(
        self,
        encode: Callable[[ArraySegments], ArraySegments],
        typecode: str,
        width: int,
        slot_bits: int,
    ) -> None:
        self._encode = encode
        self._width = width
        self._shift = np.uint64(64 - slot_bits)
        self._masks = (np.tri(width + 1, width, -1, np.uint8) * np.uint8(255)).view(
            np.uint64
        )
        self._weights = mix64(np.arange(1, width // 8 + 1)) | np.uint64(1)
        self._keys = np.zeros((1 << slot_bits, width // 8), np.uint64)
        self._counted_ids = np.zeros((1 << slot_bits, width // 2), typecode)

    def __call__(self, words: ArraySegments) -> ArraySegments:
        keys = self._keys_of(words)
        entry_size = self._width // 2
        slots = (keys @ self._weights >> self._shift).view(np.int64)
        key_mismatch = (self._keys.take(slots, axis=0) != keys).view(
            f"u{self._width // 8}"
        ).ravel() != 0
        misses = np.flatnonzero(key_mismatch | (words.lengths > self._width))
        cached = self._counted_ids.take(slots, axis=0)
        encoded = self._encode(words.only(misses))

        cacheable = np.flatnonzero(
            (words.lengths[misses] <= self._width) & (encoded.lengths < entry_size)
        )
        to_cache = encoded.only(cacheable)
        word_indices = misses[cacheable]
        new_entries = np.column_stack(
            [to_cache.lengths.astype(cached.dtype), to_cache.rows(entry_size - 1)]
        )
        _as_void_view(self._keys).put(
            slots[word_indices], _as_void_view(keys).take(word_indices)
        )
        _as_void_view(self._counted_ids).put(
            slots[word_indices], _as_void_view(new_entries)
        )

        starts = np.arange(1, cached.size, entry_size)
        lengths = cached[:, 0].astype(np.int64)
        starts[misses], lengths[misses] = cached.size + encoded.starts, encoded.lengths
        return ArraySegments(np.append(cached, encoded.values), starts, lengths)

    def _keys_of(self, words: ArraySegments) -> np.ndarray:
        """Build zero-padded cache keys. Words contain no spaces, so XOR with a space reserves zero for padding."""
        keys = (words.rows(self._width) ^ np.uint8(ord(" "))).view(np.uint64)
        return keys & self._masks.take(words.lengths, axis=0, mode="clip")


def _as_void_view(rows: np.ndarray) -> np.ndarray:
    return rows.view(f"V{rows.shape[1] * rows.itemsize}").ravel()
