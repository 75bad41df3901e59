"""Shingling, circulant MinHash signatures and LSH banding for near-duplicate detection."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cache, cached_property
from math import isqrt

import numpy as np
from xxhash import xxh3_64_intdigest

from daytrail.llm.arrays import (
    LOWER_WHITESPACE_SPLIT_TABLE,
    to_code_points,
    decode_utf8,
    offsets,
    run_start_mask,
    mix64,
    split_words,
    window_hashes,
)

TEXTS_PER_SEARCH = 64

# Shingles are reduced in tiles of 32, in batches sized to fit the CPU cache.
_TILE_SIZE = 32
_CACHE_BYTES = 1 << 18
_CACHE_LINE_BYTES = 64
# The search range as a multiple of the expected minimum, and the cost of one probe relative to reducing one shingle.
_SEARCH_REACH, _TRY_COST = 7, 10
_MAX_PROBES = 64**2


@dataclass(frozen=True)
class Shingles:
    """64-bit shingle hashes for a batch of texts. Text i has ``counts[i]`` hashes, starting at offset ``starts[i]``."""

    hashes: np.ndarray
    starts: np.ndarray
    counts: np.ndarray

    def sets(self) -> Iterator[np.ndarray]:
        """Yield the distinct shingle hashes of each text."""
        for start, count in zip(
            self.starts.tolist(), self.counts.tolist(), strict=True
        ):
            sorted_hashes = np.sort(self.hashes[start : start + count])
            yield sorted_hashes[run_start_mask(sorted_hashes)]


def word_shingles(texts: Sequence[bytes], width: int) -> Shingles:
    """Hash n-grams of ``width`` words, lowercasing ASCII. Shorter texts yield one shingle, or none if they have no words."""
    words = split_words(texts, LOWER_WHITESPACE_SPLIT_TABLE)
    return _build_shingles(words.hashes(), words.bounds, width)


def character_shingles(texts: Sequence[bytes], width: int) -> Shingles:
    """Hash n-grams of ``width`` code points, lowercasing ASCII. Shorter texts yield one shingle, or none if empty."""
    return _build_shingles(
        *to_code_points(decode_utf8([text.lower() for text in texts])), width
    )


def _build_shingles(tokens: np.ndarray, bounds: np.ndarray, width: int) -> Shingles:
    hashes = window_hashes(tokens, width)
    lengths = np.diff(bounds)
    for text_idx in np.flatnonzero((lengths > 0) & (lengths < width)):
        hashes[bounds[text_idx]] = xxh3_64_intdigest(
            tokens[bounds[text_idx] : bounds[text_idx + 1]].tobytes()
        )
    return Shingles(hashes, bounds[:-1], np.maximum(lengths - width + 1, lengths > 0))


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH configuration for near-duplicate detection.

    Texts are near-duplicates if the Jaccard similarity of their shingles is at least ``threshold``. A signature has up
    to ``coordinates`` values from a universe of size ``2 ** universe_bits``. Bands are as wide as possible while keeping
    the false negative rate at the threshold within ``miss_chance``. That rate drops sharply for more similar pairs.
    """

    shingler: Callable[[Sequence[bytes], int], Shingles]
    width: int
    threshold: float
    coordinates: int
    universe_bits: int
    miss_chance: float

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need a width of 1 or more, and the threshold must be above 0 and at most 1."
            )
        if self._miss_chance(1) > self.miss_chance:
            raise ValueError(
                f"{self.coordinates} coordinates are too few for a threshold of {self.threshold}."
            )

    def _miss_chance(self, band_width: int) -> float:
        return (1 - self.threshold**band_width) ** (self.coordinates // band_width)

    @cached_property
    def band_width(self) -> int:
        """The number of signature coordinates per band."""
        return max(
            width
            for width in range(1, self.coordinates + 1)
            if self._miss_chance(width) <= self.miss_chance
        )

    @property
    def bands(self) -> int:
        """The number of bands."""
        return self.coordinates // self.band_width

    @cached_property
    def exact_threshold(self) -> Fraction:
        """The threshold as a ratio of whole numbers."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def accepts(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        """Whether sets of these sizes reach the threshold, decided in whole numbers."""
        return (
            intersection * self.exact_threshold.denominator
            >= union * self.exact_threshold.numerator
        )

    def shingles(self, texts: Sequence[bytes]) -> Shingles:
        """Compute shingles for a batch of texts."""
        return self.shingler(texts, self.width)

    def band_keys(self, shingles: Shingles) -> np.ndarray:
        """Return one row per text that has shingles, with a 64-bit LSH key for each band."""
        signatures = circulant_signatures(
            shingles, self.bands * self.band_width, self.universe_bits
        )
        salts, weights = np.split(
            mix64(np.arange(1, self.bands + self.band_width + 1)) | np.uint64(1),
            [self.bands],
        )
        bands = signatures.astype(np.uint64).reshape(-1, self.bands, self.band_width)
        return mix64(bands @ weights + salts).view(np.int64)


@cache
def permutations(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the two fixed permutations of ``range(2 ** bits)`` used for all signatures."""
    size = 1 << bits
    dtype = np.min_scalar_type(size - 1)
    initial_perm, circulant_perm = np.argsort(
        mix64(np.arange(1, 2 * size + 1)).reshape(2, size)
    )
    return initial_perm.astype(dtype), circulant_perm.astype(dtype)


def circulant_signatures(shingles: Shingles, num_hashes: int, bits: int) -> np.ndarray:
    """Compute the C-MinHash signature (Li and Li, 2022) of each text that has shingles.

    The initial permutation maps shingles to positions in the universe. Coordinate k is their minimum under the second
    permutation, circularly shifted by k, so a shingle's values for all coordinates are contiguous in memory.

    Long texts have small minima, so probing for them is cheaper than scanning every value. Short texts, and texts with
    a minimum outside the search range, fall back to a full reduction. Both paths produce the same signature.
    """
    initial_perm, circulant_perm = permutations(bits)
    positions = initial_perm.take(
        (shingles.hashes >> np.uint64(64 - bits)).view(np.int64)
    )
    starts = shingles.starts[shingles.counts > 0]
    counts = shingles.counts[shingles.counts > 0]
    signatures = np.empty((len(counts), num_hashes), circulant_perm.dtype)
    needs_reduction = np.ones(len(counts), bool)
    longest_first = np.argsort(-counts)
    for batch in (
        longest_first[offset : offset + TEXTS_PER_SEARCH]
        for offset in range(0, len(counts), TEXTS_PER_SEARCH)
    ):
        grid_dim = 1 + isqrt(_SEARCH_REACH * len(circulant_perm) // counts[batch[-1]])
        if (
            grid_dim**2 > min(len(circulant_perm), _MAX_PROBES)
            or _TRY_COST * grid_dim**2 + len(circulant_perm) // 32 > counts[batch].sum()
        ):
            break
        signatures[batch] = minima = _minima_by_search(
            positions, starts[batch], counts[batch], num_hashes, bits, grid_dim
        )
        needs_reduction[batch] = minima.max(axis=1) >= grid_dim**2
    if needs_reduction.any():
        signatures[needs_reduction] = _minima_by_reduction(
            positions,
            starts[needs_reduction],
            counts[needs_reduction],
            num_hashes,
            bits,
        )
    return signatures


def _minima_by_search(
    positions: np.ndarray,
    starts: np.ndarray,
    counts: np.ndarray,
    num_hashes: int,
    bits: int,
    grid_dim: int,
) -> np.ndarray:
    """Find the minima below ``grid_dim ** 2`` for up to 64 texts. Unresolved entries are at least that bound.

    Each text is one bit of a 64-bit mask, so a single probe tests a value for all texts. Candidate values form a square
    grid, and the minimum is the first hit in the first row that contains one.
    """
    bitmasks = np.zeros((1 << bits) + num_hashes, "<u8")
    text_bits = np.uint64(1) << np.arange(len(starts), dtype=np.uint64)
    for start, end, text_bit in zip(
        starts.tolist(), (starts + counts).tolist(), text_bits, strict=True
    ):
        text_positions = positions[start:end].astype(np.intp)
        bitmasks[text_positions] = bitmasks.take(text_positions) | text_bit
    bitmasks[-num_hashes:] = bitmasks[:num_hashes]
    windows = np.ndarray(1 << bits, f"V{8 * num_hashes}", bitmasks, strides=8)
    hits = (
        windows[_positions_by_value(bits)[: grid_dim**2] - (num_hashes - 1)]
        .view("<u8")
        .reshape(grid_dim, grid_dim, -1)
    )
    rows_before_hit = ~np.bitwise_or.accumulate(np.bitwise_or.reduce(hits, axis=1))
    hits[1:] &= rows_before_hit[:-1, None]
    columns_before_hit = ~np.bitwise_or.accumulate(np.bitwise_or.reduce(hits, axis=0))
    row, column = (
        np.unpackbits(mask.view(np.uint8), bitorder="little")
        .reshape(grid_dim, -1)
        .sum(axis=0, dtype=np.uint8)
        for mask in (rows_before_hit, columns_before_hit)
    )
    return (
        (row * np.uint16(grid_dim) + column)
        .reshape(num_hashes, -1)[::-1, : len(starts)]
        .T
    )


def _minima_by_reduction(
    positions: np.ndarray,
    starts: np.ndarray,
    counts: np.ndarray,
    num_hashes: int,
    bits: int,
) -> np.ndarray:
    """Compute each text's minima with a tiled reduction over all of its shingles."""
    circulant_perm = permutations(bits)[1]
    windows = _permutation_windows(
        bits, num_hashes + -num_hashes % (_CACHE_LINE_BYTES // circulant_perm.itemsize)
    )
    tiles, counts = _build_tiles(positions, starts, counts, _TILE_SIZE)
    minima = _tile_minima(windows, tiles, circulant_perm.dtype)
    while len(minima) > len(counts):
        tiles, counts = _build_tiles(
            np.arange(len(minima)),
            offsets(counts)[:-1],
            counts,
            min(counts.max(), _TILE_SIZE // 4),
        )
        minima = _tile_minima(
            minima.view(windows.dtype).ravel(), tiles, circulant_perm.dtype
        )
    return minima[:, :num_hashes]


def _build_tiles(
    items: np.ndarray, starts: np.ndarray, counts: np.ndarray, tile_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split each segment into tiles, padding with its last item. Return the tiles and the tile count per segment."""
    tile_counts = -(-counts // tile_size)
    bounds = offsets(tile_counts)
    tile_starts = np.repeat(starts - bounds[:-1] * tile_size, tile_counts) + np.arange(
        0, bounds[-1] * tile_size, tile_size
    )
    tiles = (
        _circular_windows(items, tile_size)[tile_starts]
        .view(items.dtype)
        .reshape(-1, tile_size)
    )
    last_tiles = bounds[1:] - 1
    tiles[last_tiles] = items.take(
        np.minimum(
            tile_starts[last_tiles] + np.arange(tile_size)[:, None], starts + counts - 1
        )
    ).T
    return tiles, tile_counts


def _tile_minima(windows: np.ndarray, tiles: np.ndarray, dtype: np.dtype) -> np.ndarray:
    """Return the element-wise minimum of the windows indexed by each tile."""
    tile_size = tiles.shape[1]
    minima = np.empty((len(tiles), windows.itemsize // dtype.itemsize), dtype)
    batch_size = max(1, _CACHE_BYTES // (tile_size * windows.itemsize))
    for offset in range(0, len(tiles), batch_size):
        indices = (
            tiles[offset : offset + batch_size].T.astype(np.intp, order="C").ravel()
        )
        np.minimum.reduce(
            windows[indices].view(dtype).reshape(tile_size, -1),
            out=minima[offset : offset + batch_size].ravel(),
        )
    return minima


def _circular_windows(items: np.ndarray, length: int) -> np.ndarray:
    """Return a sliding window of ``length`` items at each index, wrapping at the end. The windows overlap in memory."""
    padded = np.concatenate([items, items.take(np.arange(length), mode="wrap")])
    return np.ndarray(
        len(items), f"V{length * items.itemsize}", padded, strides=items.itemsize
    )


@cache
def _permutation_windows(bits: int, length: int) -> np.ndarray:
    """Return circular sliding windows of ``length`` values over the circulant permutation."""
    return _circular_windows(permutations(bits)[1], length)


@cache
def _positions_by_value(bits: int) -> np.ndarray:
    """Return the indices of the circulant permutation's smallest values, up to ``_MAX_PROBES``."""
    return np.argsort(permutations(bits)[1])[:_MAX_PROBES].copy()
