"""Executor-side array helpers for size-bounded text slicing, word tokenization and sliding-window hashing."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh3_64_intdigest

from daytrail.llm.shipping import ship_library

SLICE_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = 32
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_SPACE = ord(" ")


def _build_translation_table(is_separator: Callable[[bytes], bool]) -> bytes:
    return bytes(_SPACE if is_separator(bytes([byte])) else byte for byte in range(256))


# Translation tables for ``split_words``. Each maps separator bytes to spaces; the LOWER_* tables also lowercase A-Z.
WHITESPACE_SPLIT_TABLE = _build_translation_table(bytes.isspace)
LOWER_WHITESPACE_SPLIT_TABLE = WHITESPACE_SPLIT_TABLE.lower()
LOWER_ALPHANUMERIC_TABLE = _build_translation_table(
    lambda byte: byte.isascii() and not byte.isalnum()
).lower()


def iter_text_slices(
    texts: pa.Array, limit: int = SLICE_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield (row slice, UTF-8 texts) pairs of about ``limit`` bytes. Texts are never split, and nulls become empty."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"")
    byte_offsets = offsets(pc.binary_length(encoded).to_numpy() + _ROW_OVERHEAD_BYTES)[
        :-1
    ]
    for start, end in pairwise(
        [*np.flatnonzero(run_start_mask(byte_offsets // limit)).tolist(), len(texts)]
    ):
        yield slice(start, end), as_list(encoded[start:end])


def make_text_udf(
    process_slice: Callable[[list[bytes]], pa.Array],
    dtype: pa.DataType,
    limit: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``process_slice`` to each slice of texts in turn."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.chunked_array(
            [process_slice(chunk) for _, chunk in iter_text_slices(texts, limit)], dtype
        ).combine_chunks()

    ship_library(SparkSession.active())
    return F.arrow_udf(process_batch, from_arrow_type(dtype))


def as_list(values: pa.Array) -> list:
    """Convert an Arrow array with no nulls to a list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the indices of several ranges into one array."""
    range_offsets = offsets(lengths)
    return np.repeat(starts - range_offsets[:-1], lengths) + np.arange(
        range_offsets[-1]
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > ends[:-1]
    return starts[is_new_span], ends[np.roll(is_new_span, -1)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a pseudorandom permutation of the 64-bit integers."""
    values = values.astype(np.uint64)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def window_hashes(symbols: np.ndarray, window_size: int) -> np.ndarray:
    """Compute a 64-bit hash of the ``window_size`` symbols starting at each position. The high bits are best mixed."""
    symbols = symbols.astype(np.uint64, copy=False)
    hashes = symbols * _GOLDEN_RATIO
    for offset in range(1, window_size):
        hashes[:-offset] += symbols[offset:]
        hashes *= _GOLDEN_RATIO
    return hashes


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the ``offsets`` that delimit each text."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    return np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32), offsets(
        lengths
    )


def decode_utf8(texts: Sequence[bytes]) -> list[str]:
    """Decode UTF-8 byte strings, replacing invalid bytes with U+FFFD."""
    return [text.decode("utf-8", "replace") for text in texts]


def byte_to_char_offsets(text: bytes, byte_offsets: np.ndarray) -> np.ndarray:
    """Convert UTF-8 byte offsets to code point offsets."""
    continuation_offsets = np.flatnonzero(np.frombuffer(text, np.uint8) & 0xC0 == 0x80)
    return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)


def remove_spans(text: bytes, spans: np.ndarray) -> bytes:
    """Remove sorted, half-open byte spans from a text."""
    retained_spans = np.concatenate([[0], spans.ravel(), [len(text)]]).reshape(-1, 2)
    return b"".join(text[start:end] for start, end in retained_spans.tolist())


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts.

    ``codes[bounds[i]:bounds[i + 1]]`` holds the words of text i as indices into ``vocabulary``.
    """

    vocabulary: list[bytes]
    codes: np.ndarray
    bounds: np.ndarray
    _edges: np.ndarray
    _text_starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return np.fromiter(
            map(xxh3_64_intdigest, self.vocabulary), np.uint64, len(self.vocabulary)
        )[self.codes]

    def byte_spans(self, text_index: int) -> np.ndarray:
        """Return the (start, end) byte offsets of each word in the given text, one row per word."""
        return (
            self._edges[self.bounds[text_index] : self.bounds[text_index + 1]]
            - self._text_starts[text_index]
        )


def split_words(texts: Sequence[bytes], translation_table: bytes) -> Words:
    """Tokenize texts by mapping their bytes through ``translation_table`` and splitting on spaces."""
    data = b" ".join([b"", *texts, b""]).translate(translation_table)
    is_word_byte = np.frombuffer(data, np.uint8) != _SPACE
    spans = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]).reshape(-1, 2)
    buffers = [
        None,
        pa.py_buffer(offsets(spans[:, 1] - spans[:, 0])),
        pa.py_buffer(data.translate(None, b" ")),
    ]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(spans), buffers
    ).dictionary_encode()
    text_starts = offsets([len(text) + 1 for text in texts])
    bounds = np.searchsorted(spans[:, 0], text_starts)
    return Words(
        as_list(words.dictionary),
        words.indices.to_numpy().astype(np.intp),
        bounds,
        spans,
        text_starts,
    )
