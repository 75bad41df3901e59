"""Deduplicate passages across documents using content-defined chunking with a gear rolling hash."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh3_128_digest

from daytrail.llm.arrays import (
    WHITESPACE_SPLIT_TABLE,
    byte_to_char_offsets,
    merge_spans,
    offsets,
    run_start_mask,
    mix64,
    iter_text_slices,
    remove_spans,
)
from daytrail.llm.frames import select_id_and_text, read_table, stored, text_or_empty
from daytrail.llm.shared_keys import find_shared_entries

# The gear hash is ``hash = (hash << 2) + GEAR_TABLE[byte]`` in 32 bits, so it depends on the last 16 bytes.
GEAR_TABLE = (mix64(np.arange(1, 257)) >> np.uint64(32)).astype(np.uint32)
GEAR_WINDOW_BYTES = 16

_SLICE_BYTES = 1 << 17
_RUN_DTYPE = np.dtype(
    [
        ("key", "i8"),
        ("key_rest", "i8"),
        ("owner", "i8"),
        ("text_hash", "i4"),
        ("start", "i4"),
        ("length", "i4"),
    ]
)
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_DEDUP_RESULT_TYPE = pa.struct([("text", pa.binary()), ("removed_spans", _SPANS_TYPE)])
_FIRST_SPACE_TO_LAST = re.compile(rb"\s(.*\s)", re.DOTALL)


@dataclass(frozen=True)
class ChunkingConfig:
    """Settings for chunk boundaries and the minimum length of a duplicate passage.

    A chunk ends wherever the gear hash is the minimum of ``window`` consecutive hashes. This depends only on nearby
    bytes, so an insertion does not shift distant boundaries. Unlike a bitmask test on the hash, it also bounds chunk
    size: chunks average half a window and never exceed one, except at the end of periodic text such as "ha ha ha".

    Short chunks can match by chance, so each digest also covers enough following chunks to reach ``min_bytes``.

    Short words, numbers and code can fit many words into too few bytes to be detected this way. Such regions are also
    split on word boundaries, so a duplicate passage of ``always_found_words`` is detected regardless of word length.
    """

    window: int = 64
    min_bytes: int = 128
    always_found_words: int = 51

    def __post_init__(self) -> None:
        if self.window < 2 or self.min_bytes < 1:
            raise ValueError(
                "The window must span two bytes or more, and min_bytes must be positive."
            )
        if self.always_found_words < GEAR_WINDOW_BYTES:
            raise ValueError(f"always_found_words must be {GEAR_WINDOW_BYTES} or more.")

    @property
    def always_found_bytes(self) -> int:
        """The length at which a duplicate passage is detected at any offset, unless it starts inside periodic text."""
        return self.min_bytes + 2 * self.window + GEAR_WINDOW_BYTES

    def cuts(self, texts: Sequence[bytes]) -> Iterator[np.ndarray]:
        """Yield each text's chunk boundaries: the start byte offset of every chunk, followed by the text length."""
        padding = bytes(self.window + GEAR_WINDOW_BYTES)
        hashes = gear_hashes(padding.join([b"", *texts, b""]))
        window_minima = _sliding_extreme(
            np.maximum, _sliding_extreme(np.minimum, hashes, self.window), self.window
        )
        minimizers = (
            np.flatnonzero(hashes[self.window - 1 : 1 - self.window] == window_minima)
            + self.window
            - 1
        )
        boundaries = self._thinned(minimizers, hashes[minimizers]) + 1
        for start, text in zip(
            offsets([len(text) + len(padding) for text in texts]) + len(padding),
            texts,
            strict=False,
        ):
            lo, hi = np.searchsorted(boundaries, [start + 1, start + len(text)])
            yield np.concatenate([[0], boundaries[lo:hi] - start, [len(text)]])

    def word_runs(self, texts: Sequence[bytes]) -> Iterator[np.ndarray]:
        """Yield the start and end byte offsets of each text's runs of short words, one row per run.

        A passage's first and last words may be joined to adjacent text, so only its inner words are considered. If
        they span less than ``always_found_bytes``, a run starts at the word with the minimum gear hash in their first
        fifth, and has the largest word count that always fits. Identical passages therefore contain an identical run,
        regardless of the surrounding text.
        """
        num_inner_words = self.always_found_words - 2
        window = num_inner_words // 5 + 1
        data = b" ".join([b"", *texts, b" " * GEAR_WINDOW_BYTES])
        in_word = np.frombuffer(
            data.translate(WHITESPACE_SPLIT_TABLE), np.uint8
        ) != ord(" ")
        starts, ends = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T
        text_starts = offsets([len(text) + 1 for text in texts])
        first_words = np.flatnonzero(
            ends[num_inner_words - 1 :] - starts[: 1 - num_inner_words]
            < self.always_found_bytes
        )
        first_words = first_words[
            ends[first_words + num_inner_words - 1]
            < text_starts[np.searchsorted(text_starts, starts[first_words], "right")]
        ]
        hashes = gear_hashes(data)[starts + GEAR_WINDOW_BYTES]
        minimizers = np.unique(
            first_words
            + np.argmin([hashes[first_words + step] for step in range(window)], axis=0)
        )
        spans = np.column_stack(
            [starts[minimizers], ends[minimizers + num_inner_words - window]]
        )
        bounds = np.searchsorted(spans[:, 0], text_starts).tolist()
        for start, (lo, hi) in zip(text_starts, pairwise(bounds), strict=False):
            yield spans[lo:hi] - start

    def _thinned(self, positions: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Downsample boundaries in periodic text to one per half window.

        Every repetition ties for the minimum hash, and the tied positions are interchangeable.
        """
        periods = np.diff(positions, prepend=-1)
        indices = np.arange(len(positions))
        repetitions = indices - np.maximum.accumulate(indices * run_start_mask(hashes))
        return positions[repetitions % np.maximum(1, self.window // 2 // periods) == 0]


def gear_hashes(data: bytes) -> np.ndarray:
    """Compute the rolling gear hash at every byte. Each pass doubles the number of bytes that the hashes cover."""
    hashes = GEAR_TABLE.take(np.frombuffer(data, np.uint8))
    for width in (1, 2, 4, 8):
        hashes[width:] += hashes[:-width] << np.uint32(2 * width)
    return hashes


def drop_repeated_passages(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Remove passages from ``text`` that also occur in a document with a lower ``doc_id``. Keep all rows and columns.

    The added ``removed_spans`` column lists them as zero-based, half-open ``start`` and ``end`` code point offsets in
    the original text. A span covers the duplicate chunks, trimmed to whole words if it contains whitespace, so up to
    one chunk plus one word may remain at either end of a passage. The added ``shares_passage`` column is also true for
    the document that retains the passage. Both overwrite existing columns of the same name.

    Null texts, empty texts and repeats within a single document are left unchanged. Rows with the same id are treated
    as one document. Rows with a null id are excluded from matching.
    """
    texts = (
        select_id_and_text(docs)
        .where("doc_id is not null")
        .withColumn("text_hash", F.hash("text"))
    )
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    estimated_entries = 2 * total_bytes // chunking.window
    runs = find_shared_entries(
        texts,
        ["doc_id", "text_hash"],
        partial(_hash_runs, chunking=chunking),
        _RUN_DTYPE,
        estimated_entries,
    )
    runs_to_remove = F.collect_set(F.when(F.col("later"), F.struct("start", "length")))
    runs_by_doc = stored(
        runs.groupBy(F.struct("owner", "text_hash").alias("document")).agg(
            runs_to_remove.alias("runs")
        )
    )

    join_key = F.struct(
        F.col("doc_id").cast("long").alias("owner"),
        F.hash(text_or_empty()).alias("text_hash"),
    )
    joined = docs.select(join_key.alias("document"), F.struct("*").alias("row")).join(
        runs_by_doc, "document", "left"
    )
    affected_text = F.when(F.array_size("runs") > 0, F.col("row.text").cast("binary"))
    joined = joined.withColumn(
        "short",
        F.arrow_udf(_remove_duplicate_runs, from_arrow_type(_DEDUP_RESULT_TYPE))(
            affected_text, "runs"
        ),
    )
    output_row = (
        F.col("row")
        .withField("text", F.coalesce(F.col("short.text").cast("string"), "row.text"))
        .withField("removed_spans", F.col("short.removed_spans"))
        .withField("shares_passage", F.isnotnull("runs"))
    )
    return joined.select(output_row.alias("row")).select("row.*")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document without the passages found in earlier documents, along with what was removed."""
    removed_chars = F.aggregate(
        "removed_spans",
        F.lit(0).cast("long"),
        lambda total, span: total + span.end - span.start,
    )
    return drop_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        "shares_passage",
        (removed_chars > 0).alias("has_repeats"),
        removed_chars.alias("n_removed_chars"),
        "removed_spans",
        "text",
    )


def _sliding_extreme(reducer: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = reducer(values[:-step], values[step:])
        covered = covered + step
    return values


def _hash_runs(batch: pa.RecordBatch, chunking: ChunkingConfig) -> Iterator[np.ndarray]:
    """Yield the digest and location of each word run, and of the shortest run from each chunk to reach ``min_bytes``."""
    for row_slice, texts in iter_text_slices(batch["text"], _SLICE_BYTES):
        starts, ends, digests = [], [], []
        for text, boundaries, word_runs in zip(
            texts, chunking.cuts(texts), chunking.word_runs(texts), strict=True
        ):
            end_indices = np.searchsorted(boundaries, boundaries + chunking.min_bytes)
            end_indices = end_indices[end_indices < len(boundaries)]
            word_runs = _drop_overlapping_repeats(text, word_runs)
            starts.append(
                np.concatenate([boundaries[: len(end_indices)], word_runs[:, 0]])
            )
            ends.append(np.concatenate([boundaries[end_indices], word_runs[:, 1]]))
            spans = zip(starts[-1].tolist(), ends[-1].tolist(), strict=True)
            digests += [xxh3_128_digest(text[start:end]) for start, end in spans]
        runs = np.empty(len(digests), _RUN_DTYPE)
        counts = [len(run_starts) for run_starts in starts]
        runs["key"], runs["key_rest"] = (
            np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
        )
        runs["owner"] = np.repeat(batch["doc_id"][row_slice].to_numpy(), counts)
        runs["text_hash"] = np.repeat(batch["text_hash"][row_slice].to_numpy(), counts)
        runs["start"] = np.concatenate(starts)
        runs["length"] = np.concatenate(ends) - runs["start"]
        yield runs


def _drop_overlapping_repeats(text: bytes, spans: np.ndarray) -> np.ndarray:
    """Drop runs that start in the first half of an identical run, since periodic text repeats a run at every word."""
    midpoints, kept_indices = {}, []
    for index, (start, end) in enumerate(spans.tolist()):
        if start >= midpoints.get(run := text[start:end], 0):
            midpoints[run] = (start + end) // 2
            kept_indices.append(index)
    return spans[kept_indices]


def _remove_duplicate_runs(texts: pa.Array, runs: pa.Array) -> pa.Array:
    results = []
    for text, doc_runs in zip(texts.to_pylist(), runs, strict=True):
        if text is None:
            results.append((None, []))
            continue
        starts, lengths = (field.to_numpy() for field in doc_runs.values.flatten())
        spans = [
            _trim_to_boundaries(text, *span)
            for span in np.column_stack(merge_spans(starts, starts + lengths)).tolist()
        ]
        nonempty_spans = np.array(
            [span for span in spans if span[0] < span[1]], np.int64
        ).reshape(-1, 2)
        results.append(
            (
                remove_spans(text, nonempty_spans),
                list(map(tuple, byte_to_char_offsets(text, nonempty_spans).tolist())),
            )
        )
    return pa.array(results, _DEDUP_RESULT_TYPE)


def _trim_to_boundaries(text: bytes, start: int, end: int) -> tuple[int, int]:
    """Trim a span to word boundaries, falling back to UTF-8 character boundaries."""
    if match := _FIRST_SPACE_TO_LAST.search(text, start, end):
        return match.start(1) if start else start, (
            match.end(1) if end < len(text) else end
        )
    while start < end and text[start] & 0xC0 == 0x80:
        start += 1
    while start < end < len(text) and text[end] & 0xC0 == 0x80:
        end -= 1
    return start, end
