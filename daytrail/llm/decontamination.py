"""Detect and remove benchmark text in a training corpus using a broadcast hash index of benchmark word n-grams."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from daytrail.llm.arrays import (
    LOWER_ALPHANUMERIC_TABLE,
    Words,
    byte_to_char_offsets,
    merge_spans,
    offsets,
    concat_ranges,
    run_start_mask,
    mix64,
    split_words,
    iter_text_slices,
    window_hashes,
    remove_spans,
)
from daytrail.llm.frames import read_table, stored, text_or_empty, with_prefix_sum
from daytrail.llm.shipping import ship_library
from daytrail.operators.columns import compute_once

BROADCAST_BYTES = 16 << 20

_SPAN_TYPE = pa.struct(
    [(name, pa.int32()) for name in ("first_word", "end_word", "start", "end")]
)
_SCAN_RESULT_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("spans", pa.list_(_SPAN_TYPE)),
        ("item_ids", pa.list_(pa.string())),
        ("rest", pa.binary()),
    ]
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, the matched ``spans`` and the sorted ``item_ids`` for each row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An n-gram is ``window_words``
    consecutive words of a benchmark item (``item_id``, ``text``), or the whole item if it is shorter. A word counts as
    a hit if it is part of a matching n-gram; every hash match is verified word by word. Spans are zero-based, half-open
    ranges, given in both words and code points.

    The corpus is scanned without a shuffle. A benchmark larger than ``broadcast_bytes`` is split into chunks of that
    size, with one scan per chunk. Chunking does not affect the result.

    Null and empty texts have no words in either input. Items with a null ID still match but are not listed, and items
    with the same ID count as one. Rows are processed independently, regardless of ID. Other columns are ignored.
    """
    n_hit = F.aggregate(
        "found.spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.end_word - span.first_word,
    )
    return _scan_documents(
        docs.select("doc_id", "text"), benchmark, window_words, broadcast_bytes
    ).select(
        "row.doc_id", "found.n_words", n_hit.alias("n_hit"), "found.spans", "item_ids"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Return the rows in which ``find_contamination`` finds no match, preserving all columns."""
    return (
        _scan_documents(docs, benchmark, window_words, BROADCAST_BYTES)
        .where("size(found.spans) = 0")
        .select("row.*")
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Remove the spans matched by ``find_contamination`` from ``text``, preserving all rows, columns and nulls."""
    row = F.col("row").withField(
        "text", F.coalesce(F.col("found.rest").cast("string"), "row.text")
    )
    return (
        _scan_documents(docs, benchmark, window_words, BROADCAST_BYTES)
        .select(row.alias("row"))
        .select("row.*")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document overlaps the benchmark, with a count and hash of the matched item IDs."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def _scan_documents(
    docs: DataFrame, benchmark: DataFrame, window_words: int, broadcast_bytes: int
) -> DataFrame:
    if window_words < 1:
        raise ValueError("A window needs at least one word.")
    spark = docs.sparkSession
    result_type = from_arrow_type(_SCAN_RESULT_TYPE)
    ship_library(spark)
    initial_cols = {
        "found": F.lit(None).cast(result_type),
        "item_ids": F.array().cast("array<string>"),
    }
    df = docs.select(F.struct("*").alias("row")).withColumns(initial_cols)
    for chunk_idx, chunk in enumerate(_split_benchmark(benchmark, broadcast_bytes)):
        df = compute_once(
            stored(df) if chunk_idx else df,
            ["row", "item_ids"],
            found=_build_scan_column(chunk, window_words),
        )
        df = df.withColumn(
            "item_ids", F.sort_array(F.array_union("item_ids", "found.item_ids"))
        )
    return df


def _split_benchmark(benchmark: DataFrame, chunk_bytes: int) -> Iterator[DataFrame]:
    items = benchmark.select(
        F.col("item_id").cast("string"), text_or_empty().cast("binary").alias("text")
    )
    item_bytes = F.length("text") + F.coalesce(F.octet_length("item_id"), F.lit(0)) + 1
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= chunk_bytes:
        yield items
        return
    items_with_offsets = stored(
        with_prefix_sum(items, "before", item_bytes, ["item_id", "text"])
    )
    for start in range(0, total_bytes, chunk_bytes):
        yield items_with_offsets.where(
            F.col("before").between(start, start + chunk_bytes - 1)
        )


def _build_scan_column(chunk: DataFrame, window_words: int) -> Column:
    items = chunk.toArrow()
    index = _BenchmarkIndex(
        items["item_id"].to_pylist(), items["text"].to_pylist(), window_words
    )
    broadcast_index = chunk.sparkSession.sparkContext.broadcast(index)

    def scan(texts: pa.Array, previous_spans: pa.Array) -> pa.Array:
        parts = [
            broadcast_index.value.findings(batch, previous_spans[rows])
            for rows, batch in iter_text_slices(texts)
        ]
        return pa.chunked_array(parts, _SCAN_RESULT_TYPE).combine_chunks()

    return F.arrow_udf(scan, from_arrow_type(_SCAN_RESULT_TYPE))(
        F.col("row.text").cast("string"), "found.spans"
    )


class _NgramIndex:
    """Index of benchmark n-grams of one width: a bitmap prefilter, sorted hashes, and word codes to verify matches."""

    def __init__(
        self, codes: np.ndarray, width: int, starts: np.ndarray, items: np.ndarray
    ) -> None:
        hashes = window_hashes(mix64(codes), width)[starts]
        order = np.argsort(hashes)
        run_starts = np.flatnonzero(run_start_mask(hashes[order]))
        self.codes, self.width = codes, width
        self.hashes = hashes[order][run_starts]
        self.starts = starts[order][run_starts].astype(np.int32)
        self.items = items[order].astype(np.int32)
        self.item_bounds = np.append(run_starts, len(order)).astype(np.int32)
        bits = len(run_starts).bit_length() + 3
        self.shift = np.uint64(64 - bits)
        self.bitmap = np.zeros(1 << bits, bool)
        self.bitmap[self.hashes >> self.shift] = True

    def occurrences(
        self, codes: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word position and n-gram ID of each match that lies within a single text."""
        hashes = window_hashes(mix64(codes), self.width)
        positions = np.flatnonzero(self.bitmap[hashes >> self.shift])
        positions = positions[
            positions + self.width
            <= bounds[np.searchsorted(bounds, positions, "right")]
        ]
        ngram_ids = np.minimum(
            np.searchsorted(self.hashes, hashes[positions]), len(self.hashes) - 1
        )
        for offset in range(self.width):
            is_match = (
                codes[positions + offset] == self.codes[self.starts[ngram_ids] + offset]
            )
            positions = positions[is_match]
            ngram_ids = ngram_ids[is_match]
        return positions, ngram_ids

    def items_of(self, ngram_ids: np.ndarray) -> list[int]:
        """Return the indices of the benchmark items that contain any of the given n-grams."""
        ngram_ids = np.unique(ngram_ids)
        starts = self.item_bounds[ngram_ids]
        return self.items[
            concat_ranges(starts, self.item_bounds[ngram_ids + 1] - starts)
        ].tolist()


class _BenchmarkIndex:
    """Benchmark index broadcast to executors. Word codes start at 1; 0 is reserved for out-of-vocabulary words."""

    def __init__(
        self, item_ids: Sequence[str | None], texts: Sequence[bytes], window_words: int
    ) -> None:
        words = split_words(texts, LOWER_ALPHANUMERIC_TABLE)
        self.item_ids = item_ids
        self.code_of = {word: code for code, word in enumerate(words.vocabulary, 1)}
        self.window_sets = []
        codes = (words.codes + 1).astype(np.int32)
        widths = np.minimum(words.counts, window_words)
        for width in set(widths.tolist()) - {0}:
            items = np.flatnonzero(widths == width)
            counts = words.counts[items] - width + 1
            self.window_sets.append(
                _NgramIndex(
                    codes,
                    width,
                    concat_ranges(words.bounds[items], counts),
                    items.repeat(counts),
                )
            )

    def findings(self, texts: list[bytes], previous_spans: pa.Array) -> pa.Array:
        """Match each text against this index and merge the matches with ``previous_spans``."""
        words = split_words(texts, LOWER_ALPHANUMERIC_TABLE)
        codes = np.array(
            [self.code_of.get(word, 0) for word in words.vocabulary], np.int32
        )[words.codes]
        hits = [
            (ngram_index, *ngram_index.occurrences(codes, words.bounds))
            for ngram_index in self.window_sets
        ]
        hit_bounds = [
            np.searchsorted(positions, words.bounds) for _, positions, _ in hits
        ]
        previous_bounds = offsets(
            previous_spans.value_lengths().fill_null(0).to_numpy()
        )

        results = [(count, [], [], None) for count in words.counts.tolist()]
        for text_idx in np.flatnonzero(
            np.diff(sum(hit_bounds, previous_bounds))
        ).tolist():
            spans = [
                [[span["first_word"], span["end_word"]]]
                for span in previous_spans[text_idx].as_py() or []
            ]
            item_ids = set()
            for (ngram_index, positions, ngram_ids), bounds in zip(
                hits, hit_bounds, strict=True
            ):
                hit_slice = slice(bounds[text_idx], bounds[text_idx + 1])
                spans.append(
                    (positions[hit_slice] - words.bounds[text_idx])[:, None]
                    + [0, ngram_index.width]
                )
                item_ids.update(
                    self.item_ids[item_idx]
                    for item_idx in ngram_index.items_of(ngram_ids[hit_slice])
                )
            merged_spans, clean_text = _locate_and_remove_spans(
                texts[text_idx], words, text_idx, np.concatenate(spans)
            )
            results[text_idx] = (
                results[text_idx][0],
                merged_spans,
                list(item_ids - {None}),
                clean_text,
            )
        return pa.array(results, _SCAN_RESULT_TYPE)


def _locate_and_remove_spans(
    content: bytes, words: Words, text_idx: int, word_spans: np.ndarray
) -> tuple[list[tuple[int, ...]], bytes]:
    """Return the merged spans with their code point offsets, and the text with those spans removed."""
    starts, ends = merge_spans(word_spans[:, 0], word_spans[:, 1])
    word_offsets = words.byte_spans(text_idx)
    byte_spans = np.column_stack([word_offsets[starts, 0], word_offsets[ends - 1, 1]])
    merged_spans = np.column_stack(
        [starts, ends, byte_to_char_offsets(content, byte_spans)]
    )
    return list(map(tuple, merged_spans.tolist())), remove_spans(content, byte_spans)
