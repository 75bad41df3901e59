"""Language identification for mixed-language text: filter candidates by script, then label spans with Viterbi."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from daytrail.llm.arrays import (
    LOWER_ALPHANUMERIC_TABLE,
    Words,
    byte_to_char_offsets,
    to_code_points,
    decode_utf8,
    offsets,
    concat_ranges,
    run_start_mask,
    mix64,
    split_words,
    make_text_udf,
    iter_text_slices,
    window_hashes,
)
from daytrail.llm.frames import read_table
from daytrail.llm.shipping import ship_library

UNDETERMINED = "und"

# Inclusive code point ranges of each script's Unicode blocks. All other letters share one fallback script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Ethiopic": [(0x1200, 0x137F)],
    "Han": [(0x3400, 0x9FFF), (0x20000, 0x2FA1F)],
    "Kana": [(0x3040, 0x30FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
}
_NUM_SCRIPTS = len(SCRIPT_RANGES) + 2

# A language is a candidate for a script if at least this fraction of its words use that script.
_MIN_SCRIPT_SHARE = 0.02
_NGRAM_SIZES = (1, 2, 3, 4)
# The model is capped at 2 ** 24 parameters (64 MiB), so more languages means fewer hash buckets per language.
_MODEL_BITS, _MOST_BUCKET_BITS = 24, 18
_POOLED_SHARE = 0.02
# Per-word penalties in nats: the cap on the spelling penalty, and the penalty for a script the language does not use.
_MOST_EVIDENCE, _RULED_OUT = 6.0, 1e4

_SPAN_TYPE = pa.struct(
    [("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())]
)
_PREDICTION_TYPE = pa.struct(
    [("lang", pa.string()), ("score", pa.float64()), ("spans", pa.list_(_SPAN_TYPE))]
)


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log priors, log likelihoods of hashed spelling features, and supported scripts."""

    languages: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    writes: np.ndarray

    def predict(self, texts: list[bytes], switch_penalty: float) -> pa.Array:
        """Predict the primary language, its score and the language spans of each text."""
        words = split_words(texts, LOWER_ALPHANUMERIC_TABLE)
        results = [(UNDETERMINED, 0.0, [])] * len(texts)
        if not (self.languages and words.vocabulary):
            return pa.array(results, _PREDICTION_TYPE)
        features = _SpellingFeatures(
            words.vocabulary, bits=len(self.log_likelihoods).bit_length() - 1
        )
        positions = np.flatnonzero(features.letters[words.codes])
        codes = words.codes[positions]
        bounds = np.searchsorted(positions, words.bounds)
        scores = self._word_scores(features).take(codes, axis=1)
        labels = viterbi(scores, bounds, self.log_priors, switch_penalty)
        for text_idx in np.flatnonzero(np.diff(bounds)).tolist():
            word_slice = slice(bounds[text_idx], bounds[text_idx + 1])
            prediction = self._verdict(
                labels[word_slice],
                scores[:, word_slice],
                features.letters[codes[word_slice]],
            )
            results[text_idx] = (
                *prediction,
                self._spans(
                    texts[text_idx],
                    words,
                    text_idx,
                    positions[word_slice],
                    labels[word_slice],
                ),
            )
        return pa.array(results, _PREDICTION_TYPE)

    def _word_scores(self, features: _SpellingFeatures) -> np.ndarray:
        """Compute each word's log likelihood per language, relative to the best candidate language."""
        ngram_scores = sum(
            self.log_likelihoods.take(buckets, axis=0) for buckets in features.grams
        )
        totals = (
            np.add.reduceat(ngram_scores, features.bounds[:-1])
            + self.log_likelihoods[features.wholes]
        )
        # N-grams of different sizes are highly correlated, so average their log likelihoods instead of summing them.
        scores = np.ascontiguousarray(totals.T) / np.float32(len(_NGRAM_SIZES))
        is_candidate = (self.writes | ~self.writes.any(axis=0))[:, features.scripts]
        best_scores = np.where(is_candidate, scores, -np.inf).max(axis=0)
        return np.where(
            is_candidate, np.maximum(scores - best_scores, -_MOST_EVIDENCE), -_RULED_OUT
        )

    def _verdict(
        self, labels: np.ndarray, scores: np.ndarray, letter_counts: np.ndarray
    ) -> tuple[str, float]:
        shares = np.bincount(labels, letter_counts) / letter_counts.sum()
        top_label = shares.argmax()
        logits = scores @ (labels == top_label).astype(np.float32) + self.log_priors
        odds = np.exp(logits - logits.max())
        return self.languages[top_label], float(
            shares[top_label] * (odds[top_label] / odds.sum())
        )

    def _spans(
        self,
        content: bytes,
        words: Words,
        text_idx: int,
        positions: np.ndarray,
        labels: np.ndarray,
    ) -> list[tuple]:
        is_start = run_start_mask(labels)
        byte_spans = words.byte_spans(text_idx)[positions - words.bounds[text_idx]]
        spans = byte_to_char_offsets(
            content,
            np.column_stack(
                [byte_spans[is_start, 0], byte_spans[np.roll(is_start, -1), 1]]
            ),
        )
        return [
            (*span, self.languages[label])
            for span, label in zip(spans.tolist(), labels[is_start], strict=True)
        ]


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train a model by counting spelling features and scripts in all rows that have a ``text`` and a ``lang``.

    Rows are not deduplicated. Counts are computed per partition and summed in Spark, so only the aggregated counts are
    collected to the driver.
    """
    ship_library(docs.sparkSession)
    labelled = docs.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    ).filter("lang is not null")
    languages = sorted(row.lang for row in labelled.select("lang").distinct().collect())
    num_buckets = (1 << _bucket_bits(len(languages))) + 1
    partial_counts = labelled.mapInArrow(
        partial(_count_features, languages=languages), "cell long, count double"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros((len(languages), num_buckets + _NUM_SCRIPTS))
    counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()

    num_words = counts[:, num_buckets:].sum(axis=1)
    languages, counts, num_words = (
        [languages[i] for i in np.flatnonzero(num_words)],
        counts[num_words > 0],
        num_words[num_words > 0],
    )
    freqs = counts[:, : num_buckets - 1] / counts[:, : num_buckets - 1].sum(
        axis=1, keepdims=True
    )
    pooled_freqs = (freqs.sum(axis=0) + 1 / num_buckets) / (len(languages) + 1)
    log_likelihoods = np.pad(
        np.log((1 - _POOLED_SHARE) * freqs + _POOLED_SHARE * pooled_freqs).T,
        [(0, 1), (0, 0)],
    )
    uses_script = counts[:, num_buckets:] >= _MIN_SCRIPT_SHARE * num_words[:, None]
    log_priors = np.log(num_words / num_words.sum()).astype(np.float32)
    return LanguageModel(
        languages,
        log_priors,
        np.ascontiguousarray(log_likelihoods, np.float32),
        uses_script,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 10.0
) -> DataFrame:
    """Add or replace a ``language`` struct column, predicted from ``text`` alone. All other data is preserved.

    ``spans`` (``start``, ``end`` in code points, ``lang``) is the most likely labelling of the words when each language
    switch costs ``switch_penalty`` nats. ``lang`` is the language with the most letters. ``score`` is that language's
    fraction of the letters, multiplied by its posterior probability given the words assigned to it.

    Null texts and texts without letters are labelled ``und`` with score 0 and no spans, as is every text if the model
    has no languages. Rows are processed independently.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    slice_bytes = (4 << 20) // max(4, len(model.languages))
    predict = make_text_udf(
        lambda texts: broadcast_model.value.predict(texts, switch_penalty),
        _PREDICTION_TYPE,
        slice_bytes,
    )
    return docs.withColumn("language", predict(F.col("text").cast("string")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, using a model trained without the 20% ``held_out`` split."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    predictions = identify_languages(
        docs.drop("lang"), train_language_model(docs.filter("not held_out"))
    )
    return predictions.selectExpr(
        "doc_id",
        "held_out",
        "language.lang as lang_pred",
        "language.score",
        "language.spans",
    )


def viterbi(
    scores: np.ndarray, bounds: np.ndarray, log_priors: np.ndarray, penalty: float
) -> np.ndarray:
    """Decode the best label for each column of ``scores`` (labels by words). ``bounds`` splits the words into texts.

    All texts are decoded in one batch, sorted by descending length, so the texts still active at each time step are
    always its leading columns.
    """
    lengths = np.diff(bounds)
    longest_first = np.argsort(-lengths)
    batch_sizes = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=0))
    )
    steps = np.repeat(np.arange(len(batch_sizes)), batch_sizes)
    order = (
        bounds[longest_first][concat_ranges(np.zeros_like(batch_sizes), batch_sizes)]
        + steps
    )
    starts = offsets(batch_sizes).tolist()
    batch_sizes = batch_sizes.tolist()

    lattice = scores.take(order, axis=1)
    incoming_scores = log_priors[:, None]
    for start, count in zip(starts, batch_sizes, strict=False):
        step_scores = lattice[:, start : start + count]
        step_scores += incoming_scores[:, :count]
        step_scores -= np.maximum.reduce(step_scores)
        incoming_scores = np.maximum(step_scores, -penalty)

    best_labels = lattice.argmax(axis=0)
    keeps_label = lattice >= -penalty
    path = np.empty(len(order), np.intp)
    columns = np.arange(len(order))
    next_labels = np.empty(0, np.intp)
    for start, count in zip(starts[-2::-1], batch_sizes[::-1], strict=True):
        labels = best_labels[start : start + count]
        np.copyto(
            labels[: len(next_labels)],
            next_labels,
            where=keeps_label[next_labels, columns[start : start + len(next_labels)]],
        )
        next_labels = labels
    path[order] = best_labels
    return path


class _SpellingFeatures:
    """Per-word features: hash buckets for character n-grams and the whole word, script ID and letter count.

    N-grams that would cross a word boundary are mapped to a reserved bucket with zero weight.
    """

    def __init__(self, vocabulary: Sequence[bytes], bits: int) -> None:
        padded = [f" {word.lower()} " for word in decode_utf8(vocabulary)]
        code_points, self.bounds = to_code_points(padded)
        scripts = _build_script_table()[code_points]
        shift = np.uint64(64 - bits)
        self.scripts = np.maximum.reduceat(scripts, self.bounds[:-1])
        self.letters = np.add.reduceat(scripts > 0, self.bounds[:-1], dtype=np.int64)
        word_hashes = np.array(
            [xxh3_64_intdigest(word.encode()) for word in padded], np.uint64
        )
        self.wholes = (word_hashes >> shift).view(np.int64)
        char_hashes = mix64(np.where(scripts > 0, code_points, ord(" ")))
        remaining = np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(
            len(code_points)
        )
        ngram_buckets = {
            width: (window_hashes(char_hashes, width) >> shift).view(np.int64)
            for width in _NGRAM_SIZES
        }
        self.grams = [
            np.where(remaining >= width, buckets, 1 << bits)
            for width, buckets in ngram_buckets.items()
        ]


def _bucket_bits(languages: int) -> int:
    return max(1, min(_MOST_BUCKET_BITS, _MODEL_BITS - languages.bit_length()))


@cache
def _build_script_table() -> np.ndarray:
    """Map each code point to its script ID, or 0 for non-letters. A word takes the highest ID among its characters."""
    table = np.ones(sys.maxunicode + 1, np.uint8)
    for script_id, blocks in enumerate(SCRIPT_RANGES.values(), 2):
        for first, last in blocks:
            table[first : last + 1] = script_id
    return table * np.char.isalpha(np.arange(len(table), dtype="<u4").view("<U1"))


def _count_features(
    batches: Iterator[pa.RecordBatch], languages: list[str]
) -> Iterator[pa.RecordBatch]:
    bits = _bucket_bits(len(languages))
    num_buckets = (1 << bits) + 1
    counts = np.zeros((len(languages), num_buckets + _NUM_SCRIPTS))
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            lang_counts = counts[languages.index(language)]
            for _, texts in iter_text_slices(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                words = split_words(texts, LOWER_ALPHANUMERIC_TABLE)
                features = _SpellingFeatures(words.vocabulary, bits)
                word_counts = np.bincount(words.codes) * (features.letters > 0)
                weights = np.repeat(word_counts.astype(float), np.diff(features.bounds))
                lang_counts[:num_buckets] += sum(
                    np.bincount(ngrams, weights, num_buckets)
                    for ngrams in features.grams
                )
                lang_counts[:num_buckets] += np.bincount(
                    features.wholes, word_counts, num_buckets
                )
                lang_counts[num_buckets:] += np.bincount(
                    features.scripts, word_counts, _NUM_SCRIPTS
                )
    nonzero_indices = np.flatnonzero(counts)
    yield pa.record_batch(
        {"cell": nonzero_indices, "count": counts.flat[nonzero_indices]}
    )
