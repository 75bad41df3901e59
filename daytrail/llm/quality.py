"""Weakly supervised quality classifier, trained on weighted heuristic votes instead of ground-truth quality labels."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daytrail.llm.arrays import decode_utf8, mix64, make_text_udf
from daytrail.llm.frames import read_table, stored, text_or_empty
from daytrail.llm.weak_labels import (
    LABELLING_FUNCTIONS,
    PRIOR_WORDS,
    LabellingFunction,
    LabelModel,
    TextProfile,
    fit_label_model,
    sigmoid,
)
from daytrail.operators.columns import compute_once

# Each of the two feature types (word identity, and word shape and repetition) gets its own range of hash buckets.
_BUCKET_BITS = 10
_NUM_FEATURES = 2 << _BUCKET_BITS

_STEM_LENGTHS = range(4, 9)
_MAX_STEMS = 5_000
# Minimum count and minimum fraction of abusive words. A text must reach both to be flagged.
_ABUSIVE_WORDS, _ABUSIVE_SHARE = 2, 0.008

_ASSESSMENT_TYPE = pa.struct(
    [("score", pa.float64()), ("abusive", pa.bool_()), ("kept", pa.bool_())]
)


@dataclass(frozen=True)
class QualityModel:
    """A linear classifier over hashed features, with the label model used to train it and a blocklist of word stems."""

    label_model: LabelModel
    weights: np.ndarray
    bias: float
    abusive_stems: Sequence[str] = ()

    def assess(self, texts: list[bytes], threshold: float) -> pa.Array:
        """Return the quality ``score`` and the ``abusive`` and ``kept`` flags for each text."""
        profile = TextProfile(texts)
        word_counts = profile.words.counts
        scores = sigmoid(
            self.bias + profile.mean(self.weights[_features(profile)].sum(axis=0))
        ) * (word_counts > 0)
        abusive_counts = np.bincount(
            profile.owners, self._is_abusive(profile)[profile.words.codes], len(texts)
        )
        is_abusive = abusive_counts >= np.maximum(
            _ABUSIVE_WORDS, _ABUSIVE_SHARE * word_counts
        )
        passes_filter = (scores >= threshold) & ~is_abusive
        return pa.StructArray.from_arrays(
            [scores, is_abusive, passes_filter], fields=list(_ASSESSMENT_TYPE)
        )

    def _is_abusive(self, profile: TextProfile) -> np.ndarray:
        if not self.abusive_stems:
            return np.zeros(len(profile.words.vocabulary), bool)
        words = pc.utf8_lower(
            pa.array(decode_utf8(profile.words.vocabulary), pa.string())
        )
        stem_pattern = "|".join(rf"\Q{stem}\E" for stem in self.abusive_stems)
        return pc.match_substring_regex(words, rf"^\PL*(?:{stem_pattern})").to_numpy(
            zero_copy_only=False
        )


def train_quality_model(
    docs: DataFrame,
    labellers: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
    max_training_texts: int = 4_000,
    abusive_stems: Sequence[str] = (),
) -> QualityModel:
    """Train a quality model using only the ``text`` column.

    The labelling functions vote on every text, and their accuracies are estimated from the vote pattern counts. The
    classifier is fitted to the posterior labels of up to ``max_training_texts`` untruncated texts, sampled by hash.
    Each feature vector takes 8 KiB regardless of text length. Texts are deduplicated so that repeats cannot skew the
    model. Null and empty texts are ignored. With no training data, every text that contains words scores 0.5.
    """
    texts = (
        docs.select(text_or_empty().alias("text"))
        .filter("text != ''")
        .withColumn("hash", F.xxhash64("text"))
    )
    vote_udf = make_text_udf(partial(_compute_votes, labellers=labellers), pa.binary())
    votes = stored(texts.select("hash", vote_udf("text").alias("votes")).distinct())
    pattern_counts = votes.groupBy("votes").count().toArrow().sort_by("votes")
    label_model = fit_label_model(
        _to_matrix(pattern_counts["votes"], np.int8, len(labellers)),
        pattern_counts["count"].to_numpy(),
    )

    sampled_votes = F.broadcast(votes.orderBy("hash").limit(max_training_texts))
    sample = texts.join(sampled_votes, "hash").dropDuplicates(["hash"])
    examples = sample.select(
        "hash",
        "votes",
        make_text_udf(_feature_frequencies, pa.binary())("text").alias("shares"),
    )
    examples = examples.toArrow().sort_by("hash")
    soft_labels = label_model.posterior(
        _to_matrix(examples["votes"], np.int8, len(labellers))
    )
    weights, bias = _fit_logistic(
        _to_matrix(examples["shares"], np.float32, _NUM_FEATURES),
        soft_labels.astype(np.float32),
    )
    return QualityModel(label_model, weights, bias, tuple(abusive_stems))


def learn_abusive_stems(
    docs: DataFrame, labels: DataFrame, max_labelled_docs: int = 6_000
) -> list[str]:
    """Return word prefixes that occur in several documents marked ``toxic`` in ``labels`` and rarely in others.

    Abusive text is often well-formed, so structural heuristics miss it, and its vocabulary varies by language. Stems
    are learned from up to ``max_labelled_docs`` labelled documents, sampled by hash. Null labels are ignored.
    """
    valid_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    sampled_labels = F.broadcast(
        valid_labels.orderBy(F.xxhash64("doc_id"), "toxic").limit(max_labelled_docs)
    )
    sample = (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )
    words = F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(rf"\pL{{{_STEM_LENGTHS[0]},}}"), 0)
    )
    stems = F.transform(
        words,
        lambda word: F.array(
            *(F.substring(word, 1, length) for length in _STEM_LENGTHS)
        ),
    )
    stem_counts = (
        sample.select(
            "toxic", F.explode(F.array_distinct(F.flatten(stems))).alias("stem")
        )
        .groupBy("stem")
        .agg(F.count_if("toxic").alias("toxic"), F.count("*").alias("texts"))
    )
    top_stems = (
        stem_counts.filter("toxic >= 0.8 * (texts + 1)")
        .orderBy(F.desc("toxic"), "stem")
        .limit(_MAX_STEMS)
    )
    toxic_stems = {row.stem for row in top_stems.collect()}
    return sorted(
        stem
        for stem in toxic_stems
        if toxic_stems.isdisjoint(stem[:length] for length in range(len(stem)))
    )


def assess_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add or replace a ``quality`` struct column, computed from ``text`` only.

    Its ``score`` is the probability that the text is well-formed. A text is ``kept`` if it scores at least ``threshold``
    and is not ``abusive``. Null, empty and blank texts score 0. Rows are scored independently.
    """
    return docs.withColumn("quality", _assessment_column(model, threshold))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that ``assess_quality`` marks as ``kept``, preserving the input schema."""
    scored_docs = compute_once(
        docs, [F.struct("*").alias("row")], quality=_assessment_column(model, threshold)
    )
    return scored_docs.filter("quality.kept").select("row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality ``score`` and the ``abusive`` and ``kept`` flags for every document."""
    docs = read_table(spark, data_dir, "documents")
    model = train_quality_model(
        docs,
        abusive_stems=learn_abusive_stems(docs, read_table(spark, data_dir, "labels")),
    )
    return assess_quality(docs, model).select("doc_id", "quality.*")


def _assessment_column(model: QualityModel, threshold: float) -> Column:
    return make_text_udf(partial(model.assess, threshold=threshold), _ASSESSMENT_TYPE)(
        text_or_empty()
    )


def _compute_votes(
    texts: list[bytes], labellers: Sequence[LabellingFunction]
) -> pa.Array:
    profile = TextProfile(texts)
    votes = np.column_stack([labeller.votes(profile) for labeller in labellers])
    return pa.array([row.tobytes() for row in votes], pa.binary())


def _features(profile: TextProfile) -> np.ndarray:
    """Return two hashed feature indices per word: one for the word itself, and one for its shape and repetition."""
    shapes = np.zeros(len(profile.owners), np.int64)
    clipped_marks = np.minimum(profile.marks, 2)
    for feature in (
        profile.classes,
        profile.first_class,
        profile.last_class,
        clipped_marks,
        profile.stutters,
        profile.echoes,
    ):
        shapes = shapes << 5 | feature
    buckets = (
        np.stack([profile.words.hashes(), mix64(shapes)])
        >> np.uint64(64 - _BUCKET_BITS)
    ).view(np.int64)
    return buckets + [[0], [1 << _BUCKET_BITS]]


def _feature_frequencies(texts: list[bytes]) -> pa.Array:
    profile = TextProfile(texts)
    features = _features(profile)
    frequencies = (
        np.bincount(features[:, start:end].ravel(), minlength=_NUM_FEATURES)
        / (end - start + PRIOR_WORDS)
        for start, end in pairwise(profile.words.bounds)
    )
    return pa.array(
        [row.astype(np.float32).tobytes() for row in frequencies], pa.binary()
    )


def _to_matrix(rows: pa.ChunkedArray, dtype: type, num_columns: int) -> np.ndarray:
    return np.frombuffer(b"".join(rows.to_pylist()), dtype).reshape(-1, num_columns)


def _fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    steps: int = 300,
    learning_rate: float = 1.3,
    l2_penalty: float = 1e-5,
) -> tuple[np.ndarray, float]:
    """Fit logistic regression to soft labels with Nesterov accelerated gradient descent.

    The default learning rate is stable for any normalized feature frequencies.
    """
    inputs = np.column_stack([features, np.ones(len(features), np.float32)])
    weights = lookahead = np.zeros(inputs.shape[1], np.float32)
    for step in range(steps):
        gradient = (sigmoid(inputs @ lookahead) - labels) @ inputs / max(
            1, len(labels)
        ) + l2_penalty * lookahead
        weights, prev_weights = lookahead - learning_rate * gradient, weights
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return weights[:-1], float(weights[-1])
